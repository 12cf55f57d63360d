"""Licence detection by the Dice coefficient of word bigrams, using only built-in DataFrame functions.

A notice is usually a small part of a document, so each line, each paragraph, each source code comment and the
whole text are compared with the templates. Words are the lower-cased runs of letters and digits.

Sets of ``a`` and ``b`` bigrams have a coefficient of at most ``2 * min(a, b) / (a + b)``. Sizes are therefore
bucketed into bands, and a template is indexed only under the bands that could match it. A passage is joined to
the index on band and bigram, or skipped if its band has no templates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phenoloom.llm.columns import null_to_empty
from phenoloom.operators.joins import lookup_join
from phenoloom.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.8

_BANDS_PER_DOUBLING = 4
# Matches a C-style or HTML block comment, or consecutive line comments.
_COMMENT = (
    r"(?dms)/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|^(?:[ \t]*+(?:#|//|--|;)[^\n]*+\n?)++"
)


def read_templates(spark: SparkSession, template_dir: str) -> DataFrame:
    """Read ``(license, text)`` from a directory with one file per licence, named ``<license>`` or ``<license>.txt``."""
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return spark.read.text(template_dir, wholetext=True).select(
        F.regexp_replace(file_name, r"\.txt$", "").alias("license"),
        F.col("value").alias("text"),
    )


def scan_licenses(
    docs: DataFrame, templates: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Match documents against ``(license, text)`` templates and return ``(doc_id, license, dice, licenses)`` per row.

    Each passage is assigned its best-matching template, if the score meets ``threshold``. ``licenses`` lists all
    licences found in a document, and ``license`` is the best match, with ties broken by name. A document with no
    match, such as a null, empty or one-word text, gets nulls and an empty list. Rows with the same ``doc_id``,
    including null, get the same result. A template with fewer than two words matches nothing. A template with a
    null ``license`` represents generic boilerplate, such as a common disclaimer: passages that match it best are
    ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    # Wrap the id in a struct to get a null-safe join key.
    keyed_docs = docs.select(F.struct("doc_id").alias("doc"), "text")
    best_match = F.min(
        F.struct((-F.col("dice")).alias("rank"), "license", "dice")
    ).alias("closest")
    doc_licenses = (
        _matches(keyed_docs, templates, threshold)
        .groupBy("doc", "passage")
        .agg(best_match)
        .filter("closest.license IS NOT NULL")
        .groupBy("doc")
        .agg(
            F.min("closest").alias("closest"),
            F.sort_array(F.collect_set("closest.license")).alias("licenses"),
        )
    )
    return lookup_join(
        keyed_docs.select("doc"), materialize(doc_licenses), "doc", "left"
    ).select(
        "doc.doc_id",
        "closest.license",
        "closest.dice",
        F.coalesce("licenses", F.array()).alias("licenses"),
    )


def _matches(docs: DataFrame, templates: DataFrame, threshold: float) -> DataFrame:
    """Return ``(doc, passage, license, dice)`` for each passage-template pair that meets the threshold."""
    index = materialize(_build_template_index(templates, threshold))
    # Safe to collect: bands grow geometrically, so there are about a hundred at most.
    bands = [band for (band,) in index.select("band").distinct().collect()]
    bigrams = (
        _bigram_sets(_extract_passages(docs), "doc")
        .withColumn("band", _size_band(F.col("size")))
        .filter(F.col("band").isin(bands))
        .select("doc", "passage", "size", "band", F.explode("bigrams").alias("bigram"))
    )

    def compute_dice(overlap: Column) -> Column:
        return 2 * overlap / (F.col("size") + F.col("template_size"))

    return (
        lookup_join(bigrams, index, ["band", "bigram"])
        .filter(compute_dice(F.least("size", "template_size")) >= threshold)
        .groupBy("doc", "passage", "size", "license", "template", "template_size")
        .agg(F.count_distinct("bigram").alias("shared"))
        .select(
            "doc", "passage", "license", compute_dice(F.col("shared")).alias("dice")
        )
        .filter(F.col("dice") >= threshold)
    )


def _build_template_index(templates: DataFrame, threshold: float) -> DataFrame:
    """Index each template's bigrams under every size ``band`` in which a passage could meet the threshold."""
    distinct_templates = templates.select(
        "license", _normalise_text("text").alias("text")
    ).distinct()
    size = F.col("size")
    max_size_ratio = (2 - threshold) / threshold
    bands = F.sequence(
        _size_band(F.floor(size / max_size_ratio)),
        _size_band(F.ceil(size * max_size_ratio)),
    )
    return (
        _bigram_sets(distinct_templates, "license")
        .withColumn("band", F.explode(bands))
        .selectExpr(
            "license",
            "passage AS template",
            "size AS template_size",
            "band",
            "explode(bigrams) AS bigram",
        )
    )


def _size_band(size: Column) -> Column:
    return F.floor(_BANDS_PER_DOUBLING * F.log2(size + 1))


def _extract_passages(docs: DataFrame) -> DataFrame:
    """Return ``(doc, text)`` for the distinct normalised passages of each document."""
    text = F.col("text")
    comments = F.transform(
        F.regexp_extract_all(null_to_empty(text), F.lit(_COMMENT), 0), _normalise_text
    )
    passages = F.array_distinct(
        F.concat(
            F.split(text, "\n"), F.split(text, "\n ?\n"), "comments", F.array(text)
        )
    )
    normalised = docs.select(
        "doc",
        comments.alias("comments"),
        _prevent_inlining(_normalise_text(text), "text"),
    )
    return normalised.select("doc", F.explode(passages).alias("text"))


def _normalise_text(text: Column | str) -> Column:
    """Lower-case the text and collapse separators to one space, keeping line breaks. Single spaces need no replacement."""
    return F.regexp_replace(
        F.lower(null_to_empty(text)), r"[^\p{L}\p{N}\n]{2,}|[^\p{L}\p{N}\n ]", " "
    )


def _bigram_sets(passages: DataFrame, key_col: str) -> DataFrame:
    """Return ``(<key_col>, passage, size, bigrams)`` with the distinct bigram hashes of each normalised ``text``."""
    words = F.array_remove(F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " "), "")
    n_bigrams = F.greatest(F.size("words") - 1, F.lit(0))
    bigrams = F.zip_with(
        F.slice("words", 1, n_bigrams),
        F.slice("words", 2, n_bigrams),
        lambda a, b: F.xxhash64(a, b),
    )
    return (
        passages.select(
            key_col,
            F.xxhash64("text").alias("passage"),
            _prevent_inlining(words, "words"),
        )
        .select(
            key_col, "passage", _prevent_inlining(F.array_distinct(bigrams), "bigrams")
        )
        .select(key_col, "passage", F.size("bigrams").alias("size"), "bigrams")
    )


def _prevent_inlining(expr: Column, name: str) -> Column:
    """Wrap an expensive expression so that the optimizer does not inline it into downstream filters."""
    return F.explode(F.array(expr)).alias(name)
