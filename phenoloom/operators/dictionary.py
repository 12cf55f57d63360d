"""The anchor dictionary: distinct rows of ``(phenotype, anchor)``, both compared verbatim."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phenoloom.functions.codes import anchor_form

MAX_PHENOTYPES = 100_000


def collect_phenotype_names(df: DataFrame) -> list[str]:
    """Collect the sorted phenotype names from a dictionary or weight table, for jobs that iterate over them."""
    rows = df.select("phenotype").distinct().limit(MAX_PHENOTYPES + 1).collect()
    if len(rows) > MAX_PHENOTYPES:
        raise ValueError(
            f"more than {MAX_PHENOTYPES} phenotypes; run them in several parts"
        )
    return sorted(row.phenotype for row in rows)


def explode_phenotypes(df: DataFrame) -> Column:
    """Return a generator expression that replicates each input row for every phenotype in ``df``."""
    return F.explode(df.agg(F.collect_set("phenotype")).scalar()).alias("phenotype")


def select_phenotype(dictionary: DataFrame, name: str | None) -> DataFrame:
    """Filter the dictionary by exact phenotype name, or return all entries if ``name`` is ``None``."""
    if name is None:
        return dictionary
    entries = dictionary.filter(F.col("phenotype") == name)
    if entries.isEmpty():
        raise ValueError(
            f"unknown phenotype {name!r}; the dictionary has {collect_phenotype_names(dictionary)}"
        )
    return entries


def anchor_features(dictionary: DataFrame) -> DataFrame:
    """Return ``(phenotype, feature)`` for exact matching, mapping each anchor to the feature of the same name."""
    return dictionary.select("phenotype", F.col("anchor").alias("feature"))


def group_phenotypes_by_anchor(dictionary: DataFrame) -> DataFrame:
    """Return one row per anchor ``feature``, with its sorted phenotypes in ``anchor_of``."""
    phenotypes = F.sort_array(F.collect_set("phenotype")).alias("anchor_of")
    return anchor_features(dictionary).groupBy("feature").agg(phenotypes)


def check_dictionary(dictionary: DataFrame) -> DataFrame:
    """Annotate each entry with data quality indicators that flag likely mistakes."""
    anchor = F.col("anchor")
    normalized_name_window = Window.partitionBy(F.trim(F.lower("phenotype")))
    return dictionary.select(
        "phenotype",
        "anchor",
        anchor_form(anchor).alias("form"),
        F.count("*").over(Window.partitionBy("anchor")).alias("shared_by"),
        (F.lower(anchor) != anchor).alias("has_capitals"),
        (
            F.min("phenotype").over(normalized_name_window)
            != F.max("phenotype").over(normalized_name_window)
        ).alias("name_clash"),
    )


def apply_edits(dictionary: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the latest ``add`` or ``remove`` edit for each ``(phenotype, anchor)``, ignoring other edit kinds."""
    add_remove_edits = edits.filter(F.col("edit_kind").isin("add", "remove"))
    return (
        dictionary.unionByName(add_remove_edits, allowMissingColumns=True)
        .groupBy("phenotype", "anchor")
        .agg(F.max_by(F.col("edit_kind") == "add", "edit_id").alias("kept"))
        .filter("kept IS NOT FALSE")
        .drop("kept")
    )
