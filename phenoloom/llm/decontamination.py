"""Detect and remove benchmark contamination in training documents.

Text is split into words on non-alphanumeric ASCII characters, and ASCII letters are lowercased. Each worker builds
a suffix automaton over the benchmark items' words and streams the documents through it. A word is a *hit* if it
is part of a match of ``window`` consecutive words from an item, or of an entire item shorter than that.

A benchmark that fits in one automaton needs no shuffle. Larger benchmarks are sharded but still require only two
corpus scans: one with the first shard's automaton, and one to prefilter the few candidate texts that must be
checked against the remaining shards.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from phenoloom.llm.batches import (
    rows_to_batch,
    map_batches,
    cache_per_worker,
    iter_text_chunks,
)
from phenoloom.llm.columns import null_to_empty, restore_columns, set_aside
from phenoloom.llm.suffix_automaton import Span, WindowAutomaton, merge_span
from phenoloom.llm.window_screen import find_candidate_texts
from phenoloom.llm.words import LETTERS_AND_DIGITS
from phenoloom.operators.joins import lookup_join
from phenoloom.sources.scratch import materialize, self_cleaning

_MATCH_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "cleaned": pa.binary(),
    }
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Matching thresholds and memory limits for contamination detection.

    ``window`` is the n-gram size in words. A document is contaminated if its fraction of hit words reaches ``coverage``.

    Each automaton indexes about ``shard_bytes`` of items and uses roughly 100 times that much memory. The prefilter
    that selects candidate texts for the remaining shards uses at most ``screen_bytes``, and works best with at least
    one byte per byte of items. Neither size affects the result.
    """

    window: int = 13
    coverage: Fraction = Fraction(1, 20)
    shard_bytes: int = 2 << 20
    screen_bytes: int = 64 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``(doc_id, n_words, n_hit, longest_match, item_ids, spans, contaminated)`` per row, including duplicates.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``spans`` holds the half-open ranges of hit words, and
    ``item_ids`` the distinct matching item ids as sorted strings, with null mapped to empty. ``longest_match`` is the
    length of the longest run of hit words shared with a single item. Texts and items with no words never match.
    """
    scanned = _scan_all_shards(
        docs.select("doc_id", "text"), benchmark, limits, keep_text=False
    )
    return scanned.drop("cleaned").withColumn("contaminated", _is_contaminated(limits))


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop contaminated documents and replace each hit span in the remaining ones with a newline.

    Documents with no hits are unchanged, including null, empty and duplicate ones. If there is an ``n_chars``
    column, it is recomputed for modified texts.
    """
    retained_docs = _scan_all_shards(
        set_aside(docs), benchmark, limits, keep_text=True
    ).where(~_is_contaminated(limits))
    cleaned_text = F.col("cleaned").cast("string")
    if "n_chars" in docs.columns:
        n_chars = F.coalesce(
            F.length(cleaned_text).cast(docs.schema["n_chars"].dataType),
            "others.n_chars",
        )
        retained_docs = retained_docs.withColumn(
            "others", F.col("others").withField("n_chars", n_chars)
        )
    return restore_columns(
        retained_docs.withColumn("text", F.coalesce(cleaned_text, "text")), docs.columns
    )


def _is_contaminated(limits: ContaminationConfig) -> Column:
    meets_threshold = (
        F.col("n_hit") * limits.coverage.denominator
        >= F.col("n_words") * limits.coverage.numerator
    )
    return (F.col("n_hit") > 0) & meets_threshold


def _scan_all_shards(
    rows: DataFrame, benchmark: DataFrame, limits: ContaminationConfig, keep_text: bool
) -> DataFrame:
    """Scan against every benchmark shard. Shard 0 runs last and merges in the other shards' hits for each text."""
    items = benchmark.select(
        null_to_empty(F.col("item_id").cast("string")).alias("item_id"),
        null_to_empty("text").cast("binary").alias("text"),
    ).distinct()
    (total_bytes,) = items.agg(
        F.sum(F.octet_length("item_id") + F.octet_length("text"))
    ).first()
    shard_count = ceil((total_bytes or 1) / limits.shard_bytes)
    sharded_items = items.withColumn(
        "shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(shard_count))
    )
    if shard_count > 1:
        sharded_items = materialize(sharded_items)
        prior_hits = _scan_remaining_shards(rows, sharded_items, shard_count, limits)
        rows = lookup_join(
            rows.withColumn("digest", _digest()), prior_hits, "digest", "left"
        ).drop("digest")
    return _scan_shard(rows, sharded_items.where("shard = 0"), limits.window, keep_text)


@self_cleaning
def _scan_remaining_shards(
    rows: DataFrame, dealt: DataFrame, shard_count: int, limits: ContaminationConfig
) -> DataFrame:
    """Return ``(digest, earlier)``, where ``earlier`` lists a text's hits from each matching shard except shard 0."""
    screen_bytes = min(limits.screen_bytes, 4 * shard_count * limits.shard_bytes)
    candidates = find_candidate_texts(
        rows, dealt.where("shard > 0"), limits.window, screen_bytes
    )
    texts = materialize(candidates.withColumn("digest", _digest()))
    hits = [
        _find_shard_hits(texts, dealt.where(F.col("shard") == shard_id), limits)
        for shard_id in range(1, shard_count)
    ]
    return (
        reduce(DataFrame.union, hits)
        .groupBy("digest")
        .agg(F.collect_list("hits").alias("earlier"))
    )


def _digest() -> Column:
    return F.unhex(F.sha2(null_to_empty("text"), 256))


def _find_shard_hits(
    texts: DataFrame, shard: DataFrame, limits: ContaminationConfig
) -> DataFrame:
    matches = _scan_shard(texts, shard, limits.window, keep_text=False).where(
        "n_hit > 0"
    )
    return materialize(
        matches.select(
            "digest", F.struct("longest_match", "item_ids", "spans").alias("hits")
        )
    )


def _scan_shard(
    rows: DataFrame, shard: DataFrame, window: int, keep_text: bool
) -> DataFrame:
    items = [
        (item_id, bytes(text))
        for item_id, text in shard.select("item_id", "text").collect()
    ]
    get_automaton = cache_per_worker(
        rows.sparkSession,
        lambda: WindowAutomaton(
            [(item_id, _tokenize(text)) for item_id, text in items], window
        ),
    )
    passthrough_schema = (
        rows.drop("earlier").schema
        if keep_text
        else rows.drop("earlier", "text").schema
    )

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_text_chunks(batches):
            prior_hits = (
                chunk["earlier"].to_pylist()
                if "earlier" in chunk.schema.names
                else [None] * len(chunk)
            )
            text_hit_pairs = zip(
                texts.cast(pa.large_binary()).to_pylist(), prior_hits, strict=True
            )
            matches = rows_to_batch(
                [
                    _match_text(get_automaton(), text, hits or [])
                    for text, hits in text_hit_pairs
                ],
                _MATCH_SCHEMA,
            )
            yield pa.record_batch(
                chunk.select(passthrough_schema.names).columns + matches.columns,
                passthrough_schema.names + _MATCH_SCHEMA.names,
            )

    return map_batches(
        rows,
        scan_partition,
        StructType([*passthrough_schema, *from_arrow_schema(_MATCH_SCHEMA)]),
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(LETTERS_AND_DIGITS).split()


def _match_text(
    automaton: WindowAutomaton, text: bytes, prior_hits: list[dict]
) -> tuple:
    words = _tokenize(text)
    ranges, item_ids, longest_match = automaton.scan(words)
    for hits in prior_hits:
        ranges += [(span["start"], span["end"]) for span in hits["spans"]]
        item_ids.update(hits["item_ids"])
        longest_match = max(longest_match, hits["longest_match"])
    if not ranges:
        return len(words), 0, 0, [], [], None
    spans: list[Span] = []
    for start, end in sorted(ranges, key=lambda span: span[1]):
        merge_span(spans, start, end)
    return (
        len(words),
        sum(end - start for start, end in spans),
        longest_match,
        sorted(item_ids),
        spans,
        _remove_spans(text, spans),
    )


def _remove_spans(text: bytes, spans: list[Span]) -> bytes:
    word_offsets = [
        word.span()
        for word in re.finditer(rb"[^ ]+", text.translate(LETTERS_AND_DIGITS))
    ]
    keep_starts = [0, *(word_offsets[end - 1][1] for _, end in spans)]
    keep_ends = [*(word_offsets[start][0] for start, _ in spans), len(text)]
    return b"\n".join(
        text[start:end] for start, end in zip(keep_starts, keep_ends, strict=True)
    )
