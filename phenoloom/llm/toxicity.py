"""Toxicity classification based on compression distance.

Each window of a text is compressed with two dictionaries, one trained on toxic text and one on ordinary text.
A window is *flagged* if the toxic dictionary compresses it well, and better than the ordinary one does. Logistic
regression converts the flagged and total window counts into a probability.

The dictionaries are trained on a bounded sample. The flagging thresholds and regression weights are calibrated
on all labelled documents.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phenoloom.llm.batches import map_batches, map_texts, cache_per_worker
from phenoloom.llm.columns import null_to_empty, restore_columns, set_aside
from phenoloom.llm.toxicity_dictionaries import (
    CompressionDictionaries,
    WindowSizer,
    train_dictionaries,
)
from phenoloom.llm.words import WordCache, split_alphanumeric_words
from phenoloom.operators.joins import lookup_join
from phenoloom.sources.scratch import materialize_with_aggregates, scratch_scope

DEFAULT_SAMPLE_BYTES = 8 << 20
DEFAULT_CUTOFF = 0.7

# Keeps the weights finite when the classes are perfectly separable or a class is missing.
_L2_PENALTY = 0.05
_SAMPLING_RANGE = 1 << 40


class Thresholds(NamedTuple):
    """Compressed-size thresholds for flagging a window.

    A window is flagged if its size with the toxic dictionary is at most ``excess`` bytes above that dictionary's
    best size, and at least ``saving`` bytes below its size with the ordinary dictionary.
    """

    excess: int
    saving: int


_THRESHOLD_GRID = [Thresholds(*pair) for pair in product(range(1, 4), range(1, 7))]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier.

    The log-odds of a text are the dot product of ``weights`` and ``(1, log(1 + flagged), log(1 + windows))``.
    """

    dictionaries: CompressionDictionaries
    thresholds: Thresholds
    weights: tuple[float, float, float]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, sample_bytes: int = DEFAULT_SAMPLE_BYTES
) -> ToxicityModel:
    """Fit a model on the labelled documents. ``labels`` has columns ``(doc_id, toxic)``, with ``toxic`` 0 or 1.

    The dictionaries are trained on a random sample of distinct texts, about ``sample_bytes`` per class, excluding
    texts larger than ``sample_bytes // 16``. Null IDs and labels are ignored, and conflicting labels resolve to 1.
    If there are no labels, every text scores 0.5.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) = 1 AS toxic"))
    )
    joined = lookup_join(
        docs.select("doc_id", null_to_empty("text").alias("text")), doc_labels, "doc_id"
    ).drop("doc_id")
    is_toxic = F.col("toxic")
    size = F.octet_length("text")
    with scratch_scope(docs.sparkSession):
        labelled, total_bytes = materialize_with_aggregates(
            joined,
            toxic=F.sum(F.when(is_toxic, size)),
            ordinary=F.sum(F.when(~is_toxic, size)),
        )
        fraction = sample_bytes / F.when(is_toxic, total_bytes["toxic"] or 1).otherwise(
            total_bytes["ordinary"] or 1
        )
        hashed = labelled.withColumn(
            "draw", F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_RANGE))
        )
        sample = hashed.filter(
            (F.col("draw") < fraction * _SAMPLING_RANGE) & (size <= sample_bytes // 16)
        ).distinct()
        return _calibrate(labelled, _train_on_sample(sample))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, windows, flagged, score)`` for every row, including duplicates.

    Each score depends only on the row's text. Null or empty text is scored as having zero windows.
    """
    return _with_scores(docs.select("doc_id", "text"), model, keep_text=False)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the rows that score below ``cutoff``, unchanged and without a shuffle."""
    return restore_columns(
        _with_scores(set_aside(docs), model, keep_text=True).filter(
            F.col("score") < cutoff
        ),
        docs.columns,
    )


def _train_on_sample(sample: DataFrame) -> CompressionDictionaries:
    """Train the dictionaries in a single task to avoid collecting the texts to the driver."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if all_batches := list(batches):
            table = pa.Table.from_batches(all_batches)
            dictionaries = train_dictionaries(
                table["text"].combine_chunks(), table["toxic"].to_numpy()
            )
            yield pa.RecordBatch.from_pylist([dictionaries._asdict()])

    sorted_sample = sample.repartition(1).sortWithinPartitions("draw", "toxic")
    results = map_batches(
        sorted_sample, train_partition, "toxic binary, ordinary binary, best_size long"
    ).collect()
    return (
        CompressionDictionaries(*results[0])
        if results
        else train_dictionaries(pa.array([], pa.string()), np.zeros(0, bool))
    )


def _with_scores(df: DataFrame, model: ToxicityModel, keep_text: bool) -> DataFrame:
    counts = _count_flags(df, model.dictionaries, [model.thresholds], keep_text)
    intercept, flagged_weight, windows_weight = model.weights
    log_odds = (
        intercept
        + flagged_weight * F.log1p("flagged")
        + windows_weight * F.log1p("windows")
    )
    return counts.withColumn("flagged", F.col("flagged")[0]).withColumn(
        "score", 1 / (1 + F.exp(-log_odds))
    )


def _count_flags(
    df: DataFrame,
    dictionaries: CompressionDictionaries,
    candidates: Sequence[Thresholds],
    keep_text: bool = False,
) -> DataFrame:
    """Add each text's total ``windows`` count and its ``flagged`` count for each candidate threshold pair."""
    flagger = cache_per_worker(
        df.sparkSession, lambda: _build_flagger(dictionaries, candidates)
    )

    def count_batch(texts: pa.Array) -> list:
        words = split_alphanumeric_words(texts)
        masks = flagger()(words.distinct).to_numpy()[words.codes]
        hits = np.flatnonzero(masks)
        row_idx = np.searchsorted(words.bounds, hits, side="right") - 1
        flagged_counts = [
            np.bincount(row_idx[masks[hits] & (1 << bit) > 0], minlength=len(texts))
            for bit in range(len(candidates))
        ]
        return [np.diff(words.bounds), list(np.stack(flagged_counts, axis=1))]

    return map_texts(df, count_batch, "windows long, flagged array<long>", keep_text)


def _build_flagger(
    dictionaries: CompressionDictionaries, candidates: Sequence[Thresholds]
) -> WordCache:
    """Build a cache that maps each window to a bitmask of the candidate thresholds that flag it."""
    toxic_sizer = WindowSizer(dictionaries.toxic)
    ordinary_sizer = WindowSizer(dictionaries.ordinary)
    max_excess = max(candidate.excess for candidate in candidates)

    def compute_mask(window: bytes) -> int:
        toxic_size = toxic_sizer(window)
        excess = toxic_size - dictionaries.best_size
        if excess > max_excess:
            return 0
        saving = ordinary_sizer(window) - toxic_size
        return sum(
            (excess <= limit.excess and saving >= limit.saving) << bit
            for bit, limit in enumerate(candidates)
        )

    return WordCache(lambda windows: map(compute_mask, windows), pa.int32())


def _calibrate(
    labelled: DataFrame, dictionaries: CompressionDictionaries
) -> ToxicityModel:
    """Grid-search the thresholds, fitting a logistic regression for each pair, and return the lowest-loss model.

    Counts are binned on a log scale to keep the number of bins small.
    """

    def bin_log_scale(col_name: str) -> Column:
        return F.round(F.log1p(col_name), 1).alias(col_name)

    bins = (
        _count_flags(labelled, dictionaries, _THRESHOLD_GRID)
        .select(
            "toxic", "windows", F.posexplode("flagged").alias("candidate", "flagged")
        )
        .groupBy(
            "candidate", bin_log_scale("flagged"), bin_log_scale("windows"), "toxic"
        )
        .count()
    )
    histogram = np.array(sorted(map(tuple, bins.collect())), float).reshape(-1, 5)
    fits = [
        _fit_logistic_regression(*histogram[histogram[:, 0] == i, 1:].T)
        for i in range(len(_THRESHOLD_GRID))
    ]
    (_, weights), thresholds = min(zip(fits, _THRESHOLD_GRID, strict=True))
    return ToxicityModel(dictionaries, thresholds, weights)


def _fit_logistic_regression(
    log_flagged: np.ndarray,
    log_windows: np.ndarray,
    labels: np.ndarray,
    counts: np.ndarray,
) -> tuple[float, tuple[float, float, float]]:
    """Minimize the L2-regularized logistic loss by Newton's method with step halving. Return ``(loss, weights)``."""
    features = np.column_stack([np.ones(len(counts)), log_flagged, log_windows])

    def loss(weights: np.ndarray) -> float:
        return float(
            counts @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights))
            + _L2_PENALTY / 2 * weights @ weights
        )

    weights = np.zeros(3)
    for _ in range(30):
        probabilities = np.exp(-np.logaddexp(0, -features @ weights))
        gradient = (
            features.T @ (counts * (probabilities - labels)) + _L2_PENALTY * weights
        )
        hessian = features.T * (
            counts * probabilities * (1 - probabilities)
        ) @ features + _L2_PENALTY * np.eye(3)
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return loss(weights), tuple(weights.tolist())
