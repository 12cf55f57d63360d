"""A Bloom filter over benchmark windows (word n-grams) that rules out most documents in a single pass.

The filter uses a few bytes per window, compared with hundreds for an automaton, so one filter can cover many
automata. It has no false negatives. An undersized filter only increases the false positive rate.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from phenoloom.llm.batches import map_texts
from phenoloom.llm.shingles import ngram_hashes, word_hashes
from phenoloom.llm.words import split_alphanumeric_words

# Each odd multiplier defines a hash function that maps a window to one bit position.
_HASH_MULTIPLIERS = [np.uint64(xxh3_64_intdigest(b"", seed) | 1) for seed in range(6)]


class WindowBloomFilter(NamedTuple):
    """A bit array stored in a power-of-two number of 64-bit ``cells``, with the ``widths`` of the indexed windows."""

    cells: np.ndarray
    widths: list[int]

    def suspects(self, texts: pa.Array) -> np.ndarray:
        """Return a boolean mask of the texts that may contain a benchmark window."""
        words = split_alphanumeric_words(texts)
        hashes = word_hashes(words)
        is_candidate = np.zeros(len(texts), bool)
        for width in self.widths:
            window_hashes = ngram_hashes(hashes, width)
            starts = np.arange(len(window_hashes))
            for multiplier in _HASH_MULTIPLIERS:
                positions = _bit_positions(
                    window_hashes[starts], multiplier, len(self.cells)
                )
                starts = starts[
                    (self.cells[positions >> 6] >> (positions & 63)) & 1 == 1
                ]
            is_candidate[np.searchsorted(words.bounds, starts, side="right") - 1] = True
        return is_candidate


def find_candidate_texts(
    docs: DataFrame, items: DataFrame, window_size: int, max_bytes: int
) -> DataFrame:
    """Return each distinct ``text`` in ``docs`` that contains a benchmark window, plus some false positives.

    The filter is built with Spark and then broadcast. It is capped at ``max_bytes`` regardless of the item count.
    """
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items, window_size, max_bytes)
    )
    flagged = map_texts(
        docs.select("text"),
        lambda texts: [bloom_filter.value.suspects(texts)],
        "suspect boolean",
        keep_text=True,
    )
    return flagged.filter("suspect").select("text").distinct()


def _build_bloom_filter(
    items: DataFrame, window_size: int, max_bytes: int
) -> WindowBloomFilter:
    cell_count = 1 << (max(1, max_bytes // 8).bit_length() - 1)

    def hash_windows(texts: pa.Array) -> list:
        words = split_alphanumeric_words(texts)
        hashes = word_hashes(words)
        widths = np.clip(np.diff(words.bounds), 0, window_size)
        spans = zip(pairwise(words.bounds), widths, strict=True)
        window_hashes = (
            ngram_hashes(hashes[start:end], max(1, width))
            for (start, end), width in spans
        )
        return [
            widths,
            [
                np.concatenate(
                    [
                        _bit_positions(item_hashes, multiplier, cell_count)
                        for multiplier in _HASH_MULTIPLIERS
                    ]
                )
                for item_hashes in window_hashes
            ],
        ]

    hashed_items = map_texts(
        items.select(F.col("text").cast("string")),
        hash_windows,
        "width long, places array<long>",
    )
    nonzero_cells = (
        hashed_items.select(F.explode("places").alias("place"))
        .groupBy(F.shiftright("place", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(place & 63))) AS bits"))
        .toArrow()
    )
    cells = np.zeros(cell_count, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return WindowBloomFilter(
        cells,
        [
            width
            for (width,) in hashed_items.select("width").distinct().collect()
            if width
        ],
    )


def _bit_positions(
    window_hashes: np.ndarray, multiplier: np.uint64, cell_count: int
) -> np.ndarray:
    """Map window hashes to bit positions by multiply-shift hashing, which keeps the high bits of each product."""
    address_bits = (64 * cell_count).bit_length() - 1
    return (
        (window_hashes.view(np.uint64) * multiplier) >> np.uint64(64 - address_bits)
    ).view(np.int64)
