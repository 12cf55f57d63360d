"""Train Zstandard dictionaries for toxic and ordinary text, and measure compressed window sizes.

A window is a single word. Labels apply to whole documents, but nearly all words in a toxic document are
ordinary, so dictionaries trained on whole documents are very similar. The toxic dictionary is therefore trained
on the windows that distinguish toxic documents, and the ordinary dictionary on the remaining windows.
"""

from collections.abc import Sequence
from itertools import pairwise
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from phenoloom.llm.shingles import shingle_sets
from phenoloom.llm.words import as_bytes, split_alphanumeric_words

DICTIONARY_BYTES = 512 << 10

# Sentinel bytes that never occur in words. They anchor matches at word boundaries and pad short words to a
# matchable length.
_OPENING = b"\x01\x02\x03"
_CLOSING = b"\x04\x05\x06\x07\x08\x0e\x0f\x10"

# Stem lengths in bytes, used to aggregate counts across inflected forms. The last value covers the whole word.
_STEM_BYTES = (*range(4, 13), 1 << 30)
# Minimum lift (toxic vs. ordinary frequency) and log-likelihood ratio against chance for a discriminative stem.
_MIN_LIFT = 30
_MIN_EVIDENCE = log(1e5)

_MIN_TRAINING_SAMPLES = 256


class CompressionDictionaries(NamedTuple):
    """Both dictionaries, and the minimum compressed size the toxic dictionary achieves on its training windows."""

    toxic: bytes
    ordinary: bytes
    best_size: int


class WindowSizer:
    """Computes the compressed size of individual windows using a dictionary."""

    def __init__(self, dictionary: bytes):
        # Only the optimal parser reliably finds the longest match when all entries share a prefix.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTOPT,
            window_log=21,
            hash_log=20,
            chain_log=21,
            search_log=5,
            min_match=4,
            target_length=64,
        )
        zstd_dict = zstandard.ZstdCompressionDict(dictionary)
        zstd_dict.precompute_compress(compression_params=params)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=zstd_dict, compression_params=params
        )

    def __call__(self, window: bytes) -> int:
        return len(self._compressor.compress(_frame_window(window)))


def train_dictionaries(
    texts: pa.Array, is_toxic: np.ndarray
) -> CompressionDictionaries:
    """Train both dictionaries on a sample of labelled texts, after removing near-duplicates."""
    unique_indices = _deduplicate_by_min_shingle(texts)
    words = split_alphanumeric_words(texts.take(unique_indices))
    windows = as_bytes(words.distinct)
    doc_counts = np.zeros((2, len(windows)))
    for label, (start, end) in zip(
        is_toxic[unique_indices], pairwise(words.bounds), strict=True
    ):
        doc_counts[int(label), words.codes[start:end]] += 1
    ordinary_counts, toxic_counts = doc_counts
    toxic_mask = _has_discriminative_stem(windows, toxic_counts, ordinary_counts) & (
        toxic_counts > ordinary_counts
    )

    def sort_by_frequency(counts: np.ndarray) -> list[bytes]:
        return [
            windows[index]
            for index in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        ] or [b""]

    toxic_windows = sort_by_frequency(toxic_counts * toxic_mask)
    toxic_dict = _train_dictionary(toxic_windows)
    ordinary_dict = _train_dictionary(sort_by_frequency(ordinary_counts * ~toxic_mask))
    return CompressionDictionaries(
        toxic_dict, ordinary_dict, min(map(WindowSizer(toxic_dict), toxic_windows))
    )


def _deduplicate_by_min_shingle(texts: pa.Array) -> np.ndarray:
    """Return the index of the first text for each minimum shingle hash, which near-duplicates almost always share."""
    min_hashes = [
        shingles[0] if len(shingles) else 0 for shingles in shingle_sets(texts, width=4)
    ]
    return np.sort(np.unique(np.array(min_hashes, np.int64), return_index=True)[1])


def _has_discriminative_stem(
    words: list[bytes], toxic_counts: np.ndarray, ordinary_counts: np.ndarray
) -> np.ndarray:
    is_discriminative = np.zeros(len(words), bool)
    if not (toxic_counts.any() and ordinary_counts.any()):
        return is_discriminative
    toxic_prior = toxic_counts.sum() / (toxic_counts.sum() + ordinary_counts.sum())
    terminated_words = pa.array([word + b" " for word in words], pa.large_binary())
    for length in _STEM_BYTES:
        stems = (
            pc.binary_slice(terminated_words, 0, length)
            .dictionary_encode()
            .indices.to_numpy()
        )
        toxic = np.bincount(stems, toxic_counts)
        ordinary = np.bincount(stems, ordinary_counts)
        toxic_lift = toxic / ((toxic + ordinary) * toxic_prior)
        ordinary_lift = ordinary / ((toxic + ordinary) * (1 - toxic_prior))
        llr = toxic * np.log(toxic_lift + (toxic == 0)) + ordinary * np.log(
            ordinary_lift + (ordinary == 0)
        )
        is_discriminative |= (
            (llr > _MIN_EVIDENCE) & (toxic_lift >= _MIN_LIFT * ordinary_lift)
        )[stems]
    return is_discriminative


def _train_dictionary(windows: Sequence[bytes]) -> bytes:
    """Train a dictionary on as many of the leading windows as will fit.

    Samples are repeated because the trainer retains recurring content.
    """
    samples = [_frame_window(window) for window in windows[: DICTIONARY_BYTES // 16]]
    samples *= max(2, _MIN_TRAINING_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=1024, d=8, level=13, split_point=1.0
    ).as_bytes()


def _frame_window(window: bytes) -> bytes:
    return _OPENING + window + _CLOSING
