"""Word shingle sets, stored as sorted 64-bit hashes. Hash order defines the global shingle ordering."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from phenoloom.llm.words import EncodedWords, as_bytes, split_words

BITMAP_BITS = 8192

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    Texts are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = word_hashes(words)
    ngrams = ngram_hashes(hashes, width)
    return [
        (
            _sorted_unique(ngrams[start : end - width + 1])
            if end - start >= width
            else ngram_hashes(hashes[start:end], max(1, end - start))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference
    (Sandes et al., 2017).
    """
    return np.packbits(
        np.bincount(shingles % BITMAP_BITS, minlength=BITMAP_BITS) & 1
    ).tobytes()


def word_hashes(words: EncodedWords) -> np.ndarray:
    """Return the hash of every word in the texts, in order."""
    return np.fromiter(map(xxh3_64_intdigest, as_bytes(words.distinct)), np.uint64)[
        words.codes
    ]


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into one hash per n-gram of ``width`` words."""
    ngrams = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for position in range(width):
        ngrams += hashes[position : position + len(ngrams)]
        ngrams *= _MULTIPLIER
        ngrams ^= ngrams >> np.uint64(32)
    return ngrams.view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[
        np.concatenate(([True], sorted_values[1:] != sorted_values[:-1]))
    ]
