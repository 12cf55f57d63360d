"""Tokenize and dictionary-encode batches of text, so expensive operations run once per distinct word."""

from collections import deque
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Table for bytes.translate: lowercases A-Z and replaces non-alphanumeric ASCII with a space.
LETTERS_AND_DIGITS = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()

_CACHE_PAGES = 32


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. ``codes[bounds[i]:bounds[i + 1]]`` holds text ``i``'s indices into ``distinct``."""

    distinct: pa.LargeBinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text, given one integer per distinct word."""
        return np.diff(lengths_to_offsets(values[self.codes])[self.bounds])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def encode_word_lists(word_lists: pa.ListArray) -> EncodedWords:
    """Dictionary-encode texts that are already tokenized."""
    return _dictionary_encode(word_lists.flatten(), word_lists.offsets.to_numpy())


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    word_lists = pc.ascii_split_whitespace(texts)
    tokens = word_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    return _dictionary_encode(
        tokens.filter(is_nonempty),
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def split_alphanumeric_words(texts: pa.Array) -> EncodedWords:
    """Lowercase A-Z and split texts on non-alphanumeric ASCII characters."""
    validity, offsets, data = texts.buffers()
    normalized = pa.py_buffer(data.to_pybytes().translate(LETTERS_AND_DIGITS))
    return split_words(
        pa.Array.from_buffers(
            texts.type, len(texts), [validity, offsets, normalized], offset=texts.offset
        )
    )


def _dictionary_encode(words: pa.Array, bounds: np.ndarray) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.dictionary.cast(pa.large_binary()), encoded.indices.to_numpy(), bounds
    )


def as_bytes(words: pa.LargeBinaryArray) -> list[bytes]:
    """Convert words to a list of ``bytes``. Going through NumPy is much faster than ``to_pylist``."""
    return words.to_numpy(zero_copy_only=False).tolist()


class WordCache:
    """LRU cache of a function's per-word results, which have Arrow type ``kind``.

    Entries are stored in Arrow arrays limited to roughly ``capacity_bytes`` in total, far smaller than a dict. The
    arrays are split into pages, most recently used last, so insertion and eviction never copy the whole cache at once.
    """

    def __init__(
        self,
        compute: Callable[[list[bytes]], Iterable],
        kind: pa.DataType,
        capacity_bytes: int = 32 << 20,
    ):
        self._compute = compute
        self._kind = kind
        self._capacity_bytes = capacity_bytes
        self._pages: deque[pa.RecordBatch] = deque()

    def __call__(self, words: pa.LargeBinaryArray) -> pa.Array:
        """Return the result for each word, computing only cache misses. ``words`` must be distinct."""
        while sum(page.nbytes for page in self._pages) > self._capacity_bytes:
            self._pages.popleft()

        hit_indices, cached_results = self._take_out(words)
        result_indices = np.full(len(words), -1)
        result_indices[hit_indices] = np.arange(len(hit_indices))
        misses = words.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(hit_indices) + np.arange(len(misses))

        computed = pa.array(list(self._compute(as_bytes(misses))), self._kind)
        results = pa.concat_arrays([*cached_results, computed]).take(result_indices)
        self._append(pa.record_batch({"word": words, "result": results}))
        return results

    def _take_out(
        self, words: pa.LargeBinaryArray
    ) -> tuple[np.ndarray, list[pa.Array]]:
        """Remove ``words`` from the cache and return the indices of the hits, with their results in the same order."""
        # Build the hash table on the batch's words, which are far fewer than the cached words.
        match_indices = pc.index_in(
            pa.chunked_array([page["word"] for page in self._pages], words.type), words
        )
        hit_mask = match_indices.is_valid().to_numpy()
        pending_pages, self._pages, results = self._pages, deque(), []
        while pending_pages:
            page = pending_pages.popleft()
            page_hits = hit_mask[: len(page)]
            hit_mask = hit_mask[len(page) :]
            results.append(page["result"].filter(page_hits))
            self._append(page.filter(~page_hits) if page_hits.any() else page)
        return match_indices.drop_null().to_numpy(), results

    def _append(self, page: pa.RecordBatch) -> None:
        """Append a page, merging small adjacent pages to keep the page count low even with small batches."""
        if (
            self._pages
            and self._pages[-1].nbytes + page.nbytes
            <= self._capacity_bytes // _CACHE_PAGES
        ):
            columns = zip(self._pages.pop().columns, page.columns, strict=True)
            page = pa.record_batch(
                list(map(pa.concat_arrays, columns)), schema=page.schema
            )
        self._pages.append(page)
