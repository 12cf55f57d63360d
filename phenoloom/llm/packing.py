"""Harmonic bin packing of tokenized documents into training sequences (Lee and Lee, JACM 1985).

A piece longer than ``capacity / (k + 1)`` and no longer than ``capacity / k`` is in size class ``k``, and a
sequence of that class holds exactly ``k`` pieces. Each partition is therefore packed independently, with one open
sequence per class, and no tokens are shuffled.

Packing whole documents would leave up to half of such a sequence empty, so a document that underfills its slot is
first split into as few pieces as possible that fill their slots well.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from phenoloom.llm.batches import (
    rows_to_batches,
    map_batches,
    cache_per_worker,
    iter_text_chunks,
)
from phenoloom.llm.tokenizing import TOKEN_TYPE, TextEncoder

_PACKED_PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    ]
    + [("token_ids", pa.binary())]
)
_SEQUENCES_PER_PARTITION = 1 << 32


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: memoryview

    def cut(self, length: int) -> tuple[Self, Self]:
        """Split the piece into its first ``length`` tokens and the remainder."""
        head = Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length])
        return head, Piece(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs a stream of documents into sequences of at most ``capacity`` tokens.

    Pieces too short for the first ``classes`` size classes are packed next-fit, in arrival order. ``slack`` is the
    fraction of its slot that a piece may leave empty: higher values mean fewer splits and more padding.
    """

    capacity: int = 2048
    classes: int = 32
    slack: float = 0.02

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 1:
            raise ValueError("capacity and classes must be positive")

    def sequences(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield packed sequences. Bins still open at the end are repacked, leaving at most one of them partly filled."""
        open_bins: dict[int, list[Piece]] = defaultdict(list)
        short_pieces: list[Piece] = []
        free_space = self.capacity
        for document in documents:
            for piece in self._pieces(document):
                size_class = self.capacity // len(piece.ids)
                if size_class <= self.classes:
                    open_bins[size_class].append(piece)
                    if len(open_bins[size_class]) == size_class:
                        yield open_bins.pop(size_class)
                    continue
                if len(piece.ids) > free_space:
                    yield short_pieces
                    short_pieces, free_space = [], self.capacity
                short_pieces.append(piece)
                free_space -= len(piece.ids)
        yield from self._pour(
            piece for pieces in (*open_bins.values(), short_pieces) for piece in pieces
        )

    def _pieces(self, document: Piece) -> Iterator[Piece]:
        n_full_sequences, remainder = divmod(len(document.ids), self.capacity)
        for length in (self.capacity,) * n_full_sequences + self._cuts[remainder]:
            piece, document = document.cut(length)
            yield piece

    @cached_property
    def _cuts(self) -> list[tuple[int, ...]]:
        """Split each length below the capacity into the fewest well-fitting parts, maximizing the shortest on ties."""
        slot_sizes = sorted(
            {self.capacity // size_class for size_class in range(1, self.classes + 2)}
            - {0}
        )
        splits: list[tuple[int, ...]] = [()]
        for length in range(1, self.capacity):
            size_class = self.capacity // length
            if size_class > self.classes or length >= (1 - self.slack) * (
                self.capacity // size_class
            ):
                splits.append((length,))
                continue
            candidates = [
                (slot_size, *splits[length - slot_size])
                for slot_size in slot_sizes
                if slot_size < length
            ]
            splits.append(
                min(
                    candidates,
                    key=lambda parts: (len(parts), -min(parts)),
                    default=(length,),
                )
            )
        return splits

    def _pour(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        sequence, free_space = [], self.capacity
        for remainder in pieces:
            while len(remainder.ids):
                piece, remainder = remainder.cut(free_space)
                sequence.append(piece)
                free_space -= len(piece.ids)
                if not free_space:
                    yield sequence
                    sequence, free_space = [], self.capacity
        if sequence:
            yield sequence


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    packer: HarmonicPacker = HarmonicPacker(),
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns ``(doc_id, start, length, doc_tokens, sequence_id, offset, token_ids)`` for every piece.

    ``eos_id`` is appended to each document, so a null or empty text yields one token. Every row is packed,
    including duplicates and rows with a null id. ``token_ids`` holds little-endian unsigned 32-bit integers.
    Sequence ids are unique but not consecutive. They depend on the row order within each partition, so read
    ``docs`` from files if they must be stable across task retries. See :class:`TextEncoder` for ``by_word``.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: TextEncoder(tokenizer_json, by_word)
    )
    eos_bytes = eos_id.to_bytes(TOKEN_TYPE.itemsize, "little")

    def tokenize_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        for chunk, texts in iter_text_chunks(batches):
            for doc_id, encoded in zip(
                chunk["doc_id"].to_pylist(), get_encoder()(texts), strict=True
            ):
                ids = memoryview(encoded + eos_bytes).cast(TOKEN_TYPE.char)
                yield Piece(doc_id, len(ids), 0, ids)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_PARTITION
        rows = _assign_offsets(
            packer.sequences(tokenize_documents(batches)), first_sequence_id
        )
        return rows_to_batches(
            rows, _PACKED_PIECE_SCHEMA, size=lambda row: len(row[-1])
        )

    return map_batches(
        docs.select("doc_id", "text"),
        pack_partition,
        from_arrow_schema(_PACKED_PIECE_SCHEMA),
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return ``(sequence_id, lengths, token_ids)`` with each sequence's piece lengths and tokens padded to ``capacity``."""
    grouped_pieces = pieces.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(F.struct("offset", "length", "token_ids"))).alias(
            "pieces"
        )
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(TOKEN_TYPE.itemsize, "little"))
    padded = F.rpad(token_ids, capacity * TOKEN_TYPE.itemsize, padding)
    return grouped_pieces.select(
        "sequence_id",
        F.col("pieces.length").alias("lengths"),
        padded.alias("token_ids"),
    )


def _assign_offsets(
    sequences: Iterable[list[Piece]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, pieces in enumerate(sequences, first_sequence_id):
        offset = 0
        for doc_id, doc_tokens, start, ids in pieces:
            yield doc_id, start, len(
                ids
            ), doc_tokens, sequence_id, offset, ids.tobytes()
            offset += len(ids)
