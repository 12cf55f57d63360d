"""Compute token counts for a unigram tokenizer without materializing the tokens.

An Aho-Corasick automaton finds the vocabulary pieces in a word. The Viterbi pass then tracks only the best
score and its piece count, so it needs no backpointers or token lists.

Counts match the ``Unigram`` model of the ``tokenizers`` library with the ``Metaspace`` pre-tokenizer.
Scores are summed in double precision, and ties go to the path with the longer final piece.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import inf
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from phenoloom.llm.batches import map_texts, cache_per_worker
from phenoloom.llm.words import WordCache, encode_word_lists

WORD_START = "▁"
# Subtracted from the minimum piece score to get the score of an unknown character.
UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class UnigramVocabulary:
    """The pieces of a unigram model and their scores.

    With ``byte_fallback``, an out-of-vocabulary character counts as one token per UTF-8 byte.
    Otherwise, consecutive out-of-vocabulary characters count as a single token.
    """

    scores: Mapping[str, float]
    byte_fallback: bool = False

    def __post_init__(self) -> None:
        if not self.scores:
            raise ValueError("a vocabulary needs at least one piece")

    @classmethod
    def from_sentencepiece(cls, model_file: str) -> Self:
        """Load the non-special pieces of a SentencePiece model. Control and byte pieces never match text."""
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        regular_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in regular_ids
        }
        return cls(scores, byte_fallback=any(map(model.is_byte, ids)))


class PieceCounter:
    """Counts the pieces in the highest-scoring segmentation of a word."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._byte_fallback = vocabulary.byte_fallback
        self._unknown_score = min(vocabulary.scores.values()) - UNKNOWN_PENALTY
        self._alphabet = frozenset(
            piece for piece in vocabulary.scores if len(piece) == 1
        )
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.scores.items():
            self._pieces.add_word(piece, (len(piece), score, True))
        self._pieces.make_automaton()

    def count(self, word: str) -> int:
        """Return the token count of a word that already includes its ``WORD_START`` prefix."""
        # Matches are ordered by end position, then by descending length, so ties keep the first (longest) piece.
        matches = self._pieces.iter(word)
        if not self._alphabet.issuperset(word):
            unknown_piece = (1, self._unknown_score, False)
            unknown_matches = [
                (index, unknown_piece)
                for index, char in enumerate(word)
                if char not in self._alphabet
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        best_scores = [0.0] + [-inf] * len(word)
        counts = [0] * len(best_scores)
        ends_known = [True] * len(best_scores)
        for index, (length, score, is_known) in matches:
            end = index + 1
            start = end - length
            candidate_score = best_scores[start] + score
            if candidate_score > best_scores[end]:
                best_scores[end], ends_known[end] = candidate_score, is_known
                counts[end] = counts[start] + (
                    1
                    if is_known
                    else self._unknown_tokens(word[index], ends_known[start])
                )
        return counts[-1]

    def count_each(self, words: list[bytes]) -> list[int]:
        """Return the token count of each word, treating it as preceded by a space."""
        return [
            self.count(WORD_START + word.decode(errors="replace")) for word in words
        ]

    def _unknown_tokens(self, char: str, starts_unknown_run: bool) -> int:
        return len(char.encode()) if self._byte_fallback else int(starts_unknown_run)


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Return ``(doc_id, n_tokens)`` for every row, including duplicates, without a shuffle.

    Null or empty text has zero tokens.
    """
    counter = cache_per_worker(
        docs.sparkSession,
        lambda: WordCache(PieceCounter(vocabulary).count_each, pa.int64()),
    )

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        normalized = pc.replace_substring(texts, WORD_START, " ")
        words = encode_word_lists(pc.split_pattern(normalized, " "))
        counts = counter()(words.distinct).to_numpy()
        # A leading space or empty text splits into an empty first word. Exclude it to match the tokenizer.
        first_words = words.codes[words.bounds[:-1]]
        is_empty = pc.binary_length(words.distinct.take(first_words)).to_numpy() == 0
        return [words.totals(counts) - counts[first_words] * is_empty]

    return map_texts(docs.select("doc_id", "text"), count_batch, "n_tokens long")
