"""Encode texts as token IDs using the ``tokenizers`` library."""

import json
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from phenoloom.llm.words import WordCache, as_bytes, split_words

TOKEN_TYPE = np.dtype("<u4")

# Printable Latin characters and common punctuation. Any combination of them is already NFC-normalized.
_LATIN = re.compile(r"[!-~\u00a1-\u024f\u2010-\u2027]+")

# Byte-level vocabularies map printable bytes to themselves and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODEPOINT = {
    byte: 0x100 + index for index, byte in enumerate(_NON_PRINTABLE_BYTES)
}


class TextEncoder:
    """Encodes texts as packed ``TOKEN_TYPE`` token IDs, without special tokens or truncation.

    Use ``by_word`` for tokenizers that drop whitespace and never merge across it. Token IDs are then cached
    per word, which gives the same result several times faster.
    """

    def __init__(self, tokenizer_json: str, by_word: bool = False):
        self._tokenizer = _Tokenizer(tokenizer_json)
        self._word_ids = (
            WordCache(self._tokenizer.encode_words, pa.large_binary())
            if by_word
            else None
        )

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if self._word_ids is None:
            decoded = (
                text.decode(errors="replace")
                for text in as_bytes(texts.cast(pa.large_binary()))
            )
            return list(map(self._tokenizer.encode, decoded))
        words = split_words(texts)
        ids = self._word_ids(words.distinct).take(words.codes)
        return as_bytes(
            pc.binary_join(
                pa.LargeListArray.from_arrays(words.bounds, ids),
                pa.scalar(b"", ids.type),
            )
        )


class _Tokenizer:
    """Tokenizer wrapper with a fast path that passes simple words directly to the model.

    The full pipeline spends most of its time computing offsets, which are not needed here.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pattern = _get_pretokenizer_pattern(config)
        self._pieces = pattern and regex.compile(pattern)
        added_token_patterns = (
            re.escape(token["content"].lower()) for token in config["added_tokens"]
        )
        self._added_tokens = re.compile("|".join(added_token_patterns))
        self._whole = Tokenizer.from_str(tokenizer_json)
        self._whole.no_truncation()
        self._whole.no_padding()
        self._model = self._whole.model

    def encode(self, text: str) -> bytes:
        """Encode arbitrary text as packed token IDs using the full tokenizer pipeline."""
        return _pack_token_ids(
            self._whole.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """Return the packed token IDs of each word. Words must not contain ASCII whitespace."""
        return [self._encode_word(word.decode(errors="replace")) for word in words]

    def _encode_word(self, word: str) -> bytes:
        lowercased = word.lower()
        if not (self._pieces and _LATIN.fullmatch(word)) or any(
            self._added_tokens.findall(lowercased)
        ):
            return self.encode(word)
        pieces = self._pieces.findall(lowercased)
        if not lowercased.isascii():
            pieces = [
                piece.encode().decode("latin-1").translate(_BYTE_TO_CODEPOINT)
                for piece in pieces
            ]
        return _pack_token_ids(
            [token.id for piece in pieces for token in self._model.tokenize(piece)]
        )


def _get_pretokenizer_pattern(config: dict) -> str | None:
    """Return the pre-tokenizer regex, or ``None`` if the tokenizer does not support the fast path.

    The fast path requires that preprocessing only lowercases a Latin word and byte-encodes the regex matches.
    """
    collapse_spaces = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    if (config["normalizer"] or {}).get("normalizers") != [
        {"type": "NFC"},
        collapse_spaces,
        {"type": "Lowercase"},
    ]:
        return None
    match (config["pre_tokenizer"] or {}).get("pretokenizers"):
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    return None


def _pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
