"""Batch text encoding using a ``tokenizers`` definition file."""

from __future__ import annotations

import json
import re
import string
from array import array
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from scoreflow.llm.texts import (
    Words,
    lengths_to_bounds,
    byte_lookup_table,
    to_flat_bytes,
)

# Pipeline of a lowercasing BPE tokenizer that drops whitespace and splits after each run of letters.
_WORD_BPE_STEPS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
_SPECIAL_TOKEN_PATTERN = re.compile(r"<\|[a-z]+\|>")
_LATIN_WORD_PATTERN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_ASCII_LETTERS = byte_lookup_table(string.ascii_letters.encode())


class TextEncoder:
    """Encodes whole texts as token ids, without special tokens, truncation or padding."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text."""
        ids = [self._ids(text) for text in texts.to_pylist()]
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_bounds(
            [len(token_ids) for token_ids in ids]
        )


class WordEncoder(TextEncoder):
    """Produces the same ids as :class:`TextEncoder` several times faster. Requires ``_WORD_BPE_STEPS``.

    Such a tokenizer never merges across whitespace or between a letter and a following non-letter.
    Texts are split at those boundaries, and the ids of up to ``max_pieces`` distinct pieces are cached.
    """

    def __init__(self, definition: str, max_pieces: int = 690_000) -> None:
        super().__init__(definition)
        self._known: dict[bytes, bytes] = {}
        self._max_pieces = max_pieces
        letters = filter(_LATIN_WORD_PATTERN.fullmatch, map(chr, range(256)))
        self._as_model_sees = {
            ord(letter): self._prepared(letter) for letter in letters
        }

    def _prepared(self, letter: str) -> str:
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(
            self._tokenizer.normalizer.normalize_str(letter)
        )[0][0]

    def _piece_ids(self, pieces: list[bytes]) -> pa.Array:
        """Return each piece's token ids as bytes.

        Latin words use a per-letter translation table instead of the normalizer and pre-tokenizer.
        """
        if len(self._known) + len(pieces) > self._max_pieces:
            # Evict the newest entries first, since frequent pieces tend to be cached early.
            while len(self._known) > self._max_pieces * 3 // 4:
                self._known.popitem()
        piece_ids = list(map(self._known.get, pieces))
        tokenize = self._tokenizer.model.tokenize
        for index in [index for index, ids in enumerate(piece_ids) if ids is None]:
            text = pieces[index].decode()
            if _LATIN_WORD_PATTERN.fullmatch(text):
                ids = [
                    token.id for token in tokenize(text.translate(self._as_model_sees))
                ]
            else:
                ids = self._ids(text)
            piece_ids[index] = self._known[pieces[index]] = array("I", ids).tobytes()
        return pa.array(piece_ids, pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_bounds = to_flat_bytes(texts)
        symbol_offsets = (
            np.flatnonzero(data[2:] - np.uint8(ord("!")) <= ord("@") - ord("!")) + 2
        )
        # 0xC3 is the UTF-8 lead byte for U+00C0 to U+00FF, which are all letters except U+00D7 and U+00F7.
        follows_letter = _ASCII_LETTERS[data[symbol_offsets - 1]] | (
            data[symbol_offsets - 2] == 0xC3
        ) & (data[symbol_offsets - 1] | 0x20 != 0xB7)
        pieces = Words.split(
            data, np.concatenate([text_bounds, symbol_offsets[follows_letter]])
        )
        indices, distinct_pieces = pieces.encoded()
        id_bytes, byte_offsets = to_flat_bytes(
            self._piece_ids(
                distinct_pieces.to_numpy(zero_copy_only=False).tolist()
            ).take(indices)
        )
        return (
            id_bytes.view(np.uint32),
            byte_offsets[pieces.bounds[: len(text_bounds)]] // 4,
        )


def create_text_encoder(definition: str) -> TextEncoder:
    """Create the fastest encoder that exactly reproduces the tokenizer in the JSON ``definition``."""
    config = json.loads(definition)
    supports_word_encoding = (
        all(config.get(name) == step for name, step in _WORD_BPE_STEPS.items())
        and all(
            _SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            and not token["single_word"]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )
    return (
        WordEncoder(definition) if supports_word_encoding else TextEncoder(definition)
    )
