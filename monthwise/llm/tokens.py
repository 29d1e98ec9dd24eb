"""Encode text as token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from monthwise.llm.arrays import (
    to_python_list,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from monthwise.llm.words import UnitCache, is_space, lower_case

# Preprocessing config of a tokenizer that lowercases, drops whitespace and encodes each word independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_WORDS_PER_CALL = 64


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """A caching encoder that produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Broadcast the encoder so that the file is read only on the driver and each worker keeps a single word cache.
    Falls back to encoding whole texts if the tokenizer is not known to encode words independently.
    """

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        self._special = [token["content"].encode() for token in config["added_tokens"]]
        self.vocabulary_size = len(config["model"]["vocab"]) + len(self._special)
        self._is_wordwise = (
            (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (config["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and not _find_word_boundaries(
                np.frombuffer(b"".join(self._special), np.uint8)
            ).any()
        )

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets."""
        data, offsets = unpack_binary(texts)
        if not self._is_wordwise:
            return self._cache.encode(data, offsets, np.False_)
        # Lowercasing early reduces the number of distinct words, but special tokens are matched on the original text.
        lowercased = lower_case(data)
        if not any(token.lower() in lowercased.tobytes() for token in self._special):
            # Preserve case before a combining accent (lead byte CC or CD), as composition can differ by case.
            data = np.where(
                np.append(data[1:] & 0xFE == 0xCC, False)[: len(data)], data, lowercased
            )
        return self._cache.encode(data, offsets, _find_word_boundaries(data))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> UnitCache:
        return UnitCache(
            self._encode_words if self._is_wordwise else self._encode_texts
        )

    def _encode_texts(self, texts: list[bytes]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            )
            for text in texts
        )
        return [np.array(encoding.ids, np.int32).tobytes() for encoding in encodings]

    def _encode_words(self, raw_words: list[bytes]) -> list[bytes]:
        """Encode words in batches, at half the cost of one call per word, then split the ids using token offsets."""
        words = [raw_word.decode(errors="replace").strip(" ") for raw_word in raw_words]
        word_starts = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words)) + 1
        )
        ids, token_starts = [], []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch_text, char_offset = " ".join(
                words[batch_start : batch_start + _WORDS_PER_CALL]
            ), int(word_starts[batch_start])
            encoding = self._tokenizer.encode(batch_text, add_special_tokens=False)
            ids += encoding.ids
            token_starts += [char_offset + start for start, _ in encoding.offsets]
        return to_python_list(
            pack_binary(
                np.array(ids, np.int32), np.searchsorted(token_starts, word_starts)
            )
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the boundaries before whitespace, and between an ASCII letter and a comma or full stop."""
    before, after = data[:-1] | 32, data[1:]
    return is_space(after) | (
        ((after == ord(",")) | (after == ord(".")))
        & (before >= ord("a"))
        & (before <= ord("z"))
    )
