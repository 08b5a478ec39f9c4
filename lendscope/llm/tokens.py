"""Encode full texts as token ids using a ``tokenizers`` definition file."""

import json
import os
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lendscope.llm.arrays import (
    release_memory,
    slices_by_bytes,
    slices_by_weight,
    split_words,
)

# Tokenizer pipeline steps that lowercase, drop whitespace and split letters from punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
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
]

# Latin and Cyrillic letters, which those steps only lowercase, plus optional trailing punctuation.
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^[A-Za-zÀ-ÖØ-öø-ÿЀ-џ]+[{_PUNCTUATION}]?$"

# Byte-level vocabularies map unprintable bytes to code points starting at 256.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = {byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)}

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_TEXT_BATCH_BYTES = 48 * 1024**2
_WORD_BATCH_SIZE = 250_000


class Encoder:
    """Produces the same ids as the underlying tokenizer, without adding special tokens.

    When a word's ids are independent of its context, each distinct word in a batch is encoded
    only once, which is several times faster than encoding the full texts.
    """

    def __init__(self, tokenizer_json: str):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.works_by_word = _supports_per_word_encoding(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the uint32 token ids of each text, in order. Texts must be non-null."""
        if not self.works_by_word:
            yield from (np.array(self._ids(text.as_py()), np.uint32) for text in texts)
            return
        for chunk in slices_by_bytes(texts, _TEXT_BATCH_BYTES):
            yield from self._encode_by_word(texts[chunk])

    def _encode_by_word(self, texts: pa.Array) -> Iterator[np.ndarray]:
        words, codes, bounds = split_words(texts)
        release_memory()
        token_ids, part_idx = self._encode_parts(words)
        for chunk in slices_by_weight(np.diff(bounds), _WORD_BATCH_SIZE):
            chunk_bounds = bounds[chunk.start : chunk.stop + 1]
            parts = token_ids.take(
                part_idx[codes[chunk_bounds[0] : chunk_bounds[-1]]].ravel()
            )
            flat_ids, offsets = (
                parts.values.to_numpy(),
                parts.offsets.to_numpy()[2 * (chunk_bounds - chunk_bounds[0])],
            )
            yield from (flat_ids[start:end] for start, end in pairwise(offsets))

    def _encode_parts(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return token id lists and, per word, the indices of its body and punctuation lists."""
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain)
        other_words = words.filter(~is_plain)
        word_bodies = pc.utf8_lower(
            pc.ascii_rtrim(plain_words, _PUNCTUATION)
        ).dictionary_encode()
        punctuation = ["", *_PUNCTUATION]
        last_chars = pc.utf8_slice_codeunits(plain_words, -1)

        part_idx = np.zeros((len(words), 2), np.int32)
        part_idx[is_plain, 1] = (
            pc.index_in(last_chars, pa.array(punctuation)).fill_null(0).to_numpy()
        )
        part_idx[~is_plain, 0] = len(punctuation) + np.arange(len(other_words))
        part_idx[is_plain, 0] = (
            len(punctuation) + len(other_words) + word_bodies.indices.to_numpy()
        )
        full_pipeline_ids = pa.array(
            map(self._ids, [*punctuation, *other_words.to_pylist()]), _TOKEN_IDS_TYPE
        )
        return (
            pa.concat_arrays(
                [full_pipeline_ids, *self._merged(word_bodies.dictionary)]
            ),
            part_idx,
        )

    def _merged(self, word_bodies: pa.Array) -> Iterable[pa.ListArray]:
        """Tokenize lowercase words directly with the model, as they are already normalized."""
        tokenize = self.tokenizer.model.tokenize
        for start in range(0, len(word_bodies), 10_000):
            words = map(_to_byte_symbols, word_bodies.slice(start, 10_000).to_pylist())
            yield pa.array(
                [[token.id for token in tokenize(word)] for word in words],
                _TOKEN_IDS_TYPE,
            )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _to_byte_symbols(word: str) -> str:
    return (
        word
        if word.isascii()
        else word.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
    )


def _supports_per_word_encoding(config: dict) -> bool:
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        (config["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and all(
            token.startswith("<") and token.split() == [token] for token in added_tokens
        )
    )
