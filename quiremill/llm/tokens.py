"""Batch tokenization within a task, with caching so that each distinct word is tokenized only once."""

from __future__ import annotations

from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from quiremill.llm.batches import flatten_to_bytes

_CACHE_BYTES = 24 * 1024 * 1024

_SPLIT_DELIMITERS = b" \n.,"
# The byte-level pre-tokenizer never splits a run of Latin or Cyrillic letters or separates it from its leading space.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
# Byte-level tokenizers map bytes with no visible Latin-1 character to code points starting at 256.
_BYTE_TO_CODE_POINT = {
    byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])
}


class Words(NamedTuple):
    """Texts split into dictionary-encoded words. Words keep leading whitespace, so joining them restores the texts."""

    distinct: pa.Array
    which: np.ndarray
    starts: np.ndarray
    """The index of each text's first word, followed by the total word count."""


def pretokenize(texts: pa.Array) -> Words:
    """Split texts before each space, LF, period or comma that follows an ASCII letter, and before each space or LF
    that follows any other character known not to be whitespace.
    """
    data, offsets = flatten_to_bytes(texts)
    delimiter_idx = (
        np.flatnonzero(
            np.logical_or.reduce([data[2:] == byte for byte in _SPLIT_DELIMITERS])
        )
        + 2
    )
    prev_byte = data[delimiter_idx - 1]
    lead_byte = data[delimiter_idx - 2]
    after_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))
    after_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte > 0xC2) & (
        lead_byte < 0xE0
    )
    is_split = np.zeros(len(data) + 1, bool)
    is_split[
        delimiter_idx[after_letter | after_visible & (data[delimiter_idx] <= ord(" "))]
    ] = True
    is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    ).dictionary_encode()
    return Words(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(splits, offsets)
    )


class BatchTokenizer:
    """Batch encoder that produces the same ids as a `tokenizers` tokenizer on each full text, without special tokens.

    With a plain byte-level tokenizer, no token crosses a `pretokenize` boundary, so words are encoded individually
    and cached. Other tokenizers fall back to encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                token.rstrip or token.single_word or token.content.isalpha()
                for token in added_tokens
            )
            and not any(
                byte in token.content.encode()
                for token in added_tokens
                for byte in _SPLIT_DELIMITERS
            )
        )
        self._forget()

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        """Encode each text. Plain words go directly to the model, which takes a third of the full pipeline's time."""
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode

        def encode_text(text: str, is_plain: bool) -> list[int]:
            if is_plain and self._by_word:
                return [
                    token.id
                    for token in tokenize(
                        text.encode().decode("latin-1").translate(_BYTE_TO_CODE_POINT)
                    )
                ]
            return encode(text, add_special_tokens=False).ids

        ids, offsets = array("I"), [0]
        plain_mask = pc.match_substring_regex(texts, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        for token_ids in map(
            encode_text, texts.to_numpy(zero_copy_only=False), plain_mask.tolist()
        ):
            ids.fromlist(token_ids)
            offsets.append(len(ids))
        return pa.LargeListArray.from_arrays(
            np.array(offsets), np.array(ids, np.uint32)
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        if self._known.nbytes + self._known_ids.nbytes > _CACHE_BYTES:
            self._forget()
        cache_idx = pc.index_in(words, self._known).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._known) + np.arange(len(uncached_words))
        self._known = pa.concat_arrays([self._known, uncached_words])
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_each(uncached_words)]
        )
        return self._known_ids.take(cache_idx)

    def encode(self, texts: pa.Array, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's start offset. The last offset is the total token count."""
        if self._by_word:
            ids = self._encode_words(words.distinct).take(words.which)
            text_starts = words.starts
        else:
            ids = self._encode_each(texts)
            text_starts = np.arange(len(texts) + 1)
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[text_starts]
