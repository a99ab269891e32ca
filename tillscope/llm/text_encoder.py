"""Cached tokenization that produces the same ids as ``tokenizers`` at a fraction of the cost."""

from __future__ import annotations

import string
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillscope.llm.arrays import flatten_bytes
from tillscope.llm.word_cache import WordCache

# UTF-8 continuation bytes that never end a whitespace character.
_NON_SPACE_END_BYTES = sorted(
    set(range(0x80, 0xC0))
    - {c.encode()[-1] for c in map(chr, range(0x3001)) if c.isspace()}
)


class TextEncoder:
    """Encodes full texts using a ``tokenizer.json``, without adding BOS or EOS tokens."""

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._may_cut = _safe_split_pairs(self._tokenizer)
        self.largest_id = max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> pa.LargeListArray:
        return self._cache.encode(*flatten_bytes(texts), self._may_cut)

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> pa.LargeListArray:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoded.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(offsets, pa.array(encoded.ids, pa.int32()))


def _safe_split_pairs(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of byte pairs that the tokenizer always splits, regardless of context.

    These are known only for the plain byte-level pre-tokenizer. Other tokenizers get unsplit text.
    """
    can_split = np.zeros((256, 256), bool)
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    is_supported = (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
    )
    is_context_sensitive = any(
        token.lstrip or token.rstrip or token.single_word for token in added_tokens
    )
    if not is_supported or is_context_sensitive or tokenizer.normalizer is not None:
        return can_split

    alphanumerics = list((string.ascii_letters + string.digits).encode())
    punctuation = list(string.punctuation.encode())
    can_split[
        np.ix_(alphanumerics + punctuation + _NON_SPACE_END_BYTES, list(b" \t\r\n"))
    ] = True
    can_split[np.ix_(alphanumerics, punctuation)] = True
    for token in added_tokens:
        for pair in pairwise(token.content.encode()):
            can_split[pair] = False
    return can_split
