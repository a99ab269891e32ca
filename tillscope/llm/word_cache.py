"""Cache token ids so each distinct word is encoded once. Most words in a corpus recur frequently."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.arrays import to_binary_array

TOKEN_IDS_TYPE = pa.large_list(pa.int32())

# Bytes of text that a task encodes per batch.
BATCH_BYTES = 3 << 20

_ENCODE_BATCH_SIZE = 5000


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file in ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Caches token ids from ``encode_words``. The cache is cleared once it exceeds ``capacity`` bytes."""

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.LargeListArray],
        capacity: int = 48 << 20,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._forget()

    def encode(
        self, text: np.ndarray, offsets: np.ndarray, can_split: np.ndarray
    ) -> pa.Array:
        """Return the token ids of each UTF-8 text delimited by ``offsets``.

        Texts are split into words between adjacent bytes ``a`` and ``b`` where ``can_split[a, b]``
        is true. The caller must ensure these splits neither change token ids nor break a character.
        """
        is_boundary = np.ones(len(text) + 1, bool)
        is_boundary[1:-1] = can_split.ravel()[
            text[:-1].astype(np.uint16) << 8 | text[1:]
        ]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(text, word_offsets).dictionary_encode()
        token_ids = self._look_up(words.dictionary).take(words.indices)
        token_offsets = token_ids.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.LargeListArray.from_arrays(token_offsets, token_ids.values)

    def _look_up(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > self._capacity:
            self._forget()
        # Arrow rebuilds a hash table of the second argument on every call, so pass the smaller side.
        match_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[match_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            match_indices.is_valid()
        ).to_numpy()
        is_miss = cache_indices < 0
        new_words = words.filter(is_miss)
        cache_indices[is_miss] = len(self._words) + np.arange(len(new_words))
        new_strings = new_words.cast(pa.large_string())
        encoded = [
            self._encode_words(new_strings.slice(start, _ENCODE_BATCH_SIZE).to_pylist())
            for start in range(0, len(new_words), _ENCODE_BATCH_SIZE)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *encoded])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], TOKEN_IDS_TYPE
        )
