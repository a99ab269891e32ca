"""A SentencePiece BPE model that encodes by backtracking (van Antwerpen and Neubeck, 2024).

A sequence of pieces is a valid BPE encoding if and only if every adjacent pair is the BPE encoding
of its own text. The encoder therefore scans left to right, taking the longest piece compatible with
the previous one. If there is none, it marks the position as failed and backtracks to shorten the
previous piece. No position is entered twice, so the running time is linear in the text length.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from operator import add
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillscope.llm.arrays import lengths_to_offsets, flatten_bytes
from tillscope.llm.word_cache import TOKEN_IDS_TYPE, WordCache

# Piece types and field numbers from the SentencePiece model's protobuf schema.
_NORMAL, _UNKNOWN, _CONTROL, _USER_DEFINED, _UNUSED, _BYTE = range(1, 7)
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE_MODEL_TYPE = 2

# SentencePiece's whitespace marker. It is replaced with a plain space when pieces are loaded.
_SPACE_SYMBOL = "▁"

# Control pieces decode to a sentinel byte that never occurs in UTF-8. It terminates any incomplete
# character and is then removed. Every other invalid byte becomes one replacement character.
_CONTROL_MARK = b"\xff"
_SURROGATE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDCFF), "�") | {0xDCFF: None}

_NO_MERGE = float("-inf")
_PAIR_CACHE_SIZE = 1 << 18


class SentencePieceModel:
    """An encoder and decoder that match the ``sentencepiece`` library, without BOS or EOS ids.

    Supports only the configuration used by large language models: BPE with byte fallback, no
    normalisation, and no user-defined or unused pieces. Other models raise ``ValueError``.
    """

    def __init__(self, path: str) -> None:
        fields = list(_read_fields(Path(path).read_bytes()))
        entries = [
            dict(_read_fields(value)) for number, value in fields if number == _PIECES
        ]
        trainer, normalizer, denormalizer = (
            dict(_read_fields(dict(fields).get(number, b"")))
            for number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        self._pieces = [
            entry[_TEXT].decode().replace(_SPACE_SYMBOL, " ") for entry in entries
        ]
        self._kinds = np.array([entry.get(_KIND, _NORMAL) for entry in entries])
        if trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE or not trainer.get(
            _BYTE_FALLBACK
        ):
            raise ValueError(f"{path} is no BPE model with byte fallback")
        if np.isin(self._kinds, (_USER_DEFINED, _UNUSED)).any():
            raise ValueError(f"{path} has user-defined or unused pieces")
        if (
            normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP)
            or normalizer.get(_SQUEEZE_SPACES, True)
            or not normalizer.get(_ESCAPE_SPACES, True)
            or trainer.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError(f"{path} normalises its texts")

        self._prefix = " " if normalizer.get(_DUMMY_PREFIX, True) else ""
        self._unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
        self._byte_ids = [self._pieces.index(f"<0x{byte:02X}>") for byte in range(256)]
        self._ids = {
            self._pieces[i]: i for i in np.flatnonzero(self._kinds == _NORMAL).tolist()
        }
        self._scores = {
            piece: struct.unpack("<f", entries[piece_id].get(_SCORE, bytes(4)))[0]
            for piece, piece_id in self._ids.items()
        }
        # If BPE does not produce a piece from its own text, it cannot produce it from any text.
        reachable = {piece for piece in self._ids if self.merge(piece) == [piece]}
        self._shorter = {
            piece: _longest_prefix(piece, reachable) for piece in reachable
        }

    def encode(self, texts: pa.Array | pa.ChunkedArray) -> pa.LargeListArray:
        """Encode texts as token ids. Texts must be non-null, and an empty text yields no ids."""
        prefixed = pc.binary_replace_slice(texts, 0, 0, self._prefix)
        prefixed = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        content, offsets = flatten_bytes(
            pc.replace_substring(prefixed, _SPACE_SYMBOL, " ")
        )
        return self._cache.encode(content, offsets, self._may_cut)

    def decode(self, ids: pa.Array | pa.ChunkedArray) -> list[str]:
        """Decode each list of ids to text. Raises ``ValueError`` for ids outside the vocabulary."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy().copy()
        if ((flat_ids < 0) | (flat_ids >= len(self._pieces))).any():
            raise ValueError(f"ids must be from 0 to {len(self._pieces) - 1}")
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        non_control_indices = np.flatnonzero(
            np.append((self._kinds != _CONTROL)[flat_ids], True)
        )
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        flat_ids[first_indices[first_indices < offsets[1:]]] += len(self._pieces)
        content, byte_offsets = flatten_bytes(self._surfaces.take(flat_ids))
        return [
            _decode_with_replacement(content[start:end].tobytes())
            for start, end in pairwise(byte_offsets[offsets])
        ]

    def merge(self, text: str) -> list[str]:
        """Apply standard BPE: repeatedly merge the best-scoring adjacent pair, leftmost on ties."""
        parts, get_score = list(text), self._scores.get
        pair_scores = [
            get_score(pair, _NO_MERGE) for pair in map(add, parts, parts[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) > _NO_MERGE:
            i = pair_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del pair_scores[i]
            if i:
                pair_scores[i - 1] = get_score(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(pair_scores):
                pair_scores[i] = get_score(parts[i] + parts[i + 1], _NO_MERGE)
        return parts

    def split(self, text: str) -> list[str]:
        """Split non-empty text into pieces by backtracking. The result matches :meth:`merge`."""
        longest_matches = list(text)
        # Matches are ordered by end position, so the last one for each start is the longest.
        for end_idx, piece in self._automaton.iter(text):
            longest_matches[end_idx + 1 - len(piece)] = piece
        is_compatible = self._compatible
        longest_prefixes = self._shorter
        failed_bitset = bytearray(len(text) // 8 + 1)
        pieces, pos, piece = [], 0, longest_matches[0]
        while True:
            end = pos + len(piece)
            if failed_bitset[end >> 3] >> (end & 7) & 1 or (
                pieces and not is_compatible(pieces[-1], piece)
            ):
                while len(piece) == 1:
                    failed_bitset[pos >> 3] |= 1 << (pos & 7)
                    piece = pieces.pop()
                    pos -= len(piece)
                piece = longest_prefixes[piece]
            else:
                pieces.append(piece)
                if end == len(text):
                    return pieces
                pos, piece = end, longest_matches[end]

    def _encode_words(self, words: list[str]) -> pa.LargeListArray:
        encoded = []
        for pieces in map(self.split, words):
            ids = list(map(self._ids.get, pieces))
            encoded.append(list(self._with_fallback(pieces)) if None in ids else ids)
        return pa.array(encoded, TOKEN_IDS_TYPE)

    def _with_fallback(self, pieces: list[str]) -> Iterator[int]:
        for piece in pieces:
            if piece in self._ids:
                yield self._ids[piece]
            else:
                yield from (
                    self._byte_ids[b]
                    for b in piece.replace(" ", _SPACE_SYMBOL).encode()
                )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _compatible(self) -> Callable[[str, str], bool]:
        return lru_cache(_PAIR_CACHE_SIZE)(lambda a, b: self.merge(a + b) == [a, b])

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self._shorter:
            if len(piece) > 1:
                automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _may_cut(self) -> np.ndarray:
        """Lookup table of the byte pairs between which text can safely be split.

        No merge can cross a character boundary whose byte pair does not occur in any piece.
        """
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            can_split[pair] = False
        return can_split

    @cached_property
    def _surfaces(self) -> pa.LargeBinaryArray:
        """The decoded bytes for every id, followed by the variants used at the start of a text."""
        surfaces, initial_surfaces = [], []
        for piece, piece_type in zip(self._pieces, self._kinds.tolist()):
            if piece_type == _BYTE:
                surface = bytes([int(piece[1:-1], 16)]).replace(
                    _CONTROL_MARK, "�".encode()
                )
            else:
                special_surfaces = {
                    _UNKNOWN: self._unknown_surface,
                    _CONTROL: _CONTROL_MARK,
                }
                surface = special_surfaces.get(piece_type, piece.encode())
            surfaces.append(surface)
            initial_surfaces.append(
                surface.removeprefix(
                    self._prefix.encode() if piece_type == _NORMAL else b""
                )
            )
        return pa.array(surfaces + initial_surfaces, pa.large_binary())


def _longest_prefix(piece: str, pieces: set[str]) -> str:
    prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
    return next((prefix for prefix in prefixes if prefix in pieces), piece[0])


def _decode_with_replacement(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _SURROGATE_REPLACEMENTS
        )


def _read_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte - 0x80 + (read_varint() << 7)

    while stream.tell() < len(message):
        number, wire_type = divmod(read_varint(), 8)
        fixed_size = {1: 8, 5: 4}.get(wire_type)
        yield number, (
            stream.read(fixed_size or read_varint()) if wire_type else read_varint()
        )
