"""Exact, sharded word and bigram counts for a corpus.

Three kinds of groups exchange :mod:`messages <tillscope.llm.parcels>`. A *block* holds the tokens of
a batch of documents. A *word shard* owns the words that hash to it and indexes them by *rank*. A
*bigram shard* owns the bigrams that hash to it. Blocks pre-aggregate their counts to avoid skew:
even the most frequent word or bigram adds only one record per block to its shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillscope.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes
from tillscope.llm.parcels import (
    MessageType,
    filter_by_type,
    send_messages,
    relay_messages,
    sum_tallies,
)
from tillscope.llm.tasks import Batches, Columns, rebatch_by_bytes
from tillscope.storage.scratch import Checkpoints

# Per-block state. All counts, here and below, cover training documents only.
DOCUMENTS = MessageType("documents", ("length", "training", "doc_id", "has_id"))
TOKENS = MessageType("tokens", ("word",))

# Blocks send their vocabulary to the word shards, which store a count per rank and return the ranks.
VOCAB_ENTRIES = MessageType("spellings", ("length", "count"))
VOCAB_BYTES = MessageType("letters", ("byte",))
COUNTS = MessageType("counts", ("count",))
RANKS = MessageType("ranks", ("rank",))

# Blocks send their bigrams to the bigram shards, which store repeated ones as sparse matrix cells.
# The reply is 0 for an unseen bigram, 1 for a singleton, and otherwise the cell index plus 2.
BIGRAMS = MessageType("pairs", ("context", "word", "count"))
CELL_WORDS = MessageType("cell words", ("shard", "rank"))
CELLS = MessageType("cells", ("context", "word", "count"))
BIGRAM_INDICES = MessageType("places", ("place",))

# Bigram shards report to the word shards how many singleton bigrams each word starts and ends.
SINGLETONS = MessageType("singles", ("rank", "begun", "ended"))

# Odd multipliers that hash pairs of word ids uniformly.
_HASH_MULTIPLIERS = (0x1E3779B97F4A7C15, 0x2545F4914F6CDD1D)


class BigramCounts(NamedTuple):
    """Messages emitted by the blocks, word shards and bigram shards, plus the training totals."""

    blocks: DataFrame
    words: DataFrame
    pairs: DataFrame
    shards: int
    tokens: int
    vocabulary: int


class BigramCells(NamedTuple):
    """Sparse bigram counts. ``context`` and ``word`` are indices into ``shard`` and ``rank``."""

    shard: np.ndarray
    rank: np.ndarray
    context: np.ndarray
    word: np.ndarray
    count: np.ndarray

    def send_totals(
        self, message_type: MessageType, sender: int, values: np.ndarray
    ) -> Columns:
        """Send each word's shard the sums of ``values`` over the bigrams it starts and those it ends."""
        sums = (
            sum_by_index(indices, values, len(self.rank))
            for indices in (self.context, self.word)
        )
        return message_type.send(self.shard, sender, self.rank, *sums)

    def where(self, mask: np.ndarray) -> BigramCells:
        """Filter the bigrams by ``mask`` and drop words that are no longer referenced."""
        context = self.context[mask]
        word = self.word[mask]
        count = self.count[mask]
        used = np.zeros(len(self.rank), bool)
        used[context] = used[word] = True
        new_idx = used.cumsum() - 1
        return BigramCells(
            self.shard[used], self.rank[used], new_idx[context], new_idx[word], count
        )


class TokenBlock:
    """A block's tokens and distinct bigrams, read from its ``DOCUMENTS``, ``TOKENS`` and ``RANKS``.

    Words and bigrams are indexed in shard order so that they align with the shards' replies. The
    context of a document's first token is the end token.
    """

    def __init__(self, inbox: pa.Table, shards: int) -> None:
        self.lengths, self.training, ids, has_id = DOCUMENTS.read(inbox)
        self.doc_ids = pa.array(ids, mask=has_id == 0)
        (self.tokens,), (ranks,) = TOKENS.read(inbox), RANKS.read(inbox)
        self.word_ids = ranks * shards + RANKS.senders(inbox)
        keys, bigram_idx = _unique_with_inverse(
            np.roll(self.tokens, 1) * len(ranks) + self.tokens
        )
        context, word = np.divmod(keys, len(ranks))
        hashes = (
            self.word_ids[context] * _HASH_MULTIPLIERS[0] + self.word_ids[word]
        ) * _HASH_MULTIPLIERS[1]
        order, self.pair_shard, self.pair = _sort_by_shard(
            hashes >> 24, shards, bigram_idx
        )
        self.context = context[order]
        self.word = word[order]


def count_bigrams(
    docs: DataFrame, shards: int, block_bytes: int, checkpoints: Checkpoints
) -> BigramCounts:
    """Count words and bigrams in the training rows. Expects ``doc_id``, ``text`` and ``training``."""
    blocks = checkpoints.keep(
        send_messages(docs, partial(_tokenise_blocks, shards, block_bytes))
    )
    words = checkpoints.keep(
        relay_messages(_rank_words, filter_by_type(blocks, VOCAB_ENTRIES, VOCAB_BYTES))
    )
    block_inputs = filter_by_type(blocks, DOCUMENTS, TOKENS), filter_by_type(
        words, RANKS
    )
    block_bigrams = relay_messages(partial(_emit_bigrams, shards), *block_inputs)
    bigrams = checkpoints.keep(
        relay_messages(partial(_merge_bigrams, shards), block_bigrams)
    )
    return BigramCounts(
        blocks, words, bigrams, shards, *map(int, sum_tallies(words, 2))
    )


def sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _tokenise_blocks(
    shards: int, block_bytes: int, batches: Batches
) -> Iterator[Columns]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, docs in enumerate(
        rebatch_by_bytes(batches, "text", block_bytes), first_block_id
    ):
        # Appending a space yields a trailing empty word, which serves as the end token.
        padded = pc.binary_join_element_wise(docs["text"].cast(pa.string()), "", " ")
        token_lists = pc.ascii_split_whitespace(
            pc.ascii_ltrim_whitespace(pc.ascii_lower(padded))
        )
        lengths = pc.list_value_length(token_lists).to_numpy()
        encoded = (
            pc.list_flatten(token_lists)
            .combine_chunks()
            .cast(pa.binary())
            .dictionary_encode()
        )
        vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh32_intdigest, vocab), np.int64)
        order, shard_ids, tokens = _sort_by_shard(
            hashes, shards, encoded.indices.to_numpy()
        )

        is_training = docs["training"].to_numpy()
        ids = docs["doc_id"]
        ids, has_id = ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy()
        yield DOCUMENTS.send(block_id, block_id, lengths, is_training, ids, has_id)
        yield TOKENS.send(block_id, block_id, tokens)

        vocab_bytes, offsets = flatten_bytes(encoded.dictionary.take(order))
        counts = sum_by_index(tokens, is_training.repeat(lengths), len(order))
        yield VOCAB_ENTRIES.send(shard_ids, block_id, np.diff(offsets), counts)
        yield VOCAB_BYTES.send(
            shard_ids.repeat(np.diff(offsets)), block_id, vocab_bytes
        )


def _rank_words(shard: int, inbox: pa.Table) -> Iterator[Columns]:
    """Rank a shard's words by descending count, then lexicographically, regardless of block layout."""
    (lengths, counts), (vocab_bytes,) = VOCAB_ENTRIES.read(inbox), VOCAB_BYTES.read(
        inbox
    )
    encoded = to_binary_array(
        vocab_bytes.astype(np.uint8), lengths_to_offsets(lengths)
    ).dictionary_encode()
    word_idx = encoded.indices.to_numpy()
    totals = sum_by_index(word_idx, counts, len(encoded.dictionary))
    vocab = pa.table({"count": totals, "spelling": encoded.dictionary})
    sort_keys = [("count", "descending"), ("spelling", "ascending")]
    order = pc.sort_indices(vocab, sort_keys).to_numpy()
    yield COUNTS.send(
        shard, shard, totals[order], tally=(totals.sum(), np.count_nonzero(totals))
    )
    yield RANKS.send(
        VOCAB_ENTRIES.senders(inbox), shard, _invert_permutation(order)[word_idx]
    )


def _emit_bigrams(shards: int, number: int, inbox: pa.Table) -> Iterator[Columns]:
    block = TokenBlock(inbox, shards)
    counts = sum_by_index(
        block.pair, block.training.repeat(block.lengths), len(block.word)
    )
    ids = block.word_ids[block.context], block.word_ids[block.word]
    yield BIGRAMS.send(block.pair_shard, number, *ids, counts)


def _merge_bigrams(shards: int, shard: int, inbox: pa.Table) -> Iterator[Columns]:
    *id_columns, counts = BIGRAMS.read(inbox)
    ids, word_idx = _unique_with_inverse(np.concatenate(id_columns))
    order, word_shard, word_idx = _sort_by_shard(ids, shards, word_idx)
    context, word = np.split(word_idx, 2)
    keys, bigram_idx = _unique_with_inverse(context * len(ids) + word)
    totals = sum_by_index(bigram_idx, counts, len(keys))
    bigrams = BigramCells(
        word_shard, ids[order] // shards, *np.divmod(keys, len(ids)), totals
    )

    singletons = bigrams.where(totals == 1)
    cells = bigrams.where(totals > 1)
    yield singletons.send_totals(SINGLETONS, shard, singletons.count)
    yield CELL_WORDS.send(shard, shard, cells.shard, cells.rank)
    yield CELLS.send(shard, shard, cells.context, cells.word, cells.count)
    reply_indices = np.where(totals > 1, (totals > 1).cumsum() + 1, totals)
    yield BIGRAM_INDICES.send(BIGRAMS.senders(inbox), shard, reply_indices[bigram_idx])


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_inverse=True)


def _sort_by_shard(
    hashes: np.ndarray, shards: int, indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort items by shard and return the sort order, sorted shard ids and remapped ``indices``."""
    shard_ids = hashes % shards
    order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
    return order, shard_ids[order], _invert_permutation(order)[indices]


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.arange(len(order))
    return inverse
