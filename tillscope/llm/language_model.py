"""Score texts with a hierarchical Pitman-Yor language model (Teh, 2006), fitted by Gibbs sampling.

In the Chinese restaurant process representation, each context word has a restaurant whose customers
are the tokens that follow it. All context restaurants share a parent restaurant, which has one
customer per context table and backs off to a uniform distribution over the training vocabulary plus
one unknown word. A token's probability is its mean predictive probability over the seating
arrangements sampled after burn-in.

No words or bigrams are pruned, and the model stays distributed throughout. In each Gibbs sweep,
bigram shards resample their table counts, then word shards aggregate those counts, resample the
parent and send back updated weights. Singleton bigrams always have one table, so they are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tillscope.llm import corpus
from tillscope.llm.arrays import lengths_to_offsets
from tillscope.llm.bigram_counts import (
    CELL_WORDS,
    CELLS,
    COUNTS,
    DOCUMENTS,
    BIGRAM_INDICES,
    RANKS,
    SINGLETONS,
    TOKENS,
    BigramCounts,
    TokenBlock,
    BigramCells,
    count_bigrams,
    sum_by_index,
)
from tillscope.llm.parcels import (
    MessageType,
    filter_by_type,
    receive_messages,
    relay_messages,
    route_to_senders,
    sum_tallies,
)
from tillscope.llm.seating import PitmanYor
from tillscope.llm.tasks import Columns
from tillscope.storage.scratch import Checkpoints, materialize

# Each word has two table counts: tables in its own restaurant, and tables serving it across all
# restaurants (its customers in the parent). Word shards store the singleton bigrams' contribution.
WORD_STATS = MessageType("words", ("count", "own_tables", "serving_tables"))

# In each sweep, bigram shards send partial table counts and word shards reply with weights.
TABLE_COUNTS = MessageType("tables", ("rank", "own_tables", "serving_tables"))
WEIGHTS = MessageType("weights", ("urge", "parent_weight"), fractions=True)

# Per-shard state saved from each sweep. The sender field holds the sweep number.
BIGRAM_SEATING = MessageType("pair seating", ("tables",))
WORD_SEATING = MessageType(
    "word seating", ("own_tables", "serving_tables", "parent_tables")
)

# Bigram statistics sent to each block. ``sharing`` is customers minus tables, summed over samples.
BIGRAM_STATS = MessageType("pair facts", ("count", "sharing"))

_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)

_MIN_SHARDS = 8
_CONTEXTS, _PARENT, _PARENT_URGE = range(3)


@dataclass(frozen=True)
class Sampler:
    """Gibbs sampler settings: the priors for both levels, burn-in length and number of samples."""

    contexts: PitmanYor = PitmanYor(discount=0.8, strength=10.0)
    parent: PitmanYor = PitmanYor(discount=0.6, strength=10.0)
    burn_in: int = 4
    samples: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.burn_in < 0 or self.samples < 1:
            raise ValueError("the sampler must keep at least one sample")

    @property
    def word_facts(self) -> MessageType:
        """Message type for the word counts and per-sample table counts sent to each block."""
        sample_fields = (
            f"{field} {n}" for n in range(self.samples) for field in WORD_SEATING.fields
        )
        return MessageType("word facts", ("count", *sample_fields))

    def rng(self, *stream_key: int) -> np.random.Generator:
        """Return a generator seeded by ``stream_key``, so task retries are deterministic."""
        return np.random.default_rng([self.seed, *stream_key])


class _ParentTotals(NamedTuple):
    """The totals of the parent restaurant after a sweep."""

    customers: float
    tables: float
    weight: float


def score_documents(
    docs: DataFrame,
    held_out: Column,
    sampler: Sampler = Sampler(),
    block_bytes: int = 8 << 20,
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score all documents.

    Text is split on ASCII whitespace, lowercased (A-Z only) and terminated with an end token, so a
    null or empty text has one token. Duplicate rows are each trained on and scored. Output columns:

    * ``doc_id``, ``held_out`` and ``n_tokens``;
    * ``n_known``, the number of tokens seen in training, and ``train_tokens``, the training size;
    * ``base_score``, the text's unigram log10 probability with add-0.5 smoothing;
    * ``score``, its log10 probability under the model, and the per-token ``perplexity``.

    With no training rows, every token is unknown and both scores are 0. The result does not depend
    on partitioning. Each task holds the tokens or counts for about ``block_bytes`` of text.
    """
    is_training = ~coalesce(held_out, lit(False))
    texts = docs.select(
        corpus.doc_id(), corpus.text_or_empty(), is_training.alias("training")
    )
    shards = max(corpus.corpus_size(docs) // block_bytes, _MIN_SHARDS)
    with Checkpoints() as checkpoints:
        counts = count_bigrams(texts, shards, block_bytes, checkpoints)
        count_messages = filter_by_type(counts.words, COUNTS), filter_by_type(
            counts.pairs, SINGLETONS
        )
        word_stats = checkpoints.keep(relay_messages(_add_singletons, *count_messages))
        bigram_samples, word_samples, parents = zip(
            *_run_sampler(counts, word_stats, sampler, checkpoints)
        )
        ranks = filter_by_type(counts.words, RANKS)
        bigram_indices = filter_by_type(counts.pairs, BIGRAM_INDICES)
        scores = receive_messages(
            partial(
                _score_block, sampler, parents, shards, counts.tokens, counts.vocabulary
            ),
            _SCORES_SCHEMA,
            filter_by_type(counts.blocks, DOCUMENTS, TOKENS),
            ranks,
            relay_messages(
                partial(_emit_word_stats, sampler),
                word_stats,
                route_to_senders(ranks),
                *word_samples,
            ),
            relay_messages(
                _emit_bigram_stats,
                filter_by_type(counts.pairs, CELLS),
                route_to_senders(bigram_indices),
                *bigram_samples,
            ),
        )
        perplexity = F.pow(lit(10.0), -col("score") / col("n_tokens"))
        return materialize(scores).withColumn("perplexity", perplexity)


def _run_sampler(
    counts: BigramCounts,
    word_stats: DataFrame,
    sampler: Sampler,
    checkpoints: Checkpoints,
) -> Iterator[tuple[DataFrame, DataFrame, _ParentTotals]]:
    """Yield the bigram seating, word seating and parent totals for each sweep after burn-in."""
    cells = filter_by_type(counts.pairs, CELL_WORDS, CELLS)
    weights = []
    stale_dfs = []
    parent = _ParentTotals(customers=0, tables=counts.vocabulary, weight=0)
    for sweep in range(1 + sampler.burn_in + sampler.samples):
        reseat = partial(_reseat_contexts, sampler, sweep, parent, counts.vocabulary)
        context_df = checkpoints.keep(relay_messages(reseat, cells, *weights))
        checkpoints.release(*stale_dfs)
        reseat = partial(_reseat_parent, sampler, sweep, parent, counts.vocabulary)
        parent_df = checkpoints.keep(
            relay_messages(reseat, word_stats, filter_by_type(context_df, TABLE_COUNTS))
        )
        parent = _ParentTotals(*sum_tallies(parent_df, 3))
        weights = [filter_by_type(parent_df, WEIGHTS)]
        if sweep > sampler.burn_in:
            sample_df = checkpoints.keep(
                filter_by_type(
                    context_df.union(parent_df), BIGRAM_SEATING, WORD_SEATING
                )
            )
            yield filter_by_type(sample_df, BIGRAM_SEATING), filter_by_type(
                sample_df, WORD_SEATING
            ), parent
        stale_dfs = [context_df, parent_df]
    checkpoints.release(*stale_dfs)


def _add_singletons(shard: int, inbox: pa.Table) -> Iterator[Columns]:
    (counts,), (ranks, *singleton_counts) = COUNTS.read(inbox), SINGLETONS.read(inbox)
    yield WORD_STATS.send(
        shard,
        shard,
        counts,
        *(sum_by_index(ranks, n, len(counts)) for n in singleton_counts),
    )


def _reseat_contexts(
    sampler: Sampler,
    sweep: int,
    parent: _ParentTotals,
    vocabulary: int,
    shard: int,
    inbox: pa.Table,
) -> Iterator[Columns]:
    cells = BigramCells(*CELL_WORDS.read(inbox), *CELLS.read(inbox))
    if sweep:
        context_rates, weights = WEIGHTS.read(inbox)
        backoff_mass = sampler.parent.free_mass(parent.tables)
        parent_probs = (weights + backoff_mass / (vocabulary + 1)) / (
            parent.weight + backoff_mass
        )
        new_table_rates = context_rates[cells.context] * parent_probs[cells.word]
        rng = sampler.rng(_CONTEXTS, sweep, shard)
        tables = sampler.contexts.draw_tables(cells.count, new_table_rates, rng)
    else:
        # Initialise the chain from the power-law growth of Pitman-Yor table counts.
        tables = np.ceil(cells.count**sampler.contexts.discount).astype(np.int64)
    yield BIGRAM_SEATING.send(shard, sweep, tables)
    yield cells.send_totals(TABLE_COUNTS, shard, tables)


def _reseat_parent(
    sampler: Sampler,
    sweep: int,
    parent: _ParentTotals,
    vocabulary: int,
    shard: int,
    inbox: pa.Table,
) -> Iterator[Columns]:
    (_, own_tables, customers), (ranks, *partial_counts) = WORD_STATS.read(
        inbox
    ), TABLE_COUNTS.read(inbox)
    for total, partial_count in zip((own_tables, customers), partial_counts):
        total += sum_by_index(ranks, partial_count, len(total))
    # The parent restaurant spans all shards, so every shard must draw the same new-table rate.
    parent_rate = sampler.parent.draw_urge(
        parent.tables, sampler.rng(_PARENT_URGE, sweep)
    )
    rng = sampler.rng(_PARENT, sweep, shard)
    new_table_rates = np.full(len(customers), parent_rate / (vocabulary + 1))
    tables = sampler.parent.draw_tables(customers, new_table_rates, rng)
    # Once normalised, these weights are a sample of the parent distribution given its seating.
    weights = rng.gamma(sampler.parent.seated_mass(customers, tables))
    context_rates = sampler.contexts.draw_urge(own_tables, rng)

    # Round up to a multiple of 1/1024 so the floating-point sum is exact and order-independent.
    shard_totals = (customers.sum(), tables.sum(), np.ceil(weights.sum() * 1024) / 1024)
    yield WORD_SEATING.send(
        shard, sweep, own_tables, customers, tables, tally=shard_totals
    )
    yield WEIGHTS.send(
        TABLE_COUNTS.senders(inbox), shard, context_rates[ranks], weights[ranks]
    )


def _emit_word_stats(
    sampler: Sampler, shard: int, inbox: pa.Table
) -> Iterator[Columns]:
    (counts, _, _), (ranks,) = WORD_STATS.read(inbox), RANKS.read(inbox)
    samples = np.hsplit(np.array(WORD_SEATING.read(inbox)), sampler.samples)
    stats = np.vstack([counts, *samples])
    yield sampler.word_facts.send(
        RANKS.senders(inbox), shard, *stats.take(ranks, axis=1)
    )


def _emit_bigram_stats(shard: int, inbox: pa.Table) -> Iterator[Columns]:
    (_, _, counts), (tables,) = CELLS.read(inbox), BIGRAM_SEATING.read(inbox)
    table_reuses = (counts - tables.reshape(-1, max(len(counts), 1))).sum(axis=0)
    (indices,) = BIGRAM_INDICES.read(inbox)
    stats = np.append([0, 1], counts)[indices], np.append([0, 0], table_reuses)[indices]
    yield BIGRAM_STATS.send(BIGRAM_INDICES.senders(inbox), shard, *stats)


def _score_block(
    sampler: Sampler,
    parents: tuple[_ParentTotals, ...],
    shards: int,
    tokens: int,
    vocabulary: int,
    _: int,
    inbox: pa.Table,
) -> Iterator[Columns]:
    block = TokenBlock(inbox, shards)
    word_counts, *seatings = sampler.word_facts.read(inbox)
    bigram_counts, table_reuses = BIGRAM_STATS.read(inbox)

    mass = sampler.contexts.seated_mass(
        bigram_counts, bigram_counts - table_reuses / len(parents)
    )
    for sample, parent in enumerate(parents):
        own_tables, customers, tables = seatings[3 * sample : 3 * sample + 3]
        uniform_mass = sampler.parent.free_mass(parent.tables) / (vocabulary + 1)
        parent_probs = sampler.parent.seated_mass(customers, tables) + uniform_mass
        parent_probs /= (sampler.parent.strength + parent.customers) * len(parents)
        mass += (
            sampler.contexts.free_mass(own_tables)[block.context]
            * parent_probs[block.word]
        )
    # Every token is the context of exactly one other, so a context's total equals its word count.
    bigram_scores = np.log10(
        mass / (sampler.contexts.strength + word_counts[block.context])
    )
    unigram_scores = np.log10((word_counts + 0.5) / (tokens + 0.5 * (vocabulary + 1)))

    sum_by_document = partial(
        np.add.reduceat, indices=lengths_to_offsets(block.lengths)[:-1]
    )
    yield (
        block.doc_ids,
        block.training == 0,
        block.lengths,
        sum_by_document(np.minimum(word_counts, 1)[block.tokens]),
        np.full(len(block.lengths), tokens),
        sum_by_document(unigram_scores[block.tokens]),
        sum_by_document(bigram_scores[block.pair]),
    )
