import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillscope.llm import queries
from tillscope.llm.language_model import Sampler, score_documents
from tillscope.llm.seating import PitmanYor

FAST_SAMPLER = Sampler(burn_in=1, samples=2)
UNIGRAM_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def reference_unigram_scores(rows, is_held_out):
    counts = Counter(
        t for doc_id, text in rows if not is_held_out(doc_id) for t in tokens(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        token_counts = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for c in token_counts
        )
        yield doc_id, is_held_out(doc_id), len(token_counts), sum(
            map(bool, token_counts)
        ), total, base_score


def make_markov_texts(num_texts):
    """Generate texts from a 40-word Markov chain where each word has three likely successors."""
    rng, texts = random.Random(0), []
    for _ in range(num_texts):
        words = [rng.randrange(40)]
        while rng.random() > 0.05:
            step = rng.randint(1, 3) if rng.random() < 0.9 else rng.randrange(40)
            words.append((words[-1] * 7 + step) % 40)
        texts.append(" ".join(f"w{word}" for word in words))
    return texts


class ReferenceRestaurant:
    """Reference Chinese restaurant process Gibbs sampler that reseats one customer at a time."""

    def __init__(self, level, parent, rng):
        self.level = level
        self.parent = parent
        self.chooser = rng
        self.tables = defaultdict(list)
        self.customer_count = 0
        self.table_count = 0

    def new_table(self, word):
        parent_prob = (
            self.parent if isinstance(self.parent, float) else self.parent.chance(word)
        )
        return (
            self.level.strength + self.level.discount * self.table_count
        ) * parent_prob

    def chance(self, word):
        discounted_count = sum(size - self.level.discount for size in self.tables[word])
        return (discounted_count + self.new_table(word)) / (
            self.level.strength + self.customer_count
        )

    def seat(self, word):
        sizes = self.tables[word]
        weights = [size - self.level.discount for size in sizes] + [
            self.new_table(word)
        ]
        (table_index,) = self.chooser.choices(range(len(weights)), weights)
        if table_index == len(sizes):
            sizes.append(0)
            self.table_count += 1
            if isinstance(self.parent, ReferenceRestaurant):
                self.parent.seat(word)
        sizes[table_index] += 1
        self.customer_count += 1

    def unseat(self, word):
        sizes = self.tables[word]
        (table_index,) = self.chooser.choices(range(len(sizes)), sizes)
        sizes[table_index] -= 1
        self.customer_count -= 1
        if not sizes[table_index]:
            del sizes[table_index]
            self.table_count -= 1
            if isinstance(self.parent, ReferenceRestaurant):
                self.parent.unseat(word)


def reference_bigram_scores(train_texts, eval_texts, sampler):
    def get_bigrams(text):
        return list(zip([None, *tokens(text)], tokens(text)))

    rng = random.Random(0)
    train_bigrams = [bigram for text in train_texts for bigram in get_bigrams(text)]
    parent = ReferenceRestaurant(
        sampler.parent, 1 / (len({word for _, word in train_bigrams}) + 1), rng
    )
    restaurants = defaultdict(
        lambda: ReferenceRestaurant(sampler.contexts, parent, rng)
    )
    mean_probs = Counter()
    for sweep in range(40):
        for context, word in train_bigrams:
            if sweep:
                restaurants[context].unseat(word)
            restaurants[context].seat(word)
        for context, word in {
            bigram for text in eval_texts for bigram in get_bigrams(text) if sweep >= 20
        }:
            mean_probs[context, word] += restaurants[context].chance(word) / 20
    return [
        sum(math.log10(mean_probs[bigram]) for bigram in get_bigrams(text))
        for text in eval_texts
    ]


@pytest.mark.parametrize("customers", [2, 9, 128, 129, 1500])
@pytest.mark.parametrize("appeal", [0.01, 1.0, 30.0, 5000.0])
def test_sampled_table_counts_match_exact_distribution(customers, appeal):
    log_weights = np.array([0.0])
    for num_seated in range(1, customers):
        existing_table_log_weights = log_weights + np.log(
            num_seated - 0.8 * np.arange(1, num_seated + 1)
        )
        log_weights = np.logaddexp(
            [*existing_table_log_weights, -np.inf],
            [-np.inf, *log_weights + np.log(appeal)],
        )
    probs = np.exp(log_weights - np.logaddexp.reduce(log_weights))
    table_counts = np.arange(1, customers + 1)
    expected_mean = probs @ table_counts
    expected_std = math.sqrt(probs @ (table_counts - expected_mean) ** 2)

    samples = PitmanYor(0.8, 1).draw_tables(
        np.full(20_000, customers), np.full(20_000, appeal), np.random.default_rng(0)
    )
    assert 1 <= samples.min() and samples.max() <= customers
    assert samples.mean() == pytest.approx(expected_mean, rel=0.03)
    assert samples.std() == pytest.approx(expected_std, rel=0.2, abs=0.02)


def test_scores_match_reference_sampler_and_beat_unigram_baseline(spark):
    texts = make_markov_texts(250)
    scored_df = score_documents(
        make_documents_df(spark, list(enumerate(texts))), col("doc_id") >= 200
    )
    rows = sorted(scored_df.where("held_out").collect())
    expected = reference_bigram_scores(texts[:200], texts[200:], Sampler())
    assert sum(row.score for row in rows) == pytest.approx(sum(expected), rel=0.01)
    assert [row.score for row in rows] == pytest.approx(expected, rel=0.05, abs=0.2)
    assert sum(row.score for row in rows) > 0.7 * sum(row.base_score for row in rows)
    assert all(
        row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))
        for row in rows
    )


def test_singleton_bigrams_match_hand_computed_probabilities(spark):
    level = PitmanYor(discount=0.5, strength=1.0)
    docs = make_documents_df(spark, [(1, "a b"), (2, "A new")])
    scored_df = score_documents(docs, col("doc_id") == 2, Sampler(level, level, 0, 1))
    p_known = (0.5 + 2.5 / 4) / 4
    p_unknown = 2.5 / 4 / 4
    assert 3 * p_known + p_unknown == 1
    p_seen_bigram = (0.5 + 1.5 * p_known) / 2
    expected = [
        (1, 3 * math.log10(p_seen_bigram)),
        (2, math.log10(p_seen_bigram * 0.75 * p_unknown * p_known)),
    ]
    assert_rows_equal(scored_df.select("doc_id", "score"), expected)


def test_edge_case_counts_are_exact_regardless_of_partitioning(spark):
    rows = make_edge_case_rows()
    single_partition_df, multi_partition_df = (
        score_documents(
            with_conflicting_columns(make_documents_df(spark, rows, partitions)),
            col("doc_id").isin(2, 5, 2**63 - 1),
            FAST_SAMPLER,
            block_bytes=50_000,
        )
        for partitions in (1, 5)
    )
    assert_rows_equal(
        single_partition_df.select(*UNIGRAM_COLUMNS),
        reference_unigram_scores(rows, lambda doc_id: doc_id in (2, 5, 2**63 - 1)),
    )
    assert_rows_equal(single_partition_df, multi_partition_df)
    assert all(-math.inf < row.score < 0 for row in single_partition_df.collect())


def test_empty_training_set_assigns_probability_one(spark):
    assert (
        score_documents(make_documents_df(spark, []), lit(False), FAST_SAMPLER).count()
        == 0
    )
    scored_df = score_documents(
        make_documents_df(spark, [(1, "two words")]), lit(True), FAST_SAMPLER
    )
    assert_rows_equal(scored_df, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_documents(
    spark, medium_dir
):
    scored_df = queries.document_perplexity(spark, medium_dir)
    expected = reference_unigram_scores(
        read_sample_rows(medium_dir), lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1
    )
    assert_rows_equal(scored_df.select(*UNIGRAM_COLUMNS), expected)
    score, base_score = (
        scored_df.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert score > base_score
