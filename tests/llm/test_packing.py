import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import get_final_plan
from tillscope.llm import packing, queries
from tillscope.llm.packing import assemble_sequences, pack_documents
from tillscope.llm.text_encoder import TextEncoder
from tillscope.llm.tier_packing import pack_tiers, step_groups
from tillscope.llm.word_cache import TOKEN_IDS_TYPE, WordCache, tokenizer_file

FRAGMENTS = [
    *"aZ9'.|<>é東🙂 \n\t\r\x85\xa0  ",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.json")


def reference_token_ids(path, texts):
    encoded = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    return [encoding.ids for encoding in encoded]


def validate_and_measure_sequences(pieces):
    """Assert that pieces are contiguous and return each sequence's token count and window size."""
    token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (
            piece.offset == token_counts[piece.sequence_id, piece.window]
            and piece.length > 0
        )
        token_counts[piece.sequence_id, piece.window] += piece.length
    return [(num_tokens, window) for (_, window), num_tokens in token_counts.items()]


def pack_and_evict_token_ids(docs_df, tokenizer_path):
    """Pack ``docs_df``, then unpersist the token IDs cached on disk to simulate executor loss."""
    get_persistent_rdds = docs_df.sparkSession.sparkContext._jsc.getPersistentRDDs
    existing_rdd_ids = set(get_persistent_rdds())
    packed_df = pack_documents(docs_df, tokenizer_path, 1, pool_bytes=500)
    (rdd_id,) = set(get_persistent_rdds()) - existing_rdd_ids
    assert not get_persistent_rdds()[rdd_id].getStorageLevel().useMemory()
    get_persistent_rdds()[rdd_id].unpersist(True)
    return packed_df


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_reference_tokenizer(name):
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(FRAGMENTS, rng.integers(12))) for _ in range(20_000)]
    path = tokenizer_file(name)
    assert TextEncoder(path).encode(pa.array(texts)).to_pylist() == reference_token_ids(
        path, texts
    )


def test_word_cache_resets_when_full():
    cache_misses = []

    def encode_as_lengths(words):
        cache_misses.extend(words)
        return pa.array([[len(word)] for word in words], TOKEN_IDS_TYPE)

    split_before_space = np.zeros((256, 256), bool)
    split_before_space[:, ord(" ")] = True
    cache = WordCache(encode_as_lengths, capacity=50)
    for text in (b" a a bb", b" bb ccc", b" a"):
        ids = cache.encode(
            np.frombuffer(text, np.uint8), np.array([0, len(text)]), split_before_space
        )
        assert ids.to_pylist() == [[len(word) + 1 for word in text.split()]]
    assert cache_misses == [" a", " bb", " ccc", " a"]


def test_gaps_in_long_windows_are_filled_from_shorter_tiers():
    packs = pack_tiers([12, 4, 5, 3, 2, 2], tiers=(4, 8, 16))
    layout = [(pack.window, [piece.length for piece in pack.pieces]) for pack in packs]
    assert layout == [(16, [12, 4]), (8, [5, 3]), (4, [2, 2])]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=60))
def test_every_token_is_packed_once_with_at_most_one_partial_pack(lengths):
    packs = pack_tiers(lengths, (4, 8, 16))
    pieces = [piece for pack in packs for piece in pack.pieces]
    tokens = sorted((p.source, p.skip + pos) for p in pieces for pos in range(p.length))
    assert tokens == [
        (source, pos) for source, length in enumerate(lengths) for pos in range(length)
    ]
    assert [pack.window for pack in packs if pack.gap] in ([], [16])
    assert all(
        pack.used == sum(p.length for p in pack.pieces) <= pack.window for pack in packs
    )


def test_step_groups_balance_tokens_and_attention_cost_across_ranks():
    lengths = np.random.default_rng(0).lognormal(5.5, 1, 8000).astype(int).clip(1, 2048)
    steps = defaultdict(lambda: defaultdict(list))
    for step, rank, pack in step_groups(
        pack_tiers(lengths.tolist(), (512, 1024, 2048)), 4, 2048
    ):
        steps[step][rank].append(pack)
    partial_steps = 0
    compute_cost = 0
    synchronised_cost = 0
    for ranks in steps.values():
        assert len({pack.window for packs in ranks.values() for pack in packs}) == 1
        partial_steps += [
            sum(pack.window for pack in packs) for packs in ranks.values()
        ] != [2048] * 4
        costs = [sum(pack.attention_cost for pack in packs) for packs in ranks.values()]
        compute_cost = compute_cost + sum(costs)
        synchronised_cost = synchronised_cost + 4 * max(costs)
    assert partial_steps <= 3 and compute_cost / synchronised_cost > 0.99


def test_edge_case_rows_are_fully_packed_across_multiple_pools(spark, vocabulary):
    rows = make_edge_case_rows() + [(9, "the same row")] * 300
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    packed_df = pack_documents(
        docs_df, vocabulary, 1, tiers=(64, 256), pool_bytes=100_000
    )
    pieces = packed_df.collect()
    packed_ids = Counter(
        (piece.doc_id, piece.doc_tokens, pos, token)
        for piece in pieces
        for pos, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    )
    assert packed_ids == Counter(
        (doc_id, len(ids) + 1, pos, token)
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(vocabulary, [text or "" for _, text in rows])
        )
        for pos, token in enumerate([*ids, 1])
    )
    pieces_per_pool = Counter(
        piece.sequence_id >> 32 for piece in pieces if piece.doc_id == 9
    )
    assert len(pieces_per_pool) > 5 and max(pieces_per_pool.values()) < 100
    assert sum(
        num_tokens != window
        for num_tokens, window in validate_and_measure_sequences(pieces)
    ) <= len(pieces_per_pool)


def test_edge_case_rows_are_packed_in_doc_id_and_text_order(spark, vocabulary):
    rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""),
    )
    chunks = [
        (doc_id, start, min(256, len(ids) + 1 - start))
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(vocabulary, [text or "" for _, text in rows])
        )
        for start in range(0, len(ids) + 1, 256)
    ]
    packs = pack_tiers([length for _, _, length in chunks], (64, 256))
    packed_df = pack_documents(
        make_documents_df(spark, make_edge_case_rows(), 1),
        vocabulary,
        1,
        tiers=(64, 256),
    )
    assert [
        (p.doc_id, p.start, p.length, p.sequence_id, p.window, p.step_id, p.rank)
        for p in sorted(packed_df.collect(), key=lambda p: (p.sequence_id, p.offset))
    ] == [
        (
            chunks[source][0],
            chunks[source][1] + skip,
            length,
            sequence_id,
            pack.window,
            step,
            rank,
        )
        for sequence_id, (step, rank, pack) in enumerate(step_groups(packs, 8, 256))
        for length, source, skip in pack.pieces
    ]


@pytest.mark.parametrize("count", [1, 40])
def test_packing_preserves_partitioning_without_shuffling_token_ids(
    spark, vocabulary, monkeypatch, count
):
    original_map_groups = packing.map_groups
    shuffled_dtypes = set()

    def spy_map_groups(df, *args):
        shuffled_dtypes.update(dtype for _, dtype in df.dtypes)
        return original_map_groups(df, *args)

    def collect_doc_ids_by_partition(df):
        return [
            {row.doc_id for row in partition} for partition in df.rdd.glom().collect()
        ]

    monkeypatch.setattr(packing, "map_groups", spy_map_groups)
    docs_df = make_documents_df(
        spark, [(n, "word " * 9 * n) for n in range(count)], partitions=5
    )
    packed_df = pack_documents(docs_df, vocabulary, 1, tiers=(16, 64), pool_bytes=5000)
    assert shuffled_dtypes == {"int", "bigint"} and "Exchange" not in get_final_plan(
        packed_df
    )
    assert collect_doc_ids_by_partition(packed_df) == collect_doc_ids_by_partition(
        docs_df.select("doc_id", "text")
    )


def test_evicted_token_ids_are_recomputed(spark, vocabulary):
    docs_df = make_documents_df(spark, make_edge_case_rows()[:-1])
    expected = pack_documents(docs_df, vocabulary, 1, pool_bytes=500).collect()
    assert pack_and_evict_token_ids(docs_df, vocabulary).collect() == expected


def test_recomputation_raises_if_source_text_changed(spark, vocabulary, tmp_path):
    csv_path = tmp_path / "documents.csv"
    csv_path.write_text("1,a b c d e")
    packed_df = pack_and_evict_token_ids(
        spark.read.csv(str(csv_path), "doc_id long, text string"), vocabulary
    )
    csv_path.write_text("1,the other")
    with pytest.raises(PythonException, match="documents changed"):
        packed_df.collect()


def test_sequences_are_assembled_in_order_and_padded(spark, vocabulary):
    packed_df = pack_documents(
        make_documents_df(spark, [(1, "a b c"), (2, None)]), vocabulary, 1, tiers=[8]
    )
    (sequence,) = assemble_sequences(packed_df, pad_id=50256).collect()
    (ids,) = reference_token_ids(vocabulary, ["a b c"])
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        *ids,
        1,
        1,
        50256,
        50256,
        50256,
    ]
    assert sequence.lengths == [4, 1]


def test_empty_input_returns_no_pieces(spark, vocabulary):
    assert pack_documents(make_documents_df(spark, []), vocabulary, 1).count() == 0


def test_query_covers_every_document_with_minimal_padding(
    spark, medium_dir, vocabulary
):
    doc_ids, texts = zip(*read_sample_rows(medium_dir))
    ids_by_doc = {
        doc_id: np.array([*ids, 1], "<u4")
        for doc_id, ids in zip(doc_ids, reference_token_ids(vocabulary, texts))
    }
    pieces = queries.packed_sequences(spark, medium_dir).collect()
    token_counts = Counter()
    for piece in sorted(pieces):
        ids = ids_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (token_counts[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        token_counts[piece.doc_id] += piece.length
    assert token_counts == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    windows = [window for _, window in validate_and_measure_sequences(pieces)]
    assert (
        set(windows) == {512, 1024, 2048}
        and 0 <= sum(windows) - token_counts.total() < 2048
    )
