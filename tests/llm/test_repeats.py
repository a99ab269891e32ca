import hashlib
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal
from tillscope.llm import queries
from tillscope.llm.anchors import find_anchor_runs
from tillscope.llm.arrays import flatten_bytes
from tillscope.llm.repeats import remove_repeats
from tillscope.llm.suffix_arrays import suffix_arrays


def brute_force_remove_repeats(rows, min_length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        t[pos : pos + min_length]
        for t in texts
        for pos in range(len(t) - min_length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - min_length + 1):
            if window_counts[text[pos : pos + min_length]] > 1:
                repeat_mask[pos : pos + min_length] = True
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(text)), repeat_mask.__getitem__)
            if is_repeat
        ]
        cleaned_text = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], cleaned_text


def collect_cleaned_rows(docs_df, *args):
    rows = remove_repeats(docs_df, *args).collect()
    return [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), row.kept) for row in rows
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.one_of(st.binary(max_size=40), st.text("ab", max_size=80).map(str.encode))
    )
)
def test_lyndon_grouping_matches_naive_suffix_sort(texts):
    content, offsets = flatten_bytes(pa.array(texts, pa.binary()))
    expected = [
        start + pos
        for start, text in zip(offsets, texts)
        for pos in sorted(range(len(text)), key=lambda pos, text=text: text[pos:])
    ]
    assert suffix_arrays(content, offsets).tolist() == expected


def test_runs_cover_every_window_once_and_equal_windows_share_an_anchor():
    texts = [
        generate_text(0, 15_000),
        "",
        "ab" * 400,
        "short",
        generate_text(0, 300),
        "x" + "a" * 90,
    ]
    runs = find_anchor_runs(*flatten_bytes(pa.array(texts)), 40, 20)
    anchor_by_window, windows_per_text = {}, Counter()
    for text_idx, start, num_windows, anchor, is_periodic in zip(*runs):
        assert start == windows_per_text[text_idx] and 1 <= num_windows <= 40
        windows_per_text[text_idx] += num_windows
        run_windows = [
            texts[text_idx][pos : pos + 40] for pos in range(start, start + num_windows)
        ]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor
            for window in run_windows
        )
        assert is_periodic or len(set(run_windows)) == len(run_windows)
    assert [windows_per_text[n] for n in range(len(texts))] == [
        max(len(text) - 39, 0) for text in texts
    ]


def test_removes_repeats_of_at_least_200_bytes(spark):
    shared = generate_text(1, 100)
    rows = [
        (1, f"<{shared[:200]}>"),
        (2, f"({shared[:200]})"),
        (3, f"<{shared[250:449]}>"),
        (4, f"({shared[250:449]})"),
        (5, "=" * 200),
        (6, "-" * 201),
    ]
    removed_spans = {
        doc_id: spans
        for doc_id, _, spans, _ in collect_cleaned_rows(make_documents_df(spark, rows))
    }
    assert removed_spans == {
        1: [(1, 201)],
        2: [(1, 201)],
        3: [],
        4: [],
        5: [],
        6: [(0, 201)],
    }


@pytest.mark.parametrize(
    ("length", "passages"), [(1, 12), (7, 2), (40, 1), (40, 500), (200, 3)]
)
def test_shared_periodic_and_edited_texts_match_brute_force(
    spark, cluster_plans, length, passages
):
    rng = random.Random(length)
    shared_texts = [generate_text(n, 5 + 9 * n, "de") for n in range(8)] + [
        "a" * 260,
        "é🙂" * 50,
        "\x00" * 90,
    ]

    def make_fragment():
        text = (
            rng.choice(shared_texts)
            if rng.random() < 0.6
            else generate_text(rng.random(), 30)
        )
        return text[rng.randrange(20) : len(text) - rng.randrange(20)]

    rows = [
        (n, "".join(make_fragment() for _ in range(rng.randint(1, 5))))
        for n in range(150)
    ]
    assert_rows_equal(
        collect_cleaned_rows(make_documents_df(spark, rows), length, passages),
        brute_force_remove_repeats(rows, length),
    )


def test_edge_case_rows_match_brute_force(spark):
    long_text = make_edge_case_rows()[-1][1]
    rows = [
        *make_edge_case_rows(),
        (None, long_text[70_000:90_000]),
        (9, "ab" * 100_000),
        (10, generate_text(1, 60) + "!"),
    ]
    assert_rows_equal(
        collect_cleaned_rows(with_conflicting_columns(make_documents_df(spark, rows))),
        brute_force_remove_repeats(rows, 200),
    )


def test_handles_empty_input_and_text_without_repeats(spark):
    assert collect_cleaned_rows(make_documents_df(spark, [])) == []
    assert collect_cleaned_rows(make_documents_df(spark, [(1, "text")])) == [
        (1, 4, [], b"text")
    ]


def test_query_matches_brute_force(spark, small_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(cleaned_text),
            len(spans),
            hashlib.sha256(cleaned_text).hexdigest(),
        )
        for doc_id, size, spans, cleaned_text in brute_force_remove_repeats(
            read_sample_rows(small_dir), 200
        )
    ]
    assert_rows_equal(queries.repeated_passages(spark, small_dir), expected)
