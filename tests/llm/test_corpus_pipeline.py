from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillscope.llm.word_cache import tokenizer_file
from tillscope.storage.files import SharedPath
from tillscope.storage.scratch import get_checkpoint_dir


def run_stages(spark, docs, output_dir):
    """Run each stage, materializing its output as Parquet, and return the rows by stage name."""
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(output_dir)).write.parquet(str(output_dir / name))
        input_df = docs
        docs = spark.read.parquet(str(output_dir / name))
        assert name == "packing" or docs.dtypes == input_df.dtypes
        results[name] = docs.collect()
    return results


@pytest.fixture(scope="module")
def clean():
    return [
        (n, generate_text(n, 150, lang), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20, 100)
    ]


def test_each_stage_consumes_previous_stage_output(spark, clean, tmp_path):
    long_text = generate_text(50, 4000)
    dirty_rows = [
        (10, "совсем другой язык " * 30, None),
        (11, "12345 !!!", "en"),
        (12, generate_text(12, 80, "de"), None),
        (13, long_text, "en"),
        (15, long_text, "en"),
        (14, long_text + " more", "en"),
        # The password is a fake test value.
        (16, generate_text(16, 80) + " password=hunter22", "en"),
    ]
    data_dir = str(tmp_path / "tables")
    make_documents_df(spark, clean + dirty_rows).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    chunks = sorted(corpus_pipeline.run(spark, data_dir).collect())

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    decoded_texts = {}
    for doc_id in {chunk.doc_id for chunk in chunks}:
        packed_ids = b"".join(chunk.ids for chunk in chunks if chunk.doc_id == doc_id)
        decoded_texts[doc_id] = tokenizer.decode(
            np.frombuffer(packed_ids, "<u4")[:-1].tolist()
        )
    redacted_text = generate_text(16, 80) + " password=[REDACTED]"
    retained_texts = {
        12: generate_text(12, 80, "de"),
        14: long_text + " more",
        16: redacted_text,
    }
    assert decoded_texts == {doc_id: text for doc_id, text, _ in clean} | retained_texts
    scratch_dir = SharedPath(spark, get_checkpoint_dir(spark)) / "tillscope"
    assert not [name for name in scratch_dir.names() if name.startswith("spool")]


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, clean, tmp_path
):
    # The token is a fake test value.
    row_with_secret = (8, generate_text(8, 50) + " token=abcdef")
    docs = with_conflicting_columns(
        make_documents_df(spark, [*clean, *make_edge_case_rows(), row_with_secret])
    )
    rows_by_stage = run_stages(spark, docs, tmp_path)

    def count_small_ids(stage):
        return Counter(
            row.doc_id
            for row in rows_by_stage[stage]
            if row.doc_id in (None, *range(10))
        )

    assert count_small_ids("language_id") == {None: 2, 4: 3, 5: 1, 6: 1, 7: 1, 8: 1}
    assert count_small_ids("exact_dedup") == {None: 1, 4: 1, 5: 1, 6: 1, 7: 1, 8: 1}
    assert (
        count_small_ids("secret_scan")
        == count_small_ids("simhash_near_dedup")
        == count_small_ids("exact_dedup")
    )
    assert count_small_ids("packing").keys() == count_small_ids("exact_dedup").keys()
    for row in rows_by_stage["secret_scan"]:
        assert (
            row.lang in SYLLABLES
            and row.n_chars == len(row.text)
            and "abcdef" not in row.text
        )
        assert (row.row, row.findings, row.score) == (
            "my row",
            "my findings",
            "my score",
        )


def test_all_stages_handle_empty_input(spark, tmp_path):
    assert not any(run_stages(spark, make_documents_df(spark, []), tmp_path).values())


def test_cli_writes_packed_chunks_for_most_sample_documents(spark, small_dir, tmp_path):
    corpus_pipeline.main([small_dir, str(tmp_path / "pieces")])
    num_packed_docs = (
        spark.read.parquet(str(tmp_path / "pieces")).select("doc_id").distinct().count()
    )
    num_distinct_texts = len({text for _, text in read_sample_rows(small_dir)})
    assert 0.9 * num_distinct_texts < num_packed_docs <= num_distinct_texts
