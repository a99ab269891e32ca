"""Tests for invalid UTF-8, which is common in crawled data and allowed in Spark strings."""

import numpy as np
import pytest
from pyspark.sql.functions import col, encode
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import SYLLABLES, make_documents_df, generate_text
from tests.support import assert_rows_equal
from tillscope.llm import queries
from tillscope.llm.exact_dedup import mark_exact_duplicates
from tillscope.llm.language_id import fit_languages, identify_languages
from tillscope.llm.packing import pack_documents
from tillscope.llm.secret_scan import redact_secrets
from tillscope.llm.sentence_pieces import round_trip
from tillscope.llm.word_cache import tokenizer_file

# Synthetic corrupt input: Latin-1, a truncated multibyte character, and invalid start bytes.
INVALID_UTF8_TEXTS = [
    b"caf\xe9 au lait",
    b"caf\xe8 au lait",
    b"five \xe2\x82",
    b"\x80\x80 then \xff words",
]
DECODED_TEXTS = [text.decode(errors="replace") for text in INVALID_UTF8_TEXTS]


def from_bytes(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text binary")
    return df.withColumn("text", col("text").cast("string")).coalesce(1)


def test_redacts_secrets_after_invalid_bytes(spark):
    # The passwords are fake test values.
    texts = [
        b"\xe9\xe9\xe9 password=hunter22 and the rest",
        b"\xe2\x82 token: abcdef",
        INVALID_UTF8_TEXTS[0],
    ]
    redacted_df = redact_secrets(from_bytes(spark, texts))
    assert sorted(
        redacted_df.select("doc_id", col("text").cast("binary")).collect()
    ) == [
        (0, "��� password=[REDACTED] and the rest".encode()),
        (1, "� token: [REDACTED]".encode()),
        (2, INVALID_UTF8_TEXTS[0]),
    ]


def test_sentencepiece_encodes_invalid_bytes_as_replacement_character(spark):
    path = tokenizer_file(queries.PIECE_VOCABULARY)
    expected_ids = SentencePieceProcessor(model_file=path).encode(DECODED_TEXTS)
    rows = sorted(round_trip(from_bytes(spark, INVALID_UTF8_TEXTS), path).collect())
    assert [(row.ids, row.decoded) for row in rows] == list(
        zip(expected_ids, DECODED_TEXTS)
    )


def test_packing_encodes_invalid_bytes_as_replacement_character(spark):
    path = tokenizer_file(queries.PACKING_VOCABULARY)
    encodings = Tokenizer.from_file(path).encode_batch(
        DECODED_TEXTS, add_special_tokens=False
    )
    chunks = sorted(
        pack_documents(from_bytes(spark, INVALID_UTF8_TEXTS), path, end_id=1).collect()
    )
    packed_ids = [np.frombuffer(chunk.ids, "<u4").tolist() for chunk in chunks]
    assert packed_ids == [[*encoding.ids, 1] for encoding in encodings]


def test_language_id_fits_and_predicts_on_invalid_utf8(spark):
    labels = list(SYLLABLES) * 5
    docs = make_documents_df(
        spark, [(n, generate_text(n, 80, lang), lang) for n, lang in enumerate(labels)]
    )
    latin1_df = docs.withColumn("text", encode("text", "ISO-8859-1").cast("string"))
    accepted_df = identify_languages(latin1_df, fit_languages(latin1_df)).where(
        ~col("rejected")
    )
    assert_rows_equal(
        accepted_df.select("doc_id", "lang_pred"), list(enumerate(labels))
    )


def test_texts_differing_only_in_an_invalid_byte_are_not_exact_duplicates(spark):
    assert mark_exact_duplicates(from_bytes(spark, INVALID_UTF8_TEXTS)).where(
        "kept"
    ).count() == len(INVALID_UTF8_TEXTS)
