"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

Each query returns digests instead of texts and token ids, so that two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillscope.llm import corpus
from tillscope.llm.exact_dedup import mark_exact_duplicates
from tillscope.llm.language_id import fit_languages, identify_languages
from tillscope.llm.language_model import score_documents
from tillscope.llm.packing import pack_documents
from tillscope.llm.repeats import remove_repeats
from tillscope.llm.secret_scan import RULES, scan_secrets
from tillscope.llm.sentence_pieces import round_trip
from tillscope.llm.sharding import shard_documents
from tillscope.llm.simhash import mark_near_duplicates
from tillscope.llm.vector_dedup import mark_similar_vectors
from tillscope.llm.word_cache import tokenizer_file

SHARDS = 8
PACKING_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
PIECE_VOCABULARY = "piece_bpe_32k.model"

# With N folds, one in N documents is held out when fitting a model.
LANGUAGE_FOLDS = 3
SCORING_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding count per strong rule and the spans of all its findings.

    A strong finding's span covers the full match, while a weak finding's covers only the value.
    ``values_sha256`` hashes the value spans of the strong findings, which are what redaction masks.
    """
    strong_kinds = [rule.kind for rule in RULES if not rule.weak]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column, strong_start: str = "match_start") -> Column:
        def to_entry(finding: Column) -> Column:
            start = when(
                finding.kind.isin(strong_kinds), finding[strong_start]
            ).otherwise(finding.start)
            order = array_position(lit([rule.kind for rule in RULES]), finding.kind)
            span = concat_ws(":", finding.kind, start, finding.end)
            return struct(
                start.alias("start"), order.alias("order"), span.alias("span")
            )

        return array_join(sort_array(transform(findings, to_entry))["span"], ",")

    return scan_secrets(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in strong_kinds
        ),
        sha2(format_spans(filter_findings(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        sha2(format_spans(filter_findings(*strong_kinds), "start"), 256).alias(
            "values_sha256"
        ),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of near-equal byte size."""
    return shard_documents(read_documents(spark, data_dir), SHARDS).select(
        "doc_id",
        "size",
        crc32(corpus.text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95 and the cluster they form."""
    return mark_similar_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in training sequences of up to 2048 tokens."""
    docs = read_documents(spark, data_dir)
    return digest_pieces(
        pack_documents(docs, tokenizer_file(PACKING_VOCABULARY), END_OF_DOCUMENT)
    )


def digest_pieces(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the member to keep."""
    marked = mark_exact_duplicates(read_documents(spark, data_dir))
    return marked.withColumnRenamed("digest", "text_sha256")


EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = corpus.held_out(LANGUAGE_FOLDS)
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its connected component at Hamming distance <= 4."""
    marked = mark_near_duplicates(read_documents(spark, data_dir))
    return marked.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return round_trip(
        read_documents(spark, data_dir), tokenizer_file(PIECE_VOCABULARY)
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all 200-byte substrings that repeat in the corpus."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on four fifths of the corpus."""
    return score_documents(
        read_documents(spark, data_dir), corpus.held_out(SCORING_FOLDS)
    )
