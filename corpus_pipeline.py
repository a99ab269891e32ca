"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage consumes the output of the previous one. All stages except the last preserve the input
schema, including any extra columns. Null text is treated as empty, rows with null or duplicate ids
are processed as ordinary documents, and empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, nullif, when

from tillscope.cli import SESSION_SETTINGS
from tillscope.llm import corpus, queries
from tillscope.llm.exact_dedup import drop_exact_duplicates
from tillscope.llm.language_id import UNDETERMINED, fit_languages, identify_languages
from tillscope.llm.packing import pack_documents
from tillscope.llm.secret_scan import redact_secrets
from tillscope.llm.simhash import drop_near_duplicates
from tillscope.llm.word_cache import tokenizer_file
from tillscope.storage.scratch import new_scratch_path, spooled


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in ``docs``.

    Missing labels are filled with the predicted language. If no rows are labelled, only documents
    without letters are dropped.
    """
    model = fit_languages(docs.where(~corpus.held_out(queries.LANGUAGE_FOLDS)))
    predictions_df = identify_languages(
        docs.select(corpus.pack_row(), "text", "lang"), model
    )
    predicted_lang = nullif("lang_pred", lit(UNDETERMINED))
    return corpus.unpack_row(
        predictions_df.where(~col("rejected")), lang=coalesce("lang", predicted_lang)
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars`` where the text changed. No rows are dropped."""
    redacted_df = redact_secrets(docs.select(corpus.pack_row(), "text"))
    text = col("text")
    original_row = col(corpus.ROW_COLUMN)
    n_chars = when(text != original_row.text, length(text)).otherwise(
        original_row.n_chars
    )
    return corpus.unpack_row(redacted_df, text=text, n_chars=n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed document chunks with their token ids, a CRC32 of the ids, and positions."""
    tokenizer_path = tokenizer_file(queries.PACKING_VOCABULARY)
    chunks_df = pack_documents(docs, tokenizer_path, queries.END_OF_DOCUMENT)
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage's output is written to shared storage as Parquet and read back to avoid
    recomputation. Intermediate output is deleted once the next stage has been written. The final
    output is retained, in the new directory ``output_dir`` if one is given.
    """
    docs = queries.read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with ExitStack() as stack:
        for _, stage in filter_stages:
            with stack.pop_all():
                docs = stack.enter_context(spooled(stage(spark, docs, sf_dir)))
        result_df = final_stage(spark, docs, sf_dir)
        result_path = output_dir or new_scratch_path(spark, "sequences")
        result_df.write.parquet(result_path)
    return spark.read.schema(result_df.schema).parquet(result_path)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn a table of documents into packed token sequences."
    )
    parser.add_argument("corpus", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName("corpus")
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )
    run(spark, args.corpus, args.output)


if __name__ == "__main__":
    main()
