"""SentencePiece encoding and decoding of a corpus, in a single pass without a shuffle.

The model file is read once and broadcast, so executors do not need access to it. Each task splits
its texts at boundaries that no merge can cross, and only backtracks through uncached words.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact

from tillscope.llm import corpus
from tillscope.llm.piece_model import SentencePieceModel
from tillscope.llm.tasks import Batches, Columns, map_partitions, rebatch_by_bytes
from tillscope.llm.word_cache import BATCH_BYTES

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODE_BATCH_SIZE = 500


def encode_texts(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, including duplicates.

    A null or empty text produces no ids.
    """
    model = _broadcast_model(docs, model_path)

    def encode(batches: Batches) -> Iterator[Columns]:
        for rows in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            yield rows["doc_id"], model.value.encode(rows["text"])

    return map_partitions(
        docs.select(corpus.doc_id(), corpus.valid_utf8_text()), encode, _ENCODED_SCHEMA
    )


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's token ``ids`` and return ``doc_id`` and ``text``.

    Null ``ids`` produce an empty text. BOS and EOS tokens are dropped, and each invalid UTF-8 byte
    decodes to U+FFFD. An out-of-vocabulary id fails the job, since it means that the ids came from
    a different model.
    """
    model = _broadcast_model(encoded, model_path)

    def decode(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODE_BATCH_SIZE):
                rows = batch.slice(start, _DECODE_BATCH_SIZE)
                yield rows["doc_id"], model.value.decode(rows["ids"])

    ids = array_compact("ids").cast("array<int>").alias("ids")
    return map_partitions(
        encoded.select(corpus.doc_id(), ids), decode, "doc_id long, text string"
    )


def round_trip(docs: DataFrame, model_path: str) -> DataFrame:
    """Encode as in :func:`encode_texts`, and decode the ids into ``decoded`` in the same pass.

    The decoded text equals the input, except that U+2581, the whitespace marker, becomes a space.
    """
    model = _broadcast_model(docs, model_path)

    def encode_and_decode(batches: Batches) -> Iterator[Columns]:
        for rows in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            ids = model.value.encode(rows["text"])
            yield rows["doc_id"], ids, model.value.decode(ids)

    texts = docs.select(corpus.doc_id(), corpus.valid_utf8_text())
    return map_partitions(
        texts, encode_and_decode, f"{_ENCODED_SCHEMA}, decoded string"
    )


def _broadcast_model(df: DataFrame, path: str) -> Broadcast[SentencePieceModel]:
    return df.sparkSession.sparkContext.broadcast(SentencePieceModel(path))
