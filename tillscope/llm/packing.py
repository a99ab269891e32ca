"""Hierarchical packing of documents into training sequences of several lengths (Yao et al., 2025).

Documents are tokenised once and split into chunks that fit the longest window. Chunks are hashed
evenly into pools, regardless of source or id. :mod:`tillscope.llm.tier_packing` then packs each
pool tier by tier and groups it into balanced steps. At most one sequence per pool needs padding.

Packing needs only chunk lengths, so token ids stay on the disk of the executor that encoded them.
One shuffle sends the lengths to the pools, and a second returns the placements.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from tillscope.llm import corpus
from tillscope.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
)
from tillscope.llm.in_place import persist_to_disk, zip_rows
from tillscope.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    rebatch_by_bytes,
)
from tillscope.llm.text_encoder import TextEncoder
from tillscope.llm.tier_packing import pack_tiers, step_groups
from tillscope.llm.word_cache import BATCH_BYTES
from tillscope.sources.literals import create_empty_df

TIERS = (512, 1024, 2048)

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, window int, step_id long, rank int"
)

_CHUNKS = "ticket long, doc_id long, start long, doc_tokens long, ids binary"

# ``home`` is the partition that holds a chunk's token ids. ``places`` has one placement per piece.
_PLACE = "skip int, length long, sequence_id long, offset long, window int, step_id long, rank int"
_PLACES = f"home int, chunk long, places array<struct<{_PLACE}>>"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    tiers: Sequence[int] = TIERS,
    ranks: int = 8,
    pool_bytes: int = 8 << 20,
) -> DataFrame:
    """Pack documents into sequences and return one row per piece, with the ``PIECES`` schema.

    Each document is encoded as its token ids followed by ``end_id``, so a null or empty text yields
    only ``end_id``. Every token belongs to exactly one piece, and duplicate rows are each packed. A
    piece holds ``length`` ids from position ``start``, as little-endian 32-bit integers, and is
    placed at ``offset`` in its sequence.

    Each sequence has a ``window`` from ``tiers`` and is assigned to one of ``ranks`` workers in a
    training step. Only sequences with the longest window can be underfilled. Sequence and step ids
    are unique but not consecutive. Steps are ordered by cost, so shuffle them before training.

    Each task packs about ``pool_bytes`` of text at a time. Encoding and packing run eagerly, and
    pieces stay in the same partition as their source document.
    """
    tiers = sorted(set(tiers))
    if not tiers or tiers[0] < 1 or ranks < 1:
        raise ValueError(
            "packing needs at least one rank and one tier, all of positive size"
        )
    encoder = TextEncoder(tokenizer_path)
    id_type = np.min_scalar_type(max(encoder.largest_id, end_id))
    corpus_bytes = corpus.corpus_size(docs)
    if not corpus_bytes:
        return create_empty_df(docs.sparkSession, PIECES)

    # ``ticket`` is a row id that distinguishes exact duplicates. Sorting keeps it stable on retry.
    indexed_docs = (
        docs.select(corpus.doc_id(), corpus.valid_utf8_text())
        .sortWithinPartitions("doc_id", "text")
        .withColumn("ticket", monotonically_increasing_id())
    )
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)
    chunks = map_partitions(
        indexed_docs,
        partial(_tokenise_into_chunks, broadcast_encoder, end_id, id_type, tiers[-1]),
        _CHUNKS,
    )
    chunks = persist_to_disk(chunks)
    placed_chunks = zip_rows(
        chunks,
        _assign_placements(
            chunks, id_type, corpus_bytes // pool_bytes + 1, tiers, ranks
        ),
    )
    return map_partitions(placed_chunks, partial(_pieces, id_type), PIECES)


def assemble_sequences(pieces: DataFrame, pad_id: int) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to the window and the piece ``lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    group_keys = ("sequence_id", "window", "step_id", "rank")
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded_ids = rpad(token_ids, col("window") * 4, lit(pad_id.to_bytes(4, "little")))
    return (
        pieces.groupBy(*group_keys)
        .agg(sorted_pieces.alias("pieces"))
        .select(
            *group_keys, padded_ids.alias("ids"), col("pieces.length").alias("lengths")
        )
    )


def _tokenise_into_chunks(
    encoder: Broadcast[TextEncoder],
    end_id: int,
    id_type: np.dtype,
    longest: int,
    batches: Batches,
) -> Iterator[Columns]:
    """Encode documents as chunks of at most ``longest`` ids, in a compact dtype to save disk."""
    for docs in rebatch_by_bytes(batches, "text", BATCH_BYTES):
        encoded = encoder.value.encode(docs["text"])
        offsets = encoded.offsets.to_numpy()
        ids = np.insert(encoded.values.to_numpy().astype(id_type), offsets[1:], end_id)
        doc_tokens = np.diff(offsets) + 1
        chunk_counts = -(-doc_tokens // longest)
        doc_idx = np.arange(len(chunk_counts)).repeat(chunk_counts)
        start = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) * longest
        chunks = to_binary_array(
            ids, lengths_to_offsets(np.minimum(doc_tokens[doc_idx] - start, longest))
        )
        yield docs["ticket"].take(doc_idx), docs["doc_id"].take(
            doc_idx
        ), start, doc_tokens[doc_idx], chunks


def _assign_placements(
    chunks: DataFrame,
    id_type: np.dtype,
    num_pools: int,
    tiers: Sequence[int],
    ranks: int,
) -> DataFrame:
    """Return each chunk's ``places``, with the same partitioning and row order as ``chunks``."""
    num_partitions = chunks.rdd.getNumPartitions()
    chunk_lengths = chunks.select(
        pmod(xxhash64("ticket", "start"), lit(num_pools)).cast("int").alias("pool"),
        spark_partition_id().alias("home"),
        monotonically_increasing_id().alias("chunk"),
        (F.length("ids") / id_type.itemsize).cast("int").alias("length"),
    )
    # Repartition explicitly, or Spark would coalesce these small partitions into a few slow tasks.
    repartitioned = chunk_lengths.repartitionById(num_partitions, "pool")
    placements = map_groups(
        repartitioned, ["pool"], partial(_pack_pool, tiers, ranks), _PLACES
    )
    return (
        placements.repartitionById(num_partitions, "home")
        .sortWithinPartitions("chunk")
        .select("places")
    )


def _pack_pool(tiers: Sequence[int], ranks: int, chunks: pa.Table) -> Iterator[Columns]:
    chunks = chunks.sort_by("chunk")
    base_id = chunks["pool"][0].as_py() << 32

    placements = [[] for _ in range(chunks.num_rows)]
    packs = pack_tiers(chunks["length"].to_numpy().tolist(), tiers)
    for sequence, (step, rank, pack) in enumerate(step_groups(packs, ranks, tiers[-1])):
        offset = 0
        for length, chunk_idx, chunk_offset in pack.pieces:
            placement = (
                chunk_offset,
                length,
                base_id + sequence,
                offset,
                pack.window,
                base_id + step,
                rank,
            )
            placements[chunk_idx].append(placement)
            offset += length
    yield chunks["home"], chunks["chunk"], list(map(sorted, placements))


def _pieces(id_type: np.dtype, batches: Batches) -> Iterator[Columns]:
    """Split each chunk into pieces by its ``places``, which must cover all its ids in order."""
    for chunks in rebatch_by_bytes(batches, "ids", BATCH_BYTES):
        content, byte_offsets = flatten_bytes(chunks["ids"])
        chunk_idx = np.arange(chunks.num_rows).repeat(
            pc.list_value_length(chunks["places"])
        )
        chunk_offset, length, *placement_cols = map(
            np.asarray, pc.list_flatten(chunks["places"]).flatten()
        )
        if not np.array_equal(
            np.bincount(chunk_idx, length), np.diff(byte_offsets) // id_type.itemsize
        ):
            raise RuntimeError("the documents changed while they were being packed")
        yield (
            chunks["doc_id"].take(chunk_idx),
            chunks["start"].to_numpy()[chunk_idx] + chunk_offset,
            length,
            to_binary_array(
                content.view(id_type).astype("<u4"), lengths_to_offsets(length)
            ),
            chunks["doc_tokens"].take(chunk_idx),
            *placement_cols,
        )
