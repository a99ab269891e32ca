"""Nearest-centroid language identification with multiple centroids per language.

Each text is encoded as a unit vector of TF-IDF weights over hashed character n-grams. Spherical
k-means fits a few centroids per language, so different registers or scripts can have their own. A
text is assigned the language of the centroid with the highest cosine similarity, and is rejected if
that is below a threshold. Short texts score low against every centroid, so the threshold depends on
text length.

Document frequencies and rejection thresholds are computed from all labelled rows. Only clustering
uses a sample, of at most ``sample_size`` distinct texts per language.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    broadcast,
    col,
    floor,
    log2,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from tillscope.llm import corpus
from tillscope.llm.arrays import lengths_to_offsets, find_run_offsets
from tillscope.llm.tasks import Batches, Columns, map_groups, map_partitions, map_values
from tillscope.operators.ordering import top_k
from tillscope.sources.literals import create_literal_df

UNDETERMINED = "und"

FEATURES = 1 << 16
LONGEST_NGRAM = 3

# Caps the size of the broadcast model: each centroid takes 256 KiB.
MAX_LANGUAGES = 256

_SPACE = ord(" ")
_CHARACTERS_AT_ONCE = 1 << 18
_MIN_TEXTS_PER_CENTROID = 25
_KMEANS_TURNS = 10

# Batch short texts to amortise NumPy call overhead while the arrays still fit in the CPU cache.
_GROUP_CHARACTERS = 1 << 16

# Unlike raw texts, vectors are bounded in size, which also bounds the sample that one task clusters.
_VECTORS = "lang string, draw double, features binary, weights binary"
_CENTROIDS = "lang string, centroid binary"


class SparseVector(NamedTuple):
    features: np.ndarray
    weights: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        return self.weights @ centroids.take(self.features, axis=0)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``centroids`` has one unit-norm column per entry of ``languages``.

    ``floors`` maps each language to its rejection thresholds, as two rows: the square root of the
    feature count, and the minimum accepted cosine similarity. Intermediate values are interpolated.
    """

    idf: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    floors: dict[str, np.ndarray]

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Return the nearest language, its cosine similarity, and whether the text is rejected."""
        return next(self.predict_all([text]))

    def predict_all(self, texts: Iterable[str]) -> Iterator[tuple[str, float, bool]]:
        """Yield a prediction for each text; faster than calling :meth:`predict` repeatedly."""
        for text_batch in _batch_texts(texts):
            letter_mask = [any(map(str.isalpha, text)) for text in text_batch]
            vectors = vectorise(compress(text_batch, letter_mask), self.idf)
            for has_letter in letter_mask:
                if has_letter and self.languages:
                    yield self._judge(next(vectors))
                else:
                    yield UNDETERMINED, 0.0, not has_letter

    def _judge(self, vector: SparseVector) -> tuple[str, float, bool]:
        cosines = vector.cosines(self.centroids)
        nearest = cosines.argmax()
        language = self.languages[nearest]
        cosine = min(float(cosines[nearest]), 1.0)
        threshold = np.interp(len(vector.features) ** 0.5, *self.floors[language])
        return language, cosine, bool(cosine < threshold)


def fit_languages(
    docs: DataFrame,
    max_centroids: int = 4,
    sample_size: int = 1000,
    threshold_ratio: float = 0.4,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and at least one letter in ``text``.

    Each language gets up to ``max_centroids``, fewer if it has few texts. The rejection threshold is
    ``threshold_ratio`` times the mean cosine of labelled texts of the same language and size.
    """
    labelled = docs.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}")).select(
        col("lang").cast("string").alias("lang"), corpus.valid_utf8_text()
    )
    presampled = _presample_by_language(labelled, sample_size)
    idf = _compute_idf(labelled)
    vectors = map_partitions(presampled, partial(_vectorise_batches, idf), _VECTORS)
    sample = top_k(vectors, ["draw"], sample_size, within=["lang"])
    centroids_df = map_groups(
        sample, ["lang"], partial(_fit_centroids, max_centroids), _CENTROIDS
    )
    centroid_rows = sorted(centroids_df.collect())
    matrix = np.frombuffer(b"".join(row.centroid for row in centroid_rows), np.float32)
    languages = tuple(row.lang for row in centroid_rows)
    model = LanguageModel(idf, languages, matrix.reshape(-1, FEATURES).T.copy(), {})
    return replace(
        model, floors=_compute_rejection_thresholds(labelled, model, threshold_ratio)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity, 0 to 1) and ``rejected``, using only ``text``.

    Null texts and texts without letters are labelled ``und``, scored 0 and rejected. All others get
    the nearest language even if rejected, with ties broken alphabetically. A model with no languages
    labels these texts ``und`` too, but does not reject them.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        return list(zip(*broadcast_model.value.predict_all(_iter_strings(texts))))

    predict_udf = map_values(
        docs.sparkSession, predict, "lang_pred string, score double, rejected boolean"
    )
    predictions = docs.select(
        corpus.pack_row(), predict_udf(corpus.valid_utf8_text()).alias("verdict")
    )
    outputs = {
        name: col("verdict")[name] for name in ("lang_pred", "score", "rejected")
    }
    return corpus.unpack_row(predictions, **outputs)


def count_ngrams(*texts: str) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features and counts. Runs of non-letters collapse to one space.

    Features are sorted in ascending order, and those of text ``n`` are offset by ``n * FEATURES``.
    """
    chunk_counts = [_count_features(chunk) for chunk in _hash_ngrams(texts)]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    totals = sum(
        np.bincount(features, counts, FEATURES) for features, counts in chunk_counts
    )
    return np.flatnonzero(totals), totals[totals > 0]


def vectorise(texts: Iterable[str], idf: np.ndarray) -> Iterator[SparseVector]:
    """Yield the L2-normalised TF-IDF vector of each text."""
    for text_batch in _batch_texts(texts):
        flat_indices, counts = count_ngrams(*text_batch)
        features = (flat_indices & (FEATURES - 1)).astype(np.intp)
        weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
        for start, stop in pairwise(
            find_run_offsets(flat_indices // FEATURES).tolist()
        ):
            text_weights = weights[start:stop]
            yield SparseVector(
                features[start:stop],
                text_weights / np.sqrt(text_weights @ text_weights),
            )


def _iter_strings(column: pa.Array) -> Iterator[str]:
    return (text.as_py() for text in column)


def _batch_texts(texts: Iterable[str]) -> Iterator[list[str]]:
    """Batch consecutive texts up to ``_GROUP_CHARACTERS`` in total; a longer text is its own batch."""
    batch, num_chars = [], 0
    for text in texts:
        if batch and num_chars + len(text) >= _GROUP_CHARACTERS:
            yield batch
            batch, num_chars = [], 0
        batch.append(text)
        num_chars += len(text) + 1
    if batch:
        yield batch


def _hash_ngrams(texts: Sequence[str]) -> Iterator[list[np.ndarray]]:
    """Hash each text's n-grams to feature indices. A single text is processed in chunks.

    Each text includes a leading and a trailing space, which it shares with the adjacent texts.
    """
    joined = " ".join(["", *texts, ""])
    raw_offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    chunk_size = _CHARACTERS_AT_ONCE if len(texts) == 1 else len(joined)
    overlap = np.zeros(0, np.uint32)
    for chunk_start in range(0, len(joined), chunk_size):
        code_points = np.frombuffer(
            joined[chunk_start : chunk_start + chunk_size].encode("utf-32-le"), "<u4"
        )
        chars = np.concatenate([overlap, _case_fold_table().take(code_points)])
        is_space = chars == _SPACE
        is_extra_space = np.append(False, is_space[1:] & is_space[:-1])
        chars = chars[~is_extra_space]
        offsets = raw_offsets - np.flatnonzero(is_extra_space).searchsorted(
            raw_offsets, "right"
        )
        hashes, features_by_length = np.zeros(len(chars) + 1, np.uint32), []
        for shift in range(LONGEST_NGRAM):
            hashes = hashes[:-1]
            hashes += chars[shift:]
            hashes *= np.uint32(0x9E3779B1)
            features = hashes >> 16
            starts = np.maximum(offsets[:-1], len(overlap) - shift).tolist()
            ends = np.maximum(offsets[1:] + 1 - shift, 0).tolist()
            features_by_length.append(
                [features[start:end] for start, end in zip(starts, ends)]
            )
        yield [
            np.concatenate(text_features) for text_features in zip(*features_by_length)
        ]
        overlap = chars[-LONGEST_NGRAM:]


def _count_features(
    features_by_text: list[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Count features by sorting each text's array in place, which is cheaper than one ``np.unique``."""
    for text_idx, features in enumerate(features_by_text):
        features.sort()
        features += text_idx * FEATURES
    flat_indices = np.concatenate(features_by_text)
    run_offsets = find_run_offsets(flat_indices)
    return flat_indices.take(run_offsets[:-1]), np.diff(run_offsets)


@cache
def _case_fold_table() -> np.ndarray:
    """Build a lookup table mapping letters and marks to lowercase and other code points to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    for character in filter(str.isprintable, map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Batches) -> Iterator[Columns]:
        # The extra slot holds the total document count.
        doc_freqs = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            doc_freqs[FEATURES] += batch.num_rows
            for text_batch in _batch_texts(_iter_strings(batch["text"])):
                np.add.at(doc_freqs, count_ngrams(*text_batch)[0] & (FEATURES - 1), 1)
        yield np.flatnonzero(doc_freqs), doc_freqs[doc_freqs > 0]

    partial_counts = map_partitions(
        labelled.select("text"), count_doc_freqs, "feature int, texts long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(FEATURES + 1)
    doc_freqs[totals["feature"].to_numpy()] = totals["texts"].to_numpy()
    return (1 + np.log((1 + doc_freqs[FEATURES]) / (1 + doc_freqs[:-1]))).astype(
        np.float32
    )


def _presample_by_language(labelled: DataFrame, size: int) -> DataFrame:
    """Sample about ``2 * size`` distinct texts per language, taking the lowest hashes (``draw``)."""
    hashed = labelled.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / 2.0**53
    )
    distinct_counts = (
        hashed.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(distinct_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang holds more than {MAX_LANGUAGES} different values")
    fractions = [
        (lang, (2 * size + 50) / max(num_texts, 1))
        for lang, num_texts in distinct_counts
    ]
    fractions_df = create_literal_df(
        labelled.sparkSession, fractions, "lang string, share double"
    )
    sampled = hashed.join(broadcast(fractions_df), "lang").where(
        col("draw") < col("share")
    )
    return sampled.select("lang", "draw", "text").distinct()


def _vectorise_batches(idf: np.ndarray, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        vectors = list(vectorise(_iter_strings(batch["text"]), idf))
        features = [vector.features.astype(np.uint16).tobytes() for vector in vectors]
        yield batch["lang"], batch["draw"], features, [
            v.weights.tobytes() for v in vectors
        ]


def _fit_centroids(wanted: int, sample: pa.Table) -> Iterator[Columns]:
    """Run spherical k-means from a hash-based initial assignment, dropping small outlier clusters."""
    vectors = [
        SparseVector(
            np.frombuffer(row["features"], np.uint16),
            np.frombuffer(row["weights"], np.float32),
        )
        for row in sample.sort_by("position").to_pylist()
    ]
    num_clusters = max(min(wanted, len(vectors) // _MIN_TEXTS_PER_CENTROID), 1)
    assignments = np.arange(len(vectors)) % num_clusters
    for _ in range(_KMEANS_TURNS):
        sums = np.zeros((num_clusters, FEATURES), np.float32)
        for vector, cluster in zip(vectors, assignments):
            sums[cluster, vector.features] += vector.weights
        sums = sums[
            np.bincount(assignments, minlength=num_clusters) * num_clusters * 10
            >= len(vectors)
        ]
        centroids = (sums / np.linalg.norm(sums, axis=1, keepdims=True)).T.copy()
        previous = assignments
        assignments = np.array([v.cosines(centroids).argmax() for v in vectors])
        if np.array_equal(previous, assignments):
            break
    yield sample["lang"][: len(sums)], [centroid.tobytes() for centroid in centroids.T]


def _compute_rejection_thresholds(
    labelled: DataFrame, model: LanguageModel, threshold_ratio: float
) -> dict[str, np.ndarray]:
    """Return ``threshold_ratio`` times the mean cosine of texts to their own language, by size bucket."""
    broadcast_model = labelled.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Iterator[Columns]:
        local_model = broadcast_model.value
        centroid_langs = np.array(local_model.languages, object)
        lang_masks = {lang: centroid_langs == lang for lang in local_model.languages}
        for batch in batches:
            sizes, cosines = [], []
            vectors = vectorise(_iter_strings(batch["text"]), local_model.idf)
            for lang, vector in zip(batch["lang"].to_pylist(), vectors):
                sizes.append(len(vector.features))
                cosines.append(
                    float(vector.cosines(local_model.centroids)[lang_masks[lang]].max())
                )
            yield batch["lang"], sizes, cosines

    means = (
        map_partitions(labelled, score_batches, "lang string, size int, cosine double")
        .groupBy("lang", floor(log2("size")))
        .agg(sqrt(avg("size")), avg(col("cosine").cast("decimal(7, 6)")).cast("double"))
    )
    curves = {lang: [(0.0, 0.0)] for lang in model.languages}
    for lang, _, sqrt_size, cosine in sorted(means.collect()):
        curves[lang].append((sqrt_size, threshold_ratio * cosine))
    return {lang: np.array(curve).T for lang, curve in curves.items()}
