import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tillscope.llm import language_id, queries
from tillscope.llm.language_id import (
    FEATURES,
    count_ngrams,
    fit_languages,
    identify_languages,
)

LATIN_TO_GREEK = str.maketrans(
    "abcdefghijklmnopqrstuvwxyzäöüß", "αβψδεφγηιξκλμνοπϙρστθωςχυζάόύϐ"
)


@pytest.fixture(scope="module")
def labelled():
    langs = list(SYLLABLES) * 120
    return [
        (n, generate_text(n, 1 + n * 7 % 300, lang), lang)
        for n, lang in enumerate(langs)
    ]


@pytest.fixture(scope="module")
def model(spark, labelled):
    return fit_languages(make_documents_df(spark, labelled), sample_size=100)


def reference_ngram_counts(text):
    """Count hashed n-gram features one at a time. Assumes the text has no combining marks."""
    normalized = re.sub(
        " +", " ", "".join(c.lower() if c.isalpha() else " " for c in f" {text} ")
    )
    counts = Counter()
    for start in range(len(normalized)):
        ngram_hash = 0
        for char in normalized[start : start + 3]:
            ngram_hash = (ngram_hash + ord(char)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 16] += 1
    return counts


@pytest.mark.parametrize("repeats", [1, 300_000])
def test_ngrams_cover_full_text_and_normalize_case_and_separators(repeats):
    _, counts = count_ngrams("ab, 12 ABC!" * repeats)
    padded = " ab abc" * repeats + " "
    ngrams = Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )
    assert sorted(counts) == sorted(ngrams.values())


def test_ngrams_do_not_cross_document_boundaries():
    rng = random.Random(0)
    texts = [
        "",
        " ",
        *("".join(rng.choices("aBé東🙂1 \n\0", k=n % 7)) for n in range(500)),
        "",
    ]
    assert list(zip(*count_ngrams(*texts))) == [
        (text_index * FEATURES + feature, count)
        for text_index, text in enumerate(texts)
        for feature, count in sorted(reference_ngram_counts(text).items())
    ]


def test_predict_all_batches_short_texts_and_processes_long_texts_individually(
    model, monkeypatch
):
    short_texts = [
        generate_text(n, 20, lang) for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    texts = [*short_texts, generate_text(1, 60_000), *short_texts]
    expected = list(map(model.predict, texts))
    batch_sizes = []

    def count_ngrams_spy(*batch):
        batch_sizes.append(len(batch))
        return count_ngrams(*batch)

    monkeypatch.setattr(language_id, "count_ngrams", count_ngrams_spy)
    assert list(model.predict_all(texts)) == expected
    assert batch_sizes == [60, 1, 60]


def test_batched_idf_and_predictions_match_per_row_results_for_edge_cases(spark):
    rows = [(*row, "en") for row in make_edge_case_rows()] + [
        (8, "12 + 34", "en"),
        (9, generate_text(9, 40), None),
    ]
    docs = make_documents_df(spark, rows, partitions=1)
    model = fit_languages(docs)
    train_texts = [
        text for _, text, lang in rows if lang and any(map(str.isalpha, text or ""))
    ]
    doc_freq = np.bincount(
        [f for text in train_texts for f in reference_ngram_counts(text)],
        None,
        FEATURES,
    )
    assert np.array_equal(
        model.idf, np.float32(1 + np.log((1 + len(train_texts)) / (1 + doc_freq)))
    )
    predictions_df = identify_languages(docs, model).select(
        "doc_id", "lang_pred", "score", "rejected"
    )
    assert Counter(map(tuple, predictions_df.collect())) == Counter(
        (doc_id, *model.predict(text or "")) for doc_id, text, _ in rows
    )


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert (
        set(model.languages) == set(SYLLABLES)
        and min(Counter(model.languages).values()) > 1
    )
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-5)


def test_accepts_unseen_texts_and_rejects_unknown_scripts_at_any_length(model):
    for num_words in (3, 30, 3000):
        for lang in SYLLABLES:
            text = generate_text(1000 + num_words, num_words, lang)
            predicted, score, rejected = model.predict(text)
            assert (predicted, rejected) == (lang, False) and 0 < score <= 1
            predicted, _, rejected = model.predict(text.translate(LATIN_TO_GREEK))
            assert predicted in SYLLABLES and rejected


def test_language_with_two_scripts_gets_centroids_for_both(spark, labelled):
    mixed_script_rows = [
        (n, text.translate(LATIN_TO_GREEK) if lang == "fi" and n % 2 else text, lang)
        for n, text, lang in labelled
    ]
    model = fit_languages(make_documents_df(spark, mixed_script_rows))
    text = generate_text(999, 200, "fi")
    for lang, score, _ in map(model.predict, (text, text.translate(LATIN_TO_GREEK))):
        assert lang == "fi" and score > 0.9


def test_model_does_not_depend_on_partitioning_or_ids(spark, labelled, model):
    null_id_rows = [(None, text, lang) for _, text, lang in reversed(labelled)]
    refit_model = fit_languages(
        make_documents_df(spark, null_id_rows, 7), sample_size=100
    )
    assert refit_model.languages == model.languages and np.array_equal(
        refit_model.centroids, model.centroids
    )


def test_fits_and_predicts_on_edge_case_rows(spark, labelled):
    rows = [(*row, "en") for row in [*make_edge_case_rows(), (8, "12 + 34 🙂")]] + [
        (9, generate_text(9, 40), None)
    ]
    model = fit_languages(
        with_conflicting_columns(make_documents_df(spark, rows + labelled))
    )
    docs = with_conflicting_columns(make_documents_df(spark, rows))
    predictions_df = identify_languages(docs, model)
    assert predictions_df.columns == [*docs.columns, "lang_pred", "rejected"]
    predictions = predictions_df.collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
        elif len(row.text) > 100:
            assert (row.lang_pred, row.rejected) == ("en", False)


def test_model_without_labels_accepts_text_containing_letters(spark):
    model = fit_languages(make_documents_df(spark, []))
    assert model.predict("some words") == ("und", 0, False)
    assert identify_languages(make_documents_df(spark, []), model).count() == 0


def test_fit_raises_on_high_cardinality_labels(spark):
    with pytest.raises(ValueError, match="different values"):
        fit_languages(
            make_documents_df(spark, [(n, "text", f"label {n}") for n in range(300)])
        )


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    true_labels = {
        doc_id: lang for doc_id, _, lang in read_sample_rows(medium_dir, "lang")
    }
    rows = queries.document_languages(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
    assert (
        len(rows) == len(true_labels) and np.mean([row.rejected for row in rows]) < 0.01
    )
