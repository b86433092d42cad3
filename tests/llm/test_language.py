"""Tests for language identification, using a per-word reference implementation and held-out documents."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
import regex

from rowtide.llm import jobs
from rowtide.llm.language import (
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.builders import create_df, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    documents,
    sample_rows,
    with_clashing_columns,
)

LABELLED_SCHEMA = "lang string, text string"
TRAINING_TEXTS = {
    "en": "The weather is nice, and the children are walking through the garden with nothing to worry about.",
    "de": "Das Wetter ist schön, und die Kinder spielen ohne Überlegung in der Wohnung.",
    "ru": "Погода хорошая, и дети гуляют в саду.",
}


def extract_words(text):
    return [
        word
        for word in regex.findall(r"[\pL\pM]+", text.lower())
        if regex.search(r"\pL", word)
    ]


def extract_features(word, level):
    padded = word if level == 1 else f" {word} "
    return (
        [padded[start : start + level] for start in range(len(padded) - level + 1)]
        if level
        else [word]
    )


FEATURE_COUNTS = {
    level: [
        Counter(
            feature
            for word in extract_words(text)
            for feature in extract_features(word, level)
        )
        for text in TRAINING_TEXTS.values()
    ]
    for level in (0, 4, 3, 2, 1)
}


def compute_word_weights(word):
    for level, counters in FEATURE_COUNTS.items():
        if in_vocab := [
            feature
            for feature in extract_features(word, level)
            if any(feature in counts for counts in counters)
        ]:
            return [
                np.mean(
                    [
                        math.log1p(1e7 * counts[feature] / counts.total())
                        for feature in in_vocab
                    ]
                )
                for counts in counters
            ]
    return [0.0] * len(TRAINING_TEXTS)


def reference_detect_language(text):
    word_counts = Counter(extract_words(text or ""))
    if not word_counts:
        return "und", 0.0
    logits = sum(
        count * np.array(compute_word_weights(word))
        for word, count in word_counts.items()
    ) / math.sqrt(word_counts.total())
    return list(TRAINING_TEXTS)[logits.argmax()], pytest.approx(
        1 / np.exp(logits - logits.max()).sum()
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *TRAINING_TEXTS.items(),
        (None, "unlabelled words"),
        ("en", None),
        ("digits", "123"),
    ]
    return train_language_model(
        with_clashing_columns(create_df(spark, LABELLED_SCHEMA, rows))
    )


def test_scores_match_per_word_backoff_reference(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "talking",
        "ORDNUNG",
        "погодка",
        "qxü",
        "the-und",
        "the-und",
        "漢字",
        "12 + 3",
        "\u0301",
    ]
    predictions_df = identify_languages(
        with_clashing_columns(documents(spark, texts)), model
    )
    rows = collect_sorted(predictions_df, "doc_id", "lang_pred", "score")
    assert rows == [
        (doc_id, *reference_detect_language(text)) for doc_id, text in enumerate(texts)
    ]
    assert [language for _, language, _ in rows[len(EDGE_CASE_TEXTS) :]][:4] == [
        "en",
        "de",
        "ru",
        "de",
    ]
    assert_clashing_columns_kept(predictions_df)


def test_filter_rejects_unknown_scripts_and_texts_without_letters(spark, model):
    docs = documents(spark, ["the garden", "漢字", "123", None])
    assert collect_sorted(filter_by_language_score(docs, model, 0.65)) == [
        (0, "the garden")
    ]
    assert filter_by_language_score(documents(spark, []), model, 0.65).isEmpty()


def test_empty_model_predicts_undetermined_and_rejects_only_texts_without_letters(
    spark,
):
    empty_model = train_language_model(create_df(spark, LABELLED_SCHEMA))
    docs = documents(spark, ["words", "123"])
    assert (
        collect_sorted(identify_languages(docs, empty_model), "lang_pred", "score")
        == [("und", 0.0)] * 2
    )
    assert collect_sorted(filter_by_language_score(docs, empty_model, 0.65)) == [
        (0, "words")
    ]


def test_model_respects_max_features(spark, sample_dir):
    small_model = train_language_model(
        jobs.read_corpus_table(spark, sample_dir), max_features=400
    )
    assert 200 < sum(len(level.weight) for level in small_model.levels) <= 400


def test_held_out_accuracy(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in sample_rows(sample_dir)}
    rows = jobs.predicted_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in labels
    }
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )
