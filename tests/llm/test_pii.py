"""Tests for PII rules, the tagger and windowed inference. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pytest

from rowtide.llm import jobs, pii
from rowtide.llm.pii_examples import generate_synthetic_examples
from rowtide.llm.pii_rules import find_rule_spans
from rowtide.llm.tagger import Example, Span, Weights, encode_examples, init_tagger
from tests.builders import create_df, collect_sorted
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    sample_rows,
    with_clashing_columns,
)


def digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(card_digits):
    return (
        sum(card_digits[-1::-2])
        + sum(2 * digit - 9 * (digit > 4) for digit in card_digits[-2::-2])
    ) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and is_luhn_valid(digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if PATTERNS[kind][1](match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark, sample_dir):
    return pii.train_pii_tagger(jobs.read_corpus_table(spark, sample_dir))


def test_rule_spans_match_reference_regexes():
    fragments = [
        *"a_@.- +(1é٣",
        "b.c",
        "25",
        "256",
        "007",
        ".1",
        "4111 1111 ",
        "11111111",
    ]
    rng = random.Random(1)
    for text in ("".join(rng.choices(fragments, k=30)) for _ in range(5000)):
        assert find_rule_spans(text) == reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "a@", "+1", "@a.a"])
def test_rules_take_linear_time_on_repetitive_input(unit):
    assert find_rule_spans(unit * 300_000 + " x 10.0.0.1")[-1].kind == "ip"


def test_gradients_match_finite_differences():
    model = init_tagger(["x", "y"], units=3, features=2)
    model = model._replace(
        weights=Weights(*(param.astype(np.float64) for param in model.weights))
    )
    batch = encode_examples(
        [Example("a 12 b", [Span("x", 2, 4)]), Example("@b c", [Span("y", 0, 2)])],
        model.kinds,
    )
    _, gradients = model.loss_and_gradients(*batch)
    for param, gradient in zip(model.weights, gradients):
        step = np.random.default_rng(0).normal(0, 1e-6, param.shape)
        param += step
        loss_plus, _ = model.loss_and_gradients(*batch)
        param -= 2 * step
        loss_minus, _ = model.loss_and_gradients(*batch)
        param += step
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        )


def test_decoding_finds_best_path_and_prefilter_has_no_false_negatives():
    model = init_tagger(["x", "y"])
    rng = np.random.default_rng(0)
    transitions = model.weights.transitions
    transitions += rng.normal(0, 1, transitions.shape)
    scores = (rng.normal(0, 2, (4, 5, 300)) + 5 * np.eye(5, 1)).astype(np.float32)
    paths = np.array(list(product(range(5), repeat=4)))
    padded_paths = np.pad(paths, ((0, 0), (1, 1)))
    path_scores = (
        scores[np.arange(4), paths].sum(axis=1)
        + transitions[padded_paths[:, :-1], padded_paths[:, 1:]].sum(axis=1)[:, None]
    )
    best_paths = paths[path_scores.argmax(axis=0)]
    candidate_mask = model.may_hold_spans(scores)
    assert (model.best_tags(scores).T == best_paths).all()
    assert (
        not best_paths[~candidate_mask].any()
        and best_paths[candidate_mask].any()
        and not candidate_mask.all()
    )


def test_precision_and_recall_on_held_out_examples(tagger, samples):
    examples = generate_synthetic_examples(
        [row["text"] or "" for row in sample_rows(samples / "sf0.001")], 2000, seed=99
    )
    expected = {
        (row, span) for row, example in enumerate(examples) for span in example.spans
    }
    predicted = pii.predict_spans(tagger, [example.text for example in examples])
    predicted = {(row, span) for row, spans in enumerate(predicted) for span in spans}
    assert len(predicted & expected) >= 0.95 * max(len(predicted), len(expected))


def test_span_is_detected_once_regardless_of_window_boundaries(tagger):
    offsets = range(pii.WINDOW - 2 * pii.OVERLAP, pii.WINDOW + pii.OVERLAP)
    texts = [
        ("of the " * 200)[-offset:] + "(212) 555-0147" + " and so on" * 60
        for offset in offsets
    ]
    assert pii.predict_spans(tagger, texts) == [
        [Span("phone", offset, offset + 14)] for offset in offsets
    ]


def test_overlap_resolution_selects_max_weight_disjoint_spans():
    left = Span("a", 0, 4)
    middle = Span("b", 3, 6)
    right = Span("a", 4, 9)
    assert pii.resolve_overlapping_spans({left: 2, middle: 3, right: 2}) == [
        left,
        right,
    ]
    assert pii.resolve_overlapping_spans({left: 1, middle: 3, right: 1}) == [middle]


def test_redacts_rule_and_model_spans_and_preserves_other_text(spark, tagger):
    text = "é😀 write to jo.doe@example.com or call (212) 555-0147 about 1234567890123456 by 2024-01-31, version 3.1."
    expected = (
        "é😀 write to <EMAIL> or call <PHONE> about <CARD> by 2024-01-31, version 3.1."
    )
    docs = with_clashing_columns(
        create_df(
            spark,
            DOCUMENT_SCHEMA,
            [(None, text), (None, text), *enumerate(EDGE_CASE_TEXTS)],
        )
    )
    redacted_df = pii.redact_pii(docs, tagger)
    assert collect_sorted(redacted_df, "doc_id", "text") == [
        (None, expected),
        (None, expected),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    assert_clashing_columns_kept(redacted_df)
    assert (
        collect_sorted(pii.find_pii(docs, tagger), "pii.by_rule")
        == [([],)] * len(EDGE_CASE_TEXTS) + [([True, False, False],)] * 2
    )
    assert pii.redact_pii(create_df(spark, DOCUMENT_SCHEMA), tagger).isEmpty()


def test_sample_report_keeps_rule_spans_and_adds_only_pii(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] or "" for row in sample_rows(sample_dir)}
    report, model_matches = jobs.personal_data_spans(spark, sample_dir).collect(), []
    assert len(report) == len(texts)
    for doc_id, *counts, digest, serialized_spans in report:
        spans = sorted(reference_spans(texts[doc_id]), key=lambda span: span[1])
        rule_spans = [":".join(map(str, span)) for span in spans]
        assert counts == [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        assert digest == hashlib.sha256(",".join(rule_spans).encode()).hexdigest()
        assert [
            span for span in serialized_spans.split(",") if span in rule_spans
        ] == rule_spans
        model_spans = (
            span.split(":")
            for span in serialized_spans.split(",")
            if span and span not in rule_spans
        )
        model_matches += [
            texts[doc_id][int(start) : int(end)] for _, start, end in model_spans
        ]
    assert model_matches and all(
        re.fullmatch(r"[0-9+() .-]+", value) for value in model_matches
    )
