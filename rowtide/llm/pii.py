"""PII detection and redaction, combining rule-based matching with a character-level BiLSTM-CRF.

The model processes every text in full, using overlapping windows to bound memory for any text length. Each window is
decoded independently, and overlapping spans are then resolved across the whole text. The model covers what the rules
miss: national phone numbers, mistyped card numbers, obfuscated email addresses, IPv6 addresses, social security
numbers and IBANs.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    isnotnull,
    length,
    lit,
    pmod,
    shiftright,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from rowtide.llm.columns import valid_utf8_text
from rowtide.llm.pii_examples import PII_TEMPLATES, generate_synthetic_examples
from rowtide.llm.pii_rules import extract_digits, find_rule_spans
from rowtide.llm.tagger import PADDING, Span, Tagger, encode_symbols, train_tagger
from rowtide.llm.workers import prepare_workers

KINDS = tuple(PII_TEMPLATES)

# Any span shorter than the overlap is fully contained in at least one window.
WINDOW = 512
OVERLAP = 64
_WINDOW_BATCH_SIZE = 1024

# Training limits: the number of passages sampled, their length, and the number of labelled examples generated.
SAMPLE_PASSAGES = 1000
PASSAGE_LENGTH = 300
NUM_TRAINING_EXAMPLES = 10_000

# Predicted spans must be whole words that meet these digit counts or patterns, so that plain prose is never redacted.
_MIN_DIGITS = {"card": 13, "phone": 10, "ssn": 9, "iban": 12}
_PLAUSIBILITY_PATTERNS = {
    "email": re.compile(r"(?i)\S+ ?(@|\Wat\W) ?\S+(\.|\Wdot\W)\w+"),
    "ip": re.compile(r"(\d{1,3}\.){3}\d{1,3}|(?i:[0-9a-f]{0,4}:){3,7}\w{1,4}"),
}

_FINDING_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "by_rule": pa.bool_(),
}


def train_pii_tagger(
    docs: DataFrame,
    max_passages: int = SAMPLE_PASSAGES,
    num_examples: int = NUM_TRAINING_EXAMPLES,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on `num_examples` synthetic examples built from up to `max_passages` passages sampled from `docs`.

    To train on manually labelled spans, call `tagger.train_tagger` instead.
    """
    modulus = max(docs.count() // (2 * max_passages), 1)
    hashed_docs = docs.select(
        xxhash64("doc_id", lit(seed)).alias("draw"), valid_utf8_text().alias("text")
    )
    start = (
        pmod(
            shiftright("draw", 32),
            greatest(length("text") - PASSAGE_LENGTH, lit(0)) + 1,
        )
        + 1
    )
    passage = substring("text", start.cast("int"), PASSAGE_LENGTH).alias("passage")
    sample = hashed_docs.where(col("draw") % modulus == 0).select("draw", passage)
    passages = [
        row["passage"] for row in sample.orderBy("draw", "passage").take(max_passages)
    ]
    return train_tagger(
        generate_synthetic_examples(passages, num_examples, seed), KINDS, seed=seed
    )


def _score_windows(
    tagger: Tagger, texts: Sequence[str]
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the text index, start offset and tag scores of each window that may contain a span."""
    symbols = [encode_symbols(text) for text in texts]
    stride = WINDOW - OVERLAP
    windows = (
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(0, max(len(text) - OVERLAP, 1), stride)
    )
    for batch in batched(windows, _WINDOW_BATCH_SIZE):
        padded = b"".join(
            symbols[row][offset : offset + WINDOW].ljust(WINDOW, PADDING)
            for row, offset in batch
        )
        scores = tagger.tag_scores(
            np.frombuffer(padded, np.uint8).reshape(-1, WINDOW).T
        )
        for window_idx in np.flatnonzero(tagger.may_hold_spans(scores)):
            yield *batch[window_idx], scores[:, :, window_idx].copy()


def resolve_overlapping_spans(span_weights: dict[Span, float]) -> list[Span]:
    """Select the non-overlapping spans with the maximum total weight, using weighted interval scheduling."""
    spans = sorted(span_weights, key=lambda span: (span.end, span.start, span.kind))
    ends = [span.end for span in spans]
    best_totals = [0.0]
    for span in spans:
        best_totals.append(
            max(
                best_totals[-1],
                best_totals[bisect_right(ends, span.start)] + span_weights[span],
            )
        )
    selected, remaining = [], len(spans)
    while remaining:
        if best_totals[remaining] == best_totals[remaining - 1]:
            remaining -= 1
        else:
            selected.append(spans[remaining - 1])
            remaining = bisect_right(ends, spans[remaining - 1].start)
    return selected[::-1]


def _is_plausible(span: Span, text: str) -> bool:
    kind = span.kind
    value = text[span.start : span.end]
    if re.search(
        "[0-9A-Za-z]", text[span.start - 1 : span.start] + text[span.end : span.end + 1]
    ):
        return False
    if kind in _PLAUSIBILITY_PATTERNS:
        return bool(_PLAUSIBILITY_PATTERNS[kind].fullmatch(value))
    return len(extract_digits(value)) >= _MIN_DIGITS.get(kind, 0)


def predict_spans(tagger: Tagger, texts: Sequence[str]) -> list[list[Span]]:
    """Predict the spans in each text. Spans further from a window boundary get more weight when resolving overlaps."""
    span_weights: list[defaultdict[Span, float]] = [defaultdict(float) for _ in texts]
    for batch in batched(_score_windows(tagger, texts), _WINDOW_BATCH_SIZE):
        tag_paths = tagger.best_tags(
            np.stack([scores for _, _, scores in batch], axis=2)
        ).T
        for window_idx in np.flatnonzero(tag_paths.any(axis=1)):
            row, offset, _ = batch[window_idx]
            text = texts[row]
            for kind, start, end in tagger.spans_of(tag_paths[window_idx]):
                span = Span(kind, offset + start, min(offset + end, len(text)))
                margin = min(
                    start if offset else OVERLAP,
                    WINDOW - end if offset + WINDOW < len(text) else OVERLAP,
                    OVERLAP,
                )
                if margin and _is_plausible(span, text):
                    span_weights[row][span] += margin * (end - start)
    return [resolve_overlapping_spans(weights) for weights in span_weights]


def _iter_findings(
    tagger: Tagger, texts: Sequence[str]
) -> Iterator[list[tuple[str, int, int, bool]]]:
    """Yield each text's rule spans plus any model spans not contained in one, sorted by start and then kind."""
    kind_order = {
        kind: i for i, kind in enumerate(dict.fromkeys([*KINDS, *tagger.kinds]))
    }
    for text, model_spans in zip(texts, predict_spans(tagger, texts)):
        rule_spans = sorted(find_rule_spans(text), key=lambda span: span.start)
        starts = [span.start for span in rule_spans]
        max_ends = list(accumulate((span.end for span in rule_spans), max, initial=0))
        extra_spans = (
            span
            for span in model_spans
            if max_ends[bisect_left(starts, span.start + 1)] < span.end
        )
        findings = [
            *((*span, True) for span in rule_spans),
            *((*span, False) for span in extra_spans),
        ]
        yield sorted(
            findings,
            key=lambda finding: (finding[1], kind_order[finding[0]], finding[2]),
        )


def _redact_text(text: str, findings: Iterable[tuple[str, int, int, bool]]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a `pii` array of spans, each with its `kind`, `start` and `end` in code points, and a `by_rule` flag.

    Each row is processed in full and independently, without a shuffle. A null or empty text has no spans.
    """
    prepare_workers(docs.sparkSession)
    findings_type = pa.list_(pa.struct(_FINDING_FIELDS))

    @arrow_udf(from_arrow_type(findings_type))
    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array(list(_iter_findings(tagger, texts.to_pylist())), findings_type)

    return docs.withColumn("pii", detect_spans(valid_utf8_text()))


def redact_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each `find_pii` span in `text` with a placeholder for its kind, such as `<EMAIL>`.

    Overlapping spans share one placeholder. No rows are dropped, and null texts and texts without spans are unchanged.
    """
    prepare_workers(docs.sparkSession)

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        text_list = texts.to_pylist()
        return pa.array(
            list(map(_redact_text, text_list, _iter_findings(tagger, text_list))),
            pa.string(),
        )

    return docs.withColumn(
        "text", when(isnotnull("text"), redact_texts(valid_utf8_text()))
    )
