"""Detect credentials in text, including those inside arbitrarily nested escapes, base64 and compression."""

import re
from collections.abc import Iterable, Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from rowtide.llm.columns import valid_utf8_text
from rowtide.llm.unwrapping import unwrap
from rowtide.llm.workers import prepare_workers

# Maps each kind of secret to its pattern and the minimum length of the pattern's last capture group.
RULES = {
    "assign": (
        re.compile(
            rb"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(rb"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(rb"([0-9a-f]{24,})"), 24),
}

# The kind reported for encoded content that was too large to decode, and so cannot be considered clean.
UNOPENED = "unopened"
KINDS = (*RULES, UNOPENED)

# The total size of a text's decoded layers is limited to this multiple of its size, plus this many bytes.
MAX_EXPANSION_FACTOR = 32
EXPANSION_BUDGET_BYTES = 32 << 20

_FINDING_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "encodings": pa.list_(pa.string()),
}


class Finding(NamedTuple):
    """A span of the original text in code points, end exclusive, and its enclosing encodings, outermost first."""

    kind: str
    start: int
    end: int
    encodings: list[str]


def _find_rule_matches(content: bytes) -> Iterator[tuple[str, int, int]]:
    for kind, (pattern, min_length) in RULES.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(content)
            if len(match[pattern.groups]) >= min_length
        )


def _code_point_offsets(content: bytes, byte_offsets: Iterable[int]) -> dict[int, int]:
    """Map UTF-8 byte offsets to code point offsets, rounding up any offset inside a character."""
    boundaries = sorted({0, *byte_offsets})
    continuation_bytes = bytes(range(0x80, 0xC0))
    lengths = (
        len(content[start:end].translate(None, continuation_bytes))
        for start, end in pairwise(boundaries)
    )
    return dict(zip(boundaries, accumulate(lengths, initial=0)))


def find_secrets(
    text: str, expansion_bytes: int = EXPANSION_BUDGET_BYTES
) -> list[Finding]:
    """Return the secrets in all layers of a text, sorted by start then kind, each reported at its outermost layer."""
    content = text.encode()
    encodings_by_match: dict[tuple[str, int, int], list[str]] = {}
    for layer, within_budget in unwrap(
        content, MAX_EXPANSION_FACTOR * len(content) + expansion_bytes
    ):
        for kind, start, end in (
            _find_rule_matches(layer.content)
            if within_budget
            else [(UNOPENED, 0, len(layer.content))]
        ):
            encodings_by_match.setdefault(
                (kind, *layer.locate(start, end)), layer.encodings()
            )
    offsets = _code_point_offsets(
        content, (offset for _, *span in encodings_by_match for offset in span)
    )
    findings = (
        Finding(kind, offsets[start], offsets[end], encodings)
        for (kind, start, end), encodings in encodings_by_match.items()
    )
    return sorted(
        findings,
        key=lambda finding: (finding.start, KINDS.index(finding.kind), finding.end),
    )


def scan_secrets(
    docs: DataFrame, expansion_bytes: int = EXPANSION_BUDGET_BYTES
) -> DataFrame:
    """Add `secrets`, an array of `Finding` structs. Plaintext secrets have an empty `encodings` array.

    Each row is scanned in full and independently, with no shuffle. A null or empty text has no secrets.
    """
    prepare_workers(docs.sparkSession)
    findings_type = pa.list_(pa.struct(_FINDING_FIELDS))

    @arrow_udf(from_arrow_type(findings_type))
    def find_secrets_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_secrets(text, expansion_bytes) for text in texts.to_pylist()],
            findings_type,
        )

    return docs.withColumn("secrets", find_secrets_udf(valid_utf8_text()))
