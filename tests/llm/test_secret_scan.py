"""Tests for secret scanning. All credentials are fake."""

import base64
import bz2
import gzip
import hashlib
import lzma
import random
import re
import zlib
from urllib.parse import quote

import pytest

from rowtide.llm import jobs, unwrapping
from rowtide.llm.secret_scan import find_secrets, scan_secrets
from rowtide.llm.unwrapping import Layer, unwrap
from tests.builders import create_df, collect_sorted
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_kept,
    sample_rows,
    with_clashing_columns,
)

FAKE_AWS_KEY = "AKIA" + "MADEUP0000000TEST"
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
ENCODERS = {
    "base64": base64.b64encode,
    "url": lambda content: b"".join(b"%%%02X" % byte for byte in content),
    "unicode": lambda content: b"".join(b"\\u%04X" % byte for byte in content),
    "html": lambda content: b"".join(b"&#%d;" % byte for byte in content),
    "gzip": gzip.compress,
    "zlib": zlib.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_plaintext_findings_match_reference_regexes():
    fragments = [
        "token",
        "API_KEY",
        "paſswd",
        "=",
        ":",
        " ",
        '"',
        "abc",
        "é",
        "AKIA",
        "Z9" * 4,
        "0f" * 6,
        "%41",
        "\n",
    ]
    rng = random.Random(1)
    for text in ("".join(rng.choices(fragments, k=25)) for _ in range(2000)):
        assert [
            finding[:3] for finding in find_secrets(text) if not finding.encodings
        ] == reference_spans(text)


@pytest.mark.parametrize(
    "layers",
    [
        *("url", "unicode", "html", "base64"),
        *(
            "url url base64",
            "base64 unicode base64",
            "base64 gzip",
            "url zlib base64 bzip2",
        ),
    ],
)
def test_nested_encodings_map_back_to_the_source_span(layers):
    content = FAKE_AWS_KEY.encode()
    for layer in reversed(layers.split()):
        content = ENCODERS[layer](content)
    text = f"déjà 😀 {content.decode()} vu"
    ((kind, start, end, encodings),) = find_secrets(text)
    assert (kind, text[start:end].rstrip("="), encodings) == (
        "access",
        content.decode().rstrip("="),
        layers.split(),
    )


@pytest.mark.parametrize(
    "text",
    [
        quote('token = "abc/def', safe=""),
        "pass\u200bword=made-up",
        "ｔｏｋｅｎ=made-up",
        r"secret\":\"made-up",
        "api%5Fkey=made-up",
    ],
)
def test_reports_full_span_of_partially_escaped_secret(text):
    assert [finding[:3] for finding in find_secrets(f"é {text} é")] == [
        ("assign", 2, 2 + len(text))
    ]


def test_locates_secret_within_line_wrapped_base64():
    text = (
        "data/"
        + base64.encodebytes(b"." * 102 + FAKE_AWS_KEY.encode() + b"." * 200).decode()
    )
    ((_, start, end, encodings),) = find_secrets(text)
    assert (base64.b64decode(text[start:end]).decode(), encodings) == (
        FAKE_AWS_KEY,
        ["lines", "base64"],
    )


def test_decompression_bomb_is_reported_without_full_decompression():
    bomb = base64.b64encode(
        lzma.compress(b" " * 10**6 + FAKE_AWS_KEY.encode())
    ).decode()
    assert [
        (kind, encodings) for kind, _, _, encodings in find_secrets(bomb, 1000)
    ] == [("unopened", ["base64", "xz"])]
    assert [finding.kind for finding in find_secrets(bomb)] == ["access"]


def test_all_decompression_bombs_are_reported_within_twice_the_byte_limit():
    bombs = b" ".join([base64.b64encode(bz2.compress(b" " * 10**6))] * 50)
    truncated_sizes = [
        len(layer.content)
        for layer, is_decoded in unwrap(bombs, 10**5)
        if not is_decoded
    ]
    assert len(truncated_sizes) == 50 and sum(truncated_sizes) <= 2 * 10**5


def test_long_stream_is_fully_decompressed_after_many_false_zlib_headers():
    filler = "".join(random.Random(0).choices("ghijklm ", k=80_000))
    stream = base64.b64encode(
        zlib.compress(f"{filler} {FAKE_AWS_KEY} ".encode())
    ).decode()
    formulas = "y = x^2 + 1; " * 20_000
    findings = [
        finding
        for finding in find_secrets(f"{formulas}{stream} and so on")
        if finding.kind == "access"
    ]
    assert findings == [
        (
            "access",
            len(formulas),
            len(formulas + stream.rstrip("=")),
            ["base64", "zlib"],
        )
    ]


def test_unwrap_terminates_on_content_that_decodes_to_itself(monkeypatch):
    def identity_decompress(layer, max_bytes):
        yield Layer(layer.content, "quine", layer, lambda *span: span)

    monkeypatch.setattr(unwrapping, "_decompressed", identity_decompress)
    assert [is_decoded for _, is_decoded in unwrap(b"again", 10**6)] == [True, True]


def test_handles_edge_case_and_duplicate_rows(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "ab " * 40_000 + FAKE_AWS_KEY)] * 2]
    scanned_df = scan_secrets(
        with_clashing_columns(create_df(spark, DOCUMENT_SCHEMA, rows))
    )
    clean_rows = [(doc_id, []) for doc_id in range(len(EDGE_CASE_TEXTS))]
    assert (
        collect_sorted(scanned_df, "doc_id", "secrets.start")
        == [(None, [120_000])] * 2 + clean_rows
    )
    assert_clashing_columns_kept(scanned_df)
    assert scan_secrets(create_df(spark, DOCUMENT_SCHEMA)).isEmpty()


def test_scan_tolerates_invalid_utf8(spark):
    malformed_df = spark.range(1).selectExpr(
        f"string(X'FF20') || '{FAKE_AWS_KEY}' AS text"
    )
    assert collect_sorted(scan_secrets(malformed_df), "secrets.start") == [([2],)]


def test_sample_report(spark, sample_dir):
    expected = []
    for row in sample_rows(sample_dir):
        spans = reference_spans(row["text"] or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert collect_sorted(jobs.secret_spans(spark, sample_dir)) == sorted(expected)
