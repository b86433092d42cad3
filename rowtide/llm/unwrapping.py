"""Decode nested encodings in a text, layer by layer, while tracking the source offset of each decoded byte."""

import base64
import bz2
import hashlib
import html
import lzma
import re
import unicodedata
import zlib
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

Span = tuple[int, int]

# Escape patterns by encoding name. Unicode covers backslash escapes, full-width forms and invisible characters.
# A line break only matches after a full line of base64.
_ESCAPES = {
    "url": rb"%[0-9A-Fa-f]{2}",
    "unicode": rb"\\u[0-9A-Fa-f]{4}|%u[0-9A-Fa-f]{4}|\\U000[0-9A-Fa-f]{5}|\\x[0-9A-Fa-f]{2}|\\[\\/\"']"
    rb"|\xef\xbc[\x81-\xbf]|\xef\xbd[\x80-\x9e]|\xe2\x80[\x8b-\x8d]|\xe2\x81\xa0|\xef\xbb\xbf|\xc2\xad",
    "html": rb"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|amp|quot|apos|equals|colon);",
    "lines": rb"\n(?<=[A-Za-z0-9+/]{60}\n)|\r\n(?<=[A-Za-z0-9+/]{60}\r\n)",
}
_ESCAPE = re.compile(b"|".join(_ESCAPES.values()))
_NAMED_ESCAPE = re.compile(
    b"|".join(
        b"(?P<%s>%s)" % (name.encode(), pattern) for name, pattern in _ESCAPES.items()
    )
)

# Sixteen characters encode twelve bytes, the length of the shortest secret.
_BASE64_RUN = re.compile(rb"(?<![\w+/-])[\w+/-]{16,}")

# The magic bytes of gzip, zlib, bzip2 and xz streams, and the decompressors keyed by the first magic byte.
_COMPRESSED = re.compile(
    rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]1AY&SY|\xfd7zXZ\x00"
)
_DECOMPRESSORS = {
    0x1F: ("gzip", partial(zlib.decompressobj, 16 + zlib.MAX_WBITS)),
    0x78: ("zlib", zlib.decompressobj),
    0x42: ("bzip2", bz2.BZ2Decompressor),
    0xFD: ("xz", partial(lzma.LZMADecompressor, memlimit=128 << 20)),
}

# Feed input in chunks, because a decompressor copies its unconsumed input and every "x^" looks like a zlib header.
_DECOMPRESS_CHUNK_BYTES = 4096


class Layer(NamedTuple):
    """Bytes decoded from the `outer` layer using `encoding`, and a function that maps their spans to that layer."""

    content: bytes
    encoding: str = ""
    outer: "Layer | None" = None
    to_outer: Callable[[int, int], Span] | None = None

    def locate(self, start: int, end: int) -> Span:
        """Map a span of this layer to the byte span of the original text that it was decoded from."""
        layer = self
        while layer.outer is not None:
            (start, end), layer = layer.to_outer(start, end), layer.outer
        return start, end

    def encodings(self) -> list[str]:
        """Return the encodings that enclose this layer, outermost first."""
        layer, names = self, []
        while layer.outer is not None:
            names.append(layer.encoding)
            layer = layer.outer
        return names[::-1]


def _unescape(encoding: str, escape: str) -> bytes:
    if encoding == "url" or escape.startswith("\\x"):
        return bytes.fromhex(escape[-2:])
    if encoding == "html":
        return html.unescape(escape).encode()
    if encoding == "lines" or unicodedata.category(escape[0]) == "Cf":
        return b""
    character = (
        chr(int(escape[2:], 16))
        if len(escape) > 2
        else unicodedata.normalize("NFKC", escape[-1])
    )
    return character.encode(errors="replace")


def _decode_escaped_layer(layer: Layer) -> Iterator[Layer]:
    """Decode one level of escapes across the whole layer, since a secret may be only partially escaped."""
    content, encodings, cursor = bytearray(), set(), 0
    # Each segment is (output start, source start, source end). The source end is None unless it is an escape.
    segments: list[tuple[int, int, int | None]] = [(0, 0, None)]
    for match in _ESCAPE.finditer(layer.content):
        encoding = _NAMED_ESCAPE.match(layer.content, match.start()).lastgroup
        encodings.add(encoding)
        content += layer.content[cursor : match.start()]
        segments.append((len(content), *match.span()))
        content += _unescape(encoding, match[0].decode())
        cursor = match.end()
        segments.append((len(content), cursor, None))

    def get_source_span(position: int) -> Span:
        output_start, start, end = segments[
            bisect_right(segments, position, key=lambda segment: segment[0]) - 1
        ]
        return (
            (start + position - output_start, start + position - output_start + 1)
            if end is None
            else (start, end)
        )

    if encodings:
        decoded = bytes(content + layer.content[cursor:])
        name = "+".join(sorted(encodings))
        yield Layer(
            decoded,
            name,
            layer,
            lambda start, end: (get_source_span(start)[0], get_source_span(end - 1)[1]),
        )


def _base64_source_span(first: int, start: int, end: int) -> Span:
    return first + 4 * start // 3, first + (4 * end + 2) // 3


def _decode_base64_runs(layer: Layer) -> Iterator[Layer]:
    """Decode each standard or URL-safe base64 run at all four alignments, as it may start with unrelated text."""
    for match in _BASE64_RUN.finditer(layer.content):
        for run_start in range(match.start(), min(match.start() + 4, match.end() - 15)):
            run = layer.content[
                run_start : match.end() - ((match.end() - run_start) % 4 == 1)
            ]
            yield Layer(
                base64.urlsafe_b64decode(run + b"=="),
                "base64",
                layer,
                partial(_base64_source_span, run_start),
            )


def _decompressed(layer: Layer, get_max_bytes: Callable[[], int]) -> Iterator[Layer]:
    """Decompress each stream, even if truncated, up to `get_max_bytes()` bytes. The limit is re-evaluated per stream.

    Every span of the decompressed content maps to the whole compressed stream.
    """
    for match in _COMPRESSED.finditer(layer.content):
        encoding, decompressor_factory = _DECOMPRESSORS[match[0][0]]
        decompressor = decompressor_factory()
        max_bytes = get_max_bytes()
        content, cursor = bytearray(), match.start()
        try:
            while (
                cursor < len(layer.content)
                and len(content) < max_bytes
                and not decompressor.eof
            ):
                chunk = layer.content[cursor : cursor + _DECOMPRESS_CHUNK_BYTES]
                content += decompressor.decompress(chunk, max_bytes - len(content))
                cursor += len(chunk)
        except (zlib.error, lzma.LZMAError, OSError):
            continue
        stream_span = match.start(), (
            cursor - len(decompressor.unused_data)
            if decompressor.eof
            else len(layer.content)
        )
        yield Layer(
            bytes(content),
            encoding,
            layer,
            lambda start, end, stream_span=stream_span: stream_span,
        )


def unwrap(text: bytes, budget_bytes: int) -> Iterator[tuple[Layer, bool]]:
    """Yield `(layer, within_budget)` for the text and every nested layer, until nothing new can be decoded.

    Duplicate content from the same source span is skipped, which prevents cycles. A layer that would push the total
    decoded size over `budget_bytes` is not expanded, so a decompression bomb is reported instead of exhausting memory.
    Each such layer halves the remaining budget, so that any number of bombs take no longer than two.
    """

    def get_max_bytes() -> int:
        return budget_bytes + 1

    worklist, seen = deque([Layer(text)]), set()
    while worklist:
        layer = worklist.popleft()
        yield layer, True
        for decoded in (
            _decode_escaped_layer(layer),
            _decode_base64_runs(layer),
            _decompressed(layer, get_max_bytes),
        ):
            for inner in (inner for inner in decoded if inner.content):
                dedup_key = hashlib.sha256(inner.content).digest(), inner.locate(
                    0, len(inner.content)
                )
                if dedup_key in seen:
                    continue
                seen.add(dedup_key)
                if len(inner.content) > budget_bytes:
                    budget_bytes //= 2
                    yield inner, False
                else:
                    budget_bytes -= len(inner.content)
                    worklist.append(inner)
