"""Detect secrets in text, including inside nested URL, Unicode, base64 and compressed encodings.

Each text seeds a worklist of layers. Each layer is scanned, and every encoded span in it is decoded
into a new layer that maps its characters back to offsets in the original text. This repeats until
nothing more can be decoded. Texts are processed independently, so the scan needs no shuffle.
"""

from __future__ import annotations

import base64
import bz2
import hashlib
import html
import lzma
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardwatch.llm.texts import decode_texts, text_udf, utf8


class Detector(NamedTuple):
    """A rule that reports matches of `pattern` whose `group` has at least `min_length` characters.

    Set `max_words` if a match depends on at most that many space-separated words, so that only that
    much context is decoded around an escape sequence. Otherwise the whole text is decoded.
    """

    kind: str
    pattern: re.Pattern[str]
    group: int = 0
    min_length: int = 0
    max_words: int | None = None


DETECTORS = (
    Detector(
        "assign",
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.IGNORECASE | re.ASCII,
        ),
        group=2,
        min_length=8,
        max_words=3,
    ),
    Detector("access", re.compile(r"AKIA[A-Z0-9]{12,}"), max_words=1),
    Detector("hex", re.compile(r"[0-9a-f]{32,}"), max_words=1),
)

_PERCENT_ESCAPE = re.compile(r"%[0-9A-Fa-f]{2}")
_BACKSLASH_ESCAPE = re.compile(
    r"\\(?:x[0-9A-Fa-f]{2}|u[0-9A-Fa-f]{4}|U000[0-9A-Fa-f]{5})"
)
_HTML_CHAR_REF = re.compile(r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|[A-Za-z]{2,8});")
# Full-width ASCII variants, the soft hyphen and zero-width characters.
_OBFUSCATED_CHAR = re.compile("[\uff01-\uff5e\u00ad\u200b-\u200d\u2060\ufeff]")
_ESCAPE = re.compile(
    "|".join(
        p.pattern
        for p in (_PERCENT_ESCAPE, _BACKSLASH_ESCAPE, _HTML_CHAR_REF, _OBFUSCATED_CHAR)
    )
)
# Standard or URL-safe base64, optionally line-wrapped. The shortest secret encodes to 19 chars.
_BASE64 = re.compile(r"[\w+/-]{19,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII)
_TEXT_RUN = re.compile(r"[ -~]{14}")
# Maps each compression format's magic bytes to its name and decompressor factory.
_COMPRESSION_FORMATS = {
    "\x1f\x8b\x08": ("gzip", lambda: zlib.decompressobj(31)),
    **{f"\x78{level}": ("zlib", zlib.decompressobj) for level in "\x01\x5e\x9c\xda"},
    "BZh": ("bzip2", bz2.BZ2Decompressor),
    "\xfd7zXZ\x00": ("xz", lambda: lzma.LZMADecompressor(memlimit=1 << 27)),
}
_MAGIC = re.compile("|".join(map(re.escape, _COMPRESSION_FORMATS)))
_CHUNK_SIZE = 256
_OVERLAP = 1 << 16
# Maximum expansion ratio for a stream or escaped span. Deflate reaches at most half of this.
_LOCAL_EXPANSION_FACTOR = 2 * 1032

_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "layers": pa.list_(pa.string()),
    }
)
_REPORT_TYPE = pa.struct(
    {"secrets": pa.list_(_FINDING_TYPE), "fully_decoded": pa.bool_()}
)
_REPORT_SCHEMA = """secrets array<struct<kind string, start long, end long, layers array<string>>>,
    fully_decoded boolean"""


class Finding(NamedTuple):
    """A secret's code point offsets (end exclusive) and its encodings, outermost first."""

    kind: str
    start: int
    end: int
    layers: tuple[str, ...]


@dataclass
class _DecodeBudget:
    """The decoded-character budget shared by a top-level stream or span and its nested layers."""

    size: int
    of_stream: bool
    spent: int = 0


class _DecodedLayer(NamedTuple):
    """Decoded text whose character i maps to offsets `starts[i]` to `ends[i]` in the original.

    Long streams are split into chunks, and `rest` yields the remaining ones.
    """

    text: str
    starts: np.ndarray
    ends: np.ndarray
    path: tuple[str, ...]
    share: _DecodeBudget | None = None
    rest: Iterator[tuple[str, bool]] | None = None

    def child(
        self,
        encoding: str,
        text: str,
        first_indices: np.ndarray,
        last_indices: np.ndarray,
    ) -> _DecodedLayer:
        """Create a layer whose character i maps to `first_indices[i]` through `last_indices[i]`."""
        return _DecodedLayer(
            text,
            self.starts[first_indices],
            self.ends[last_indices],
            (*self.path, encoding),
            self.share,
        )

    def next_piece(self) -> _DecodedLayer:
        """Return the next chunk of `rest`. Each character maps to the whole stream's span."""
        text, has_more = next(self.rest)
        starts, ends = (
            np.broadcast_to(offset, len(text))
            for offset in (self.starts[0], self.ends[-1])
        )
        return _DecodedLayer(
            text, starts, ends, self.path, self.share, self.rest if has_more else None
        )


@dataclass
class _ScanState:
    """Scan state for one text. Output that exceeds its own budget is charged to `reserve`."""

    max_words: int | None
    piece_size: int
    reserve: int
    complete: bool = True
    visited: set = field(default_factory=set)

    def is_new(self, text: str, *location: object) -> bool:
        previous_count = len(self.visited)
        self.visited.add(
            (hashlib.sha256(text.encode(errors="surrogatepass")).digest(), *location)
        )
        return len(self.visited) > previous_count

    def room(self, budget: _DecodeBudget) -> int:
        return max(budget.size - budget.spent, 0) + self.reserve

    def charge(self, budget: _DecodeBudget, size: int) -> None:
        self.reserve = max(min(self.reserve, self.room(budget) - size), 0)
        budget.spent += size


def scan_secrets(
    documents: DataFrame,
    detectors: tuple[Detector, ...] = DETECTORS,
    max_expansion: int = 64,
    min_reserve: int = 1 << 22,
) -> DataFrame:
    """Add `secrets` (findings sorted by start offset, then detector) and `fully_decoded`.

    Each finding has `kind`, `start`, `end` and `layers`, which is empty for a plaintext secret.
    A compressed secret spans its whole stream. Null text is treated as empty, and rows are scanned
    independently.

    Each text has a reserve budget of `min_reserve` characters or `max_expansion` times its length,
    whichever is greater. Longer streams are scanned in overlapping chunks of that size. A crafted
    stream or escaped span can expand to any size, so decoding of each stops at about 2,000 times
    its length plus the remaining reserve. The rest of the text is still decoded.

    `fully_decoded` is false if decoding hit a limit, or if a secret could extend beyond the overlap
    between two chunks. Such texts should be treated as unsafe.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        reports = [
            find_secrets(text, max(min_reserve, max_expansion * len(text)), detectors)
            for text in decode_texts(texts)
        ]
        return pa.array(reports, _REPORT_TYPE)

    return (
        documents.withColumn("secrets", text_udf(scan_batch, _REPORT_SCHEMA)(utf8()))
        .withColumn("fully_decoded", F.col("secrets.fully_decoded"))
        .withColumn("secrets", F.col("secrets.secrets"))
    )


def find_secrets(
    text: str, reserve: int, detectors: tuple[Detector, ...] = DETECTORS
) -> tuple[list[Finding], bool]:
    """Return the findings for one text and whether every layer was fully decoded and scanned."""
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    worklist = deque([_DecodedLayer(text, offsets[:-1], offsets[1:], ())])
    word_limits = [detector.max_words for detector in detectors]
    max_words = max(word_limits, default=1) if all(word_limits) else None
    state = _ScanState(max_words, max(reserve, 2 * _OVERLAP), reserve)
    findings, queued_chars = {}, len(text)
    while worklist:
        # Breadth-first traversal finds the shortest encoding path; depth-first bounds memory use.
        layer = (
            worklist.popleft() if queued_chars <= state.piece_size else worklist.pop()
        )
        queued_chars -= len(layer.text)
        for detector_index, (kind, pattern, group, min_length, _) in enumerate(
            detectors
        ):
            for match in pattern.finditer(layer.text):
                if len(match[group]) >= min_length:
                    start = int(layer.starts[match.start()])
                    end = int(layer.ends[match.end() - 1])
                    findings.setdefault(
                        (start, detector_index, end),
                        Finding(kind, start, end, layer.path),
                    )
        for child in _decode_layer(layer, state):
            # Deduplicate by text and span to skip cycles and equivalent decoder orderings.
            if child.text and (
                child.rest or state.is_new(child.text, child.starts[0], child.ends[-1])
            ):
                worklist.append(child)
                queued_chars += len(child.text)
    return [findings[key] for key in sorted(findings)], state.complete


def _decode_layer(layer: _DecodedLayer, state: _ScanState) -> Iterator[_DecodedLayer]:
    """Yield every layer produced by one more decoding step."""
    if layer.rest:
        state.complete &= _has_plaintext_gap(layer.text[-_OVERLAP:], state.max_words)
        yield layer.next_piece()
    for span in _find_escaped_spans(layer.text, state.max_words):
        budget = layer.share or _DecodeBudget(
            _LOCAL_EXPANSION_FACTOR * (span.stop - span.start), of_stream=False
        )
        span_layer = _DecodedLayer(
            layer.text[span], layer.starts[span], layer.ends[span], layer.path, budget
        )
        yield from _decode_escape_variants(span_layer, state)
    yield from _decode_utf8(layer)
    yield from _decode_base64(layer)
    yield from _decompress(layer, state)


def _has_plaintext_gap(text: str, max_words: int | None) -> bool:
    """Return whether the text has a run of escape-free words too long for a secret to cross."""
    words = filter(None, text.split(" ")[1:-1])
    plaintext_mask = bytes(not _ESCAPE.search(word) for word in words)
    return max_words is not None and b"\x01" * max_words in plaintext_mask


def _find_escaped_spans(text: str, max_words: int | None) -> list[slice]:
    """Return spans of words containing escapes, padded with enough context to cover a secret."""
    escape_offsets = [match.start() for match in _ESCAPE.finditer(text)]
    if not escape_offsets:
        return []
    if max_words is None:
        return [slice(0, len(text))]
    in_word = np.frombuffer(f" {text} ".encode("ascii", "replace"), np.uint8) != ord(
        " "
    )
    starts, ends = np.flatnonzero(np.diff(in_word)).reshape(-1, 2).T
    word_indices = np.searchsorted(starts, escape_offsets, "right") - 1
    is_gap = np.diff(word_indices) >= max_words
    first_words = np.maximum(word_indices[np.append(True, is_gap)] - max_words + 1, 0)
    last_words = np.minimum(
        word_indices[np.append(is_gap, True)] + max_words - 1, len(ends) - 1
    )
    spans = list(map(slice, starts[first_words].tolist(), ends[last_words].tolist()))
    # A partially escaped stream can continue through any number of escape-free words.
    return [
        slice(s.start, len(text)) if _has_unterminated_stream(text[s]) else s
        for s in spans
    ]


def _has_unterminated_stream(text: str) -> bool:
    """Return whether the unescaped text contains a valid but truncated compressed stream."""
    decoded, previous = text, None
    for _ in range(_LOCAL_EXPANSION_FACTOR):
        if decoded == previous:
            break
        previous = decoded
        for _, pattern, decode in _DECODERS:
            decoded = pattern.sub(
                lambda match, decode=decode: decode(match[0]), decoded
            )
    for match in _MAGIC.finditer(decoded):
        stream = _DecompressionStream(decoded, match)
        if (
            all(stream.size <= _LOCAL_EXPANSION_FACTOR * stream.length for _ in stream)
            and stream.is_cut_off
        ):
            return True
    return False


def _decode_escape_variants(
    layer: _DecodedLayer, state: _ScanState
) -> Iterator[_DecodedLayer]:
    """Yield one layer per escape type, or only the first once under half the budget remains."""
    children = (child for decoder in _DECODERS for child in _unescape(layer, *decoder))
    for i, child in enumerate(children):
        if state.room(layer.share) < (layer.share.size // 2 if i else len(child.text)):
            state.complete = False
            return
        if child.text and state.is_new(
            child.text, "variant", child.starts[0], child.ends[-1]
        ):
            state.charge(layer.share, len(child.text))
            yield child


def _deobfuscate_char(character: str) -> str:
    return chr(ord(character) - 0xFEE0) if "\uff01" <= character <= "\uff5e" else ""


_DECODERS = (
    ("url", _PERCENT_ESCAPE, lambda escape: unquote(escape, "latin-1")),
    ("unicode", _BACKSLASH_ESCAPE, lambda escape: chr(int(escape[2:], 16))),
    ("unicode", _HTML_CHAR_REF, html.unescape),
    ("unicode", _OBFUSCATED_CHAR, _deobfuscate_char),
)


def _unescape(
    layer: _DecodedLayer,
    encoding: str,
    pattern: re.Pattern[str],
    decode: Callable[[str], str],
) -> Iterator[_DecodedLayer]:
    """Yield the whole span with its escapes decoded, since a secret may be partially escaped."""
    if not pattern.search(layer.text):
        return
    keep_mask = np.ones(len(layer.text), bool)
    last_indices = np.arange(len(layer.text))

    def replace_escape(match: re.Match[str]) -> str:
        decoded = decode(match[0])
        if decoded != match[0]:
            keep_mask[match.start() + len(decoded) : match.end()] = False
            last_indices[match.start() : match.end()] = match.end() - 1
        return decoded

    text = pattern.sub(replace_escape, layer.text)
    if text != layer.text:
        yield layer.child(
            encoding, text, np.flatnonzero(keep_mask), last_indices[keep_mask]
        )


def _decode_utf8(layer: _DecodedLayer) -> Iterator[_DecodedLayer]:
    """Reinterpret a layer as UTF-8 if valid, since other decoders emit one character per byte."""
    if not layer.path or layer.text.isascii():
        return
    try:
        raw = layer.text.encode("latin-1")
        text = raw.decode()
    except UnicodeError:
        return
    first_indices = np.flatnonzero(np.frombuffer(raw, np.uint8) & 0xC0 != 0x80)
    yield layer.child(
        "utf8", text, first_indices, np.append(first_indices[1:], len(raw)) - 1
    )


def _decode_base64(layer: _DecodedLayer) -> Iterator[_DecodedLayer]:
    """Decode each base64 match at all four alignments, since it may have an unrelated prefix."""
    for match in _BASE64.finditer(layer.text):
        encoded = "".join(match[0].rstrip("=").split())
        for shift in range(4):
            aligned = encoded[shift : len(encoded) - ((len(encoded) - shift) % 4 == 1)]
            text = base64.urlsafe_b64decode(aligned + "==").decode("latin-1")
            if _TEXT_RUN.search(text) or _MAGIC.search(text) or _is_utf8(text):
                char_codes = np.frombuffer(match[0].encode(), np.uint8)
                offsets = match.start() + np.flatnonzero(char_codes > ord(" "))[shift:]
                encoded_indices = np.arange(len(text)) * 4 // 3
                last_indices = np.append(
                    offsets[encoded_indices[:-1] + 1], match.end() - 1
                )
                yield layer.child(
                    "base64", text, offsets[encoded_indices], last_indices
                )


def _is_utf8(text: str) -> bool:
    return "\ufffd" not in text.encode("latin-1").decode(errors="replace")


class _DecompressionStream:
    """An iterable of decompressed bytes. Truncated or corrupt streams yield partial output.

    `length` counts the input characters consumed so far, and `size` the output bytes produced.
    """

    def __init__(self, text: str, magic: re.Match[str]) -> None:
        self.text, self.start = text, magic.start()
        self.name, self.new_decompressor = _COMPRESSION_FORMATS[magic[0]]
        self.length = 0
        self.size = 0
        self.is_cut_off = False

    def __iter__(self) -> Iterator[bytes]:
        decompressor = self.new_decompressor()
        decompressed = b""
        with suppress(zlib.error, lzma.LZMAError, OSError):
            while not decompressor.eof:
                if len(decompressed) == _OVERLAP:
                    compressed = getattr(decompressor, "unconsumed_tail", b"")
                else:
                    offset = self.start + self.length
                    compressed = self.text[offset : offset + _CHUNK_SIZE].encode(
                        "latin-1", errors="replace"
                    )
                    self.length += len(compressed)
                    if not compressed:
                        self.is_cut_off = True
                        return
                decompressed = decompressor.decompress(compressed, _OVERLAP)
                self.length -= len(decompressor.unused_data)
                self.size += len(decompressed)
                yield decompressed


def _decompress(layer: _DecodedLayer, state: _ScanState) -> Iterator[_DecodedLayer]:
    """Yield each stream's first chunk. A dry run locates the end offset that its findings need."""
    is_nested = layer.share is not None and layer.share.of_stream
    for match in _MAGIC.finditer(layer.text):
        stream = _DecompressionStream(layer.text, match)
        size = 0
        budget = layer.share if is_nested else _DecodeBudget(0, of_stream=True)
        for _ in stream:
            if not is_nested:
                budget.size = _LOCAL_EXPANSION_FACTOR * stream.length
            size = min(stream.size, state.room(budget))
            if size < stream.size:
                break
        if size < stream.size or (layer.rest and stream.is_cut_off):
            state.complete = False
        first = stream.start
        last = stream.start + stream.length - 1
        location = ("stream", layer.starts[first], layer.ends[last])
        if size and state.is_new(layer.text[first : last + 1], *location):
            state.charge(budget, size)
            chunks = _pieces(
                _DecompressionStream(layer.text, match), size, state.piece_size
            )
            stream_layer = layer.child(
                stream.name, "", np.array([first]), np.array([last])
            )
            yield stream_layer._replace(share=budget, rest=chunks).next_piece()


def _pieces(
    stream: _DecompressionStream, size: int, chunk_size: int
) -> Iterator[tuple[str, bool]]:
    """Yield a stream's first `size` bytes in overlapping chunks, as `(text, has_more)` pairs."""
    buffer = bytearray()
    for decompressed in stream:
        buffer += decompressed
        if stream.size >= size:
            yield buffer[: len(buffer) - (stream.size - size)].decode("latin-1"), False
            return
        if len(buffer) >= chunk_size:
            yield buffer.decode("latin-1"), True
            del buffer[:-_OVERLAP]
