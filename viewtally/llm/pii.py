"""PII detection and redaction by anchor expansion.

A single Aho-Corasick pass over each text finds candidate anchors: at-signs, URL schemes, keywords and the
leading characters of numbers. The parsers in ``pii_parsers`` run only at those positions.
Documents are scanned within their input partitions, without a shuffle.
"""

import string
from collections.abc import Callable, Sequence
from functools import cache
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from viewtally.llm import pii_parsers as parsers
from viewtally.llm.frames import text_or_empty
from viewtally.llm.workers import Columns, with_computed_columns

_SPANS_SCHEMA = "pii_spans array<struct<kind:string,start:int,end:int>>"


class Span(NamedTuple):
    """A PII match: its kind and its code point offsets, with ``end`` exclusive."""

    kind: str
    start: int
    end: int


class _Detector(NamedTuple):
    kind: str
    parse: Callable[[str, int, int, int], parsers.ParseResult | None]
    anchors: Sequence[str]
    anchors_are_words: bool = False


def _expand_patterns(*choices: Sequence[str]) -> list[str]:
    return ["".join(parts) for parts in product(*choices)]


_HEX_DIGITS = string.digits + "abcdef"
_DETECTORS = (
    _Detector("email", parsers.email, ["@"]),
    _Detector("ip", parsers.ipv4, _expand_patterns(string.digits, ".", string.digits)),
    _Detector(
        "card",
        parsers.card,
        _expand_patterns(string.digits, ["", " ", "-"], string.digits),
    ),
    _Detector("phone", parsers.phone, _expand_patterns("+", string.digits)),
    _Detector("spelled_email", parsers.email, ["[at]", "(at)", " [at] ", " (at) "]),
    _Detector("url_login", parsers.url_login, ["://"]),
    _Detector(
        "ipv6", parsers.ipv6, ["::", *_expand_patterns(_HEX_DIGITS, ":", _HEX_DIGITS)]
    ),
    _Detector("iban", parsers.iban, ["iban"], True),
    _Detector(
        "account",
        parsers.account,
        ["account", "account number", "account no", "acct", "ssn"],
        True,
    ),
    _Detector(
        "secret",
        parsers.secret,
        ["password", "passwd", "secret", "token", "api_key", "apikey"],
        True,
    ),
    _Detector("access_key", parsers.access_key, ["akia"]),
)

PII_KINDS = tuple(detector.kind for detector in _DETECTORS)


def find_pii(docs_df: DataFrame) -> DataFrame:
    """Add ``pii_spans``: the ``kind``, ``start`` and ``end`` of each PII match in ``text``.

    Spans are ordered by ``PII_KINDS``, then by start. Matches of the same kind never overlap, with the leftmost
    taking precedence. Matches of different kinds may overlap and are all reported.

    Null and empty texts have no spans, and long texts are not truncated. Rows are processed independently, so null
    ids and duplicate rows are allowed. Empty input gives empty output. An existing ``pii_spans`` column is
    replaced, and other columns pass through.
    """
    return with_computed_columns(
        docs_df,
        text_or_empty().cast("binary"),
        lambda texts: [[*map(scan, _decode_texts(texts))]],
        _SPANS_SCHEMA,
    )


def redact_pii(docs_df: DataFrame) -> DataFrame:
    """Like ``find_pii``, but also add ``redacted_text``, with each match replaced by a tag such as ``<EMAIL>``.

    Overlapping matches are merged under the tag of the earliest one. Null text is redacted to an empty string.
    """

    def redact_batch(texts: pa.BinaryArray) -> Columns:
        decoded = _decode_texts(texts)
        spans = [*map(scan, decoded)]
        return spans, [*map(_redact_spans, decoded, spans)]

    return with_computed_columns(
        docs_df,
        text_or_empty().cast("binary"),
        redact_batch,
        f"{_SPANS_SCHEMA}, redacted_text string",
    )


def scan(text: str) -> list[Span]:
    """Return the PII spans in a single text."""
    # Lowercase only ASCII letters to preserve character offsets.
    text = text.encode().lower().decode()
    matches, parsed_up_to = [], [0] * len(_DETECTORS)
    for last, (detector_id, length) in _build_automaton().iter(text):
        detector, start, end = _DETECTORS[detector_id], last + 1 - length, last + 1
        if (
            start < parsed_up_to[detector_id]
            or detector.anchors_are_words
            and not parsers.is_whole_word(text, start, end)
        ):
            continue
        if result := detector.parse(text, start, end, parsed_up_to[detector_id]):
            parsed_up_to[detector_id] = result.end
            if result.is_valid:
                matches.append((detector_id, result.start, result.end))
    return [
        Span(PII_KINDS[detector_id], start, end)
        for detector_id, start, end in sorted(matches)
    ]


@cache
def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for detector_id, detector in enumerate(_DETECTORS):
        for anchor in detector.anchors:
            automaton.add_word(anchor, (detector_id, len(anchor)))
    automaton.make_automaton()
    return automaton


def _decode_texts(texts: pa.BinaryArray) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, copied_up_to = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= copied_up_to:
            parts += text[copied_up_to:start], f"<{kind.upper()}>"
        copied_up_to = max(copied_up_to, end)
    return "".join(parts) + text[copied_up_to:]
