"""Detect and redact email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run on the raw text, and again after :mod:`flightmart.llm.deobfuscation` has normalized
escapes, homoglyphs, spelled-out digits and "at" or "dot". Span offsets always refer to the original text.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.deobfuscation import PII_PREFILTER_PATTERN, NormalizedText
from flightmart.llm.tables import sanitize_text
from flightmart.llm.tasks import Columns, with_fields

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"


class Span(NamedTuple):
    """A PII match at code points ``[start, end)``. ``disguised`` marks matches found only after normalization."""

    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_ip(match: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match.split("."))


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Patterns and validators for each PII kind. To avoid rescanning long runs of letters or digits, an
# address may start only at the start of a run or, for email, where the previous address ended.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_AT_BOUNDARY = re.compile(rf"(?<![A-Za-z0-9._%+-]){_EMAIL.pattern}")
_NUMERIC_DETECTORS = {
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
PII_KINDS = ("email", *_NUMERIC_DETECTORS)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``personal_data`` column listing every :class:`Span` in the full ``text``, sorted by kind and start.

    Matches of one kind are leftmost and non-overlapping; those that fail validation (octet range, Luhn checksum,
    digit count) are dropped. Normalization only adds spans, and none that a raw match covers. Null and empty texts
    have no spans. Rows are processed independently without a shuffle. An existing ``personal_data`` column is replaced.
    """
    schema = f"personal_data {_SPANS_TYPE}"
    return with_fields(docs, sanitize_text(), _find_batch_spans, schema)


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Texts without PII, including nulls, are unchanged.
    """
    rows = docs.select(F.struct("*").alias("row"), "text")
    redacted_df = with_fields(rows, sanitize_text(), _redact_batch, "redacted string")
    return redacted_df.select(
        F.col("row").withField("text", F.coalesce("redacted", "text")).alias("row")
    ).select("row.*")


def _iter_candidate_rows(texts: pa.Array) -> Iterator[tuple[int, str]]:
    """Iterate over the index and text of rows that may contain PII, using one vectorized scan as a prefilter."""
    indices = np.flatnonzero(pc.match_substring_regex(texts, PII_PREFILTER_PATTERN))
    return zip(indices.tolist(), texts.take(indices).to_pylist())


def _find_batch_spans(texts: pa.Array) -> Columns:
    spans_by_row = {row: _find_spans(text) for row, text in _iter_candidate_rows(texts)}
    return {"personal_data": [spans_by_row.get(row, []) for row in range(len(texts))]}


def _redact_batch(texts: pa.Array) -> Columns:
    redacted_by_row = {
        row: _redact(text, spans)
        for row, text in _iter_candidate_rows(texts)
        if (spans := _find_spans(text))
    }
    return {"redacted": [redacted_by_row.get(row) for row in range(len(texts))]}


def _iter_matches(text: str) -> Iterator[tuple[str, int, int]]:
    email_match = _EMAIL_AT_BOUNDARY.search(text) if "@" in text else None
    while email_match:
        yield "email", *email_match.span()
        email_match = _EMAIL.match(
            text, email_match.end()
        ) or _EMAIL_AT_BOUNDARY.search(text, email_match.end())
    for kind, (pattern, is_valid) in _NUMERIC_DETECTORS.items():
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _find_obfuscated_spans(normalized: NormalizedText) -> list[Span]:
    return [
        Span(kind, *normalized.source_span(*span), disguised=True)
        for kind, *span in _iter_matches(normalized.text)
    ]


def _find_spans(text: str) -> list[Span]:
    candidates = [Span(*match, disguised=False) for match in _iter_matches(text)]
    normalized = NormalizedText(text)
    if normalized.changed:
        candidates += _find_obfuscated_spans(normalized)
    if normalized.read_lone_words():
        candidates += _find_obfuscated_spans(normalized)
    spans = []
    max_end_by_kind = dict.fromkeys(PII_KINDS, 0)
    for span in sorted(
        candidates,
        key=lambda span: (
            PII_KINDS.index(span.kind),
            span.start,
            span.disguised,
            -span.end,
        ),
    ):
        if not span.disguised or span.end > max_end_by_kind[span.kind]:
            spans.append(span)
            max_end_by_kind[span.kind] = max(max_end_by_kind[span.kind], span.end)
    return spans


def _redact(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
