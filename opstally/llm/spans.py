"""Labeled text spans. Offsets are in code points, and the end offset is exclusive."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, concat_ws, transform

SPANS_SCHEMA = "array<struct<kind string, start int, end int>>"
PLACEHOLDER = "[REDACTED]"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def redact_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span in the text with ``PLACEHOLDER``, merging overlapping spans."""
    unredacted_parts, position = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= position:
            unredacted_parts.append(text[position : span.start])
        position = max(position, span.end)
    return PLACEHOLDER.join([*unredacted_parts, text[position:]])


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format the spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[f] for f in Span._fields))
    )
    return array_join(formatted, ",")
