"""Detect licence and rights statements with prioritised signatures, using only Spark SQL.

Each text is tokenized once. A keyword prefilter selects which signature regexes to run, which for
most texts is none. When detections overlap, the one containing the other takes precedence, so
"Lesser General Public License" is not also reported as the GPL; otherwise the earlier signature
does. Rows are processed independently, in time linear in their length, with no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    coalesce,
    exists,
    flatten,
    greatest,
    lit,
    map_keys,
    regexp_like,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from opstally.llm.columns import ascii_lower, nested_literal, let, text_or_empty
from opstally.llm.license_signatures import CORE_PHRASES, SIGNATURES, Signature

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = "struct<label string, pattern string, confidence double, priority int, core boolean>"


def _filter_rules_by_keyword(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return the rules for signatures with at least one keyword in ``words``."""
    rules, priorities_by_keyword = [], {}
    for priority, signature in enumerate(signatures):
        rules.append(
            {
                "label": signature.label,
                "pattern": f"(?<![^ ])(?:{signature.pattern})(?![^ ])",
                "confidence": signature.confidence,
                "priority": priority,
                "core": signature in CORE_PHRASES,
            }
        )
        for keyword in signature.keywords:
            priorities_by_keyword.setdefault(keyword, []).append(priority)
    rule_table = nested_literal(rules, f"array<{_RULE_SCHEMA}>")
    keyword_index = nested_literal(priorities_by_keyword, "map<string,array<int>>")
    keywords = array_intersect(words, map_keys(keyword_index))
    priorities = array_distinct(
        flatten(transform(keywords, lambda kw: keyword_index[kw]))
    )
    return transform(priorities, lambda priority: rule_table[priority])


def _find_rule_matches(text: Column, rule: Column) -> Column:
    """Return a rule's matches in normalised text as word offsets, with ``end`` exclusive.

    Matches are wrapped in angle brackets, which never occur in a word, and the indices of the
    marked words give the offsets.
    """

    def find_markers(marked: Column, marker: str) -> Column:
        return array_compact(
            transform(marked, lambda word, i: when(word.contains(marker), i))
        )

    def build_detection(first: Column, last: Column) -> Column:
        fields = (
            rule[name].alias(name)
            for name in ("priority", "label", "confidence", "core")
        )
        return struct(first.alias("start"), (last + 1).alias("end"), *fields)

    return let(
        split(regexp_replace(text, rule["pattern"], lit("<$0>")), " "),
        lambda marked: zip_with(
            find_markers(marked, "<"), find_markers(marked, ">"), build_detection
        ),
    )


def _match_signatures(words: Column, signatures: Sequence[Signature]) -> Column:
    """Return all signature matches, sorted by start offset."""

    def apply_rules(rules: Column, text: Column) -> Column:
        matching = F.filter(rules, lambda rule: regexp_like(text, rule["pattern"]))
        return sort_array(
            flatten(transform(matching, lambda rule: _find_rule_matches(text, rule)))
        )

    def apply_rules_if_any(rules: Column) -> Column:
        normalized_text = when(size(rules) > 0, array_join(words, " "))
        return let(normalized_text, lambda text: apply_rules(rules, text))

    return let(_filter_rules_by_keyword(words, signatures), apply_rules_if_any)


def _suppresses(detection: Column, other: Column) -> Column:
    def contains(outer: Column, inner: Column) -> Column:
        return (outer["start"] <= inner["start"]) & (inner["end"] <= outer["end"])

    overlaps = (detection["start"] < other["end"]) & (other["start"] < detection["end"])
    is_nested = contains(detection, other) != contains(other, detection)
    has_priority = detection["priority"] < other["priority"]
    return overlaps & when(is_nested, contains(detection, other)).otherwise(
        has_priority
    )


def _resolve_overlaps(detections: Column) -> Column:
    """Drop suppressed detections, comparing each only with neighbours close enough to overlap.

    The search window is bounded because the starts of overlapping detections differ by less than
    the longest detection's length, and each signature has at most one match per start offset.
    """
    max_length = array_max(
        transform(detections, lambda span: span["end"] - span["start"])
    )
    num_signatures = size(array_distinct(detections["priority"]))

    def drop_suppressed(radius: Column) -> Column:
        def is_retained(detection: Column, index: Column) -> Column:
            window = F.slice(
                detections, greatest(index - radius, lit(0)) + 1, 2 * radius + 1
            )
            return ~exists(window, lambda other: _suppresses(other, detection))

        return F.filter(detections, is_retained)

    return let(max_length * num_signatures, drop_suppressed)


def distinct_labels(detections: Column) -> Column:
    """Return the distinct labels in sorted order."""
    return sort_array(array_distinct(detections["label"]))


def with_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add a ``licenses`` struct column with these fields:

    - ``n_words``: the word count;
    - ``detections``: unsuppressed matches, with ``label`` and word offsets ``start`` and ``end``;
    - ``core``: every occurrence of the ``CORE_PHRASES``, including suppressed ones;
    - ``score``: the highest confidence among the detections, or 0 if there are none.

    A null or empty text has no words and no detections. If two signatures match exactly the same
    span, the earlier one takes precedence.
    """

    def build_result(words: Column, matches: Column, resolved: Column) -> Column:
        return struct(
            size(words).cast("bigint").alias("n_words"),
            resolved.alias("detections"),
            F.filter(matches, lambda detection: detection["core"]).alias("core"),
            coalesce(array_max(resolved["confidence"]), lit(0.0)).alias("score"),
        )

    def detect_licenses(words: Column) -> Column:
        return let(
            _match_signatures(words, signatures),
            lambda matches: let(
                _resolve_overlaps(matches),
                lambda resolved: build_result(words, matches, resolved),
            ),
        )

    words = array_remove(split(ascii_lower(text_or_empty()), _SEPARATORS), "")
    return docs.withColumn("licenses", let(words, detect_licenses))
