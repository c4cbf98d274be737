"""Secret scanning with regular expressions, prefiltered by a trigram index.

The corpus is partitioned by document. Each shard builds an inverted index of the trigrams that the
rules require. A rule's Boolean query selects candidates from the posting lists, and its regex runs
only on those candidates. A rule with no required trigram scans every text. The scan does not need
a shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from opstally.llm.columns import text_or_empty
from opstally.llm.spans import SPANS_SCHEMA, Span, redact_spans
from opstally.llm.texts import map_shards
from opstally.llm.trigrams import TrigramIndex, build_trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A rule for leftmost, non-overlapping matches of ``pattern``, using ASCII character classes.

    A match is dropped if its group ``value`` has fewer than ``min_value_chars`` characters.
    """

    kind: str
    pattern: str
    min_value_chars: int = 0


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        min_value_chars=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:[\w\s+/=:,.\\]|-(?!-))*+"
        r"(?:-----END [A-Z ]{0,40}-----)?",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_credentials", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
    SecretRule(
        "authorization", r"(?i:authorization: ?(?:bearer|basic)) [\w.~+/=-]{16,}"
    ),
    SecretRule("aws_session_key", r"\bASIA[A-Z0-9]{16}\b"),
    SecretRule("azure_storage_key", r"AccountKey=[A-Za-z0-9+/]{86}=="),
    SecretRule("google_api_key", r"\bAIza[\w-]{35}"),
    SecretRule("github_token", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{60,})"),
    SecretRule("gitlab_token", r"\bglpat-[\w-]{20,}"),
    SecretRule("npm_token", r"\bnpm_[A-Za-z0-9]{36}\b"),
    SecretRule("pypi_token", r"\bpypi-AgE[\w-]{50,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{20,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


class SecretScanner:
    """Scans texts for secrets using rules compiled to regexes and trigram queries."""

    def __init__(self, rules: Sequence[SecretRule]):
        self.rules = rules
        self.expressions = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.queries = [build_trigram_query(regex) for regex in self.expressions]
        self.trigrams = set().union(*(query.trigrams() for query in self.queries))

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        index = TrigramIndex(texts, self.trigrams)
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for rule, regex, query in zip(self.rules, self.expressions, self.queries):
            for text_idx in index.search(query):
                spans_by_text[text_idx] += (
                    Span(rule.kind, *match.span())
                    for match in regex.finditer(texts[text_idx])
                    if not rule.min_value_chars
                    or len(match["value"]) >= rule.min_value_chars
                )
        return [sorted(spans, key=lambda span: span.start) for spans in spans_by_text]

    def redacted(self, texts: Sequence[str]) -> list[str | None]:
        """Return each text with its secrets redacted, or None if it contains no secrets."""
        texts_with_spans = zip(texts, self.spans(texts))
        return [
            redact_spans(text, spans) if spans else None
            for text, spans in texts_with_spans
        ]


def with_secrets(
    docs_df: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Add a ``secrets`` column of matched spans, sorted by start offset and then by rule order.

    Spans from different rules may overlap. Null or empty text produces no spans.
    """
    secret_spans = map_shards(SecretScanner(rules).spans, SPANS_SCHEMA, text_or_empty())
    return docs_df.withColumn("secrets", secret_spans)


def redact_secrets(
    docs_df: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Redact secrets in ``text``, preserving all rows and columns. Null text stays null."""
    redacted = map_shards(SecretScanner(rules).redacted, "string", text_or_empty())
    return docs_df.withColumn("text", coalesce(redacted, "text"))
