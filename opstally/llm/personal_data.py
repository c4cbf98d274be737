"""Detect personal data (PII) by bootstrapping context patterns from well-formed identifiers.

Identifiers whose format can be validated are the seeds. The words around each mention form lexical
patterns, and patterns and identifiers form a bipartite graph over the whole corpus. A pattern that
mostly matches one kind of identifier is trusted and propagates that kind to its unlabelled matches,
such as a local phone number after "call me on". These provide evidence for further patterns in the
next iteration (Agichtein and Gravano, "Snowball", 2000).

Detection scans the texts once and never shuffles them. The graph stores only identifier hashes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from opstally.llm.columns import document_key, text_or_empty
from opstally.llm.identifiers import MENTIONS_SCHEMA, SEED_KINDS, mentions
from opstally.llm.spans import Span, redact_spans
from opstally.llm.texts import map_values
from opstally.operators.skew import broadcast_if_small, join_summary
from opstally.scratch import materialize


@dataclass(frozen=True)
class BootstrapConfig:
    """Scoring parameters and confidence thresholds for pattern bootstrapping.

    A pattern's confidence is the evidence for its top kind divided by the sum of all its evidence,
    the smoothing term ``doubt``, and ``unknown_weight`` per unlabelled identifier. Each distinct
    identifier counts once, so duplicate documents add no evidence. A discovered identifier inherits
    its best pattern's confidence times ``decay``, which limits semantic drift in later iterations.

    Among the millions of patterns in a large corpus, some match a few identifiers of one kind by
    chance. ``min_confidence`` therefore applies only to candidates whose format resembles the
    pattern's kind; any other code or number requires ``min_confidence_for_any_form``.
    """

    iterations: int = 3
    min_confidence: float = 0.8
    min_confidence_for_any_form: float = 0.9
    doubt: float = 1.0
    unknown_weight: float = 0.25
    decay: float = 0.9


def _scan_mentions(docs: DataFrame) -> DataFrame:
    def hash_value(mention: Column) -> Column:
        return mention.withField("instance", xxhash64(mention["value"])).dropFields(
            "value"
        )

    hashed = transform(
        map_values(mentions, MENTIONS_SCHEMA, text_or_empty()), hash_value
    )
    doc_mentions = docs.select(
        "doc_id", document_key().alias("key"), hashed.alias("mentions")
    )
    return materialize(doc_mentions, "mentions")


def score_patterns(
    edges: DataFrame, labels: DataFrame, config: BootstrapConfig
) -> DataFrame:
    """Return each ``pattern`` with its best-supported ``kind`` and that kind's ``confidence``."""
    # Use decimals so the sum does not depend on aggregation order.
    weight = col("confidence").cast("decimal(7,6)")
    evidence = [
        struct(
            F.sum(when(col("kind") == kind, weight)).alias("sum"),
            lit(kind).alias("kind"),
        )
        for kind in SEED_KINDS
    ]
    num_unknown = count_if(isnull("kind"))
    total = F.sum(weight) + config.doubt + config.unknown_weight * num_unknown
    return (
        join_summary(edges, labels, ["instance"])
        .groupBy("pattern")
        .agg(greatest(*evidence).alias("best"), total.alias("total"))
        .select(
            "pattern", "best.kind", (col("best.sum") / col("total")).alias("confidence")
        )
    )


def discover_instances(mention_rows: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Infer ``kind`` and ``confidence`` for each new ``instance`` matching a trusted pattern."""
    graph = mention_rows.select(
        "instance", "kind", "form", explode("patterns").alias("pattern")
    )
    graph = graph.groupBy("pattern", "instance").agg(
        F.min("kind").alias("kind"), F.min("form").alias("form")
    )
    graph = materialize(graph, "pattern-graph")
    edges = graph.drop("kind")
    seeds = (
        graph.filter(isnotnull("kind"))
        .groupBy("instance")
        .agg(F.min("kind").alias("kind"))
    )
    seeds = seeds.withColumn("confidence", lit(1.0))

    is_high_confidence = col("confidence") >= config.min_confidence_for_any_form
    discovered = seeds.limit(0)
    for _ in range(config.iterations):
        patterns = score_patterns(edges, seeds.unionByName(discovered), config)
        trusted_patterns = patterns.filter(col("confidence") >= config.min_confidence)
        decayed_confidence = (config.decay * col("confidence")).alias("confidence")
        inferred = (
            join_summary(edges, trusted_patterns, ["pattern"], "inner")
            .filter((col("form") == col("kind")) | is_high_confidence)
            .groupBy("instance")
            .agg(F.max(struct(decayed_confidence, "kind")).alias("best"))
            .join(seeds, "instance", "left_anti")
        )
        previous = discovered
        discovered = materialize(inferred.select("instance", "best.*"), "discovered")
        if discovered.join(previous, "instance", "left_anti").isEmpty():
            break
    return discovered


def _find_spans_by_row(docs: DataFrame, config: BootstrapConfig) -> DataFrame:
    doc_mentions = _scan_mentions(docs)
    mention_rows = doc_mentions.select("key", inline("mentions"))
    discovered = broadcast_if_small(discover_instances(mention_rows, config))
    inferred_span = struct(concat(lit("likely_"), "kind").alias("kind"), "start", "end")
    inferred_spans = (
        mention_rows.filter(isnull("kind"))
        .drop("kind")
        .join(discovered, "instance")
        .groupBy("key")
        .agg(collect_set(inferred_span).alias("added"))
    )

    def with_sort_key(span: Column) -> Column:
        rank = array_position(lit(list(SEED_KINDS)), span["kind"])
        fields = struct(*(span[name].alias(name) for name in Span._fields))
        return struct(
            span["start"].alias("start"), rank.alias("rank"), fields.alias("span")
        )

    seeds = F.filter("mentions", lambda mention: mention["kind"].isNotNull())
    span_arrays = (
        transform(spans, with_sort_key) for spans in (seeds, coalesce("added", array()))
    )
    return doc_mentions.join(
        broadcast_if_small(materialize(inferred_spans, "added")), "key", "left"
    ).select("doc_id", "key", sort_array(concat(*span_arrays))["span"].alias("spans"))


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``doc_id`` and the personal data ``spans`` for each input row.

    Spans are sorted by start offset, then by ``SEED_KINDS`` order. Seeds have a kind from
    ``SEED_KINDS``. Discovered identifiers are labelled ``likely_phone`` and so on at every
    occurrence, regardless of context. A null or empty text has no spans. Rows with duplicate or
    null ids each get their own spans, and other columns are not read.
    """
    return _find_spans_by_row(docs, config).drop("key")


def _redact_text(text: str, spans: list[dict] | None) -> str | None:
    return redact_spans(text, [Span(**span) for span in spans]) if spans else None


def redact_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Redact personal data in ``text``, preserving all rows and columns. A null text stays null."""
    doc_spans = (
        _find_spans_by_row(docs, config)
        .filter(size("spans") > 0)
        .select("key", "spans")
    )
    keyed_docs = docs.select(document_key().alias("key"), struct("*").alias("row"))
    redacted = map_values(
        _redact_text, "string", text_or_empty("row.text"), col("spans")
    )
    row = col("row").withField("text", coalesce(redacted, "row.text"))
    return (
        keyed_docs.join(doc_spans.distinct(), "key", "left")
        .select(row.alias("row"))
        .select("row.*")
    )
