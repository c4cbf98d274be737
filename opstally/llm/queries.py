"""Named queries over a directory of corpus tables. Each applies one operator to a whole table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    lower,
    lpad,
    sha2,
    size,
)

from opstally.llm.decontamination import with_leaks
from opstally.llm.identifiers import SEED_KINDS
from opstally.llm.language import train_language_model, with_language
from opstally.llm.licenses import distinct_labels, with_licenses
from opstally.llm.personal_data import find_personal_data
from opstally.llm.quality import MIN_SCORE, quality_score, train_quality_model
from opstally.llm.secret_scan import GENERIC_RULES, with_secrets
from opstally.llm.segmentation import count_words
from opstally.llm.simhash import find_near_duplicate_groups
from opstally.llm.spans import format_spans, filter_spans_by_kind
from opstally.llm.tables import (
    is_held_out,
    read_corpus_table,
    read_texts,
    read_training_labels,
)
from opstally.llm.tokenization import count_packed, load_codec, with_round_trip
from opstally.llm.urls import UrlRule, classify_urls, extract_visible_text

SITE_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def _summarize_spans(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return columns for the count per base kind, a checksum of the base spans, and all spans."""
    return [
        *(
            size(filter_spans_by_kind(spans, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans_by_kind(spans, *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    ]


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: well-formed identifiers and those detected from context."""
    pii_df = find_personal_data(read_texts(spark, data_dir))
    return pii_df.select("doc_id", *_summarize_spans(col("spans"), SEED_KINDS))


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[UrlRule] = SITE_RULES
) -> DataFrame:
    """Classify each page as allowed or blocked, segmenting URLs with the pages' word counts."""
    texts_df = read_texts(spark, data_dir, "pages").select(
        extract_visible_text(col("html")).alias("text")
    )
    return classify_urls(
        read_corpus_table(spark, data_dir, "pages"), count_words(texts_df), rules
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the generic secrets and known-format credentials in each document."""
    base_kinds = [rule.kind for rule in GENERIC_RULES]
    secrets_df = with_secrets(read_texts(spark, data_dir))
    return secrets_df.select("doc_id", *_summarize_spans(col("secrets"), base_kinds))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex-encoded SimHash and its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_texts(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report any benchmark items found in each document and their minimum edit distance."""
    docs_df = read_texts(spark, data_dir).select("doc_id", "text")
    item_ids = array_distinct("leaks.item_id")
    return with_leaks(docs_df, read_corpus_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (size(item_ids) > 0).alias("contaminated"),
        size(item_ids).cast("bigint").alias("n_items"),
        array_join(item_ids, ",").alias("items"),
        array_min("leaks.edits").alias("min_edits"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and checksums of its token ids and decoded bytes."""
    encoded_df = with_round_trip(read_texts(spark, data_dir), load_codec())
    return encoded_df.select("doc_id", "round_trip.*").select(
        "doc_id",
        count_packed(col("token_ids")).alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the positions of core license phrases and all licenses detected in each document."""
    core = col("licenses.core")
    detections = col("licenses.detections")
    return with_licenses(read_texts(spark, data_dir)).select(
        "doc_id",
        "licenses.n_words",
        size(core).cast("bigint").alias("n_base"),
        array_min(core["start"]).cast("bigint").alias("first_word"),
        array_max(core["start"]).cast("bigint").alias("last_word"),
        array_join(distinct_labels(core), ",").alias("base_labels"),
        array_join(distinct_labels(concat(core, detections)), ",").alias("labels"),
        "licenses.score",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% held-out split."""
    train_df = read_corpus_table(spark, data_dir, "documents").filter(~is_held_out())
    return with_language(
        read_texts(spark, data_dir), train_language_model(train_df)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("language.code").alias("lang_pred"),
        "language.score",
        "language.family",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out split's labels."""
    docs_df = read_texts(spark, data_dir)
    model = train_quality_model(docs_df, read_training_labels(spark, data_dir))
    scored_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))
