"""URL-based page filtering.

Explicit rules take precedence. For other URLs, the host and path are segmented into words and
scored by a multinomial naive Bayes model. The model is trained on all URLs, using those with a
blocklisted keyword as positive examples (McCallum and Nigam, "Text classification by bootstrapping
with keywords", 1999), so it also learns the words that co-occur with those keywords.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    flatten,
    get,
    lit,
    log,
    md5,
    regexp_extract,
    regexp_replace,
    size,
    try_url_decode,
    unhex,
    when,
)

from opstally.llm.columns import ascii_lower, nested_literal, text_or_empty
from opstally.llm.segmentation import extract_letter_runs, segment_names
from opstally.operators.skew import join_summary
from opstally.scratch import materialize

# Words in the names of gambling, adult, pharmacy, piracy, advertising and spam sites.
UNWANTED_WORDS = tuple("""
    casino casinos poker roulette blackjack slots jackpot bets betting gambling lottery
    adult porn porno xxx erotic escort escorts nude camgirls
    pills viagra cialis steroids warez torrent torrents keygen
    ads adserver popunder clickbait spam phishing malware payday
    """.split())
# Words common in site names, regardless of the page language.
WEB_WORDS = tuple("""
    www com org net html php index example blog news wiki docs forum shop store mail home page site
    web online free best top cheap buy win now live daily world city school library science health
    games music video photo travel food book books sport club group tech
    """.split())

# Weight for interpolating each class's word frequencies with those of all URLs. Unlike add-one
# smoothing, this does not bias rare words towards the minority class.
_SMOOTHING = 0.05


@dataclass(frozen=True)
class UrlRule:
    """A rule to ``allow`` or ``block`` the ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def extract_visible_text(html: Column) -> Column:
    """Strip scripts, styles, comments, tags and entities. Accurate enough for word counts."""
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
    )
    return regexp_replace(html, markup_pattern, " ")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    rules_array = nested_literal(
        [asdict(rule) for rule in sorted_rules],
        "array<struct<verdict string, host string, path string>>",
    )

    def matches_url(rule: Column) -> Column:
        in_domain = concat(lit("."), "host").endswith(concat(lit("."), rule["host"]))
        return in_domain & col("path").startswith(rule["path"])

    return get(F.filter(rules_array, matches_url), 0)


def _compute_block_scores(
    urls_df: DataFrame, word_counts_df: DataFrame, unwanted_words: Sequence[str]
) -> DataFrame:
    """Estimate the probability that each distinct ``address`` is unwanted, if its URL has letters."""
    decoded_path = coalesce(try_url_decode("path"), "path")
    name = explode(extract_letter_runs(concat_ws(" ", "host", decoded_path)))
    names_df = urls_df.distinct().select("address", name.alias("name"))
    segmented_df = segment_names(
        names_df, word_counts_df, [*unwanted_words, *WEB_WORDS]
    )
    examples_df = materialize(
        join_summary(names_df, segmented_df, ["name"], "inner")
        .groupBy("address")
        .agg(flatten(collect_list("words")).alias("words"))
        .withColumn(
            "unwanted",
            arrays_overlap("words", nested_literal(unwanted_words, "array<string>")),
        ),
        "url-words",
    )
    class_stats = (
        examples_df.groupBy("unwanted").agg(count("*"), F.sum(size("words"))).collect()
    )
    class_sizes = {
        label: (num_urls, num_words) for label, num_urls, num_words in class_stats
    }
    (num_pos_urls, num_pos_words), (num_neg_urls, num_neg_words) = (
        class_sizes.get(c, (0, 0)) for c in (True, False)
    )

    def log_likelihood(in_class: Column, num_class_words: int) -> Column:
        overall_freq = count("*") / (num_pos_words + num_neg_words)
        class_freq = count_if(in_class) / max(num_class_words, 1)
        return log((1 - _SMOOTHING) * class_freq + _SMOOTHING * overall_freq)

    words_df = examples_df.select("address", "unwanted", explode("words").alias("word"))
    weight = log_likelihood(col("unwanted"), num_pos_words) - log_likelihood(
        ~col("unwanted"), num_neg_words
    )
    # Cast to decimal so the sum is deterministic regardless of row order.
    weights_df = words_df.groupBy("word").agg(
        weight.cast("decimal(12,9)").alias("weight")
    )
    log_odds = math.log((num_pos_urls + 1) / (num_neg_urls + 1)) + F.sum("weight")
    weights_by_url = join_summary(words_df, weights_df, ["word"], "inner").groupBy(
        "address"
    )
    return weights_by_url.agg((1 / (1 + exp(-log_odds))).alias("block_score"))


def classify_urls(
    pages_df: DataFrame,
    word_counts_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    unwanted_words: Sequence[str] = UNWANTED_WORDS,
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` per page.

    ``word_counts_df`` is the unigram model from ``count_words``. The longest matching rule applies,
    with ties resolved to ``block``. If no rule matches, a score above ``threshold`` blocks the page.
    A null URL, or one without ``://``, has an empty host and path; a URL without letters scores 0.
    Duplicate URLs are each classified but count only once in training. Columns other than
    ``page_id`` and ``url`` are not read.
    """
    host, path = (
        regexp_extract(text_or_empty("url"), "://([^/?#]*)([^?#]*)", n) for n in (1, 2)
    )
    parsed_df = pages_df.select(
        "page_id", ascii_lower(host).alias("host"), path.alias("path")
    )
    # Hash the URL to a fixed-size join key so that long URLs aren't repeated on every word row.
    parsed_df = parsed_df.withColumn("address", unhex(md5(concat("host", "path"))))
    scores_df = _compute_block_scores(
        parsed_df.drop("page_id"), word_counts_df, unwanted_words
    )

    rule = col("rule")
    score = coalesce("block_score", lit(0.0))
    model_verdict = when(score > threshold, "block").otherwise("allow")
    with_rule_df = join_summary(parsed_df, scores_df, ["address"]).withColumn(
        "rule", _longest_matching_rule(rules)
    )
    return with_rule_df.select(
        "page_id",
        "host",
        "path",
        concat(rule["host"], rule["path"]).alias("rule"),
        coalesce(rule["verdict"], model_verdict).alias("verdict"),
        score.alias("block_score"),
    )
