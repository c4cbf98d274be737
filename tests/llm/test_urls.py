"""Tests for URL classification. All sites are fictional."""

import math
import re
from itertools import product

from pyspark.sql.functions import col

from opstally.llm import queries
from opstally.llm.segmentation import count_words, segment_names, viterbi
from opstally.llm.urls import UrlRule, classify_urls, extract_visible_text
from tests.llm.support import (
    read_column_by_id,
    generate_fragment_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

PAGE_SCHEMA = "page_id bigint, url string"
WORD_COUNTS = {
    "lucky": 30,
    "garden": 80,
    "roads": 40,
    "tips": 50,
    "city": 90,
    "ro": 1,
    "spin": 20,
}


def make_word_counts(spark, counts=WORD_COUNTS):
    return make_df(spark, "word string, count bigint", counts.items())


def test_viterbi_finds_most_likely_segmentation():
    counts = {"a": 5, "ab": 40, "ba": 9, "abc": 3, "cab": 20, "c": 1}
    total = 100

    def compute_likelihood(words):
        return math.prod(counts.get(word, 10.0 ** -len(word)) / total for word in words)

    for name in generate_fragment_texts(1, "abcx", 200, longest=8):
        spans = product(range(len(name) + 1), repeat=2)
        known_spans = [
            {"start": start, "end": end, "count": counts[name[start:end]]}
            for start, end in spans
            if name[start:end] in counts
        ]
        separator_combos = product(["", " "], repeat=len(name))
        segmentations = (
            "".join(map(str.__add__, name, separators)).split()
            for separators in separator_combos
        )
        words = viterbi(name, known_spans, total)
        assert "".join(words) == name
        assert math.isclose(
            compute_likelihood(words), max(map(compute_likelihood, segmentations))
        )


def test_segments_names_using_corpus_counts_and_extra_words(spark):
    names_df = make_df(
        spark, "name string", zip(["cityroads", "luckycasino", "zzyzx", "", None])
    )
    assert_rows_equal(
        segment_names(
            names_df.union(names_df), make_word_counts(spark), ["casino", "ads"]
        ),
        [
            ("cityroads", ["city", "roads"]),
            ("luckycasino", ["lucky", "casino"]),
            ("zzyzx", ["zzyzx"]),
        ],
    )


def test_counts_words_in_visible_text_only(spark):
    html = '<p class="x">Été &amp; été</p><script>if (a<b) hidden()</script><!-- no -->end<style>p'
    pages_df = make_df(spark, "html string", [(html,), (None,), ("<" * 200_000,)])
    texts_df = pages_df.select(extract_visible_text(col("html")).alias("text"))
    assert_rows_equal(count_words(texts_df), [("été", 2), ("end", 1)])


def test_model_blocks_concatenated_keywords_and_cooccurring_words(spark):
    urls = [
        *(f"http://luckyspincasino{n}.test/" for n in range(30)),
        *(f"http://gardentips{n}.test/city" for n in range(60)),
        "http://luckyspin.test/",
        "http://plain.test/free%70oker",
        "http://cityroads.test/",
    ]
    classified_df = classify_urls(
        make_df(spark, PAGE_SCHEMA, enumerate(urls)), make_word_counts(spark)
    )
    verdicts = [row.verdict for row in classified_df.orderBy("page_id").collect()]
    assert verdicts == ["block"] * 30 + ["allow"] * 60 + ["block", "block", "allow"]


def test_rule_matching_and_edge_case_urls(spark):
    cases = [
        (
            1,
            "HTTP://A.Example.NET/en/x?u=http://b/#c",
            "a.example.net",
            "/en/x",
            "example.net/en/",
        ),
        (2, "http://notexample.net/en/", "notexample.net", "/en/", "net/"),
        (2, "http://example.net/EN/", "example.net", "/EN/", "net/"),
        (3, "http://example.net?/en/", "example.net", "", None),
        (4, "http://É.internet/", "É.internet", "/", None),
        (5, "http://tied.test/%", "tied.test", "/%", "tied.test/"),
        (6, "x://" + "long" * 5_000, "long" * 5_000, "", None),
        (6, "x://deep" + "/x" * 150_000, "deep", "/x" * 150_000, None),
        *[
            (None, "example.net/", "", "", None),
            (7, None, "", "", None),
            (8, "", "", "", None),
        ]
        * 2,
    ]
    rules = [
        *queries.SITE_RULES,
        UrlRule("allow", "tied.test"),
        UrlRule("block", "tied.test"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGE_SCHEMA, [case[:2] for case in cases])
    )
    assert_rows_equal(
        classify_urls(pages_df, make_word_counts(spark, {}), rules).drop("block_score"),
        [
            (
                page_id,
                host,
                path,
                rule,
                "block" if rule in ("net/", "tied.test/") else "allow",
            )
            for page_id, _, host, path, rule in cases
        ],
    )
    assert classify_urls(pages_df.limit(0), make_word_counts(spark)).isEmpty()


def test_report_applies_rules_and_otherwise_blocks_only_suspicious_hosts(
    spark, data_dir
):
    expected = []
    for page_id, url in read_column_by_id(data_dir, "pages", "url").items():
        host, path = re.search("://([^/?#]*)([^?#]*)", url or "://").groups()
        matching_rules = [
            (len(rule.host + rule.path), rule.host + rule.path, rule.verdict)
            for rule in queries.SITE_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        is_suspicious = re.search("ads-|bets|pills|spam|casino|adult", host)
        _, rule, verdict = max(
            matching_rules, default=(0, None, "block" if is_suspicious else "allow")
        )
        expected.append((page_id, host, path, rule, verdict))
    assert_rows_equal(
        queries.url_verdicts(spark, data_dir).drop("block_score"), expected
    )
