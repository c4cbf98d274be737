"""Unigram word segmentation for concatenated names such as "bestonlinecasino"."""

import math
from collections import defaultdict
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    when,
)

from opstally.llm.texts import map_values
from opstally.operators.skew import join_summary
from opstally.scratch import materialize
from opstally.sources.tables import literal_table

MAX_WORD_LETTERS = 24
# Maximum length of a hostname label. Longer letter runs are split into multiple names.
MAX_NAME_LETTERS = 63

# Minimum relative corpus frequency assigned to caller-supplied known words.
_KNOWN_WORD_SHARE = 1e-4
# An out-of-vocabulary word gets the probability of a word seen once, divided by this per letter.
_UNSEEN_LETTER_ODDS = 10


def extract_letter_runs(text: Column) -> Column:
    """Extract lowercased runs of letters. Return null for null text."""
    return regexp_extract_all(lower(text), lit(rf"\p{{L}}{{1,{MAX_NAME_LETTERS}}}"), 0)


def count_words(texts_df: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``word`` in the ``text`` column."""
    words_df = texts_df.select(explode(extract_letter_runs(col("text"))).alias("word"))
    return words_df.groupBy("word").count()


def viterbi(name: str, known: Iterable[dict], total: float) -> list[str]:
    """Return the most likely segmentation of ``name``, breaking ties by the longest last word.

    ``known`` holds the in-vocabulary substrings, each with a ``start``, ``end`` and ``count``.
    """
    counts = defaultdict(
        int, {(span["start"], span["end"]): span["count"] for span in known}
    )

    def word_cost(start: int, end: int) -> float:
        return math.log(
            total / (counts[start, end] or _UNSEEN_LETTER_ODDS ** (start - end))
        )

    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min((best[start][0] + word_cost(start, end), start) for start in range(end))
        )
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def segment_names(
    names_df: DataFrame, word_counts_df: DataFrame, known_words: Iterable[str] = ()
) -> DataFrame:
    """Segment each distinct, non-empty ``name`` into ``words`` using a unigram model.

    The vocabulary grows with the corpus, so it is not broadcast. Instead, each name's substrings
    are joined to it, and the Viterbi search receives only that name's lattice.
    """
    counts_df = materialize(word_counts_df.select("word", "count"), "word-counts")
    total = counts_df.agg(F.sum("count")).first()[0] or 0
    pseudocount = math.ceil(total * _KNOWN_WORD_SHARE) or 1
    known_word_counts = [(word, pseudocount) for word in set(known_words)]
    total += pseudocount * len(known_word_counts) + 1
    vocabulary_df = (
        counts_df.unionByName(
            literal_table(
                names_df.sparkSession, known_word_counts, "word string, count bigint"
            )
        )
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )

    name = col("name")
    start = col("start")
    end = col("end")
    max_end = least(start + MAX_WORD_LETTERS, length(name))
    substrings_df = (
        names_df.select(name)
        .filter(name != "")
        .distinct()
        .withColumn("start", explode(sequence(lit(0), length(name) - 1)))
        .withColumn("end", explode(sequence(start + 1, max_end)))
        .withColumn("word", name.substr(start + 1, end - start))
    )
    known_span = when(col("count") > 0, struct(start, end, "count"))
    lattices_df = (
        join_summary(substrings_df, vocabulary_df, ["word"])
        .groupBy(name)
        .agg(collect_list(known_span).alias("known"))
    )
    words = map_values(
        partial(viterbi, total=total), "array<string>", name, col("known")
    )
    return lattices_df.select(name, words.alias("words"))
