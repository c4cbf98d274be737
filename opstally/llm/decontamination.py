"""Detect documents that contain an exact or approximate match of a benchmark item.

Matching ignores case, ASCII punctuation and whitespace differences. The CGK index generates
item-sized candidate windows anywhere in a text, and each is verified by exact edit distance, so
there are no false positives. The benchmark is sent to executors in blocks of bounded size, with one
corpus scan per block. With a single block, finding and dropping leaks takes one scan and no shuffle.
"""

import heapq
import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import itemgetter

import ahocorasick
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    inline,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from opstally.llm.cgk import MIN_ITEM_CHARS, CgkIndex
from opstally.llm.columns import document_key, text_or_empty
from opstally.llm.edit_distance import bounded_substring_distance, split_pattern
from opstally.llm.texts import normalize_text, map_shards
from opstally.operators.skew import MAX_BROADCAST_ROWS
from opstally.scratch import materialize

_LEAKS_SCHEMA = "array<struct<item_id bigint, edits int>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Match thresholds and index settings for benchmark overlap detection.

    ``edit_rate``: maximum number of edits per character of the item.
    ``target_recall``: target recall for matches at the maximum edit distance.
    ``min_chars``: minimum item length. Shorter items, such as "yes", are not evidence of a leak.
    ``block_chars``: benchmark characters indexed per block; each uses about 200 bytes of memory.
    """

    edit_rate: float = 0.1
    target_recall: float = 0.995
    min_chars: int = 16
    block_chars: int = 500_000
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 <= self.edit_rate < 0.5
            and 0 < self.target_recall <= 1
            and self.min_chars > 0
        ):
            raise ValueError(
                "need edit_rate in [0, 0.5), target_recall in (0, 1], min_chars > 0"
            )


class BenchmarkBlock:
    """A search index over one block of benchmark items.

    Items too short to embed are looked up by segment. Every match contains at least one unedited
    segment, so this lookup has no false negatives.
    """

    def __init__(self, items: Sequence[tuple[int | None, str]], config: OverlapConfig):
        ids_by_text = defaultdict(set)
        for item_id, text in items:
            ids_by_text[normalize_text(text)].add(item_id)
        eligible = sorted(text for text in ids_by_text if len(text) >= config.min_chars)
        embeddable = [text for text in eligible if len(text) >= MIN_ITEM_CHARS]
        self.items = embeddable + [
            text for text in eligible if len(text) < MIN_ITEM_CHARS
        ]
        self.ids = [ids_by_text[text] for text in self.items]
        self.max_edits = [int(config.edit_rate * len(text)) for text in self.items]

        self.index = None
        if embeddable:
            self.index = CgkIndex(
                embeddable, config.edit_rate, config.target_recall, config.seed
            )
        self.pieces = ahocorasick.Automaton()
        for item_idx in range(len(embeddable), len(self.items)):
            for segment in split_pattern(
                self.items[item_idx], self.max_edits[item_idx] + 1
            ):
                self.pieces.add_word(segment, [*self.pieces.get(segment, []), item_idx])
        self.pieces.make_automaton()

    def _candidates(self, text: str) -> Iterator[tuple[int, Sequence[int]]]:
        """Return positions that may fall within a match, ascending, with candidate item indices."""
        collisions = self.index.collisions(text) if self.index else ()
        segment_matches = self.pieces.iter(text) if len(self.pieces) else ()
        return heapq.merge(collisions, segment_matches, key=itemgetter(0))

    def search(self, texts: Sequence[str]) -> list[list[tuple[int | None, int]]]:
        """Return the id and edit distance of every item found in each text."""
        normalized = [normalize_text(text) for text in texts]
        joined = "".join(normalized)
        offsets = [0, *accumulate(map(len, normalized))]
        matches: list[dict[int, int]] = [{} for _ in texts]
        verified_to = [0] * len(self.items)
        for position, item_indices in self._candidates(joined):
            for item_idx in item_indices:
                if position < verified_to[item_idx]:
                    continue
                text_idx = bisect_right(offsets, position) - 1
                start, end = offsets[text_idx : text_idx + 2]
                max_match_len = len(self.items[item_idx]) + self.max_edits[item_idx]
                verified_to[item_idx] = min(position + max_match_len, end)
                window = joined[
                    max(start, position - max_match_len) : min(
                        end, position + 2 * max_match_len
                    )
                ]
                edits = bounded_substring_distance(
                    self.items[item_idx], window, self.max_edits[item_idx]
                )
                if edits is not None:
                    matches[text_idx][item_idx] = min(
                        edits, matches[text_idx].get(item_idx, edits)
                    )
        return [
            [
                (item_id, edits)
                for item_idx, edits in text_matches.items()
                for item_id in self.ids[item_idx]
            ]
            for text_matches in matches
        ]


def _partition_benchmark(
    benchmark: DataFrame, config: OverlapConfig
) -> list[DataFrame]:
    """Hash-partition the distinct items into blocks of about ``block_chars`` characters."""
    items = benchmark.select("item_id", text_or_empty().alias("text"))
    items = items.filter(col("text") != "").distinct()
    total_chars = items.agg(F.sum(length("text"))).first()[0] or 1
    num_blocks = math.ceil(total_chars / config.block_chars)
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return [items.filter(block_id == i) for i in range(num_blocks)]


def _search_block(block: DataFrame, config: OverlapConfig) -> Column:
    search = BenchmarkBlock(block.collect(), config).search
    return map_shards(search, _LEAKS_SCHEMA, text_or_empty()).alias("leaks")


def _materialize_leaks(
    docs: DataFrame, blocks: Sequence[DataFrame], config: OverlapConfig
) -> DataFrame:
    """Materialize leaks by document ``key``, one block at a time so only one index is in memory."""

    def materialize_block_leaks(block: DataFrame) -> DataFrame:
        annotated = docs.select("doc_id", "text", _search_block(block, config))
        contaminated = annotated.filter(size("leaks") > 0).withColumn(
            "key", document_key()
        )
        return materialize(
            contaminated.select("key", explode("leaks").alias("leak")), "leaks"
        )

    leaks = reduce(DataFrame.unionByName, map(materialize_block_leaks, blocks))
    return materialize(
        leaks.groupBy("key").agg(collect_set("leak").alias("stored")), "leaks"
    )


def _search_documents(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return each ``row`` with its ``leaks``. The last block is searched lazily during the scan."""
    *earlier_blocks, last_block = _partition_benchmark(benchmark, config)
    row = struct("*").alias("row")
    if not earlier_blocks:
        return docs.select(row, _search_block(last_block, config))
    stored_leaks = _materialize_leaks(docs, earlier_blocks, config)
    if (stored_leaks.agg(F.sum(size("stored"))).first()[0] or 0) <= MAX_BROADCAST_ROWS:
        stored_leaks = broadcast(stored_leaks)
    return (
        docs.select(row, document_key().alias("key"), _search_block(last_block, config))
        .join(stored_leaks, "key", "left")
        .select("row", concat("leaks", coalesce("stored", array())).alias("leaks"))
    )


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Add ``leaks``, a sorted array with the ``item_id`` and ``edits`` of each matched item.

    ``benchmark`` must have ``item_id`` and ``text``. Null and empty texts on either side never
    match. Each row is matched on its own text, even if its id is null or duplicated.
    """
    row_with_leaks = col("row").withField("leaks", sort_array(array_distinct("leaks")))
    return (
        _search_documents(docs, benchmark, config)
        .select(row_with_leaks.alias("row"))
        .select("row.*")
    )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per matching (``doc_id``, ``item_id``) pair with the minimum ``edits`` found.

    Results are deduplicated, null ids are preserved, and other columns are not read.
    """
    annotated = _search_documents(docs.select("doc_id", "text"), benchmark, config)
    leaks = annotated.select("row.doc_id", inline("leaks"))
    return leaks.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows whose own text contains an item, regardless of id. Other rows are unchanged."""
    return (
        _search_documents(docs, benchmark, config)
        .filter(size("leaks") == 0)
        .select("row.*")
    )
