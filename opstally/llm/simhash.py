"""Near-duplicate detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given Hamming distance if and only if some bit pattern is within half
that distance of both. Each distinct fingerprint therefore emits the variants in its half-radius
ball, and fingerprints that share a variant are paired, deduplicated and verified.

The variants themselves are not shuffled. Bit patterns are partitioned into cells, one per task, so
that a fingerprint's hundreds of variants fall into only a few cells. The fingerprint is shuffled
once to each of those cells, where that cell's variants are generated locally.

There are no hot keys: exact duplicates share a fingerprint and emit once, and a variant can only
come from the fingerprints in its own ball (2,081 at radius 3). The cell depends on all 64 bits, so
the variants of a large near-duplicate group are spread across many cells.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    map_from_arrays,
    min_by,
    shiftrightunsigned,
    struct,
    to_json,
)

from opstally.llm.columns import nested_literal, document_key, text_or_empty
from opstally.llm.components import connected_components
from opstally.llm.texts import map_values
from opstally.operators.skew import broadcast_if_small, join_summary
from opstally.scratch import materialize

BITS = 64
MAX_DISTANCE = 5

_SHINGLES_PER_BATCH = 2**15
_VARIANTS_PER_HASH_TABLE = 2_000_000


@dataclass(frozen=True)
class SimHashConfig:
    """Words per shingle, maximum Hamming distance between linked fingerprints, and hash seed."""

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= MAX_DISTANCE:
            raise ValueError(
                f"need shingle_words >= 1 and max_distance in 0..{MAX_DISTANCE}"
            )

    def of_text(self, text: bytes) -> int:
        """Compute the signed SimHash: the bits set in over half of the shingles' XXH64 hashes.

        Text shorter than a shingle is treated as one shingle. Text with no words hashes to zero.
        """
        words = text.lower().split()
        if not words:
            return 0
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(self.seed))
        num_shingles = len(words) - width + 1
        bit_counts = np.zeros(BITS, np.int64)
        for _ in range(0, num_shingles, _SHINGLES_PER_BATCH):
            chunk = np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), np.uint64)
            bit_counts += (
                np.unpackbits(chunk.view(np.uint8))
                .reshape(-1, BITS)
                .sum(0, dtype=np.uint16)
            )
        return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def fingerprint(config: SimHashConfig = SimHashConfig()) -> Column:
    """Compute the SimHash of the ``text`` column."""
    return map_values(config.of_text, "bigint", text_or_empty().cast("binary"))


def _generate_bit_masks(max_bits: int) -> list[int]:
    """Return all signed 64-bit masks with at most ``max_bits`` bits set, by ascending popcount."""
    bits = [1 << position for position in range(BITS - 1)] + [-(1 << (BITS - 1))]
    return [
        sum(set_bits)
        for size in range(max_bits + 1)
        for set_bits in combinations(bits, size)
    ]


def _variants_by_cell(
    fingerprints_df: DataFrame, masks: list[int], cell_bits: int
) -> DataFrame:
    """Generate a ``variant`` per ``fingerprint`` and ``flipped`` mask, partitioned by ``cell``.

    A pattern's cell is the XOR of its ``cell_bits``-bit chunks. A mask therefore changes every
    fingerprint's cell by the same XOR delta (``step``), whose popcount is at most the mask's. With
    256 cells, the 2,081 masks of up to two bits produce only 37 distinct deltas.
    """
    num_cells = 2**cell_bits
    shifts = range(0, BITS, cell_bits)
    masks_by_step = defaultdict(list)
    for mask in masks:
        masks_by_step[
            reduce(xor, ((mask % 2**BITS) >> shift for shift in shifts)) % num_cells
        ].append(mask)
    steps = nested_literal(list(masks_by_step), "array<int>")
    mask_lookup = map_from_arrays(
        steps, nested_literal(list(masks_by_step.values()), "array<array<bigint>>")
    )

    simhash = col("fingerprint")
    cell = col("cell")
    xor_folded = reduce(
        lambda a, b: a.bitwiseXOR(b),
        (shiftrightunsigned(simhash, shift) for shift in shifts),
    )
    base_cell = xor_folded.bitwiseAND(num_cells - 1).cast("int")
    return (
        fingerprints_df.select(simhash, explode(steps).alias("step"))
        .select(simhash, base_cell.bitwiseXOR(col("step")).alias("cell"))
        .repartitionById(num_cells, cell)
        .withColumn("flipped", explode(mask_lookup[base_cell.bitwiseXOR(cell)]))
        .withColumn("variant", simhash.bitwiseXOR(col("flipped")))
    )


def link_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``left``, ``right``) that connect all fingerprints within ``max_distance`` of
    each other. ``fingerprints_df`` should be materialized and deduplicated.

    For an odd radius ``2h + 1``, one side of a pair must probe one bit beyond its Hamming ball. At
    least ``h + 1`` of the differing bits are set on one side, so only variants that clear ``h + 1``
    bits are added. A fingerprint that probes a variant is within the radius of every fingerprint
    whose ball contains it, so one edge to the smallest of those gives the same connected
    components as emitting all pairs.
    """
    half_radius = max_distance // 2
    ball_masks = _generate_bit_masks(half_radius)
    probe_masks = _generate_bit_masks(max_distance - half_radius)
    num_partitions = max(
        int(fingerprints_df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(fingerprints_df.count() * len(ball_masks) / _VARIANTS_PER_HASH_TABLE),
    )
    # Use at least two cells per partition to leave headroom for two-column keys and skewed cells.
    cell_bits = math.ceil(math.log2(2 * num_partitions))
    non_null_df = fingerprints_df.select("fingerprint").filter(isnotnull("fingerprint"))
    non_null_df = non_null_df.repartition(num_partitions, "fingerprint")
    simhash = col("fingerprint")
    flip_mask = col("flipped")
    # Including the cell in the keys avoids extra shuffles for the aggregation and the join.
    join_keys = ["cell", "variant"]
    hubs_df = (
        _variants_by_cell(non_null_df, ball_masks, cell_bits)
        .groupBy(join_keys)
        .agg(F.min(simhash).alias("hub"))
    )
    return (
        _variants_by_cell(non_null_df, probe_masks, cell_bits)
        .filter(
            (bit_count(flip_mask) <= half_radius)
            | (simhash.bitwiseAND(flip_mask) == flip_mask)
        )
        .join(hubs_df.hint("shuffle_hash"), join_keys)
        .filter(simhash != col("hub"))
        .select(
            least(simhash, "hub").alias("left"), greatest(simhash, "hub").alias("right")
        )
        .distinct()
        .filter(bit_count(col("left").bitwiseXOR(col("right"))) <= max_distance)
    )


def _with_duplicate_group(
    docs_df: DataFrame, member: Column, config: SimHashConfig
) -> DataFrame:
    """Return each row's ``member``, ``fingerprint``, and group ``first`` member and ``size``."""
    members_df = docs_df.select(
        member.alias("member"), fingerprint(config).alias("fingerprint")
    )
    members_df = materialize(members_df, "simhashes")
    distinct_df = members_df.groupBy("fingerprint").agg(
        F.min("member").alias("first"), count("*").alias("size")
    )
    distinct_df = materialize(distinct_df, "distinct-simhashes")
    components_df = connected_components(
        link_fingerprints(distinct_df, config.max_distance)
    )
    roots_df = materialize(
        distinct_df.join(
            components_df.withColumnRenamed("node", "fingerprint"),
            "fingerprint",
            "left",
        ).withColumn("root", coalesce("root", "fingerprint")),
        "simhash-roots",
    )
    group_stats_df = roots_df.groupBy("root").agg(
        F.min("first").alias("first"), F.sum("size").alias("size")
    )
    group_lookup_df = join_summary(
        roots_df.select("fingerprint", "root"), group_stats_df, ["root"], "inner"
    )
    return members_df.join(group_lookup_df.drop("root"), "fingerprint")


def find_near_duplicate_groups(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` per input row.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Null and blank texts have fingerprint zero and are linked like any other text. Duplicate rows
    each count towards the size. Other columns are not read.
    """
    return _with_duplicate_group(docs_df, col("doc_id"), config).select(
        col("member").alias("doc_id"),
        "fingerprint",
        col("first").alias("component_id"),
        col("size").alias("component_size"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate each group to the single row with the smallest id, leaving its columns unchanged.

    Null ids sort last. Ties between rows with the same id are broken deterministically.
    """
    member = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", document_key().alias("key")
    )
    is_canonical = col("member") == col("first")
    duplicate_keys_df = materialize(
        _with_duplicate_group(docs_df, member, config)
        .filter(col("size") > 1)
        .groupBy(col("member.key").alias("key"), is_canonical.alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1)),
        "near-duplicates",
    )
    keyed_df = docs_df.select(document_key().alias("key"), struct("*").alias("row"))
    unaffected_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df), "key", "left_anti"
    )
    tied_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df.filter("stays")), "key", "left_semi"
    )
    deduplicated_df = tied_df.groupBy("key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unaffected_df.unionByName(deduplicated_df).select("row.*")
