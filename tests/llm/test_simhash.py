import random
import re

import pytest
import xxhash

from opstally.llm import queries
from opstally.llm.components import connected_components
from opstally.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from opstally.session import session_settings
from tests.llm.support import (
    BLANK_TEXTS,
    DOCUMENT_SCHEMA,
    read_column_by_id,
    generate_text,
    generate_fragment_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df, capture_stages


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_groups(fingerprints, max_distance):
    groups = []
    for fingerprint in set(fingerprints):
        neighbors = {
            f
            for f in fingerprints
            if ((fingerprint ^ f) % 2**64).bit_count() <= max_distance
        }
        groups_to_merge = [group for group in groups if group & neighbors]
        groups = [g for g in groups if g not in groups_to_merge] + [
            frozenset([fingerprint]).union(*groups_to_merge)
        ]
    return set(groups)


def group_by_root(components):
    pairs = components.collect()
    return {
        frozenset(node for node, node_root in pairs if node_root == root)
        for _, root in pairs
    }


def test_fingerprints_match_reference_simhash():
    texts = generate_fragment_texts(1, [*"aAÉ \t\n\x0b\x1c\xa0", "b c", "😀"], 500) + [
        "",
        generate_text(1, 70_000),
    ]
    for text in texts:
        assert SimHashConfig().of_text(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_fingerprint_components_match_brute_force(spark, max_distance):
    rng, unsigned = random.Random(max_distance), set()
    for center in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(120))]:
        bit_flips = (rng.sample(range(64), rng.randint(1, 5)) for _ in range(2))
        unsigned |= {
            center,
            *(center ^ sum(1 << bit for bit in bits) for bits in bit_flips),
        }
    signed = [(value + 2**63) % 2**64 - 2**63 for value in unsigned]

    edges = link_fingerprints(
        make_df(spark, "fingerprint bigint", zip(signed)), max_distance
    )

    expected = {
        group for group in reference_groups(signed, max_distance) if len(group) > 1
    }
    assert group_by_root(connected_components(edges)) == expected


@pytest.mark.parametrize("partitions", ["1", "50"])
def test_dense_clusters_match_brute_force_regardless_of_partition_count(
    spark, partitions
):
    rng = random.Random(1)
    centers = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = [rng.sample(range(0, 64, 3), rng.randint(3, 7)) for _ in range(100)]
    unsigned = {
        center ^ sum(1 << bit for bit in bits)
        for center in centers
        for bits in bit_flips
    }
    signed = [(value + 2**63) % 2**64 - 2**63 for value in unsigned]
    fingerprints = make_df(
        spark, "fingerprint bigint", zip([*signed, *signed[:5], None, None])
    )

    with session_settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        edges = link_fingerprints(fingerprints, 3)
        assert link_fingerprints(fingerprints.limit(0), 3).isEmpty()

    expected = {group for group in reference_groups(signed, 3) if len(group) > 1}
    assert group_by_root(connected_components(edges)) == expected


def test_fingerprints_are_shuffled_per_bucket_not_per_variant(spark):
    fingerprints = spark.range(1_000).selectExpr("xxhash64(id) AS fingerprint")

    stages = capture_stages(spark, link_fingerprints(fingerprints, 3).collect)

    # The Hamming ball spans 6 of the 32 buckets, and the variants outside it span 16.
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 25 * 1_000


def test_connected_components_handles_long_chain_and_star_graph(spark):
    edges = [
        *((n, n + 1) for n in range(500)),
        *((-1, -n) for n in range(1, 300)),
        (900, 900),
    ]
    components = connected_components(
        make_df(spark, "left bigint, right bigint", edges * 2)
    )
    assert group_by_root(components) == {
        frozenset(range(501)),
        frozenset(range(-299, 0)),
    }


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 30_000)
    duplicate_text = generate_text(2, 50)
    unique_text = generate_text(3, 50)
    rows = [
        *[
            (5, long_text),
            (3, long_text.upper()),
            (4, long_text + " more"),
            (None, long_text),
        ],
        *[(6, duplicate_text)] * 3,
        *[(6, unique_text), (None, generate_text(4, 50))],
        *zip([9, 8, 7], BLANK_TEXTS),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))

    deduplicated_docs = drop_near_duplicates(docs)

    assert_rows_equal(
        find_near_duplicate_groups(docs).drop("fingerprint"),
        [(doc_id, 3, 4) for doc_id in (5, 3, 4, None)]
        + [(6, 6, 3)] * 3
        + [(6, 6, 1), (None, None, 1), (9, 7, 3), (8, 7, 3), (7, 7, 3)],
    )
    assert deduplicated_docs.columns == docs.columns
    assert_rows_equal(
        deduplicated_docs.select("doc_id", "text"), [rows[n] for n in (1, 4, 7, 8, 11)]
    )
    assert drop_near_duplicates(docs.limit(0)).isEmpty()


def test_config_rejects_excessive_max_distance():
    with pytest.raises(ValueError, match="max_distance"):
        SimHashConfig(max_distance=6)


def test_report_matches_brute_force(spark, data_dir):
    texts = read_column_by_id(data_dir, "documents", "text")
    hashes = {doc_id: reference_simhash(text or "") for doc_id, text in texts.items()}
    expected = []
    for group in reference_groups(hashes.values(), 3):
        doc_ids = [
            doc_id for doc_id, fingerprint in hashes.items() if fingerprint in group
        ]
        expected += [
            (doc_id, f"{hashes[doc_id]:016x}", min(doc_ids), len(doc_ids))
            for doc_id in doc_ids
        ]
    assert_rows_equal(queries.near_duplicates(spark, data_dir), expected)
