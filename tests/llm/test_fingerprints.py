import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws

from opstally.llm.fingerprints import (
    SIGN_LANES,
    UNIFORM_LANES,
    delete_paragraphs,
    insert_paragraphs,
    estimate_jaccard_similarity,
    multiset_hash,
    split_paragraphs,
    replace_suffix,
    to_hex,
    with_fingerprint,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_documents,
    collect_in_id_order,
    generate_fragment_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

TEXTS = generate_fragment_texts(1, ["a", "b", "😀", "\n", "\n"], 300, 9)
LANES = UNIFORM_LANES + SIGN_LANES


def hash_paragraphs(text):
    return multiset_hash(split_paragraphs(text))


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    texts = [*TEXTS, "a\n" * 2**16]
    fingerprinted_docs = with_fingerprint(make_documents(spark, texts))
    fingerprints = list(
        map(tuple, collect_in_id_order(fingerprinted_docs, "fingerprint"))
    )
    multisets = [tuple(sorted(text.split())) for text in texts]
    assert len(set(multisets)) < len(set(texts))
    assert (
        len(set(fingerprints))
        == len(set(multisets))
        == len(set(zip(fingerprints, multisets)))
    )


def test_incremental_updates_match_full_rehash(spark):
    rows = [
        (left, right, i % 8) for i, (left, right) in enumerate(zip(TEXTS, TEXTS[1:]))
    ]
    pairs = make_df(
        spark, "one string, other string, kept int", [*rows, ("a", None, 1)]
    )
    left = pairs.one
    right = pairs.other
    prefix_length = pairs.kept
    combined_hash = hash_paragraphs(concat_ws("\n", left, right))
    spliced_hash = hash_paragraphs(concat_ws("", F.left(left, prefix_length), right))
    checks = pairs.select(
        insert_paragraphs(hash_paragraphs(left), split_paragraphs(right))
        == combined_hash,
        delete_paragraphs(combined_hash, split_paragraphs(left))
        == hash_paragraphs(right),
        replace_suffix(hash_paragraphs(left), left, prefix_length, right)
        == spliced_hash,
    )
    assert_rows_equal(checks.distinct(), [(True, True, True)])


@pytest.mark.parametrize(
    ("other", "low", "high"),
    [
        (range(999, -1, -1), 1.0, 1.0),
        (range(999), 0.99, 0.9999),
        (range(500, 1_500), 0.15, 0.5),
        (range(1_000, 2_000), 0.0, 0.2),
        (range(0), 0.0, 0.0),
    ],
)
def test_jaccard_estimate_tracks_paragraph_overlap(spark, other, low, high):
    pair = make_df(
        spark,
        "one string, other string",
        [(make_paragraphs(range(1_000)), make_paragraphs(other))],
    )
    hashes = pair.select(
        hash_paragraphs(pair.one).alias("first"),
        hash_paragraphs(pair.other).alias("second"),
    )
    assert (
        low
        <= hashes.select(
            estimate_jaccard_similarity(hashes["first"], hashes["second"])
        ).first()[0]
        <= high
    )


def test_handles_edge_case_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, " "), (2, None), (2, ""), (2, "\n\n")]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    fingerprint = col("fingerprint")
    assert_rows_equal(
        with_fingerprint(docs).select(
            "doc_id",
            to_hex(fingerprint) == "0" * 8 * LANES,
            estimate_jaccard_similarity(fingerprint, fingerprint),
        ),
        [(doc_id, doc_id == 2, 1.0) for doc_id, _ in rows],
    )
    assert with_fingerprint(docs.limit(0)).collect() == []
