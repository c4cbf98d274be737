"""Document fingerprints using a homomorphic multiset hash of paragraphs, in pure Spark SQL.

Each paragraph is hashed to a wide vector, and a document's fingerprint is the sum of these vectors
modulo 2^32 (Bellare and Micciancio, "A new paradigm for collision-free hashing", 1997). The hash
depends on paragraph multiplicity but not order. A paragraph can be inserted or deleted
incrementally by adding or subtracting its vector, without reading the rest of the document.

The first lanes are uniform hashes used to test equality. In the remaining lanes each paragraph
contributes +1 or -1, forming a random projection of the multiset that is used to estimate document
similarity. The hashes resist accidental collisions but are not cryptographically secure.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    flatten,
    getbit,
    greatest,
    lit,
    lower,
    lpad,
    split,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from opstally.llm.columns import nested_literal, let, text_or_empty

UNIFORM_LANES = 32
SIGN_LANES = 64
MODULUS = 2**32

# Each paragraph gets two independent 64-bit hashes; every lane is derived from one of them.
_SEEDS = (1, 2)


def _apply_modulus(value: Column) -> Column:
    return value.bitwiseAND(MODULUS - 1)


def _uniform_hash(paragraph_hash: Column, lane: Column) -> Column:
    return _apply_modulus(xxhash64(paragraph_hash, lane))


def _sign_hash(paragraph_hash: Column, lane: Column) -> Column:
    return 2 * getbit(paragraph_hash, lane) - 1


def _lane_sums(
    hashes_by_seed: Column, num_lanes: int, hash_fn: Callable[[Column, Column], Column]
) -> Column:
    """Sum ``hash_fn`` over the paragraphs for each lane, splitting lanes evenly across seeds."""
    lane_indices = nested_literal(list(range(num_lanes // len(_SEEDS))), "array<int>")

    def sum_lane(hashes: Column, lane: Column) -> Column:
        zero = lit(0).cast("bigint")
        return _apply_modulus(
            aggregate(hashes, zero, lambda acc, x: acc + hash_fn(x, lane))
        )

    return flatten(
        transform(
            hashes_by_seed,
            lambda hashes: transform(lane_indices, lambda i: sum_lane(hashes, i)),
        )
    )


def split_paragraphs(text: Column) -> Column:
    """Split text into non-empty lines, returning an empty array for null."""
    return array_remove(split(coalesce(text, lit("")), "\n"), "")


def multiset_hash(paragraphs: Column) -> Column:
    """Sum the hash vectors of ``paragraphs``, returning all zeros for a null or empty array."""
    non_null = array_compact(coalesce(paragraphs, array()))

    def hash_paragraphs(texts: Column, seed: int) -> Column:
        return transform(texts, lambda text: xxhash64(lit(seed), text))

    def build_vector(hashes_by_seed: Column) -> Column:
        uniform_sums = _lane_sums(hashes_by_seed, UNIFORM_LANES, _uniform_hash)
        return concat(uniform_sums, _lane_sums(hashes_by_seed, SIGN_LANES, _sign_hash))

    return let(
        let(
            non_null, lambda texts: array(*(hash_paragraphs(texts, s) for s in _SEEDS))
        ),
        build_vector,
    )


def insert_paragraphs(fingerprint: Column, paragraphs: Column) -> Column:
    return zip_with(
        fingerprint,
        multiset_hash(paragraphs),
        lambda value, delta: _apply_modulus(value + delta),
    )


def delete_paragraphs(fingerprint: Column, paragraphs: Column) -> Column:
    """Undo ``insert_paragraphs``. An absent paragraph keeps a negative count until it is inserted."""
    return zip_with(
        fingerprint,
        multiset_hash(paragraphs),
        lambda value, delta: _apply_modulus(value - delta),
    )


def replace_suffix(
    fingerprint: Column, text: Column, prefix_len: Column, new_suffix: Column
) -> Column:
    """Return the fingerprint after replacing ``text[prefix_len:]`` with ``new_suffix``.

    Paragraphs that end before the edit are not rehashed.
    """
    partial_paragraph = substring_index(F.left(text, prefix_len), "\n", -1)
    removed = split_paragraphs(
        concat_ws("", partial_paragraph, substr(text, prefix_len + 1))
    )
    added = split_paragraphs(concat_ws("", partial_paragraph, new_suffix))
    return insert_paragraphs(delete_paragraphs(fingerprint, removed), added)


def estimate_jaccard_similarity(first: Column, second: Column) -> Column:
    """Estimate the paragraph-level Jaccard similarity (0 to 1) from two fingerprints.

    Only identical fingerprints score 1. Unrelated documents score near 0, with error of about 0.07.
    """

    def to_signed(lane: Column) -> Column:
        return (_apply_modulus(lane + MODULUS // 2) - MODULUS // 2).cast("double")

    def dot(left: Column, right: Column) -> Column:
        projections = (
            F.slice(fingerprint, UNIFORM_LANES + 1, SIGN_LANES)
            for fingerprint in (left, right)
        )
        products = zip_with(*projections, lambda a, b: to_signed(a) * to_signed(b))
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    intersection = greatest(dot(first, second), lit(0.0))
    union = dot(first, first) + dot(second, second) - intersection
    # Unequal documents differ by at least one paragraph, which has magnitude 1 in every sign lane.
    return when(first == second, 1.0).otherwise(
        intersection / greatest(union, intersection + SIGN_LANES)
    )


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as a lowercase hex string with eight digits per lane."""
    digits = transform(fingerprint, lambda lane: lpad(F.hex(lane), 8, "0"))
    return lower(array_join(digits, ""))


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add ``fingerprint``, an array of lanes. Null, empty and all-newline texts get all zeros."""
    return docs.withColumn(
        "fingerprint", multiset_hash(split_paragraphs(text_or_empty()))
    )
