"""Tests for benchmark decontamination. All benchmark items and edits are synthetic."""

import random
from itertools import islice

import numpy as np
import pytest

from opstally.llm import queries
from opstally.llm.cgk import CgkIndex, sample_advance_bits, iter_embeddings
from opstally.llm.decontamination import (
    BenchmarkBlock,
    OverlapConfig,
    drop_contaminated,
    find_leaks,
    with_leaks,
)
from opstally.llm.edit_distance import bounded_substring_distance, substring_distance
from opstally.llm.texts import normalize_text
from tests.llm.support import (
    BLANK_TEXTS,
    DOCUMENT_SCHEMA,
    read_column_by_id,
    make_documents,
    generate_text,
    generate_fragment_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

BENCHMARK_SCHEMA = "item_id bigint, text string"
BENCHMARK_ITEMS = [
    generate_text(seed, word_count)
    for seed, word_count in enumerate([5, 8, 14, 20, 30, 45, 70, 300] * 3)
]


def reference_edit_distance(pattern, text):
    row = [0] * (len(text) + 1)
    for pattern_char in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_char != text_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return min(row)


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.choice(
            [i for i, char in enumerate(text[:-1]) if " " not in text[i : i + 2]]
        )
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


def test_bit_parallel_distance_matches_dynamic_programming():
    for pattern, text in zip(
        generate_fragment_texts(1, "abé", 1_000, 70),
        generate_fragment_texts(2, "abé", 1_000, 90),
    ):
        distance = reference_edit_distance(pattern, text)
        assert substring_distance(pattern, text) == distance
        assert bounded_substring_distance(pattern, text, 5) == (
            distance if distance <= 5 else None
        )


def test_insertion_changes_few_embedding_symbols():
    text = generate_text(1, 60).encode()
    distances = []
    for seed in range(50):
        advance_bits = sample_advance_bits(np.random.default_rng(seed))
        original, shifted = (
            np.stack(
                [
                    *islice(
                        iter_embeddings(
                            np.frombuffer(data, np.uint8), np.array([0]), advance_bits
                        ),
                        30,
                    )
                ]
            )
            for data in (text, b"x" + text)
        )
        distances.append((original != shifted).sum())
    assert np.median(distances) < 10


def test_search_finds_copies_only_within_edit_threshold():
    block = BenchmarkBlock(list(enumerate(BENCHMARK_ITEMS)), OverlapConfig())
    rng = random.Random(1)
    item_ids = list(range(len(BENCHMARK_ITEMS))) * 20

    def search_edited_copies(edit_rate):
        copies = [
            apply_random_edits(
                BENCHMARK_ITEMS[n], int(edit_rate * len(BENCHMARK_ITEMS[n])), rng
            )
            for n in item_ids
        ]
        texts = [
            f"{generate_text(n, n)} {copy} {generate_text(n, 9, 'zu xi')}"
            for n, copy in enumerate(copies, 99)
        ]
        distances = [
            substring_distance(BENCHMARK_ITEMS[n], text)
            for n, text in zip(item_ids, texts)
        ]
        expected = [
            [(n, d)] * (d <= len(BENCHMARK_ITEMS[n]) // 10)
            for n, d in zip(item_ids, distances)
        ]
        return block.search(texts), expected

    actual, expected = search_edited_copies(0.1)
    assert all(expected)
    assert sum(map(list.__eq__, actual, expected)) >= 0.98 * len(item_ids)
    actual, expected = search_edited_copies(0.2)
    assert all(
        matches in ([], expected_matches)
        for matches, expected_matches in zip(actual, expected)
    )


def test_higher_target_recall_adds_repetitions_and_unreachable_target_raises():
    items = [generate_text(seed, 16) for seed in range(20)]
    low_recall_index, high_recall_index = (
        CgkIndex(items, 0.1, target, seed=0) for target in (0.5, 0.99)
    )
    assert (
        len(low_recall_index.repetitions) < len(high_recall_index.repetitions)
        and high_recall_index.recall >= 0.99
    )
    with pytest.raises(ValueError, match="recall stays"):
        CgkIndex(items, 0.49, 1.0, seed=0)


def test_search_matches_at_any_offset_but_not_across_documents():
    item = BENCHMARK_ITEMS[4]
    filler = generate_text(99, 200_000)
    block = BenchmarkBlock([(7, item), (8, "a" * 200)], OverlapConfig())
    texts = [
        filler[:offset] + f" {item} " + filler[offset:]
        for offset in (0, 1_990, len(filler))
    ]
    assert block.search([*texts, item[:90], item[90:], "a" * 100_000]) == (
        [[(7, 0)]] * 3 + [[], [], [(8, 0)]]
    )


def test_find_leaks_covers_all_benchmark_blocks(spark):
    benchmark = make_df(spark, BENCHMARK_SCHEMA, enumerate(BENCHMARK_ITEMS))
    leaks = find_leaks(
        make_documents(spark, BENCHMARK_ITEMS),
        benchmark,
        OverlapConfig(block_chars=3_000),
    )
    assert_rows_equal(
        leaks, [(item_id, item_id, 0) for item_id in range(len(BENCHMARK_ITEMS))]
    )


def test_handles_edge_case_rows(spark):
    reformatted_item = BENCHMARK_ITEMS[4].upper().replace(" ", "!!\n")
    clean_rows = [
        (1, "yes"),
        (1, "yes"),
        (None, "no"),
        *((2, blank) for blank in BLANK_TEXTS),
    ]
    rows = [
        (1, reformatted_item),
        (1, reformatted_item),
        (None, BENCHMARK_ITEMS[5]),
        *clean_rows,
    ]
    items = [
        (1, BENCHMARK_ITEMS[4]),
        (1, BENCHMARK_ITEMS[4]),
        (2, BENCHMARK_ITEMS[4]),
        (None, BENCHMARK_ITEMS[5]),
        (3, "yes"),
        (4, None),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    benchmark = make_df(spark, BENCHMARK_SCHEMA, items)

    clean_docs = drop_contaminated(docs, benchmark)

    assert_rows_equal(
        find_leaks(docs, benchmark), [(1, 1, 0), (1, 2, 0), (None, None, 0)]
    )
    assert clean_docs.columns == docs.columns
    assert_rows_equal(clean_docs.select("doc_id", "text"), clean_rows)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert find_leaks(docs.limit(0), benchmark).isEmpty()


def test_with_leaks_merges_matches_from_all_blocks(spark):
    benchmark = make_df(spark, BENCHMARK_SCHEMA, enumerate(BENCHMARK_ITEMS[:6]))
    rows = [(None, " ".join(BENCHMARK_ITEMS[:6]))] * 2 + [(None, "clean"), (1, None)]
    docs = with_conflicting_columns(
        make_df(spark, f"{DOCUMENT_SCHEMA}, leaks int, stored int", rows)
    )

    annotated_docs = with_leaks(docs, benchmark, OverlapConfig(block_chars=300))

    assert annotated_docs.columns == docs.columns
    assert_rows_equal(
        annotated_docs.select("leaks.item_id"), [([0, 1, 2, 3, 4, 5],), ([],)] * 2
    )


def test_report_evaluates_rows_with_null_or_duplicate_ids_in_single_scan(
    spark, tmp_path, capsys
):
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(None, BENCHMARK_ITEMS[4]), (1, BENCHMARK_ITEMS[4]), (1, "clean")],
    )
    docs.repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, BENCHMARK_SCHEMA, [(9, BENCHMARK_ITEMS[4])]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    report = queries.contamination(spark, str(tmp_path))

    report.explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Python")) == (
        1,
        0,
        1,
    )
    assert_rows_equal(
        report, [(None, True, 1, "9", 0), (1, True, 1, "9", 0), (1, False, 0, "", None)]
    )


def test_report_flags_only_documents_containing_benchmark_items(spark, data_dir):
    items = {
        item_id: normalize_text(text or "")
        for item_id, text in read_column_by_id(data_dir, "benchmark", "text").items()
    }
    expected = []
    for doc_id, text in read_column_by_id(data_dir, "documents", "text").items():
        normalized = normalize_text(text or "")
        matched_ids = [
            str(item_id)
            for item_id, item in sorted(items.items())
            if item and item in normalized
        ]
        expected.append(
            (
                doc_id,
                bool(matched_ids),
                len(matched_ids),
                ",".join(matched_ids),
                0 if matched_ids else None,
            )
        )
    assert any(row[1] for row in expected)
    assert_rows_equal(queries.contamination(spark, data_dir), expected)
