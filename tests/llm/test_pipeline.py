"""Tests for the corpus pipeline. All documents and the embedded credential are synthetic."""

import re

import pytest

import corpus_pipeline
from opstally.llm import queries
from opstally.llm.fingerprints import with_fingerprint
from opstally.llm.tables import read_corpus_table
from opstally.llm.tokenization import load_codec
from tests.llm.support import BLANK_TEXTS, generate_text, with_conflicting_columns
from tests.support import assert_rows_equal, make_df

CORPUS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_text(-1_000, 40)
SECRET = "password=made-up-for-this-test"


def write_corpus(spark, corpus_dir, texts, labels):
    tables = {
        "documents": make_df(
            spark,
            CORPUS_SCHEMA,
            [
                (doc_id, text, "xx", "web", len(text))
                for doc_id, text in enumerate(texts)
            ],
        ),
        "labels": make_df(spark, "doc_id bigint, quality int", labels),
        "benchmark": make_df(
            spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    clean_texts = [generate_text(seed, 200) for seed in range(60)]
    low_quality_texts = [
        generate_text(seed, 200).upper().replace(" ", "!! ") for seed in range(60, 90)
    ]
    long_text = generate_text(200, 20_000)
    text_with_secret = f"{generate_text(201, 200)} {SECRET} ka"
    near_duplicate = f"{long_text} ka"
    contaminated_text = f"ka {BENCHMARK_ITEM}"
    texts = [
        *clean_texts,
        *low_quality_texts,
        long_text,
        text_with_secret,
        clean_texts[0],
        near_duplicate,
        contaminated_text,
    ]
    labels = [
        (doc_id, int(doc_id < len(clean_texts)))
        for doc_id in range(len(clean_texts + low_quality_texts))
    ]

    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, labels)
    ).collect()

    codec = load_codec()
    assert {row.doc_id: codec.decode(row.token_ids).decode() for row in result} == (
        dict(enumerate(clean_texts))
        | {90: long_text, 91: texts[91].replace(SECRET, "[REDACTED]")}
    )
    assert all(row.n_tokens == len(row.token_ids) for row in result)


def test_quality_filter_trains_on_labelled_corpus_not_stage_input(spark, tmp_path):
    clean_texts = [generate_text(seed, 200) for seed in range(41)]
    low_quality_texts = [text.upper().replace(" ", "!! ") for text in clean_texts]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(80)]
    corpus_dir = write_corpus(
        spark, tmp_path, clean_texts[:40] + low_quality_texts[:40], labels
    )
    unseen_docs = make_df(
        spark, CORPUS_SCHEMA, [(0, low_quality_texts[40]), (79, clean_texts[40])]
    )
    assert_rows_equal(
        corpus_pipeline.filter_quality(spark, unseen_docs, corpus_dir).select("doc_id"),
        [(79,)],
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_handles_edge_case_rows(spark, tmp_path, name, stage):
    rows = [(1, "same"), (1, "same"), (None, "unnamed"), *enumerate(BLANK_TEXTS, 2)]
    docs = with_conflicting_columns(make_df(spark, CORPUS_SCHEMA, rows))

    result = stage(spark, docs, write_corpus(spark, tmp_path, [], []))

    expected_ids = (
        [1, None, 2] if name == "near_dedup" else [doc_id for doc_id, _ in rows]
    )
    assert_rows_equal(result.select("doc_id"), zip(expected_ids))
    assert len(result.collect()) == len(expected_ids)
    assert name == "tokenization" or result.dtypes == docs.dtypes


def test_redaction_updates_n_chars(spark, tmp_path):
    docs = make_df(spark, CORPUS_SCHEMA, [(1, f"é {SECRET}", None, None, 32)])
    redacted = corpus_pipeline.remove_secrets(spark, docs, str(tmp_path))
    assert_rows_equal(redacted.select("text", "n_chars"), [("é [REDACTED]", 12)])


@pytest.fixture(scope="module")
def split_dir(spark, small_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("split")
    for name in "documents", "labels":
        df = read_corpus_table(spark, small_dir, name)
        df.repartition(2).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize(
    ("report", "python_passes"),
    [
        (queries.licenses, 0),
        (
            lambda spark, corpus_dir: with_fingerprint(
                read_corpus_table(spark, corpus_dir, "documents")
            ),
            0,
        ),
        (queries.secrets, 1),
        (queries.languages, 1),
        (queries.quality_scores, 1),
        (queries.token_round_trip, 1),
    ],
)
def test_row_wise_reports_scan_once_without_shuffle(
    spark, split_dir, capsys, report, python_passes
):
    report(spark, split_dir).explain()
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)
    assert len(re.findall("Python|Pandas|InArrow", plan)) == python_passes
    assert "from_json" not in plan
