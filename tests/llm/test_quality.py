"""The junk texts here are deliberately corrupted, made-up prose."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import avg, when

from opstally.llm import queries
from opstally.llm.quality import (
    QualityTrainingConfig,
    drop_low_quality,
    quality_score,
    train_quality_model,
)
from opstally.llm.tables import is_held_out, read_corpus_table
from tests.llm.support import (
    BLANK_TEXTS,
    DOCUMENT_SCHEMA,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

LABEL_SCHEMA = "doc_id bigint, quality int"


def sample_text(seed):
    """Return clean text for even seeds, otherwise all-caps, repetitive or menu-like text."""
    words = generate_text(seed, 60).split()
    low_quality_texts = [
        "!! ".join(words).upper(),
        " ".join([f"word{seed}"] * 60),
        " | ".join(words),
    ]
    return low_quality_texts[seed % 3] if seed % 2 else " ".join(words)


def make_labelled_corpus(spark, size):
    labels = make_df(
        spark, LABEL_SCHEMA, [(doc_id, 1 - doc_id % 2) for doc_id in range(size)]
    )
    return make_documents(spark, map(sample_text, range(size))), labels


def test_training_matches_reference_ftrl_proximal_update():
    config = QualityTrainingConfig(hash_bits=8, epochs=2, l1=0.05)
    vectors = [config.features(sample_text(seed).encode()) for seed in range(12)]
    labels = [1, 0] * 6
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        denominator = (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        return (
            0
            if abs(z[i]) <= config.l1
            else -(z[i] - math.copysign(config.l1, z[i])) / denominator
        )

    for vector, label in [*zip(vectors, labels)] * config.epochs:
        predicted = 1 / (
            1 + math.exp(-sum(compute_weight(i) * x for i, x in zip(*vector)))
        )
        for i, x in zip(*vector):
            g = (predicted - label) * x
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / config.alpha * compute_weight(i)
            n[i] += g * g

    weights = config.fit(vectors, labels)
    assert weights == pytest.approx(
        [compute_weight(i) for i in range(config.dimensions)]
    )
    assert 0 < np.count_nonzero(weights) < np.count_nonzero(list(n.values()))


@pytest.mark.parametrize("shard_examples", [4_000, 50])
def test_drops_unseen_low_quality_text_even_with_clean_prefix(spark, shard_examples):
    model = train_quality_model(
        *make_labelled_corpus(spark, 200),
        QualityTrainingConfig(shard_examples=shard_examples),
    )
    unseen_texts = [sample_text(seed) for seed in range(1_000, 1_030)]
    docs = make_documents(
        spark,
        [
            *unseen_texts,
            generate_text(1, 300_000),
            generate_text(1, 999) + " spam" * 300_000,
        ],
    )
    assert_rows_equal(
        drop_low_quality(docs, model).select("doc_id"), zip(range(0, 32, 2))
    )


def test_model_is_independent_of_partitioning_and_duplicates(spark):
    docs, labels = make_labelled_corpus(spark, 200)
    config = QualityTrainingConfig(max_examples=90, shard_examples=30)
    baseline_model = train_quality_model(docs, labels, config)
    retrained_model = train_quality_model(
        docs.union(docs).repartition(7), labels.union(labels), config
    )
    assert np.array_equal(baseline_model.weights, retrained_model.weights)


@pytest.mark.parametrize(
    ("labels", "low", "high"),
    [
        ([], 1, 1),
        ([(1, 1), (2, None), (3, 7), (None, 0), (99, 0)], 1, 1),
        ([(1, 0), (1, 1)], 0, 0),
        ([(1, 1), (2, 0)], 0.001, 0.999),
    ],
)
def test_handles_edge_case_rows(spark, labels, low, high):
    rows = [
        (1, "fine"),
        (1, "fine"),
        (None, "😀"),
        (3, "?"),
        *((2, t) for t in BLANK_TEXTS),
    ]
    docs = with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))
    model = train_quality_model(docs, make_df(spark, LABEL_SCHEMA, labels))

    scores = docs.select("text", quality_score(model)).collect()

    assert len(scores) == len(rows) and all(low <= score <= high for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""]
    assert drop_low_quality(docs, model).columns == docs.columns
    assert drop_low_quality(docs.limit(0), model).isEmpty()


def test_held_out_accuracy(spark, data_dir):
    labels = read_corpus_table(spark, data_dir, "labels").filter("quality IS NOT NULL")
    predictions = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    acceptance_rates = dict(
        predictions.groupBy("quality").agg(avg("predicted")).collect()
    )
    assert acceptance_rates[1] >= 0.97 and acceptance_rates[0] <= 0.1


def test_held_out_labels_do_not_affect_scores(spark, small_dir, tmp_path):
    labels = read_corpus_table(spark, small_dir, "labels")
    flipped_quality = when(is_held_out(), 1 - labels.quality).otherwise(labels.quality)
    labels.withColumn("quality", flipped_quality).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_corpus_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = queries.quality_scores(spark, small_dir).collect()
    assert_rows_equal(queries.quality_scores(spark, str(tmp_path)), expected)
