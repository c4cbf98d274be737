"""Tests for language identification, using real language codes with synthetic syllable text."""

from dataclasses import replace

import numpy as np
from pyspark.sql.functions import avg, col, when

from opstally.llm import features, language, queries
from opstally.llm.language import (
    LanguageTrainingConfig,
    group_by_family,
    train_language_model,
    with_language,
)
from opstally.llm.tables import is_held_out, read_corpus_table
from tests.llm.support import (
    BLANK_TEXTS,
    make_documents,
    collect_in_id_order,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

LABELLED_DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "da": "af ud ke de ne hv ej",
    "nb": "av ut ke de ne hv ei",
    "sv": "av ut ka de na ck ä",
    "es": "ción el los ue ña",
    "pt-BR": "ção o os ue nha",
    "xx": "の は で す",
}


def make_labelled_documents(spark, docs_per_language=40):
    doc_ids = range(docs_per_language)
    rows = [
        (doc_id, generate_text(doc_id, 40, SYLLABLES[code]), code)
        for code in SYLLABLES
        for doc_id in doc_ids
    ]
    return make_df(spark, LABELLED_DOCUMENT_SCHEMA, rows)


def test_languages_are_grouped_by_family():
    assert group_by_family(SYLLABLES) == {
        "germanic": ["da", "nb", "sv"],
        "romance": ["es", "pt-BR"],
        "xx": ["xx"],
    }


def test_features_are_independent_of_chunk_size(monkeypatch):
    text = generate_text(1, 300)
    expected = LanguageTrainingConfig().features(text)
    monkeypatch.setattr(features, "_UNITS_AT_ONCE", 7)
    assert all(map(np.array_equal, LanguageTrainingConfig().features(text), expected))


def test_svm_reaches_unit_margin_on_separable_data():
    config = replace(LanguageTrainingConfig(), epochs=200, cost=1e6)
    texts = [
        generate_text(seed, 30, SYLLABLES[code])
        for seed in range(20)
        for code in ("da", "nb")
    ]
    vectors = [config.features(text) for text in texts]
    labels = [1, -1] * 20
    weights = config.fit(vectors, labels)
    assert (
        abs(
            min(label * vector.dot(weights) for vector, label in zip(vectors, labels))
            - 1
        )
        < 0.01
    )


def test_distinguishes_related_languages_using_full_text(spark):
    texts = [generate_text(999, 60, syllables) for syllables in SYLLABLES.values()]
    texts.append(
        generate_text(1, 2_000, SYLLABLES["es"])
        + " "
        + generate_text(1, 200_000, SYLLABLES["sv"])
    )
    predictions = with_language(
        make_documents(spark, texts),
        train_language_model(make_labelled_documents(spark)),
    )
    assert collect_in_id_order(predictions, "language.code") == [*SYLLABLES, "sv"]
    assert all(
        0.5 < score <= 1 for score in collect_in_id_order(predictions, "language.score")
    )


def test_sample_size_is_capped_and_model_is_independent_of_partitioning(spark):
    docs = make_labelled_documents(spark, 300)
    config = LanguageTrainingConfig(examples_per_language=20)
    sampled_docs = language._sample_examples(docs, config.examples_per_language)
    assert_rows_equal(
        sampled_docs.groupBy("lang").count(), [(code, 20) for code in SYLLABLES]
    )
    baseline_model = train_language_model(docs, config)
    retrained_model = train_language_model(docs.union(docs).repartition(5), config)
    assert np.array_equal(baseline_model.weights, retrained_model.weights)


def test_handles_edge_case_rows(spark):
    non_alphabetic_texts = [*BLANK_TEXTS, "123 😀 !"]
    rows = [(1, "ja", "de")] * 2 + [(None, "nein", "de"), (2, "oui", None)]
    docs = with_conflicting_columns(
        make_df(
            spark,
            LABELLED_DOCUMENT_SCHEMA,
            rows + [(3, t, "fr") for t in non_alphabetic_texts],
        )
    )

    def train_and_predict(training_docs):
        return with_language(docs, train_language_model(training_docs)).select(
            "language.*"
        )

    assert_rows_equal(
        train_and_predict(docs),
        [("de", "germanic", 1.0)] * 4 + [("und", None, 0.0)] * 4,
    )
    assert_rows_equal(train_and_predict(docs.limit(0)), [("und", None, 0.0)] * 8)
    assert with_language(docs.limit(0), train_language_model(docs)).collect() == []


def test_tie_resolves_to_first_language_code():
    families = {"romance": ["es", "fr"]}
    model = language.LanguageModel(
        LanguageTrainingConfig(hash_bits=4), families, np.zeros((2, 16))
    )
    assert model.identify("hola") == ("es", "romance", 0.5)


def test_held_out_accuracy(spark, data_dir):
    docs = read_corpus_table(spark, data_dir, "documents").filter(
        "lang IS NOT NULL AND text != ''"
    )
    predictions = (
        queries.languages(spark, data_dir).filter("held_out").join(docs, "doc_id")
    )
    assert (
        predictions.agg(avg((col("lang") == col("lang_pred")).cast("int"))).first()[0]
        >= 0.98
    )


def test_held_out_labels_do_not_affect_predictions(spark, small_dir, tmp_path):
    docs = read_corpus_table(spark, small_dir, "documents")
    mislabelled_docs = docs.withColumn(
        "lang", when(is_held_out(), "xx").otherwise(docs.lang)
    )
    mislabelled_docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = queries.languages(spark, small_dir).collect()
    assert_rows_equal(queries.languages(spark, str(tmp_path)), expected)
