"""Clean a raw document corpus and tokenize it for training.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is checkpointed as Parquet in the shared directory, so losing an executor recomputes at most
part of one stage. All stages but the last preserve the input columns and return an empty result
for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, size

from opstally.folders import ManagedDirectory
from opstally.llm.decontamination import drop_contaminated
from opstally.llm.quality import drop_low_quality, train_quality_model
from opstally.llm.secret_scan import redact_secrets
from opstally.llm.simhash import SimHashConfig, drop_near_duplicates
from opstally.llm.tables import read_corpus_table, read_texts, read_training_labels
from opstally.llm.tokenization import load_codec, with_token_ids
from opstally.scratch import scratch_scope, get_shared_folder
from opstally.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality model trained on labelled ``documents``. Null text counts as empty."""
    model = train_quality_model(
        read_texts(spark, sf_dir), read_training_labels(spark, sf_dir)
    )
    return drop_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=3))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``, keeping all rows. Null texts are unchanged."""
    return redact_secrets(docs).withColumn(
        "n_chars", coalesce(length("text"), "n_chars")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids`` and ``n_tokens`` for each row. Null or empty text has no tokens."""
    tokenized_df = with_token_ids(docs, load_codec())
    n_tokens = size("token_ids").cast("bigint")
    return tokenized_df.select("doc_id", n_tokens.alias("n_tokens"), "token_ids")


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", remove_secrets),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``.

    Each checkpoint is deleted once the next one is written, so at most two exist at a time.
    """
    docs = read_texts(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = ManagedDirectory(get_shared_folder(spark), name)
        stage_dir.remove_on_exit()
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet((stage_dir / "rows").path)
        if previous_dir:
            previous_dir.remove()
        docs = spark.read.parquet((stage_dir / "rows").path)
        previous_dir = stage_dir
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "data_dir", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
