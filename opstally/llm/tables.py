"""Corpus table readers and the train/test split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from opstally.sources.tables import table_path

# A Parquet file up to this size is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a text table, repartitioning it to use all cores if it is a single small file."""
    df = read_corpus_table(spark, data_dir, name)
    if len(df.inputFiles()) > 1:
        return df
    file_size_row = df.select(df.metadataColumn("_metadata")["file_size"]).first()
    if file_size_row is None or file_size_row[0] > _ROW_GROUP_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism)


def is_held_out() -> Column:
    """Return true for the deterministic 25% of document ids held out from training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
