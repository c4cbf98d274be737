"""Named queries saved as catalog views, so that other jobs can load their current results."""

from pyspark.sql import DataFrame, SparkSession


def save_query(spark: SparkSession, name: str, sql: str) -> None:
    """Save ``sql`` as a catalog view, replacing any existing view with the same name."""
    spark.sql(f"CREATE OR REPLACE VIEW IDENTIFIER(:name) AS {sql}", {"name": name})


def load_query(spark: SparkSession, name: str) -> DataFrame:
    """Refresh a saved query and return its current result. An unknown name raises an error."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
