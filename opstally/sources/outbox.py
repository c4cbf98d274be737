"""The outbox table of notifications for a messaging service to deliver."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opstally.sources.stored import StoredTable

_SCHEMA = "run_date date, kind string, audience string, detail string, message string"


class Outbox:
    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, _SCHEMA, "run_date")

    def post(self, notifications: DataFrame) -> None:
        """Write the notifications for a run date. A rerun overwrites that date's partition."""
        self.table.overwrite(notifications)

    def read(self, run_date: date | None = None) -> DataFrame:
        return self.table.read(None if run_date is None else [run_date])
