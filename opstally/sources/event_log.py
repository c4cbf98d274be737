"""The event log, partitioned by day so that jobs read only the days they need."""

from pyspark.sql import DataFrame, SparkSession

from opstally.functions.dates import DayRange
from opstally.sources.stored import StoredTable
from opstally.sources.tables import SCHEMAS


class EventLog:
    def __init__(self, spark: SparkSession, path: str):
        self.table = StoredTable(spark, path, SCHEMAS["source_events"], "event_date")

    def store(self, events: DataFrame) -> None:
        """Overwrite the daily partitions present in ``events``, which must contain whole days."""
        self.table.overwrite(events)

    def read(self, days: DayRange) -> DataFrame:
        return self.table.read(days.as_list())
