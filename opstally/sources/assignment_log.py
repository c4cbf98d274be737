"""The stored assignment log, partitioned by day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opstally.folders import Folder
from opstally.functions.dates import is_on_days
from opstally.operators.assignment.log import (
    DEAL_DAY_KEYS,
    get_latest_entries,
    with_log_day,
)
from opstally.operators.skew import join_summary, get_latest_rows
from opstally.sources.stored import StoredTable
from opstally.sources.tables import SCHEMAS

_SCHEMA = f"{SCHEMAS['assignment_log']}, log_day date"
_SEEDED_MARKER = "_SEEDED"


def _upsert_entries(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``, keyed by deal and day."""
    update_keys = updates.select(*DEAL_DAY_KEYS).distinct()
    unchanged = join_summary(existing, update_keys, DEAL_DAY_KEYS, "left_anti")
    return unchanged.unionByName(updates).select(existing.columns)


class AssignmentLog:
    """Storage for entries with the ``assignment_log`` schema. All writes are idempotent.

    Streaming entries are first appended to a journal, which is merged on read and later compacted
    into the daily partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self.table = StoredTable(spark, path, _SCHEMA, "log_day")
        self._journal = StoredTable(
            spark, f"{path}_journal", f"{_SCHEMA}, batch bigint", "log_day"
        )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        return self._with_journal(self.table.read(days), days)

    def append(self, entries: DataFrame) -> None:
        """Append entries with new IDs, leaving existing entries unchanged."""
        self.compact()
        self.table.append_new(with_log_day(entries), ["entry_id"])

    def seed(self, entries: DataFrame) -> None:
        """Call :meth:`append` unless the log has already been seeded."""
        if not (self._folder / _SEEDED_MARKER).exists():
            self.append(entries)
            self._folder.write_marker(_SEEDED_MARKER)

    def merge(self, entries: DataFrame) -> list[date]:
        """Merge entries, keeping the latest per deal and day, and return the affected days."""
        self.compact()
        entries = with_log_day(entries)
        days = self.table.partitions_of(entries)
        self.table.rewrite(
            days, lambda stored: get_latest_entries(stored.unionByName(entries))
        )
        return days

    def overrule(
        self, entries: DataFrame, initial_entries: DataFrame, days: Sequence[date]
    ) -> None:
        """Upsert ``entries`` on ``days``, falling back to ``initial_entries`` for missing deals."""
        self.compact()
        initial_entries = with_log_day(initial_entries.filter(is_on_days("ts", days)))
        self.table.rewrite(
            days,
            lambda stored: _upsert_entries(
                entries, _upsert_entries(stored, initial_entries)
            ),
        )

    def withdraw(self, requests: DataFrame) -> None:
        """Delete the entries of deals that are requested again on the same day."""
        self.compact()
        requested_deals = with_log_day(requests).withColumnRenamed(
            "deal_id", "crm_deal_id"
        )
        self.table.delete(requested_deals.select(*DEAL_DAY_KEYS))

    def journal(self, entries: DataFrame, batch_id: int, days: Sequence[date]) -> None:
        """Append journal entries, one per deal and day, superseding older ones without rewrites."""
        self._journal.append_batch(entries, batch_id, ["entry_id"], days)

    def compact(self, before: date = date.max) -> None:
        """Merge journal partitions earlier than ``before`` into the main table."""
        self._journal.recover()
        days = [day for day in self._journal.partitions() if day < before.isoformat()]
        if days:
            self.table.rewrite(days, lambda stored: self._with_journal(stored, days))
            self._journal.rewrite(days, lambda compacted: compacted.limit(0))

    def _with_journal(self, stored: DataFrame, days: Sequence | None) -> DataFrame:
        if not self._journal.partitions():
            return stored
        latest_entries = get_latest_rows(
            self._journal.read(days), DEAL_DAY_KEYS, ["batch"]
        )
        return _upsert_entries(latest_entries.drop("batch"), stored)
