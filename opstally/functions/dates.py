"""Date and wall-clock time helpers. All results are independent of the session time zone."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    hour,
    lit,
    sequence,
    timestamp_add,
    trunc,
    when,
)


@dataclass(frozen=True)
class DayRange:
    """An inclusive date range from ``first`` to ``last``."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(f"the range {self.first} to {self.last} holds no day")

    @classmethod
    def before(cls, run_date: date, days: int) -> "DayRange":
        """Return the last ``days`` full days, excluding the run date, which is still loading."""
        return cls(run_date - timedelta(days), run_date - timedelta(1))

    def contains(self, date_col: str) -> Column:
        return col(date_col).between(self.first, self.last)

    def as_list(self) -> list[date]:
        return [
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def as_array(self) -> Column:
        return sequence(lit(self.first), lit(self.last))


def day_of(time_col: str) -> Column:
    return col(time_col).cast("date")


def is_on_days(time_col: str, days: Sequence[date]) -> Column:
    """Check whether the timestamp falls on one of ``days``, with range bounds for data skipping."""
    if not days:
        return lit(False)
    start = lit(min(days))
    end = date_add(lit(max(days)), 1)
    start = start.cast("timestamp_ntz")
    end = end.cast("timestamp_ntz")
    return (
        (col(time_col) >= start) & (col(time_col) < end) & day_of(time_col).isin(*days)
    )


def month_of(time_col: str) -> Column:
    """Truncate to the first day of the month."""
    return trunc(day_of(time_col), "month")


def hour_of(time_col: str) -> Column:
    """Truncate to the hour. ``date_trunc`` would shift times in a session time zone's DST gap."""
    return timestamp_add("HOUR", hour(time_col), day_of(time_col).cast("timestamp_ntz"))


def seconds_between(start_col: str, end_col: str) -> Column:
    return (col(end_col) - col(start_col)).cast("decimal(18,6)").cast("double")


def parse_iso_date(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date. Return null for invalid dates or other formats."""
    return when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def try_add_days(start_date: Column, days: Column) -> Column:
    """Add a non-negative number of days to ``start_date``. Return null past the year 9999."""
    return when(
        days <= datediff(lit(date.max), start_date),
        date_add(start_date, days.try_cast("int")),
    )
