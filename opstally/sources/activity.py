"""A parameterized activity log query. Arguments are bound as values, never interpolated."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from opstally.functions.dates import day_of
from opstally.operators.lookups import LookupKeys
from opstally.sources.tables import literal_table


def summarize_account_activity(
    activity: DataFrame,
    ids: Sequence[int] | DataFrame | None,
    object_types: Sequence[str],
    as_of: date,
) -> DataFrame:
    """Return the entry count and first-seen time of each account with entries of the given types.

    ``ids`` is a list or single-column DataFrame of any size. The log is filtered by object type
    and ID before aggregation.
    """
    if not isinstance(ids, DataFrame):
        ids = literal_table(
            activity.sparkSession,
            [(account_id,) for account_id in ids or ()],
            "id bigint",
        )
    entries = LookupKeys(ids).rows_of(
        activity.filter(col("object_type").isin(*object_types)), "object_id"
    )
    return (
        entries.groupBy(col("object_id").alias("account_id"))
        .agg(count("*").alias("entries"), F.min("ts").alias("first_seen"))
        .withColumn("days_since_first", datediff(lit(as_of), day_of("first_seen")))
    )
