"""Look up rows in a large table by key."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from opstally.operators.skew import broadcast_if_small
from opstally.scratch import materialize

MAX_PUSHDOWN_KEYS = 200


class LookupKeys:
    """Distinct, non-null keys from a single-column DataFrame, used to filter other tables.

    Small key sets use predicate pushdown for data skipping. Larger sets use a broadcast semi join,
    so the large table is shuffled only when there are too many keys to broadcast.
    """

    def __init__(self, keys: DataFrame):
        self._table = keys.toDF("_key").dropna().distinct()
        self._values = [row[0] for row in self._table.take(MAX_PUSHDOWN_KEYS + 1)]
        if len(self._values) > MAX_PUSHDOWN_KEYS:
            self._table = broadcast_if_small(materialize(self._table, "keys"))
            self._values = None

    def rows_of(self, table: DataFrame, column: str) -> DataFrame:
        if self._values is None:
            return table.join(self._table.toDF(column), column, "left_semi").select(
                table.columns
            )
        return table.filter(col(column).isin(self._values))
