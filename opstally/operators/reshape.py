"""Helpers for report tables: unions, exploding lists, totals and subtotals."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    get,
    grouping_id,
    lit,
    nanvl,
    posexplode_outer,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType

from opstally.functions.json_text import parse_string_list
from opstally.functions.numbers import zero_if_null


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def explode_values(
    df: DataFrame, input_col: str, position_col: str, value_col: str
) -> DataFrame:
    """Explode a string column containing a single value or a JSON array into one row per element.

    A null or an empty array yields one row with a null ``position_col`` and ``value_col``.
    """
    text = col(input_col)
    elements = coalesce(parse_string_list(text), when(text.isNotNull(), array(text)))
    other_cols = [name for name in df.columns if name != input_col]
    return df.select(
        *other_cols, posexplode_outer(elements).alias(position_col, value_col)
    )


def with_total_row(df: DataFrame, measures: Sequence[str] | None = None) -> DataFrame:
    """Append a row flagged ``is_total`` that sums the ``measures``, by default all numeric columns.

    The sums skip nulls and NaN. The other columns of that row are null.
    """
    column_types = {field.name: field.dataType for field in df.schema}
    if measures is None:
        measures = [
            name
            for name, dtype in column_types.items()
            if isinstance(dtype, NumericType)
        ]

    def sum_measure(measure: str) -> Column:
        can_be_nan = isinstance(column_types[measure], FloatType | DoubleType)
        value = nanvl(measure, lit(0.0)) if can_be_nan else col(measure)
        return zero_if_null(F.sum(value)).alias(measure)

    totals = df.agg(lit(True).alias("is_total"), *map(sum_measure, measures))
    return union_by_name(df.select(lit(False).alias("is_total"), "*"), totals)


def with_subtotals(
    df: DataFrame, keys: Sequence[str], kinds: Sequence[str], measures: Sequence[Column]
) -> DataFrame:
    """Roll up ``measures`` by ``keys``, including subtotals and a grand total.

    ``kinds`` labels the rollup levels in ``row_kind``, to distinguish subtotals from null keys.
    """
    if len(kinds) != len(keys) + 1:
        raise ValueError("give one kind per key and one for the grand total")
    if df.isEmpty():
        # A rollup of an empty DataFrame omits the grand total, so compute it separately.
        grand_total = df.agg(lit(kinds[-1]).alias("row_kind"), *measures)
        return union_by_name(df.select(lit("").alias("row_kind"), *keys), grand_total)
    row_kind = get(lit(list(kinds)), bit_count(grouping_id())).alias("row_kind")
    rollup_df = df.rollup(*keys).agg(*measures, row_kind)
    return rollup_df.select("row_kind", *rollup_df.columns[:-1])
