"""View definitions and derivation of their expected rows."""

import json
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    lit,
    when,
)

from opstally.scratch import materialize
from opstally.sources.tables import literal_table


@dataclass(frozen=True)
class ViewSpec:
    """A view definition: a Spark SQL ``predicate`` on the event log and the ``columns`` to select.

    A column is copied from the log unless it is defined in ``expressions``. Every view has
    ``event_date`` and ``event_time``. An ``alert_only`` view is audited but never repaired.
    ``reloaded`` maps each repaired day to its high-water mark, the latest ``loaded_at`` included.
    """

    name: str
    predicate: str
    columns: Sequence[str]
    expressions: Mapping[str, str] = field(default_factory=dict)
    alert_only: bool = False
    reloaded: Mapping[str, str] = field(default_factory=dict)

    def expression(self, column: str) -> str:
        return self.expressions.get(column, f"`{column}`")


_COLUMNS = ("event_id", "event_date", "event_time", "object_id", "prof_id")
_PROF_ID_EXPRESSIONS = {
    "prof_id": "CASE WHEN object_type = 'prof' THEN object_id ELSE ev_source_id END"
}

STANDARD_VIEWS = (
    ViewSpec("stat_calls", "event_type = 'call'", _COLUMNS, _PROF_ID_EXPRESSIONS),
    ViewSpec("stat_reviews", "event_type = 'review'", _COLUMNS, _PROF_ID_EXPRESSIONS),
    ViewSpec(
        "stat_corp",
        "object_type = 'corp'",
        _COLUMNS,
        _PROF_ID_EXPRESSIONS,
        alert_only=True,
    ),
    ViewSpec(
        "stat_prof",
        "object_type = 'prof' OR event_type = 'booking'",
        _COLUMNS,
        _PROF_ID_EXPRESSIONS,
    ),
)


def describe_views(spark: SparkSession, views: Sequence[ViewSpec]) -> DataFrame:
    """Return the view definitions as a DataFrame."""
    return literal_table(
        spark,
        [
            (view.name, view.predicate, ", ".join(view.columns), view.alert_only)
            for view in views
        ],
        "view_name string, predicate string, column_list string, alert_only boolean",
    )


def _value_by_view(column: str, views: Sequence[ViewSpec]) -> Column:
    names_by_expression = defaultdict(list)
    for view in views:
        if column in view.columns:
            names_by_expression[view.expression(column)].append(view.name)
    # If all views share an expression, the condition is constant-folded, allowing predicate pushdown.
    branches = [
        when(
            lit(len(names) == len(views)) | col("view_name").isin(names),
            expr(expression),
        )
        for expression, names in names_by_expression.items()
    ]
    return coalesce(*branches).alias(column)


def derive_rows(
    events: DataFrame,
    views: Sequence[ViewSpec],
    event_filter: Callable[[ViewSpec], Column] | None = None,
) -> DataFrame:
    """Derive the expected rows of all views in a single pass over batch or streaming events.

    If ``event_filter`` is given, each view selects only from events matching ``event_filter(view)``.
    """
    if not views:
        raise ValueError("no views are given")
    predicates = {view.name: expr(view.predicate) for view in views}
    if event_filter:
        predicates = {
            view.name: event_filter(view) & predicates[view.name] for view in views
        }
    matching_views = array(
        *(when(predicate, name) for name, predicate in predicates.items())
    )
    columns = dict.fromkeys(column for view in views for column in view.columns)
    return (
        events.filter(reduce(or_, predicates.values()))
        .withColumn("view_name", explode(matching_views))
        .filter(col("view_name").isNotNull())
        .select("view_name", *(_value_by_view(column, views) for column in columns))
    )


def materialize_rows_by_view(
    spark: SparkSession,
    events: DataFrame,
    views: Sequence[ViewSpec],
    event_filter: Callable[[ViewSpec], Column],
) -> dict[str, DataFrame]:
    """Run :func:`derive_rows` once and return a DataFrame per view, bound to ``spark``.

    The matching events are materialized in a single pass, partitioned by view. Each view's columns
    are then computed separately, because two views may use different types for the same column name.
    """
    sql = " ".join(
        view.expression(column) for view in views for column in view.columns
    ).lower()
    referenced_cols = [
        name for name in events.columns if name.lower() in sql or "*" in sql
    ]
    filter_only_views = [
        replace(view, columns=referenced_cols, expressions={}) for view in views
    ]
    matched_events = derive_rows(events, filter_only_views, event_filter)
    matched_events = materialize(
        matched_events, "view-events", spark, partition_by="view_name"
    )

    def select_view_rows(view: ViewSpec) -> DataFrame:
        view_events = matched_events.filter(col("view_name") == view.name)
        return view_events.select(
            *(_value_by_view(column, [view]) for column in view.columns)
        )

    return {view.name: select_view_rows(view) for view in views}


def not_reloaded(view: ViewSpec) -> Column:
    """Return a predicate that excludes events already loaded into the view by a repair."""
    if not view.reloaded:
        return lit(True)
    high_water_marks = from_json(
        lit(json.dumps(dict(view.reloaded))), "map<string,string>"
    )
    high_water_mark = high_water_marks[col("event_date").cast("string")].cast(
        "timestamp_ntz"
    )
    return high_water_mark.isNull() | (col("loaded_at") > high_water_mark)
