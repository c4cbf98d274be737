"""Materialized views stored as catalog tables, with their definitions in table properties."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from opstally.concurrency import map_concurrently
from opstally.operators.reconcile.views import (
    ViewSpec,
    derive_rows,
    not_reloaded,
    materialize_rows_by_view,
)
from opstally.operators.reshape import union_by_name
from opstally.scratch import scratch_scope
from opstally.session import session_settings
from opstally.sources.stored import new_write_attempt_options

log = logging.getLogger(__name__)

FILTER_PROPERTY = "derived.filter"
ALERT_ONLY_PROPERTY = "derived.alert_only"
COLUMN_PROPERTY_PREFIX = "derived.column."
RELOADED_PROPERTY_PREFIX = "derived.reloaded."


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _bind_parameter(params: dict[str, str], value: object) -> str:
    """Add ``value`` to ``params`` and return its named parameter marker."""
    name = f"value{len(params)}"
    params[name] = str(value)
    return f":{name}"


def drop_partitions(
    spark: SparkSession, table: str, partitions: Sequence[Mapping[str, object]]
) -> None:
    """Drop partitions, given as column-to-value mappings. Missing partitions are ignored."""
    if not partitions:
        return
    params = {"table": table}
    clauses = []
    for partition in partitions:
        pairs = [
            f"{quote_name(key)} = {_bind_parameter(params, value)}"
            for key, value in partition.items()
        ]
        clauses.append(f"PARTITION ({', '.join(pairs)})")
    spark.sql(
        f"ALTER TABLE IDENTIFIER(:table) DROP IF EXISTS {', '.join(clauses)}", params
    )


@dataclass(frozen=True)
class ViewCatalog:
    """The materialized views in a database. Any table with a filter property counts as a view."""

    spark: SparkSession
    database: str

    def table(self, name: str) -> str:
        return f"{self.database}.{quote_name(name)}"

    def create_table(self, name: str, df: DataFrame) -> None:
        """Save ``df`` as a new table partitioned by ``event_date``."""
        writer = df.hint("rebalance", "event_date").write.partitionBy("event_date")
        writer.saveAsTable(self.table(name), format="parquet")

    def declare(self, view: ViewSpec) -> None:
        """Store the view definition in table properties, registering the table for auditing."""
        properties = {
            FILTER_PROPERTY: view.predicate,
            ALERT_ONLY_PROPERTY: str(view.alert_only).lower(),
            **{
                COLUMN_PROPERTY_PREFIX + column: expr
                for column, expr in view.expressions.items()
            },
        }
        self._set_properties(view.name, properties)

    def views(self) -> list[ViewSpec]:
        """Return the declared views sorted by name, skipping hidden (dot-prefixed) tables."""
        tables = self.spark.sql("SHOW TABLES IN IDENTIFIER(?)", [self.database]).filter(
            ~col("isTemporary") & ~col("tableName").like(".%")
        )
        view_specs = map(
            self._declaration, sorted(row.tableName for row in tables.collect())
        )
        return [view for view in view_specs if view is not None]

    def usable_views(
        self, events: DataFrame, to_repair: bool = False
    ) -> tuple[list[ViewSpec], dict[str, str]]:
        """Validate views against ``events``, returning the valid ones and errors by view name."""
        views = self.views()
        if not views:
            raise ValueError(f"no table in {self.database} declares a filter")
        errors = {view.name: self._fault(view, events, to_repair) for view in views}
        errors = {name: error for name, error in errors.items() if error}
        for name, error in errors.items():
            log.warning("%s is left out: %s", name, error)
        return [view for view in views if view.name not in errors], errors

    def read(self) -> DataFrame:
        return self.stored_rows(self.views())

    def append_once(
        self,
        events: DataFrame,
        views: Sequence[ViewSpec],
        file_prefix: str,
        is_retry: bool,
    ) -> None:
        """Append the rows derived from ``events`` to each view, naming files with ``file_prefix``.

        A retry appends only the rows missing from those files. Events already loaded by a repair
        are skipped. ``events`` is scanned once, regardless of the number of views.
        """
        if not views:
            return

        def append_to_view(view: ViewSpec) -> None:
            table = self.spark.table(self.table(view.name))
            rows = rows_by_view[view.name].to(table.schema)
            if is_retry:
                days = rows.agg(collect_set("event_date")).first()[0]
                has_prefix = table.metadataColumn("_metadata")["file_name"].startswith(
                    f"{file_prefix}-"
                )
                rows = rows.exceptAll(
                    table.filter(col("event_date").isin(days) & has_prefix)
                )
            rows.hint("rebalance", "event_date").write.insertInto(self.table(view.name))

        with scratch_scope(self.spark):
            rows_by_view = materialize_rows_by_view(
                self.spark, events, views, not_reloaded
            )
            with session_settings(
                self.spark,
                {
                    "mapreduce.output.basename": file_prefix,
                    **new_write_attempt_options(),
                },
            ):
                map_concurrently(self.spark, append_to_view, views)

    def stored_rows(self, views: Sequence[ViewSpec]) -> DataFrame:
        """Return the union of the rows currently stored in ``views``."""

        def read_view(view: ViewSpec) -> DataFrame:
            table = self.spark.table(self.table(view.name))
            return table.select(lit(view.name).alias("view_name"), *view.columns)

        return union_by_name(*map(read_view, views))

    def reload_days(
        self,
        events: DataFrame,
        views: Sequence[ViewSpec],
        days_by_view: Mapping[str, Sequence[date]],
    ) -> None:
        """Overwrite the partitions in ``days_by_view`` with rows derived from ``events``.

        Partitions with no derived rows are left unchanged; use :meth:`drop_days` to remove them.
        Each view first records a ``loaded_at`` high-water mark per day, so that a stream lagging
        behind the log doesn't append duplicate events.
        """
        views_to_reload = [view for view in views if days_by_view.get(view.name)]
        if not all(self._is_stored_by_day(view.name) for view in views_to_reload):
            raise ValueError(
                "a view must be partitioned by event_date alone to be repaired"
            )
        is_reload_day = col("event_date").isin(
            [day for days in days_by_view.values() for day in days]
        )
        max_loaded_at = F.max("loaded_at").cast("string")
        watermarks_df = (
            events.filter(is_reload_day).groupBy("event_date").agg(max_loaded_at)
        )
        watermarks = dict(watermarks_df.dropna().collect())

        def build_day_filter(view: ViewSpec) -> Column:
            return col("event_date").isin(*days_by_view[view.name])

        def reload_view(view: ViewSpec) -> None:
            watermark_days = watermarks.keys() & days_by_view[view.name]
            properties = {
                f"{RELOADED_PROPERTY_PREFIX}{day}": watermarks[day]
                for day in watermark_days
            }
            self._set_properties(view.name, properties)
            table = self.table(view.name)
            aligned_rows = rows_by_view[view.name].select(
                self.spark.table(table).columns
            )
            aligned_rows.hint("rebalance", "event_date").write.insertInto(
                table, overwrite=True
            )

        spark = events.sparkSession
        with scratch_scope(spark):
            # Materialize so that multiple views share one log scan; a single view wouldn't benefit.
            if len(views_to_reload) > 1:
                rows_by_view = materialize_rows_by_view(
                    spark,
                    events.filter(is_reload_day),
                    views_to_reload,
                    build_day_filter,
                )
            else:
                rows_by_view = {
                    view.name: derive_rows(events, [view], build_day_filter)
                    for view in views_to_reload
                }
            with session_settings(
                spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
            ):
                map_concurrently(spark, reload_view, views_to_reload)

    def drop_days(self, name: str, days: Sequence[date]) -> None:
        drop_partitions(
            self.spark, self.table(name), [{"event_date": day} for day in days]
        )

    def _is_stored_by_day(self, name: str) -> bool:
        """Return whether the table is partitioned only by ``event_date``.

        With any other layout, overwriting one day could delete data from other days.
        """
        return self._metadata(name).partitionColumnNames().mkString(",") == "event_date"

    def _fault(self, view: ViewSpec, events: DataFrame, to_repair: bool) -> str | None:
        try:
            derive_rows(events, [view]).select("event_date", "event_time")
        except AnalysisException as error:
            return str(error).strip().splitlines()[0]
        if to_repair and not view.alert_only and not self._is_stored_by_day(view.name):
            return "it must be partitioned by event_date alone to be repaired"
        return None

    def _set_properties(self, name: str, properties: Mapping[str, str]) -> None:
        params = {"table": self.table(name)}
        pairs = ", ".join(
            f"{_bind_parameter(params, key)} = {_bind_parameter(params, value)}"
            for key, value in properties.items()
        )
        if pairs:
            self.spark.sql(
                f"ALTER TABLE IDENTIFIER(:table) SET TBLPROPERTIES ({pairs})", params
            )

    def _metadata(self, name: str):
        """Read table metadata directly from the session catalog.

        SHOW TBLPROPERTIES would redact any filter containing "url".
        """
        state = self.spark._jsparkSession.sessionState()
        return state.catalog().getTableMetadata(
            state.sqlParser().parseTableIdentifier(self.table(name))
        )

    def _declaration(self, name: str) -> ViewSpec | None:
        as_java = self.spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
        properties = dict(as_java(self._metadata(name).properties()))
        if FILTER_PROPERTY not in properties:
            return None

        def get_prefixed_properties(prefix: str) -> dict[str, str]:
            keys = [key for key in properties if key.startswith(prefix)]
            return {key.removeprefix(prefix): properties[key] for key in keys}

        self.spark.catalog.refreshTable(self.table(name))
        return ViewSpec(
            name,
            predicate=properties[FILTER_PROPERTY],
            columns=tuple(self.spark.table(self.table(name)).columns),
            expressions=get_prefixed_properties(COLUMN_PROPERTY_PREFIX),
            alert_only=properties.get(ALERT_ONLY_PROPERTY, "").lower() == "true",
            reloaded=get_prefixed_properties(RELOADED_PROPERTY_PREFIX),
        )
