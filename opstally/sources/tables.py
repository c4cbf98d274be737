"""Input table schemas and readers. Timestamps are local wall-clock times without a time zone."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SCHEMAS = {
    "work_calendar": """
        cal_date date, cal_year int, cal_month int, work_day_num int, work_day_flag boolean""",
    "daily_revenue": """
        market_id bigint, revenue_date date, cal_year int, cal_month int, new_work_day_num int,
        days_before_month_end int, days_in_data int, total decimal(18,2), cum_total decimal(18,2),
        reputation decimal(18,2), cum_reputation decimal(18,2)""",
    "revenue_budget": """
        market_id bigint, cal_year int, cal_month int, total_budget decimal(18,2),
        reputation_budget decimal(18,2)""",
    "deal_requests": """
        request_id bigint, deal_id string, ts timestamp_ntz, managers array<bigint>,
        start_date string, pool string""",
    "crm_deals": "deal_id string, status string, deal_owner string, transaction_ids array<string>",
    "billing_transactions": """
        txn_id string, payload string, market_id bigint, paid_at timestamp_ntz""",
    "manager_roster": "account_id bigint, orgs bigint",
    "renewal_plan": """
        pm_id bigint, org_id string, ts_from timestamp_ntz, ts_to timestamp_ntz, plan_type string,
        product string""",
    "activity_log": "object_id bigint, object_type string, ts timestamp_ntz",
    "assignment_log": """
        entry_id string, crm_deal_id string, ts timestamp_ntz, manager_id bigint,
        orgs_in_deal bigint, unapplied_filters array<string>""",
    "source_events": """
        event_id bigint, event_date date, event_time timestamp_ntz, loaded_at timestamp_ntz,
        event_type string, object_type string, object_id string, ev_source_id string,
        visitor_id bigint, experiment string, arm string, dwell_seconds double, tag_text string""",
    "view_rows": """
        view_name string, event_id bigint, event_date date, event_time timestamp_ntz,
        object_id string, prof_id string""",
    "campaign_view_rows": """
        event_id bigint, event_date date, event_time timestamp_ntz, object_id string,
        prof_id string""",
}


@dataclass(frozen=True)
class Inputs:
    """Input DataFrames by table name. Tables missing from ``tables`` are read from ``folder``."""

    tables: Mapping[str, DataFrame]
    folder: str | None = None


# A job's input source: a directory of Parquet tables, or explicitly provided DataFrames.
Source = str | Inputs


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table with its declared schema. On disk, it is one or more Parquet files."""
    inputs = source if isinstance(source, Inputs) else Inputs({}, source)
    if name in inputs.tables:
        df = inputs.tables[name]
        schema = StructType.fromDDL(SCHEMAS[name])
        return df.select(*(df[field.name].cast(field.dataType) for field in schema))
    if inputs.folder is None:
        raise ValueError(f"no source is given for {name}")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(inputs.folder, name))


def stream_table(
    spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table from the Parquet files that arrive in ``landing_dir``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Embed a few rows in the query plan. Unlike a plain list, this needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
