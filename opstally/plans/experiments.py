"""Jobs that plan and evaluate experiments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opstally.functions.dates import DayRange
from opstally.operators.experiments import sizing, traffic
from opstally.operators.experiments.report import evaluate_experiments
from opstally.operators.experiments.statistics import ALPHA
from opstally.sources.stored import StoredTable, publish_run
from opstally.sources.tables import Source, read_table


def run_sizing_plan(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    run_date: date,
    design: sizing.Design,
) -> DataFrame:
    """Size tests from each page's last month of traffic and write ``<output_dir>/sizing_plan``."""
    events = read_table(spark, source, "source_events")
    plan = sizing.plan_tests(events, "object_id", run_date, design)
    return publish_run(plan, f"{output_dir}/sizing_plan", run_date)


def run_significance_report(
    spark: SparkSession,
    source: Source,
    output_dir: str,
    run_date: date,
    target_dwell: float,
    change_date: date,
    alpha: float = ALPHA,
) -> DataFrame:
    """Run every experiment's significance tests and write ``<output_dir>/significance_report``."""
    events = read_table(spark, source, "source_events")
    report = evaluate_experiments(events, target_dwell, change_date, alpha)
    return publish_run(report, f"{output_dir}/significance_report", run_date)


def _sketch_table(spark: SparkSession, output_dir: str) -> StoredTable:
    schema = "object_id string, sketch binary, event_date date"
    return StoredTable(spark, f"{output_dir}/traffic_sketches", schema, "event_date")


def run_traffic_summaries(
    spark: SparkSession, source: Source, output_dir: str, days: DayRange
) -> None:
    """Write visitor sketches for the given days, overwriting their existing partitions."""
    events = read_table(spark, source, "source_events").filter(
        days.contains("event_date")
    )
    _sketch_table(spark, output_dir).overwrite(traffic.build_daily_sketches(events))


def estimate_traffic_from_sketches(
    spark: SparkSession, output_dir: str, days: DayRange
) -> DataFrame:
    """Estimate distinct visitors per page over ``days`` using only the stored sketches."""
    return traffic.estimate_visitors(
        _sketch_table(spark, output_dir).read(days.as_list())
    )
