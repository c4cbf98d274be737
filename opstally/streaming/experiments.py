"""Streaming conversion rates for running experiments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from opstally.functions.dates import day_of
from opstally.operators.experiments import conversion
from opstally.operators.reshape import union_by_name
from opstally.sources.stored import StoredTable
from opstally.streaming.runner import RunningStream, start_foreach_batch

_SEEN_SCHEMA = """
    event_id bigint, loaded_at timestamp_ntz, experiment string, arm string, is_success boolean,
    batch bigint, load_day date"""
_CONVERSION_RATE_SCHEMA = """
    experiment string, arm string, trials bigint, successes bigint, rate double, batch bigint"""


def _merge_batch(
    rates_df: DataFrame, new_trials: DataFrame, batch_id: int
) -> DataFrame:
    """Merge a batch's trials into the stored rates, skipping arms that already include it."""
    already_merged = rates_df.filter(col("batch") >= batch_id)
    increments = conversion.compute_arm_rates(new_trials).join(
        already_merged, ["experiment", "arm"], "left_anti"
    )
    totals = [F.sum(name).alias(name) for name in ("trials", "successes")]
    return conversion.with_rate(
        union_by_name(rates_df, increments.withColumn("batch", lit(batch_id)))
        .groupBy("experiment", "arm")
        .agg(*totals, F.max("batch").alias("batch"))
    )


def maintain_conversion_rates(
    events: DataFrame, output_dir: str, interval: str | None = None
) -> RunningStream:
    """Maintain trials, successes and rate for each experiment's two arms in ``<output_dir>/rates``.

    Each event is counted exactly once, even if it is late or redelivered. Processed events are
    partitioned by load date. Duplicates share the same ``loaded_at``, so deduplication only scans
    the time range covered by the batch.
    """
    spark = events.sparkSession
    seen = StoredTable(
        spark, f"{output_dir}/seen", _SEEN_SCHEMA, "load_day", ["loaded_at"]
    )
    rates = StoredTable(spark, f"{output_dir}/rates", _CONVERSION_RATE_SCHEMA, "arm")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        bound_exprs = (agg_fn("loaded_at").cast("string") for agg_fn in (F.min, F.max))
        days, *bounds = batch_df.agg(collect_set("load_day"), *bound_exprs).first()
        in_range = col("loaded_at").between(
            *(lit(ts).cast("timestamp_ntz") for ts in bounds)
        )
        prior_trials = seen.read(days).filter(in_range & (col("batch") < batch_id))
        trials = conversion.to_trials(batch_df, "loaded_at", "load_day")
        seen.append_batch(
            trials.join(prior_trials, "event_id", "left_anti"),
            batch_id,
            ["event_id"],
            days,
        )
        new_trials = seen.read(days).filter(col("batch") == batch_id)
        arms = [conversion.CONTROL, conversion.TREATMENT]
        rates.rewrite(
            arms, lambda target_df: _merge_batch(target_df, new_trials, batch_id)
        )

    arm_events = conversion.filter_compared_arms(events).withColumn(
        "load_day", day_of("loaded_at")
    )
    stream_df = arm_events.select(
        "event_id", "experiment", "arm", "event_type", "loaded_at", "load_day"
    )
    return RunningStream(
        start_foreach_batch(stream_df, process_batch, output_dir, interval), rates
    )
