from datetime import date, datetime

import pytest

from opstally.sources.assignment_log import AssignmentLog
from opstally.sources.stored import StoredTable, publish_run
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    list_data_files,
    make_df,
    inject_crash,
)


@pytest.fixture
def log(spark, tmp_path):
    return AssignmentLog(spark, str(tmp_path))


def make_log_entries(spark, *rows):
    """Build an assignment log DataFrame from (entry ID, deal ID, day of October, hour) tuples."""
    entries = [
        (entry_id, deal_id, datetime(2024, 10, day, hour), 1, 1, [])
        for entry_id, deal_id, day, hour in rows
    ]
    return make_df(spark, "assignment_log", entries)


def read_stored_ids(log):
    return sorted(row.entry_id for row in log.read().collect())


def test_append_is_idempotent_and_preserves_existing_files(spark, log, tmp_path):
    log.append(make_log_entries(spark, ("e1", "a", 1, 9)))
    files_before = list_data_files(tmp_path)
    for _ in range(2):
        log.append(
            make_log_entries(
                spark, ("e1", "a", 1, 9), ("e2", "a", 1, 9), ("e3", "a", 2, 9)
            )
        )

    assert read_stored_ids(log) == ["e1", "e2", "e3"]
    assert files_before < list_data_files(tmp_path)


def test_append_ignores_uncommitted_files_from_killed_run(spark, log, tmp_path):
    entries_df = make_log_entries(spark, ("e1", "a", 1, 9))
    entries_df.write.parquet(
        f"{tmp_path}/_temporary/0/task_0_0000_m_000000/log_day=2024-10-01"
    )
    log.append(entries_df)
    assert read_stored_ids(log) == ["e1"]


def test_merge_keeps_latest_entry_and_preserves_other_partitions(spark, log, tmp_path):
    log.merge(
        make_log_entries(spark, ("e1", "a", 1, 9), ("e2", "a", 2, 9), ("é", "b", 2, 9))
    )
    other_partition_files = list_data_files(tmp_path / "log_day=2024-10-01")
    for _ in range(2):
        log.merge(make_log_entries(spark, ("e0", "a", 2, 10), ("z", "b", 2, 9)))

    assert read_stored_ids(log) == ["e0", "e1", "é"]
    assert list_data_files(tmp_path / "log_day=2024-10-01") == other_partition_files
    assert not list_data_files(tmp_path / "_staging")


def test_withdraw_can_empty_a_partition_and_skips_unmatched_partitions(
    spark, log, tmp_path
):
    log.append(
        make_log_entries(
            spark, ("e1", "a", 1, 9), ("e2", "a", 1, 10), ("e3", "a", 2, 9)
        )
    )
    unmatched_partition_files = list_data_files(tmp_path / "log_day=2024-10-02")
    requests = [(1, "a", datetime(2024, 10, 1)), (2, "b", datetime(2024, 10, 2))]
    for _ in range(2):
        log.withdraw(make_df(spark, "deal_requests", requests * 2))

    assert read_stored_ids(log) == ["e3"]
    assert list_data_files(tmp_path / "log_day=2024-10-02") == unmatched_partition_files


def test_next_write_recovers_merge_interrupted_mid_partition(spark, log, monkeypatch):
    log.merge(make_log_entries(spark, ("e1", "a", 1, 9), ("e2", "b", 1, 9)))
    original_overwrite = StoredTable.overwrite

    def crash_after_partial_write(table, rows):
        original_overwrite(table, rows.limit(1))
        raise SimulatedCrash

    with pytest.raises(SimulatedCrash), monkeypatch.context() as patch:
        patch.setattr(StoredTable, "overwrite", crash_after_partial_write)
        log.merge(make_log_entries(spark, ("e3", "c", 1, 9)))
    assert len(read_stored_ids(log)) == 1

    log.merge(make_log_entries(spark, ("e4", "c", 1, 10)))
    log.append(make_log_entries(spark, ("e5", "d", 2, 9)))
    assert read_stored_ids(log) == ["e1", "e2", "e4", "e5"]


def test_rewrite_failure_before_staging_leaves_table_unchanged(spark, log):
    log.merge(make_log_entries(spark, ("e1", "a", 1, 9)))
    failing_predicate = "raise_error('no luck') IS NULL"
    with pytest.raises(Exception, match="no luck"):
        log.table.rewrite([date(2024, 10, 1)], lambda df: df.filter(failing_predicate))
    log.table.recover()
    assert read_stored_ids(log) == ["e1"]


def test_upsert_matches_null_keys_and_deletes_rows_failing_keep_condition(
    spark, tmp_path
):
    schema = "key string, count int, part int"
    table = StoredTable(spark, f"{tmp_path}/table", schema, "part")
    assert table.read().isEmpty()

    table.upsert(
        make_df(spark, schema, [(None, 1, 1), ("a", 1, 1), ("a", 1, 2)]), ["key"]
    )
    updates_df = make_df(spark, schema, [(None, 2, 1), ("a", 0, 2)])
    with pytest.raises(SimulatedCrash), inject_crash(
        StoredTable, "overwrite", after=True
    ):
        table.upsert(updates_df, ["key"], keep=updates_df["count"] > 0)
    table.recover()

    assert_rows_equal(table.read(), [(None, 2, 1), ("a", 1, 1)])


def test_failed_rerun_preserves_published_output_and_empty_rerun_clears_it(
    spark, tmp_path
):
    run_date, path = date(2024, 10, 23), str(tmp_path)
    publish_run(spark.range(3), path, run_date)
    with pytest.raises(Exception, match="no luck"):
        publish_run(
            spark.range(3).filter("raise_error('no luck') IS NULL"), path, run_date
        )
    assert spark.read.parquet(path).count() == 3
    assert publish_run(spark.range(0), path, run_date).isEmpty()


@pytest.mark.parametrize("partition", [None, "", "../elsewhere"])
def test_read_rejects_invalid_partition_values(log, partition):
    with pytest.raises(ValueError):
        log.read([partition])
