"""Tests for write correctness with concurrent jobs in the same session and after a killed job."""

from contextlib import ExitStack

from pyspark.sql.functions import lit

from farelake.plans.silver import to_silver
from farelake.session import JOB_SETTINGS, for_partitioned_write, tuned
from tests.support import make_df, settings, make_trip, values


def test_append_does_not_commit_orphaned_files_from_killed_append(spark, lake):
    df = to_silver(make_df(spark, [make_trip()]))
    task_output_path = (
        f"{lake.silver.path}/_temporary/0/task_202301010000_0001_m_000000"
    )
    orphaned_df = df.withColumn("total_amount", lit(-1.0))
    orphaned_df.write.partitionBy(*lake.silver.partition_columns).parquet(
        task_output_path
    )

    lake.silver.write(df, "append")

    assert values(lake.silver.read(), "total_amount") == [20.0]


def test_job_does_not_set_concurrent_writers_on_shared_session(spark):
    """Spark reads this setting twice. If another thread unsets it in between, the write skips its sort and fails."""
    with tuned(spark):
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_job_preserves_caller_settings_and_restores_session_config(spark, lake):
    conf_key = next(iter(JOB_SETTINGS))
    with settings(spark, {conf_key: "12345"}):
        conf_before = spark.conf.getAll
        with tuned(spark):
            assert spark.conf.get(conf_key) == "12345"
        lake.silver.write(to_silver(make_df(spark, [make_trip()])))

        assert spark.conf.getAll == conf_before


def test_job_settings_persist_until_last_concurrent_job_exits(spark):
    conf_key = next(iter(JOB_SETTINGS))
    with ExitStack() as first_job:
        first_job.enter_context(tuned(spark))
        with tuned(spark):
            first_job.close()
            assert spark.conf.get(conf_key) == JOB_SETTINGS[conf_key]

    assert spark.conf.get(conf_key, None) is None


def test_partitioned_write_skips_sort_unless_overridden_by_session_config(spark):
    def write_plan_has_sort(df) -> bool:
        plan = df.sparkSession.sql(
            "EXPLAIN INSERT INTO by_month SELECT id, id % 12 FROM range(99)"
        ).first()[0]
        return "Sort" in plan

    df = spark.range(3)
    spark.sql(
        "CREATE TABLE by_month (id BIGINT, month BIGINT) USING parquet PARTITIONED BY (month)"
    )

    assert write_plan_has_sort(df)
    assert not write_plan_has_sort(for_partitioned_write(df))
    with settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "0"}):
        assert write_plan_has_sort(for_partitioned_write(df))


def test_write_does_not_leak_temp_views_or_unpersist_input(spark, lake):
    df = to_silver(make_df(spark, [make_trip()])).cache()
    views_before = spark.catalog.listTables()

    lake.silver.write(df)

    assert df.storageLevel.useMemory
    assert spark.catalog.listTables() == views_before
    df.unpersist()


def test_task_can_write_more_partitions_than_max_concurrent_writers(spark, lake):
    years = [*range(1990, 2010)] * 3

    lake.silver.write(
        to_silver(
            make_df(spark, [make_trip(reference_year=year) for year in years])
        ).coalesce(1)
    )

    assert values(lake.silver.read(), "reference_year") == sorted(years)
