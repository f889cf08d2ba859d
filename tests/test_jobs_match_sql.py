"""Tests that each job with a reference SQL query returns the same result as that query."""

import pytest
from pyspark.sql.functions import col

from tarmac.registry import JOBS
from tests.support import JOB_SQL, assert_tables_equal, physical_plan, run_sql

SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the query plan of every write during the test, since a job may return only a scan of its output."""
    plans, df_class = [], type(spark.range(0))

    def spy_on_writer(name, get_plan):
        get_writer = getattr(df_class, name).fget
        monkeypatch.setattr(
            df_class,
            name,
            property(lambda df: plans.append(get_plan(df)) or get_writer(df)),
        )

    spy_on_writer("write", lambda df: df._jdf.queryExecution().sparkPlan().toString())
    spy_on_writer(
        "writeStream", lambda df: df._jdf.queryExecution().analyzed().toString()
    )
    return plans


def find_slow_operators(plans):
    return [
        operator
        for operator in SLOW_OPERATORS
        if any(operator in plan for plan in plans)
    ]


def test_detects_python_udf_in_write_plan(spark, written_plans, tmp_path):
    spark.range(1).mapInArrow(lambda batches: batches, "id long").write.parquet(
        str(tmp_path / "rows")
    )
    assert find_slow_operators(written_plans) == ["InArrow"]


def test_reference_queries_are_discovered():
    assert len(JOB_SQL) >= 55


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", JOB_SQL)
def test_job_matches_sql(spark, request, written_plans, tables, name):
    folder = request.getfixturevalue(tables)
    result = JOBS[name](spark, folder)
    assert not find_slow_operators([*written_plans, physical_plan(result)])
    assert_tables_equal(result, run_sql(folder, JOB_SQL[name]))


@pytest.mark.parametrize(
    "name",
    [
        "clean_flights",
        "quarantine_incomplete_flights",
        "infer_file_schemas",
        "find_repeated_flights",
        "refresh_daily_report",
        "assemble_feature_vectors",
        "compare_model_versions",
        "stream_prepare_training_set",
        "stream_daily_report",
        "stream_model_monitor",
    ],
)
def test_job_matches_sql_with_lookup_broadcast_disabled(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr("tarmac.operators.lookup.BROADCAST_LIMIT_BYTES", 0)
    assert_tables_equal(JOBS[name](spark, odd_dir), run_sql(odd_dir, JOB_SQL[name]))


@pytest.mark.parametrize("name", ["clean_flights", "score_holdout"])
def test_flights_are_cleaned_and_scored_without_shuffle(spark, data_dir, name):
    plan = physical_plan(JOBS[name](spark, data_dir))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_report_uses_column_pruning_and_predicate_pushdown(spark, data_dir):
    plan = physical_plan(JOBS["label_threshold_sweep"](spark, data_dir))
    (scan,) = [
        line for line in plan.splitlines() if "FileScan" in line and "arr_delay" in line
    ]
    assert "PushedFilters: [IsNotNull" in scan
    assert not [
        name for name in ("tail_num", "dest#", "dep_delay", "flight_id") if name in scan
    ]


@pytest.mark.parametrize("encoding", ["INT96", "TIMESTAMP_MICROS"])
def test_feed_with_timezone_aware_timestamps_is_read_as_utc(
    spark, odd_dir, tmp_path, encoding
):
    writer_session = spark.newSession()
    writer_session.conf.set("spark.sql.session.timeZone", "UTC")
    writer_session.conf.set("spark.sql.parquet.outputTimestampType", encoding)
    feed = writer_session.read.parquet(f"{odd_dir}/flight_feed.parquet")
    feed.withColumn("sent_at", col("sent_at").cast("timestamp")).write.parquet(
        str(tmp_path / "flight_feed.parquet")
    )
    name = "stream_airport_hourly_delays"
    assert_tables_equal(
        JOBS[name](spark, str(tmp_path)), run_sql(odd_dir, JOB_SQL[name])
    )
