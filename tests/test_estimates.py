"""Tests that samples and approximate aggregates stay within their error bounds."""

import math
from collections import Counter

import numpy as np
import pytest

from tarmac.jobs import estimates
from tarmac.jobs.common_sql import CLEAN_SUBQUERY
from tarmac.plans.estimates import busiest_aircraft, distinct_traffic
from tests.support import assert_tables_equal, rows_of, run_sql


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_sample_is_deterministic_and_keeps_ten_percent_of_large_groups(spark, folder):
    sample, flights = rows_of(estimates.random_sample(spark, folder)), run_sql(
        folder, "FROM flights"
    )
    assert sample == rows_of(estimates.random_sample(spark, folder))
    assert len(set(sample)) == len(sample)
    assert set(sample) < set(rows_of(flights))
    for column in ("origin", "unique_carrier", "flight_year"):
        sample_counts = Counter(
            row[flights.column_names.index(column)] for row in sample
        )
        for value, size in Counter(flights[column].to_pylist()).items():
            assert size < 1000 or abs(
                sample_counts[value] - size / 10
            ) <= 1.5 * math.sqrt(size)


def test_split_assigns_eighty_percent_to_train_and_preserves_rows(spark, folder):
    split = estimates.random_split(spark, folder).toArrow()
    assert_tables_equal(
        split.drop_columns("split"), run_sql(folder, "FROM labelled_flights")
    )
    split_counts = Counter(split["split"].to_pylist())
    assert set(split_counts) == {"train", "test"}
    assert abs(split_counts["train"] - 0.8 * split.num_rows) <= 2 * math.sqrt(
        split.num_rows
    )


def test_approx_percentiles_are_observed_values_within_rank_error(spark, folder):
    delays_sql = f"SELECT origin, list(CAST(arr_delay AS DOUBLE)) FROM {CLEAN_SUBQUERY} GROUP BY origin"
    delays = dict(rows_of(run_sql(folder, delays_sql)))
    result = estimates.approx_delay_percentiles(spark, folder).collect()
    assert {row.origin: row.total_flights for row in result} == {
        origin: len(group) for origin, group in delays.items()
    }
    for row in result:
        values = np.array(delays[row.origin])
        size = row.total_flights
        for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in values
            assert (values < value).sum() <= (quantile + 0.001) * size + 1
            assert (values <= value).sum() >= (quantile - 0.001) * size - 1


def test_approx_distinct_counts_are_within_tolerance_per_year_and_overall(
    spark, folder
):
    exact = run_sql(
        folder,
        """SELECT unique_carrier, flight_year, count(*), count(DISTINCT tail_num),
                  count(DISTINCT (origin, dest)) FILTER (origin IS NOT NULL AND dest IS NOT NULL)
           FROM flights WHERE unique_carrier IS NOT NULL AND flight_year IS NOT NULL
           GROUP BY unique_carrier, ROLLUP (flight_year)""",
    )
    for row, expected in zip(
        rows_of(estimates.approx_distinct_traffic(spark, folder)),
        rows_of(exact),
        strict=True,
    ):
        assert row[:3] == expected[:3]
        assert all(
            abs(estimate - count) <= 0.03 * count
            for estimate, count in zip(row[3:], expected[3:], strict=True)
        )


def test_approx_distinct_counts_are_within_tolerance_at_high_cardinality(spark):
    flights = spark.range(400_000).selectExpr(
        "'AA' AS unique_carrier",
        "int(id % 3) AS flight_year",
        "string(id % 200000) AS tail_num",
        "'X' AS origin",
        "string(null) AS dest",
    )
    (overall,) = distinct_traffic(flights).filter("flight_year IS NULL").collect()
    assert (overall.total_flights, overall.aircraft, overall.routes) == (
        400_000,
        pytest.approx(200_000, rel=0.03),
        0,
    )


def test_sampled_carrier_estimates_are_within_error_bounds(spark, folder):
    late_share_sql = f"SELECT carrier_code, count(*), avg(CAST(arr_delay > 15 AS INT)) FROM {CLEAN_SUBQUERY} GROUP BY carrier_code"
    exact = rows_of(run_sql(folder, late_share_sql))
    result = {
        row.carrier_code: row
        for row in estimates.sampled_carrier_estimates(spark, folder).collect()
    }
    for row in result.values():
        assert row.est_flights == 10 * row.sample_rows
        variance = row.est_late_share * (1 - row.est_late_share)
        assert row.std_error == pytest.approx(
            math.sqrt(0.9 * variance / row.sample_rows)
        )
    for code, size, share in exact:
        if size >= 1000:
            assert abs(result[code].est_flights - size) <= 15 * math.sqrt(size)
            assert abs(result[code].est_late_share - share) <= 8 / math.sqrt(size)


def test_busiest_aircraft_are_exact_within_sketch_capacity(spark, odd_dir):
    exact_sql = """
        SELECT flight_year, row_number() OVER (PARTITION BY flight_year ORDER BY count(*) DESC, tail_num) AS place,
               tail_num, count(*)
        FROM flights WHERE flight_year IS NOT NULL AND tail_num IS NOT NULL
        GROUP BY tail_num, ROLLUP (flight_year) QUALIFY place <= 10"""
    result = estimates.approx_busiest_aircraft(spark, odd_dir).drop("max_overcount")
    assert rows_of(result) == rows_of(run_sql(odd_dir, exact_sql))


def test_busiest_aircraft_are_within_error_bounds_above_sketch_capacity(spark):
    tail_num_expr = "if(id % 3 = 0, concat('busy', id % 4), concat('N', pmod(hash(id), 20000))) AS tail_num"
    flights = spark.range(0, 90_000, numPartitions=7).selectExpr(
        "int(2020 + id % 5 % 2) AS flight_year", tail_num_expr
    )
    exact = Counter(
        key
        for year, tail_num in rows_of(flights)
        for key in ((year, tail_num), (None, tail_num))
    )
    result = rows_of(busiest_aircraft(flights, places=4, tracked=200))
    assert {(year, tail_num) for year, _, tail_num, _, _ in result} == {
        key for key in exact if key[1].startswith("busy")
    }
    assert all(
        0 <= estimate - exact[year, tail_num] <= max_overcount < 1_200
        for year, _, tail_num, estimate, max_overcount in result
    )
    assert busiest_aircraft(flights.limit(0)).count() == 0
