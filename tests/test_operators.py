"""Tests for column functions and generic operators, using inputs small enough to verify by hand."""

import math
import random
from datetime import date
from itertools import accumulate, product
from statistics import median

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnull,
    lit,
    nullifzero,
    spark_partition_id,
    when,
    xxhash64,
)

from tarmac.functions import csv_text, parsing
from tarmac.functions.logistic import log_loss, threshold_label
from tarmac.functions.measures import percent_where, rounded_mean
from tarmac.operators import ranking, roc, sampling
from tarmac.operators.cleaning import drop_incomplete, cast_numeric_columns
from tarmac.operators.fingerprint import (
    fingerprint,
    observe_fingerprint,
    quick_fingerprint,
)
from tarmac.operators.lookup import Lookup, enrich
from tarmac.plans.evaluation import quality_gate
from tarmac.workspace import create_local_dataframe
from tests import brute_force, odd_tables
from tests.support import max_aggregate_output_rows, physical_plan, rows_of


def assert_column_results(spark, column_fn, schema: str, cases: dict) -> None:
    """Check a column function against `cases`, a mapping of input values to expected results."""
    df = create_local_dataframe(
        spark, [key if isinstance(key, tuple) else (key,) for key in cases], schema
    )
    results = [row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()]
    assert dict(zip(cases, results, strict=True)) == cases


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so small test inputs are not merged into one partition."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_lenient_float(spark, either_ansi_mode):
    parseable = {text: float(text) for text in odd_tables.PARSEABLE_NUMBERS}
    assert_column_results(
        spark,
        parsing.lenient_float,
        "text string",
        parseable | dict.fromkeys(odd_tables.UNPARSEABLE_NUMBERS),
    )


def test_is_float_fast_path_matches_decimal_pattern_for_short_strings(spark):
    candidates = (
        "".join(chars)
        for size in range(6)
        for chars in product("19+-. \tedxp0", repeat=size)
    )
    texts = [text for text in candidates if len(text) < 5 or "x" in text]
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    text = col("text")
    is_finite_decimal = parsing.is_decimal(text) & parsing.is_finite(
        text.try_cast("float")
    )
    assert (
        df.where(~parsing.is_float(text).eqNullSafe(is_finite_decimal)).collect() == []
    )


def test_lenient_int_truncates_toward_zero(spark, either_ansi_mode):
    cases = {
        "1.7": 1,
        "-1.7": -1,
        " 1e2 ": 100,
        "2147483647.5": 2147483647,
        "-2147483648": -2147483648,
    }
    unparseable = dict.fromkeys(["2147483648", "1e999", "NaN", "NA", "", None])
    assert_column_results(
        spark, parsing.lenient_int, "text string", cases | unparseable
    )


def test_invalid_dates_are_null_and_do_not_roll_over(spark, either_ansi_mode):
    valid = [(2020, 2, 29), (2000, 2, 29), (1000, 1, 1), (9999, 12, 31), (2021, 4, 30)]
    invalid = [
        (2021, 2, 29),
        (1900, 2, 29),
        (2021, 4, 31),
        (2021, 13, 1),
        (2021, 0, 1),
        (2021, 1, 0),
    ]
    out_of_range = [(999, 1, 1), (10_000, 1, 1)]
    incomplete = [(None, 1, 1), (2021, None, 5), (2021, 1, None)]
    cases = {parts: date(*parts) for parts in valid} | dict.fromkeys(
        invalid + out_of_range + incomplete
    )
    assert_column_results(spark, parsing.date_from_parts, "y int, m int, d int", cases)


def test_clock_hour(spark):
    cases = {
        0.0: 0,
        59.0: 0,
        630.0: 6,
        2359.0: 23,
        2400.0: 0,
        1275.0: None,
        2401.0: None,
        -5.0: None,
    }
    assert_column_results(spark, parsing.clock_hour, "t float", cases)


def test_csv_fields(spark, either_ansi_mode):
    cases = {
        "": [""],
        "a,,b,": ["a", "", "b", ""],
        '"a,b","",c': ["a,b", "", "c"],
        '"a""b",c': ['a""b', "c"],
        'a"b,c': ['a"b', "c"],
    }
    assert_column_results(spark, csv_text.split_fields, "line string", cases)
    assert_column_results(
        spark,
        csv_text.count_fields,
        "line string",
        {"": 1, "a,b,": 3, '"a,b",c': 2, 'x"a,b"y,c': 2, '"a,b': None},
    )
    second_fields = {'a,"b""c"': 'b"c', 'a,""': None, "a": None}
    assert_column_results(
        spark,
        lambda line: csv_text.field_value(csv_text.split_fields(line), 1),
        "line string",
        second_fields,
    )


def test_very_long_quoted_fields_are_split(spark):
    line = '"' + 'x,""' * 100_000 + '",' + '"y",' * 20_000
    assert_column_results(
        spark,
        lambda text: F.size(csv_text.split_fields(text)),
        "line string",
        {line: 20_002},
    )


def test_delay_equal_to_threshold_is_on_time(spark):
    assert_column_results(
        spark,
        lambda delay: threshold_label(delay, 15),
        "delay float",
        {15.0: 0.0, 15.5: 1.0, -3.0: 0.0},
    )


def test_log_loss_is_finite_for_extreme_margins(spark):
    cases = {
        (0.0, True): math.log(2),
        (800.0, True): 0.0,
        (800.0, False): 800.0,
        (-800.0, True): 800.0,
    }
    assert_column_results(spark, log_loss, "margin double, late boolean", cases)


def test_measures_round_half_away_from_zero_and_count_nulls_only_in_percent_denominator(
    spark,
):
    df = create_local_dataframe(
        spark, [(2.0,), *[(1.0,)] * 199, *[(None,)] * 600], "x double"
    )
    x = col("x")
    metrics = df.agg(
        rounded_mean(x),
        rounded_mean(-x),
        percent_where(x == 2),
        rounded_mean(when(x > 5, x)),
    )
    assert rows_of(metrics) == [(1.01, -1.01, 0.13, None)]


def test_cast_numeric_columns_accepts_string_and_numeric_input(spark, either_ansi_mode):
    values = [
        ("1.5", 2.5, 3, "4.9"),
        ("NA", math.nan, None, "x"),
        ("1", 1e300, 2**40, None),
    ]
    df = create_local_dataframe(spark, values, "a string, b double, c bigint, d string")
    assert rows_of(cast_numeric_columns(df, ["a", "b"], ["c", "d"])) == [
        (None,) * 4,
        (1.0, None, None, None),
        (1.5, 2.5, 3, 4),
    ]
    assert rows_of(
        cast_numeric_columns(df, ["a", "b"], ["c", "d"], required=["a", "d"])
    ) == [(1.5, 2.5, 3, 4)]


def test_drop_incomplete_drops_only_null_and_nan(spark):
    values = [(1.0, ""), (math.inf, "NA"), (math.nan, "x"), (None, "x"), (1.0, None)]
    df = create_local_dataframe(spark, values, "number float, text string")
    assert (
        rows_of(drop_incomplete(df, ["number", "text"]))
        == rows_of(df.dropna())
        == [(1.0, ""), (math.inf, "NA")]
    )


def test_enrich_keeps_unmatched_facts_and_fans_out_on_duplicate_keys(spark):
    facts = create_local_dataframe(
        spark, [(1, "a"), (2, "A"), (3, None)], "id int, fact_key string"
    )
    lookup = create_local_dataframe(
        spark, [("a", "one"), ("a", "one"), (None, "none")], "key string, name string"
    )
    enriched = enrich(facts, lookup, "fact_key", "key").select("id", "key", "name")
    assert rows_of(enriched) == [
        (1, "a", "one"),
        (1, "a", "one"),
        (2, None, None),
        (3, None, None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_above_size_limit_is_not_broadcast(spark, monkeypatch, how):
    facts = spark.range(3000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id % 50, 1)) AS key"
    )
    lookup = spark.range(40).selectExpr("id % 30 AS key", "repeat('x', 100) AS name")
    small_lookup = Lookup.measured(lookup)
    monkeypatch.setattr("tarmac.operators.lookup.BROADCAST_LIMIT_BYTES", 4000)
    large_lookup = Lookup.measured(lookup)
    assert "BroadcastHashJoin" in physical_plan(
        small_lookup.attach(facts, ["key"], how)
    )
    assert "Broadcast" not in physical_plan(large_lookup.attach(facts, ["key"], how))
    assert rows_of(large_lookup.attach(facts, ["key"], how)) == rows_of(
        facts.join(lookup, "key", how)
    )


def test_only_hot_keys_are_salted(spark):
    facts = spark.range(9_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key"
    )
    joined = Lookup(spark.range(-1, 500).toDF("key"), small=False).attach(
        facts, ["key"]
    )
    assert joined.count() == 9_000
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        tasks_per_key = (
            joined.select("key", spark_partition_id().alias("task"))
            .toPandas()
            .groupby("key")["task"]
            .nunique()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert tasks_per_key[tasks_per_key > 1].index.tolist() == [-1]


@pytest.mark.parametrize("small", [True, False])
def test_restrict_uses_null_safe_key_matching(spark, small):
    values = [(1, None, "kept"), (1, 2, "dropped"), (None, None, "dropped")]
    facts = create_local_dataframe(spark, values, "a int, b int, fate string")
    keys = Lookup(create_local_dataframe(spark, [(1, None)] * 2, "a int, b int"), small)
    assert rows_of(keys.restrict(facts)) == [(1, None, "kept")]


def test_keyed_samples_are_nested_and_independent_of_partitioning(spark):
    df = spark.range(20_000)
    sample = rows_of(sampling.sample_rows(df, key="id"))
    assert sample == rows_of(sampling.sample_rows(df.repartition(7), key="id"))
    assert set(sample) < set(rows_of(sampling.sample_rows(df, 0.2, key="id")))
    assert sample != rows_of(sampling.sample_rows(df, seed=1, key="id"))
    train, _ = sampling.split_rows(sampling.sample_rows(df, key="id"), key="id")
    assert train.count() / len(sample) == pytest.approx(0.8, abs=0.04)
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.sample_rows(df, 10)


@pytest.mark.parametrize("key", [None, "id"])
def test_splits_are_disjoint_and_complete(spark, key):
    df = spark.range(5000).repartition(5)
    train, test = map(rows_of, sampling.split_rows(df, key=key))
    assert sorted(train + test) == rows_of(df)
    assert len(train) == pytest.approx(4000, abs=150)


def test_running_totals_accumulate_across_partitions(spark, many_slices):
    df = spark.range(1000, numPartitions=3).selectExpr(
        "id", "nullif(id % 7, 3) AS amount"
    )
    result, totals = ranking.running_totals(
        df, [desc("id")], {"place": lit(1), "so_far": col("amount")}
    )
    expected = list(
        accumulate(0 if i % 7 == 3 else i % 7 for i in reversed(range(1000)))
    )
    assert rows_of(result.select("place", "so_far")) == list(
        enumerate(expected, start=1)
    )
    assert totals == {"place": 1000, "so_far": expected[-1]}


def test_median_is_exact_within_and_across_buckets(spark):
    rng = random.Random(4)
    groups = {
        "one": [(-3.5, 1)],
        "even_across_bands": [(-1e30, 2), (0.0, 1), (1e30, 3)],
        "even_within_a_band": [(1000.0, 1), (1000.25, 1)],
        "crowded": [(100 + rng.random(), rng.randrange(1, 4)) for _ in range(2000)],
        "repeated_values": [
            (float(rng.randrange(-5, 5)), rng.randrange(1, 9)) for _ in range(60)
        ],
    }
    counts = [(name, *entry) for name, entries in groups.items() for entry in entries]
    df = create_local_dataframe(spark, counts, "name string, x double, n bigint")
    expected = {
        name: median(x for x, count in entries for _ in range(count))
        for name, entries in groups.items()
    }
    assert dict(ranking.exact_median(df, "name", "x", "n").collect()) == expected


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = ranking.top_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS side"), ["side"], [desc("id")], 2
    )
    assert rows_of(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "row_number(), 2, Partial" in physical_plan(top_df)


def test_auroc_is_exact_for_extreme_and_closely_spaced_scores(spark, either_ansi_mode):
    rng = random.Random(3)
    extremes = [-math.inf, -1.7e308, -5e-324, -0.0, 0.0, 5e-324, 1.7e308, math.inf]
    groups = {
        "extreme": extremes * 5,
        "adjacent": [1.0 + step * 2**-52 for step in range(40)] * 2,
        "clustered": [
            -1.3 + rng.gauss(0, 10 ** rng.uniform(-12, 0)) for _ in range(500)
        ],
        None: [float(rng.randrange(4)) for _ in range(100)],
    }
    rows = [
        (name, score, float(rng.random() < 0.4))
        for name, scores in groups.items()
        for score in scores
    ]
    unscored = [("extreme", None, 1.0), ("extreme", math.nan, 0.0)]
    result = roc.auroc(
        create_local_dataframe(
            spark, rows + unscored, "name string, margin double, label double"
        ),
        ["name"],
    )
    expected = {
        name: brute_force.auroc(
            scores, [label for group, _, label in rows if group == name]
        )
        for name, scores in groups.items()
    }
    assert dict(result.select("name", "auroc").collect()) == pytest.approx(
        expected, abs=1e-12
    )


def test_auroc_does_not_aggregate_per_distinct_score(spark, many_slices):
    result = roc.auroc(
        spark.range(4_000).selectExpr("id / 7 AS margin", "id % 2 AS label")
    )
    assert result.collect() == [(2_000, 2_000, 2_001 / 4_000)]
    assert 0 < max_aggregate_output_rows(result) < 20


@pytest.mark.parametrize("by", [[], ["name", "number"]], ids=["whole", "grouped"])
def test_auroc_is_exact_when_ties_and_groups_span_partitions(spark, many_slices, by):
    rng = random.Random(5)
    groups = [
        (None, None),
        (None, 1),
        ("a", None),
        *[("b", 2**60)] * 12,
        ("b", 2**60 + 1),
    ]
    rows = [
        (
            *rng.choice(groups),
            rng.choice([0.0, -0.0, 0.0, round(rng.gauss(0, 1), 1)]),
            float(rng.random() < 0.4),
        )
        for _ in range(1_500)
    ]
    rows += [
        ("c", number, float(number % 3), float(number % 2)) for number in range(20)
    ]
    scored = create_local_dataframe(
        spark, rows, "name string, number bigint, margin double, label double"
    ).repartition(6)
    expected = {}
    for key in {row[: len(by)] for row in rows}:
        scores, labels = zip(
            *[row[2:] for row in rows if row[: len(by)] == key], strict=True
        )
        expected[key] = pytest.approx(
            (labels.count(1), labels.count(0), brute_force.auroc(scores, labels)),
            abs=1e-12,
        )
    counts = scored.selectExpr(
        "*", "int(label) AS positives", "1 - int(label) AS negatives"
    )
    for result in (roc.auroc(scored, by), roc.auroc_of_counts(counts, by, "margin")):
        assert {row[: len(by)]: row[len(by) :] for row in result.collect()} == expected


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [
        ([(0.9, 1.0), (0.5, 1.0), (0.5, 0.0), (0.1, 0.0)], (4, 0.875, "passed")),
        ([(0.5, 1.0), (0.5, 0.0)], (2, 0.5, "passed")),
        ([(0.1, 1.0), (0.9, 0.0)], (2, 0.0, "failed")),
        ([(0.1, 1.0)], (1, None, "failed")),
        ([], (0, None, "failed")),
    ],
)
def test_quality_gate_has_inclusive_threshold_and_requires_both_classes(
    spark, rows, verdict
):
    assert rows_of(
        quality_gate(create_local_dataframe(spark, rows, "margin double, label double"))
    ) == [verdict]


@pytest.mark.parametrize("method", [fingerprint, quick_fingerprint])
def test_fingerprint_depends_only_on_content(spark, method):
    def compute_digest(rows, partitions=1):
        return (
            method(
                create_local_dataframe(spark, rows, "a string, b string").repartition(
                    partitions
                )
            )
            .first()
            .digest
        )

    rows = [("x", "y"), ("ab", ""), (None, "N")]
    assert compute_digest(rows) == compute_digest(rows[::-1], partitions=3)
    variants = [
        rows,
        rows + rows[:1],
        [("x", "Y"), *rows[1:]],
        [rows[0], ("a", "b"), rows[2]],
        [*rows[:2], ("N", None)],
        [*rows[:2], ("", "N")],
    ]
    assert len(set(map(compute_digest, variants))) == len(variants)


@pytest.mark.parametrize("size", [0, 500])
def test_quick_and_observed_fingerprints_equal_exact_sum_of_hashes(spark, size):
    ids = spark.newSession().range(size, numPartitions=3)
    observation = Observation()
    df = ids.select(nullifzero(col("id") % 99).alias("a"))
    hashes = [row[0] for row in df.select(xxhash64(isnull("a"), "a")).collect()]
    expected = {"row_count": size, "digest": str(sum(hashes))}
    assert quick_fingerprint(df).first().asDict() == expected
    assert observe_fingerprint(df, observation).collect() == df.collect()
    assert observation.get == expected
