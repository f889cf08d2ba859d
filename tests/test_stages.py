"""Tests for the release stages, individually and end to end, including the CLI and CSV inputs."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest

from tarmac import cli, registry
from tarmac.jobs import release, stages
from tarmac.jobs.common_sql import CLEAN_SUBQUERY, bucket
from tarmac.jobs.release import StageFailedError
from tarmac.jobs.stages import DEFAULTS, GateFailedError, ReleasePaths
from tarmac.models import classifier
from tarmac.operators import lookup
from tarmac.schemas import CSV_COLUMNS
from tests import brute_force, odd_tables
from tests.support import (
    JOB_SQL,
    add_file,
    assert_tables_equal,
    rows_of,
    run_sql,
    write_tables,
)

TABLES = odd_tables.build()
RAW_TABLES = {name: TABLES[name] for name in ("flights", "carriers")}
# Large CSV files must be splittable, so records cannot contain embedded newlines.
ONE_LINE_FLIGHTS = [row for row in TABLES["flights"] if "5\n" not in row.values()]


def run(*args) -> int:
    return cli.main([str(arg) for arg in args])


def inputs(input_dir: str) -> tuple[str, str]:
    return f"{input_dir}/flights.parquet", f"{input_dir}/carriers.parquet"


def read_json_output(path: Path | str) -> dict:
    (part_file,) = Path(path).glob("part-*.json")
    return json.loads(part_file.read_text())


def write_csv_inputs(directory: Path, with_ids: bool) -> tuple[Path, Path]:
    """Write CSV extracts with extra columns, reordered columns and misleading file extensions."""
    columns = dict(reversed(CSV_COLUMNS.items())) | {"TaxiIn": "taxi_in"}
    if with_ids:
        columns["FlightId"] = "flight_id"
    lines = [
        ",".join(columns),
        *[
            odd_tables.csv_line(map(row.get, columns.values()))
            for row in ONE_LINE_FLIGHTS
        ],
    ]
    flights_path = directory / "flights.csv.part"
    carriers_path = directory / "carriers.parquet"
    flights_path.write_text("\n".join([*lines[:50], "", lines[0], "1,2", *lines[50:]]))
    carriers_path.write_text(
        "\n".join(["Code,Description", *map(odd_tables.csv_line, odd_tables.CARRIERS)])
    )
    return flights_path, carriers_path


def test_prepare_gives_same_result_for_csv_and_parquet(
    spark, tmp_path, either_ansi_mode
):
    # CSV does not distinguish empty strings from nulls.
    normalised_rows = [
        {name: None if value == "" else value for name, value in row.items()}
        for row in ONE_LINE_FLIGHTS
    ]
    input_dir = write_tables(
        tmp_path / "data", RAW_TABLES | {"flights": normalised_rows}
    )
    flights_path, carriers_path = write_csv_inputs(tmp_path, with_ids=True)
    assert (
        run(
            "prepare",
            "--flights",
            flights_path,
            "--carriers",
            carriers_path,
            "--processed",
            tmp_path / "processed",
        )
        == 0
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "processed")),
        run_sql(input_dir, JOB_SQL["prepare_training_set"]),
    )


def test_prepare_is_deterministic_for_csv_records_without_ids(spark, tmp_path):
    flights_path, carriers_path = map(str, write_csv_inputs(tmp_path, with_ids=False))
    first_run = rows_of(
        stages.prepare(spark, flights_path, carriers_path, str(tmp_path / "processed"))
    )
    header, *lines = Path(flights_path).read_text().split("\n")
    Path(flights_path).write_text("\n".join([header, *reversed(lines)]))
    assert (
        rows_of(
            stages.prepare(
                spark, flights_path, carriers_path, str(tmp_path / "processed")
            )
        )
        == first_run
    )
    assert 200 < len({row[0] for row in first_run}) < 400


def test_prepare_reports_missing_input_columns(spark, odd_dir, tmp_path):
    (tmp_path / "wrong.csv").write_text("Year,Month\n2020,1\n")
    with pytest.raises(
        ValueError, match="lacks the columns day_of_month, crs_dep_time"
    ):
        stages.prepare(
            spark,
            str(tmp_path / "wrong.csv"),
            inputs(odd_dir)[1],
            str(tmp_path / "processed"),
        )


def test_stage_does_not_overwrite_its_input(spark, tmp_path):
    input_path = tmp_path / "tables" / "labelled"
    spark.range(1).write.parquet(str(input_path))
    for test_path in (input_path, f"file://{input_path}/", input_path.parent):
        with pytest.raises(ValueError, match="would remove"):
            stages.train(
                spark, str(input_path), str(test_path), str(tmp_path / "model")
            )
    assert spark.read.parquet(str(input_path)).count() == 1


def test_stages_run_standalone_and_write_metrics_before_gate_fails(
    spark, data_dir, tmp_path
):
    labelled_path = f"{data_dir}/labelled_flights.parquet"
    paths = ReleasePaths.within(str(tmp_path))
    output_args = (
        "--test",
        paths.test,
        "--model",
        paths.model,
        "--model-store",
        paths.model_store,
    )
    train_args = ("train", "--processed", labelled_path, *output_args)
    assert run(*train_args, "--train-share", 0.5) == 0
    assert run(*train_args) == 0
    holdout_sql = (
        f"SELECT * FROM labelled_flights WHERE {bucket('split', 'flight_id')} >= 8000"
    )
    assert_tables_equal(spark.read.parquet(paths.test), run_sql(data_dir, holdout_sql))

    evaluate_args = ("evaluate", "--test", paths.test, "--metrics", paths.metrics)
    assert run(*evaluate_args, "--model", paths.model) == 0
    passing_metrics = read_json_output(paths.metrics)
    assert (passing_metrics["model_version"], passing_metrics["status"]) == (
        None,
        "passed",
    )
    assert (
        run(*evaluate_args, "--model", paths.model_store, "--min-auroc", 0.99)
        == cli.GATE_FAILED_EXIT_CODE
    )
    failing_metrics = {
        "model_version": 2,
        "auroc": pytest.approx(passing_metrics["auroc"]),
        "status": "failed",
    }
    assert read_json_output(paths.metrics) == passing_metrics | failing_metrics


def test_single_class_test_set_fails_gate(spark, tmp_path):
    late_flights = [row for row in TABLES["holdout_flights"] if row["label"] == 1]
    input_dir = write_tables(
        tmp_path / "data",
        {"holdout_flights": late_flights, "model_weights": TABLES["model_weights"]},
    )
    (row,) = stages.evaluate_stored_model(spark, input_dir, tmp_path).collect()
    assert (row.auroc, row.status) == (None, "failed")
    assert read_json_output(tmp_path / "metrics")["auroc"] is None
    with pytest.raises(GateFailedError):
        stages.enforce_gate(spark, str(tmp_path / "metrics"))


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_full_pipeline_and_analysis_train_same_model(spark, request, tmp_path, tables):
    input_dir = request.getfixturevalue(tables)
    sample_df = run_sql(input_dir, JOB_SQL["prepare_training_set"]).to_pandas()
    train_mask = brute_force.buckets(sample_df, "split") < 8000
    test_df = sample_df[~train_mask]

    (summary,) = release.run_all_stages(spark, input_dir).collect()
    assert summary[:3] == (len(sample_df), sample_df["label"].sum(), len(test_df))
    expected_auroc = brute_force.auroc(
        brute_force.fit(sample_df[train_mask])(test_df), test_df["label"]
    )
    assert summary.auroc == pytest.approx(expected_auroc, abs=0.02)
    assert summary.status == "passed"

    (analysis,) = stages.analyse_flights(spark, input_dir, tmp_path).collect()
    report_jobs = {
        "daily_trends": "daily_delay_report",
        "carrier_stats_named": "carrier_scorecard",
        "airport_stats": "airport_traffic_report",
    }
    row_counts = [
        run_sql(input_dir, JOB_SQL[job]).num_rows for job in report_jobs.values()
    ]
    ((clean_count,),) = rows_of(
        run_sql(input_dir, f"SELECT count(*) FROM {CLEAN_SUBQUERY}")
    )
    assert tuple(analysis) == (
        clean_count,
        *row_counts,
        train_mask.sum(),
        len(test_df),
        pytest.approx(summary.auroc, abs=1e-3),
    )
    assert read_json_output(tmp_path / "analysis") == analysis.asDict()
    for name, job in report_jobs.items():
        registry.JOBS[job](spark, input_dir, tmp_path / "alone")
        analysis_csv, standalone_csv = (
            next((tmp_path / subdir / name).glob("part-*")).read_text()
            for subdir in ("reports", "alone")
        )
        assert analysis_csv == standalone_csv


def test_analysis_runs_on_csv_files_and_has_no_gate(spark, tmp_path):
    flights_path, carriers_path = write_csv_inputs(tmp_path, with_ids=False)
    output_args = [
        arg
        for name in ("reports", "model", "metrics")
        for arg in (f"--{name}", tmp_path / name)
    ]
    assert (
        run(
            "analyse",
            "--flights",
            flights_path,
            "--carriers",
            carriers_path,
            *output_args,
            "--train-share",
            1.0,
        )
        == 0
    )
    assert read_json_output(tmp_path / "metrics")["auroc"] is None
    daily_df = pd.read_csv(
        next((tmp_path / "reports" / "daily_trends").glob("part-*.csv"))
    )
    assert list(daily_df.columns) == [
        "flight_date",
        "avg_dep_delay",
        "avg_arr_delay",
        "total_flights",
    ]
    assert (
        daily_df["total_flights"].sum()
        == read_json_output(tmp_path / "metrics")["clean_rows"]
    )


def test_downstream_stages_do_not_run_after_failure(spark, empty_dir, tmp_path):
    with pytest.raises(
        StageFailedError, match="train stopped: there are no labelled rows"
    ) as exc_info:
        release.release(spark, *inputs(empty_dir), str(tmp_path))
    assert exc_info.value.actions == {
        "prepare": "ran",
        "train": "stopped",
        "evaluate": "not_reached",
    }
    assert not (tmp_path / "metrics").exists()


def test_resume_reruns_only_stale_stages(spark, tmp_path):
    input_dir = write_tables(tmp_path / "data", RAW_TABLES)
    output_dir = tmp_path / "out"

    def resume(source_dir: str = input_dir, settings=DEFAULTS) -> str:
        actions = release.release(
            spark, *inputs(source_dir), str(output_dir), settings, resume=True
        )
        return " ".join(stage for stage, action in actions.items() if action == "ran")

    def get_mtimes() -> dict[Path, int]:
        return {path: path.stat().st_mtime_ns for path in output_dir.rglob("*")}

    assert resume() == "prepare train evaluate"
    mtimes_before = get_mtimes()
    assert resume(write_tables(tmp_path / "same_content", RAW_TABLES, parts=2)) == ""
    assert get_mtimes() == mtimes_before

    add_file(input_dir, "carriers", [{"code": "IDLE", "description": "Flies nothing"}])
    assert resume() == "prepare"

    for part_file in (output_dir / "test").glob("part-*"):
        part_file.unlink()
    assert resume() == "train evaluate"

    shutil.rmtree(output_dir / "metrics")
    assert resume() == "evaluate"

    part_file = max(
        (output_dir / "processed").glob("part-*"), key=lambda path: path.stat().st_size
    )
    part_file.write_bytes(part_file.read_bytes()[:100])
    assert resume() == "prepare"

    strict_settings = replace(DEFAULTS, min_auroc=0.999)
    with pytest.raises(GateFailedError):
        resume(settings=strict_settings)
    mtimes_before = get_mtimes()
    flights_path, carriers_path = inputs(input_dir)
    resume_args = (
        "release",
        "--flights",
        flights_path,
        "--carriers",
        carriers_path,
        "--folder",
        output_dir,
        "--resume",
    )
    assert run(*resume_args, "--min-auroc", 0.999) == cli.GATE_FAILED_EXIT_CODE
    assert get_mtimes() == mtimes_before


def test_interrupted_stage_output_is_not_treated_as_complete(
    spark, odd_dir, tmp_path, monkeypatch
):
    paths = ReleasePaths.within(str(tmp_path))
    (prepare_stage, *_), (larger_sample_stage, *_) = (
        release.build_release_stages(
            spark, *inputs(odd_dir), paths, replace(DEFAULTS, sample_fraction=fraction)
        )
        for fraction in (0.1, 0.5)
    )

    def write_then_fail():
        larger_sample_stage.run()
        raise OSError("stopped for the test")

    assert release.run_stages(spark, [prepare_stage], paths.records) == {
        "prepare": "ran"
    }
    with pytest.raises(StageFailedError):
        release.run_stages(
            spark, [replace(larger_sample_stage, run=write_then_fail)], paths.records
        )
    assert release.run_stages(spark, [prepare_stage], paths.records) == {
        "prepare": "ran"
    }

    assert release.run_stages(spark, [prepare_stage], paths.records) == {
        "prepare": "skipped"
    }
    monkeypatch.setattr(release, "__version__", "the next")
    assert release.run_stages(spark, [prepare_stage], paths.records) == {
        "prepare": "ran"
    }


def test_executed_stage_fingerprints_tables_without_extra_scan(
    spark, odd_dir, tmp_path, monkeypatch
):
    paths = ReleasePaths.within(str(tmp_path))
    scanned_tables = []

    def track_scans(read_fn):
        return lambda session, path: scanned_tables.append(Path(path).stem) or read_fn(
            session, path
        )

    def resume(num_stages: int, **overrides) -> tuple[list[str], list[str]]:
        scanned_tables.clear()
        release_stages = release.build_release_stages(
            spark, *inputs(odd_dir), paths, replace(DEFAULTS, **overrides)
        )
        return (
            list(
                release.run_stages(
                    spark, release_stages[:num_stages], paths.records
                ).values()
            ),
            scanned_tables,
        )

    for reader_name in ("read_flights", "read_table"):
        monkeypatch.setattr(
            release, reader_name, track_scans(getattr(release, reader_name))
        )
    assert resume(2) == (["ran", "ran"], ["test"])
    assert resume(2) == (["skipped", "skipped"], ["flights", "processed", "test"])
    assert resume(1, sample_fraction=0.2) == (["ran"], [])
    assert resume(1, sample_fraction=0.2) == (["skipped"], ["flights", "processed"])


def test_session_can_fit_and_score_after_resume(spark, odd_dir, tmp_path):
    paths = ReleasePaths.within(str(tmp_path))
    release.run_stages(
        spark,
        release.build_release_stages(spark, *inputs(odd_dir), paths)[:1],
        paths.records,
    )
    processed_df = spark.read.parquet(paths.processed)
    assert classifier.score(
        classifier.fit_classifier(processed_df, maxIter=1), processed_df
    ).collect()


@pytest.mark.parametrize(
    "case",
    [
        "copies",
        "nulls",
        "no flights",
        "no carriers",
        "null carriers",
        "large lookup",
        "csv",
        "no key",
    ],
)
def test_resumable_prepare_matches_direct_run_on_edge_cases_and_skips_rerun(
    spark, tmp_path, monkeypatch, case
):
    overrides_by_case = {
        "copies": {name: rows * 2 for name, rows in RAW_TABLES.items()},
        "nulls": {"flights": [*RAW_TABLES["flights"], {}, {"flight_id": -1}]},
        "no flights": {"flights": []},
        "no carriers": {"carriers": []},
        "null carriers": {"carriers": [{}]},
    }
    input_dir = write_tables(
        tmp_path / "data", RAW_TABLES | overrides_by_case.get(case, {}), parts=2
    )
    input_paths = list(
        map(
            str,
            (
                write_csv_inputs(tmp_path, with_ids=False)
                if case == "csv"
                else inputs(input_dir)
            ),
        )
    )
    if case == "large lookup":
        monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    paths = ReleasePaths.within(str(tmp_path))
    settings = replace(DEFAULTS, key=None) if case == "no key" else DEFAULTS
    prepare_only = release.build_release_stages(spark, *input_paths, paths, settings)[
        :1
    ]
    assert release.run_stages(spark, prepare_only, paths.records) == {"prepare": "ran"}
    assert_tables_equal(
        spark.read.parquet(paths.processed),
        stages.prepare(spark, *input_paths, str(tmp_path / "plain"), settings),
    )
    assert release.run_stages(spark, prepare_only, paths.records) == {
        "prepare": "skipped"
    }


def test_jobs_can_be_listed_and_run_by_name(spark, odd_dir, tmp_path, capsys):
    assert run("list") == 0
    listing = capsys.readouterr().out
    assert all(f"  {name} " in listing for name in registry.JOBS)
    assert (
        run(
            "job",
            "carrier_scorecard",
            "--data",
            odd_dir,
            "--out",
            tmp_path,
            "--save",
            tmp_path / "saved",
        )
        == 0
    )
    assert len(list((tmp_path / "carrier_stats_named").glob("part-*.csv"))) == 1
    assert_tables_equal(
        spark.read.parquet(str(tmp_path / "saved")),
        run_sql(odd_dir, JOB_SQL["carrier_scorecard"]),
    )
