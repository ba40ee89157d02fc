"""End-to-end CLI tests, from CSV ingestion to reports."""

import uuid
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from claimstar.cli import main
from claimstar.sources.feeds import read_feeds
from tests.support import (
    make_arrow_table,
    collect_sorted_rows,
    write_delivery,
    write_tables,
)


@pytest.fixture
def claimstar(spark, tmp_path):
    """Provide a function that runs a command on a per-test warehouse and returns its exit code."""
    warehouse_args = [
        "--namespace",
        f"cli_{uuid.uuid4().hex}",
        "--location",
        str(tmp_path / "warehouse"),
    ]
    return lambda *args: main([*map(str, args), *warehouse_args])


@pytest.fixture
def result(spark, claimstar, tmp_path):
    """Provide a function that runs a command and returns its sorted output rows."""

    def run(*args):
        assert claimstar(*args, "--output", tmp_path / "result") == 0
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / "result")))

    return run


def test_provision_load_check_append_and_report(spark, claimstar, tmp_path):
    delivery_dir, late_batch_dir, output_dir = (
        tmp_path / name for name in ("delivery", "late", "output")
    )
    delivery_dir.mkdir()
    late_batch_dir.mkdir()
    write_delivery(delivery_dir)
    write_tables(late_batch_dir, claims=[{"claim_id": "C2"}])

    assert claimstar("provision") == 0
    assert claimstar("load-csv", delivery_dir) == 0
    assert claimstar("check") == 0
    assert claimstar("append", late_batch_dir, "--batch", "week 1") == 0
    assert claimstar("check") == 1
    assert claimstar("report", output_dir) == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/payments_by_state")
    ) == [("AA", 2, 38.0, 76.0)]
    assert (
        claimstar(
            "sql", "SELECT claim_id FROM fact_claims", "--output", output_dir / "ids"
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(f"{output_dir}/ids")) == [
        ("C1",),
        ("C2",),
    ]


def test_rejected_refresh_fails_and_reports_invalid_columns(
    claimstar, awkward_dir, capsys
):
    assert claimstar("refresh", awkward_dir) == 1
    assert "fact_claims.hospital_key" in capsys.readouterr().err


def test_update_logs_are_applied_once(claimstar, result, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path,
        claims=[{}, {"claim_id": "C2", "patient_id": "P2"}],
        claim_updates=[{"update_kind": "void"}],
        patients=[{}],
        patient_updates=[{"state": "BB"}],
    )
    assert claimstar("refresh", data_dir, "--faults", "load") == 0
    for command in ("merge-claims", "upsert-patients", "coverage-history"):
        assert claimstar(command, data_dir) == 0
    assert capsys.readouterr().out.endswith("live claims: 1\nupdated: 1\nversions: 2\n")
    assert result("repair-patients", data_dir) == [
        ("P2", 2, 1, 0, False, None, None, None)
    ]
    assert result("show", "payer_summary") == [("Medicare", 2, 38.0)]
    assert result("restate", data_dir) == [(date(2024, 3, 1), 2, 1, 76.0, 38.0, True)]
    assert result("restate", data_dir) == [(date(2024, 3, 1), 1, 1, 38.0, 38.0, False)]


def test_star_schema_is_updated_and_compacted_after_tolerant_load(
    claimstar, result, tmp_path, capsys
):
    delivery_dir = tmp_path / "delivery"
    secret_file = tmp_path / "secret"
    delivery_dir.mkdir()
    write_delivery(delivery_dir)
    secret_file.write_text("made up for the test")
    data_dir = write_tables(
        tmp_path, claims=[{}], patients=[{}], claim_updates=[{"avg_payment": 5.0}]
    )
    assert claimstar("load-csv", delivery_dir, "--tolerant") == 0
    assert [
        claimstar(command, data_dir) for command in ("apply-updates", "ledger")
    ] == [0, 0]
    assert (
        claimstar("compact")
        == claimstar("research-extract", data_dir, "--secret-file", secret_file)
        == 0
    )
    stdout = capsys.readouterr().out
    assert all(
        metric in stdout
        for metric in ("entries: 3", "unused: ", "withheld_patients: 1")
    )
    assert result("show", "payer_summary") == [("Medicare", 1, 5.0)]


def test_stream_resumes_from_previous_run(claimstar, result, tmp_path):
    data_dir = write_tables(tmp_path, claims=[{}])
    landing_dir = tmp_path / "landing"
    (landing_dir / "claim_updates").mkdir(parents=True)
    with pytest.raises(SystemExit, match="--data"):
        claimstar("stream", "hospital-totals", landing_dir)
    for update_id in (2, 3):
        updates = make_arrow_table(
            "claim_updates", [{"update_id": update_id, "claim_id": f"C{update_id}"}]
        )
        pq.write_table(updates, landing_dir / "claim_updates" / f"{update_id}.parquet")
        assert (
            claimstar("stream", "hospital-totals", landing_dir, "--data", data_dir) == 0
        )
    totals_query = (
        "SELECT provider_id, live_claims, updated_claims FROM hospital_totals"
    )
    assert result("sql", totals_query) == [(1, 3, 2)]


def test_trained_model_persists_across_runs(claimstar, result, tmp_path, capsys):
    training_claim = {
        "claim_id": "C0",
        "admit_date": date(2023, 1, 1),
        "length_of_stay": 3,
    }
    data_dir = write_tables(tmp_path, claims=[training_claim, {}])
    assert claimstar("train", "stay", data_dir, "--before-year", 2024) == 0
    assert "known_outcomes: 1" in capsys.readouterr().out
    expected_days = pytest.approx(3)
    assert result("score", "stay", data_dir) == [
        ("C0", 3, expected_days),
        ("C1", 4, expected_days),
    ]


def test_converts_csv_files_to_feeds_for_builtin_jobs(spark, tmp_path):
    write_delivery(tmp_path)
    # This timestamp is in a DST gap in the session time zone, which must not affect the result.
    data_dir = str(tmp_path / "feeds")
    submitted_at = datetime(2024, 3, 10, 2, 30)
    assert (
        main(
            [
                "convert",
                "--csv",
                str(tmp_path),
                data_dir,
                "--submitted-at",
                str(submitted_at),
            ]
        )
        == 0
    )
    feeds = read_feeds(spark, data_dir)
    assert collect_sorted_rows(
        feeds.claims, "feed_pos", "claim_id", "submitted_at"
    ) == [(1, "C1", submitted_at)]
    assert collect_sorted_rows(feeds["hospitals"], "zip_code") == [("02134",)]


def test_jobs_are_listed_and_run_by_name(spark, small_dir, capsys):
    assert main(["jobs"]) == 0
    assert "payer_summary: Rank payers" in capsys.readouterr().out
    assert main(["run", "payer_summary", small_dir]) == 0
    assert "Medicaid" in capsys.readouterr().out
