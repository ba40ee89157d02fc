"""Tests for CSV ingestion and export. All data is synthetic, and some is deliberately malformed."""

import csv
import gzip
import io
import random
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from claimstar.operators.frames import create_local_dataframe
from claimstar.schemas import LONG, STRING, columns
from claimstar.sources import records
from claimstar.sources.delivery import read_csv_feeds, read_delivery
from claimstar.sources.exports import export, read_csv_export
from claimstar.warehouse.ingest import FEED_TABLES, REJECTED_LINES, ingest_delivery
from tests.support import (
    CLAIM_LINE,
    collect_sorted_rows,
    session_settings,
    write_csv,
    write_delivery,
)

TEXTS_SCHEMA = columns(id=LONG, text=STRING)


def test_ingest_stores_typed_rows_and_rejects_with_file_and_reason(warehouse, tmp_path):
    write_delivery(tmp_path)
    timestamp_line = CLAIM_LINE.replace("2024-03-01", "2024-03-01 08:30:00").replace(
        "38.00", "NaN"
    )
    non_numeric_line = CLAIM_LINE.replace("100.00", "free")
    write_csv(tmp_path / "claims.csv", "claims", [timestamp_line, "", non_numeric_line])
    (tmp_path / "claims 2+%.csv").write_text(f"provider_id,claim_id\n{CLAIM_LINE}\n")
    ingest_delivery(warehouse, str(tmp_path))

    claims = warehouse.read(FEED_TABLES["claims"])
    assert collect_sorted_rows(claims, "admit_date", "avg_payment") == [
        (date(2024, 3, 1), None)
    ]
    assert collect_sorted_rows(
        warehouse.read(REJECTED_LINES), "reason", "file_name", "line_text"
    ) == [
        ("bad_header", "claims 2+%.csv", CLAIM_LINE),
        ("bad_shape", "claims.csv", ""),
        ("bad_value", "claims.csv", non_numeric_line),
    ]


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    write_delivery(tmp_path)
    lines = [f"line {n * 7919 % 1000}" for n in range(1000)]
    write_csv(tmp_path / "patients.csv", "patients", lines[:700])
    write_csv(tmp_path / "patients_2.csv", "patients", lines[700:])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        rows = collect_sorted_rows(
            read_delivery(spark, str(tmp_path)), "line_id", "line_text"
        )
    assert [line_id for line_id, _ in rows] == list(range(1, len(rows) + 1))
    assert [text for _, text in rows if text.startswith("line")] == lines


def test_every_delivered_file_is_loaded_or_reported(spark, warehouse, tmp_path):
    write_delivery(tmp_path)
    padded_csv = (
        (tmp_path / "claims.csv").read_text().replace("38.00", "0" * 400 + "1.50")
    )
    (tmp_path / "claims_2.csv.gz").write_bytes(gzip.compress(padded_csv.encode()))
    for name in ("claims_3.CSV", "notes.txt", ".hidden", "_SUCCESS"):
        (tmp_path / name).write_text(padded_csv)
    (tmp_path / "claims_4.csv").mkdir()
    ingest_delivery(warehouse, str(tmp_path))

    assert collect_sorted_rows(
        warehouse.read(FEED_TABLES["claims"]), "avg_payment"
    ) == [(1.5,), (38.0,)]
    assert collect_sorted_rows(
        warehouse.read(REJECTED_LINES), "file_name", "reason"
    ) == [
        (name, "unread_file") for name in ("claims_3.CSV", "claims_4.csv", "notes.txt")
    ]
    with pytest.raises(ValueError, match="claims_3.CSV"):
        read_csv_feeds(spark, str(tmp_path))
    (tmp_path / "feed_lines.parquet").touch()
    with pytest.raises(ValueError, match="both"):
        read_delivery(spark, str(tmp_path))


def test_multiline_read_parses_records_across_splits_and_isolates_malformed_quotes(
    spark, tmp_path, monkeypatch
):
    rng, expected = random.Random(0), []
    for record_id in range(300):
        fields = [
            "".join(rng.choices(['"', "\n", "\r\n", ",", "a"], k=n)) for n in (1, 4, 1)
        ]
        buffer = io.StringIO()
        csv.writer(buffer).writerow([record_id, *fields])
        expected.append(buffer.getvalue().removesuffix("\r\n"))
        if record_id % 50 == 0:
            expected += ['1,stray " quote', '2,"cut off', "3,plain", '4,"sound\nagain"']
    expected += ['5,"cut off at the end', "6,plain"]
    (tmp_path / "patients.csv").write_bytes("\r\n".join(expected).encode())
    monkeypatch.setattr(records, "_BLOCK_LINES", 7)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "900"}):
        records_df = read_delivery(
            spark, str(tmp_path), multi_line=True, feeds=["patients"]
        )
    assert [
        text for _, text in collect_sorted_rows(records_df, "line_id", "line_text")
    ] == expected


def test_read_delivery_raises_on_missing_feed(spark, tmp_path):
    write_csv(tmp_path / "claims.csv", "claims", [CLAIM_LINE])
    with pytest.raises(FileNotFoundError, match="hospitals"):
        read_delivery(spark, str(tmp_path))


def test_read_csv_feeds_raises_on_malformed_record(spark, tmp_path):
    write_csv(tmp_path / "claims.csv", "claims", [CLAIM_LINE.replace(",4,", ",x,")])
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv_feeds(spark, str(tmp_path)).claims.count()


@pytest.mark.parametrize("multi_line", [False, True])
def test_readers_handle_crlf_line_endings_and_utf8_bom(spark, tmp_path, multi_line):
    write_delivery(tmp_path)
    expected = collect_sorted_rows(read_delivery(spark, str(tmp_path)))
    patients_path = tmp_path / "patients.csv"
    patients_path.write_text(
        patients_path.read_text(), encoding="utf-8-sig", newline="\r\n"
    )
    assert collect_sorted_rows(read_delivery(spark, str(tmp_path))) == expected
    feeds = read_csv_feeds(spark, str(tmp_path), multi_line)
    assert collect_sorted_rows(feeds["patients"]) == [
        (1, "P1", 50, "F", "Group A", "AA", "Medicare")
    ]


def test_export_overwrites_previous_export_and_writes_standard_csv(spark, tmp_path):
    texts = ['St. A\'s, "East"', "  padded ", "back\\", '\\"', "é😀", "007"]
    texts += ["a\nb", "a\r\nb", "a\rb"]
    rows = list(enumerate(texts))
    export_dir = tmp_path / "export"
    export(
        create_local_dataframe(spark, [(99, "earlier")], TEXTS_SCHEMA), str(export_dir)
    )
    export(
        create_local_dataframe(spark, rows, TEXTS_SCHEMA).repartition(3),
        str(export_dir),
    )

    assert (
        collect_sorted_rows(read_csv_export(spark, str(export_dir), TEXTS_SCHEMA))
        == rows
    )
    parsed_rows = []
    for path in export_dir.glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            reader = csv.DictReader(csv_file, strict=True)
            parsed_rows += [(int(record["id"]), record["text"]) for record in reader]
    assert sorted(parsed_rows) == rows


def test_read_csv_export_validates_header(spark, tmp_path):
    export(create_local_dataframe(spark, [(1, "a")], TEXTS_SCHEMA), str(tmp_path))
    with pytest.raises(Py4JJavaError, match="header"):
        read_csv_export(spark, str(tmp_path), columns(key=LONG, text=STRING)).collect()


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        export(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
