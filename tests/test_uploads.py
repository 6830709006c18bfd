"""Tests for CSV uploads, using Python's ``csv`` reader as the reference implementation."""

import csv
import io
from collections import Counter
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given
from hypothesis import settings as example_settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql.functions import spark_partition_id

from linestate.errors import MissingColumnError
from linestate.plans.upload_gate import validate_and_stage_uploads
from linestate.queries import uploads, warehouse
from linestate.queries.shared_sql import FEED_CTE
from linestate.sources import csv_files
from linestate.sources.csv_files import NULL_TOKENS, REQUIRED_HEADERS
from linestate.sources.tables import read_exports
from tests import awkward_tables
from tests.support import (
    BASE_TIME,
    assert_same_rows,
    make_table_df,
    collect_sorted_rows,
    run_duckdb_query,
)

DATASET_FIXTURES = ["small_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(params=DATASET_FIXTURES)
def folder(request):
    return request.getfixturevalue(request.param)


def read_csv_exports(folder):
    return dict(
        run_duckdb_query(folder, "SELECT file_id, csv_text FROM csv_exports")[1]
    )


def parse_csv(text):
    reader = csv.reader(io.StringIO((text or "").removeprefix("\ufeff"), newline=""))
    return next(reader, []), [fields for fields in reader if fields]


def records(files):
    for file_id, text in files.items():
        header, rows = parse_csv(text)
        for fields in rows if set(REQUIRED_HEADERS) <= set(header) else []:
            fields_by_name = dict(reversed(list(zip(header, fields))))
            values = [fields_by_name.get(name) for name in (*REQUIRED_HEADERS, "note")]
            yield file_id, *(
                None if value in NULL_TOKENS else value for value in values
            )


def write_feed_folder(files, path):
    """Write the CSV records as a feed, with ``record_id`` ordered by file and then by status."""
    status_ids = {"START": 1, "ON": 2, "STOP": 3}
    rows = [
        (
            4 * file_id + status_ids.get(status, 0),
            file_id,
            BASE_TIME,
            line_id,
            status,
            timestamp,
            note,
        )
        for file_id, line_id, status, timestamp, note in records(files)
    ]
    return awkward_tables.write(path, {"raw_status_events": rows})


def test_scan_reads_every_record(spark, folder):
    assert_same_rows(
        uploads.csv_scan(spark, folder).collect(), records(read_csv_exports(folder))
    )


def test_header_check(spark, folder):
    expected = []
    for file_id, text in read_csv_exports(folder).items():
        header, _ = parse_csv(text)
        missing_column = next(
            (name for name in REQUIRED_HEADERS if name not in header), None
        )
        extra_column_count = sum(name not in REQUIRED_HEADERS for name in header)
        expected.append((file_id, len(header), missing_column, extra_column_count))
    assert_same_rows(uploads.csv_header_check(spark, folder).collect(), expected)


def test_validates_per_file_and_stages_only_accepted_files(spark, folder, tmp_path):
    files = read_csv_exports(folder)
    sql = f"{FEED_CTE} SELECT delivery_no, production_line_id, event_time FROM clean"
    clean_rows = run_duckdb_query(write_feed_folder(files, tmp_path), sql)[1]
    record_counts = Counter(record[0] for record in records(files))
    expected = []
    for file_id, text in files.items():
        file_rows = [row for row in clean_rows if row[0] == file_id]
        outcome_conditions = {
            "missing_column": not set(REQUIRED_HEADERS) <= set(parse_csv(text)[0]),
            "line_too_long": any(len(line_id) > 10 for _, line_id, _ in file_rows),
            "duplicate_key": len(set(file_rows)) < len(file_rows),
            "accepted": True,
        }
        outcome = next(name for name, matched in outcome_conditions.items() if matched)
        expected.append(
            (file_id, outcome, len(file_rows), record_counts[file_id] - len(file_rows))
        )

    staging_path = str(tmp_path / "staging")
    assert_same_rows(
        validate_and_stage_uploads(read_exports(spark, folder), staging_path).collect(),
        expected,
    )
    accepted_ids = {
        file_id for file_id, outcome, _, _ in expected if outcome == "accepted"
    }
    staged_rows = collect_sorted_rows(
        spark.read.parquet(staging_path), "file_id", "production_line_id", "event_time"
    )
    assert staged_rows == sorted(row for row in clean_rows if row[0] in accepted_ids)


def test_full_run_report_includes_records_from_all_files(spark, folder, tmp_path):
    feed_folder = write_feed_folder(read_csv_exports(folder), tmp_path)
    expected = run_duckdb_query(feed_folder, warehouse.WAREHOUSE_INCREMENTAL_RUN_SQL)[1]
    assert_same_rows(warehouse.warehouse_full_run(spark, folder).collect(), expected)


def test_exports_are_written_byte_for_byte(spark, awkward_dir, tmp_path):
    output_path = tmp_path / "with space"
    csv_files.write_uploads(read_exports(spark, awkward_dir), str(output_path))
    written_files = {
        int(file.stem): file.read_bytes() for file in Path(output_path).iterdir()
    }
    assert written_files == {
        file_id: (text or "").encode()
        for file_id, text in read_csv_exports(awkward_dir).items()
    }


CSV_FIELD_STRATEGY = st.text(alphabet='aé ,"\\\r\n#', max_size=6)
CSV_FILE_STRATEGY = st.tuples(
    st.permutations([*REQUIRED_HEADERS, "note", "other"]),
    st.lists(st.lists(CSV_FIELD_STRATEGY, max_size=7), max_size=6),
    st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
few_examples = example_settings(
    max_examples=12,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@few_examples
@given(st.lists(CSV_FILE_STRATEGY, min_size=10, max_size=20))
def test_parses_any_well_formed_csv(spark, file_specs):
    files = {}
    for file_id, (header, rows, quoting) in enumerate(file_specs):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows([header, *rows])
        files[file_id] = buffer.getvalue()
    exports_df = make_table_df(
        spark, "csv_exports", [(n, "f.csv", text) for n, text in files.items()]
    )
    assert_same_rows(csv_files.parse_uploads(exports_df).collect(), records(files))


@few_examples
@given(
    st.lists(
        st.tuples(CSV_FIELD_STRATEGY, CSV_FIELD_STRATEGY | st.text(max_size=4)),
        min_size=40,
        max_size=80,
    )
)
def test_quarantine_csv_round_trips_arbitrary_text(spark, tmp_path_factory, text_pairs):
    df = make_table_df(
        spark, "csv_exports", [(n, a, b) for n, (a, b) in enumerate(text_pairs)]
    )
    path = str(tmp_path_factory.mktemp("csv"))
    csv_files.write_csv(df, path)
    expected = [(n, a or None, b or None) for n, (a, b) in enumerate(text_pairs)]
    assert collect_sorted_rows(csv_files.read_csv(spark, path, df.schema)) == expected


def test_feed_csv_maps_columns_by_name_and_keeps_extra_columns(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text(
        "\ufefftimestamp,shift.no,status,production_line_id\r\n"
        '2021-03-01T08:00:00,007, ON,"a,b"\r\nNULL,,STOP,NA\r\n',
        encoding="utf-8",
        newline="",
    )
    feed_df = csv_files.read_feed_csv(spark, str(path))
    assert feed_df.columns == [
        "raw_timestamp",
        "shift.no",
        "status",
        "production_line_id",
    ]
    expected = [
        ("2021-03-01T08:00:00", "007", " ON", "a,b"),
        (None, None, "STOP", None),
    ]
    assert_same_rows(feed_df.collect(), expected)


def test_large_file_is_split_across_partitions(spark, settings, tmp_path):
    settings("spark.sql.files.maxPartitionBytes", "30k")
    csv_body = "".join(f"line-{number},ON,2021-03-01\n" for number in range(5000))
    (tmp_path / "feed.csv").write_text(
        "production_line_id,status,timestamp\n" + csv_body
    )
    feed_df = csv_files.read_feed_csv(spark, str(tmp_path))
    rows_per_partition = [
        count for _, count in feed_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(rows_per_partition) == 5000 and max(rows_per_partition) < 1500


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_quoted_newlines_are_preserved_across_file_splits(
    spark, settings, tmp_path, ending
):
    settings("spark.sql.files.maxPartitionBytes", "300")
    notes = [
        "plain",
        "a\nb",
        "\n",
        '"\n"',
        "x\r\n\r\ny,z",
        "lone\r",
        "ON,a\n" * 200,
        '""',
    ]
    rows = [(f"l{n}", notes[n % 8], "2021-03-01", notes[n % 5]) for n in range(24)]
    with open(tmp_path / "feed.csv", "w", encoding="utf-8-sig", newline="") as file:
        writer = csv.writer(file, lineterminator=ending, quoting=csv.QUOTE_ALL)
        writer.writerows([(*REQUIRED_HEADERS, "note"), *rows])
    assert collect_sorted_rows(csv_files.read_feed_csv(spark, str(tmp_path))) == sorted(
        rows
    )


@pytest.mark.parametrize(
    "records", ['a,ON,1"\nb,ON,2"\n', 'a,ON,"never closed\nb,ON,2\n']
)
def test_unbalanced_quotes_raise_error(spark, tmp_path, records):
    (tmp_path / "feed.csv").write_text(
        "production_line_id,status,timestamp\n" + records
    )
    with pytest.raises(Exception, match="multiline-csv"):
        csv_files.read_feed_csv(spark, str(tmp_path)).collect()


def test_missing_required_column_raises_error(spark, tmp_path):
    (tmp_path / "feed.csv").write_text("production_line_id,Status,timestamp\n")
    with pytest.raises(MissingColumnError, match="'status'"):
        csv_files.read_feed_csv(spark, str(tmp_path))


@pytest.mark.parametrize("read", [csv_files.read_feed_csv, csv_files.read_uploads])
def test_missing_input_path_raises_error(spark, tmp_path, read):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read(spark, str(tmp_path / "absent"))
