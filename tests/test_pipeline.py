"""End-to-end tests from CSV input to report, using one morning of events from four lines."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from linestate.cli import main
from linestate.errors import MissingColumnError
from linestate.plans.load import LoadRules
from linestate.plans.pipeline import extract_uploads, run_pipeline
from linestate.plans.report import (
    KpiResults,
    compute_kpis,
    build_report_metrics,
    format_table_lines,
    write_report,
)
from linestate.queries.workspace import allocate_warehouse
from linestate.sources.csv_files import read_feed_csv
from tests.support import make_facts, make_feed, read_text, collect_sorted_rows

RUN_TIME = datetime(2020, 10, 7, 7)

# "a..b" expands to timestamps at 15-minute intervals from a to b, inclusive.
SAMPLE_EVENT_TIMES = {
    "gr-np-08": {"ON": "01:00:08..05:45:08", "STOP": "05:55:08"},
    "gr-np-22": {"START": "03:05:02", "ON": "03:15:02..05:45:02"},
    "gr-np-47": {
        "START": "01:33:20 02:15:02 05:00:00",
        "ON": "01:45:20..02:00:20 02:30:20..04:00:20 05:00:20..05:45:20",
        "STOP": "02:03:20 04:15:02 05:55:17",
    },
    "gr-np-55": {
        "ON": "01:00:00..02:15:00 02:45:00..04:15:00 04:45:00..05:15:00 05:45:00..06:00:00"
    },
}

EXPECTED_REPORT = """\
============================================================
Production floor report
Run time: 2020-10-07 07:00:00
Load status: SUCCESS
============================================================

--- Q1: Process Cycles for Line 'gr-np-47' ---
| start_timestamp | stop_timestamp | duration   |
|:---------------|:--------------|:----------|
| 2020-10-07 01:33:20 | 2020-10-07 02:03:20 | 30.0 minutes |
| 2020-10-07 02:15:02 | 2020-10-07 04:15:02 | 120.0 minutes |
| 2020-10-07 05:00:00 | 2020-10-07 05:55:17 | 55.28 minutes |

--- Q2: Total Floor Uptime and Downtime ---
| Total Up/Down-time | Total      | In Full Cycles |
|:------------------|:----------|:--------------|
| Total Uptime       | 960.283 minutes | 205.283 minutes |
| Total Downtime     | 56.667 minutes | 56.667 minutes |

--- Q3: Production Line with Most Downtime ---
| production_line_id | downtime   |
|:------------------|:----------|
| gr-np-47           | 56.6667 minutes |
"""


def _expand_time_ranges(time_ranges):
    for time_range in time_ranges.split():
        bounds = [
            datetime.fromisoformat(f"2020-10-07T{bound}")
            for bound in time_range.split("..")
        ]
        for seconds in range(0, (bounds[-1] - bounds[0]).seconds + 1, 900):
            yield (bounds[0] + timedelta(seconds=seconds)).isoformat()


@pytest.fixture
def morning_csv(tmp_path):
    events = [
        (timestamp, line_id, status)
        for line_id, times_by_status in SAMPLE_EVENT_TIMES.items()
        for status, time_ranges in times_by_status.items()
        for timestamp in _expand_time_ranges(time_ranges)
    ]
    csv_lines = [
        f"{line_id},{status},{timestamp}"
        for timestamp, line_id, status in sorted(events, reverse=True)
    ]
    path = tmp_path / "morning.csv"
    path.write_text("\n".join(["production_line_id,status,timestamp", *csv_lines]))
    return str(path)


def test_pipeline_builds_report_from_csv_and_is_idempotent(
    spark, morning_csv, tmp_path
):
    warehouse = allocate_warehouse(spark)
    output_dir = tmp_path / "out"

    def run():
        feed_df = read_feed_csv(spark, morning_csv)
        rules = LoadRules(precedence=None, strict=True)
        return run_pipeline(
            warehouse,
            feed_df,
            str(output_dir),
            line_id="gr-np-47",
            rules=rules,
            run_time=RUN_TIME,
        )

    first_run = run()
    assert (
        first_run.counts.raw_rows,
        first_run.counts.loaded_rows,
        first_run.counts.new_lines,
    ) == (70, 70, 4)
    assert read_text(output_dir / "report") == EXPECTED_REPORT

    second_run = run()
    assert (second_run.counts.late_rows, second_run.counts.loaded_rows) == (70, 0)
    assert collect_sorted_rows(
        build_report_metrics(second_run.answers)
    ) == collect_sorted_rows(build_report_metrics(first_run.answers))
    assert read_text(output_dir / "report") == EXPECTED_REPORT

    assert collect_sorted_rows(warehouse.table("line_uptime_downtime")) == [
        ("gr-np-08", 17700, 0),
        ("gr-np-22", 9600, 0),
        ("gr-np-47", 12317, 3400),
        ("gr-np-55", 18000, 0),
    ]
    assert list(warehouse.row_counts().values()) == [3, 4, 70, 0, 8, 3, 70, 4]


def test_cli_reuses_existing_warehouse_files(spark, morning_csv, tmp_path, capsys):
    common_args = ["--database", "cli_floor", "--line", "gr-np-47"]
    common_args += [
        "--warehouse",
        str(tmp_path / "it's stored"),
        "--output",
        str(tmp_path / "out"),
    ]
    main([*common_args, "--input", morning_csv])
    assert "loaded_rows=70" in capsys.readouterr().out

    spark.sql("DROP DATABASE cli_floor CASCADE")
    main([*common_args, "--no-load-data", "--top", "2"])
    report = read_text(tmp_path / "out" / "report")
    assert "Load status: SKIPPED" in report
    assert report.endswith("56.6667 minutes |\n| gr-np-08           | 0.0 minutes |\n")

    main([*common_args, "--undo-last-load", "--input", morning_csv])
    assert "loaded_rows=70, duplicate_rows=0, new_lines=4" in capsys.readouterr().out


def test_feed_is_only_validated_when_loading_is_disabled(spark, warehouse, tmp_path):
    feed_df = make_feed(spark, a="START@0 IDLE@5")
    result = run_pipeline(
        warehouse, feed_df, str(tmp_path), line_id="a", load_data=False
    )
    assert (result.counts.clean_rows, result.counts.quarantined_rows) == (1, 1)
    assert "IDLE" in read_text(tmp_path / "quarantine")
    assert warehouse.facts().isEmpty() and warehouse.lines().isEmpty()
    report = read_text(tmp_path / "report")
    assert report.count("No results found.") == 2
    assert "| Total Uptime       | null       | null           |" in report


def test_missing_column_fails_before_table_reset(spark, warehouse, tmp_path):
    warehouse.append_facts(make_facts(spark, a="START@0"))
    feed_df = make_feed(spark, a="STOP@9").drop("status")
    with pytest.raises(MissingColumnError, match="'status'"):
        run_pipeline(warehouse, feed_df, str(tmp_path), line_id="a", reset_tables=True)
    assert warehouse.facts().count() == 1
    assert not (tmp_path / "report").exists()


def test_missing_database_raises_when_creation_is_disabled(spark, tmp_path):
    feed_df = make_feed(spark, a="START@0")
    with pytest.raises(AnalysisException, match="SCHEMA_NOT_FOUND"):
        run_pipeline(
            allocate_warehouse(spark),
            feed_df,
            str(tmp_path),
            line_id="a",
            create_database=False,
        )


def test_failed_kpi_query_preserves_previous_report(spark, tmp_path):
    kpis = compute_kpis(make_facts(spark, a="START@0 STOP@60"), "a")
    write_report(kpis, str(tmp_path), loaded=False)
    previous_report = read_text(tmp_path)
    failing_df = kpis.worst_lines.filter(F.raise_error("no answer").cast("boolean"))
    with pytest.raises(PySparkException, match="no answer"):
        write_report(
            KpiResults("a", kpis.cycles, kpis.floor, failing_df), str(tmp_path), True
        )
    assert read_text(tmp_path) == previous_report


def test_cells_are_padded_by_character_count(spark):
    kpis = compute_kpis(make_facts(spark, **{"é😀": "STOP@0 START@60"}), "a")
    assert collect_sorted_rows(format_table_lines(kpis))[-1] == (
        3,
        3,
        f"| {'é😀':18} | 1.0 minutes |",
    )


def test_report_preserves_order_across_part_files(spark, many_partitions, tmp_path):
    timeline = " ".join(
        f"START@{n * 200_000} STOP@{n * 200_000 + 60}" for n in range(40)
    )
    write_report(
        compute_kpis(make_facts(spark, a=timeline), "a"), str(tmp_path), loaded=False
    )
    cycles = [
        line for line in read_text(tmp_path).splitlines() if line.startswith("| 2021")
    ]
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert len(cycles) == 40 and cycles == sorted(cycles)


def test_uploads_missing_required_column_are_reported_as_rejected(spark, tmp_path):
    inbox = tmp_path / "in"
    inbox.mkdir()
    (inbox / "good.csv").write_text(
        "status,timestamp,production_line_id\nON,2021-03-01,a\n"
    )
    (inbox / "bad.csv").write_text("production_line_id,timestamp\nb,2021-03-01\n")
    (inbox / "empty.csv").touch()
    (inbox / "no records.csv").write_text("status,timestamp,production_line_id\n")
    feed_df = extract_uploads(spark, str(inbox), str(tmp_path))
    assert collect_sorted_rows(feed_df, "production_line_id", "status") == [("a", "ON")]
    rejected_files_df = spark.read.csv(str(tmp_path / "refused_files"), header=True)
    assert collect_sorted_rows(rejected_files_df) == [
        ("bad.csv", "status"),
        ("empty.csv", "production_line_id"),
    ]
