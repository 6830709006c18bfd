"""Test that models beat baselines on holdout data, avoid leakage and detect injected patterns."""

import math
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from linestate.functions.times import timestamp_ntz_lit
from linestate.models.clusters import cluster_lines_by_behaviour
from linestate.models.downtime_forecast import forecast_downtime
from linestate.models.outage_duration import predict_outage_durations
from linestate.models.schedules import split_downtime, working_schedule
from linestate.models.stop_risk import stop_risks
from linestate.models.unusual_days import score_daily_anomalies
from linestate.queries import models
from linestate.queries.models import CUTOFF
from linestate.queries.shared_sql import TIMELINE_CTE, build_period_cte
from linestate.schema import LINE_ID_COL, EVENT_TIME_COL
from linestate.sources.tables import read_facts
from tests import awkward_tables
from tests.support import (
    make_facts,
    make_table_df,
    collect_sorted_rows,
    run_duckdb_query,
)

HEARTBEATS_SQL = f"""
    SELECT production_line_id, event_time, EXISTS (
        FROM fact_process_events s
        WHERE s.production_line_id = f.production_line_id AND s.status_id = 3
          AND date_diff('second', f.event_time, s.event_time) BETWEEN 1 AND 1800)
    FROM fact_process_events f WHERE status_id = 2 AND event_time >= '{CUTOFF}'"""
OUTAGES_SQL = f"""{TIMELINE_CTE}
    SELECT production_line_id, start_time, duration_seconds FROM stretches
    WHERE NOT up AND end_time IS NOT NULL"""
DAYS_SQL = f"""{TIMELINE_CTE}, {build_period_cte("1 day")}
    SELECT production_line_id, period_start::DATE, downtime_seconds FROM periods
    WHERE uptime_seconds + downtime_seconds = 86400"""


def query_last_column(data_dir, sql):
    return np.array([row[-1] for row in run_duckdb_query(data_dir, sql)[1]])


@pytest.fixture(scope="module")
def no_history_dir(tmp_path_factory):
    facts = [
        row
        for row in awkward_tables.build_tables()["fact_process_events"]
        if row[3] >= CUTOFF
    ]
    return awkward_tables.write(
        tmp_path_factory.mktemp("new"), {"fact_process_events": facts}
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "no_history_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "sql", "lowest", "highest"),
    [
        (models.stop_risk_model, HEARTBEATS_SQL, 0, 1),
        (
            models.outage_duration_model,
            f"{OUTAGES_SQL} AND start_time >= '{CUTOFF}'",
            1e-9,
            1e12,
        ),
        (
            models.daily_downtime_forecast,
            f"{DAYS_SQL} AND period_start >= '{CUTOFF}'",
            0,
            86400,
        ),
    ],
    ids=["risk", "outage", "forecast"],
)
def test_every_holdout_row_has_prediction_in_range(
    spark, request, tables, query, sql, lowest, highest
):
    data_dir = request.getfixturevalue(tables)
    rows = collect_sorted_rows(query(spark, data_dir))
    assert [row[:3] for row in rows] == sorted(run_duckdb_query(data_dir, sql)[1])
    assert all(lowest <= row[3] <= highest for row in rows)


def test_stop_risk_roc_auc_exceeds_threshold(spark, medium_dir):
    scores_pdf = models.stop_risk_model(spark, medium_dir).toPandas()
    num_positives = scores_pdf.stopped.sum()
    num_negatives = (~scores_pdf.stopped).sum()
    area_under_roc = (
        scores_pdf.risk.rank()[scores_pdf.stopped].mean() - (num_positives + 1) / 2
    ) / num_negatives
    assert area_under_roc > 0.72


def test_outage_model_beats_median_baseline(spark, medium_dir):
    predictions_pdf = models.outage_duration_model(spark, medium_dir).toPandas()
    median = np.median(
        query_last_column(medium_dir, f"{OUTAGES_SQL} AND end_time < '{CUTOFF}'")
    )
    log_mae = np.abs(
        np.log(predictions_pdf.predicted_seconds / predictions_pdf.actual_seconds)
    ).mean()
    assert (
        log_mae < 0.75 * np.abs(np.log(median / predictions_pdf.actual_seconds)).mean()
    )


def test_forecast_beats_mean_baseline(spark, medium_dir):
    forecast_pdf = models.daily_downtime_forecast(spark, medium_dir).toPandas()
    mean = query_last_column(
        medium_dir, f"{DAYS_SQL} AND period_start < '{CUTOFF}'"
    ).mean()
    mae = (forecast_pdf.predicted_seconds - forecast_pdf.actual_seconds).abs().mean()
    assert mae < 0.6 * (mean - forecast_pdf.actual_seconds).abs().mean()


@pytest.mark.parametrize(
    "model", [stop_risks, predict_outage_durations, forecast_downtime]
)
def test_predictions_do_not_depend_on_future_events(spark, medium_dir, model):
    as_of_time = CUTOFF + timedelta(hours=12)
    facts_df = read_facts(spark, medium_dir)
    is_future = F.col(EVENT_TIME_COL) > timestamp_ntz_lit(as_of_time)
    perturbed_status = F.when(is_future, F.col("status_id") % 3 + 1).otherwise(
        F.col("status_id")
    )
    perturbed_df = facts_df.withColumn(
        "status_id", perturbed_status.cast("tinyint")
    ).repartition(5)

    def collect_predictions(events_df):
        rows = model(events_df, CUTOFF).collect()
        return {row[:2]: row[3] for row in rows if pd.Timestamp(row[1]) <= as_of_time}

    original = collect_predictions(facts_df)
    perturbed = collect_predictions(perturbed_df)
    common_keys = original.keys() & perturbed.keys()
    assert len(common_keys) > 30
    assert all(
        math.isclose(original[key], perturbed[key], rel_tol=1e-7) for key in common_keys
    )


def test_clusters_are_compact_with_correct_centroid_distances(spark, medium_dir):
    sql = f"""{TIMELINE_CTE}, {build_period_cte("1 hour")}
        SELECT production_line_id, hour(period_start),
               sum(uptime_seconds) / sum(uptime_seconds + downtime_seconds)
        FROM periods GROUP BY ALL"""
    profiles_pdf = (
        pd.DataFrame(run_duckdb_query(medium_dir, sql)[1])
        .pivot(index=0, columns=1)
        .fillna(0)
    )
    clusters_pdf = (
        models.line_behaviour_clusters(spark, medium_dir)
        .toPandas()
        .set_index(LINE_ID_COL)
    )
    assert sorted(clusters_pdf.index) == sorted(profiles_pdf.index)

    labels = clusters_pdf.cluster_id[profiles_pdf.index].to_numpy()
    centroids = profiles_pdf.groupby(labels).mean().to_numpy()
    squared_distances = ((profiles_pdf.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert set(labels) == {0, 1, 2, 3}
    assert np.allclose(
        clusters_pdf.distance[profiles_pdf.index],
        squared_distances[range(len(labels)), labels],
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        clusters_pdf.distance.sum()
        < 0.5 * ((profiles_pdf - profiles_pdf.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize(
    ("third", "clusters"), [("START@0 STOP@60", 1), ("STOP@0 START@60", 2)]
)
def test_clustering_handles_fewer_distinct_profiles_than_clusters(
    spark, third, clusters
):
    clusters_df = cluster_lines_by_behaviour(
        make_facts(spark, a="START@0 STOP@60", b="ON@0 ON@60", c=third)
    )
    assert set(collect_sorted_rows(clusters_df, "cluster_id", "distance")) == {
        (n, 0.0) for n in range(clusters)
    }


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    "query", [models.line_behaviour_clusters, models.planned_downtime_split]
)
def test_returns_one_row_per_line_with_multiple_events(spark, request, tables, query):
    data_dir = request.getfixturevalue(tables)
    sql = f"{TIMELINE_CTE} SELECT production_line_id FROM totals WHERE fact_rows > 1"
    assert [row[:1] for row in collect_sorted_rows(query(spark, data_dir))] == sorted(
        run_duckdb_query(data_dir, sql)[1]
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir", "empty_dir"])
def test_scores_every_complete_day_with_low_anomaly_rate(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored_days = models.unusual_line_days(spark, data_dir).collect()
    complete_days = run_duckdb_query(data_dir, DAYS_SQL)[1]
    assert sorted(day[:2] for day in scored_days) == sorted(
        row[:2] for row in complete_days
    )
    assert all(day.score >= 0 for day in scored_days)
    assert sum(day.is_unusual for day in scored_days) <= 0.15 * len(scored_days)


BREAKDOWN = date(2024, 1, 10)
JAMMED = date(2024, 1, 18)
MUTE = date(2024, 1, 23)


@pytest.fixture(scope="module")
def planted(spark):
    """Generate five weeks of events for a day line and a night line with eight-hour weekday shifts.

    The day line has three injected anomalies: a three-hour breakdown, a day of frequent short
    stops, and a day without heartbeats.
    """
    rng, events = random.Random(5), []
    for line_id, start_hour in (("day", 6), ("night", 22)):
        for day in pd.bdate_range("2024-01-01", "2024-02-05").date:
            day_shift_date = day if line_id == "day" else None
            stops = [(rng.randrange(1000, 27_000, 900), 60)]
            stops = (
                [(n * 900 + 100, 10) for n in range(30)]
                if day_shift_date == JAMMED
                else stops
            )
            stops = [(7300, 10_800)] if day_shift_date == BREAKDOWN else stops
            status_by_offset = {
                offset: 2
                for offset in range(905, 28_800, 900)
                if day_shift_date != MUTE
            }
            for offset, duration in stops:
                status_by_offset = {
                    s: v
                    for s, v in status_by_offset.items()
                    if not offset < s < offset + duration
                }
                status_by_offset |= {offset: 3, offset + duration: 1}
            shift_start = datetime(day.year, day.month, day.day, start_hour)
            for offset, status in (status_by_offset | {0: 1, 28_800: 3}).items():
                events.append(
                    (
                        len(events),
                        line_id,
                        status,
                        shift_start + timedelta(seconds=offset),
                    )
                )
    return make_table_df(spark, "fact_process_events", events)


def test_flags_injected_anomalies_with_expected_reason(planted):
    assert collect_sorted_rows(
        score_daily_anomalies(planted).where("is_unusual"),
        LINE_ID_COL,
        "event_date",
        "reason",
    ) == [
        ("day", BREAKDOWN, "uptime_seconds"),
        ("day", JAMMED, "stops"),
        ("day", MUTE, "missed_heartbeats"),
    ]


def test_infers_expected_shift_schedules(planted):
    expected = [
        (line_id, *divmod(24 * weekday + start_hour + hour, 24))
        for line_id, start_hour in (("day", 6), ("night", 22))
        for weekday in range(5)
        for hour in range(8)
    ]
    scheduled_df = working_schedule(planted).where("scheduled")
    assert collect_sorted_rows(scheduled_df, LINE_ID_COL, "weekday", "hour") == sorted(
        expected
    )


def test_only_stops_within_a_shift_are_unplanned(planted):
    downtime_by_line = {
        row[LINE_ID_COL]: row for row in split_downtime(planted).collect()
    }
    assert downtime_by_line["day"].unplanned_seconds == 10_800 + 30 * 10 + 24 * 60
    assert downtime_by_line["night"].unplanned_seconds == 26 * 60
    for row in downtime_by_line.values():
        assert row.planned_seconds + row.unplanned_seconds == row.downtime_seconds
        assert row.scheduled_hours_per_week == 40


def _days(facts_df, start_date, end_date):
    return facts_df.where(
        F.col(EVENT_TIME_COL).cast("date").between(start_date, end_date)
    )


def test_flags_anomaly_with_one_week_of_history(planted):
    week_df = _days(planted, date(2024, 1, 8), date(2024, 1, 15))
    scores_df = score_daily_anomalies(week_df.where(F.col(LINE_ID_COL) == "day"))
    assert collect_sorted_rows(scores_df.where("is_unusual"), "event_date") == [
        (BREAKDOWN,)
    ]


def test_forecast_trains_on_short_history(spark):
    rising_downtime_timeline = " ".join(
        f"STOP@{day * 86_400} START@{day * 90_000 + 60}" for day in range(6)
    )
    forecast_df = forecast_downtime(
        make_facts(spark, a=rising_downtime_timeline), datetime(2021, 3, 5)
    )
    ((actual, predicted),) = collect_sorted_rows(
        forecast_df, "actual_seconds", "predicted_seconds"
    )
    historical_mean = 2 * 3600 + 60
    assert actual == 4 * 3600 + 60 and 0 <= predicted != historical_mean


@pytest.mark.parametrize("last_day", [date(2024, 1, 8), date(2024, 1, 15)])
def test_missed_shift_is_unplanned_with_short_history(planted, last_day):
    is_missed_shift = (F.col(LINE_ID_COL) == "day") & (
        F.col(EVENT_TIME_COL).cast("date") == date(2024, 1, 3)
    )
    facts_df = _days(planted, date(2024, 1, 1), last_day).where(~is_missed_shift)
    downtime_by_line = {
        row[LINE_ID_COL]: row for row in split_downtime(facts_df).collect()
    }
    breakdown_seconds = 10_800 if last_day > BREAKDOWN else 0
    assert (
        0
        < downtime_by_line["day"].unplanned_seconds - 28_800 - breakdown_seconds
        <= 10 * 60
    )
    assert downtime_by_line["night"].unplanned_seconds <= 11 * 60
    assert {row.scheduled_hours_per_week for row in downtime_by_line.values()} == {40}


def test_full_day_outage_on_continuously_running_line_is_unplanned(spark):
    facts_df = make_facts(
        spark, a=f"START@0 STOP@{2 * 86_400} START@{3 * 86_400} ON@{8 * 86_400}"
    )
    assert collect_sorted_rows(
        split_downtime(facts_df), "planned_seconds", "unplanned_seconds"
    ) == [(0, 86_400)]
