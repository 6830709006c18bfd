"""Test the distributed operators against brute-force implementations on random input."""

import random
from itertools import accumulate, combinations

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linestate.operators import stoppages
from linestate.operators.graphs import connected_components, find_roots
from linestate.operators.numbering import (
    POSITION_COLUMN,
    number_rows,
    with_row_position,
    with_rank_and_running_total,
)
from linestate.operators.ordered import SLICE_SECONDS, along_seconds
from linestate.queries.reliability import STOP_CASCADE_ROOTS_SQL, STOPPAGE_GROUPS_SQL
from linestate.sources.tables import read_facts
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    at,
    make_table_df,
    collect_sorted_rows,
    run_duckdb_query,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


def table(spark, rows, *columns):
    return spark.createDataFrame(pd.DataFrame(rows, columns=columns))


@pytest.mark.parametrize("by", [["line"], []])
def test_time_sliced_windows_match_native_windows(spark, by):
    rng = random.Random(1)
    boundary_seconds = [
        week * SLICE_SECONDS + d for week in range(-30, 30) for d in (-2, -1, 0, 1, 77)
    ]
    rows = [
        (rng.choice("aaaabbc"), second, rng.randint(0, 9))
        for second in rng.sample(boundary_seconds, 170)
    ]
    timelines_df = table(spark, rows, "line", "at", "value")
    timelines_df = timelines_df.withColumn(
        "rare", F.when(F.col("value") > 7, F.col("at"))
    )

    sliced_df = along_seconds(
        timelines_df,
        F.col("at"),
        by=by,
        previous={"before": F.col("value"), "rare_before": F.col("rare")},
        following={"after": F.col("value"), "rare_after": F.col("rare")},
        running={"total": F.col("value"), "rare_total": F.col("rare")},
    )
    window_spec = Window.partitionBy(*by).orderBy("at")
    templates = ("lag({}) IGNORE NULLS", "lead({}) IGNORE NULLS", "sum({})")
    window_cols = [
        F.expr(template.format(name)).over(window_spec)
        for template in templates
        for name in ("value", "rare")
    ]
    assert_same_rows(
        sliced_df.collect(), timelines_df.select("*", *window_cols).collect()
    )


def test_ranks_and_running_totals_span_range_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice([0, 0, rng.randint(1, 50)]), name)
        for name in rng.sample(range(999), 500)
    ]
    ranked_df = with_rank_and_running_total(
        table(spark, rows, "amount", "name"), ["amount", "name"], "amount"
    )
    rows.sort()
    totals = list(accumulate(amount for amount, _ in rows))
    expected = [(*row, n + 1, totals[n], totals[-1]) for n, row in enumerate(rows)]
    assert collect_sorted_rows(ranked_df) == expected


def test_unordered_row_numbers_are_consecutive(spark):
    numbered_df = number_rows(
        spark.range(300, numPartitions=9).where("id NOT BETWEEN 20 AND 99"), "n"
    )
    assert collect_sorted_rows(numbered_df, "n") == [(n,) for n in range(1, 221)]


def test_skewed_key_is_spread_across_range_partitions(spark):
    skewed_df = spark.range(7000).withColumn("second", F.lit(0))
    partition_counts_df = (
        with_row_position(skewed_df, ["second", "id"])
        .groupBy(F.shiftright(POSITION_COLUMN, 33))
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 2000


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    path = rng.sample(range(80), 80)
    edges = [*zip(path, path[1:]), *((150, spoke) for spoke in range(100, 200))]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    actual_df = connected_components(table(spark, edges * 2, "a", "b"), "a", "b")
    assert collect_sorted_rows(actual_df) == sorted(expected)


def test_finds_roots_in_deep_forest(spark):
    parent = F.when(F.col("id") >= 3, F.col("id") - 3)
    forest_df = spark.range(900).select(
        F.col("id").alias("node"), parent.alias("parent")
    )
    assert collect_sorted_rows(find_roots(forest_df)) == [
        (node, node % 3, node // 3) for node in range(900)
    ]


def _make_stop_events_around_midnight(lines, count):
    rng = random.Random(4)
    event_keys = {
        (f"bb-bj-{rng.choice(lines)}", rng.randint(57_000, 58_200))
        for _ in range(count)
    }
    return [
        (event_id, line, 3, at(second))
        for event_id, (line, second) in enumerate(sorted(event_keys))
    ]


def test_splitting_skewed_buckets_preserves_joint_stops(spark):
    stops = _make_stop_events_around_midnight("abcdefgh", 200)
    expected = [
        (a, b, (later - earlier).seconds)
        for (earlier, a), (later, b) in combinations(
            sorted((s[3], s[1]) for s in stops), 2
        )
        if a != b and (later - earlier).seconds <= 60
    ]
    actual_df = stoppages.joint_stops(
        make_table_df(spark, "fact_process_events", stops), block_size=3
    )
    assert collect_sorted_rows(actual_df) == sorted(expected)


@pytest.mark.parametrize(("lines", "count"), [("aaaaaaab", 90), ("abc", 700)])
def test_cascade_search_skips_stops_on_same_line(spark, tmp_path, lines, count):
    stops = _make_stop_events_around_midnight(lines, count)
    data_dir = awkward_tables.write(tmp_path, {"fact_process_events": stops})
    actual_df = stoppages.find_cascade_roots(read_facts(spark, data_dir))
    assert_same_rows(
        actual_df.collect(), run_duckdb_query(data_dir, STOP_CASCADE_ROOTS_SQL)[1]
    )


def test_stoppage_groups_are_exact_when_hubs_cover_only_some_edges(spark, tmp_path):
    stops = _make_stop_events_around_midnight(range(60), 110)
    data_dir = awkward_tables.write(tmp_path, {"fact_process_events": stops})
    actual_df = stoppages.find_stoppage_groups(
        read_facts(spark, data_dir), block_size=3
    )
    assert_same_rows(
        actual_df.collect(), run_duckdb_query(data_dir, STOPPAGE_GROUPS_SQL)[1]
    )
