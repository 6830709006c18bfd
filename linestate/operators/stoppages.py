"""Analysis of co-stops: near-simultaneous stops in the same hall that suggest a common cause."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linestate.functions.lines import hall
from linestate.functions.status import is_stop
from linestate.functions.times import DAY, MINUTE, epoch_seconds, from_epoch_seconds
from linestate.operators.graphs import connected_components, find_roots
from linestate.operators.grouping import hash_salt, salted_left_join
from linestate.schema import LINE_ID_COL, EVENT_TIME_COL
from linestate.sources.scratch import materialize

CO_STOP_WINDOW_SECONDS = MINUTE
MIN_CO_STOPS = 3

# Skew threshold: a hall's time bucket with more stops than this is split across several tasks.
STOPS_PER_BLOCK = 500

_NUM_SALT_BUCKETS = 64


def _stops(events: DataFrame) -> DataFrame:
    stops = events.filter(is_stop())
    return stops.select(
        hall().alias("hall"), LINE_ID_COL, epoch_seconds(EVENT_TIME_COL).alias("second")
    )


def _bucket_stops_by_time(events: DataFrame, within_seconds: int) -> DataFrame:
    return _stops(events).withColumn("cell", F.floor(F.col("second") / within_seconds))


def _find_cross_group_co_stops(
    stops: DataFrame, within_seconds: int, block_size: int
) -> DataFrame:
    """Find co-stops between lines with different ``group`` values.

    Each stop is joined only to stops in the same or previous time bucket (``cell``), so the cost
    scales with the number of co-stops rather than the size of the hall. A skewed bucket, e.g. after
    a power outage, is split into blocks that are joined in parallel. Its largest group gets
    dedicated blocks, which stops from that same group never probe.
    """
    bucket_stats = (
        stops.groupBy("hall", "cell", "group")
        .count()
        .groupBy("hall", "cell")
        .agg(
            F.ceil(F.sum("count") / block_size).alias("blocks"),
            F.max(F.struct("count", "group"))["group"].alias("largest"),
        )
    )
    skewed_buckets = materialize(
        bucket_stats.filter(F.col("blocks") > 1), "crowded-cells"
    )
    skewed_buckets = skewed_buckets.withColumn(
        "_salt", F.explode(F.lit(list(range(_NUM_SALT_BUCKETS))))
    )
    salted = stops.withColumn("_salt", hash_salt(LINE_ID_COL, _NUM_SALT_BUCKETS))
    num_blocks = F.coalesce("blocks", F.lit(1))
    is_largest = F.col("group") == F.col("largest")

    block_id = F.pmod(F.xxhash64(LINE_ID_COL, "second"), num_blocks) + F.when(
        is_largest, num_blocks
    ).otherwise(0)
    later_stops = salted.join(
        skewed_buckets, ["hall", "cell", "_salt"], "left"
    ).withColumn("block", block_id)
    probe_blocks = F.sequence(
        F.lit(0), F.when(~is_largest, 2 * num_blocks).otherwise(num_blocks) - 1
    )
    earlier_stops = (
        salted.withColumn("cell", F.explode(F.array("cell", F.col("cell") + 1)))
        .join(skewed_buckets, ["hall", "cell", "_salt"], "left")
        .withColumn("block", F.explode(probe_blocks))
    )

    # A skewed bucket is small in bytes but expensive to join. Spark plans by size, so without the
    # explicit repartition and merge hint it would broadcast or coalesce the blocks into one task.
    join_keys = ["hall", "cell", "block"]
    num_partitions = int(stops.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def prepare_join_side(df: DataFrame, alias: str) -> DataFrame:
        stop = F.struct(F.col(LINE_ID_COL).alias("line"), "second", "group").alias(
            alias
        )
        return df.select(*join_keys, stop).repartition(num_partitions, *join_keys)

    lag = F.col("later.second") - F.col("earlier.second")
    earlier_group = F.col("earlier.group")
    later_group = F.col("later.group")
    is_unique_cross_group_pair = F.when(
        lag == 0, earlier_group < later_group
    ).otherwise(earlier_group != later_group)
    return (
        prepare_join_side(earlier_stops, "earlier")
        .join(prepare_join_side(later_stops, "later").hint("merge"), join_keys)
        .filter(lag.between(0, within_seconds) & is_unique_cross_group_pair)
        .select("earlier.line", "later.line", lag)
        .toDF("earlier_line", "later_line", "lag_seconds")
    )


def joint_stops(
    events: DataFrame,
    within_seconds: int = CO_STOP_WINDOW_SECONDS,
    block_size: int = STOPS_PER_BLOCK,
) -> DataFrame:
    """Find all pairs of stops on different lines in one hall at most ``within_seconds`` apart."""
    stops = _bucket_stops_by_time(events, within_seconds).withColumn(
        "group", F.col(LINE_ID_COL)
    )
    return _find_cross_group_co_stops(stops, within_seconds, block_size)


def _find_linked_lines(co_stops: DataFrame, min_co_stops: int) -> DataFrame:
    earlier_line = F.col("earlier_line")
    later_line = F.col("later_line")
    has_lag = F.col("lag_seconds") > 0
    line_pair = F.least(earlier_line, later_line).alias("line_a"), F.greatest(
        earlier_line, later_line
    ).alias("line_b")
    counts = co_stops.groupBy(*line_pair).agg(
        F.count("*").alias("joint_stops"),
        F.count_if(has_lag & (earlier_line < later_line)).alias("a_first"),
        F.count_if(has_lag & (earlier_line > later_line)).alias("b_first"),
    )
    return counts.filter(F.col("joint_stops") >= min_co_stops)


def find_co_stopping_lines(
    events: DataFrame,
    within_seconds: int = CO_STOP_WINDOW_SECONDS,
    min_co_stops: int = MIN_CO_STOPS,
) -> DataFrame:
    """Find line pairs that repeatedly stop together, and count how often each stopped first."""
    return _find_linked_lines(joint_stops(events, within_seconds), min_co_stops)


def _find_hub_edges(
    stops: DataFrame, within_seconds: int, min_co_stops: int, block_size: int
) -> DataFrame:
    """Find edges using only co-stops with a time bucket's hub: its stop with the lowest line id.

    Each stop is compared with at most three hubs, yet lines that repeatedly stop in the same dense
    buckets all become connected. Buckets with at most ``block_size`` pairs are cheap to join
    directly and get no hub.
    """
    buckets = stops.groupBy("hall", "cell").agg(
        F.min(F.struct(LINE_ID_COL, "second")).alias("hub"),
        (F.count("*") ** 2).alias("pairs"),
    )
    hubs = buckets.filter(F.col("pairs") > block_size)
    replicated_hubs = hubs.withColumn(
        "cell", F.explode(F.sequence(F.col("cell") - 1, F.col("cell") + 1))
    )
    return (
        salted_left_join(
            stops,
            replicated_hubs,
            "hall",
            "cell",
            salt=hash_salt(LINE_ID_COL, _NUM_SALT_BUCKETS),
        )
        .filter(F.abs(F.col("second") - F.col("hub.second")) <= within_seconds)
        .groupBy(
            F.col("hub")[LINE_ID_COL].alias("line_a"),
            F.col(LINE_ID_COL).alias("line_b"),
        )
        .count()
        .filter(F.col("count") >= min_co_stops)
    )


def find_stoppage_groups(
    events: DataFrame,
    within_seconds: int = CO_STOP_WINDOW_SECONDS,
    min_co_stops: int = MIN_CO_STOPS,
    block_size: int = STOPS_PER_BLOCK,
) -> DataFrame:
    """Group lines into connected components, using repeated co-stops as edges.

    The group id is the group's lowest line id; an isolated line forms its own group. Hub edges
    produce provisional groups in linear time. Only co-stops between different provisional groups
    are then counted, which finds every edge that could still change the result.
    """
    stops = materialize(_bucket_stops_by_time(events, within_seconds), "stops")
    hub_edges = _find_hub_edges(stops, within_seconds, min_co_stops, block_size)
    provisional_groups = connected_components(hub_edges, "line_a", "line_b").toDF(
        LINE_ID_COL, "group"
    )
    grouped_stops = salted_left_join(
        stops,
        provisional_groups,
        LINE_ID_COL,
        salt=hash_salt("second", _NUM_SALT_BUCKETS),
    )
    grouped_stops = materialize(
        grouped_stops.withColumn("group", F.coalesce("group", LINE_ID_COL)),
        "grouped-stops",
    )

    cross_group_co_stops = _find_cross_group_co_stops(
        grouped_stops, within_seconds, block_size
    )
    edges = (
        _find_linked_lines(cross_group_co_stops, min_co_stops)
        .select("line_a", "line_b")
        .union(provisional_groups)
    )
    members = connected_components(edges, "line_a", "line_b").toDF(
        LINE_ID_COL, "group_id"
    )
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    root_lines = (
        events.select(LINE_ID_COL)
        .distinct()
        .join(members, LINE_ID_COL, "left_anti")
        .withColumn("group_id", F.col(LINE_ID_COL))
        .join(group_sizes, "group_id", "left")
        .fillna({"group_size": 1})
    )
    member_lines = salted_left_join(
        members, group_sizes, "group_id", salt=hash_salt(LINE_ID_COL)
    )
    return root_lines.unionByName(member_lines).select(
        LINE_ID_COL, "group_id", "group_size"
    )


def _find_parent_candidates(stops: DataFrame, within_seconds: int) -> DataFrame:
    """Find the ``latest`` prior stop, and the latest on any ``other`` line, per hall and second.

    The parent of any stop in that second is one of these two. Only the two lowest line ids in a
    second can be selected, so each hall and day is reduced to at most 86,400 rows before sorting.
    """
    rank_window = Window.partitionBy("hall", "second").orderBy(LINE_ID_COL)
    lines_per_second = (
        stops.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= 2)
        .groupBy("hall", "second")
        .agg(
            F.min(LINE_ID_COL).alias("first_line"),
            F.max(LINE_ID_COL).alias("second_line"),
        )
    )
    stop_day = F.floor(F.col("second") / DAY)
    overlapping_days = F.sequence(
        stop_day, F.floor((F.col("second") + within_seconds) / DAY)
    )
    day_window = Window.partitionBy("hall", "day").orderBy("second")

    first_line = F.col("first_line")
    second_line = F.col("second_line")
    fallback_stop = F.when(
        second_line != first_line, F.struct(second_line.alias(LINE_ID_COL), "second")
    ).when(F.col("latest")[LINE_ID_COL] != first_line, F.col("latest"))
    return (
        lines_per_second.withColumn("day", F.explode(overlapping_days))
        .withColumn(
            "latest",
            F.lag(F.struct(first_line.alias(LINE_ID_COL), "second")).over(day_window),
        )
        .withColumn("runner_up", fallback_stop)
        .withColumn("other", F.expr("lag(runner_up) IGNORE NULLS").over(day_window))
        .filter(F.col("day") == stop_day)
        .select("hall", "second", "latest", "other")
        .filter(F.col("second") - F.col("latest.second") <= within_seconds)
    )


def find_cascade_roots(
    events: DataFrame, within_seconds: int = CO_STOP_WINDOW_SECONDS
) -> DataFrame:
    """Trace each stop back to the root stop of its cascade.

    A stop's parent is the latest stop on another line in the same hall, 1 to ``within_seconds``
    seconds earlier. Ties are broken by lowest line id. ``depth`` is the number of hops to the root.
    """
    stops = _stops(events)
    latest_stop = F.col("latest")
    fallback_stop = F.col("other")
    nearest_stop = F.when(
        latest_stop[LINE_ID_COL] != F.col(LINE_ID_COL), latest_stop
    ).otherwise(fallback_stop)
    parent = F.when(
        F.col("second") - nearest_stop["second"] <= within_seconds, nearest_stop
    )
    candidates = _find_parent_candidates(stops, within_seconds)
    forest = salted_left_join(
        stops, candidates, "hall", "second", salt=hash_salt(LINE_ID_COL)
    ).select(F.struct(LINE_ID_COL, "second").alias("node"), parent.alias("parent"))
    return find_roots(forest).select(
        F.col("node")[LINE_ID_COL].alias(LINE_ID_COL),
        from_epoch_seconds("node.second").alias("stop_time"),
        F.col("root")[LINE_ID_COL].alias("root_line_id"),
        from_epoch_seconds("root.second").alias("root_time"),
        "depth",
    )


def summarize_cascades_by_root_line(cascade_roots: DataFrame) -> DataFrame:
    """Count cascades and downstream stops per root line from ``find_cascade_roots`` output."""
    cascades = (
        cascade_roots.filter(F.col("depth") > 0)
        .groupBy("root_line_id", "root_time")
        .agg(F.count("*").alias("stops"))
    )
    return cascades.groupBy(F.col("root_line_id").alias(LINE_ID_COL)).agg(
        F.count("*").alias("cascades"),
        F.sum("stops").alias("following_stops"),
        F.max("stops").alias("most_following_stops"),
    )
