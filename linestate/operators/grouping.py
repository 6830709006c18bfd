"""Aggregation and join helpers shared by several reports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_salt(column: Column | str, num_salts: int = 1024) -> Column:
    """Return a deterministic salt that, unlike a random one, is stable across task retries."""
    return F.pmod(F.xxhash64(column), F.lit(num_salts))


def salted_left_join(
    df: DataFrame, lookup: DataFrame, *join_keys: str, salt: Column
) -> DataFrame:
    """Left-join a skewed DataFrame to a lookup table with few rows per join key.

    Each lookup row is replicated once per ``salt`` value that occurs with its key. This spreads
    hot keys across many tasks with little replication for rare keys. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", salt)
    replicated = (
        salted.select(*join_keys, "_salt").distinct().join(lookup, list(join_keys))
    )
    return salted.join(replicated, [*join_keys, "_salt"], "left").drop("_salt")


def with_group_totals(
    df: DataFrame,
    group_key: str,
    totals: Mapping[str, Column],
    salt_by: str,
    having: str = "true",
) -> DataFrame:
    """Add group-level aggregates to each row, keeping the groups that satisfy ``having``.

    Unlike a window, this never shuffles a whole group into one task. Totals are partially
    aggregated before the shuffle, then joined back once per salt (up to 64) present in the group.
    ``df`` is read twice; rows with a null key are dropped.
    """
    salted = df.withColumn("_salt", hash_salt(salt_by, 64).cast("int"))
    group_totals = salted.groupBy(group_key).agg(
        *[agg_expr.alias(name) for name, agg_expr in totals.items()],
        F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts"),
    )
    salts = F.filter(
        F.lit(list(range(64))), lambda salt: F.bit_get("_salts", salt) == 1
    )
    replicated = group_totals.filter(having).select(
        group_key, *totals, F.explode(salts).alias("_salt")
    )
    return salted.join(replicated, [group_key, "_salt"]).drop("_salt")


def roll_up(
    df: DataFrame, levels: Mapping[str, Column], *measures: Column
) -> DataFrame:
    """Aggregate over the whole floor and each of ``levels``, ordered from coarsest to finest.

    ``group_level`` names the level and ``group_id`` the group; the floor's id is ``all``.
    """
    grouped = (
        df.withColumns(levels)
        .rollup(*levels)
        .agg(F.count("*").alias("_rows"), *measures)
    )
    finest_first = list(reversed(levels))
    level_labels = [F.when(F.col(name).isNotNull(), name) for name in finest_first]
    return grouped.filter(F.col("_rows") > 0).select(
        F.coalesce(*level_labels, F.lit("floor")).alias("group_level"),
        F.coalesce(*finest_first, F.lit("all")).alias("group_id"),
        *grouped.drop("_rows", *levels).columns,
    )
