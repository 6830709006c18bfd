"""Temporary warehouses that let a query load and correct data without modifying its input.

They are written once to scratch space and then discarded, so they are partitioned by month to
reduce the file count, unless a query requests daily partitions.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestate.plans.warehouse import BY_MONTH, Partitioning, Warehouse
from linestate.schema import LINE_TABLE
from linestate.sources.scratch import create_scratch_folder
from linestate.sources.tables import read_facts, read_lines

LAST_DELIVERY_OF_FIRST_LOAD = 3

_scoped_warehouses: ContextVar[list[Warehouse] | None] = ContextVar(
    "named_in_scope", default=None
)


@contextmanager
def catalog_scope() -> Iterator[None]:
    """Drop the warehouses allocated in this context from the catalog on exit.

    Their files stay in scratch space, so DataFrames that were read from them remain usable.
    """
    warehouses: list[Warehouse] = []
    token = _scoped_warehouses.set(warehouses)
    try:
        yield
    finally:
        _scoped_warehouses.reset(token)
        for warehouse in warehouses:
            warehouse.spark.sql(f"DROP DATABASE IF EXISTS {warehouse.database} CASCADE")


def allocate_warehouse(
    spark: SparkSession, partitioning: Partitioning = BY_MONTH
) -> Warehouse:
    """Return an uninitialized warehouse with a unique database name and location."""
    location = create_scratch_folder(spark, "warehouse")
    warehouse = Warehouse(spark, f"floor_{uuid.uuid4().hex}", location, partitioning)
    if (warehouses := _scoped_warehouses.get()) is not None:
        warehouses.append(warehouse)
    return warehouse


def create_empty_warehouse(
    spark: SparkSession, partitioning: Partitioning = BY_MONTH
) -> Warehouse:
    """Create a new warehouse and its four tables."""
    warehouse = allocate_warehouse(spark, partitioning)
    warehouse.set_up(define_views=False)
    return warehouse


def copy_stored_tables(warehouse: Warehouse, sf_dir: str) -> None:
    """Append the line and fact tables in ``sf_dir`` to a warehouse, preserving their keys."""
    warehouse.append(LINE_TABLE, read_lines(warehouse.spark, sf_dir))
    warehouse.append_facts(read_facts(warehouse.spark, sf_dir))


def create_populated_warehouse(
    spark: SparkSession, sf_dir: str, partitioning: Partitioning = BY_MONTH
) -> Warehouse:
    """Create a warehouse with a copy of the line and fact tables in ``sf_dir``."""
    warehouse = create_empty_warehouse(spark, partitioning)
    copy_stored_tables(warehouse, sf_dir)
    return warehouse


def split_feed_into_two_loads(
    feed: DataFrame, cutoff_delivery_no: int = LAST_DELIVERY_OF_FIRST_LOAD
) -> tuple[DataFrame, DataFrame]:
    """Split the feed into deliveries up to and including the cutoff, and those after it."""
    is_first_load = F.col("delivery_no") <= cutoff_delivery_no
    return feed.filter(is_first_load), feed.filter(~is_first_load)
