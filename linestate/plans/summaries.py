"""Small summary tables that let incremental jobs avoid scanning historical facts."""

from pyspark.sql import DataFrame

from linestate.operators.timeline import latest_events
from linestate.plans.warehouse import Warehouse
from linestate.schema import LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL
from linestate.sources.snapshots import SnapshotTable


class FactSummary:
    """A summary of the facts, stored with the versions of its source partitions.

    Other jobs need not maintain it. Their writes change the partition versions, so a summary can
    become stale, but this is always detectable.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._table = SnapshotTable(
            warehouse.spark, (warehouse.folder / "_summaries" / name).path
        )

    def versions(self) -> dict[int, str]:
        """Return the source partition versions, or an empty dict if no summary is stored."""
        return dict(self._table.remark() or [])

    def read(self) -> DataFrame:
        return self._table.read()

    def publish(self, df: DataFrame, versions: dict[int, str]) -> None:
        self._table.publish(df, remark=list(versions.items()))


def find_changed_partitions(
    old_versions: dict[int, str], new_versions: dict[int, str]
) -> list[int]:
    return sorted(
        {partition for partition, _ in old_versions.items() ^ new_versions.items()}
    )


def get_latest_stored_events(warehouse: Warehouse) -> DataFrame:
    """Return the latest event per line, reading only the partitions changed since the last call.

    Falls back to a full scan only if one of those events was deleted, for example by a rollback.
    """
    summary = FactSummary(warehouse, "latest_events")
    summary_versions = summary.versions()
    current_versions = warehouse.partition_versions()
    if summary_versions and summary_versions == current_versions:
        return summary.read()
    changed_partitions = find_changed_partitions(summary_versions, current_versions)
    events = warehouse.facts(changed_partitions).select(
        LINE_ID_COL, STATUS_ID_COL, EVENT_TIME_COL
    )
    if summary_versions:
        is_stale = warehouse.partitioning.number(EVENT_TIME_COL).isin(
            changed_partitions
        )
        deleted_events = (
            summary.read()
            .filter(is_stale)
            .join(events, [LINE_ID_COL, EVENT_TIME_COL], "left_anti")
        )
        unchanged_events = summary.read().filter(~is_stale)
        events = (
            events.unionByName(unchanged_events)
            if deleted_events.isEmpty()
            else warehouse.facts()
        )
    summary.publish(latest_events(events), current_versions)
    return summary.read()
