"""A versioned Parquet table that stays readable during a full refresh."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linestate.sources.folders import Folder

_NUM_SLOTS = 3
_VERSION_FILE = "_version.json"


class SnapshotTable:
    """Versioned table snapshots, written round-robin to three subfolders.

    A version is committed once its metadata file is written, so an interrupted write leaves the
    previous version current, and a new version can be computed from the previous one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def _slot(self, version: int) -> Folder:
        return self._folder / f"slot-{version % _NUM_SLOTS}"

    def _notes(self) -> dict[int, dict]:
        raw_metadata = [
            self._slot(slot).read_note(_VERSION_FILE) for slot in range(_NUM_SLOTS)
        ]
        return {
            entry["version"]: entry
            for entry in map(json.loads, filter(None, raw_metadata))
        }

    def read(self, version: int | None = None) -> DataFrame:
        """Read one of the last three versions, defaulting to the latest."""
        metadata = self._notes()
        version = max(metadata, default=0) if version is None else version
        if version not in metadata:
            raise FileNotFoundError(f"{self._folder.path} holds no version {version}")
        schema = StructType.fromJson(metadata[version]["schema"])
        return self._folder.spark.read.schema(schema).parquet(self._slot(version).path)

    def remark(self) -> object:
        """Return the latest version's user metadata, or None if no version exists."""
        metadata = self._notes()
        return metadata[max(metadata)].get("remark") if metadata else None

    def publish(
        self, df: DataFrame, version: int | None = None, remark: object = None
    ) -> None:
        """Commit the next version. Streams pass their batch number to make replays idempotent."""
        version = max(self._notes(), default=-1) + 1 if version is None else version
        slot = self._slot(version)
        df.write.parquet(slot.path, mode="overwrite")
        metadata = {
            "version": version,
            "schema": df.schema.jsonValue(),
            "remark": remark,
        }
        slot.write_note(_VERSION_FILE, json.dumps(metadata))
