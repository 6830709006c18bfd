"""Hadoop FileSystem helpers for the few operations that are not table I/O."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path or URI, resolved through the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: object) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def absolute(self) -> "Folder":
        """Return this folder qualified with the default file system and working directory."""
        return Folder(
            self.spark, self._file_system.makeQualified(self._location).toString()
        )

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def create(self) -> None:
        self._file_system.mkdirs(self._location)

    def children(self) -> list[str]:
        """Return the entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._location)
        ]

    def numbered_children(self) -> list[int]:
        """Return the numeric entry names as integers, in descending order."""
        return sorted(
            (int(name) for name in self.children() if name.isdigit()), reverse=True
        )

    def require_replaceable(self) -> None:
        """Raise ``FileExistsError`` if the folder contains anything other than Spark output."""
        for name in self.children():
            if not name.lstrip(".").startswith(("part-", "_SUCCESS", "_temporary")):
                raise FileExistsError(
                    f"will not replace {self.path}, which holds {name}"
                )

    def move_to(self, target: "Folder") -> None:
        if not self._file_system.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    def append_files(self, files: Sequence["Folder"]) -> None:
        """Move files onto the end of this file without copying. Needs ``concat`` support (HDFS)."""
        paths = self.spark.sparkContext._gateway.new_array(
            self.spark._jvm.org.apache.hadoop.fs.Path, len(files)
        )
        paths[:] = [file._location for file in files]
        self._file_system.concat(self._location, paths)

    def read_note(self, name: str) -> str | None:
        """Read a small text file in this folder, or return None if it does not exist."""
        file = self / name
        if not file.exists():
            return None
        stream = self._file_system.open(file._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, name: str, content: str | bytes) -> None:
        """Atomically write a small file to this folder by renaming a temporary file."""
        temp_file = self / f"_{name}.draft"
        stream = self._file_system.create(temp_file._location)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_file.move_to(self / name)


class OwnFolder(Folder):
    """A folder that was created by this run and is therefore safe to delete."""

    @classmethod
    def make(cls, parent: Folder, name: str) -> "OwnFolder":
        folder = cls(parent.spark, (parent / name).path)
        if folder.exists():
            raise FileExistsError(folder.path)
        folder.create()
        return folder

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
