"""Write-ahead journal of warehouse changes, used for crash recovery and load rollback.

Each change has a numbered folder. Its rows are staged there first, then ``plan.json`` records how
to apply them, and a ``done`` marker records completion. A folder without a plan belongs to a job
that stopped before modifying the fact table, and is ignored.
"""

import json
from dataclasses import dataclass

from linestate.sources.folders import Folder, OwnFolder

_PLAN, _DONE = "plan.json", "done"


@dataclass(frozen=True)
class JournalEntry:
    """A single journaled change to the fact table.

    Attributes:
        highest_key: The highest event key assigned before this change, or None if unknown.
        partitions: The partitions to overwrite, or None for an append.
        appended: The number of facts appended, with sequential keys after ``highest_key``.
        is_load: Whether this is a feed load, which also records the lines it added.
        is_undo: Whether this rolls back the previous load and also overwrites the line dimension.
    """

    folder: Folder
    highest_key: int | None
    partitions: list[int] | None = None
    appended: int = 0
    is_load: bool = False
    is_undo: bool = False

    @property
    def keys(self) -> range:
        first_key = (self.highest_key or 0) + 1
        return range(first_key, first_key + self.appended)

    def begin(self) -> None:
        plan = {name: value for name, value in vars(self).items() if name != "folder"}
        self.folder.write_note(_PLAN, json.dumps(plan))

    def finish(self, partition_versions: dict[int, str]) -> None:
        self.folder.write_note(_DONE, json.dumps(list(partition_versions.items())))

    def is_finished(self) -> bool:
        return (self.folder / _DONE).exists()

    def partition_versions(self) -> dict[int, str]:
        """Return the fact table's partition versions after this change; empty if unfinished."""
        return dict(json.loads(self.folder.read_note(_DONE) or "[]"))


class Journal:
    """The log of changes to a warehouse's fact table, in the order they were started."""

    def __init__(self, folder: Folder):
        self._folder = folder

    def next_folder(self) -> OwnFolder:
        sequence_number = max(self._folder.numbered_children(), default=0) + 1
        return OwnFolder.make(self._folder, str(sequence_number))

    def last_entry(self) -> JournalEntry | None:
        """Return the most recently started entry. All earlier entries are finished."""
        for sequence_number in self._folder.numbered_children():
            if plan := (self._folder / sequence_number).read_note(_PLAN):
                return JournalEntry(
                    self._folder / sequence_number, *json.loads(plan).values()
                )
        return None

    def start_over(self) -> None:
        """Abandon any unfinished change and reset key tracking."""
        entry = JournalEntry(self.next_folder(), highest_key=None)
        entry.finish({})
        entry.begin()
