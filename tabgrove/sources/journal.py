"""A commit log of completed steps that lets a job resume after an interruption."""

import uuid
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tabgrove.sources import files


@dataclass(frozen=True)
class Journal:
    """An append-only log stored as sequentially numbered JSON files in a folder.

    A step writes its output under a unique name, then commits it by appending an entry that references it.
    Uncommitted output comes from an incomplete attempt and is never read. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str

    def new_name(self, prefix: str) -> str:
        """Generate a unique output name for one attempt at a step."""
        return f"{prefix}-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def append(self, **entry: object) -> None:
        entry_number = self._length()
        files.write_json(
            self.spark,
            self._entry_path(entry_number),
            {"number": entry_number, **entry},
        )

    def newest_first(self) -> Iterator[dict]:
        """Lazily yield entries from newest to oldest, each with its zero-based `number`."""
        for entry_number in reversed(range(self._length())):
            yield files.read_json(self.spark, self._entry_path(entry_number))

    def latest(self) -> dict | None:
        return next(self.newest_first(), None)

    def matching(self, **fields: object) -> list[dict]:
        """Return the entries that match the given field values, oldest first."""
        return [
            entry for entry in self.newest_first() if fields.items() <= entry.items()
        ][::-1]

    def _entry_path(self, entry_number: int) -> str:
        return self.path(f"_journal/{entry_number:010d}.json")

    def _length(self) -> int:
        """Return the first unused entry number.

        A streaming job's journal grows without bound, so this uses exponential search instead of listing files.
        """

        def is_unused(entry_number: int) -> bool:
            return not files.exists(self.spark, self._entry_path(entry_number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return bisect_left(range(upper_bound), True, upper_bound // 2, key=is_unused)
