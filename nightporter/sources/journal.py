"""Persist job state between invocations."""

import json
from bisect import bisect_left

from nightporter.sources.folders import Folder


class Journal:
    """An append-only log of small, numbered JSON files. The latest entry is the current state.

    Uses optimistic concurrency control: the length is read when the journal is opened, and if
    another job has appended since, adding an entry fails instead of overwriting that job's entry.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder
        upper_bound = 1
        while self._exists(upper_bound):
            upper_bound *= 2
        self.length = bisect_left(
            range(upper_bound), True, key=lambda i: not self._exists(i)
        )

    def _exists(self, index: int) -> bool:
        return self._folder.has(f"{index}.json")

    def last(self) -> dict:
        """Return the latest entry, or an empty dict if there is none."""
        return (
            json.loads(self._folder.read_text(f"{self.length - 1}.json"))
            if self.length
            else {}
        )

    def add(self, **entry) -> None:
        """Append an entry, serializing non-JSON values such as datetimes as strings."""
        self._folder.write_text(f"{self.length}.json", json.dumps(entry, default=str))
        self.length += 1
