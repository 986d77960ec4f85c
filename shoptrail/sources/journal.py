"""A write-ahead log that tracks started and completed writes to a table."""

import json

from pyspark.sql import SparkSession

from shoptrail.sources.files import Folder


class Journal:
    """A directory of numbered JSON entries, each with a marker file once its write completes."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def begin(self, operation: str, metadata: dict) -> str:
        """Log a write before it starts and return the entry name."""
        entry = f"{len(self._entries('begun')) + 1:08d}-{operation}"
        self._folder.write_line(f"{entry}.begun", json.dumps(metadata))
        return entry

    def finish(self, entry: str) -> None:
        """Mark a write as completed and verified."""
        self._folder.write_line(f"{entry}.finished", "")

    def unfinished(self) -> dict[str, dict]:
        """Return the metadata of interrupted writes by entry name, oldest first."""
        finished = set(self._entries("finished"))
        return {
            entry: self._note(entry)
            for entry in self._entries("begun")
            if entry not in finished
        }

    def history(self) -> list[tuple[str, dict]]:
        """Return the operation and metadata of every write, oldest first."""
        return [
            (entry.partition("-")[2], self._note(entry))
            for entry in self._entries("begun")
        ]

    def _entries(self, state: str) -> list[str]:
        parts = (name.rpartition(".") for name in self._folder.names())
        return [entry for entry, _, suffix in parts if suffix == state]

    def _note(self, entry: str) -> dict:
        return json.loads(self._folder.first_line(f"{entry}.begun"))
