"""Commit log that tracks which data files make up a table or a model.

Data is always written to a new folder first, then published by a single commit record. Readers
therefore never see partial output from an interrupted job. Nothing is ever deleted.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from gaugeworks.hadoop import get_file_system, to_hadoop_path


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits first. Tables assume a single writer; retry the job."""


class CommitLog:
    """A folder of JSON commit records numbered from 1, on any file system Spark can access."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._files = get_file_system(spark, folder)

    def latest_number(self) -> int:
        """Return the latest commit number, or 0 if the log is empty.

        Assumes contiguous numbers, so a binary search can replace a directory listing.
        """
        low, high = 0, 1
        while self._exists(high):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._exists(mid) else (low, mid)
        return low

    def numbers(self) -> list[int]:
        """Return all commit numbers from a directory listing.

        Use this when writers assign their own numbers and may leave gaps.
        """
        folder = to_hadoop_path(self._spark, self._folder)
        entries = self._files.listStatus(folder) if self._files.exists(folder) else []
        file_names = [entry.getPath().getName() for entry in entries]
        return [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]

    def latest(self) -> tuple[int, dict | None]:
        """Return the latest commit number and its record, or ``(0, None)`` if the log is empty."""
        commit_number = self.latest_number()
        return commit_number, self.read(commit_number)

    def history(self) -> Iterator[dict]:
        """Iterate over all commit records, oldest first."""
        return map(self.read, range(1, self.latest_number() + 1))

    def read(self, commit_number: int) -> dict | None:
        """Return the record for ``commit_number``, or ``None`` if it does not exist."""
        if not self._exists(commit_number):
            return None
        with closing(self._files.open(self._record(commit_number))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def write(self, commit_number: int, record: dict) -> None:
        """Commit a record atomically by writing a temporary file and renaming it."""
        temp_path = to_hadoop_path(
            self._spark, f"{self._folder}/.{uuid.uuid4().hex}.pending"
        )
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(record, indent=1).encode())
        if self._exists(commit_number) or not self._files.rename(
            temp_path, self._record(commit_number)
        ):
            raise ConcurrentWriteError(
                f"Commit {commit_number} of {self._folder} is already taken"
            )

    def _exists(self, commit_number: int) -> bool:
        return self._files.exists(self._record(commit_number))

    def _record(self, commit_number: int) -> JavaObject:
        return to_hadoop_path(self._spark, f"{self._folder}/{commit_number:010d}.json")


def new_folder_name(commit_number: int) -> str:
    """Generate a unique data folder name for a commit, avoiding collisions with failed attempts."""
    return f"v{commit_number:06d}-{uuid.uuid4().hex[:12]}"
