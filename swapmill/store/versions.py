"""Atomic commits: write to a hidden staging directory, then rename it to the next version.

Committed versions are never overwritten or deleted. Readers keep a consistent snapshot, and a
failed job leaves no partial output visible. As with streaming checkpoints, this requires a file
system with atomic directory renames.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

from swapmill.store.files import FileSystem

VERSION_PREFIX = "version-"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits to the same path first."""


def version_name(number: int) -> str:
    return f"{VERSION_PREFIX}{number:08d}"


class VersionDirectory:
    """Tracks the numbered versions under ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.files = FileSystem(spark, location)
        self._known = 0

    def path(self, number: int) -> str:
        return f"{self.location}/{version_name(number)}"

    def latest(self) -> int:
        """Return the latest version number, or 0 if there are no versions."""
        if not self._known:
            names = self.files.names(self.location, VERSION_PREFIX)
            self._known = int(names[-1].removeprefix(VERSION_PREFIX)) if names else 0
        while self.files.exists(self.path(self._known + 1)):
            self._known += 1
        return self._known


class StagedVersion:
    """Context manager for an uncommitted version, which is discarded on exit unless published."""

    def __init__(self, versions: VersionDirectory, number: int):
        self._versions = versions
        self._name = f"_draft-{uuid.uuid4().hex}"
        self.number = number
        self.path = posixpath.join(posixpath.dirname(versions.location), self._name)

    def __enter__(self) -> StagedVersion:
        return self

    def __exit__(self, *error: object) -> None:
        self._versions.files.remove(self.path)

    def publish(self) -> str:
        """Commit the staged version and return its final path."""
        fs = self._versions.files
        target = self._versions.path(self.number)
        fs.make_folder(self._versions.location)
        renamed = not fs.exists(target) and fs.rename(self.path, target)
        # If the target was created concurrently, the rename nests the (still hidden) staging directory in it.
        if not renamed or fs.exists(f"{target}/{self._name}"):
            raise ConcurrentWriteError(f"another job published {target} first")
        return target
