"""Fault injection helpers that make a job fail at a chosen point."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from swapmill.store import Table
from swapmill.store.files import FileSystem
from swapmill.store.versions import StagedVersion


@contextmanager
def failing_write(table_name: str, after: int = 0) -> Iterator[None]:
    """Inject a failure between staging and publishing a table's files, and expect the block to raise.

    The first ``after`` writes to the table still succeed.
    """
    original_publish = Table._publish
    attempts = count()

    def publish_or_fail(table: Table, staged: StagedVersion, *args: object) -> None:
        has_files = FileSystem(table.spark, staged.path).exists(staged.path)
        if has_files and table.spec.name == table_name and next(attempts) == after:
            raise OSError("stopped by the test")
        original_publish(table, staged, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="by the test"
    ):
        patch.setattr(Table, "_publish", publish_or_fail)
        yield
