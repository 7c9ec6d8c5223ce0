"""Fault injection for streams: crash after a write, before its progress is recorded."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from scoreflow.sources import files


@contextmanager
def crash_after_writing(path_part: str) -> Iterator[None]:
    """Inject a crash after adding a directory whose path contains ``path_part``, and expect the block to fail."""
    add_folder_once = files.add_folder_once

    def add_and_crash(spark, folder, write) -> bool:
        written = add_folder_once(spark, folder, write)
        if path_part in folder:
            raise OSError("staged crash")
        return written

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged crash"
    ):
        patch.setattr(files, "add_folder_once", add_and_crash)
        yield
