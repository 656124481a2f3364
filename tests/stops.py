"""Fault injection helpers that simulate a node failure partway through a job."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

_INTERRUPT_MESSAGE = "stopped for the test"


def count_writes(job: Callable[[], object]) -> int:
    """Call `job` and return the number of Parquet writes it made."""
    original_write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as spy:
        job()
    return spy.call_count


@contextmanager
def stopped_at_write(number: int, *, finished: bool) -> Iterator[None]:
    """Inject a failure at the `number`-th Parquet write (1-based) and assert that the block raises.

    If `finished` is true, the write completes but the job sees it fail. Otherwise, the write
    leaves a corrupt file behind.
    """
    original_write = DataFrameWriter.parquet
    attempted_paths = []

    def write_or_fail(writer: DataFrameWriter, path: str) -> None:
        attempted_paths.append(path)
        if finished or len(attempted_paths) < number:
            original_write(writer, path)
        else:
            Path(path).mkdir(parents=True, exist_ok=True)
            # Deliberately corrupt: reading this synthetic file would fail the test.
            (Path(path) / "part-00000-cut-off.parquet").write_bytes(b"PAR1")
        if len(attempted_paths) == number:
            raise RuntimeError(_INTERRUPT_MESSAGE)

    with patch.object(DataFrameWriter, "parquet", write_or_fail):
        with pytest.raises(Exception, match=_INTERRUPT_MESSAGE):
            yield


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the files so that reads fail, preserving their sizes and timestamps."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents

    def write_preserving_timestamps(path: Path, content: bytes) -> None:
        original_stat = path.stat()
        path.write_bytes(content)
        os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    for path, content in original_contents.items():
        # Deliberately corrupt the file by overwriting it with zero bytes.
        write_preserving_timestamps(path, bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            write_preserving_timestamps(path, content)
