"""Follow growing text files as a stream, resuming at stored byte offsets.

A Python streaming data source: every micro-batch covers, per file, the bytes
between the last committed offset and the last complete line (ending in a line
break) present now.  Offsets are a JSON map ``{file: byte}`` kept in the query's
checkpoint, so a stopped or failed query resumes after the last committed batch
without losing or repeating a line.  Each file's new range is read by its own
task.  Rows are (file, line_no, line); blank lines (empty or white space only)
are skipped but still counted in line numbers.

The driver only lists files and looks at their last few kilobytes to find the
final line break; the lines themselves are read by the tasks.
"""

from __future__ import annotations

import os
from typing import Iterator

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from sluiceway.session import ship_package

TAIL_FORMAT = "tail_files"
_PROBE = 64 * 1024


def _files(root: str) -> list[str]:
    out = []
    for base, _, names in os.walk(root):
        for n in names:
            if not n.startswith("."):
                out.append(os.path.relpath(os.path.join(base, n), root))
    return sorted(out)


def _complete_end(path: str, size: int, start: int) -> int:
    """Byte position just after the last line break at or after ``start`` (``start`` if none)."""
    pos = size
    with open(path, "rb") as f:
        while pos > start:
            lo = max(start, pos - _PROBE)
            f.seek(lo)
            chunk = f.read(pos - lo)
            idx = chunk.rfind(b"\n")
            if idx >= 0:
                return lo + idx + 1
            pos = lo
    return start


# New bytes are packed into tasks of about this size; a larger file range gets
# a task of its own.
TASK_BYTES = 32 << 20


class FileRanges(InputPartition):
    """Byte ranges (file, start, end) read by one task."""

    def __init__(self, root: str, ranges: list[tuple[str, int, int]]):
        self.root, self.ranges = root, ranges


class TailFilesReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.root = options["path"]

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        latest = {}
        for rel in _files(self.root):
            full = os.path.join(self.root, rel)
            latest[rel] = _complete_end(full, os.path.getsize(full), 0)
        return latest

    def partitions(self, start: dict, end: dict) -> list[FileRanges]:
        ranges = [(f, int(start.get(f, 0)), int(e)) for f, e in sorted(end.items()) if int(e) > int(start.get(f, 0))]
        tasks, current, size = [], [], 0
        for r in ranges:
            if current and size + (r[2] - r[1]) > TASK_BYTES:
                tasks.append(FileRanges(self.root, current))
                current, size = [], 0
            current.append(r)
            size += r[2] - r[1]
        if current:
            tasks.append(FileRanges(self.root, current))
        return tasks

    def read(self, partition: FileRanges) -> Iterator[tuple]:
        for file, start, end in partition.ranges:
            yield from _read_range(os.path.join(partition.root, file), file, start, end)

    def commit(self, end: dict) -> None:
        return None


def _read_range(path: str, file: str, start: int, end: int) -> Iterator[tuple]:
    """Complete lines of one file between two byte offsets, numbered from the file start."""
    with open(path, "rb") as f:
        # Line numbers continue from the line breaks before this range.
        line_no = 0
        remaining = start
        while remaining > 0:
            block = f.read(min(remaining, 1 << 20))
            if not block:
                break
            line_no += block.count(b"\n")
            remaining -= len(block)
        f.seek(start)
        data = f.read(end - start)
    for raw in data.split(b"\n")[:-1]:
        line_no += 1
        text = raw.decode("utf-8")
        if text.strip():
            yield (file, line_no, text)


class TailFilesSource(DataSource):
    """``spark.readStream.format("tail_files").option("path", root).load()``."""

    @classmethod
    def name(cls) -> str:
        return TAIL_FORMAT

    def schema(self) -> str:
        return "file string, line_no bigint, line string"

    def streamReader(self, schema) -> TailFilesReader:
        return TailFilesReader(self.options)


def tail_files(spark, root: str):
    """A streaming DataFrame of the complete, non-blank lines of every file below ``root``."""
    ship_package(spark)
    spark.dataSource.register(TailFilesSource)
    return spark.readStream.format(TAIL_FORMAT).option("path", root).load()
