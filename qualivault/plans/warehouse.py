"""Warehouse folder layout, append-only loads, versioned replacement and the run log.

``<root>/<LAYER>/<TABLE>/`` holds one table.  Append-only tables (vault
objects, logs) receive each load as its own ``LOAD_ID=<id>`` folder, written
by one Spark job and committed at job end, so a load that dies leaves nothing
readable behind and a rerun can simply load again.  Replaced tables (feature
and gold layers) are written to a new ``v=<version>`` folder; readers take the
newest committed version, so replacement is atomic for them and no path is
ever read and overwritten by one job.  A version folder that ends in ``-more``
adds its rows to the version before it.

Tables that belong together are written by one ``Change``: their folders carry its
id, and readers see none of them before the change is complete.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qualivault.sources import fs

RUN_LOG_SCHEMA = ("RUN_ID string, STEP_NO int, LAYER string, STATUS string, ROWS_PROCESSED bigint, "
                  "ERROR_MESSAGE string, STARTED_AT timestamp_ntz")

MORE, TOGETHER = "-more", "-together"

# Folders written by this process: the only ones that it may delete.
_OWN: set[str] = set()


def utc_now() -> datetime:
    """Current UTC time without zone (the warehouse's timestamp convention)."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def new_id() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._last_log_time: datetime | None = None

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    # ---------------------------------------------------------------- append-only
    def append(self, layer: str, name: str, df: DataFrame, load_id: str | None = None) -> int:
        """Append ``df`` as one load; returns the rows written."""
        load_id = load_id or new_id()
        return self._write(f"{self.path(layer, name)}/LOAD_ID={load_id}", df)

    def _write(self, target: str, df: DataFrame, key: str | None = None) -> int:
        """Write a folder, in the order of ``key`` if given, so that a lookup by it reads one file; rows written."""
        _OWN.add(target)
        if key is None:
            df.write.mode("errorifexists").parquet(target)
        else:
            kept = df.persist()  # ranges are found in a first pass over the rows
            kept.repartitionByRange(key).sortWithinPartitions(key).write.mode("errorifexists").parquet(target)
            kept.unpersist()
        return self.spark.read.parquet(target).count()

    def _complete(self, folder: str) -> bool:
        """Whether a folder was written to its end, and so was the change that it is part of."""
        if not fs.exists(self.spark, f"{folder}/_SUCCESS"):
            return False
        change, together, _ = folder.rsplit("=", 1)[1].partition(TOGETHER)
        return not together or fs.exists(self.spark, f"{self.root}/APP/CHANGES/{change}")

    def loads(self, layer: str, name: str) -> list[str]:
        """Ids of a table's committed loads, oldest first."""
        base = self.path(layer, name)
        return [c.removeprefix("LOAD_ID=") for c in fs.list_children(self.spark, base)
                if c.startswith("LOAD_ID=") and self._complete(f"{base}/{c}")]

    def read_appended(self, layer: str, name: str, with_load_id: bool = False) -> DataFrame | None:
        """All committed loads of an append-only table (None if never loaded)."""
        base = self.path(layer, name)
        loads = self.loads(layer, name)
        if not loads:
            return None
        paths = [f"{base}/LOAD_ID={load}" for load in loads]
        df = self.spark.read.option("basePath", base).parquet(*paths)
        return df if with_load_id else df.drop("LOAD_ID")

    # ---------------------------------------------------------------- replaced
    def replace(self, layer: str, name: str, df: DataFrame, key: str | None = None) -> int:
        """Write a new version of a table; returns its row count."""
        return self._write(self.next_version(layer, name), df, key)

    @contextmanager
    def change(self) -> Iterator[Change]:
        """Write several tables that readers see all at once, or not at all if the block fails."""
        new = Change(self)
        yield new
        fs.touch(self.spark, f"{self.root}/APP/CHANGES/{new.id}")

    def current_version(self, layer: str, name: str) -> list[str]:
        """Folders of the newest version: its own, then those that add to it."""
        base, parts = self.path(layer, name), []
        for child in fs.list_children(self.spark, base):  # sorted by time
            if child.startswith("v=") and self._complete(f"{base}/{child}"):
                parts = [*(parts if child.endswith(MORE) else []), f"{base}/{child}"]
        return parts

    def next_version(self, layer: str, name: str, more: bool = False) -> str:
        """Folder for a new version, or for ``more`` rows of the newest one."""
        return self._own(f"{self.path(layer, name)}/v={new_id()}{MORE if more else ''}")

    def _own(self, folder: str) -> str:
        _OWN.add(folder)
        return folder

    def remove_replaced(self, layer: str, name: str, keep_hours: float = 0) -> None:
        """Delete a table's folders that newer ones replaced more than ``keep_hours`` ago.

        So are folders that a stopped job left behind before the current version was
        written.  Only folders that this process wrote are deleted.
        """
        base, current = self.path(layer, name), self.current_version(layer, name)
        if not current:
            return
        since = written_at(current[0])
        if time.time() - since < keep_hours * 3600:
            return
        for child in fs.list_children(self.spark, base):
            folder = f"{base}/{child}"
            if child.startswith("v=") and folder not in current and written_at(folder) < since and folder in _OWN:
                fs.delete(self.spark, folder)
                _OWN.discard(folder)

    def read(self, layer: str, name: str) -> DataFrame | None:
        paths = self.current_version(layer, name)
        return self.spark.read.parquet(*paths) if paths else None

    def count(self, layer: str, name: str, appended: bool) -> int:
        df = self.read_appended(layer, name) if appended else self.read(layer, name)
        return 0 if df is None else df.count()

    # ---------------------------------------------------------------- run log
    def log(self, run_id: str, step_no: int, layer: str, status: str,
            rows: int | None = None, error: str | None = None) -> datetime:
        """Append one run-log row; its STARTED_AT is distinct from every earlier row's."""
        now = utc_now()
        if self._last_log_time is not None and now <= self._last_log_time:
            now = self._last_log_time + timedelta(microseconds=1)
        self._last_log_time = now
        row = self.spark.createDataFrame(
            [(run_id, step_no, layer, status, rows, error, now)], RUN_LOG_SCHEMA)
        self.append("APP", "RUN_LOG", row.coalesce(1))
        return now

    def run_log(self) -> DataFrame:
        df = self.read_appended("APP", "RUN_LOG")
        if df is None:
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        return df.select(*[F.col(c.split(" ")[0]) for c in RUN_LOG_SCHEMA.split(", ")])


def part_id(folder: str) -> str:
    """What tells a version folder from all others, without its marks."""
    return folder.rsplit("v=", 1)[1].removesuffix(MORE).removesuffix(TOGETHER)


def written_at(folder: str) -> float:
    """When the writing of a version folder began, in seconds."""
    return int(folder.rsplit("v=", 1)[1].split("-")[0]) / 1000


class Change:
    """New contents of several tables, read by others only once the change is complete."""

    def __init__(self, wh: Warehouse):
        self.wh, self.id = wh, new_id()
        self._paths: dict[tuple[str, str], str] = {}

    def folder(self, layer: str, name: str, more: bool = False) -> str:
        """Folder for a table's new version, or for ``more`` rows of its newest one."""
        return self.wh._own(f"{self.wh.path(layer, name)}/v={self.id}{TOGETHER}{MORE if more else ''}")

    def replace(self, layer: str, name: str, df: DataFrame, key: str | None = None) -> int:
        self._paths[layer, name] = self.folder(layer, name)
        return self.wh._write(self._paths[layer, name], df, key)

    def append(self, layer: str, name: str, df: DataFrame) -> int:
        return self.wh.append(layer, name, df, self.id + TOGETHER)

    def read(self, layer: str, name: str) -> DataFrame:
        """A table that this change has written."""
        return self.wh.spark.read.parquet(self._paths[layer, name])
