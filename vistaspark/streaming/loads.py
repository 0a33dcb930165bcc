"""Tables that grow load by load, safe to repeat and shared by any number of writers.

A load is one batch of a job or stream, named by its writer and number. It gets a folder of
its own and never touches those of others: what several loads say about one key is combined when
the table is read. A load that is repeated after a failure counts once, and a half-written one
is never read.
"""

from __future__ import annotations

import hashlib
import uuid

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from vistaspark.sources.image_files import filesystem, read_file, write_file

DONE = "_SUCCESS"


def writer_of(checkpoint: str) -> str:
    """The name under which the stream with this checkpoint folder writes."""
    return "stream-" + hashlib.sha1(checkpoint.encode()).hexdigest()[:12]


class LoadedTable:
    """Loads below one folder. ``schema`` is a DDL string; rows also have ``load``, the name of their load."""

    def __init__(self, root: str, schema: str, partition_by: tuple[str, ...] = ()):
        self.root, self.schema, self.partition_by = root.rstrip("/"), schema, partition_by

    def _folders(self) -> list[str]:
        """The complete loads that no merged load covers, one folder for each."""
        store, path = filesystem(self.root)
        found = store.get_file_info(pafs.FileSelector(path, allow_not_found=True))
        names = sorted(i.base_name for i in found if i.type == pafs.FileType.Directory and i.base_name.startswith("load="))
        marks = store.get_file_info([f"{path}/{name}/{DONE}" for name in names]) if names else []
        done = {name.rsplit(".", 1)[0]: name for name, mark in zip(names, marks, strict=True) if mark.type == pafs.FileType.File}
        lists = [i.base_name for i in found if i.base_name.startswith("covered-by-")]
        covered = {old for name in lists for old in read_file(f"{self.root}/{name}").decode().split()}
        return [name for name in done.values() if name not in covered]

    def has(self, writer: str, number: int) -> bool:
        store, path = filesystem(self.root)
        found = store.get_file_info(pafs.FileSelector(path, allow_not_found=True))
        tries = [f"{path}/{i.base_name}/{DONE}" for i in found if i.base_name.startswith(f"load={writer}.{number}.")]
        return any(mark.type == pafs.FileType.File for mark in store.get_file_info(tries)) if tries else False

    def add(self, rows: DataFrame, writer: str | None = None, number: int = 0) -> str | None:
        """Store rows as a load, unless it is there already. A job that names no writer always adds one."""
        writer = writer or f"job-{uuid.uuid4().hex[:12]}"
        if self.has(writer, number):
            return None
        name = f"load={writer}.{number}.{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(*self.partition_by).parquet(f"{self.root}/{name}")
        return name

    def rows(self, spark: SparkSession) -> DataFrame:
        """The rows of all complete loads."""
        folders = [f"{self.root}/{name}" for name in self._folders()]
        schema = f"{self.schema}, load string"
        if not folders:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", self.root).parquet(*folders)

    def merge_loads(self, spark: SparkSession, combine) -> None:
        """Replace the loads so far by one with their combined rows, so that reading stays fast.

        ``combine`` must give the same result for any mixture of merged and single loads. Old folders
        stay; they are no longer read and may be removed once no reader uses them.
        """
        old = self._folders()
        if len(old) > 1:
            name = self.add(combine(self.rows(spark)).drop("load"), "merged", len(old))
            if name:
                write_file(f"{self.root}/covered-by-{name.split('=', 1)[1]}", "\n".join(old).encode())
