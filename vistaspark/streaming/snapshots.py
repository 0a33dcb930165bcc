"""Tables replaced whole by each micro-batch, safe to replay.

``foreachBatch`` steps that merge into a table write the merged result to a
folder named by the batch id, then mark it complete. Readers take the newest
complete folder. A batch replayed after a failure rewrites its own folder
with the same content, and a half-written folder is never read; older
folders stay until ``prune`` removes them.
"""

from __future__ import annotations

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from vistaspark.sources.image_files import filesystem

DONE_MARKER = "_SUCCESS"


class SnapshotTable:
    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _batches(self) -> list[int]:
        fs, path = filesystem(self.root)
        try:
            infos = fs.get_file_info(pafs.FileSelector(path, allow_not_found=True))
        except FileNotFoundError:
            return []
        done = []
        for info in infos:
            name = info.base_name
            if info.type == pafs.FileType.Directory and name.startswith("batch="):
                marker = fs.get_file_info(f"{info.path}/{DONE_MARKER}")
                if marker.type == pafs.FileType.File:
                    done.append(int(name.split("=", 1)[1]))
        return sorted(done)

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        batches = [b for b in self._batches() if before is None or b < before]
        if not batches:
            return None
        return spark.read.parquet(f"{self.root}/batch={batches[-1]}")

    def next_batch_id(self) -> int:
        """One past the newest complete snapshot (0 for an empty table)."""
        done = self._batches()
        return done[-1] + 1 if done else 0

    def commit(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the snapshot of ``batch_id`` (Spark writes the marker last)."""
        df.write.mode("overwrite").parquet(f"{self.root}/batch={int(batch_id)}")

    def prune(self, keep: int = 2) -> None:
        fs, path = filesystem(self.root)
        for b in self._batches()[:-keep]:
            fs.delete_dir(f"{path}/batch={b}")
