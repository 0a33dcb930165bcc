"""The face index: each image's latest report, kept by batch jobs and streams alike."""

from __future__ import annotations

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaspark.operators import detections as det
from vistaspark.sources.image_files import filesystem, write_file
from vistaspark.streaming.loads import LoadedTable

SCHEMA = (
    "origin string, detection_id long, run_id long, camera string, detected_at timestamp, received_at timestamp, "
    "faces array<struct<x:int,y:int,width:int,height:int>>"
)
COLUMNS = [field.split()[0] for field in SCHEMA.split(", ")]


def latest_per_run(reports: DataFrame) -> DataFrame:
    """The latest report of each image and run."""
    return det.latest_per(reports, ["origin", "run_id"], ["camera", "faces"]).select(*COLUMNS)


class FaceIndex:
    """Reports merged load by load. Order, repeats and who wrote them leave no trace in the index.

    Each load keeps the latest report of every image and run that it holds, so a run can be withdrawn
    later: its images then show their latest report from other runs.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.reports = LoadedTable(self.root + "/reports", SCHEMA)

    def merge(self, reports: DataFrame, writer: str | None = None, number: int = 0) -> None:
        """Add a batch of reports. A stream passes its name and batch number, so that replays count once."""
        self.reports.add(latest_per_run(reports), writer, number)

    def withdraw(self, run_id: int) -> None:
        """Leave a run out of the index for good, whenever its reports arrive."""
        write_file(f"{self.root}/withdrawn/{int(run_id)}", b"")

    def withdrawn(self) -> list[int]:
        store, path = filesystem(f"{self.root}/withdrawn")
        return [int(i.base_name) for i in store.get_file_info(pafs.FileSelector(path, allow_not_found=True)) if i.base_name.isdigit()]

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per image: origin, detection_id, run_id, camera, detected_at and the merged faces."""
        rows = self.reports.rows(spark)
        if gone := self.withdrawn():
            rows = rows.where(F.col("run_id").isNull() | ~F.col("run_id").isin(gone))
        return det.merge_latest(rows)

    def tidy(self, spark: SparkSession) -> None:
        """Merge all loads into one."""
        self.reports.merge_loads(spark, latest_per_run)
