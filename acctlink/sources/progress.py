"""Which steps of a job under an output folder are complete, and for which input."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlink.session import path_exists


def fingerprint(rows: DataFrame, settings: object) -> str:
    """A text that differs for other rows or settings; row order does not count."""
    found = rows.agg(F.count(F.lit(1)).alias("n"),
                     F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)")).alias("h")).first()
    return f"{found['n']} {found['h']} {settings!r}"


class Progress:
    """Completed steps of one run of a job in the folder ``out``.

    A run that resumes takes over the steps of the last run in that folder only
    if that had the same rows and settings. Any other run starts a new list, so
    tables that an earlier run left behind never count as its own.
    """

    def __init__(self, rows: DataFrame, settings: object, out: str, job: str, resume: bool):
        self.spark = rows.sparkSession
        self.folder = f"{out}/_progress/{job}"
        key, last = fingerprint(rows, settings), f"{self.folder}/last_run"
        if resume and path_exists(self.spark, f"{last}/_SUCCESS"):
            before = self.spark.read.parquet(last).first()
            if before["input"] == key:
                self.run = before["run"]
                return
        self.run = uuid.uuid4().hex
        started = self.spark.createDataFrame([(key, self.run)], "input string, run string")
        started.coalesce(1).write.mode("overwrite").parquet(last)

    def _mark(self, step: str) -> str:
        return f"{self.folder}/{self.run}/{step}"

    def is_done(self, step: str) -> bool:
        return path_exists(self.spark, f"{self._mark(step)}/_SUCCESS")

    def done(self, step: str) -> None:
        self.spark.range(1).coalesce(1).write.mode("overwrite").parquet(self._mark(step))
