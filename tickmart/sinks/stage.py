"""Materialising intermediate results as tables in the shared folder.

Used where a job reads data it is about to overwrite (upserts into date
partitions) or reuses a batch several times.  The result is written once as
Parquet under ``spark.checkpoint.dir`` and read back, which cuts the lineage:
a lost executor re-reads the stored copy instead of recomputing from inputs
that may have changed meanwhile.  (``DataFrame.checkpoint`` would compute the
input twice, once to count it and once to save it.)
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickmart.session import run_folder


_opened: ContextVar[list[StagedTables] | None] = ContextVar("opened", default=None)


@contextmanager
def staged_until_done() -> Iterator[None]:
    """Remove, at the end, all that is staged within.

    Operators return results that are yet to be computed from what they staged,
    so only who uses such a result up can tell when these tables may go.
    """
    opened: list[StagedTables] = []
    token = _opened.set(opened)
    try:
        yield
    finally:
        _opened.reset(token)
        for staged in opened:
            staged.drop_all()


class StagedTables:
    """The intermediate tables of one job run, each removed once it is used up.

    Only folders that this object wrote are ever removed.
    """

    def __init__(self, spark: SparkSession, job: str):
        self._spark = spark
        self._folder = run_folder(spark, job)
        self._paths: dict[str, str] = {}
        if (opened := _opened.get()) is not None:
            opened.append(self)

    def put(self, df: DataFrame, label: str) -> DataFrame:
        """Write ``df`` as table ``label`` and return the stored copy.

        Putting a label again keeps the older copy until :meth:`drop`, so the
        new version may be computed from it.
        """
        path = self.folder(label)
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def folder(self, label: str) -> str:
        """A new folder for files that are written by other means and go with ``label``."""
        path = f"{self._folder}/{label}-{uuid.uuid4().hex[:8]}"
        self._paths[path] = label
        return path

    def drop(self, *labels: str, keep_newest: bool = False) -> None:
        """Remove the stored copies of ``labels``, or all but the newest of each."""
        jvm = self._spark.sparkContext._jvm
        conf = self._spark.sparkContext._jsc.hadoopConfiguration()
        for label in labels:
            paths = [p for p, name in self._paths.items() if name == label]
            for path in paths[:-1] if keep_newest else paths:
                target = jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(conf).delete(target, True)
                del self._paths[path]

    def drop_all(self) -> None:
        self.drop(*set(self._paths.values()))
