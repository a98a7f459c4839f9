"""Publishing several tables together or not at all.

Every release writes its tables to a folder of its own.  Only when all are
complete does one more row in the list of releases name that folder, as a
single new file.  Readers go by the newest row, so all tables change at once,
and a run that fails before leaves them on the release they had.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerlight.session import join_path


class Releases:
    """The releases under ``root``.  One run publishes at a time; any number may read.

    Folders of older and failed releases stay, as someone may still read them.
    """

    def __init__(self, root: str):
        self.root, self.log = root, join_path(root, "releases")

    def _newest(self, spark: SparkSession) -> tuple[int, str, list[str]] | None:
        try:
            log = spark.read.schema("number long, folder string, tables array<string>").parquet(self.log)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        newest = log.orderBy("number", ascending=False).first()
        return tuple(newest) if newest else None

    def publish(self, spark: SparkSession, tables: dict[str, DataFrame]) -> None:
        """Write all of ``tables`` and then make them the ones that readers see, in place of all earlier ones."""
        folder = f"tables-{uuid.uuid4().hex}"
        for name, df in tables.items():
            df.write.parquet(join_path(self.root, folder, name))
        before = self._newest(spark)
        row = (before[0] + 1 if before else 1, folder, list(tables))
        spark.createDataFrame([row], "number long, folder string, tables array<string>").coalesce(1).write.mode("append").parquet(self.log)

    def read(self, spark: SparkSession) -> dict[str, DataFrame]:
        """All tables of the newest release.  They stay those of one run, even if another is published meanwhile."""
        newest = self._newest(spark)
        if newest is None:
            raise LookupError(f"nothing was published under {self.root}")
        return {name: spark.read.parquet(join_path(self.root, newest[1], name)) for name in newest[2]}
