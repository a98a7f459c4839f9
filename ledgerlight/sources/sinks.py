"""Publishing tables to a table store.

A :class:`TableSink` names where published marts go.  It either writes catalog
tables (``saveAsTable``, optionally at an explicit location) or hands the rows
to any ``DataFrameWriter`` format with its options, such as a warehouse
connector.  Every write replaces the earlier table, so publishing twice leaves
one copy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class TableSink:
    """Where and how to publish tables.

    ``mode`` is ``"catalog"`` for session-catalog tables or ``"format"`` for a
    plain ``DataFrameWriter.format(...).save()``.  For ``"format"``, options may
    contain ``{name}``, which is replaced by the table name (for example a
    ``table`` option of a warehouse connector or a ``path``).
    """

    mode: str = "catalog"
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)
    database: str | None = None
    location: str | None = None

    def table_name(self, name: str) -> str:
        return f"{self.database}.{name}" if self.database else name

    def write(self, df: DataFrame, name: str) -> None:
        """Replace table ``name`` with the rows of ``df``."""
        opts = {k: v.replace("{name}", name) for k, v in self.options.items()}
        if self.mode == "catalog":
            spark = df.sparkSession
            if self.database:
                spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
            writer = df.write.mode("overwrite").format(self.format).options(**opts)
            if self.location:
                writer = writer.option("path", f"{self.location.rstrip('/')}/{name}")
            writer.saveAsTable(self.table_name(name))
        elif self.mode == "format":
            df.write.mode("overwrite").format(self.format).options(**opts).save()
        else:
            raise ValueError(f"unknown sink mode {self.mode!r}")

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a published table back."""
        if self.mode == "catalog":
            return spark.table(self.table_name(name))
        opts = {k: v.replace("{name}", name) for k, v in self.options.items()}
        return spark.read.format(self.format).options(**opts).load()
