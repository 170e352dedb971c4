"""Access to the fleet's stored tables in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from solarfleet.session import configure
from solarfleet.sources.messages import decode_messages, inbound_messages
from solarfleet.sources.tables import read_table, table_path


class FleetTables:
    """Lazily read tables ``<root>/<name>.parquet`` with their fixed schemas."""

    def __init__(self, spark: SparkSession, root: str):
        configure(spark)
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def decoded(self) -> DataFrame:
        """Inbound messages of the landed log, one per seq, decoded."""
        return decode_messages(inbound_messages(self.messages))
