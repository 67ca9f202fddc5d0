"""Directory layout of a store's tables, exports and streaming checkpoints."""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from swapmill import schemas
from swapmill.schemas import TableSpec
from swapmill.session import configure_session
from swapmill.store.files import FileSystem
from swapmill.store.table import Table

# Temp view names are shared across the session, so a store holds this lock until its query is analysed.
_TEMP_VIEW_LOCK = threading.Lock()


class Store:
    """The namespace of one deployment: a root directory of tables, exports and checkpoints.

    ``buckets`` is the bucket count for new hash-partitioned tables. A lookup reads only the
    buckets that contain its keys. Defaults to one bucket per cluster core.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        self.spark = configure_session(spark)
        self.location = location.rstrip("/")
        self.export_folder = f"{self.location}/exports"
        self._buckets = buckets or spark.sparkContext.defaultParallelism
        self.raw_swaps = self.table(schemas.RAW_SWAPS)
        self.gas = self.table(schemas.TX_GAS)
        self.labels = self.table(schemas.ADDRESS_LABELS)
        self.prices = self.table(schemas.TOKEN_PRICES)
        self.facts = self.table(schemas.SWAP_FACTS)

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``. It reads as empty until the first write."""
        return Table(
            self.spark, f"{self.location}/tables/{spec.name}", spec, self._buckets
        )

    def tables(self) -> dict[str, Table]:
        """Return the five core tables and any others that jobs have written, keyed by name."""
        core_tables = (self.raw_swaps, self.facts, self.gas, self.labels, self.prices)
        tables = {table.spec.name: table for table in core_tables}
        for name in FileSystem(self.spark, self.location).names(
            f"{self.location}/tables", ""
        ):
            if name not in tables and not name.startswith(("_", ".")):
                table = self.table(TableSpec(name, ())).as_declared()
                tables |= {name: table} if table.version() else {}
        return tables

    def register_views(self) -> None:
        """Register the current snapshot of each table as a temp view with the table's name."""
        for name, table in self.tables().items():
            table.read().createOrReplaceTempView(name)

    def sql(self, query: str) -> DataFrame:
        """Run a read-only query against the current table snapshots. Other statements are rejected."""
        with _TEMP_VIEW_LOCK:
            self.register_views()
            # Only queries parse inside parentheses, which prevents writes to the table directories.
            return self.spark.sql(f"(\n{query.rstrip().rstrip(';')}\n)")

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for the stream ``name``."""
        return f"{self.location}/streams/{name}"
