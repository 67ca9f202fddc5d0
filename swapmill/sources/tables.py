"""Read a directory of input tables using their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from swapmill import schemas
from swapmill.schemas import TableSpec
from swapmill.session import configure_session
from swapmill.store.files import FileSystem

TABLE_SUFFIX = ".parquet"


def read_table(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(spec.ddl).parquet(path)


def is_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet table rather than text files."""
    return path.rstrip("/").endswith(TABLE_SUFFIX)


def _lazy_table(spec: TableSpec) -> cached_property[DataFrame]:
    return cached_property(lambda dataset: dataset.read(spec))


class Dataset:
    """The input tables in ``folder``, each a file or directory named ``<table>.parquet``.

    Tables are loaded lazily, so only those that a job reads need to exist.
    """

    pool_events = _lazy_table(schemas.POOL_EVENTS)
    raw_swaps = _lazy_table(schemas.RAW_SWAPS)
    gas = _lazy_table(schemas.TX_GAS)
    receipts = _lazy_table(schemas.RECEIPTS)
    transactions = _lazy_table(schemas.TXS)
    labels = _lazy_table(schemas.ADDRESS_LABELS)
    account_code = _lazy_table(schemas.ACCOUNT_CODE)
    label_lines = _lazy_table(schemas.LABELS_CSV)
    responses = _lazy_table(schemas.SWAPS_JSON)
    prices = _lazy_table(schemas.TOKEN_PRICES)
    tokens = _lazy_table(schemas.TOKENS)
    pools = _lazy_table(schemas.POOLS)
    reorg_logs = _lazy_table(schemas.REORG_LOGS)
    liquidity_changes = _lazy_table(schemas.LIQUIDITY_CHANGES)
    swap_states = _lazy_table(schemas.SWAP_STATES)

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure_session(spark)
        self._files = FileSystem(spark, str(folder))
        self.folder = self._files.absolute(str(folder))

    def path(self, spec: TableSpec) -> str:
        return f"{self.folder}/{spec.name}{TABLE_SUFFIX}"

    def read(self, spec: TableSpec) -> DataFrame:
        return read_table(self.spark, self.path(spec), spec)

    def has(self, spec: TableSpec) -> bool:
        return self._files.exists(self.path(spec))

    def optional(self, spec: TableSpec) -> DataFrame | None:
        """Read the table, or return None if it does not exist."""
        return self.read(spec) if self.has(spec) else None
