"""Parquet tables and CSV exports with atomic commits."""

from swapmill.store.layout import Store
from swapmill.store.table import BatchId, Changes, DuplicateKeyError, Table

__all__ = ["BatchId", "Changes", "DuplicateKeyError", "Store", "Table"]
