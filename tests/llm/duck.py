"""Run DuckDB SQL against the corpus tables in a directory."""

from __future__ import annotations

from collections import Counter

import duckdb


def count_sql_rows(sql: str, data_dir: str) -> Counter:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return Counter(connection.sql(sql).fetchall())
