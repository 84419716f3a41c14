"""The input tables as views in DuckDB."""

from __future__ import annotations

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("nt_lines", "datasets", "loaded_triples", "saved_profiles"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    return con
