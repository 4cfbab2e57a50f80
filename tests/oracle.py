"""Run the reference SQL of a query with DuckDB over one data folder."""

from __future__ import annotations

from pathlib import Path

import duckdb

from toxlens.plans.sql import oracle_queries

TABLES = ["tweet_corpus", "incoming_posts", "class_names", "conversations", "documents", "labels"]


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for t in TABLES:
            path = Path(data_dir) / f"{t}.parquet"
            if path.exists():
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
        return con.execute(sql).fetchall()
    finally:
        con.close()


def reference_rows(data_dir: str, name: str) -> list[tuple]:
    return run_sql(data_dir, oracle_queries()[name])
