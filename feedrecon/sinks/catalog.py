"""Relations that can be queried by name: schemas, tables over parquet files, and views.

They live in the session's catalog. With a shared metastore every session sees them;
without one, all sessions of the application do.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def create_schemas(spark: SparkSession, names: list[str]) -> None:
    for name in names:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{name}`")


def publish_table(spark: SparkSession, name: str, path: str) -> None:
    """Let ``name`` stand for the parquet files in ``path``, whatever files it stood for before.

    The earlier files stay, so a query that is reading them ends undisturbed. Raises
    ValueError where the name belongs to a table that holds its own files, since
    dropping it would delete them.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind != "EXTERNAL":
            raise ValueError(f"{name} exists as a {kind} relation and would be lost")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")


def publish_view(spark: SparkSession, name: str, sql: str) -> None:
    """Store the query ``sql`` as the view ``name``; it runs whenever the view is read."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {sql}")


def with_relations(sql: str, relations: Mapping[str, str]) -> str:
    """``sql`` with each name of ``relations`` standing for the query given for it."""
    head = ", ".join(f"{name} AS ({query})" for name, query in relations.items())
    body = sql.strip()
    return f"WITH {head}, {body[5:]}" if body[:5].upper() == "WITH " else f"WITH {head} {body}"
