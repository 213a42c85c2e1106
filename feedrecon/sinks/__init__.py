"""Table writes: replace, stage and upsert on plain parquet."""

from feedrecon.sinks.warehouse import Warehouse

__all__ = ["Warehouse"]
