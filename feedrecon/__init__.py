"""feedrecon: reconcile two independently reported emissions feeds on Spark.

The package loads a kilotonne CSV feed and a megatonne JSON feed, upserts them
into fact tables by key, completes their category hierarchy with derived
residual rows, checks that parts add up to reported totals, and compares the
two feeds per country, year and category.

Layout:

* ``functions``  -- column expressions (safe division, rounding, status flags).
* ``sources``    -- readers with declared schemas: parquet tables, CSV files
  bound by header name, saved JSON pages and a paged HTTP data source.
* ``operators``  -- generic ``DataFrame -> DataFrame`` building blocks.
* ``sinks``      -- table writes, staging and upserts on plain parquet.
* ``plans``      -- the emissions jobs composed from the operators.
* ``streaming``  -- the loads run as Structured Streaming queries.
"""

from feedrecon.session import get_session, shared_dir

__all__ = ["get_session", "shared_dir"]
