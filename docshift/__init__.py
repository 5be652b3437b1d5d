"""docshift: turn relational shop tables into nested document collections with Spark.

The library profiles source tables, measures keys and fan-outs, analyses a query
log, decides what to embed, reference or snapshot, prices the result, and then
builds, validates, queries and continuously maintains the documents.  Every step is
a plain function from DataFrames to DataFrames built from Spark SQL expressions, so
Catalyst plans the work and it runs on any cluster size.

Layout:

* ``functions``  -- column expressions shared by the operators.
* ``sources``    -- reading table folders and CSV, writing CSV, JSON Lines, time series.
* ``operators``  -- the operators themselves, DataFrames in, DataFrames out.
* ``plans``      -- ready jobs of ``(spark, tables_dir)`` that read a table folder and
  compose operators into one answer.
* ``streaming``  -- Structured Streaming jobs that keep documents current.
"""

__version__ = "0.1.0"
