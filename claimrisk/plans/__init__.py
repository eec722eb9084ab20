"""End-to-end jobs over a folder of claim tables.

Every public job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that produce
files (prepared splits, models, reports) write them below the shared work folder (see
:mod:`claimrisk.session`) and reuse them when the same inputs come again. Constants named
``*_SQL`` state in DuckDB SQL what a job returns over the same tables; the tests compare
the two.
"""
