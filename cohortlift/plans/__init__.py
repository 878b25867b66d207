"""Named queries: functions that take a session and a data directory and compose sources, operators and jobs.

Queries that accept ``**scope`` forward it to :class:`cohortlift.Study`, e.g. ``campaigns=["KWL"], years=[2026]``.
Queries that write output accept an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each query has a ``<name>.sql`` file next to it with an unoptimized reference implementation in plain DuckDB SQL. It
documents the exact rules, and the tests compare the query's result against it.
"""
