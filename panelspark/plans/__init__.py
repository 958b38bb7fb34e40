"""Jobs: one function per table or report, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the raw tables as ``<name>.parquet``.
Jobs whose output is a maintained table or record write it into the
workspace under the session's shared checkpoint folder (see
``panelspark.sources.storage``) and return the written table.

Deterministic jobs carry a reference SQL text (a module constant named
``*_SQL``) that computes the same result in DuckDB over views named after
the raw tables; the tests compare the two.
"""
