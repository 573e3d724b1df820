"""Named jobs.  Each job is a function ``(spark, data_dir, **params) -> DataFrame``
over the Parquet tables of ``data_dir``.  Jobs whose semantics can be stated in
plain SQL carry that SQL next to them as a constant (``*_SQL``) over views named
after the tables; the test-suite runs it on DuckDB and compares."""
