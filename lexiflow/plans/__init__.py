"""Jobs over a folder of tables: each reads the tables it needs and returns a DataFrame.

Every job takes ``(spark, source_dir)``; output folders come from the
session's shared root (``spark.checkpoint.dir``).  Where a job's result can be
stated exactly, a DuckDB query over the same tables sits beside it as a
``*_SQL`` constant and the tests compare the two.
"""
