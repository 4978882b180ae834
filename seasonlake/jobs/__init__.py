"""Ready-to-run jobs ``(spark, tables_dir) -> DataFrame`` with fixed parameters and SQL statements of their results."""
