"""Jobs and reports over a folder of tables: each takes ``(spark, tables_dir, ...)``."""
