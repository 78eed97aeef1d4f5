"""The jobs: each ``job(spark, tables_dir)`` builds one table from the landed tables."""
