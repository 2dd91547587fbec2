"""Built-in jobs for a folder of purchasing tables, each with the signature ``job(spark, data_dir) -> DataFrame``.

Jobs that write data also accept a ``warehouse`` and return the data read back from it. If none is given,
they use their own temporary warehouse. Each module has a companion ``<module>_sql`` with equivalent
DuckDB reference queries for the tests.
"""
