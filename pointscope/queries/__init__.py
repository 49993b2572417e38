"""Built-in queries over a directory of Parquet tables (see ``sources.tables``).

Each is a function of ``(spark, data_dir)`` that applies the operators with default parameters.
Where the result can be expressed in plain SQL, a ``*_SQL`` constant next to the function provides
a brute-force DuckDB reference query, and the tests compare the two.
"""
