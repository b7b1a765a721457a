"""Built-in analytical queries. Each takes a session and a folder of Parquet tables and returns a DataFrame.

Where a query can be expressed in SQL, a ``*_SQL`` constant next to the function provides a DuckDB
reference implementation, written for clarity rather than scale. The tests compare the two.

Queries that write data use a scratch folder. To persist the output, call the underlying job with
your own path.
"""
