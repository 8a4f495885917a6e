"""Named entry points: each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Plans that write tables also take ``warehouse_dir``; without it they use a new warehouse in the
shared checkpoint directory. When it is given, reports read the current company directory,
statements and prices from that warehouse. Each module has a ``*_sql.py`` counterpart with
equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
