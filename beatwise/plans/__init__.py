"""The analyses. Each function takes DataFrames and returns a DataFrame.

Modules also hold ``*_SQL`` constants: the same question written as DuckDB SQL over the stored
tables (registered as views under their table names). Tests run both and compare the results.
"""
