"""Built-in queries. Each takes a SparkSession and a folder of Parquet tables and returns a DataFrame.

Queries that write output use a new folder in the shared workspace; call the job in
:mod:`gaugeworks.plans` to choose the output path. Each module has a companion ``*_sql`` module with
equivalent DuckDB SQL, and the tests compare the results of the two.
"""
