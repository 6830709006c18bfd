"""Predefined queries over a folder of Parquet tables.

Every query takes ``(spark, sf_dir)``, where ``sf_dir`` holds one ``NAME.parquet`` per table, and
returns a DataFrame. The folder is treated as read-only: queries that load or publish data write to
scratch space and return the data written there.

Where a result can be expressed in plain SQL, the query has a matching ``*_SQL`` constant in
DuckDB's dialect. Tests compare the query against this concise, single-node reference.
"""
