"""Predefined queries over a directory of Parquet tables.

Each is a function of ``(spark, data_dir)`` that returns a DataFrame; see
:class:`~packlane.sources.raw_folder.RawFolder` for the directory layout. Queries that write a
table use a temporary warehouse and return the data read back from it.
"""
