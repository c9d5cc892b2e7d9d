"""Whole jobs: read raw tables, run operators, write and return layer tables.

Every job takes the Spark session and the folder holding the raw tables
(``<name>.parquet``), plus its own parameters, and returns a DataFrame.
"""
