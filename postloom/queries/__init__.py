"""Predefined queries that run the library on a folder of input tables.

Each query takes a SparkSession and that folder, and returns a DataFrame. Queries that write data
or train models use a fresh scratch folder and never modify their input. Where a result can be
expressed in SQL, ``sql/`` holds an independent reference implementation.
"""
