"""Batch jobs, reports and models, with one package per domain.

Within each package, the topic modules transform DataFrames or write to a given data lake.
``queries`` runs them against a directory of raw tables, and ``sql`` provides independent DuckDB SQL
reference implementations that the tests compare their results against.
"""
