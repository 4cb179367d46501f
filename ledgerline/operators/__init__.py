"""Operators: DataFrame-to-DataFrame functions for billing, quality, reports and analytics.

Each module beside an operator module whose name ends in ``_sql`` holds DuckDB
SQL stating the same results, used by the tests.
"""
