"""Ledger operations and reports, organized by domain.

Each package has a ``jobs`` module with entry points that take a SparkSession and directory paths.
The other modules implement the underlying operators, which take DataFrames.
"""
