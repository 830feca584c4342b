"""Tuition-ledger and financial-aid jobs on Apache Spark."""

__version__ = "0.1.0"
