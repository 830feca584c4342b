"""Incremental updates to the ledger and its running totals with Structured Streaming.

A ledger must accept arbitrarily late data, so there are no watermarks and Spark's state store would
grow without bound. State is kept in the published tables instead, with one commit per micro-batch.
"""
