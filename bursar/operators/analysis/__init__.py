"""Audits and analyses that read the ledger without modifying it."""
