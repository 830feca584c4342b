"""Ledger inserts and deletes that enforce column, unique key and foreign key constraints."""
