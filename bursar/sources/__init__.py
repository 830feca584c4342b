"""Readers, writers and storage for ledgers and feeds."""
