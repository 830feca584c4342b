"""Helpers for looking up stored rows and populating default and computed columns before insert."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, struct

from bursar.functions.dates import midnight_timestamp
from bursar.functions.rules import computed_value_sql
from bursar.ledger import Ledger, narrowed
from bursar.plans.sieve import BloomFilter
from bursar.schema import Table


def prefilter_by_keys(
    ledger: Ledger, table_name: str, requests_df: DataFrame, *keys: str
) -> DataFrame:
    """Return the table's rows whose keys occur in ``requests_df``, plus all rows of a few false-positive keys.

    The Bloom filter is applied during the scan, so downstream cost scales with the requests, not the table.
    """
    key = struct(*keys)
    bloom_filter = BloomFilter(requests_df, key)
    return narrowed(ledger, table_name, lambda df: bloom_filter.passed(df, key))


def with_computed_columns(df: DataFrame, table: Table) -> DataFrame:
    """Recalculate the table's computed columns."""
    return df.withColumns({f.name: expr(computed_value_sql(f)) for f in table.computed})


def to_table_rows(df: DataFrame, table: Table, today: date) -> DataFrame:
    """Conform ``df`` to ``table``, adding defaults for missing columns, timestamps and computed columns."""
    missing_fields = [field for field in table.supplied if field.name not in df.columns]
    fill_values = {
        field.name: lit(field.default).cast(field.type) for field in missing_fields
    }
    fill_values |= {field.name: midnight_timestamp(today) for field in table.stamps}
    return table.conform(with_computed_columns(df.withColumns(fill_values), table))
