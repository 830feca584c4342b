"""Export tables as JSON Lines for consumers that cannot read Parquet.

Unlike CSV, JSON distinguishes null from the empty string without extra conventions. It also escapes
line breaks, so the files remain splittable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_FORMAT_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_text(df: DataFrame, path: str) -> None:
    """Write the DataFrame to a new directory as JSON Lines, including null fields."""
    df.write.options(**_FORMAT_OPTIONS, ignoreNullFields=False).json(path)


def read_text(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a directory written by ``write_text``, failing on any line that does not match the schema."""
    return (
        spark.read.schema(schema).options(**_FORMAT_OPTIONS, mode="FAILFAST").json(path)
    )
