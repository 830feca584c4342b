"""Format conversations as training texts with loss masks, validated by round-trip parsing.

Turns are ordered by ``turn`` (nulls last), with ties broken by role and then text. A null role or text
is treated as an empty string. Duplicate rows are kept as separate turns, and all rows with a null
``conv_id`` form one conversation. Other columns are ignored, and empty input yields an empty result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from bursar.llm.batches import SLICE_BYTES, text_or_empty
from bursar.llm.chat_template import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    MalformedChatError,
)

TURNS_PER_SECTION = 1024
CHARS_PER_PART = 1 << 20

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "formatted": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
    }
)


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_section: int = TURNS_PER_SECTION,
    part_chars: int = CHARS_PER_PART,
) -> DataFrame:
    """Render ``conv_id, turn, role, text`` rows as ``conv_id, section, part, formatted, loss_spans``.

    A typical conversation produces one row. Very long ones are distributed across tasks in sections of
    ``turns_per_section`` turn numbers, and each section is emitted in parts of about ``part_chars``
    characters without splitting a turn. Concatenating the parts by section (nulls last) and part
    reconstructs the conversation, and rows are sorted that way within each partition. ``loss_spans``
    holds the end-exclusive code point ranges of ``formatted`` that contain ``trained_roles`` content.
    """

    def format_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for (conv_id, section), section_rows in groupby(rows, key=lambda row: row[:2]):
            sized_turns = (
                (len(role) + len(text) + 1, (role, text))
                for *_, role, text in section_rows
            )
            for part, part_turns in enumerate(_batch_by_size(sized_turns, part_chars)):
                formatted = "".join(
                    template.render(role, text) for role, text in part_turns
                )
                parsed_turns = template.parse(formatted)
                if [turn[:2] for turn in parsed_turns] != part_turns:
                    raise MalformedChatError(
                        f"the turns of conversation {conv_id} run into each other"
                    )
                loss_spans = [
                    (turn.start, turn.end)
                    for turn in parsed_turns
                    if turn.role in trained_roles
                ]
                yield dict(
                    zip(
                        _PARTS_SCHEMA.names,
                        (conv_id, section, part, formatted, loss_spans),
                    )
                )

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sized_parts = (
            (len(part["formatted"]), part) for part in format_sections(batches)
        )
        for parts in _batch_by_size(sized_parts, SLICE_BYTES):
            yield pa.RecordBatch.from_pylist(parts, _PARTS_SCHEMA)

    return (
        turns_df.select(
            col("conv_id").cast("bigint"),
            expr(f"turn DIV {turns_per_section}").alias("section"),
            "turn",
            text_or_empty("role").alias("role"),
            text_or_empty("text").alias("text"),
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions(
            "conv_id", asc_nulls_last("section"), "turn", "role", "text"
        )
        .mapInArrow(format_partition, from_arrow_schema(_PARTS_SCHEMA))
    )


def _batch_by_size(
    sized_items: Iterable[tuple[int, object]], target_size: int
) -> Iterator[list]:
    """Group items into batches, flushing each as soon as its total size reaches ``target_size``."""
    batch, batch_size = [], 0
    for size, item in sized_items:
        batch.append(item)
        batch_size += size
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
