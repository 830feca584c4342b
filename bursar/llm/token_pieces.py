"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import posexplode, struct

from bursar.llm.batches import map_text_groups
from bursar.llm.token_ids import TOKEN_ID_DTYPE, TokenEncoder
from bursar.llm.vocabularies import broadcast_tokenizer


def split_into_token_pieces(
    documents: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    max_length: int,
    columns: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Return one row per document piece, with the selected ``columns`` and ``piece, start, length, ids``.

    Each document is encoded in full and terminated with ``eos_token_id``, so a null or empty text yields
    one piece of length 1. Only documents longer than ``max_length`` tokens are split, into full pieces and
    a remainder. ``ids`` holds little-endian uint32 values. Every row is treated as a document, even if its
    id is null or duplicated. Unselected columns are dropped.
    """
    tokenizer_broadcast = broadcast_tokenizer(documents.sparkSession, tokenizer_file)
    eos_bytes = np.array(eos_token_id, TOKEN_ID_DTYPE).tobytes()
    piece_nbytes = max_length * TOKEN_ID_DTYPE.itemsize

    def encode_and_split(
        encoder: TokenEncoder, slices: list[pa.StringArray]
    ) -> Iterator[pa.Array]:
        for encoded in encoder.encode(slices):
            ids_with_eos = (ids + eos_bytes for ids in encoded.to_pylist())
            yield pa.array(
                [
                    [
                        ids[offset : offset + piece_nbytes]
                        for offset in range(0, len(ids), piece_nbytes)
                    ]
                    for ids in ids_with_eos
                ]
            )

    piece_arrays = map_text_groups(
        "text",
        lambda: partial(encode_and_split, TokenEncoder(tokenizer_broadcast.value)),
        "array<binary>",
    )
    pieces = posexplode(piece_arrays).alias("piece", "ids")
    return documents.select(struct(*columns).alias("document"), pieces).selectExpr(
        "document.*",
        "piece",
        f"bigint(piece) * {max_length} AS start",
        f"length(ids) DIV {TOKEN_ID_DTYPE.itemsize} AS length",
        "ids",
    )
