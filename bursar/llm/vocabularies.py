"""Locate public tokenizer files on the driver, broadcast them, and load them on executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file. Its size depends on the vocabulary, not the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(tokenizer_json: str) -> Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded by default to use only the task's core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer
