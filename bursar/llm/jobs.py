"""Jobs that run the text operators on a directory of tables, using production settings.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality) and ``pages``
(page_id, url, html), each stored as ``<table>.parquet``. Each job's output covers every row of its input table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    get,
    length,
    sha2,
    size,
    transform,
    xxhash64,
)

from bursar.llm.curriculum import plan_curriculum, build_ramp_schedules
from bursar.llm.exact_dedup import find_exact_duplicates
from bursar.llm.near_dedup import find_near_duplicates
from bursar.llm.packing import pack_pieces
from bursar.llm.quality import fit_quality_model, quality_score
from bursar.llm.secret_model import generate_labelled_samples, train_secret_model
from bursar.llm.secret_scan import MODEL_KIND, SECRET_PATTERNS, with_secrets
from bursar.llm.site_style import extract_main_text
from bursar.llm.text_statistics import text_statistics
from bursar.llm.token_counts import with_token_counts
from bursar.llm.token_pieces import split_into_token_pieces
from bursar.llm.vocabularies import resolve_tokenizer_path
from bursar.plans.workspace import materialize

MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_REPEATS = 2
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
SEQUENCE_LENGTH = 4096


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def html_extraction(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    articles_df = extract_main_text(
        read_table(spark, source, "pages").select("page_id", "url", "html")
    )
    return articles_df.withColumn("n_chars", length("text").cast("bigint"))


def exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and flag the one to keep in each group."""
    return find_exact_duplicates(read_table(spark, source, "documents")).drop("key")


def near_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard similarity threshold of 0.75."""
    groups_df = find_near_duplicates(read_table(spark, source, "documents"))
    return groups_df.select("doc_id", "n_shingles", "component_id", "kept")


def curriculum_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's sampled word count and first position in the curriculum, ordered by first use."""
    plan_df = materialize(plan_mix(read_table(spark, source, "documents"), ["doc_id"]))
    ordered_df = plan_df.orderBy(get("positions", 0).asc_nulls_last(), "draw")
    first_position = get("positions", 0).alias("first_position")
    return ordered_df.select(
        "document.doc_id", "size", "source_size", "target", "taken", first_position
    )


def token_counts(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents over the token limit."""
    documents = read_table(spark, source, "documents")
    return with_token_counts(
        documents, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def secret_scan(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with counts and a digest of the pattern matches."""
    documents = read_table(spark, source, "documents")
    scanned_df = with_secrets(
        documents, train_secret_model(generate_labelled_samples(documents))
    )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    pattern_matches = F.filter("secrets", lambda span: span["kind"] != MODEL_KIND)
    return scanned_df.select(
        "doc_id",
        *map(count_secrets, SECRET_PATTERNS),
        sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def sequence_packing(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a training sequence and an offset within it."""
    return pack_documents(
        read_table(spark, source, "documents"), xxhash64("doc_id"), tokenizer_dir
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out third of the labels."""
    documents = read_table(spark, source, "documents")
    features_df = materialize(
        documents.select("doc_id", text_statistics().alias("statistics"))
    )
    model = fit_quality_model(
        features_df, read_training_labels(spark, source), col("statistics")
    )
    scored_df = features_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        quality_score(model, col("statistics")).alias("score"),
    )
    return scored_df.withColumn("predicted", expr("int(score >= 0.5)"))


def read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "labels").filter(~_is_held_out())


def plan_mix(documents: DataFrame, columns: Sequence[str] = ("*",)) -> DataFrame:
    schedules = build_ramp_schedules(documents, MIX_WEIGHTS)
    return plan_curriculum(
        documents, schedules, MIX_BUDGET, MIX_MAX_REPEATS, columns=columns
    )


def pack_documents(
    documents: DataFrame, order: Column, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into sequences following ``order``, replacing each piece's token ids with a checksum."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    keyed_df = documents.select("doc_id", "text", order.alias("turn"))
    pieces_df = split_into_token_pieces(
        keyed_df,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
        SEQUENCE_LENGTH,
        ["doc_id", "turn"],
    )
    checksummed_df = pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return pack_pieces(
        checksummed_df, SEQUENCE_LENGTH, ["turn", "piece", "ids_crc32"]
    ).drop("turn")


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 3 <=> 1")
