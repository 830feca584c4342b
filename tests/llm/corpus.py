"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}

# Added to every table: column names that collide with the operators' own, plus one that needs quoting.
CONFLICTING_COLUMNS = """key row digest content size draw queue document piece length offset ids order place node label
    statistics score kept n_tokens secrets fingerprint term layout outline tree page section part a.b""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "ONE",
    "one two three four",
    "one\ttwo  three\nfour ",
    "It's 'tis they'll 'S  ''ve 12,345.6 aaaaaaa      !!!!! \n\n  x  ",
    "a <|endoftext|>b  <|endoftext|><|endoftext|> <|startoftext|> <|endoftext",
    "ΟΔΟΣ İstanbul é ́ ß 学生 \U0001f600\U0001f600 \x00 \x1c x\x85y",
    "no break     x 　　 é  é",
    "x" * 5_000,
]


def prose(seed: int, num_words: int) -> str:
    """Generate sentences totaling about ``num_words`` words, roughly a third of them stop words."""
    rng, words = Random(seed), []
    for i in range(num_words):
        if rng.random() < 0.35:
            word = rng.choice("the of and a to in is it on as by at".split())
        else:
            word = "".join(
                rng.choices(
                    "ba ne lo ri tu ka men sor vi del po ster".split(),
                    k=rng.randint(2, 4),
                )
            )
        starts_sentence = i == 0 or words[-1].strip().endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + rng.choice([" "] * 18 + [", ", ". ", ".\n"])
        )
    return "".join(words).strip()


def make_junk_text(seed: int, num_words: int) -> str:
    words = prose(seed, num_words).split()
    return [
        "!! ".join(words).upper(),
        "### ".join(words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(words[:3] * (num_words // 3)),
    ][seed % 4]


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = prose(rng.getrandbits(32), 9).split()[-1] + "o"
    return " ".join(words)


def as_documents(texts: list[str | None]) -> list[dict]:
    sources = ["hot", "b", "hot", "Z", "hot", "é", None]
    return [
        {"doc_id": n, "text": text, "source": sources[n % 7]}
        for n, text in enumerate(texts)
    ]


def generate_edge_case_tables() -> dict[str, list[dict]]:
    """Generate edge-case documents and labels.

    Covers clean and junk texts, exact and near duplicates, unusual texts, one very long text,
    null and duplicate IDs, and duplicate rows.
    """
    clean = [prose(n, 40 + 3 * n) for n in range(90)]
    junk = [make_junk_text(n, 40 + 3 * n) for n in range(90, 130)]
    duplicates = [
        clean[0],
        f" {clean[0]}\n",
        clean[1].upper(),
        replace_random_words(clean[80], 1, 2),
        replace_random_words(clean[80], 2, 3),
    ]
    documents = as_documents(
        [*clean, *junk, *duplicates, *EDGE_CASE_TEXTS, prose(999, 30_000)]
    )
    documents += [
        documents[2],
        documents[2],
        documents[136],
        {**documents[3], "text": prose(500, 50)},
    ]
    documents += [
        {**documents[4], "doc_id": None},
        {"doc_id": None, "text": prose(501, 60), "source": "b"},
    ]
    labels = [{"doc_id": n, "quality": int(n < 90)} for n in range(130)]
    labels += [
        labels[0],
        {"doc_id": 5, "quality": 0},
        {"doc_id": None, "quality": 1},
        {"doc_id": 6, "quality": None},
    ]
    return {"documents": documents, "labels": labels}


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {**SCHEMAS[table_name], **dict.fromkeys(CONFLICTING_COLUMNS, pa.string())}
    )
    return pa.Table.from_pylist(
        [{**dict.fromkeys(CONFLICTING_COLUMNS, "extra"), **row} for row in rows], schema
    )


def create_corpus_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table_name, rows))


def write_corpus(data_dir: Path, **tables: list[dict]) -> str:
    """Write every corpus table as Parquet. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
