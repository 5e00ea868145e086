"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

SYLLABLES = "ka lo mi ne su ta ri po vé zu an or ül el da fi".split()

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "document row_id text_hash kept score label count digest group lines positions unique ids start found rank a.b"
).split()


def random_text(seed: int, n_words: int) -> str:
    """Generate random text with no long repeated word sequences."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words with new, unique words."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, treating None as empty."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return text.encode().lower().decode()


def edge_case_rows() -> Rows:
    """Return rows covering nulls, blank and very long texts, unusual characters, duplicate rows and duplicate ids."""
    shared_text = random_text(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "ONE"),
        (6, "École d'été ▁ 漢字 🙂 \x00 \x1c a b　c <|endoftext|> it's  \n\n end\n"),
        (7, shared_text),
        (7, shared_text),
        (7, random_text(2, 70)),
        (None, shared_text),
        (None, random_text(3, 55)),
        (None, None),
        (-(2**62), f"{shared_text}\n{random_text(4, 60)}"),
        (2**63 - 1, f"\n\n{shared_text.upper()}  \n"),
        (8, "\n".join(random_text(seed, 400) for seed in range(100, 200))),
        (9, "a" * 3000),
        (10, "ab cd " * 700),
    ]


def create_corpus_df(
    spark: SparkSession, rows: Rows, add_clashing_columns: bool = True
) -> DataFrame:
    """Create a three-partition (doc_id, text) DataFrame, including CLASHING_COLUMNS by default."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    docs = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    extra_columns = [
        lit(f"own {name}").alias(name)
        for name in CLASHING_COLUMNS
        if add_clashing_columns
    ]
    return docs.repartition(3).select("*", *extra_columns)


def create_labels_df(
    spark: SparkSession, rows: list[tuple[int | None, int | None]]
) -> DataFrame:
    """Create a (doc_id, label) DataFrame."""
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_clashing_values(rows: Rows) -> list[tuple]:
    """Append the CLASHING_COLUMNS values to each row to match the output of `create_corpus_df`."""
    return [(*row, *(f"own {name}" for name in CLASHING_COLUMNS)) for row in rows]
