"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Rows = list[tuple[int | None, str | None]]

# Internal and output column names of the operators, added to the input to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key document record first content code text_hash node bucket band size start end row rank "
    "length piece offset spans kept tree verdict n_bytes n_tokens weight target shard position"
).split()

_SYLLABLES = ("th", "er", "on", "an", "ing", "tion", "ü", "é", "中")


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(seed: int = 0) -> Rows:
    """Generate rows with unique IDs and null, empty, blank, duplicate, periodic and long texts."""
    rng = random.Random(seed)
    shared_text = random_text(rng, 60)
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "one",
        "\x00 nul\x00",
        "It's <|endoftext|> 😀 they'll\n\n  go 12345",
        shared_text,
        shared_text,
        shared_text.replace(" ", " \n", 3),
        f"{random_text(rng, 40)}\n{shared_text}\n\n{random_text(rng, 5)}",
        "ab" * 3000,
        "again " * 500,
        random_text(rng, 30_000),
        *(random_text(rng, rng.randrange(200)) for _ in range(20)),
    ]
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 50), len(texts) - 2)]
    rng.shuffle(doc_ids)
    return list(zip(doc_ids, texts))


def create_docs_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a three-partition DataFrame with ``extra_schema`` and all conflicting columns."""
    docs = spark.createDataFrame(
        rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )
    return docs.repartition(3).selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return sort_by_repr(map(tuple, df.select(*columns).collect()))


def sort_by_repr(rows) -> list[tuple]:
    return sorted(rows, key=repr)


def to_binary_array(texts: list[str]) -> pa.Array:
    return pa.array(texts, pa.string()).cast(pa.binary())
