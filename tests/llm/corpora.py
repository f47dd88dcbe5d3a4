"""Small test corpora. All texts are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import make_df

# Column names that the operators use internally, plus names that need quoting.
CONFLICTING_COLUMNS = """
    id key count size score row words places spans block shard before copies digest lines line
    position window candidates component removed held_out n_tokens label weight a.b
""".split()

_SYLLABLES = "ka lo mi ne su tra vé ön the of".split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    """Return the text with random words replaced, deleted or duplicated."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[f"new{seed}"], [], [words[i]] * 2])
    return " ".join(words)


EDGE_CASE_TEXTS = {
    -(2**63): generate_text(1, 70),
    -5: None,
    0: "",
    1: " \t\r\n\x0b\x0c",
    2: "one",
    3: "ONE",
    4: "Été ÉTÉ été ΟΔΟΣ K \U0001f4e6 é a b \x00 \x1c <|endoftext|>",
    5: generate_text(2, 80),
    6: generate_text(2, 80),
    7: mutate_text(generate_text(2, 80), 1, 0) + "\n\n" + generate_text(3, 4),
    8: "ha " * 300,
    9: "x" * 3000,
    10: "\n".join(generate_text(100 + line, 3000) for line in range(10)),
    2**40: None,
    2**63 - 1: generate_text(1, 70) + "\r\n",
}


def documents(
    spark: SparkSession, corpus: Mapping | Iterable[tuple], parts: int = 3
) -> DataFrame:
    rows = corpus.items() if isinstance(corpus, Mapping) else corpus
    return make_df(spark, "doc_id bigint, text string", rows).repartition(parts)


def make_empty_corpus(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, {}))


# Appended to EDGE_CASE_TEXTS: an exact duplicate, a duplicate ID whose text sorts lower, and a null ID.
DUPLICATE_AND_NULL_ID_ROWS = [
    (5, EDGE_CASE_TEXTS[5]),
    (2, "a rival"),
    (None, "nameless"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Return ``EDGE_CASE_TEXTS`` with added duplicate and null-ID rows and conflicting columns."""
    return with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS.items(), *DUPLICATE_AND_NULL_ID_ROWS])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("unrelated").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_by_id(result: DataFrame | pa.Table, *columns: str) -> dict:
    """Map each ``doc_id`` to its column value (a tuple for multiple columns), asserting unique IDs."""
    rows = (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()
    values = {row["doc_id"]: tuple(row[name] for name in columns) for row in rows}
    assert len(values) == len(rows)
    return (
        values
        if len(columns) > 1
        else {doc_id: value for doc_id, (value,) in values.items()}
    )
