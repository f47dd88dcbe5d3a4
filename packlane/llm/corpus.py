"""Shared DataFrame utilities for corpus operators: input normalization and materialization."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packlane.operators.joins import fits_broadcast
from packlane.operators.ranking import first_per_group
from packlane.session import materialize

# A word is a sequence of characters other than ASCII whitespace, which is exactly Java's \S.
WORD_PATTERN = r"\S+"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def plain_text(name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, the text normalized by :func:`plain_text`, and ``extra_cols``."""
    return docs.select(F.col("doc_id").cast("long"), plain_text(), *extra_cols)


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, with all columns, for operators that use the id as a key.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept.
    If the ids are already unique, the check scans only the id column. Otherwise the result is
    materialized so that later passes don't shuffle the texts again.
    """
    valid_docs = docs.filter("doc_id IS NOT NULL")
    (max_rows_per_id,) = (
        valid_docs.groupBy("doc_id").count().agg(F.max("count")).first()
    )
    if max_rows_per_id in (None, 1):
        return valid_docs
    nested = valid_docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = first_per_group(
        nested, ["doc_id"], ["row.text DESC", "to_json(row)"]
    )
    return stored(deduplicated.select("row.*"))


def get_document_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Normalize documents with :func:`texts`, then apply :func:`deduplicate_documents`."""
    return deduplicate_documents(texts(docs, *extra_cols))


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write completes within this context.

    The files are never read again, and would otherwise occupy executor disk space until
    garbage collection triggers their removal.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in shared scratch storage and clean up the upstream shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows)


def join_on_doc_id(
    docs: DataFrame, results: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to ``results``, which must have at most one row per ``doc_id``.

    The results grow with the corpus, so they are never broadcast. Using them as the build side
    of a shuffle hash join avoids sorting the texts.
    """
    return docs.join(results.hint("shuffle_hash"), "doc_id", how)


def with_hash_join_hint(results: DataFrame) -> DataFrame:
    """Mark narrow, materialized per-document ``results`` as the build side of a hash join.

    If the row count is small enough to broadcast, the documents are joined without a shuffle.
    Otherwise they are shuffled by id, but their texts are never sorted.
    """
    return results.hint(
        "broadcast" if fits_broadcast(results.count()) else "shuffle_hash"
    )


def semi_join_documents(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the documents that have a matching row in the materialized ``results``.

    If this requires a shuffle, a subsequent :func:`join_on_doc_id` reuses it.
    """
    return docs.join(
        with_hash_join_hint(results.select("doc_id")), "doc_id", "left_semi"
    )


def anti_join_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents with no matching row in ``rejected``, preserving column order."""
    ids = stored(rejected.select("doc_id"))
    return docs.join(
        with_hash_join_hint(ids), docs["doc_id"] == ids["doc_id"], "left_anti"
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
