"""Corpus token counts and truncation statistics for any context limit.

The corpus is tokenized once and aggregated into a histogram of document lengths. A corpus of T
tokens has at most sqrt(2T) + 1 distinct lengths, so all further queries run on a small table.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlane.llm import encoding
from packlane.llm.corpus import plain_text
from packlane.llm.tasks import Columns, map_blocks


def length_histogram(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return one row per distinct token ``length`` of ``text``, with these exact statistics:

    - ``n_docs``: the number of documents of that length;
    - ``docs_at_least``, ``tokens_at_least``: totals over documents of at least that length;
    - ``total_docs``, ``total_tokens``: totals over the whole corpus;
    - ``share_at_most``: the fraction of documents of at most that length;
    - ``truncated_tokens``: the tokens remaining if every document is truncated to that length.

    All rows are counted, including duplicates. Null and empty texts have length 0, very long texts
    are tokenized in full, and texts of equal length share a row. Other columns are ignored, and
    empty input returns no rows.
    """
    tokenizer_definition = encoding.read_tokenizer(tokenizer_file)

    def count_lengths(block: pa.RecordBatch) -> Columns:
        _, offsets = encoding.encode(tokenizer_definition, block["text"])
        lengths, counts = np.unique(np.diff(offsets), return_counts=True)
        return {"length": lengths, "n_docs": counts}

    texts = docs.select(plain_text())
    partial_counts = map_blocks(
        texts, count_lengths, "length long, n_docs long", encoding.BLOCK_BYTES
    )
    return _with_suffix_sums(
        partial_counts.groupBy("length").agg(F.sum("n_docs").alias("n_docs"))
    )


def _with_suffix_sums(counts: DataFrame) -> DataFrame:
    suffix_window = Window.orderBy(F.desc("length")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    full_window = suffix_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_sum = F.sum("n_docs")
    token_sum = F.sum(F.col("length") * F.col("n_docs"))
    return counts.withColumns(
        {
            "docs_at_least": doc_sum.over(suffix_window),
            "tokens_at_least": token_sum.over(suffix_window),
            "total_docs": doc_sum.over(full_window),
            "total_tokens": token_sum.over(full_window),
        }
    ).selectExpr(
        "*",
        "(total_docs - docs_at_least + n_docs) / total_docs AS share_at_most",
        "total_tokens - tokens_at_least + length * docs_at_least AS truncated_tokens",
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``."""
    with_limits = histogram.withColumn(
        "context_limit", F.explode(F.lit(sorted(set(limits))))
    )

    def get_total_above_limit(suffix_sum_col: str) -> Column:
        return F.expr(f"max(IF(length > context_limit, {suffix_sum_col}, 0))")

    truncated_docs = get_total_above_limit("docs_at_least")
    dropped_tokens = (
        get_total_above_limit("tokens_at_least")
        - F.col("context_limit") * truncated_docs
    )
    return with_limits.groupBy("context_limit").agg(
        truncated_docs.alias("docs_cut"),
        (F.max("total_tokens") - dropped_tokens).alias("tokens_kept"),
        dropped_tokens.alias("tokens_lost"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the smallest ``length`` that covers each given ``share`` (0 to 1) of the documents."""
    decimal_probabilities = F.array(*(F.lit(Decimal(str(p))) for p in probabilities))
    return (
        histogram.withColumn("share", F.explode(decimal_probabilities))
        .filter("total_docs - docs_at_least + n_docs >= share * total_docs")
        .groupBy(F.col("share").cast("double").alias("share"))
        .agg(F.min("length").alias("length"))
    )
