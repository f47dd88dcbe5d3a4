"""Resample corpus sources to target weights by systematic sampling, using the DataFrame API.

A document's expected number of copies is its source's target divided by the source's size. A prefix
sum of these expectations within each source, shifted by one random offset, assigns each document an
interval. The document is sampled once per integer in that interval, so its copy count is its
expectation rounded up or down. Because documents are ordered by size, a source's sampled word count
differs from its target by less than the length of its longest document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlane.llm.corpus import (
    WORD_PATTERN,
    with_hash_join_hint,
    get_document_texts,
    stored,
    deduplicate_documents,
)
from packlane.llm.running import prefix_sum
from packlane.operators.joins import broadcast_if_small, lookup_join_null_safe

# Expected copy counts use fixed-point arithmetic so that their sums are exact.
_FIXED_POINT_SCALE = 2**52

# Number of hash bits used to randomly order documents of equal size.
_SHUFFLE_BITS = 28


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``weights`` has ``source`` and ``weight`` columns. The word budget is ``share`` times the corpus
    word count, allocated by weight. Each source is capped at ``max_copies`` times its word count,
    and the excess is redistributed to the others by weight. The result is deterministic for a given
    ``seed``, regardless of partitioning.

    Returns ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``,
    and ``copies``. A null or empty text has size 0, and a source with no words gets no copies. Null
    is treated as a regular source. Weights are rounded to 18 decimal places and summed per source.
    A source without a positive, finite weight gets target 0. Long texts are never split, and texts
    of equal size are ordered by a hash of their id. Rows are deduplicated by id, keeping the
    maximum text, and rows with a null id are dropped. Other columns are ignored, and empty input
    returns no rows.
    """
    size = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")
    sizes = stored(get_document_texts(docs, "source").select("doc_id", "source", size))
    targets = _compute_source_targets(sizes, weights, share, max_copies)
    n_sources, text_bytes = targets.agg(
        F.count("*"), F.sum(F.octet_length("source"))
    ).first()
    joined = lookup_join_null_safe(
        sizes, broadcast_if_small(targets, n_sources, text_bytes or 0), ["source"]
    )

    def seeded_hash(modulus: int, column: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), column), F.lit(modulus))

    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    sort_key = F.shiftleft("size", _SHUFFLE_BITS) + seeded_hash(
        2**_SHUFFLE_BITS, "doc_id"
    )
    keyed = joined.withColumns(
        {
            "expected": (sampling_rate * _FIXED_POINT_SCALE).cast("decimal(28)"),
            "place": sort_key,
        }
    )
    cumulative = prefix_sum(
        keyed, "expected", "place", within=["source"], ties=["doc_id"]
    )

    start_offset = F.pmod(
        F.col("before") + seeded_hash(_FIXED_POINT_SCALE, "source"),
        F.lit(_FIXED_POINT_SCALE),
    )
    return cumulative.withColumn("reach", start_offset + F.col("expected")).selectExpr(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        f"reach DIV {_FIXED_POINT_SCALE} AS copies",
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weight using water-filling, capped at each source's capacity.

    At a given level (words per unit of weight), some sources are saturated. Redistributing the
    remaining budget raises the level, until no more sources saturate. Each iteration is a single
    aggregation, so the sources are never collected into one task, and its sums are exact, so the
    result is independent of row order.
    """
    exact_weight = F.sum(F.col("weight").cast("decimal(38, 18)")).alias("weight")
    weights = weights.groupBy("source").agg(exact_weight).filter("weight > 0")
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = stored(lookup_join_null_safe(sources, weights, ["source"], "left"))
    capacity = F.col("source_size") * max_copies
    weight = F.col("weight")

    def compute_next_level(level: float) -> float:
        is_saturated = weight * level >= capacity
        allocated_words = F.zeroifnull(F.sum(F.when(is_saturated, capacity)))
        remaining_words = F.sum("source_size") * float(share) - allocated_words
        remaining_weight = F.sum(F.when(~is_saturated, weight))
        return (
            sources.agg(F.try_divide(remaining_words, remaining_weight)).first()[0]
            or level
        )

    level = 0.0
    while (next_level := compute_next_level(level)) > level:
        level = next_level
    target = F.least(F.zeroifnull(weight * level), capacity)
    return sources.select("source", "source_size", target.alias("target"))


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its ``copies`` count in ``plan``, preserving all columns.

    Rows are deduplicated as in :func:`plan_mix`, so duplicate input rows don't add extra copies.
    """
    rows = deduplicate_documents(docs).select("doc_id", F.struct("*").alias("row"))
    copies = stored(plan.filter("copies > 0").select("doc_id", "copies"))
    sampled = rows.join(with_hash_join_hint(copies), "doc_id")
    return sampled.select(F.inline(F.array_repeat("row", F.col("copies").cast("int"))))
