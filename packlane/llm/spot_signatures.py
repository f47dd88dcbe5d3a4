"""Document fingerprinting with spot signatures, implemented with DataFrame functions.

Based on Theobald, Siddharth and Paepcke, "SpotSigs: Robust and Efficient Near Duplicate Detection
in Large Web Collections" (2008). A signature is a stop word (the anchor) plus a chain of the
content words that follow it. Stop words are frequent in prose and rare in menus and lists, so
signatures capture a page's content rather than its boilerplate. Sets of very different sizes can't
be similar, so a search only needs to scan three length partitions and can prune within those.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlane.llm.corpus import get_document_texts, let, plain_text, stored
from packlane.operators.joins import broadcast_if_small, lookup_join

# Articles, auxiliary verbs, prepositions and conjunctions of English, German, French and Spanish.
COMMON_WORDS = tuple("""
    a an the is are was were be been has have had do does did can will
    of to in on for with by from at as and or that this it
    der die das den dem des ein eine ist sind war hat und zu von mit auf für im nicht
    le la les un une du de est sont et que pour dans sur avec par pas au
    el los las una del es son y en con por para se no
    """.split())


def signatures(
    text: Column,
    anchors: Sequence[str] = COMMON_WORDS,
    chain_length: int = 2,
    distance: int = 1,
) -> Column:
    """Return the sorted, distinct 64-bit hashes of all spot signatures in ``text``.

    Words are lowercased runs of letters and digits. A chain takes every ``distance``-th content
    word after its anchor, up to ``chain_length`` words or the end of the text. If the text has no
    anchors, every word starts a chain. A text with no words, such as a null or empty one, is hashed
    as a single signature. Identical texts have identical signatures, regardless of the corpus.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))

    def build_signatures(words: Column, content_words: Column) -> Column:
        def hash_chain(start: Column, anchor: Column) -> Column:
            offsets = (step * distance - 1 for step in range(1, chain_length + 1))
            return F.xxhash64(
                anchor, *(F.get(content_words, start + offset) for offset in offsets)
            )

        anchor_positions = F.transform(
            words, lambda word, pos: F.when(word.isin(*anchors), pos).otherwise(-1)
        )
        # The n-th anchor, at word index `pos`, is preceded by pos - n content words.
        anchored = F.transform(
            F.array_remove(anchor_positions, -1),
            lambda pos, n: hash_chain(pos - n, F.get(words, pos)),
        )
        unanchored = F.transform(
            content_words, lambda word, pos: hash_chain(pos + 1, word)
        )
        return (
            F.when(F.size(words) == 0, F.array(F.xxhash64(text)))
            .when(F.size(content_words) == F.size(words), unanchored)
            .otherwise(anchored)
        )

    def words_to_signatures(words: Column) -> Column:
        content_words = F.filter(words, lambda word: ~word.isin(*anchors))
        return let(
            content_words, lambda bound_content: build_signatures(words, bound_content)
        )

    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.sort_array(F.array_distinct(let(words, words_to_signatures)))


def fingerprint(signature_set: Column) -> Column:
    """Format a signature set as a string of space-separated hexadecimal hashes."""
    return F.array_join(
        F.transform(signature_set, lambda signature: F.hex(signature)), " "
    )


def length_partition(signature_set: Column, threshold: float) -> Column:
    """Partition sets by size so pairs meeting ``threshold`` are at most one partition apart."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    # Widen the partitions slightly so that rounding errors can't separate a matching pair.
    return F.floor(F.log(F.size(signature_set)) / (0.001 - math.log(threshold)))


def likeness(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below ``threshold``.

    A length filter skips the intersection when the set sizes alone rule out a match.
    """
    sizes = (F.size(left), F.size(right))
    min_similarity = F.lit(Decimal(str(threshold)))

    def compute_jaccard(overlap: Column) -> Column:
        union_size = sizes[0] + sizes[1] - overlap
        return F.when(
            overlap >= min_similarity * union_size, overlap / union_size
        ).otherwise(0.0)

    passes_length_filter = F.least(*sizes) >= min_similarity * F.greatest(*sizes)
    return F.when(
        passes_length_filter,
        let(F.size(F.array_intersect(left, right)), compute_jaccard),
    ).otherwise(0.0)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``signatures`` of each document.

    Null text is treated as empty, and long texts keep all their signatures. Rows are deduplicated
    by id, keeping the lexicographically greatest text, and rows with a null id are dropped. Other
    columns are ignored, and empty input produces no rows.
    """
    return get_document_texts(docs).select(
        "doc_id", signatures(F.col("text")).alias("signatures")
    )


def compare_versions(
    df: DataFrame, version_cols: Sequence[str], threshold: float = 0.8
) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``version_cols``, such as revisions.

    Returns ``doc_id``, ``text`` with its ``fingerprint`` and ``length_partition``, and each version
    with ``<version>_fingerprint``, ``<version>_likeness`` (the exact Jaccard similarity) and
    ``<version>_is_duplicate`` (whether it meets ``threshold``). If only the duplicate flag is
    selected, sets are intersected only when they are in the same or adjacent partitions and pass
    the length filter.

    A null text or version is treated as empty, and two empty texts match. Every row is compared,
    including duplicates and rows with a null id. Other columns are ignored, and empty input
    produces no rows.
    """
    texts = df.select("doc_id", *map(plain_text, ("text", *version_cols)))
    with_signatures = texts.withColumns(
        {f"_{name}": signatures(F.col(name)) for name in texts.columns[1:]}
    )
    text_sigs = F.col("_text")
    partition = length_partition(text_sigs, threshold)
    output_cols = {"fingerprint": fingerprint(text_sigs), "length_partition": partition}
    for name in version_cols:
        version_sigs = F.col(f"_{name}")
        is_candidate = F.abs(length_partition(version_sigs, threshold) - partition) <= 1
        output_cols[f"{name}_fingerprint"] = fingerprint(version_sigs)
        output_cols[f"{name}_likeness"] = likeness(text_sigs, version_sigs)
        output_cols[f"{name}_is_duplicate"] = is_candidate & (
            likeness(text_sigs, version_sigs, threshold) > 0
        )
    return with_signatures.select(
        *texts.columns, *(column.alias(name) for name, column in output_cols.items())
    )


def find_matches(
    queries: DataFrame, docs: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """For each query document, find all ``docs`` whose Jaccard similarity meets ``threshold``.

    Returns ``query_id``, ``doc_id`` and ``likeness``. Both inputs are processed by
    :func:`fingerprint_documents`. Candidates come from prefix filtering: a match can be missing at
    most k = floor((1 - threshold) * n) of a query's n signatures, so only the k + 1 rarest are
    looked up, in the same and adjacent length partitions.
    """
    queries, docs = (stored(fingerprint_documents(df)) for df in (queries, docs))

    def explode_signatures(df: DataFrame) -> DataFrame:
        partition = length_partition(F.col("signatures"), threshold)
        with_size = df.withColumns(
            {"size": F.size("signatures"), "partition": partition}
        )
        return with_size.select(
            "doc_id", "size", "partition", F.explode("signatures").alias("spot")
        )

    query_sigs = explode_signatures(queries).toDF(
        "query_id", "query_size", "home", "spot"
    )
    lookup_keys = broadcast_if_small(
        query_sigs.select("spot").distinct(), query_sigs.count()
    )
    index = stored(
        lookup_join(
            explode_signatures(docs).drop("size"), lookup_keys, "spot", "left_semi"
        )
    )
    with_doc_freq = lookup_join(
        query_sigs, index.groupBy("spot").count(), "spot", "left"
    )
    rarity_rank = (
        F.row_number().over(Window.partitionBy("query_id").orderBy("count", "spot")) - 1
    )
    max_missing = F.col("query_size") * F.lit(1 - Decimal(str(threshold)))
    probes = (
        with_doc_freq.withColumn("rarer", rarity_rank)
        .filter(F.col("rarer") <= max_missing)
        .selectExpr(
            "query_id", "spot", "explode(sequence(home - 1, home + 1)) AS partition"
        )
    )
    candidates = (
        probes.join(index, ["spot", "partition"])
        .select("query_id", "doc_id")
        .distinct()
    )
    joined = lookup_join(
        lookup_join(candidates, queries.toDF("query_id", "asked"), "query_id"),
        docs,
        "doc_id",
    )
    similarity = likeness(F.col("asked"), F.col("signatures"), threshold).alias(
        "likeness"
    )
    return joined.select("query_id", "doc_id", similarity).filter("likeness > 0")
