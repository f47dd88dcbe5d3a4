"""Benchmark contamination detection using a prefix-filtered set join in the DataFrame API.

Each window of a benchmark item is a set of word shingles, all of which appear in any document
that contains the window. With shingles ordered by ascending corpus frequency, the prefix filter
therefore needs only the rarest one, which becomes the join key. Its offset within the window
determines the candidate's start position. Candidates outside the document's bounds are dropped,
and the rest are verified word for word.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packlane.llm.corpus import (
    semi_join_documents,
    join_on_doc_id,
    get_document_texts,
    let,
    stored,
)
from packlane.operators.joins import broadcast_if_small, lookup_join
from packlane.operators.ranking import first_per_group

# A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters.
# Java checks the ranges in order, so the most frequent characters come first.
_WORD_PATTERN = r"[a-z\x{80}-\x{10FFFF}A-Z0-9]+"

_SHINGLE_WORDS = 3


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Find every occurrence in ``docs`` of ``window_words`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. A shorter item forms a single window, and an item
    without words has none. Matching ignores ASCII punctuation, ASCII whitespace and A-Z case.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_hit`` (the number of matched
    words), ``spans`` (maximal ranges of matched words, as zero-based ``[begin, end)`` positions)
    and ``item_ids`` (the matched items, as sorted strings).

    Null or empty texts have no words, and long texts are not truncated. Items that share a window
    are all listed, and duplicate items are listed once. Items with a null id match words but
    aren't listed. Documents are deduplicated by ``doc_id``, keeping the text that sorts last, and
    rows with a null ``doc_id`` are dropped. Other columns are ignored. An empty benchmark produces
    no matches, and an empty corpus produces no rows.
    """
    docs = get_document_texts(docs)
    item_windows = stored(_build_item_windows(benchmark, window_words))
    shingles = stored(_build_window_shingles(item_windows.select("window").distinct()))
    count, widths = shingles.agg(
        F.count_distinct("shingle"), F.collect_set("width")
    ).first()

    lookup = broadcast_if_small(shingles.select("shingle").distinct(), count)
    shingle_positions = stored(
        _find_shingle_occurrences(docs, lookup, widths or [_SHINGLE_WORDS])
    )
    matches = shingle_positions.filter("shingle IS NOT NULL")
    prefixes = stored(_select_rarest_shingles(shingles, matches))
    candidates = stored(_candidates(matches, prefixes))
    occurrences = stored(
        _verify_candidates(candidates, semi_join_documents(docs, candidates))
    )

    word_counts = (
        shingle_positions.filter("position = 0").select("doc_id", "n_words").distinct()
    )
    return (
        word_counts.join(_summarize_matched_words(occurrences), "doc_id", "left")
        .join(_collect_matched_items(occurrences, item_windows), "doc_id", "left")
        .selectExpr(
            "doc_id",
            "bigint(n_words) AS n_words",
            "bigint(coalesce(n_hit, 0)) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _casefold_words(text: Column) -> Column:
    """Split text into case-folded words for the prefix filter.

    Folding all letters is much faster than folding only A-Z, and causes no false negatives. Sigma
    is the only letter with a context-dependent lowercase, so its two forms are normalized to one.
    """
    return _words(F.replace(F.lower(text), F.lit("ς"), F.lit("σ")))


def _build_item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    def build_windows(words: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
        )
        return F.transform(
            starts, lambda pos: F.array_join(F.slice(words, pos, window_words), " ")
        )

    windows = F.explode(let(_words(_ascii_lower(F.col("text"))), build_windows)).alias(
        "window"
    )
    items = benchmark.select(F.col("item_id").cast("string"), windows)
    return items.filter("window != ''").distinct()


def _explode_word_positions(rows: DataFrame, text: str, *kept: str) -> DataFrame:
    """Explode to one row per word ``position``, with ``n_words`` and its n-gram in ``run``.

    A text without words produces one row at position 0 with a null ``run``.
    """
    tokenized = rows.select(*kept, _casefold_words(F.col(text)).alias("words"))
    with_counts = tokenized.withColumn("n_words", F.size("words"))
    shifted = (
        F.slice("words", k + 1, "n_words").alias(f"w{k}") for k in range(_SHINGLE_WORDS)
    )
    ngrams = F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "run")
    return with_counts.select(*kept, "n_words", ngrams).fillna({"position": 0})


def _hash_shingle(width: int) -> Column:
    """Hash the first ``width`` words of ``run``. Nulls past the end of the text are ignored."""
    return F.xxhash64(*(f"run.w{k}" for k in range(width)))


def _build_window_shingles(windows: DataFrame) -> DataFrame:
    """Split each window into shingles. A window below the shingle width forms a single shingle."""
    width = F.least("n_words", F.lit(_SHINGLE_WORDS))
    ngrams = _explode_word_positions(windows, "window", "window")
    return ngrams.filter(F.col("position") + width <= F.col("n_words")).select(
        "window",
        F.col("n_words").alias("length"),
        F.col("position").alias("offset"),
        width.alias("width"),
        _hash_shingle(_SHINGLE_WORDS).alias("shingle"),
    )


def _find_shingle_occurrences(
    docs: DataFrame, lookup: DataFrame, widths: list[int]
) -> DataFrame:
    """Locate the ``lookup`` shingles in ``docs``, always keeping position 0 for its ``n_words``."""
    hashes = [_hash_shingle(width) for width in widths]
    key = hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes))
    shingles = (
        _explode_word_positions(docs, "text", "doc_id")
        .withColumn("seen", key)
        .drop("run")
    )
    joined = lookup_join(
        shingles, lookup.withColumn("seen", F.col("shingle")), "seen", "left"
    )
    return joined.filter("shingle IS NOT NULL OR position = 0").drop("seen")


def _select_rarest_shingles(shingles: DataFrame, matches: DataFrame) -> DataFrame:
    """Select each window's rarest shingle.

    Windows with a shingle that is missing from the corpus can't match and are dropped.
    """
    with_counts = lookup_join(
        shingles, matches.groupBy("shingle").count(), "shingle", "left"
    )
    rarest = first_per_group(with_counts, ["window"], ["count NULLS FIRST", "offset"])
    return rarest.filter("count > 0").select("shingle", "window", "length", "offset")


def _candidates(matches: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect candidate window positions per document by joining the materialized ``prefixes``."""
    count, text_bytes = prefixes.agg(
        F.count("*"), F.sum(F.octet_length("window"))
    ).first()
    prefixes = broadcast_if_small(prefixes, count, text_bytes or 0)
    begin = F.col("position") - F.col("offset")
    in_bounds = (begin >= 0) & (begin + F.col("length") <= F.col("n_words"))
    candidate = F.struct(begin.alias("begin"), "length", "window")
    joined = lookup_join(matches, prefixes, "shingle", where=in_bounds)
    return joined.groupBy("doc_id").agg(F.collect_list(candidate).alias("candidates"))


def _verify_candidates(candidates: DataFrame, docs: DataFrame) -> DataFrame:
    def filter_matches(words: Column) -> Column:
        def is_match(candidate: Column) -> Column:
            span_words = F.slice(words, candidate["begin"] + 1, candidate["length"])
            return _ascii_lower(F.array_join(span_words, " ")) == candidate["window"]

        return F.filter("candidates", is_match)

    occurrences = let(_words(F.col("text")), filter_matches).alias("occurrences")
    return join_on_doc_id(docs, candidates).select("doc_id", occurrences)


def _summarize_matched_words(occurrences: DataFrame) -> DataFrame:
    matched_ranges = F.transform(
        "occurrences",
        lambda hit: F.sequence(hit["begin"], hit["begin"] + hit["length"] - 1),
    )

    def build_span(begin: Column, last: Column) -> Column:
        return F.struct(begin.alias("begin"), (last + 1).alias("end"))

    def summarize(positions: Column) -> Column:
        starts = F.filter(
            positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
        )
        ends = F.filter(
            positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
        )
        spans = F.zip_with(starts, ends, build_span)
        return F.array(F.struct(F.size(positions).alias("n_hit"), spans.alias("spans")))

    positions = F.sort_array(F.array_distinct(F.flatten(matched_ranges)))
    return occurrences.select("doc_id", F.inline(let(positions, summarize)))


def _collect_matched_items(
    occurrences: DataFrame, item_windows: DataFrame
) -> DataFrame:
    window = F.explode(F.array_distinct("occurrences.window")).alias("window")
    items = lookup_join(occurrences.select("doc_id", window), item_windows, "window")
    return items.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
