"""Corpus operators with their production settings, exposed as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet``, plus ``benchmark.parquet`` and ``labels.parquet`` for
the queries that need them. Large values, such as texts and token ids, are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packlane.llm import lm_scoring, quality
from packlane.llm.decontamination import find_contamination
from packlane.llm.jaccard_join import near_duplicate_components
from packlane.llm.line_dedup import remove_similar_lines
from packlane.llm.mixing import plan_mix
from packlane.llm.running import count_before
from packlane.llm.substring_dedup import remove_repeated_strings
from packlane.llm.token_counts import length_histogram
from packlane.llm.token_files import read_tokens, write_tokens
from packlane.session import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
QUALITY_THRESHOLD = 0.7


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to ``fold`` out of ``n_folds`` folds."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code point order, nulls last."""
    sources = count_before(docs.select("source").distinct(), F.asc_nulls_last("source"))
    return sources.selectExpr("source", "before % 3 + 1 AS weight")


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents by token length and report how much each context length would retain."""
    return length_histogram(read_table(spark, data_dir), TOKENIZER_FILE)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 90% of the documents."""
    docs = read_table(spark, data_dir)
    held_out = in_fold(0, 10)
    model = lm_scoring.train(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    deduplicated = remove_similar_lines(read_table(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "text"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    docs = read_table(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


# Brute-force DuckDB equivalent, which checks every window size at every word position.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, FALSE AS is_item, text FROM documents
          UNION ALL SELECT item_id, TRUE, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0
), runs AS (
    SELECT id, is_item, size, len(words) AS n_words, unnest(starts) AS first,
        unnest([array_to_string(words[n:n + size - 1], ' ') FOR n IN starts]) AS run
    FROM (SELECT *, range(1, len(words) - size + 2) AS starts FROM texts, sizes)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id,
        unnest(range(doc.first, doc.first + doc.size)) AS word
    FROM runs doc JOIN runs item USING (run)
    WHERE NOT doc.is_item AND item.is_item AND item.size = least(item.n_words, 10)
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id, len(words)
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels."""
    return score_quality(
        read_table(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score ``docs``, excluding ``held_out`` labels from training to allow for validation."""
    held_out = in_fold(2, 4)
    scores = quality.train(docs, labels.filter(~held_out)).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's offset."""
    return write_and_index_tokens(
        read_table(spark, data_dir), f"{create_scratch_folder(spark)}/tokens"
    )


def write_and_index_tokens(docs: DataFrame, path: str) -> DataFrame:
    """Write token files to ``path`` and read back each document's offset, length and checksum."""
    write_tokens(docs, path, TOKENIZER_FILE, EOS_TOKEN_ID)
    tokens = read_tokens(docs.sparkSession, path)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return near_duplicate_components(read_table(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mix of the same size as the corpus."""
    docs = read_table(spark, data_dir)
    return plan_mix(docs, rotating_weights(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 200-byte substrings and summarize the result for each document."""
    return remove_repeated_strings(read_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
