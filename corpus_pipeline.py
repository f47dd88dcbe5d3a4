"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. All stages
but the last return rows of ``docs`` unchanged. To keep the token files, pass a new output folder:

    spark-submit corpus_pipeline.py /data/corpus /data/tokens --work-dir /data/stages
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from packlane.llm import queries
from packlane.llm.corpus import (
    freeing_shuffles,
    deduplicate_documents,
    anti_join_documents,
)
from packlane.llm.decontamination import find_contamination
from packlane.llm.jaccard_join import near_duplicate_components
from packlane.llm.mixing import apply_mix, plan_mix
from packlane.session import build_session, create_scratch_folder
from packlane.sources.tables import Table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Without labels, none are rejected.

    In this stage and the next three, null text is treated as empty and long text is not truncated.
    Rows are deduplicated by id, keeping the maximum text value, and rows with a null id are
    dropped. Other columns pass through regardless of name, and empty input gives empty output.
    """
    docs = deduplicate_documents(docs)
    scores = queries.score_quality(docs, queries.read_table(spark, sf_dir, "labels"))
    return anti_join_documents(docs, scores.filter("predicted = 0"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Documents with no words are all kept."""
    docs = deduplicate_documents(docs)
    return anti_join_documents(
        docs, near_duplicate_components(docs).filter("component_id != doc_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    docs = deduplicate_documents(docs)
    contamination = find_contamination(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )
    return anti_join_documents(docs, contamination.filter("n_hit > 0"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, keeping its id, to match the source weights."""
    docs = deduplicate_documents(docs)
    return apply_mix(docs, plan_mix(docs, queries.rotating_weights(docs)))


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row, including duplicates, as token ids and return an index into the files.

    Null or empty text is encoded as just the end token, long text is not truncated, and rows with a
    null id sort first. Other columns are ignored, and empty input gives no rows. Without ``output``
    the files go to shared scratch space, which lasts for the lifetime of the application.
    """
    return queries.write_and_index_tokens(
        docs, output or f"{create_scratch_folder(spark)}/tokens"
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the documents, checkpointing intermediate results as Parquet.

    If ``work_dir`` is set, checkpoints are kept there under the stage names. Rerunning with the
    same ``work_dir`` resumes after the last completed stage, so different input needs a different
    ``work_dir``. ``output`` must always be a new folder.
    """
    work_dir = work_dir or create_scratch_folder(spark)
    docs = queries.read_table(spark, sf_dir)
    *selection_stages, (_, write_stage) = STAGES
    for name, stage in selection_stages:
        checkpoint = Table(spark, f"{work_dir}/{name}")
        if not checkpoint.exists():
            stage_df = stage(spark, docs, sf_dir)
            with freeing_shuffles(spark):
                checkpoint.replace(stage_df)
        docs = checkpoint.read_with_bookkeeping()
    return write_stage(spark, docs, sf_dir, output)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the token files")
    parser.add_argument(
        "--work-dir", help="folder for the stages' results, to resume a run from"
    )
    args = parser.parse_args()
    index = run(build_session(), args.corpus, args.output, args.work_dir)
    index.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
