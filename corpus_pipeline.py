"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. The first four stages only filter rows, preserving all values and
columns regardless of column names. Rows are matched on both id and text, so rows with a null or
duplicate id are filtered independently. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from plangap.llm.decontamination import find_contamination
from plangap.llm.language import identify_languages
from plangap.llm.queries import read_corpus_table, build_packed_layout
from plangap.llm.rows import anti_join_documents
from plangap.llm.simhash import deduplicate_by_group, group_by_simhash
from plangap.llm.toxicity import score_toxicity
from plangap.session import build_session
from plangap.sources.parquet import write_table
from plangap.sources.versions import current_version, publishing
from plangap.sources.workspace import cleaning_up, output_location


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with low language ID confidence, including those with null or empty text."""
    return anti_join_documents(docs, identify_languages(docs).filter("rejected"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is at or above the threshold for their language."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return anti_join_documents(docs, score_toxicity(docs, labels).filter("rejected"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id per SimHash group."""
    return deduplicate_by_group(
        docs, group_by_simhash(docs, shingle_words=3, max_distance=3)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an entire benchmark item or any of its word 10-grams."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return anti_join_documents(
        docs, find_contamination(docs, benchmark, window_words=10).filter("n_hit > 0")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the layout that packs all document tokens into 2,048-token sequences."""
    return build_packed_layout(docs)


STAGES = [
    ("language_id", keep_identified),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    output_dir: str | None = None,
    after: str | None = None,
) -> DataFrame:
    """Run the pipeline on the `documents` table and return the final stage's output.

    Each stage's output is published under the stage name and read back as input to the next stage.
    To resume an interrupted run, set `after` to the last stage published in `output_dir`.
    """
    if after is None:
        docs = read_corpus_table(spark, sf_dir, "documents")
        stages = STAGES
    elif published_dir := current_version(
        spark, output_location(spark, output_dir, after)
    ):
        n_completed = [name for name, _ in STAGES].index(after) + 1
        docs = read_corpus_table(spark, published_dir, "rows")
        stages = STAGES[n_completed:]
    else:
        raise ValueError(f"the stage {after} has published nothing in {output_dir}")
    for name, apply_stage in stages:
        with publishing(spark, output_dir, name) as version_dir, cleaning_up(spark):
            docs = write_table(apply_stage(spark, docs, sf_dir), version_dir, "rows")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output_dir", help="where each stage publishes its result")
    parser.add_argument("--after", choices=dict(STAGES), help="resume after this stage")
    options = parser.parse_args()
    run(
        build_session(),
        options.data_dir,
        output_dir=options.output_dir,
        after=options.after,
    )
