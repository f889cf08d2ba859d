"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mask and tokenize raw documents.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
return the `documents` schema and pass extra columns through unchanged, regardless of their names. Every stage
processes long texts without truncation and returns an empty DataFrame for empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tarmac.llm import decontamination, jobs, near_duplicates, personal_data, repetition
from tarmac.workspace import materialise, scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, highly repetitive or symbol-heavy.

    Null or empty text counts as too short. Rows are evaluated independently, so duplicates get the same
    result. A metric exactly at its threshold passes.
    """
    return repetition.filter_by_quality(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (similarity threshold 0.8 on five-word shingles).

    Rows with null or empty text, or with a null id, are never matched and are kept. Rows that share an id are
    deduplicated to one row, chosen by content.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or fuzzy match of a passage from the `benchmark` table in `sf_dir`.

    Null or empty text never matches, and an empty benchmark drops nothing. Rows that share an id are dropped
    together, and rows with a null id are evaluated individually.
    """
    return decontamination.drop_contaminated(
        docs, jobs.read(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with their entity type, and recompute `n_chars`.

    No rows are dropped. Null text stays null, with a null `n_chars`. Duplicate rows are masked identically.
    Overlapping spans are merged into one mask, labelled with the type of the first span.
    """
    model = personal_data.fit_tagger_to_corpus(docs)
    masked = docs.withColumn("text", personal_data.mask_personal_data("text", model))
    return (
        masked.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else masked
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids, with digests of the ids and of the decoded text.

    Returns one row per input row, even for null or duplicate document ids. Null or empty text has no tokens.
    """
    return jobs.tokenize(spark, docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokenize", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materialising each result as Parquet in the shared folder.

    Once a stage's result is written, its intermediate data and materialised input are deleted.
    """
    docs = jobs.read_repartitioned(spark, sf_dir, "documents")
    input_cleanup = ExitStack()
    for _, stage in STAGES:
        with input_cleanup, scratch():
            result = stage(spark, docs, sf_dir)
            with scratch() as output_cleanup:
                docs = materialise(result)
                input_cleanup = output_cleanup.pop_all()
    return docs
