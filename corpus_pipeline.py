"""Build a training mix from raw documents: filter, deduplicate, decontaminate, mask PII and mix.

Each stage takes the Spark session, the output of the previous stage and the corpus directory.
Every stage drops input columns other than `DOCUMENT_COLUMNS`, processes texts without truncation,
and returns an empty DataFrame for empty input. Duplicate rows are removed in the second stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logkiln.llm.contamination import drop_contaminated
from logkiln.llm.frames import materialize_step
from logkiln.llm.mixing import explode_copies
from logkiln.llm.near_duplicates import drop_near_duplicates
from logkiln.llm.personal_data import mask_pii
from logkiln.llm.quality import evaluate_quality
from logkiln.llm.queries import read_corpus_table, build_standard_mix
from logkiln.storage.scratch import clearing_scratch

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null and empty texts are dropped."""
    return (
        evaluate_quality(docs, keep=DOCUMENT_COLUMNS)
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document per near-duplicate cluster. Texts without words are all kept."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null texts are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Null texts stay null."""
    masked = mask_pii(docs.select(*DOCUMENT_COLUMNS))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the standard mix, one row per sampled `copy`. Null is treated as a separate source."""
    mixed = build_standard_mix(docs.select(*DOCUMENT_COLUMNS))
    return explode_copies(mixed).select(*DOCUMENT_COLUMNS, "copy")


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", mask),
    ("mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Only the final output remains in shared scratch storage."""
    return _run_stages(len(STAGES), spark, sf_dir)


def _run_stages(num_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the first `num_stages` stages, deleting each intermediate once the next is written."""
    if not num_stages:
        return read_corpus_table(spark, sf_dir, "documents")
    stage_name, stage_fn = STAGES[num_stages - 1]
    with clearing_scratch() as retain:
        docs = _run_stages(num_stages - 1, spark, sf_dir)
        return retain(materialize_step(stage_fn(spark, docs, sf_dir), stage_name)).rows
