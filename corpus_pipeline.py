"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory. All but
the last return exactly the columns of ``documents``. Nulls, duplicate rows and ties are handled as
documented by the ``tallyrank.llm`` operators, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from tallyrank.llm.columns import WORD_PATTERN
from tallyrank.llm.inputs import read_table
from tallyrank.llm.line_templates import find_boilerplate
from tallyrank.llm.minhash import SimilarityConfig
from tallyrank.llm.mixing import plan_mix
from tallyrank.llm.near_duplicates import drop_near_duplicates
from tallyrank.llm.packing import assign_sequences
from tallyrank.llm.queries import (
    MIN_QUALITY,
    cycling_weights,
    standard_pieces,
    with_quality,
)
from tallyrank.llm.staging import workspace
from tallyrank.sources.scratch import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(min_percent=80)


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score, using a classifier trained on the labelled tables."""
    return (
        with_quality(docs, sf_dir).filter(col("score") >= MIN_QUALITY).select(*COLUMNS)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each boilerplate line from all but its first document, and drop emptied documents.

    Near-duplicates keep the passages they share with the original, because the next stage relies on
    those passages to detect and drop them.
    """
    docs = docs.select(*COLUMNS)
    boilerplate = find_boilerplate(
        docs, keep_first=True, near_copy_percent=NEAR_DUPLICATE_SIMILARITY.min_percent
    )
    stripped = boilerplate.strip(docs)
    return _recompute_n_chars(
        stripped.filter((col("n_dropped_lines") == 0) | col("text").rlike(WORD_PATTERN))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs.select(*COLUMNS), NEAR_DUPLICATE_SIMILARITY)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its weight. Upsampled copies keep the original ID."""
    return _recompute_n_chars(
        plan_mix(docs.select(*COLUMNS), cycling_weights(docs)).documents()
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids`` of each document chunk, with its ``sequence_id`` and ``offset``."""
    return assign_sequences(standard_pieces(docs))


PIPELINE_STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, materializing the output of each stage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in PIPELINE_STAGES)
    with workspace(spark) as persist_result:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir)).frame


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(*COLUMNS)
