"""Five-stage pipeline that builds a training mix from a table of crawled documents.

Every stage takes ``(spark, docs, sf_dir)`` and preserves the schema of ``docs``, including extra
columns. The first stage drops null, blank and short texts, and the second drops duplicate rows.
Nulls in other columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.documents import without
from tillroll.llm.mixing import mix_sources
from tillroll.llm.plans import read_corpus_table
from tillroll.llm.quality import score_quality
from tillroll.llm.simhash import drop_near_duplicates
from tillroll.llm.substrings import cut_repeated_passages
from tillroll.scratch import Workspace, materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely low quality, based on the quality rules' votes."""
    return without(docs, score_quality(docs).filter("not kept"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest ID in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of earlier passages of 20 or more words, and drop documents left empty."""
    return cut_repeated_passages(docs, window=20)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the ``benchmark`` table."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight, with at most two copies of each document."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing to Parquet between stages."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_stage) = STAGES
    with Workspace() as workspace:
        for name, stage in upstream_stages:
            docs = workspace.replace(docs, stage(spark, docs, sf_dir), name)
        return materialize(final_stage(spark, docs, sf_dir), final_name)
