"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages but the last
return input rows with every column unchanged, regardless of column names or nulls. Texts are never truncated,
and every stage accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from churnspark.llm import jobs
from churnspark.llm.jaccard_join import JaccardJoin
from churnspark.llm.mixing import resample_documents
from churnspark.llm.quality import drop_low_quality
from churnspark.llm.tables import load_documents
from churnspark.llm.toxicity import drop_toxic
from churnspark.sources.tables import write_table
from churnspark.workspace import create_scratch_folder, short_lived_scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts. Duplicates are kept."""
    return drop_low_quality(docs)


def keep_non_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier chain trained on the labels in ``sf_dir``. Null text counts as empty."""
    return drop_toxic(
        docs, jobs.toxicity_chain(spark, sf_dir), jobs.TOXICITY_THRESHOLDS
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ID per group. Rows with no words or no ID are kept."""
    return JaccardJoin(docs).deduplicated()


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target weight. Empty texts are dropped."""
    return resample_documents(docs, jobs.DEFAULT_MIX_CONFIG)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Upsampled documents are packed once per copy."""
    return jobs.packing_manifest(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("toxicity", keep_non_toxic),
    ("near_duplicates", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage writes Parquet for the next one to read, and its intermediate tables are deleted as soon as it finishes.
    """
    docs = load_documents(spark, sf_dir)
    folder = create_scratch_folder(spark)
    for name, stage in STAGES:
        with short_lived_scratch(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
