"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Handling of nulls, empty and very long texts, duplicate rows and empty tables is documented by each
stage's operator. Extra columns pass through regardless of name, except that the last stage
overwrites any that collide with the columns it adds.
"""

from pyspark.sql import DataFrame, SparkSession

from spyhop.llm.corpus import read_table
from spyhop.llm.decontamination import drop_contaminated
from spyhop.llm.mixing import MixingPlan
from spyhop.llm.near_dedup import drop_near_duplicates
from spyhop.llm.quality_rules import drop_low_quality
from spyhop.llm.sharding import shard_documents
from spyhop.scale.lineage import materialize_as_table
from spyhop.session import new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the static quality rules or the rules learned from ``labels``."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to match its target share of the word count."""
    return MixingPlan(docs).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and a position within that shard."""
    return shard_documents(docs, new_scratch_path(spark, "slot-map"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs
