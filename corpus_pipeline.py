"""The corpus pipeline: from raw documents to shards for training.

Good documents are kept, near copies and benchmark passages removed, sources mixed, and the
rest dealt to shards.  Each stage takes (session, documents, folder of the tables) and works
on all that the one before has kept; ``run`` applies them one after another.
"""

from pyspark.sql import DataFrame, SparkSession

from leadflow.llm.contamination import without_passages
from leadflow.llm.frames import show_library
from leadflow.llm.mixing import mix_sources
from leadflow.llm.near_duplicates import without_near_duplicates
from leadflow.llm.quality import fit_quality, keep_good
from leadflow.llm.sharding import assign_shards
from leadflow.session import run_id, shared_folder

SHARD_BYTES = 64 << 20


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are likelier good than poor, as learnt from ``labels``."""
    return keep_good(docs, fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")), least_score=0.5)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return without_near_duplicates(docs, words_per_shingle=5, percent=80)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of ``benchmark``."""
    return without_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    return mix_sources(docs, max_repeats=2.0).select(docs.columns)


def sharded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with the shard of at most ``SHARD_BYTES`` of text that each belongs to."""
    return assign_shards(docs, SHARD_BYTES)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("source mixing", mixed_sources),
    ("sharding", sharded_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; what each keeps is stored under the shared checkpoint folder."""
    show_library(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    target = f"{shared_folder(spark)}/corpus_{run_id()}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
