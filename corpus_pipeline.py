"""Five-stage pipeline that turns raw documents into the token IDs of a training mix.

Each stage takes a Spark session, the previous stage's output and the input table directory. Its
result is written to Parquet and read back by the next stage, so losing an executor requires
recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from closecall.llm import queries
from closecall.llm.exact_dedup import drop_exact_duplicates
from closecall.llm.mixing import apply_mix
from closecall.llm.simhash import drop_near_duplicates
from closecall.session import new_work_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on labelled data. Empty texts are kept."""
    return queries.train_holdout_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and treating null as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to each source's target. Empty texts are dropped."""
    return apply_mix(docs, queries.plan_default_mix(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token IDs with digests of the IDs and decoded text. Null text yields no tokens."""
    return queries.encode_with_bpe(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mix_sources", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to table `documents`. Their tables go below `spark.checkpoint.dir`."""
    work_dir = new_work_dir(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}.parquet")
        docs = queries.read_table(spark, work_dir, name)
    return docs
