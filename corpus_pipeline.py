"""A training corpus from raw documents, in five stages.

Rejected documents go, one of each group of near-duplicates stays, contaminated
documents go, sources are mixed to their target weights, and what is left is written in
shards of equal size.  Each stage is written to the cluster's shared folder and read
again by the next, so a lost executor never costs an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.llm.cotraining import score_quality
from tessellate.llm.decontamination import find_benchmark_passages
from tessellate.llm.jaccard_join import similar_text_groups
from tessellate.llm.resharding import hashed_layout, reshard, rewrite_shards
from tessellate.llm.source_mixing import take_mix
from tessellate.llm.storage import save
from tessellate.sources.tables import table_path

SHARDS_BEFORE, SHARDS = 12, 16


def drop_rejected(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    scored = score_quality(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return scored.where("not rejected").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of similar texts, and all texts without words.

    Null and repeated ids are told apart by their texts; rows repeated whole are copies too.
    """
    groups = similar_text_groups(docs).where("n_shingles > 0")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")
    kept = groups.groupBy("group_key").agg(F.min(order).alias("k")).select(F.col("k.doc_id").alias("_id"), F.col("k.text_key").alias("_text"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    keyed = docs.select(row, F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"),
                        F.coalesce(F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]")), F.lit(False)).alias("worded"))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_text"))
    unique = keyed.join(kept, same, "left_semi").dropDuplicates(["id", "text_key"])
    return unique.where("worded").union(keyed.where("not worded")).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    found = find_benchmark_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return found.where("not contaminated").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    return take_mix(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The corpus in shards of equal bytes, as written."""
    return rewrite_shards(reshard(docs, hashed_layout(F.col("text"), SHARDS_BEFORE), SHARDS_BEFORE, SHARDS))


STAGES = [
    ("quality classifier", drop_rejected),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"corpus_pipeline/{name.replace(' ', '_')}")
    return docs
