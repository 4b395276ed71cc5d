"""Whole-table jobs ``job(spark, root)`` over the document tables under ``root``.

Each job applies one operator of this package to its whole table and returns one
compact row per input row: ids, counts and digests of the operator's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessellate.llm.cotraining import score_quality
from tessellate.llm.decontamination import find_benchmark_passages
from tessellate.llm.disclosure import KINDS, count_of, sanitise, span_text
from tessellate.llm.jaccard_join import similar_text_groups
from tessellate.llm.language_model import score_texts
from tessellate.llm.nearest_vectors import top_inner_products
from tessellate.llm.repeated_passages import remove_repeated_passages
from tessellate.llm.resharding import hashed_layout, reshard, rewrite_shards
from tessellate.llm.source_mixing import mix_sources
from tessellate.llm.storage import save
from tessellate.llm.token_alignment import align_tokens, encode_texts, tokenizer_files
from tessellate.llm.turn_repair import repair_turns, repaired_conversations
from tessellate.llm.vector_duplicates import near_duplicate_vectors
from tessellate.sources.tables import table_path


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without their repeated passages of 35 words: counts and a digest of what is left."""
    kept = remove_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents grouped by shared five-word shingles (Jaccard 0.75 or more), with the smallest id of each group."""
    groups = similar_text_groups(_table(spark, root, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages found in each document, and whether they make up 5 percent of it."""
    found = find_benchmark_passages(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, repeats counted."""
    mix = mix_sources(_table(spark, root, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def resharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents moved from 12 hashed shards to 16 of equal bytes, read back from the files written."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    written = rewrite_shards(reshard(docs, hashed_layout(F.col("text"), 12), 12, 16))
    return written.select("doc_id", "size", F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings linked at cosine 0.95 or more; the smallest id of each group is kept."""
    return near_duplicate_vectors(_table(spark, root, "embeddings").select("vec_id", "embedding"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: how much of each kind, and where."""
    found = sanitise(_table(spark, root, "documents").select("doc_id", "text"))
    counts = [count_of(F.col("base"), k).alias(f"n_{name[0]}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_text(F.col("base")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a model of six sevenths of them; the rest is held out."""
    held_out = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(7)) == 2
    scores = score_texts(_table(spark, root, "documents").select("doc_id", "text"), ~held_out)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is of low quality or toxic, and whether it is rejected."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return score_quality(docs, _table(spark, root, "labels")).select("doc_id", "reject_probability", "rejected")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten embeddings with the highest inner product for each one whose id is divisible by 100."""
    rows = _table(spark, root, "embeddings").select("vec_id", "embedding")
    return top_inner_products(rows, F.col("vec_id") % 100 == 0)


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer lie against each other in each document."""
    encoded = save(encode_texts(_table(spark, root, "documents"), *tokenizer_files()), "token_alignment")
    return align_tokens(encoded, *tokenizer_files()).withColumnsRenamed({"n_first": "n_a", "n_second": "n_b"})


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text of each conversation."""
    repairs = save(repair_turns(turns), "turn_repair")
    lines = F.transform("turns", lambda t: F.concat_ws(":", t["role"], t["text"]))
    whole = repaired_conversations(turns, repairs).select(
        F.col("conv_id").alias("_conv_id"), F.sha2(F.array_join(lines, "\n"), 256).alias("repaired_sha256"))
    return repairs.join(whole, F.col("conv_id").eqNullSafe(F.col("_conv_id"))).drop("_conv_id")
