"""Word passages that suspect essays share with source essays.

A word is copied if it lies in five consecutive words that also stand in a source.  Each
run of five words is a hash of 96 bits, found by one join; the places found are merged into
stretches with a window over each pair of essays, so no pair of texts is ever compared.
Essays with equal words are searched once and their results repeated at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessellate.operators.text import token_array, unique_docs
from tessellate.session import reliable_checkpoint

#: Consecutive words that make a copy.
RUN = 5


def _essays(essays: DataFrame, keys: list[str]) -> DataFrame:
    """Essays with their words; those with equal keys, role and words share a ``text_id``."""
    docs = unique_docs(essays).select("doc_id", "role", *keys, token_array("text").alias("words"))
    docs = docs.withColumn("text_id", F.sha2(F.array_join("words", " "), 256))
    return reliable_checkpoint(docs.where(F.col("role").isin("suspect", "source")))


def _places(docs: DataFrame, role: str, keys: list[str]) -> DataFrame:
    """Each run of five words of the distinct texts of a role, with the place of its first word (from 1)."""
    texts = docs.where(F.col("role") == role).dropDuplicates([*keys, "text_id"])
    starts = texts.where(F.size("words") >= RUN).select(*keys, "text_id", "words", F.explode(F.sequence(F.lit(1), F.size("words") - RUN + 1)).alias("at"))
    run = [F.get("words", F.col("at") + (i - 1)) for i in range(RUN)]
    return starts.select(*keys, "text_id", F.xxhash64(*run).alias("h1"), F.hash(*run).alias("h2"), "at")


def _shared_runs(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Places of runs in suspect texts that a source text has too, with the first place there."""
    hashes = [*keys, "h1", "h2"]
    suspects = _places(docs, "suspect", keys).withColumnRenamed("text_id", "suspect_text")
    sources = _places(docs, "source", keys).groupBy(*hashes, F.col("text_id").alias("source_text")).agg(F.min("at").alias("source_at"))
    return suspects.join(sources, hashes).select(*keys, "suspect_text", "source_text", "at", "source_at")


def _stretches(places: DataFrame, keys: list[str]) -> DataFrame:
    """Merge runs of five words that overlap or touch: where each stretch starts and how many words it has."""
    order = Window.partitionBy(*keys).orderBy("at")
    new = F.coalesce(F.col("at") > F.lag("at").over(order) + RUN, F.lit(True))
    numbered = places.withColumn("new", new.cast("int")).withColumn("stretch", F.sum("new").over(order))
    return numbered.groupBy(*keys, "stretch").agg(
        F.min("at").alias("start_pos"), (F.max("at") - F.min("at") + RUN).alias("n_words"), F.min_by("source_at", "at").alias("source_pos"))


def copied_passages(essays: DataFrame) -> DataFrame:
    """Longest passages of each suspect essay that a source essay of its assignment has too.

    One row per pair and passage: ``start_pos`` (place of its first word, from 1), ``n_words``,
    the ``passage`` and ``source_pos``, where its first five words first stand in the source.
    """
    docs = _essays(essays, ["assignment_id"])
    keys = ["assignment_id", "suspect_text", "source_text"]
    found = _stretches(_shared_runs(docs, ["assignment_id"]), keys).drop("stretch")

    def named(role: str, *more: Column) -> DataFrame:
        return docs.where(F.col("role") == role).select("assignment_id", F.col("text_id").alias(f"{role}_text"), F.col("doc_id").alias(f"{role}_id"), *more)

    rows = found.join(named("source"), ["assignment_id", "source_text"]).join(named("suspect", F.col("words")), ["assignment_id", "suspect_text"])
    passage = F.array_join(F.slice("words", F.col("start_pos"), F.col("n_words")), " ")
    return rows.select("suspect_id", "source_id", "start_pos", "n_words", passage.alias("passage"), "source_pos")


def copied_share(essays: DataFrame) -> DataFrame:
    """How many words of each suspect essay stand in source essays of any assignment.

    ``n_copied`` counts words copied from at least one source, ``main_source`` is the one that
    gave most of them, ``main_words`` (the smallest id among equals).
    """
    docs = _essays(essays, [])
    shared = reliable_checkpoint(_shared_runs(docs, []))
    each = _stretches(shared, ["suspect_text", "source_text"]).groupBy("suspect_text", "source_text").agg(F.sum("n_words").alias("words_from"))
    sources = docs.where(F.col("role") == "source").groupBy(F.col("text_id").alias("source_text")).agg(F.min("doc_id").alias("source_id"))
    main = each.join(sources, "source_text").groupBy("suspect_text").agg(
        F.max_by(F.struct("source_id", "words_from"), F.struct("words_from", -F.col("source_id"))).alias("main"))
    places = shared.groupBy("suspect_text", "at").agg(F.min("source_at").alias("source_at"))
    total = _stretches(places, ["suspect_text"]).groupBy("suspect_text").agg(F.sum("n_words").alias("n_copied"))
    suspects = docs.where(F.col("role") == "suspect").select("doc_id", F.size("words").alias("n_words"), F.col("text_id").alias("suspect_text"))
    rows = suspects.join(total.join(main, "suspect_text"), "suspect_text", "left").withColumn("n_copied", F.coalesce("n_copied", F.lit(0)))
    return rows.select(F.col("doc_id").alias("suspect_id"), "n_words", F.col("n_copied").cast("int").alias("n_copied"),
                       F.when(F.col("n_words") > 0, 100 * F.col("n_copied") / F.col("n_words")).alias("pct_copied"),
                       F.col("main.source_id").alias("main_source"), F.coalesce("main.words_from", F.lit(0)).cast("int").alias("main_words"))
