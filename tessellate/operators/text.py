"""Essay copy detection over a whole corpus.

Pipeline: tokens -> lemmas -> content sequence -> word n-grams (shingles).
Pairs are scored by n-gram containment (the overlap coefficient,
``100 * shared / min(size_a, size_b)``).  Sentence-level similarity then looks
inside the pairs whose n-gram scores are inconclusive.

Everything runs as Spark joins and aggregations over exploded rows; the only
Python on executors is the character-level sequence matcher and the comparison
of a source's sentences with those of its suspects.
"""

from __future__ import annotations

import difflib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.group import GroupedData

from tessellate.session import reliable_checkpoint

# Maximal runs of Unicode letters, digits and underscore.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"
# A token, or any other single character that is not white space.
WORD_PATTERN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_\p{IsWhite_Space}]"

DEFAULT_FUNCTION_WORDS = ["the", "a", "an", "and", "of", "to", "in", "is", "it", "that"]

COPY_THRESHOLD = 70.0
SENTENCE_THRESHOLD = 60.0
#: Sentence pairs that one task forms, about.
TASK_PAIRS = 250_000
#: Sentence pairs, and suspect sentences, that are searched for first matches at a time, at most.
PROBED_PAIRS, PROBED_SENTENCES = 4_000_000, 20_000
#: Sentence pairs whose words are returned at a time, about.
BATCH_PAIRS = 8192
#: Cells of a table of sentences by words.
WORD_CELLS = 1 << 22
#: Synonym pairs that are sent to all tasks, at most; more are joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000
VERDICTS = [(5, "true_copy"), (4, "near_copy"), (3, "rearranged")]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_array(text: Column | str) -> Column:
    """Lower-cased word tokens of a text in order; empty for null text."""
    t = F.lower(_col(text))
    return F.coalesce(F.regexp_extract_all(t, F.lit(TOKEN_PATTERN), F.lit(0)),
                      F.array().cast("array<string>"))


def unique_docs(essays: DataFrame) -> DataFrame:
    """Each essay once per doc_id (repeated rows are identical copies)."""
    return essays.dropDuplicates(["doc_id"])


def tokenize(essays: DataFrame) -> DataFrame:
    """Lower-cased tokens of every essay, in text order, and their number."""
    docs = unique_docs(essays).select("doc_id", token_array("text").alias("tokens"))
    return docs.select("doc_id", "tokens", F.size("tokens").cast("int").alias("n_tokens"))


def word_stats(essays: DataFrame) -> DataFrame:
    """Words with repeats and distinct words per essay; each punctuation mark is a word."""
    words = F.regexp_extract_all(F.lower(F.col("text")), F.lit(WORD_PATTERN), F.lit(0))
    docs = unique_docs(essays).select("doc_id", words.alias("w"))
    return docs.select("doc_id",
                       F.coalesce(F.size("w"), F.lit(0)).cast("int").alias("n_words"),
                       F.coalesce(F.size(F.array_distinct("w")), F.lit(0)).cast("int").alias("n_distinct"))


def remove_function_words(tokens: DataFrame, words: list[str] | str | None = None) -> DataFrame:
    """Tokens without the given function words (compared ignoring case), order kept.

    ``words`` is a list, or the name of one of Spark's stop-word lists (such as
    ``"english"``); an empty list removes nothing.
    """
    if isinstance(words, str):
        from pyspark.ml.feature import StopWordsRemover
        words = StopWordsRemover.loadDefaultStopWords(words)
    words = DEFAULT_FUNCTION_WORDS if words is None else words
    lowered = F.array(*[F.lit(w.lower()) for w in words]) if words else F.array().cast("array<string>")
    kept = F.filter(F.col("tokens"), lambda x: ~F.array_contains(lowered, F.lower(x)))
    return tokens.select("doc_id", kept.alias("tokens"))


def _lemma_table(lexicon: DataFrame) -> DataFrame:
    return lexicon.where(F.col("lemma").isNotNull()).select(F.col("form").alias("_form"),
                                                            F.col("lemma").alias("_lemma"))


def lemmatise(tokens: DataFrame, lexicon: DataFrame, key: str = "doc_id") -> DataFrame:
    """Replace every token (the first included) by its lexicon lemma where there is one.

    Tokens are exploded with their positions, joined to the lexicon (a fixed-size
    dictionary the optimizer broadcasts after its size check) and gathered back in
    order, per document.
    """
    exploded = tokens.select(key, F.posexplode_outer("tokens").alias("_pos", "_tok"))
    lex = _lemma_table(lexicon)
    joined = exploded.join(lex, exploded["_tok"] == lex["_form"], "left")
    item = F.when(F.col("_pos").isNotNull(),
                  F.struct(F.col("_pos"), F.coalesce(F.col("_lemma"), F.col("_tok")).alias("l")))
    regrouped = joined.groupBy(key).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return regrouped.select(key, F.transform("_items", lambda s: s["l"]).alias("lemmas"))


def content_sequences(essays: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per essay: lemmatised tokens with every repeat after the first occurrence removed."""
    lem = lemmatise(tokenize(essays), lexicon)
    return lem.select("doc_id", F.array_distinct("lemmas").alias("content"))


def _ngrams_of_size(seq: Column, n: int) -> Column:
    """Array of (n, pos, ngram) for the n-grams of one size; empty when the sequence is shorter."""
    count = F.greatest(F.size(seq) - F.lit(n - 1), F.lit(0))
    positions = F.slice(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), 1, count)

    def gram(i: Column) -> Column:
        return F.struct(F.lit(n).alias("n"), i.cast("int").alias("pos"),
                        F.array_join(F.slice(seq, i, n), " ").alias("ngram"))

    return F.transform(positions, gram)


def _ngram_structs(seq: Column, sizes: list[int]) -> Column:
    """Array of (n, pos, ngram) for all n-grams of the given sizes of a sequence."""
    return F.concat(*[_ngrams_of_size(seq, n) for n in sizes])


def shingles(essays: DataFrame, lexicon: DataFrame, sizes: list[int] | None = None) -> DataFrame:
    """Distinct word n-grams (n = 2..5 by default) of every essay's content sequence."""
    sizes = sizes or [2, 3, 4, 5]
    content = content_sequences(essays, lexicon)
    return content.select("doc_id", F.inline(_ngram_structs(F.col("content"), sizes))) \
        .select("doc_id", F.col("n").cast("int").alias("n"), "pos", "ngram")


def ngram_containment(shingle_rows: DataFrame, sizes: list[int] | None = None,
                      threshold: float = COPY_THRESHOLD) -> DataFrame:
    """Every unordered essay pair and n whose containment score exceeds ``threshold``.

    Essays with identical n-gram sets (exact copies) are collapsed to one
    representative first - found by a fingerprint (size and two hash sums),
    then verified exactly against the representative - representatives are
    searched with
    :func:`_containment_search`, and the answer is expanded back to every pair
    of their copies.  Copies of one text pair with each other at 100.  A large
    group of copies therefore costs its output rows, never its n-grams times
    its pairs.
    """
    members, found = _copies_and_links(shingle_rows, sizes or [3, 4, 5], threshold)
    ma = members.select(F.col("rep").alias("ra"), "n", F.col("doc_id").alias("x"))
    mb = members.select(F.col("rep").alias("rb"), "n", F.col("doc_id").alias("y"))
    across = (found.select(F.col("doc_a").alias("ra"), F.col("doc_b").alias("rb"), "n", "shared", "score")
              .join(ma, ["ra", "n"]).join(mb, ["rb", "n"])
              .select(F.least("x", "y").alias("doc_a"), F.greatest("x", "y").alias("doc_b"), "n", "shared", "score"))
    copies_a = members.select("rep", "n", F.col("doc_id").alias("doc_a"), "m")
    copies_b = members.select("rep", "n", F.col("doc_id").alias("doc_b"))
    within = (copies_a.join(copies_b, ["rep", "n"]).where(F.col("doc_a") < F.col("doc_b"))
              .select("doc_a", "doc_b", "n", F.col("m").alias("shared"), F.lit(100.0).alias("score")))
    return across.unionByName(within)


def copy_links(shingle_rows: DataFrame, n: int = 5, threshold: float = COPY_THRESHOLD) -> DataFrame:
    """Links ``(src, dst)`` that connect the same essays as all pairs of :func:`ngram_containment`.

    Each of k copies of a text is linked to one of them only: k - 1 rows, not one for each pair.
    """
    members, found = _copies_and_links(shingle_rows, [n], threshold)
    copies = members.where(F.col("doc_id") != F.col("rep"))
    return found.select(F.col("doc_a").alias("src"), F.col("doc_b").alias("dst")).unionByName(
        copies.select(F.col("rep").alias("src"), F.col("doc_id").alias("dst")))


def _copies_and_links(shingle_rows: DataFrame, sizes: list[int], threshold: float) -> tuple[DataFrame, DataFrame]:
    """Essays with their representative (doc_id, n, m, rep), and the scored pairs of representatives."""
    # Saved once: every later step reads these rows instead of running the text pipeline again.
    s = reliable_checkpoint(shingle_rows.where(F.col("n").isin(sizes)).select("doc_id", "n", "ngram"))
    # Fingerprint of each essay's n-gram set: size and two order-free hash sums.
    prime = F.lit(2147483647)
    h1, h2 = F.pmod(F.xxhash64("ngram"), prime), F.pmod(F.hash("ngram").cast("bigint"), prime)
    prints = s.groupBy("doc_id", "n").agg(F.count(F.lit(1)).alias("m"), F.sum(h1).alias("_h1"),
                                          F.sum(h2).alias("_h2"))
    first = prints.groupBy("n", "m", "_h1", "_h2").agg(F.min("doc_id").alias("_rep0"))
    guess = prints.join(first, ["n", "m", "_h1", "_h2"]).select("doc_id", "n", "m", "_rep0")
    # Verify each copy against its representative exactly (all m n-grams shared);
    # one that is not an exact copy stays its own representative.
    others = guess.where(F.col("doc_id") != F.col("_rep0"))
    rep_grams = s.select(F.col("doc_id").alias("_rep0"), "n", "ngram")
    same = (others.join(s, ["doc_id", "n"]).join(rep_grams, ["_rep0", "n", "ngram"])
            .groupBy("doc_id", "n", "m").agg(F.count(F.lit(1)).alias("_shared"))
            .where(F.col("_shared") == F.col("m")).select("doc_id", "n", F.lit(True).alias("_copy")))
    members = guess.join(same, ["doc_id", "n"], "left").select(
        "doc_id", "n", "m", F.when(F.col("_copy"), F.col("_rep0")).otherwise(F.col("doc_id")).alias("rep"))
    members = reliable_checkpoint(members)
    rep_rows = s.join(members.where(F.col("doc_id") == F.col("rep")).select("doc_id", "n"), ["doc_id", "n"])
    return members, _containment_search(rep_rows, sizes, threshold)


def _containment_search(shingle_rows: DataFrame, sizes: list[int], threshold: float) -> DataFrame:
    """Containment search over essays whose n-gram sets are all different.

    Exact, without comparing all pairs.  For a pair, let A be the essay with
    fewer n-grams (ties: smaller id).  A score above t% needs more than
    ``t% * |A|`` shared n-grams, so any ``|A| - floor(t% * |A|)`` of A's n-grams
    must contain a shared one.  Each essay probes the full index with only that
    many of its n-grams - the rarest ones, to keep candidate lists short - and
    only partners at least as large; candidates are then verified by an exact
    count of shared n-grams.
    """
    s = shingle_rows.where(F.col("n").isin(sizes)).select("doc_id", "n", "ngram")
    by_doc = Window.partitionBy("doc_id", "n")
    # Document frequency of each n-gram (an aggregate, combined map-side, so a
    # very common n-gram never gathers in one task) and n-gram count of each
    # essay, then each essay's n-grams ranked rarest first.  Checkpointed once:
    # every later step reads these rows instead of recomputing the text pipeline.
    freq = s.groupBy("n", "ngram").agg(F.count(F.lit(1)).alias("df"))
    ranked = (s.join(freq, ["n", "ngram"])
              .withColumn("m", F.count(F.lit(1)).over(by_doc))
              .withColumn("_r", F.row_number().over(by_doc.orderBy("df", "ngram")))
              )
    ranked = reliable_checkpoint(ranked)
    prefix_len = F.col("m") - F.floor(F.col("m") * F.lit(threshold / 100) - F.lit(1e-9))
    probes = ranked.where(F.col("_r") <= prefix_len).select(
        F.col("doc_id").alias("a"), "n", "ngram", F.col("m").alias("m_a"))
    index = ranked.select(F.col("doc_id").alias("b"), "n", "ngram", F.col("m").alias("m_b"))
    larger = (F.col("m_b") > F.col("m_a")) | ((F.col("m_b") == F.col("m_a")) & (F.col("b") > F.col("a")))
    candidates = probes.join(index, ["n", "ngram"]).where(larger).select("a", "b", "n", "m_a").distinct()
    a_grams = ranked.select(F.col("doc_id").alias("a"), "n", "ngram")
    b_grams = ranked.select(F.col("doc_id").alias("b"), "n", "ngram")
    shared = (candidates.join(a_grams, ["a", "n"]).join(b_grams, ["b", "n", "ngram"])
              .groupBy("a", "b", "n", "m_a").agg(F.count(F.lit(1)).alias("shared")))
    scored = shared.withColumn("score", F.col("shared") * F.lit(100.0) / F.col("m_a"))
    return scored.where(F.col("score") > F.lit(threshold)).select(
        F.least("a", "b").alias("doc_a"), F.greatest("a", "b").alias("doc_b"), "n", "shared", "score")


def essay_pairs(essays: DataFrame) -> DataFrame:
    """Every (suspect, source) pair of one assignment, both texts present."""
    # Texts stay where they are: only whether there is one is needed.
    docs = unique_docs(essays.select("doc_id", "assignment_id", "role", F.col("text").isNotNull().alias("_has"))).where("_has")
    sus = docs.where(F.col("role") == "suspect").select("assignment_id", F.col("doc_id").alias("suspect_id"))
    src = docs.where(F.col("role") == "source").select("assignment_id", F.col("doc_id").alias("source_id"))
    return sus.join(src, "assignment_id")


def copy_verdict(essays: DataFrame, shingle_rows: DataFrame,
                 threshold: float = COPY_THRESHOLD) -> DataFrame:
    """Per assignment pair: 5-, 4- and 3-gram containment scores and the first verdict passed.

    Shared n-grams are counted by joining suspect and source n-grams of the same
    assignment on (assignment, n, n-gram), so work follows shared n-grams rather
    than every n-gram of every pair.
    """
    pairs = essay_pairs(essays)
    roles = unique_docs(essays).select("doc_id", "assignment_id", "role")
    grams = shingle_rows.where(F.col("n").isin(3, 4, 5)).select("doc_id", "n", "ngram") \
        .join(roles, "doc_id")
    grams = reliable_checkpoint(grams)
    sizes = grams.groupBy("doc_id").agg(*[
        F.count(F.when(F.col("n") == n, F.lit(1))).alias(f"m{n}") for n in (3, 4, 5)])
    sus = grams.where(F.col("role") == "suspect").select("assignment_id", "n", "ngram",
                                                         F.col("doc_id").alias("suspect_id"))
    src = grams.where(F.col("role") == "source").select("assignment_id", "n", "ngram",
                                                        F.col("doc_id").alias("source_id"))
    shared = sus.join(src, ["assignment_id", "n", "ngram"]).groupBy("suspect_id", "source_id").agg(*[
        F.count(F.when(F.col("n") == n, F.lit(1))).alias(f"s{n}") for n in (3, 4, 5)])
    sz_s = sizes.select(F.col("doc_id").alias("suspect_id"), *[F.col(f"m{n}").alias(f"ms{n}") for n in (3, 4, 5)])
    sz_t = sizes.select(F.col("doc_id").alias("source_id"), *[F.col(f"m{n}").alias(f"mt{n}") for n in (3, 4, 5)])
    rows = pairs.join(sz_s, "suspect_id", "left").join(sz_t, "source_id", "left") \
        .join(shared, ["suspect_id", "source_id"], "left")
    scores = {}
    for n in (3, 4, 5):
        ms, mt = F.coalesce(F.col(f"ms{n}"), F.lit(0)), F.coalesce(F.col(f"mt{n}"), F.lit(0))
        scores[n] = F.when((ms > 0) & (mt > 0),
                           F.coalesce(F.col(f"s{n}"), F.lit(0)) * F.lit(100.0) / F.least(ms, mt))
    rows = rows.select("assignment_id", "suspect_id", "source_id",
                       scores[5].alias("score5"), scores[4].alias("score4"), scores[3].alias("score3"))
    verdict = F.when(F.col("score5") > threshold, F.lit("true_copy")) \
        .when(F.col("score4") > threshold, F.lit("near_copy")) \
        .when(F.col("score3") > threshold, F.lit("rearranged")) \
        .otherwise(F.lit("inconclusive"))
    return rows.withColumn("verdict", verdict)


def _ratio(a: str | None, b: str | None) -> float | None:
    if a is None or b is None:
        return None
    return difflib.SequenceMatcher(None, a, b).ratio() * 100.0


@F.pandas_udf(T.DoubleType())
def _sequence_ratio(suspect: pd.Series, source: pd.Series) -> pd.Series:
    return pd.Series([_ratio(a, b) for a, b in zip(suspect, source)], dtype="float64")


def sequence_similarity(pairs: DataFrame, essays: DataFrame) -> DataFrame:
    """Matching-block ratio (times 100) of suspect and source raw texts, suspect first.

    The ratio is asymmetric.  Pairs are spread by key before the Python matcher
    runs, so long texts do not pile up in one task.
    """
    texts = unique_docs(essays).select("doc_id", "text")
    t_sus = texts.select(F.col("doc_id").alias("suspect_id"), F.col("text").alias("_sus"))
    t_src = texts.select(F.col("doc_id").alias("source_id"), F.col("text").alias("_src"))
    rows = pairs.select("suspect_id", "source_id").join(t_sus, "suspect_id").join(t_src, "source_id")
    rows = rows.repartition("suspect_id", "source_id")
    return rows.select("suspect_id", "source_id", _sequence_ratio("_sus", "_src").alias("similarity"))


def split_sentences(essays: DataFrame) -> DataFrame:
    """Sentence pieces of every essay, split at each '.', empty pieces dropped."""
    pieces = F.filter(F.split(F.col("text"), r"\.", -1), lambda x: x != F.lit(""))
    docs = unique_docs(essays).where(F.col("text").isNotNull()).select("doc_id", pieces.alias("_p"))
    return docs.select("doc_id", F.posexplode("_p").alias("_i", "sentence")) \
        .select("doc_id", (F.col("_i") + 1).cast("int").alias("pos"), "sentence")


def sentence_words(sentences: DataFrame, lexicon: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per sentence, L (tokens with repeats) and its lemmatised word set; and the synsets of those words.

    Returns ``(words, synsets)``: ``words`` has one row per sentence with ``words``
    sorted by code point; ``synsets`` one row per (sentence, word, synset id) for
    words whose lexicon entry (form equal to the lemmatised word) has synsets.
    """
    toks = sentences.select("doc_id", "pos", F.explode_outer(token_array("sentence")).alias("_tok"))
    lex = _lemma_table(lexicon)
    lem = toks.join(lex, toks["_tok"] == lex["_form"], "left") \
        .select("doc_id", "pos", F.coalesce("_lemma", "_tok").alias("word"))
    words = lem.groupBy("doc_id", "pos").agg(F.count("word").cast("int").alias("n_tokens"),
                                             F.array_sort(F.collect_set("word")).alias("words"))
    lem = lem.where(F.col("word").isNotNull()).distinct()
    syn = lexicon.select(F.col("form").alias("_f"), F.explode("synsets").alias("synset"))
    synsets = lem.join(syn, lem["word"] == syn["_f"], "inner").select("doc_id", "pos", "word", "synset")
    return words, synsets


def sentence_pairs(pairs: DataFrame, words: DataFrame, suspect: list[str] | None = None,
                   source: list[str] | None = None) -> DataFrame:
    """Every suspect sentence against every source sentence of each given essay pair.

    ``suspect`` and ``source`` name further columns to take from either side.  Tasks get about
    ``TASK_PAIRS`` sentence pairs each, however many suspects or sentences one source meets.
    """
    pairs = pairs.select("suspect_id", "source_id")
    counts = words.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n"))
    load = (pairs.join(counts.select(F.col("doc_id").alias("suspect_id"), F.col("_n").alias("_s")), "suspect_id")
            .join(counts.select(F.col("doc_id").alias("source_id"), F.col("_n").alias("_t")), "source_id")
            .groupBy("source_id").agg(F.sum(F.col("_s") * F.col("_t")).alias("_load")))
    parts = reliable_checkpoint(load.select("source_id", "_load", F.ceil(F.col("_load") / TASK_PAIRS).cast("int").alias("_parts")))
    tasks = int((parts.agg(F.sum("_load")).first()[0] or 0) // TASK_PAIRS) + 1
    ws = words.select(F.col("doc_id").alias("suspect_id"), F.col("pos").alias("suspect_pos"),
                      F.col("n_tokens").alias("L"), F.col("words").alias("sw"), *(suspect or []))
    wt = words.select(F.col("doc_id").alias("source_id"), F.col("pos").alias("source_pos"),
                      F.col("words").alias("tw"), *(source or []))
    part = F.pmod(F.xxhash64("suspect_id", "suspect_pos"), F.col("_parts")).cast("int")
    left = pairs.join(parts, "source_id").join(ws, "suspect_id").withColumn("_part", part).drop("_parts", "_load")
    right = wt.join(parts, "source_id").withColumn("_part", F.explode(F.expr("sequence(0, _parts - 1)"))).drop("_parts", "_load")
    keys = ["source_id", "_part"]
    return left.repartition(tasks, *keys).join(right.repartition(tasks, *keys).hint("merge"), keys).drop("_part")


def token_set_compare(sent_pairs: DataFrame) -> DataFrame:
    """Shared words and words on one side only, each sorted by code point.

    The word sets are sorted already, and these functions keep the order of their first argument.
    """
    s, t = F.col("sw"), F.col("tw")
    return sent_pairs.select("suspect_id", "source_id", "suspect_pos", "source_pos",
                             F.array_intersect(s, t).alias("shared"),
                             F.array_except(s, t).alias("suspect_only"),
                             F.array_except(t, s).alias("source_only"))


def synonym_pair_counts(pairs: DataFrame, words: DataFrame, synsets: DataFrame) -> DataFrame:
    """Synonym pairs (suspect-only word, source-only word sharing a synset) per sentence pair.

    Found by joining both sides' words on synset id - so the work follows actual
    synonym hits, never every word pair of every sentence pair - then dropping
    pairs where either word also occurs on the other side.  Only sentence pairs
    with at least one synonym pair appear.
    """
    ks = synsets.select(F.col("doc_id").alias("suspect_id"), F.col("pos").alias("suspect_pos"),
                        F.col("word").alias("u"), "synset")
    kt = synsets.select(F.col("doc_id").alias("source_id"), F.col("pos").alias("source_pos"),
                        F.col("word").alias("v"), "synset")
    hits = (pairs.select("suspect_id", "source_id").join(ks, "suspect_id").join(kt, ["source_id", "synset"])
            .where(F.col("u") != F.col("v"))
            .select("suspect_id", "source_id", "suspect_pos", "source_pos", "u", "v").distinct())
    w_long = words.select("doc_id", "pos", F.explode("words").alias("word"))
    in_t = w_long.select(F.col("doc_id").alias("source_id"), F.col("pos").alias("source_pos"),
                         F.col("word").alias("u"))
    in_s = w_long.select(F.col("doc_id").alias("suspect_id"), F.col("pos").alias("suspect_pos"),
                         F.col("word").alias("v"))
    only = hits.join(in_t, ["source_id", "source_pos", "u"], "left_anti") \
        .join(in_s, ["suspect_id", "suspect_pos", "v"], "left_anti")
    return only.groupBy("suspect_id", "source_id", "suspect_pos", "source_pos").agg(
        F.count(F.lit(1)).alias("n_pairs"))


def with_synonyms(sent_pairs: DataFrame, syn_counts: DataFrame) -> DataFrame:
    """Attach the synonym pair count (0 when none) to every sentence pair."""
    keys = ["suspect_id", "source_id", "suspect_pos", "source_pos"]
    return sent_pairs.join(syn_counts, keys, "left").withColumn(
        "n_pairs", F.coalesce(F.col("n_pairs"), F.lit(0).cast("bigint")))


def synonym_matches(scored_pairs: DataFrame) -> DataFrame:
    """Synonym pair count per sentence pair (see :func:`with_synonyms`)."""
    return scored_pairs.select("suspect_id", "source_id", "suspect_pos", "source_pos", "n_pairs")


def sentence_similarity(scored_pairs: DataFrame) -> DataFrame:
    """``(L - U + S) / L * 100`` per sentence pair with L > 0 (not capped at 100).

    L counts the suspect sentence's tokens with repeats, U its distinct words the
    source lacks and S the synonym pairs between both sides' unmatched words.
    """
    u = F.size(F.array_except(F.col("sw"), F.col("tw")))
    score = (F.col("L") - u + F.col("n_pairs")) / F.col("L") * F.lit(100.0)
    return scored_pairs.where(F.col("L") > 0).select(
        "suspect_id", "source_id", "suspect_pos", "source_pos", score.alias("score"))


def first_sentence_match(scores: DataFrame, threshold: float = SENTENCE_THRESHOLD) -> DataFrame:
    """Per suspect sentence, the first source sentence (in text order) scoring above ``threshold``."""
    # Aggregates of fixed size, so that no sentence pair is sorted or spilled.
    return scores.where(F.col("score") > threshold).groupBy("suspect_id", "source_id", "suspect_pos").agg(
        F.min_by("score", "source_pos").alias("score"), F.min("source_pos").alias("source_pos")).select(
        "suspect_id", "source_id", "suspect_pos", "source_pos", "score")


def plagiarism_report(verdicts: DataFrame, sentences: DataFrame, matches: DataFrame) -> DataFrame:
    """Verdict per pair, plus sentence match statistics for inconclusive pairs."""
    n_sent = sentences.groupBy(F.col("doc_id").alias("suspect_id")).agg(
        F.count(F.lit(1)).cast("int").alias("_ns"))
    agg = matches.groupBy("suspect_id", "source_id").agg(
        F.count(F.lit(1)).cast("int").alias("_nm"), F.sum("score").alias("_ss"))
    rows = verdicts.select("suspect_id", "source_id", "verdict") \
        .join(n_sent, "suspect_id", "left").join(agg, ["suspect_id", "source_id"], "left")
    inc = F.col("verdict") == "inconclusive"
    ns = F.coalesce(F.col("_ns"), F.lit(0))
    nm = F.coalesce(F.col("_nm"), F.lit(0))
    has = inc & (ns > 0)
    return rows.select(
        "suspect_id", "source_id", "verdict",
        F.when(inc, ns).cast("int").alias("n_sentences"),
        F.when(inc, nm).cast("int").alias("n_matched"),
        F.when(has, nm * F.lit(100.0) / ns).alias("pct_matched"),
        F.when(has, F.coalesce(F.col("_ss"), F.lit(0.0)) / ns).alias("similarity"))


def exact_duplicates(essays: DataFrame) -> DataFrame:
    """Essays whose whole text is shared by another essay, with the first id and copy count.

    Copies are counted with a partial aggregation on (64-bit hash, text) - one
    small row per distinct text however many copies it has - and the copy groups
    are joined back on the same exact key, so equality never rests on the hash.
    """
    docs = unique_docs(essays).where(F.col("text").isNotNull()
                                     & ~F.col("text").rlike(r"^[\p{IsWhite_Space}]*$"))
    keyed = docs.select("doc_id", F.xxhash64("text").alias("_h"), "text")
    groups = keyed.groupBy("_h", "text").agg(F.min("doc_id").alias("first_doc_id"),
                                            F.count(F.lit(1)).alias("n_copies")) \
        .where(F.col("n_copies") >= 2)
    return keyed.join(groups, ["_h", "text"]).select("doc_id", "first_doc_id", "n_copies")


def near_duplicates(shingle_rows: DataFrame, min_similarity: float = 0.6, n: int = 5,
                    tables: int = 8, features: int = 1 << 22, seed: int = 7) -> DataFrame:
    """Approximate search for essay pairs with high n-gram Jaccard similarity (MinHash LSH).

    Each essay's n-gram set is hashed into a sparse binary vector; MinHash with
    ``tables`` independent hash tables proposes candidate pairs (a pair with
    Jaccard J is proposed with probability ``1 - (1 - J) ** tables``) and the
    join keeps candidates whose Jaccard distance between the vectors is at most
    ``1 - min_similarity``.  ``j_est`` is that vector similarity (n-grams that
    collide in the hashing space are counted once).
    """
    from pyspark.ml.feature import HashingTF, MinHashLSH

    sets = shingle_rows.where(F.col("n") == n).groupBy("doc_id").agg(F.collect_list("ngram").alias("grams"))
    vec = HashingTF(inputCol="grams", outputCol="v", numFeatures=features, binary=True).transform(sets)
    model = MinHashLSH(inputCol="v", outputCol="h", numHashTables=tables, seed=seed).fit(vec)
    pairs = model.approxSimilarityJoin(vec, vec, 1.0 - min_similarity, distCol="d")
    pairs = pairs.where(F.col("datasetA.doc_id") < F.col("datasetB.doc_id"))
    return pairs.select(F.col("datasetA.doc_id").alias("doc_a"), F.col("datasetB.doc_id").alias("doc_b"),
                        (F.lit(1.0) - F.col("d")).alias("j_est"))


def connected_components(edges: DataFrame, max_iterations: int = 10000) -> DataFrame:
    """Connected components of an undirected edge list ``(src, dst)``: label = smallest vertex id.

    Each round every vertex takes the smallest label among itself and its
    neighbours, then jumps to its label's label (pointer jumping), so long
    chains converge in a logarithmic number of rounds.  Rounds repeat until no
    label changes; each round's labels are checkpointed to the shared
    checkpoint folder so lineage stays one round deep.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"),
                                                               F.col("src").alias("dst"))).distinct()
    both = reliable_checkpoint(both)
    labels = reliable_checkpoint(both.select(F.col("src").alias("v")).distinct().withColumn("label", F.col("v")))
    for _ in range(max_iterations):
        proposals = both.join(labels.withColumnRenamed("v", "src"), "src") \
            .select(F.col("dst").alias("v"), "label")
        spread = labels.unionByName(proposals).groupBy("v").agg(F.min("label").alias("label"))
        jumped = spread.join(spread.select(F.col("v").alias("label"), F.col("label").alias("_up")), "label", "left") \
            .select("v", F.least("label", F.coalesce("_up", "label")).alias("label"))
        new = reliable_checkpoint(jumped)
        changed = new.join(labels.withColumnRenamed("label", "_old"), "v") \
            .where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("v").alias("doc_id"), F.col("label").alias("cluster_id"),
                                              F.col("size").alias("cluster_size"))


def synonym_partners(lexicon: DataFrame) -> DataFrame:
    """Pairs of different lexicon forms (u, v) that share at least one synset id."""
    syn = lexicon.select("form", F.explode("synsets").alias("synset"))
    a = syn.select(F.col("form").alias("u"), "synset")
    b = syn.select(F.col("form").alias("v"), "synset")
    return a.join(b, "synset").where(F.col("u") != F.col("v")).select("u", "v").distinct()


def with_open_synonyms(words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add to each sentence its synonym pairs of which it holds one word and lacks the other.

    ``gives`` names the pairs (own word, missing word), ``takes`` the same pairs as (missing
    word, own word).  A suspect and a source sentence have exactly those synonym pairs between
    their unmatched words that the suspect gives and the source takes.
    """
    partners = reliable_checkpoint(synonym_partners(lexicon))
    if partners.count() <= MAX_BROADCAST_ROWS:
        partners = F.broadcast(partners)

    def pair(x: str, y: str) -> Column:
        return F.concat(F.length(x), F.lit(" "), x, y)  # the length tells where the second word begins

    found = (words.select("doc_id", "pos", "words", F.explode("words").alias("u")).join(partners, "u")
             .where(~F.expr("array_contains(words, v)")).groupBy("doc_id", "pos")
             .agg(F.collect_list(pair("u", "v")).alias("gives"), F.collect_list(pair("v", "u")).alias("takes")))
    none = F.array().cast("array<string>")
    return words.join(found, ["doc_id", "pos"], "left").select(
        *words.columns, F.coalesce("gives", none).alias("gives"), F.coalesce("takes", none).alias("takes"))


def scored_sentence_pairs(pairs: DataFrame, words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every sentence pair of the given essay pairs (see :func:`sentence_pairs`) with its synonym pair count.

    Both sentences bring all that the count needs, so sentence pairs are never shuffled or stored.
    """
    words = with_open_synonyms(words, lexicon)
    rows = sentence_pairs(pairs, words, suspect=["gives"], source=["takes"])
    return rows.withColumn("n_pairs", F.size(F.array_intersect("gives", "takes")).cast("bigint")).drop("gives", "takes")


def _sentences_that_meet(pairs: DataFrame, words: DataFrame) -> GroupedData:
    """Sentences grouped by source: all of the source's own with some of its suspects' sentences.

    Groups hold at most about ``PROBED_PAIRS`` sentence pairs, and every pair is in one of them.
    """
    pairs = pairs.select("suspect_id", "source_id")
    counts = words.groupBy("doc_id").agg(F.count(F.lit(1)).alias("_n"))
    load = reliable_checkpoint(
        pairs.join(counts.select(F.col("doc_id").alias("suspect_id"), F.col("_n").alias("_s")), "suspect_id")
        .join(counts.select(F.col("doc_id").alias("source_id"), F.col("_n").alias("_t")), "source_id")
        .groupBy("source_id").agg(F.sum(F.col("_s") * F.col("_t")).alias("_load"), F.sum("_s").alias("_s")))
    parts = load.select("source_id", F.ceil(F.greatest(F.col("_load") / PROBED_PAIRS, F.col("_s") / PROBED_SENTENCES)).cast("int").alias("_parts"))
    tasks = int((load.agg(F.sum("_load")).first()[0] or 0) // TASK_PAIRS) + 1
    places = pairs.join(parts, "source_id").select(F.col("suspect_id").alias("doc_id"), "source_id", "_parts", F.lit(True).alias("suspect")) \
        .union(parts.select("source_id", "source_id", "_parts", F.lit(False)))
    part = F.expr("explode(if(suspect, array(cast(pmod(xxhash64(doc_id, pos), _parts) as int)), sequence(0, _parts - 1)))")
    rows = words.join(places, "doc_id").select("source_id", part.alias("_part"), "suspect", "doc_id", "pos", "n_tokens", "words")
    return rows.repartition(tasks, "source_id", "_part").groupBy("source_id", "_part")


def compare_word_sets(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """The rows of :func:`token_set_compare` for every sentence pair of the given essay pairs.

    Words are compared as numbers where the sentences meet, a whole source at a time.
    """
    return _sentences_that_meet(pairs, words).applyInArrow(
        _compare_sentences, "suspect_id long, source_id long, suspect_pos int, source_pos int, "
                            "shared array<string>, suspect_only array<string>, source_only array<string>")


def _compare_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = pa.Table.from_batches(batches)
    lists = rows["words"].combine_chunks()
    coded = lists.flatten().dictionary_encode()
    word, sizes = coded.indices.to_numpy(), lists.value_lengths().to_numpy()
    cuts, suspect = np.concatenate(([0], np.cumsum(sizes))), rows["suspect"].to_numpy()
    left, source = np.flatnonzero(suspect), np.flatnonzero(~suspect)
    doc_id, pos, source_id = (rows[c].to_numpy() for c in ("doc_id", "pos", "source_id"))
    own = np.zeros(len(coded.dictionary), bool)
    block = max(1, min(BATCH_PAIRS, WORD_CELLS // max(len(own), 1)))

    def lists_of(parts: list[np.ndarray], lengths: list[np.ndarray]) -> pa.ListArray:
        offsets = np.concatenate(([0], np.cumsum(np.concatenate(lengths)))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, coded.dictionary.take(pa.array(np.concatenate(parts))))

    for b in range(0, len(source), block):
        some = source[b : b + block]
        theirs = np.concatenate([word[cuts[j] : cuts[j + 1]] for j in some])
        held = np.zeros((len(some), len(own)), bool)
        held[np.repeat(np.arange(len(some)), sizes[some]), theirs] = True
        step = max(1, BATCH_PAIRS // len(some))
        for a in range(0, len(left), step):
            found = [([], []) for _ in range(3)]
            for i in left[a : a + step]:
                mine = word[cuts[i] : cuts[i + 1]]
                both = held[:, mine]
                n, all_mine = both.sum(1), np.broadcast_to(mine, both.shape)
                own[mine] = True
                parts = ((all_mine[both], n), (all_mine[~both], len(mine) - n), (theirs[~own[theirs]], sizes[some] - n))
                own[mine] = False
                for (codes, lengths), (c, k) in zip(found, parts, strict=True):
                    codes.append(c)
                    lengths.append(k)
            i, j = np.repeat(left[a : a + step], len(some)), np.tile(some, len(left[a : a + step]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id[i]), pa.array(source_id[i]), pa.array(pos[i]), pa.array(pos[j]), *(lists_of(*f) for f in found)],
                ["suspect_id", "source_id", "suspect_pos", "source_pos", "shared", "suspect_only", "source_only"])


def first_matches_by_probing(pairs: DataFrame, words: DataFrame, lexicon: DataFrame,
                             threshold: float = SENTENCE_THRESHOLD) -> DataFrame:
    """Per suspect sentence of each essay pair, the first source sentence scoring above ``threshold``.

    Each sentence is sent once to the sentences it meets, as its bare words; synonyms are looked up
    there, and only matches leave the task.
    """
    partners = reliable_checkpoint(synonym_partners(lexicon))
    if partners.count() > MAX_BROADCAST_ROWS:
        return first_sentence_match(sentence_similarity(scored_sentence_pairs(pairs, words, lexicon)), threshold)
    synonyms = pairs.sparkSession.sparkContext.broadcast(partners.toArrow())

    found = _sentences_that_meet(pairs, words).applyInArrow(
        _probe(synonyms, threshold), "suspect_id long, source_id long, suspect_pos int, source_pos int, score double")
    return first_sentence_match(found, threshold)


def _probe(synonyms: Broadcast, threshold: float):
    """Search the sentences of one source for the first match of each suspect sentence."""

    def probe(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("pos")
        lists = rows["words"].combine_chunks()
        coded = lists.flatten().dictionary_encode()
        word, sizes = coded.indices.to_numpy(), lists.value_lengths().to_numpy()
        cuts, n_tokens = np.concatenate(([0], np.cumsum(sizes))), rows["n_tokens"].to_numpy()
        suspect = rows["suspect"].to_numpy()
        left, source = np.flatnonzero(suspect & (n_tokens > 0)), np.flatnonzero(~suspect)
        by_suspect, by_source = (np.bincount(word[np.repeat(side, sizes)], minlength=len(coded.dictionary)) > 0 for side in (suspect, ~suspect))
        # Synonym pairs that a suspect and a source sentence here can have between them.
        u, v = (pc.index_in(synonyms.value[c], coded.dictionary).fill_null(-1).to_numpy() for c in ("u", "v"))
        some = (u >= 0) & (v >= 0)
        u, v = u[some], v[some]
        some = by_suspect[u] & by_source[v]
        u, v = u[some], v[some]
        used = by_suspect & by_source
        used[u] = used[v] = True
        column = np.where(used, np.cumsum(used) - 1, -1)
        width, u, v = int(used.sum()), column[u], column[v]
        block = max(1, min(1024, WORD_CELLS // max(width, len(u), 1)))

        def table(some: np.ndarray) -> np.ndarray:
            held = np.zeros((len(some), width), np.float32)
            for i, k in enumerate(some):
                own = column[word[cuts[k] : cuts[k + 1]]]
                held[i, own[own >= 0]] = 1
            return held

        best, score = np.full(len(suspect), -1), np.zeros(len(suspect))
        for b in range(0, len(source), block):
            theirs = table(source[b : b + block])
            takes = (theirs[:, v] * (1 - theirs[:, u])).T
            for a in range(0, len(left), block):
                own = left[a : a + block]
                own = own[best[own] < 0]
                if not len(own):
                    continue
                held = table(own)
                gained = held @ theirs.T + (held[:, u] * (1 - held[:, v])) @ takes
                n = n_tokens[own, None]
                scores = (n - sizes[own, None] + gained.astype(np.int64)) / n * 100.0
                first = (scores > threshold).argmax(1)
                at = np.flatnonzero(scores[np.arange(len(own)), first] > threshold)
                best[own[at]], score[own[at]] = source[b + first[at]], scores[at, first[at]]
        at = np.flatnonzero(best >= 0)
        return pa.table({"suspect_id": rows["doc_id"].take(at), "source_id": rows["source_id"].take(at), "suspect_pos": rows["pos"].take(at),
                         "source_pos": rows["pos"].take(best[at]), "score": score[at]})

    return probe
