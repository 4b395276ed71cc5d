"""Finding benchmark passages in a corpus by a prefix-filtered set join.

Each benchmark item is cut into windows of its own size (13 words, or the whole item if
it is shorter).  A text that contains a window contains all of its shingles, so one
necessary shingle is enough to find it: the one that is rarest in the corpus.  The
places of these shingles in the texts bound where a window can start and end, and the
words there are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessellate.llm.storage import save

#: All but ASCII signs and controls, as listed characters, which the regex engine looks up at once.
LETTERS = r"0123456789abcdefghijklmnopqrstuvwxyz\x80-\x{10FFFF}"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Benchmark windows sent to every task at a time (some 200 bytes each); larger benchmarks take several passes.
WINDOWS_PER_PASS = 100_000
#: Keys of candidate texts sent to every task at most (8 bytes each); more are joined by shuffle.
KEYS_PER_TASK = 1_000_000


def words_of(text: Column) -> Column:
    """Letters, digits and non-ASCII characters, with A-Z in lower case; none for null."""
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(f"[{LETTERS}]++"), F.lit(0)), F.array().cast("array<string>"))


def _shingle(words: str, at: str, size: int) -> Column:
    return F.expr(f"xxhash64({', '.join(f'{words}[{at} + {i}]' for i in range(size))})")


def _windows(items: DataFrame, size: int) -> DataFrame:
    """Distinct windows of all items with the ids of their items."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words")).where("size(words) > 0")
    starts = words.select("item_id", "words", F.explode(F.expr(f"sequence(0, greatest(size(words) - {size}, 0))")).alias("at"))
    return starts.select("item_id", F.expr(f"slice(words, at + 1, {size})").alias("window")).groupBy("window").agg(
        F.collect_set("item_id").alias("items"))


def _known_shingles(texts: DataFrame, shingles: DataFrame, size: int) -> DataFrame:
    """Places (text_key, place, shingle) at which the texts hold one of the given shingles."""
    placed = texts.select("text_key", words_of(F.col("text")).alias("words")).select(
        "text_key", "words", F.posexplode("words").alias("place", "_")).where(f"place <= size(words) - {size}")
    return placed.select("text_key", "place", _shingle("words", "place", size).alias("shingle")).join(F.broadcast(shingles), "shingle")


def _found(texts: DataFrame, windows: DataFrame, size: int) -> DataFrame:
    """Where the windows occur: (text_key, start, length, items)."""
    own = windows.select("*", F.posexplode(F.expr(f"transform(sequence(0, size(window) - {size}), i -> "
                                                  f"xxhash64({', '.join(f'window[i + {k}]' for k in range(size))}))")).alias("offset", "shingle"))
    own = save(own, "decontamination")
    # All texts are cut into words once; later steps read only the places and texts that can matter.
    known = save(_known_shingles(texts, own.select("shingle").distinct(), size), "decontamination")
    rarity = known.groupBy("shingle").agg(F.count("*").alias("n"))
    prefix = own.join(rarity, "shingle").groupBy("window").agg(
        F.min_by(F.struct("shingle", "offset", "items"), F.struct("n", "shingle", "offset")).alias("p"), F.count("*").alias("present"))
    # A window with a shingle that no text has is in no text.
    prefix = save(prefix.where(f"present = size(window) - {size - 1}").select("window", "p.*"), "decontamination")
    # Copies of a text share their key, so each place is a candidate once.
    starts = save(known.join(F.broadcast(prefix), "shingle").where("place >= offset").select(
        "text_key", F.expr("place - offset").alias("start"), "window", "items").distinct(), "decontamination")
    keys = save(starts.select("text_key").distinct(), "decontamination")
    if keys.count() <= KEYS_PER_TASK:
        keys = F.broadcast(keys)
    words = texts.join(keys, "text_key", "left_semi").dropDuplicates(["text_key"]).select("text_key", words_of(F.col("text")).alias("words"))
    return words.join(starts, "text_key").where(
        "start + size(window) <= size(words) and slice(words, start + 1, size(window)) = window").select(
        "text_key", "start", F.size("window").alias("length"), "items")


def find_benchmark_passages(texts: DataFrame, items: DataFrame, window: int = 13, shingle: int = 5,
                            percent: int = 5) -> DataFrame:
    """Add to each row of ``texts`` (column text) what it shares with ``items`` (item_id, text).

    Adds ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``item_ids``
    (sorted as strings) and ``contaminated`` (hit words are at least ``percent`` of all).
    Null, empty and wordless texts and items match nothing; an item shorter than a window
    must occur whole; repeated rows get equal results; columns named like the added ones
    are replaced.
    """
    added = ("n_words", "n_hit", "item_ids", "contaminated", "text_key")
    texts = texts.drop(*added)
    keyed = texts.select("text", F.xxhash64("text").alias("text_key"))
    windows = save(_windows(items, window), "decontamination")
    passes = max(1, -(-windows.count() // WINDOWS_PER_PASS))
    hits = None
    for size, group in ((shingle, f"size(window) >= {shingle}"), (1, f"size(window) < {shingle}")):
        some = windows.where(group)
        if some.isEmpty():
            continue
        for k in range(passes):
            part = _found(keyed, some.where(F.expr(f"pmod(xxhash64(window, 7), {passes}) = {k}")), size)
            hits = part if hits is None else hits.union(part)
    out = texts.withColumn("text_key", F.xxhash64("text")).withColumn("n_words", F.coalesce(
        F.regexp_count("text", F.lit(f"[{UPPER}{LETTERS}]++")), F.lit(0)).cast("long"))
    if hits is None:
        return out.drop("text_key").withColumns({
            "n_hit": F.lit(0).cast("long"), "item_ids": F.array().cast("array<string>"), "contaminated": F.lit(False)})
    # Occurrences at one place count once, however many copies of a text there are.
    places = hits.groupBy("text_key", "start").agg(F.max("length").alias("length"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    merged = places.groupBy("text_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "length"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids"))
    covered = F.expr("""aggregate(spans, named_struct('n', 0L, 'to', 0),
        (s, x) -> named_struct('n', s.n + greatest(0, x.start + x.length - greatest(s.to, x.start)),
                               'to', greatest(s.to, x.start + x.length)), s -> s.n)""")
    merged = save(merged.select("text_key", covered.alias("n_hit"), "item_ids"), "decontamination")
    if merged.count() <= WINDOWS_PER_PASS:
        merged = F.broadcast(merged)
    return out.join(merged, "text_key", "left").drop("text_key").withColumns({
        "n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"),
        "item_ids": F.coalesce("item_ids", F.array().cast("array<string>"))}).withColumn(
        "contaminated", F.expr(f"n_hit > 0 and 100 * n_hit >= {percent} * n_words"))
