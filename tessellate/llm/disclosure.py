"""Sanitising texts: personal data, and terms that give it away.

Patterns find e-mail and IP addresses, payment cards and phone numbers.  A term that
stands near one of these entities in several different passages, and hardly anywhere
else, reveals it: knowing the term leaves few bits of uncertainty about the entity.  The
corpus tells how many, and terms above a threshold are taken out as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessellate.llm.storage import save



def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


#: Kinds in their order, with what a text must hold for one, its pattern and a further test of a match.
#: A match may only begin where a run of its first characters begins (or the last match ended); with
#: possessive quantifiers the patterns take time in proportion to the text.
KINDS = (
    ("email", "@", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", None),
    ("ip", r"[0-9]\.[0-9]++\.[0-9]", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
     lambda m: F.forall(F.split(m, "[.]"), lambda p: F.regexp_like(p, F.lit("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))),
    ("card", r"[0-9](?:[\x20-]?[0-9]){11}", r"[0-9](?:[\x20-]?[0-9])++",
     lambda m: F.char_length(_digits(m)).between(12, 19) & F.call_function("luhn_check", _digits(m))),
    ("phone", "[+][0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: F.char_length(_digits(m)).between(9, 15)),
)
WORD = r"[0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ\x80-\x{10FFFF}]++"
#: Characters on each side of an entity that count as its passage.
NEAR = 60
#: Candidate terms sent to every task at a time; more are joined by shuffle.
MAX_BROADCAST_TERMS = 200_000
#: Matches whose offsets are summed up in one list.
CHUNK = 128
SPANS = "array<struct<start:int,kind:int,stop:int,value:string>>"


def located(text: Column, pattern: str, kind: int, among: Column | None = None) -> Column:
    """All matches of a pattern, or those that are ``among`` some words, with their code-point offsets.

    Offsets are running sums over the matches.  Each sum adds to a list, which copies it, so matches
    are dealt into short chunks: first the chunks' own lengths are summed, then the matches in each.
    """
    none = F.array().cast(SPANS)
    found = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda gap, match: F.struct(F.char_length(gap).alias("gap"), match.alias("match")))

    def length(x: Column) -> Column:
        return x["gap"] + F.coalesce(F.char_length(x["match"]), F.lit(0))

    def cut(matches: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(matches), F.lit(CHUNK)), lambda i: F.slice(matches, i, CHUNK))

    def offsets(chunks: Column) -> Column:
        return F.aggregate(chunks, F.array(F.lit(0)), lambda s, c: F.concat(s, F.array(
        F.element_at(s, -1) + F.aggregate(c, F.lit(0), lambda n, x: n + length(x)))))

    def step(s: Column, x: Column) -> Column:
        start = s["to"] + x["gap"]
        stop = s["to"] + length(x)
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), x["match"].alias("value"))
        skip = x["match"].isNull() if among is None else ~F.coalesce(F.array_contains(among, F.lower(x["match"])), F.lit(False))
        return F.struct(stop.alias("to"), F.when(skip, s["spans"]).otherwise(
            F.concat(s["spans"], F.array(span))).cast(SPANS).alias("spans"))

    def spans(chunks: Column) -> Column:
        return F.flatten(F.zip_with(chunks, F.slice(offsets(chunks), F.lit(1), F.size(chunks)), lambda c, start: F.aggregate(
            c, F.struct(start.alias("to"), none.alias("spans")), step, lambda s: s["spans"])))

    # Inside a function of a list's elements, the text is not searched again for each use.
    return F.get(F.transform(F.transform(F.array(found), cut), spans), F.lit(0))


def personal_spans(text: Column) -> Column:
    """E-mail and IP addresses, cards and phone numbers in a text, by start and kind."""
    none, found = F.array().cast(SPANS), []
    for kind, (_, needs, pattern, test) in enumerate(KINDS):
        spans = located(text, pattern, kind)
        if test:
            spans = _passing(spans, test)
        found.append(F.when(F.regexp_like(text, F.lit(needs)), spans).otherwise(none))
    return F.array_sort(F.concat(*found))


def _passing(spans: Column, test: Callable[[Column], Column]) -> Column:
    return F.filter(spans, lambda s: test(s["value"]))


def count_of(spans: Column, kind: int) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def revealing_terms(found: DataFrame, texts: DataFrame, passages: int = 3, bits: float = 1.0) -> DataFrame:
    """Terms (column term) that leave less than ``bits`` of uncertainty about an entity they stand near.

    A term must stand near the entity in ``passages`` different passages.  Its uncertainty is that
    of the entity given a text with the term, each different text counted once, so copies change nothing.
    """
    spans = found.select("text", F.explode("base").alias("s"))
    # One character more than the passage shows whether a word is cut at its edge; cut words are left out.
    left = F.when(F.col("s.start") <= NEAR, F.substring("text", F.lit(1), F.col("s.start"))).otherwise(
        F.regexp_replace(F.substring("text", F.col("s.start") - NEAR, F.lit(NEAR + 1)), "^" + WORD, ""))
    right = F.substring("text", F.col("s.stop") + 1, F.lit(NEAR + 1))
    right = F.when(F.char_length(right) <= NEAR, right).otherwise(F.regexp_replace(right, WORD + "$", ""))
    around = F.array_distinct(F.concat(_words(left), _words(right)))
    near = spans.select(F.lower("s.value").alias("entity"), F.xxhash64("text").alias("text_key"), around.alias("terms"))
    joint = near.select("entity", "text_key", F.xxhash64("terms").alias("passage"), F.explode("terms").alias("term")).groupBy(
        "entity", "term").agg(F.count_distinct("passage").alias("passages"), F.count_distinct("text_key").alias("joint"))
    joint = save(joint.where(F.col("passages") >= passages), "disclosure")
    if joint.isEmpty():
        return joint.select("term")
    # Words are summed up before the join: common ones stand near some entity too, and would join in nearly every text.
    used = texts.select("text").distinct().select(F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
    known = joint.join(used.groupBy("term").agg(F.count("*").alias("n")), "term").where(-F.log2(F.col("joint") / F.col("n")) < bits)
    return save(known.select("term").distinct(), "disclosure")


def _holding(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """Each of the terms in each text that holds it: text_key, term."""
    words = texts.select(F.xxhash64("text").alias("text_key"), F.explode(F.array_distinct(_words(F.col("text")))).alias("term"))
    return words.join(F.broadcast(terms) if terms.count() <= MAX_BROADCAST_TERMS else terms, "term")


def sanitise(texts: DataFrame) -> DataFrame:
    """Find what to take out of each text (column text) and add the text without it.

    Adds ``base`` (personal data by pattern), ``spans`` (these and revealing terms, wherever
    they stand; kind is a place in KINDS, or one beyond for a term) and ``clean``, in which a
    label stands for each span.  Offsets count code points.  Null and empty texts have no
    spans; repeated rows get equal results; columns named like the added ones are replaced.
    """
    found = texts.withColumn("base", personal_spans(F.coalesce("text", F.lit(""))))
    some = save(found.where("size(base) > 0").select("text", "base").distinct(), "disclosure")
    terms = revealing_terms(some, texts.select("text"))
    if terms.isEmpty():
        found = found.withColumn("spans", F.col("base"))
    else:
        # A text without the address is given away by the term as well, so all texts are searched.
        held = save(_holding(texts, terms).groupBy("text_key").agg(F.collect_set("term").alias("held")), "disclosure")
        found = found.withColumn("text_key", F.xxhash64("text")).join(held, "text_key", "left").drop("text_key")
        # Only revealing terms are gathered, so the time grows with the text and not with its square.
        found = found.withColumn("more", F.when(F.col("held").isNotNull(), located(F.col("text"), WORD, len(KINDS), F.col("held"))))
        inside = F.filter("more", lambda t: ~F.exists("base", lambda b: (t["start"] < b["stop"]) & (b["start"] < t["stop"])))
        found = found.withColumn("spans", F.array_sort(F.concat("base", F.coalesce(inside, F.array().cast(SPANS))))).drop("held", "more")
    return found.withColumn("clean", _without(F.col("text"), F.col("spans")))


def _without(text: Column, spans: Column) -> Column:
    """The text with a label in place of each span; of overlapping spans, the first gives the label."""
    labels = F.array(*[F.lit(f"[{k[0].upper()}]") for k in KINDS], F.lit("[TERM]"))

    def step(s: Column, x: Column) -> Column:
        gap = F.substring(text, s["to"] + 1, F.greatest(x["start"] - s["to"], F.lit(0)))
        label = F.when(x["start"] >= s["to"], F.get(labels, x["kind"])).otherwise("")
        return F.struct(F.greatest(s["to"], x["stop"]).alias("to"), F.concat(s["out"], gap, label).alias("out"))

    state = F.struct(F.lit(0).alias("to"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, state, step, lambda s: F.concat(s["out"], F.substring(text, s["to"] + 1, F.char_length(text)))))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*[F.lit(k[0]) for k in KINDS], F.lit("term"))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])), ",")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))
