"""Chat records of many layouts turned into one training format, and read back.

A record's layout is recognised by a fingerprint: the hash of its nested field paths.
Each known fingerprint selects a declarative mapping from fields to canonical turns.
Turns are then written in one template; control strings inside texts are escaped
reversibly, so that no text can end its own turn or begin another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: The JSON reader takes strings of any length that a row can hold.
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}
#: Bytes of a record from which on other JSON functions may give up.
LONG = 10_000_000


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns: in one field per role, or in a list of messages."""

    fields: tuple[tuple[str, str], ...] = ()  # (role, field) in order
    messages: tuple[str, str, str] | None = None  # list, its role field, its text field
    roles: tuple[tuple[str, str], ...] = ()  # (own name, canonical name)

    def paths(self) -> list[str]:
        if self.messages:
            items, role, text = self.messages
            return sorted([items, f"{items}[].{role}", f"{items}[].{text}"])
        return sorted(field for _, field in self.fields)

    def turns(self, record: Column) -> Column:
        def turn(role: Column, text: Column) -> Column:
            return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

        if not self.messages:
            parsed = F.from_json(record, ", ".join(f"`{field}` string" for _, field in self.fields), ANY_LENGTH)
            return F.array(*[turn(F.lit(role), parsed[field]) for role, field in self.fields])
        items, role, text = self.messages
        parsed = F.from_json(record, f"`{items}` array<struct<`{role}`:string,`{text}`:string>>", ANY_LENGTH)[items]

        def canonical(name: Column) -> Column:
            for own, common in self.roles:
                name = F.when(name == own, F.lit(common)).otherwise(name)
            return name

        return F.transform(parsed, lambda m: turn(canonical(m[role]), m[text]))


LAYOUTS = (
    Layout(messages=("messages", "role", "content")),
    Layout(messages=("conversations", "from", "value"), roles=(("human", "user"), ("gpt", "assistant"))),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
)


def fingerprint(record: Column) -> Column:
    """Hash of the sorted distinct paths of a JSON object's fields and of the objects in its lists."""
    top = F.coalesce(F.json_object_keys(record), F.array().cast("array<string>"))
    values = F.from_json(record, "map<string,string>", ANY_LENGTH)

    def inner(field: Column) -> Column:
        keys = F.transform(F.from_json(values[field], "array<string>", ANY_LENGTH), F.json_object_keys)
        keys = F.array_distinct(F.flatten(F.filter(keys, lambda k: k.isNotNull())))
        # A text may begin like a list; only a real list has a first element.
        quoted = F.when(F.regexp_like(field, F.lit("['?]")), F.concat(F.lit("$."), field)).otherwise(F.concat(F.lit("$['"), field, F.lit("']")))
        first = F.call_function("get_json_object", record, F.concat(quoted, F.lit("[0]")))
        # That function gives up on long elements; there the raw text tells, as quotes inside texts are escaped.
        raw = F.regexp_like(record, F.concat(F.lit('"\\Q'), field, F.lit('\\E"\\s*:\\s*\\[')))
        real = F.when(F.octet_length(record) < LONG, first.isNotNull()).otherwise(raw)
        return F.when(values[field].startswith("[{") & real, F.transform(keys, lambda k: F.concat(field, F.lit("[]."), k))).otherwise(
            F.array().cast("array<string>"))

    paths = F.array_sort(F.array_distinct(F.concat(top, F.flatten(F.transform(top, inner)))))
    return F.sha2(F.array_join(paths, "\n"), 256)


def canonical_turns(records: DataFrame, record: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Replace the JSON column ``record`` by its ``fingerprint`` and canonical ``turns`` (role, text).

    Null texts and roles become empty.  Null and malformed records, and layouts without a
    mapping, get null turns and keep their fingerprint, so that a mapping can be added.
    Columns named like the added ones are replaced; repeated rows stay repeated.
    """
    keyed = records.withColumn("fingerprint", fingerprint(F.col(f"`{record}`")))
    turns = F.lit(None).cast("array<struct<role:string,text:string>>")
    for layout in layouts:
        own = F.sha2(F.lit("\n".join(layout.paths())), 256)
        turns = F.when(F.col("fingerprint") == own, layout.turns(F.col(f"`{record}`"))).otherwise(turns)
    return keyed.withColumn("turns", turns).drop(record)


def escape(text: Column) -> Column:
    """Write '<|' as '<\\|', and add a backslash to what looks like that already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def render(turns: Column) -> Column:
    """One string: '<|role|>', the escaped text and '<|end|>' for each turn."""
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit("<|"), F.url_encode(t["role"]), F.lit("|>"), escape(t["text"]), F.lit("<|end|>"))), "")


def read_back(formatted: Column) -> Column:
    """Turns of a rendered conversation: role, text and ``loss`` (whether the text is trained on)."""
    parts = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        F.url_decode(F.regexp_extract(p, r"^<\|([^|]*)\|>", 1)).alias("role"),
        unescape(F.regexp_replace(p, r"^<\|[^|]*\|>", "")).alias("text"),
        p.startswith("<|assistant|>").alias("loss")))


def format_chats(records: DataFrame, record: str = "record") -> DataFrame:
    """Canonical turns of each record and their text in the template, ``formatted``."""
    return canonical_turns(records, record).withColumn("formatted", render(F.col("turns")))


def chat_digests(records: DataFrame) -> DataFrame:
    """Counts and digests of conversations (conv_id, record), taken from what the template gives back."""
    turns = format_chats(records).select("conv_id", "formatted", read_back(F.col("formatted")).alias("turns"))
    trained = F.array_join(F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: t["text"]), "")
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                        F.char_length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"))
