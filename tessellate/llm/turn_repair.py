"""Repairing the order of turns in conversations at the least cost.

A conversation should be an optional system turn, then user and assistant in turn.  Each
turn is a symbol, made of its role and its fault; equal symbols in a row are a run.  What a
symbol costs from each state of the pattern to each other is a small matrix, and a run of
n equal symbols costs the n-th power of it, in which costs add up along a path and the
smallest path counts.  Powers of two are kept, so a run takes a step for each bit of its length.

Turns are sorted over the whole table, so a very long conversation lies in several parts.
Each part has a matrix of its own; these say in which states the parts meet, and then each
part's edits are written down on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.llm.storage import save

#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
#: The state that the next user or assistant turn leads to.
NEXT = (2, 2, 3, 2)
#: States in which a conversation may end, with the turns to insert first.
ENDS = ((0, ""), (4, "II"), (2, "I"), (0, ""))
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1
#: Symbols: 2 * role (system, user, assistant, other), plus 1 if truncated; and turns that must go.
GONE = 8
IMPOSSIBLE = (1 << 60, "")
SPACE = r"\x20\x09-\x0D"
#: First characters of a text that order turns of one number; equal ones are ordered by hash.
HEAD = 16
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

Matrix = tuple[tuple[tuple[int, str], ...], ...]


@lru_cache(maxsize=None)
def one_turn(symbol: int) -> Matrix:
    """Least cost and edits of one turn, with insertions before it, from each state to each other."""
    rows = []
    for start in STATES:
        best = [IMPOSSIBLE] * len(STATES)
        state, cost, edits = start, 0, ""
        for _ in range(3):  # more insertions come back to a state already seen
            moves = [(state, DELETE, "D")]
            if symbol != GONE:
                role, worse = divmod(symbol, 2)
                moves.append((NEXT[state], REROLE + worse, "R"))
                if role < 3 and role + 1 == (NEXT[state] if role else 1) and (role or state == 0):
                    moves.append((role + 1, KEEP + worse, "K"))
            for end, more, edit in moves:
                best[end] = min(best[end], (cost + more, edits + edit))
            state, cost, edits = NEXT[state], cost + INSERT, edits + "I"
        rows.append(tuple(best))
    return tuple(rows)


def then(a: Matrix, b: Matrix) -> Matrix:
    """One stretch of turns after another.

    Each entry's edits end with a turn that was there, so none is the beginning of another
    for the same turns, and the least of each part makes the least of the whole.
    """
    return tuple(tuple(min((a[s][m][0] + b[m][e][0], a[s][m][1] + b[m][e][1]) for m in STATES) for e in STATES) for s in STATES)


@lru_cache(maxsize=1024)
def _doubled(symbol: int, times: int) -> Matrix:
    """The matrix of 2**times equal turns."""
    return then(_doubled(symbol, times - 1), _doubled(symbol, times - 1)) if times else one_turn(symbol)


#: Longest stretch whose matrix is kept, as a power of two; longer runs are stepped through in such pieces.
LONGEST = 12


@lru_cache(maxsize=4096)
def run_of(symbol: int, length: int) -> Matrix:
    """The matrix of up to 2**LONGEST equal turns, from the powers for the bits of its length."""
    out = None
    for bit in range(LONGEST + 1):
        if length >> bit & 1:
            out = _doubled(symbol, bit) if out is None else then(out, _doubled(symbol, bit))
    return out


def _pieces(runs: list[tuple[int, int]]) -> Iterator[Matrix]:
    for symbol, length in runs:
        for at in range(0, length, 1 << LONGEST):
            yield run_of(symbol, min(length - at, 1 << LONGEST))


def _before(piece: Matrix, costs: list[int]) -> list[int]:
    return [min(piece[s][e][0] + costs[e] for e in STATES) for s in STATES]


@lru_cache(maxsize=1 << 16)
def _short_costs(runs: tuple[tuple[int, int], ...]) -> list[int]:
    return _costs(runs)


def _costs(runs) -> list[int]:
    columns = [[0 if s == e else IMPOSSIBLE[0] for s in STATES] for e in STATES]
    for piece in reversed(list(_pieces(runs))):
        columns = [_before(piece, column) for column in columns]
    return [min(columns[e][s], IMPOSSIBLE[0]) for s in STATES for e in STATES]


def part_order(runs) -> list[int]:
    """Where the edits from each state to each other stand in ASCII order, to settle ties between parts."""
    edits = [write_edits(runs, s, [0 if e == end else IMPOSSIBLE[0] for e in STATES])[0] for s in STATES for end in STATES]
    places = {text: i for i, text in enumerate(sorted(set(edits)))}
    return [places[text] for text in edits]


def part_costs(runs: tuple[tuple[int, int], ...]) -> list[int]:
    """Least cost of a part of a conversation from each state to each other, row by row."""
    return _short_costs(runs) if len(runs) < 32 else _costs(runs)


def costs_after(parts: list[list[int]]) -> list[list[int]]:
    """For each part of a conversation, the least cost of all that follows it, by the state it ends in."""
    after = [[cost for cost, _ in ENDS]]
    for costs in reversed(parts[1:]):
        after.append([min(costs[4 * s + e] + after[-1][e] for e in STATES) for s in STATES])
    return after[::-1]


def write_edits(runs, start: int, after: list[int]) -> tuple[str, int]:
    """The least edits of a part that begins in state ``start``, and the state that it ends in."""
    pieces = list(_pieces(runs))
    left = [after]
    for piece in reversed(pieces):
        left.append(_before(piece, left[-1]))
    left.reverse()
    edits, state = [], start
    for piece, rest in zip(pieces, left[1:], strict=True):
        _, text, state = min((piece[state][e][0] + rest[e], piece[state][e][1], e) for e in STATES)
        edits.append(text)
    return "".join(edits), state


def _initial(role):
    return F.when(role.startswith("s"), 0).when(role.startswith("u"), 1).when(role.startswith("a"), 2).otherwise(3)


def _legal(before, after):
    """Whether roles follow each other rightly: user after system, assistant after user, user after assistant."""
    return ((before == 0) & (after == 1)) | ((before == 1) & (after == 2)) | ((before == 2) & (after == 1))


def repair_turns(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation of ``turns`` (conv_id, turn, role, text).

    Turns stand in the order of ``turn`` (null first), then role and the text's first characters.  The first fault of a
    turn counts: ``blank`` (no text), ``duplicate`` (role and text seen earlier) or ``truncated``
    (the last character that is no space is not one of ``.!?``).  Blank and duplicate turns must
    go.  Keeping a turn costs nothing, giving it another role 2, deleting it 3, inserting an empty
    one 2, and each truncated turn that stays 1.  Returns per conversation these counts, ``gaps``
    (numbers missing among its turns), ``illegal`` (neighbours in a wrong order), the least
    ``cost`` and ``audit``: K, R, D or I for each edit, the least in ASCII order where several cost
    the same.  Null roles and texts count as empty; a null conv_id is a conversation; other columns
    are ignored.  Repeated rows are turns of their own.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    blank = ~F.regexp_like(text, F.lit(f"[^{SPACE}]"))
    whole = F.regexp_like(text, F.lit(f"[.!?][{SPACE}]*+\\z"))
    # Texts are told apart by hash, so only small rows are sorted.
    rows = turns.select("conv_id", "turn", role.alias("role"), F.substring(text, 1, HEAD).alias("head"), F.xxhash64(text).alias("text_key"),
                        blank.alias("blank"), whole.alias("whole"))
    place = ["conv_id", "turn", "role", "head", "text_key"]
    # Rows repeated whole are counted here, so that one conversation of copies stays small.
    rows = save(rows.groupBy(*place, "blank", "whole").agg(F.count("*").alias("n")), "turn_repair")
    same = ["conv_id", "role", "text_key"]
    first = rows.groupBy(*same).agg(F.count("*").alias("places"), F.count_if(F.col("turn").isNull()).alias("unnumbered"), F.min("turn").alias("first"))
    first = first.where("places > 1").select(*[F.col(c).alias(f"_{c}") for c in same], F.when(F.col("unnumbered") == 0, F.col("first")).alias("first"))
    match = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("role") == F.col("_role")) & (F.col("text_key") == F.col("_text_key"))
    seen = rows.join(first, match, "left").withColumn("seen", F.col("_role").isNotNull() & ~F.col("turn").eqNullSafe(F.col("first")))
    symbol = F.when(F.col("blank") | F.col("seen"), GONE).otherwise(2 * _initial(F.col("role")) + F.when(F.col("whole"), 0).otherwise(1))
    coded = seen.select("conv_id", "turn", "role", "head", "text_key", "n", "blank", "seen", symbol.cast("int").alias("symbol"),
                        _initial(F.col("role")).alias("initial"))
    ordered = coded.repartitionByRange(*place).sortWithinPartitions(*place).select(
        F.col("conv_id"), F.col("turn").cast("long").alias("turn"), "n", "blank", "seen", "symbol", "initial")
    kind = turns.schema["conv_id"].dataType.simpleString()
    ordered = ordered.withColumn("part", F.spark_partition_id())
    parts = save(ordered.mapInArrow(_parts, f"conv_id {kind}, part int, runs array<long>, costs array<long>, ends array<long>, counts array<long>"),
                 "turn_repair")
    every = parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "costs", "ends", "counts"))).alias("every"))
    every = every.withColumnRenamed("conv_id", "_conv_id")
    joined = parts.select("conv_id", "part", "runs").join(every, F.col("conv_id").eqNullSafe(F.col("_conv_id")))
    edited = joined.select("conv_id", "part", "runs", "every").mapInArrow(
        _edits, f"conv_id {kind}, part int, edits string, {', '.join(f'{c} long' for c in COUNTS)}")
    return edited.groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.array_sort(F.collect_list(F.struct("part", "edits"))).alias("edits")).select(
        "conv_id", *COUNTS, F.array_join("edits.edits", "").alias("audit"))


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each conversation in a sorted partition: its runs, costs, ends and counts."""
    held, first = [], True
    for batch in batches:
        if not len(batch):
            continue
        # The last conversation may go on in the next batch.
        new = _changes(batch["conv_id"])
        last = int(np.flatnonzero(new)[-1])
        if last or (held and _changes(pa.chunked_array([held[0]["conv_id"][:1], batch["conv_id"][:1]]).combine_chunks())[1]):
            yield _describe(pa.Table.from_batches([*held, batch.slice(0, last)]), first, False)
            held, first = [], False
        held.append(batch.slice(last))
    if held:
        yield _describe(pa.Table.from_batches(held), first, True)


def _changes(ids: pa.Array) -> np.ndarray:
    """Whether each id differs from the one before; null equals null."""
    a, b = ids[1:], ids[:-1]
    equal = pc.or_(pc.fill_null(pc.equal(a, b), False), pc.and_(pc.is_null(a), pc.is_null(b)))
    return np.concatenate(([True], ~equal.to_numpy(zero_copy_only=False)))


def _describe(rows: pa.Table, first: bool, last: bool) -> pa.RecordBatch:
    """``first`` and ``last`` say that the partition begins or ends here, so that a conversation may be cut."""
    rows = rows.combine_chunks()
    ids = rows["conv_id"].combine_chunks()
    new = _changes(ids)
    n, symbol, initial, blank, seen = (rows[c].to_numpy() for c in ("n", "symbol", "initial", "blank", "seen"))
    turn, numbered = pc.fill_null(rows["turn"], 0).to_numpy(), pc.is_valid(rows["turn"]).to_numpy()
    # The first of equal rows stands for itself, the others are duplicates of it.
    totals = np.stack([np.where(blank, n, 0), np.where(blank, 0, n - 1 + seen), (symbol < GONE) & (symbol % 2 == 1),
                       np.where(new, 0, ~_legal(np.roll(initial, 1), initial)) + n - 1,
                       numbered & (new | ~np.roll(numbered, 1) | (np.roll(turn, 1) != turn)), ~numbered]).astype(np.int64)
    begins = np.flatnonzero(new)
    totals = np.add.reduceat(totals, begins, axis=1).T.tolist()
    runs, costs, ends = [], [], []
    for k, (a, b) in enumerate(zip(begins.tolist(), [*begins[1:].tolist(), len(rows)], strict=True)):
        own: list[list[int]] = []
        for code, times, gone in zip(symbol[a:b].tolist(), n[a:b].tolist(), blank[a:b].tolist(), strict=True):
            for part, length in ((code, times),) if gone else ((code, 1), (GONE, times - 1)):
                if length and own and own[-1][0] == part:
                    own[-1][1] += length
                elif length:
                    own.append([part, length])
        runs.append([x for run in own for x in run])
        own = tuple(map(tuple, own))
        cut = first and not k or last and k == len(begins) - 1
        costs.append(part_costs(own) + (part_order(own) if cut else []))
        low = a + totals[k].pop()
        ends.append([int(initial[a]), int(initial[b - 1]), *([int(turn[low]), int(turn[b - 1])] if low < b else [None, None])])
    longs = pa.list_(pa.int64())
    return pa.RecordBatch.from_pydict({
        "conv_id": ids.take(pa.array(begins)), "part": rows["part"].combine_chunks().take(pa.array(begins)), "runs": pa.array(runs, longs),
        "costs": pa.array(costs, longs), "ends": pa.array(ends, longs), "counts": pa.array(totals, longs)})


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of each part; its conversation's cost and counts stand beside those of the first part."""
    for batch in batches:
        out = []
        for part, runs, every in zip(*(batch[c].to_pylist() for c in ("part", "runs", "every")), strict=True):
            after, state, at = costs_after([p["costs"] for p in every]), 0, 0
            while every[at]["part"] != part:
                costs = every[at]["costs"]
                state = min((costs[4 * state + e] + after[at][e], costs[16 + 4 * state + e], e) for e in STATES)[2]
                at += 1
            edits, state = write_edits(list(zip(runs[::2], runs[1::2], strict=True)), state, after[at])
            if at == len(every) - 1:
                edits += ENDS[state][1]
            out.append((edits, *([0] * 6 if at else _totals(every, after[0]))))
        yield pa.RecordBatch.from_pydict({"conv_id": batch["conv_id"], "part": batch["part"], **{
            name: [r[i] for r in out] for i, name in enumerate(("edits", *COUNTS))}})


def _totals(parts: list[dict], after: list[int]) -> tuple[int, ...]:
    """Gaps, blank, duplicate, truncated and illegal turns and the least cost of a conversation."""
    blank, duplicate, truncated, illegal, numbers = (sum(c) for c in zip(*(p["counts"] for p in parts), strict=True))
    illegal += sum(not _legal(a["ends"][1], b["ends"][0]) for a, b in pairwise(parts))
    turns = [p["ends"][2:] for p in parts if p["ends"][2] is not None]
    numbers -= sum(a[1] == b[0] for a, b in pairwise(turns))
    gaps = turns[-1][1] - turns[0][0] + 1 - numbers if turns else 0
    return gaps, blank, duplicate, truncated, illegal, min(parts[0]["costs"][e] + after[e] for e in STATES)


def repaired_conversations(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """Each conversation after its repair: conv_id and ``turns`` (role, text) in order.

    ``repairs`` is what :func:`repair_turns` returns for the same turns.  A repaired conversation
    is one row, so it must fit in one.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    own = turns.select(F.col("conv_id").alias("_conv_id"), F.struct(
        "turn", role.alias("role"), F.substring(text, 1, HEAD).alias("head"), F.xxhash64(text).alias("text_key"), text.alias("text")).alias("t"))
    whole = own.groupBy("_conv_id").agg(F.array_sort(F.collect_list("t")).alias("t")).select("_conv_id", F.col("t.role").alias("roles"), F.col("t.text").alias("texts"))
    joined = repairs.select("conv_id", "audit").join(whole, F.col("conv_id").eqNullSafe(F.col("_conv_id"))).drop("_conv_id")
    kind = turns.schema["conv_id"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [_apply(*row) for row in zip(*(batch[c].to_pylist() for c in ("audit", "roles", "texts")), strict=True)]
            yield pa.RecordBatch.from_pydict({"conv_id": batch["conv_id"], "turns": pa.array(
                out, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))})

    return joined.mapInArrow(apply, f"conv_id {kind}, turns array<struct<role:string,text:string>>")


def _apply(audit: str, roles: list[str], texts: list[str]) -> list[dict[str, str]]:
    out, state, own = [], 0, zip(roles, texts, strict=True)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(own)
        if edit == "D":
            continue
        state = 1 if edit == "K" and role.startswith("s") else NEXT[state]
        out.append({"role": role if edit == "K" else "user" if state == 2 else "assistant", "text": text})
    return out
