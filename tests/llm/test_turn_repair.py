import heapq
import random
import re

import pytest
from pyspark.sql import functions as F

from tessellate.llm import turn_repair
from tessellate.llm.turn_repair import repair_turns, repaired_conversations, run_of, then

SCHEMA = "conv_id long, turn int, role string, text string, cost int"
TEXTS = ["Good.", "half a", "Why?", " ", "", None, "ok.", "end!\n"]


def cheapest(rows):
    """Shortest path over edits, smallest cost first, then the least text of edits."""
    seen, queue = set(), [(0, "", 0, "", ())]
    while queue:
        cost, audit, at, roles, out = heapq.heappop(queue)
        # Paths with equal place and roles so far go on alike; the first one taken is the best.
        state = (at, roles[-1:])
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, list(out)
        if (state, audit[-1:] == "I") in seen or len(roles) > 2 * len(rows) + 2:
            continue
        seen.add((state, audit[-1:] == "I"))
        role = "a" if roles[-1:] == "u" else "u"
        full = {"u": "user", "a": "assistant"}[role]
        heapq.heappush(queue, (cost + 2, audit + "I", at, roles + role, (*out, (full, ""))))
        if at < len(rows):
            own, text, fault = rows[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles, out))
            if fault not in ("blank", "duplicate"):
                worse = fault == "truncated"
                heapq.heappush(queue, (cost + 2 + worse, audit + "R", at + 1, roles + role, (*out, (full, text))))
                if own[:1] == role or own[:1] == "s" and not roles:
                    heapq.heappush(queue, (cost + worse, audit + "K", at + 1, roles + own[0], (*out, (own, text))))
    raise AssertionError


def expected(turns):
    rows, seen = [], set()
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    for _, role, text in turns:
        role, text = role or "", text or ""
        end = re.sub("[ \t-\r]+", "", text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = [t for t, _, _ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, out = cheapest(rows)
    return (gaps, *(sum(f == k for _, _, f in rows) for k in ("blank", "duplicate", "truncated")), illegal, cost, audit), out


@pytest.mark.parametrize("parts", [1, 40])
def test_equals_shortest_paths(spark, monkeypatch, parts):
    if parts > 1:  # conversations are cut into several parts, and runs into pieces
        monkeypatch.setattr(turn_repair, "LONGEST", 1)
        run_of.cache_clear()
    rng = random.Random(parts)
    chats = {i: [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "tool", None, "user", "assistant"]), rng.choice(TEXTS))
                 for _ in range(rng.randint(1, 12))] for i in range(120)}
    chats[None] = [(None, None, None)]
    chats[500] = [(1, "assistant", f"{i}.") for i in range(70)] + [(2, "user", "ok.")] * 30 + [(i + 3, "user", "no end") for i in range(30)]
    df = spark.createDataFrame([(i, *t, 1) for i, turns in chats.items() for t in turns], SCHEMA)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(parts == 1))
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        repairs = repair_turns(df)
        got = {r["conv_id"]: tuple(r)[1:] for r in repairs.collect()}
        turns = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in repaired_conversations(df, repairs).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        run_of.cache_clear()
    want = {i: expected(turns) for i, turns in chats.items()}
    assert got == {i: w[0] for i, w in want.items()}
    assert turns == {i: w[1] for i, w in want.items()}


def test_powers_equal_single_steps():
    for symbol in range(9):
        whole = run_of(symbol, 1)
        for n in range(2, 12):
            whole = then(whole, run_of(symbol, 1))
            assert run_of(symbol, n) == whole


def test_one_conversation_of_copies_and_none(spark):
    many = spark.range(60000).select(F.lit(1).alias("conv_id"), (F.col("id") % 20000).alias("turn"), F.lit("user").alias("role"), F.lit("Again.").alias("text"))
    row = repair_turns(many).collect()
    assert len(row) == 1 and (row[0]["duplicate"], row[0]["illegal"], row[0]["cost"], row[0]["gaps"]) == (59999, 59999, 3 * 59999 + 2, 0)
    assert repair_turns(many.limit(0)).count() == 0
