import random

import pytest
from helpers import assert_matches_sql

from tessellate.operators.passages import copied_passages, copied_share
from tessellate.plans import essays

SCHEMA = "doc_id long, assignment_id long, role string, text string"


def runs(words):
    return {tuple(words[i : i + 5]): i for i in reversed(range(len(words) - 4))}


def copied(suspect, source):
    known = runs(source)
    hit = [False] * len(suspect)
    for i in range(len(suspect) - 4):
        if tuple(suspect[i : i + 5]) in known:
            hit[i : i + 5] = [True] * 5
    return hit


def stretches(suspect, source):
    hit, out, at = [*copied(suspect, source), False], [], None
    for i, h in enumerate(hit):
        if h and at is None:
            at = i
        if not h and at is not None:
            out.append((at + 1, i - at, " ".join(suspect[at:i]), runs(source)[tuple(suspect[at : at + 5])] + 1))
            at = None
    return out


def test_examples(spark):
    df = spark.createDataFrame([(1, 1, "suspect", "X a b, c d e f y"), (2, 1, "source", "A b c d e f"), (3, 2, "source", "A b c d e f")], SCHEMA)
    assert [tuple(r) for r in copied_passages(df).collect()] == [(1, 2, 2, 6, "a b c d e f", 1)]
    df = spark.createDataFrame([(1, 1, "suspect", "a b c d e x f g h i"), (7, 2, "source", "A b, c d e"), (9, 3, "source", "d e x f g")], SCHEMA)
    assert [tuple(r) for r in copied_share(df).collect()] == [(1, 10, 8, 80.0, 7, 5)]


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(8)
    pool = [rng.choices("abcdefgh", k=rng.randint(3, 14)) for _ in range(12)]
    texts = {i: (i % 4, rng.choice(["suspect", "source"]), [w for part in rng.choices(pool, k=rng.randint(0, 6)) for w in part]) for i in range(60)}
    texts[60], texts[61] = (1, "suspect", texts[3][2]), (1, "source", texts[3][2])
    rows = [(i, a, role, " ".join(w) if w else None) for i, (a, role, w) in texts.items()]
    df = spark.createDataFrame(rows + rows[:20], SCHEMA)
    pairs = [(i, j) for i in texts for j in texts if texts[i][1] == "suspect" and texts[j][1] == "source"]
    want = sorted((i, j, *s) for i, j in pairs if texts[i][0] == texts[j][0] for s in stretches(texts[i][2], texts[j][2]))
    assert sorted(tuple(r) for r in copied_passages(df).collect()) == want
    share = {r["suspect_id"]: tuple(r)[1:] for r in copied_share(df).collect()}
    for i, (_, role, words) in texts.items():
        if role == "suspect":
            hits = {j: copied(words, texts[j][2]) for k, j in pairs if k == i}
            n = sum(map(any, zip(*hits.values()))) if words else 0
            most, main = max((sum(h), -j) for j, h in hits.items())
            assert share.pop(i) == (len(words), n, 100 * n / len(words) if words else None, -main if most else None, most)
    assert not share


@pytest.mark.parametrize("job", ["copied_passages", "essay_copied_share"])
def test_jobs_match_sql(spark, sf001, job):
    assert_matches_sql(getattr(essays, job)(spark, sf001), sf001, getattr(essays, f"{job.upper()}_SQL"))
