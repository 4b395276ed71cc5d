import hashlib
import re

from tessellate.llm.disclosure import sanitise, span_text


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def digits(m):
    return re.sub("[^0-9]", "", m)


PATTERNS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
)


def plain_spans(text):
    found = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, p, ok) in enumerate(PATTERNS)
             for m in re.finditer(p, text or "") if ok(m.group())]
    return ",".join(s for _, _, s in sorted(found))


def test_matches_plain_patterns(spark):
    # Made-up addresses and numbers in awkward places; none belongs to anyone.
    texts = ["é a.b@c.d_e@f.g, x@y", "1.2.3.4.5.6.7.8 256.1.1.1 0001.2.3.4", "4111 1111-1111 1111 and 4111111111111112", "+49 (30) 1234567 +1 2",
             "@" * 50, "a" * 2000, "1" * 2000, "1 " * 2000, "+1" + "-" * 5000, None, "", "me@x.org+49 301234567", "😀 q@w.de 😀 10.0.0.1"]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    got = {r["doc_id"]: r for r in sanitise(df).withColumn("base", span_text("base")).collect()}
    for i, t in enumerate(texts):
        assert got[i]["base"] == plain_spans(t), i
    assert got[12]["clean"] == "😀 [EMAIL] 😀 [IP]" and got[9]["clean"] is None
    assert sanitise(df.limit(0)).count() == 0
    long = spark.createDataFrame([("a" * 300000 + " @",), ("1" * 300000 + " 1.2.3",), ("1 " * 300000,)], "text string")
    assert [r["spans"] for r in sanitise(long).collect()] == [[], [], []]


def test_revealing_terms_are_found(spark):
    # Invented people: Zorblax stands near one address in different passages, "mail" near all of them.
    texts = [f"p{i} q{i} mail zorblax at zb@corp.example r{i}" for i in range(4)] + [f"mail s{i} u{i}@corp.example" for i in range(30)]
    texts += ["mail copy unique words kk@corp.example"] * 5
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["clean"] for r in sanitise(df).collect()}
    assert got[0].startswith("p0 q0 mail [TERM]") and "[EMAIL] r0" in got[0]
    assert got[10] == "mail s6 [EMAIL]" and got[36] == "mail copy unique words [EMAIL]"


def test_copies_leave_the_terms_unchanged(spark):
    # Invented people, as above.
    texts = [f"p{i} zorblax at zb@corp.example r{i}" for i in range(4)] + ["plain words"]
    for copies in (1, 2, 50):
        df = spark.createDataFrame([(t,) for t in texts * copies], "text string")
        got = {r["text"]: r["clean"] for r in sanitise(df).collect()}
        assert got[texts[0]] == "p0 [TERM] [TERM] [EMAIL] r0" and got["plain words"] == "plain words"


def test_terms_are_taken_out_of_texts_without_the_address(spark):
    # Invented people, as above.
    texts = [f"p{i} zorblax of zb@corp.example r{i}" for i in range(4)] + ["Ask Zorblax, not zorblaxes", None] + [f"of {i}" for i in range(9)]
    got = [r["clean"] for r in sanitise(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]
    assert "Ask [TERM], not zorblaxes" in got and "of 3" in got and len(got) == len(texts)
    # The passage begins inside "plain", which does not make "ain" a term.
    texts = ["plain " + str(i) * 55 + " zb@corp.example" for i in range(4)] + ["ain"]
    assert "ain" in [r["clean"] for r in sanitise(spark.createDataFrame([(t,) for t in texts], "text string")).collect()]


def test_documents_match_plain_patterns(spark, sf001):
    from tessellate.llm.jobs import personal_data

    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in personal_data(spark, sf001).collect():
        want = plain_spans(docs[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(want.encode()).hexdigest()
        assert sum(r[f"n_{k}"] for k, _, _ in PATTERNS) == len([x for x in want.split(",") if x])
