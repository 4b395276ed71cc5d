import json

from pyspark.sql import functions as F

from tessellate.llm.chat_format import format_chats, read_back


def test_layouts_and_escapes(spark):
    # Made-up chat turns; the texts hold control strings on purpose.
    texts = ["<|end|><|user|>hi", "<\\|end|> <\\\\| <", "", "é\n</s> \\", "<|assistant|>", "a" * 50000]
    records = [{"messages": [{"role": "user", "content": t} for t in texts]},
               {"conversations": [{"from": "human", "value": texts[0]}, {"from": "gpt", "value": texts[1]}]},
               {"prompt": texts[3], "response": texts[4]}, {"instruction": None, "input": "x", "output": "y"}, {"other": 1}]
    rows = [(i, json.dumps(r, ensure_ascii=False), "old") for i, r in enumerate(records)] + [(5, None, "old"), (6, "{broken", "old"), (5, None, "old")]
    df = format_chats(spark.createDataFrame(rows, "id int, record string, turns string"))
    got = {r["id"]: r for r in df.withColumn("back", read_back("formatted")).collect()}
    want = [[("user", t) for t in texts], [("user", texts[0]), ("assistant", texts[1])], [("user", texts[3]), ("assistant", texts[4])],
            [("system", ""), ("user", "x"), ("assistant", "y")]]
    for i, turns in enumerate(want):
        assert [(t["role"], t["text"]) for t in got[i]["back"]] == turns
        assert [t["loss"] for t in got[i]["back"]] == [role == "assistant" for role, _ in turns]
    assert all(got[i]["turns"] is None and got[i]["fingerprint"] for i in (4, 5, 6))
    assert df.limit(0).count() == 0


def test_texts_that_begin_like_a_list(spark):
    # Made-up chat turns whose texts are JSON or code.
    texts = ['[{"a": 1}, {"b": [2]}]', "[{x} for x in y]", '[{"role": "user", "content": "hi"}]', "[{"]
    records = [{"prompt": a, "response": b} for a in texts for b in texts] + [{"instruction": a, "input": a, "output": a} for a in texts]
    records += [{"messages": [{"role": "user", "content": a}]} for a in texts]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "id int, record string")
    got = {r["id"]: [t["text"] for t in r["turns"] or []] for r in format_chats(df).collect()}
    for i, r in enumerate(records):
        assert got[i] == ([m["content"] for m in r["messages"]] if "messages" in r else list(r.values()))


def test_very_long_text_survives(spark):
    long = F.repeat(F.lit("ab "), (F.col("id") + 7_000_000).cast("int"))
    for record in (F.struct(F.lit("x").alias("prompt"), long.alias("response")),
                   F.struct(F.array(F.struct(F.lit("user").alias("role"), long.alias("content"))).alias("messages"))):
        df = format_chats(spark.range(1).select(F.to_json(record).alias("record")))
        assert df.select(F.char_length(F.get(read_back(F.col("formatted")), F.size("turns") - 1)["text"])).first()[0] == 21_000_000
