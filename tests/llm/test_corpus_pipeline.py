import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    good = corpus_pipeline.drop_rejected(spark, docs, sf001)
    assert good.columns == docs.columns and 0.7 * docs.count() < good.count() < docs.count()
    odd = docs.union(docs.limit(3)).union(docs.limit(2).withColumn("text", F.lit(None).cast("string")))
    one = corpus_pipeline.drop_near_duplicates(spark, odd, sf001)
    assert one.where("text is not null").groupBy("text").count().where("count > 1").count() == 0
    assert one.where("text is null").count() == 2


def test_whole_pipeline(spark, sf001):
    out = corpus_pipeline.run(spark, sf001)
    assert out.select("shard").distinct().count() == corpus_pipeline.SHARDS
    assert out.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 2


def test_unlike_documents_stay_whatever_their_ids(spark, sf001):
    words = [" ".join(f"{w}{i}" for i in range(30)) for w in "abcdefg"]
    rows = [(None, words[0], 1, "x"), (None, words[1], 1, "x"), (None, words[2], 1, "x"), (5, words[3], 1, "x"), (5, words[4], 1, "x"),
            (6, words[5], 1, "x"), (7, words[5], 1, "x"), (8, words[6] + " end", 1, "x"), (3, words[6], 1, "x"), (9, None, 1, "x"), (9, " ", 1, "x")]
    df = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, text_key int, source string")
    got = corpus_pipeline.drop_near_duplicates(spark, df, sf001)
    assert got.columns == df.columns and sorted(map(tuple, got.collect()), key=repr) == sorted(
        [r for r in rows if r[0] not in (7, 8)], key=repr)


def test_stages_take_odd_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("copies", F.lit(3)).withColumn("size", F.lit("own"))
    odd = docs.limit(40).union(docs.limit(5)).union(docs.limit(3).withColumn("doc_id", F.lit(None).cast("long")))
    for df in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            got = stage(spark, df, sf001)
            assert got.columns == df.columns and (got.count() > 0) == (df.count() > 0), name
