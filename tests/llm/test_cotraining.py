import numpy as np
from pyspark.sql import functions as F

from tessellate.llm.cotraining import score_quality


def test_labelled_documents_are_told_apart(spark, data_root):
    # Half of the labels are kept from the classifier and used to judge it.
    root = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    shown = labels.where("doc_id % 2 = 0")
    got = score_quality(docs, shown).join(labels.where("doc_id % 2 = 1"), "doc_id").groupBy("quality", "toxic").agg(
        F.count("*").alias("n"), F.avg(F.col("rejected").cast("int")).alias("share")).collect()
    share = {(r["quality"], r["toxic"]): r["share"] for r in got}
    assert share[1, 0] < 0.02 and share[1, 1] > 0.8 and share[0, 0] > 0.9


def test_odd_rows(spark):
    rows = [(i, t, "en", None, 1) for i, t in enumerate([None, "", " ", "a b", "x " * 100000])] + [(None, "a", None, "s", 1), (3, "a b", "en", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, rejected int")
    labels = spark.createDataFrame([(1, 0, 0), (3, 1, None), (3, 1, 0), (4, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert score_quality(docs, labels).where("reject_probability is not null").count() == 7
    assert score_quality(docs, labels.limit(0)).where("rejected").count() == 0
    assert score_quality(docs.limit(0), labels).count() == 0


def test_words_of_unlabelled_documents_are_learned(spark):
    # Invented words.  Labels know one bad word; another stands only in unlabelled documents of a bad source.
    rng = np.random.default_rng(3)

    def page(i, source, *extra):
        return i, " ".join([*(f"w{k}" for k in rng.integers(0, 300, 40)), *extra]), "en", source

    labelled = [page(i, "good") for i in range(400)] + [page(400 + i, "bad", "blarg") for i in range(240)] + [
        page(640 + i, "good", "blarg") for i in range(40)]
    judged = [page(9000 + i, "good", "zorgle") for i in range(20)] + [page(9100 + i, "good") for i in range(20)]
    taught = [page(1000 + i, "bad", "zorgle") for i in range(300)] + [page(2000 + i, "good") for i in range(600)]
    labels = spark.createDataFrame([(r[0], 1, int(r[0] >= 400)) for r in labelled], "doc_id long, quality int, toxic int")

    def rejected(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
        got = score_quality(docs, labels).where("doc_id >= 9000 and rejected").collect()
        return sum(r["doc_id"] < 9100 for r in got), sum(r["doc_id"] >= 9100 for r in got)

    assert rejected(labelled + judged) == (0, 0)
    assert rejected(labelled + judged + taught) == (20, 0)
