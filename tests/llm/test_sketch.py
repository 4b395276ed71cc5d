import numpy as np

from tessellate.llm import sketch
from tessellate.llm.words import text_slices


def test_keys_that_occur_once_do_not_fill_the_sketch(spark, monkeypatch):
    # Invented words: five times as many single ones as there are cells, and 100 that stand in every text.
    monkeypatch.setattr(sketch, "MAX_CELLS", 1 << 16)
    common = " ".join(f"common{i}" for i in range(100))
    df = spark.range(0, 330, numPartitions=3).selectExpr(
        f"concat('{common} ', array_join(transform(sequence(1, 1000), i -> concat('w', id, 'x', i)), ' ')) AS text")

    def keys(batch):
        return (words.hashes for words in text_slices(batch["text"]))

    packed = sketch.build_sketch(df, keys)
    batch = df.limit(20).toArrow().combine_chunks().to_batches()[0]
    own = np.concatenate([h.reshape(-1, 1100) for h in keys(batch)])
    assert len(packed) == 1 << 15
    assert (sketch.levels(packed, own[:, :100].ravel()) == 15).all()
    assert (sketch.levels(packed, own[:, 100:].ravel()) > 1).mean() < 0.02


def test_no_keys(spark):
    df = spark.createDataFrame([(None,), ("",)], "text string")
    assert not sketch.build_sketch(df, lambda batch: iter([])).any()
