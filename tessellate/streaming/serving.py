"""Versioned serving tables fed by micro-batches.

A table is a folder of immutable versions ``v=<n>_b=<batch>``: ``n`` counts
versions, ``batch`` is the last micro-batch folded in.  A micro-batch whose id is
not newer than the latest version's was already applied (a replay) and changes
nothing.  A reset adds an empty version.  Versions are never rewritten once
committed, so readers of the current version are never disturbed.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessellate.sources.storage import exists, list_dirs, touch

#: Written by the table itself once a version is complete, whatever markers the output committer writes.
COMMITTED = "_COMMITTED"
_VERSION = re.compile(r"^v=(\d+)_b=(-?\d+)$")


class ServingTable:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema

    def _committed(self) -> list[tuple[int, int, str]]:
        out = []
        for name in list_dirs(self.spark, self.path):
            m = _VERSION.match(name)
            if m and exists(self.spark, f"{self.path}/{name}/{COMMITTED}"):
                out.append((int(m.group(1)), int(m.group(2)), name))
        return sorted(out)

    def latest(self) -> tuple[int, int, str] | None:
        versions = self._committed()
        return versions[-1] if versions else None

    def read(self) -> DataFrame:
        """The current version (empty before the first batch)."""
        cur = self.latest()
        if cur is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/{cur[2]}")

    def _write(self, df: DataFrame, batch_id: int) -> None:
        cur = self.latest()
        n = (cur[0] + 1) if cur else 0
        version = f"{self.path}/v={n}_b={batch_id}"
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(version)
        touch(self.spark, f"{version}/{COMMITTED}")

    def apply(self, batch: DataFrame, batch_id: int,
              merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Fold a micro-batch into the table with ``merge(current, batch)``; replays are ignored."""
        cur = self.latest()
        if cur is not None and cur[1] >= batch_id:
            return
        # The merge reads the current version and writes a new folder, so it never
        # reads files that are being written.
        self._write(merge(self.read(), batch), batch_id)

    def reset(self) -> None:
        """Empty the table; later micro-batches refill it."""
        cur = self.latest()
        self._write(self.spark.createDataFrame([], self.schema), cur[1] if cur else -1)
