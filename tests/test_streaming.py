"""Streams over several landed files, restarted from their checkpoints, equal the batch answer."""

import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from pyspark.sql import functions as F

from tessellate.operators import docks
from tessellate.plans import feed
from tessellate.streaming import feed as FD
from tessellate.streaming.serving import ServingTable

from helpers import assert_matches_sql


def land(folder, name, table, parts):
    """Split a table into ``parts`` landing files named <name>-<k>.parquet."""
    n = table.num_rows
    for k in range(parts):
        pq.write_table(table.slice(k * n // parts, (k + 1) * n // parts - k * n // parts),
                       os.path.join(folder, f"{name}-{k}.parquet"))


def messages(rows):
    """rows: (partition, offset, dict or raw text or None) - made up for the test."""
    values = [None if v is None else (v if isinstance(v, bytes) else json.dumps(v).encode()) for _, _, v in rows]
    return pa.table({
        "topic": ["t"] * len(rows), "partition": pa.array([p for p, _, _ in rows], pa.int32()),
        "offset": pa.array([o for _, o, _ in rows], pa.int64()),
        "timestamp": pa.array([0] * len(rows), pa.timestamp("us")), "value": pa.array(values, pa.binary())})


def test_count_window_epochs(spark):
    rows = [(0, o, {"id": o % 7}) for o in range(63)] + [(1, o, {"id": 1}) for o in range(64)] \
        + [(2, o, None if o == 129 else {"id": 2}) for o in range(130)]
    folder = tempfile.mkdtemp()
    land(folder, "feed_messages", messages(rows), 3)
    out = tempfile.mkdtemp()
    got = feed.count_window_snapshot(spark, folder, out).collect()
    per = {}
    for r in got:
        per.setdefault(r.partition, []).append(r)
    assert {p: len(v) for p, v in per.items()} == {0: 63, 1: 1, 2: 4}
    assert sorted(r.slot for r in per[2]) == [1, 2, 3, 4]
    assert [r.station_id for r in per[2] if r.slot == 4] == [None]
    # a restart on the same checkpoint changes nothing
    again = feed.count_window_snapshot(spark, folder, out).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_only_whole_json_objects_decode(spark):
    # Made-up message texts, most of them broken on purpose: (text, decoded, station id).
    cases = [('{"id": 5, "availableBikes": "x"}', True, 5), ('\n {"id": 5}\n', True, 5), ("{}", True, None),
             ('{"id": 5, "extra": {"a": [1, null]}}', True, 5), ('{"id": 5, "city": "a", "city": "b"}', True, 5), ("{'id': 5}", False, None), ('{"id": 5} trailing', False, None),
             ('{"id": 5}, {"id": 6}', False, None), ('{"id": 5}], [1', False, None), ('{"id": 5}, "x": 1', False, None),
             ('{"id": NaN}', False, None), ('{"id": 5', False, None), ("[1]", False, None), ("5", False, None), ("", False, None)]
    folder = tempfile.mkdtemp()
    land(folder, "feed_messages", messages([(0, i, c[0].encode()) for i, c in enumerate(cases)]), 1)
    got = FD.decode_messages(spark.read.parquet(folder)).orderBy("offset").collect()
    assert [(r.decoded, r.station_id) for r in got] == [c[1:] for c in cases]


def test_latest_state_keeps_newer_reading(spark):
    rows = [(0, 0, {"id": 5, "availableBikes": 1, "lastCommunicationTime": "2021-03-01 10:05:00"}),
            (0, 1, {"id": 5, "availableBikes": 2, "lastCommunicationTime": "2021-03-01 10:00:00"}),
            (0, 2, {"id": 6, "availableBikes": 3, "lastCommunicationTime": None}),
            (0, 3, b'{"id": 6, "availableBi'), (0, 4, {"availableBikes": 9})]
    folder = tempfile.mkdtemp()
    land(folder, "feed_messages", messages(rows), 2)
    for job in (feed.latest_station_state, feed.snapshot_sink):
        got = {r.station_id: r.available_bikes for r in job(spark, folder, tempfile.mkdtemp()).collect()}
        assert got == {5: 1, 6: 3}


def test_serving_table_replay_and_reset(spark):
    schema = "station_id bigint, last_comm_ts timestamp, available_docks bigint, available_bikes bigint, " \
             "total_docks bigint, status_value string, partition int, offset bigint, timestamp timestamp"
    table = ServingTable(spark, tempfile.mkdtemp() + "/t", StructType.fromDDL(schema))
    batch = spark.createDataFrame([(1, None, 1, 1, 1, "x", 0, 0, None)], schema)
    table.apply(batch, 0, FD.merge_latest)
    table.apply(spark.createDataFrame([(1, None, 1, 1, 1, "x", 0, 9, None)], schema), 0, FD.merge_latest)
    assert [r.offset for r in table.read().collect()] == [0]
    table.reset()
    assert table.read().count() == 0
    table.apply(spark.createDataFrame([(2, None, 1, 1, 1, "x", 0, 5, None)], schema), 1, FD.merge_latest)
    assert [r.station_id for r in table.read().collect()] == [2]


def test_streams_equal_batch(spark, sf001):
    folder = tempfile.mkdtemp()
    for name, parts in [("station_status", 4), ("feed_messages", 3), ("trips", 3), ("feed_polls", 2)]:
        land(folder, name, pq.read_table(os.path.join(sf001, f"{name}.parquet")), parts)
    status = spark.read.parquet(os.path.join(sf001, "station_status.parquet"))
    expected = sorted(map(tuple, docks.station_day_docks(status).collect()))
    got = feed.station_day_docks_stream(spark, folder, tempfile.mkdtemp())
    assert sorted(map(tuple, got.select("station_id", "date", "docks").collect())) == expected

    msgs = spark.read.parquet(os.path.join(sf001, "feed_messages.parquet"))
    decoded = FD.decode_messages(msgs)
    batch_windows = FD.availability_windows(FD.availability_partials(decoded))
    got = feed.feed_city_availability_windows(spark, folder, tempfile.mkdtemp())
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, batch_windows.collect()), key=repr)

    out = tempfile.mkdtemp()
    dec = feed.feed_decode(spark, folder, out)
    n_quarantined = spark.read.parquet(out + "/quarantine").count()
    assert dec.count() + n_quarantined == msgs.count()

    out = tempfile.mkdtemp()
    first = feed.feed_explode(spark, folder, out).count()
    assert feed.feed_explode(spark, folder, out).count() == first
    polls = spark.read.parquet(os.path.join(sf001, "feed_polls.parquet")).dropDuplicates(["poll_id"])
    assert first == polls.select(F.explode("stationBeanList")).count()



@pytest.mark.parametrize("name", ["feed_explode", "feed_decode", "latest_station_state", "snapshot_sink",
                                  "count_window_snapshot", "feed_city_availability_windows",
                                  "station_day_docks_stream", "station_hourly_flow_stream"])
def test_stream_matches_sql(spark, sf001, name):
    df = getattr(feed, name)(spark, sf001, tempfile.mkdtemp())
    assert_matches_sql(df, sf001, getattr(feed, name.upper() + "_SQL"))


def test_published_messages_decode_to_the_bean(spark, sf001):
    import json as _json

    folder = tempfile.mkdtemp()
    land(folder, "feed_polls", pq.read_table(os.path.join(sf001, "feed_polls.parquet")), 2)
    out = tempfile.mkdtemp()
    published = feed.feed_publish(spark, folder, out)
    again = feed.feed_publish(spark, folder, out)
    assert published.count() == again.count()
    polls = spark.read.parquet(os.path.join(sf001, "feed_polls.parquet")).dropDuplicates(["poll_id"])
    beans = {(r.poll_id, r.position): r.b.asDict() for r in
             polls.select("poll_id", F.posexplode("stationBeanList").alias("i", "b"))
             .withColumn("position", F.col("i") + 1).collect()}
    rows = published.collect()
    assert len(rows) == len(beans)
    for r in rows:
        decoded = _json.loads(r.value)
        bean = beans[(r.poll_id, r.position)]
        assert {k: v for k, v in bean.items() if v is not None} == decoded


def test_snapshot_reset_and_refill(spark):
    rows = [(0, 0, {"id": 5, "availableBikes": 1, "lastCommunicationTime": "2021-03-01 10:05:00"})]
    folder = tempfile.mkdtemp()
    land(folder, "feed_messages", messages(rows), 1)
    out = tempfile.mkdtemp()
    assert feed.snapshot_sink(spark, folder, out).count() == 1
    feed.snapshot_table(spark, out).reset()
    assert feed.snapshot_table(spark, out).read().count() == 0
    later = [(0, 1, {"id": 7, "availableBikes": 2, "lastCommunicationTime": "2021-03-01 10:07:00"})]
    pq.write_table(messages(later), os.path.join(folder, "feed_messages-9.parquet"))
    got = {r.station_id: r.available_bikes for r in feed.snapshot_sink(spark, folder, out).collect()}
    assert got == {7: 2}


def test_stream_restart_with_new_files_equals_batch(spark, sf001):
    table = pq.read_table(os.path.join(sf001, "station_status.parquet"))
    first = tempfile.mkdtemp()
    land(first, "station_status", table, 4)
    folder = tempfile.mkdtemp()
    names = sorted(os.listdir(first))
    for name in names[:2]:
        os.link(os.path.join(first, name), os.path.join(folder, name))
    out = tempfile.mkdtemp()
    feed.station_day_docks_stream(spark, folder, out).count()
    for name in names[2:]:
        os.link(os.path.join(first, name), os.path.join(folder, name))
    got = feed.station_day_docks_stream(spark, folder, out)
    status = spark.read.parquet(os.path.join(sf001, "station_status.parquet"))
    expected = sorted(map(tuple, docks.station_day_docks(status).collect()))
    assert sorted(map(tuple, got.select("station_id", "date", "docks").collect())) == expected


@pytest.mark.parametrize("job", ["station_day_docks_stream", "feed_decode", "feed_explode"])
def test_stream_reads_a_folder_of_part_files(spark, sf001, tmp_path, job):
    from tessellate.plans import feed

    for name in ("station_status", "feed_messages", "feed_polls", "stations"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    folder, single = (getattr(feed, job)(spark, str(root)) for root in (tmp_path, sf001))
    assert folder.count() == single.count() > 0
    assert folder.exceptAll(single).count() == 0


def test_live_stock_beside_the_usual(spark):
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    rows = [(0, 0, {"id": 5, "availableBikes": 2, "lastCommunicationTime": "2021-03-09 08:10:00"}), (0, 1, {"id": 6, "availableBikes": 3})]
    land(folder, "feed_messages", messages(rows), 1)
    readings = [(5, 6, 1, "2021/03/01 08:00:00"), (5, 9, 1, "2021/03/02 08:59:00"), (5, 1, 1, "2021/03/01 09:00:00"), (6, 1, 1, "NA")]
    spark.createDataFrame(readings, "station_id long, bikes_available long, docks_available long, time string").write.parquet(f"{folder}/station_status.parquet")
    for _ in range(2):  # a restart on the same checkpoint changes nothing
        got = {r.station_id: (r.n_readings, r.usual_bikes, r.difference) for r in feed.live_station_vs_usual(spark, folder, out).collect()}
        assert got == {5: (2, 7.5, -5.5), 6: (0, None, None)}
