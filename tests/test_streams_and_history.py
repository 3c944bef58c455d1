"""Strict messages, live streams, history, star queries and graph components on small inputs."""

import json
import time

import pytest
from pyspark.sql import functions as F

from ridelake.operators import reports
from ridelake.operators.components import connected_components
from ridelake.operators.decode import decode_raw, decode_typed
from ridelake.operators.numbering import with_start
from ridelake.operators.star import Star, dim_date
from ridelake.sources import log, tables
from ridelake.streaming import jobs
from tests.frames import ride_log


def test_only_one_whole_object_is_a_ride(spark):
    ride = '{"Booking_ID": "B1", "Avg_VTAT": %s}'
    # deliberately corrupted messages among good ones
    texts = [
        ride % "1.5", ride % "1" + " \n", ride % "1" + " trailing", ride % "1" + ride % "2", ride % "1" + "," + ride % "2",
        ride.replace('"', "'") % "1", "[]", "null", "", None, ride % "NaN", ride % '"NaN"', ride % '"3"', ride % "-Infinity",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, value string")
    typed = {r.i: (r.Booking_ID, str(r.Avg_VTAT)) for r in decode_typed(df, keep=("i",)).collect()}
    good = {0: "1.5", 1: "1.0", 10: "nan", 11: "None", 12: "None", 13: "-inf"}
    assert typed == {i: ("B1", good[i]) if i in good else (None, "None") for i in range(len(texts))}
    raw = {r.i: r.Avg_VTAT for r in decode_raw(df, keep=("i",)).collect() if r.Booking_ID}
    assert raw == {0: "1.5", 1: "1", 10: "NaN", 11: "NaN", 12: "3", 13: "-Infinity"}
    plan = decode_typed(df).filter("Booking_ID = 'B1' and Avg_VTAT > 1")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_status_history_ignores_resends(spark):
    done, gone = {"Booking_ID": "B ", "Booking_Status": "Completed"}, {"Booking_ID": "B", "Booking_Status": None}
    rows = [(0, 0, 0, done), (1, 0, 5, done), (0, 1, 9, gone), (0, 2, 12, {**done, "Time": "x"}), (1, 1, 13, {"Time": "x"})]
    found = reports.booking_status_history(ride_log(spark, rows)).orderBy("version").collect()
    assert [(r.version, r.Booking_Status, r.messages) for r in found] == [(1, "Completed", 1), (2, None, 1), (3, "Completed", 1)]
    assert [r.valid_to for r in found] == [found[1].valid_from, found[2].valid_from, None]


def test_a_failing_query_stops_the_other(spark, tmp_path):
    def fail(batch, batch_id):
        raise RuntimeError("made to fail")

    ticks = spark.readStream.format("rate").load()
    healthy = ticks.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "a")).start()
    failing = ticks.writeStream.foreachBatch(fail).option("checkpointLocation", str(tmp_path / "b")).start()
    with pytest.raises(Exception, match="made to fail"):
        jobs.await_all([healthy, failing])
    assert not healthy.isActive and not failing.isActive


def test_a_query_that_failed_before_the_wait_stops_the_other(spark, tmp_path):
    def fail(batch, batch_id):
        raise RuntimeError("made to fail")

    ticks = spark.readStream.format("rate").load()
    failing = ticks.writeStream.foreachBatch(fail).option("checkpointLocation", str(tmp_path / "b")).start()
    while failing.isActive:
        time.sleep(0.1)
    healthy = ticks.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "a")).start()
    with pytest.raises(Exception, match="made to fail"):
        jobs.await_all([failing, healthy])
    assert not healthy.isActive


def test_merging_loses_and_doubles_nothing(spark, tmp_path):
    run = jobs.StreamRun(str(tmp_path))
    path, alerts = run.table("cancellation_updates"), f"{run.table('alerts')}/rule=cancellation"

    def batch(number, **values):
        rows = spark.createDataFrame(list(values.items()), "window_start string, cancel_percent double")
        jobs.metric_and_alert_sink(path, run.table("alerts"), "cancellation")(rows.withColumn("window_end", F.col("window_start")), number)

    def seen(before=None):
        rows = spark.read.parquet(*tables.batches_before(spark, path, before))
        return {r.window_start: r.cancel_percent for r in jobs.latest_per(rows, ("window_start",)).collect()}

    batch(0, a=5.0, b=None)
    batch(1, a=7.0, c=float("inf"))
    jobs.merge_updates(spark, run, "cancellation", 2)
    spark.range(3).write.parquet(tables.merged_folder(path, 2))
    (tmp_path / "tables/cancellation_updates/merged_to=000000002/_SUCCESS").unlink()  # a merge that was broken off
    for _ in range(2):  # the last batch runs again after a restart
        batch(2, b=1.0)
        assert seen() == {"a": 7.0, "b": 1.0, "c": float("inf")} and seen(2) == {"a": 7.0, "b": None, "c": float("inf")}
        jobs.merge_updates(spark, run, "cancellation")
    assert [d.rsplit("/", 1)[1] for d in tables.batches_before(spark, path)] == ["merged_to=000000002"]
    assert jobs.read_batches(spark, path).count() == 3
    sent = jobs.read_batches(spark, alerts).select("window_start", "value", "batch_id").collect()
    assert sorted(map(tuple, sent)) == [("a", 5.0, 0), ("a", 7.0, 1), ("c", float("inf"), 1)]


def test_moves_stay_within_a_driver_and_day(spark):
    rows = [("D", 0, "A", "B"), ("D", 3600, "C", "D"), ("D", 7200, None, "E"), ("D", 90_000, "F", "G"), ("X", 10, "A", "B"), (None, 5, "A", "B")]
    rides = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "Driver_ID string, s long, Pickup_Location string, Drop_Location string, offset int")
    rides = rides.withColumns({"timestamp": F.timestamp_seconds("s"), "partition": F.lit(0), "Booking_Status": F.lit("Completed")})
    assert sorted(map(tuple, reports.driver_repositioning(rides).collect()), key=str) == [("B", "C", 1, 1.0), ("D", None, 1, 1.0)]


def test_zones_without_drivers(spark):
    rows = [("Z", "08:10:00", "a", "No Driver Found"), ("Z", "08:50:00", "a", "Completed"), ("Z", "08:00:00", "b", None), ("Z", None, "c", "x"), (None, "09:00:00", "d", "x")]
    found = reports.surge_zone_hours(spark.createDataFrame(rows, "Pickup_Location string, Time string, Booking_ID string, Booking_Status string"))
    assert [tuple(r) for r in found.collect()] == [("Z", 8, 2, 1, 0.5)]


def test_a_stream_from_latest_takes_only_what_comes_later(spark, tmp_path):
    path, run = str(tmp_path / "log"), jobs.StreamRun(str(tmp_path / "run"))
    for last in range(3):  # the first is history; the job starts after it and again after the last
        ride_log(spark, [(0, last, last, {"Booking_ID": f"B{last}"}), (last, 5, 0, {})]).write.mode("append").parquet(path)
        topic = jobs.topic_from(spark, path, run)
        jobs.await_all([jobs.start_bronze_stream(topic, run.table("bronze"), run.checkpoint("bronze"))])
    rows = spark.read.parquet(run.table("bronze")).select("partition", "offset").collect()
    assert sorted(map(tuple, rows)) == [(1, 5), (2, 5)]


def test_kafka_replay_names_partitions_that_came_later(monkeypatch):
    class Reader:
        """Records its options in place of a broker."""

        seen = {}

        def __getattr__(self, name):
            return lambda *args, **options: self.seen.update(options or dict([args]) if len(args) == 2 or options else {}) or self

    monkeypatch.setattr(log, "topic_partitions", lambda spark, source: 3)
    spark = type("Session", (), {"read": Reader()})
    log.replay_log(spark, {"kafka.bootstrap.servers": "broker", "subscribe": "t"}, start={1: 7})
    assert json.loads(Reader.seen["startingOffsets"]) == {"t": {"0": -2, "1": 7, "2": -2}}


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1001), (None, 5), (2000, 2000)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(301), 0), 1000: 1000, 1001: 1000, 2000: 2000}


def test_running_totals_across_buckets(spark):
    rows = [(k, i, i % 7) for k in ("a", None) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, i int, n int")
    for r in with_start(df, "n", F.floor(F.col("i") / 8), ["i"], ["k"]).collect():
        assert r.start == sum(j % 7 for j in range(r.i))


def test_star_query_counts_every_fact_once(spark):
    facts = [(20240101, 1, None, 5, 2.0, 4.0), (20240102, 1, 9, None, 3.0, None), (None, 2, 9, 5, None, 1.0)]
    fact = spark.createDataFrame(
        facts, "date_key int, pickup_location_key long, drop_location_key long, payment_key long, booking_value double, ride_distance double"
    ).withColumns({"customer_id": F.lit("c"), "driver_id": F.lit(None).cast("string")})
    places = spark.createDataFrame([(1, "Harbour"), (1, "Airport"), (9, "Mill")], "location_key long, location string")
    pays = spark.createDataFrame([(5, "Cash")], "payment_key long, payment_method string")
    people = spark.createDataFrame([("c", "Ann"), (None, "nobody")], "customer_id string, customer_name string")
    drivers = spark.createDataFrame([("d", "Mini")], "driver_id string, vehicle_type string")
    star = Star(fact, people, drivers, pays, places, dim_date(spark))
    measures = {"rides": ("count", None), "revenue": ("sum", "booking_value"), "km": ("mean", "ride_distance")}
    found = reports.star_query(star, ["quarter", "pickup_location"], measures).collect()
    assert sorted(map(tuple, found), key=str) == [(1, "Airport", 2, 5.0, 4.0), (None, None, 1, None, 1.0)]
    assert [tuple(r) for r in reports.star_query(star, [], measures).collect()] == [(3, 5.0, 2.5)]
    with pytest.raises(ValueError, match="colour"):
        reports.star_query(star, ["colour"], measures)
    with pytest.raises(ValueError, match="tips"):
        reports.star_query(star, [], {"tips": ("sum", "tip")})
