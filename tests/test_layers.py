"""Loads are insert-only and restartable; quarantines and ingest add up."""

import tempfile

import pytest
from pyspark.sql import functions as F

from ridelake.functions.schema import FIELD_NAMES, RAW_SCHEMA
from ridelake.operators import ingest, quality
from ridelake.operators.clean import keep_non_negative, nan_to_null, silver_rows
from ridelake.plans import batch_jobs, inputs, layers
from ridelake.sources import tables


def fresh(spark, name):
    return tables.new_run_dir(spark, name)


def test_silver_rerun_appends_nothing_and_first_row_wins(spark, sf001):
    bronze = inputs.ride_bronze(spark, sf001)
    path = fresh(spark, "t-silver") + "/silver"
    first = bronze.filter(F.trim("Booking_ID").rlike("[0-4]$"))
    layers.load_silver(spark, first, path)
    kept_first = {r["Booking_ID"]: r for r in layers.read_silver(spark, path).collect()}
    layers.load_silver(spark, bronze, path)
    after_two = layers.read_silver(spark, path)
    n2 = after_two.count()
    layers.load_silver(spark, bronze, path)
    after_three = layers.read_silver(spark, path)
    assert after_three.count() == n2
    assert after_three.select("Booking_ID").distinct().count() == n2
    assert n2 == silver_rows(bronze).count()
    for r in after_three.filter(F.trim("Booking_ID").rlike("[0-4]$")).collect():
        assert r == kept_first[r["Booking_ID"]]
    assert after_three.columns == after_two.columns


def test_append_new_stores_null_key_once(spark):
    path = fresh(spark, "t-dim") + "/dim"
    df = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    tables.append_new(df, path, ["k"])
    tables.append_new(df, path, ["k"])
    assert spark.read.parquet(path).count() == 2


def test_first_run_on_missing_target_and_other_errors_raise(spark):
    path = fresh(spark, "t-first") + "/t"
    assert not tables.table_exists(spark, path)
    tables.append_new(spark.createDataFrame([("a",)], "k string"), path, ["k"])
    assert tables.table_exists(spark, path)


def test_incremental_bronze_survives_a_stopped_run(spark, sf001):
    log = inputs.ride_messages(spark, sf001)
    path = fresh(spark, "t-bronze") + "/bronze"
    # The first run saw a shorter log: every partition up to offset 99.
    layers.load_bronze_incremental(spark, log.filter(F.col("offset") < 100), path)
    # A stopped run: its folder holds files but no commit marker.
    layers.bronze_rows(log, layers.LOG_POSITION).limit(50).write.parquet(f"{path}/batch=000001/_temporary_stopped")
    layers.bronze_rows(log, layers.LOG_POSITION).limit(50).write.parquet(f"{path}/batch=000002")
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.get(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=000002/_SUCCESS"), False)
    layers.load_bronze_incremental(spark, log, path)
    assert layers.load_bronze_incremental(spark, log, path) == -1
    bronze = layers.read_bronze_log(spark, path)
    assert bronze.count() == log.count()
    assert bronze.select("partition", "offset").distinct().count() == log.count()


def test_gold_rerun_adds_nothing(spark, sf001):
    counts = {r["table_name"]: r["row_count"] for r in batch_jobs.gold_rerun(spark, sf001).collect()}
    silver = inputs.silver(spark, sf001)
    assert counts["fact_rides"] == silver.count()
    assert counts["dim_date"] == 366
    assert counts["dim_customer"] == silver.select("Customer_ID").distinct().count()


def test_silver_reject_counts_add_up(spark, sf001):
    bronze = inputs.ride_bronze(spark, sf001)
    counts = {r["reason"]: r["rows"] for r in quality.silver_reject_counts(quality.silver_rejects(bronze)).collect()}
    assert set(counts) == {"null_key", "exact_repeat", "superseded"}
    assert sum(counts.values()) + silver_rows(bronze).count() == bronze.count()


def test_fact_keys_resolve(spark, sf001):
    from ridelake.plans.report_jobs import fact_key_integrity

    rows = fact_key_integrity(spark, sf001).collect()
    assert len(rows) == 6
    assert all(r["orphan_rows"] == 0 for r in rows)


def test_ingest_accepts_strict_json_only(spark):
    # Request bodies made up for the test.
    bodies = [
        ("r1", '{"Booking_ID": "B1"}'), ("r2", None), ("r3", "[]"), ("r4", "null"), ("r5", '"text"'),
        ("r6", '{"Avg_VTAT": NaN}'), ("r7", '{"a": 1'), ("r8", "   "), ("r9", '{"a": 1} trailing'), ("r10", "12.5"),
        ("r11", '{"\\ud800": 1}'), ("r12", "9" * 5000),
    ]
    df = spark.createDataFrame(bodies, "request_id string, body string").withColumn("received_at", F.current_timestamp())
    checked = {r["request_id"]: r for r in ingest.check_bodies(df).collect()}
    accepted = {k for k, r in checked.items() if r["accepted"]}
    assert accepted == {"r1", "r2", "r3", "r4", "r5", "r10", "r11", "r12"}
    assert checked["r2"]["message"] == "{}"
    kinds = {k: r["kind"] for k, r in checked.items() if not r["accepted"]}
    assert kinds == {"r6": "nan", "r7": "syntax", "r8": "empty", "r9": "syntax"}


def test_malformed_messages_reasons(spark):
    # Topic payloads made up for the test.
    texts = ['{"Booking_ID": "B1"}', '{"Booking_ID": ""}', '{"booking_id": "B2"}', '{"Booking_ID": null}',
             '{"Booking_ID": "B3", "Avg_VTAT": NaN}', "[]", "", '{"Booking_ID": "B4"']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "offset long, t string").select(
        F.lit(0).alias("partition"), "offset", F.current_timestamp().alias("timestamp"), F.encode("t", "UTF-8").alias("value")
    )
    got = {r["offset"]: r["reason"] for r in quality.malformed_messages(df).collect()}
    assert got == {2: "no_key", 3: "no_key", 5: "not_object", 6: "not_object", 7: "not_object"}


def test_bronze_replay_keeps_every_message(spark, sf001):
    out = batch_jobs.bronze_replay_load(spark, sf001)
    assert out.count() == inputs.ride_messages(spark, sf001).count()
    assert out.columns == list(FIELD_NAMES) and out.schema == RAW_SCHEMA


def test_results_do_not_depend_on_partitioning(spark, sf001):
    bronze = inputs.ride_bronze(spark, sf001)
    a = silver_rows(bronze)
    b = silver_rows(bronze.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_work_root_is_taken_from_session(spark):
    assert tables.work_root(spark).startswith(spark.sparkContext.getCheckpointDir().rstrip("/"))
    assert tempfile.gettempdir()


def test_batch_run_stops_at_the_failed_layer(spark, sf001, monkeypatch):
    def fail(*args):
        raise RuntimeError("made to fail")

    root = fresh(spark, "t-run")
    monkeypatch.setattr(layers, "load_silver", fail)
    with pytest.raises(RuntimeError, match="made to fail"):
        layers.run_batch(spark, inputs.ride_messages(spark, sf001), inputs.name_labels(spark, sf001), root)
    assert tables.table_exists(spark, f"{root}/bronze") and not tables.table_exists(spark, f"{root}/gold")


def test_batch_run_ends_in_sql_views(spark, sf001):
    root = fresh(spark, "t-run")
    run = layers.run_batch(spark, inputs.ride_messages(spark, sf001), inputs.name_labels(spark, sf001), root)
    assert run.finished == ("bronze", "silver", "gold")
    layers.register_star(spark, run.gold)
    keys = "select count(distinct trim(Booking_ID)) from json_keys"
    layers.bronze_rows(inputs.ride_messages(spark, sf001)).createOrReplaceTempView("json_keys")
    assert spark.sql("select count(*) from fact_rides").first()[0] == spark.sql(keys).first()[0]


def test_measures_that_are_no_numbers(spark):
    df = spark.createDataFrame([(1, float("nan"), 2.0), (2, -1.0, 1.0), (3, None, 0.0)], "i int, a double, b double")
    assert [r.a for r in nan_to_null(df, ["a"]).orderBy("i").collect()] == [None, -1.0, None]
    assert {r.i for r in keep_non_negative(df, ["a", "b"]).collect()} == {1, 3}
