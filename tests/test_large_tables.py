"""Jobs over large tables hold, sort and shuffle no more than they need."""

import json
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from ridelake.functions import json_shape
from ridelake.functions.schema import BRONZE_LOG_SCHEMA, FIELD_NAMES, RAW_SCHEMA
from ridelake.operators import models, quality
from ridelake.operators.clean import KEY, only_new, silver_rows
from ridelake.plans import layers


def bronze_of(spark, rides):
    return spark.createDataFrame([tuple(r.get(c) for c in FIELD_NAMES) for r in rides], RAW_SCHEMA)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]


def test_rejects_take_one_shuffle(spark):
    first, later = {KEY: "B1", "Date": "01-02-2024"}, {KEY: " B1", "Date": "02-02-2024"}
    padded, empty = {KEY: "B2", "Time": " 10:00:00"}, {"Date": "01-02-2024"}
    rides = [later, first, later, first, first, padded, {**padded, "Time": "10:00:00"}, padded, {KEY: ""}, empty, empty]
    rejects = quality.silver_rejects(bronze_of(spark, rides))
    got = Counter((r[KEY], r["Date"], r["Time"], r["reason"]) for r in rejects.collect())
    assert got == {
        ("B1", "01-02-2024", None, "exact_repeat"): 2,
        (" B1", "02-02-2024", None, "superseded"): 1,
        (" B1", "02-02-2024", None, "exact_repeat"): 1,
        ("B2", None, " 10:00:00", "exact_repeat"): 1,
        ("B2", None, "10:00:00", "superseded"): 1,
        (None, "01-02-2024", None, "null_key"): 2,
    }
    assert plan_of(rejects).count("Exchange hashpartitioning") == 1


def test_new_bookings_are_found_without_another_shuffle_of_rows(spark):
    stored = spark.createDataFrame([("B1",)], f"{KEY} string")
    rows = silver_rows(bronze_of(spark, [{KEY: "B1 "}, {KEY: "B2"}, {KEY: ""}]))
    new = only_new(rows, stored.hint("merge"), [KEY], null_keys=False)
    assert sorted(r[KEY] for r in new.collect()) == ["", "B2"]
    # that of the rows, and the one behind the stored keys
    assert plan_of(new).count("Exchange hashpartitioning") == 2


@pytest.mark.parametrize("null_keys", [True, False])
def test_stored_keys_are_not_sent_to_every_task(spark, tmp_path, null_keys):
    spark.createDataFrame([("B1",)], f"{KEY} string").write.parquet(f"{tmp_path}/stored")
    rows = silver_rows(bronze_of(spark, [{KEY: "B1"}, {KEY: "B2"}]))
    new = only_new(rows, spark.read.parquet(f"{tmp_path}/stored"), [KEY], null_keys)
    assert [r[KEY] for r in new.collect()] == ["B2"]
    assert "Broadcast" not in plan_of(new)


def test_silver_sorts_after_the_shuffle(spark):
    plan = plan_of(silver_rows(bronze_of(spark, [{KEY: "B1"}])))
    assert "Sort" not in plan[plan.index("Exchange hashpartitioning") :]


def test_model_reads_stored_rows(spark):
    rides = [
        {KEY: f"B{n}", "Vehicle_Type": "Auto", "Booking_Status": "Completed" if n % 3 else "Cancelled by Driver"} for n in range(40)
    ]
    scored = models.cancellation_risk_model(silver_rows(bronze_of(spark, rides)), iters=2)
    assert scored.count() == 8
    assert scored.inputFiles() and all("model-rows" in f for f in scored.inputFiles())


def test_json_shapes_hold_few_messages_at_a_time():
    text = json.dumps({name: None for name in FIELD_NAMES})
    texts = pa.array([text, None] * 5000)
    tracemalloc.start()
    shapes = json_shape._shape_udf.func(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(shapes) == 10_000 and shapes[1].as_py() == dict.fromkeys(("kind", "keys", "types", "strict_error"))
    assert peak < 8_000_000


def test_a_first_load_starts_no_python_for_the_empty_table(spark, tmp_path):
    stored = layers.read_bronze_log(spark, f"{tmp_path}/none")
    assert stored.schema == BRONZE_LOG_SCHEMA and stored.count() == 0
    assert "ExistingRDD" not in plan_of(stored)


def test_request_checks_return_no_keys_from_python():
    texts = pa.array(['{"a": 1}', "[NaN]", "{", "1 2", None])
    shapes, syntax = json_shape._shape_udf.func(texts).to_pylist(), json_shape._syntax_udf.func(texts).to_pylist()
    assert syntax == [{"kind": s["kind"], "strict_error": s["strict_error"]} for s in shapes]


def test_valid_json_is_parsed_once():
    _, strict = json_shape.decoders()
    assert json_shape.shape_of('{"a": 1}', (None, strict)) == {"kind": "object", "keys": ["a"], "types": {"a": "integer"}, "strict_error": None}
