"""Models and approximate reports against brute-force versions."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelake.operators import models, reports
from ridelake.plans import inputs


def test_components_match_union_find(spark, sf001):
    silver = inputs.silver(spark, sf001)
    got = {(r["node_kind"], r["node_id"]): r for r in models.customer_driver_components(silver).collect()}
    edges = silver.filter(
        (F.col("Booking_Status") == "Completed") & F.col("Customer_ID").isNotNull() & F.col("Driver_ID").isNotNull()
    ).select("Customer_ID", "Driver_ID").collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    rides = {}
    for c, d in edges:
        a, b = find(("customer", c)), find(("driver", d))
        parent[a] = b
        rides[("customer", c)] = rides.get(("customer", c), 0) + 1
        rides[("driver", d)] = rides.get(("driver", d), 0) + 1
    members = {}
    for node in rides:
        members.setdefault(find(node), []).append(node)
    assert set(got) == set(rides)
    for group in members.values():
        label = min(n[1] for n in group if n[0] == "customer")
        for node in group:
            assert got[node]["component"] == label
            assert got[node]["component_size"] == len(group)
            assert got[node]["node_rides"] == rides[node]


def test_zone_clusters_match_plain_kmeans(spark, sf001):
    star = inputs.star(spark, sf001)
    prof = models.zone_profiles(star).toPandas()
    got = {r["zone"]: r["cluster"] for r in models.zone_demand_clusters(star).collect()}
    x = prof[[f"s{i}" for i in range(4)]].to_numpy()
    order = sorted(range(len(prof)), key=lambda i: (-prof["rides"][i], prof["zone"][i].encode("utf-8")))
    centres = x[order[:4]].copy()
    assign = None
    for _ in range(100):
        new = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
        if assign is not None and (new == assign).all():
            break
        assign = new
        for k in range(4):
            if (assign == k).any():
                centres[k] = x[assign == k].mean(axis=0)
    assert got == {z: int(a) for z, a in zip(prof["zone"], assign)}


def test_fare_anomaly_scores(spark, sf001):
    star = inputs.star(spark, sf001)
    got = models.fare_anomaly_scores(star).toPandas()
    fact = star.fact_rides.filter(F.col("fare_per_distance").isNotNull()).select("vehicle_type", "fare_per_distance").toPandas()
    fact["vehicle_type"] = fact["vehicle_type"].fillna("\x00")
    stats = fact.groupby("vehicle_type")["fare_per_distance"].agg(["mean", lambda s: s.std(ddof=0)])
    got["vt"] = got["vehicle_type"].fillna("\x00")
    for _, r in got.iterrows():
        mu, sd = stats.loc[r["vt"]]
        if sd == 0:
            assert np.isnan(r["z"]) or r["z"] is None
        else:
            assert abs(r["z"] - (r["fare_per_distance"] - mu) / sd) < 1e-9
            assert r["anomaly"] == (abs(r["z"]) > 3)


def test_approx_daily_customers_within_error(spark, sf001):
    silver = inputs.silver(spark, sf001)
    got = reports.approx_distinct_customers_daily(silver)
    exact = silver.filter(F.col("Date").isNotNull()).groupBy(F.col("Date").alias("ride_date")).agg(
        F.countDistinct("Customer_ID").alias("exact")
    )
    for r in got.join(exact, "ride_date").collect():
        bound = 0.05 * r["exact"] if r["exact"] >= 100 else 5
        assert abs(r["approx_customers"] - r["exact"]) <= bound


def test_approx_fare_quantiles_rank_error(spark, sf001):
    silver = inputs.silver(spark, sf001)
    got = {r["Vehicle_Type"]: r for r in reports.approx_fare_quantiles_by_vehicle(silver).collect()}
    fares = silver.filter((F.col("Booking_Status") == "Completed") & F.col("Booking_Value").isNotNull()).select(
        "Vehicle_Type", "Booking_Value"
    ).toPandas()
    for vt, g in fares.groupby(fares["Vehicle_Type"].fillna("\x00")):
        r = got[None if vt == "\x00" else vt]
        values = np.sort(g["Booking_Value"].to_numpy())
        n = len(values)
        for q, col in ((0.5, "p50_fare"), (0.9, "p90_fare")):
            lo = np.searchsorted(values, r[col], "left")
            hi = np.searchsorted(values, r[col], "right")
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_cancellation_model_quality(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    silver = inputs.silver(spark, data_dir)
    scored = models.cancellation_risk_model(silver)
    labels = silver.select("Booking_ID", (F.col("Booking_Status") == "Cancelled by Driver").cast("int").alias("label")).fillna(0)
    n = scored.count()
    if n < 5000:
        pytest.skip("fewer than 5000 held-out bookings")
    probs = scored.agg(F.min("probability"), F.max("probability")).first()
    assert 0.0 <= probs[0] and probs[1] <= 1.0
    auc = models.roc_auc(scored, labels)
    again = models.roc_auc(models.cancellation_risk_model(silver), labels)
    assert auc >= 0.58, auc
    assert abs(auc - again) <= 0.01
