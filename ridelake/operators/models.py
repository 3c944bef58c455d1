"""Models over silver and the star: graph components, clusters, regressions.

Iterative algorithms run one distributed Spark job per round; the driver
only sees per-round control values (a change count, ``k`` cluster centres).
Each round's state is checkpointed so the lineage stays one round deep.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions import rules
from ridelake.operators.components import connected_components
from ridelake.operators.star import Star

COMPLETED = rules.COMPLETED


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the session's checkpoint folder and cut its lineage."""
    from ridelake.sources.tables import work_root

    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a run folder and read back, for jobs that read it many times."""
    from ridelake.sources.tables import new_run_dir, overwrite_table, read_table

    path = new_run_dir(df.sparkSession, name)
    overwrite_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def customer_driver_components(silver: DataFrame) -> DataFrame:
    """Connected components of the customer-driver graph of completed rides.

    A component's label is its smallest customer id.
    """
    completed = (F.col("Booking_Status") == COMPLETED) & F.col("Customer_ID").isNotNull() & F.col("Driver_ID").isNotNull()
    # the first letter keeps equal ids apart and puts customers first
    pairs = silver.filter(completed).groupBy(
        F.concat(F.lit("c"), "Customer_ID").alias("a"), F.concat(F.lit("d"), "Driver_ID").alias("b")
    ).agg(F.count(F.lit(1)).alias("n"))
    pairs = _cut(pairs)
    rides = pairs.select(F.explode(F.array("a", "b")).alias("node"), "n").groupBy("node").agg(F.sum("n").alias("node_rides"))
    nodes = connected_components(pairs).join(rides, "node")
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    kind = F.when(F.startswith("node", F.lit("c")), "customer").otherwise("driver")
    return nodes.join(sizes, "component").select(
        F.substr("node", F.lit(2)).alias("node_id"), kind.alias("node_kind"), F.substr("component", F.lit(2)).alias("component"),
        "component_size", F.col("node_rides").cast("long"),
    )


def zone_profiles(star: Star) -> DataFrame:
    """Per pickup zone with completed rides: rides and the share of each day part."""
    per_key = (
        star.fact_rides.filter((F.col("booking_status") == COMPLETED) & F.col("pickup_location_key").isNotNull())
        .groupBy("pickup_location_key", "time_of_day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    loc = star.dim_location.filter(F.col("location").isNotNull()).select(
        F.col("location_key").alias("pickup_location_key"), F.col("location").alias("zone")
    )
    per_zone = per_key.join(loc, "pickup_location_key", "inner")
    parts = [F.sum(F.when(F.col("time_of_day") == p, F.col("n")).otherwise(0)).alias(f"p{i}") for i, p in enumerate(rules.DAY_PARTS)]
    counts = per_zone.groupBy("zone").agg(F.sum("n").alias("rides"), *parts)
    return counts.select(
        "zone", "rides", *[(F.col(f"p{i}") / F.col("rides")).alias(f"s{i}") for i in range(len(rules.DAY_PARTS))]
    )


def _assign(centres: list[list[float]]) -> F.Column:
    """Index of the nearest centre (squared Euclidean), ties to the lower index."""
    dims = len(centres[0])
    dist = [sum(((F.col(f"s{j}") - F.lit(c[j])) ** 2 for j in range(dims)), F.lit(0.0)) for c in centres]
    best, best_d = F.lit(0), dist[0]
    for i in range(1, len(centres)):
        closer = dist[i] < best_d
        best = F.when(closer, F.lit(i)).otherwise(best)
        best_d = F.when(closer, dist[i]).otherwise(best_d)
    return best


def zone_demand_clusters(star: Star, k: int = 4, max_rounds: int = 100) -> DataFrame:
    """k-means over the zones' day-part profiles, seeded by the busiest zones."""
    profiles = _cut(zone_profiles(star))
    dims = len(rules.DAY_PARTS)
    seeds = profiles.orderBy(F.col("rides").desc(), F.col("zone").asc()).limit(k).collect()
    centres = [[float(r[f"s{j}"]) for j in range(dims)] for r in seeds]
    if not centres:
        return profiles.select("zone", F.lit(0).alias("cluster"), "rides")
    previous = None
    for _ in range(max_rounds):
        current = _assign(centres)
        if previous is not None:
            changed = profiles.filter(current != previous).count()
            if changed == 0:
                break
        means = profiles.groupBy(current.alias("cl")).agg(*[F.avg(f"s{j}").alias(f"m{j}") for j in range(dims)]).collect()
        moved = [list(c) for c in centres]
        for r in means:
            moved[r["cl"]] = [float(r[f"m{j}"]) for j in range(dims)]
        previous, centres = current, moved
    final = previous if previous is not None else _assign(centres)
    return profiles.select("zone", final.cast("int").alias("cluster"), F.col("rides").cast("long"))


def fare_rate_model(silver: DataFrame) -> DataFrame:
    """Least-squares base fare and per-km rate per vehicle type, with R squared."""
    rides = silver.filter(
        (F.col("Booking_Status") == COMPLETED) & F.col("Booking_Value").isNotNull() & F.col("Ride_Distance").isNotNull()
    )
    x, y = "Ride_Distance", "Booking_Value"
    agg = rides.groupBy("Vehicle_Type").agg(
        F.count(F.lit(1)).alias("rides"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
        F.var_pop(x).alias("vx"),
        F.var_pop(y).alias("vy"),
        F.covar_pop(x, y).alias("cxy"),
    )
    slope = F.col("cxy") / F.col("vx")
    r2 = F.when(F.col("vy") > 0, (F.col("cxy") * F.col("cxy")) / (F.col("vx") * F.col("vy")))
    return agg.filter(F.col("vx") > 0).select(
        "Vehicle_Type",
        "rides",
        (F.col("my") - slope * F.col("mx")).alias("base_fare"),
        slope.alias("per_km_rate"),
        r2.alias("r2"),
    )


def fare_anomaly_scores(star: Star, threshold: float = 3.0) -> DataFrame:
    """z-score of each ride's fare per km within its vehicle type."""
    rides = star.fact_rides.filter(F.col("fare_per_distance").isNotNull()).select(
        "booking_id", "vehicle_type", "fare_per_distance"
    )
    stats = rides.groupBy("vehicle_type").agg(
        F.avg("fare_per_distance").alias("mu"), F.stddev_pop("fare_per_distance").alias("sd")
    ).withColumnRenamed("vehicle_type", "_vt")
    joined = rides.join(stats, rides["vehicle_type"].eqNullSafe(stats["_vt"]), "inner")
    z = F.when(F.col("sd") != 0, (F.col("fare_per_distance") - F.col("mu")) / F.col("sd"))
    return joined.select("booking_id", "vehicle_type", "fare_per_distance", z.alias("z")).withColumn(
        "anomaly", F.coalesce(F.abs("z") > threshold, F.lit(False))
    )


def demand_forecast(silver: DataFrame, history_days: int = 28, weeks: int = 4) -> DataFrame:
    """Next-day bookings for every pickup zone and each of its 24 hours.

    The forecast blends the zone-hour's mean daily bookings over the last
    ``history_days`` days with its mean over the same weekday in the last
    ``weeks`` weeks; days without bookings count as zero.
    """
    rows = silver.filter(F.col("Date").isNotNull() & F.col("Pickup_Location").isNotNull()).select(
        F.col("Pickup_Location").alias("zone"), F.col("Date").alias("d"), rules.hour_of("Time").alias("hour")
    ).filter(F.col("hour").isNotNull())
    last = rows.agg(F.max("d")).first()[0]
    if last is None:
        return rows.select("zone", "hour", F.col("d").alias("forecast_date"), F.lit(0.0).alias("forecast"),
                           F.lit(0.0).alias("recent_mean"), F.lit(0.0).alias("weekday_mean"))
    target = F.date_add(F.lit(last), 1)
    lo = F.date_sub(F.lit(last), history_days - 1)
    hours = F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    everywhere = rows.select("zone").distinct().select("zone", hours, F.lit(None).cast("date").alias("d"))
    recent = rows.filter(F.col("d") >= lo).select("zone", "hour", "d").unionByName(everywhere)
    same_weekday = (F.dayofweek("d") == F.dayofweek(target)) & (F.col("d") >= F.date_sub(target, 7 * weeks))
    agg = recent.groupBy("zone", "hour").agg(
        F.count("d").alias("n_recent"), F.count(F.when(same_weekday, 1)).alias("n_weekday")
    )
    recent_mean = F.col("n_recent") / F.lit(float(history_days))
    weekday_mean = F.col("n_weekday") / F.lit(float(weeks))
    return agg.select(
        "zone",
        F.col("hour").cast("int"),
        target.alias("forecast_date"),
        ((recent_mean + weekday_mean) / 2).alias("forecast"),
        recent_mean.alias("recent_mean"),
        weekday_mean.alias("weekday_mean"),
    )


def cancellation_risk_model(silver: DataFrame, test_digits: str = "01", reg: float = 0.01, iters: int = 100) -> DataFrame:
    """Logistic regression of driver cancellation on booking-time facts.

    Features: vehicle type, pickup and drop zone (one-hot), the hour and the
    weekday of the booking (one-hot), and the vehicle turnaround time with a
    missing-value indicator.  Test rows are the bookings whose id ends in one
    of ``test_digits``; the model is fitted on the other rows only.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    cats = ["Vehicle_Type", "Pickup_Location", "Drop_Location", "hour", "weekday"]
    data = silver.select(
        "Booking_ID",
        F.col("Vehicle_Type"),
        F.col("Pickup_Location"),
        F.col("Drop_Location"),
        F.coalesce(rules.hour_of("Time").cast("string"), F.lit("none")).alias("hour"),
        F.coalesce(F.dayofweek("Date").cast("string"), F.lit("none")).alias("weekday"),
        F.coalesce(F.col("Avg_VTAT"), F.lit(0.0)).alias("vtat"),
        F.col("Avg_VTAT").isNull().cast("double").alias("vtat_missing"),
        F.coalesce(F.log1p(F.col("Avg_VTAT")), F.lit(0.0)).alias("log_vtat"),
        (F.col("Booking_Status") == "Cancelled by Driver").cast("double").alias("label"),
    ).fillna("none", subset=["Vehicle_Type", "Pickup_Location", "Drop_Location"])
    # Every stage of the model reads these few columns again, so silver is computed once.
    data = _stored(data.withColumn("label", F.coalesce("label", F.lit(0.0))), "model-rows")
    is_test = F.substring(F.col("Booking_ID"), -1, 1).isin(*list(test_digits))
    train = data.filter(~is_test)
    test = data.filter(is_test)
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep", stringOrderType="alphabetAsc") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["vtat", "vtat_missing", "log_vtat"], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=iters, standardization=True))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test)
    return scored.select("Booking_ID", vector_to_array("probability")[1].alias("probability"))


def roc_auc(scored: DataFrame, label: DataFrame, key: str = "Booking_ID") -> float:
    """Area under the ROC curve of ``probability`` against ``label`` (0/1)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    joined = scored.join(label, key).select(F.col("probability").alias("rawPrediction"), F.col("label").cast("double"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(joined)


