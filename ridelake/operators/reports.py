"""Business reports over the star schema and silver.

Each report aggregates the fact first and joins dimension attributes onto
the aggregated rows, so joins touch one row per group rather than one row
per ride.  The calendar (one row per day) is the only side that is always
broadcast; for other dimensions Spark decides by their size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from pyspark.sql.window import Window

from ridelake.functions import rules
from ridelake.operators.decode import decode_typed
from ridelake.operators.star import Star

COMPLETED = rules.COMPLETED
STATUS_COUNTS = (
    ("completed", "Completed"),
    ("driver_cancelled", "Cancelled by Driver"),
    ("customer_cancelled", "Cancelled by Customer"),
    ("incomplete", "Incomplete"),
    ("no_driver", "No Driver Found"),
)
FAILED_STATUSES = ("Cancelled by Driver", "Cancelled by Customer", "No Driver Found")


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _sum_if(cond, value: str) -> F.Column:
    return F.sum(F.when(cond, F.col(value)))


def _completed(df: DataFrame, col: str = "booking_status") -> DataFrame:
    return df.filter(F.col(col) == COMPLETED)


def _calendar(star: Star, *cols: str) -> DataFrame:
    return F.broadcast(star.dim_date.select("date_key", *cols))


def revenue_by_time_of_day_payment(star: Star) -> DataFrame:
    """Completed rides, revenue and mean fare per km by time of day and method."""
    agg = (
        _completed(star.fact_rides)
        .groupBy("time_of_day", "payment_key")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.sum("booking_value").alias("revenue"),
            F.avg("fare_per_distance").alias("mean_fare_per_km"),
        )
    )
    named = agg.join(star.dim_payment, "payment_key", "left")
    return named.select("time_of_day", "payment_method", "rides", "revenue", "mean_fare_per_km")


def daily_ride_summary(star: Star) -> DataFrame:
    """Per calendar day with rides: bookings by outcome, revenue, mean fare per km."""
    status = F.col("booking_status")
    counts = [_count_if(status == s).alias(name) for name, s in STATUS_COUNTS]
    agg = (
        star.fact_rides.filter(F.col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            *counts,
            _sum_if(status == COMPLETED, "booking_value").alias("revenue"),
            F.avg("fare_per_distance").alias("mean_fare_per_km"),
        )
    )
    known = sum((F.col(name) for name, _ in STATUS_COUNTS), F.lit(0))
    out = agg.join(_calendar(star, "date", "day_name"), "date_key", "inner")
    return out.select(
        "date",
        "day_name",
        "rides",
        *[name for name, _ in STATUS_COUNTS],
        (F.col("rides") - known).alias("other_status"),
        "revenue",
        "mean_fare_per_km",
    )


def monthly_vehicle_mix(star: Star) -> DataFrame:
    """Share of each vehicle type among each month's bookings."""
    per_day = (
        star.fact_rides.filter(F.col("date_key").isNotNull())
        .groupBy("date_key", "vehicle_type")
        .agg(F.count(F.lit(1)).alias("rides"), _count_if(F.col("booking_status") == COMPLETED).alias("completed"))
    )
    monthly = (
        per_day.join(_calendar(star, "month"), "date_key", "inner")
        .groupBy("month", "vehicle_type")
        .agg(F.sum("rides").alias("rides"), F.sum("completed").alias("completed"))
    )
    month_total = F.sum("rides").over(Window.partitionBy("month"))
    return monthly.select("month", "vehicle_type", "rides", (F.col("rides") / month_total).alias("share"), "completed")


def cancellation_reason_breakdown(star: Star) -> DataFrame:
    """Counts and shares per reason for each failing party."""
    status = F.col("booking_status")
    party = (
        F.when(status == "Cancelled by Customer", "customer")
        .when(status == "Cancelled by Driver", "driver")
        .when(status == "Incomplete", "incomplete")
    )
    reason = (
        F.when(status == "Cancelled by Customer", F.col("reason_for_cancelling_by_customer"))
        .when(status == "Cancelled by Driver", F.col("driver_cancellation_reason"))
        .when(status == "Incomplete", F.col("incomplete_rides_reason"))
    )
    agg = (
        star.fact_rides.select(party.alias("party"), reason.alias("reason"))
        .filter(F.col("party").isNotNull())
        .groupBy("party", "reason")
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    total = F.sum("rides").over(Window.partitionBy("party"))
    return agg.select("party", "reason", "rides", (F.col("rides") / total).alias("share"))


def _route_names(star: Star, agg: DataFrame) -> DataFrame:
    loc = star.dim_location.filter(F.col("location").isNotNull())
    pick = loc.select(F.col("location_key").alias("pickup_location_key"), F.col("location").alias("pickup"))
    drop = loc.select(F.col("location_key").alias("drop_location_key"), F.col("location").alias("dropoff"))
    return agg.join(pick, "pickup_location_key").join(drop, "drop_location_key")


def top_routes(star: Star, n: int = 20) -> DataFrame:
    """The ``n`` pickup-to-drop pairs with the most completed rides."""
    agg = (
        _completed(star.fact_rides)
        .filter(F.col("pickup_location_key").isNotNull() & F.col("drop_location_key").isNotNull())
        .groupBy("pickup_location_key", "drop_location_key")
        .agg(F.count(F.lit(1)).alias("rides"), F.sum("booking_value").alias("revenue"))
    )
    pairs = (
        _route_names(star, agg)
        .groupBy("pickup", "dropoff")
        .agg(F.sum("rides").alias("rides"), F.sum("revenue").alias("revenue"))
    )
    order = [F.col("rides").desc(), F.col("pickup").asc(), F.col("dropoff").asc()]
    top = pairs.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "pickup", "dropoff", "rides", "revenue"
    )


def pickup_zone_monthly_rank(star: Star, top: int = 5) -> DataFrame:
    """Each month's busiest pickup zones by completed rides, ties kept."""
    per_day = (
        _completed(star.fact_rides)
        .filter(F.col("date_key").isNotNull() & F.col("pickup_location_key").isNotNull())
        .groupBy("date_key", "pickup_location_key")
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    monthly = (
        per_day.join(_calendar(star, "month"), "date_key", "inner")
        .groupBy("month", "pickup_location_key")
        .agg(F.sum("rides").alias("rides"))
    )
    loc = star.dim_location.filter(F.col("location").isNotNull()).select(
        F.col("location_key").alias("pickup_location_key"), F.col("location").alias("zone")
    )
    zones = monthly.join(loc, "pickup_location_key", "inner").groupBy("month", "zone").agg(
        F.sum("rides").alias("rides")
    )
    rank = F.dense_rank().over(Window.partitionBy("month").orderBy(F.col("rides").desc()))
    return zones.select("month", "zone", "rides", rank.cast("int").alias("rank")).filter(F.col("rank") <= top)


def driver_scorecard(star: Star) -> DataFrame:
    status = F.col("booking_status")
    agg = (
        star.fact_rides.filter(F.col("driver_id").isNotNull())
        .groupBy("driver_id")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            _count_if(status == COMPLETED).alias("completed"),
            _count_if(status == "Cancelled by Driver").alias("driver_cancelled"),
            F.avg("driver_ratings").alias("mean_rating"),
            _sum_if(status == COMPLETED, "booking_value").alias("revenue"),
        )
    )
    return agg.select(
        "driver_id",
        "rides",
        "completed",
        "driver_cancelled",
        (F.col("completed") / F.col("rides")).alias("completion_rate"),
        (F.col("driver_cancelled") / F.col("rides")).alias("cancel_rate"),
        "mean_rating",
        "revenue",
    )


def customer_summary(star: Star) -> DataFrame:
    status = F.col("booking_status")
    agg = (
        star.fact_rides.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            _count_if(status == COMPLETED).alias("completed"),
            _sum_if(status == COMPLETED, "booking_value").alias("spend"),
            F.min("date_key").alias("first_key"),
            F.max("date_key").alias("last_key"),
            F.avg("customer_rating").alias("mean_rating"),
        )
    )
    cal = star.dim_date.select("date_key", "date")
    first = F.broadcast(cal.select(F.col("date_key").alias("first_key"), F.col("date").alias("first_date")))
    last = F.broadcast(cal.select(F.col("date_key").alias("last_key"), F.col("date").alias("last_date")))
    dated = agg.join(first, "first_key", "left").join(last, "last_key", "left")
    named = dated.join(star.dim_customer.filter(F.col("customer_id").isNotNull()), "customer_id", "left")
    return named.select(
        "customer_id", "customer_name", "rides", "completed", "spend", "first_date", "last_date", "mean_rating"
    )


def top_customers_share(star: Star, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most bookings and their share of all bookings."""
    fact = star.fact_rides
    total = fact.count()
    per = fact.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("rides"))
    order = [F.col("rides").desc(), F.col("customer_id").asc()]
    top = per.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    share = F.col("rides") / F.lit(total)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "customer_id",
        "rides",
        share.alias("share"),
        F.sum(share).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cumulative_share"),
    )


def weekday_time_of_day_matrix(star: Star) -> DataFrame:
    agg = (
        star.fact_rides.filter(F.col("date_key").isNotNull())
        .groupBy("date_key", "time_of_day")
        .agg(F.count(F.lit(1)).alias("rides"))
    )
    dated = agg.join(_calendar(star, "day_of_week", "day_name"), "date_key", "inner")
    parts = [(p.lower(), p) for p in rules.DAY_PARTS]
    cells = [F.coalesce(F.sum(F.when(F.col("time_of_day") == p, F.col("rides"))), F.lit(0)).cast("long").alias(n) for n, p in parts]
    out = dated.groupBy("day_of_week", "day_name").agg(*cells)
    total = sum((F.col(n) for n, _ in parts), F.lit(0))
    return out.select("day_of_week", "day_name", *[n for n, _ in parts], total.cast("long").alias("total"))


def revenue_rollup_vehicle_payment(star: Star) -> DataFrame:
    """Completed revenue by vehicle and method, vehicle subtotals and a grand total."""
    agg = (
        _completed(star.fact_rides)
        .groupBy("vehicle_type", "payment_key")
        .agg(F.count(F.lit(1)).alias("rides"), F.sum("booking_value").alias("revenue"))
    )
    named = agg.join(star.dim_payment, "payment_key", "left")
    rolled = named.rollup("vehicle_type", "payment_method").agg(
        F.sum("rides").alias("rides"), F.sum("revenue").alias("revenue"), F.grouping_id().alias("_g")
    )
    level = F.when(F.col("_g") == 0, "detail").when(F.col("_g") == 1, "vehicle").otherwise("total")
    return rolled.select(level.alias("level"), "vehicle_type", "payment_method", F.col("rides").cast("long").alias("rides"), "revenue")


def turnaround_by_vehicle_hour(star: Star) -> DataFrame:
    hour = rules.hour_of("time")
    return (
        star.fact_rides.withColumn("hour", hour)
        .groupBy("vehicle_type", "hour")
        .agg(
            F.count(F.lit(1)).alias("rides"),
            F.count("avg_vtat").alias("vtat_rows"),
            F.avg("avg_vtat").alias("mean_vtat"),
            F.avg("avg_ctat").alias("mean_ctat"),
        )
    )


def rating_histogram(silver: DataFrame) -> DataFrame:
    """Driver and customer ratings in half-point bins."""
    ratings = silver.select(
        F.explode(
            F.array(
                F.struct(F.lit("driver").alias("rater"), F.col("Driver_Ratings").alias("r")),
                F.struct(F.lit("customer").alias("rater"), F.col("Customer_Rating").alias("r")),
            )
        ).alias("x")
    ).select("x.rater", "x.r")
    binned = (
        ratings.filter(F.col("r").isNotNull())
        .groupBy("rater", (F.floor(F.col("r") * 2) / 2).alias("bin_start"))
        .agg(F.count(F.lit(1)).alias("ratings"))
    )
    total = F.sum("ratings").over(Window.partitionBy("rater"))
    return binned.select("rater", F.col("bin_start").cast("double"), "ratings", (F.col("ratings") / total).alias("share"))


def high_fare_per_km_rides(star: Star, threshold: float = 50.0) -> DataFrame:
    return star.fact_rides.filter(F.col("fare_per_distance") > threshold).select(
        "booking_id", "customer_id", "driver_id", "vehicle_type", "date_key", "booking_value", "ride_distance", "fare_per_distance"
    )


def rolling_7day_completed(star: Star, days: int = 7) -> DataFrame:
    """Completed rides per calendar day and over the trailing ``days`` days."""
    per_day = (
        _completed(star.fact_rides)
        .filter(F.col("date_key").isNotNull())
        .groupBy("date_key")
        .agg(F.count(F.lit(1)).alias("completed"), F.sum("booking_value").alias("revenue"))
    )
    cal = star.dim_date.select("date_key", "date")
    daily = cal.join(per_day, "date_key", "left").select(
        "date",
        F.coalesce("completed", F.lit(0)).cast("long").alias("completed"),
        F.col("revenue"),
        F.unix_date("date").alias("_day"),
    )
    # The calendar is small and bounded, so one ordered window over it is fine.
    w = Window.orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "date",
        "completed",
        F.sum("completed").over(w).cast("long").alias("trailing_7"),
        F.coalesce(F.sum("revenue").over(w), F.lit(0.0)).alias("trailing_7_revenue"),
    )


def customer_retention_monthly(star: Star) -> DataFrame:
    """Of each month's active customers, how many are active again next month."""
    active = (
        _completed(star.fact_rides)
        .filter(F.col("date_key").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_id", (F.col("date_key") / 100 % 100).cast("int").alias("month"))
        .distinct()
    )
    nxt = active.select("customer_id", (F.col("month") - 1).alias("month"), F.lit(1).alias("again"))
    flagged = active.join(nxt, ["customer_id", "month"], "left")
    per_month = flagged.groupBy("month").agg(
        F.count(F.lit(1)).alias("active"), F.count("again").alias("retained")
    )
    months = star.dim_date.select("month").distinct()
    last = F.max("month").over(Window.partitionBy(F.lit(1)))
    out = months.join(per_month, "month", "left").select(
        "month",
        F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
        last.alias("_last"),
    )
    retained = F.when(F.col("month") != F.col("_last"), F.col("retained"))
    return out.select(
        "month",
        "active",
        retained.alias("retained"),
        F.when(F.col("active") > 0, retained / F.col("active")).alias("retention"),
    )


def rebook_after_failure(silver: DataFrame, within_seconds: int = 1800) -> DataFrame:
    """Failed bookings and the same customer's next booking within the window.

    The next booking is found per 30-minute bucket instead of per customer:
    a customer's distinct moments are ordered inside (customer, bucket), and
    the last moment of a bucket looks up the first of the following bucket.
    No task ever holds all rows of one customer, however large the account.
    """
    moment = rules.ride_moment("Date", "Time")
    rows = silver.select(
        F.col("Booking_ID"), F.col("Customer_ID"), F.col("Booking_Status"), moment.alias("m")
    ).filter(F.col("m").isNotNull() & F.col("Customer_ID").isNotNull())
    secs = F.unix_seconds(F.col("m"))
    firsts = rows.groupBy("Customer_ID", "m").agg(
        F.min(F.struct("Booking_ID", "Booking_Status")).alias("first")
    ).withColumn("bucket", F.floor(F.unix_seconds("m") / within_seconds))
    w = Window.partitionBy("Customer_ID", "bucket").orderBy("m")
    chained = firsts.select(
        "Customer_ID",
        "m",
        "bucket",
        F.lead(F.struct(F.col("m").alias("m"), F.col("first").alias("first"))).over(w).alias("nxt"),
    )
    bucket_first = firsts.groupBy("Customer_ID", "bucket").agg(
        F.min(F.struct(F.col("m").alias("m"), F.col("first").alias("first"))).alias("head")
    ).select("Customer_ID", (F.col("bucket") - 1).alias("bucket"), "head")
    linked = chained.join(bucket_first, ["Customer_ID", "bucket"], "left").select(
        "Customer_ID", "m", F.coalesce("nxt", "head").alias("nxt")
    )
    failed = rows.filter(F.col("Booking_Status").isin(*FAILED_STATUSES))
    out = failed.join(linked, ["Customer_ID", "m"], "inner").filter(F.col("nxt").isNotNull())
    gap = F.unix_seconds(F.col("nxt.m")) - F.unix_seconds(F.col("m"))
    return out.select(
        "Booking_ID",
        "Customer_ID",
        F.col("Booking_Status").alias("failed_status"),
        F.col("nxt.first.Booking_ID").alias("next_booking_id"),
        F.col("nxt.first.Booking_Status").alias("next_status"),
        gap.cast("long").alias("gap_seconds"),
    ).filter(F.col("gap_seconds") <= within_seconds)


def rating_range_violations(silver: DataFrame, low: float = 1.0, high: float = 5.0) -> DataFrame:
    def out(c: str):
        return F.col(c).isNotNull() & ((F.col(c) < low) | (F.col(c) > high))

    d, c = out("Driver_Ratings"), out("Customer_Rating")
    field = F.when(d & c, "both").when(d, "driver").when(c, "customer")
    return silver.filter(d | c).select("Booking_ID", "Driver_Ratings", "Customer_Rating", field.alias("field"))


def approx_distinct_customers_daily(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    return (
        silver.filter(F.col("Date").isNotNull())
        .groupBy(F.col("Date").alias("ride_date"))
        .agg(F.count(F.lit(1)).alias("rides"), F.approx_count_distinct("Customer_ID", rsd).alias("approx_customers"))
    )


def approx_fare_quantiles_by_vehicle(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rides = silver.filter((F.col("Booking_Status") == COMPLETED) & F.col("Booking_Value").isNotNull())
    q = F.percentile_approx("Booking_Value", [0.5, 0.9], accuracy)
    agg = rides.groupBy("Vehicle_Type").agg(F.count(F.lit(1)).alias("rides"), q.alias("q"))
    return agg.select("Vehicle_Type", "rides", F.col("q")[0].alias("p50_fare"), F.col("q")[1].alias("p90_fare"))


def driver_utilisation_daily(silver: DataFrame) -> DataFrame:
    """Per driver and day: completed rides and the hours between the first and last booking."""
    rows = silver.filter(F.col("Driver_ID").isNotNull() & F.col("Date").isNotNull())
    days = rows.groupBy("Driver_ID", F.col("Date").alias("ride_date")).agg(
        F.count_if(F.col("Booking_Status") == COMPLETED).alias("completed_rides"),
        F.min("Time").alias("first_booking"), F.max("Time").alias("last_booking"),
    )

    def seconds(name: str) -> F.Column:
        return F.unix_seconds(rules.ride_moment("ride_date", name))

    return days.withColumn("hours_between", (seconds("last_booking") - seconds("first_booking")) / 3600)


def booking_status_history(log: DataFrame) -> DataFrame:
    """Every status a booking went through, with the time it held and its messages.

    A message whose value repeats an earlier one of the booking is a re-send
    and is ignored.  A status that returns is a new version.
    """
    position = ("timestamp", "partition", "offset")
    rides = decode_typed(log, "value", keep=(*position, "value")).filter("Booking_ID is not null")
    key, status = F.trim("Booking_ID").alias("Booking_ID"), F.trim("Booking_Status").alias("Booking_Status")
    first = rides.groupBy(key, "value").agg(F.min(F.struct(*position, status)).alias("m")).select("Booking_ID", "m.*")
    order = Window.partitionBy("Booking_ID").orderBy(*position)
    before = F.lag(F.struct("Booking_Status")).over(order)
    changed = before.isNull() | ~before["Booking_Status"].eqNullSafe(F.col("Booking_Status"))
    numbered = first.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(order).cast("int"))
    versions = numbered.groupBy("Booking_ID", "version").agg(
        F.first("Booking_Status").alias("Booking_Status"), F.min("timestamp").alias("valid_from"), F.count(F.lit(1)).alias("messages")
    )
    until = F.lead("valid_from").over(Window.partitionBy("Booking_ID").orderBy("version"))
    return versions.select("Booking_ID", "version", "Booking_Status", "valid_from", until.alias("valid_to"), "messages")


#: How a fact row finds each dimension; a location plays two parts.
ROLES = {
    "date": ("dim_date", "date_key", "date_key"),
    "payment": ("dim_payment", "payment_key", "payment_key"),
    "customer": ("dim_customer", "customer_id", "customer_id"),
    "driver": ("dim_driver", "driver_id", "driver_id"),
    "pickup": ("dim_location", "pickup_location_key", "location_key"),
    "drop": ("dim_location", "drop_location_key", "location_key"),
}
AGGREGATES = {"sum": F.sum, "mean": F.avg, "min": F.min, "max": F.max}


def star_attributes(star: Star) -> dict[str, tuple[str, str]]:
    """Attribute name to its role and dimension column; locations are pickup_location and drop_location."""
    found = {}
    tables = star.tables()
    for role, (dimension, fact_key, key) in ROLES.items():
        for column in tables[dimension].columns:
            name = f"{role}_{column}" if dimension == "dim_location" else column
            if column != key or fact_key == key:
                found.setdefault("driver_vehicle_type" if (role, column) == ("driver", "vehicle_type") else name, (role, column))
    return found


def star_query(star: Star, by: Sequence[str], measures: Mapping[str, tuple[str, str | None]]) -> DataFrame:
    """Any measures of the fact, grouped by any attributes of the dimensions.

    ``measures`` names each result column with ("count", None) or an aggregate
    (sum, mean, min, max) and a numeric fact column.  Facts without a matching
    member count under NULL.  The fact is summed up by key before the names
    are joined, and every key joins one member, so no fact counts twice.
    """
    attributes, fact = star_attributes(star), star.fact_rides
    numeric = {f.name for f in fact.schema.fields if isinstance(f.dataType, NumericType)}
    for name in by:
        if name not in attributes:
            raise ValueError(f"unknown attribute {name!r}; known are {sorted(attributes)}")
    for name, (how, column) in measures.items():
        if not (how == "count" and column is None or how in AGGREGATES and column in numeric):
            raise ValueError(f"unknown measure {name!r}: {how} of {column}")
    roles = list(dict.fromkeys(attributes[name][0] for name in by))
    keys = [ROLES[r][1] for r in roles]
    # a mean is carried as sum and count until the last grouping
    parts = {}
    for name, (how, column) in measures.items():
        if how == "mean":
            parts |= {f"{name}_sum": F.sum(column), f"{name}_n": F.count(column)}
        else:
            parts[name] = F.count(F.lit(1)) if how == "count" else AGGREGATES[how](column)
    rows = fact.groupBy(*keys).agg(*[a.alias(n) for n, a in parts.items()])
    for role in roles:
        dimension, fact_key, key = ROLES[role]
        wanted = [(n, attributes[n][1]) for n in by if attributes[n][0] == role]
        members = star.tables()[dimension].filter(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key"))
        members = members.agg(F.min(F.struct(*[F.col(c).alias(f"_{n}") for n, c in wanted])).alias("_m")).select("_key", "_m.*")
        rows = rows.join(members, rows[fact_key] == members["_key"], "left").drop("_key")
    last = []
    for name, (how, _) in measures.items():
        if how == "mean":
            last.append((F.sum(f"{name}_sum") / F.nullif(F.sum(f"{name}_n"), F.lit(0))).alias(name))
        else:
            last.append((F.coalesce(F.sum(name), F.lit(0)) if how == "count" else AGGREGATES[how](name)).alias(name))
    return rows.groupBy(*[F.col(f"_{n}").alias(n) for n in by]).agg(*last)


def surge_zone_hours(cleaned: DataFrame) -> DataFrame:
    """Per pickup zone and hour of day: distinct bookings, those that found no driver, and their share.

    A booking counts as unserved if any of its rows there says so.
    """
    hour = F.substring_index("Time", ":", 1).cast("int")
    rows = cleaned.select("Pickup_Location", hour.alias("hour"), "Booking_ID", (F.col("Booking_Status") == "No Driver Found").alias("missed"))
    rows = rows.filter("Pickup_Location is not null and hour is not null")
    bookings = rows.groupBy("Pickup_Location", "hour", "Booking_ID").agg(F.max(F.coalesce("missed", F.lit(False))).alias("missed"))
    zones = bookings.groupBy("Pickup_Location", "hour").agg(F.count(F.lit(1)).alias("bookings"), F.count_if("missed").alias("no_driver"))
    return zones.withColumn("no_driver_share", F.col("no_driver") / F.col("bookings"))


def driver_repositioning(rides: DataFrame) -> DataFrame:
    """How often and how soon a driver's next completed ride of the UTC day starts in each zone after the last one's drop.

    ``rides`` are deduplicated messages with their log position.  A missing zone is one of its own.
    """
    done = rides.filter((F.col("Booking_Status") == rules.COMPLETED) & F.col("Driver_ID").isNotNull())
    moment = F.unix_micros("timestamp")
    done = done.select("Driver_ID", "timestamp", "partition", "offset", "Pickup_Location", "Drop_Location", moment.alias("us"))
    day = F.floor(F.col("us") / 86_400_000_000)
    order = Window.partitionBy("Driver_ID", day).orderBy("timestamp", "partition", "offset")
    following = F.lead(F.struct("Pickup_Location", "us")).over(order)
    moves = done.withColumn("next", following).filter("next is not null")
    return moves.groupBy(F.col("Drop_Location").alias("from_zone"), F.col("next.Pickup_Location").alias("to_zone")).agg(
        F.count(F.lit(1)).alias("moves"), (F.avg(F.col("next.us") - F.col("us")) / 3_600_000_000).alias("mean_hours")
    )
