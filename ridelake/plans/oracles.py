"""DuckDB SQL stating what the batch jobs return.

Each constant is one SELECT over the input tables registered as views under
their own names (ride_bronze, ride_messages, ingest_requests, name_labels).
Tests run the Spark job and the SQL on the same folder and compare results.
The silver pick among a key's rows is the least cleaned row in column order,
NULLs first, exactly as the Spark job picks it.
"""

from __future__ import annotations

from ridelake.functions.schema import FIELD_NAMES, MEASURES

_M32 = 4294967296


def _rotl(x: str, r: int) -> str:
    return f"((({x} << {r}) | ({x} >> {32 - r})) & 4294967295)"


def _mul(x: str, c: int) -> str:
    return f"(({x}) * {c}::UBIGINT % {_M32}::UBIGINT)"


def _mix_k1(k: str) -> str:
    return _mul(_rotl(_mul(k, 0xCC9E2D51), 15), 0x1B873593)


def _mix_h1(h: str, k: str) -> str:
    return f"((({_rotl(f'xor({h}, {k})', 13)}) * 5 + {0xE6546B64}) % {_M32}::UBIGINT)"


def _fmix(h: str, n: str) -> str:
    h1 = f"xor({h}, ({n})::UBIGINT)"
    h2 = f"xor({h1}, {h1} >> 16)"
    h3 = _mul(h2, 0x85EBCA6B)
    h4 = f"xor({h3}, {h3} >> 13)"
    h5 = _mul(h4, 0xC2B2AE35)
    return f"xor({h5}, {h5} >> 16)"


def murmur3_signed(col: str) -> str:
    """DuckDB expression: Spark's hash() of one string (Murmur3 x86-32, seed 42)."""
    n = f"octet_length(encode({col}))::BIGINT"
    byte_list = f"list_transform(range({n}), lambda i: ('0x' || substr(hex(encode({col})), (2 * i + 1)::BIGINT, 2))::UBIGINT)"
    blocks = f"list_transform(range({n} // 4), lambda j: (bs[4*j+1] | (bs[4*j+2] << 8) | (bs[4*j+3] << 16) | (bs[4*j+4] << 24)))"
    # Trailing bytes are mixed one by one as sign-extended 32-bit words.
    tail = f"list_transform(bs[({n} // 4) * 4 + 1:], lambda t: CASE WHEN t >= 128 THEN t + 4294967040 ELSE t END)"
    body = f"list_reduce(list_prepend(42::UBIGINT, list_concat({blocks}, {tail})), lambda h, k: {_mix_h1('h', _mix_k1('k'))})"
    hv = _fmix(body, n)
    return (
        f"(SELECT CASE WHEN hv >= 2147483648 THEN hv::BIGINT - 4294967296 ELSE hv::BIGINT END "
        f"FROM (SELECT {hv} AS hv FROM (SELECT {byte_list} AS bs)))"
    )


def hash_key(col: str) -> str:
    """Dimension key of a text: |hash|, and 42 for NULL."""
    return f"coalesce(abs({murmur3_signed(col)}), 42)"


def member_key(col: str) -> str:
    """Fact key of a text: NULL for NULL text."""
    return f"CASE WHEN {col} IS NOT NULL THEN abs({murmur3_signed(col)}) END"


def _q(c: str) -> str:
    return f'"{c}"'


_UNSIGNED = r"[0-9]+(\.[0-9]+)?"
_DATE = "[0-9]{2}-[0-9]{2}-[0-9]{4}"
_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _clean(c: str) -> str:
    t = f"trim({_q(c)}, ' ')"
    if c in MEASURES:
        return f"CASE WHEN regexp_full_match({t}, '{_UNSIGNED}') THEN CAST({t} AS DOUBLE) END AS {_q(c)}"
    if c == "Date":
        return f"CASE WHEN regexp_full_match({t}, '{_DATE}') THEN CAST(try_strptime({t}, '%d-%m-%Y') AS DATE) END AS {_q(c)}"
    if c == "Time":
        return f"CASE WHEN regexp_full_match({t}, '{_TIME}') THEN {t} END AS {_q(c)}"
    return f"{t} AS {_q(c)}"


_COLS = ", ".join(_q(c) for c in FIELD_NAMES)
_PICK_ORDER = ", ".join(f"{_q(c)} ASC NULLS FIRST" for c in FIELD_NAMES if c != "Booking_ID")

# Silver's cleaning of every keyed bronze row.
CLEANED_BRONZE_ROWS_SQL = f"SELECT {', '.join(_clean(c) for c in FIELD_NAMES)} FROM ride_bronze WHERE Booking_ID IS NOT NULL"

# Silver: one cleaned row per trimmed key, with the date parts.
SILVER_SQL = f"""
SELECT {_COLS},
       CAST(year("Date") AS INTEGER) AS year, CAST(month("Date") AS INTEGER) AS month, CAST(day("Date") AS INTEGER) AS day
FROM (SELECT *, row_number() OVER (PARTITION BY "Booking_ID" ORDER BY {_PICK_ORDER}) AS rn
      FROM ({CLEANED_BRONZE_ROWS_SQL}) c) r
WHERE rn = 1
"""

_TOD = """CASE WHEN time IS NULL THEN 'Night'
     WHEN CAST(substr(time, 1, 2) AS INTEGER) < 12 THEN 'Morning'
     WHEN CAST(substr(time, 1, 2) AS INTEGER) < 16 THEN 'Afternoon'
     WHEN CAST(substr(time, 1, 2) AS INTEGER) < 20 THEN 'Evening' ELSE 'Night' END"""

# Lower-cased silver with the fact's derived columns, names kept for reports.
_RIDES = f"""
SELECT lower_s.*,
       CASE WHEN date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' THEN CAST(strftime(date, '%Y%m%d') AS INTEGER) END AS date_key,
       {_TOD} AS time_of_day,
       CASE WHEN booking_status = 'Completed' AND ride_distance > 0 THEN booking_value / ride_distance END AS fare_per_distance
FROM (SELECT {', '.join(f'{_q(c)} AS {c.lower()}' for c in FIELD_NAMES)} FROM ({SILVER_SQL}) s) lower_s
"""

FACT_RIDES_SQL = f"""
SELECT booking_id, customer_id, driver_id, date_key, time, booking_status, vehicle_type,
       {member_key('pickup_location')} AS pickup_location_key, {member_key('drop_location')} AS drop_location_key,
       avg_vtat, avg_ctat, cancelled_rides_by_customer, reason_for_cancelling_by_customer, cancelled_rides_by_driver,
       driver_cancellation_reason, incomplete_rides, incomplete_rides_reason, booking_value, ride_distance,
       driver_ratings, customer_rating, {member_key('payment_method')} AS payment_key, time_of_day, fare_per_distance
FROM ({_RIDES}) r
"""

DIM_PAYMENT_SQL = f"""
SELECT {hash_key('payment_method')} AS payment_key, payment_method
FROM (SELECT DISTINCT payment_method FROM ({_RIDES}) r) m
"""

DIM_LOCATION_SQL = f"""
SELECT {hash_key('location')} AS location_key, location
FROM (SELECT pickup_location AS location FROM ({_RIDES}) r UNION SELECT drop_location FROM ({_RIDES}) r2) l
"""

DIM_DRIVER_SQL = f"""
SELECT driver_id, first(vehicle_type ORDER BY booking_id) AS vehicle_type FROM ({_RIDES}) r GROUP BY driver_id
"""

DIM_CUSTOMER_SQL = f"""
SELECT c.customer_id, l.label AS customer_name
FROM (SELECT customer_id, (({murmur3_signed('customer_id')} % n + n) % n) + 1 AS pos
      FROM (SELECT DISTINCT customer_id FROM ({_RIDES}) r) d, (SELECT count(*) AS n FROM name_labels) k) c
JOIN name_labels l ON l.label_id = c.pos
"""

REVENUE_BY_TIME_OF_DAY_PAYMENT_SQL = f"""
SELECT time_of_day, payment_method, count(*) AS rides, sum(booking_value) AS revenue, avg(fare_per_distance) AS mean_fare_per_km
FROM ({_RIDES}) r WHERE booking_status = 'Completed' GROUP BY time_of_day, payment_method
"""

DAILY_RIDE_SUMMARY_SQL = f"""
SELECT date, strftime(date, '%A') AS day_name, count(*) AS rides,
       count(*) FILTER (WHERE booking_status = 'Completed') AS completed,
       count(*) FILTER (WHERE booking_status = 'Cancelled by Driver') AS driver_cancelled,
       count(*) FILTER (WHERE booking_status = 'Cancelled by Customer') AS customer_cancelled,
       count(*) FILTER (WHERE booking_status = 'Incomplete') AS incomplete,
       count(*) FILTER (WHERE booking_status = 'No Driver Found') AS no_driver,
       count(*) FILTER (WHERE booking_status IS NULL OR booking_status NOT IN
             ('Completed', 'Cancelled by Driver', 'Cancelled by Customer', 'Incomplete', 'No Driver Found')) AS other_status,
       sum(booking_value) FILTER (WHERE booking_status = 'Completed') AS revenue,
       avg(fare_per_distance) AS mean_fare_per_km
FROM ({_RIDES}) r WHERE date_key IS NOT NULL GROUP BY date
"""

DRIVER_SCORECARD_SQL = f"""
SELECT driver_id, count(*) AS rides,
       count(*) FILTER (WHERE booking_status = 'Completed') AS completed,
       count(*) FILTER (WHERE booking_status = 'Cancelled by Driver') AS driver_cancelled,
       (count(*) FILTER (WHERE booking_status = 'Completed')) / count(*) AS completion_rate,
       (count(*) FILTER (WHERE booking_status = 'Cancelled by Driver')) / count(*) AS cancel_rate,
       avg(driver_ratings) AS mean_rating,
       sum(booking_value) FILTER (WHERE booking_status = 'Completed') AS revenue
FROM ({_RIDES}) r WHERE driver_id IS NOT NULL GROUP BY driver_id
"""

CANCELLATION_REASON_BREAKDOWN_SQL = f"""
SELECT party, reason, count(*) AS rides, count(*) / sum(count(*)) OVER (PARTITION BY party) AS share
FROM (SELECT CASE booking_status WHEN 'Cancelled by Customer' THEN 'customer' WHEN 'Cancelled by Driver' THEN 'driver'
                                 WHEN 'Incomplete' THEN 'incomplete' END AS party,
             CASE booking_status WHEN 'Cancelled by Customer' THEN reason_for_cancelling_by_customer
                                 WHEN 'Cancelled by Driver' THEN driver_cancellation_reason
                                 WHEN 'Incomplete' THEN incomplete_rides_reason END AS reason
      FROM ({_RIDES}) r) p
WHERE party IS NOT NULL GROUP BY party, reason
"""

TURNAROUND_BY_VEHICLE_HOUR_SQL = f"""
SELECT vehicle_type, CAST(substr(time, 1, 2) AS INTEGER) AS hour, count(*) AS rides, count(avg_vtat) AS vtat_rows,
       avg(avg_vtat) AS mean_vtat, avg(avg_ctat) AS mean_ctat
FROM ({_RIDES}) r GROUP BY vehicle_type, hour
"""

RATING_HISTOGRAM_SQL = f"""
SELECT rater, bin_start, count(*) AS ratings, count(*) / sum(count(*)) OVER (PARTITION BY rater) AS share
FROM (SELECT 'driver' AS rater, floor(driver_ratings * 2) / 2 AS bin_start FROM ({_RIDES}) r WHERE driver_ratings IS NOT NULL
      UNION ALL
      SELECT 'customer', floor(customer_rating * 2) / 2 FROM ({_RIDES}) r2 WHERE customer_rating IS NOT NULL) x
GROUP BY rater, bin_start
"""

HIGH_FARE_PER_KM_RIDES_SQL = f"""
SELECT booking_id, customer_id, driver_id, vehicle_type, date_key, booking_value, ride_distance, fare_per_distance
FROM ({_RIDES}) r WHERE fare_per_distance > 50
"""

RATING_RANGE_VIOLATIONS_SQL = f"""
SELECT "Booking_ID", "Driver_Ratings", "Customer_Rating",
       CASE WHEN d AND c THEN 'both' WHEN d THEN 'driver' ELSE 'customer' END AS field
FROM (SELECT *, coalesce("Driver_Ratings" < 1 OR "Driver_Ratings" > 5, false) AS d,
                coalesce("Customer_Rating" < 1 OR "Customer_Rating" > 5, false) AS c FROM ({SILVER_SQL}) s) x
WHERE d OR c
"""

MEASURE_PARSE_FAILURES_SQL = (
    "SELECT column_name, raw_text, count(*) AS rows FROM ("
    + " UNION ALL ".join(
        f"SELECT '{m}' AS column_name, {_q(m)} AS raw_text FROM ride_bronze WHERE Booking_ID IS NOT NULL"
        for m in MEASURES
    )
    + f") x WHERE raw_text IS NOT NULL AND NOT regexp_full_match(trim(raw_text, ' '), '{_UNSIGNED}') GROUP BY column_name, raw_text"
)

DATE_TIME_PARSE_FAILURES_SQL = f"""
SELECT column_name, raw_text, count(*) AS rows FROM (
  SELECT 'Date' AS column_name, "Date" AS raw_text FROM ride_bronze
  WHERE Booking_ID IS NOT NULL AND "Date" IS NOT NULL AND NOT (regexp_full_match(trim("Date", ' '), '{_DATE}')
        AND try_strptime(trim("Date", ' '), '%d-%m-%Y') IS NOT NULL)
  UNION ALL
  SELECT 'Time', "Time" FROM ride_bronze
  WHERE Booking_ID IS NOT NULL AND "Time" IS NOT NULL AND NOT regexp_full_match(trim("Time", ' '), '{_TIME}')
) x GROUP BY column_name, raw_text
"""

REPLAY_DUPLICATE_RATE_SQL = f"""
SELECT month_start, sum(n) AS rows, count(*) AS distinct_rows, (sum(n) - count(*)) / sum(n) AS repeat_share
FROM (SELECT CAST(date_trunc('month', CASE WHEN regexp_full_match(trim("Date", ' '), '{_DATE}')
                  THEN CAST(try_strptime(trim("Date", ' '), '%d-%m-%Y') AS DATE) END) AS DATE) AS month_start, count(*) AS n
      FROM ride_bronze GROUP BY {_COLS}) g
GROUP BY month_start
"""

TOP_CUSTOMERS_SHARE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rides DESC, customer_id) AS INTEGER) AS rank, customer_id, rides,
       rides / total AS share,
       sum(rides / total) OVER (ORDER BY rides DESC, customer_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM (SELECT customer_id, count(*) AS rides FROM ({_RIDES}) r WHERE customer_id IS NOT NULL GROUP BY customer_id) c,
     (SELECT count(*) AS total FROM ({_RIDES}) r2) t
ORDER BY rides DESC, customer_id LIMIT 10
"""

WEEKDAY_TIME_OF_DAY_MATRIX_SQL = f"""
SELECT CAST(dayofweek(date) + 1 AS INTEGER) AS day_of_week, strftime(date, '%A') AS day_name,
       count(*) FILTER (WHERE time_of_day = 'Morning') AS morning,
       count(*) FILTER (WHERE time_of_day = 'Afternoon') AS afternoon,
       count(*) FILTER (WHERE time_of_day = 'Evening') AS evening,
       count(*) FILTER (WHERE time_of_day = 'Night') AS night,
       count(*) AS total
FROM ({_RIDES}) r WHERE date_key IS NOT NULL GROUP BY ALL
"""

MONTHLY_VEHICLE_MIX_SQL = f"""
SELECT CAST(month(date) AS INTEGER) AS month, vehicle_type, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY month(date)) AS share,
       count(*) FILTER (WHERE booking_status = 'Completed') AS completed
FROM ({_RIDES}) r WHERE date_key IS NOT NULL GROUP BY month(date), vehicle_type
"""

ROLLING_7DAY_COMPLETED_SQL = f"""
SELECT d.date, coalesce(c.completed, 0) AS completed,
       sum(coalesce(c.completed, 0)) OVER w AS trailing_7,
       coalesce(sum(c.revenue) OVER w, 0.0) AS trailing_7_revenue
FROM (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS date) d
LEFT JOIN (SELECT date, count(*) AS completed, sum(booking_value) AS revenue FROM ({_RIDES}) r
           WHERE booking_status = 'Completed' AND date_key IS NOT NULL GROUP BY date) c ON c.date = d.date
WINDOW w AS (ORDER BY d.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

FARE_RATE_MODEL_SQL = f"""
SELECT "Vehicle_Type", count(*) AS rides,
       avg("Booking_Value") - regr_slope("Booking_Value", "Ride_Distance") * avg("Ride_Distance") AS base_fare,
       regr_slope("Booking_Value", "Ride_Distance") AS per_km_rate,
       CASE WHEN var_pop("Booking_Value") > 0 THEN regr_r2("Booking_Value", "Ride_Distance") END AS r2
FROM ({SILVER_SQL}) s
WHERE "Booking_Status" = 'Completed' AND "Booking_Value" IS NOT NULL AND "Ride_Distance" IS NOT NULL
GROUP BY "Vehicle_Type" HAVING var_pop("Ride_Distance") > 0
"""

CUSTOMER_RETENTION_MONTHLY_SQL = f"""
WITH active AS (
  SELECT DISTINCT customer_id, CAST(month(date) AS INTEGER) AS month FROM ({_RIDES}) r
  WHERE booking_status = 'Completed' AND date_key IS NOT NULL AND customer_id IS NOT NULL)
SELECT m.month, coalesce(a.active, 0) AS active,
       CASE WHEN m.month < 12 THEN coalesce(a.retained, 0) END AS retained,
       CASE WHEN m.month < 12 AND coalesce(a.active, 0) > 0 THEN coalesce(a.retained, 0) / a.active END AS retention
FROM (SELECT CAST(unnest(range(1, 13)) AS INTEGER) AS month) m
LEFT JOIN (SELECT x.month, count(*) AS active, count(y.customer_id) AS retained
           FROM active x LEFT JOIN active y ON y.customer_id = x.customer_id AND y.month = x.month + 1
           GROUP BY x.month) a ON a.month = m.month
"""

REBOOK_AFTER_FAILURE_SQL = f"""
WITH rows AS (
  SELECT "Booking_ID" AS id, "Customer_ID" AS cust, "Booking_Status" AS status,
         CAST("Date" AS TIMESTAMP) + CAST("Time" AS INTERVAL) AS m
  FROM ({SILVER_SQL}) s WHERE "Date" IS NOT NULL AND "Time" IS NOT NULL AND "Customer_ID" IS NOT NULL),
firsts AS (SELECT cust, m, arg_min(id, id) AS id, arg_min(status, id) AS status FROM rows GROUP BY cust, m),
chained AS (SELECT cust, m, lead(m) OVER w AS nm, lead(id) OVER w AS nid, lead(status) OVER w AS nstatus
            FROM firsts WINDOW w AS (PARTITION BY cust ORDER BY m))
SELECT r.id AS "Booking_ID", r.cust AS "Customer_ID", r.status AS failed_status, c.nid AS next_booking_id,
       c.nstatus AS next_status, CAST(epoch(c.nm) - epoch(r.m) AS BIGINT) AS gap_seconds
FROM rows r JOIN chained c ON c.cust = r.cust AND c.m = r.m
WHERE r.status IN ('Cancelled by Driver', 'Cancelled by Customer', 'No Driver Found')
  AND c.nm IS NOT NULL AND epoch(c.nm) - epoch(r.m) <= 1800
"""

SILVER_PARTITION_COUNTS_SQL = f"""
SELECT month, day, count(*) AS rows, list_sort(list_distinct(list(year))) AS years FROM ({SILVER_SQL}) s GROUP BY month, day
"""

GOLD_RERUN_SQL = f"""
SELECT 'fact_rides' AS table_name, (SELECT count(*) FROM ({SILVER_SQL}) s) AS row_count
UNION ALL SELECT 'dim_customer', (SELECT count(DISTINCT coalesce(customer_id, chr(0) || 'null')) FROM ({_RIDES}) r)
UNION ALL SELECT 'dim_driver', (SELECT count(DISTINCT coalesce(driver_id, chr(0) || 'null')) FROM ({_RIDES}) r)
UNION ALL SELECT 'dim_location', (SELECT count(*) FROM (SELECT pickup_location FROM ({_RIDES}) r
                                                        UNION SELECT drop_location FROM ({_RIDES}) r2) l)
UNION ALL SELECT 'dim_payment', (SELECT count(DISTINCT coalesce(payment_method, chr(0) || 'null')) FROM ({_RIDES}) r)
UNION ALL SELECT 'dim_date', 366
"""

TOP_ROUTES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rides DESC, pickup, dropoff) AS INTEGER) AS rank, pickup, dropoff, rides, revenue
FROM (SELECT pickup_location AS pickup, drop_location AS dropoff, count(*) AS rides, sum(booking_value) AS revenue
      FROM ({_RIDES}) r WHERE booking_status = 'Completed' AND pickup_location IS NOT NULL AND drop_location IS NOT NULL
      GROUP BY ALL) p
ORDER BY rides DESC, pickup, dropoff LIMIT 20
"""

PICKUP_ZONE_MONTHLY_RANK_SQL = f"""
SELECT month, zone, rides, rank FROM (
  SELECT CAST(month(date) AS INTEGER) AS month, pickup_location AS zone, count(*) AS rides,
         CAST(dense_rank() OVER (PARTITION BY month(date) ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM ({_RIDES}) r WHERE booking_status = 'Completed' AND date_key IS NOT NULL AND pickup_location IS NOT NULL
  GROUP BY month(date), pickup_location) x
WHERE rank <= 5
"""

BRONZE_QUALITY_REPORT_SQL = (
    "SELECT column_name, count(*) AS total, count(*) FILTER (WHERE v IS NULL) AS nulls, "
    "count(*) FILTER (WHERE trim(v, ' ') = '') AS blanks, count(*) FILTER (WHERE v <> trim(v, ' ')) AS padded, "
    "count(*) FILTER (WHERE v IS NOT NULL AND trim(v, ' ') <> '' AND bad) AS unparseable, count(DISTINCT v) AS distinct_values FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {_q(c)} AS v, "
        + (
            f"NOT regexp_full_match(trim({_q(c)}, ' '), '{_UNSIGNED}')"
            if c in MEASURES
            else f"NOT (regexp_full_match(trim({_q(c)}, ' '), '{_DATE}') AND try_strptime(trim({_q(c)}, ' '), '%d-%m-%Y') IS NOT NULL)"
            if c == "Date"
            else f"NOT regexp_full_match(trim({_q(c)}, ' '), '{_TIME}')"
            if c == "Time"
            else "false"
        )
        + " AS bad FROM ride_bronze"
        for c in FIELD_NAMES
    )
    + ") x GROUP BY column_name"
)

REVENUE_ROLLUP_VEHICLE_PAYMENT_SQL = f"""
SELECT CASE WHEN grouping(vehicle_type) = 0 AND grouping(payment_method) = 0 THEN 'detail'
            WHEN grouping(vehicle_type) = 0 THEN 'vehicle' ELSE 'total' END AS level,
       vehicle_type, payment_method, count(*) AS rides, sum(booking_value) AS revenue
FROM ({_RIDES}) r WHERE booking_status = 'Completed'
GROUP BY ROLLUP (vehicle_type, payment_method)
"""


def oracle_queries() -> dict[str, str]:
    """Job name to DuckDB SQL for every job whose result SQL can state."""
    return {
        "cleaned_bronze_rows": CLEANED_BRONZE_ROWS_SQL,
        "silver_load": SILVER_SQL,
        "fact_rides": FACT_RIDES_SQL,
        "gold_load": FACT_RIDES_SQL,
        "dim_payment": DIM_PAYMENT_SQL,
        "dim_location": DIM_LOCATION_SQL,
        "dim_driver": DIM_DRIVER_SQL,
        "dim_customer": DIM_CUSTOMER_SQL,
        "gold_rerun": GOLD_RERUN_SQL,
        "silver_partition_counts": SILVER_PARTITION_COUNTS_SQL,
        "revenue_by_time_of_day_payment": REVENUE_BY_TIME_OF_DAY_PAYMENT_SQL,
        "daily_ride_summary": DAILY_RIDE_SUMMARY_SQL,
        "driver_scorecard": DRIVER_SCORECARD_SQL,
        "cancellation_reason_breakdown": CANCELLATION_REASON_BREAKDOWN_SQL,
        "turnaround_by_vehicle_hour": TURNAROUND_BY_VEHICLE_HOUR_SQL,
        "rating_histogram": RATING_HISTOGRAM_SQL,
        "high_fare_per_km_rides": HIGH_FARE_PER_KM_RIDES_SQL,
        "rating_range_violations": RATING_RANGE_VIOLATIONS_SQL,
        "measure_parse_failures": MEASURE_PARSE_FAILURES_SQL,
        "date_time_parse_failures": DATE_TIME_PARSE_FAILURES_SQL,
        "replay_duplicate_rate": REPLAY_DUPLICATE_RATE_SQL,
        "top_customers_share": TOP_CUSTOMERS_SHARE_SQL,
        "weekday_time_of_day_matrix": WEEKDAY_TIME_OF_DAY_MATRIX_SQL,
        "monthly_vehicle_mix": MONTHLY_VEHICLE_MIX_SQL,
        "rolling_7day_completed": ROLLING_7DAY_COMPLETED_SQL,
        "fare_rate_model": FARE_RATE_MODEL_SQL,
        "customer_retention_monthly": CUSTOMER_RETENTION_MONTHLY_SQL,
        "rebook_after_failure": REBOOK_AFTER_FAILURE_SQL,
        "top_routes": TOP_ROUTES_SQL,
        "pickup_zone_monthly_rank": PICKUP_ZONE_MONTHLY_RANK_SQL,
        "bronze_quality_report": BRONZE_QUALITY_REPORT_SQL,
        "revenue_rollup_vehicle_payment": REVENUE_ROLLUP_VEHICLE_PAYMENT_SQL,
    }
