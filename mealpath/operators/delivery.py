"""Delivery punctuality, delay bands, agent scores and dispatch counts.

Minutes are fractional (``delivery_time - pickup_time``), NULL when either
time is missing, and negative values are kept. Band and calendar reports are
computed from one conditional aggregate per pickup day; spines of days,
months and bands are built from those few aggregated rows, never from the
raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealpath.functions.dates import service_years
from mealpath.functions.delivery import (
    BANDS, DEFAULT_ON_TIME, DEFAULT_SLIGHTLY_DELAYED, band_index, delivery_minutes,
    performance_score, round_half_up)
from mealpath.functions.status import AGENT_STATUSES, DELIVERED, fold_status, status_key

BAND_COLS = [f"_b{i}" for i in range(len(BANDS))]


def with_minutes(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn("minutes", delivery_minutes())


def delivered(deliveries: DataFrame) -> DataFrame:
    """Rows whose status is a delivered one (on time or delayed), any spelling."""
    return deliveries.where(status_key("status").isin(*DELIVERED))


# ---------------------------------------------------------------- agents ----

def delivery_metrics_by_agent(agents: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per agent: deliveries of any status, mean minutes, share done within 30 minutes.

    Unfinished rows lower the rate but not the mean; an agent with no rows has
    count, mean and rate 0, one with rows but no minutes a NULL mean.
    """
    per_agent = (with_minutes(deliveries).where(F.col("agent_id").isNotNull())
                 .groupBy("agent_id")
                 .agg(F.count(F.lit(1)).alias("delivery_count"),
                      F.avg("minutes").alias("_avg"),
                      F.count_if(F.col("minutes") <= 30).alias("_on_time")))
    j = agents.select("agent_id", "name").join(per_agent, "agent_id", "left")
    n = F.coalesce(F.col("delivery_count"), F.lit(0))
    return j.select(
        "agent_id", "name", n.alias("delivery_count"),
        F.when(n == 0, F.lit(0.0)).otherwise(F.col("_avg")).alias("avg_minutes"),
        F.when(n == 0, F.lit(0.0)).otherwise(F.col("_on_time") / n).alias("on_time_rate"))


def performance_thresholds(deliveries: DataFrame) -> DataFrame:
    """One row: on-time and slightly-delayed thresholds from the median on-time trip.

    The median is exact over whole minutes; its state is one counter per
    distinct minute value, so it stays small however many trips there are.
    """
    rows = (with_minutes(deliveries)
            .where((status_key("status") == "delivered on time")
                   & F.col("pickup_time").isNotNull() & F.col("delivery_time").isNotNull()))
    m = rows.agg(F.median(round_half_up("minutes", 0)).alias("m"))
    return m.select(
        F.coalesce(F.bround("m", 0), F.lit(float(DEFAULT_ON_TIME))).cast("int").alias("on_time"),
        F.coalesce(F.bround(F.col("m") * 1.5, 0), F.lit(float(DEFAULT_SLIGHTLY_DELAYED)))
        .cast("int").alias("slightly_delayed"))


def _with_thresholds(df: DataFrame, thresholds: DataFrame) -> DataFrame:
    # thresholds is a one-row aggregate: broadcasting it is bounded by construction.
    return df.crossJoin(F.broadcast(thresholds))


def fleet_monthly_score(agents: DataFrame, deliveries: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per month: unweighted mean of agents' scores, delivered trips, and both thresholds.

    An agent none of whose trips has minutes scores 0.
    """
    scored = (with_minutes(delivered(deliveries)).where(F.col("delivery_time").isNotNull())
              .join(agents.select("agent_id"), "agent_id", "left_semi"))
    per_agent = (scored.groupBy("agent_id", F.date_format("delivery_time", "yyyy-MM").alias("month"))
                 .agg(round_half_up(F.avg("minutes"), 2).alias("avg_minutes"),
                      F.count(F.lit(1)).alias("n")))
    per_agent = _with_thresholds(per_agent, thresholds)
    return (per_agent.withColumn("score", performance_score("avg_minutes", "on_time", "slightly_delayed"))
            .groupBy("month", "on_time", "slightly_delayed")
            .agg(F.avg("score").alias("avg_score"), F.sum("n").cast("bigint").alias("deliveries"))
            .select("month", "avg_score", "deliveries",
                    F.col("on_time").alias("on_time_threshold"),
                    F.col("slightly_delayed").alias("slightly_delayed_threshold")))


def agent_week_performance(agents: DataFrame, deliveries: DataFrame, thresholds: DataFrame,
                           start: str) -> DataFrame:
    """Per agent, delivered trips of [start, start + 7 days) counted by threshold band."""
    s = F.to_date(F.lit(start))
    rows = with_minutes(delivered(deliveries)).where(
        (F.to_date("delivery_time") >= s) & (F.to_date("delivery_time") < F.date_add(s, 7)))
    rows = _with_thresholds(rows.withColumn("w", round_half_up("minutes", 0)), thresholds)
    w = F.col("w")
    per_agent = rows.groupBy("agent_id").agg(
        F.count_if(w <= F.col("on_time")).alias("on_time"),
        F.count_if((w > F.col("on_time")) & (w <= F.col("slightly_delayed"))).alias("slightly_delayed"),
        F.count(F.lit(1)).alias("_n"),
        round_half_up(F.avg("w"), 2).alias("_avg"))
    j = agents.select("agent_id").join(per_agent, "agent_id", "left")
    n = F.coalesce(F.col("_n"), F.lit(0))
    on = F.coalesce(F.col("on_time"), F.lit(0))
    sl = F.coalesce(F.col("slightly_delayed"), F.lit(0))
    return j.select("agent_id", on.alias("on_time"), sl.alias("slightly_delayed"),
                    (n - on - sl).alias("over_delayed"),
                    F.when(n == 0, F.lit(0.0)).otherwise(F.col("_avg")).alias("avg_minutes"))


def agent_daily_score(deliveries: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Per agent and delivery day: delivered trips and the score of the day's mean minutes."""
    rows = (with_minutes(delivered(deliveries))
            .where(F.col("agent_id").isNotNull() & F.col("delivery_time").isNotNull()))
    per_day = rows.groupBy("agent_id", F.to_date("delivery_time").alias("day")).agg(
        F.count(F.lit(1)).alias("deliveries"), round_half_up(F.avg("minutes"), 2).alias("avg_minutes"))
    per_day = _with_thresholds(per_day, thresholds)
    return per_day.select("agent_id", "day", "deliveries", "avg_minutes",
                          performance_score("avg_minutes", "on_time", "slightly_delayed").alias("score"))


def agent_rating(agents: DataFrame, deliveries: DataFrame, users: DataFrame, as_of: str) -> DataFrame:
    """Per agent: distinct delivered orders, 5/3-star punctuality mean, completed service years."""
    d = delivered(deliveries)
    stars = F.when(status_key("status") == "delivered on time", 5).otherwise(3)
    per_agent = d.groupBy("agent_id").agg(
        F.count_distinct("order_id").alias("_orders"), round_half_up(F.avg(stars), 1).alias("rating"))
    u = users.select(F.col("user_id").alias("agent_id"), "created_at")
    j = agents.select("agent_id").join(per_agent, "agent_id", "left").join(u, "agent_id", "left")
    years = F.coalesce(service_years("created_at", F.to_timestamp_ntz(F.lit(as_of))), F.lit(0))
    return j.select("agent_id", F.coalesce("_orders", F.lit(0)).alias("total_orders"), "rating",
                    years.cast("int").alias("service_years"))


def _day_counts(deliveries: DataFrame, day: str, time_col: str) -> DataFrame:
    # a range on the stored column, so that the scan can skip other days
    first = F.to_date(F.lit(day))
    return deliveries.where((F.col(time_col) >= first.cast("timestamp_ntz"))
                            & (F.col(time_col) < F.date_add(first, 1).cast("timestamp_ntz")))


def agent_profile(agents: DataFrame, users: DataFrame, deliveries: DataFrame, day: str,
                  as_of: str) -> DataFrame:
    """Contact details, service years, lifetime trips and the day's cancelled/delivered/total."""
    on_day = F.to_date("pickup_time") == F.to_date(F.lit(day))
    k = status_key("status")
    per_agent = deliveries.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("lifetime"),
        F.count_if(on_day & (k == "cancelled")).alias("day_cancelled"),
        F.count_if(on_day & k.isin(*DELIVERED)).alias("day_delivered"),
        F.count_if(on_day).alias("day_total"))
    u = users.select(F.col("user_id").alias("agent_id"), "email", "phone_number", "created_at")
    j = agents.join(u, "agent_id", "inner").join(per_agent, "agent_id", "left")
    years = F.coalesce(service_years("created_at", F.to_timestamp_ntz(F.lit(as_of))), F.lit(0))
    counts = [F.coalesce(F.col(c), F.lit(0)).alias(c)
              for c in ("lifetime", "day_cancelled", "day_delivered", "day_total")]
    return j.select("agent_id", "name", "status", "email", "phone_number", "created_at",
                    years.cast("int").alias("service_years"), *counts)


def agent_today_status(agents: DataFrame, deliveries: DataFrame, today: str) -> DataFrame:
    """Today's ongoing and delivered trips per agent, and its status when it had a pickup today."""
    k = status_key("status")
    per_agent = (_day_counts(deliveries, today, "pickup_time").groupBy("agent_id")
                 .agg(F.count_if(k.isin("assigned", "out for delivery")).alias("_ongoing"),
                      F.count_if(k.isin(*DELIVERED)).alias("_delivered"),
                      F.count(F.lit(1)).alias("_rows")))
    j = agents.join(per_agent, "agent_id", "left")
    ongoing = F.coalesce("_ongoing", F.lit(0))
    done = F.coalesce("_delivered", F.lit(0))
    return j.select("agent_id", ongoing.alias("ongoing"), done.alias("delivered"),
                    (ongoing + done).alias("total"),
                    F.when(F.coalesce("_rows", F.lit(0)) > 0, F.col("status")).alias("status"))


def available_agent_load(agents: DataFrame, deliveries: DataFrame, today: str) -> DataFrame:
    """Available agents with the number of trips they finished on ``today`` (0 if none)."""
    per_agent = (_day_counts(deliveries, today, "delivery_time").groupBy("agent_id")
                 .agg(F.count(F.lit(1)).alias("_n")))
    avail = agents.where(status_key("status") == "available").select("agent_id", "name")
    return avail.join(per_agent, "agent_id", "left").select(
        "agent_id", "name", F.coalesce("_n", F.lit(0)).alias("deliveries_today"))


def dispatch_summary(deliveries: DataFrame, agents: DataFrame) -> DataFrame:
    """One row: unassigned trips, available agents, active (assigned or out) trips."""
    k = status_key("status")
    d = deliveries.agg(F.count_if(k == "unassigned").alias("unassigned"),
                       F.count_if(k.isin("assigned", "out for delivery")).alias("active"))
    a = agents.agg(F.count_if(k == "available").alias("available_agents"))
    return d.crossJoin(a).select("unassigned", "available_agents", "active")


def recent_assignments(deliveries: DataFrame, k: int = 5) -> DataFrame:
    """The latest ``k`` Assigned trips by pickup time (NULLs last), numbered from 1.

    ``orderBy().limit(k)`` plans as a per-task top-k merged on one task, so
    only ``k`` rows per input partition move.
    """
    top = (deliveries.where(status_key("status") == "assigned")
           .orderBy(F.col("pickup_time").desc_nulls_last(), F.col("delivery_id").asc()).limit(k))
    w = Window.orderBy(F.col("pickup_time").desc_nulls_last(), F.col("delivery_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "delivery_id", "order_id",
                      F.coalesce(F.col("agent_id").cast("string"), F.lit("Unassigned")).alias("agent"),
                      "pickup_time")


def staff_directory(agents: DataFrame, users: DataFrame, query: str | None = None) -> DataFrame:
    """Agents with their user's email, phone and join date (agents with no user row drop).

    An all-digit ``query`` selects that agent id; any other query returns everyone.
    """
    u = users.select(F.col("user_id").alias("agent_id"), "email", "phone_number", "created_at")
    out = agents.select("agent_id", "name", "status").join(u, "agent_id", "inner")
    if query is not None and query.strip().isdigit():
        out = out.where(F.col("agent_id") == int(query.strip()))
    return out


STAFF_ORDER = ["available", "on delivery", "off duty"]


def sort_staff(agents: DataFrame) -> DataFrame:
    """Agents numbered by status group (available, on delivery, off duty, other), then id.

    The agents table is a small lookup table, so one ordered window over it is bounded.
    """
    folded = fold_status("status", AGENT_STATUSES)
    group = (F.when(folded == STAFF_ORDER[0], 0).when(folded == STAFF_ORDER[1], 1)
             .when(folded == STAFF_ORDER[2], 2).otherwise(3))
    w = Window.orderBy(group, F.col("agent_id"))
    return agents.select("agent_id", F.row_number().over(w).cast("int").alias("position"), "status")


def approx_delivery_minute_quantiles(deliveries: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of minutes per agent (rank error 1/accuracy)."""
    rows = with_minutes(deliveries).where(F.col("agent_id").isNotNull() & F.col("minutes").isNotNull())
    q = F.percentile_approx("minutes", [0.5, 0.9], accuracy)
    return rows.groupBy("agent_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "agent_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# ------------------------------------------------------------ delay bands ----

def band_counts_by_day(deliveries: DataFrame) -> DataFrame:
    """Per pickup day the count of each band (one aggregate; NULL minutes are Over Delayed)."""
    rows = with_minutes(deliveries).where(F.col("pickup_time").isNotNull())
    b = band_index("minutes")
    return rows.groupBy(F.to_date("pickup_time").alias("day")).agg(
        *[F.count_if(b == i).alias(c) for i, c in enumerate(BAND_COLS)])


def _explode_bands(df: DataFrame, keys: list[str], zero: F.Column | None = None) -> DataFrame:
    entries = []
    for name, c in zip(BANDS, BAND_COLS):
        v = F.coalesce(F.col(c), F.lit(0)).cast("bigint")
        if zero is not None:
            v = F.when(zero, F.lit(0).cast("bigint")).otherwise(v)
        entries.append(F.struct(F.lit(name).alias("band"), v.alias("deliveries")))
    return df.select(*keys, F.inline(F.array(*entries)))


def delay_bands_day(deliveries: DataFrame) -> DataFrame:
    """Every pickup day with all four bands (zeros included)."""
    return _explode_bands(band_counts_by_day(deliveries), ["day"])


def delay_bands_week(deliveries: DataFrame, as_of: str) -> DataFrame:
    """28 rows per Monday-to-Sunday week with pickups; days after ``as_of`` are zero."""
    per_day = band_counts_by_day(deliveries)
    weeks = per_day.select(F.date_sub("day", (F.dayofweek("day") + 5) % 7).alias("week_start")).distinct()
    spine = weeks.select("week_start", F.explode(F.sequence(
        F.col("week_start"), F.date_add("week_start", 6))).alias("day"))
    j = spine.join(per_day, "day", "left")
    return _explode_bands(j, ["week_start", "day"], zero=F.col("day") > F.to_date(F.lit(as_of)))


def delay_bands_month(deliveries: DataFrame, as_of: str) -> DataFrame:
    """Every elapsed day of each month with pickups, four bands each; later days left out."""
    per_day = band_counts_by_day(deliveries)
    cut = F.to_date(F.lit(as_of))
    months = (per_day.select(F.trunc("day", "MM").alias("_first")).distinct()
              .where(F.col("_first") <= cut))
    spine = months.select(F.date_format("_first", "yyyy-MM").alias("month"), F.explode(F.sequence(
        F.col("_first"), F.least(F.last_day("_first"), cut))).alias("day"))
    return _explode_bands(spine.join(per_day, "day", "left"), ["month", "day"])


def band_counts_by_month(deliveries: DataFrame) -> DataFrame:
    per_day = band_counts_by_day(deliveries)
    return per_day.groupBy(F.year("day").alias("year"), F.month("day").alias("month")).agg(
        *[F.sum(c).alias(c) for c in BAND_COLS])


def _year_spine(per_month: DataFrame) -> DataFrame:
    years = per_month.select("year").distinct()
    spine = years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    return spine.join(per_month, ["year", "month"], "left")


def delay_bands_year(deliveries: DataFrame) -> DataFrame:
    """48 rows (12 months x 4 bands) per year with pickups."""
    j = _year_spine(band_counts_by_month(deliveries))
    return _explode_bands(j, [F.col("year").cast("int").alias("year"),
                              F.col("month").cast("int").alias("month")])


def _field(name: str):
    return lambda x: x[name]


def delay_series_json(deliveries: DataFrame) -> DataFrame:
    """One JSON chart document per year: twelve month labels and four band series."""
    j = _year_spine(band_counts_by_month(deliveries))
    per_year = j.groupBy("year").agg(F.sort_array(F.collect_list(F.struct(
        "month", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in BAND_COLS]))).alias("m"))
    labels = F.transform(F.col("m"), lambda x: F.format_string("%02d", x["month"]))
    datasets = F.array(*[F.struct(F.lit(name).alias("label"),
                                  F.transform(F.col("m"), _field(c)).alias("data"))
                         for name, c in zip(BANDS, BAND_COLS)])
    return per_year.select(F.col("year").cast("int").alias("year"),
                           F.to_json(F.struct(labels.alias("labels"), datasets.alias("datasets"))).alias("doc"))


# -------------------------------------------------------- order contacts ----

NO_NOTE = "No note found"


def last_delivery(deliveries: DataFrame) -> DataFrame:
    """Each order's delivery row with the largest delivery_id (partial aggregation, no sort)."""
    cols = [c for c in deliveries.columns if c != "order_id"]
    return (deliveries.groupBy("order_id")
            .agg(F.max_by(F.struct(*cols), F.col("delivery_id")).alias("_d"))
            .select("order_id", "_d.*"))


def order_agent_contacts(orders: DataFrame, deliveries: DataFrame, users: DataFrame) -> DataFrame:
    """Per order: the delivering agent's contacts, or no_agent / agent_not_a_user."""
    d = last_delivery(deliveries.select("delivery_id", "order_id", "agent_id"))
    # Only fleet-many agent ids occur; cutting the users to those first keeps
    # the order rows from being shuffled on a key with so few values, and
    # lets the size-based join choice broadcast the small contact set.
    ids = d.select("agent_id").where(F.col("agent_id").isNotNull()).distinct()
    u = (users.select(F.col("user_id").alias("agent_id"), "full_name", "email", "phone_number")
         .join(ids, "agent_id", "left_semi").withColumn("_known", F.lit(True)))
    j = orders.select("order_id").join(d, "order_id", "left").join(u, "agent_id", "left")
    outcome = (F.when(F.col("agent_id").isNull(), "no_agent")
               .when(F.col("_known").isNull(), "agent_not_a_user").otherwise("ok"))
    return j.select("order_id", "agent_id", outcome.alias("outcome"), "full_name", "email", "phone_number")


def unassigned_orders(deliveries: DataFrame, orders: DataFrame, users: DataFrame,
                      limit: int | None = None) -> DataFrame:
    """Unassigned trips with their order total, location and customer name.

    With ``limit`` only a preview of that many rows is returned, lowest delivery id first.
    """
    d = deliveries.where(status_key("status") == "unassigned").select("delivery_id", "order_id")
    o = orders.select("order_id", "customer_id", "total_price", "delivery_location")
    u = users.select(F.col("user_id").alias("customer_id"), "full_name")
    out = d.join(o, "order_id", "inner").join(u, "customer_id", "inner").select(
        "delivery_id", "order_id", "total_price", "delivery_location", "full_name")
    return out.orderBy("delivery_id").limit(limit) if limit else out


def order_details(orders: DataFrame, users: DataFrame, deliveries: DataFrame,
                  agents: DataFrame, notes: DataFrame | None = None) -> DataFrame:
    """Each order of a known customer with its latest delivery and agent, where present.

    With ``notes``, ``order_note`` is the text of the order's first note, or
    says that there is none. Later notes don't stand in for an empty first one.
    """
    u = users.select(F.col("user_id").alias("customer_id"), "full_name", "email")
    d = last_delivery(deliveries.select("delivery_id", "order_id", "agent_id", "status"))
    a = agents.select("agent_id", F.col("name").alias("agent_name"))
    # deliveries first: orders and deliveries are both clustered on order_id
    j = orders.join(d, "order_id", "left")
    note = []
    if notes is not None:
        j = j.join(notes.groupBy("order_id").agg(F.min_by("description", "note_id").alias("_note")), "order_id", "left")
        note = [F.coalesce("_note", F.lit(NO_NOTE)).alias("order_note")]
    j = j.join(u, "customer_id", "inner").join(a, "agent_id", "left")
    return j.select("order_id", "full_name", "email", "order_status", "total_price", "delivery_location",
                    F.col("status").alias("delivery_status"), "agent_id", "agent_name", *note)
