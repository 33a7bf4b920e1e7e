"""Sales trends, best sellers and customer activity over order headers and lines.

Orders of every status count toward revenue (cancelled ones included); callers
who want otherwise filter first. Dates are the strictly parsed order_date, and
orders whose date cannot be read are left out of dated reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealpath.functions.dates import period_label, shift_months, strict_date, week_label, week_start
from mealpath.functions.status import is_status
from mealpath.operators.ranking import ordered_positions

MONEY_SUM = "decimal(28,2)"


def dated_orders(orders: DataFrame) -> DataFrame:
    """Orders with a readable ``day`` (DATE); the rest are left out."""
    return orders.withColumn("day", strict_date("order_date")).where(F.col("day").isNotNull())


def sales_by_day(orders: DataFrame) -> DataFrame:
    """Total sales and order count per order date."""
    return (dated_orders(orders).groupBy(F.col("day").alias("order_date"))
            .agg(F.sum("total_price").cast(MONEY_SUM).alias("total_sales"),
                 F.count(F.lit(1)).alias("order_count")))


def sales_by_week(orders: DataFrame) -> DataFrame:
    """Total sales per Monday-based ``yyyy-WW`` label and the week's Monday.

    Labels are grouped, not Mondays: the last days of a year and the first of
    the next can share a Monday but keep their own labels.
    """
    d = dated_orders(orders)
    return (d.groupBy(week_label("day").alias("period"), week_start("day").alias("week_start"))
            .agg(F.sum("total_price").cast(MONEY_SUM).alias("total_sales")))


def sales_by_period(orders: DataFrame, period: str = "monthly") -> DataFrame:
    """Sum of total_price per day, Monday week or month label (unknown periods are monthly)."""
    d = dated_orders(orders)
    return (d.groupBy(period_label("day", period).alias("period"))
            .agg(F.sum("total_price").cast(MONEY_SUM).alias("total_sales")))


def sales_peaks(sales: DataFrame, value: str = "total_sales") -> DataFrame:
    """Flag periods strictly above mean + one sample standard deviation.

    The statistics are a one-row aggregate joined back by broadcast; a single
    period has no deviation and is never a peak.
    """
    stats = sales.agg(F.avg(F.col(value).cast("double")).alias("_mean"),
                      F.stddev_samp(F.col(value).cast("double")).alias("_sd"))
    flagged = sales.crossJoin(F.broadcast(stats)).withColumn(
        "is_peak", F.coalesce(F.col(value).cast("double") > F.col("_mean") + F.col("_sd"), F.lit(False)))
    return flagged.drop("_mean", "_sd")


def monthly_sales_with_peaks(orders: DataFrame) -> DataFrame:
    return sales_peaks(sales_by_period(orders, "monthly"))


def report_lines(sales: DataFrame) -> DataFrame:
    """``period: total`` text lines (two decimals) with the period to sort by."""
    total = F.col("total_sales").cast("decimal(28,2)").cast("string")
    return sales.select("period", F.concat(F.col("period"), F.lit(": "), total).alias("value"))


def revenue_gain_loss(orders: DataFrame) -> DataFrame:
    """Monthly revenue with gain above or loss below the year's mean month.

    The mean is over the months of that year that have orders; the window per
    year holds at most twelve rows.
    """
    d = dated_orders(orders)
    monthly = (d.groupBy(F.year("day").alias("year"), F.month("day").alias("month"))
               .agg(F.sum("total_price").cast(MONEY_SUM).alias("revenue")))
    mean = F.avg(F.col("revenue").cast("double")).over(Window.partitionBy("year"))
    rev = F.col("revenue").cast("double")
    return (monthly.withColumn("_mean", mean)
            .withColumn("gain", F.greatest(rev - F.col("_mean"), F.lit(0.0)))
            .withColumn("loss", F.greatest(F.col("_mean") - rev, F.lit(0.0)))
            .drop("_mean"))


def monthly_revenue(orders: DataFrame, year: int) -> DataFrame:
    """Monthly totals of one year, filtered with a half-open date range.

    ISO text sorts by date, so the same range on the stored text reaches the scan.
    """
    text = F.col("order_date")
    orders = orders.where((text >= f"{year:04d}-01-01") & (text < f"{year + 1:04d}-01-01"))
    d = dated_orders(orders).where((F.col("day") >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
                                   & (F.col("day") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))))
    return (d.groupBy(F.month("day").alias("month"))
            .agg(F.sum("total_price").cast(MONEY_SUM).alias("revenue")))


def sales_years(orders: DataFrame) -> DataFrame:
    return dated_orders(orders).select(F.year("day").alias("year")).distinct()


def customer_daily_spend(orders: DataFrame) -> DataFrame:
    """Order count and spend per (customer, order date); NULL customers form one group."""
    return (dated_orders(orders).groupBy("customer_id", F.col("day").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_price").cast(MONEY_SUM).alias("total_spend")))


def daily_order_frequency(orders: DataFrame) -> DataFrame:
    return (dated_orders(orders).groupBy(F.col("day").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_price").cast(MONEY_SUM).alias("total_spend")))


def customers_by_location(orders: DataFrame) -> DataFrame:
    """Distinct customers per exact delivery_location string; NULL locations dropped."""
    return (orders.where(F.col("delivery_location").isNotNull())
            .groupBy("delivery_location")
            .agg(F.count_distinct("customer_id").alias("customers")))


def order_volume(orders: DataFrame, as_of: str) -> DataFrame:
    """Counts: all orders, since one year and one month before ``as_of`` (no upper bound), and on it.

    Month arithmetic overflows as the ordering app's did: one month before
    31 December is 1 December.
    """
    day = strict_date("order_date")
    ref = F.to_date(F.lit(as_of))
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(day >= shift_months(ref, -12)).alias("last_year"),
        F.count_if(day >= shift_months(ref, -1)).alias("last_month"),
        F.count_if(day == ref).alias("today"))


def order_status_counts(orders: DataFrame) -> DataFrame:
    s = "order_status"
    return orders.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_status(s, "Completed")).alias("completed"),
        F.count_if(is_status(s, "Cancelled")).alias("cancelled"),
        F.count_if(is_status(s, "Delayed")).alias("delayed"))


def average_order_value(orders: DataFrame) -> DataFrame:
    """Sum of known totals divided by all orders (NULL totals count in the divisor); 0 if none."""
    return orders.agg(F.coalesce(
        F.try_divide(F.sum(F.col("total_price").cast("double")), F.count(F.lit(1))),
        F.lit(0.0)).alias("average_value"))


def recent_orders(orders: DataFrame, k: int = 5) -> DataFrame:
    """Each customer's ``k`` latest orders by date, ties by lower order id.

    The rank filter is a literal limit, so Spark pre-limits each customer
    within every map task before the shuffle; a huge customer sends k rows per
    task, not all of its orders.
    """
    d = dated_orders(orders).where(F.col("customer_id").isNotNull())
    w = Window.partitionBy("customer_id").orderBy(F.col("day").desc(), F.col("order_id").asc())
    return (d.withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= k)
            .select("customer_id", F.col("recency").cast("int"), "order_id",
                    F.col("day").alias("order_date"), "total_price"))


def purchase_history(orders: DataFrame) -> DataFrame:
    """Every order of every customer numbered in date order (ties by order id)."""
    d = dated_orders(orders).where(F.col("customer_id").isNotNull())
    d = d.select("customer_id", "order_id", F.col("day").alias("order_date"), "total_price")
    return ordered_positions(d, ["customer_id"], "order_date", "order_id").select(
        "customer_id", "position", "order_id", "order_date", "total_price")


def sold_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Lines of dated orders, with the order's year and month.

    Both inputs should be clustered on order_id so the join reuses that
    partitioning.
    """
    d = dated_orders(orders).select("order_id", F.year("day").alias("year"),
                                    F.month("day").alias("month"))
    return lines.select("order_id", "item_id", "quantity").join(d, "order_id", "inner")


def _quantity_by_name(sold: DataFrame, menu_items: DataFrame, keys: list[str]) -> DataFrame:
    # Pre-aggregate per item before meeting the menu: the hot item collapses to
    # one row per map task and the menu join sees aggregated rows only.
    per_item = sold.groupBy(*keys, "item_id").agg(F.sum("quantity").alias("quantity"))
    named = per_item.join(menu_items.select("item_id", "name"), "item_id", "inner")
    return named.groupBy(*keys, "name").agg(F.sum("quantity").cast("bigint").alias("quantity"))


def flag_best(df: DataFrame, keys: list[str]) -> DataFrame:
    """Flag the item with the largest quantity per group of aggregated rows; ties go to the smaller name."""
    w = Window.partitionBy(*keys).orderBy(F.col("quantity").desc(), F.col("name").asc())
    return df.withColumn("is_best", F.row_number().over(w) == 1)


def best_seller_report(sold: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Quantity per item name and month, its share of the month, and the month's best seller."""
    keys = ["year", "month"]
    q = _quantity_by_name(sold, menu_items, keys)
    month_total = F.sum("quantity").over(Window.partitionBy(*keys))
    q = q.withColumn("share", F.try_divide(F.col("quantity") * F.lit(100.0), month_total))
    return flag_best(q, keys).select("year", "month", "name", "quantity", "share", "is_best")


def best_sellers_by_calendar_month(sold: DataFrame, menu_items: DataFrame) -> DataFrame:
    """Quantity per name in each calendar month, years pooled, with the month's best seller."""
    q = _quantity_by_name(sold.drop("year"), menu_items, ["month"])
    return flag_best(q, ["month"]).select("month", "name", "quantity", "is_best")


def item_sales(sold: DataFrame, menu_items: DataFrame, month: int, year: int | None = None) -> DataFrame:
    """Quantity per item name for one month, of one year or pooled over years, largest first."""
    s = sold.where(F.col("month") == month)
    if year is not None:
        s = s.where(F.col("year") == year)
    q = _quantity_by_name(s.drop("year", "month"), menu_items, [])
    return q.orderBy(F.col("quantity").desc(), F.col("name").asc())


def best_seller(item_sales_df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The item with the largest quantity per group; ties go to the smaller name."""
    by = by or []
    return item_sales_df.groupBy(*by).agg(
        F.min_by("name", F.struct((-F.col("quantity")).alias("q"), F.col("name"))).alias("name"),
        F.max("quantity").alias("quantity"))


def share_of_total(df: DataFrame, value: str, by: list[str] | None = None, scale: float = 100.0,
                   out: str = "share") -> DataFrame:
    """Percentage of the group total (NULL when the total is zero)."""
    w = Window.partitionBy(*(by or []))
    return df.withColumn(out, F.try_divide(F.col(value) * F.lit(scale), F.sum(value).over(w)))


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customers per month, with the exact order count.

    rsd 0.01 gives a sketch of 2^14 registers (standard error about 0.9%),
    small enough for whole-stage code generation of the aggregate.
    """
    d = dated_orders(orders)
    return (d.groupBy(F.date_format("day", "yyyy-MM").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"),
                 F.count(F.lit(1)).alias("orders")))
