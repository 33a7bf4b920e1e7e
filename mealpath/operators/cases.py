"""Issue reports and order investigations, replayed over the stored orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealpath.functions.status import status_key
from mealpath.operators.in_order import latest_before

ISSUE = "Delivery Delay"

#: What an investigation request makes of an order. The last two complete an investigation, which need not have been opened.
STATUSES = {"investigate": "Under Investigation", "approve": "Investigation approved", "flag": "Investigation flagged"}
COMPLETIONS = ("approve", "flag")


def delay_issues(deliveries: DataFrame) -> DataFrame:
    """The issues that stand before all requests: one per delayed delivery."""
    return deliveries.where(status_key("status") == "delivered delayed").select("order_id", "delivery_id")


def judge_case_requests(orders: DataFrame, deliveries: DataFrame, requests: DataFrame) -> DataFrame:
    """The requests with ``accepted``, ``reason``, the order's stored status and ``issues_before``, and whether a report was ``resolved`` later.

    'report' adds an issue to the order, and 'resolve' closes all that it has;
    there must be one. The other actions are those of STATUSES. The order must
    be known.
    """
    wanted = requests.select("order_id").distinct()
    issues = delay_issues(deliveries).join(wanted, "order_id", "left_semi").groupBy("order_id").agg(F.count(F.lit(1)).alias("_issues"))
    start = (orders.select("order_id", "order_status").join(wanted, "order_id", "left_semi").join(issues, "order_id", "left")
             .select("order_id", F.lit(-1).cast("bigint").alias("seq"),
                     F.struct("order_status", F.coalesce("_issues", F.lit(0).cast("bigint")).alias("issues")).alias("_start")))
    # After a report the order has an open issue, and after a request to resolve it has none, accepted or not.
    has_issue = F.when(F.col("action") == "report", True).when(F.col("action") == "resolve", False).when(
        F.col("_start").isNotNull(), F.col("_start.issues") > 0)
    rows = latest_before(requests.unionByName(start, allowMissingColumns=True), ["order_id"], {"_stored": F.col("_start"), "_open": has_issue})
    reason = (F.when(F.col("_stored").isNull(), "unknown_order")
              .when(F.col("action") == "resolve", F.when(~F.col("_open"), "no_open_issue"))
              .when(~F.coalesce(F.col("action").isin("report", *STATUSES), F.lit(False)), "unknown_action"))
    rows = rows.where("seq >= 0").withColumn("reason", reason).withColumn("_back", -F.col("seq"))
    rows = latest_before(rows, ["order_id"], {"_resolved": F.when(F.col("action") == "resolve", True)}, seq="_back")
    return rows.select(*requests.columns, F.col("reason").isNull().alias("accepted"), "reason", F.col("_stored.order_status").alias("stored_status"),
                       F.col("_stored.issues").alias("issues_before"), F.coalesce("_resolved", F.lit(False)).alias("resolved"))


def case_totals(judged: DataFrame) -> DataFrame:
    """Per known order with requests: its final status and open issues, requests by result, and the last completion's notes."""
    def last(value, *actions):
        return F.max_by(value, F.when(F.col("accepted") & F.col("action").isin(*actions), F.col("seq")))

    status = F.try_element_at(F.create_map(*[F.lit(x) for pair in STATUSES.items() for x in pair]), F.col("action"))
    reported = F.count_if(F.col("accepted") & (F.col("action") == "report") & ~F.col("resolved"))
    before = F.when(F.count_if(F.col("action") == "resolve") > 0, 0).otherwise(F.max("issues_before"))
    return judged.where("reason is null or reason <> 'unknown_order'").groupBy("order_id").agg(
        F.coalesce(last(status, *STATUSES), F.max("stored_status")).alias("order_status"), (reported + before).alias("open_issues"),
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"),
        last(F.coalesce("notes", F.lit("")), *COMPLETIONS).alias("notes"))


def changed_orders(orders: DataFrame, totals: DataFrame) -> DataFrame:
    end = totals.select("order_id", F.col("order_status").alias("_status"))
    return orders.join(end, "order_id", "left").withColumn("order_status", F.coalesce("_status", "order_status")).select(*orders.columns)


def open_issues(deliveries: DataFrame, judged: DataFrame) -> DataFrame:
    """The issues left: those of delayed deliveries, with even ids, and reported ones, with odd ids."""
    resolved = judged.where("action = 'resolve' and accepted").select("order_id").distinct()
    stood = delay_issues(deliveries).join(resolved, "order_id", "left_anti").select((2 * F.col("delivery_id")).alias("issue_id"), "order_id", "delivery_id")
    reported = judged.where("accepted and action = 'report' and not resolved").select((2 * F.col("seq") + 1).alias("issue_id"), "order_id")
    return stood.unionByName(reported, allowMissingColumns=True).withColumn("issue_type", F.lit(ISSUE))


def completions(judged: DataFrame) -> DataFrame:
    """One row per completed investigation."""
    status = F.when(F.col("action") == "approve", STATUSES["approve"]).otherwise(STATUSES["flag"])
    return judged.where(F.col("accepted") & F.col("action").isin(*COMPLETIONS)).select(
        "seq", "order_id", status.alias("order_status"), F.coalesce("notes", F.lit("")).alias("notes"), F.col("request_time").alias("completed_at"))
