"""Sign-ups and account changes, replayed over the stored users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealpath.operators.in_order import latest_before

#: What a request for an existing account may do.
CHANGES = ("confirm", "deactivate", "edit", "set_role", "delete")


def judge_account_requests(users: DataFrame, requests: DataFrame) -> DataFrame:
    """The requests with ``accepted`` and ``reason``.

    A sign-up needs an email that no user has at that moment, anything else
    one that a user has. Emails are compared exactly. Whether a user has the
    email follows from the last sign-up or deletion before the request,
    accepted or not, or else from the stored users, who count as signed up
    before all requests.
    """
    stored = users.select("email", F.lit("sign_up").alias("action"), F.lit(-1).cast("bigint").alias("seq"))
    present = F.when(F.col("action") == "sign_up", True).when(F.col("action") == "delete", False)
    known = F.coalesce("_present", F.lit(False))
    reason = (F.when(F.col("action") == "sign_up", F.when(known, "email_taken"))
              .when(~F.coalesce(F.col("action").isin(*CHANGES), F.lit(False)), "unknown_action").when(~known, "no_account"))
    seen = latest_before(requests.unionByName(stored, allowMissingColumns=True), ["email"], {"_present": present})
    return (seen.where("seq >= 0").withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())
            .select(*requests.columns, "accepted", "reason"))


def changed_users(users: DataFrame, judged: DataFrame) -> DataFrame:
    """The users table after all accepted requests.

    A sign-up sets every value of an account, so each value is that of the
    last accepted request that sets it. Users deleted on the way are gone, also
    if their email signed up again: that is a new user, with an id above all
    stored ones.
    """
    def last(value, *actions):
        return F.max_by(value, F.when(F.col("action").isin(*actions), F.col("seq")))

    end = judged.where("accepted").groupBy("email").agg(
        last(F.struct("action", "seq", "request_time"), "sign_up", "delete").alias("_end"),
        last(F.struct("full_name", "phone_number"), "sign_up", "edit").alias("_person"),
        last(F.struct(F.when(F.col("action") == "set_role", F.col("role_id")).alias("id")), "sign_up", "set_role").alias("_role"),
        last(F.col("action") == "confirm", "sign_up", "confirm", "deactivate").alias("_active"))
    new = {"full_name": F.when(F.col("_person").isNotNull(), F.col("_person.full_name")).otherwise(F.col("full_name")),
           "phone_number": F.when(F.col("_person").isNotNull(), F.col("_person.phone_number")).otherwise(F.col("phone_number")),
           "role_id": F.when(F.col("_role").isNotNull(), F.col("_role.id")).otherwise(F.col("role_id")),
           "is_active": F.coalesce("_active", "is_active")}
    stayed = users.join(end, "email", "left").where("_end is null").withColumns(new).select(*users.columns)
    top = users.agg(F.coalesce(F.max("user_id"), F.lit(0)).alias("_top"))
    # The top id is one row, so sending it everywhere is bounded by construction.
    added = (end.where("_end.action = 'sign_up'").crossJoin(F.broadcast(top))
             .select((F.col("_top") + F.col("_end.seq") + 1).alias("user_id"), "email", "_person.*", F.col("_role.id").alias("role_id"),
                     F.col("_active").alias("is_active"), F.col("_end.request_time").alias("created_at"),
                     F.lit(False).alias("is_admin"), F.lit(False).alias("is_agent")))
    return stayed.unionByName(added, allowMissingColumns=True).select(*users.columns)
