"""Deciding borrow requests by each member's status and limit, one after another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.functions.loans import open_loans
from circulation.functions.text import ieq
from circulation.functions.walk import walked
from circulation.operators.desk import resolve_desk_requests
from circulation.runtime import shared_dir, small


def lend_within_limits(db, requests: DataFrame | None = None) -> DataFrame:
    """The decision on each valid borrow request: `request_id, member_id, book_id, decision`.

    Requests come in the order of their ids. Members start with the loans they
    have open. A return closes one loan of that book if the member has one,
    also one granted before in the same run; a borrow is refused for the first
    reason that holds: `unknown_tier`, `not_active`, `limit_reached`.

    Whether a return closes anything depends on earlier grants, and a grant on
    earlier returns. So all requests are decided at once from a first guess,
    then again from the result, until nothing changes. Each round settles at
    least the first request that was still wrong, and mostly nearly all. Only
    members who could reach their limit take part, and a busy member's requests
    are spread over many tasks.
    """
    asked = resolve_desk_requests(db, requests).where("valid and action <> 'renew'").select("request_id", "member_id", "book_id", "action")
    tiers = small(db["member_types"].select("type_id", F.col("max_books_allowed").cast("long").alias("cap")), "member_types")
    members = db["members"].select("member_id", "type_id", F.coalesce(ieq("status", "Active"), F.lit(False)).alias("active")).join(tiers, "type_id", "left").drop("type_id")
    held = open_loans(db["loan_records"], "transaction_id", "member_id", "book_id").groupBy("member_id", "book_id").agg(F.count(F.lit(1)).alias("held"))
    total = held.groupBy("member_id").agg(F.sum("held").alias("open"))
    wanted = asked.where("action = 'borrow'").groupBy("member_id").agg(F.count(F.lit(1)).alias("wanted"))
    known = members.join(total, "member_id", "left").join(wanted, "member_id").withColumn("open", F.coalesce("open", F.lit(0)))

    shared_dir(asked.sparkSession)
    asked = asked.join(known, "member_id").checkpoint()
    may_fill = F.coalesce(F.col("active") & (F.col("open") + F.col("wanted") > F.col("cap")), F.lit(False))
    tight = asked.where(may_fill).join(held, ["member_id", "book_id"], "left").withColumn("held", F.coalesce("held", F.lit(0)))
    tight = tight.select("request_id", "member_id", "book_id", "action", "open", "cap", "held", (F.col("action") == "borrow").alias("granted")).checkpoint()
    over = not tight.where("open > cap").isEmpty()
    lends, none = F.col("action") == "borrow", F.lit(None)
    while True:
        moved = F.when(~lends, -1).when(F.col("granted"), 1).otherwise(0)
        now = walked(tight.withColumns({"start": F.col("held"), "step": moved, "low": F.lit(0), "high": none}), ["member_id", "book_id"], ["request_id"], "had")
        closes = ~lends & (F.col("had") > 0)
        if over:
            # Who starts beyond the limit must first give back the surplus.
            surplus = F.greatest(F.col("open") - F.col("cap"), F.lit(0))
            now = walked(now.withColumns({"start": -surplus, "step": closes.cast("int"), "low": none, "high": none}), ["member_id"], ["request_id"], "beyond")
            closes = closes & (F.col("beyond") >= 0)
        step = F.when(lends, 1).when(closes, -1).otherwise(0)
        now = walked(now.withColumns({"start": F.least("open", "cap"), "step": step, "low": none, "high": F.col("cap")}), ["member_id"], ["request_id"], "level")
        now = now.select(*tight.columns[:-1], (lends & (F.col("level") < F.col("cap"))).alias("granted"), F.col("granted").alias("guess")).checkpoint()
        tight = now.drop("guess")
        if now.where("granted <> guess").isEmpty():
            break
    decided = tight.where(lends & ~F.col("granted")).select("request_id", F.lit(True).alias("full"))
    decision = (
        F.when(F.col("cap").isNull(), "unknown_tier").when(~F.col("active"), "not_active").when(F.col("full"), "limit_reached").otherwise("granted")
    )
    return asked.where(lends).join(decided, "request_id", "left").select("request_id", "member_id", "book_id", decision.alias("decision"))
