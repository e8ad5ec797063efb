"""Applying requested changes of members one after another."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from circulation.functions.clock import as_timestamp
from circulation.functions.ranking import with_positions
from circulation.functions.text import declared_spelling, folded, iin
from circulation.functions.walk import walked
from circulation.runtime import shared_dir, small
from circulation.schema import MEMBER_STATUSES

FIELDS = ("email", "type_id", "status", "membership_end_date")


@dataclass
class MemberChanges:
    """Per change `change_id, member_id, applied, reason`; the members afterwards; and the refused changes as given, with their reason."""

    outcomes: DataFrame
    members: DataFrame
    refused: DataFrame


def refused_for_email(wants: DataFrame, members: DataFrame) -> DataFrame:
    """Those changes (change_id, member_id, email) whose address another member has when their turn comes, as `change_id`.

    Who has an address depends on which earlier changes went through. As for
    any such chain, all are decided from a guess, then again from the result,
    until nothing changes; each round settles at least the first wrong one.
    """
    shared_dir(wants.sparkSession)
    wants = wants.withColumn("address", folded("email"))
    names = wants.groupBy("address").agg(F.min("change_id").alias("address_id"))
    wants = wants.join(names, "address").select("change_id", "member_id", "address_id", F.lit(False).alias("taken")).checkpoint()
    # The addresses that members begin with, where anybody asks for them.
    first = members.select("member_id", folded("email").alias("address")).join(names, "address").select("member_id", "address_id", F.lit(-1).cast("long").alias("since")).checkpoint()
    while True:
        done = wants.where(~F.col("taken")).select("member_id", "address_id", F.col("change_id").alias("since"))
        placed = with_positions(done, ["since"], ["member_id"], "place").select("member_id", "address_id", "since", "place")
        held = placed.unionByName(first.withColumn("place", F.lit(0).cast("long")))
        ends = placed.select("member_id", (F.col("place") - 1).alias("place"), F.col("since").alias("until"))
        held = held.join(ends, ["member_id", "place"], "left")
        # At one change, its own question comes first, then what it ends and begins.
        begin = held.select("address_id", "member_id", F.col("since").alias("at"), F.lit(2).alias("turn"), F.lit(1).alias("step"))
        end = held.where("until is not null").select("address_id", "member_id", F.col("until").alias("at"), F.lit(1).alias("turn"), F.lit(-1).alias("step"))
        ask = wants.select("address_id", "member_id", F.col("change_id").alias("at"), F.lit(0).alias("turn"), F.lit(0).alias("step"))
        free = {"start": F.lit(0), "low": F.lit(None), "high": F.lit(None)}
        events = begin.unionByName(end).unionByName(ask).withColumns({**free, "move": F.col("step")})
        order = ["at", "turn", "member_id"]
        events = walked(events, ["address_id"], order, "holders").withColumns({**free, "step": F.col("move")})
        found = walked(events, ["address_id", "member_id"], ["at", "turn"], "own").where("turn = 0 and holders > own").select(F.col("at").alias("change_id"), F.lit(True).alias("now"))
        both = wants.join(found, "change_id", "left").withColumn("now", F.coalesce("now", F.lit(False))).checkpoint()
        wants = both.withColumn("taken", F.col("now")).drop("now")
        if both.where("taken <> now").isEmpty():
            return wants.where("taken").select("change_id")


def apply_member_changes(db, changes: DataFrame, now=None) -> MemberChanges:
    """Apply `changes` (change_id, member_id and the fields to set, null to leave one alone) in the order of their ids.

    A change is refused whole, for the first of these reasons: `unknown_member`,
    `unknown_tier`, `unknown_status`, `date_order` (the membership would end
    before it began, or that day) and `email_taken` (another member has that
    address at that moment, whatever its case or accents). Repeated rows count
    once. `updated_at` moves to `now` only where a value changes.
    """
    members = db["members"]
    changes = changes.distinct()
    tiers = small(db["member_types"].select("type_id", F.lit(True).alias("tier")), "member_types")
    checked = changes.join(members.select("member_id", F.lit(True).alias("known"), F.col("membership_start_date").alias("began")), "member_id", "left").join(tiers, "type_id", "left")
    reason = (
        F.when(F.col("known").isNull(), "unknown_member")
        .when(F.col("type_id").isNotNull() & F.col("tier").isNull(), "unknown_tier")
        .when(~iin("status", MEMBER_STATUSES), "unknown_status")
        .when(F.col("membership_end_date") <= F.col("began"), "date_order")
    )
    shared_dir(members.sparkSession)
    checked = checked.select(*changes.columns, reason.alias("reason")).checkpoint()
    taken = refused_for_email(checked.where("reason is null and email is not null").select("change_id", "member_id", "email"), members.select("member_id", "email"))
    checked = checked.join(taken.withColumn("taken", F.lit(True)), "change_id", "left")
    checked = checked.withColumn("reason", F.coalesce("reason", F.when(F.col("taken"), "email_taken"))).drop("taken")

    applied = checked.where("reason is null")
    last = applied.groupBy("member_id").agg(*(F.max_by(c, F.when(F.col(c).isNotNull(), F.col("change_id"))).alias(f"new_{c}") for c in FIELDS))
    last = last.withColumn("new_status", declared_spelling("new_status", MEMBER_STATUSES))
    joined = members.join(last, "member_id", "left")
    differs = F.lit(False)
    for c in FIELDS:
        differs = differs | (F.col(f"new_{c}").isNotNull() & ~F.col(f"new_{c}").eqNullSafe(F.col(c)))
    joined = joined.withColumn("updated_at", F.when(differs, as_timestamp(now)).otherwise(F.col("updated_at")))
    table = joined.withColumns({c: F.coalesce(f"new_{c}", c) for c in FIELDS}).select(*members.columns)
    return MemberChanges(
        outcomes=checked.select("change_id", "member_id", F.col("reason").isNull().alias("applied"), "reason"),
        members=table,
        refused=checked.where("reason is not null").select(*changes.columns, "reason"),
    )
