"""Payments in time: bursts of one payer, and payments that come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pallas.functions.calendar import wall_micros


def payment_sessions(payments: DataFrame, gap_seconds: int = 6 * 3600) -> DataFrame:
    """Runs of payments of one payer with less than ``gap_seconds`` between them:
    node, started_at, ended_at, n_payments and n_payees.

    Needs user1, user2, datetime and one row for each payment.  Payments in one slot
    of the length of the gap always belong together.  So each slot becomes a single
    row before the slots of a payer are put in order, which keeps a payer with very
    many payments from being one task's work.
    """
    micros = wall_micros(F.col("datetime"))
    slots = payments.select(
        F.col("user1").alias("node"), "user2", "datetime", micros.alias("at"),
        F.floor(micros / (gap_seconds * 1_000_000)).alias("slot"),
    )
    busy = slots.groupBy("node", "slot").agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.count(F.lit(1)).alias("n"),
        F.min("datetime").alias("first"), F.max("datetime").alias("last"),
    )
    in_order = Window.partitionBy("node").orderBy("slot")
    pause = F.col("first_at") - F.lag("last_at").over(in_order)
    starts = F.coalesce(pause >= gap_seconds * 1_000_000, F.lit(True))
    busy = busy.withColumn("start", F.when(starts, F.col("first")))
    busy = busy.withColumn("started_at", F.last("start", ignorenulls=True).over(in_order))
    sessions = busy.groupBy("node", "started_at").agg(F.max("last").alias("ended_at"), F.sum("n").alias("n_payments"))
    payees = slots.where("user2 is not null").select("node", "slot", "user2").distinct()
    payees = payees.join(busy.select("node", "slot", "started_at"), ["node", "slot"])
    payees = payees.groupBy("node", "started_at").agg(F.count_distinct("user2").alias("n_payees"))
    return sessions.join(payees, ["node", "started_at"], "left").na.fill(0, ["n_payees"]).select(
        "node", "started_at", "ended_at", "n_payments", "n_payees"
    )
