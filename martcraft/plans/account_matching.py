"""Suggestions of which account with an email belongs to the holder of one without."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martcraft.operators.similarity import similar_names
from martcraft.session import stored


def accounts_by_name(customers: DataFrame) -> DataFrame:
    """The best match of each account without an email that has one at most two edits away.

    ``customers`` are staged customers.  The closest name wins, then the closest signup date, then the
    smallest account.  ``candidates`` counts the accounts with an equally close name.
    A name can have any number of accounts: each asks its similar names once per signup date, for the
    accounts that signed up next before and after it.
    """
    name = F.lower(F.concat_ws(" ", "first_name", "last_name"))
    accounts = stored(customers.select("customer_id", "signup_date", name.alias("name"), F.col("email").isNull().alias("seeks")))
    seeking = accounts.where("seeks").select("customer_id", "name", F.col("signup_date").alias("signup"))
    known = accounts.where("not seeks").groupBy(F.col("name").alias("other"), F.col("signup_date").alias("signup")) \
        .agg(F.min("customer_id").alias("match_id"), F.count(F.lit(1)).alias("accounts"))
    pairs = similar_names(seeking.select("name"), known.select("other"))
    closest = pairs.groupBy("name").agg(F.min("edits").alias("edits"))
    asked = stored(seeking.select("name", "signup").distinct().join(pairs.join(closest, ["name", "edits"]), "name"))
    best = asked.withColumnRenamed("signup", "_signup").join(_nearest_signups(known, asked), (F.col("other") == F.col("_other"))
                                                             & F.col("_signup").eqNullSafe(F.col("signup"))) \
        .groupBy(F.col("name").alias("_name"), "_signup", "edits") \
        .agg(F.min("nearest").alias("best"), F.sum("accounts").alias("candidates"))
    return seeking.join(best, (F.col("name") == F.col("_name")) & F.col("signup").eqNullSafe(F.col("_signup"))) \
        .select("customer_id", "best.match_id", "edits", "candidates")


def _nearest_signups(known: DataFrame, asked: DataFrame) -> DataFrame:
    """For each name and signup date asked for, the account of that name that signed up nearest to it.

    Windows hold one row per date of a name, so the calendar bounds them.
    """
    dates = known.withColumn("asked", F.lit(False)).unionByName(
        asked.select("other", "signup", F.lit(True).alias("asked")).distinct(), allowMissingColumns=True) \
        .groupBy("other", "signup").agg(F.min("match_id").alias("match_id"), F.sum("accounts").alias("accounts"),
                                        F.max("asked").alias("asked"))
    dated = F.when(F.col("signup").isNotNull() & F.col("match_id").isNotNull(), F.struct("signup", "match_id"))
    of_name = Window.partitionBy("other")

    def nearest(order):
        found = F.last(dated, ignorenulls=True).over(of_name.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
        days = F.abs(F.datediff("signup", found["signup"]))
        return F.when(days.isNotNull(), F.struct(F.lit(False).alias("unknown"), days.alias("days"), found["match_id"].alias("match_id")))

    undated = F.struct(F.lit(True).alias("unknown"), F.lit(None).cast("int").alias("days"), F.min("match_id").over(of_name).alias("match_id"))
    return dates.select(F.col("other").alias("_other"), "signup", "asked", F.sum("accounts").over(of_name).alias("accounts"),
                        F.least(nearest(F.asc("signup")), nearest(F.desc("signup")), undated).alias("nearest")).where("asked")
