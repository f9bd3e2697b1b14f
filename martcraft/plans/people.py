"""Persons behind the CRM accounts, and what each person is worth.

The email merge keeps one account per current email and leaves the orders of the
others without a customer.  Here accounts stay linked for good once any of their
rows, of any extract, shared an email; a person is everything such links connect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.functions.money import cents_to_usd
from martcraft.functions.text import clean_email
from martcraft.operators.components import connected_components
from martcraft.plans.marts import completed_lines
from martcraft.plans.retail import RetailPipeline, workspace
from martcraft.session import stored
from martcraft.sources.tables import overwrite_table


def account_people(raw_customers: DataFrame) -> DataFrame:
    """(customer_id, person_id) for every account; person_id is the person's smallest account.

    Each account is linked to the smallest account of each email it ever had, so an email
    shared by thousands of accounts makes as many links, not all their pairs.
    """
    used = stored(raw_customers.where(F.col("customer_id").isNotNull())
                  .select("customer_id", clean_email("email").alias("email")).distinct())
    with_email = used.where(F.col("email").isNotNull())
    smallest = with_email.groupBy("email").agg(F.min("customer_id").alias("b"))
    links = with_email.join(smallest, "email").select(F.col("customer_id").alias("a"), "b")
    linked = connected_components(links)
    accounts = used.select("customer_id").distinct()
    return accounts.join(linked, F.col("customer_id") == F.col("a"), "left") \
        .select("customer_id", F.coalesce("component", "customer_id").alias("person_id"))


def value_by_person(lines: DataFrame, people: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Completed revenue per person, over the orders of all the person's accounts.

    ``lines`` are staged lines with order date and revenue in cents.  Revenue is recovered
    where the line's own account is no current customer, so that no customer is credited
    with it otherwise.
    """
    current = stg_customers.select(F.col("customer_id").alias("_current"))
    accounts = people.join(current, F.col("customer_id") == F.col("_current"), "left") \
        .select(F.col("customer_id").alias("account"), "person_id", F.col("_current").isNull().alias("orphaned"))
    credited = completed_lines(lines).join(accounts, F.col("customer_id") == F.col("account"))
    value = credited.groupBy("person_id").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("line_revenue_cents").alias("revenue"),
        F.sum(F.when(F.col("orphaned"), F.col("line_revenue_cents"))).alias("recovered"))
    held = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    return value.join(held, "person_id").select(
        "person_id", "accounts", "first_order_date", "last_order_date", "total_orders",
        cents_to_usd("revenue").alias("lifetime_revenue_usd"),
        cents_to_usd("recovered").alias("recovered_revenue_usd"))


def lifetime_value_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime value per person; stores the map from account to person as ``account_people``."""
    pipe = RetailPipeline.from_folder(spark, folder)
    people = overwrite_table(account_people(pipe.raw_customers), workspace(spark, folder, "account_people"))
    return value_by_person(pipe.revenue_lines, people, pipe.stg_customers)
