"""Customer lifetime value, cohort retention and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlake.functions.money import percentage
from cartlake.functions.text import is_valid_email, normalized
from cartlake.functions.times import month_start
from cartlake.operators.components import connected_components
from cartlake.operators.joins import skew_safe_join
from cartlake.operators.sequence import rank_descending
from cartlake.plans.gold.kpis import filter_sales
from cartlake.plans.silver.tables import Tables


def lifetime_value(tables: Tables) -> DataFrame:
    """Return order count, revenue and first and last order dates per customer, including non-buyers."""
    # The join to customers already drops orphaned orders, so orders_clean is sufficient.
    customer_sales = (
        filter_sales(tables.silver("orders_clean"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("total").alias("total_revenue"),
            F.min("order_date").alias("first_order_at"),
            F.max("order_date").alias("last_order_at"),
        )
    )
    customers = tables.silver("customers").select("user_id", "segment", "country")
    return customers.join(customer_sales, "user_id", "left").fillna({"order_count": 0})


def ranked_lifetime_value(tables: Tables) -> DataFrame:
    """Return :func:`lifetime_value` with each customer's global rank by revenue."""
    return rank_descending(lifetime_value(tables), "total_revenue", "revenue_rank")


def cohort_retention(tables: Tables) -> DataFrame:
    """Return monthly retention, order count and revenue for cohorts defined by first purchase month.

    Sales are pre-aggregated by customer and month, so each window partition has one row per month.
    """
    dated_sales = filter_sales(tables.silver("orders")).dropna(subset="order_date")
    monthly_sales = dated_sales.groupBy(
        "user_id", month_start("order_date").alias("month")
    ).agg(F.count("*").alias("orders"), F.sum("total").alias("revenue"))
    cohort_month = F.min("month").over(Window.partitionBy("user_id"))
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_metrics = (
        monthly_sales.withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("active_customers"),
            F.sum("orders").alias("order_count"),
            F.sum("revenue").cast("decimal(20,2)").alias("total_revenue"),
        )
    )
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_metrics.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        percentage(F.col("active_customers"), cohort_size)
        .cast("decimal(5,2)")
        .alias("retention_pct"),
        "order_count",
        "total_revenue",
    )


def identity_groups(tables: Tables) -> DataFrame:
    """Assign every account to a group of accounts transitively linked by shared contacts.

    A contact is a valid email or a phone number from any version of an account. Accounts are
    linked only to the minimum ``user_id`` for each contact, so a widely shared contact produces
    one edge per account rather than one per pair.
    """
    records = tables.bronze("customers").dropna(subset="user_id")
    email = normalized("email")
    cleaned = records.select(
        "user_id",
        F.when(is_valid_email(email), email).alias("email"),
        F.nullif("phone", F.lit("")).alias("phone"),
    )
    contacts = cleaned.unpivot(
        "user_id", ["email", "phone"], "kind", "contact"
    ).dropna()
    shared_contacts = (
        contacts.groupBy("kind", "contact")
        .agg(F.min("user_id").alias("a"), F.max("user_id").alias("greatest"))
        .filter("a != greatest")
    )
    edges = skew_safe_join(
        contacts.withColumnRenamed("user_id", "b"), shared_contacts, ["kind", "contact"]
    )
    components = connected_components(
        edges.filter("a != b").select("a", "b").distinct()
    )
    accounts = records.select("user_id").distinct()
    return accounts.join(
        components, accounts.user_id == components.node, "left"
    ).select(
        "user_id",
        F.coalesce("component", "user_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
