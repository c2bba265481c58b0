"""Further analyses over the silver tables: payment behaviour, service
holdings, carrier shares, customer growth and a wide per-customer profile."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellflow.functions.dates import month_start
from cellflow.functions.numbers import percent
from cellflow.functions.payments import is_issue_status, is_ok_status
from cellflow.operators.lookups import band_label
from cellflow.plans.gold import customer_failure_rates, group_labels
from cellflow.plans.tables import Silver


def customer_payment_summary(s: Silver) -> DataFrame:
    """Per customer: entries by outcome, exact total amount, first and last payment date."""
    status = F.col("status")
    return s.payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_if(is_ok_status(status)).alias("n_ok"),
        F.count_if(F.lower(F.trim(status)) == "pending").alias("n_pending"),
        F.count_if(status.isNull()).alias("n_null_status"),
        F.sum("amount").alias("total_amount"),
        F.min("date").alias("first_payment"),
        F.max("date").alias("last_payment"),
    )


def payment_outcome(status: Column) -> Column:
    return F.when(status.isNull(), F.lit("unknown")).when(is_ok_status(status), F.lit("ok")).otherwise(F.lit("issue"))


def monthly_payment_totals(s: Silver) -> DataFrame:
    """Entries and exact amount per payment month and outcome."""
    dated = s.payments.where(F.col("date").isNotNull())
    return dated.groupBy(month_start(F.col("date")).alias("month"), payment_outcome(F.col("status")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("n_payments"), F.sum("amount").alias("total_amount")
    )


def _group_totals(s: Silver) -> DataFrame:
    """(service_group_id, n_customers, revenue) from the bridge joined to the customer bills."""
    bills = s.customers.select("customer_id", "monthly_bill_usd")
    return (
        s.customer_map.select("customer_id", "service_group_id")
        .join(bills, "customer_id", "left")
        .groupBy("service_group_id")
        .agg(F.count(F.lit(1)).alias("n_customers"), F.sum("monthly_bill_usd").alias("revenue"))
    )


def revenue_by_service(s: Silver) -> DataFrame:
    """Holders and exact total bill per service; a customer's bill counts once per service held.

    Aggregated per group first (the bridge has one row per customer), then
    spread over each group's members, so no customer row is multiplied.
    """
    members = s.service_groups.select("service_group_id", "service")
    return (
        _group_totals(s)
        .join(members, "service_group_id")
        .groupBy("service")
        .agg(
            F.sum("n_customers").cast("bigint").alias("n_customers"),
            F.sum("revenue").cast("decimal(28,6)").alias("total_revenue"),
        )
    )


def service_pair_cooccurrence(s: Silver) -> DataFrame:
    """Customers holding each unordered pair of services together.

    Pairs are formed per distinct service set (a set has at most as many
    members as there are services), then weighted by the set's customers.
    """
    counts = s.customer_map.groupBy("service_group_id").agg(F.count(F.lit(1)).alias("n"))
    a = s.service_groups.select("service_group_id", F.col("service_id").alias("id_a"), F.col("service").alias("service_a"))
    b = s.service_groups.select("service_group_id", F.col("service_id").alias("id_b"), F.col("service").alias("service_b"))
    pairs = a.join(b, "service_group_id").where(F.col("id_a") < F.col("id_b"))
    return (
        pairs.join(counts, "service_group_id")
        .groupBy("service_a", "service_b")
        .agg(F.sum("n").cast("bigint").alias("n_customers"))
    )


def frequent_service_sets(s: Silver, min_support: float = 0.05) -> DataFrame:
    """Service-id sets contained in the groups of at least ``min_support`` of mapped customers.

    Level-wise (Apriori): a set can only be frequent if the set without its
    largest member is, so level k extends each frequent (k-1)-set contained in
    a group by a larger member of that group (an equi-join on the group), then
    keeps the extensions whose weighted support reaches the threshold. Work is
    bounded by the frequent sets themselves, not by all subsets of a group.
    Groups are weighted by their customers; the bridge has one row per customer.
    """
    n_total = s.customer_map.select(F.count(F.lit(1))).scalar()
    threshold = F.lit(min_support) * n_total
    counts = s.customer_map.groupBy("service_group_id").agg(F.count(F.lit(1)).alias("n"))
    members = s.service_groups.select("service_group_id", F.col("service_id").alias("item")).join(counts, "service_group_id")
    # Level 1: frequent single services, and per group the frequent sets it contains.
    contained = members.select("service_group_id", "n", F.array("item").alias("itemset"), F.col("item").alias("last"))
    level = contained.groupBy("itemset").agg(F.sum("n").alias("n_customers")).where(F.col("n_customers") >= threshold)
    # Each level is checkpointed to the shared folder, so a level never recomputes the ones before it.
    level = level.checkpoint()
    found = [level]
    max_level = s.service_groups.groupBy("service_group_id").count().agg(F.max("count")).first()[0] or 0
    for _ in range(1, max_level):
        contained = contained.join(level.select("itemset"), "itemset", "left_semi")
        extended = (
            contained.alias("c")
            .join(members.select("service_group_id", "item").alias("m"), "service_group_id")
            .where(F.col("m.item") > F.col("c.last"))
            .select(
                "service_group_id", "n",
                F.concat(F.col("c.itemset"), F.array(F.col("m.item"))).alias("itemset"),
                F.col("m.item").alias("last"),
            )
        )
        level = extended.groupBy("itemset").agg(F.sum("n").alias("n_customers")).where(F.col("n_customers") >= threshold)
        level = level.checkpoint()
        if level.limit(1).count() == 0:
            break
        contained = extended.checkpoint()
        found.append(level)
    frequent = found[0]
    for lv in found[1:]:
        frequent = frequent.unionByName(lv)
    return frequent.select(
        F.array_join(F.col("itemset").cast("array<string>"), ",").alias("service_ids_str"),
        F.col("n_customers").cast("bigint").alias("n_customers"),
        (F.col("n_customers") / n_total).cast("double").alias("support"),
    )


def operator_share_by_country(s: Silver) -> DataFrame:
    """Each carrier's share of a country's located customers, 2 places from the exact quotient."""
    located = s.customers.join(s.locations.select("location_id", "country"), "location_id")
    counts = located.groupBy("country", "operator").agg(F.count(F.lit(1)).alias("customer_count"))
    country_total = F.sum("customer_count").over(Window.partitionBy("country"))
    return counts.withColumn("share_pct", percent(F.col("customer_count"), country_total))


def credit_score_failure_pearson(s: Silver) -> DataFrame:
    """Pearson correlation of credit score and failure rate over customers with both."""
    rates = customer_failure_rates(s).select(
        F.col("credit_score").cast("double").alias("x"), F.col("failure_rate").cast("double").alias("y")
    )
    agg = rates.agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.corr("x", "y").alias("r"),
        F.var_pop("x").alias("vx"),
        F.var_pop("y").alias("vy"),
    )
    defined = (F.col("n_customers") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return agg.select("n_customers", F.when(defined, F.col("r")).alias("pearson_r"))


def cumulative_customer_growth(new_per_month: DataFrame) -> DataFrame:
    """Monthly new customers with the running total to date (one row per month present)."""
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return new_per_month.select(
        "month", "new_customers", F.sum("new_customers").over(running).cast("bigint").alias("cumulative_customers")
    )


def customer_profile_wide(s: Silver, sessions: DataFrame) -> DataFrame:
    """One row per customer with location, device, services, payment and engagement summaries.

    Payments and sessions are aggregated per customer before the joins, so a
    very active customer contributes one row to each join.
    """
    pay = s.payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_if(is_issue_status(F.col("status"))).alias("n_issue_payments"),
    )
    eng = (
        sessions.where(F.col("customer_id").isNotNull())
        .dropDuplicates(["session_id"])
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_sessions"), F.sum("watch_time_minutes").alias("total_watch_minutes"))
    )
    out = (
        s.customers.select("customer_id", "plan_type", "operator", "monthly_bill_usd", "location_id", "device_id")
        .join(s.locations.select("location_id", "country", "city"), "location_id", "left")
        .join(s.devices.select("device_id", "device_brand", "device_model"), "device_id", "left")
        .join(s.customer_map.select("customer_id", "service_ids_str"), "customer_id", "left")
        .join(pay, "customer_id", "left")
        .join(eng, "customer_id", "left")
    )
    return out.select(
        "customer_id", "plan_type", "operator", "monthly_bill_usd", "country", "city", "device_brand", "device_model",
        "service_ids_str",
        F.coalesce("n_payments", F.lit(0)).cast("bigint").alias("n_payments"),
        F.coalesce("n_issue_payments", F.lit(0)).cast("bigint").alias("n_issue_payments"),
        F.coalesce("n_sessions", F.lit(0)).cast("bigint").alias("n_sessions"),
        "total_watch_minutes",
    )


CHURNED_STATUSES = ("inactive", "suspended")
KNOWN_STATUSES = ("active", "inactive", "suspended")


def revenue_at_risk(customers: DataFrame, churn_scores: DataFrame) -> DataFrame:
    """Per (plan, carrier): customers, billing, expected churned customers and billing weighted by churn probability."""
    scored = customers.select("customer_id", "plan_type", "operator", F.col("monthly_bill_usd").cast("double").alias("bill")).join(
        churn_scores.select("customer_id", "churn_probability"), "customer_id"
    )
    return scored.groupBy("plan_type", "operator").agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.sum("bill").alias("total_bill"),
        F.sum("churn_probability").alias("expected_churned_customers"),
        F.sum(F.col("bill") * F.col("churn_probability")).alias("revenue_at_risk"),
    )


def service_bundle_churn_rate(s: Silver) -> DataFrame:
    """Per service combination: customers, customers with a known status, churned ones and the churn rate.

    Counts are taken per group on the bridge joined to the customer status, then labelled.
    """
    status = F.lower(F.col("status"))
    per_group = (
        s.customer_map.select("customer_id", "service_group_id")
        .join(s.customers.select("customer_id", "status"), "customer_id")
        .groupBy("service_group_id")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.count_if(status.isin(*KNOWN_STATUSES)).alias("n_with_status"),
            F.count_if(status.isin(*CHURNED_STATUSES)).alias("n_churned"),
        )
    )
    return per_group.join(group_labels(s), "service_group_id").select(
        "service_group_id",
        "service_combination",
        "n_customers",
        "n_with_status",
        "n_churned",
        F.when(F.col("n_with_status") > 0, F.col("n_churned") / F.col("n_with_status")).alias("churn_rate"),
    )


RECOVERY_FAILURES = ("failed", "declined")


def payment_recovery(payments: DataFrame) -> DataFrame:
    """Per customer with a failed or declined dated payment: failures, recovered failures and days to recover.

    A failure is recovered by the customer's first successful payment dated
    after it. The window is per customer over their own history, so its size
    is bounded by one customer's payments.
    """
    status = F.lower(F.trim(F.col("status")))
    dated = payments.where(F.col("date").isNotNull()).select(
        "customer_id", "date", F.unix_date("date").alias("day"), status.isin(*RECOVERY_FAILURES).alias("failed"), status.isin("paid", "completed", "success").alias("ok")
    )
    later = Window.partitionBy("customer_id").orderBy("day").rangeBetween(1, Window.unboundedFollowing)
    with_next = dated.withColumn(
        "next_ok", F.min(F.when(F.col("ok"), F.col("date"))).over(later)
    ).where(F.col("failed"))
    days = F.datediff(F.col("next_ok"), F.col("date"))
    return with_next.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_failures"),
        F.count("next_ok").alias("n_recovered"),
        F.avg(days).alias("avg_days_to_recover"),
        F.max(days).alias("max_days_to_recover"),
    )


def churn_by_registration_cohort(s: Silver) -> DataFrame:
    """Per registration month: customers, those with a known status, churned ones and the churn rate."""
    status = F.lower(F.col("status"))
    registered = s.customers.where(F.col("registration_date").isNotNull())
    counts = registered.groupBy(month_start(F.col("registration_date")).alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("n_customers"),
        F.count_if(status.isin(*KNOWN_STATUSES)).alias("n_with_status"),
        F.count_if(status.isin(*CHURNED_STATUSES)).alias("n_churned"),
    )
    return counts.withColumn(
        "churn_rate", F.when(F.col("n_with_status") > 0, F.col("n_churned") / F.col("n_with_status"))
    )


def arpu_by_city_and_plan(s: Silver) -> DataFrame:
    """Mean monthly bill and billed customers per (country, city, plan type) of located customers."""
    billed = s.customers.where(F.col("monthly_bill_usd").isNotNull()).join(
        s.locations.select("location_id", "country", "city"), "location_id"
    )
    return billed.groupBy("country", "city", "plan_type").agg(
        F.count(F.lit(1)).alias("n_customers"),
        (F.sum("monthly_bill_usd").cast("double") / F.count("monthly_bill_usd")).alias("arpu"),
    )


def device_model_popularity_by_plan(s: Silver) -> DataFrame:
    """Customers per (plan type, device brand, device model), and each model's share within its plan."""
    with_device = s.customers.join(s.devices.select("device_id", "device_brand", "device_model"), "device_id")
    counts = with_device.groupBy("plan_type", "device_brand", "device_model").agg(F.count(F.lit(1)).alias("n_customers"))
    plan_total = F.sum("n_customers").over(Window.partitionBy("plan_type"))
    return counts.withColumn("share_pct", percent(F.col("n_customers"), plan_total))


def churn_drivers_by_operator(s: Silver, bands: DataFrame) -> DataFrame:
    """Per (carrier, credit band): customers, churned ones and the churn rate in percent."""
    counts = s.customers.groupBy("operator", band_label(F.col("credit_score"), bands, "credit_segment").alias("credit_segment")).agg(
        F.count(F.lit(1)).alias("customer_count"), F.count_if(F.col("status").isin(*CHURNED_STATUSES)).alias("churned_count")
    )
    return counts.withColumn("churn_rate", percent(F.col("churned_count"), F.col("customer_count")))


def payment_arrears(payments: DataFrame, as_of: date) -> DataFrame:
    """Customers with unsettled payments: their number, the oldest date and the amounts due by age in days.

    A failed payment is settled by a successful one of the same customer on the same or a later date.
    """
    ok, amount = is_ok_status(F.col("status")), F.coalesce("amount", F.lit(0).cast("decimal(18,6)"))
    last_ok = F.max(F.when(ok, F.col("date"))).over(Window.partitionBy("customer_id"))
    dated = payments.where("date is not null and status is not null").withColumn("last_ok", last_ok)
    due = dated.where(~ok & (F.col("last_ok").isNull() | (F.col("last_ok") < F.col("date"))))
    age = F.datediff(F.lit(as_of), F.col("date"))

    def total(where: Column) -> Column:
        return F.sum(F.when(where, amount).otherwise(F.lit(0).cast("decimal(18,6)")))

    return due.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_unsettled"),
        F.min("date").alias("oldest_date"),
        total(age <= 30).alias("due_30"),
        total(age.between(31, 60)).alias("due_60"),
        total(age.between(61, 90)).alias("due_90"),
        total(age > 90).alias("due_older"),
        F.sum(amount).alias("due_total"),
    )
