"""Gold reports over the silver tables.

Each report is a function ``(silver, score_bands, run_ts) -> DataFrame`` that
returns the report's rows unsorted; ``REPORT_ORDER`` holds the order a reader
of the report expects, applied when the stored report is read back.

Most reports count customers or their bills per some columns. They take these
figures from ``tally``, which groups the customers or, where many reports are built
together, adds up one stored summary that a single scan of the customers gave.

Plan notes: dimension tables (locations, devices, services, service groups)
are vocabularies far smaller than the customer fact, so adaptive execution
turns their joins into broadcast joins from runtime sizes. Reports over the
service bridge aggregate the bridge per group *before* joining group members,
which is exact because the bridge holds one row per customer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellflow.functions.dates import month_start
from cellflow.functions.numbers import percent, rounded_mean
from cellflow.functions.payments import is_failed_untrimmed, is_issue_status
from cellflow.operators.lookups import band_label
from cellflow.operators.quantiles import exact_median
from cellflow.plans.tables import Silver

GOLD_REPORTS = (
    "arpu_by_plan_type",
    "revenue_by_location",
    "highest_revenue_segment",
    "customer_distribution_by_location",
    "age_distribution_by_plan",
    "age_distribution_by_country_operator",
    "distribution_by_operator",
    "credit_score_segmentation",
    "popular_device_brands",
    "device_brand_preference_by_country_operator",
    "device_brand_preference_by_plan_type",
    "popular_services",
    "popular_service_combinations",
    "payment_issues_percentage",
    "customers_with_pending_payments",
    "credit_score_payments_correlation",
    "new_customers_over_time",
    "customer_acquisition_by_operator",
    "customer_status_distribution",
    "highest_revenue_service_combination",
    "mean_median_revenue_comparison",
)


def _asc(c: str) -> tuple[str, bool]:
    return (c, True)


def _desc(c: str) -> tuple[str, bool]:
    return (c, False)


def order_columns(spec: list[tuple[str, bool]]) -> list[Column]:
    """Sort columns: ascending puts NULL last, descending puts NULL first."""
    return [F.col(c).asc_nulls_last() if up else F.col(c).desc_nulls_first() for c, up in spec]


REPORT_ORDER: dict[str, list[tuple[str, bool]]] = {
    "arpu_by_plan_type": [_desc("arpu")],
    "revenue_by_location": [_desc("total_revenue")],
    "highest_revenue_segment": [_desc("total_revenue")],
    "customer_distribution_by_location": [_desc("customer_count")],
    "age_distribution_by_plan": [_asc("plan_type"), _desc("age")],
    "age_distribution_by_country_operator": [_asc("country"), _asc("operator"), _asc("age")],
    "distribution_by_operator": [_asc("customer_count")],
    "credit_score_segmentation": [_desc("customer_count")],
    "popular_device_brands": [_desc("device_count")],
    "device_brand_preference_by_country_operator": [_desc("device_count")],
    "device_brand_preference_by_plan_type": [_desc("device_count")],
    "popular_services": [_desc("total_customers")],
    "popular_service_combinations": [_desc("total_customers")],
    "payment_issues_percentage": [],
    "customers_with_pending_payments": [],
    "credit_score_payments_correlation": [_desc("avg_failure_rate")],
    "new_customers_over_time": [_asc("month")],
    "customer_acquisition_by_operator": [_asc("month"), _asc("operator")],
    "customer_status_distribution": [_desc("count")],
    "highest_revenue_service_combination": [_desc("total_revenue")],
    "mean_median_revenue_comparison": [_asc("plan_type"), _asc("operator")],
}


def exact_mean(c: str) -> Column:
    """Mean as the exact sum divided by the count, in double precision (NULL without values)."""
    return (F.sum(c).cast("double") / F.count(c)).alias(c)


def _stamp(df: DataFrame, run_ts: datetime) -> DataFrame:
    return df.withColumn("report_generated_at", F.lit(run_ts))


# The columns by which the stored summary counts customers. A report can use a set that has more columns.
SUMMARY_SETS = (
    ("status",),
    ("credit_score",),
    ("country", "city"),
    ("age", "plan_type"),
    ("month", "operator"),
    ("device_brand", "plan_type"),
    ("age", "country", "operator"),
    ("device_brand", "country", "operator"),
)
PLACE, DEVICE = {"country", "city"}, {"device_brand"}
FIGURES = ("customers", "billed", "revenue")


def _described(s: Silver, keys: set[str], how: str = "inner") -> DataFrame:
    """Customers with the columns that ``keys`` name; an inner join leaves out those without a known place or device."""
    rows = s.customers.withColumns({"status": F.lower("status"), "month": month_start(F.col("registration_date"))})
    if keys & PLACE:
        rows = rows.join(s.locations.select("location_id", "city", "country", F.lit(True).alias("has_place")), "location_id", how)
    if keys & DEVICE:
        rows = rows.join(s.devices.select("device_id", "device_brand", F.lit(True).alias("has_device")), "device_id", how)
    return rows


def _known(keys: set[str]) -> list[str]:
    """The marks that customers counted by ``keys`` must have."""
    return ["has_place"] * bool(keys & PLACE) + ["has_device"] * bool(keys & DEVICE)


def _figures() -> list[Column]:
    bill = F.col("monthly_bill_usd")
    return [c.alias(n) for c, n in zip((F.count(F.lit(1)), F.count(bill), F.sum(bill)), FIGURES)]


def customer_summary(s: Silver) -> DataFrame:
    """Customers, customers with a bill and exact revenue for each of ``SUMMARY_SETS``, from one scan.

    ``keys`` names the set of a row, such as ``age,plan_type``; columns of other sets are NULL.
    Its size depends on how many places, brands and ages there are, not on the customers.
    """
    columns = list(dict.fromkeys(c for keys in SUMMARY_SETS for c in keys)) + ["has_place", "has_device"]
    sets = {",".join(keys): [*keys, *_known(set(keys))] for keys in SUMMARY_SETS}
    left_out = {name: int("".join("01"[c not in used] for c in columns), 2) for name, used in sets.items()}
    grouped = _described(s, PLACE | DEVICE, "left").groupingSets([[F.col(c) for c in used] for used in sets.values()], *columns)
    name = F.coalesce(*(F.when(F.col("_set") == number, F.lit(name)) for name, number in left_out.items()))
    return grouped.agg(F.grouping_id().alias("_set"), *_figures()).withColumn("keys", name).drop("_set")


def tally(s: Silver, *keys: str) -> DataFrame:
    """Customers, customers with a bill and exact revenue (NULL without bills) per ``keys``.

    Customers without a known place or device are left out where ``keys`` ask for one.
    """
    if s.summary is None:
        return _described(s, set(keys)).groupBy(*keys).agg(*_figures())
    used = next(own for own in SUMMARY_SETS if set(keys) <= set(own) and _known(set(own)) == _known(set(keys)))
    rows = s.summary.where(F.col("keys") == ",".join(used))
    for mark in _known(set(keys)):
        rows = rows.where(mark)
    return rows.groupBy(*keys).agg(*(F.sum(c).cast(s.summary.schema[c].dataType).alias(c) for c in FIGURES))


def _mean_bill(revenue: Column, billed: Column) -> Column:
    """The exact sum divided by the count, in double precision."""
    return revenue.cast("double") / billed


def _counted(s: Silver, name: str, *keys: str) -> DataFrame:
    return tally(s, *keys).select(*keys, F.col("customers").alias(name))


def arpu_by_plan_type(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    """Mean monthly bill per plan type over customers with a bill."""
    billed = tally(s, "plan_type").where("billed > 0")
    return _stamp(billed.select("plan_type", _mean_bill(F.col("revenue"), F.col("billed")).alias("arpu")), run_ts)


def revenue_by_location(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    """Exact sum of bills per (country, city)."""
    billed = tally(s, "country", "city").where("billed > 0")
    return _stamp(billed.select("country", "city", F.col("revenue").alias("total_revenue")), run_ts)


def highest_revenue_segment(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    """Count, exact total and mean bill per age band, for customers with age and bill."""
    ages = tally(s, "age").where("age is not null and billed > 0")
    banded = ages.withColumn("age_segment", band_label(F.col("age"), bands, "age_segment"))
    out = banded.groupBy("age_segment").agg(
        F.sum("billed").alias("customer_count"),
        F.sum("revenue").cast(ages.schema["revenue"].dataType).alias("total_revenue"),
        _mean_bill(F.sum("revenue"), F.sum("billed")).alias("avg_revenue_per_user"),
    )
    return _stamp(out, run_ts)


def customer_distribution_by_location(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    return _stamp(_counted(s, "customer_count", "country", "city"), run_ts)


def age_distribution_by_plan(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    return _stamp(_counted(s, "customer_count", "age", "plan_type"), run_ts)


def age_distribution_by_country_operator(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    return _stamp(_counted(s, "customer_count", "age", "country", "operator"), run_ts)


def distribution_by_operator(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    return _stamp(_counted(s, "customer_count", "operator"), run_ts)


def credit_score_segmentation(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    """Customers per credit band; scores of 850 or more and unknown scores share the last band."""
    banded = tally(s, "credit_score").withColumn("credit_segment", band_label(F.col("credit_score"), bands, "credit_segment"))
    return _stamp(banded.groupBy("credit_segment").agg(F.sum("customers").alias("customer_count")), run_ts)


def popular_device_brands(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    return _stamp(_counted(s, "device_count", "device_brand"), run_ts)


def device_brand_preference_by_country_operator(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    return _stamp(_counted(s, "device_count", "device_brand", "country", "operator"), run_ts)


def device_brand_preference_by_plan_type(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    return _stamp(_counted(s, "device_count", "device_brand", "plan_type"), run_ts)


def customers_per_group(s: Silver) -> DataFrame:
    """(service_group_id, n_customers): the bridge holds one row per customer, so a count is distinct."""
    return s.customer_map.groupBy("service_group_id").agg(F.count(F.lit(1)).alias("n_customers"))


def group_labels(s: Silver) -> DataFrame:
    """(service_group_id, service_combination): member names in code-point order joined by ', '."""
    return s.service_groups.groupBy("service_group_id").agg(
        F.array_join(F.sort_array(F.collect_set("service")), ", ").alias("service_combination")
    )


def popular_services(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    """Distinct customers per service, reached through their group's members."""
    members = s.service_groups.select("service_group_id", "service")
    out = (
        customers_per_group(s)
        .join(members, "service_group_id")
        .groupBy("service")
        .agg(F.sum("n_customers").cast("bigint").alias("total_customers"))
    )
    return _stamp(out, run_ts)


def popular_service_combinations(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    out = customers_per_group(s).join(group_labels(s), "service_group_id").select(
        "service_group_id", "service_combination", F.col("n_customers").alias("total_customers")
    )
    return _stamp(out, run_ts)


def payment_issues_percentage(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    """One row: customers, customers with a non-successful payment, and their share."""
    total = s.customers.select(F.count_distinct("customer_id")).scalar()
    issues = s.payments.where(is_issue_status(F.col("status"))).select(F.count_distinct("customer_id")).scalar()
    one_row = s.customers.sparkSession.range(1)
    out = one_row.select(
        total.alias("total_customers"),
        issues.alias("customers_with_issues"),
        F.when(total > 0, F.lit(100.0) * issues / total).alias("percentage_with_issues"),
    )
    return _stamp(out, run_ts)


def customers_with_pending_payments(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    pending = s.payments.where(F.lower(F.trim(F.col("status"))) == "pending").select("customer_id").distinct()
    return _stamp(pending, run_ts)


def customer_failure_rates(s: Silver) -> DataFrame:
    """(customer_id, credit_score, failure_rate) for customers with a score and a payment.

    failure_rate = round(100 * failed / total, 2) in exact decimal arithmetic,
    where failed means the lower-cased, untrimmed status is not a success.
    """
    per_customer = s.payments.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_failed_untrimmed(F.col("status"))).alias("failed"),
    )
    scored = s.customers.where(F.col("credit_score").isNotNull()).select("customer_id", "credit_score")
    return per_customer.join(scored, "customer_id").select(
        "customer_id", "credit_score", percent(F.col("failed"), F.col("total")).alias("failure_rate")
    )


def credit_score_payments_correlation(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    """Unweighted mean failure rate per credit band (no coefficient is computed)."""
    rates = customer_failure_rates(s)
    banded = rates.withColumn("credit_segment", band_label(F.col("credit_score"), bands, "failure_segment"))
    out = banded.groupBy("credit_segment").agg(
        exact_mean("failure_rate").alias("avg_failure_rate"),
        F.count(F.lit(1)).alias("customer_count"),
    )
    return _stamp(out, run_ts)


def new_customers_over_time(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    return _stamp(_counted(s, "new_customers", "month").where("month is not null"), run_ts)


def customer_acquisition_by_operator(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    return _stamp(_counted(s, "new_customers", "month", "operator").where("month is not null"), run_ts)


def customer_status_distribution(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    """Count and share (2 places, from the exact quotient) of customers per lower-cased status."""
    counted = _counted(s, "count", "status")
    return _stamp(counted.withColumn("percentage", percent(F.col("count"), counted.select(F.sum("count")).scalar())), run_ts)


def highest_revenue_service_combination(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    """Customers, total and mean bill per service group, labelled after aggregating."""
    billed = s.customer_map.select("customer_id", "service_group_id").join(
        s.customers.where(F.col("monthly_bill_usd").isNotNull()).select("customer_id", "monthly_bill_usd"),
        "customer_id",
    )
    agg = billed.groupBy("service_group_id").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.round(F.sum("monthly_bill_usd"), 2).cast("decimal(38,2)").alias("total_revenue"),
        rounded_mean(F.col("monthly_bill_usd")).alias("avg_revenue_per_user"),
    )
    return agg.join(group_labels(s), "service_group_id", "left").select(
        "service_group_id", "service_combination", "customer_count", "total_revenue", "avg_revenue_per_user"
    )


def mean_median_revenue_comparison(s: Silver, bands: DataFrame, run_ts: datetime) -> DataFrame:
    """Mean and exact median bill per (plan, carrier), with all the group's customers counted.

    The median is computed without gathering a group's bills in one task (see
    ``operators.quantiles``), since one plan and carrier can hold a large share
    of all customers.
    """
    keys = ["plan_type", "operator"]
    means = s.customers.groupBy(*keys).agg(
        exact_mean("monthly_bill_usd").alias("mean_revenue"), F.count(F.lit(1)).alias("user_count")
    )
    medians = exact_median(s.customers, keys, "monthly_bill_usd", "median_revenue")
    joined = means.join(
        medians.withColumnsRenamed({"plan_type": "_p", "operator": "_o"}),
        means["plan_type"].eqNullSafe(F.col("_p")) & means["operator"].eqNullSafe(F.col("_o")),
    )
    out = joined.select("plan_type", "operator", "mean_revenue", "median_revenue", "user_count")
    return _stamp(out, run_ts)


BUILDERS = {name: globals()[name] for name in GOLD_REPORTS}
