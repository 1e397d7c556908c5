"""Geographic risk reports: per borrower city, state, region and city tier.

A loan's place is its borrower's home city (the borrower's latest row). Loans
are first reduced to measures per borrower (partial aggregation absorbs
borrowers with many loans), joined to borrowers and the broadcast city table,
and summed again per place. City namesakes merge because places group by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.exact import in_crores, in_lakhs, pct
from loanscope.functions.labels import city_tier_exact, city_tier_rounded
from loanscope.operators.book import disbursed
from loanscope.operators.joins import sized_broadcast
from loanscope.operators.measures import loan_measures, sum_measures


def cities_with_states(dim_city: DataFrame, dim_state: DataFrame) -> DataFrame:
    """Cities joined to their state rows (inner): state name and region attached."""
    return dim_city.join(sized_broadcast(dim_state.select("state_id", "state_name", "region")), "state_id")


def borrower_city_measures(book: DataFrame, borrowers: DataFrame, places: DataFrame) -> DataFrame:
    """Disbursed measures per borrower with the borrower's place columns.

    ``places`` is a city table keyed by city_id (``dim_city`` or the geography
    dimension with state and region). Loans of unknown borrowers, and borrowers
    in unknown cities, drop.
    """
    per_borrower = loan_measures(disbursed(book), "customer_id")
    homes = borrowers.select("customer_id", "city_id")
    return per_borrower.join(homes, "customer_id").join(sized_broadcast(places), "city_id")


def city_volume(measures: DataFrame) -> DataFrame:
    """Borrowers and loans per city name.

    Each borrower sits in one city and each non-null loan id is one book row,
    so the distinct counts are a count of borrower rows and a sum of loans.
    """
    return measures.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("number_of_customers"),
        F.sum("loans").cast("bigint").alias("number_of_loans"),
    )


def approx_distinct_borrowers_per_city(book: DataFrame, borrowers: DataFrame, cities: DataFrame) -> DataFrame:
    """HyperLogLog estimates of distinct borrowers and loans per city name (5% error)."""
    rows = (
        disbursed(book)
        .select("loan_id", "customer_id")
        .join(borrowers.select("customer_id", "city_id"), "customer_id")
        .join(sized_broadcast(cities.select("city_id", "city_name")), "city_id")
    )
    return rows.groupBy("city_name").agg(
        F.approx_count_distinct("customer_id", 0.01).alias("approx_customers"),
        F.approx_count_distinct("loan_id", 0.01).alias("approx_loans"),
    )


def _by_city(measures: DataFrame) -> DataFrame:
    return sum_measures(measures, "city_name")


def city_default_rates(measures: DataFrame, min_loans: int = 100) -> DataFrame:
    """Default rate per city name with at least ``min_loans`` disbursed loans."""
    m = _by_city(measures).where(F.col("loans") >= min_loans)
    return m.select(
        "city_name",
        F.col("loans").alias("total_loan"),
        F.col("defaulted").alias("defaulted_loans"),
        pct(F.col("defaulted"), F.col("loans")).alias("default_rate_percentage"),
    ).orderBy(F.col("default_rate_percentage").desc_nulls_last(), F.col("city_name").asc_nulls_last())


def city_exposure(measures: DataFrame) -> DataFrame:
    """Disbursed and defaulted value in crores per city name."""
    m = _by_city(measures)
    return m.select(
        "city_name",
        in_crores(F.col("amount")).alias("total_portfolio_crores"),
        in_crores(F.col("loss")).alias("total_defaulted_crores"),
    ).orderBy(F.col("total_defaulted_crores").desc_nulls_last(), F.col("city_name").asc_nulls_last())


def city_risk_tiers(measures: DataFrame) -> DataFrame:
    """Default rate and a risk tier from the exact (unrounded) rate per city name."""
    m = _by_city(measures)
    return m.select(
        "city_name",
        pct(F.col("defaulted"), F.col("loans")).alias("default_rate_pct"),
        city_tier_exact(F.col("defaulted"), F.col("loans")).alias("risk_tier"),
    ).orderBy(F.col("default_rate_pct").desc_nulls_last(), F.col("city_name").asc_nulls_last())


def city_risk_dashboard(measures: DataFrame) -> DataFrame:
    """Volume, rate, book and losses per city name, classed from the rounded rate."""
    m = _by_city(measures).select(
        "city_name",
        F.col("loans").alias("loan_volume"),
        pct(F.col("defaulted"), F.col("loans")).alias("default_rate"),
        in_crores(F.col("amount")).alias("portfolio_cr"),
        in_crores(F.col("loss")).alias("losses_cr"),
    )
    return m.withColumn("risk_class", city_tier_rounded(F.col("default_rate"))).orderBy(
        F.col("losses_cr").desc_nulls_last(), F.col("city_name").asc_nulls_last()
    )


def top3_cities_to_halt(measures: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` dashboard cities with the largest losses, ranked 1..k."""
    dash = city_risk_dashboard(measures)
    top = dash.orderBy(F.col("losses_cr").desc_nulls_last(), F.col("city_name").asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col("losses_cr").desc_nulls_last(), F.col("city_name").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *dash.columns).orderBy("rank")


def _place_summary(measures: DataFrame, *keys: str) -> DataFrame:
    m = sum_measures(measures, *keys)
    return m.select(
        *keys,
        F.col("loans").alias("total_loans"),
        pct(F.col("defaulted"), F.col("loans")).alias("default_rate_pct"),
        in_crores(F.col("amount")).alias("portfolio_crores"),
        in_crores(F.col("loss")).alias("losses_crores"),
    )


def state_risk_summary(state_measures: DataFrame) -> DataFrame:
    """Per borrower state: loans, default rate, book and losses.

    ``state_measures`` comes from ``borrower_city_measures`` over cities joined
    to their states (``cities_with_states``), so cities without a state drop.
    """
    return _place_summary(state_measures, "state_id", "state_name", "region").orderBy("state_id")


def region_risk_summary(state_measures: DataFrame) -> DataFrame:
    """Per region: loans, default rate, book and losses."""
    return _place_summary(state_measures, "region").orderBy(F.col("region").asc_nulls_last())


def city_tier_risk_summary(measures: DataFrame) -> DataFrame:
    """Per city tier (null a group): loans, default rate, book and losses."""
    return _place_summary(measures, "tier_classification").orderBy(
        F.col("tier_classification").asc_nulls_last()
    )


def geography_risk_rollup(state_measures: DataFrame) -> DataFrame:
    """Loans and defaults per region, state and city with subtotals and a grand total.

    Rows are summed per city first, so that ``ROLLUP`` over (region, state_name,
    city_name) repeats cities and not borrowers; the level comes from
    which keys are rolled up, so a null value in the data is never mistaken for
    a subtotal.
    """
    cities = state_measures.groupBy("region", "state_name", "city_name").agg(
        F.sum("loans").alias("loans"), F.sum("defaulted").alias("defaulted")
    )
    r = cities.rollup("region", "state_name", "city_name").agg(
        F.sum("loans").cast("bigint").alias("total_loans"),
        F.sum("defaulted").cast("bigint").alias("defaulted_loans"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "city")
        .when(F.col("_gid") == 1, "state")
        .when(F.col("_gid") == 3, "region")
        .otherwise("total")
    )
    return r.select(
        level.alias("level"),
        "region",
        "state_name",
        "city_name",
        "total_loans",
        "defaulted_loans",
        pct(F.col("defaulted_loans"), F.col("total_loans")).alias("default_rate_pct"),
    ).orderBy(
        F.col("region").asc_nulls_first(),
        F.col("state_name").asc_nulls_first(),
        F.col("city_name").asc_nulls_first(),
        "level",
    )


def top_borrowers_per_city(
    book: DataFrame, borrowers: DataFrame, cities: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` borrowers with the most disbursed money in each city name.

    Ranking uses a window with a ``rank <= k`` filter, which Spark plans with a
    partial group limit before the shuffle: each map task forwards at most k
    rows per city, so a city holding a large share of borrowers stays cheap.
    """
    per_borrower = (
        disbursed(book)
        .where(F.col("loan_amount").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("loan_amount").cast("decimal(28,2)").alias("disbursed"))
    )
    named = per_borrower.join(borrowers.select("customer_id", "full_name", "city_id"), "customer_id").join(
        sized_broadcast(cities.select("city_id", "city_name")), "city_id"
    )
    w = Window.partitionBy("city_name").orderBy(F.col("disbursed").desc(), F.col("customer_id").asc())
    ranked = named.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(
        "city_name",
        F.col("rank").cast("int"),
        "customer_id",
        "full_name",
        in_lakhs(F.col("disbursed")).alias("disbursed_lakhs"),
    ).orderBy(F.col("city_name").asc_nulls_last(), "rank")
