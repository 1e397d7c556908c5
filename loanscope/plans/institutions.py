"""Partner institution risk reports.

One partner holds about a tenth of all loans. Loans are therefore reduced to
measures per institution_id first (map-side partial aggregation turns the hot
partner into one row per map task) and only those rows are joined to the
distinct partner rows and summed again per name. A loan matches once per
distinct partner row of its id, exactly as a join of every loan row would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.exact import in_crores, in_lakhs, mean_in_lakhs, pct
from loanscope.functions.labels import final_status_rounded, partner_status_exact
from loanscope.operators.book import disbursed
from loanscope.operators.joins import sized_broadcast
from loanscope.operators.measures import loan_measures, sum_measures, with_grand_totals



def _name():
    return F.col("institution_name")


def partner_measures(book: DataFrame, partners: DataFrame) -> DataFrame:
    """Disbursed measures per institution name (as stored, null a group)."""
    per_id = loan_measures(disbursed(book), "institution_id")
    return sum_measures(per_id.join(partners, "institution_id"), "institution_name")


def institution_volume(measures: DataFrame) -> DataFrame:
    """Loans, funding in crores and mean ticket in lakhs per partner name."""
    return measures.select(
        "institution_name",
        F.col("loans").alias("total_loan_volume"),
        in_crores(F.col("amount")).alias("total_funding_crores"),
        mean_in_lakhs(F.col("amount"), F.col("amounts")).alias("avg_ticket_size_lakhs"),
    ).orderBy(F.col("total_funding_crores").desc_nulls_last(), _name().asc_nulls_last())


def institution_default_rates(measures: DataFrame, min_loans: int = 50) -> DataFrame:
    """Default rate and mean loan in lakhs per name with at least ``min_loans`` loans."""
    return (
        measures.where(F.col("loans") >= min_loans)
        .select(
            "institution_name",
            F.col("loans").alias("total_student_loans"),
            pct(F.col("defaulted"), F.col("loans")).alias("default_rate_pct"),
            mean_in_lakhs(F.col("amount"), F.col("amounts")).alias("avg_student_debt_lakhs"),
        )
        .orderBy(F.col("default_rate_pct").desc_nulls_last(), _name().asc_nulls_last())
    )


def institution_loss_contribution(measures: DataFrame) -> DataFrame:
    """Funding, defaulted value and share of all defaulted value per partner name.

    The per-name rows are pinned once and the denominator is a scalar subquery
    over them, so names are never gathered into one partition. A book without
    losses gives null shares.
    """
    m = with_grand_totals(measures, _total_loss="loss")
    return m.select(
        "institution_name",
        in_crores(F.col("amount")).alias("total_funded_crores"),
        in_lakhs(F.col("loss")).alias("defaulted_value_lakhs"),
        pct(F.col("loss"), F.col("_total_loss")).alias("loss_contribution_pct"),
    ).orderBy(F.col("defaulted_value_lakhs").desc_nulls_last(), _name().asc_nulls_last())


def institution_partner_status(measures: DataFrame, min_loans: int = 50) -> DataFrame:
    """Partnership status per name from the exact (unrounded) default rate."""
    return (
        measures.where(F.col("loans") >= min_loans)
        .select(
            "institution_name",
            F.col("loans").alias("total_loans_processed"),
            pct(F.col("defaulted"), F.col("loans")).alias("default_rate_pct"),
            partner_status_exact(F.col("defaulted"), F.col("loans")).alias("partnership_status"),
        )
        .orderBy(F.col("default_rate_pct").desc_nulls_last(), _name().asc_nulls_last())
    )


def institution_scorecard(measures: DataFrame, min_loans: int = 50) -> DataFrame:
    """Scorecard per name with at least ``min_loans`` loans, status from the rounded rate."""
    card = measures.where(F.col("loans") >= min_loans).select(
        "institution_name",
        F.col("loans").alias("total_loans"),
        in_crores(F.col("amount")).alias("total_funding_cr"),
        in_lakhs(F.col("loss")).alias("total_loss_lakhs"),
        pct(F.col("defaulted"), F.col("loans")).alias("default_rate_pct"),
    )
    return card.withColumn("final_status", final_status_rounded(F.col("default_rate_pct"))).orderBy(
        F.col("default_rate_pct").desc_nulls_last(), _name().asc_nulls_last()
    )


def top5_institutions_to_blacklist(measures: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` scorecard names with the highest default rate, ranked 1..k."""
    card = institution_scorecard(measures)
    order = [F.col("default_rate_pct").desc_nulls_last(), _name().asc_nulls_last()]
    top = card.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *card.columns).orderBy(
        "rank"
    )


def institution_concentration_index(measures: DataFrame) -> DataFrame:
    """Herfindahl index of disbursed value across names and the largest name's share.

    The total comes from the pinned per-name rows; the index is a global aggregate.
    """
    m = with_grand_totals(measures, _total="amount")
    share = F.col("amount").cast("double") / F.col("_total").cast("double")
    return m.agg(
        F.count(F.lit(1)).alias("partners"),
        F.sum(share * share).alias("hhi"),
        F.max(share).alias("top_share"),
    )


def institution_default_rate_intervals(measures: DataFrame, z: float = 1.959964) -> DataFrame:
    """Default rate per name with a 95% Wilson score interval, as fractions."""
    m = measures.where(F.col("loans") >= 1)
    n = F.col("loans").cast("double")
    p = F.col("defaulted").cast("double") / n
    z2 = z * z
    denom = F.lit(1.0) + F.lit(z2) / n
    center = (p + F.lit(z2) / (F.lit(2.0) * n)) / denom
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n + F.lit(z2) / (F.lit(4.0) * n * n)) / denom
    return m.select(
        "institution_name",
        F.col("loans"),
        F.col("defaulted").alias("defaults"),
        p.alias("rate"),
        F.greatest(center - half, F.lit(0.0)).alias("lower"),
        F.least(center + half, F.lit(1.0)).alias("upper"),
    ).orderBy(_name().asc_nulls_last())


def partner_city_measures(
    book: DataFrame, borrowers: DataFrame, cities: DataFrame, partners: DataFrame
) -> DataFrame:
    """Disbursed measures per (partner name, borrower city name)."""
    per_pair = loan_measures(disbursed(book), "institution_id", "customer_id")
    placed = per_pair.join(borrowers.select("customer_id", "city_id"), "customer_id").join(
        sized_broadcast(cities.select("city_id", "city_name")), "city_id"
    )
    per_city = sum_measures(placed, "institution_id", "city_name")
    return sum_measures(per_city.join(partners, "institution_id"), "institution_name", "city_name")


def institution_city_exposure(
    book: DataFrame, borrowers: DataFrame, cities: DataFrame, partners: DataFrame
) -> DataFrame:
    """Loans, value in lakhs and default rate per (partner name, borrower city) pair.

    Loans are summed per (institution_id, customer_id), joined to borrowers and
    the broadcast city table, summed per (institution_id, city) and only then
    joined to partner names, so the hot partner never meets a join unreduced.
    """
    m = partner_city_measures(book, borrowers, cities, partners)
    return m.select(
        "institution_name",
        "city_name",
        F.col("loans").alias("total_loans"),
        in_lakhs(F.col("amount")).alias("portfolio_lakhs"),
        pct(F.col("defaulted"), F.col("loans")).alias("default_rate_pct"),
    ).orderBy(_name().asc_nulls_last(), F.col("city_name").asc_nulls_last())


def partner_status_changes(old_measures: DataFrame, new_measures: DataFrame) -> DataFrame:
    """Names whose partnership status differs between two books (full outer join)."""
    old = institution_partner_status(old_measures).select(
        F.col("institution_name").alias("old_name"),
        F.col("partnership_status").alias("old_status"),
        F.col("default_rate_pct").alias("old_rate_pct"),
    )
    new = institution_partner_status(new_measures).select(
        F.col("institution_name").alias("new_name"),
        F.col("partnership_status").alias("new_status"),
        F.col("default_rate_pct").alias("new_rate_pct"),
    )
    joined = old.join(new, F.col("old_name").eqNullSafe(F.col("new_name")), "full_outer")
    name = F.when(F.col("old_status").isNotNull(), F.col("old_name")).otherwise(F.col("new_name"))
    return (
        joined.where(~F.col("old_status").eqNullSafe(F.col("new_status")))
        .select(name.alias("institution_name"), "old_status", "new_status", "old_rate_pct", "new_rate_pct")
        .orderBy(F.col("institution_name").asc_nulls_last())
    )


def partner_city_concentration(pair_measures: DataFrame) -> DataFrame:
    """Per partner name: its borrower cities, its book and the share held by its largest city.

    ``pair_measures`` is ``partner_city_measures``. A partner's rows are at
    most one per city of the fixed city list, so the per-partner window is
    small whatever the size of the book. The largest city is the one with the
    most disbursed money (ties to the first name); partners whose loans all
    lack an amount get a null share.
    """
    w = Window.partitionBy("institution_name")
    pick = w.orderBy(F.col("amount").desc_nulls_last(), F.col("city_name").asc_nulls_last())
    ranked = pair_measures.select(
        "institution_name",
        "city_name",
        "amount",
        F.count(F.lit(1)).over(w).alias("_cities"),
        F.sum("amount").over(w).alias("_total"),
        F.row_number().over(pick).alias("_pick"),
    ).where(F.col("_pick") == 1)
    return ranked.select(
        "institution_name",
        F.col("_cities").cast("bigint").alias("borrower_cities"),
        in_lakhs(F.col("_total")).alias("portfolio_lakhs"),
        F.col("city_name").alias("top_city"),
        in_lakhs(F.col("amount")).alias("top_city_lakhs"),
        pct(F.col("amount"), F.col("_total")).alias("top_city_share_pct"),
    ).orderBy(F.col("top_city_share_pct").desc_nulls_last(), _name().asc_nulls_last())


def partner_overdue_outcomes(per_loan: DataFrame, current: DataFrame, partners: DataFrame) -> DataFrame:
    """Per partner name: overdue events of its loans, the share cured and the share rolled to default.

    ``per_loan`` is ``feed.overdue_outcomes_per_loan`` (one row per loan), so
    events meet the loan table already reduced; the counts are summed per
    institution_id before the partner names are attached and summed again.
    """
    counts = ["overdue_events", "cured", "rolled_to_default"]
    loans = current.select("loan_id", "institution_id")
    per_id = per_loan.join(loans, "loan_id").groupBy("institution_id").agg(*[F.sum(c).alias(c) for c in counts])
    named = per_id.join(partners, "institution_id").groupBy("institution_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in counts]
    )
    return named.select(
        "institution_name",
        *counts,
        pct(F.col("cured"), F.col("overdue_events")).alias("cure_rate_pct"),
        pct(F.col("rolled_to_default"), F.col("overdue_events")).alias("default_roll_rate_pct"),
    ).orderBy(F.col("default_roll_rate_pct").desc_nulls_last(), _name().asc_nulls_last())
