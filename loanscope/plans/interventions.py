"""What the recommended lending stops would cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions.exact import in_crores, pct
from loanscope.operators.book import disbursed
from loanscope.operators.joins import sized_broadcast
from loanscope.operators.measures import loan_measures, sum_measures, with_grand_totals
from loanscope.plans.geography import top3_cities_to_halt
from loanscope.plans.institutions import top5_institutions_to_blacklist
from loanscope.session import checkpoint_root


def halt_and_blacklist_impact(
    book: DataFrame, borrowers: DataFrame, cities: DataFrame, partners: DataFrame
) -> DataFrame:
    """Lending and losses under the city halts and the partner blacklist, their overlap counted once.

    Loans are reduced once to measures per borrower and partner. Both lists and the
    result are sums of these, so no loan is counted twice.
    """
    checkpoint_root(book.sparkSession)
    pairs = loan_measures(disbursed(book), "customer_id", "institution_id").checkpoint()
    places = sized_broadcast(cities.select("city_id", "city_name"))
    homes = borrowers.select("customer_id", "city_id").join(places, "city_id")
    by_partner = sum_measures(pairs, "institution_id").join(partners, "institution_id")

    cities_to_halt = top3_cities_to_halt(sum_measures(pairs, "customer_id").join(homes, "customer_id"))
    halted = homes.join(F.broadcast(cities_to_halt.select("city_name")), "city_name", "left_semi").select(
        "customer_id", F.lit(True).alias("_halted")
    )
    to_blacklist = top5_institutions_to_blacklist(sum_measures(by_partner, "institution_name"))
    named = F.col("p.institution_name").eqNullSafe(F.col("b.institution_name"))
    blacklisted = (
        partners.alias("p")
        .join(F.broadcast(to_blacklist.select("institution_name")).alias("b"), named, "left_semi")
        .select("institution_id", F.lit(True).alias("_blacklisted"))
        .distinct()
    )
    per_borrower = sum_measures(
        pairs.join(sized_broadcast(blacklisted), "institution_id", "left"), "customer_id", "_blacklisted"
    )
    flags = [
        F.coalesce("_halted", F.lit(False)).alias("halted_city"),
        F.coalesce("_blacklisted", F.lit(False)).alias("blacklisted_partner"),
    ]
    impact = with_grand_totals(
        sum_measures(per_borrower.join(halted, "customer_id", "left"), *flags), _all_losses="loss"
    )
    return impact.select(
        "halted_city",
        "blacklisted_partner",
        F.col("rows").alias("loans"),
        F.col("defaulted").alias("defaulted_loans"),
        in_crores(F.coalesce("amount", F.lit(0))).alias("portfolio_crores"),
        in_crores(F.col("loss")).alias("losses_crores"),
        pct(F.col("loss"), F.col("_all_losses")).alias("loss_share_pct"),
    ).orderBy("halted_city", "blacklisted_partner")
