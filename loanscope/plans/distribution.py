"""Distribution reports: concentration, Pareto, exact and approximate quantiles, samples.

Exact order statistics use ``operators.ranking.ranked_within``, which spreads a
large group over many tasks; approximate ones use Spark's mergeable sketches
(``percentile_approx``), whose per-group memory is bounded by the accuracy.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions.exact import in_lakhs, pct, round_quotient
from loanscope.operators.book import disbursed
from loanscope.operators.joins import sized_broadcast
from loanscope.operators.measures import with_grand_totals
from loanscope.operators.ranking import ranked_within, to_paise

# Partner tables at or below this many rows are broadcast to per-loan rows.
PARTNER_BROADCAST_ROWS = 2_000_000


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where null matches null; the key columns appear once."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        fixed = [F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys]
        rest = [c for c in joined.columns if c not in keys and not c.startswith("_r_")]
        return joined.select(*fixed, *rest)
    return joined.drop(*[f"_r_{k}" for k in keys])


def borrower_concentration(book: DataFrame, top_pcts: tuple[int, ...] = (1, 5, 10)) -> DataFrame:
    """Share of the disbursed book held by the largest ``top_pcts`` percent of borrowers.

    Borrowers are ranked by exposure (ties by customer_id) with the distributed
    ranking operator; the top-k sums are one global aggregate over the ranks.
    """
    exposure = (
        disbursed(book)
        .where(F.col("loan_amount").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("loan_amount").cast("decimal(28,2)").alias("exposure"))
    )
    ranked = ranked_within(exposure, [], [F.col("exposure").desc(), F.col("customer_id").asc()])
    n = F.col("_n")
    ranked = ranked.select("*", ranked.agg(F.count(F.lit(1))).scalar().alias("_n"))
    firsts = []
    for p in top_pcts:
        k = F.call_function("div", n * F.lit(p) + F.lit(99), F.lit(100))
        firsts.append(F.sum(F.when(F.col("rank") <= k, F.col("exposure"))).cast("decimal(28,2)").alias(f"_top{p}"))
    totals = ranked.agg(F.sum("exposure").cast("decimal(28,2)").alias("_all"), F.max("_n").alias("_n"), *firsts)
    rows = [
        F.struct(
            F.lit(p).cast("int").alias("top_pct"),
            F.call_function("div", n * F.lit(p) + F.lit(99), F.lit(100)).cast("bigint").alias("borrowers"),
            pct(F.coalesce(F.col(f"_top{p}"), F.lit(Decimal(0))), F.col("_all")).alias("share_pct"),
        )
        for p in top_pcts
    ]
    return totals.select(F.inline(F.array(*rows))).orderBy("top_pct")


def institution_loss_pareto(measures: DataFrame) -> DataFrame:
    """Partner names with losses, ranked by loss, with the cumulative share of all losses."""
    losses = with_grand_totals(
        measures.where(F.col("loss") > 0).select(
            "institution_name", "loss", to_paise(F.col("loss")).alias("_loss_paise")
        ),
        _total="_loss_paise",
    )
    ranked = ranked_within(
        losses,
        [],
        [F.col("loss").desc(), F.col("institution_name").asc_nulls_last()],
        amount_paise="_loss_paise",
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "institution_name",
        in_lakhs(F.col("loss")).alias("loss_lakhs"),
        pct(F.col("running"), F.col("_total")).alias("cumulative_share_pct"),
    ).orderBy("rank")


def partner_loan_amounts(book: DataFrame, partners: DataFrame) -> DataFrame:
    """Disbursed book rows with an amount, one per distinct partner row of their id."""
    rows = disbursed(book).where(F.col("loan_amount").isNotNull()).select("loan_id", "institution_id", "loan_amount")
    return rows.join(sized_broadcast(partners, PARTNER_BROADCAST_ROWS), "institution_id")


def exact_percentiles(
    values: DataFrame, group_cols: list[str], value: str, fractions: dict[str, tuple[int, int]]
) -> DataFrame:
    """Linear-interpolated percentiles per group, exact and rounded half-up to 2 places.

    ``fractions`` maps an output column to p as (numerator, denominator); the
    value sits at 0-based position p * (n - 1) of the sorted non-null values.
    Returns the group columns, ``n`` and one decimal(18,2) column per fraction.

    Equal values are counted first, so a value that many rows share is one row
    from then on; the running count says which positions each value holds.
    """
    counted = values.groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_rows"))
    placed = ranked_within(counted, group_cols, [F.col(value).asc()], amount_paise="_rows")
    sizes = placed.groupBy(*group_cols).agg(F.max("running").cast("bigint").alias("n"))
    placed = _null_safe_join(placed, sized_broadcast(sizes, PARTNER_BROADCAST_ROWS), group_cols)

    ends, results = [], []
    for name, (num, den) in fractions.items():
        position = (F.col("n") - 1) * F.lit(num)
        below = F.call_function("div", position, F.lit(den))
        past = (position - below * F.lit(den)).cast("bigint")
        for side, rank in (("lo", below + 1), ("hi", below + F.when(past > 0, 2).otherwise(1))):
            holds = (F.col("running") >= rank) & (F.col("running") - F.col("_rows") < rank)
            ends.append(F.max(F.when(holds, F.col(value))).alias(f"_{side}_{name}"))
        lo, hi, whole = F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), F.lit(den).cast("bigint")
        results.append(round_quotient(lo * whole + (hi - lo) * past, whole).alias(name))
    return placed.groupBy(*group_cols, "n").agg(*ends).select(*group_cols, "n", *results)


def loan_amount_percentiles_by_institution(book: DataFrame, partners: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of loan size per partner name."""
    rows = partner_loan_amounts(book, partners)
    p = exact_percentiles(rows, ["institution_name"], "loan_amount", {"p50_amount": (1, 2), "p90_amount": (9, 10)})
    return p.select(
        "institution_name",
        F.col("n").cast("bigint").alias("loans"),
        F.col("p50_amount").cast("decimal(18,2)"),
        F.col("p90_amount").cast("decimal(18,2)"),
    ).orderBy(F.col("institution_name").asc_nulls_last())


def median_income_by_employment(borrowers: DataFrame) -> DataFrame:
    """Borrowers, borrowers with an income and the exact median income per employment type."""
    counts = borrowers.groupBy("employment_type").agg(
        F.count(F.lit(1)).alias("borrowers"), F.count("annual_income").alias("with_income")
    )
    incomes = borrowers.where(F.col("annual_income").isNotNull()).select("employment_type", "annual_income")
    medians = exact_percentiles(incomes, ["employment_type"], "annual_income", {"median_income": (1, 2)})
    joined = _null_safe_join(counts, medians.select("employment_type", "median_income"), ["employment_type"], "left")
    return joined.select(
        "employment_type", "borrowers", "with_income", F.col("median_income").cast("decimal(18,2)")
    ).orderBy(F.col("employment_type").asc_nulls_last())


def approx_loan_amount_quantiles(book: DataFrame, partners: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of loan size per partner name.

    ``percentile_approx`` keeps a bounded, mergeable summary per group, so a
    partner holding a tenth of all loans costs no more memory than a small one;
    the rank error is at most n / accuracy.
    """
    rows = partner_loan_amounts(book, partners)
    q = F.percentile_approx(F.col("loan_amount"), [0.5, 0.9], accuracy)
    m = rows.groupBy("institution_name").agg(F.count(F.lit(1)).alias("loans"), q.alias("_q"))
    return m.select(
        "institution_name",
        "loans",
        F.col("_q")[0].cast("double").alias("approx_p50"),
        F.col("_q")[1].cast("double").alias("approx_p90"),
    ).orderBy(F.col("institution_name").asc_nulls_last())


def frequent_partners(loans: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Partner ids holding at least ``min_share`` of all loan rows, with their row counts.

    One aggregation pass with map-side combining: each task forwards one
    partial count per partner id, so the hot partner costs one row per task.
    The count is exact, which is inside any approximation allowance.
    """
    counts = with_grand_totals(
        loans.groupBy("institution_id").agg(F.count(F.lit(1)).alias("approx_rows")), _rows="approx_rows"
    )
    keep = F.col("approx_rows") >= F.col("_rows") * F.lit(min_share)
    return counts.where(keep).select("institution_id", "approx_rows").orderBy(F.col("approx_rows").desc())


def audit_sample(current: DataFrame, per_group: int = 20, seed: int = 42) -> DataFrame:
    """Up to ``per_group`` disbursed current loans per partner id, chosen at random.

    Each loan's draw is a seeded hash of its id, so the sample depends only on
    the seed and the data, not on partitioning or retries. The ``rank <= k``
    filter is planned with a partial group limit before the shuffle.
    """
    rows = current.where(F.col("disbursement_date").isNotNull()).select("institution_id", "loan_id")
    draw = F.xxhash64(F.col("loan_id"), F.lit(seed))
    w = Window.partitionBy("institution_id").orderBy(draw, F.col("loan_id"))
    return (
        rows.withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") <= per_group)
        .select("institution_id", "loan_id")
    )
