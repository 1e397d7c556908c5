"""Edge cases of the report rules on small hand-built books.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loanscope.functions.exact import in_lakhs, pct, round_quotient
from loanscope.operators.book import current_borrowers, distinct_partners
from loanscope.plans import customers as cust
from loanscope.plans import geography as geo
from loanscope.plans import institutions as inst
from loanscope.sources.tables import CUSTOMERS_SCHEMA, DIM_CITY_SCHEMA, INSTITUTIONS_SCHEMA, LOANS_SCHEMA

D = dt.date(2020, 1, 1)
T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 6, 1)


def loans_df(spark, rows):
    """rows: (loan_id, customer_id, institution_id, amount, status, disbursed?, updated_at)."""
    data = [
        (lid, cid, iid, None if amt is None else Decimal(str(amt)), st, D if disb else None, ts or T0)
        for lid, cid, iid, amt, st, disb, ts in rows
    ]
    return spark.createDataFrame(data, LOANS_SCHEMA)


def book_of(spark, defaults: int, total: int, cid=1, iid=1, start=1):
    rows = [
        (start + i, cid, iid, 1000, "Defaulted" if i < defaults else "Active", True, None) for i in range(total)
    ]
    return loans_df(spark, rows)


def borrowers_df(spark, rows):
    """rows: (customer_id, name, city_id, employment, income, score)."""
    data = [
        (c, n, city, e, None if inc is None else Decimal(str(inc)), s, T0) for c, n, city, e, inc, s in rows
    ]
    return spark.createDataFrame(data, CUSTOMERS_SCHEMA)


def cities_df(spark, rows):
    return spark.createDataFrame(rows, DIM_CITY_SCHEMA)


def partners_df(spark, rows):
    return spark.createDataFrame(rows, INSTITUTIONS_SCHEMA)


def one(df, col):
    return [r[col] for r in df.collect()]


def test_rounding_from_the_exact_quotient(spark):
    df = spark.range(1).select(
        pct(F.lit(23), F.lit(160)).alias("a"),
        pct(F.lit(201), F.lit(20000)).alias("b"),
        in_lakhs(F.lit(Decimal("100500.00"))).alias("c"),
        pct(F.lit(Decimal("1004999.99")), F.lit(Decimal("100000000.00"))).alias("d"),
        round_quotient(F.lit(-1), F.lit(8)).alias("e"),
        pct(F.lit(1), F.lit(0)).alias("f"),
    ).first()
    assert df.a == Decimal("14.38")
    assert df.b == Decimal("1.01")
    assert df.c == Decimal("1.01")
    assert df.d == Decimal("1.00")
    assert df.e == Decimal("-0.13")
    assert df.f is None


def _one_city(spark, book):
    borrowers = borrowers_df(spark, [(1, "A", 1001, "Salaried", 600000, 700)])
    cities = cities_df(spark, [(1001, "Alpha", 1, "Tier1")])
    return geo.borrower_city_measures(book, borrowers, cities)


def test_rate_on_a_boundary_rounds_to_fifteen(spark):
    book = book_of(spark, 301, 2006)
    m = _one_city(spark, book)
    assert one(geo.city_risk_tiers(m), "risk_tier") == ["CRITICAL"]
    assert one(geo.city_risk_dashboard(m), "risk_class") == ["HIGH RISK"]
    assert one(geo.city_risk_dashboard(m), "default_rate") == [Decimal("15.00")]
    pm = inst.partner_measures(book, partners_df(spark, [(1, "P")]))
    assert one(inst.institution_partner_status(pm), "partnership_status") == ["BLACKLIST CANDIDATE"]
    assert one(inst.institution_scorecard(pm), "final_status") == ["PROBATION"]


@pytest.mark.parametrize(
    "defaults,tier,partner,final",
    [(5, "SAFE", "PROBATION", "PREFERRED"), (10, "MONITOR", "PROBATION", "PREFERRED"),
     (15, "HIGH RISK", "PROBATION", "PROBATION")],
)
def test_exact_thresholds(spark, defaults, tier, partner, final):
    book = book_of(spark, defaults, 100)
    assert one(geo.city_risk_tiers(_one_city(spark, book)), "risk_tier") == [tier]
    pm = inst.partner_measures(book, partners_df(spark, [(1, "P")]))
    assert one(inst.institution_partner_status(pm), "partnership_status") == [partner]
    assert one(inst.institution_scorecard(pm), "final_status") == [final]


def test_volume_floors(spark):
    book = book_of(spark, 0, 99, cid=1, iid=1).unionByName(book_of(spark, 0, 100, cid=2, iid=2, start=1000))
    borrowers = borrowers_df(spark, [(1, "A", 1001, "S", 1, 700), (2, "B", 1002, "S", 1, 700)])
    cities = cities_df(spark, [(1001, "Small", 1, "Tier1"), (1002, "Big", 1, "Tier1")])
    m = geo.borrower_city_measures(book, borrowers, cities)
    assert one(geo.city_default_rates(m), "city_name") == ["Big"]
    assert sorted(one(geo.city_risk_tiers(m), "city_name")) == ["Big", "Small"]
    small = book_of(spark, 0, 49, iid=1).unionByName(book_of(spark, 0, 50, iid=2, start=1000))
    pm = inst.partner_measures(small, partners_df(spark, [(1, "P49"), (2, "P50")]))
    for report in (inst.institution_default_rates, inst.institution_partner_status, inst.institution_scorecard):
        assert one(report(pm), "institution_name") == ["P50"]
    assert sorted(one(inst.institution_volume(pm), "institution_name")) == ["P49", "P50"]


def test_income_brackets_and_null_income(spark):
    incomes = ["499999.99", "500000", "1500000", "1500000.01", None]
    borrowers = borrowers_df(spark, [(i + 1, "N", 1001, "S", inc, 700) for i, inc in enumerate(incomes)])
    book = loans_df(spark, [(i + 1, i + 1, 1, 1000, "Active", True, None) for i in range(5)])
    m = cust.borrower_measures(book, borrowers)
    got = {r.customer_id: r.income_bracket for r in m.select("customer_id", cust.income_bracket(F.col("annual_income")).alias("income_bracket")).collect()}
    assert [got[i] for i in range(1, 6)] == [
        "Low Income (<5L)", "Mid Income (5L-15L)", "Mid Income (5L-15L)", "High Income (>15L)", "High Income (>15L)",
    ]


def test_exact_income_rows_repeat(spark):
    borrowers = borrowers_df(spark, [(1, "A", 1001, "S", 600000, 700), (2, "B", 1001, "S", 700000, 700)])
    book = loans_df(spark, [(1, 1, 1, 1000, "Active", True, None), (2, 2, 1, 1000, "Active", True, None)])
    m = cust.borrower_measures(book, borrowers)
    assert cust.segment_default_rates(m).count() == 2
    assert cust.income_bracket_default_rates(m).count() == 1


def test_priority_score_uses_unrounded_lakhs(spark):
    borrowers = borrowers_df(spark, [(1, "A", 1001, "S", 1, 650), (2, "B", 1001, "S", 1, None)])
    book = loans_df(spark, [(1, 1, 1, "123456", "Defaulted", True, None), (2, 2, 1, "200000", "Defaulted", True, None)])
    rows = cust.collection_priority(cust.borrower_measures(book, borrowers, False)).collect()
    assert [(r.customer_id, r.collection_priority_score) for r in rows] == [(1, 432), (2, None)]


def test_high_exposure_limit_is_tested_before_rounding(spark):
    borrowers = borrowers_df(spark, [(1, "A", 1001, "S", 1, 650), (2, "B", 1001, "S", 1, 650)])
    book = loans_df(spark, [(1, 1, 1, "500000.00", "Defaulted", True, None), (2, 2, 1, "500000.01", "Defaulted", True, None)])
    m = cust.borrower_measures(book, borrowers, False)
    rows = cust.customer_high_exposure(m).collect()
    assert [(r.customer_id, r.total_defaulted_amount_lakhs) for r in rows] == [(2, Decimal("5.00"))]
    assert sorted(one(cust.customer_defaulters(m), "customer_id")) == [1, 2]


def test_no_defaults_gives_null_loss_share(spark):
    book = book_of(spark, 0, 10)
    pm = inst.partner_measures(book, partners_df(spark, [(1, "P")]))
    row = inst.institution_loss_contribution(pm).first()
    assert row.defaulted_value_lakhs == Decimal("0.00") and row.loss_contribution_pct is None


def test_namesake_cities_merge_and_customers_do_not(spark):
    borrowers = borrowers_df(spark, [(1, "Same", 1001, "S", 1, 700), (2, "Same", 1002, "S", 1, 700)])
    cities = cities_df(spark, [(1001, "Twin", 1, "Tier1"), (1002, "Twin", 2, "Tier2")])
    book = loans_df(spark, [(1, 1, 1, 100, "Active", True, None), (2, 2, 1, 100, "Active", True, None)])
    vol = geo.city_volume(geo.borrower_city_measures(book, borrowers, cities)).collect()
    assert [(r.city_name, r.number_of_customers, r.number_of_loans) for r in vol] == [("Twin", 2, 2)]
    assert cust.customer_loan_summary(cust.borrower_measures(book, borrowers)).count() == 2


def test_partner_with_two_names_counts_under_each(spark):
    book = book_of(spark, 1, 60, iid=7)
    pm = inst.partner_measures(book, distinct_partners(partners_df(spark, [(7, "A"), (7, "B"), (7, "A")])))
    assert sorted((r.institution_name, r.total_loan_volume) for r in inst.institution_volume(pm).collect()) == [
        ("A", 60), ("B", 60)
    ]


def test_latest_borrower_version_decides_city(spark):
    rows = [
        (1, "A", 1001, "S", Decimal(1), 700, T0),
        (1, "A", 1002, "S", Decimal(1), 700, T1),
    ]
    borrowers = current_borrowers(spark.createDataFrame(rows, CUSTOMERS_SCHEMA))
    cities = cities_df(spark, [(1001, "Old", 1, "Tier1"), (1002, "New", 1, "Tier1")])
    book = loans_df(spark, [(1, 1, 1, 100, "Active", True, None)])
    assert one(geo.city_volume(geo.borrower_city_measures(book, borrowers, cities)), "city_name") == ["New"]


@pytest.mark.parametrize(
    "start, end, months",
    [
        (dt.date(2024, 1, 31), dt.date(2024, 2, 29), 0),
        (dt.date(2024, 1, 15), dt.date(2024, 2, 15), 1),
        (dt.date(2024, 1, 15), dt.date(2024, 2, 14), 0),
        (dt.date(2023, 12, 1), dt.date(2025, 1, 1), 13),
        (dt.date(2024, 3, 10), dt.date(2024, 3, 10), 0),
        (dt.date(2024, 3, 10), dt.date(2024, 2, 10), -1),
    ],
)
def test_whole_months_between(spark, start, end, months):
    from loanscope.plans.feed import whole_months_between

    df = spark.createDataFrame([(start, end)], "s date, e date")
    assert df.select(whole_months_between(F.col("s"), F.col("e"))).first()[0] == months


def test_roll_rates_follow_each_loan_in_time_order(spark):
    from loanscope.plans.feed import roll_rate_by_month
    from loanscope.sources.tables import STATUS_EVENTS_SCHEMA

    def ev(eid, loan, status, day, recv_days=0):
        t = dt.datetime(2025, 3, day)
        return (eid, loan, status, t, t + dt.timedelta(days=recv_days), "app")

    rows = [
        # Loan 1: Active -> Overdue -> Defaulted, delivered out of order, one re-send.
        ev(3, 1, "Defaulted", 20),
        ev(1, 1, "Active", 1),
        ev(2, 1, "Overdue", 10),
        ev(2, 1, "Overdue", 10, recv_days=2),
        # Loan 2: Active -> Closed; loan 3: a lone Overdue with no successor.
        ev(4, 2, "Active", 2),
        ev(5, 2, "Closed", 3),
        ev(6, 3, "Overdue", 5),
    ]
    events = spark.createDataFrame(rows, STATUS_EVENTS_SCHEMA)
    got = {(r["from_status"], r["events"], r["rolled_forward"]) for r in roll_rate_by_month(events).collect()}
    assert got == {("Active", 2, 1), ("Overdue", 2, 1)}


def test_profile_counts_nulls_repeated_rows_and_empty_tables(spark):
    from loanscope.plans.quality import loan_data_quality_profile

    nan = float("nan")
    rows = [(1, "a", nan), (1, "a", nan), (2, "A", 0.0), (3, None, -0.0), (None, None, None)]
    table = spark.createDataFrame(rows, "id int, `the name` string, x double")
    got = [tuple(r) for r in loan_data_quality_profile({"t": table, "none": table.limit(0)}).collect()]
    assert got == [
        ("none", "id", 0, 0, 0),
        ("none", "the name", 0, 0, 0),
        ("none", "x", 0, 0, 0),
        ("t", "id", 5, 1, 3),
        ("t", "the name", 5, 2, 2),
        ("t", "x", 5, 1, 2),
    ]
