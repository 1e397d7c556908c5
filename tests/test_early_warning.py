"""Early warnings rank coming defaults first and know nothing of the future."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanscope.plans.early_warning import next_defaults
from loanscope.plans.feed import first_deliveries
from loanscope.sources.tables import RawTables

AS_OF = "2026-01-01 00:00:00"


@pytest.fixture(scope="module")
def raw(spark, sf_small):
    return RawTables(spark, sf_small)


@pytest.fixture(scope="module")
def scores(raw):
    found = next_defaults(raw.events, raw.loans, raw.customers, AS_OF).collect()
    assert len({r.loan_id for r in found}) == len(found)
    return {r.loan_id: r.p_default for r in found}


def test_coming_defaults_rank_first(raw, scores):
    soon = first_deliveries(raw.events).where(
        f"loan_status = 'Defaulted' and event_time > '{AS_OF}' and event_time <= '{AS_OF}' + interval 180 days"
    )
    bad = {r.loan_id for r in soon.select("loan_id").distinct().collect()} & set(scores)
    ranked = sorted(scores, key=scores.get)
    assert len(bad) >= 50 and all(0 <= p <= 1 for p in scores.values())
    places = [n for n, loan in enumerate(ranked) if loan in bad]
    area = (sum(places) - len(bad) * (len(bad) - 1) / 2) / (len(bad) * (len(ranked) - len(bad)))
    assert area >= 0.85


def test_later_rows_change_nothing(raw, scores):
    end = F.lit(AS_OF).cast("timestamp_ntz")
    again = next_defaults(
        raw.events.where(F.col("received_at") <= end),
        raw.loans.where(F.col("updated_at") <= end),
        raw.customers.where(F.col("updated_at") <= end),
        AS_OF,
    )
    found = {r.loan_id: r.p_default for r in again.collect()}
    assert found.keys() == scores.keys()
    assert max(abs(found[i] - scores[i]) for i in found) < 1e-9


def test_feed_without_defaults(raw):
    calm = raw.events.where("loan_status != 'Defaulted'")
    assert {r.p_default for r in next_defaults(calm, raw.loans, raw.customers, AS_OF).collect()} == {0.0}
