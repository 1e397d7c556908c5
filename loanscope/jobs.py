"""Entry points: one ``(spark, data_dir) -> DataFrame`` function per report.

``data_dir`` is a folder holding the raw tables as ``<name>.parquet``. Each
function reads what it needs with the fixed schemas, derives the current views
(book, borrowers, partners) and returns the report. Some reports run Spark jobs
first, to store what they use more than once.

Jobs that write tables also take ``out_dir``. Run again with the same folder, they go on
from what is there; without one, they start in a new folder of the session's working folder.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators.asof import as_of_lookup
from loanscope.operators.book import (
    book_as_of,
    current_book,
    current_borrowers,
    current_loans,
    distinct_partners,
)
from loanscope.operators.joins import city_geography, sized_broadcast
from loanscope.operators.measures import sum_measures
from loanscope.plans import customers as cust
from loanscope.plans import distribution as dist
from loanscope.plans import arrears, early_warning, feed, forecast, history, interventions, mart, models, partner_risk, quality, rate_change, reserves
from loanscope.plans import geography as geo
from loanscope.plans import institutions as inst
from loanscope.plans import portfolio as port
from loanscope.plans import runner
from loanscope.plans.partner_totals import PartnerTotals, compare_totals
from loanscope.session import checkpoint_root, work_dir
from loanscope.sources import ingest
from loanscope.sources.sinks import publish, read_published
from loanscope.sources.tables import RawTables, read_raw
from loanscope.streaming import jobs as streams

# The moment the earlier book is taken at when partner statuses are compared.
PARTNER_STATUS_BASELINE = "2026-01-01 00:00:00"


class BookInputs:
    """Raw tables of one folder and the current views derived from them."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.raw = RawTables(spark, data_dir)

    @cached_property
    def book(self) -> DataFrame:
        return current_book(self.raw.loans)

    @cached_property
    def borrowers(self) -> DataFrame:
        return current_borrowers(self.raw.customers)

    @cached_property
    def partners(self) -> DataFrame:
        return distinct_partners(self.raw.institutions)

    @cached_property
    def city_measures(self) -> DataFrame:
        return geo.borrower_city_measures(self.book, self.borrowers, self.raw.dim_city)

    @cached_property
    def state_measures(self) -> DataFrame:
        places = geo.cities_with_states(self.raw.dim_city, self.raw.dim_state)
        return geo.borrower_city_measures(self.book, self.borrowers, places)

    @cached_property
    def borrower_disbursed(self) -> DataFrame:
        return cust.borrower_measures(self.book, self.borrowers, disbursed_only=True)

    @cached_property
    def borrower_all(self) -> DataFrame:
        return cust.borrower_measures(self.book, self.borrowers, disbursed_only=False)

    @cached_property
    def partner_measures(self) -> DataFrame:
        return inst.partner_measures(self.book, self.partners)


# Portfolio health


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disbursed loans and share of the book per stored loan status."""
    return port.status_distribution(BookInputs(spark, data_dir).book)


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline totals of the disbursed book."""
    return port.portfolio_kpis(BookInputs(spark, data_dir).book)


def portfolio_risk_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status counts, default rate and portfolio at risk of the disbursed book."""
    return port.portfolio_risk_rates(BookInputs(spark, data_dir).book)


def status_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money lent per status and its share of all disbursed money."""
    return port.status_value_share(BookInputs(spark, data_dir).book)


def portfolio_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per status: loans, crores, shares, health label and board action."""
    return port.portfolio_health_summary(BookInputs(spark, data_dir).book)


def risk_metrics_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded additive measures per loan status."""
    return port.risk_metrics_by_status(BookInputs(spark, data_dir).book)


def normalized_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status counts after folding case and outer blanks."""
    return port.normalized_status_distribution(BookInputs(spark, data_dir).book)


def disbursement_vintage_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate, book and losses per disbursement year."""
    return port.disbursement_vintage_default_rates(BookInputs(spark, data_dir).book)


# Geography


def city_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers and loans per borrower city."""
    return geo.city_volume(BookInputs(spark, data_dir).city_measures)


def city_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per city with at least 100 disbursed loans."""
    return geo.city_default_rates(BookInputs(spark, data_dir).city_measures)


def city_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disbursed and defaulted crores per city."""
    return geo.city_exposure(BookInputs(spark, data_dir).city_measures)


def city_risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate and tier from the exact rate per city."""
    return geo.city_risk_tiers(BookInputs(spark, data_dir).city_measures)


def city_risk_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """City dashboard with a class from the rounded rate."""
    return geo.city_risk_dashboard(BookInputs(spark, data_dir).city_measures)


def top3_cities_to_halt(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three dashboard cities with the largest losses."""
    return geo.top3_cities_to_halt(BookInputs(spark, data_dir).city_measures)


def state_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, rate, book and losses per borrower state."""
    return geo.state_risk_summary(BookInputs(spark, data_dir).state_measures)


def region_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, rate, book and losses per region."""
    return geo.region_risk_summary(BookInputs(spark, data_dir).state_measures)


def city_tier_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, rate, book and losses per city tier."""
    return geo.city_tier_risk_summary(BookInputs(spark, data_dir).city_measures)


def geography_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region, state and city totals with subtotals and a grand total."""
    return geo.geography_risk_rollup(BookInputs(spark, data_dir).state_measures)


def top_borrowers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten borrowers with the most disbursed money per city."""
    b = BookInputs(spark, data_dir)
    return geo.top_borrowers_per_city(b.book, b.borrowers, b.raw.dim_city)


def approx_distinct_borrowers_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct borrowers and loans per city."""
    b = BookInputs(spark, data_dir)
    return geo.approx_distinct_borrowers_per_city(b.book, b.borrowers, b.raw.dim_city)


# Borrowers


def customer_loan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower: disbursed loans, total and mean in lakhs."""
    return cust.customer_loan_summary(BookInputs(spark, data_dir).borrower_disbursed)


def customer_defaulters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers with a defaulted loan, disbursed or not."""
    return cust.customer_defaulters(BookInputs(spark, data_dir).borrower_all)


def customer_high_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers with more than 5 lakhs defaulted."""
    return cust.customer_high_exposure(BookInputs(spark, data_dir).borrower_all)


def segment_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per employment type and exact income."""
    return cust.segment_default_rates(BookInputs(spark, data_dir).borrower_disbursed)


def collection_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaulting borrowers scored for collection."""
    return cust.collection_priority(BookInputs(spark, data_dir).borrower_all)


def income_bracket_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per employment type and income bracket."""
    return cust.income_bracket_default_rates(BookInputs(spark, data_dir).borrower_disbursed)


def normalized_segment_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per folded employment type and income bracket."""
    return cust.normalized_segment_default_rates(BookInputs(spark, data_dir).borrower_disbursed)


def cibil_band_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per 50-point credit-score band."""
    return cust.cibil_band_default_rates(BookInputs(spark, data_dir).borrower_disbursed)


def customers_without_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers on file with no loan in any version."""
    b = BookInputs(spark, data_dir)
    return cust.customers_without_loans(b.borrowers, b.raw.loans)


def customer_history_scd2(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Type-2 borrower history: the versioned extract merged into the history published in ``out_dir``."""
    folder = out_dir or work_dir(spark, "customer_history")
    merged = cust.merge_customer_history(read_published(spark, folder), RawTables(spark, data_dir).customers)
    return spark.read.parquet(publish(merged, folder))


# Partner institutions


def institution_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, funding and mean ticket per partner name."""
    return inst.institution_volume(BookInputs(spark, data_dir).partner_measures)


def institution_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate and mean loan per partner name with 50+ loans."""
    return inst.institution_default_rates(BookInputs(spark, data_dir).partner_measures)


def institution_loss_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partner name's share of all defaulted value."""
    return inst.institution_loss_contribution(BookInputs(spark, data_dir).partner_measures)


def institution_partner_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partnership status from the exact default rate."""
    return inst.institution_partner_status(BookInputs(spark, data_dir).partner_measures)


def institution_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner scorecard with status from the rounded rate."""
    return inst.institution_scorecard(BookInputs(spark, data_dir).partner_measures)


def top5_institutions_to_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five scorecard partners with the highest default rate."""
    return inst.top5_institutions_to_blacklist(BookInputs(spark, data_dir).partner_measures)


def institution_concentration_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Herfindahl index of the book across partner names."""
    return inst.institution_concentration_index(BookInputs(spark, data_dir).partner_measures)


def institution_default_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per partner name with a Wilson interval."""
    return inst.institution_default_rate_intervals(BookInputs(spark, data_dir).partner_measures)


def institution_city_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, value and default rate per partner and borrower city."""
    b = BookInputs(spark, data_dir)
    return inst.institution_city_exposure(b.book, b.borrowers, b.raw.dim_city, b.partners)


def partner_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners whose status moved between the 2026-01-01 book and the latest book."""
    b = BookInputs(spark, data_dir)
    old = inst.partner_measures(book_as_of(b.raw.loans, PARTNER_STATUS_BASELINE), b.partners)
    return inst.partner_status_changes(old, b.partner_measures)


# Change feed

# The moment loan statuses are reported as of.
STATUS_AS_OF = "2026-01-01 00:00:00"


def dedupe_status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed with one row per event id, first delivery kept."""
    return feed.dedupe_status_events(BookInputs(spark, data_dir).raw.events)


def loan_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each loan's status as of 2026-01-01 from the change feed."""
    return feed.loan_status_as_of(BookInputs(spark, data_dir).raw.events, STATUS_AS_OF)


def status_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of consecutive status pairs per loan in the feed."""
    return feed.status_transition_matrix(BookInputs(spark, data_dir).raw.events)


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: events, late events and the worst delay."""
    return feed.event_lateness_profile(BookInputs(spark, data_dir).raw.events)


def cure_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of overdue reports per month followed by a return to Active."""
    return feed.cure_rate_by_month(BookInputs(spark, data_dir).raw.events)


def daily_new_defaults_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans reported Defaulted per day with a trailing 7-day mean."""
    return feed.daily_new_defaults_trend(BookInputs(spark, data_dir).raw.events)


def time_to_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from disbursement to the first reported default per loan."""
    b = BookInputs(spark, data_dir)
    return feed.time_to_default(current_loans(b.raw.loans), b.raw.events)


def run_apply_loan_status_feed(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Merge the feed into the current loan table and publish it.

    Publishes ``<out_dir>/loan_status`` and the feed rows of unknown loans to
    ``<out_dir>/unknown_loan_events``; returns the published status table.
    """
    raw = RawTables(spark, data_dir)
    current = current_loans(raw.loans)
    publish(feed.events_for_unknown_loans(raw.events, current), os.path.join(out_dir, "unknown_loan_events"))
    publish(feed.apply_status_feed(current, raw.events), os.path.join(out_dir, "loan_status"))
    return read_published(spark, os.path.join(out_dir, "loan_status"))


def apply_loan_status_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each current loan's status after the change feed, published under the working folder."""
    return run_apply_loan_status_feed(spark, data_dir, out_dir or work_dir(spark, "apply_loan_status_feed"))


def customer_profile_at_loan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current loan with the borrower version current at the loan row's extract time."""
    raw = RawTables(spark, data_dir)
    loans = current_loans(raw.loans).select(
        "loan_id", "customer_id", F.col("updated_at").alias("loan_updated_at")
    )
    versions = raw.customers.dropDuplicates(["customer_id", "updated_at"])
    looked = as_of_lookup(
        loans,
        "loan_id",
        "customer_id",
        "loan_updated_at",
        versions,
        "updated_at",
        ["city_id", "annual_income", "cibil_score"],
    )
    return looked.select(
        "loan_id",
        "customer_id",
        "loan_updated_at",
        F.col("updated_at").alias("customer_version_at"),
        "city_id",
        "annual_income",
        "cibil_score",
    )


# Ingestion and data quality


def ingest_loan_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the current loan table (one row per loan) under the working folder."""
    return ingest.ingest_loan_snapshot(spark, data_dir, out_dir or work_dir(spark, "ingest_loan_snapshot"))


def ingest_customer_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the current borrower table under the working folder."""
    return ingest.ingest_customer_snapshot(spark, data_dir, out_dir or work_dir(spark, "ingest_customer_snapshot"))


def ingest_institutions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the partner table under the working folder."""
    return ingest.ingest_institutions(spark, data_dir, out_dir or work_dir(spark, "ingest_institutions"))


def build_geography_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities with state name and region."""
    raw = RawTables(spark, data_dir)
    return city_geography(raw.dim_city, raw.dim_state)


def run_quarantine_invalid_loans(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Validate every loans row; publish failures to ``<out_dir>/quarantine`` and the rest to ``<out_dir>/valid``."""
    raw = RawTables(spark, data_dir)
    checkpoint_root(spark)
    validated = quality.validate_loans(raw.loans, raw.customers, raw.institutions).checkpoint()
    publish(quality.quarantine_invalid_loans(validated), os.path.join(out_dir, "quarantine"))
    publish(quality.valid_loans(validated), os.path.join(out_dir, "valid"))
    return read_published(spark, os.path.join(out_dir, "quarantine"))


def quarantine_invalid_loans(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw loan rows failing validation, each with the first rule broken."""
    return run_quarantine_invalid_loans(spark, data_dir, out_dir or work_dir(spark, "quarantine_invalid_loans"))


def loan_data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, null and distinct counts per column of the six raw tables, as stored."""
    names = ["loans", "customers", "institutions", "loan_status_events", "dim_city", "dim_state"]
    return quality.loan_data_quality_profile({n: read_raw(spark, data_dir, n) for n in names})


def orphan_loan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan references to borrowers or partners missing from the master tables."""
    raw = RawTables(spark, data_dir)
    return quality.orphan_loan_references(raw.loans, raw.customers, raw.institutions)


def conflicting_loan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans delivered with more than one distinct row."""
    return quality.conflicting_loan_snapshots(RawTables(spark, data_dir).loans)


def namesake_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner names shared by several ids once case and blanks are ignored."""
    return quality.namesake_institutions(RawTables(spark, data_dir).institutions)


# Distributions and samples

# Seed of the audit sample.
AUDIT_SEED = 42


def borrower_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the disbursed book held by the top 1%, 5% and 10% of borrowers."""
    return dist.borrower_concentration(BookInputs(spark, data_dir).book)


def institution_loss_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners ranked by defaulted value with the running share of losses."""
    return dist.institution_loss_pareto(BookInputs(spark, data_dir).partner_measures)


def loan_amount_percentiles_by_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile of loan size per partner name."""
    b = BookInputs(spark, data_dir)
    return dist.loan_amount_percentiles_by_institution(b.book, b.partners)


def median_income_by_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower count and exact median income per employment type."""
    return dist.median_income_by_employment(BookInputs(spark, data_dir).borrowers)


def approx_loan_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of loan size per partner name."""
    b = BookInputs(spark, data_dir)
    return dist.approx_loan_amount_quantiles(b.book, b.partners)


def frequent_partners_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner ids holding at least 1% of all raw loan rows."""
    return dist.frequent_partners(RawTables(spark, data_dir).loans)


def audit_sample_per_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to 20 random disbursed current loans per partner id (seed 42)."""
    return dist.audit_sample(current_loans(RawTables(spark, data_dir).loans), seed=AUDIT_SEED)


# Streaming jobs, run over the table files of ``data_dir`` until drained


def _stream_dirs(spark: SparkSession, name: str, out_dir: str | None) -> tuple[str, str]:
    base = out_dir or work_dir(spark, name)
    return os.path.join(base, "out"), os.path.join(base, "checkpoint")


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_loan_snapshot_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the loan snapshot file into the current loan table; return the table."""
    out, ckpt = _stream_dirs(spark, "stream_loan_snapshot_ingest", out_dir)
    _drain(streams.run_loan_snapshot_ingest(spark, data_dir, out, ckpt, file_glob="loans.parquet"))
    return streams.snapshot_ingest_result(spark, out)


def stream_loan_status_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the change feed into each loan's latest status; return the table."""
    out, ckpt = _stream_dirs(spark, "stream_loan_status_feed", out_dir)
    _drain(streams.run_loan_status_feed(spark, data_dir, out, ckpt, file_glob="loan_status_events.parquet"))
    return streams.loan_status_feed_result(spark, out)


def stream_status_event_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the change feed into distinct-event counts per day and status."""
    out, ckpt = _stream_dirs(spark, "stream_status_event_counts", out_dir)
    _drain(streams.run_status_event_counts(spark, data_dir, out, ckpt, file_glob="loan_status_events.parquet"))
    return streams.status_event_counts_result(spark, out)


def stream_late_event_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the change feed, quarantining events that arrive more than a day late."""
    out, ckpt = _stream_dirs(spark, "stream_late_event_quarantine", out_dir)
    _drain(streams.run_late_event_quarantine(spark, data_dir, out, ckpt, file_glob="loan_status_events.parquet"))
    return streams.late_event_quarantine_result(spark, out)


def stalled_overdue_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the change feed into alerts for loans that stay Overdue for 30 days without another event."""
    out, ckpt = _stream_dirs(spark, "stalled_overdue_alerts", out_dir)
    _drain(streams.run_stalled_overdue_alerts(spark, data_dir, out, ckpt, file_glob="loan_status_events.parquet"))
    return streams.stalled_overdue_alerts_result(spark, out)


def loan_city_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """loan_id -> borrower city_name for current loans, materialised for stream joins."""
    raw = RawTables(spark, data_dir)
    loans = current_loans(raw.loans).select("loan_id", "customer_id")
    homes = current_borrowers(raw.customers).select("customer_id", "city_id")
    cities = sized_broadcast(raw.dim_city.select("city_id", "city_name"))
    checkpoint_root(spark)
    return loans.join(homes, "customer_id").join(cities, "city_id").select("loan_id", "city_name").checkpoint()


def loan_partner_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """loan_id -> partner name for current loans (one row per distinct partner row)."""
    raw = RawTables(spark, data_dir)
    loans = current_loans(raw.loans).select("loan_id", "institution_id")
    checkpoint_root(spark)
    joined = loans.join(distinct_partners(raw.institutions), "institution_id")
    return joined.select("loan_id", "institution_name").checkpoint()


def stream_city_default_alerts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the change feed into new defaults per borrower city and day."""
    out, ckpt = _stream_dirs(spark, "stream_city_default_alerts", out_dir)
    lookup = loan_city_lookup(spark, data_dir)
    _drain(
        streams.run_city_default_alerts(spark, data_dir, lookup, out, ckpt, file_glob="loan_status_events.parquet")
    )
    return streams.city_default_alerts_result(spark, out)


def stream_institution_default_watch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stream the change feed into defaulted loans per partner name."""
    out, ckpt = _stream_dirs(spark, "stream_institution_default_watch", out_dir)
    lookup = loan_partner_lookup(spark, data_dir)
    _drain(
        streams.run_institution_default_watch(
            spark, data_dir, lookup, out, ckpt, file_glob="loan_status_events.parquet"
        )
    )
    return streams.institution_default_watch_result(spark, out)


def run_all_risk_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the twenty risk reports under the working folder; return the manifest."""
    return runner.run_all_risk_reports(spark, data_dir, out_dir or work_dir(spark, "run_all_risk_reports"))


# Learned views

SEGMENTS = 5


def customer_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five borrower segments by credit score, income and disbursed exposure."""
    raw = RawTables(spark, data_dir)
    features = models.segment_features(current_borrowers(raw.customers), current_loans(raw.loans))
    return models.kmeans_segments(features, k=SEGMENTS)


def default_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of default for held-out loans (loan_id % 5 == 0) from a model of the others."""
    raw = RawTables(spark, data_dir)
    examples = models.model_examples(
        current_loans(raw.loans),
        current_borrowers(raw.customers),
        raw.dim_city,
        distinct_partners(raw.institutions),
    )
    return models.default_probability(examples)


# Portfolio at risk per place and per partner


def city_portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaulted-or-overdue share of each borrower city's disbursed book, by count and value."""
    return port.portfolio_at_risk(sum_measures(BookInputs(spark, data_dir).city_measures, "city_name"), "city_name")


def institution_portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defaulted-or-overdue share of each partner name's disbursed book, by count and value."""
    return port.portfolio_at_risk(BookInputs(spark, data_dir).partner_measures, "institution_name")


# Added views of roll-forward, vintage losses and partner geography


def roll_rate_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of Active events followed by Overdue and Overdue events followed by Defaulted."""
    return feed.roll_rate_by_month(BookInputs(spark, data_dir).raw.events)


def vintage_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative default share per disbursement year by whole months since disbursement."""
    b = BookInputs(spark, data_dir)
    return history.vintage_loss_curve(current_loans(b.raw.loans), b.raw.events)


def partner_city_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner name, the share of its disbursed book in its largest borrower city."""
    b = BookInputs(spark, data_dir)
    return inst.partner_city_concentration(inst.partner_city_measures(b.book, b.borrowers, b.raw.dim_city, b.partners))


def partner_overdue_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner name, how its loans' overdue reports end: cured to Active or rolled to Defaulted."""
    b = BookInputs(spark, data_dir)
    per_loan = feed.overdue_outcomes_per_loan(b.raw.events)
    return inst.partner_overdue_outcomes(per_loan, current_loans(b.raw.loans), b.partners)


def month_end_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The disbursed book at every month end, with its default rate, portfolio at risk and losses."""
    return history.month_end_risk_trend(RawTables(spark, data_dir).loans)


def partner_vintage_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per partner name and disbursement year."""
    b = BookInputs(spark, data_dir)
    return partner_risk.partner_vintage_default_rates(b.book, b.partners)


def partner_defaults_adjusted_for_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each partner's defaults against those its borrowers' scores and incomes predict."""
    b = BookInputs(spark, data_dir)
    return partner_risk.partner_defaults_adjusted_for_borrowers(current_loans(b.raw.loans), b.borrowers, b.partners)


def halt_and_blacklist_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lending and losses that fall under the city halts and the partner blacklist."""
    b = BookInputs(spark, data_dir)
    return interventions.halt_and_blacklist_impact(b.book, b.borrowers, b.raw.dim_city, b.partners)


def reconcile_feed_with_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans on which the change feed and the loan snapshot disagree."""
    raw = RawTables(spark, data_dir)
    return feed.reconcile_feed_with_snapshot(current_loans(raw.loans), raw.events)


def run_publish_loan_risk_mart(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Publish the loan mart to ``out_dir``; readers see the previous one until it is complete."""
    b = BookInputs(spark, data_dir)
    places = city_geography(b.raw.dim_city, b.raw.dim_state)
    publish(mart.loan_risk_mart(current_loans(b.raw.loans), b.borrowers, places, b.partners), out_dir)
    return read_published(spark, out_dir)


def publish_loan_risk_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One wide row per current loan, published under the working folder."""
    return run_publish_loan_risk_mart(spark, data_dir, out_dir or work_dir(spark, "loan_risk_mart"))


# Totals kept current

# Rows extracted up to here form the stored totals; later ones refresh them.
TOTALS_CUTOFF = "2026-01-01 00:00:00"


def refresh_partner_totals(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Totals per partner and status as stored at the cutoff, and after applying only the rows since.

    A rerun with the same ``out_dir`` goes on where the last run stopped.
    """
    loans = RawTables(spark, data_dir).loans
    cutoff = F.lit(TOTALS_CUTOFF).cast("timestamp_ntz")
    stored = PartnerTotals(spark, out_dir or work_dir(spark, "partner_totals"))
    if not stored.refreshes():
        stored.refresh(loans.where(F.col("updated_at") <= cutoff))
    return compare_totals(stored.totals(0), stored.refresh(loans.where(F.col("updated_at") > cutoff)))


# Looking ahead

EARLY_WARNING_AS_OF = "2026-01-01 00:00:00"


def early_warning_next_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance that each live loan is reported Defaulted within 180 days."""
    raw = RawTables(spark, data_dir)
    return early_warning.next_defaults(raw.events, raw.loans, raw.customers, EARLY_WARNING_AS_OF)


def status_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans per status at the next twelve month ends, forecast and actual."""
    return forecast.status_forecast(RawTables(spark, data_dir).events)


def portfolio_loss_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losses on the live loans that are not exceeded at each level of confidence."""
    raw = RawTables(spark, data_dir)
    return reserves.portfolio_loss_distribution(current_loans(raw.loans), current_borrowers(raw.customers))


def partner_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partners whose loans began to default more than their own past suggests."""
    b = BookInputs(spark, data_dir)
    return partner_risk.partner_change_points(current_loans(b.raw.loans), b.partners)


def overdue_days_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that each loan spent Overdue in each month."""
    return arrears.overdue_days_by_month(RawTables(spark, data_dir).events)


def default_rate_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each partner moved the default rate since the earlier book: by its weight and by its own rate."""
    loans = RawTables(spark, data_dir).loans
    return rate_change.default_rate_change_drivers(book_as_of(loans, PARTNER_STATUS_BASELINE), current_book(loans))
