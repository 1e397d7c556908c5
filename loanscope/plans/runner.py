"""Build and publish the twenty risk reports in one run.

The raw tables are read once. The shared intermediates -- the current book,
current borrowers, distinct partners and the measure tables every report group
derives from -- are materialised with a reliable ``checkpoint`` (written to the
session's shared checkpoint folder), so the twenty reports reuse them instead
of repeating the dedupe and join shuffles, and a lost executor does not force
recomputation from the raw files.

Each report is published under a tag derived from the input files (names,
sizes, modification times). A rerun over the same inputs finds the reports
already published under that tag and only writes the missing ones; changed
inputs give a new tag and new versions. The manifest is written last.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanscope.operators.book import current_book, current_borrowers, distinct_partners
from loanscope.plans import customers as cust
from loanscope.plans import geography as geo
from loanscope.plans import institutions as inst
from loanscope.plans import portfolio as port
from loanscope.session import checkpoint_root
from loanscope.sources.sinks import find_version, publish, read_published
from loanscope.sources.tables import RawTables, table_path

RISK_INPUTS = ("loans", "customers", "institutions", "dim_city")

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("report_name", T.StringType()), T.StructField("row_count", T.LongType())]
)


def input_fingerprint(spark: SparkSession, data_dir: str, names=RISK_INPUTS) -> str:
    """A short hash of the input files' names, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    digest = hashlib.sha1()
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        files = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(path))
        for f in files or []:
            it = fs.listFiles(f, True)
            while it.hasNext():
                st = it.next()
                digest.update(f"{st.getPath()}|{st.getLen()}|{st.getModificationTime()};".encode())
    return digest.hexdigest()[:16]


class SharedInputs:
    """The intermediates the twenty reports share, each materialised once."""

    def __init__(self, spark: SparkSession, data_dir: str):
        checkpoint_root(spark)
        raw = RawTables(spark, data_dir)
        self.book = current_book(raw.loans).checkpoint()
        self.borrowers = current_borrowers(raw.customers).checkpoint()
        self.partners = distinct_partners(raw.institutions)
        self.city_measures = geo.borrower_city_measures(self.book, self.borrowers, raw.dim_city).checkpoint()
        self.borrower_disbursed = cust.borrower_measures(self.book, self.borrowers, True).checkpoint()
        self.borrower_all = cust.borrower_measures(self.book, self.borrowers, False).checkpoint()
        self.partner_measures = inst.partner_measures(self.book, self.partners).checkpoint()


def risk_reports(s: SharedInputs) -> dict[str, Callable[[], DataFrame]]:
    """The twenty reports, in their published order, as builders over shared inputs."""
    return {
        "status_distribution": lambda: port.status_distribution(s.book),
        "portfolio_kpis": lambda: port.portfolio_kpis(s.book),
        "portfolio_risk_rates": lambda: port.portfolio_risk_rates(s.book),
        "status_value_share": lambda: port.status_value_share(s.book),
        "portfolio_health_summary": lambda: port.portfolio_health_summary(s.book),
        "city_volume": lambda: geo.city_volume(s.city_measures),
        "city_default_rates": lambda: geo.city_default_rates(s.city_measures),
        "city_exposure": lambda: geo.city_exposure(s.city_measures),
        "city_risk_tiers": lambda: geo.city_risk_tiers(s.city_measures),
        "city_risk_dashboard": lambda: geo.city_risk_dashboard(s.city_measures),
        "customer_loan_summary": lambda: cust.customer_loan_summary(s.borrower_disbursed),
        "customer_defaulters": lambda: cust.customer_defaulters(s.borrower_all),
        "customer_high_exposure": lambda: cust.customer_high_exposure(s.borrower_all),
        "segment_default_rates": lambda: cust.segment_default_rates(s.borrower_disbursed),
        "collection_priority": lambda: cust.collection_priority(s.borrower_all),
        "institution_volume": lambda: inst.institution_volume(s.partner_measures),
        "institution_default_rates": lambda: inst.institution_default_rates(s.partner_measures),
        "institution_loss_contribution": lambda: inst.institution_loss_contribution(s.partner_measures),
        "institution_partner_status": lambda: inst.institution_partner_status(s.partner_measures),
        "institution_scorecard": lambda: inst.institution_scorecard(s.partner_measures),
    }


def _publish_report(spark: SparkSession, name: str, build: Callable[[], DataFrame], out_dir: str, tag: str):
    """Publish one report under ``tag`` unless already there; return its row count."""
    report_dir = os.path.join(out_dir, name)
    done = find_version(spark, report_dir, tag)
    if done is not None:
        return spark.read.parquet(done).count()
    rows = Observation(f"{name}_rows")
    publish(build().observe(rows, F.count(F.lit(1)).alias("rows")), report_dir, tag)
    return rows.get["rows"]


def run_all_risk_reports(spark: SparkSession, data_dir: str, out_dir: str, parallel: int = 4) -> DataFrame:
    """Publish every report to ``<out_dir>/<report>`` and the manifest to ``<out_dir>/_manifest``.

    Reports are independent, so up to ``parallel`` of them are written at once
    (concurrent Spark jobs from one session). Row counts are observed while a
    report is written, without a second pass. Returns the manifest: one row
    per report with its row count.
    """
    tag = input_fingerprint(spark, data_dir)
    manifest_dir = os.path.join(out_dir, "_manifest")
    done = find_version(spark, manifest_dir, tag)
    if done is not None:
        return spark.read.schema(MANIFEST_SCHEMA).parquet(done)
    shared = SharedInputs(spark, data_dir)
    reports = risk_reports(shared)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = {name: pool.submit(_publish_report, spark, name, build, out_dir, tag) for name, build in reports.items()}
        counts = [(name, int(futures[name].result())) for name in reports]
    # Twenty rows: one file keeps the listed order for readers.
    publish(spark.createDataFrame(counts, MANIFEST_SCHEMA).coalesce(1), manifest_dir, tag)
    return read_published(spark, manifest_dir, MANIFEST_SCHEMA)
