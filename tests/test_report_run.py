"""The twenty-report run finishes missing reports after a stop and writes the manifest last."""

from __future__ import annotations

import os
import tempfile

from loanscope.plans import runner
from loanscope.sources.sinks import complete_versions


def test_rerun_completes_missing_reports_only(spark, sf_tiny):
    out = tempfile.mkdtemp(prefix="loanscope-run-")
    tag = runner.input_fingerprint(spark, sf_tiny)
    shared = runner.SharedInputs(spark, sf_tiny)
    reports = runner.risk_reports(shared)
    # A run that stopped after three reports, before the manifest.
    first = list(reports)[:3]
    for name in first:
        runner._publish_report(spark, name, reports[name], out, tag)
    assert not complete_versions(spark, os.path.join(out, "_manifest"))

    manifest = {r.report_name: r.row_count for r in runner.run_all_risk_reports(spark, sf_tiny, out).collect()}
    assert set(manifest) == set(reports)
    for name in reports:
        versions = complete_versions(spark, os.path.join(out, name))
        assert len(versions) == 1
        assert spark.read.parquet(os.path.join(out, name, versions[0])).count() == manifest[name]

    again = {r.report_name: r.row_count for r in runner.run_all_risk_reports(spark, sf_tiny, out).collect()}
    assert again == manifest
    assert all(len(complete_versions(spark, os.path.join(out, n))) == 1 for n in reports)
