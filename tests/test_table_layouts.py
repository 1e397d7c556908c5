"""Streams and CSV readers take tables in every layout they are delivered in."""

from __future__ import annotations

import os
import tempfile

import pytest

from loanscope import jobs
from loanscope.sources.ingest import read_city_csv
from loanscope.sources.tables import read_raw


def test_stream_of_a_table_stored_as_a_folder(spark, sf_tiny):
    folder = tempfile.mkdtemp(prefix="loanscope-layout-")
    events = read_raw(spark, sf_tiny, "loan_status_events")
    events.repartition(3).write.parquet(os.path.join(folder, "loan_status_events.parquet"))
    for job in (jobs.stream_loan_status_feed, jobs.stream_status_event_counts):
        want = sorted(map(tuple, job(spark, sf_tiny).collect()), key=repr)
        assert want and sorted(map(tuple, job(spark, folder).collect()), key=repr) == want


def test_stream_without_its_table_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        jobs.stream_loan_snapshot_ingest(spark, tempfile.mkdtemp(prefix="loanscope-layout-"))


def test_quote_characters_in_csv_names_survive(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="loanscope-layout-"), "city.csv")
    with open(path, "w", encoding="utf-8-sig", newline="") as file:  # made-up city names
        file.write('city_id,city_name,state_id,tier_classification\r\n1,"New" Town,2,Tier1\r\n2,"Old,3,\r\n')
    assert sorted(tuple(r) for r in read_city_csv(spark, path).collect()) == [(1, '"New" Town', 2, "Tier1"), (2, '"Old', 3, None)]
