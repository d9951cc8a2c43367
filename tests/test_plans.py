"""Plan shapes that matter at scale."""

import contextlib
import io
import re

import pytest

from trackside.feeds import TRAINS
from trackside.operators.quality import column_profile, quality_report
from trackside.operators.repair import repaired_standard
from trackside.operators.standardize import standardize_events
from trackside.plans.backfill import document_events
from trackside.plans.store import Table
from trackside.plans.zones import standardize_messages
from trackside.queries import analytics, common, zones
from trackside.session import stored
from trackside.sources import tables
from trackside.sources.snapshots import split_snapshots


def _plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _report_plan(spark, data_dir):
    return _plan(quality_report(common.events(spark, data_dir, columns=[*TRAINS.key, "departureDate"]), common.REPORT_TIME))


def test_latest_per_key_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(common.standard(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan


def _merged(spark, data_dir):
    return standardize_messages(common.messages(spark, data_dir))


def _repaired(spark, data_dir):
    return repaired_standard(common.messages(spark, data_dir), tables.load(spark, data_dir, "stations"))


def _documents(spark, data_dir):
    documents = split_snapshots(tables.load(spark, data_dir, "api_snapshots"))
    return standardize_events(document_events(stored(documents, "documents")), keep_helpers=True)


@pytest.mark.parametrize("job", [_merged, common.standard, _repaired, _documents])
def test_messages_are_dealt_out_before_their_events_are_sorted(spark, sf0001, job):
    steps = re.findall(r"^\(\d+\) (\w+)", _plan(job(spark, sf0001)), flags=re.M)
    assert steps.index("Exchange") < steps.index("Generate") < steps.index("Sort")


@pytest.mark.parametrize("job", [
    zones.partitioned_merge,
    zones.first_load,
    zones.merged_batches,
    zones.stale_merge,
    zones.newer_wins_merge,
    zones.landing_rebuild,
    zones.replayed_run,
    zones.full_run,
])
def test_standard_rows_are_built_from_dealt_out_messages(spark, sf0001, monkeypatch, job):
    plans, write = [], Table._write
    monkeypatch.setattr(Table, "_write", lambda table, df, *args: (plans.append(_plan(df)), write(table, df, *args)))
    plans.append(_plan(job(spark, sf0001)))
    assert "hashpartitioning(_owner" in re.split(r"^\(\d+\) Generate", plans[0], flags=re.M)[0]


def test_documents_are_parsed_once(spark, sf0001):
    assert _plan(common.standard(spark, sf0001)).count("from_json(") == 1
    assert _report_plan(spark, sf0001).count("from_json(") == 1


def test_report_is_one_scan_without_python(spark, sf0001):
    plan = _report_plan(spark, sf0001)
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("job", [analytics.rescheduled])
def test_feed_is_scanned_and_parsed_once(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, flags=re.M)) == 1
    assert plan.count("from_json(") == 1 and "Expand" not in plan


def test_profile_of_no_rows_is_all_zeros(spark, sf0001):
    rows = column_profile(common.events(spark, sf0001).limit(0), ["scheduledTime", "trainNumber"]).collect()
    assert [tuple(r) for r in rows] == [("scheduledTime", 0, 0, 0, 0), ("trainNumber", 0, 0, 0, None)]


def test_report_parses_only_what_it_needs(spark, sf0001):
    plan = _report_plan(spark, sf0001)
    assert "scheduledTime" in plan and "operatorShortCode" not in plan and "liveEstimateTime" not in plan
