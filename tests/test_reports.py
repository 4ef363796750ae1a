"""Stored reports equal their full recomputation after every load, also after one that stopped."""

from collections import Counter

import pytest

from tests.oracle import spark_rows
from tsindicators.plans import reports, views
from tsindicators.plans.views import curated
from tsindicators.schemas import CURATED_TABLES, TABLE_SCHEMAS
from tsindicators.sources import sinks
from tsindicators.sources.tables import newest_pointer, read_table, share_tables


def _summary(spark, base):
    return Counter(spark_rows(views.monthly_summary(spark, base)))


def _assert_current(spark, warehouse):
    for name in reports.REPORT_KEYS:
        stored = Counter(spark_rows(read_table(spark, warehouse, name)))
        whole = reports._report(name, curated(spark, warehouse)).select(*TABLE_SCHEMAS[name].names)
        assert stored == Counter(spark_rows(whole)), name


def test_touched_months_complete_the_earlier_summary(spark, odd, workdir, monkeypatch):
    before, touched = _summary(spark, odd), Counter(spark_rows(reports.refresh_reports(spark, odd)))
    months = {tuple(r) for r in reports._months(reports._deltas(spark, odd, odd)).collect()}
    assert months and touched
    share_tables(spark, odd, workdir, CURATED_TABLES)
    # The reports are first stored as they are before the load; the load then stops after its first report.
    for name in reports.REPORT_KEYS:
        sinks.replace_table(reports._report(name, curated(spark, odd)), workdir, name, TABLE_SCHEMAS[name])
    replace, done = sinks.replace_table, []

    def stop(rows, warehouse, name, schema):
        if done:
            raise RuntimeError("stopped")
        done.append(name)
        replace(rows, warehouse, name, schema)

    with monkeypatch.context() as patched:
        patched.setattr(sinks, "replace_table", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            reports.update_reports(spark, odd, workdir)
    reports.update_reports(spark, odd, workdir)
    _assert_current(spark, workdir)
    kept = Counter({r: n for r, n in before.items() if (r[0], r[2], r[3]) not in months})
    assert kept + touched == _summary(spark, workdir)
    pointers = {name: newest_pointer(spark, workdir, name) for name in TABLE_SCHEMAS}
    reports.update_reports(spark, odd, workdir)
    assert pointers == {name: newest_pointer(spark, workdir, name) for name in TABLE_SCHEMAS}


def test_first_run_stores_whole_reports(spark, odd, workdir):
    reports.update_reports(spark, odd, workdir)
    _assert_current(spark, workdir)
