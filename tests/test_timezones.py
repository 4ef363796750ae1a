"""Download days are UTC days whatever the session time zone."""

import pytest

from tests.oracle import assert_same_rows
from tsindicators.plans import load, quality, transforms


@pytest.fixture()
def far_east_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "module,name",
    [
        (transforms, "transform_dispatch"),
        (quality, "future_dated_downloads"),
        (quality, "quality_gate"),
        (load, "refresh_run"),
        (load, "replay_history_load"),
    ],
)
def test_utc_days_in_any_session_zone(far_east_session, odd, module, name):
    df = getattr(module, name)(far_east_session, odd)
    assert_same_rows(df, odd, getattr(module, name.upper() + "_SQL"))
