"""Physical plan shapes: shuffles per job, no Python outside the fetch, pushed filters."""

import re

import pytest

from tsindicators.plans import ingest, quality, transforms, views


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _exchanges(plan):
    return len(re.findall(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobin)", plan))


@pytest.fixture()
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize(
    "job", [transforms.table_ipc, transforms.table_uf, transforms.table_dolar, transforms.table_imacec]
)
def test_one_shuffle_and_one_sort_per_transform(spark, sf001, static_plans, job):
    plan = _plan(job(spark, sf001))
    assert _exchanges(plan) == 1
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert "PushedFilters: [IsNotNull(indicador), EqualTo(indicador," in plan


def test_windows_are_never_single_partition(spark, sf001, static_plans):
    for job in (transforms.rolling_sum, transforms.pct_change, transforms.month_end_flag):
        plan = _plan(job(spark, sf001))
        assert "SinglePartition" not in plan
        assert "hashpartitioning(serie_id" in plan


@pytest.mark.parametrize(
    "job",
    [
        transforms.table_dolar,
        quality.quality_gate,
        views.monthly_summary,
        ingest.parse_observations,
        ingest.response_status,
    ],
)
def test_no_python_in_plans(spark, sf001, static_plans, job):
    plan = _plan(job(spark, sf001))
    for node in ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_projection_reaches_the_scan(spark, sf001, static_plans):
    plan = _plan(views.uf_monthly_stats(spark, sf001))
    assert "ReadSchema: struct<territorio:string,anio:bigint,mes:bigint,valor_uf:double>" in plan
