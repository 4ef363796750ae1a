"""Written result tables read back equal to the jobs that produced them."""

from pyspark.sql import functions as F

from tests.oracle import spark_rows
from tsindicators.plans import ingest


def _same(a, b):
    return sorted(spark_rows(a), key=str) == sorted(spark_rows(b), key=str)


def test_landed_observations_and_quarantine_account_for_every_item(spark, odd, workdir):
    paths = ingest.land_observations(spark, odd, workdir)
    parsed = spark.read.parquet(paths["parsed_observations"])
    rejected = spark.read.parquet(paths["rejected_items"])
    assert _same(parsed, ingest.parse_observations(spark, odd))
    assert _same(rejected, ingest.rejected_items(spark, odd))
    items = ingest.response_status(spark, odd).where("status = 'ok'").agg(F.sum("n_items")).first()[0]
    assert parsed.count() + rejected.count() == items
