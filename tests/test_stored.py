"""Stored tables equal a fresh computation, and only what a load touches is written again."""

import os
import shutil

import duckdb
import pytest
from pyspark.sql import functions as F
from staffcast.operators.summaries import month_summaries, range_profile, summary_table
from staffcast.plans.stored_sql import STORED_SQL
from staffcast.sources.tables import read_activity

from .oracle import rows


@pytest.fixture
def three_loads(sf001, tmp_path):
    """The raw tables with the activity that arrived in three months, in a folder of their own."""
    folder = tmp_path / "raw"
    folder.mkdir()
    for name in ("hiring_requests", "registry_responses"):
        shutil.copyfile(os.path.join(sf001, f"{name}.parquet"), folder / f"{name}.parquet")
    duckdb.sql(f"""COPY (SELECT * FROM '{sf001}/provider_activity.parquet' WHERE loaded_at >= '2018-05-01' AND loaded_at < '2018-08-01')
                   TO '{folder}/provider_activity.parquet'""")
    return str(folder)


def test_reloaded_month_replaces_its_own_summary(spark, sf001, tmp_path):
    activity = read_activity(spark, sf001).where("post_pd in (201801, 201802)")
    table = summary_table(spark, str(tmp_path / "summaries"))
    table.merge(month_summaries(activity), None)
    ranges = [(201801, 201801), (201802, 201802), (201801, 201802), (201803, 201803)]

    def totals():
        return {(r.first_month, r.last_month): (r["count"], r.mean, r.p50, r.providers) for r in range_profile(table.read(), ranges).where("measure = 'wrvus'").collect()}

    before = totals()
    # The month comes again without any unit count.
    emptied = activity.where("post_pd = 201802").withColumn("wrvus", F.lit(None).cast("double"))
    assert table.merge(month_summaries(emptied), None) == [201802]
    after = totals()
    assert after[201801, 201801] == before[201801, 201801]
    assert after[201802, 201802] == (0, None, None, 0)
    assert after[201801, 201802] == before[201801, 201801]
    assert (201803, 201803) not in after
