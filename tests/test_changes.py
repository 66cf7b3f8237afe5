"""Changes between catalogs, the revenue trend and disagreeing sources, on small tables made up for the tests."""

from __future__ import annotations

import datetime
from pubrank.plans import jobs

CATALOG = "app_id long, name string, publisher string, developer string, genres string, price_in_eur double, revenue_proxy double"


def test_last_batch_of_the_trend_is_the_current_catalog(spark, small_dir):
    trend = jobs.publisher_revenue_trend(spark, small_dir).toPandas()
    last = trend[trend.batch_no == trend.batch_no.max()].set_index("publisher")
    now = jobs.current_app_catalog(spark, small_dir).toPandas().groupby("publisher").agg(apps=("app_id", "size"), revenue=("revenue_proxy", "sum"))
    assert last.apps.to_dict() == now.apps.to_dict() and (last.revenue - now.revenue).abs().max() < 1e-6
    assert trend.groupby("batch_no").apps.sum().is_monotonic_increasing
