"""Day boundaries, month labels and CSV timestamps do not depend on the session time zone."""

import pytest
from nightjar import jobs
from nightjar.plans.reference_sql import reference_sql
from conftest import assert_same_rows, register_views, sf_dir

NAMES = ["late_arrival_report", "duplicate_line_report", "stream_daily_extract_revenue", "supplier_monthly_revenue",
         "csv_round_trip", "order_version_history"]

@pytest.mark.parametrize("name", NAMES)
def test_in_other_time_zone(spark, duck, name):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        source = sf_dir("sf0.01")
        register_views(duck, source)
        expected = duck.execute(reference_sql(name)).fetchall()
        df = getattr(jobs, name)(spark, source)
        assert_same_rows([tuple(r) for r in df.collect()], expected)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
