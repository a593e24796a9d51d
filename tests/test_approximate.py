"""Approximate reports stay within their error bounds of the exact answers."""

import math

from nightjar import jobs
from nightjar.plans.reference_sql import _base_ctes

from conftest import register_views, sf_dir


def test_distinct_customers_within_five_percent(spark, duck):
    src = sf_dir()
    register_views(duck, src)
    exact = dict(
        duck.execute(
            f"WITH {_base_ctes()} SELECT strftime(date_trunc('month', orderDate), '%Y-%m-%d') AS m, "
            "count(DISTINCT customerID) FROM first_orders GROUP BY m"
        ).fetchall()
    )
    got = {r.month: r.approx_customers for r in jobs.approx_distinct_customers_monthly(spark, src).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_line_revenue_quantiles_within_rank_bounds(spark, duck):
    src = sf_dir()
    register_views(duck, src)
    values = {}
    for cat, rev in duck.execute(
        f"WITH {_base_ctes()} SELECT p.categoryID, ml.revenue FROM month_lines ml "
        "JOIN products p ON ml.productID = p.productID WHERE ml.revenue IS NOT NULL"
    ).fetchall():
        values.setdefault(cat, []).append(float(rev))
    got = {r.categoryID: r for r in jobs.approx_line_revenue_quantiles(spark, src).collect()}
    assert set(got) == set(values)
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].lines == n
        for q, v in ((0.5, got[cat].p50), (0.95, got[cat].p95)):
            exact = vals[max(0, math.ceil(q * n) - 1)]
            at_most = sum(1 for x in vals if x <= v)
            assert abs(at_most - q * n) <= 0.01 * n or abs(v - exact) <= 0.05 * abs(exact), (cat, q, v, exact)


def test_heavy_hitters_complete_and_close(spark, duck):
    src = sf_dir()
    register_views(duck, src)
    counts = duck.execute(
        f"WITH {_base_ctes()} SELECT month, productID, count(*) AS n, sum(count(*)) OVER (PARTITION BY month) AS total "
        "FROM month_lines WHERE productID IS NOT NULL GROUP BY month, productID"
    ).fetchall()
    got = {(r.month, r.productID): r.approx_lines for r in jobs.approx_top_products_monthly(spark, src).collect()}
    for month, product, n, total in counts:
        share = n / float(total)
        if share >= 0.01:
            assert (month, product) in got
        if share < 0.005:
            assert (month, product) not in got
        if (month, product) in got:
            assert abs(got[(month, product)] - n) <= 0.05 * n
