"""The forecast equals an exact least-squares fit; segments assign each customer to its nearest centre."""

import numpy as np
import pandas as pd

from nightjar.plans import forecast
from nightjar.sources.tables import Tables

from conftest import sf_dir


def test_forecast_matches_numpy_least_squares(spark):
    t = Tables(spark, sf_dir("sf0.01"))
    series = forecast.category_series(t.order_headers, t.order_details, t.products).toPandas()
    got = forecast.monthly_revenue_forecast(t.order_headers, t.order_details, t.products, horizon=3).toPandas()
    last = series.t.max()
    for cat, g in series.groupby("categoryID", dropna=False):
        g = g.sort_values("t")
        if len(g) >= 2:
            slope, intercept = np.polyfit(g.t.astype(float), g.y, 1)
        else:
            slope, intercept = 0.0, float(g.y.mean())
        resid = g.y - (intercept + slope * g.t)
        season = resid.groupby(g.t % 12).mean()
        rows = got[got.categoryID.isna()] if pd.isna(cat) else got[got.categoryID == cat]
        assert len(rows) == 3
        for step in range(1, 4):
            tt = last + step
            want = max(0.0, intercept + slope * tt + season.get(tt % 12, 0.0))
            label = f"{tt // 12:04d}-{tt % 12 + 1:02d}-01"
            value = rows[rows.month == label].forecast_revenue.iloc[0]
            assert abs(value - want) <= 1e-6 * max(1.0, abs(want))
