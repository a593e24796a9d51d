"""Monthly category revenue forecast.

Per category, the monthly revenue series (months without sales count as 0,
from the category's first sales month to the last order month overall) is
fitted with an ordinary least-squares trend plus a month-of-year seasonal
term (the mean residual of that calendar month).  The fit uses only sums
(n, sum t, sum y, sum t*t, sum t*y) computed with grouped aggregates, so it is
exact and distributed; forecasts for the next ``horizon`` months are generated
per category with ``sequence`` + ``explode``.  Forecasts are floored at 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightjar.operators.prefix import scalar
from nightjar.plans.marts import TOTAL, category_month_totals


def _month_index(col):
    return F.year(col) * 12 + F.month(col) - 1


def _index_to_label(col):
    year = F.floor(col / 12).cast("int")
    month = (col % 12 + 1).cast("int")
    return F.make_date(year, month, F.lit(1)).cast("string")


def category_series(headers, details, products) -> DataFrame:
    """(categoryID, t, revenue) with gaps filled by 0 up to the last order month."""
    totals = (
        category_month_totals(headers, details, products)
        .where(F.col("month").isNotNull())
        .select("categoryID", _month_index(F.to_date("month")).alias("t"), F.coalesce(F.col(TOTAL), F.lit(0)).cast("double").alias("y"))
    )
    last = scalar(totals.agg(F.max("t")))
    spans = totals.groupBy("categoryID").agg(F.min("t").alias("_first"))
    grid = spans.select("categoryID", F.explode(F.sequence(F.col("_first"), F.lit(last))).alias("t"))
    series = grid.join(totals, ["categoryID", "t"], "left").select("categoryID", "t", F.coalesce("y", F.lit(0.0)).alias("y"))
    return series


def monthly_revenue_forecast(headers, details, products, horizon: int = 6) -> DataFrame:
    """Forecast revenue per category for the ``horizon`` months after the last order month."""
    series = category_series(headers, details, products)
    fit = series.groupBy("categoryID").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("t").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("t") * F.col("y")).alias("sty"),
        F.max("t").alias("last_t"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("n"))
    residuals = series.join(fit.select("categoryID", "slope", "intercept"), "categoryID").select(
        "categoryID",
        (F.col("t") % 12).alias("moy"),
        (F.col("y") - (F.col("intercept") + F.col("slope") * F.col("t"))).alias("r"),
    )
    seasonal = residuals.groupBy("categoryID", "moy").agg(F.avg("r").alias("season"))
    future = fit.select(
        "categoryID", "slope", "intercept", "n", F.explode(F.sequence(F.col("last_t") + 1, F.col("last_t") + horizon)).alias("t")
    ).withColumn("moy", F.col("t") % 12)
    out = future.join(seasonal, ["categoryID", "moy"], "left")
    value = F.col("intercept") + F.col("slope") * F.col("t") + F.coalesce("season", F.lit(0.0))
    return out.select(
        "categoryID",
        _index_to_label(F.col("t")).alias("month"),
        F.greatest(value, F.lit(0.0)).alias("forecast_revenue"),
        F.col("slope").alias("trend_per_month"),
        F.col("n").alias("history_months"),
    )
