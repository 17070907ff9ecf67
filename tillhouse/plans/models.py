"""Predictive jobs: delivery lead days of open purchase lines, monthly absence
hours per store and daily units per product.

All three are robust per-group estimators fitted with Spark aggregates, so
they scale with the groups rather than with a model server:

* lead days: the vendor's median lead over delivered lines (the median
  minimises absolute error), the overall median for a vendor without history;
* absence hours: the store's median monthly hours over the trailing twelve
  months, which shrugs off single heavy months;
* daily units: the product's mean units on the same weekday over the trailing
  52 weeks, keeping the weekly cycle while averaging out noise.

Each has a backtest that refits on earlier data and scores the held-out
period against the simple baseline the business used before.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.calendar import iso_weekday
from tillhouse.operators.spine import date_bounds, dates_for
from tillhouse.plans.context import Warehouse
from tillhouse.plans.sales import product_day_units
from tillhouse.plans.workforce import absence_by_store_month

LEAD_CUTOFF = dt.date(2024, 7, 1)


# Delivery lead days -------------------------------------------------------------

def delivered_leads(purchases: DataFrame) -> DataFrame:
    return purchases.filter(F.col("delivery_status") == "delivered").select(
        "order_id", "line_no", "vendor_id", "order_date", F.col("lead_days").cast("double").alias("lead"))


def fit_lead_model(delivered: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-vendor median lead, one-row overall median)."""
    per_vendor = delivered.groupBy("vendor_id").agg(F.median("lead").alias("vendor_lead"))
    overall = delivered.agg(F.median("lead").alias("overall_lead"))
    return per_vendor, overall


def predict_lead(lines: DataFrame, model: tuple[DataFrame, DataFrame]) -> DataFrame:
    per_vendor, overall = model
    fallback = overall.first()["overall_lead"]
    pred = F.greatest(F.coalesce(F.col("vendor_lead"), F.lit(fallback).cast("double")), F.lit(0.0))
    return (lines.join(per_vendor, "vendor_id", "left")
            .withColumn("predicted_lead_days", pred).drop("vendor_lead"))


def lead_backtest(purchases: DataFrame, cutoff: dt.date = LEAD_CUTOFF) -> dict:
    """Mean absolute error of the model and of the vendor-mean baseline on
    delivered lines ordered from `cutoff`, both fitted on earlier lines."""
    delivered = delivered_leads(purchases)
    train = delivered.filter(F.col("order_date") < F.lit(cutoff))
    test = delivered.filter(F.col("order_date") >= F.lit(cutoff))
    scored = predict_lead(test, fit_lead_model(train))
    means = train.groupBy("vendor_id").agg(F.avg("lead").alias("vendor_mean"))
    overall_mean = train.agg(F.avg("lead")).first()[0]
    base = F.coalesce(F.col("vendor_mean"), F.lit(overall_mean).cast("double"))
    row = (scored.join(means, "vendor_id", "left")
           .agg(F.avg(F.abs(F.col("lead") - F.col("predicted_lead_days"))).alias("model"),
                F.avg(F.abs(F.col("lead") - base)).alias("baseline"), F.count("*").alias("lines"))
           .first())
    return row.asDict()


def lead_predictions(purchases: DataFrame) -> DataFrame:
    model = fit_lead_model(delivered_leads(purchases))
    open_lines = purchases.filter(F.col("delivery_status") == "open").select(
        "order_id", "line_no", "vendor_id", "order_date")
    out = predict_lead(open_lines, model)
    return out.select("order_id", "line_no", "vendor_id", "order_date", "predicted_lead_days",
                      F.date_add("order_date", F.round("predicted_lead_days").cast("int")).alias("predicted_delivery"))


def delivery_lead_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted lead days and delivery date of every purchase line still open."""
    return lead_predictions(Warehouse(spark, source_dir).purchases)


# Monthly absence hours ----------------------------------------------------------

def _add_months(d: dt.date, n: int) -> dt.date:
    y, m = divmod(d.month - 1 + n, 12)
    return dt.date(d.year + y, m + 1, 1)


def absence_hours_model(monthly: DataFrame, last_month: dt.date, window: int = 12) -> DataFrame:
    """Per store: median monthly hours over the `window` months up to last_month."""
    first = _add_months(last_month, -(window - 1))
    recent = monthly.filter((F.col("month") >= F.lit(first)) & (F.col("month") <= F.lit(last_month)))
    return recent.groupBy("home_store_id").agg(
        F.greatest(F.median(F.col("hours").cast("double")), F.lit(0.0)).alias("forecast_hours"))


def absence_forecast(monthly: DataFrame, horizon: int = 3) -> DataFrame:
    _, last = date_bounds(monthly, "month")
    if last is None:
        return monthly.sparkSession.createDataFrame([], "home_store_id bigint, month date, forecast_hours double")
    model = absence_hours_model(monthly, last)
    months = [_add_months(last, k) for k in range(1, horizon + 1)]
    return model.select("home_store_id", F.explode(F.array(*[F.lit(m) for m in months])).alias("month"),
                        "forecast_hours")


def absence_backtest(monthly: DataFrame, horizon: int = 3) -> dict:
    """MAE over store-months of the last `horizon` months: model refitted on the
    months before them, against each store's mean of the three preceding months."""
    _, last = date_bounds(monthly, "month")
    cut = _add_months(last, -horizon)
    model = absence_hours_model(monthly, cut)
    base = (monthly.filter((F.col("month") > F.lit(_add_months(cut, -3))) & (F.col("month") <= F.lit(cut)))
            .groupBy("home_store_id").agg(F.avg(F.col("hours").cast("double")).alias("baseline")))
    test = monthly.filter(F.col("month") > F.lit(cut)).select("home_store_id", "month",
                                                              F.col("hours").cast("double").alias("actual"))
    row = (test.join(model, "home_store_id", "left").join(base, "home_store_id", "left")
           .agg(F.avg(F.abs(F.col("actual") - F.coalesce("forecast_hours", F.lit(0.0)))).alias("model"),
                F.avg(F.abs(F.col("actual") - F.coalesce("baseline", F.lit(0.0)))).alias("baseline"),
                F.count("*").alias("store_months")).first())
    return row.asDict()


def absence_hours_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast absence hours per store for the three months after the last one."""
    return absence_forecast(absence_by_store_month(Warehouse(spark, source_dir).absence))


# Daily units per product --------------------------------------------------------

def demand_model(grid: DataFrame, last_day: dt.date, weeks: int = 52) -> DataFrame:
    """Per product and ISO weekday: mean units over the trailing `weeks` weeks."""
    first = last_day - dt.timedelta(days=7 * weeks - 1)
    recent = grid.filter((F.col("sale_date") >= F.lit(first)) & (F.col("sale_date") <= F.lit(last_day)))
    return (recent.withColumn("iso_weekday", iso_weekday("sale_date"))
            .groupBy("product_id", "iso_weekday").agg(F.avg("units").alias("forecast_units")))


def demand_forecast(grid: DataFrame, last_day: dt.date | None, horizon: int = 28) -> DataFrame:
    if last_day is None:
        return grid.sparkSession.createDataFrame([], "product_id bigint, sale_date date, forecast_units double")
    model = demand_model(grid, last_day)
    products = grid.select("product_id").distinct()
    days = dates_for(products, last_day + dt.timedelta(days=1), last_day + dt.timedelta(days=horizon), "sale_date")
    out = days.withColumn("iso_weekday", iso_weekday("sale_date")).join(model, ["product_id", "iso_weekday"], "left")
    return out.select("product_id", "sale_date",
                      F.greatest(F.coalesce("forecast_units", F.lit(0.0)), F.lit(0.0)).alias("forecast_units"))


def demand_backtest(grid: DataFrame, last_day: dt.date, horizon: int = 28) -> dict:
    """WAPE over the last `horizon` days: model refitted on the days before,
    against the mean of the same weekday in the four preceding weeks."""
    cut = last_day - dt.timedelta(days=horizon)
    train = grid.filter(F.col("sale_date") <= F.lit(cut))
    model = demand_model(train, cut)
    base = demand_model(train, cut, weeks=4).withColumnRenamed("forecast_units", "baseline")
    test = (grid.filter(F.col("sale_date") > F.lit(cut)).withColumn("iso_weekday", iso_weekday("sale_date"))
            .join(model, ["product_id", "iso_weekday"], "left").join(base, ["product_id", "iso_weekday"], "left"))
    row = test.agg(
        F.try_divide(F.sum(F.abs(F.col("units") - F.coalesce("forecast_units", F.lit(0.0)))), F.sum("units")).alias("model"),
        F.try_divide(F.sum(F.abs(F.col("units") - F.coalesce("baseline", F.lit(0.0)))), F.sum("units")).alias("baseline")
    ).first()
    return row.asDict()


def product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast daily units per product for the 28 days after the last sale date."""
    grid, (_, last) = product_day_units(Warehouse(spark, source_dir))
    return demand_forecast(grid, last)
