"""Forecast each terminal's daily cylinder sales from a linear trend and day-of-week seasonality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldmetrics.functions.dates import Period, date_literal
from fieldmetrics.plans.sales import measures

# Forecasts within this tolerance of zero are treated as floating-point error.
_EPSILON = 1e-6


def terminal_sales_forecast(
    fact: DataFrame, training: Period, horizon: Period
) -> DataFrame:
    """Return forecast and actual cylinders per horizon date for terminals with training-period sales.

    The model is a least-squares regression with one intercept per weekday and a shared daily slope;
    dates without sales count as 0. It has a closed-form solution: the slope comes from regressing
    sales on dates centred within each weekday, and each weekday's line passes through its means.
    All terminals are therefore fitted at once, using windows over one row per terminal and date.
    """
    if horizon.start <= training.end:
        raise ValueError("the horizon must begin after the training period")
    if (training.end - training.start).days < 7:
        raise ValueError(
            "telling a trend from the weekday pattern takes at least eight days"
        )

    in_training = training.holds_date("sale_date")
    day_index = F.datediff("sale_date", date_literal(training.start))
    sales = F.col("total_sales")
    offset = F.col("offset")
    terminal_window = Window.partitionBy("terminal_id")
    weekday_window = Window.partitionBy("terminal_id", F.weekday("sale_date"))

    centred = _gap_filled_daily_sales(fact, training, horizon).withColumns(
        {
            "level": F.avg(F.when(in_training, sales)).over(weekday_window),
            "offset": day_index
            - F.avg(F.when(in_training, day_index)).over(weekday_window),
        }
    )
    sum_of_products = F.sum(
        F.when(in_training, offset * (sales - F.col("level")))
    ).over(terminal_window)
    sum_of_squares = F.sum(F.when(in_training, offset * offset)).over(terminal_window)
    fitted = centred.withColumn(
        "fitted", F.col("level") + offset * sum_of_products / sum_of_squares
    )
    forecast = F.when(F.abs("fitted") <= _EPSILON, 0.0).otherwise(F.col("fitted"))
    return fitted.filter(horizon.holds_date("sale_date")).select(
        "terminal_id", "sale_date", forecast.alias("forecast_sales"), "total_sales"
    )


def forecast_accuracy(forecast: DataFrame) -> DataFrame:
    """Return each terminal's forecast bias and MAE in cylinders per day, and its WAPE as a fraction."""
    error = F.col("forecast_sales") - F.col("total_sales")
    return forecast.groupBy("terminal_id").agg(
        F.sum("total_sales").alias("total_sales"),
        F.avg(error).alias("mean_error"),
        F.avg(F.abs(error)).alias("mean_absolute_error"),
        F.try_divide(F.sum(F.abs(error)), F.sum(F.abs("total_sales"))).alias(
            "relative_error"
        ),
    )


def _gap_filled_daily_sales(
    fact: DataFrame, training: Period, horizon: Period
) -> DataFrame:
    full_period = Period(training.start, horizon.end)
    daily = (
        fact.filter(
            F.col("terminal_id").isNotNull() & full_period.holds_date("sale_date")
        )
        .groupBy("terminal_id", "sale_date")
        .agg(measures.total_sales())
    )
    series = daily.groupBy("terminal_id").agg(
        F.min("sale_date").alias("first_date"),
        F.map_from_entries(F.collect_list(F.struct("sale_date", "total_sales"))).alias(
            "by_date"
        ),
    )
    dates = F.sequence(date_literal(full_period.start), date_literal(full_period.end))
    return (
        series.filter(training.holds_date("first_date"))
        .withColumn("sale_date", F.explode(dates))
        .select(
            "terminal_id",
            "sale_date",
            F.zeroifnull(F.try_element_at("by_date", F.col("sale_date"))).alias(
                "total_sales"
            ),
        )
    )
