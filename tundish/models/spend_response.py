"""Spend response curves per channel, and reallocation of a fixed budget to maximise payers.

A channel's weekly payers are modelled as a linear trend plus a response to spend::

    payers = base + trend * week + ceiling * adstock / (adstock + half_saturation)

``adstock`` is a weighted mean of past spend whose weights peak at a lag of ``delay_weeks`` and
decay by ``carryover`` per week on either side (see Jin et al., 2017, on carryover and shape
effects). For fixed shape parameters the model is linear and needs only sums of products, so Spark
runs the grid search for all channels at once.

Spend with little variance carries little information about its effect. The ceiling therefore has a
prior that attributes 50% of a channel's payers to spend, with a standard deviation of 25 percentage
points. ``evidence_weight`` is the weight given to the weekly data rather than that prior. The last
weeks are held out to compare the model's error with a trend-only baseline. Budget is reallocated
only for channels that beat the baseline, and by at most 50%, since the model does not establish
causality.

``group_cols`` specifies additional grouping columns, such as a region. Each group has its own
curves and budget.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tundish.functions.rates import sum_columns
from tundish.funnel import EXPORT_DATE
from tundish.operators.grouping import first_by, union_all
from tundish.revenue.costs import aggregate_spend
from tundish.sources.scratch import materialized

# Shape parameter grid. The half-saturation point is ``multiple`` times the mean weekly spend.
SHAPE_GRID = {
    "delay_weeks": [0, 1, 2, 3, 4, 5],
    "carryover": [0.0, 0.3, 0.6],
    "multiple": [0.5, 1.0, 2.0, 4.0],
}
ADSTOCK_WEEKS = 8
HOLDOUT_WEEKS = 8
MIN_SPENDING_WEEKS = 12
DORMANT_WEEKS = 26
PRIOR_SHARE = 0.5
PRIOR_SPREAD = 0.25
MAX_BUDGET_SHIFT = 0.5
BUDGET_STEPS = 100

_SHAPE_COLUMNS = ("delay_weeks", "carryover", "half_saturation_cents")


def get_last_covered_date(spend: DataFrame, payers: DataFrame) -> date:
    """Return the latest spend or payment date, or ``EXPORT_DATE`` if neither table has one.

    Dates after a gap of more than ``DORMANT_WEEKS`` count only if both tables resume. Otherwise a
    single record with a mistyped future year would reset every series and leave it empty.
    """
    spend_dates = spend.select(
        F.col("spend_date").alias("day"), F.lit("spend").alias("table")
    )
    dates = (
        spend_dates.union(payers.select("paid_date", F.lit("payers")))
        .dropna()
        .distinct()
    )
    last_seen = None
    last_covered = None
    active_tables = set()
    for day, table in sorted(dates.collect()):
        if last_seen and (day - last_seen).days > 7 * DORMANT_WEEKS:
            active_tables.clear()
        active_tables.add(table)
        last_seen = day
        last_covered = day if len(active_tables) == 2 else last_covered
    return last_covered or last_seen or EXPORT_DATE


def aggregate_weekly_spend_and_payers(
    spend: DataFrame,
    payers: DataFrame,
    group_cols: Sequence[str] = (),
    as_of: date = EXPORT_DATE,
) -> DataFrame:
    """Aggregate ``cost_cents`` and ``payers`` by week for each channel with spend records.

    ``payers`` has one row per payer, with a ``paid_date``. Week 0 ends on ``as_of`` and earlier
    weeks are negative; missing weeks are filled with zeros. A series starts at its first spend. It
    resets after ``DORMANT_WEEKS`` without spend or payers, so that a record with a mistyped year
    does not add years of zeros.
    """

    def to_week_index(date_col: str) -> Column:
        return F.ceil(F.datediff(date_col, F.lit(as_of)) / 7).alias("week")

    keys = [*group_cols, "channel"]
    week = F.col("week")
    costs = aggregate_spend(
        spend.select("*", to_week_index("spend_date")), *keys, "week"
    )
    conversions = payers.select(
        *keys, to_week_index("paid_date"), F.lit(1).alias("payers")
    )
    current_week = spend.select(
        *keys, F.lit(0).alias("week"), F.lit(0).alias("cost_cents")
    )
    series_window = Window.partitionBy(*keys)
    weeks_to_fill = F.sequence(
        week, F.lead(week, default=1).over(series_window.orderBy(week)) - 1
    )
    reset_week = F.when(
        week - F.lag(week).over(series_window.orderBy(week)) > DORMANT_WEEKS, week
    )
    is_current = F.coalesce(week >= F.max("woke").over(series_window), F.lit(True))
    start_week = F.min(
        F.when(F.col("is_current") & (F.col("cost_cents") > 0), week)
    ).over(series_window)
    has_costs = F.count("cost_cents").over(series_window) > 0
    return (
        union_all([costs, conversions, current_week])
        .filter(week <= 0)
        .groupBy(*keys, "week")
        .agg(*sum_columns("cost_cents", "payers"))
        .withColumns({"weeks": weeks_to_fill, "woke": reset_week})
        .withColumn("is_current", is_current)
        .withColumn("began", F.when(has_costs, F.coalesce(start_week, F.lit(0))))
        .filter(week >= F.col("began"))
        .select(
            *keys, "cost_cents", "payers", F.posexplode("weeks").alias("gap", "week")
        )
        .select(
            *keys,
            "week",
            *(
                F.greatest(F.when(F.col("gap") == 0, F.col(name)), F.lit(0)).alias(name)
                for name in ("cost_cents", "payers")
            ),
        )
    )


def _saturation(spend: Column) -> Column:
    return F.try_divide(spend, spend + F.col("half_saturation_cents"))


def _compute_responses(weekly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expand each week over the shape grid and compute the saturated adstock as ``response``."""
    series_window = Window.partitionBy(*keys)
    ordered_window = series_window.orderBy("week")
    lags = range(ADSTOCK_WEEKS + 1)
    lagged_spend = {
        f"spent_{lag}": F.lag("cost_cents", lag, 0).over(ordered_window) for lag in lags
    }
    grid_df = weekly.withColumns(
        {**lagged_spend, "mean_cost": F.avg("cost_cents").over(series_window)}
    )
    for name, values in SHAPE_GRID.items():
        grid_df = grid_df.withColumn(name, F.explode(F.lit(values)))
    weights = [F.pow("carryover", F.abs(F.col("delay_weeks") - lag)) for lag in lags]
    adstock = sum(
        weight * F.col(lag_col) for weight, lag_col in zip(weights, lagged_spend)
    ) / sum(weights)
    half_saturation = F.col("multiple") * F.col("mean_cost")
    return (
        grid_df.withColumns(
            {"half_saturation_cents": half_saturation, "stock": adstock}
        )
        .withColumn("response", _saturation(F.col("stock")))
        .select(*keys, *_SHAPE_COLUMNS, "week", "cost_cents", "payers", "response")
    )


def fit_response_curves(weekly: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return each channel's best-fitting shape and ceiling, along with the holdout errors.

    ``weekly_cents`` is the mean spend over the holdout weeks. Every channel gets a row, with a
    ``status`` of ``fitted``, ``unnamed`` (null channel), ``too_few_weeks`` (not enough training
    weeks with spend) or ``no_better_than_trend`` (does not beat the trend-only baseline).
    """
    keys = [*group_cols, "channel"]
    is_training = F.col("week") <= -HOLDOUT_WEEKS
    shape_window = Window.partitionBy(*keys, *_SHAPE_COLUMNS)

    def mask_holdout(value: Column) -> Column:
        return F.when(is_training, value)

    def detrend(value: Column) -> Column:
        slope = F.regr_slope(mask_holdout(value), "week").over(shape_window)
        intercept = F.regr_intercept(mask_holdout(value), "week").over(shape_window)
        return value - intercept - slope * F.col("week")

    # With both series detrended, the least-squares estimate of the ceiling is the slope of y on x.
    payers, response, x, y = map(F.col, ("payers", "response", "x", "y"))
    sum_xx, sum_xy = (
        F.sum(mask_holdout(x * other)).over(shape_window) for other in (x, y)
    )
    slope = F.coalesce(F.try_divide(sum_xy, sum_xx), F.lit(0.0))
    rss = F.greatest(
        F.sum(mask_holdout(y * y)).over(shape_window) - slope * sum_xy, F.lit(0.0)
    )
    noise = F.try_divide(
        rss, F.greatest(F.count(mask_holdout(y)).over(shape_window) - 3, F.lit(0))
    )
    full_attribution = F.try_divide(
        *(F.sum(mask_holdout(v)).over(shape_window) for v in (payers, response))
    )
    signal = sum_xx * (full_attribution * PRIOR_SPREAD) ** 2
    weight = F.coalesce(F.try_divide(signal, signal + noise), F.lit(0.0))
    ceiling = F.greatest(
        weight * slope + (1 - weight) * full_attribution * PRIOR_SHARE, F.lit(0.0)
    )

    residual = y - F.col("ceiling_payers") * x
    fits = (
        _compute_responses(weekly, keys)
        .withColumns({"x": detrend(response), "y": detrend(payers)})
        .withColumns({"ceiling_payers": ceiling, "evidence_weight": weight})
        .groupBy(*keys, *_SHAPE_COLUMNS, "ceiling_payers", "evidence_weight")
        .agg(
            F.count_if(is_training & (F.col("cost_cents") > 0)).alias("spending_weeks"),
            F.sum(mask_holdout(residual * residual)).alias("squared_error"),
            F.avg(F.when(~is_training, F.abs(residual))).alias("held_out_error"),
            F.avg(F.when(~is_training, F.abs(y))).alias("trend_only_error"),
            F.avg(F.when(~is_training, F.col("cost_cents"))).alias("weekly_cents"),
        )
    )
    sort_keys = [F.isnull("squared_error"), "squared_error", *_SHAPE_COLUMNS]
    best_fit = first_by(sort_keys, fits.columns[len(keys) :])
    has_too_few_weeks = F.col("spending_weeks") < MIN_SPENDING_WEEKS
    status = (
        F.when(F.isnull("channel"), "unnamed")
        .when(has_too_few_weeks, "too_few_weeks")
        .when(F.col("held_out_error") < F.col("trend_only_error"), "fitted")
        .otherwise("no_better_than_trend")
    )
    curve_cols = (
        *_SHAPE_COLUMNS,
        "ceiling_payers",
        "evidence_weight",
        "held_out_error",
        "trend_only_error",
    )
    return (
        fits.groupBy(*keys)
        .agg(best_fit.alias("best"))
        .select(*keys, "best.*")
        .withColumns(
            {
                "status": status,
                **{
                    name: F.when(~has_too_few_weeks, F.col(name)) for name in curve_cols
                },
            }
        )
        .drop("squared_error")
    )


def propose_budget(curves: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Reallocate the weekly budget across fitted channels as ``proposed_weekly_cents``.

    Each channel starts at its minimum allowed spend, and the remaining budget is allocated greedily
    in small steps, ordered by marginal payers per cent. This is optimal because the curves are
    concave. All other channels keep their budget.
    """

    def predict_payers(spend_cents: Column) -> Column:
        return F.col("ceiling_payers") * _saturation(spend_cents)

    curves = materialized(curves)
    budget = F.col("weekly_cents")
    min_budget = budget * (1 - MAX_BUDGET_SHIFT)
    step = budget * (2 * MAX_BUDGET_SHIFT / BUDGET_STEPS)
    step_start = min_budget + step * F.col("step_no")
    marginal_return = F.try_divide(
        predict_payers(step_start + step) - predict_payers(step_start), step
    )
    # This window sorts only BUDGET_STEPS rows per fitted channel.
    ranked_window = Window.partitionBy(*group_cols, "status").orderBy(
        marginal_return.desc(), "step_no", "channel"
    )
    full_window = ranked_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = (
        F.sum(step).over(full_window) / 2 - F.sum(step).over(ranked_window) + step
    )
    reallocated = (
        curves.filter("status = 'fitted'")
        .withColumn("step_no", F.explode(F.sequence(F.lit(0), F.lit(BUDGET_STEPS - 1))))
        .withColumn("bought", F.least(F.greatest(remaining_budget, F.lit(0.0)), step))
        .groupBy(*curves.columns)
        .agg((min_budget + F.sum("bought")).alias("proposed_weekly_cents"))
        .withColumn(
            "extra_weekly_payers",
            predict_payers(F.col("proposed_weekly_cents")) - predict_payers(budget),
        )
    )
    unchanged_cols = {
        "proposed_weekly_cents": budget,
        "extra_weekly_payers": F.lit(0.0),
    }
    return reallocated.unionByName(
        curves.filter("status != 'fitted'").withColumns(unchanged_cols)
    )
