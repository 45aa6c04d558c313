"""Lifecycle jobs for sales features and models: versioning, retraining and batch scoring."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, try_divide, when

from featloom.functions.metrics import rmse
from featloom.functions.numeric import sum_or_zero
from featloom.models.linear import LinearModel, Moments, grouped_moments, moments
from featloom.operators.history import history_window, lag_name, with_lags
from featloom.plans import job
from featloom.plans.retail.regressions import LAG_FEATURES, lag_examples
from featloom.plans.retail.sales import (
    ITEM,
    LAGS,
    LAST_MONTH_UNITS,
    PERIOD,
    PRICE,
    SHOP,
    UNITS,
    WARM_UP_PERIODS,
    clip_units,
    last_period,
    monthly_units,
    build_lagged_panel,
)
from featloom.session import materialize, create_small_dataframe
from featloom.sources.tables import load_table
from featloom.sources.versions import VersionedFolder, VersionedTable
from featloom.sources.workspace import Workspace

RETRAINING_LOG = {
    PERIOD: "INT",
    "intercept": "DOUBLE",
    "slope": "DOUBLE",
    "candidate_rmse": "DOUBLE",
    "incumbent_rmse": "DOUBLE",
    "deployed_period": "INT",
}


@job
def versioned_feature_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally merge the last two months into the item features, roll back one, and return all versions."""
    sales = load_table(spark, data_dir, "daily_sales")
    latest_period = last_period(sales)
    table = Workspace(spark, work_dir).table("item_features")
    # Each step publishes one version, so a restart uses the version count to skip completed steps.
    for period in (latest_period - 2, latest_period - 1, latest_period)[
        table.latest() :
    ]:
        merge_months(table, sales, through=period)
    if table.latest() == 3:
        table.roll_back(2)
    return item_feature_history(table)


def merge_months(table: VersionedTable, sales: DataFrame, through: int) -> None:
    """Merge sales up to and including period ``through`` into a new table version; no-op if already merged.

    Only the new months' sales are read, because the stored totals are additive.
    """
    watermark = table.notes().get("through_period")
    if watermark is not None and through <= watermark:
        return
    is_new = (
        col(PERIOD) <= through
        if watermark is None
        else col(PERIOD).between(watermark + 1, through)
    )
    new_rows = sales.filter(is_new).select(
        ITEM,
        lit(1).alias("n_rows"),
        col(UNITS).alias("units"),
        col(PRICE).alias("price_sum"),
        col(PRICE).isNotNull().cast("int").alias("n_prices"),
        col(PERIOD).alias("last_period"),
    )
    by_item = (
        new_rows if watermark is None else new_rows.unionByName(table.read())
    ).groupBy(ITEM)
    sums = [
        sum_or_zero(name).alias(name)
        for name in ("n_rows", "units", "price_sum", "n_prices")
    ]
    table.write(
        by_item.agg(*sums, F.max("last_period").alias("last_period")),
        through_period=through,
    )


def item_feature_history(table: VersionedTable) -> DataFrame:
    """Return the item features of all versions, with each row's ``change`` type relative to the previous version."""
    versions = [
        table.read(version).withColumn("version_no", lit(version))
        for version in range(1, table.latest() + 1)
    ]
    history = with_lags(
        reduce(DataFrame.union, versions),
        history_window([ITEM], "version_no"),
        {"n_rows": [1]},
    )
    prev_n_rows = col(lag_name("n_rows", 1))
    change_type = when(prev_n_rows.isNull(), "inserted").when(
        prev_n_rows != col("n_rows"), "updated"
    )
    return history.select(
        "version_no",
        ITEM,
        "n_rows",
        "units",
        try_divide("price_sum", "n_prices").alias("mean_price"),
        "last_period",
        change_type.otherwise("unchanged").alias("change"),
    )


@job
def dynamic_retraining(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, months: int = 6
) -> DataFrame:
    """Retrain on the preceding year for each recent month, and deploy a candidate only if it beats the incumbent."""
    sales = load_table(spark, data_dir, "daily_sales")
    latest_period = last_period(sales)
    periods = range(latest_period - months + 1, latest_period + 1)
    registry = Workspace(spark, work_dir).model("monthly_candidates")
    retrain(registry, sales, periods)
    log_entries = [
        version.notes
        for version in registry.history()
        if version.notes[PERIOD] in periods
    ]
    schema = ", ".join(f"{name} {dtype}" for name, dtype in RETRAINING_LOG.items())
    return create_small_dataframe(
        spark,
        [[entry[name] for name in RETRAINING_LOG] for entry in log_entries],
        schema,
    )


def retrain(
    registry: VersionedFolder, sales: DataFrame, periods: range, lookback: int = 12
) -> None:
    """Fit, evaluate and register a candidate model for each period after the last one in the registry.

    Each entry records which period's candidate is deployed from then on, so the registry holds both the deployment
    history and every model available for rollback. All pending periods are processed in two passes over the data.
    """
    state = registry.notes()
    pending_periods = [
        period for period in periods if not state or period > state[PERIOD]
    ]
    if not pending_periods:
        return
    recent_sales = sales.filter(
        col(PERIOD).between(pending_periods[0] - lookback - 1, pending_periods[-1])
    )
    cells = materialize(build_lagged_panel(recent_sales).drop(SHOP, ITEM))
    moments_by_period = grouped_moments(cells, [LAST_MONTH_UNITS, "y"], col(PERIOD))

    deployed_period = state.get("deployed_period")
    models = (
        {}
        if deployed_period is None
        else {deployed_period: load_candidate_model(registry, deployed_period)}
    )
    for period in pending_periods:
        train_moments = Moments.pooled(
            [LAST_MONTH_UNITS, "y"],
            (m for p, m in moments_by_period.items() if 0 < period - p <= lookback),
        )
        if train_moments.varies(LAST_MONTH_UNITS):
            models[period] = train_moments.fit([LAST_MONTH_UNITS], "y")
    errors = _compute_rmse_by_period(
        cells.filter(col(PERIOD) >= pending_periods[0]), models
    )

    for period in pending_periods:
        candidate_rmse = errors.get((period, period))
        incumbent_rmse = errors.get((period, deployed_period))
        if candidate_rmse is not None and (
            incumbent_rmse is None or candidate_rmse < incumbent_rmse
        ):
            deployed_period = period
        model = models.get(period)
        model_params = (
            (model.intercept, model.coefficients[LAST_MONTH_UNITS])
            if model
            else (None, None)
        )
        entry = dict(
            zip(
                RETRAINING_LOG,
                (
                    period,
                    *model_params,
                    candidate_rmse,
                    incumbent_rmse,
                    deployed_period,
                ),
            )
        )
        registry.record(**entry, training_periods=[period - lookback, period - 1])


def load_candidate_model(registry: VersionedFolder, period: int) -> LinearModel:
    """Load the linear model fitted for a period, whether or not it is deployed."""
    metadata = next(
        version.notes
        for version in registry.history()
        if version.notes[PERIOD] == period
    )
    return LinearModel(metadata["intercept"], {LAST_MONTH_UNITS: metadata["slope"]})


@job
def static_serving_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then reload it to publish next month's prediction for every scoring key."""
    workspace = Workspace(spark, work_dir)
    sales = load_table(spark, data_dir, "daily_sales")
    train_serving_model(sales, workspace)
    return publish_predictions(
        sales, load_table(spark, data_dir, "scoring_keys"), workspace
    )


def train_serving_model(sales: DataFrame, workspace: Workspace) -> None:
    """Regress monthly units on their lags over all months after the warm-up, and save the model."""
    examples = lag_examples(sales).filter(col(PERIOD) >= WARM_UP_PERIODS)
    moments(examples, [*LAG_FEATURES, "y"]).fit(LAG_FEATURES, "y").save(
        workspace.model("serving")
    )


def publish_predictions(
    sales: DataFrame, scoring_keys: DataFrame, workspace: Workspace
) -> DataFrame:
    """Replace the serving table with the saved model's predictions. Only the five lagged months are read."""
    model = LinearModel.load(workspace.model("serving"))
    next_period = last_period(sales) + 1
    lagged_periods = {name: next_period - lag for name, lag in zip(LAG_FEATURES, LAGS)}
    cells = monthly_units(sales.filter(col(PERIOD).isin(*lagged_periods.values())), "y")
    lags = cells.groupBy(SHOP, ITEM).agg(
        *[
            F.max(when(col(PERIOD) == period, col("y"))).alias(name)
            for name, period in lagged_periods.items()
        ]
    )
    features = scoring_keys.join(lags, [SHOP, ITEM], "left").fillna(0, LAG_FEATURES)
    prediction = clip_units(model.prediction()).alias("prediction")
    predictions = features.select(
        "key_id", SHOP, ITEM, lit(next_period).alias(PERIOD), prediction
    )
    return workspace.table("predictions").write(
        predictions.sortWithinPartitions("key_id")
    )


def _compute_rmse_by_period(
    cells: DataFrame, models: Mapping[int, LinearModel]
) -> dict[tuple[int, int], float]:
    """Compute each model's RMSE per period, keyed by (evaluation period, model period)."""
    errors = array(
        *[rmse(col("y"), clip_units(model.prediction())) for model in models.values()]
    )
    rows = cells.groupBy(PERIOD).agg(errors).collect()
    return {
        (period, model_period): error
        for period, rmses in rows
        for model_period, error in zip(models, rmses)
    }
