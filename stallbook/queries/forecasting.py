"""Queries for sales velocity, restock recommendations, backtests and model fitting."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.forecasting import (
    backtest,
    production,
    seasonality,
    unredeemed_risk,
    velocity,
)
from stallbook.forecasting.prior_strength import fit_prior_units
from stallbook.forecasting.season_fit import fit_seasons
from stallbook.jobs.publish import publish
from stallbook.plans.models import Models
from stallbook.quality.checks import find_check_failures
from stallbook.quality.suite import EVIDENCE_CURVE_IS_POSITIVE
from stallbook.settings import Settings
from stallbook.sources.tables import RawData
from stallbook.storage.store import Store

PRODUCTION_PLAN = "production_plan"
UNPLANNED_CANDIDATES = "candidates_without_colourway"
SKUS_WITHOUT_CURVE = "skus_without_season_curve"
SEASON_FIT_METRICS = "season_fit_figures"
RISK_MODEL_METRICS = "risk_model_figures"


def sku_sales_evidence(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Return unweighted and decay-weighted sales and in-stock days per SKU. Weights do not decay during stockouts."""
    return Models.over(spark, data, settings).sales_evidence.selectExpr(
        "sku",
        "life_days",
        "life_units",
        "r180_days",
        "r180_units",
        "season_days",
        "season_units",
        "t_eff",
        "n_eff",
        "kept_eff",
        "resolved_eff",
        "t_eff_ly",
        "n_eff_ly",
    )


def type_month_curve(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Return each product type's seasonal curve: monthly sales per in-stock SKU day, shrunk towards its base rate."""
    curves = seasonality.compute_monthly_curves(
        Models.over(spark, data, settings).evidence_by_type, settings
    )
    return curves.selectExpr(
        "product_type_code",
        "month_start",
        "sku_days",
        "units",
        "type_level",
        "curve_rate",
    )


def type_curve_now(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Return each product type's current seasonal curve value and its recent data coverage."""
    evidence = Models.over(spark, data, settings).evidence_by_type
    current_seasonality = seasonality.compute_current_seasonality(
        seasonality.compute_monthly_curves(evidence, settings),
        seasonality.build_history_calendar(evidence),
    )
    return current_seasonality.selectExpr("product_type_code", "curve_now", "coverage")


def type_rates(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Return velocity, kept share and season index per product type, each shrunk towards the brand-level value."""
    rates = velocity.compute_pooled_rates(
        Models.over(spark, data, settings).evidence_by_type, settings
    )
    return rates.where("product_type_code IS NOT NULL").selectExpr(
        "product_type_code",
        "brand_velocity",
        "brand_velocity_ly",
        "brand_kept_share",
        "type_velocity",
        "type_kept_share",
        "season_index_raw",
    )


def sku_size_index(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Return the sales rate of each SKU's size relative to size M of the same colourway."""
    size_indices = velocity.with_size_index(
        Models.over(spark, data, settings).evidence_by_size, settings
    )
    return size_indices.selectExpr(
        "sku", "product_type_code", "size", "size_ratio_to_m", "size_index"
    )


def sku_velocity(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Estimate each SKU's daily sales rate, shrunk towards the prior for its type and size, with a 95% interval."""
    return Models.over(spark, data, settings).velocities.selectExpr(
        "sku",
        "velocity_prior",
        "velocity_recent",
        "velocity_recent_lo",
        "velocity_recent_hi",
        "own_share",
        "velocity_basis",
        "kept_share",
    )


def sku_restock_rate(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Forecast each SKU's daily sales for the season in which a batch ordered today would arrive."""
    return Models.over(spark, data, settings).restock_rates.selectExpr(
        "sku",
        "velocity_strength",
        "velocity_now",
        "season_index",
        "season_basis",
        "velocity_restock",
        "restock_basis",
    )


def restock_report(
    spark: SparkSession,
    data: RawData,
    store_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish the restock report: days of cover, lost sales, batch sizes and restock candidates."""
    models = Models.over(
        spark, data, settings, reused=["product_descriptions", "stockouts"]
    )
    models.prepare(spark, "sku_code_attributes", "restock_rates", "stockouts")
    return publish(Store(spark, store_dir), models, "restock_report").selectExpr(
        "sku",
        "model_name",
        "size",
        "lifecycle_status",
        "first_stocked_date",
        "units_available_sod",
        "is_stockout_now",
        "stockout_run_days",
        "stockout_days_90",
        "velocity_recent",
        "velocity_recent_lo",
        "velocity_recent_hi",
        "velocity_restock",
        "kept_share",
        "cover_days",
        "lost_units_90",
        "units_ordered_horizon",
        "units_kept_horizon",
        "is_restock_candidate",
    )


def restock_explanation(
    spark: SparkSession,
    data: RawData,
    store_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish the restock report and return its supporting metrics. Also store SKUs with history but no curve."""
    store = Store(spark, store_dir)
    models = Models.over(spark, data, settings)
    report = publish(store, models, "restock_report")
    store.replace(
        SKUS_WITHOUT_CURVE,
        find_check_failures(EVIDENCE_CURVE_IS_POSITIVE, report, models).select(
            "sku", "life_days"
        ),
    )
    return report.selectExpr(
        "sku",
        "life_units_kept",
        "velocity_lifetime",
        "velocity_recent_180",
        "velocity_season_ly",
        "type_curve_on_evidence",
        "velocity_restock_prior",
        "velocity_restock_own_share",
        "restock_lead_days",
        "restock_horizon_days",
    )


def production_plan(
    spark: SparkSession,
    data: RawData,
    store_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Publish print runs and their cash requirements per colourway and size, plus any unplanned restock candidates."""
    store = Store(spark, store_dir)
    models = Models.over(spark, data, settings, reused=["restock_report"])
    store.commit(
        store.stage(
            PRODUCTION_PLAN,
            production.plan_print_runs(models.restock_report, models.unit_costs_staged),
        ),
        store.stage(
            UNPLANNED_CANDIDATES,
            production.find_candidates_without_colourway(models.restock_report),
        ),
    )
    return store.read(PRODUCTION_PLAN)


def velocity_backtest(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Backtest the velocity estimate and a simple baseline against actual sales after each historical cutoff."""
    models = Models.over(spark, data, settings)
    backtest_results = backtest.backtest_velocity(
        models.rate_days, models.sku_code_attributes, settings
    )
    return backtest_results.selectExpr(
        "cutoff_date",
        "sku",
        "target_days",
        "actual_units",
        "predicted_units",
        "baseline_units",
    )


def velocity_interval_coverage(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Measure how often the actual sales rate after a cutoff fell within the interval estimated at that cutoff."""
    models = Models.over(spark, data, settings)
    backtest_results = backtest.backtest_velocity(
        models.rate_days, models.sku_code_attributes, settings
    )
    return backtest.compute_interval_coverage(backtest_results)


def velocity_parameter_search(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Run a grid search over half-life and prior weight, returning each pair's backtest error and flagging the best."""
    models = Models.over(spark, data, settings)
    return backtest.search_parameters(
        models.rate_days, models.sku_code_attributes, settings
    )


def velocity_backtest_bootstrap(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Return the velocity estimate's improvement over the baseline, with a SKU-level bootstrap confidence interval."""
    return backtest.compare_to_baseline(velocity_backtest(spark, data, settings))


def restock_rate_backtest(
    spark: SparkSession, data: RawData, settings: Settings = Settings()
) -> DataFrame:
    """Backtest restock forecasts against actual sales after the lead time, by product type."""
    models = Models.over(spark, data, settings)
    return backtest.backtest_restock_rate(
        models.rate_days, models.sku_code_attributes, settings
    )


def prior_strength_fit(spark: SparkSession, data: RawData) -> DataFrame:
    """Estimate the strength of the velocity prior, in units, from the variance between SKUs."""
    return fit_prior_units(Models.over(spark, data).evidence_by_type)


def sku_season_backfit(
    spark: SparkSession, data: RawData, store_dir: str | None = None
) -> DataFrame:
    """Fit sales as a SKU effect times a type-month effect, and store the iteration count and convergence error."""
    fit = fit_seasons(Models.over(spark, data).evidence_by_type)
    metrics = spark.createDataFrame(
        [(fit.iterations, fit.error)], "passes int, error_as_share_of_tolerance double"
    )
    Store(spark, store_dir).replace(SEASON_FIT_METRICS, metrics)
    return fit.rows


def unredeemed_risk_model(
    spark: SparkSession, data: RawData, store_dir: str | None = None
) -> DataFrame:
    """Fit a model to score each closed order's risk of being unredeemed, and store the held-out log loss."""
    models = Models.over(spark, data)
    features = unredeemed_risk.build_checkout_features(
        models.order_records, models.order_lines_staged, models.business_orders_staged
    )
    fit = unredeemed_risk.fit_risk(features)
    losses = [(fit.test_loss, fit.baseline_test_loss)]
    metrics = spark.createDataFrame(
        losses, "test_log_loss double, test_log_loss_by_payment_type double"
    )
    Store(spark, store_dir).replace(RISK_MODEL_METRICS, metrics)
    return fit.rows.selectExpr("order_id", "data_split", "is_unredeemed", "risk")
