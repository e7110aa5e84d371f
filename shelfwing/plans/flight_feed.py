"""Reports and models over the typed flight feed. Flights are deduplicated, so resent records count once."""

from pyspark.sql import DataFrame, SparkSession

from shelfwing.operators import delay_chains, delay_models, delays
from shelfwing.sources.tables import read_table

FORECAST_YEAR = 2008


def delay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delay percentages by origin and month, by origin, by month and overall."""
    return delays.rollup_delay_rates(read_table(spark, data_dir, "flights"))


def worst_origins_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten airports with the highest delay rate in each month."""
    return delays.rank_worst_origins(read_table(spark, data_dir, "flights"))


def delay_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airport's monthly delays with the same month of the previous year."""
    return delays.compare_year_over_year(read_table(spark, data_dir, "flights"))


def delay_trailing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's delay percentage over a trailing 30-day window."""
    return delays.compute_trailing_rates(read_table(spark, data_dir, "flights"))


def delay_carrier_vs_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's delays with the expected baseline for its airports and months."""
    return delays.compare_carriers_to_baseline(read_table(spark, data_dir, "flights"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of delay duration per airport and month."""
    return delays.estimate_delay_quantiles(read_table(spark, data_dir, "flights"))


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delays that each airport inherits from earlier flights and those it propagates to later ones."""
    return delay_chains.count_propagated_delays(read_table(spark, data_dir, "flights"))


def delay_risk_model(
    spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Train a delay probability model on earlier years and score the later flights."""
    return delay_models.delay_risk(read_table(spark, data_dir, "flights"), year)


def delay_rate_forecast(
    spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Forecast a year's delay rates by origin and month from previous years."""
    return delay_models.monthly_forecast(read_table(spark, data_dir, "flights"), year)
