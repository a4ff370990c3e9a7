"""Market jobs over the quarterly transaction statistics (``deal_stats``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aqar.operators import market as M
from aqar.plans.ingest import clean_transactions


def summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.transaction_summary(clean_transactions(spark, data_dir))


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly value, deal count and average ticket per property type and group."""
    return summary(spark, data_dir)


def average_value_per_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales average ticket per quarter, one column per property type."""
    return M.average_value_per_txn(summary(spark, data_dir))


def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales ticket index per property type, 100 at each type's first quarter with a ticket."""
    return M.price_index(summary(spark, data_dir))


def price_index_smoothed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales price index after a trailing 4-quarter mean of the ticket."""
    return M.price_index_smoothed(summary(spark, data_dir), n=4)


def volume_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total Sales deal count and value per quarter."""
    return M.volume_trends(summary(spark, data_dir))


def market_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortgages of Units and Villa: per-quarter totals and index, plus all-time Sales deal count."""
    return M.market_slice(summary(spark, data_dir), group="Mortgages", types=("Units", "Villa"))


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average Sales deal count per calendar quarter and seasonality strength."""
    return M.seasonal_profile(summary(spark, data_dir))


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years covered by the clean statistics and years missing in that range."""
    return M.coverage(clean_transactions(spark, data_dir))


def market_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline momentum of Sales value."""
    return M.market_momentum(summary(spark, data_dir))


def credit_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mortgage value against Sales value per quarter."""
    return M.credit_series(summary(spark, data_dir))


def credit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early, recent and latest mortgage-to-sales ratio."""
    return M.credit_profile(M.credit_series(summary(spark, data_dir)))


def ticket_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest Sales ticket per type and change against four observed quarters earlier."""
    return M.ticket_trends(summary(spark, data_dir))


def sales_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each property type's share of Sales value per quarter."""
    return M.sales_mix(summary(spark, data_dir))


def sales_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of each type's Sales value share between the first and last four quarters."""
    return M.sales_mix_shift(summary(spark, data_dir))


def headline_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest Sales count and value with 1- and 4-quarter changes."""
    return M.headline_growth(summary(spark, data_dir))


def index_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest Sales index per type and its change in points."""
    return M.index_movers(M.price_index(summary(spark, data_dir)))


def forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales ticket series per type dated at quarter starts."""
    return M.forecast_series(summary(spark, data_dir))


def translate_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arabic label columns translated to English, with counts of disagreement."""
    from aqar.operators.names import translate_label_columns
    from aqar.sources.tables import read_table
    return translate_label_columns(read_table(spark, data_dir, "deal_stats"))

