"""Table profiling: summary statistics, distributions and correlations."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.datasets import (
    BIN_EDGES_0_TO_100,
    SELECTED_SIGNAL_COLUMNS,
    PAYMENT_NUMERIC_COLUMNS,
    SALES_COLUMNS,
    SIGNAL_PREFIX,
    SIGNAL_COLUMNS,
)
from tablewright.functions.numeric import all_finite
from tablewright.operators import correlation, distributions, profile, quality, sampling
from tablewright.operators.columnwise import (
    FLOAT_TYPES,
    columns_containing,
    columns_of_type,
    union_with_label,
)
from tablewright.sources.tables import read_table

PLOT_SAMPLE_ROWS = 500

_PLOT_COLUMNS = ("target", *SELECTED_SIGNAL_COLUMNS)
_PROFILED_TABLES = ("card_transactions", "account_signals")


def describe_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min and max for the numeric and string payment columns."""
    payments = read_table(spark, data_dir, "card_transactions")
    return profile.describe(payments.drop("transaction_id", "card_id"))


def profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the regression inputs with one row per statistic, including exact quartiles."""
    return profile.summary_table(
        read_table(spark, data_dir, "ad_campaigns"), SALES_COLUMNS
    )


def profile_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact deciles for each account signal."""
    return profile.summary_rows(*_read_signals(spark, data_dir), profile.DECILES)


def profile_per_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute payment amount statistics and exact quartiles per card, regardless of group size."""
    payments = read_table(spark, data_dir, "card_transactions").filter(
        "card_id IS NOT NULL"
    )
    return profile.quartile_profile(payments, ["amount"], by=["card_id"]).drop(
        "column_name"
    )


def profile_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute statistics and exact quartiles for each signal, grouped by target class."""
    accounts = read_table(spark, data_dir, "account_signals").filter(
        "target IS NOT NULL"
    )
    return profile.quartile_profile(accounts, SIGNAL_COLUMNS, by=["target"])


def exact_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles and deciles of the numeric payment columns."""
    payments = read_table(spark, data_dir, "card_transactions")
    return profile.percentile_table(
        payments, PAYMENT_NUMERIC_COLUMNS, profile.QUARTILES_AND_DECILES
    )


def approx_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and deciles of the floating-point payment and account columns.

    The rank error is at most 0.1 percent.
    """
    inner_percents = profile.QUARTILES_AND_DECILES[1:-1]
    percentiles_by_table = {
        name: profile.approximate_percentile_table(
            df, columns_of_type(df, FLOAT_TYPES), inner_percents
        )
        for name, df in _read_profiled_tables(spark, data_dir).items()
    }
    return union_with_label("table_name", percentiles_by_table)


def skewness_kurtosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness and excess kurtosis of each account signal."""
    return profile.shape(*_read_signals(spark, data_dir))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the payment and account tables."""
    tables = _read_profiled_tables(spark, data_dir)
    return union_with_label(
        "table_name", {name: quality.missing_values(df) for name, df in tables.items()}
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each payment column and flag the categorical ones."""
    return quality.distinct_counts(read_table(spark, data_dir, "card_transactions"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the target and all signals."""
    accounts = read_table(spark, data_dir, "account_signals")
    return correlation.correlations(accounts, ["target", *SIGNAL_COLUMNS])


def sales_correlation_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the regression inputs to detect collinear features."""
    campaigns = read_table(spark, data_dir, "ad_campaigns")
    return correlation.correlation_square(campaigns, SALES_COLUMNS)


def target_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all signals by their absolute correlation with the target."""
    return correlation.rank_by_correlation(*_read_signals(spark, data_dir), "target")


def histogram_equal_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each account signal."""
    return distributions.equal_width_histograms(*_read_signals(spark, data_dir))


def histogram_given_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram of ``var_108`` from 0 to 100 with a bin width of 5."""
    accounts = read_table(spark, data_dir, "account_signals")
    return distributions.histogram(accounts, "var_108", BIN_EDGES_0_TO_100)


def payment_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics and outlier counts for the numeric payment columns."""
    payments = read_table(spark, data_dir, "card_transactions")
    return distributions.box_stats(payments, PAYMENT_NUMERIC_COLUMNS)


def pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms for a pair plot of the target and the first six signals."""
    return distributions.pair_counts(
        read_table(spark, data_dir, "account_signals"), _PLOT_COLUMNS
    )


def pair_plot_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 500 complete accounts for scatter plots."""
    accounts = read_table(spark, data_dir, "account_signals").select(
        "account_id", *_PLOT_COLUMNS
    )
    complete_accounts = accounts.filter(all_finite(_PLOT_COLUMNS))
    return sampling.sample_rows(complete_accounts, "account_id", PLOT_SAMPLE_ROWS)


def _read_signals(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    accounts = read_table(spark, data_dir, "account_signals")
    return accounts, columns_containing(accounts, SIGNAL_PREFIX)


def _read_profiled_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in _PROFILED_TABLES}
