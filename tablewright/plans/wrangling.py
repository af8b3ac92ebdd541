"""Reshape, clean and sort tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.datasets import (
    PAYMENT_NUMERIC_COLUMNS,
    SALES_LABEL,
    SIGNAL_PREFIX,
    SPEND_COLUMNS,
)
from tablewright.functions.numeric import all_finite, ratio
from tablewright.operators import ordering, wrangle
from tablewright.sources.tables import read_table


def filter_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to accounts with var_100 below 14 and select their signal columns by name."""
    accounts = wrangle.filter_below(
        read_table(spark, data_dir, "account_signals"), "var_100", 14.0
    )
    return wrangle.select_containing(accounts, SIGNAL_PREFIX, keep=["account_id"])


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename campaign columns by position, then by a mapping that swaps two names, then individually."""
    campaigns = read_table(spark, data_dir, "ad_campaigns").select(
        "campaign_id", *SPEND_COLUMNS, SALES_LABEL
    )
    renamed = wrangle.rename_by_position(campaigns, ["id", "a", "b", "c", "d"])
    mapping = {"a": "b", "b": "a", "c": "newspaper", "d": "sales", "z": "y"}
    return wrangle.rename_mapped(renamed, mapping).withColumnRenamed(
        "newspaper", "paper"
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add total spend and sales per unit of spend to each campaign, null where undefined."""
    return (
        read_table(spark, data_dir, "ad_campaigns")
        .withColumn("promo_tier", F.col("promo_tier").cast("double"))
        .withColumn(
            "total_spend",
            F.expr(
                f"if({all_finite(SPEND_COLUMNS)}, {' + '.join(SPEND_COLUMNS)}, NULL)"
            ),
        )
        .withColumn("sales_per_spend", F.expr(ratio(SALES_LABEL, "total_spend")))
    )


def fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace nulls and NaNs with zero in all numeric payment columns."""
    return wrangle.fill_numeric(read_table(spark, data_dir, "card_transactions"))


def round_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round payment measures to two decimal places using half-even rounding."""
    payments = read_table(spark, data_dir, "card_transactions")
    return wrangle.round_floats(
        payments.select("transaction_id", "product_code", *PAYMENT_NUMERIC_COLUMNS)
    )


def concat_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each payment's product code and billing zone into one code, such as G107."""
    input_cols = ["product_code", "billing_zone"]
    payments = read_table(spark, data_dir, "card_transactions").select(
        "transaction_id", *input_cols
    )
    return wrangle.concat_as_text(payments, input_cols, "product_zone")


def global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grand total of each payment measure, to reconcile a load with its source."""
    return wrangle.column_totals(
        read_table(spark, data_dir, "card_transactions"), PAYMENT_NUMERIC_COLUMNS
    )


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's v338 as a share of the grand total and of its card's total."""
    return (
        read_table(spark, data_dir, "card_transactions")
        .select("transaction_id", "card_id", "v338")
        .transform(
            wrangle.with_share_of_group,
            "v338",
            "card_id",
            "card_share",
            and_of_total=True,
        )
        .select("transaction_id", "card_id", "v338_total", "v338_norm", "card_share")
    )


def stack_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union completed campaigns and planned budgets by column name."""
    return wrangle.union_by_name(
        read_table(spark, data_dir, "ad_campaigns"),
        read_table(spark, data_dir, "ad_plans"),
    )


def sort_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all payments in ascending order of amount."""
    payments = read_table(spark, data_dir, "card_transactions").select(
        "transaction_id", "amount"
    )
    return ordering.number_rows(payments, ["amount", "transaction_id"], "sort_position")


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all payments in descending order of email domain."""
    payments = read_table(spark, data_dir, "card_transactions")
    return ordering.number_rows(
        payments.select("transaction_id", "email_domain"),
        [F.desc("email_domain"), "transaction_id"],
        "sort_position",
    )


def preview_top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 payments by amount."""
    payments = (
        read_table(spark, data_dir, "card_transactions")
        .filter(all_finite(["amount"]))
        .select("transaction_id", "card_id", "product_code", "amount")
    )
    return ordering.top_n_rows(
        payments, [F.desc("amount"), "transaction_id"], "sort_position"
    )
