"""Join payments to cards and device checks, and campaign briefs to markets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import wrangle
from tablewright.operators.columnwise import union_with_label
from tablewright.operators.joins import join, join_coverage
from tablewright.operators.ordering import KeyOrder, sort_rows
from tablewright.sources import local
from tablewright.sources.store import Store
from tablewright.sources.tables import read_table

MAX_LOOKUP_ROWS = 100_000


def join_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join payments to device checks, sorted by ascending ``transaction_id``."""
    order = KeyOrder("transaction_id", then="check_id")
    joined = join(
        _read_payments(spark, data_dir),
        _read_device_checks(spark, data_dir),
        "transaction_id",
        "left",
        order=order,
    )
    return sort_rows(joined, order)


def join_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Right join payments to cards, keeping unused cards, sorted by descending ``card_id``."""
    cards = read_table(spark, data_dir, "cards").select(
        "card_id", "network", "funding", "credit_limit"
    )
    order = KeyOrder("card_id", then="transaction_id", descending=True)
    joined = join(
        _read_payments(spark, data_dir), cards, "card_id", "right", order=order
    )
    return sort_rows(joined, order)


def join_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join payments and device checks, sorted by ascending ``transaction_id``."""
    order = KeyOrder("transaction_id", then="check_id")
    joined = join(
        _read_payments(spark, data_dir),
        _read_device_checks(spark, data_dir),
        "transaction_id",
        "full",
        order=order,
    )
    return sort_rows(joined, order)


def join_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched and unmatched rows and keys for joins of payments to cards and to checks."""
    payments = _read_payments(spark, data_dir)
    join_keys = {"cards": "card_id", "device_checks": "transaction_id"}
    coverage = {
        table: join_coverage(payments, read_table(spark, data_dir, table), key)
        for table, key in join_keys.items()
    }
    return union_with_label("right_table", coverage)


def enriched_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate payments and enrich them with card details and the latest device check.

    Missing numeric values are filled with zero. Writes the table ``enriched_transactions``,
    overwriting it on a rerun.
    """
    raw_payments = _read_payments(spark, data_dir).drop("product_code")
    payments = raw_payments.dropDuplicates(["transaction_id"])
    checks = (
        _read_device_checks(spark, data_dir)
        .groupBy("transaction_id")
        .agg(
            F.expr("count(*) AS n_checks"),
            F.expr("max_by(struct(device_type, trust_score), check_id) AS latest"),
        )
    )
    cards = read_table(spark, data_dir, "cards").select("card_id", "network", "funding")
    # Both sides are already unique and partitioned by the key, so the first join adds no shuffle.
    enriched = (
        payments.join(checks, "transaction_id", "left")
        .transform(
            join, cards, "card_id", "left", left_keys=raw_payments.select("card_id")
        )
        .transform(wrangle.concat_as_text, ["network", "funding"], "card_kind")
        .select(
            "transaction_id",
            "card_id",
            "amount",
            "network",
            "funding",
            "card_kind",
            "n_checks",
            "latest.*",
        )
        .transform(wrangle.fill_numeric, columns=["amount", "n_checks", "trust_score"])
    )
    return Store(spark, output_dir).replace("enriched_transactions", enriched)


def local_lookup_table(
    spark: SparkSession, data_dir: str, markets: local.LocalData | None = None
) -> DataFrame:
    """Left join campaign briefs to a market lookup table held on the driver.

    ``markets`` has the columns of the stored markets table, as tuples or lists, as a mapping from
    names to values, or as a pandas DataFrame. If omitted, the stored table is collected, provided
    it fits within ``MAX_LOOKUP_ROWS``.
    """
    stored_markets = read_table(spark, data_dir, "markets")
    if markets is None:
        markets = local.collect_as_tuples(stored_markets, MAX_LOOKUP_ROWS)
    lookup = local.create_dataframe(spark, markets, stored_markets.schema)
    briefs = read_table(spark, data_dir, "campaign_briefs").select(
        "campaign_id", "market_id"
    )
    return join(briefs, lookup, "market_id", "left").select(
        "campaign_id", "market_id", "market_name", "area", "households"
    )


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions").select(
        "transaction_id", "card_id", "amount", "product_code"
    )


def _read_device_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_checks").select(
        "transaction_id", "check_id", "device_type", "device_info", "trust_score"
    )
