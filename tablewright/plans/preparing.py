"""Feature preparation: vector assembly, categorical encoding and the train/test split."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.datasets import (
    SALES_LABEL,
    SALES_FEATURES,
    SIGNAL_COLUMNS,
    SPEND_COLUMNS,
)
from tablewright.features import encoding, vectors
from tablewright.features.categories import CategoryIndexer, indexed_name
from tablewright.features.encoding import OneHotCategoryEncoder, get_encoded_column_name
from tablewright.features.vectors import SlotIndexer, convert_features_to_arrays
from tablewright.operators import sampling
from tablewright.operators.columnwise import union_with_label
from tablewright.plans.campaigns import read_campaigns_with_briefs
from tablewright.sources.store import Store
from tablewright.sources.tables import read_table


def labelled_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled campaign examples with the spend columns as features and sales as label."""
    campaigns = read_table(spark, data_dir, "ad_campaigns")
    examples = vectors.assemble_labelled(
        campaigns, SPEND_COLUMNS, SALES_LABEL, keep=["campaign_id"]
    )
    return examples.select("campaign_id", "label", "features")


def labelled_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build labelled campaign examples by column position: key, features, label."""
    campaigns = read_table(spark, data_dir, "ad_campaigns")
    return vectors.assemble_labelled_by_last_column(
        campaigns, keep=campaigns.columns[:1]
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each account's 200 signals into a vector, imputing missing values with zero."""
    accounts = read_table(spark, data_dir, "account_signals")
    return vectors.assemble_imputed(accounts, SIGNAL_COLUMNS, keep=["account_id"])


def index_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble complete accounts into vectors, indexing features with at most four categories."""
    accounts = read_table(spark, data_dir, "account_signals")
    return vectors.index_categorical_slots(
        accounts, SIGNAL_COLUMNS, keep=["account_id"]
    )


def fitted_vector_indexer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply an indexer fitted on the training campaigns to held-out campaigns and budget plans.

    The indexer is fitted once, so category indices are consistent across datasets.
    ``unseen`` flags rows with a category that is absent from the training set.
    """
    key_columns = ["row_id", "revision"]
    campaigns = read_table(spark, data_dir, "ad_campaigns").selectExpr(
        "campaign_id AS row_id", "0 AS revision", *SALES_FEATURES
    )
    plans = read_table(spark, data_dir, "ad_plans").selectExpr(
        "plan_id AS row_id", "revision", *SALES_FEATURES
    )
    train, test = sampling.split(campaigns, "row_id")
    indexer = SlotIndexer().fit(vectors.assemble_unlabelled(train, SALES_FEATURES))

    new_rows = union_with_label(
        "source", {"campaign": test, "plan": plans.dropDuplicates(key_columns)}
    )
    return indexer.transform(
        vectors.assemble_unlabelled(new_rows, SALES_FEATURES, ["source", *key_columns])
    ).select(
        "source",
        *key_columns,
        "indexed_features",
        F.lit(indexer.categorical_slots).cast("array<int>").alias("categorical_slots"),
        F.expr(indexer.holds_unseen).alias("unseen"),
    )


def index_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the payments' product codes and email domains by descending frequency."""
    columns = ["product_code", "email_domain"]
    payments = read_table(spark, data_dir, "card_transactions").select(
        "transaction_id", *columns
    )
    return CategoryIndexer(columns).fit(payments).transform(payments)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the briefs' high-cardinality agency column as a sparse vector."""
    briefs = (
        read_table(spark, data_dir, "campaign_briefs")
        .select("campaign_id", "agency")
        .dropna()
    )
    pipeline = Pipeline(
        stages=[CategoryIndexer(["agency"]), OneHotCategoryEncoder(["agency"])]
    )
    encoded = pipeline.fit(briefs).transform(briefs)
    return encoded.select(
        "campaign_id",
        "agency_indexed",
        encoding.one_hot_size(get_encoded_column_name("agency")).alias("n_slots"),
        encoding.one_hot_indices(get_encoded_column_name("agency")).alias("hot_slots"),
    )


def encode_supervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each campaign's objective, format and spend as a labelled example."""
    categorical = ["objective", "ad_format"]
    campaigns = read_campaigns_with_briefs(spark, data_dir, categorical)
    return convert_features_to_arrays(
        encoding.encode_examples(
            campaigns, "campaign_id", categorical, SPEND_COLUMNS, SALES_LABEL
        )
    )


def encode_unsupervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode device type, screen width (categorical) and trust score as unlabelled vectors."""
    checks = read_table(spark, data_dir, "device_checks")
    categorical = ["device_type", "screen_width"]
    return convert_features_to_arrays(
        encoding.encode_examples(checks, "check_id", categorical, ["trust_score"])
    )


def fitted_stage_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode held-out briefs with a pipeline fitted on training briefs and flag unseen categories.

    The indexer is fitted separately, and the pipeline reuses it without refitting.
    """
    categorical = ["ad_format", "agency"]
    briefs = read_table(spark, data_dir, "campaign_briefs")
    complete_briefs = briefs.select("campaign_id", *categorical, "run_weeks").dropna()
    train, test = sampling.split(complete_briefs, "campaign_id")

    indexer = CategoryIndexer(categorical).fit(train)
    encoder = OneHotCategoryEncoder(["ad_format"], drop_last=False)
    assembler = VectorAssembler(
        inputCols=[get_encoded_column_name("ad_format"), "run_weeks"],
        outputCol="features",
    )
    pipeline_model = Pipeline(stages=[indexer, encoder, assembler]).fit(train)

    unseen_condition = " OR ".join(
        f"{indexed_name(column)} = {vocabulary.size}"
        for column, vocabulary in indexer.vocabularies.items()
    )
    return convert_features_to_arrays(pipeline_model.transform(test)).select(
        "campaign_id",
        *map(indexed_name, categorical),
        F.expr(unseen_condition).alias("unseen"),
        "features",
    )


def train_test_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the payments 60/40 deterministically and return each row's split assignment.

    Writes the tables ``train`` and ``test`` with all columns. Duplicates of a payment are assigned
    to the same split.
    """
    payments = read_table(spark, data_dir, "card_transactions")
    train, test = sampling.split(payments, "transaction_id")
    splits = Store(spark, output_dir).replace_all(
        {"train": lambda: train, "test": lambda: test}
    )
    return union_with_label("split", splits).select(
        "transaction_id", "product_code", "amount", "split"
    )
