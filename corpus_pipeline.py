"""From raw documents to training sequences: filter, deduplicate, redact and pack.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input columns, including any extra ones, and an empty input produces an empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import jaccard, jobs, pii
from tablewright.llm.staging import materialize
from tablewright.session import build_session
from tablewright.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a rule ensemble fitted on the labelled documents in ``sf_dir``.

    Null text is treated as empty, and duplicate rows are either all kept or all dropped.
    """
    return jobs.fit_quality_model(spark, sf_dir).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    A document whose text is null or has no words forms its own group.
    """
    return jaccard.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with type placeholders and update ``n_chars``; rows without PII are unchanged."""
    redacted = pii.redact_pii("text")
    n_chars = F.when(redacted != F.col("text"), F.length(redacted)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": redacted, "n_chars": n_chars})


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a packed sequence.

    Null or empty text produces a single chunk containing only the end-of-document token.
    """
    return jobs.pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = materialize(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the result as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
