"""Tests for empty input handling in jobs that eagerly fit models or compute statistics."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tablewright.plans import (
    end_to_end,
    linear_models,
    loading,
    preparing,
    profiling,
    tree_models,
)
from tablewright.streaming import payments, sales

EMPTY_INPUT_ROW_COUNTS = {
    end_to_end.transaction_wrangle_job: 0,
    end_to_end.advertising_regression_job: 5,
    end_to_end.model_chain_job: 0,
    loading.csv_round_trip_job: 0,
    loading.csv_infer_schema: 0,
    loading.csv_scan: 0,
    profiling.describe_mixed_types: 12,
    profiling.approx_distinct_counts: 17,
    profiling.sales_correlation_square: 5,
    profiling.target_correlation_ranking: 200,
    profiling.histogram_given_edges: 20,
    profiling.pair_grid: 0,
    preparing.index_vector: 0,
    preparing.fitted_vector_indexer: 0,
    preparing.encode_supervised: 0,
    linear_models.holdout_r2: 2,
    linear_models.wide_glm: 201,
    linear_models.encoded_regression: 0,
    linear_models.many_category_glm: 0,
    tree_models.ensemble_trees: 0,
    tree_models.boosting_loss_curve: 0,
    payments.stream_running_profile: 7,
    sales.stream_plan_scoring: 0,
}


@pytest.fixture(scope="module")
def empty_data(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_path in Path(small_data).glob("*.parquet"):
        pq.write_table(
            pq.read_schema(table_path).empty_table(), data_dir / table_path.name
        )
    return str(data_dir)


@pytest.mark.parametrize("job", EMPTY_INPUT_ROW_COUNTS)
def test_row_count_on_empty_input(spark, empty_data, job):
    assert len(job(spark, empty_data).collect()) == EMPTY_INPUT_ROW_COUNTS[job]
