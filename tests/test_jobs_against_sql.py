"""Tests that compare each job expressible in SQL with its DuckDB reference query."""

import pytest

from tablewright.plans import (
    end_to_end,
    end_to_end_sql,
    joining,
    joining_sql,
    linear_models,
    linear_models_sql,
    loading,
    loading_sql,
    preparing,
    preparing_sql,
    profiling,
    profiling_sql,
    wrangling,
    wrangling_sql,
)
from tablewright.streaming import payments, payments_sql, sales, sales_sql
from tests.support import assert_matches_sql, get_physical_plan

REFERENCE_SQL = {
    end_to_end.transaction_wrangle_job: end_to_end_sql.WRANGLED_PAYMENTS,
    end_to_end.signal_exploration_job: end_to_end_sql.SIGNAL_STATISTICS,
    loading.csv_infer_schema: loading_sql.FEED_COLUMN_TYPES,
    loading.csv_scan: loading_sql.ADVERTISING_ROWS,
    loading.csv_validate_quarantine: loading_sql.REJECTED_LINES,
    loading.csv_upsert_transactions: loading_sql.MERGED_PAYMENTS,
    loading.csv_round_trip_job: loading_sql.PAYMENTS_WITHOUT_EMPTY_TEXT,
    wrangling.filter_rows: wrangling_sql.LOW_SIGNALS,
    wrangling.rename_columns: wrangling_sql.RENAMED_CAMPAIGNS,
    wrangling.derive_columns: wrangling_sql.SALES_PER_SPEND,
    wrangling.fill_nulls: wrangling_sql.FILLED_PAYMENTS,
    wrangling.round_numeric: wrangling_sql.ROUNDED_PAYMENTS,
    wrangling.concat_columns: wrangling_sql.PRODUCT_ZONES,
    wrangling.global_sum: wrangling_sql.MEASURE_TOTALS,
    wrangling.share_of_total: wrangling_sql.PAYMENT_SHARES,
    wrangling.stack_by_name: wrangling_sql.CAMPAIGNS_AND_PLANS,
    wrangling.sort_ascending: wrangling_sql.PAYMENTS_BY_AMOUNT,
    wrangling.sort_descending: wrangling_sql.PAYMENTS_BY_DOMAIN,
    wrangling.preview_top_rows: wrangling_sql.LARGEST_PAYMENTS,
    joining.join_left: joining_sql.PAYMENTS_WITH_CHECKS,
    joining.join_right: joining_sql.CARDS_WITH_PAYMENTS,
    joining.join_full: joining_sql.ALL_PAYMENTS_AND_CHECKS,
    joining.join_coverage_report: joining_sql.JOIN_COVERAGE,
    joining.enriched_transactions: joining_sql.ENRICHED_PAYMENTS,
    joining.local_lookup_table: joining_sql.BRIEFS_WITH_MARKETS,
    profiling.describe_mixed_types: profiling_sql.PAYMENT_DESCRIPTION,
    profiling.profile_quartiles: profiling_sql.CAMPAIGN_QUARTILES,
    profiling.profile_deciles: profiling_sql.SIGNAL_DECILES,
    profiling.profile_per_card: profiling_sql.AMOUNTS_PER_CARD,
    profiling.profile_by_target: profiling_sql.SIGNALS_PER_TARGET,
    profiling.exact_percentiles: profiling_sql.PAYMENT_PERCENTILES,
    profiling.skewness_kurtosis: profiling_sql.SIGNAL_SHAPE_STATISTICS,
    profiling.missing_value_report: profiling_sql.MISSING_VALUES,
    profiling.correlation_matrix: profiling_sql.SIGNAL_CORRELATIONS,
    profiling.sales_correlation_square: profiling_sql.SALES_CORRELATION_MATRIX,
    profiling.target_correlation_ranking: profiling_sql.TARGET_CORRELATION_RANKS,
    profiling.histogram_equal_bins: profiling_sql.SIGNAL_HISTOGRAMS,
    profiling.histogram_given_edges: profiling_sql.HISTOGRAM_0_TO_100,
    profiling.payment_box_stats: profiling_sql.PAYMENT_BOX_STATS,
    profiling.pair_grid: profiling_sql.PAIRWISE_HISTOGRAMS,
    preparing.labelled_by_name: preparing_sql.SPEND_EXAMPLES,
    preparing.labelled_by_position: preparing_sql.CAMPAIGN_EXAMPLES,
    preparing.assemble_features: preparing_sql.FILLED_SIGNAL_VECTORS,
    preparing.index_vector: preparing_sql.INDEXED_SIGNAL_VECTORS,
    preparing.fitted_vector_indexer: preparing_sql.INDEXED_CAMPAIGNS_AND_PLANS,
    preparing.index_strings: preparing_sql.INDEXED_PAYMENTS,
    preparing.one_hot: preparing_sql.AGENCY_ONE_HOT,
    preparing.encode_supervised: preparing_sql.ENCODED_CAMPAIGNS,
    preparing.encode_unsupervised: preparing_sql.ENCODED_CHECKS,
    preparing.fitted_stage_chain: preparing_sql.ENCODED_HOLDOUT_BRIEFS,
    preparing.train_test_split: preparing_sql.PAYMENT_SPLIT,
    linear_models.linear_regression_job: linear_models_sql.LINEAR_PREDICTIONS,
    linear_models.glm_gaussian_job: linear_models_sql.PENALISED_PREDICTIONS,
    linear_models.training_metrics: linear_models_sql.TRAINING_METRICS,
    linear_models.holdout_r2: linear_models_sql.HOLDOUT_R2,
    linear_models.repeated_holdout_r2: linear_models_sql.R2_PER_SPLIT,
    linear_models.penalty_sweep: linear_models_sql.R2_PER_PENALTY,
    linear_models.actual_vs_predicted: linear_models_sql.PREDICTION_GRID,
    linear_models.error_box_stats: linear_models_sql.ERROR_BOX_STATS,
    linear_models.error_by_segment: linear_models_sql.ERROR_PER_SEGMENT,
    linear_models.regression_per_market: linear_models_sql.FITS_PER_MARKET,
    linear_models.score_plans_saved_model: linear_models_sql.SCORED_PLANS,
    payments.stream_csv_ingest: payments_sql.TOTALS_PER_FILE,
    payments.stream_running_profile: payments_sql.PAYMENT_PROFILE,
    payments.stream_daily_histogram: payments_sql.DAILY_HISTOGRAM,
    sales.stream_linear_refit: sales_sql.FEED_COEFFICIENTS,
    sales.stream_plan_scoring: sales_sql.LATEST_PLAN_SCORES,
    sales.stream_error_monitor: sales_sql.MONTHLY_ERROR,
}

# Jobs that switch strategy when a table is too large to broadcast, sort or hold in local memory.
SIZE_DEPENDENT_JOBS = [
    wrangling.share_of_total,
    wrangling.sort_descending,
    joining.join_left,
    joining.join_right,
    joining.join_full,
    joining.enriched_transactions,
    profiling.exact_percentiles,
    profiling.profile_per_card,
    profiling.profile_by_target,
    preparing.index_strings,
    preparing.fitted_stage_chain,
    linear_models.error_box_stats,
]


@pytest.mark.parametrize("job", REFERENCE_SQL)
def test_job_matches_sql_on_edge_case_data(spark, awkward_data, job):
    result_df = job(spark, awkward_data)
    plan = get_physical_plan(result_df)
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in plan
    assert_matches_sql(result_df, REFERENCE_SQL[job], awkward_data)


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_job_matches_sql_on_large_table_code_paths(
    spark, awkward_data, as_if_large, job
):
    assert_matches_sql(job(spark, awkward_data), REFERENCE_SQL[job], awkward_data)
