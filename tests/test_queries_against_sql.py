"""Compare every query expressible in SQL with DuckDB on typical, edge-case and empty tables."""

import pytest

from rankloom.queries import exports, matrix, models, run_logs, scoring, text_audits
from tests.support import assert_same_table, run_sql

SQL_BY_QUERY = {
    exports.export_user_factors: exports.USER_MATRIX_SQL,
    exports.export_item_factors: exports.ITEM_MATRIX_SQL,
    text_audits.rejected_rating_lines: text_audits.REJECTED_LINES_SQL,
    text_audits.validate_dense_files: text_audits.DENSE_FILE_HEALTH_SQL,
    text_audits.compare_models: text_audits.MODEL_COMPARISON_SQL,
    matrix.user_counts: matrix.USER_COUNTS_SQL,
    matrix.item_counts: matrix.ITEM_COUNTS_SQL,
    matrix.matrix_shape: matrix.MATRIX_SHAPE_SQL,
    matrix.sum_duplicates: matrix.SUM_DUPLICATES_SQL,
    matrix.build_id_index: matrix.ID_INDEX_SQL,
    matrix.encode_ids: matrix.ENCODED_RATINGS_SQL,
    matrix.assign_blocks: matrix.BLOCKED_RATINGS_SQL,
    matrix.select_stratum: matrix.SELECTED_STRATUM_SQL,
    matrix.stratum_offsets: matrix.STRATUM_OFFSETS_SQL,
    matrix.step_sizes: matrix.STEP_SIZES_SQL,
    matrix.block_balance: matrix.BLOCK_BALANCE_SQL,
    run_logs.convergence_flags: run_logs.CONVERGENCE_FLAGS_SQL,
    run_logs.early_stop_report: run_logs.EARLY_STOP_REPORT_SQL,
    models.upsert_factors: models.UPSERTED_FACTORS_SQL,
    models.factor_delta: models.FACTOR_DELTA_SQL,
    models.factor_delta_by_round: models.FACTOR_DELTA_BY_ROUND_SQL,
    models.promote_updated_model: models.MODEL_PROMOTION_SQL,
    models.model_coverage: models.MODEL_COVERAGE_SQL,
    models.fill_id_gaps: models.DENSE_USER_FACTORS_SQL,
    models.transpose_factors: models.TRANSPOSED_ITEM_FACTORS_SQL,
    scoring.attach_factors: scoring.ATTACHED_FACTORS_SQL,
    scoring.predict_pairs: scoring.PREDICTED_PAIRS_SQL,
    scoring.rating_residuals: scoring.RATING_RESIDUALS_SQL,
    scoring.rating_gradients: scoring.RATING_GRADIENTS_SQL,
    scoring.nonzero_squared_loss: scoring.NONZERO_SQUARED_LOSS_SQL,
    scoring.reconstruction_error: scoring.RECONSTRUCTION_ERROR_SQL,
    scoring.regularized_objective: scoring.REGULARIZED_OBJECTIVE_SQL,
    scoring.error_by_item: scoring.ERROR_BY_ITEM_SQL,
    scoring.error_by_user_activity: scoring.ERROR_BY_USER_ACTIVITY_SQL,
    scoring.baseline_errors: scoring.BASELINE_ERRORS_SQL,
    scoring.worst_fit_ratings: scoring.WORST_FIT_RATINGS_SQL,
}

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_sql_on_typical_tables(spark, small_dir, query):
    assert_same_table(query(spark, small_dir), run_sql(small_dir, SQL_BY_QUERY[query]))


@parametrize_queries
def test_matches_sql_on_edge_case_tables_with_large_table_plans(
    spark, odd_dir, as_if_large, query
):
    assert_same_table(query(spark, odd_dir), run_sql(odd_dir, SQL_BY_QUERY[query]))


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, query):
    assert_same_table(query(spark, empty_dir), run_sql(empty_dir, SQL_BY_QUERY[query]))
