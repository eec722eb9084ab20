"""Every job with reference SQL returns what DuckDB computes over the same tables."""

import pytest

from claimrisk.plans import evaluation, preparation, profiling, reserving, roundtrips, simulation, streams, triage

from helpers import assert_matches, duck

CASES = [
    (preparation.claims_validation, preparation.CLAIMS_VALIDATION_SQL),
    (triage.open_claims_upsert, triage.OPEN_CLAIMS_UPSERT_SQL),
    (simulation.severity_reserve_entry, simulation.SEVERITY_RESERVE_ENTRY_SQL),
    (roundtrips.claims_csv_roundtrip, roundtrips.CLAIMS_CSV_ROUNDTRIP_SQL),
    (profiling.table_overview, profiling.TABLE_OVERVIEW_SQL),
    (profiling.claims_preview, profiling.CLAIMS_PREVIEW_SQL),
    (profiling.numeric_summary, profiling.NUMERIC_SUMMARY_SQL),
    (profiling.skew_profile, profiling.SKEW_PROFILE_SQL),
    (profiling.missing_report, profiling.MISSING_REPORT_SQL),
    (profiling.cardinality_report, profiling.CARDINALITY_REPORT_SQL),
    (profiling.value_histogram, profiling.VALUE_HISTOGRAM_SQL),
    (profiling.box_stats, profiling.BOX_STATS_SQL),
    (preparation.log_transform_effect, preparation.LOG_TRANSFORM_EFFECT_SQL),
    (preparation.log_target, preparation.LOG_TARGET_SQL),
    (evaluation.inverse_target, evaluation.INVERSE_TARGET_SQL),
    (preparation.feature_selection, preparation.FEATURE_SELECTION_SQL),
    (preparation.feature_roles, preparation.FEATURE_ROLES_SQL),
    (preparation.fit_vocabulary, preparation.FIT_VOCABULARY_SQL),
    (preparation.label_encode, preparation.LABEL_ENCODE_SQL),
    (preparation.one_hot_encode, preparation.ONE_HOT_ENCODE_SQL),
    (preparation.encoding_width, preparation.ENCODING_WIDTH_SQL),
    (preparation.train_test_split, preparation.TRAIN_TEST_SPLIT_SQL),
    (preparation.split_balance, preparation.SPLIT_BALANCE_SQL),
    (preparation.standardize_feature, preparation.STANDARDIZE_FEATURE_SQL),
    (preparation.align_features, preparation.ALIGN_FEATURES_SQL),
    (preparation.preparation_summary, preparation.PREPARATION_SUMMARY_SQL),
    (evaluation.prediction_errors, evaluation.PREDICTION_ERRORS_SQL),
    (evaluation.regression_metrics, evaluation.REGRESSION_METRICS_SQL),
    (evaluation.generalization_gap, evaluation.GENERALIZATION_GAP_SQL),
    (evaluation.overfit_grade, evaluation.OVERFIT_GRADE_SQL),
    (evaluation.relative_mae, evaluation.RELATIVE_MAE_SQL),
    (evaluation.residual_summary, evaluation.RESIDUAL_SUMMARY_SQL),
    (evaluation.large_errors, evaluation.LARGE_ERRORS_SQL),
    (evaluation.abs_error_bands, evaluation.ABS_ERROR_BANDS_SQL),
    (evaluation.prediction_grade, evaluation.PREDICTION_GRADE_SQL),
    (evaluation.pct_error_bands, evaluation.PCT_ERROR_BANDS_SQL),
    (evaluation.error_quantiles, evaluation.ERROR_QUANTILES_SQL),
    (evaluation.compare_models, evaluation.COMPARE_MODELS_SQL),
    (evaluation.annual_error_reduction, evaluation.ANNUAL_ERROR_REDUCTION_SQL),
    (evaluation.compare_large_errors, evaluation.COMPARE_LARGE_ERRORS_SQL),
    (evaluation.error_histograms, evaluation.ERROR_HISTOGRAMS_SQL),
    (evaluation.residual_model, evaluation.RESIDUAL_MODEL_SQL),
    (simulation.sample_claims, simulation.SAMPLE_CLAIMS_SQL),
    (simulation.portfolio_totals, simulation.PORTFOLIO_TOTALS_SQL),
    (simulation.simulate_loss_draws, simulation.SIMULATE_LOSS_DRAWS_SQL),
    (simulation.trial_totals, simulation.TRIAL_TOTALS_SQL),
    (simulation.loss_distribution, simulation.LOSS_DISTRIBUTION_SQL),
    (simulation.value_at_risk, simulation.VALUE_AT_RISK_SQL),
    (simulation.tail_value_at_risk, simulation.TAIL_VALUE_AT_RISK_SQL),
    (simulation.capital_buffer, simulation.CAPITAL_BUFFER_SQL),
    (simulation.claim_intervals, simulation.CLAIM_INTERVALS_SQL),
    (simulation.interval_coverage, simulation.INTERVAL_COVERAGE_SQL),
    (simulation.scenario_table, simulation.SCENARIO_TABLE_SQL),
    (simulation.exceedance_curve, simulation.EXCEEDANCE_CURVE_SQL),
    (simulation.convergence_trace, simulation.CONVERGENCE_TRACE_SQL),
    (simulation.portfolio_mix_stress, simulation.PORTFOLIO_MIX_STRESS_SQL),
    (simulation.reserve_plan, simulation.RESERVE_PLAN_SQL),
    (triage.route_claims, triage.ROUTE_CLAIMS_SQL),
    (evaluation.metrics_by_portfolio, evaluation.METRICS_BY_PORTFOLIO_SQL),
    (evaluation.residual_model_by_band, evaluation.RESIDUAL_MODEL_BY_BAND_SQL),
    (evaluation.model_ranking, evaluation.MODEL_RANKING_SQL),
    (evaluation.prediction_examples, evaluation.PREDICTION_EXAMPLES_SQL),
    (reserving.loss_triangle, reserving.LOSS_TRIANGLE_SQL),
    (reserving.chain_ladder_reserve, reserving.CHAIN_LADDER_RESERVE_SQL),
    (reserving.reinsurance_pricing, reserving.REINSURANCE_PRICING_SQL),
    (reserving.capital_allocation, reserving.CAPITAL_ALLOCATION_SQL),
    (streams.intake_dedup_stream, streams.INTAKE_DEDUP_STREAM_SQL),
]

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, scale, job, sql):
    tables = f"{data_root}/{scale}" if scale != "odd" else f"{data_root.rstrip('/')}/odd"
    assert_matches(job(spark, tables), duck(tables), sql, rel=1e-7, abs_=1e-6)
