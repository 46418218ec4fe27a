"""Registry of built-in jobs, keyed by name."""

import inspect

from pyspark.sql import DataFrame, SparkSession

from millwright.plans import (
    citations,
    claim_features,
    claim_models,
    claim_statistics,
    forecasts,
    genomes,
    landing,
    orders,
    payroll,
    readings,
    recommendations,
    reliability,
    streams,
    text_models,
    texts,
    trips,
    vectors,
    warranty,
)

JOBS = {
    job.__name__: job
    for job in (
        warranty.warranty_monthly_extract,
        warranty.cumulative_defect_rate,
        warranty.build_month_defect_rate,
        warranty.state_defect_classes,
        warranty.claim_heatmap,
        warranty.claim_cost_lines,
        warranty.warranty_data_checks,
        warranty.claims_database_copy,
        warranty.component_cost_pareto,
        warranty.claim_cost_waterfall,
        warranty.dealer_cost_scorecard,
        warranty.companion_replacements,
        warranty.claim_audit_sample,
        warranty.claim_parts_reconciliation,
        warranty.variant_yearly_change,
        reliability.weibull_plot_positions,
        reliability.weibull_rank_regression,
        reliability.weibull_mle,
        reliability.kaplan_meier,
        reliability.crow_amsaa_forecast,
        reliability.model_life_curves,
        reliability.component_median_ranks,
        landing.serious_complaints_export,
        landing.shipments_to_parquet,
        landing.flatten_build_records,
        landing.equipment_pivot,
        landing.complaint_api_load,
        landing.labor_series_load,
        landing.case_counts_daily,
        landing.case_growth_curves,
        landing.roster_stats_load,
        landing.review_dump_load,
        landing.broadcast_commercial_ratio,
        landing.friend_affiliations,
        citations.citations_clean_publish,
        citations.citations_column_profile,
        citations.citations_latest_merge,
        citations.citations_retention,
        citations.citation_monthly_trend,
        citations.vehicle_age_tests,
        citations.citations_to_star,
        citations.citation_crosstab_margins,
        citations.plate_turnover,
        citations.citation_hotspots,
        citations.citation_hour_table,
        payroll.teacher_pay_report,
        payroll.staff_pay_corrections,
        payroll.staff_pay_ranks,
        payroll.district_pay_by_job,
        orders.revenue_mix_trend,
        trips.trip_hourly_profile,
        trips.route_flows,
        trips.holiday_ridership,
        trips.trip_day_clusters,
        trips.commuter_route_compactness,
        trips.trip_duration_histogram,
        trips.duration_distribution_fit,
        trips.duration_density,
        trips.duration_rank_tests,
        trips.bootstrap_mean_interval,
        trips.permutation_test,
        trips.duration_normality,
        trips.bike_first_last_trips,
        trips.station_laplacian,
        readings.readings_resample,
        readings.readings_gap_fill,
        readings.readings_asof_grid,
        readings.readings_rolling,
        readings.control_chart,
        readings.event_local_calendar,
        readings.plant_week_sheet,
        readings.meter_load_duration,
        forecasts.seasonal_decompose,
        forecasts.series_autocorrelation,
        forecasts.adf_stationarity,
        forecasts.smoothing_forecast,
        forecasts.holt_winters_forecast,
        forecasts.arima_order_search,
        forecasts.seasonal_arima_forecast,
        forecasts.forecast_backtest,
        forecasts.polynomial_trend,
        forecasts.load_shape_hierarchy,
        forecasts.meter_daily_changes,
        forecasts.arima_residual_checks,
        forecasts.daily_change_normality,
        claim_statistics.claim_amount_summary,
        claim_statistics.claim_amount_outliers,
        claim_statistics.claim_approx_summary,
        claim_statistics.claim_correlations,
        claim_statistics.mileage_ecdf,
        claim_statistics.symptom_chi_square,
        claim_statistics.safety_binomial_test,
        claim_statistics.claim_amount_ols,
        claim_statistics.regression_outliers,
        claim_statistics.vif_prune,
        claim_statistics.mileage_curve_fit,
        claim_statistics.mileage_local_trend,
        claim_statistics.claim_amount_regressors,
        claim_statistics.learning_curve,
        claim_statistics.claim_measures_by_model,
        claim_statistics.component_amount_anova,
        claim_statistics.mileage_rate_by_model,
        claim_statistics.claim_formula_regression,
        claim_statistics.component_typical_amount,
        claim_features.claim_feature_table,
        claim_features.feature_scores,
        claim_features.recursive_feature_elimination,
        claim_features.impute_claim_measures,
        claim_features.smote_safety_claims,
        claim_features.stratified_split_folds,
        claim_features.best_split_scores,
        claim_features.impute_hours_by_neighbors,
        claim_models.classifier_comparison,
        claim_models.ensemble_vote_stack,
        claim_models.symptom_class_scoring,
        claim_models.symptom_rule_report,
        claim_models.safety_roc_cutoff,
        claim_models.claim_isolation_anomalies,
        claim_models.claim_density_anomalies,
        claim_models.claim_amount_trees,
        claim_models.symptom_multiclass_roc,
        claim_models.safety_forest_report,
        claim_models.claim_neighbor_triage,
        texts.word_count,
        texts.complaint_text_clean,
        texts.review_top_bigrams,
        texts.normalize_reviews,
        texts.page_text_and_links,
        texts.html_table_cells,
        texts.complaint_tfidf,
        texts.term_cooccurrence,
        texts.anagram_groups,
        texts.lexicon_sentiment,
        texts.entity_counts,
        texts.page_headlines,
        texts.review_term_dispersion,
        texts.feed_mentions,
        text_models.safety_complaint_triage,
        text_models.review_sentiment_search,
        text_models.document_multilabel,
        text_models.complaint_clusters,
        text_models.review_topics,
        text_models.similar_words,
        text_models.review_word_hints,
        text_models.review_word_drift,
        text_models.complaint_latent_terms,
        text_models.similar_complaints,
        vectors.embedding_pca,
        vectors.cluster_count_selection,
        vectors.knn_vote,
        vectors.embedding_label_means,
        recommendations.item_similarity,
        recommendations.similar_members,
        recommendations.recommend_neighbors,
        recommendations.recommend_factors,
        recommendations.recommend_by_users,
        genomes.sequence_composition,
        genomes.sequence_peptides,
        genomes.sequence_pair_scores,
        genomes.sequence_kmer_matches,
        genomes.sequence_alignment_steps,
        streams.stream_readings_ingest,
        streams.stream_running_stats,
        streams.stream_reading_windows,
        streams.stream_feed_originals,
        streams.stream_feed_term_counts,
        streams.stream_sentiment_training,
        streams.stream_sentiment_sgd,
    )
}


def run_job(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None, **options
) -> DataFrame:
    """Run a job by name. ``output`` is passed only to jobs that accept it."""
    if "output" in inspect.signature(JOBS[name]).parameters:
        options["output"] = output
    return JOBS[name](spark, data_dir, **options)
