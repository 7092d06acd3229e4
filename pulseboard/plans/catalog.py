"""Names of the ready-made jobs, for the command line and the test suite."""

from __future__ import annotations

from pulseboard.plans import alerts, audience, cars, etl, experiments, feed, product, shop, streams

JOBS = {
    "active_users_by_channel": audience.active_users_by_channel,
    "approx_monthly_active_users": audience.approx_monthly_active_users,
    "rolling_active_users": audience.rolling_active_users,
    "weekly_user_status": audience.weekly_user_status,
    "install_cohort_retention": audience.install_cohort_retention,
    "audience_overlap": audience.audience_overlap,
    "cohort_analysis": audience.cohort_analysis,
    "app_sessions": audience.app_sessions,
    "entry_post_retention": audience.entry_post_retention,
    "metric_period_comparison": audience.metric_period_comparison,
    "feed_metrics_daily": feed.feed_metrics_daily,
    "messenger_metrics_daily": feed.messenger_metrics_daily,
    "top_posts_daily": feed.top_posts_daily,
    "feed_log_quality": feed.feed_log_quality,
    "kpi_cube": feed.kpi_cube,
    "user_day_facts": feed.user_day_facts,
    "new_user_activity_by_source": feed.new_user_activity_by_source,
    "installs_by_month": feed.installs_by_month,
    "dashboard_daily_kpis": feed.dashboard_daily_kpis,
    "dashboard_period_kpis": feed.dashboard_period_kpis,
    "daily_feed_messenger_report": feed.daily_feed_messenger_report,
    "report_outbox_messages": feed.report_outbox_messages,
    "ingest_shop_orders": shop.ingest_shop_orders,
    "monthly_purchase_summary": shop.monthly_purchase_summary,
    "top_products": shop.top_products,
    "category_monthly_revenue": shop.category_monthly_revenue,
    "purchase_cohort_retention": shop.purchase_cohort_retention,
    "cohort_retention_matrix": shop.cohort_retention_matrix,
    "one_time_buyers": shop.one_time_buyers,
    "undelivered_orders_by_month": shop.undelivered_orders_by_month,
    "product_peak_weekday": shop.product_peak_weekday,
    "weekly_purchases_per_user": shop.weekly_purchases_per_user,
    "order_value_distribution": shop.order_value_distribution,
    "purchase_rfm_job": shop.purchase_rfm_job,
    "rfm_segment_profile": shop.rfm_segment_profile,
    "approx_rfm_cuts": shop.approx_rfm_cuts,
    "rfm_kmeans_clusters": shop.rfm_kmeans_clusters,
    "assign_variant": experiments.assign_variant,
    "aa_user_units": experiments.aa_user_units,
    "exp_group_sample_ratio": experiments.exp_group_sample_ratio,
    "aa_replicate_tests": experiments.aa_replicate_tests,
    "aa_split_check": experiments.aa_split_check,
    "feed_ctr_ab_test": experiments.feed_ctr_ab_test,
    "premium_experiment_metrics": experiments.premium_experiment_metrics,
    "premium_revenue_mann_whitney": experiments.premium_revenue_mann_whitney,
    "premium_arpu_bootstrap": experiments.premium_arpu_bootstrap,
    "premium_segment_effects": experiments.premium_segment_effects,
    "premium_experiment_verdict": experiments.premium_experiment_verdict,
    "premium_experiment_report": experiments.premium_experiment_report,
    "premium_revenue_by_page": experiments.premium_revenue_by_page,
    "metric_series_15min": alerts.metric_series_15min,
    "iqr_band_scores": alerts.iqr_band_scores,
    "sigma_band_scores": alerts.sigma_band_scores,
    "seasonal_band_scores": alerts.seasonal_band_scores,
    "alert_episodes": alerts.alert_episodes,
    "feed_anomaly_alerts": alerts.feed_anomaly_alerts,
    "install_cohort_conversion": product.install_cohort_conversion,
    "activation_funnel": product.activation_funnel,
    "channel_effectiveness": product.channel_effectiveness,
    "product_monthly_report": product.product_monthly_report,
    "feed_retention_by_os": audience.feed_retention_by_os,
    "messenger_graph_reach": feed.messenger_graph_reach,
    "metric_change_drivers": feed.metric_change_drivers,
    "funnel_by_segment": product.funnel_by_segment,
    "channel_ltv_by_cohort": product.channel_ltv_by_cohort,
    "first_purchase_by_channel": product.first_purchase_by_channel,
    "aa_resplit_check": experiments.aa_resplit_check,
    "feed_experiment_decision": experiments.feed_experiment_decision,
    "experiment_cuped_effects": experiments.experiment_cuped_effects,
    "ingest_feed_actions": etl.ingest_feed_actions,
    "ingest_message_actions": etl.ingest_message_actions,
    "sliced_feed_metrics_etl": etl.sliced_feed_metrics_etl,
    "encode_car_features": cars.encode_car_features,
    "car_feature_correlations": cars.car_feature_correlations,
    "car_price_anova": cars.car_price_anova,
    "car_price_ols": cars.car_price_ols,
    "car_price_drivers": cars.car_price_drivers,
    "car_make_price_summary": cars.car_make_price_summary,
    "car_price_prediction": cars.car_price_prediction,
    "stream_feed_metrics": streams.stream_feed_metrics,
    "stream_messenger_metrics": streams.stream_messenger_metrics,
    "stream_anomaly_alerts": streams.stream_anomaly_alerts,
    "stream_metric_alerts": streams.stream_metric_alerts,
    "incremental_user_activity": streams.incremental_user_activity,
}
