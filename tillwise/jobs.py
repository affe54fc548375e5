"""Registry of jobs by name. Each job takes a SparkSession, an input directory and options, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.affinity import coviews, graph, report, rules
from tillwise.catalog import metrics, prices, products, stock
from tillwise.clickstream import (
    attribution,
    cell_reader,
    cell_writer,
    estimates,
    funnels,
    ingest,
    journeys,
    navigation,
    reconciliation,
    sessions,
    tracker,
)
from tillwise.customers import cohorts, profiles, segments
from tillwise.models import (
    clusters,
    conversion,
    embeddings,
    forecast,
    recommendations,
    spend,
)
from tillwise.plans import (
    backfill,
    batch_analysis,
    document_store,
    imports,
    lookups,
    rebuild,
    reports,
)
from tillwise.sales import audit, categories, orders, regions
from tillwise.streaming import inactivity, matching, monitors, stores, views

Job = Callable[..., DataFrame]


def _index_by_name(*jobs: Job) -> dict[str, Job]:
    return {job.__name__: job for job in jobs}


# Jobs that read a directory of JSON files.
FILE_JOBS = _index_by_name(
    rebuild.full_rebuild,
    document_store.load_document_store,
    batch_analysis.batch_analytics_run,
    imports.import_delivery,
    imports.ingest_landing_folder,
    imports.follow_landing_folder,
)

# Jobs that read a directory of Parquet tables.
TABLE_JOBS = _index_by_name(
    metrics.load_product_metrics,
    metrics.product_metric_series,
    metrics.product_performance,
    prices.price_periods,
    prices.current_prices,
    prices.order_price_check,
    products.load_product_catalog,
    products.available_products,
    stock.allocate_stock,
    audit.dataset_totals,
    audit.integrity_audit,
    audit.revenue_reconciliation,
    categories.daily_sales_by_category,
    categories.category_totals,
    categories.category_pivot,
    categories.category_revenue_trend,
    categories.category_margin_rollup,
    orders.clean_transactions,
    orders.load_enriched_orders,
    orders.user_order_lookup,
    regions.top_state_revenue,
    regions.state_revenue_report,
    cohorts.cohort_retention,
    profiles.clean_users,
    profiles.load_customer_profiles,
    profiles.segment_summary,
    profiles.user_activity,
    profiles.preferred_category,
    segments.customer_lifetime,
    segments.segment_thresholds,
    segments.approx_segment_thresholds,
    segments.high_value_customers,
    attribution.referrer_attribution,
    attribution.abandoned_cart_recovery,
    cell_reader.cells_to_activity,
    cell_reader.cells_to_sessions,
    cell_reader.store_preview,
    cell_reader.user_device_history,
    cell_reader.stored_purchase_journeys,
    cell_writer.load_session_store,
    estimates.approx_product_reach,
    estimates.approx_rolling_visitors,
    estimates.approx_dwell_quantiles,
    funnels.conversion_funnel,
    funnels.attributed_funnel,
    ingest.ingest_session_shards,
    journeys.purchase_journeys,
    journeys.journey_steps,
    journeys.order_journey,
    journeys.order_session_context,
    journeys.top_purchase_paths,
    navigation.page_transitions,
    navigation.page_conversion_odds,
    reconciliation.purchase_reconciliation,
    sessions.clean_sessions,
    sessions.page_view_facts,
    sessions.cart_line_facts,
    sessions.recent_sessions,
    sessions.export_session_chunks,
    tracker.assemble_sessions,
    tracker.classify_sessions,
    tracker.price_cart_orders,
    tracker.combined_orders,
    tracker.dwell_times,
    coviews.product_affinity,
    coviews.affinity_baseline,
    coviews.affinity_lift,
    coviews.also_viewed,
    coviews.affinity_chance_test,
    coviews.approx_frequent_pairs,
    graph.coview_components,
    graph.product_rank,
    graph.product_communities,
    report.affinity_report,
    rules.frequent_view_sets,
    rules.co_purchase_rules,
    clusters.customer_clusters,
    conversion.conversion_model,
    embeddings.product_embeddings,
    embeddings.similar_products,
    forecast.category_sales_forecast,
    recommendations.personal_recommendations,
    spend.future_spend_model,
    inactivity.stream_gap_sessions,
    inactivity.stream_abandoned_carts,
    matching.stream_order_session_match,
    monitors.stream_hourly_funnel,
    monitors.stream_trending_products,
    stores.stream_session_ingest,
    stores.stream_cell_upsert,
    views.stream_daily_sales,
    views.stream_product_metrics,
    views.stream_customer_lifetime,
)

# Jobs that query the stored output of a rebuild.
LOOKUPS = _index_by_name(
    lookups.look_up_profile,
    lookups.look_up_tag,
    lookups.look_up_product,
    lookups.look_up_order,
    lookups.look_up_orders,
    lookups.look_up_newest_sessions,
    lookups.look_up_sessions,
    lookups.look_up_product_metrics,
    lookups.look_up_journey,
)

# Jobs that require a populated warehouse.
STORE_JOBS = _index_by_name(
    reports.stored_reports_run, backfill.backfill_document_store, lookups.stored_lookups
)

JOBS = {**FILE_JOBS, **TABLE_JOBS, **LOOKUPS, **STORE_JOBS}
