"""Registry of all jobs that run on a data directory, keyed by name.

A job is a function that takes `(spark, data_dir)` and returns a DataFrame. Jobs that write tables
also accept a `target`; if it is omitted, they perform a dry run by writing to scratch storage.
"""

from __future__ import annotations

from tillstar.maintenance.daily_summary import refresh_daily_summary
from tillstar.maintenance.dimensions import customer_history, merge_store_name_variants
from tillstar.maintenance.facts import (
    compact_facts_by_month,
    dedupe_replayed_facts,
    load_missing_facts,
    repair_fact_lookups,
)
from tillstar.maintenance.placeholders import add_placeholder_dimension_rows
from tillstar.maintenance.snowflake import normalize_to_snowflake
from tillstar.maintenance.wide_export import export_wide_sales
from tillstar.models.copurchases import (
    frequent_product_sets,
    product_copurchase_rank,
    products_bought_together,
)
from tillstar.models.customers import customer_return_model, customer_segments
from tillstar.models.identities import customer_identity_clusters
from tillstar.models.products import category_demand_forecast, fill_product_categories
from tillstar.models.recommendations import product_recommendations
from tillstar.plans.backfill import backfill_star_from_rows, strict_file_load
from tillstar.plans.date_warnings import load_date_warnings
from tillstar.plans.deliveries import (
    append_fact_sales,
    incremental_star_load,
    recover_dropped_sales,
    upsert_dim_customer,
    upsert_dim_product,
    upsert_dim_seller,
    upsert_dim_store,
    upsert_dim_supplier,
)
from tillstar.plans.end_to_end import csv_to_revenue_report
from tillstar.plans.intake import (
    constraint_quarantine,
    dropped_messages,
    parse_sale_messages,
)
from tillstar.plans.load_series import load_successive_deliveries, strict_star_load
from tillstar.plans.publish import publish_csv_messages, publish_in_file_order
from tillstar.quality.cell_checks import coerce_amounts, coerce_integers, parse_dates
from tillstar.quality.comparison import backfill_preview
from tillstar.quality.export_audits import (
    csv_file_audit,
    dimension_key_conflicts,
    export_column_profile,
)
from tillstar.quality.star_audits import (
    approx_hot_keys,
    orphan_fact_keys,
    product_frozen_attributes,
    revenue_by_country_as_sold,
    similar_supplier_names,
    star_constraint_check,
)
from tillstar.quality.topic_audits import (
    message_schema_drift,
    sink_routing_counts,
    source_file_summary,
    topic_offset_audit,
)
from tillstar.reports.customers import (
    cohort_retention,
    customer_value_scores,
    pet_type_category_mix,
    repeat_purchase_gaps,
)
from tillstar.reports.load_checks import revenue_by_country, star_table_counts
from tillstar.reports.partners import (
    seller_ranking,
    store_performance,
    store_rolling_revenue,
    supplier_performance,
)
from tillstar.reports.products import (
    product_revenue_pareto,
    product_stock_cover,
    sale_price_outliers,
    sales_outside_shelf_life,
    top_products_by_category,
)
from tillstar.reports.rollups import (
    approx_distinct_customers,
    approx_sale_quantiles,
    monthly_revenue_trend,
    revenue_cube,
)
from tillstar.streaming.database_load import load_star_into_database
from tillstar.streaming.feeds import (
    stream_csv_folder,
    stream_dedupe_messages,
    stream_enrich_sales,
    stream_product_dimension,
)
from tillstar.streaming.live_totals import (
    stream_hourly_store_revenue,
    stream_reject_rates,
    stream_revenue_by_country,
)
from tillstar.streaming.operations import stream_load_monitor, stream_star_restart
from tillstar.streaming.sequences import stream_customer_sessions, stream_price_changes
from tillstar.streaming.star_load import stream_star_load

JOBS = {
    job.__name__: job
    for job in (
        publish_csv_messages,
        csv_to_revenue_report,
        incremental_star_load,
        backfill_star_from_rows,
        parse_sale_messages,
        dropped_messages,
        constraint_quarantine,
        upsert_dim_customer,
        upsert_dim_seller,
        upsert_dim_product,
        upsert_dim_store,
        upsert_dim_supplier,
        append_fact_sales,
        recover_dropped_sales,
        strict_file_load,
        publish_in_file_order,
        strict_star_load,
        load_successive_deliveries,
        load_date_warnings,
        stream_star_load,
        stream_star_restart,
        load_star_into_database,
        stream_csv_folder,
        stream_product_dimension,
        stream_revenue_by_country,
        stream_dedupe_messages,
        stream_hourly_store_revenue,
        stream_enrich_sales,
        stream_reject_rates,
        stream_customer_sessions,
        stream_price_changes,
        stream_load_monitor,
        sink_routing_counts,
        coerce_integers,
        coerce_amounts,
        parse_dates,
        csv_file_audit,
        dimension_key_conflicts,
        export_column_profile,
        message_schema_drift,
        topic_offset_audit,
        source_file_summary,
        star_constraint_check,
        backfill_preview,
        orphan_fact_keys,
        similar_supplier_names,
        revenue_by_country_as_sold,
        product_frozen_attributes,
        approx_hot_keys,
        dedupe_replayed_facts,
        repair_fact_lookups,
        load_missing_facts,
        compact_facts_by_month,
        refresh_daily_summary,
        export_wide_sales,
        merge_store_name_variants,
        customer_history,
        add_placeholder_dimension_rows,
        normalize_to_snowflake,
        star_table_counts,
        revenue_by_country,
        customer_value_scores,
        cohort_retention,
        repeat_purchase_gaps,
        pet_type_category_mix,
        sale_price_outliers,
        monthly_revenue_trend,
        top_products_by_category,
        store_performance,
        supplier_performance,
        seller_ranking,
        revenue_cube,
        store_rolling_revenue,
        product_revenue_pareto,
        product_stock_cover,
        sales_outside_shelf_life,
        approx_distinct_customers,
        approx_sale_quantiles,
        products_bought_together,
        customer_identity_clusters,
        product_copurchase_rank,
        frequent_product_sets,
        customer_segments,
        product_recommendations,
        category_demand_forecast,
        customer_return_model,
        fill_product_categories,
    )
}
