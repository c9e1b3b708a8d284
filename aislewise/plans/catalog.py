"""Index of the analyses by name, with the SQL statement of each where one
exists.  The benchmark runs and the tests walk this index."""

from __future__ import annotations

from aislewise.plans import catalog_returns as cr
from aislewise.plans import channels as ch
from aislewise.plans import geography as ge
from aislewise.plans import hierarchies as hi
from aislewise.plans import ledgers as lg
from aislewise.plans import profiles as pr
from aislewise.plans import periods as pe
from aislewise.plans import returns as rt
from aislewise.plans import shoppers as sh
from aislewise.plans import stock as st
from aislewise.plans import store_reports as sr

ANALYSES = {
    "brand_sales": (sr.brand_sales, sr.BRAND_SALES_SQL),
    "category_sales": (sr.category_sales, sr.CATEGORY_SALES_SQL),
    "store_weekday_sales": (sr.store_weekday_sales, sr.STORE_WEEKDAY_SALES_SQL),
    "quantity_band_metric": (sr.quantity_band_metric, sr.QUANTITY_BAND_METRIC_SQL),
    "list_price_bands": (sr.list_price_bands, sr.LIST_PRICE_BANDS_SQL),
    "half_hour_count": (sr.half_hour_count, sr.HALF_HOUR_COUNT_SQL),
    "half_hour_traffic": (sr.half_hour_traffic, sr.HALF_HOUR_TRAFFIC_SQL),
    "am_pm_ratio": (sr.am_pm_ratio, sr.AM_PM_RATIO_SQL),
    "basket_size": (sh.basket_size, None),
    "monday_tickets": (sh.monday_tickets, None),
    "out_of_town_tickets": (sh.out_of_town_tickets, None),
    "out_of_zip_brands": (sh.out_of_zip_brands, None),
    "premium_item_states": (sh.premium_item_states, None),
    "slow_sellers": (sh.slow_sellers, None),
    "hierarchy_rank": (hi.hierarchy_rank, None),
    "state_county_profit_rank": (hi.state_county_profit_rank, hi.STATE_COUNTY_PROFIT_RANK_SQL),
    "top_rollup_cells": (hi.top_rollup_cells, None),
    "inventory_rollup": (hi.inventory_rollup, hi.INVENTORY_ROLLUP_SQL),
    "best_worst_items": (hi.best_worst_items, None),
    "class_revenue_share": (pe.class_revenue_share, None),
    "period_deviation": (pe.period_deviation, None),
    "brand_store_month_deviation": (pe.brand_store_month_deviation, None),
    "monthly_outliers": (pe.monthly_outliers, None),
    "call_center_monthly_outliers": (pe.call_center_monthly_outliers, None),
    "cumulative_crossover": (pe.cumulative_crossover, None),
    "weekday_yoy": (pe.weekday_yoy, None),
    "store_weekday_yoy": (pe.store_weekday_yoy, None),
    "county_growth": (pe.county_growth, None),
    "all_channel_sales": (ch.all_channel_sales, None),
    "null_key_sales": (ch.null_key_sales, None),
    "mealtime_sales": (ch.mealtime_sales, None),
    "balanced_items": (ch.balanced_items, None),
    "cross_channel_rollup": (ch.cross_channel_rollup, None),
    "channel_overlap": (ch.channel_overlap, None),
    "all_channel_customers": (ch.all_channel_customers, None),
    "store_only_customers": (ch.store_only_customers, None),
    "hot_customer_share": (ch.hot_customer_share, ch.HOT_CUSTOMER_SHARE_SQL),
    "web_store_growth": (ch.web_store_growth, None),
    "catalog_growth": (ch.catalog_growth, None),
    "high_store_returners": (rt.high_store_returners, None),
    "high_web_returners": (rt.high_web_returners, None),
    "return_lag_buckets": (rt.return_lag_buckets, None),
    "net_sales_by_reason": (rt.net_sales_by_reason, None),
    "return_repurchase_stats": (rt.return_repurchase_stats, None),
    "return_repurchase_totals": (rt.return_repurchase_totals, None),
    "returned_color_spend": (rt.returned_color_spend, None),
    "web_split_shipments": (rt.web_split_shipments, None),
    "returned_split_shipments": (rt.returned_split_shipments, None),
    "stocked_items": (st.stocked_items, None),
    "inventory_shift": (st.inventory_shift, None),
    "inventory_volatility": (st.inventory_volatility, None),
    "ship_lag_buckets": (st.ship_lag_buckets, None),
    "excess_discount": (st.excess_discount, None),
    "revenue_segments": (ge.revenue_segments, None),
    "preferred_zip_profit": (ge.preferred_zip_profit, None),
    "catalog_zip_sales": (ge.catalog_zip_sales, None),
    "web_zip_sales": (ge.web_zip_sales, None),
    "matching_products": (ge.matching_products, None),
    "best_customer_sales": (ge.best_customer_sales, None),
    "best_customer_names": (ge.best_customer_names, None),
    "channel_ledger": (lg.channel_ledger, None),
    "channel_summary": (lg.channel_summary, None),
    "declining_products": (lg.declining_products, None),
    "worst_return_ratios": (lg.worst_return_ratios, None),
    "store_loyalty": (lg.store_loyalty, None),
    "warehouse_months": (lg.warehouse_months, None),
    "multichannel_profile": (pr.multichannel_profile, None),
    "store_only_profile": (pr.store_only_profile, None),
    "catalog_geo_rollup": (pr.catalog_geo_rollup, pr.CATALOG_GEO_ROLLUP_SQL),
    "item_state_rollup": (pr.item_state_rollup, pr.ITEM_STATE_ROLLUP_SQL),
    "income_band_customers": (pr.income_band_customers, None),
    "cross_channel_yoy": (ch.cross_channel_yoy, None),
    "stock_shortfalls": (st.stock_shortfalls, None),
    "return_balance": (rt.return_balance, None),
    "web_return_reasons": (rt.web_return_reasons, None),
    "net_sales_shift": (st.net_sales_shift, None),
    "segment_averages": (pr.segment_averages, pr.SEGMENT_AVERAGES_SQL),
    "segment_quantity": (pr.segment_quantity, pr.SEGMENT_QUANTITY_SQL),
    "promo_share": (sh.promo_share, None),
    "promo_item_averages": (sh.promo_item_averages, None),
    "high_catalog_returners": (cr.high_catalog_returners, None),
    "promo_channel_summary": (cr.promo_channel_summary, None),
    "catalog_split_shipments": (cr.catalog_split_shipments, None),
    "call_center_losses": (cr.call_center_losses, None),
    "repeat_cross_sales": (cr.repeat_cross_sales, None),
}


def analysis_names() -> list[str]:
    return sorted(ANALYSES)

# Pipeline, quality, streaming and sketch jobs: name -> (function of
# (spark, root), name of a SQL constant beside it or None).
def _jobs():
    from aislewise.plans import benchmark, generate, pipeline, quality, sketches
    from aislewise.sources import jdbc
    from aislewise.streaming import matching, running
    return {
        "benchmark_power_run": (benchmark.benchmark_power_run, None),
        "benchmark_throughput_run": (benchmark.benchmark_throughput_run, None),
        "bulk_load_database": (jdbc.bulk_load_database, None),
        "chunked_generation": (generate.chunked_generation, None),
        "approx_distinct_customers": (sketches.approx_distinct_customers, None),
        "approx_price_quantiles": (sketches.approx_price_quantiles, None),
        "frequent_items": (sketches.frequent_items, "FREQUENT_ITEMS_SQL"),
        "streaming_store_revenue": (running.streaming_store_revenue, "STREAMING_STORE_REVENUE_SQL"),
        "streaming_stock_levels": (running.streaming_stock_levels, "STREAMING_STOCK_LEVELS_SQL"),
        "streaming_return_matching": (matching.streaming_return_matching, "STREAMING_RETURN_MATCHING_SQL"),
        "write_delimited_chunks": (pipeline.write_delimited_chunks, None),
        "table_report": (quality.table_report, None),
        "check_primary_keys": (quality.check_primary_keys, "CHECK_PRIMARY_KEYS_SQL"),
        "check_foreign_keys": (quality.check_foreign_keys, "CHECK_FOREIGN_KEYS_SQL"),
    }


JOBS: dict = _jobs()
