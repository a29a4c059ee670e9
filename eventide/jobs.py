"""Every job by name, for the command line and for schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventide.plans import (engagement, ingest, joins, lateness, navigation, reports, rolling, sales, sql, text, topn,
                            transforms, visitors, windowed)
from eventide.streaming import jobs as streams, warehouse

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "scan_click_events": ingest.scan_click_events,
    "scan_text_lines": ingest.scan_text_lines,
    "parse_click_lines": ingest.parse_click_lines,
    "sink_labelled": ingest.sink_labelled,
    "click_quality_report": ingest.click_quality_report,
    "generate_clicks": ingest.generate_clicks,
    "window_join": joins.window_join,
    "interval_join": joins.interval_join_job,
    "window_cogroup": joins.window_cogroup,
    "connect_co_map": transforms.connect_co_map,
    "connect_co_process": joins.connect_co_process,
    "broadcast_enrich": joins.broadcast_enrich,
    "keyed_broadcast_rules": joins.keyed_broadcast_rules,
    "lookup_enrich": joins.lookup_enrich,
    "pattern_sequence": joins.pattern_sequence,
    "purchase_attribution": joins.purchase_attribution,
    "window_top_n": topn.window_top_n,
    "window_top_n_report": topn.window_top_n_report,
    "keyed_process_timer": streams.ranked_window_buffer,
    "window_early_results": windowed.window_early_results,
    "window_keep_last": windowed.window_keep_last,
    "window_allowed_lateness": lateness.window_allowed_lateness,
    "late_side_output": lateness.late_side_output,
    "rolling_sum": rolling.rolling_sum,
    "rolling_max": rolling.rolling_max,
    "rolling_min": rolling.rolling_min,
    "rolling_max_by": rolling.rolling_max_by,
    "rolling_min_by": rolling.rolling_min_by,
    "rolling_max_field": rolling.rolling_max_field,
    "rolling_user_pv": rolling.rolling_user_pv,
    "running_leader": rolling.running_leader,
    "keyed_state_previous": rolling.keyed_state_previous,
    "sql_select": sql.sql_select,
    "table_select": transforms.table_select,
    "sql_where": sql.sql_where,
    "sql_group_count": sql.sql_group_count,
    "changelog_count": rolling.changelog_count,
    "sql_window_agg": sql.sql_window_agg,
    "sql_join": sql.sql_join,
    "sql_builtin_functions": sql.sql_builtin_functions,
    "sql_udf": sql.sql_udf,
    "map_project": transforms.map_project,
    "filter_user": transforms.filter_user,
    "flat_map_split": transforms.flat_map_split,
    "split_side_outputs": transforms.split_side_outputs,
    "union_streams": transforms.union_streams,
    "union_watermark": lateness.union_watermark,
    "rich_map": transforms.rich_map,
    "partition_by_key": transforms.partition_by_key,
    "partition_custom": transforms.partition_custom,
    "partition_rebalance": transforms.partition_rebalance,
    "event_time_watermark": lateness.event_time_watermark,
    "tumbling_user_pv": windowed.tumbling_user_pv,
    "tumbling_uv_pv": windowed.tumbling_uv_pv,
    "window_apply": windowed.window_apply,
    "window_process": windowed.window_process,
    "sliding_url_views": windowed.sliding_url_views,
    "session_user_pv": windowed.session_user_pv,
    "count_window": rolling.count_window,
    "sliding_count_window": rolling.sliding_count_window,
    "global_window": rolling.global_window,
    "window_all": windowed.window_all,
    "word_count": text.word_count,
    "word_count_running": text.word_count_running,
    "approx_window_uv": windowed.approx_window_uv,
    "conversion_funnel": joins.conversion_funnel,
    "sessionized_clicks_table": joins.sessionized_clicks_table,
    "daily_user_summary": joins.daily_user_summary,
    "approx_heavy_hitter_urls": reports.approx_heavy_hitter_urls,
    "hourly_url_report": reports.hourly_url_report,
    "stream_text_lines": streams.stream_text_lines,
    "stream_kafka_values": streams.stream_kafka_values,
    "stream_generate_clicks": streams.stream_generate_clicks,
    "kafka_click_ingest": streams.kafka_click_ingest,
    "stream_window_top_n": streams.stream_window_top_n,
    "stream_tumbling_user_pv": streams.stream_tumbling_user_pv,
    "stream_session_user_pv": streams.stream_session_user_pv,
    "stream_rolling_user_pv": streams.stream_rolling_user_pv,
    "stream_rolling_cart_totals": streams.stream_rolling_cart_totals,
    "stream_changelog_count": streams.stream_changelog_count,
    "stream_split_side_outputs": streams.stream_split_side_outputs,
    "stream_table_view": streams.stream_table_view,
    "stream_word_count": streams.stream_word_count,
    "stream_union_watermark": streams.stream_union_watermark,
    "stream_late_side_output": streams.stream_late_side_output,
    "user_pv_upsert": streams.user_pv_upsert,
    "session_bounce_rate": engagement.session_bounce_rate,
    "page_dwell_time": engagement.page_dwell_time,
    "bot_traffic_share": engagement.bot_traffic_share,
    "session_funnel": engagement.session_funnel,
    "approx_daily_uv": windowed.approx_daily_uv,
    "abandoned_carts": engagement.abandoned_carts,
    "page_flow": navigation.page_flow,
    "related_products": navigation.related_products,
    "search_term_report": reports.search_term_report,
    "revenue_cube": reports.revenue_cube,
    "stream_tumbling_uv_pv": streams.stream_tumbling_uv_pv,
    "stream_window_top_n_report": streams.stream_window_top_n_report,
    "stream_connect_co_process": streams.stream_connect_co_process,
    "stream_pattern_sequence": streams.stream_pattern_sequence,
    "stream_running_leader": streams.stream_running_leader,
    "stream_window_revisions": streams.stream_window_revisions,
    "stream_previous_click": streams.stream_previous_click,
    "stream_count_window": streams.stream_count_window,
    "stream_global_window": streams.stream_global_window,
    "stream_interval_join": streams.stream_interval_join,
    "ranked_url_views": topn.ranked_url_views,
    "online_visitors": visitors.online_visitors,
    "visitor_retention": visitors.visitor_retention,
    "product_performance": sales.product_performance,
    "campaign_revenue": sales.campaign_revenue,
    "realtime_warehouse": warehouse.realtime_warehouse,
}
