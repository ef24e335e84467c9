"""DuckDB reference SQL for the jobs whose result plain SQL can state.

Each file in ``sql/`` computes one job's result over the raw tables
registered as views under their own names, on a single machine, without
any of the scaling devices the Spark jobs use. Tests run both and compare.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Job name -> reference SQL file (without .sql).
JOB_SQL = {
    "order_lateness_status": "orders_lateness_status",
    "order_window_counts": "orders_window_counts",
    "order_late_rows": "orders_late_rows",
    "order_watermark_trace": "orders_watermark_trace",
    "order_payment_interval": "orders_payment_interval",
    "order_payment_interval_open": "orders_payment_interval_open",
    "order_payment_unbounded": "orders_payment_unbounded",
    "order_payment_latency_hourly": "orders_payment_latency_hourly",
    "trade_parse": "trades_trade_parse",
    "quote_parse": "trades_quote_parse",
    "trade_out_of_order_flags": "trades_out_of_order_flags",
    "trade_punctuated_watermark": "trades_punctuated_watermark",
    "trade_quote_window_inner": "trades_quote_window_inner",
    "trade_quote_window_left_only": "trades_quote_window_left_only",
    "trade_quote_window_right_only": "trades_quote_window_right_only",
    "trade_quote_match_rate": "trades_quote_match_rate",
    "post_ingest": "posts_post_ingest",
    "post_window_counts": "posts_post_window_counts",
    "post_late_rows": "posts_post_late_rows",
    "income_pivot_listed": "income_pivot_listed",
    "income_pivot_case_max": "income_pivot_case_max",
    "income_sorted": "income_sorted",
    "income_month_project_grid": "income_month_project_grid",
    "room_action_uv": "rooms_action_uv",
    "room_action_uv_windowed": "rooms_action_uv_windowed",
    "room_action_group_reduce": "rooms_action_group_reduce",
    "member_order_inner": "members_order_inner",
    "member_order_left": "members_order_left",
    "member_order_right": "members_order_right",
    "member_order_full": "members_order_full",
    "member_order_outer_defaults": "members_order_outer_defaults",
    "member_contact_merge": "members_contact_merge",
    "member_contact_merge_keep_nulls": "members_contact_merge_keep_nulls",
    "member_interest_explode": "members_interest_explode",
    "chat_tokenize": "chat_tokenize",
    "word_tumbling_keyed": "chat_word_tumbling_keyed",
    "word_sliding_keyed": "chat_word_sliding_keyed",
    "word_window_reduce": "chat_word_sliding_keyed",
    "word_window_aggregate": "chat_word_sliding_keyed",
    "word_session_keyed": "chat_word_session_keyed",
    "word_count_keyed": "chat_word_count_keyed",
    "word_count_global": "chat_word_count_global",
    "chat_word_window_concat": "chat_word_window_concat",
    "word_window_reduce_by_key": "chat_word_window_reduce_by_key",
    "word_window_incremental": "chat_word_window_reduce_by_key",
    "member_activity_daily": "members_activity_daily",
    "order_payment_pairs": "orders_payment_pairs",
    "word_tumbling_global": "chat_word_tumbling_global",
    "word_sliding_global": "chat_word_sliding_global",
    "word_session_global": "chat_word_session_global",
    "chat_word_window_count": "chat_word_window_count",
    "chat_word_value_counts": "chat_word_value_counts",
    "chat_word_count_complete": "chat_word_count_complete",
    "chat_word_window_rows": "chat_word_window_rows",
    "word_window_apply_text": "chat_word_window_apply_text",
    "word_window_running_totals": "chat_word_window_running_totals",
    "trade_quote_window_labelled": "trades_quote_window_labelled",
    "trade_quote_window_cogroup": "trades_quote_window_labelled",
    "trade_prevailing_quote": "trades_prevailing_quote",
    "trade_price_daily": "trades_price_daily",
    "member_contact_render_row": "members_contact_merge_keep_nulls",
    "order_payment_reconcile": "orders_payment_reconcile",
    "income_report": "income_report",
    "word_count_stream": "chat_word_count_keyed",
    "word_count_stream_global": "chat_word_count_global",
    "chat_word_flat_map": "chat_word_flat_map",
    "activity_landing": "activity_landing",
    "trade_drawdown_daily": "trades_drawdown_daily",
    "project_growth_runs": "income_growth_runs",
    "product_sales_publish": "orders_product_sales",
    "purchase_funnel_daily": "members_purchase_funnel",
    "member_retention": "members_retention",
}


def reference_sql(job: str) -> str:
    with open(os.path.join(SQL_DIR, JOB_SQL[job] + ".sql"), encoding="utf-8") as f:
        return f.read()


def all_reference_sql() -> dict[str, str]:
    return {job: reference_sql(job) for job in JOB_SQL}
