"""The jobs under test, by query name."""

from chainprice.jobs import country, inflation, items, maintained, quality, rates, revisions, trade
from chainprice.plans.oracles import ORACLES
from chainprice.streaming import items as streams

QUERIES = {
    "quarter_index": country.quarter_index,
    "year_to_date_index": country.year_to_date_index,
    "monthly_min_links": country.monthly_min_links,
    "monthly_mean_links": country.monthly_mean_links,
    "quarter_aligned_links": country.quarter_aligned_links,
    "year_aligned_links": country.year_aligned_links,
    "quarter_grid": country.quarter_grid,
    "two_year_grid": country.two_year_grid,
    "monthly_price_levels": country.monthly_price_levels,
    "cumulative_price_levels": country.cumulative_price_levels,
    "december_on_december_index": country.december_on_december_index,
    "annual_link_sum": country.annual_link_sum,
    "quarter_index_long": country.quarter_index_long,
    "ytd_index_long": country.ytd_index_long,
    "named_quarter_index": country.named_quarter_index,
    "country_ytd_index": country.country_ytd_index,
    "country_year_indices": country.country_year_indices,
    "quarter_report": country.quarter_report,
    "ytd_report": country.ytd_report,
    "calendar_keys": items.calendar_keys,
    "quarter_index_by_item": items.quarter_index_by_item,
    "ytd_index_by_item": items.ytd_index_by_item,
    "latest_item_links": items.latest_item_links,
    "link_revisions": items.link_revisions,
    "quarter_index_latest": items.quarter_index_latest,
    "quarter_index_for_year": items.quarter_index_for_year,
    "ytd_index_for_year": items.ytd_index_for_year,
    "top_item_increases": items.top_item_increases,
    "item_code_lineage": items.item_code_lineage,
    "quarter_index_by_lineage": items.quarter_index_by_lineage,
    "link_quality_report": quality.link_quality_report,
    "quarantine_bad_links": quality.quarantine_bad_links,
    "duplicate_links": quality.duplicate_links,
    "missing_months": quality.missing_months,
    "late_publications": quality.late_publications,
    "series_coverage": quality.series_coverage,
    "unknown_countries": quality.unknown_countries,
    "latest_currency_rates": rates.latest_currency_rates,
    "monthly_average_rates": rates.monthly_average_rates,
    "currency_rate_links": rates.currency_rate_links,
    "rate_quarter_index": rates.rate_quarter_index,
    "rate_ytd_index": rates.rate_ytd_index,
    "cross_rates": rates.cross_rates,
    "monthly_turnover": trade.monthly_turnover,
    "trade_balance": trade.trade_balance,
    "partner_shares": trade.partner_shares,
    "turnover_converted": trade.turnover_converted,
    "price_json_read": country.price_json_read,
    "price_json_to_table": country.price_json_to_table,
    "index_sql_functions": country.index_sql_functions,
    "quarter_index_incremental": maintained.quarter_index_incremental,
    "ytd_index_incremental": maintained.ytd_index_incremental,
    "item_panel_upsert": maintained.item_panel_upsert,
    "quarter_index_stream": streams.quarter_index_stream,
    "ytd_index_stream": streams.ytd_index_stream,
    "latest_links_stream": streams.latest_links_stream,
    "link_arrivals_stream": streams.link_arrivals_stream,
    "stream_quarantine_links": streams.stream_quarantine_links,
    "item_link_history": maintained.item_link_history,
    "core_inflation": inflation.core_inflation,
    "official_daily_rates": rates.official_daily_rates,
    "third_market_weights": trade.third_market_weights,
    "code_change_audit": items.code_change_audit,
    "fixed_base_price_index": inflation.fixed_base_price_index,
    "inflation_by_product_group": inflation.inflation_by_product_group,
    "imputed_item_links": inflation.imputed_item_links,
    "exchange_rate_pass_through": inflation.exchange_rate_pass_through,
    "index_revision_report": revisions.index_revision_report,
    "trade_mirror_gaps": trade.trade_mirror_gaps,
}

REFERENCE_SQL = ORACLES | {
    "item_link_history": maintained.ITEM_LINK_HISTORY_SQL,
    "core_inflation": inflation.CORE_INFLATION_SQL,
    "official_daily_rates": rates.OFFICIAL_DAILY_RATES_SQL,
    "third_market_weights": trade.THIRD_MARKET_WEIGHTS_SQL,
    "code_change_audit": items.CODE_CHANGE_AUDIT_SQL,
    "fixed_base_price_index": inflation.FIXED_BASE_PRICE_INDEX_SQL,
    "inflation_by_product_group": inflation.INFLATION_BY_PRODUCT_GROUP_SQL,
    "imputed_item_links": inflation.IMPUTED_ITEM_LINKS_SQL,
    "exchange_rate_pass_through": inflation.EXCHANGE_RATE_PASS_THROUGH_SQL,
    "index_revision_report": revisions.INDEX_REVISION_REPORT_SQL,
    "trade_mirror_gaps": trade.TRADE_MIRROR_GAPS_SQL,
}
