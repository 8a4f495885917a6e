"""DuckDB reference queries for the plans in ``plans.consolidation`` that need no HTML parsing."""

from ledgerloom.plans.common_sql import STORED_PRICES, latest_per_key
from ledgerloom.plans.feed_sql import routed_records
from ledgerloom.plans.prices_sql import LATEST_PRICE_LINES

CONSOLIDATE_PRICES = f"""
WITH candidates AS (
    SELECT *, 'stored' AS source FROM {STORED_PRICES}
    UNION ALL BY NAME
    SELECT *, 'download' AS source FROM ({LATEST_PRICE_LINES})
    JOIN (SELECT DISTINCT seq, line_no, fetched_at FROM price_lines) USING (seq, line_no)
    UNION ALL BY NAME
    SELECT *, 'feed' AS source
    FROM {latest_per_key(routed_records("price"), "stock_symbol, date", "seq DESC, pos DESC")}
    JOIN (SELECT DISTINCT seq, pos, fetched_at FROM feed_records) USING (seq, pos)
)
SELECT stock_symbol, date, open, high, low, close, volume, source, seq
FROM {latest_per_key("candidates", "stock_symbol, date", "fetched_at DESC NULLS LAST, source DESC")}
"""
