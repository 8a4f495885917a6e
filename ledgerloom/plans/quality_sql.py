"""DuckDB SQL for the results of ``plans.quality``."""

from ledgerloom.plans.common_sql import PERIODS, latest_per_key
from ledgerloom.plans.feed_sql import ROUTE_ITEMS
from ledgerloom.plans.prices_sql import CLEAN_PRICES
from ledgerloom.plans.statements_sql import (
    RESOLVE_COMPANIES,
    TO_CORE_FINANCIALS,
    VALIDATE_STATEMENTS,
)
from ledgerloom.schemas import CORE_VALUES

CHECK_ACCOUNTING_IDENTITIES = """
FROM (
    SELECT row_id,
           unnest(['gross_profit', 'earnings_before_tax', 'total_assets', 'net_cash_flow']) AS rule,
           company_id,
           unnest([gross_profit, earnings_before_tax, total_assets, net_cash_flow]) AS reported,
           unnest([
               total_revenue - cost_of_revenue,
               earnings_before_interest_and_tax - interest_expense,
               total_liabilities + total_equity,
               net_operating_cash_flow + net_cash_flow_from_investing
                   + net_cash_flow_from_financing + coalesce(effect_of_exchange_rate, 0)
           ]) AS expected
    FROM full_financials
) WHERE abs(reported - expected) > 1
"""

RECONCILE_QUARTERS_TO_YEARS = f"""
WITH flows AS (
    SELECT company_id, period_ending, duration, measure, value
    FROM {PERIODS}
    UNPIVOT INCLUDE NULLS (value FOR measure IN (sales, net_income, operating_cash_flow))
)
SELECT y.company_id, y.period_ending, y.measure, y.value AS annual_value,
       count(q.value) AS n_quarters, sum(q.value) AS quarter_sum,
       CASE WHEN y.value IS NULL OR n_quarters <> 4 THEN 'incomplete'
            WHEN abs(y.value - quarter_sum) <= 0.001 * abs(y.value) THEN 'match'
            ELSE 'mismatch' END AS status
FROM flows y LEFT JOIN flows q ON q.company_id = y.company_id AND q.measure = y.measure
    AND q.duration = 1 AND y.period_ending - q.period_ending BETWEEN 0 AND 320
WHERE y.duration = 2 GROUP BY y.company_id, y.period_ending, y.measure, y.value
"""

_SHARED_VALUES = ", ".join(
    name for name in CORE_VALUES if not name.endswith(("multiplier", "eps"))
)

COMPARE_CORE_TO_WIDE = f"""
SELECT company_id, period_ending, duration, field, core_value, wide_value
FROM (FROM {PERIODS} UNPIVOT (core_value FOR field IN ({_SHARED_VALUES})))
JOIN (
    FROM {latest_per_key(f"({TO_CORE_FINANCIALS})", "company_id, period_ending, duration")}
    UNPIVOT (wide_value FOR field IN ({_SHARED_VALUES}))
) USING (company_id, period_ending, duration, field)
WHERE abs(core_value - wide_value) > 1
"""

SUMMARIZE_REJECTS = f"""
SELECT stage, reason, count(*) AS n_rejects, count(DISTINCT stock_symbol) AS n_symbols,
       min(seq) AS first_seq
FROM (
    SELECT 'validate_raw_statements' AS stage, status AS reason, seq, stock_symbol
    FROM ({VALIDATE_STATEMENTS})
    UNION ALL SELECT 'transfer_statements', status, seq, stock_symbol FROM ({RESOLVE_COMPANIES})
    UNION ALL SELECT 'clean_prices', status, seq, stock_symbol FROM ({CLEAN_PRICES})
    UNION ALL SELECT 'route_items', route, seq, NULL FROM ({ROUTE_ITEMS}) WHERE entity_key IS NULL
) WHERE reason NOT IN ('ok', 'eps', 'header') GROUP BY stage, reason
"""

DETECT_RESTATEMENTS = """
WITH reports AS (
    SELECT seq, idx, stock_symbol, duration, doc_type,
           coalesce(quarter_ending, period_ending) AS period_end,
           unnest(map_keys(amounts)) AS display_name, unnest(map_values(amounts)) AS amount
    FROM period_statements
)
SELECT stock_symbol, duration, doc_type, period_end, display_name, count(*) AS n_reports,
       count(DISTINCT amount) AS n_values, first(amount ORDER BY seq, idx) AS first_amount,
       last(amount ORDER BY seq, idx) AS last_amount
FROM (SELECT DISTINCT * FROM reports)
WHERE stock_symbol IS NOT NULL AND period_end IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL HAVING n_values > 1
"""

DETECT_UNIT_ERRORS = """
SELECT row_id, company_id, duration, period_ending, sales, median(sales) OVER peers AS median_sales,
       CASE WHEN sales >= 100 * median_sales THEN 'high'
            WHEN sales * 100 <= median_sales THEN 'low' END AS direction
FROM core_financials WHERE sales > 0 AND duration IN (1, 2)
WINDOW peers AS (PARTITION BY company_id, duration)
QUALIFY count(*) OVER peers >= 3 AND direction IS NOT NULL
"""

HISTORY_GAPS = """
WITH dates AS (
    SELECT company_id, IF(duration = 1, 'quarterly', 'annual') AS series, period_ending AS day,
           IF(duration = 1, 100, 380) AS usual
    FROM core_financials WHERE duration IN (1, 2) AND period_ending IS NOT NULL
    UNION SELECT company_id, 'prices', date, 5 FROM daily_prices
)
SELECT company_id, series, day AS gap_after,
       lead(day) OVER (PARTITION BY company_id, series ORDER BY day) AS gap_before,
       (gap_before - day)::INT AS gap_days
FROM dates QUALIFY gap_days > usual
"""

COMPANY_COVERAGE = """
SELECT company_id, stock_symbol,
       (SELECT count(*) FROM landed_pages WHERE stock_symbol = c.stock_symbol) AS n_pages,
       (SELECT max(fetched_at) FROM landed_pages WHERE stock_symbol = c.stock_symbol)
           AS last_fetched,
       (SELECT count(*) FROM raw_statements WHERE stock_symbol = c.stock_symbol) AS n_documents,
       (SELECT count(DISTINCT period_ending) FROM core_financials
        WHERE company_id = c.company_id AND duration = 1) AS n_quarters,
       (SELECT count(DISTINCT period_ending) FROM core_financials
        WHERE company_id = c.company_id AND duration = 2) AS n_years,
       (SELECT count(*) FROM full_financials WHERE company_id = c.company_id) AS n_wide_rows,
       (SELECT count(DISTINCT date) FROM daily_prices WHERE company_id = c.company_id)
           AS n_price_days,
       (SELECT max(date) FROM daily_prices WHERE company_id = c.company_id) AS last_price_date
FROM companies c
"""

CHECK_RELATIONAL_CONSTRAINTS = """
WITH records (source_table, record_id, natural_key, keyless, links, texts) AS (
    SELECT 'sectors', sector_id, [catid], IF(catid IS NULL, 'catid', NULL),
           MAP {}, MAP {'catid': catid, 'name': name} FROM sectors
    UNION ALL SELECT 'sector_edges', edge_id, [parent_id::TEXT, child_id::TEXT],
           IF(child_id IS NULL, 'child_id', NULL),
           MAP {'parent_id': parent_id, 'child_id': child_id}, NULL FROM sector_edges
    UNION ALL SELECT 'companies', company_id, [stock_symbol],
           IF(stock_symbol IS NULL, 'stock_symbol', NULL),
           MAP {'sector_id': sector_id, 'industry_id': industry_id},
           MAP {'stock_symbol': stock_symbol, 'name': name} FROM companies
    UNION ALL SELECT 'core_financials', row_id,
           [company_id::TEXT, period_ending::TEXT, duration::TEXT], NULL,
           MAP {'company_id': company_id}, NULL FROM core_financials
    UNION ALL SELECT 'full_financials', row_id,
           [company_id::TEXT, period_ending::TEXT, quarter_ending::TEXT], NULL,
           MAP {'company_id': company_id}, NULL FROM full_financials
    UNION ALL SELECT 'daily_prices', row_id, [company_id::TEXT, date::TEXT], NULL,
           MAP {'company_id': company_id}, NULL FROM daily_prices
)
SELECT source_table, record_id, 'repeated_key' AS rule, NULL::TEXT AS column_name,
       max(record_id) OVER (PARTITION BY source_table, natural_key) AS kept_id
FROM records WHERE keyless IS NULL QUALIFY record_id < kept_id
UNION ALL SELECT source_table, record_id, 'null_key', keyless, NULL
FROM records WHERE keyless IS NOT NULL
UNION ALL SELECT source_table, record_id, 'too_long', key, NULL
FROM (SELECT *, unnest(map_entries(texts), recursive := true) FROM records)
WHERE length(value) > IF(key = 'name', 512, 64)
UNION ALL SELECT source_table, record_id, 'missing_reference', key, NULL
FROM (SELECT *, unnest(map_entries(links), recursive := true) FROM records)
WHERE value IS NOT NULL AND IF(key = 'company_id', value NOT IN (SELECT company_id FROM companies),
                               value NOT IN (SELECT sector_id FROM sectors))
"""
