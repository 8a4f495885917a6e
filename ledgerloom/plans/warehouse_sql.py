"""DuckDB SQL for the results of ``plans.warehouse`` that need no HTML parsing."""

from ledgerloom.plans.common_sql import (
    STORED_COMPANIES,
    STORED_CORE,
    STORED_EDGES,
    STORED_PRICES,
    STORED_SECTORS,
    history_by_symbol,
)
from ledgerloom.plans.feed_sql import (
    UPSERT_COMPANIES,
    UPSERT_CORE_FINANCIALS,
    UPSERT_PRICES,
)
from ledgerloom.schemas import CORE_KEY, PRICE_KEY

IMPORT_DIRECTORY_TABLES = f"""
SELECT 'sector' AS entity, catid AS entity_key, NULL AS parent_catid, name, NULL AS industry_catid
FROM {STORED_SECTORS}
UNION ALL SELECT 'edge', child_catid, parent_catid, NULL, NULL FROM {STORED_EDGES}
UNION ALL SELECT 'company', stock_symbol, sector_catid, name, industry_catid FROM {STORED_COMPANIES}
"""

IMPORT_HISTORY_TABLES = f"""
SELECT 'core_financials' AS source_table, row_id, stock_symbol, period_ending AS key_date
FROM {STORED_CORE}
UNION ALL
SELECT 'full_financials', row_id, stock_symbol, coalesce(quarter_ending, period_ending)
FROM {history_by_symbol("full_financials", "period_ending, quarter_ending")}
UNION ALL SELECT 'daily_prices', row_id, stock_symbol, date FROM {STORED_PRICES}
"""

# New ids are consecutive as long as a single task writes the whole directory.
PUBLISH_DIRECTORY_TABLES = f"""
SELECT stock_symbol,
       coalesce(kept_id, (SELECT coalesce(max(company_id), 0) FROM companies)
           + row_number() OVER (PARTITION BY kept_id ORDER BY stock_symbol)) AS company_id,
       kept_id, name, sector_catid, industry_catid
FROM ({UPSERT_COMPANIES})
LEFT JOIN (SELECT stock_symbol, max(company_id) AS kept_id FROM companies GROUP BY stock_symbol)
    USING (stock_symbol)
"""


def _build_published_history_sql(
    table: str, merged_sql: str, existing_sql: str, key_cols: tuple[str, ...]
) -> str:
    join_condition = " AND ".join(
        f"n.{column} IS NOT DISTINCT FROM s.{column}" for column in key_cols
    )
    return f"""
    SELECT '{table}' AS target_table, c.company_id, n.{key_cols[1]} AS key_date,
           s.row_id AS kept_row_id, n.stock_symbol
    FROM ({merged_sql}) n LEFT JOIN {existing_sql} s ON {join_condition}
    LEFT JOIN ({PUBLISH_DIRECTORY_TABLES}) c ON c.stock_symbol = n.stock_symbol
    """


# The output of ``publish_history_tables``, excluding the ids generated for new rows.
PUBLISHED_HISTORY_KEYS = f"""
{_build_published_history_sql("core_financials", UPSERT_CORE_FINANCIALS, STORED_CORE, CORE_KEY)}
UNION ALL
{_build_published_history_sql("daily_prices", UPSERT_PRICES, STORED_PRICES, PRICE_KEY)}
"""

PUBLISH_BUCKETED_TABLES = f"""
SELECT company_id, stock_symbol, coalesce(n_core, 0) AS n_core_rows, sales,
       coalesce(n_wide, 0) AS n_wide_rows, total_revenue, coalesce(n_days, 0) AS n_prices, close
FROM (
    SELECT stock_symbol, max(company_id) AS company_id
    FROM companies WHERE stock_symbol NOTNULL GROUP BY ALL
) LEFT JOIN (
    SELECT stock_symbol, count(*) AS n_core, sum(abs(sales)) AS sales
    FROM {STORED_CORE} GROUP BY ALL
) USING (stock_symbol) LEFT JOIN (
    SELECT stock_symbol, count(*) AS n_wide, sum(abs(total_revenue)) AS total_revenue
    FROM {history_by_symbol("full_financials", "period_ending, quarter_ending")} GROUP BY ALL
) USING (stock_symbol) LEFT JOIN (
    SELECT stock_symbol, count(*) AS n_days, sum(abs(close)) AS close
    FROM {STORED_PRICES} GROUP BY ALL
) USING (stock_symbol)
"""
