"""DuckDB reference queries for ``plans.companies``."""

from ledgerloom.plans.common_sql import (
    CORE_COLUMNS,
    LATEST_ANNUAL_STATEMENTS,
    WIDE_AMOUNTS,
)

COMPANY_SECTORS = """
SELECT company_id, stock_symbol, c.name, s.catid AS sector_catid, s.name AS sector_name,
       i.catid AS industry_catid, i.name AS industry_name
FROM companies c LEFT JOIN sectors s ON s.sector_id = c.sector_id
LEFT JOIN sectors i ON i.sector_id = c.industry_id
"""

COMPANY_CORE_FINANCIALS = f"""
SELECT company_id, stock_symbol, name, row_id, period_ending, duration, {CORE_COLUMNS}
FROM companies LEFT JOIN core_financials USING (company_id)
"""

COMPANY_FULL_FINANCIALS = f"""
SELECT company_id, stock_symbol, name, row_id, period_ending, quarter_ending, quarter,
       column_name, amount
FROM companies LEFT JOIN full_financials USING (company_id) LEFT JOIN {WIDE_AMOUNTS} USING (row_id)
"""

COMPANY_PRICES = """
SELECT company_id, stock_symbol, name, row_id, date, open, high, low, close, volume
FROM companies LEFT JOIN daily_prices USING (company_id)
"""

FINANCIAL_HISTORY = f"""
SELECT company_id, stock_symbol, duration,
       count(row_id) OVER (
           PARTITION BY company_id, duration ORDER BY period_ending NULLS FIRST, row_id
       )::INT AS position,
       row_id, period_ending, {CORE_COLUMNS}
FROM (SELECT company_id, stock_symbol, unnest([1, 2]) AS duration FROM companies)
LEFT JOIN core_financials USING (company_id, duration)
"""

TICKER_COLLISIONS = """
SELECT stock_symbol, string_split(stock_symbol, ':')[-1] AS ticker,
       count(*) OVER (PARTITION BY ticker) AS n_symbols, count(*) AS n_company_rows
FROM companies WHERE stock_symbol IS NOT NULL GROUP BY stock_symbol QUALIFY n_symbols > 1
"""

LINK_DUPLICATE_COMPANIES = """
WITH RECURSIVE named AS (
    SELECT company_id, stock_symbol,
           nullif(trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' '), '') AS name
    FROM companies
), links AS (
    SELECT a.company_id AS one, b.company_id AS other FROM named a JOIN named b USING (name)
    UNION SELECT a.company_id, b.company_id FROM named a JOIN named b USING (stock_symbol)
), reach AS (
    SELECT company_id, company_id AS member FROM companies
    UNION SELECT company_id, other FROM reach JOIN links ON one = member
)
SELECT company_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY company_id
"""

SECTOR_RELATIVES = """
WITH pairs AS (
    SELECT parent_id AS sector_id, 'child' AS direction, child_id AS relative_id FROM sector_edges
    UNION SELECT child_id, 'parent', parent_id FROM sector_edges
)
FROM (SELECT sector_id, catid, unnest(['child', 'parent']) AS direction FROM sectors)
LEFT JOIN (
    SELECT pairs.*, catid AS relative_catid, name AS relative_name
    FROM pairs JOIN sectors s ON s.sector_id = relative_id
) USING (sector_id, direction)
"""

# A shortest path cannot exceed the graph's edge count, so that bound ends recursion on cycles.
REACHABLE_SECTORS = """
WITH RECURSIVE walk AS (
    SELECT child_id AS sector_id, 0 AS depth FROM sector_edges WHERE parent_id IS NULL
    UNION
    SELECT child_id, depth + 1 FROM walk JOIN sector_edges ON parent_id = sector_id
    WHERE depth < (SELECT count(*) FROM sector_edges)
)
SELECT sector_id, catid, name, min(depth) AS depth
FROM walk LEFT JOIN sectors USING (sector_id) WHERE sector_id IS NOT NULL GROUP BY ALL
"""

SECTOR_CLOSURE = """
WITH RECURSIVE edges AS (
    FROM sector_edges WHERE parent_id IS NOT NULL AND child_id IS NOT NULL
), walk AS (
    SELECT parent_id AS ancestor_id, child_id AS descendant_id, 1 AS distance FROM edges
    UNION
    SELECT ancestor_id, child_id, distance + 1 FROM walk JOIN edges ON parent_id = descendant_id
    WHERE distance < (SELECT count(*) FROM edges)
)
SELECT ancestor_id, descendant_id, min(distance) AS distance,
       [descendant_id, ancestor_id] IN (SELECT [ancestor_id, descendant_id] FROM walk) AS in_cycle
FROM walk GROUP BY ancestor_id, descendant_id
"""

SECTOR_FINANCIAL_ROLLUP = f"""
WITH below AS (
    SELECT ancestor_id AS sector_id, descendant_id FROM ({SECTOR_CLOSURE})
    UNION SELECT sector_id, sector_id FROM sectors
), members AS (
    SELECT DISTINCT below.sector_id, company_id
    FROM below JOIN (SELECT company_id, unnest([sector_id, industry_id]) AS descendant_id
                     FROM companies) USING (descendant_id)
)
SELECT sector_id, catid, count(company_id) AS n_companies, count(row_id) AS n_reporting,
       sum(sales) AS total_sales, sum(net_income) AS total_net_income
FROM sectors LEFT JOIN members USING (sector_id) LEFT JOIN {LATEST_ANNUAL_STATEMENTS} USING (company_id)
GROUP BY sector_id, catid
"""
