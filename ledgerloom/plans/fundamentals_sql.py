"""DuckDB reference queries for the exact (non-approximate) plans in ``plans.fundamentals``."""

from ledgerloom.functions.ratios import RANKER_STATS
from ledgerloom.plans.common_sql import (
    LATEST_ANNUAL_STATEMENTS,
    PERIODS,
    QUARTERS,
    RATIOS,
    YEARS,
    latest_per_key,
)

ADD_RANKER_STATS = f"""
SELECT row_id, company_id, period_ending, duration, {RATIOS} FROM core_financials
"""

RANK_COMPANIES = f"""
WITH scores AS (
    SELECT company_id, stat, stat_value, sector_id,
           IF(stat = 'foolish_flow_ratio', stat_value, -stat_value) AS score
    FROM (FROM {LATEST_ANNUAL_STATEMENTS} UNPIVOT (stat_value FOR stat IN ({", ".join(RANKER_STATS)})))
    LEFT JOIN companies USING (company_id)
)
SELECT company_id, stat, stat_value, sector_id,
       rank() OVER (PARTITION BY stat ORDER BY score) AS overall_rank,
       CASE WHEN sector_id IS NOT NULL
            THEN rank() OVER (PARTITION BY stat, sector_id ORDER BY score) END AS sector_rank
FROM scores
"""

SCREEN_COMPANIES = f"""
WITH judged AS (
    SELECT company_id, period_ending,
           (gross_margin >= 0.5 AND net_margin >= 0.1 AND cash_king_margin >= 0.1) IS TRUE
               AS passes,
           row_number() OVER (PARTITION BY company_id ORDER BY period_ending DESC) AS age
    FROM {YEARS}
)
SELECT company_id, max(period_ending) AS last_period, count(*) AS n_years,
       count(*) FILTER (passes) AS n_passing,
       coalesce(min(age) FILTER (NOT passes) - 1, count(*)) AS streak
FROM judged GROUP BY company_id HAVING arg_min(passes, age)
"""

SECTOR_BENCHMARKS = f"""
SELECT IF(grouping(sector_id) = 1, 'market', 'sector') AS scope, sector_id,
       year(period_ending)::INT AS fiscal_year, count(*) AS n_companies, sum(sales) AS total_sales,
       sum(net_income) FILTER (sales IS NOT NULL)
           / nullif(sum(sales) FILTER (net_income IS NOT NULL), 0) AS pooled_net_margin,
       median(gross_margin) AS median_gross_margin
FROM {latest_per_key(YEARS, "company_id, year(period_ending)", "period_ending DESC")}
LEFT JOIN companies USING (company_id)
GROUP BY GROUPING SETS ((sector_id, fiscal_year), (fiscal_year))
HAVING grouping(sector_id) = 1 OR sector_id IS NOT NULL
"""

TRAILING_TWELVE_MONTHS = f"""
WITH steps AS (
    SELECT *, period_ending - lag(period_ending) OVER (
        PARTITION BY company_id ORDER BY period_ending) BETWEEN 80 AND 100 AS follows
    FROM {QUARTERS}
)
SELECT company_id, period_ending,
       IF(count(sales) OVER four = 4, sum(sales) OVER four, NULL) AS ttm_sales,
       IF(count(net_income) OVER four = 4, sum(net_income) OVER four, NULL) AS ttm_net_income,
       IF(count(operating_cash_flow) OVER four = 4, sum(operating_cash_flow) OVER four, NULL)
           AS ttm_operating_cash_flow,
       IF(count(eps) OVER four = 4, round(sum(eps) OVER four, 4), NULL) AS ttm_eps
FROM steps
WINDOW four AS (PARTITION BY company_id ORDER BY period_ending ROWS 3 PRECEDING)
QUALIFY count_if(follows) OVER (PARTITION BY company_id ORDER BY period_ending ROWS 2 PRECEDING) = 3
"""

YEARLY_GROWTH = f"""
SELECT n.company_id, n.duration, n.period_ending, p.period_ending AS prior_period,
       (n.sales - p.sales) / nullif(abs(p.sales), 0) AS sales_growth,
       (n.net_income - p.net_income) / nullif(abs(p.net_income), 0) AS net_income_growth,
       (n.eps - p.eps) / nullif(abs(p.eps), 0) AS eps_growth
FROM {PERIODS} n LEFT JOIN {PERIODS} p ON p.company_id = n.company_id AND p.duration = n.duration
    AND n.period_ending - p.period_ending BETWEEN 350 AND 380
QUALIFY row_number() OVER (PARTITION BY n.row_id ORDER BY p.period_ending DESC) = 1
"""
