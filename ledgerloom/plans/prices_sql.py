"""DuckDB reference queries for the exact (non-approximate) plans in ``plans.prices``."""

from ledgerloom.functions.ratios import RANKER_STATS
from ledgerloom.plans.common_sql import (
    QUARTERS,
    STORED_PRICES,
    YEARS,
    latest_per_key,
    parse_decimal,
)
from ledgerloom.plans.fundamentals_sql import TRAILING_TWELVE_MONTHS

_LATEST_PRICES = latest_per_key("daily_prices", "company_id, date")
_POSITIVE_CLOSES = f"(FROM {_LATEST_PRICES} WHERE close > 0)"
_DAILY_RETURNS = f"""(
    SELECT company_id, date, (close - lag(close) OVER days) / lag(close) OVER days AS change
    FROM {_POSITIVE_CLOSES} WINDOW days AS (PARTITION BY company_id ORDER BY date)
    QUALIFY date - lag(date) OVER days <= 7
)"""

CLEAN_PRICES = rf"""
WITH split AS (
    SELECT DISTINCT seq, line_no, stock_symbol,
           string_split(replace(line, chr(65279), ''), ',') AS f
    FROM price_lines
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[1], '\d\d?-[A-Za-z]{{3}}-\d\d')
                THEN try_strptime(f[1], '%d-%b-%y')::DATE END AS day,
           [{parse_decimal("text")} FOR text IN f[2:5]] AS p,
           CASE WHEN regexp_full_match(f[6], '[+-]?\d+') THEN TRY_CAST(f[6] AS BIGINT) END AS shares
    FROM split
)
SELECT seq, line_no, stock_symbol,
       CASE WHEN len(f) IS DISTINCT FROM 6 THEN 'bad_shape'
            WHEN f[1] = 'Date' THEN 'header'
            WHEN stock_symbol IS NULL THEN 'no_symbol'
            WHEN day IS NULL THEN 'bad_date'
            WHEN len([text FOR text IN f[2:6] IF text NOT IN ('-', '')])
                 > list_count(p) + (shares IS NOT NULL)::INT THEN 'bad_price'
            ELSE 'ok' END AS status,
       IF(status = 'ok', day, NULL) AS date, IF(status = 'ok', p[1], NULL) AS open,
       IF(status = 'ok', p[2], NULL) AS high, IF(status = 'ok', p[3], NULL) AS low,
       IF(status = 'ok', p[4], NULL) AS close, IF(status = 'ok', shares, NULL) AS volume
FROM typed
"""

_VALID_PRICE_LINES = f"(FROM ({CLEAN_PRICES}) WHERE status = 'ok')"

LATEST_PRICE_LINES = f"""
SELECT stock_symbol, date, open, high, low, close, volume, seq, line_no
FROM {latest_per_key(_VALID_PRICE_LINES, "stock_symbol, date", "seq DESC, line_no DESC")}
"""

LOAD_PRICE_HISTORY = f"""
WITH versions AS (FROM {STORED_PRICES} UNION ALL BY NAME FROM ({LATEST_PRICE_LINES}))
SELECT stock_symbol, date, open, high, low, close, volume,
       NOT EXISTS (FROM companies c WHERE c.stock_symbol = v.stock_symbol) AS new_company
FROM {latest_per_key("versions", "stock_symbol, date", "seq DESC NULLS LAST")} v
"""

PRICE_REVISIONS = f"""
SELECT stock_symbol, date, count(*) AS n_lines,
       count(DISTINCT (open, high, low, close, volume)) AS n_versions,
       first(close ORDER BY seq, line_no) AS first_close,
       first(volume ORDER BY seq, line_no) AS first_volume,
       last(close ORDER BY seq, line_no) AS last_close,
       last(volume ORDER BY seq, line_no) AS last_volume
FROM {_VALID_PRICE_LINES} GROUP BY stock_symbol, date HAVING n_versions > 1
"""

MONTHLY_PRICE_BARS = f"""
SELECT company_id, date_trunc('month', date)::DATE AS month_start, count(*) AS n_days,
       first(open ORDER BY date) FILTER (open IS NOT NULL) AS open, max(high) AS high,
       min(low) AS low, last(close ORDER BY date) FILTER (close IS NOT NULL) AS close,
       sum(volume)::BIGINT AS volume
FROM {_LATEST_PRICES} GROUP BY company_id, month_start
"""

PRICE_INDICATORS = f"""
SELECT company_id, date, close,
       (close - lag(close) OVER days) / lag(close) OVER days AS daily_return,
       IF(row_number() OVER days >= 20, avg(close) OVER (days ROWS 19 PRECEDING), NULL) AS mean_20,
       IF(row_number() OVER days >= 200, avg(close) OVER (days ROWS 199 PRECEDING), NULL)
           AS mean_200,
       (close - max(close) OVER days) / max(close) OVER days AS drawdown
FROM {_POSITIVE_CLOSES} WINDOW days AS (PARTITION BY company_id ORDER BY date)
"""

SPLIT_ADJUSTED_PRICES = f"""
WITH moves AS (
    SELECT *, lag(close, 2) OVER days AS earlier, lag(close) OVER days AS previous,
           lead(close) OVER days AS next, date - lag(date) OVER days AS pause,
           avg(volume) OVER (days ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
           / nullif(avg(volume) OVER (days ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) AS surge
    FROM {_POSITIVE_CLOSES} WINDOW days AS (PARTITION BY company_id ORDER BY date)
), splits AS (
    SELECT company_id, date, split_ratio,
           IF(earlier + next > 0 AND (split_ratio <> 1.5 OR surge BETWEEN 1.2 AND 2),
              'confirmed', 'unconfirmed') AS split_status
    FROM moves
    JOIN unnest([3 / 2, 2, 3, 4, 5, 10, 20, 1 / 2, 1 / 3, 1 / 4, 1 / 5, 1 / 10, 1 / 20])
        AS ratios (split_ratio) ON abs(previous / close / split_ratio - 1) <= 0.04
    WHERE pause <= 7
        AND abs(coalesce(earlier, previous) / coalesce(next, close) / split_ratio - 1) <= 0.12
)
SELECT company_id, date, close, split_ratio, split_status, close / factor AS adjusted_close,
       volume * factor AS adjusted_volume
FROM (
    SELECT *, (SELECT coalesce(product(split_ratio), 1) FROM splits
               WHERE company_id = m.company_id AND date > m.date AND split_status = 'confirmed'
    ) AS factor
    FROM moves m
) LEFT JOIN splits USING (company_id, date)
"""

_COMPANY_KEY = "coalesce('symbol ' || stock_symbol, 'id ' || company_id) AS firm"

RECONCILE_SPLIT_NOTICES = f"""
WITH notices AS (
    SELECT {_COMPANY_KEY}, effective_date,
           IF(new_shares > 0 AND old_shares > 0, new_shares / old_shares, NULL) AS announced_ratio,
           min(notice_id) AS notice_id, arg_min(company_id, notice_id) AS announcer
    FROM corporate_actions LEFT JOIN companies USING (company_id)
    WHERE lower(trim(kind)) = 'split' GROUP BY ALL
), best AS (
    SELECT company_id, date, split_ratio, split_status, notice_id
    FROM (
        SELECT *, {_COMPANY_KEY} FROM ({SPLIT_ADJUSTED_PRICES}) LEFT JOIN companies USING (company_id)
        WHERE split_status NOTNULL
    ) s LEFT JOIN notices n ON n.firm = s.firm AND abs(effective_date - date) <= 30
    QUALIFY 1 = row_number() OVER (
        PARTITION BY company_id, date
        ORDER BY announced_ratio IS DISTINCT FROM split_ratio, abs(effective_date - date), notice_id
    )
)
SELECT IF(date ISNULL, announcer, company_id) AS company_id, date, split_ratio, split_status,
       notice_id, effective_date, announced_ratio, (effective_date - date)::INT AS days_off,
       CASE WHEN date ISNULL THEN 'not_in_prices' WHEN notice_id ISNULL THEN 'unannounced'
            WHEN announced_ratio = split_ratio THEN 'announced' ELSE 'terms_differ' END AS outcome
FROM best FULL JOIN notices USING (notice_id)
"""

SECTOR_PRICE_INDEX = f"""
SELECT sector_id, date, count(*) AS n_companies, count(*) FILTER (change > 0) AS n_advancing,
       1 + avg(change) AS growth_factor,
       100 * product(1 + avg(change)) OVER (PARTITION BY sector_id ORDER BY date) AS index_level
FROM {_DAILY_RETURNS} JOIN companies USING (company_id)
WHERE sector_id IS NOT NULL GROUP BY sector_id, date
"""

MARKET_BETA = f"""
SELECT company_id, count(*) AS n_returns,
       IF(min(market) < max(market), regr_slope(change, market), NULL) AS beta,
       IF(min(market) < max(market) AND min(change) < max(change), corr(change, market), NULL)
           AS correlation
FROM (SELECT *, avg(change) OVER (PARTITION BY date) AS market FROM {_DAILY_RETURNS})
GROUP BY company_id HAVING n_returns >= 30
"""

DAILY_VALUATION = f"""
WITH quarters AS (
    FROM {QUARTERS} LEFT JOIN ({TRAILING_TWELVE_MONTHS}) USING (company_id, period_ending)
)
SELECT d.company_id, date, close, period_ending,
       IF(close > 0 AND shares_outstanding > 0, close * shares_outstanding, NULL) AS market_value,
       IF(close > 0 AND ttm_eps > 0, close / ttm_eps, NULL) AS price_earnings
FROM {_LATEST_PRICES} d
LEFT JOIN quarters q ON q.company_id = d.company_id AND date - period_ending BETWEEN 45 AND 400
QUALIFY row_number() OVER (PARTITION BY d.row_id ORDER BY period_ending DESC) = 1
"""

QUARTER_PRICE_SUMMARY = f"""
SELECT q.company_id, period_ending, eps, count(date) AS n_days, avg(close) AS mean_close,
       (arg_max(close, date) - arg_min(close, date)) / arg_min(close, date) AS price_return,
       sum(volume)::BIGINT AS total_volume
FROM {QUARTERS} q
LEFT JOIN {_POSITIVE_CLOSES} d ON d.company_id = q.company_id AND period_ending - date BETWEEN 0 AND 90
GROUP BY q.company_id, period_ending, eps
"""

BACKTEST_RANKER_STATS = f"""
WITH months AS (
    SELECT company_id, date_trunc('month', date)::DATE AS month_start, arg_max(close, date) AS close
    FROM {_POSITIVE_CLOSES} GROUP BY ALL
), holdings AS (
    SELECT m.month_start, m.close / p.close AS factor, y.*
    FROM months m
    JOIN months p
        ON p.company_id = m.company_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
    JOIN {YEARS} y
        ON y.company_id = m.company_id AND m.month_start - period_ending BETWEEN 90 AND 500
    QUALIFY period_ending = max(period_ending) OVER (PARTITION BY m.company_id, m.month_start)
), placed AS (
    SELECT stat, month_start, factor,
           1 + 5 * (rank() OVER (contest ORDER BY IF(stat = 'foolish_flow_ratio', x, -x)) - 1)
               // count(*) OVER contest AS quintile
    FROM holdings UNPIVOT (x FOR stat IN ({", ".join(RANKER_STATS)}))
    WINDOW contest AS (PARTITION BY stat, month_start)
)
SELECT *, 100 * product(growth_factor) OVER (PARTITION BY stat, quintile ORDER BY month_start)
       AS index_level
FROM (
    SELECT stat, month_start, quintile::INT AS quintile, count(*) AS n_companies,
           avg(factor) AS growth_factor
    FROM placed GROUP BY ALL
)
"""
