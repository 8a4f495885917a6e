"""DuckDB reference queries for the plans in ``plans.pages`` that need no HTML parsing."""

from ledgerloom.plans.prices_sql import CLEAN_PRICES

STATEMENT_URLS = """
WITH symbols AS (
    SELECT DISTINCT stock_symbol, string_split(stock_symbol, ':')[-1] AS ticker
    FROM companies WHERE stock_symbol IS NOT NULL
), wanted AS (
    SELECT stock_symbol,
           'https://filings.example/statement?periods=100&duration=' || duration
               || '&type=' || doc_type || '&ticker=' || ticker AS url,
           'statement' AS kind, duration, doc_type, NULL::INT AS page
    FROM (SELECT *, unnest([1, 1, 1, 2, 2, 2]) AS duration, unnest([1, 2, 3, 1, 2, 3]) AS doc_type
          FROM symbols)
    UNION ALL
    SELECT stock_symbol, 'https://filings.example/eps?ticker=' || ticker || '&page=1',
           'eps', NULL, NULL, 1
    FROM symbols
)
SELECT * FROM wanted ANTI JOIN landed_pages USING (url)
"""

PRICE_URLS = """
SELECT DISTINCT stock_symbol,
       'https://market.example/finance/historical?q=' || stock_symbol
           || '&startdate=Jan+1%2C+1970&output=csv' AS url
FROM companies ANTI JOIN price_lines USING (stock_symbol)
WHERE stock_symbol IS NOT NULL
"""

PAGE_REFETCH_CHANGES = """
WITH usable AS (
    SELECT seq, html, lag(html) OVER (PARTITION BY url ORDER BY seq) AS previous
    FROM landed_pages WHERE html <> ''
)
SELECT p.url, count(*) AS n_fetches, count(DISTINCT u.html) AS n_versions,
       count(*) FILTER (u.html <> u.previous) AS n_changes, max(u.seq) AS latest_seq
FROM landed_pages p LEFT JOIN usable u ON u.seq = p.seq
GROUP BY p.url
"""

_FETCHES = f"""
    SELECT url, 'page' AS source, kind, seq, fetched_at, nullif(html, '') AS version
    FROM landed_pages
    UNION ALL
    SELECT 'https://market.example/finance/historical?q=' || l.stock_symbol
               || '&startdate=Jan+1%2C+1970&output=csv',
           'price', 'price', seq, max(fetched_at), max(date)::TEXT
    FROM price_lines l JOIN ({CLEAN_PRICES}) USING (seq, line_no) GROUP BY l.stock_symbol, seq
"""

PLAN_REFETCHES = f"""
WITH fetches AS ({_FETCHES}), watched AS (
    SELECT url, source, count(*) FILTER (version <> previous) AS n_changes,
           min(fetched_at) FILTER (version NOTNULL) AS first_fetched,
           max(fetched_at) FILTER (version NOTNULL) AS last_fetched
    FROM (
        SELECT *, lag(version IGNORE NULLS) OVER (PARTITION BY url, source ORDER BY seq) AS previous
        FROM fetches WHERE url NOTNULL
    ) GROUP BY ALL
), gains AS (
    SELECT url, source, split_part(url, '/', 3) AS host, n_changes, last_fetched,
           (n_changes + 1)
               * ((epoch_us((SELECT max(fetched_at) FROM fetches)) - epoch_us(last_fetched))
                   // 1000000)
               / ((epoch_us(last_fetched) - epoch_us(first_fetched)) // 1000000 + 604800) AS gain
    FROM watched
)
SELECT *, row_number() OVER (PARTITION BY host ORDER BY gain DESC NULLS FIRST, url, source) - 1
    AS start_second
FROM gains
"""

ALLOCATE_CRAWL_BUDGET = f"""
WITH RECURSIVE fetches AS ({_FETCHES}), refetches AS (
    SELECT url, source, version <> lag(version) OVER in_time AS changed,
           greatest((epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER in_time)) // 1000000, 1)
               / 86400 AS gap
    FROM fetches WHERE version NOTNULL
    WINDOW in_time AS (PARTITION BY url, source ORDER BY fetched_at, seq) QUALIFY changed NOTNULL
), logs AS (
    SELECT url, source, kind, rate, count(changed) AS n_refetches,
           count(*) FILTER (changed) AS n_changes,
           coalesce(sum(IF(changed, ln(1 - exp(-rate * gap)), -rate * gap)), 0) AS log_fit
    FROM (
        SELECT url, source, arg_max_null(kind, seq) AS kind, 2 ** unnest(range(-9, 6)) AS rate
        FROM fetches WHERE url NOTNULL GROUP BY url, source
    ) LEFT JOIN refetches USING (url, source) GROUP BY ALL
), fits AS MATERIALIZED (
    SELECT *, exp(log_fit - max(log_fit) OVER (PARTITION BY url, source)) AS fit FROM logs
), priors AS (
    SELECT DISTINCT 0 AS pass, kind, rate, 1::DOUBLE AS share FROM fits
    UNION ALL
    SELECT pass + 1, kind, rate, sum(IF(n_refetches > 0, chance, 0)) + 1 / 15
    FROM (
        SELECT pass, f.*, fit * share / sum(fit * share) OVER (PARTITION BY url, source) AS chance
        FROM fits f JOIN priors p ON p.kind IS NOT DISTINCT FROM f.kind AND p.rate = f.rate
        WHERE pass < 6
    ) GROUP BY ALL
), rates AS (
    SELECT url, f.kind, source, split_part(url, '/', 3) AS host, n_refetches, n_changes,
           sum(fit * share * f.rate) / sum(fit * share) AS r
    FROM fits f JOIN priors p ON p.kind IS NOT DISTINCT FROM f.kind AND p.rate = f.rate
    WHERE pass = 6 GROUP BY ALL
), levels AS (
    SELECT *, (0.8 * 86400 + sum(fewest + r) OVER risen) / sum(sqrt(r)) OVER risen AS level
    FROM (SELECT *, 0.2 * 86400 / count(*) OVER (PARTITION BY host) AS fewest FROM rates)
    WINDOW risen AS (PARTITION BY host ORDER BY (fewest + r) / sqrt(r))
)
SELECT url, kind, source, host, n_refetches, n_changes, r AS changes_per_day,
       greatest(fewest, min(level) OVER (PARTITION BY host) * sqrt(r) - r) AS fetches_per_day,
       fetches_per_day / (fetches_per_day + r) AS freshness
FROM levels
"""
