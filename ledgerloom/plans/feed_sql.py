"""DuckDB reference queries for ``plans.feed``."""

from ledgerloom.plans.common_sql import (
    CORE_COLUMNS,
    STORED_COMPANIES,
    STORED_CORE,
    STORED_EDGES,
    STORED_PRICES,
    STORED_SECTORS,
    latest_per_key,
)
from ledgerloom.schemas import CORE_VALUES

_LATEST_FIRST = "seq DESC NULLS LAST, pos DESC"
_CORE_KEY = "stock_symbol, period_ending, duration"

ROUTE_ITEMS = """
WITH keyed AS (
    SELECT DISTINCT seq, pos, kind, CASE
        WHEN kind = 'sector' THEN sector.catid
        WHEN kind = 'company' THEN company.stock_symbol
        WHEN kind = 'core' AND core.duration IS NOT NULL AND core.period_ending IS NOT NULL
            THEN core.stock_symbol
        WHEN kind = 'statement' THEN statement.stock_symbol
        WHEN kind = 'eps' THEN eps.stock_symbol
        WHEN kind = 'price' AND price.date IS NOT NULL THEN price.stock_symbol END AS entity_key
    FROM feed_records
)
SELECT seq, pos,
       CASE WHEN entity_key IS NOT NULL THEN kind
            WHEN kind IN ('sector', 'company', 'core', 'statement', 'eps', 'price') THEN 'null_key'
            ELSE 'unknown_kind' END AS route,
       entity_key
FROM keyed
"""


def routed_records(kind: str) -> str:
    """Build a subquery of deduplicated records routed to ``kind``, with the payload flattened."""
    return f"""(
        SELECT DISTINCT ON (seq, pos) seq, pos, "{kind}".*
        FROM feed_records JOIN ({ROUTE_ITEMS}) USING (seq, pos) WHERE route = '{kind}'
    )"""


_SECTOR_NAMES = f"""(
    SELECT seq, pos, catid, fields['name'] AS name
    FROM {routed_records("sector")} WHERE map_contains(fields, 'name')
)"""

ENSURE_KEYS = f"""
WITH stored AS (
    SELECT 'sector' AS entity, catid AS entity_key FROM sectors
    UNION SELECT 'company', stock_symbol FROM companies
), mentioned AS (
    SELECT 'company', entity_key FROM ({ROUTE_ITEMS}) WHERE route IN ('company', 'core', 'price')
    UNION SELECT 'sector', unnest([catid, fields['parent_catid']]) FROM {routed_records("sector")}
    UNION SELECT 'sector', sector_catid FROM {routed_records("company")}
)
FROM (
    SELECT *, false AS is_new FROM stored
    UNION ALL SELECT *, true FROM (FROM mentioned EXCEPT FROM stored)
) WHERE entity_key IS NOT NULL
"""

UPSERT_SECTORS = f"""
SELECT entity_key AS catid, IF(n.seq IS NULL, s.name, n.name) AS name
FROM ({ENSURE_KEYS}) LEFT JOIN {STORED_SECTORS} s ON s.catid = entity_key
LEFT JOIN {latest_per_key(_SECTOR_NAMES, "catid", _LATEST_FIRST)} n ON n.catid = entity_key
WHERE entity = 'sector'
"""

UNION_SECTOR_EDGES = f"""
SELECT *, false AS is_new FROM {STORED_EDGES}
UNION ALL
SELECT *, true FROM (
    SELECT fields['parent_catid'], catid
    FROM {routed_records("sector")} WHERE map_contains(fields, 'parent_catid')
    EXCEPT FROM {STORED_EDGES}
)
"""

UPSERT_COMPANIES = f"""
SELECT entity_key AS stock_symbol, IF(n.seq IS NULL, s.name, n.name) AS name,
       IF(n.seq IS NULL, s.sector_catid, n.sector_catid) AS sector_catid, industry_catid
FROM ({ENSURE_KEYS}) LEFT JOIN {STORED_COMPANIES} s ON s.stock_symbol = entity_key
LEFT JOIN {latest_per_key(routed_records("company"), "stock_symbol", _LATEST_FIRST)} n
    ON n.stock_symbol = entity_key
WHERE entity = 'company'
"""

_CORE_VALUE_HISTORY = f"""(
    SELECT {_CORE_KEY}, field, value
    FROM {STORED_CORE} UNPIVOT INCLUDE NULLS (value FOR field IN ({CORE_COLUMNS}))
    UNION ALL BY NAME
    SELECT seq, pos, {_CORE_KEY}, unnest(map_keys(fields)) AS field,
           unnest(map_values(fields)) AS value
    FROM {routed_records("core")}
)"""

UPSERT_CORE_FINANCIALS = f"""
SELECT {_CORE_KEY},
       {", ".join(f"max(value) FILTER (field = '{name}') AS {name}" for name in CORE_VALUES)}
FROM (
    FROM {latest_per_key(_CORE_VALUE_HISTORY, f"{_CORE_KEY}, field", _LATEST_FIRST)}
    UNION ALL BY NAME SELECT {_CORE_KEY} FROM {routed_records("core")}
) GROUP BY {_CORE_KEY}
"""

UPSERT_PRICES = f"""
WITH versions AS (FROM {STORED_PRICES} UNION ALL BY NAME FROM {routed_records("price")})
SELECT stock_symbol, date, open, high, low, close, volume
FROM {latest_per_key("versions", "stock_symbol, date", _LATEST_FIRST)}
"""

CHANGE_LOG = f"""
SELECT seq, pos, field, {_CORE_KEY},
       lag(value) OVER (PARTITION BY {_CORE_KEY}, field ORDER BY seq NULLS FIRST, pos) AS old_value,
       value AS new_value
FROM {_CORE_VALUE_HISTORY} WHERE field IN {CORE_VALUES}
QUALIFY seq IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""

DIRECTORY_CHANGE_LOG = f"""
WITH settings AS (
    SELECT seq, pos, 'name' AS field, 'sector' AS entity, catid AS entity_key, name AS new_value
    FROM (FROM {STORED_SECTORS} UNION ALL BY NAME FROM {_SECTOR_NAMES})
    UNION ALL
    SELECT seq, pos, unnest(['name', 'sector_catid']), 'company', stock_symbol,
           unnest([name, sector_catid])
    FROM (FROM {STORED_COMPANIES} UNION ALL BY NAME FROM {routed_records("company")})
)
SELECT seq, pos, field, entity, entity_key,
       lag(new_value) OVER (PARTITION BY entity, entity_key, field ORDER BY seq NULLS FIRST, pos)
           AS old_value,
       new_value
FROM settings QUALIFY seq IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""
