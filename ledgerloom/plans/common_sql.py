"""DuckDB SQL fragments shared by the reference queries of several plans."""

from ledgerloom.schemas import AMOUNT_COLUMNS, CORE_VALUES

CORE_COLUMNS = ", ".join(CORE_VALUES)


def parse_decimal(expr: str) -> str:
    """Build SQL that casts ``expr`` to a double if it is a finite plain decimal, else null."""
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(TRY_CAST({expr} AS DOUBLE)) THEN TRY_CAST({expr} AS DOUBLE) END"""


def latest_per_key(source: str, key: str, order_by: str = "row_id DESC") -> str:
    """Build a subquery that deduplicates on ``key``, keeping the first row by ``order_by``."""
    return f"(FROM {source} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1)"


def history_by_symbol(table: str, key: str) -> str:
    """Build a subquery for a history table's latest row per stock symbol and ``key``."""
    joined = f"""(SELECT t.*, stock_symbol FROM {table} t JOIN companies USING (company_id)
                  WHERE stock_symbol IS NOT NULL)"""
    return latest_per_key(joined, f"stock_symbol, {key}")


RATIOS = """
    shareholder_net_income / nullif(eps, 0) AS shares_outstanding,
    (sales - cost_of_goods_sold) / nullif(sales, 0) AS gross_margin,
    net_income / nullif(sales, 0) AS net_margin,
    cash_and_equivalents / nullif(short_term_debt + long_term_debt, 0) AS cash_to_debt_ratio,
    cash_and_equivalents - (short_term_debt + long_term_debt) AS net_cash,
    (current_assets - cash_and_equivalents) / nullif(current_liabilities - short_term_debt, 0)
        AS foolish_flow_ratio,
    (operating_cash_flow - abs(capital_expenditures)) / nullif(sales, 0) AS cash_king_margin
"""

DATED_CORE = (
    f"(SELECT *, {RATIOS} FROM core_financials WHERE period_ending IS NOT NULL)"
)
PERIODS = latest_per_key(
    f"{DATED_CORE} WHERE duration IN (1, 2)", "company_id, duration, period_ending"
)
QUARTERS = f"(FROM {PERIODS} WHERE duration = 1)"
YEARS = f"(FROM {PERIODS} WHERE duration = 2)"
LATEST_ANNUAL_STATEMENTS = latest_per_key(YEARS, "company_id", "period_ending DESC")

WIDE_AMOUNTS = f"""(
    SELECT row_id, column_name, amount
    FROM full_financials UNPIVOT (amount FOR column_name IN ({", ".join(AMOUNT_COLUMNS)}))
)"""

STORED_SECTORS = latest_per_key(
    "sectors WHERE catid IS NOT NULL", "catid", "sector_id DESC"
)
STORED_EDGES = """(
    SELECT DISTINCT p.catid AS parent_catid, c.catid AS child_catid
    FROM sector_edges JOIN sectors c ON c.sector_id = child_id
    LEFT JOIN sectors p ON p.sector_id = parent_id
    WHERE c.catid IS NOT NULL
)"""
STORED_COMPANIES = f"""(
    SELECT stock_symbol, c.name, s.catid AS sector_catid, i.catid AS industry_catid
    FROM {latest_per_key("companies WHERE stock_symbol IS NOT NULL", "stock_symbol", "company_id DESC")} c
    LEFT JOIN sectors s ON s.sector_id = c.sector_id
    LEFT JOIN sectors i ON i.sector_id = c.industry_id
)"""
STORED_CORE = history_by_symbol("core_financials", "period_ending, duration")
STORED_PRICES = history_by_symbol("daily_prices", "date")
