"""DuckDB SQL for the results of ``plans.statements``."""

from ledgerloom.plans.common_sql import (
    PERIODS,
    RATIOS,
    WIDE_AMOUNTS,
    latest_per_key,
    parse_decimal,
)
from ledgerloom.schemas import AMOUNT_COLUMNS, CORE_VALUES

_LINE_ITEMS = """(
    SELECT seq, stock_symbol, mult, unnest(map_keys(data)) AS label,
           unnest(map_values(data)) AS tokens
    FROM raw_statements
)"""
_NORMALIZED_LINE_ITEMS = f"""(
    SELECT seq, mult, label,
           CASE WHEN label IN ('Period Ending:', 'Quarter:', 'Net Income Applicable to')
                THEN tokens[2:] ELSE tokens END AS tokens
    FROM {_LINE_ITEMS}
)"""
_QUARTER = "nullif(list_position(['1st', '2nd', '3rd', '4th'], quarter_label), 0)::INT"
_AMOUNT_LABELS = """(
    FROM label_dictionary WHERE column_name NOT IN ('period_ending', 'quarter_ending', 'quarter')
)"""
_WIDE_KEY = "company_id, period_ending, quarter_ending"

FILTER_STATEMENTS = """
WITH documents AS (
    SELECT seq, stock_symbol, duration, doc_type, cardinality(data)::INT AS n_labels
    FROM raw_statements
)
SELECT 'symbol' AS selection, * FROM documents WHERE stock_symbol = 'ALDX:ZORBIQ'
UNION ALL SELECT 'pattern', * FROM documents WHERE regexp_matches(stock_symbol, 'X:[A-M]')
UNION ALL SELECT 'has_data', * FROM documents WHERE n_labels IS NOT NULL
"""

FIELD_CATALOG = f"""
SELECT label, count(*) OVER (PARTITION BY label) AS n_documents, seq AS last_seq,
       CASE WHEN len(tokens) = 0 THEN ''
            ELSE array_to_string([coalesce(t, '') FOR t IN tokens], '|') END AS sample_values
FROM {_LINE_ITEMS}
QUALIFY seq = max(seq) OVER (PARTITION BY label)
"""

REGISTER_STOCK_SYMBOLS = """
SELECT DISTINCT stock_symbol FROM raw_statements WHERE stock_symbol IS NOT NULL
"""

CLASSIFY_BY_POSITION = """
WITH numbered AS (
    SELECT seq, row_number() OVER (PARTITION BY stock_symbol ORDER BY seq)::INT AS position,
           count(*) OVER (PARTITION BY stock_symbol) AS total
    FROM raw_statements WHERE stock_symbol IS NOT NULL AND doc_type IS NULL
), roles AS (
    SELECT *, CASE WHEN stock_symbol IS NULL THEN 'no_symbol'
                   WHEN doc_type IS NOT NULL THEN 'statement'
                   WHEN total < 6 THEN 'too_few_documents'
                   WHEN position <= 6 THEN 'statement' ELSE 'eps' END AS role
    FROM raw_statements LEFT JOIN numbered USING (seq)
)
SELECT seq, stock_symbol, position, role,
       CASE WHEN role = 'statement' THEN coalesce((position + 2) // 3, duration) END AS duration,
       CASE WHEN role = 'statement' THEN coalesce((position - 1) % 3 + 1, doc_type) END AS doc_type
FROM roles
"""

CLEAN_CELLS = rf"""
WITH cells AS (
    SELECT seq, mult, label, (generate_subscripts(tokens, 1) - 1)::INT AS idx,
           unnest(tokens) AS token,
           CASE WHEN label IN ('Period Ending:', 'Quarter Ending:') THEN 'date'
                WHEN label = 'Quarter:' THEN 'text' ELSE 'money' END AS value_kind
    FROM {_NORMALIZED_LINE_ITEMS}
), typed AS (
    SELECT *, regexp_replace(token, '[,$]', '', 'g') AS bare,
           CASE WHEN value_kind = 'money' THEN coalesce(
               -TRY_CAST(regexp_extract(bare, '\((\d+\.?\d*|\.\d+)\)', 1) AS DOUBLE),
               {parse_decimal("bare")}) END AS dollars,
           CASE WHEN value_kind = 'date' AND regexp_full_match(token, '\d\d?/\d\d?/\d\d\d\d')
                THEN try_strptime(token, '%m/%d/%Y')::DATE END AS date_value
    FROM cells
)
SELECT seq, label, idx, token, value_kind, dollars * mult AS amount, date_value,
       CASE WHEN value_kind = 'date' AND date_value IS NULL THEN 'bad_date'
            WHEN value_kind = 'money' AND dollars IS NULL THEN 'bad_amount' END AS error
FROM typed
"""

VALIDATE_STATEMENTS = f"""
WITH errors AS (
    SELECT seq, bool_or(error = 'bad_date') AS bad_date, bool_or(error = 'bad_amount') AS bad_amount
    FROM ({CLEAN_CELLS}) GROUP BY seq
), shapes AS (
    SELECT seq, bool_or(label NOT IN (SELECT label FROM label_dictionary)) AS unknown_label,
           min(coalesce(len(tokens), 0)) AS shortest, max(coalesce(len(tokens), 0)) AS longest
    FROM {_NORMALIZED_LINE_ITEMS} GROUP BY seq
)
SELECT seq, c.stock_symbol,
       CASE WHEN role <> 'statement' THEN role
            WHEN (c.duration IN (1, 2) AND c.doc_type IN (1, 2, 3)) IS NOT TRUE THEN 'bad_type'
            WHEN longest IS NULL OR mult IS NULL THEN 'no_data'
            WHEN bad_date THEN 'bad_date'
            WHEN bad_amount THEN 'bad_amount'
            WHEN unknown_label THEN 'unknown_label'
            WHEN shortest < longest THEN 'ragged' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN longest::INT END AS n_periods
FROM ({CLASSIFY_BY_POSITION}) c JOIN raw_statements USING (seq)
LEFT JOIN errors USING (seq) LEFT JOIN shapes USING (seq)
"""

PROCESS_STATEMENTS = f"""
WITH cells AS ({CLEAN_CELLS}), headers AS (
    SELECT seq, idx,
           max(date_value) FILTER (label = 'Period Ending:') AS period_ending,
           max(date_value) FILTER (label = 'Quarter Ending:') AS quarter_ending,
           max(token) FILTER (label = 'Quarter:') AS quarter_label
    FROM cells GROUP BY seq, idx
)
SELECT seq, idx, display_name, stock_symbol, duration, doc_type, mult,
       period_ending, quarter_ending, quarter_label, amount
FROM cells JOIN headers USING (seq, idx) JOIN label_dictionary USING (label)
JOIN ({CLASSIFY_BY_POSITION}) USING (seq) JOIN (SELECT seq, mult FROM raw_statements) USING (seq)
WHERE value_kind = 'money' AND seq IN (SELECT seq FROM ({VALIDATE_STATEMENTS}) WHERE status = 'ok')
"""

PROCESS_SELECTED_DOCUMENTS = f"""
SELECT seq, v.stock_symbol, coalesce(run, 4)::INT AS run, status, duration, doc_type,
       coalesce(n_periods, 0)::BIGINT AS n_statements, abs_total
FROM ({VALIDATE_STATEMENTS}) v JOIN ({CLASSIFY_BY_POSITION}) USING (seq)
LEFT JOIN (
    SELECT seq, min(list_position(['symbol', 'pattern', 'has_data'], selection)) AS run
    FROM ({FILTER_STATEMENTS}) GROUP BY seq
) USING (seq)
LEFT JOIN (
    SELECT seq, sum(abs(amount)) AS abs_total FROM ({PROCESS_STATEMENTS}) GROUP BY seq
) USING (seq)
"""

REBUILD_STATEMENT_SETS = f"""
WITH delivered AS (
    SELECT duration, doc_type, stock_symbol FROM period_statements
), processed AS (
    SELECT duration, doc_type, stock_symbol FROM (
        SELECT c.*, unnest(range(IF(status = 'eps', 1, n_periods)))
        FROM ({CLASSIFY_BY_POSITION}) c JOIN ({VALIDATE_STATEMENTS}) USING (seq))
)
SELECT phase, duration, doc_type, count(*) AS n_rows, count(DISTINCT stock_symbol) AS n_symbols
FROM (
    SELECT unnest(['before', 'appended']) AS phase, * FROM delivered
    UNION ALL SELECT unnest(['appended', 'rebuilt']), * FROM processed
) GROUP BY ALL
"""

RESOLVE_COMPANIES = """
SELECT seq, idx, s.stock_symbol, count(company_id) AS n_matches,
       CASE n_matches WHEN 0 THEN 'unknown_company' WHEN 1 THEN 'ok'
            ELSE 'ambiguous_company' END AS status,
       CASE WHEN n_matches = 1 THEN max(company_id) END AS company_id
FROM (SELECT DISTINCT seq, idx, stock_symbol FROM period_statements) s
LEFT JOIN companies c ON c.stock_symbol = s.stock_symbol
GROUP BY seq, idx, s.stock_symbol
"""

_REPORTS = """(
    SELECT DISTINCT * FROM (
        SELECT * EXCLUDE (amounts), unnest(map_keys(amounts)) AS display_name,
               unnest(map_values(amounts)) AS amount
        FROM period_statements)
)"""

WIDEN_STATEMENTS = f"""
SELECT * FROM (
    SELECT DISTINCT seq, idx, stock_symbol, duration, doc_type, period_ending, quarter_ending,
           {_QUARTER} AS quarter
    FROM period_statements
) LEFT JOIN (
    SELECT seq, idx, column_name, amount
    FROM {_REPORTS} JOIN {_AMOUNT_LABELS} USING (display_name) WHERE amount IS NOT NULL
) USING (seq, idx)
"""


def build_statement_merge_sql(target_table: str, companies: str = "companies") -> str:
    """Build SQL for the amounts in wide ``target_table`` after upserting statements.

    Only statements whose symbol matches exactly one row of ``companies`` are merged.
    """
    order_by = "is_update DESC, duration DESC, doc_type DESC, seq DESC, idx DESC"
    return f"""
    WITH owners AS (
        SELECT stock_symbol, max(company_id) AS company_id
        FROM {companies} GROUP BY stock_symbol HAVING count(*) = 1
    ), cells AS (
        SELECT {_WIDE_KEY}, false AS is_update, column_name, amount
        FROM {target_table} JOIN {WIDE_AMOUNTS} USING (row_id)
        UNION ALL BY NAME
        SELECT {_WIDE_KEY}, false AS is_update, 'quarter' AS column_name, quarter AS amount
        FROM {target_table}
        UNION ALL BY NAME
        SELECT {_WIDE_KEY}, true AS is_update, duration, doc_type, seq, idx, column_name, amount
        FROM {_REPORTS} JOIN {_AMOUNT_LABELS} USING (display_name) JOIN owners USING (stock_symbol)
        UNION ALL BY NAME
        SELECT {_WIDE_KEY}, true AS is_update, duration, doc_type, seq, idx,
               IF(quarter_label IS NULL, 'none', 'quarter') AS column_name, {_QUARTER} AS amount
        FROM period_statements JOIN owners USING (stock_symbol)
    ), winners AS (
        SELECT *, dense_rank() OVER (ORDER BY {_WIDE_KEY}) AS wide_row
        FROM {latest_per_key("cells", f"{_WIDE_KEY}, column_name", order_by)}
    )
    SELECT * EXCLUDE (wide_row) FROM (
        SELECT wide_row, {_WIDE_KEY}, max(amount) FILTER (column_name = 'quarter')::INT AS quarter
        FROM winners GROUP BY ALL
    ) LEFT JOIN (
        SELECT wide_row, column_name, amount
        FROM winners WHERE amount IS NOT NULL AND column_name <> 'quarter'
    ) USING (wide_row)
    """


TRANSFER_STATEMENTS = build_statement_merge_sql(
    latest_per_key("full_financials", _WIDE_KEY)
)

_FAILED_RULES = """[
    abs(gross_profit - (total_revenue - cost_of_revenue)),
    abs(earnings_before_tax - (earnings_before_interest_and_tax - interest_expense)),
    abs(total_assets - (total_liabilities + total_equity)),
    abs(net_cash_flow - (net_operating_cash_flow + net_cash_flow_from_investing
        + net_cash_flow_from_financing + coalesce(effect_of_exchange_rate, 0)))
].apply(lambda gap, rule: IF(gap > 1, rule, NULL)).list_distinct()"""
_VERSION_COLUMNS = (
    f"{_WIDE_KEY}, [{', '.join(AMOUNT_COLUMNS)}] AS amounts, {_FAILED_RULES} AS failed"
)
_PIVOT_COLUMNS = ", ".join(
    f"max(amount) FILTER (column_name = '{name}') AS {name}" for name in AMOUNT_COLUMNS
)

AUDIT_STATEMENT_TRANSFER = f"""
SELECT company_id, period_ending, quarter_ending, stock_symbol, name, is_new,
       len([1 FOR p IN pairs IF p[1] ISNULL AND p[2] NOTNULL])::INT AS n_filled,
       len([1 FOR p IN pairs IF p[1] NOTNULL AND p[2] ISNULL])::INT AS n_erased,
       len([1 FOR p IN pairs IF p[1] <> p[2]])::INT AS n_restated,
       len(fails)::INT AS n_violations,
       (len(fails) - len(list_intersect(fails, failed)))::INT AS n_broken,
       (len(failed) - len(list_intersect(fails, failed)))::INT AS n_mended
FROM (
    SELECT n.company_id, n.period_ending, n.quarter_ending, o.amounts ISNULL AS is_new,
           list_zip(coalesce(o.amounts, []), n.amounts) AS pairs,
           n.failed AS fails, coalesce(o.failed, []) AS failed
    FROM (
        SELECT {_VERSION_COLUMNS}
        FROM (SELECT {_WIDE_KEY}, {_PIVOT_COLUMNS} FROM ({TRANSFER_STATEMENTS}) GROUP BY ALL)
    ) n LEFT JOIN (SELECT {_VERSION_COLUMNS} FROM {latest_per_key("full_financials", _WIDE_KEY)}) o
        ON n.company_id = o.company_id AND n.period_ending IS NOT DISTINCT FROM o.period_ending
        AND n.quarter_ending IS NOT DISTINCT FROM o.quarter_ending
) LEFT JOIN companies USING (company_id)
"""

ATTACH_EPS = f"""
SELECT row_id, company_id, c.stock_symbol, f.period_ending, quarter_ending, eps, seq AS eps_seq
FROM full_financials f LEFT JOIN companies c USING (company_id)
LEFT JOIN {latest_per_key("raw_statements", "stock_symbol, period_ending", "seq DESC")} e
    ON e.stock_symbol = c.stock_symbol AND e.period_ending = f.quarter_ending
"""

TO_CORE_FINANCIALS = f"""
WITH units AS (
    SELECT stock_symbol, period_ending, quarter_ending,
           max(mult) FILTER (doc_type = 1) AS income_statement_multiplier,
           max(mult) FILTER (doc_type = 2) AS balance_sheet_multiplier,
           max(mult) FILTER (doc_type = 3) AS cash_flow_statement_multiplier
    FROM {latest_per_key(
        "period_statements",
        "stock_symbol, period_ending, quarter_ending, doc_type",
        "seq DESC, idx DESC",
    )}
    GROUP BY ALL
)
SELECT row_id, company_id, coalesce(f.quarter_ending, f.period_ending) AS period_ending,
       IF(f.quarter_ending IS NULL, 2, 1) AS duration, total_revenue AS sales,
       cost_of_revenue AS cost_of_goods_sold, net_income, shareholder_net_income,
       income_statement_multiplier, cash_and_equivalents, total_current_assets AS current_assets,
       short_term_debt, accounts_payable, other_current_liabilities,
       total_current_liabilities AS current_liabilities, long_term_debt, balance_sheet_multiplier,
       net_operating_cash_flow AS operating_cash_flow, capital_expenditures,
       cash_flow_statement_multiplier
FROM full_financials f LEFT JOIN companies c USING (company_id)
LEFT JOIN units u ON u.stock_symbol = c.stock_symbol
    AND u.period_ending IS NOT DISTINCT FROM f.period_ending
    AND u.quarter_ending IS NOT DISTINCT FROM f.quarter_ending
WHERE coalesce(f.quarter_ending, f.period_ending) IS NOT NULL
"""

_CORE_FROM_WIDE = f"""(
    FROM ({TO_CORE_FINANCIALS}) JOIN (SELECT row_id, eps FROM ({ATTACH_EPS})) USING (row_id)
)"""

COMPLETE_CORE_FINANCIALS = f"""
SELECT *, {RATIOS} FROM (
    SELECT company_id, period_ending, duration,
           ({" + ".join(f"(c.{name} IS NULL AND w.{name} NOTNULL)::INT" for name in CORE_VALUES)})
               AS n_filled,
           {", ".join(f"coalesce(c.{name}, w.{name}) AS {name}" for name in CORE_VALUES)}
    FROM {PERIODS} c FULL JOIN {latest_per_key(_CORE_FROM_WIDE, "company_id, period_ending, duration")} w
    USING (company_id, period_ending, duration)
)
"""

VERTICAL_FINANCIALS = f"""
SELECT {_WIDE_KEY}, column_name, display_name, amount
FROM {latest_per_key("full_financials", _WIDE_KEY)} JOIN {WIDE_AMOUNTS} USING (row_id)
JOIN label_dictionary USING (column_name)
"""
