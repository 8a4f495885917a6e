"""Input table schemas and the column groups shared across the library."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

QUARTERLY, ANNUAL = DURATIONS = (1, 2)
INCOME, BALANCE_SHEET, CASH_FLOW = DOC_TYPES = (1, 2, 3)

# Labels of the statement rows that hold the dates and the quarter name.
QUARTER_ENDING_LABEL = "Quarter Ending:"
PERIOD_ENDING_LABEL = "Period Ending:"
QUARTER_LABEL = "Quarter:"

# The value columns of a core statement.
CORE_VALUES = (
    "sales",
    "cost_of_goods_sold",
    "net_income",
    "shareholder_net_income",
    "income_statement_multiplier",
    "cash_and_equivalents",
    "current_assets",
    "short_term_debt",
    "accounts_payable",
    "other_current_liabilities",
    "current_liabilities",
    "long_term_debt",
    "balance_sheet_multiplier",
    "operating_cash_flow",
    "capital_expenditures",
    "cash_flow_statement_multiplier",
    "eps",
)

# The amount columns of a wide statement, one per line item, in alphabetical order.
AMOUNT_COLUMNS = (
    "accounting_changes",
    "accounts_payable",
    "accounts_receivable",
    "accumulated_amortization",
    "additional_income_or_expense_items",
    "adjustments_to_net_income",
    "capital_expenditures",
    "capital_surplus",
    "cash_and_equivalents",
    "common_stocks",
    "cost_of_revenue",
    "deferred_asset_charges",
    "deferred_liability_charges",
    "depreciation",
    "discontinued_operations",
    "dividends_paid",
    "earnings_before_interest_and_tax",
    "earnings_before_tax",
    "effect_of_exchange_rate",
    "equity_earnings_unconsolidated_subsidiary",
    "extraordinary_items",
    "fixed_assets",
    "goodwill",
    "gross_profit",
    "income_tax",
    "intangible_assets",
    "interest_expense",
    "inventory",
    "investments",
    "liabilities",
    "long_term_debt",
    "long_term_investments",
    "minority_interest",
    "misc_stocks",
    "negative_goodwill",
    "net_borrowing",
    "net_cash_flow",
    "net_cash_flow_from_financing",
    "net_cash_flow_from_investing",
    "net_income",
    "net_income_adjustments",
    "net_income_from_continuing_operations",
    "net_operating_cash_flow",
    "net_receivables",
    "non_recurring_items",
    "operating_income",
    "other_assets",
    "other_current_assets",
    "other_current_liabilities",
    "other_equity",
    "other_financing_activities",
    "other_investing_activities",
    "other_items",
    "other_liabilities",
    "other_operating_activities",
    "other_operating_items",
    "preferred_stocks",
    "redeemable_stocks",
    "research_and_development",
    "retained_earnings",
    "sale_and_purchase_of_stock",
    "sales_general_and_admin",
    "shareholder_net_income",
    "short_term_debt",
    "short_term_investments",
    "total_assets",
    "total_current_assets",
    "total_current_liabilities",
    "total_equity",
    "total_liabilities",
    "total_revenue",
    "treasury_stock",
)


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


CORE_TYPES = dict.fromkeys(CORE_VALUES, DOUBLE)
WIDE_TYPES = {
    "period_ending": DATE,
    "quarter_ending": DATE,
    "quarter": INT,
    **dict.fromkeys(AMOUNT_COLUMNS, DOUBLE),
}
PRICE_TYPES = {
    "open": DOUBLE,
    "high": DOUBLE,
    "low": DOUBLE,
    "close": DOUBLE,
    "volume": BIGINT,
}
DOCUMENT_TYPES = {
    "stock_symbol": STRING,
    "duration": INT,
    "doc_type": INT,
    "period_ending_key": STRING,
    "mult": DOUBLE,
    "data": MapType(STRING, ArrayType(STRING)),
}
EPS_TYPES = {
    "stock_symbol": STRING,
    "duration": INT,
    "period_ending": DATE,
    "eps": DOUBLE,
}

PRICE_VALUES = tuple(PRICE_TYPES)
PRICE_KEY = ("stock_symbol", "date")
CORE_KEY = ("stock_symbol", "period_ending", "duration")
WIDE_DATES = ("period_ending", "quarter_ending")

PRICE_FILE_SCHEMA = make_schema(**dict.fromkeys(("date", *PRICE_VALUES), STRING))

# Parsing rule per label: skip the first n_dropped values and parse the rest as date, text or money.
LABEL_RULE_SCHEMA = make_schema(label=STRING, value_kind=STRING, n_dropped=INT)

INPUT_SCHEMAS = {
    "landed_pages": make_schema(
        seq=BIGINT,
        kind=STRING,
        url=STRING,
        html=STRING,
        stock_symbol=STRING,
        duration=INT,
        doc_type=INT,
        page=INT,
        fetched_at=TIMESTAMP,
    ),
    "raw_statements": make_schema(
        seq=BIGINT, **DOCUMENT_TYPES, period_ending=DATE, eps=DOUBLE
    ),
    "period_statements": make_schema(
        seq=BIGINT,
        idx=INT,
        stock_symbol=STRING,
        duration=INT,
        doc_type=INT,
        mult=DOUBLE,
        period_ending=DATE,
        quarter_ending=DATE,
        quarter_label=STRING,
        amounts=MapType(STRING, DOUBLE),
    ),
    "price_lines": make_schema(
        seq=BIGINT, line_no=INT, stock_symbol=STRING, fetched_at=TIMESTAMP, line=STRING
    ),
    "feed_records": make_schema(
        seq=BIGINT,
        pos=INT,
        fetched_at=TIMESTAMP,
        kind=STRING,
        sector=make_schema(catid=STRING, fields=MapType(STRING, STRING)),
        company=make_schema(stock_symbol=STRING, name=STRING, sector_catid=STRING),
        core=make_schema(
            stock_symbol=STRING,
            duration=INT,
            period_ending=DATE,
            fields=MapType(STRING, DOUBLE),
        ),
        statement=make_schema(**DOCUMENT_TYPES),
        eps=make_schema(**EPS_TYPES),
        price=make_schema(stock_symbol=STRING, date=DATE, **PRICE_TYPES),
    ),
    "companies": make_schema(
        company_id=BIGINT,
        stock_symbol=STRING,
        name=STRING,
        sector_id=BIGINT,
        industry_id=BIGINT,
    ),
    "core_financials": make_schema(
        row_id=BIGINT, company_id=BIGINT, period_ending=DATE, duration=INT, **CORE_TYPES
    ),
    "full_financials": make_schema(row_id=BIGINT, company_id=BIGINT, **WIDE_TYPES),
    "daily_prices": make_schema(
        row_id=BIGINT, company_id=BIGINT, date=DATE, **PRICE_TYPES
    ),
    "corporate_actions": make_schema(
        notice_id=BIGINT,
        company_id=BIGINT,
        kind=STRING,
        effective_date=DATE,
        new_shares=INT,
        old_shares=INT,
        cash_per_share=DOUBLE,
    ),
    "sectors": make_schema(sector_id=BIGINT, catid=STRING, name=STRING),
    "sector_edges": make_schema(edge_id=BIGINT, parent_id=BIGINT, child_id=BIGINT),
    "label_dictionary": make_schema(
        label=STRING, display_name=STRING, column_name=STRING
    ),
}
