"""The wide financial table: one row per company and period, one column per line item."""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.literals import string_array_literal
from ledgerloom.functions.numbers import quarter_number
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.labels import LabelDictionary
from ledgerloom.operators.merge import LatestFields, latest
from ledgerloom.operators.projection import melt, with_columns_evaluated_once
from ledgerloom.operators.quarantine import to_rejects
from ledgerloom.schemas import (
    AMOUNT_COLUMNS,
    ANNUAL,
    BALANCE_SHEET,
    CASH_FLOW,
    CORE_VALUES,
    INCOME,
    QUARTERLY,
    WIDE_DATES,
)

# Statement and EPS sources, lowest precedence first. seq is only comparable within one source.
DELIVERED, DOCUMENTS, PAGES, FEED = SOURCES = (
    "delivered",
    "documents",
    "pages",
    "feed",
)
SOURCE_ORDER = ("source_rank", "seq", "pos", "idx")

# Precedence for a line item reported in several statements: cash flow > balance sheet > income.
PRECEDENCE = ("duration", "doc_type", *SOURCE_ORDER)

EPS_KEY = ("stock_symbol", "quarter_ending")
COMPANY_PERIOD_KEY = ("company_id", *WIDE_DATES)

_MERGED_FIELDS = ("quarter", *AMOUNT_COLUMNS)
MERGE_BY_SYMBOL = LatestFields(
    ("stock_symbol", *WIDE_DATES), _MERGED_FIELDS, PRECEDENCE
)

# Compact table columns that have a different name in the wide table.
COMPACT_TO_WIDE_NAMES = {
    "sales": "total_revenue",
    "cost_of_goods_sold": "cost_of_revenue",
    "current_assets": "total_current_assets",
    "current_liabilities": "total_current_liabilities",
    "operating_cash_flow": "net_operating_cash_flow",
}
MULTIPLIER_COLUMNS = {
    INCOME: "income_statement_multiplier",
    BALANCE_SHEET: "balance_sheet_multiplier",
    CASH_FLOW: "cash_flow_statement_multiplier",
}


def resolve_companies(statements: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``n_matches`` and a ``status`` that is ``ok`` where exactly one company has the symbol.

    If ``companies`` has a ``company_id`` column, the id of the unique match is added too.
    """
    n_matches = F.count("*")
    agg_exprs = [n_matches.alias("n_matches")]
    if "company_id" in companies.columns:
        agg_exprs.append(
            F.when(n_matches == 1, F.max("company_id")).alias("company_id")
        )
    matches = (
        companies.dropna(subset="stock_symbol").groupBy("stock_symbol").agg(*agg_exprs)
    )
    status = (
        F.when(F.col("n_matches").isNull(), "unknown_company")
        .when(F.col("n_matches") > 1, "ambiguous_company")
        .otherwise("ok")
    )
    return lookup(statements, matches, ["stock_symbol"]).withColumns(
        {"n_matches": F.coalesce("n_matches", F.lit(0)), "status": status}
    )


def split_resolved(
    resolved: DataFrame, stage: Column | str
) -> tuple[DataFrame, DataFrame]:
    """Split statements into those matched to exactly one company and rejects."""
    is_matched = F.col("status") == "ok"
    accepted = resolved.filter(is_matched).drop("n_matches", "status")
    return accepted, to_rejects(resolved.filter(~is_matched), stage, F.col("status"))


def tag_source(df: DataFrame, source: str) -> DataFrame:
    """Add ``source`` to statements or EPS records, plus null ``pos`` and ``idx`` if missing."""
    missing_cols = {
        name: F.lit(None).cast("int")
        for name in ("pos", "idx")
        if name not in df.columns
    }
    return df.withColumns({"source": F.lit(source), **missing_cols})


def pivot_statements(statements: DataFrame, dictionary: LabelDictionary) -> DataFrame:
    """Pivot to one unmerged row per statement, with a ``quarter`` and a column per line item."""
    header_cols = [
        name for name in statements.columns if name not in ("quarter_label", "amounts")
    ]
    entry = F.when(F.col("field").isNotNull(), F.struct("field", "value"))
    cells = (
        _cells(statements, dictionary)
        .groupBy(*header_cols)
        .agg(F.collect_set(entry).alias("cells"))
    )
    field_exprs = (
        f"figures[{number}] AS {name}" for number, name in enumerate(_MERGED_FIELDS, 1)
    )
    pivoted = with_columns_evaluated_once(
        cells, figures=F.map_from_entries("cells")
    ).selectExpr(*header_cols, *field_exprs)
    return pivoted.withColumn("quarter", F.col("quarter").cast("int"))


def to_wide_updates(statements: DataFrame, dictionary: LabelDictionary) -> DataFrame:
    """Convert source-tagged statements to wide table updates, with one cell per reported line.

    The mapping from display names to fields is inlined as a literal, so statements are never
    exploded.
    """
    fields_by_name = defaultdict(list)
    for display_name, field in _amount_fields(dictionary).dropna().collect():
        fields_by_name[display_name].append(field)
    field_map = F.from_json(
        F.lit(json.dumps(fields_by_name)), "map<string, array<int>>"
    )

    def build_cell(field: Column, value: Column) -> Column:
        return F.struct(field.alias("field"), value.alias("value"))

    def entry_to_cells(entry: Column) -> Column:
        entry_fields = F.coalesce(F.try_element_at(field_map, entry["key"]), F.array())
        return F.transform(
            entry_fields, lambda field: build_cell(field, entry["value"])
        )

    label = F.col("quarter_label")
    quarter_field = F.when(label.isNotNull(), MERGE_BY_SYMBOL.number(F.lit("quarter")))
    quarter_cell = build_cell(quarter_field, quarter_number(label).cast("double"))
    amount_cells = F.flatten(F.transform(F.map_entries("amounts"), entry_to_cells))
    cells = F.concat(F.array(quarter_cell), F.coalesce(amount_cells, F.array()))
    return _with_source_rank(statements).withColumn("cells", cells).drop("amounts")


def eps_updates(eps: DataFrame) -> DataFrame:
    """Key source-tagged EPS records by symbol and quarter, dropping rows with a null key."""
    keyed_eps = eps.withColumnRenamed("period_ending", "quarter_ending").dropna(
        subset=EPS_KEY
    )
    return _with_source_rank(keyed_eps).select(*EPS_KEY, "eps", *SOURCE_ORDER)


def latest_wide_rows(full_financials: DataFrame) -> DataFrame:
    """Return the latest relational row for each company and period."""
    return latest(full_financials, COMPANY_PERIOD_KEY, ["row_id"]).drop("row_id")


def unpivot_amounts(wide: DataFrame) -> DataFrame:
    """Unpivot to one row per non-null amount; a wide row with no amounts is kept once."""
    return melt(wide, AMOUNT_COLUMNS, "column_name", "amount", keep_empty=True)


def to_long_format(wide: DataFrame, dictionary: LabelDictionary) -> DataFrame:
    """Unpivot non-null amounts with their display names, so a new line item needs no new column."""
    display_names = dictionary.lines.filter(~F.col("is_alias")).select(
        "column_name", "display_name"
    )
    return melt(wide, AMOUNT_COLUMNS, "column_name", "amount").join(
        display_names, "column_name", "left"
    )


def attach_eps(
    wide: DataFrame, eps: DataFrame, order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Add ``eps`` and ``eps_seq`` from the latest EPS record for the row's symbol and quarter.

    EPS is only published quarterly, so annual rows get nulls.
    """
    keyed_eps = eps.withColumnRenamed("period_ending", "quarter_ending").dropna(
        subset=EPS_KEY
    )
    latest_eps = latest(keyed_eps, EPS_KEY, order_by).select(
        *EPS_KEY, "eps", F.col("seq").alias("eps_seq")
    )
    return lookup(wide, latest_eps, EPS_KEY)


def to_compact(wide: DataFrame) -> DataFrame:
    """Map dated wide rows to the compact table's key and column names, skipping absent columns."""
    duration = F.when(F.col("quarter_ending").isNotNull(), QUARTERLY).otherwise(ANNUAL)
    source_cols = {name: COMPACT_TO_WIDE_NAMES.get(name, name) for name in CORE_VALUES}
    return wide.dropna(how="all", subset=WIDE_DATES).select(
        "row_id",
        "company_id",
        F.coalesce("quarter_ending", "period_ending").alias("period_ending"),
        duration.alias("duration"),
        *(
            F.col(source).alias(name)
            for name, source in source_cols.items()
            if source in wide.columns
        ),
    )


def to_core_financials(wide: DataFrame, statements: DataFrame) -> DataFrame:
    """Map dated wide rows to the compact schema, with each statement type's latest multiplier."""

    def latest_multiplier(doc_type: int) -> Column:
        return F.max_by(
            "mult", F.when(F.col("doc_type") == doc_type, F.struct("seq", "idx"))
        )

    multipliers = (
        statements.dropna(subset="stock_symbol")
        .groupBy(*MERGE_BY_SYMBOL.key)
        .agg(
            *(
                latest_multiplier(doc_type).alias(name)
                for doc_type, name in MULTIPLIER_COLUMNS.items()
            )
        )
    )
    return to_compact(lookup(wide, multipliers, MERGE_BY_SYMBOL.key))


def _with_source_rank(df: DataFrame) -> DataFrame:
    rank = F.array_position(string_array_literal(SOURCES), F.col("source"))
    return df.withColumn("source_rank", rank.cast("int"))


def _amount_fields(dictionary: LabelDictionary) -> DataFrame:
    """Return each amount column's display name as ``key``, with its ``field`` number."""
    is_amount = F.col("column_name").isin(*AMOUNT_COLUMNS) & ~F.col("is_alias")
    return dictionary.lines.filter(is_amount).select(
        F.col("display_name").alias("key"),
        MERGE_BY_SYMBOL.number(F.col("column_name")).alias("field"),
    )


def _cells(statements: DataFrame, dictionary: LabelDictionary) -> DataFrame:
    """Explode each statement into ``field`` and ``value`` rows for its quarter and known amounts.

    The quarter row has a null field if no quarter is reported, so every statement yields a row.
    """
    label = F.col("quarter_label")
    is_quarter = F.col("key").isNull()
    quarter_entry = F.struct(
        F.lit(None).cast("string").alias("key"),
        quarter_number(label).cast("double").alias("value"),
    )
    quarter_field = F.when(
        is_quarter & label.isNotNull(), MERGE_BY_SYMBOL.number(F.lit("quarter"))
    )
    entries = F.concat(
        F.array(quarter_entry), F.coalesce(F.map_entries("amounts"), F.array())
    )
    return (
        statements.select("*", F.inline_outer(entries))
        .join(_amount_fields(dictionary), "key", "left")
        .filter(is_quarter | F.col("field").isNotNull())
        .withColumn("field", F.coalesce("field", quarter_field))
        .drop("key", "amounts")
    )
