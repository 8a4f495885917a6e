"""Parse statement tables by cell position, keeping each amount aligned with its date column.

``pages.extract_raw_statements`` parses a row as a list of strings, so a blank or spanning cell
shifts the later amounts and the document is rejected as ragged. Grid extraction needs no shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import markup
from ledgerloom.functions.dates import us_date
from ledgerloom.functions.numbers import parse_dollar_amounts, unit_multiplier
from ledgerloom.operators.labels import LabelDictionary
from ledgerloom.operators.pages import DEFAULT_LAYOUT, SiteLayout
from ledgerloom.operators.projection import with_columns_evaluated_once
from ledgerloom.schemas import (
    PERIOD_ENDING_LABEL,
    QUARTER_ENDING_LABEL,
    QUARTER_LABEL,
    QUARTERLY,
)

_DATE_LABELS = (QUARTER_ENDING_LABEL, PERIOD_ENDING_LABEL)


def extract_statement_grid(
    pages: DataFrame, layout: SiteLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Return one row per line item and dated column of each statement page's data tables.

    ``period_end`` comes from the table's first date row, and ``label`` from the row's first column.
    ``token`` is null for a blank or missing cell. ``amount`` is also null if the token is not a
    monetary value or the page specifies no unit. Columns spanned by the label cell are skipped.
    """
    notes = markup.own_texts(layout.unit_notes)
    grids = markup.grids(layout.data_tables)
    html_fields = markup.extract_html_fields(F.col("html"), notes=notes, grids=grids)
    parsed = pages.filter(F.col("kind") == "statement").withColumn("found", html_fields)
    multiplier = F.nullifzero(unit_multiplier(F.flatten("found.notes")))
    tables = with_columns_evaluated_once(parsed, mult=multiplier).select(
        "seq", "stock_symbol", "mult", F.explode(F.flatten("found.grids")).alias("rows")
    )
    date_row = F.get(
        F.filter("rows", lambda row: _row_label(row["texts"]).isin(*_DATE_LABELS)), 0
    )
    line_items = (
        with_columns_evaluated_once(
            tables, dates=F.transform(date_row["texts"], us_date)
        )
        .select("seq", "stock_symbol", "mult", "dates", F.inline("rows"))
        .withColumn("label", _row_label(F.col("texts")))
        .filter(~F.col("label").isin(*_DATE_LABELS, QUARTER_LABEL))
    )
    token = F.get("texts", F.col("col_no"))
    return (
        line_items.select("*", F.posexplode("dates").alias("col_no", "period_end"))
        .filter(
            F.col("period_end").isNotNull() & (F.col("col_no") >= F.col("first_width"))
        )
        .select(
            "seq",
            "row_no",
            "col_no",
            "stock_symbol",
            "label",
            "period_end",
            token.alias("token"),
            (parse_dollar_amounts(F.array(token))[0] * F.col("mult")).alias("amount"),
        )
    )


def to_statements(
    grid: DataFrame, documents: DataFrame, dictionary: LabelDictionary
) -> DataFrame:
    """Build one statement per dated column with amounts, using its document's type and unit.

    ``idx`` is the column's index among the dated columns. Duplicate line items resolve to the last
    occurrence, and a blank cell means the item is not reported for that period. A line item whose
    last column is empty is dropped entirely, because a missing cell may have shifted the others.
    """
    line_window = Window.partitionBy("seq", "display_name").orderBy(
        F.desc("row_no"), F.desc("col_no")
    )
    page_window = Window.partitionBy("seq").orderBy("col_no", F.desc("period_end"))
    window_cols = {
        "idx": F.dense_rank().over(page_window) - 1,
        "last": F.first(F.struct("row_no", "token")).over(line_window),
    }
    is_valid_line = (F.col("row_no") == F.col("last.row_no")) & F.col(
        "last.token"
    ).isNotNull()
    amounts = F.map_from_entries(F.collect_list(F.struct("display_name", "amount")))
    periods = (
        grid.join(dictionary.lines, "label")
        .withColumns(window_cols)
        .filter(is_valid_line & F.col("amount").isNotNull())
        .groupBy("seq", "idx", "period_end")
        .agg(amounts.alias("amounts"))
    )
    header_cols = ["stock_symbol", "duration", "doc_type", "mult"]
    is_quarter = F.col("duration") == QUARTERLY
    return periods.join(documents.select("seq", *header_cols), "seq").select(
        "seq",
        "idx",
        *header_cols,
        F.when(~is_quarter, F.col("period_end")).alias("period_ending"),
        F.when(is_quarter, F.col("period_end")).alias("quarter_ending"),
        F.lit(None).cast("string").alias("quarter_label"),
        "amounts",
    )


def _row_label(texts: Column) -> Column:
    return F.replace(F.get(texts, 0), F.lit("."))
