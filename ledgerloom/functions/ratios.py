"""Financial metrics used to rank and screen companies."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

RANKER_STATS = (
    "gross_margin",
    "net_margin",
    "cash_to_debt_ratio",
    "net_cash",
    "foolish_flow_ratio",
    "cash_king_margin",
)
DERIVED_COLUMNS = ("shares_outstanding", *RANKER_STATS)
MARGINS = ("gross_margin", "net_margin", "cash_king_margin")

# Non-cash working capital ties up funds, so a lower ratio is better.
LOWER_IS_BETTER = ("foolish_flow_ratio",)


def compute_ranker_stats(
    column_mapping: Mapping[str, str] | None = None,
) -> dict[str, Column]:
    """Return column expressions for shares outstanding and the six ranking metrics.

    Inputs use the compact statement column names unless remapped by ``column_mapping``. A null
    input or a zero denominator yields null.
    """

    def get_column(name: str) -> Column:
        return F.col((column_mapping or {}).get(name, name))

    sales = get_column("sales")
    cash = get_column("cash_and_equivalents")
    debt = get_column("short_term_debt") + get_column("long_term_debt")
    # Companies report capital expenditures with either sign.
    free_cash_flow = get_column("operating_cash_flow") - F.abs(
        get_column("capital_expenditures")
    )
    return {
        "shares_outstanding": F.try_divide(
            get_column("shareholder_net_income"), get_column("eps")
        ),
        "gross_margin": F.try_divide(sales - get_column("cost_of_goods_sold"), sales),
        "net_margin": F.try_divide(get_column("net_income"), sales),
        "cash_to_debt_ratio": F.try_divide(cash, debt),
        "net_cash": cash - debt,
        "foolish_flow_ratio": F.try_divide(
            get_column("current_assets") - cash,
            get_column("current_liabilities") - get_column("short_term_debt"),
        ),
        "cash_king_margin": F.try_divide(free_cash_flow, sales),
    }
