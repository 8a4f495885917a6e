"""Join companies to related tables, and detect ticker collisions and duplicate companies.

The joins keep companies that have no matching rows. They are plain equi-joins, so Spark can choose
a broadcast join from runtime sizes, or else split the skewed partition of a company with many rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.urls import ticker
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.joins import lookup
from ledgerloom.operators.ordering import with_row_number
from ledgerloom.schemas import CORE_VALUES, DURATIONS


def company_sectors(companies: DataFrame, sectors: DataFrame) -> DataFrame:
    """Return each company with the catid and name of its sector and of its industry."""
    added_columns = []
    for role in ("sector", "industry"):
        columns = [f"{role}_catid", f"{role}_name"]
        dimension = sectors.select("sector_id", "catid", "name").toDF(
            f"{role}_id", *columns
        )
        companies = companies.join(dimension, f"{role}_id", "left")
        added_columns += columns
    return companies.select("company_id", "stock_symbol", "name", *added_columns)


def join_company_rows(companies: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join companies to their statements or prices."""
    company_details = companies.select("company_id", "stock_symbol", "name")
    return _skew_safe_left_join(company_details, facts, ["company_id"])


def financial_history(companies: DataFrame, core: DataFrame) -> DataFrame:
    """Number each company's quarterly and annual statements by date. Position 0 means none."""
    key = ["company_id", "duration"]
    order_by = ["period_ending", "row_id"]
    statements = core.filter(F.col("duration").isin(*DURATIONS))
    company_durations = companies.select(
        "company_id",
        "stock_symbol",
        F.explode(F.lit(list(DURATIONS))).alias("duration"),
    )
    # Sort and number only the keys, so the value columns are shuffled once, in the join on row_id.
    numbered = with_row_number(
        statements.select(*key, *order_by), key, order_by, "position"
    )
    matched = numbered.join(company_durations, key).join(
        statements.select("row_id", *CORE_VALUES), "row_id"
    )
    unmatched = company_durations.join(
        statements.select(*key).distinct(), key, "left_anti"
    )
    position = F.coalesce(F.col("position").cast("int"), F.lit(0)).alias("position")
    return matched.unionByName(unmatched, allowMissingColumns=True).select(
        *company_durations.columns, position, "row_id", "period_ending", *CORE_VALUES
    )


def ticker_collisions(companies: DataFrame) -> DataFrame:
    """Find symbols that share a ticker, and so get the same statement pages when fetched."""
    symbols = (
        companies.dropna(subset="stock_symbol")
        .groupBy("stock_symbol")
        .agg(F.count("*").alias("n_company_rows"))
        .withColumn("ticker", ticker(F.col("stock_symbol")))
    )
    ticker_counts = symbols.groupBy("ticker").agg(F.count("*").alias("n_symbols"))
    return lookup(
        symbols, ticker_counts.filter(F.col("n_symbols") > 1), ["ticker"], "inner"
    ).select("stock_symbol", "ticker", "n_symbols", "n_company_rows")


def link_duplicate_companies(companies: DataFrame) -> DataFrame:
    """Group companies that are transitively connected by a shared symbol or name.

    Names are compared ignoring case and extra spaces. Each row is linked only to the lowest id with
    the same symbol or name, so the edge count for a very common name is linear, not quadratic.
    """
    normalized_name = F.nullif(
        F.trim(F.regexp_replace(F.lower("name"), " +", " ")), F.lit("")
    )
    match_key = ["clue_kind", "clue"]
    identifiers = companies.select(
        "company_id",
        F.posexplode(F.array("stock_symbol", normalized_name)).alias(*match_key),
    )
    identifiers = identifiers.dropna(subset="clue")
    key_stats = identifiers.groupBy(*match_key).agg(
        F.min("company_id").alias("least"), F.count("*").alias("n")
    )
    edges = lookup(
        identifiers, key_stats.filter(F.col("n") > 1), match_key, "inner"
    ).select("company_id", "least")

    non_root_members = connected_components(edges).toDF("company_id", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = companies.join(non_root_members, "company_id", "left").select(
        "company_id", F.coalesce("group_id", "company_id").alias("group_id")
    )
    return lookup(grouped, group_sizes, ["group_id"]).fillna({"group_size": 1})


def _skew_safe_left_join(
    left: DataFrame, right: DataFrame, key: list[str]
) -> DataFrame:
    """Perform a left join as the union of an inner join and an anti join.

    In a plain left join, Spark can neither broadcast the left side nor split a skewed key on the
    right side.
    """
    unmatched = left.join(right.select(*key).distinct(), key, "left_anti")
    return left.join(right, key).unionByName(unmatched, allowMissingColumns=True)
