"""Parse and validate the lines of downloaded price files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.dates import trading_day
from ledgerloom.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, is_finite
from ledgerloom.operators.directory import FEED
from ledgerloom.operators.merge import SERIAL, LatestAcrossSources
from ledgerloom.operators.projection import with_columns_evaluated_once
from ledgerloom.operators.quarantine import to_rejects
from ledgerloom.schemas import PRICE_FILE_SCHEMA, PRICE_KEY, PRICE_TYPES, PRICE_VALUES

LINE_ORDER = ("seq", "line_no")

DOWNLOAD = "download"
MERGE_PRICES = LatestAcrossSources(
    PRICE_KEY, PRICE_VALUES, (DOWNLOAD, FEED), kept=("row_id", SERIAL)
)

# The date is followed by four prices and a volume, any of which may be "-" or empty.
_VALID_VALUES_PATTERN = (
    rf"\A[^,]*+(?:,(?:{DECIMAL_PATTERN}|-?)){{4}},(?:{INTEGER_PATTERN}|-?)\z"
)

# About 90% of lines match this pattern, so reject detection can skip parsing them.
_FAST_PATH_PATTERN = (
    r"\A(?:1\d|2[0-8]|[1-9])-(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-\d\d"
    r"(?:,\d{1,9}+\.\d++){4},\d{1,18}+\z"
)


def strip_byte_order_marks(text: Column) -> Column:
    """Remove all BOMs. Files are concatenated after download, so a BOM can appear anywhere."""
    return F.replace(text, F.lit("\N{BYTE ORDER MARK}"))


def clean_prices(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` and add a ``status``: ``ok``, ``header`` or its first validation error.

    ``-`` and empty values become null. The date and values are null unless the status is ``ok``.
    """
    stripped_line = F.col("_bare")
    fields = F.col("_fields")
    raw_values = {
        name: F.get(fields, index) for index, name in enumerate(PRICE_FILE_SCHEMA.names)
    }
    stripped_df = lines.withColumn("_bare", strip_byte_order_marks(F.col("line")))
    parsed_df = with_columns_evaluated_once(
        with_columns_evaluated_once(stripped_df, _fields=F.split(stripped_line, ",")),
        date=trading_day(raw_values["date"]),
        **{
            name: _blank_to_null(raw_values[name]).try_cast(dtype)
            for name, dtype in PRICE_TYPES.items()
        },
    )
    max_abs_price = F.greatest(
        *(F.abs(name) for name in PRICE_VALUES if name != "volume")
    )
    out_of_range = ~is_finite(max_abs_price) | (
        F.col("volume").isNull() & ~raw_values["volume"].isin("-", "")
    )
    status = (
        F.when(~F.array_size(fields).eqNullSafe(len(PRICE_FILE_SCHEMA)), "bad_shape")
        .when(raw_values["date"] == "Date", "header")
        .when(F.col("stock_symbol").isNull(), "no_symbol")
        .when(F.col("date").isNull(), "bad_date")
        .when(~stripped_line.rlike(_VALID_VALUES_PATTERN) | out_of_range, "bad_price")
        .otherwise("ok")
    )
    return with_columns_evaluated_once(parsed_df, status=status).select(
        *LINE_ORDER,
        "stock_symbol",
        "status",
        *(
            F.when(F.col("status") == "ok", F.col(name)).alias(name)
            for name in PRICE_FILE_SCHEMA.names
        ),
        "line",
        "fetched_at",
    )


def accepted_prices(lines: DataFrame) -> DataFrame:
    """Return the parsed prices of valid lines, with their download sequence and line number."""
    valid_df = clean_prices(lines).filter(F.col("status") == "ok")
    return valid_df.select(*PRICE_KEY, *PRICE_VALUES, *LINE_ORDER)


def price_rejects(lines: DataFrame) -> DataFrame:
    """Return invalid lines as rejects, with their raw text. Headers are expected and not reported."""
    is_known_valid = (
        F.col("line").rlike(_FAST_PATH_PATTERN) & F.col("stock_symbol").isNotNull()
    )
    return cleaned_price_rejects(
        clean_prices(lines.filter(~is_known_valid.eqNullSafe(True)))
    )


def drop_valid_line_text(cleaned_df: DataFrame) -> DataFrame:
    """Null out ``line`` for valid rows from ``clean_prices``; only rejects need the raw text."""
    return cleaned_df.withColumn("line", F.when(F.col("status") != "ok", F.col("line")))


def price_updates(cleaned_df: DataFrame) -> DataFrame:
    """Convert valid rows from ``clean_prices`` to updates for the price table."""
    lineage_cols = [
        F.lit(DOWNLOAD).alias("source"),
        "seq",
        F.col("line_no").alias("pos"),
        "fetched_at",
    ]
    return cleaned_df.filter(F.col("status") == "ok").select(
        *PRICE_KEY, *PRICE_VALUES, *lineage_cols
    )


def cleaned_price_rejects(cleaned_df: DataFrame) -> DataFrame:
    """Convert invalid rows from ``clean_prices`` to rejects."""
    invalid_df = cleaned_df.filter(~F.col("status").isin("ok", "header"))
    return to_rejects(
        invalid_df,
        "clean_prices",
        F.col("status"),
        pos=F.col("line_no"),
        detail=F.col("line"),
    )


def price_revisions(lines: DataFrame) -> DataFrame:
    """Return the trading days that were downloaded with more than one distinct set of values."""
    # Pack seq and line_no into one number to allow a hash aggregate; a struct would force a sort.
    order_key = F.col("seq").cast("decimal(19, 0)") * 2**32 + F.col("line_no")
    versions = (
        accepted_prices(lines)
        .distinct()
        .groupBy(*PRICE_KEY, *PRICE_VALUES)
        .agg(
            F.count("*").alias("n_lines"),
            F.min(order_key).alias("first"),
            F.max(order_key).alias("last"),
        )
    )
    daily_stats = versions.groupBy(*PRICE_KEY).agg(
        F.sum("n_lines").alias("n_lines"),
        F.count("*").alias("n_versions"),
        F.min_by("close", "first").alias("first_close"),
        F.min_by("volume", "first").alias("first_volume"),
        F.max_by("close", "last").alias("last_close"),
        F.max_by("volume", "last").alias("last_volume"),
    )
    return daily_stats.filter(F.col("n_versions") > 1)


def _blank_to_null(text: Column) -> Column:
    """Replace ``-`` and empty strings with null. A failed cast costs as much as many valid lines."""
    return F.when(~text.isin("-", ""), text)
