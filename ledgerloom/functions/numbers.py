"""Numeric parsing helpers. Non-numeric text yields null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are more lenient than these patterns: they trim, and accept "12d" and "NaN".
_UNSIGNED_DECIMAL_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)"
DECIMAL_PATTERN = rf"[+-]?+{_UNSIGNED_DECIMAL_PATTERN}(?:[eE][+-]?\d++)?+"
INTEGER_PATTERN = r"[+-]?+\d++"
_FINITE_NUMBER_PATTERN = r"\A-?+\d{1,300}+\.?+\d{0,8}+\z"
_PARENTHESIZED_AMOUNT_PATTERN = rf"(?s)\A.*?\(({_UNSIGNED_DECIMAL_PATTERN})\).*"

# Matches the unit note on a statement page, such as "values in 000's".
_UNIT_NOTE_PATTERN = r"values in (\d*)'s"

# Fiscal quarter labels used in statements.
_QUARTER_NAMES = ["1st", "2nd", "3rd", "4th"]


def is_finite(number: Column) -> Column:
    """Return whether the number is neither infinite nor NaN."""
    return F.abs(number) < float("inf")


def plain_decimal(text: Column) -> Column:
    """Parse a decimal with an optional sign and exponent as a finite double, or return null."""
    number = text.try_cast("double")
    # The first branch is only a fast path that avoids a second cast for typical values.
    return F.when(text.rlike(_FINITE_NUMBER_PATTERN), number).when(
        text.rlike(rf"\A{DECIMAL_PATTERN}\z") & is_finite(number), number
    )


def parse_dollar_amounts(texts: Column) -> Column:
    """Parse an array of dollar amounts such as ``$1,200``.

    A parenthesized amount is negative wherever it appears in the string, as in ``($50)*``.
    """

    def strip_symbols(text: Column) -> Column:
        return F.replace(F.replace(text, F.lit(",")), F.lit("$"))

    def apply_sign(text: Column) -> Column:
        return F.when(
            text.contains("("),
            F.regexp_replace(text, _PARENTHESIZED_AMOUNT_PATTERN, "-$1"),
        ).otherwise(text)

    # Use one transform per step, because Spark does no subexpression elimination inside lambdas.
    return F.transform(
        F.transform(F.transform(texts, strip_symbols), apply_sign), plain_decimal
    )


def unit_multiplier(notes: Column) -> Column:
    """Return the dollar multiplier from the first unit note in ``notes``, or 0 if there is none."""
    unit_note = F.get(F.filter(notes, lambda text: text.rlike(_UNIT_NOTE_PATTERN)), 0)
    multiplier_text = F.concat(
        F.lit("1"), F.regexp_extract(unit_note, _UNIT_NOTE_PATTERN, 1)
    )
    return F.coalesce(multiplier_text.cast("double"), F.lit(0.0))


def quarter_number(label: Column) -> Column:
    """Map the exact labels ``1st`` through ``4th`` to 1 through 4, and anything else to null."""
    return F.nullifzero(F.array_position(F.lit(_QUARTER_NAMES), label)).cast("int")


def positive(number: Column) -> Column:
    """Return the number if it is greater than zero, otherwise null."""
    return F.when(number > 0, number)


def relative_change(current: Column, previous: Column) -> Column:
    """Return the change relative to ``abs(previous)``, so a shrinking loss counts as growth."""
    return F.try_divide(current - previous, F.abs(previous))
