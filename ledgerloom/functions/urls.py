"""Column expressions that extract keys from URLs and build URLs from keys."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def get_query_parameter(url: Column, name: str) -> Column:
    """Return a query parameter's first non-empty value, decoded except for malformed escapes."""
    pattern = rf"\A[^#?]*\?(?:[^#]*?&)??{re.escape(name)}=([^&#]+)"
    value = F.regexp_extract(url, pattern, 1)
    return F.when(
        value != "", F.url_decode(F.regexp_replace(value, r"%(?!\p{XDigit}{2})", "%25"))
    )


def category_id(url: Column) -> Column:
    """Extract the sector id from a URL's ``catid`` parameter, stripping the country prefix."""
    return F.substring_index(get_query_parameter(url, "catid"), "us-", -1)


def ticker(stock_symbol: Column) -> Column:
    """Strip the exchange prefix from a symbol, so ``XCHG:ACME`` becomes ``ACME``."""
    return F.substring_index(stock_symbol, ":", -1)


def fill_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` placeholder with the matching column's value, without escaping."""
    parts = []
    for literal_text, field_name, _, _ in string.Formatter().parse(template):
        parts.append(F.lit(literal_text))
        if field_name:
            parts.append(values[field_name].cast("string"))
    return F.concat(*parts)
