"""Test that approximate counts and quantiles stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from ledgerloom.functions.ratios import RANKER_STATS
from ledgerloom.operators import sketches
from ledgerloom.plans import fundamentals, prices
from ledgerloom.plans.common_sql import PERIODS
from tests.comparison import connect, rows


def test_approx_ratio_quantiles_within_error_bound(spark, large_dir):
    exact = connect(large_dir).sql(f"""
        SELECT (duration, stat), list(value ORDER BY value)
        FROM {PERIODS} UNPIVOT (value FOR stat IN ({", ".join(RANKER_STATS)})) GROUP BY ALL
    """)
    values_by_group = dict(exact.fetchall())
    actual = rows(fundamentals.approx_ratio_quantiles(spark, large_dir))
    assert len(actual) == 5 * len(values_by_group)
    for duration, stat, percent, n_values, estimate in actual:
        values = values_by_group[duration, stat]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = n_values / 1000 + 1
        assert n_values == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= percent * n_values / 100 <= max_rank + tolerance


def test_approx_traded_companies_within_error_bound(spark, large_dir):
    exact = connect(large_dir).sql("""
        SELECT period, count(*), count(DISTINCT company_id)
        FROM (SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
              FROM daily_prices WHERE volume > 0)
        GROUP BY period ORDER BY period
    """)
    actual = rows(prices.approx_traded_companies(spark, large_dir))
    for (*counts, estimate), (*exact_counts, true_count) in zip(
        actual, exact.fetchall(), strict=True
    ):
        assert counts == exact_counts
        assert abs(estimate - true_count) <= max(2, 0.03 * true_count)


def test_approx_heavy_symbols_within_error_bound(spark, large_dir):
    query = "SELECT stock_symbol, count(*) FROM price_lines WHERE stock_symbol NOTNULL GROUP BY ALL"
    exact = dict(connect(large_dir).sql(query).fetchall())
    total = sum(exact.values())
    actual = rows(prices.approx_heavy_symbols(spark, large_dir))
    assert {symbol for symbol, n in exact.items() if n >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for symbol, estimate, total_lines in actual:
        assert total_lines == total and exact[symbol] >= 0.001 * total
        assert abs(estimate - exact[symbol]) <= 0.0005 * total


def test_frequent_symbols_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    symbol_expr = "IF(id % 500 = 0, 'heavy', IF(id % 1001 = 1, 'light', string(id)))"
    lines_df = spark.range(300_000).selectExpr(f"{symbol_expr} AS stock_symbol")
    [(symbol, estimate, _)] = rows(sketches.find_frequent_symbols(lines_df))
    assert symbol == "heavy" and abs(estimate - 600) <= 150


def test_empty_input_has_no_frequent_symbols(table):
    assert rows(sketches.find_frequent_symbols(table("price_lines", []))) == []
