"""Tests for the edit-distance join, checked against a brute-force comparison of all pairs."""

import random

from ledgerloom.operators.symbols import suggest_symbol_repairs, edit_distance_join
from ledgerloom.plans import companies, feed_sql
from tests import plain_warehouse as plain
from tests.comparison import rows


def edit_distance(left: str, right: str) -> int:
    prev_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        prev_row = row
    return prev_row[-1]


def column(spark, name: str, values):
    return spark.createDataFrame(
        [(value,) for value in values], f"{name} string"
    ).coalesce(1)


def test_join_finds_all_pairs_for_short_long_and_non_ascii_strings(spark):
    rng = random.Random(3)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *"Aé語😀"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    base_strings = [
        "".join(rng.choices("ABé😀", k=size))
        for size in (0, 1, 3, 8, 19, 20, 21, 22, 60)
    ]
    left, right = (
        {add_typos(base) for base in base_strings for _ in range(15)} for _ in range(2)
    )
    distances = [(a, b, edit_distance(a, b)) for a in left for b in right]
    for max_distance in (0, 2):
        result_df = edit_distance_join(
            column(spark, "one", left), column(spark, "other", right), max_distance
        )
        assert rows(result_df) == sorted(
            pair for pair in distances if pair[2] <= max_distance
        )


def test_plan_uses_equi_join_not_cartesian_product(spark, capsys):
    edit_distance_join(
        column(spark, "one", "a"), column(spark, "other", "b"), 2
    ).explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin [_key" in plan
        and "Cartesian" not in plan
        and "NestedLoop" not in plan
    )


def test_suggested_repairs_match_hand_computed_results(spark):
    known = ["X:ACME", "X:ACME", "x:acme", "X:ACNE", "X:ÉTÉ", None]
    sources = [
        ["X:ACME", " X:acme ", "X:ACE", "X:ACE", None],
        ["X:ACE", "X:été", "Y:FAR", "X" * 9999],
    ]
    result_df = suggest_symbol_repairs(
        *(column(spark, "stock_symbol", s) for s in (known, *sources))
    )
    assert rows(result_df) == [
        (" X:acme ", 1, 0, 2, "X:ACME"),
        ("X:ACE", 2, 1, 3, "X:ACME"),
        ("X:été", 1, 2, 1, "X:ÉTÉ"),
        ("X" * 9999, 1, None, 0, None),
        ("Y:FAR", 1, None, 0, None),
    ]


def test_unknown_landed_symbols_are_matched_to_nearest_known_symbols(spark, data_dir):
    def read_symbols(source: str) -> set[str]:
        records = plain.query(data_dir, f"SELECT stock_symbol FROM {source}")
        return {row["stock_symbol"] for row in records} - {None}

    def normalize(symbol: str) -> str:
        return symbol.strip(" ").encode().upper().decode()

    feed_subquery = f"""(
        SELECT entity_key AS stock_symbol FROM ({feed_sql.ROUTE_ITEMS}) WHERE route <> 'sector'
    )"""
    source_tables = (
        "landed_pages",
        "raw_statements",
        "period_statements",
        "price_lines",
        feed_subquery,
    )
    known = read_symbols("companies")
    sources = list(map(read_symbols, source_tables))
    expected = []
    for symbol in sorted(set().union(*sources) - known):
        distances = {
            candidate: edit_distance(normalize(symbol), normalize(candidate))
            for candidate in known
        }
        min_distance = min(
            (distance for distance in distances.values() if distance <= 2), default=None
        )
        nearest = [
            candidate for candidate in known if distances[candidate] == min_distance
        ]
        n_sources = sum(symbol in source for source in sources)
        expected.append(
            (symbol, n_sources, min_distance, len(nearest), min(nearest, default=None))
        )
    assert (
        expected and rows(companies.suggest_symbol_repairs(spark, data_dir)) == expected
    )
