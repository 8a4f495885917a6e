"""Test the URL filter's range join against brute-force rule matching. All URLs are synthetic."""

import random
import re

import pyarrow as pa

from ledgerloom.llm.queries import URL_RULES, filter_urls
from ledgerloom.llm.url_filter import classify_urls
from tests.comparison import sort_rows, rows
from tests.llm.corpus import make_df, read_table_rows

PAGE_COLUMNS = {"page_id": pa.int64(), "url": pa.string()}
RULE_COLUMNS = dict.fromkeys(("verdict", "host", "path"), pa.string())


def get_expected_verdict(
    page_id: int | None, url: str | None, rules, default: str = "allow"
) -> tuple:
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (
            len(domain + prefix),
            len(domain),
            verdict == "block",
            domain + prefix,
            verdict,
        )
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return page_id, host, path, *max(matching_rules, default=(None, default))[-2:]


def test_classifies_all_pages_without_python_udfs(spark, small_dir, capsys):
    result_df = filter_urls(spark, small_dir)
    expected = [
        get_expected_verdict(p["page_id"], p["url"], URL_RULES)
        for p in read_table_rows(small_dir, "pages")
    ]
    assert rows(result_df) == sort_rows(expected)
    result_df.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_handles_nested_rules_skewed_hosts_and_edge_case_urls(spark):
    rng = random.Random(2)

    def generate_host() -> str:
        return ".".join(rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def generate_path() -> str:
        return "".join(
            rng.choices(["/", "/a", "/ab", "/\U0010ffff"], k=rng.randint(0, 3))
        )

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(300)
    ]
    edge_cases = [
        None,
        "",
        "a.b/a",
        "://",
        "x://A.B",
        "x://É.a/A",
        "x://a?/a",
        "x://b/a#/a",
        "x://u@a:1/a",
    ]
    urls = [*edge_cases, "x://a./", "x://a/?u=y://b/", *["x://a.b/a"] * 300]
    urls += [f"https://{generate_host()}{generate_path()}" for _ in range(700)]
    pages = [*enumerate(urls), (None, urls[-1]), (0, None)]

    invalid_rules = [(None, "a", ""), ("block", None, ""), ("block", "", "")]
    rules_df = make_df(
        spark,
        RULE_COLUMNS,
        [*rules, *rules[:9], *invalid_rules, ("block", "B.AB", None)],
    )
    result_df = classify_urls(
        make_df(spark, PAGE_COLUMNS, pages), rules_df, default="block"
    )
    rules.append(("block", "b.ab", ""))
    assert rows(result_df) == sort_rows(
        get_expected_verdict(*page, rules, "block") for page in pages
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        rows(
            classify_urls(
                make_df(spark, PAGE_COLUMNS, []),
                make_df(spark, RULE_COLUMNS, URL_RULES),
            )
        )
        == []
    )
    result_df = classify_urls(
        make_df(spark, PAGE_COLUMNS, [(1, "x://a/b")]), make_df(spark, RULE_COLUMNS, [])
    )
    assert rows(result_df) == [(1, "a", "/b", None, "allow")]
