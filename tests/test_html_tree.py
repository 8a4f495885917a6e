"""Tests for HTML parser error recovery. All pages are synthetic, most deliberately malformed."""

from xml.etree.ElementTree import tostring

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.functions.html_tree import parse


def repaired(page: str) -> str:
    xml = tostring(parse(page), encoding="unicode", short_empty_elements=False)
    return (
        xml.removeprefix("<html>")
        .removesuffix("</html>")
        .replace("<#comment></#comment>", "|")
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<table><tr><td>a<td>b<tr><th>c</table>d",
            "<table><tr><td>a</td><td>b</td></tr><tr><th>c</th></tr></table>d",
        ),
        ("<table><td>a", "<table><tr><td>a</td></tr></table>"),
        (
            "<table><thead><tr><td>a</thead><tbody><td>b",
            "<table><thead></thead><tr><td>a</td></tr><thead></thead>"
            "<tbody></tbody><tr><td>b</td></tr></table>",
        ),
        (
            "<table><tr><td><b>a<td>b",
            "<table><tr><td><b>a</b></td><td>b</td></tr></table>",
        ),
        ("<ul><li>a<li>b</ul>", "<ul><li>a</li><li>b</li></ul>"),
        ("<p>a<div>b</div>", "<p>a</p><div>b</div>"),
        ("<a>one<a>two", "<a>one</a><a>two</a>"),
        ("a<br>b<img>c", "a<br></br>b<img></img>c"),
    ],
)
def test_omitted_tags_are_implied(page, expected):
    assert repaired(page) == expected


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("a</span></table></td>b<td>c", "abc"),
        (
            "<div><table><tr><td>a</div>b",
            "<div><table><tr><td>ab</td></tr></table></div>",
        ),
        (
            "<table><tr>lost<i>too</i><td>a",
            "lost<i>too</i><table><tr><td>a</td></tr></table>",
        ),
        ("<table><tr><table>", "<table><tr></tr></table><table></table>"),
        ("<span><div>a</span>b</div>c", "<span><div>ab</div></span>c"),
    ],
)
def test_misplaced_markup_preserves_surrounding_elements(page, expected):
    assert repaired(page) == expected


def test_nested_table_stays_inside_parent_cell():
    outer_row = parse("<table><tr><td>a<table><tr><td>b</table>c<td>d").find("table/tr")
    assert ["".join(cell.itertext()) for cell in outer_row] == ["abc", "d"]


def test_template_content_is_dropped():
    assert (
        repaired("<template><a href=x>one</a></template>two")
        == "<template></template>two"
    )


def test_markup_in_scripts_comments_and_titles_is_not_parsed():
    tree = parse(
        "<SCRIPT>'<a href=x>&amp;'</Script ><!-- <a> --><title>a <b> &amp; c</title>"
    )
    assert tree.find(".//a") is None
    assert tree.findtext("script") == "'<a href=x>&amp;'"
    assert tree.findtext("title") == "a <b> & c"


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        ("a<!-- x -->b", "a|b"),
        ("a<!-- <b> cut", "a|"),
        ('a<a href="x>cut', "a|"),
        ("1 < 2", "1 &lt; 2"),
    ],
)
def test_comments_split_text_and_truncated_markup_is_dropped(page, expected):
    assert repaired(page) == expected


def test_parses_all_attribute_quoting_styles():
    link = parse("""<A HREF=/a?b=1 title='x > y' href="second" hidden data-x = "1">""")[
        0
    ]
    assert link.tag == "a"
    assert link.attrib == {
        "href": "/a?b=1",
        "title": "x > y",
        "hidden": "",
        "data-x": "1",
    }


def test_entities_are_decoded_once_and_query_strings_are_preserved():
    link = parse(
        '<a href="?a=1&amp;b=&#65;&copy=2&regions">&eacute;&nbsp;&amp;nbsp;&copy</a>'
    )[0]
    assert link.get("href") == "?a=1&b=A&copy=2&regions"
    assert link.text == "é\xa0&nbsp;©"


def test_deep_nesting_and_oversized_entities_preserve_text():
    page = "<font>x<div></i>" * 30_000 + f"&#{'1' * 5000};x"
    assert "".join(parse(page).itertext()).count("x") == 30_001


TAGS = "table tr td th tbody caption div p a b li br html".split()


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            ["x", *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/"))]
        )
    )
)
def test_arbitrary_markup_preserves_text_and_keeps_cells_in_rows(tokens):
    tree = parse("".join(tokens))
    assert "".join(tree.itertext()) == "x" * tokens.count("x")
    assert set(tree.iter("td")) == set(tree.iterfind(".//table/tr/td"))
