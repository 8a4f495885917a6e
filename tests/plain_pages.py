"""Reference implementation of page extraction using the standard library, to verify the plans.

It shares no code with ledgerloom and handles only the malformed markup in the stored test pages.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import datetime
from functools import cache
from html.parser import HTMLParser
from urllib.parse import parse_qs, urlparse

import pyarrow.parquet as pq


@dataclass(eq=False)
class Node:
    tag: str
    attributes: dict
    parent: "Node | None"
    content: list = field(default_factory=list)

    def matches(self, tag: str, attribute: str, value: str) -> bool:
        return self.tag == tag and self.attributes.get(attribute) == value

    def is_inside(self, *selector: str) -> bool:
        parent = self.parent
        return parent is not None and (
            parent.matches(*selector) or parent.is_inside(*selector)
        )

    def own_texts(self) -> list[str]:
        return [item for item in self.content if isinstance(item, str)]

    def all_texts(self) -> Iterator[str]:
        for item in self.content:
            yield from [item] if isinstance(item, str) else item.all_texts()


class _Parser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.current = Node("root", {}, None)
        self.nodes: list[Node] = []

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in ("td", "th"):
            self.handle_endtag("td")
            self.handle_endtag("th")
        elif tag == "tr":
            self.handle_endtag("tr")
        node = Node(tag, dict(attributes), self.current)
        self.nodes.append(node)
        self.current.content.append(node)
        if tag not in ("br", "img", "meta"):
            self.current = node

    def handle_endtag(self, tag: str) -> None:
        node = self.current
        while node and node.tag not in (tag, "table"):
            node = node.parent
        if node and node.tag == tag:
            self.current = node.parent

    def handle_data(self, text: str) -> None:
        self.current.content.append(text)


@cache
def read_pages(data_dir: str) -> list[dict]:
    """Return the landed pages in ``seq`` order, each with its ``nodes`` in document order."""
    pages = pq.read_table(f"{data_dir}/landed_pages.parquet").sort_by("seq").to_pylist()
    for page in pages:
        parser = _Parser()
        parser.feed(page["html"] or "")
        parser.close()
        page["nodes"] = parser.nodes
    return pages


def read_pages_of_kind(data_dir: str, *kinds: str) -> list[dict]:
    return [page for page in read_pages(data_dir) if page["kind"] in kinds]


def get_query_param(url: str, name: str) -> str | None:
    return parse_qs(urlparse(url).query).get(name, [None])[0]


def catid(url: str) -> str | None:
    value = get_query_param(url, "catid")
    return value and value.rpartition("us-")[2]


def find_anchors(page: dict, *selector: str) -> list[Node]:
    anchors = (
        node for node in page["nodes"] if node.tag == "a" and "href" in node.attributes
    )
    return [node for node in anchors if node.is_inside(*selector)]


def sector_links(data_dir: str) -> Iterator[tuple]:
    for page in read_pages_of_kind(data_dir, "home", "sector"):
        is_home = page["kind"] == "home"
        selector = (
            ("div", "id", "secperf") if is_home else ("div", "class", "sfe-section")
        )
        for pos, link in enumerate(find_anchors(page, *selector)):
            href = link.attributes["href"]
            yield page["seq"], pos, None if is_home else catid(page["url"]), catid(
                href
            ), href


def sector_names(data_dir: str) -> Iterator[tuple]:
    for page in read_pages_of_kind(data_dir, "sector"):
        titles = [
            text
            for node in page["nodes"]
            if node.tag == "title"
            for text in node.own_texts()
        ]
        if titles:
            yield page["seq"], catid(page["url"]), titles[0].rpartition(" - ")[0]


def companies(data_dir: str) -> Iterator[tuple]:
    for page in read_pages_of_kind(data_dir, "sector", "sector_next"):
        links = find_anchors(page, "table", "id", "main")
        for pos, link in enumerate(
            a for a in links if a.parent.matches("td", "align", "right")
        ):
            symbol = get_query_param(link.attributes["href"], "q")
            name = [*link.own_texts(), None][0]
            yield page["seq"], pos, symbol, name, catid(page["url"])


def extract_crawl_links(data_dir: str) -> set[tuple]:
    """Return (source URL, target URL, target kind) for every link that a crawl follows."""
    urls = {page["seq"]: page["url"] for page in read_pages(data_dir)}
    links = {
        (urls[seq], f"https://market.example{href}", "sector")
        for seq, *_, href in sector_links(data_dir)
    }
    for page in read_pages_of_kind(data_dir, "sector", "sector_next"):
        for link in find_anchors(page, "td", "class", "nav_b")[:1]:
            links.add((page["url"], link.attributes["href"], "sector_next"))
    return links


def iter_table_rows(page: dict) -> Iterator[tuple[str, list[str]]]:
    for node in page["nodes"]:
        if node.tag == "tr" and node.is_inside("table", "class", "ipos"):
            tokens = [text.strip() for text in node.all_texts() if text.strip()]
            if len(tokens) > 1:
                yield tokens[0].replace(".", ""), tokens[1:]


def iter_table_values(page: dict) -> Iterator[tuple]:
    for pos, (label, tokens) in enumerate(iter_table_rows(page)):
        for idx, token in enumerate(tokens):
            yield page["seq"], pos, idx, label, token


def multiplier(page: dict) -> float:
    notes = (
        node for node in page["nodes"] if node.matches("td", "class", "bubblemiddle")
    )
    match = re.search(
        r"values in ([0-9]*)'s", "\n".join(t for n in notes for t in n.own_texts())
    )
    return float(f"1{match[1]}") if match else 0.0


def documents(data_dir: str) -> Iterator[dict]:
    for page in read_pages_of_kind(data_dir, "statement"):
        mult = multiplier(page)
        data = dict(iter_table_rows(page))
        if mult and data:
            header = {
                name: page[name]
                for name in ("seq", "stock_symbol", "duration", "doc_type")
            }
            date_label = {1: "Quarter Ending:", 2: "Period Ending:"}.get(
                page["duration"]
            )
            yield {
                **header,
                "period_ending_key": date_label,
                "mult": mult,
                "data": data,
            }


def eps_records(data_dir: str) -> Iterator[tuple]:
    eps_pattern = re.compile(
        r"([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\xa0\((\d+/\d+/\d{4})\)"
    )
    for page in read_pages_of_kind(data_dir, "eps"):
        for seq, pos, idx, label, token in iter_table_values(page):
            if label == "EPS" and (match := eps_pattern.fullmatch(token)):
                try:
                    eps_date = datetime.strptime(match[2], "%m/%d/%Y").date()
                except ValueError:
                    continue
                yield seq, pos, idx, page["stock_symbol"], 1, eps_date, float(match[1])
