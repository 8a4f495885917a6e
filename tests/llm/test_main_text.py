"""Test main-text extraction on pages with known article text. All pages and comments are synthetic."""

import html
import re
from collections import defaultdict
from html.parser import HTMLParser

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerloom.llm import page_blocks
from ledgerloom.llm.main_text import extract_main_text, main_text
from ledgerloom.llm.queries import extract_articles
from tests.comparison import rows
from tests.llm.corpus import documents, read_table_rows

FIRST_PARAGRAPH = "The harbour reopened on Monday, after weeks of repairs. Ferries, tugs and yachts are back."
SECOND_PARAGRAPH = "Work on the northern quay, which the storm hit hardest, goes on. It ends in May, at last."
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Next</h2><ul><li>Cranes<li>Lights</ul><p>{SECOND_PARAGRAPH}</p><p>Yes</p>"
ARTICLE = (
    f"Harbour news\n{FIRST_PARAGRAPH}\nNext\nCranes\nLights\n{SECOND_PARAGRAPH}\nYes"
)

TITLE = "<h1>Harbour news</h1>"
SMALL_TITLE = "<h2>Harbour news</h2>"
HEAD = "<title>Harbour news | Site</title>"
MENU = "<ul>" + '<li><a href="/x">Another section of the site</a>' * 12 + "</ul>"
COMMENT = (
    "I was there on Monday, and honestly, it looked fine to me. Well done, all of you!"
)
COMMENTS = f'<div class="k"><b>someone</b><p>{COMMENT}</p></div>' * 9
LEGAL = "All rights reserved. We use cookies, as everyone does."
INLINE_TAGS = (
    "a",
    "b",
    "br",
    "em",
    "i",
    "img",
    "input",
    "link",
    "meta",
    "span",
    "strong",
)
HTML_FRAGMENTS = [
    "<p>",
    "</p>",
    "<div>",
    "</div>",
    "<td>",
    "<table>",
    "<h1>",
    "<a href>",
    "<br>",
    "x",
    "&",
]

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav>{MENU}</nav><main><article>
        <header>{TITLE}</header>{BODY}<footer>{LEGAL}</footer></article>
        <section id="comments">{COMMENTS}</section></main><aside><p>{COMMENT * 5}</aside>""",
    "telling class names": f"""<div class="cookie-notice">{LEGAL}</div><div class="sidebar-layout">
        <div class="post">{TITLE}<div class="ad">Buy one, now!</div>{BODY}</div>
        <div class="sideBar sidebar"><p>{LEGAL}</div></div>""",
    "no hint at all": f"""<div class="a">{MENU}</div><div class="b">{LEGAL}</div>
        <div class="c">{TITLE}{BODY}</div><div class="d">{COMMENTS}</div><div><p>{LEGAL}</div>""",
    "headline apart": f"""<div>{MENU}</div><div class="t">{TITLE}</div>
        <div class="u"><div class="v no-ads">{BODY}</div><div>{COMMENTS}</div></div>""",
    "divs for paragraphs": f"""<div>{MENU}</div><div class="c">{TITLE}{BODY.replace("p>", "div>")}
        </div><div class="d">{COMMENTS}</div><div>{LEGAL}</div>""",
    "nameless divs": f"<div>{MENU}</div><div>{TITLE}{BODY}</div><div><p>{COMMENT}<p>{LEGAL}</div>",
    "numbered names": f"{TITLE}<div class=c1>{BODY}</div><div class=c2><p>{LEGAL}</div>",
    "article in two parts": f"""<div>{TITLE}<div class=a>
        {BODY.replace("</ul>", "</ul></div><div class=b>")}</div></div><div>{COMMENTS}</div>""",
    "layout table": f"<table><tr><td>{MENU}<td class=x>{TITLE}{BODY}<tr><td>{LEGAL}</table>",
    "page in a form": f"<form><div>{MENU}</div><div class=x>{TITLE}{BODY}</div><button>Go</form>",
    "bare body": f"<title>Site</title>{TITLE}{BODY}<form><p>{LEGAL}</form><p hidden>{LEGAL}",
    "topics as names": f"""<article class="post tag-social category-ads">{TITLE}{BODY}</article>
        <div class=d>{COMMENTS}</div>""",
    "state as a name": f"""<div class="post comments-open">{TITLE}{BODY}</div>
        <div id=comments>{COMMENTS}</div>""",
    "small headline in a form": f"{HEAD}<form>{MENU}<div class=x>{SMALL_TITLE}{BODY}</div></form>",
    "small headline apart": f"""{HEAD}<div><h2>Sections</h2>{MENU}</div>
        <div class=t>{SMALL_TITLE}</div><div class=u>{BODY}</div><div>{COMMENTS}</div>""",
    "logo as h1": f"""<div id=top><h1><a href="/">Site</a></h1><p>{LEGAL}</div>
        <div class=x>{SMALL_TITLE}{BODY}</div>""",
    "headline links to itself": f'<div><h1><a href="/harbour">Harbour news</a></h1>{BODY}</div>',
    "headline links to a site": f"""<article>
        <h1><a href="https://harbour.example/">Harbour news</a></h1>{BODY}""",
    "header of the article": f"""<header>Site{MENU}</header><div class=post>
        <header class="entry-header">{TITLE}</header><div class=entry>{BODY}</div></div>""",
    "main by role": f"<div><p>{LEGAL * 6}</div><div role=main><header>{TITLE}</header>{BODY}</div>",
    "comments in a list": f"""<div class=a>{TITLE}{BODY}</div>
        <div class=b><ol>{f"<li><p>{COMMENT}" * 30}</ol></div>""",
    "comments within the article": f"""<article>{TITLE}{BODY}<section><h3>3 responses</h3>
        {f"<article><p>{COMMENT}</article>" * 3}</section></article>""",
    "names in one word": f"""<div>{TITLE}<div class=adsbygoogle><p>Buy one, now!</div>{BODY}
        <ol class=commentlist><li>{COMMENT}</ol></div>""",
    "body that can be shared": f"""<article>{TITLE}
        <div class="article-body share-enabled">{BODY}</div></article><div>{LEGAL}</div>""",
    "body with only a doubtful name": f'<article>{TITLE}<div class="share-enabled">{BODY}</div>',
    "post in a widget": f"""<div class="widget Blog">{SMALL_TITLE}{BODY}</div>
        <div class="widget HTML"><p>{LEGAL * 3}</div>{MENU}""",
    "adverts between paragraphs": f"""<article>{TITLE}
        {BODY.replace("<h2>", f"<div class='ad-slot-2'><p>{COMMENT}</div><div>Advert</div><h2>")}
        <div class=share-buttons><p>{LEGAL}</div><aside><p>{COMMENT}</aside></article>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert extract_main_text(LAYOUTS[layout]) == ARTICLE


INSERTIONS = {
    "inline": (
        '<p>It closed at <span class="share-price">$4.10</span> today.',
        ["It closed at $4.10 today."],
    ),
    "topic as an id": (
        f'<section id="social-security"><h2>Pensions</h2><p>{FIRST_PARAGRAPH}</section>',
        ["Pensions", FIRST_PARAGRAPH],
    ),
    "topic as a class": (
        f'<div class="share-price"><p>{FIRST_PARAGRAPH}</div>',
        [FIRST_PARAGRAPH],
    ),
    "generated id": ('<p id="4ad3">Short.', ["Short."]),
    "note in a bare div": (
        f'<div class="note">{SECOND_PARAGRAPH}</div>',
        [SECOND_PARAGRAPH],
    ),
    "list of sources": (
        '<ul class=s><li><a href="/1">Report</a><li><a href="/2">Map</a></ul>',
        ["Report", "Map"],
    ),
}


@pytest.mark.parametrize("insertion", INSERTIONS)
@pytest.mark.parametrize("container", ["article", "div"])
def test_keeps_article_text_with_boilerplate_like_attributes_or_links(
    container, insertion
):
    markup, lines = INSERTIONS[insertion]
    page = f"{MENU}<{container}>{TITLE}{BODY}{markup}<p>{FIRST_PARAGRAPH}</{container}><footer>{LEGAL}"
    assert extract_main_text(page) == "\n".join([ARTICLE, *lines, FIRST_PARAGRAPH])


@pytest.mark.parametrize(
    "opening", ["<b>Kim</b>", "<div>Kim wrote:</div>", "<h3>1 comment</h3>"]
)
def test_prefers_short_article_over_long_comment(opening):
    page = f"<div>{TITLE}<p>{FIRST_PARAGRAPH}</div><div><div>{opening}<p>{COMMENT * 20}</div></div>"
    assert extract_main_text(page) == f"Harbour news\n{FIRST_PARAGRAPH}"


class BaselineRatioExtractor(HTMLParser):
    """Baseline that selects the container whose tag paths have the most text and punctuation."""

    def __init__(self, page: str) -> None:
        super().__init__()
        self.path, self.blocks = [], []
        self.feed(page)

    def handle_starttag(self, tag: str, _: list) -> None:
        if tag not in INLINE_TAGS:
            self.handle_endtag("p")
            self.path.append(tag)
            self.blocks.append((tuple(self.path), []))

    def handle_endtag(self, tag: str) -> None:
        if tag in self.path:
            del self.path[self.path.index(tag) :]
            self.blocks.append((tuple(self.path), []))

    def handle_data(self, text: str) -> None:
        if "body" in self.path:
            self.blocks[-1][1].append(text)

    def article(self) -> str:
        texts = [
            (path, " ".join("".join(parts).split())) for path, parts in self.blocks
        ]
        scores = defaultdict(float)
        for path in {path for path, text in texts if text}:
            path_texts = [
                text for block_path, text in texts if text and block_path == path
            ]
            n_punctuation = len(re.findall("[.,;:!?]", "".join(path_texts)))
            scores[path[:-1]] += (
                len("".join(path_texts)) * (n_punctuation + 1) / len(path_texts)
            )
        best_container = max(scores, key=scores.get)
        return "\n".join(
            text for path, text in texts if text and path[:-1] == best_container
        )


def test_unweighted_ratios_extract_all_sufficiently_long_articles(
    small_dir, monkeypatch
):
    pages = {
        p["html"]: extract_main_text(p["html"])
        for p in read_table_rows(small_dir, "pages")
    }
    pages = {
        page: text
        for page, text in pages.items()
        if len(text) > 300 and text.count(".") > 3
    }
    assert len(pages) > 150
    assert [BaselineRatioExtractor(page).article() for page in pages] == list(
        pages.values()
    )
    monkeypatch.setattr(page_blocks, "_weight", lambda *_: 1.0)
    assert list(map(extract_main_text, pages)) == list(pages.values())


def test_preserves_comments_in_code_blocks():
    code_block = (
        '<pre><code>x = 1 <span class="token comment"># one</span></code></pre>'
    )
    assert (
        extract_main_text(f"<article>{TITLE}{BODY}{code_block}")
        == f"{ARTICLE}\nx = 1 # one"
    )


def test_preserves_trailing_heading():
    page = f"<article>{TITLE}{BODY}<h2>The end</h2></article><div><p>{LEGAL}</div>"
    assert extract_main_text(page) == f"{ARTICLE}\nThe end"


def test_extracts_article_from_every_corpus_page(spark, small_dir):
    def get_article_text(page: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = (html.unescape(re.sub("<.*?>", "", block)).split() for block in blocks)
        return "\n".join(" ".join(text) for text in texts if text)

    pages = [
        (p["page_id"], p["url"], get_article_text(p["html"]))
        for p in read_table_rows(small_dir, "pages")
    ]
    assert rows(extract_articles(spark, small_dir)) == sorted(
        (*p, len(p[2])) for p in pages
    )


def test_handles_empty_malformed_and_large_pages(spark):
    expected_by_page = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><article></article><footer>{LEGAL}": "",
        "just text": "just text",
        "<p>a&amp;b\n &lt;i&gt;<br>c": "a&b <i>\nc",
        "<b>wo</b>rd<!-- x --><script>'</p>'</script>s": "words",
        "<p><b>open<p>next <a href=x>link</a> here<p>cut <a hre": "open\nnext link here\ncut",
        "<div>" * 20_000 + "deep": "deep",
        f"<p>{FIRST_PARAGRAPH}" * 10_000: "\n".join([FIRST_PARAGRAPH] * 10_000),
    }
    result_df = documents(spark, enumerate(expected_by_page)).select(
        "doc_id", main_text(F.col("text"))
    )
    assert [text for _, text in rows(result_df)] == list(expected_by_page.values())
    assert rows(documents(spark, []).select(main_text(F.col("text")))) == []


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    text = extract_main_text(" ".join(fragments))
    assert not text or all(line and line == line.strip() for line in text.split("\n"))
