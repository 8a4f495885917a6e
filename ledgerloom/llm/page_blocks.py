"""Parse a web page into visible text blocks, each with its root-to-leaf tag path.

Each block element is weighted by its tag, role, classes and id, and that weight applies to every
path through it. No visible text is filtered out at this stage, and inline elements are unweighted.
"""

import re
from dataclasses import dataclass, field
from typing import NamedTuple
from xml.etree.ElementTree import Element

from pyspark import cloudpickle

from ledgerloom.functions import html_tree

cloudpickle.register_pickle_by_value(html_tree)

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block elements used for prose structure and for page layout, respectively.
_PROSE = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure header hgroup hr li ol p pre "
    "summary table td th tr ul".split()
)
_LAYOUT = frozenset(
    "article aside center dialog div fieldset footer form main menu nav section".split()
)
# Elements whose content is not rendered as readable text.
_UNSEEN = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
# Tags, ARIA roles and class/id tokens that indicate boilerplate.
_FURNITURE_TAGS = frozenset("aside dialog footer form menu nav".split())
_FURNITURE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_FURNITURE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookies disqus footer masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies respond share "
    "sidebar social sponsor sponsored subscribe widget".split()
)
# Class/id tokens that indicate content, and neutral ones that only describe layout or position.
_CONTENT_WORDS = frozenset(
    "article blog body content entry main post story text".split()
)
_SHAPE_WORDS = frozenset(
    "area articles bar block bottom box buttons container icons inner item items left links list "
    "outer page panel posts right section side signup site slot stories thread top unit wrap "
    "wrapper".split()
)
# Weights for boilerplate identified by tag or role, by an unambiguous class or id (``ad-slot``),
# and by an ambiguous one that merely contains a boilerplate token (``share-price``).
DECLARED, NAMED, DOUBTFUL = 0.001, 0.1, 0.3

_NAME_WORD = re.compile(r"\d*[A-Z]?[a-z]+|[A-Z]+|(?<=[A-Za-z])\d+")
_STATE_NAME = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with|without)[-_]\S*|comments[-_](?:open|closed)(?!\S))"
)
_HOME_PAGE = re.compile(r"(?:(?:https?:)?//[^/]+/?|/)(?:index\.\w+)?")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False, slots=True)
class TagPath:
    """The chain of block elements from the root to a text node, excluding inline tags.

    ``region`` is the longest prefix that ends in a layout element, so the paragraphs, headings and
    lists in one container have different paths but share a region. ``weight`` is the product of
    the element weights along the path.
    """

    tag: str = ""
    parent: "TagPath | None" = None
    region: "TagPath | None" = None
    outer_region: "TagPath | None" = None
    article: "TagPath | None" = None
    in_main: bool = False
    weight: float = 1.0
    children: dict[tuple, "TagPath"] = field(default_factory=dict)

    def step(self, tag: str, names: tuple, is_layout: bool, weight: float) -> "TagPath":
        """Return this path extended by one element, cached by tag, names and weight."""
        key = (tag, names, weight)
        if key not in self.children:
            path = self.children[key] = TagPath(tag, self, weight=self.weight * weight)
            path.region = path if is_layout else self.region
            path.outer_region = self.region if is_layout else self.outer_region
            path.article = path if tag == "article" else self.article
            path.in_main = self.in_main or tag in ("article", "main")
        return self.children[key]

    def starts_with(self, other: "TagPath") -> bool:
        """Return whether ``other`` is this path or one of its ancestors."""
        path = self
        while path is not None and path is not other:
            path = path.parent
        return path is other


class TextBlock(NamedTuple):
    """A run of text with its link character count, tag path and enclosing container or list item."""

    text: str
    n_link_chars: int
    path: TagPath
    holder: Element


def extract_blocks(html: str) -> list[TextBlock]:
    """Return the visible text blocks in document order."""
    root, root_path = html_tree.parse(html), TagPath()
    root_path.region = root_path
    _retag_by_role(root)
    headline_ancestors, wrappers = _find_headline_ancestors(root)
    blocks: list[TextBlock] = []
    text_buffer: list[tuple[str, bool]] = []

    def flush_block(path: TagPath, container: Element) -> None:
        if text := " ".join("".join(part for part, _ in text_buffer).split()):
            n_link_chars = sum(
                len(part.strip()) for part, in_link in text_buffer if in_link
            )
            blocks.append(
                TextBlock(text, min(n_link_chars, len(text)), path, container)
            )
        text_buffer.clear()

    text_buffer.append((root.text or "", False))
    stack = [(root, iter(root), root_path, root, False)]
    while stack:
        element, children, path, container, in_link = stack[-1]
        child = next(children, None)
        if child is None:
            stack.pop()
            if not stack or stack[-1][2] is not path:
                flush_block(path, container)
            if stack and element.tail:
                text_buffer.append((element.tail, stack[-1][4]))
            continue

        tag = child.tag
        is_block = tag in _PROSE or tag in _LAYOUT
        if text_buffer and (is_block or tag == "br"):
            flush_block(path, container)
        if _is_hidden(child):
            text_buffer.append((child.tail or "", in_link))
            continue
        if is_block:
            names = _tokenize_class_and_id(child)
            is_layout = _is_layout_container(child)
            weight = 1.0 if child in wrappers else _weight(child, names, path)
            # Among containers with no class or id, give the one with the headline a distinct path.
            path = path.step(
                tag, names or ("h1",) * (child in headline_ancestors), is_layout, weight
            )
            container = (
                child
                if (is_layout or tag == "li") and _has_block_children(child)
                else container
            )
        in_link = in_link or (tag == "a" and "href" in child.attrib)
        stack.append((child, iter(child), path, container, in_link))
        if child.text:
            text_buffer.append((child.text, in_link))
    return blocks


def _retag_by_role(root: Element) -> None:
    """Normalize tags in place so that ``main`` marks the main content and ``h1`` the headline.

    An ``h1`` outside the article that only links to a home page is treated as a logo. If no ``h1``
    remains, the heading that is a prefix of the page title becomes the headline.
    """
    for element in root.iterfind(".//div[@role='main']"):
        element.tag = "main"
    article = next(root.iter("article"), Element("article"))
    for heading in set(root.iter("h1")).difference(article.iter("h1")):
        home_links = (
            a for a in heading.iterfind("a") if _HOME_PAGE.fullmatch(a.get("href", ""))
        )
        if (link := next(home_links, None)) is not None and _words(link) == _words(
            heading
        ):
            heading.tag = "nav"
    if root.find(".//h1") is None:
        title_words = root.findtext(".//title", "").split()
        for heading in (*root.iter("h2"), *root.iter("h3")):
            if (words := _words(heading)) and words == title_words[: len(words)]:
                heading.tag = "h1"
                return


def _words(heading: Element) -> list[str]:
    """Return a heading's words, or an empty list if it is unclosed and wraps the rest of the page."""
    return [] if _has_block_children(heading) else "".join(heading.itertext()).split()


def _tokenize_class_and_id(element: Element) -> tuple[frozenset[str], ...]:
    """Return a token set for each class name and the id.

    ``post-1`` and ``post-2`` produce the same tokens, but ``c1`` and ``c2`` do not. Names such as
    ``no-ads`` or ``tag-social`` are skipped because they describe state or topic, not purpose.
    """
    if "class" not in element.attrib and "id" not in element.attrib:
        return ()
    names = _STATE_NAME.sub(
        " ", f"{element.get('class', '')} {element.get('id', '')}"
    ).split()
    return tuple(frozenset(map(str.lower, _NAME_WORD.findall(name))) for name in names)


def _is_layout_container(element: Element) -> bool:
    """Return whether the element is used for page layout.

    A ``section`` without a class only divides prose. A ``td`` with block children acts as a column.
    """
    if element.tag == "td":
        return _has_block_children(element)
    return element.tag in _LAYOUT and (
        element.tag != "section" or "class" in element.attrib
    )


def _has_block_children(element: Element) -> bool:
    return any(child.tag in _PROSE or child.tag in _LAYOUT for child in element)


def _is_hidden(element: Element) -> bool:
    attributes = element.attrib
    return element.tag in _UNSEEN or bool(
        attributes
        and (
            "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
    )


def _weight(
    element: Element, names: tuple[frozenset[str], ...], path: TagPath
) -> float:
    """Score how likely a block element is to contain content, based on its markup.

    An article's own header counts as content. Class names and ids are ignored on headings, where
    they describe the topic, and inside code blocks, where they describe syntax. A name that clearly
    indicates content overrides the element's other names.
    """
    is_header = element.tag == "header" or any("header" in name for name in names[:1])
    is_site_header = (
        is_header and not path.in_main and all(map(_CONTENT_WORDS.isdisjoint, names))
    )
    if element.tag in _FURNITURE_TAGS or element.get("role") in _FURNITURE_ROLES:
        return DECLARED
    if element.tag in HEADINGS or path.tag == "pre":
        return 1.0
    if is_site_header:
        return DECLARED if element.tag == "header" or names[0] == {"header"} else NAMED
    boilerplate_names = [
        name for name in names if not _FURNITURE_WORDS.isdisjoint(name)
    ]
    if not boilerplate_names or any(name and name <= _CONTENT_WORDS for name in names):
        return 1.0
    unknown_tokens = (
        name - _FURNITURE_WORDS - _CONTENT_WORDS - _SHAPE_WORDS
        for name in boilerplate_names
    )
    return (
        NAMED
        if any(all(map(str.isdigit, tokens)) for tokens in unknown_tokens)
        else DOUBTFUL
    )


def _find_headline_ancestors(root: Element) -> tuple[set[Element], set[Element]]:
    """Return the elements containing an ``h1`` or ``main``, and the subset wrapping most of the text.

    These wrappers get full weight because some sites put the whole page inside a form, or inside
    an element with a name like ``sidebar-layout``.
    """
    text_lengths: dict[Element, int] = {}
    ancestors: set[Element] = set()
    for element in reversed(list(root.iter())):
        text_length = len(element.text or "")
        for child in element:
            text_length += text_lengths[child] + len(child.tail or "")
            if child in ancestors:
                ancestors.add(element)
        text_lengths[element] = 0 if element.tag in _UNSEEN else text_length
        if element.tag in ("h1", "main"):
            ancestors.add(element)
    candidates = (
        node
        for node in ancestors
        if node.tag not in ("aside", "footer", "header", "nav")
    )
    return ancestors, {
        element
        for element in candidates
        if 2 * text_lengths[element] > text_lengths[root]
    }
