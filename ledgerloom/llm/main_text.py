"""Main text extraction from web pages, using tag-path ratios.

Content and boilerplate lie on different tag paths. A content path has a lot of text, long blocks
and frequent punctuation; menus and teasers do not. These features are aggregated per path, fused
into one score, smoothed, and compared with a threshold (based on Wu et al., "Web News Extraction
via Tag Path Feature Fusion", 2016). Only that threshold removes text. Markup hints on an element
only weight the scores of its paths.

Smoothing preserves headings, lists and short paragraphs: paths that differ only in such tags form
a region and share a score, and content embedded in the best region inherits its score.

Each page is processed independently, so there is no shuffle and large sites cause no skew.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark.sql import Column

from ledgerloom.llm.arrays import block_udf, to_python_strings
from ledgerloom.llm.page_blocks import (
    DOUBTFUL,
    HEADINGS,
    NAMED,
    TextBlock,
    TagPath,
    extract_blocks,
)

_PUNCTUATION = re.compile(r"[.,;:!?。、，；：！？،।]")
_SENTENCE_END = re.compile(r"[.!?。！？।]\W*\Z")
_REPLIES_HEADING = re.compile(
    r"(?i)(?:\w+ )?(?:comments?|repl(?:y|ies)|responses?)\W*\d*\W*"
)
_MAIN_WEIGHT = 4.0
_HEADLINE_WEIGHT = 3.0
_REPLY_WEIGHT = 0.01
_MAX_LINK_SHARE = 0.6
_MAX_SIGNATURE_CHARS = 60
_SENTENCE_SCORE = 35.0  # per-block score of a block containing one typical sentence
_BOILERPLATE_PENALTY = 10.0  # prevents a page with no content from returning its footer


def main_text(html: Column, threshold: float = 0.5) -> Column:
    """Extract the article from a page of any length, one block per line in document order.

    Character references are decoded, and whitespace within a block is collapsed to one space;
    ``<br>`` ends a block. A block is kept if its smoothed score is at least ``threshold`` times the
    page's highest score, so tied paths are all kept. Null and boilerplate-only pages yield an empty
    string. Malformed markup is repaired. Rows are processed independently, and an empty input gives
    an empty result.
    """

    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_main_text(page, threshold) for page in to_python_strings(pages)]
        )

    return block_udf(extract, pa.string())(html.cast("string"))


def extract_main_text(html: str, threshold: float = 0.5) -> str:
    """Extract the main text of a single page. See ``main_text``."""
    blocks = extract_blocks(html)
    scores = score_blocks(blocks)
    cutoff = threshold * max(scores, default=0)
    return "\n".join(
        block.text for block, score in zip(blocks, scores) if score >= cutoff > 0
    )


def score_blocks(blocks: list[TextBlock]) -> list[float]:
    """Return the fused and smoothed tag-path score of each block."""
    if not blocks:
        return []
    features: dict[TagPath, _PathFeatures] = defaultdict(_PathFeatures)
    for block in blocks:
        features[block.path].add(block)
    prose = {
        path: stats
        for path, stats in features.items()
        if not _is_link_list(path, stats)
    }
    reply_regions = _find_reply_regions(
        [block for block in blocks if block.path in prose]
    )
    region_scores = _score_regions(prose, blocks, reply_regions)
    best = max(region_scores, key=region_scores.get)
    if region_scores[best] <= 0:
        return [0.0] * len(blocks)

    best_indices = [
        i
        for i, block in enumerate(blocks)
        if block.path.region is best and block.path in prose
    ]
    reference_score = max(
        stats.per_block() for path, stats in prose.items() if path.region is best
    )
    source_regions = {block.path.region: block.path.region for block in blocks}
    for idx, block in enumerate(blocks):
        if block.path.region not in reply_regions and _belongs_to_best_region(
            best, block.path, idx, best_indices
        ):
            source_regions[block.path.region] = best

    similarity = _compute_prose_similarity(prose, reference_score)
    scores = []
    for block in blocks:
        path, source = block.path, source_regions[block.path.region]
        factor = path.weight / source.weight if path.weight < source.weight else 1.0
        if path is path.region and source is not path:
            factor *= DOUBTFUL  # bare text in an embedded container is usually a label or a slogan
        factor *= 1 + 2 * similarity[path.region, path.weight]
        scores.append(region_scores[source] * min(1.0, factor))
    scores = _cap_link_list_scores(scores, [block.path in prose for block in blocks])
    return _propagate_scores_to_headings(scores, blocks)


@dataclass(slots=True)
class _PathFeatures:
    n_blocks: int = 0
    n_chars: int = 0
    n_link_chars: int = 0
    n_marks: int = 0
    holders: set[Element] = field(default_factory=set)

    def add(self, block: TextBlock) -> None:
        self.n_blocks += 1
        self.n_chars += len(block.text)
        self.n_link_chars += block.n_link_chars
        self.n_marks += len(_PUNCTUATION.findall(block.text))
        self.holders.add(block.holder)

    def per_block(self) -> float:
        """Return a weighted geometric mean of non-link characters and punctuation per block."""
        weighted_mean = (self.n_chars - self.n_link_chars + 1) ** 0.75 * (
            self.n_marks + 1
        ) ** 0.25
        return weighted_mean / self.n_blocks

    def fused(self) -> float:
        """Return the per-block score blended with the equivalent per-container score.

        An article's paragraphs share one container, while comments and teasers each have their own.
        """
        return self.per_block() * (self.n_blocks / len(self.holders)) ** 0.75


def _is_link_list(path: TagPath, features: _PathFeatures) -> bool:
    in_prose = path.tag in HEADINGS or (path.tag == "p" and path.in_main)
    return not in_prose and features.n_link_chars > _MAX_LINK_SHARE * features.n_chars


def _is_headline(block: TextBlock) -> bool:
    return block.path.tag == "h1" and block.path.weight >= NAMED


def _score_regions(
    features: dict[TagPath, _PathFeatures],
    blocks: list[TextBlock],
    reply_regions: set[TagPath],
) -> dict[TagPath, float]:
    """Score each region by the weighted sum of its paths' fused scores."""
    scores = {block.path.region: 0.0 for block in blocks}
    for path, stats in features.items():
        scores[path.region] += (
            stats.fused() * path.weight * (_MAIN_WEIGHT if path.in_main else 1)
        )
    for region in scores:
        scores[region] *= _REPLY_WEIGHT if region in reply_regions else 1
        scores[region] -= _BOILERPLATE_PENALTY if region.weight <= NAMED else 0
    for region in _find_headline_regions(blocks, scores):
        scores[region] *= _HEADLINE_WEIGHT
    return scores


def _find_headline_regions(
    blocks: list[TextBlock], scores: dict[TagPath, float]
) -> set[TagPath]:
    """Find the first sufficiently high-scoring region after each headline.

    If that region is a child of the headline's container, its siblings are included too.
    """
    regions, headline = set(), None
    min_score = max(scores.values()) / (2 * _HEADLINE_WEIGHT)
    for block in blocks:
        region = block.path.region
        if _is_headline(block):
            headline = region
        elif headline and scores[region] >= min_score:
            if (
                region not in regions
                and region.outer_region is headline
                and headline.outer_region
            ):
                regions.update(
                    sibling for sibling in scores if sibling.outer_region is headline
                )
            regions.add(region)
            headline = None
    return regions


def _find_reply_regions(blocks: list[TextBlock]) -> set[TagPath]:
    """Find the regions after an article that start like reader comments, regardless of length.

    An article is a headline plus the container of the first sentence after it. Comments start with
    a heading such as "Comments" or, in a container next to the article's, with an author name.
    """
    start = next(
        (i for i, block in enumerate(blocks) if _is_headline(block)), len(blocks)
    )
    sentence_paths = (
        block.path
        for block in blocks[start + 1 :]
        if block.path.weight > NAMED and _SENTENCE_END.search(block.text[-8:])
    )
    if (body_path := next(sentence_paths, None)) is None:
        return set()
    end = max(i for i, block in enumerate(blocks) if block.path is body_path)
    for idx, block in enumerate(blocks[end + 1 :], end + 1):
        if block.path.tag in HEADINGS and _REPLIES_HEADING.fullmatch(block.text):
            preceding_regions = {b.path.region for b in blocks[:idx]}
            return {b.path.region for b in blocks[idx:]} - preceding_regions
    trailing = [
        block
        for block in blocks[end + 1 :]
        if block.path.region is not body_path.region
    ]
    if (
        len(trailing) < 2
        or trailing[0].path.starts_with(body_path.region)
        or not _is_comment_signature(*trailing[:2])
    ):
        return set()
    in_same_article = (
        body_path.article is not None and trailing[0].path.article is body_path.article
    )
    return set() if in_same_article else {block.path.region for block in trailing}


def _is_comment_signature(block: TextBlock, next_block: TextBlock) -> bool:
    """Check whether a block looks like a comment's author name rather than a byline or caption."""
    return (
        block.path.tag not in HEADINGS | {"figcaption"}
        and len(block.text) <= _MAX_SIGNATURE_CHARS
        and not block.text.lower().startswith("by ")
        and not _SENTENCE_END.search(block.text)
        and block.holder is next_block.holder
    )


def _belongs_to_best_region(
    best: TagPath, path: TagPath, idx: int, best_indices: list[int]
) -> bool:
    """Check whether block ``idx`` belongs to the best region, whose prose is at ``best_indices``."""
    is_embedded = best_indices[0] < idx < best_indices[-1] and path.starts_with(best)
    in_outer_region = (
        best_indices[0] - 1 <= idx < best_indices[-1]
        and path.region is best.outer_region
        and path.tag != "p"
    )
    in_same_article = best.article is not None and path.article is best.article
    return (
        is_embedded
        or in_outer_region
        or (in_same_article and (idx < best_indices[-1] or path.outer_region is best))
    )


def _compute_prose_similarity(
    features: dict[TagPath, _PathFeatures], reference_score: float
) -> dict[tuple, float]:
    """Rate from 0 to 1 how close the best path per (region, weight) is to the article's score."""
    similarity: dict[tuple, float] = defaultdict(float)
    for path, stats in features.items():
        key = (path.region, path.weight)
        similarity[key] = max(
            similarity[key],
            min(1.0, stats.per_block() / min(reference_score, _SENTENCE_SCORE)),
        )
    return similarity


def _cap_link_list_scores(scores: list[float], is_prose: list[bool]) -> list[float]:
    """Cap each link list's score at that of the nearest prose block on either side."""
    capped = list(scores)
    for indices in (range(len(scores)), range(len(scores) - 1, -1, -1)):
        last_prose_score = 0.0
        for idx in indices:
            last_prose_score = scores[idx] if is_prose[idx] else last_prose_score
            capped[idx] = min(capped[idx], last_prose_score)
    return capped


def _propagate_scores_to_headings(
    scores: list[float], blocks: list[TextBlock]
) -> list[float]:
    """Give a leading headline the content's score, and a trailing heading that of its section.

    This keeps a headline that has its own container, and drops a "Comments" heading along with the
    comments.
    """
    max_score = max(scores)
    content_indices = [idx for idx, score in enumerate(scores) if score == max_score]
    first = content_indices[0]
    last = content_indices[-1]
    if not any(blocks[idx].path.tag == "h1" for idx in content_indices):
        lookback = range(first - 1, max(-1, first - 4), -1)
        headlines = (
            i
            for i in lookback
            if _is_headline(blocks[i]) and not blocks[i].n_link_chars
        )
        scores[next(headlines, first)] = max_score
    if first < last < len(blocks) - 1 and blocks[last].path.tag in HEADINGS - {"h1"}:
        if blocks[last + 1].path.starts_with(blocks[last].path.parent):
            scores[last] = scores[last + 1]
    return scores
