"""Extract the main text of web pages using tag-path ratios.

An article's paragraphs share one root-to-leaf tag path, which has far more text and punctuation
per container than the paths of menus, teasers or comments. For each page:

1. aggregate the text length and punctuation count of every path, as ratios per container;
2. fuse the two ratios into one score;
3. smooth the scores over the tree, so that headings and lists inherit their paragraphs' score;
4. keep the blocks whose path scores at least a given fraction of the best score.

Boilerplate elements such as menus and forms are filtered out first. Inside an article, a keyword in
a class or id may simply name a topic, so there it only lowers the score and the ratios decide.

Based on Wu et al., "Web News Extraction via Path Ratios" (2013). Pages are processed independently,
so there is no shuffle and a page's result does not depend on other pages.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rowtide.llm.html_blocks import HEADING_TAGS, TextBlock, Element, parse_blocks

# Boilerplate is identified by tag, by ARIA role, or by a keyword in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies copyright disclaimer discussion foot footer gdpr login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply respond share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
# Classes that describe an element's state or topic, such as "has-sidebar", rather than its purpose.
_STATE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|tag)[-_]\S*|(?<![a-z])(?:has|no|with)[-_]\S*"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PUNCTUATION = ".,;:!?…。，、；：！？،؟।"

# Elements that divide a page into regions. Sections, lists and figures do not start a new region.
_REGION_TAGS = _BOILERPLATE_TAGS | frozenset("article body center div main".split())
_ARTICLE_TAGS = frozenset({"article", "main"})

_OUTSIDE_ARTICLE_WEIGHT = 0.05
_SUSPECTED_BOILERPLATE_WEIGHT = 0.8
_HEADLINE_WEIGHT = 3.0
_MAX_HEADLINE_DISTANCE = 5
_MAX_LINK_DENSITY = 0.6


def extract_main_text(
    pages: DataFrame, *, html_column: str = "html", threshold: float = 0.5
) -> DataFrame:
    """Add each page's `html_to_main_text` result as ``text``, replacing any column of that name.

    No rows are dropped. Null HTML and pages without an article produce an empty string.
    """

    @arrow_udf("string")
    def main_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (html_to_main_text(html.as_py() or "", threshold) for html in htmls),
            pa.string(),
        )

    return pages.withColumn("text", main_text_udf(html_column))


def html_to_main_text(html: str, threshold: float = 0.5) -> str:
    """Return the blocks whose path scores at least ``threshold`` times the best, one per line."""
    blocks, elements = parse_blocks(html)
    contexts = _build_element_contexts(blocks, elements)
    blocks = [block for block in blocks if not contexts[block.element].is_furniture]
    path_stats: dict[int, _TagPathStats] = defaultdict(_TagPathStats)
    for block in blocks:
        path_stats[contexts[block.element].path].add(block, contexts[block.element])
    fused_scores = {
        path: stats.fused()
        for path, stats in path_stats.items()
        if not stats.is_navigation
    }
    content_scores = {
        path: score
        for path, score in fused_scores.items()
        if not path_stats[path].is_doubted
    } or fused_scores
    smoothed_scores = _smooth_scores(content_scores, blocks, contexts)
    min_score = threshold * max(smoothed_scores.values(), default=0)
    if len(content_scores) < len(fused_scores):
        best_stats = path_stats[max(content_scores, key=content_scores.get)]
        smoothed_scores = _score_suspected_boilerplate(
            smoothed_scores, best_stats, path_stats, blocks, contexts
        )
    selected_paths = {
        path for path, score in smoothed_scores.items() if score >= min_score
    }
    return "\n".join(
        block.text for block in blocks if contexts[block.element].path in selected_paths
    )


@dataclass(frozen=True)
class _ElementContext:
    """An element's context in the DOM. ``container`` is the nearest element with multiple blocks.

    ``doubted`` is the nearest element inside an article whose class or id suggests boilerplate.
    """

    path: int
    container: Element
    region: Element
    article: Element | None = None
    doubted: Element | None = None
    is_furniture: bool = False
    weight: float = _OUTSIDE_ARTICLE_WEIGHT


@dataclass
class _TagPathStats:
    blocks: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    weight: float = 0.0
    is_doubted: bool = False
    containers: set[Element] = field(default_factory=set)

    def add(self, block: TextBlock, context: _ElementContext) -> None:
        self.is_doubted = context.doubted is not None
        self.blocks += 1
        self.chars += len(block.text)
        self.link_chars += 0 if block.element.tag == "h1" else block.link_chars
        self.marks += sum(map(block.text.count, _PUNCTUATION))
        self.weight = max(self.weight, context.weight)
        self.containers.add(context.container)

    @property
    def is_navigation(self) -> bool:
        return self.link_chars > _MAX_LINK_DENSITY * self.chars

    def fused(self) -> float:
        text_ratio = (self.chars - self.link_chars) / len(self.containers)
        punctuation_ratio = 1 + self.marks / len(self.containers)
        return self.weight * math.sqrt(text_ratio * punctuation_ratio)


def _build_element_contexts(
    blocks: list[TextBlock], elements: list[Element]
) -> dict[Element, _ElementContext]:
    """Assign an id to each tag path and derive each element's context from its ancestors."""
    body, *descendants = elements
    cum_chars = [0, *accumulate(len(block.text) - block.link_chars for block in blocks)]
    cum_link_chars = [0, *accumulate(block.link_chars for block in blocks)]
    cum_headlines = [0, *accumulate(block.element.tag == "h1" for block in blocks)]
    path_ids: dict[tuple, int] = {}
    contexts = {body: _ElementContext(0, body, body)}
    for element in descendants:
        parent_context = contexts[element.parent]
        text_length = cum_chars[element.end] - cum_chars[element.first]
        has_multiple_blocks = element.end - element.first > 1
        has_headline = (
            has_multiple_blocks
            and cum_headlines[element.end] > cum_headlines[element.first]
        )
        wraps_page = has_headline and 2 * text_length > cum_chars[-1]
        is_boilerplate = parent_context.is_furniture or (
            _is_boilerplate(element, parent_context) and not wraps_page
        )
        boilerplate_names = (
            _get_boilerplate_names(element)
            if parent_context.article and not wraps_page
            else ()
        )
        is_article = (
            element.tag in _ARTICLE_TAGS or element.attributes.get("role") == "main"
        )
        weight = parent_context.weight
        if is_article:
            weight /= _OUTSIDE_ARTICLE_WEIGHT
        if has_headline and element.tag != "header":
            weight *= _HEADLINE_WEIGHT
        if boilerplate_names:
            weight *= _SUSPECTED_BOILERPLATE_WEIGHT

        # Regions are distinguished by their first class; a paragraph's class is only styling. Even
        # without classes, an element with a headline or a link list gets its own path.
        is_region = (
            is_article
            or element.tag in _REGION_TAGS
            or (element.tag == "td" and has_multiple_blocks)
        )
        classes = (element.attributes.get("class") or "").split() if is_region else []
        is_link_list = (
            has_multiple_blocks
            and cum_link_chars[element.end] - cum_link_chars[element.first]
            > 2 * text_length
        )
        class_words = _WORD_PATTERN.findall("".join(classes[:1]))
        path_key = (
            parent_context.path,
            element.tag,
            has_headline,
            is_link_list,
            boilerplate_names,
            *class_words,
        )
        contexts[element] = _ElementContext(
            path=path_ids.setdefault(path_key, len(path_ids) + 1),
            container=(
                element
                if has_multiple_blocks or boilerplate_names
                else parent_context.container
            ),
            region=element if is_region else parent_context.region,
            article=element if is_article else parent_context.article,
            doubted=element if boilerplate_names else parent_context.doubted,
            is_furniture=is_boilerplate,
            weight=min(weight, 1e100),
        )
    return contexts


def _is_boilerplate(element: Element, parent_context: _ElementContext) -> bool:
    if parent_context.article and element.tag == "header":
        return False
    if (
        parent_context.article
        and element.tag == parent_context.article.tag == "article"
    ):
        return True  # A nested <article> is the standard markup for a user comment
    return (
        element.tag in _BOILERPLATE_TAGS
        or element.attributes.get("role") in _BOILERPLATE_ROLES
        or (not parent_context.article and bool(_get_boilerplate_names(element)))
    )


def _get_boilerplate_names(element: Element) -> tuple[str, ...]:
    """Return all words in the class and id if any suggests boilerplate, else an empty tuple."""
    class_and_id = " ".join(
        element.attributes.get(name) or "" for name in ("class", "id")
    )
    words = tuple(
        word.lower()
        for word in _WORD_PATTERN.findall(_STATE_CLASS_PATTERN.sub(" ", class_and_id))
    )
    return () if _BOILERPLATE_WORDS.isdisjoint(words) else words


def _smooth_scores(
    fused_scores: dict[int, float],
    blocks: list[TextBlock],
    contexts: dict[Element, _ElementContext],
) -> dict[int, float]:
    """Raise each path's score to the best in its region. A whole ``article`` is one region.

    A headline is often separated from its text, so it also inherits the score of the next few
    blocks. That score propagates to its region, unless the region is the body (the whole page).
    """
    scored_blocks = [(block, contexts[block.element]) for block in blocks]
    scored_blocks = [
        (block, context)
        for block, context in scored_blocks
        if context.path in fused_scores
    ]
    regions = [
        ctx.article if ctx.article and ctx.article.tag == "article" else ctx.region
        for _, ctx in scored_blocks
    ]
    region_scores: dict[Element, float] = defaultdict(float)
    for (_, context), region in zip(scored_blocks, regions):
        region_scores[region] = max(region_scores[region], fused_scores[context.path])

    smoothed_scores = dict(fused_scores)
    for position, (block, context) in enumerate(scored_blocks):
        if block.element.tag == "h1":
            nearby_score = max(
                region_scores[region]
                for region in regions[position : position + _MAX_HEADLINE_DISTANCE]
            )
            smoothed_scores[context.path] = max(
                smoothed_scores[context.path], nearby_score
            )
            if regions[position].parent:
                region_scores[regions[position]] = nearby_score
    for (_, context), region in zip(scored_blocks, regions):
        smoothed_scores[context.path] = max(
            smoothed_scores[context.path], region_scores[region]
        )
    return smoothed_scores


def _score_suspected_boilerplate(
    smoothed_scores: dict[int, float],
    best_stats: _TagPathStats,
    path_stats: dict[int, _TagPathStats],
    blocks: list[TextBlock],
    contexts: dict[Element, _ElementContext],
) -> dict[int, float]:
    """Add the suspected boilerplate paths, each with the best score in its suspected element.

    A section is shorter than its article, so it is also compared with ``best_stats`` on a per-block
    basis. This does not apply to a region without a heading, such as an ad container. A suspected
    heading inherits the score of the next block.
    """
    scored_blocks = [(i, contexts[block.element]) for i, block in enumerate(blocks)]
    scored_blocks = [
        (i, ctx)
        for i, ctx in scored_blocks
        if ctx.doubted and not path_stats[ctx.path].is_navigation
    ]
    element_scores: dict[Element, float] = defaultdict(float)
    for _, context in scored_blocks:
        element = context.doubted
        stats = path_stats[context.path]
        is_section = (
            element.tag not in _REGION_TAGS
            or blocks[element.first].element.tag in HEADING_TAGS
        )
        scale = (
            best_stats.blocks / len(best_stats.containers) / stats.blocks
            if is_section
            else 1
        )
        element_scores[element] = max(
            element_scores[element], stats.fused() * max(scale, 1)
        )

    scores = dict(smoothed_scores)
    for position, context in reversed(scored_blocks):
        score = element_scores[context.doubted]
        if context.doubted.tag in HEADING_TAGS and position + 1 < len(blocks):
            score = max(
                score, scores.get(contexts[blocks[position + 1].element].path, 0)
            )
        scores[context.path] = max(scores.get(context.path, 0), score)
    return scores
