"""Select the wrapper slots that contain a page's main content.

The wrapper holds statistics from all pages of a host: which slots have constant text, which are
mostly links, and their average text length. Element names only exclude obvious boilerplate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

from chattermap.llm.html_tokens import HEADINGS
from chattermap.llm.wrappers import ROOT, TEXT, Term

# Tags and class/id/role keywords that identify boilerplate around the article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright dialog footer header "
    "hidden masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sharing sidebar social sponsor sponsored subscribe widget".split()
)
_LANDMARK_TAGS = frozenset({"article", "main"})
_PROSE_TAGS = HEADINGS | {TEXT, "blockquote", "dl", "ol", "p", "pre", "ul"}
_MAX_LINK_DENSITY = 0.7
# Down-weight template text and repeated records when locating the article.
_TEMPLATE_WEIGHT, _RECORD_WEIGHT = 0.001, 0.25


class _ContentNode(NamedTuple):
    """A term populated by the page, with its weighted average text length and subtree tags."""

    term: Term
    tag: str
    inner: list[_ContentNode]
    weight: float
    tags: frozenset[str]


def article_blocks(wrapper: Term) -> list[int]:
    """Return the article's block indices in page order, given a wrapper aligned with the page."""
    root = _prune_boilerplate(wrapper, wrapper.chars / wrapper.pages, in_article=False)
    if root is None:
        return []
    slots = [
        slot for node in _find_content_region(root) for slot in _iter_slots(node, False)
    ]
    # If nothing in the region varies, the host's pages are duplicates and this is their article.
    has_variable_text = any(
        not in_heading and slot.text is None for slot, in_heading in slots
    )
    content_slots = (
        slot
        for slot, in_heading in slots
        if in_heading or not (has_variable_text and slot.is_template_text)
    )
    return sorted(block for slot in content_slots for block in slot.blocks)


def _prune_boilerplate(
    term: Term, avg_page_chars: float, in_article: bool
) -> _ContentNode | None:
    """Prune boilerplate, link lists and unpopulated terms. Return None if nothing remains."""
    if not term.blocks:
        return None
    avg_non_link_chars = (term.chars - term.link_chars) / term.pages
    if term.label == TEXT:
        weight = avg_non_link_chars * (_TEMPLATE_WEIGHT if term.is_template_text else 1)
        return _ContentNode(term, TEXT, [], weight, frozenset())

    tag, boilerplate_markers = _parse_label(term.label)
    is_link_dense = term.link_chars > _MAX_LINK_DENSITY * term.chars
    is_leaf_element = all(child.label == TEXT for child in term.body)
    if (
        is_link_dense
        and is_leaf_element
        and not (in_article and (tag == "p" or tag in HEADINGS))
    ):
        return None
    in_landmark = in_article or tag in _LANDMARK_TAGS
    children = [
        node
        for child in term.body
        if (node := _prune_boilerplate(child, avg_page_chars, in_landmark))
    ]
    tags = frozenset({tag}).union(*(node.tags for node in children))
    # A class like "has-sidebar" on an element wrapping the article does not make it boilerplate.
    is_content_candidate = tag == "article" or avg_non_link_chars > avg_page_chars / 2
    if boilerplate_markers and not (
        "main" in tags or (is_content_candidate and {"h1", "p"} <= tags)
    ):
        # Keep the headline from the article's own header.
        is_article_header = in_article and boilerplate_markers == {"header"}
        children = [
            node for node in children if is_article_header and node.tags & HEADINGS
        ]
    if not children:
        return None
    is_record_list = term.repeated and tag in ("div", "li", "tr")
    weight = sum(node.weight for node in children) * (
        _RECORD_WEIGHT if is_record_list else 1
    )
    return _ContentNode(term, tag, children, weight, tags)


def _find_content_region(node: _ContentNode) -> list[_ContentNode]:
    """Descend through top-ranked containers to an article or an element with its own prose."""
    children = list(_iter_children(node))
    containers = [child for child in children if child.tag not in _PROSE_TAGS]
    if node.tag == "article" or not containers:
        return [node]

    def rank_key(child: _ContentNode) -> tuple[bool, bool, float]:
        return (
            {"h1", "p"} <= child.tags,
            bool(child.tags & _LANDMARK_TAGS),
            child.weight,
        )

    best = max(containers, key=rank_key)
    prose_nodes = [child for child in children if child.tag in _PROSE_TAGS]
    if not best.tags & _LANDMARK_TAGS:
        has_title = node.tag != ROOT and any(child.tag == "h1" for child in prose_nodes)
        if has_title or sum(child.weight for child in prose_nodes) > best.weight / 2:
            return prose_nodes if node.tag == ROOT else [node]
    headlines = [
        child
        for child in children[: children.index(best)]
        if "h1" in child.tags - best.tags
        and all(
            in_heading and not slot.is_template_text
            for slot, in_heading in _iter_slots(child, False)
        )
    ]
    return headlines + _find_content_region(best)


def _iter_children(node: _ContentNode) -> Iterator[_ContentNode]:
    for child in node.inner:
        yield from _iter_children(child) if child.term.is_group else [child]


def _iter_slots(node: _ContentNode, in_heading: bool) -> Iterator[tuple[Term, bool]]:
    if node.tag == TEXT:
        yield node.term, in_heading
    for child in node.inner:
        yield from _iter_slots(child, in_heading or node.tag in HEADINGS)


@lru_cache(maxsize=4096)
def _parse_label(label: str) -> tuple[str, frozenset[str]]:
    """Return an element's tag and boilerplate markers. Both are empty for a group."""
    if label.startswith("("):
        return "", frozenset()
    tag, *words = label.split(".")
    return tag, _BOILERPLATE_WORDS.intersection(words) | _BOILERPLATE_TAGS.intersection(
        [tag]
    )
