"""Tokenize possibly malformed HTML into a balanced stream of block-level tags and text blocks.

Inline markup is flattened into the enclosing block. Scripts, styles, comments, form controls and
other content that is not rendered as text are skipped.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache, lru_cache
from typing import NamedTuple

# HTML tags grouped by their role in text extraction: blocks, line breaks and non-prose content.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADINGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup legend li main menu nav ol p pre section "
    "summary table td th tr ul".split()
)
_BREAK_TAGS = frozenset("br hr".split())
_RAW_TEXT_TAGS = frozenset("script style textarea title".split())
_NON_PROSE_TAGS = frozenset(
    "audio button canvas iframe label noscript object select svg template video".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "p": HEADINGS,
    **dict.fromkeys(HEADINGS, HEADINGS),
}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class StartTag(NamedTuple):
    """A block element's start, labeled with its dot-separated tag and class, id and role words."""

    label: str


class EndTag(NamedTuple):
    """The end of the innermost open element."""


class TextBlock(NamedTuple):
    """Decoded text between two block boundaries, with the number of characters inside links."""

    text: str
    link_chars: int


Token = StartTag | EndTag | TextBlock


def tokenize(page: str) -> Iterator[Token]:
    """Yield a page's tokens in order, inserting missing end tags and ignoring unmatched ones."""
    stack: list[str] = []
    depth_by_tag: Counter[str] = Counter()
    for event in _iter_blocks_and_tags(page):
        if isinstance(event, TextBlock):
            yield event
            continue
        is_end_tag, tag, attributes = event
        if is_end_tag:
            depth = depth_by_tag[tag]
            while depth and depth_by_tag[tag] == depth:
                depth_by_tag[stack.pop()] -= 1
                yield EndTag()
            continue
        while stack and (
            stack[-1] == "p" or stack[-1] in _IMPLIED_END_TAGS.get(tag, ())
        ):
            depth_by_tag[stack.pop()] -= 1
            yield EndTag()
        stack.append(tag)
        depth_by_tag[tag] += 1
        yield StartTag(_build_label(tag, attributes))
    yield from [EndTag()] * len(stack)


def _iter_blocks_and_tags(page: str) -> Iterator[TextBlock | tuple[bool, str, str]]:
    """Yield text blocks, and block-level tags as ``(is_end_tag, tag, attributes)`` tuples."""
    parts: list[str] = []
    link_chars, in_link = 0, False
    for text, is_end_tag, tag, attributes in _scan(page):
        if text:
            parts.append(html.unescape(text))
            link_chars += len(parts[-1].strip()) if in_link else 0
        if tag == "a":
            in_link = not is_end_tag and "href" in attributes.lower()
        elif tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            if parts and (block := " ".join("".join(parts).split())):
                yield TextBlock(block, min(link_chars, len(block)))
            parts = []
            link_chars = 0
            in_link = in_link and not is_end_tag
            if tag in _BLOCK_TAGS:
                yield is_end_tag, tag, attributes


def _scan(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each markup token with its preceding text, then a ``br`` to flush the trailing text."""
    position, unclosed_tags = 0, set()
    while markup := _MARKUP.search(page, position):
        slash, name, attributes = markup.groups("")
        tag = name.lower()
        yield page[position : markup.start()], bool(slash), tag, attributes
        position = markup.end()
        skip_content = tag in _RAW_TEXT_TAGS or tag in _NON_PROSE_TAGS
        if (
            skip_content
            and not slash
            and not attributes.endswith("/")
            and tag not in unclosed_tags
        ):
            if end_match := _end_tag_pattern(tag).search(page, position):
                position = end_match.end()
            elif tag in _RAW_TEXT_TAGS:
                position = len(page)
            else:
                unclosed_tags.add(tag)
    yield page[position:], False, "br", ""


@cache
def _end_tag_pattern(tag: str) -> re.Pattern:
    return re.compile(rf"</{tag}\s*>", re.IGNORECASE)


@lru_cache(maxsize=4096)
def _build_label(tag: str, attributes: str) -> str:
    """Build an element's label, dropping attribute digits so ``post-17`` and ``post-18`` match."""
    words = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words.update(part.lower() for part in _NAME_PART.findall(value))
        elif name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
            words.add("hidden")
    return ".".join([tag, *sorted(words)])
