"""Wrappers: union-free regular expressions over token streams (Crescenzi et al., VLDB 2001).

A wrapper consists of elements, text slots, optional terms and repeated groups, with no alternation.
A single page is itself a wrapper. Two wrappers are generalised by aligning them: differing text at
the same position becomes a slot, adjacent copies of a structure become a repeated group, and terms
present on only one side become optional. The result matches every page that either input matched.

A wrapper of any size can be stored as one ``Usage`` row per path. A term's path depends only on its
own page, so the rows for a host can be computed by aggregating the rows of its pages.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import xxhash

from chattermap.llm.html_tokens import TextBlock, StartTag, Token

ROOT, TEXT = "page", "#text"
MAX_TERMS = 2000
# As in browsers, elements nested deeper than this become siblings.
_MAX_DEPTH = 60
_MAX_GROUP_TERMS = 4
# Pages whose N longest text blocks match are treated as the same article, even if their ads differ.
_MIN_EVIDENCE_BLOCKS = 3


class Term(NamedTuple):
    """A wrapper tree node: an element with its children, a group of siblings, or a text slot.

    ``pages``, ``chars`` and ``link_chars`` are totals over the content the term has matched.
    ``text`` is the hash of a slot's text, and ``article`` is the content hash of the page it
    appeared on; each becomes None once two distinct values have been seen. ``blocks`` holds the
    indices of the term's text blocks in the current page.
    """

    label: str
    body: tuple[Term, ...] = ()
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    text: int | None = None
    article: int | None = None
    blocks: tuple[int, ...] = ()

    @property
    def is_group(self) -> bool:
        return self.label.startswith("(")

    @property
    def is_template_text(self) -> bool:
        """Whether the slot's text is constant across pages with different content."""
        return self.text is not None and self.article is None

    def __str__(self) -> str:
        """The regular expression, such as ``<ul>(<li>#text</li>)+</ul>``."""
        pattern = "".join(map(str, self.body))
        if self.label == TEXT:
            pattern = TEXT
        elif not self.is_group:
            pattern = f"<{self.label}>{pattern}</{self.label}>"
        quantifier = ("", "?", "+", "*")[self.optional + 2 * self.repeated]
        return f"({pattern}){quantifier}" if quantifier else pattern


class Usage(NamedTuple):
    """Usage statistics for the term at one path. Fields have the same meaning as in ``Term``."""

    repeated: bool
    pages: int
    chars: int
    link_chars: int
    text: int | None
    article: int | None

    @classmethod
    def of(cls, term: Term) -> Usage:
        return cls(
            term.repeated,
            term.pages,
            term.chars,
            term.link_chars,
            term.text,
            term.article,
        )

    def plus(self, other: Usage | Term) -> Usage:
        """Return these statistics merged with those of ``other``."""
        return Usage(
            self.repeated or other.repeated,
            self.pages + other.pages,
            self.chars + other.chars,
            self.link_chars + other.link_chars,
            self.text if self.text == other.text else None,
            self.article if self.article == other.article else None,
        )


def page_wrapper(tokens: Iterable[Token]) -> tuple[Term, list[str]]:
    """Return a page's wrapper, with repeats collapsed, and the text of each of its blocks."""
    token_list = list(tokens)
    texts = [token.text for token in token_list if isinstance(token, TextBlock)]
    article_hash = _hash("".join(heapq.nlargest(_MIN_EVIDENCE_BLOCKS, texts, key=len)))
    block_indices = iter(range(len(texts)))
    open_elements: list[tuple[str, list[Term]]] = [(ROOT, [])]
    for token in token_list:
        if isinstance(token, StartTag):
            open_elements.append((token.label, []))
        elif isinstance(token, TextBlock):
            slot = Term(
                TEXT,
                chars=len(token.text),
                link_chars=token.link_chars,
                text=_hash(token.text),
                article=article_hash,
                blocks=(next(block_indices),),
            )
            open_elements[-1][1].append(slot)
        else:
            label, body = open_elements.pop()
            if body:
                _, siblings = open_elements[min(len(open_elements) - 1, _MAX_DEPTH)]
                siblings.append(_make_parent_term(label, _collapse_repeats(body)))
    return _make_parent_term(ROOT, _collapse_repeats(open_elements[0][1])), texts


def generalise(one: Term, other: Term) -> Term:
    """Merge two terms with the same label into a term that matches anything either one matches."""
    same_page = one.blocks and other.blocks
    return Term(
        one.label,
        _align(one.body, other.body) if one.body or other.body else (),
        one.optional or other.optional,
        one.repeated or other.repeated,
        1 if same_page else one.pages + other.pages,
        one.chars + other.chars,
        one.link_chars + other.link_chars,
        one.text if one.text == other.text else None,
        one.article if one.article == other.article else None,
        one.blocks + other.blocks,
    )


def iter_usages(term: Term, path: int = 0) -> Iterator[tuple[int, Usage]]:
    """Yield the path hash and usage statistics of every element and slot in a wrapper."""
    yield path, Usage.of(term)
    for child, child_path in (
        _iter_children_with_paths(term.body, path) if term.body else ()
    ):
        yield from iter_usages(child, child_path)


def with_usages(term: Term, usage_by_path: Mapping[int, Usage], path: int = 0) -> Term:
    """Return a page's wrapper with groups flattened and each path's existing usage merged in."""
    children = _iter_children_with_paths(term.body, path) if term.body else ()
    body = tuple(
        [
            with_usages(child, usage_by_path, child_path)
            for child, child_path in children
        ]
    )
    usage = usage_by_path[path].plus(term) if path in usage_by_path else Usage.of(term)
    return Term(term.label, body, term.optional, *usage, term.blocks)


def detached(term: Term) -> Term:
    """Return a term without its block indices, so it can be generalised with other pages."""
    return Term(term.label, tuple(map(detached, term.body)), *term[2:-1])


def prune_wrapper(wrapper: Term, max_terms: int = MAX_TERMS) -> Term:
    """Drop the least frequent terms from a wrapper that has more than ``max_terms``.

    The result is for display only. Pruning loses the template text of rare layouts, so
    extraction uses unpruned wrappers.
    """
    counts = sorted((term.pages for term in _terms(wrapper)), reverse=True)

    def prune(term: Term) -> Term:
        return term._replace(
            body=tuple(prune(t) for t in term.body if t.pages > counts[max_terms])
        )

    return prune(wrapper) if len(counts) > max_terms else wrapper


def to_json(wrapper: Term) -> str:
    """Serialize a detached wrapper to JSON that ``from_json`` can read."""
    return json.dumps(wrapper, separators=(",", ":"))


def from_json(json_str: str) -> Term:
    """Deserialize a wrapper written by ``to_json``."""

    def parse_term(fields: list) -> Term:
        return Term(fields[0], tuple(map(parse_term, fields[1])), *fields[2:-1])

    return parse_term(json.loads(json_str))


def _iter_children_with_paths(
    body: Sequence[Term], parent_path: int
) -> Iterator[tuple[Term, int]]:
    """Yield each child of an element with its path hash.

    The first child with a given label is keyed by that label alone, so optional siblings do not
    change its path. Later ones are disambiguated by the preceding label, then by occurrence number.
    """
    segment_counts: dict[str, int] = {}
    previous_label = ""
    for term in _flatten_groups(body):
        segment = (
            f"{previous_label} {term.label}"
            if term.label in segment_counts
            else term.label
        )
        segment_counts[segment] = segment_counts.get(segment, 0) + 1
        yield term, _hash(f"{parent_path} {segment} {segment_counts[segment]}")
        previous_label = term.label


def _flatten_groups(terms: Sequence[Term]) -> Iterator[Term]:
    """Recursively replace groups with their child terms.

    Groups are excluded from paths because a page where the terms occur only once has no group.
    """
    for term in terms:
        yield from _flatten_groups(term.body) if term.is_group else (term,)


def _align(left: Sequence[Term], right: Sequence[Term]) -> tuple[Term, ...]:
    """Align two sibling sequences by label, marking unmatched terms as optional."""
    if _labels(left) == _labels(right):
        return tuple(map(generalise, left, right))
    left, right = _apply_model_groups(left, right), _apply_model_groups(right, left)
    aligned: list[Term] = []
    matcher = SequenceMatcher(None, _labels(left), _labels(right))
    for opcode, left_start, left_stop, right_start, right_stop in matcher.get_opcodes():
        left_span, right_span = (
            left[left_start:left_stop],
            right[right_start:right_stop],
        )
        if opcode == "equal":
            aligned += map(generalise, left_span, right_span)
        else:
            aligned += (
                term._replace(optional=True) for term in (*left_span, *right_span)
            )
    return tuple(aligned)


def _apply_model_groups(terms: Sequence[Term], model: Sequence[Term]) -> list[Term]:
    """Group each span of terms that matches one occurrence of a repeated group in ``model``."""
    group_labels = {term.label for term in model if term.is_group}
    grouped, i = [], 0
    while i < len(terms):
        spans = (
            terms[i : i + size]
            for size in range(2, _MAX_GROUP_TERMS + 1)
            if group_labels
        )
        span = next((s for s in spans if _group_label(s) in group_labels), None)
        grouped.append(
            _make_parent_term(_group_label(span), span) if span else terms[i]
        )
        i += len(span) if span else 1
    return grouped


def _collapse_repeats(terms: list[Term]) -> list[Term]:
    """Collapse consecutive repeats of a label sequence into one repeated term, shortest first."""
    for size in range(1, _MAX_GROUP_TERMS + 1):
        if len(terms) < 2 * size:
            break
        labels, collapsed, i = _labels(terms), [], 0
        while i < len(terms):
            end = i + size
            while labels[end : end + size] == labels[i : i + size]:
                end += size
            if end == i + size:
                collapsed.append(terms[i])
                i += 1
                continue
            repeats = [terms[start : start + size] for start in range(i, end, size)]
            units = [
                r[0] if size == 1 else _make_parent_term(_group_label(r), r)
                for r in repeats
            ]
            collapsed.append(_generalise_all(units)._replace(repeated=True))
            i = end
        terms = collapsed
    return terms


def _generalise_all(terms: Sequence[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return generalise(_generalise_all(terms[:mid]), _generalise_all(terms[mid:]))


def _make_parent_term(label: str, body: Sequence[Term]) -> Term:
    return Term(
        label,
        tuple(body),
        chars=sum([term.chars for term in body]),
        link_chars=sum([term.link_chars for term in body]),
        pages=max([term.pages for term in body], default=1),
        blocks=tuple([block for term in body for block in term.blocks]),
    )


def _terms(term: Term) -> Iterator[Term]:
    yield term
    for child in term.body:
        yield from _terms(child)


def _labels(terms: Sequence[Term]) -> list[str]:
    return [term.label for term in terms]


def _group_label(terms: Sequence[Term]) -> str:
    return f"({' '.join(_labels(terms))})"


def _hash(text: str) -> int:
    """Return a signed 64-bit hash that fits Spark's ``LongType``."""
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63
