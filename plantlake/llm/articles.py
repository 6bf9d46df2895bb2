"""Extract article text by classifying a wrapper's slots with statistics from all pages of the site.

Within the article, slots whose prose varies between pages are kept. Constant text and links are dropped, as are
repeated records that always follow the text, which catches reader comments regardless of language or class name.
"""

import re
from collections.abc import Container, Iterator
from functools import cache
from itertools import pairwise
from math import sqrt

from plantlake.llm.markup import (
    HEADINGS,
    PROSE_TAGS,
    SUBHEADINGS,
    TABLE_PARTS,
    TEXT,
    Node,
    is_boilerplate_heading,
)
from plantlake.llm.wrappers import ARTICLE_TAGS, FREE_TEXT, MIXED_DIGEST, Term

# Weights for selecting the body: the per-page credit, in characters, that ``article`` and ``main`` get even if empty,
# and the multipliers for prose inside them and for prose next to a headline.
_ARTICLE_CREDIT = 25
_ARTICLE_FACTOR = 4
_HEADLINE_FACTOR = 2
_COMMENTS_HEADING = re.compile(
    r"(readers?'? )?(comments|replies|responses):?", re.IGNORECASE
)
# One word and a number, as in "3 Kommentare" or "Avis (12)".
_COUNT_HEADING = re.compile(r"\d+ [^\W\d]+|[^\W\d]+ \(\d+\)")
_RECORD_TAGS = ("li", "div", "article")
# Constant text inside these tags, such as a table header or an image credit, doesn't mark their container as a widget.
_EMBEDDED_CONTENT_TAGS = ("table", "figure", "pre", "dl")

Block = tuple[Term, str]


def _is_prose(part: Term | Node) -> bool:
    return part.label in (TEXT, FREE_TEXT) or part.tag in PROSE_TAGS


def _is_header(term: Term) -> bool:
    return "header" in term.label.partition(":")[0] and ".hidden" not in term.label


class PageMismatchError(ValueError):
    """Raised when a page contains an element with no matching term in the wrapper."""


class ArticleExtractor:
    """Extracts the main text from pages that match a wrapper.

    The article body is the container with the most prose, excluding constant text, links and page chrome. The article
    is the ``article`` or ``main`` element enclosing that body, or otherwise the body plus its headline and lead.
    """

    def __init__(self, wrapper: Term) -> None:
        self._wrapper = wrapper
        terms = list(wrapper.walk())
        self._parent = {child: term for term in terms for child in term.children}
        self._parent |= {
            Term(FREE_TEXT, "", wording=MIXED_DIGEST): term
            for term in terms
            if term.is_free
        }
        self._child = {
            (term, child.label): child for child, term in self._parent.items()
        }
        self._chars: dict[Term, int] = {}
        self._prose: dict[Term, int] = {}
        self._with_fixed_field: set[Term] = set()
        for term in reversed(terms):
            self._measure(term)
        self._weight = dict(self._weigh())
        self._slots_within, self._ancestry = cache(self._slots_within), cache(
            self._ancestry
        )
        self._closing_records = cache(self._closing_records)

    def _measure(self, term: Term) -> None:
        children = [child for child in term.children if not child.is_chrome]
        own_prose = 0 if term.is_constant else term.chars - term.link_chars
        self._prose[term] = own_prose + sum(self._prose[child] for child in children)
        # Articles may follow a fixed outline, so a constant subheading doesn't count against its section.
        is_outline = term.tag in SUBHEADINGS and all(
            slot.is_constant and not slot.link_chars for slot in children
        )
        self._chars[term] = (
            0
            if is_outline
            else term.chars + sum(self._chars[child] for child in children)
        )
        has_title = any(
            child.tag in ("h2", "h3") and self._prose[child] == self._chars[child]
            for child in children
        )
        is_section = has_title and any(
            child.tag in PROSE_TAGS - HEADINGS and self._prose[child]
            for child in children
        )
        has_fixed_child = not (
            is_section
            or term.tag in _EMBEDDED_CONTENT_TAGS
            or self._with_fixed_field.isdisjoint(term.children)
        )
        if has_fixed_child or term.chars and not own_prose:
            self._with_fixed_field.add(term)

    def _weigh(self) -> Iterator[tuple[Term, float]]:
        """Yield each container with its prose per page, discounted for repeated records such as reader comments."""
        stack = [(self._wrapper, self._wrapper.occurrences, 1)]
        while stack:
            term, n_pages, boost = stack.pop()
            boost = _ARTICLE_FACTOR if term.tag in ARTICLE_TAGS else boost
            children = [child for child in term.children if not child.is_chrome]
            prose_terms = list(filter(_is_prose, children))
            credit = _ARTICLE_CREDIT * n_pages if term.tag in ARTICLE_TAGS else 0
            weight = (sum(map(self._running_prose, prose_terms)) + credit) / sqrt(
                n_pages * term.occurrences
            )
            yield term, weight * boost * (
                _HEADLINE_FACTOR
                if any(child.tag == "h1" for child in prose_terms)
                else 1
            )
            stack += [
                (child, min(n_pages, child.occurrences), boost)
                for child in children
                if not _is_prose(child)
            ]

    def _running_prose(self, term: Term) -> float:
        """Return the prose length, counting a list as one item so a long thread doesn't outweigh a short article."""
        n_items = sum(child.occurrences for child in term.children if child.tag == "li")
        return self._prose[term] * term.occurrences / max(n_items, term.occurrences)

    def _ancestry(self, term: Term) -> list[Term]:
        path = [term]
        while path[-1] in self._parent:
            path.append(self._parent[path[-1]])
        return path

    def _is_widget(self, term: Term, body: Term) -> bool:
        """Return whether a container is repeated or has little prose, and contains fixed labels or link-only text."""
        is_minor = (
            term.is_iterated or 2 * self._weight.get(term, 0) < self._weight[body]
        )
        return is_minor and term in self._with_fixed_field

    def _is_inserted(self, term: Term, body: Term) -> bool:
        """Return whether a term inside the article element is a link list, fixed notice, widget or nested article."""
        if (
            term.label in (PROSE_TAGS - {"ul", "ol"}) | {TEXT}
            or term.tag in TABLE_PARTS | HEADINGS
        ):
            return False
        is_unrelated = (
            term.tag == "article" or term.tag == "div" and self._is_widget(term, body)
        )
        return is_unrelated or 2 * self._prose[term] < self._chars[term]

    def _slots_within(self, article: Term, body: Term) -> set[Term]:
        """Return the terms that contain article text within an element enclosing the body."""
        ancestry = set(self._ancestry(body))
        slots = set()
        stack = [article]
        while stack:
            term = stack.pop()
            is_excluded = term not in ancestry and (
                term.is_chrome or self._is_inserted(term, body)
            )
            if not is_excluded or self._is_own_header(term, article):
                slots |= {term, self._child.get((term, FREE_TEXT), term)}
                stack += term.children
            elif _is_header(term):
                stack += [
                    descendant
                    for descendant in term.walk()
                    if descendant.tag == "h1" and descendant is not term
                ]
        return slots

    def _is_own_header(self, term: Term, article: Term) -> bool:
        """Return whether an element is the article's header rather than the site's, so its lead is article text."""
        headlines = (
            slot
            for child in term.children
            if child.tag == "h1"
            for slot in child.children
        )
        is_explicit = _is_header(term) and article.tag in ARTICLE_TAGS
        return (
            is_explicit
            or (_is_header(term) or not term.is_chrome)
            and any(s.wording == MIXED_DIGEST for s in headlines)
        )

    def _closing_records(self, term: Term) -> list[Term]:
        """Return the repeated records that make up a template subtree, if it consistently follows the text."""
        records, stack = [], [term]
        if (
            5 * term.amid_text >= term.occurrences
            or 3 * term.occurrences < self._parent[term].occurrences
        ):
            return []
        while stack:
            current = stack.pop()
            if current.tag in _RECORD_TAGS and current.is_iterated:
                records.append(current)
            elif current.chars and self._prose[current]:
                return []
            elif current.tag not in HEADINGS:
                stack += [child for child in current.children if not child.is_chrome]
        return records

    def _has_fields(self, record: Term) -> bool:
        """Return whether a record always has a short field, such as an author or a date, alongside its text."""
        stack, field_lengths = list(record.children), []
        while stack:
            term = stack.pop()
            if term.tag in ("h1", "h2", "h3"):
                return False
            field_lengths += (
                [term.chars / term.occurrences]
                if term.chars and term.occurrences >= record.occurrences
                else []
            )
            stack += (
                term.children
                if term.tag not in ("ul", "ol", *_EMBEDDED_CONTENT_TAGS)
                else []
            )
        return len(field_lengths) > 1 and 2 * min(field_lengths) < max(field_lengths)

    def _is_thread(self, term: Term, node: Node, previous_siblings: list[Node]) -> bool:
        """Return whether a trailing element is a comment thread rather than the article's own final list."""
        if not (records := self._closing_records(term)):
            return False
        slot, block = self._first_block(self._parent[term], node)
        if self._parent[slot].tag in ("h2", "h3") and not slot.is_constant:
            return bool(_COUNT_HEADING.fullmatch(block.text)) and records[
                0
            ] not in self._ancestry(slot)
        if any(map(self._has_fields, records)):
            return True
        has_unique_tag = (
            all(sibling.tag != node.tag for sibling in previous_siblings)
            and node.tag not in PROSE_TAGS
        )
        is_in_article = any(
            ancestor.tag == "article" for ancestor in self._ancestry(term)
        )
        may_be_empty = any(
            ancestor.is_optional
            for ancestor in self._ancestry(records[0])[: 1 - len(self._ancestry(term))]
        )
        return (
            records != [term] and has_unique_tag and (may_be_empty or not is_in_article)
        )

    def _threads(
        self, term: Term, node: Node, slots: set[Term], body: Term
    ) -> Iterator[Node]:
        parts = [
            child for child in node.children if self._child[term, child.label] in slots
        ]
        while len(parts) > 1:
            last_term = self._child[term, (part := parts.pop()).label]
            if last_term in self._ancestry(body) or not self._is_thread(
                last_term, part, parts
            ):
                return
            yield part
            slot, block = self._first_block(term, parts[-1])
            if parts[-1].tag in SUBHEADINGS and (
                slot.is_constant or _COUNT_HEADING.fullmatch(block.text)
            ):
                yield parts.pop()

    def _first_block(self, parent: Term, node: Node) -> tuple[Term, Node]:
        term = self._child[parent, node.label]
        while node.children:
            node = node.children[0]
            term = self._child[term, node.label]
        return term, node

    def _site_paragraphs(self, body: Term, node: Node) -> Iterator[Node]:
        """Yield link rows and fixed notices that share their markup and slot with the body's own paragraphs."""
        for child in node.children:
            if child.label in ("p", TEXT):
                slot, block = self._first_block(body, child)
                if block.is_menu or slot.always_frames(block.text):
                    yield child

    def _site_sections(
        self, term: Term, node: Node, slots: set[Term]
    ) -> Iterator[Node]:
        """Yield subheadings that only label dropped content, and the template's comments heading with its section."""
        heading_indices = [
            index for index, child in enumerate(node.children) if child.tag in HEADINGS
        ]
        for start, end in pairwise([*heading_indices, len(node.children)]):
            heading, *section = node.children[start:end]
            if heading.tag == "h1":
                continue
            slot, block = self._first_block(term, heading)
            if slot.is_constant and _COMMENTS_HEADING.fullmatch(block.text):
                yield from (heading, *section)
            elif slots.isdisjoint(self._child[term, child.label] for child in section):
                is_last = end == len(node.children)
                if (
                    slot.is_constant
                    and (section or is_last)
                    or section
                    and is_boilerplate_heading(block.text)
                ):
                    yield heading

    def _intruders(
        self, matches: list[tuple[Term, Node]], slots: set[Term], body: Term
    ) -> Iterator[Node]:
        """Yield the nodes that occupy article slots but are site boilerplate or comments."""
        enclosing_slots = slots.intersection(self._ancestry(body))
        for term, node in matches:
            if term in enclosing_slots:
                yield from self._threads(term, node, slots, body)
            if term is body:
                yield from self._site_paragraphs(body, node)
            if term in slots and not _is_prose(term):
                yield from self._site_sections(term, node, slots)

    def _is_title(self, slot: Term, body: Term) -> bool:
        """Return whether a slot is a heading of any level that varies by page, in an element enclosing the body."""
        _, heading, *ancestors = self._ancestry(slot)
        is_page_specific = (
            heading.tag in HEADINGS
            and not heading.is_chrome
            and slot.wording == MIXED_DIGEST
        )
        return is_page_specific and ancestors[0] in self._ancestry(body)

    def _is_headline(self, slot: Term) -> bool:
        """Return whether a slot is a headline. An ``h1`` in chrome counts as the site name unless it varies by page."""
        if self._parent[slot].tag != "h1" or not self._prose.get(slot):
            return False
        return slot.wording == MIXED_DIGEST or not any(
            term.is_chrome for term in self._ancestry(slot)
        )

    def _match(
        self, page: Node, skipped_ids: Container[int] = ()
    ) -> Iterator[tuple[Term, Node]]:
        stack = [(self._wrapper, page)]
        while stack:
            term, node = stack.pop()
            if term is None:
                raise PageMismatchError(node.label)
            if id(node) not in skipped_ids:
                yield term, node
                stack += [
                    (self._child.get((term, child.label)), child)
                    for child in reversed(node.children)
                ]

    def _body(self, matches: list[tuple[Term, Node]]) -> Term:
        """Return the page's highest-weighted container, preferring an ``article`` or ``main`` with a headline."""
        candidates = [
            term
            for term, node in matches
            if term in self._weight
            and (term.tag in ARTICLE_TAGS or any(map(_is_prose, node.children)))
        ]
        with_headline, preferred = set(), set()
        for term, _ in reversed(matches):
            if term.tag == "h1" or term in with_headline:
                with_headline.add(self._parent.get(term))
        for term, _ in matches:
            if (
                term in with_headline
                and term.tag in ARTICLE_TAGS
                or self._parent.get(term) in preferred
            ):
                preferred.add(term)
        return max(
            candidates,
            key=lambda term: (term in preferred, self._weight[term]),
            default=self._wrapper,
        )

    def read(self, page: Node) -> list[str]:
        """Return the article's text blocks in page order. May relabel ``page`` in place to fit folded or free terms."""
        try:
            matches = list(self._match(page))
        except PageMismatchError:
            self._wrapper.relabel(page)
            matches = list(self._match(page))
        body = self._body(matches)
        ancestry = self._ancestry(body)
        # A repeated body is only one section of the article, so fall back to its parent.
        fallback = ancestry[1] if body.is_iterated else body
        article = next(
            (term for term in ancestry if term.tag in ARTICLE_TAGS), fallback
        )
        slots = self._slots_within(article, body)
        if boilerplate_ids := set(map(id, self._intruders(matches, slots, body))):
            matches = self._match(page, boilerplate_ids)
        blocks = [(slot, node.text) for slot, node in matches if node.text]
        article_blocks = [(slot, text) for slot, text in blocks if slot in slots]
        headline_indices = [
            index
            for index, (slot, _) in enumerate(article_blocks)
            if self._parent[slot].tag == "h1"
        ]
        if article_blocks and not headline_indices:
            article_blocks[:0] = self._opening(
                blocks[: blocks.index(article_blocks[0])], body
            )
        elif (
            headline_indices
            and article.tag not in ARTICLE_TAGS
            and any(term.is_iterated for term in ancestry)
        ):
            # In a grid layout with identical rows, the rows above the headline are site boilerplate.
            article_blocks = article_blocks[headline_indices[0] :]
        return [text for _, text in article_blocks]

    def _opening(self, preceding_blocks: list[Block], body: Term) -> list[Block]:
        """Return the last headline before the body, plus the lead if one element contains headline, lead and body."""
        headline_indices = [
            index
            for index, (slot, _) in enumerate(preceding_blocks)
            if self._is_headline(slot)
        ]
        if not headline_indices:
            return [
                block
                for block in preceding_blocks[-1:]
                if self._is_title(block[0], body)
            ]
        headline, *lead_candidates = preceding_blocks[headline_indices[-1] :]
        container = next(
            term for term in self._ancestry(headline[0])[2:] if not _is_header(term)
        )
        lead_slots = (
            self._slots_within(container, body)
            if container in self._ancestry(body)[:-1]
            else ()
        )
        return [
            headline,
            *(block for block in lead_candidates if block[0] in lead_slots),
        ]
