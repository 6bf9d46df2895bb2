"""Wrapper induction: learn a union-free regular expression that matches all pages of a site.

A wrapper is initialised from one page and aligned with each further page (Crescenzi, Mecca and Merialdo,
"RoadRunner", 2001). Text that varies becomes a slot. On a tag mismatch, a match behind the cursor indicates a
repeated group, and a match ahead of it makes the skipped terms optional; an unknown tag becomes a new optional
group. Wrappers are merged with the same alignment, so subsets of a site can be learnt independently.

Labels are unique among sibling terms. Alignment therefore never backtracks, and the slots and their
statistics don't depend on page order.

Page-specific labels, such as ``div.post812``, would grow the wrapper without bound. They are merged into one
aliased term, which inherits all their slots and statistics. Authors' nesting of lists, quotations and boxes in
body text would cause the same growth, so rare markup is collapsed into a single wildcard slot.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import groupby

from xxhash import xxh3_64_intdigest

from plantlake.llm.markup import HEADINGS, PROSE_TAGS, TEXT, Node

# Sentinel that replaces a digest once two different values have been seen.
MIXED_DIGEST = -1
# Label of the text blocks matched by a wildcard slot.
FREE_TEXT = "#any"
ARTICLE_TAGS = ("article", "main")
# Number of distinct articles that must all start or end with a paragraph for it to count as boilerplate.
_MIN_DISTINCT_ARTICLES = 5
# Minimum number of one-off labels sharing an alias before they are merged, and the label count above which
# rare recurring labels are merged too.
_ENOUGH_LABELS, _CROWD_OF_LABELS = 5, 100
# In body text, markup found in fewer than one in this many articles is attributed to the author, not the template.
_RARE_MARKUP_RATIO = 100
_GENERATED_TOKEN_PATTERN = re.compile(r"[a-z]*+\d++[a-z][a-z\d]*+|\d++", re.IGNORECASE)


def _hash_blocks(*blocks: str) -> int:
    return xxh3_64_intdigest("\n".join(blocks).encode())


def _merge_digests(current: int | None, incoming: int | None) -> int | None:
    return (
        incoming
        if current in (None, incoming)
        else current if incoming is None else MIXED_DIGEST
    )


def _fingerprint_article(page: Node) -> int:
    """Hash the headings and the longest block outside page chrome, so duplicate articles share a fingerprint."""
    headings, longest_block, stack = [], "", [page]
    while stack:
        node = stack.pop()
        longest_block = max(longest_block, node.text, key=len)
        stack += [child for child in node.children if not child.is_chrome]
        if node.tag in HEADINGS:
            headings += [child.text for child in node.children]
    return _hash_blocks(*headings, longest_block)


def _opening_tags(node: Node, depth: int = 3) -> str:
    first_child = node.children[0] if node.children and depth else None
    return (
        f">{first_child.tag.upper()}{_opening_tags(first_child, depth - 1)}"
        if first_child and first_child.tag
        else ""
    )


def _build_label_aliases(siblings: Sequence[Node]) -> dict[str, list[str]]:
    """Build two aliases per label: one with generated tokens masked, and one of the bare tag and its opening tags.

    Aliases are numbered so that elements with different labels on the same page are never merged. Chrome and
    header markers are preserved.
    """
    aliases, alias_counts = {}, Counter()
    for node in siblings:
        if node.label not in aliases and node.label.rstrip("!") not in (node.tag, TEXT):
            role = ".header" * ("header" in node.label) + "!" * node.is_chrome
            suffixes = (
                _GENERATED_TOKEN_PATTERN.sub("*", node.label.removeprefix(node.tag)),
                f"*{role}{_opening_tags(node)}",
            )
            names = [node.tag + suffix for suffix in suffixes]
            alias_counts.update(names)
            aliases[node.label] = [f"{name} {alias_counts[name]}" for name in names]
    return aliases


def _extract_free_text_blocks(element: Node) -> list[Node]:
    """Extract the text blocks of an element that matches no term, skipping page chrome and link lists."""
    blocks = []
    excess_link_chars = {}
    stack = [element]
    for node in reversed(list(element.walk())):
        child_excess = sum(
            excess_link_chars[id(child)]
            for child in node.children
            if not child.is_chrome
        )
        excess_link_chars[id(node)] = (
            2 * node.link_chars - len(node.text) + child_excess
        )
    while stack:
        node = stack.pop()
        if node.text:
            blocks.append(Node(FREE_TEXT, text=node.text))
        elif not node.is_chrome and (
            excess_link_chars[id(node)] <= 0 or node.tag in PROSE_TAGS - {"ul", "ol"}
        ):
            stack += reversed(node.children)
    return blocks


@dataclass(eq=False, slots=True)
class Term:
    """A wrapper node: an element with the expression for its content, or a text slot. The root term is ``body``.

    Adjacent terms with the same non-zero ``loop`` form one repeated group. ``wording``, ``opening`` and ``closing``
    are digests of a slot's full text, first block and last block. ``stories`` holds article fingerprints for a few
    pages that contain the slot. ``amid_text`` counts occurrences followed by a paragraph. ``aliases`` are the labels
    that the term may be merged under. If ``is_free`` is set, arbitrary content may appear between its children.
    """

    label: str = "body"
    tag: str = "body"
    is_chrome: bool = False
    is_optional: bool = False
    is_free: bool = False
    loop: int = 0
    occurrences: int = 0
    repeats: int = 0
    amid_text: int = 0
    chars: int = 0
    link_chars: int = 0
    wording: int | None = None
    opening: int | None = None
    closing: int | None = None
    stories: list[int] = field(default_factory=list)
    aliases: list[str] = field(default_factory=list)
    children: list[Term] = field(default_factory=list)

    @property
    def is_constant(self) -> bool:
        """Whether this is fixed template text. Duplicates of a single article don't count as evidence."""
        return len(self.stories) > 1 and self.wording != MIXED_DIGEST

    @property
    def is_iterated(self) -> bool:
        """Whether at least 20% of this term's occurrences are repetitions within the same parent."""
        return 5 * self.repeats >= self.occurrences

    def always_frames(self, block: str) -> bool:
        """Return whether this repeated slot always starts, or always ends, with ``block`` in enough distinct articles."""
        return len(self.stories) == _MIN_DISTINCT_ARTICLES and _hash_blocks(block) in (
            self.opening,
            self.closing,
        )

    def walk(self) -> Iterator[Term]:
        """Yield this term and its descendants in pre-order."""
        stack = [self]
        while stack:
            yield (term := stack.pop())
            stack += reversed(term.children)

    def add_page(self, page: Node) -> None:
        """Generalise this wrapper in place so that it also matches ``page``."""
        blocks_by_slot = defaultdict(list)
        stack = [(self, page)]
        while stack:
            term, node = stack.pop()
            if node.label == TEXT:
                term.chars += len(node.text)
                term.link_chars += node.link_chars
                blocks_by_slot[term].append(node.text)
            else:
                stack += reversed(term._add_content(node.children))
            term.occurrences += 1
        fingerprint = _fingerprint_article(page)
        for slot, blocks in blocks_by_slot.items():
            slot._observe(
                _hash_blocks(*blocks),
                _hash_blocks(blocks[0]),
                _hash_blocks(blocks[-1]),
                [fingerprint],
            )

    def _observe(
        self,
        text_digest: int | None,
        first_digest: int | None,
        last_digest: int | None,
        fingerprints: list[int],
    ) -> None:
        self.wording = _merge_digests(self.wording, text_digest)
        self.opening, self.closing = _merge_digests(
            self.opening, first_digest
        ), _merge_digests(self.closing, last_digest)
        self.stories = sorted({*self.stories, *fingerprints})[:_MIN_DISTINCT_ARTICLES]

    def _add_content(self, nodes: list[Node]) -> list[tuple[Term, Node]]:
        matches = list(zip(self._align(nodes), nodes))
        seen_terms = set()
        aliases = None
        last_paragraph_index = next(
            (i for i in reversed(range(len(nodes))) if nodes[i].label in ("p", TEXT)), 0
        )
        for i, (term, node) in enumerate(matches):
            if not term.occurrences:
                aliases = _build_label_aliases(nodes) if aliases is None else aliases
                term.aliases = aliases.get(node.label, [])
            term.repeats += term in seen_terms
            term.amid_text += i < last_paragraph_index
            seen_terms.add(term)
        return matches

    def add_wrapper(self, other: Term) -> None:
        """Merge another wrapper into this one, so that it matches the pages of both."""
        stack = [(self, other)]
        while stack:
            target, source = stack.pop()
            unrolled = [
                term
                for loop_id, group in source._groups()
                for term in group * (2 if loop_id else 1)
            ]
            for source_child, target_child in reversed(
                dict(zip(unrolled, target._align(unrolled))).items()
            ):
                target_child.is_optional |= source_child.is_optional
                target_child.aliases = target_child.aliases or source_child.aliases
                stack.append((target_child, source_child))
            target.is_free |= source.is_free
            for attr in ("occurrences", "repeats", "amid_text", "chars", "link_chars"):
                setattr(target, attr, getattr(target, attr) + getattr(source, attr))
            target._observe(
                source.wording, source.opening, source.closing, source.stories
            )

    def fold(self) -> None:
        """Merge terms with page-specific labels, and replace rare author markup with wildcard slots."""
        for term in self.walk():
            for alias_level in range(2):
                if alias_by_child := dict(term._foldable(alias_level)):
                    for child, alias in alias_by_child.items():
                        child.label = alias
                    merged = Term()
                    merged.add_wrapper(term)
                    term.children = merged.children
        self._free_rare_markup()

    def _holds_running_text(self) -> bool:
        slots = (
            slot
            for child in self.children
            if child.tag in ("p", "h1")
            for slot in child.children
        )
        return self.tag == "article" or any(
            slot.wording == MIXED_DIGEST for slot in slots
        )

    def _free_rare_markup(self) -> None:
        """Prune rare markup. Terms containing constant text, a headline or an article are template structure and are kept."""
        protected_terms = set()
        for term in reversed(list(self.walk())):
            if (
                term.is_constant
                or term.tag in ("h1", *ARTICLE_TAGS)
                or not protected_terms.isdisjoint(term.children)
            ):
                protected_terms.add(term)
        stack = [(self, None)]
        while stack:
            term, rare_threshold = stack.pop()
            if term.tag in ARTICLE_TAGS or rare_threshold is None:
                rare_threshold = (
                    (term.occurrences - term.repeats) // _RARE_MARKUP_RATIO
                    if term._holds_running_text()
                    else None
                )
            retained = [
                child
                for child in term.children
                if child in protected_terms or child.occurrences > (rare_threshold or 0)
            ]
            term.children, term.is_free = retained, term.is_free or len(retained) < len(
                term.children
            )
            stack += [(child, rare_threshold) for child in retained]

    def _foldable(self, alias_level: int) -> Iterator[tuple[Term, str]]:
        labels = {child.label for child in self.children}
        terms_by_alias = defaultdict(list)
        for child in self.children:
            if child.aliases and child.label not in child.aliases[alias_level:]:
                terms_by_alias[child.aliases[alias_level]].append(child)
        for alias, terms in terms_by_alias.items():
            rare_threshold = (
                max(self.occurrences // _CROWD_OF_LABELS, 1)
                if len(terms) > _CROWD_OF_LABELS
                else 1
            )
            rare_terms = [
                term
                for term in terms
                if term.occurrences - term.repeats <= rare_threshold
            ]
            if alias in labels or len(rare_terms) >= _ENOUGH_LABELS:
                yield from ((term, alias) for term in rare_terms)

    def relabel(self, page: Node) -> None:
        """Normalise a page in place: replace merged labels with their aliases and flatten wildcard content to text blocks."""
        stack = [(self, page)]
        while stack:
            term, node = stack.pop()
            terms_by_label, new_children = {
                child.label: child for child in term.children
            }, []
            aliases = (
                {}
                if all(child.label in terms_by_label for child in node.children)
                else _build_label_aliases(node.children)
            )
            for child in node.children:
                if matching_labels := [
                    label
                    for label in (child.label, *aliases.get(child.label, ()))
                    if label in terms_by_label
                ]:
                    child.label = matching_labels[0]
                    stack.append((terms_by_label[child.label], child))
                new_children += (
                    _extract_free_text_blocks(child)
                    if term.is_free and not matching_labels
                    else [child]
                )
            node.children = new_children

    def _align(self, tokens: Iterable[Node | Term]) -> list[Term]:
        """Return the child term that matches each token, generalising the children to resolve mismatches."""
        labels = [child.label for child in self.children]
        matched_terms = []
        cursor = -1
        known_labels = set(labels)
        for token in tokens:
            if token.label not in known_labels:
                known_labels.add(token.label)
                labels.insert(cursor + 1, token.label)
                self._insert(cursor + 1, token)
            position = (
                cursor + 1
                if labels[cursor + 1 : cursor + 2] == [token.label]
                else labels.index(token.label)
            )
            if position <= cursor:
                self._repeat(position, cursor)
            else:
                _make_optional(self.children[cursor + 1 : position])
            matched_terms.append(self.children[position])
            cursor = position
        _make_optional(self.children[cursor + 1 :])
        return matched_terms

    def _insert(self, position: int, token: Node | Term) -> None:
        adjacent_loop_ids = [
            child.loop for child in self.children[max(position - 1, 0) : position + 1]
        ]
        loop_id = (
            adjacent_loop_ids[0]
            if len(adjacent_loop_ids) == 2
            and adjacent_loop_ids[0] == adjacent_loop_ids[1]
            else 0
        )
        is_optional = bool(self.occurrences or loop_id)
        self.children.insert(
            position,
            Term(token.label, token.tag, token.is_chrome, is_optional, loop=loop_id),
        )

    def _repeat(self, first: int, last: int) -> None:
        """Make children ``first`` through ``last`` one repeated group, merged with any groups that overlap it."""
        span = self.children[first : last + 1]
        loop_ids = {term.loop for term in span} - {0}
        group = [
            term for term in self.children if term.loop in loop_ids or term in span
        ]
        # Every previously valid iteration must still match, so only terms common to all of them stay required.
        _make_optional(
            term for term in group if term not in span or loop_ids - {term.loop}
        )
        loop_id = min(loop_ids, default=max(term.loop for term in self.children) + 1)
        for term in group:
            term.loop = loop_id

    def _groups(self) -> Iterator[tuple[int, list[Term]]]:
        return (
            (loop_id, list(group))
            for loop_id, group in groupby(self.children, lambda term: term.loop)
        )

    def __str__(self) -> str:
        """Render the expression, such as ``<ul>(<li>#text</li>)+</ul>(<p>#constant</p>)?``."""
        rendered = {}
        for term in reversed(list(self.walk())):
            groups = (
                (loop_id, "".join(map(rendered.pop, group)))
                for loop_id, group in term._groups()
            )
            content = (
                "".join(
                    f"({group})+" if loop_id else group for loop_id, group in groups
                )
                + FREE_TEXT * term.is_free
            )
            slot = "#constant" if term.is_constant else TEXT
            expression = (
                slot if term.label == TEXT else f"<{term.label}>{content}</{term.tag}>"
            )
            rendered[term] = f"({expression})?" if term.is_optional else expression
        return rendered[self]

    def pack(self) -> bytes:
        """Serialize to compressed JSON for storage in a column: all terms in pre-order, each with its child count."""
        rows = [
            [*(getattr(term, name) for name in Term.__slots__[:-1]), len(term.children)]
            for term in self.walk()
        ]
        return zlib.compress(json.dumps(rows).encode())

    @staticmethod
    def unpack(packed: bytes) -> Term:
        """Deserialize a wrapper produced by ``pack``."""
        stack = []
        for *values, num_children in reversed(json.loads(zlib.decompress(packed))):
            stack.append(
                Term(*values, children=[stack.pop() for _ in range(num_children)])
            )
        return stack[0]


def _make_optional(terms: Iterable[Term]) -> None:
    for term in terms:
        term.is_optional = True
