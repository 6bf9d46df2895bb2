"""Parse HTML, including malformed HTML, into a well-nested tree of block-level elements and text blocks.

Inline tags are flattened into the surrounding text. Scripts, styles, comments and form controls are dropped.
Neither this module nor the wrappers use recursion, so there is no limit on nesting depth or the number of labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from enum import Enum, auto
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

TEXT = "#text"
SUBHEADINGS = frozenset("h2 h3 h4 h5 h6".split())
HEADINGS = SUBHEADINGS | {"h1"}
PROSE_TAGS = HEADINGS | set(
    "p ul ol li dl dt dd blockquote pre figure figcaption hgroup".split()
)
TABLE_PARTS = frozenset("caption thead tbody tfoot tr td th".split())
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_PLAIN_CONTAINERS = frozenset(
    "div section article main center address details summary fieldset table".split()
)
_BLOCK_TAGS = PROSE_TAGS | TABLE_PARTS | _BOILERPLATE_TAGS | _PLAIN_CONTAINERS
_SKIPPED_TAGS = frozenset("button select svg canvas audio video object".split())
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    **dict.fromkeys(("dt", "dd"), {"dt", "dd"}),
    **dict.fromkeys(("td", "th"), {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS | {"p"}, HEADINGS),
}
# Keywords in a class, id or role that suggest boilerplate rather than article content.
_ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement adsbygoogle sponsor sponsored promo".split()
)
_INLINE_BOILERPLATE_WORDS = _ADVERT_WORDS | set("share social cookie consent".split())
_COMMENT_WORDS = frozenset(
    "comment comments commentlist reply replies discussion".split()
)
_BOILERPLATE_WORDS = (_ADVERT_WORDS | _COMMENT_WORDS).union("""
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar search header masthead banner
    footer contentinfo copyright sidebar aside complementary widget related share social newsletter subscribe signup
    login cookie cookies consent gdpr notice alert popup modal dialog foot side trending recommended
    """.split())

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
           | (?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Modifier classes describe the page's features or topic, not the element's role.
_MODIFIER_CLASS = re.compile(
    r"\b(?:has|with|without|no|tag|category)[-_]\S*|\b[a-z]++[-_](?:enabled|disabled|free)\b"
)
# Numeric ids ("post-812") vary between pages. Grid widths ("col-md-8") are kept because they distinguish columns.
_NUMERIC_SUFFIX = re.compile(r"(?<!col|-xs|-sm|-md|-lg|-xl)[-_]\d+\b")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")


class BoilerplateHint(Enum):
    """How strongly an element's markup indicates that it is boilerplate."""

    NONE = auto()
    # Part of the name matches, as in "share-box". Can be a false positive, as in "side-effects".
    ONE_WORD = auto()
    # The whole name matches ("sidebar") or refers to comments. Can be a false positive, as in a paper's "discussion".
    NAME = auto()
    # The element has a boilerplate tag or an advert name, or is hidden.
    CERTAIN = auto()


@dataclass(slots=True)
class Node:
    """An HTML element, or a text block if labelled ``TEXT``. ``is_chrome`` flags boilerplate such as menus and adverts.

    ``label`` is the tag plus its class names, such as ``div.post``, and is the key used to align tokens.
    ``is_menu`` flags a text block with multiple links and no words outside them.
    """

    label: str
    tag: str = ""
    is_chrome: bool = False
    children: list[Node] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0
    is_menu: bool = False
    hint: BoilerplateHint = BoilerplateHint.NONE

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in document order."""
        stack = [self]
        while stack:
            yield (node := stack.pop())
            stack += reversed(node.children)


def _words(name: str) -> list[str]:
    # Skip auto-generated names such as "c3ad9f", which contain no real words.
    parts = [
        part
        for part in re.split(r"[\W_]+", _MODIFIER_CLASS.sub("", name))
        if not re.search(r"\d\D", part)
    ]
    return [word.lower() for part in parts for word in _NAME_WORD.findall(part)]


def is_boilerplate_heading(heading: str) -> bool:
    """Return whether a heading is a short boilerplate label such as "Related stories" or "3 comments"."""
    return heading.count(" ") < 4 and not _BOILERPLATE_WORDS.isdisjoint(_words(heading))


@lru_cache(4096)
def _classify_element(tag: str, attributes: str) -> tuple[str, BoilerplateHint]:
    """Return an element's label and boilerplate hint."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    class_words = _words(f"{attrs.get('class', '')} {attrs.get('role', '')}")
    id_words = _words(attrs.get("id", ""))
    if (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(attrs.get("style", ""))
    ):
        return f"{tag}.hidden", BoilerplateHint.CERTAIN
    if tag not in _BLOCK_TAGS:
        is_custom_boilerplate = "-" in tag and not _BOILERPLATE_WORDS.isdisjoint(
            _words(tag)
        )
        is_skipped = (
            tag in _SKIPPED_TAGS
            or is_custom_boilerplate
            or not _INLINE_BOILERPLATE_WORDS.isdisjoint(class_words)
        )
        return tag, BoilerplateHint.CERTAIN if is_skipped else BoilerplateHint.NONE
    names = _MODIFIER_CLASS.sub(
        "", attrs.get("class") or ("" if tag in PROSE_TAGS else attrs.get("id", ""))
    ).split()
    label = _NUMERIC_SUFFIX.sub("", ".".join([tag, *names]))
    # Avoid false positives: heading and section ids often repeat the title, and article classes often name the topic.
    name_words = {
        *class_words,
        *(
            id_words
            if tag == "div" or len(id_words) == 1 and tag not in HEADINGS
            else []
        ),
    }
    matches = name_words & (
        _COMMENT_WORDS if tag in ("article", "main") else _BOILERPLATE_WORDS
    )
    if tag in _BOILERPLATE_TAGS or matches & _ADVERT_WORDS:
        return label, BoilerplateHint.CERTAIN
    is_strong_match = matches == name_words or any(
        word.startswith("comment") for word in matches
    )
    return label, (
        BoilerplateHint.NONE
        if not matches
        else BoilerplateHint.NAME if is_strong_match else BoilerplateHint.ONE_WORD
    )


class _TreeBuilder:
    def __init__(self) -> None:
        self.root = Node("body", "body")
        # Stack of open elements: (tag name, node that receives the content, whether the text is skipped).
        self._open = [("body", self.root, False)]
        self._open_tags = Counter()
        self._pieces = []
        self._unlinked = []
        self._links = 0
        self._in_link, self._at_line_start = False, False

    def text(self, raw: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
            )
            if not self._in_link:
                self._unlinked.append(self._pieces[-1])
            self._at_line_start &= raw.isspace()

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            non_link_text = "".join(self._unlinked)
            link_chars = min(
                sum(map(len, self._pieces)) - len(non_link_text), len(text)
            )
            is_menu = self._links > 1 and not any(map(str.isalnum, non_link_text))
            self._open[-1][1].children.append(
                Node(TEXT, text=text, link_chars=link_chars, is_menu=is_menu)
            )
        self._pieces, self._unlinked, self._links = [], [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self._open[-1][0] == "p" or self._open[-1][
                0
            ] in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close()
            self._push(tag, self._new_element(tag, attributes), self._open[-1][2])
        elif tag == "hr" or tag == "br" and self._at_line_start:
            self.end_block()
        elif tag == "br":
            self.text(" ")
            self._at_line_start = True
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
            self._links += self._in_link
            self._skip_if_chrome(tag, attributes)
        elif tag in _SKIPPED_TAGS or tag in ("span", "ins", "small") or "-" in tag:
            self._skip_if_chrome(tag, attributes)

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        if self._open_tags[tag]:
            while self._close() != tag:
                pass

    def _skip_if_chrome(self, tag: str, attributes: str) -> None:
        if not attributes.endswith("/") and (
            self._open[-1][2]
            or _classify_element(tag, attributes)[1] is not BoilerplateHint.NONE
        ):
            self._push(tag, self._open[-1][1], True)

    def _new_element(self, tag: str, attributes: str) -> Node:
        label, hint = _classify_element(tag, attributes)
        parent = self._open[-1][1]
        parent.children.append(
            Node(label, tag, hint is not BoilerplateHint.NONE, hint=hint)
        )
        return parent.children[-1]

    def _push(self, tag: str, node: Node, is_skipped: bool) -> None:
        self._open.append((tag, node, is_skipped))
        self._open_tags[tag] += 1

    def _close(self) -> str:
        tag = self._open.pop()[0]
        self._open_tags[tag] -= 1
        return tag


def _has_paragraphs(node: Node) -> bool:
    return any(child.tag in PROSE_TAGS - HEADINGS for child in node.children)


def _is_section(node: Node) -> bool:
    return _has_paragraphs(node) and (
        node.tag == "section" or node.children[0].tag in SUBHEADINGS
    )


def _override_hints(siblings: list[Node]) -> None:
    """Unflag elements positioned and structured like body text, deferring to the wrapper's statistics."""
    content_nodes = (
        (index, node) for index, node in enumerate(siblings) if not node.is_chrome
    )
    prose_indices = [
        index
        for index, node in content_nodes
        if node.tag in PROSE_TAGS or _is_section(node)
    ]
    last_index_by_tag = {siblings[index].tag: index for index in prose_indices}
    for index, node in enumerate(siblings if prose_indices else ()):
        if node.hint is BoilerplateHint.ONE_WORD:
            is_within_prose = prose_indices[0] < index < prose_indices[-1] and (
                node.tag in PROSE_TAGS or _has_paragraphs(node)
            )
            node.is_chrome &= not (is_within_prose or _is_section(node))
        elif node.hint is BoilerplateHint.NAME:
            node.is_chrome &= not (
                _is_section(node) and index < last_index_by_tag.get(node.tag, 0)
            )
        if not node.is_chrome:
            node.label = node.label.removesuffix("!")


def _unwrap_subheading(node: Node) -> Node:
    """Return the subheading if it is the only child of a plain container, otherwise the node itself."""
    is_plain_container = node.tag in ("div", "header") and (
        not node.is_chrome or node.label == "header!"
    )
    return (
        node.children[0]
        if is_plain_container
        and len(node.children) == 1
        and node.children[0].tag in SUBHEADINGS
        else node
    )


def _finalize_tree(root: Node) -> None:
    """Finalize boilerplate flags and labels bottom-up, once each element's content is known."""
    nodes = list(root.walk())
    char_counts = {}
    ids_with_h1_or_main = set()
    page_chars = sum(len(node.text) for node in nodes)
    for node in filter(lambda node: node.tag, reversed(nodes)):
        char_counts[id(node)] = sum(
            len(child.text) or char_counts[id(child)] for child in node.children
        )
        if node.tag in ("h1", "main") or not ids_with_h1_or_main.isdisjoint(
            map(id, node.children)
        ):
            ids_with_h1_or_main.add(id(node))
            # A page-wide form or a layout class such as "sidebar-left" must not flag the article as boilerplate.
            node.is_chrome &= not (
                node.tag in ("div", "section", "form")
                and 2 * char_counts[id(node)] > page_chars
            )
        if len(node.children) > 1:
            node.children = list(map(_unwrap_subheading, node.children))
        if any(
            child.hint in (BoilerplateHint.ONE_WORD, BoilerplateHint.NAME)
            for child in node.children
        ):
            _override_hints(node.children)
        # Disambiguate containers without a class or id by the label of their first child.
        if node.label in ("div", "article", "td", "table", "tr") and node.children:
            first_label = node.children[0].label
            node.label += f":{xxh3_64_intdigest(first_label.encode()) if ':' in first_label else first_label}"
        node.label += "!" * node.is_chrome


def parse(html: str) -> Node:
    """Parse a page into its body node. Missing end tags are inferred; unmatched ones end a block, like a blank line."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            builder.text(html[position : match.start()])
        position = match.end()
        if match["end"]:
            builder.end(match["tag"].lower())
        elif match["tag"]:
            builder.start(match["tag"].lower(), match["attributes"])
    builder.text(html[position:])
    builder.end_block()
    _finalize_tree(builder.root)
    return builder.root
