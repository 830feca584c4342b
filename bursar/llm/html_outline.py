"""Parse HTML into layout nodes and text blocks, tolerating malformed markup."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# Void elements, raw text elements (not parsed as markup), and elements skipped because they never contain prose.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "script style title textarea iframe noscript noembed noframes".split()
)
_SKIPPED_TAGS = frozenset(
    "template svg canvas object audio video select datalist button".split()
)
# Block-level elements, by purpose: page layout, content grouping, and text content.
_LAYOUT_TAGS = frozenset(
    "div section article main nav aside header footer form dialog menu center td".split()
)
_GROUPING_TAGS = frozenset(
    "ul ol dl table blockquote figure details fieldset address hgroup".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "p pre li dt dd tr th caption figcaption summary legend".split()
)
_BLOCK_TAGS = _LAYOUT_TAGS | _GROUPING_TAGS | _PROSE_TAGS

# Maps a start tag to the open elements it implicitly closes and the scope elements that bound the search.
_CELLS = ("td", "th")
_TERMS = ("dt", "dd")
_LISTS = ("ul", "ol", "menu")
_IMPLIED_END_TAGS = {
    "li": (("li",), _LISTS),
    "tr": (("tr",), ("table",)),
    "a": (("a",), _CELLS),
    **dict.fromkeys(_TERMS, (_TERMS, ("dl",))),
    **dict.fromkeys(_CELLS, (_CELLS, ("table",))),
}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate rather than article content.
_NOISE_TAGS = frozenset("nav aside footer form dialog menu".split())
_NOISE_ROLES = frozenset(
    "navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar".split()
)
_NOISE_PATTERN = re.compile(
    r"\b(ad|adv|advert\w*|adsense|adsbygoogle|sponsor\w*|promo(tion)?|banner|nav|navbar|navigation|menu"
    r"|breadcrumb|crumb|pagination|pager|toolbar|topbar|masthead|footer|foot|sidebar|side|aside|widget"
    r"|related|recommended|teaser|comment|reply|replies|discussion|share|sharing|social|newsletter|subscribe"
    r"|signup|login|cookie|consent|gdpr|notice|popup|modal|copyright|disclaimer)s?\d?\b"
)
_HEADER_PATTERN = re.compile(r"\b(header|head|hdr)\b")
_ARTICLE_PATTERN = re.compile(r"\b(article|post|entry|story)\b")
# Classes such as "has-sidebar" or "tag-social" are modifiers and do not indicate the element's purpose.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?i)(?<!\S)(tag|category)[-_]\S+|(?<![a-z])(has|with|without|no)[-_]\S+"
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|id|role|hidden|style", re.IGNORECASE)

# Layout node kinds, inferred from the markup.
PLAIN, GROUPING, CELL, ARTICLE, MAIN, NOISE = range(6)


class LayoutNode(NamedTuple):
    """A layout element. Parents precede their children, and the root is its own parent.

    ``node`` is a hash of the host and the path from the root, which identifies the element's position in
    the site tree. ``style`` is a hash of its sequence of child labels, with consecutive duplicates removed.
    """

    parent: int
    node: int
    style: int
    kind: int


class TextBlock(NamedTuple):
    """Text directly inside the layout node at index ``branch``. ``heading`` is the heading level, or 0 if none."""

    branch: int
    text: str
    link_chars: int
    heading: int


def parse_outline(html: str, host: str) -> tuple[list[LayoutNode], list[TextBlock]]:
    """Return the page's layout nodes and its non-empty text blocks in document order, with entities decoded."""
    builder = _OutlineBuilder(host)
    pos = 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            builder.add_text(html[pos : markup.start()])
        pos = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        tag = tag and tag.lower()
        if is_end_tag:
            builder.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            end_match = re.compile(rf"(?i)</{tag}(?=[\s/>])").search(html, pos)
            if not _is_self_closing(attributes):
                pos = end_match.start() if end_match else len(html)
        elif tag:
            builder.start(tag, attributes)
    builder.add_text(html[pos:])
    return builder.finish()


def stable_hash(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash that is deterministic across machines."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


class _OpenElement(NamedTuple):
    """An element that has not been closed yet, with the state inherited by its text."""

    tag: str
    branch: int = 0
    heading: int = 0
    is_link: bool = False
    is_unread: bool = False
    in_article: bool = False


@dataclass
class _PartialLayoutNode:
    parent: int
    node: int
    kind: int
    children: list[str] = field(default_factory=list)
    unnamed: Counter = field(default_factory=Counter)


class _OutlineBuilder:
    def __init__(self, host: str) -> None:
        self._branches = [_PartialLayoutNode(0, stable_hash(host), PLAIN)]
        self._blocks: list[TextBlock] = []
        self._stack = [_OpenElement("")]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._descriptions: dict[tuple, tuple] = {}
        self._pending: list[str] = []
        self._link_chars = 0

    def add_text(self, text: str) -> None:
        current = self._stack[-1]
        if not current.is_unread:
            self._pending.append(_decode_entities(text))
            self._link_chars += len(self._pending[-1]) * current.is_link

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("br", "hr"):
            self.add_text(" ")
        if (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or (tag not in _BLOCK_TAGS and _is_self_closing(attributes))
        ):
            return
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])
        if tag in _BLOCK_TAGS:
            self._end_nearest(("p",), ("button", "template", "object", "svg"))
            self._flush()

        parent = self._stack[-1]
        relevant_attributes = (
            attributes
            if attributes and _RELEVANT_ATTRIBUTE_PATTERN.search(attributes)
            else ""
        )
        cache_key = tag, relevant_attributes, parent.in_article
        if cache_key not in self._descriptions:
            self._descriptions[cache_key] = _classify_element(*cache_key)
        label, kind, is_hidden, in_article = self._descriptions[cache_key]
        is_inline_noise = (
            kind == NOISE
            and tag not in _BLOCK_TAGS
            and not self._depth(("pre", "code"))
        )
        is_skipped = (
            parent.is_unread or is_hidden or is_inline_noise or tag in _SKIPPED_TAGS
        )
        branch = (
            self._enter(parent.branch, tag, label, kind)
            if tag in _BLOCK_TAGS and not is_skipped
            else parent.branch
        )
        heading = (
            int(tag[1])
            if tag in _HEADING_TAGS
            else 0 if tag in _BLOCK_TAGS else parent.heading
        )
        is_link = parent.is_link or (tag == "a" and "href" in attributes.lower())
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(tag, branch, heading, is_link, is_skipped, in_article)
        )

    def end(self, tag: str) -> None:
        if tag == "br":
            self.add_text(" ")
        if tag in _BLOCK_TAGS:
            self._flush()
        depth = self._depths[tag][-1]
        if not depth:
            return
        # A misnested formatting end tag, as in <b><p></b>, leaves the nested elements open.
        is_formatting = (
            tag not in _BLOCK_TAGS
            and self._stack[depth][1:] == self._stack[depth - 1][1:]
        )
        if not is_formatting or depth == len(self._stack) - 1:
            self._pop_to(depth)

    def finish(self) -> tuple[list[LayoutNode], list[TextBlock]]:
        self._flush()
        nodes = [
            LayoutNode(b.parent, b.node, stable_hash(",".join(b.children)), b.kind)
            for b in self._branches
        ]
        return nodes, self._blocks

    def _enter(self, parent_index: int, tag: str, label: str, kind: int) -> int:
        """Register a block element and return its layout node index. Plain prose reuses the parent node."""
        parent = self._branches[parent_index]
        if parent.children[-1:] != [label]:
            parent.children.append(label)
        if kind == GROUPING and (tag in _HEADING_TAGS or label in _PROSE_TAGS):
            return parent_index
        if label in ("div", "td"):
            parent.unnamed[label] += 1
            label += str(parent.unnamed[label])
        self._branches.append(
            _PartialLayoutNode(parent_index, stable_hash(label, parent.node), kind)
        )
        return len(self._branches) - 1

    def _depth(self, tags: tuple[str, ...]) -> int:
        """Return the stack index of the innermost open element matching any of the tags, or 0 if none."""
        return max([self._depths[tag][-1] for tag in tags])

    def _end_nearest(self, tags: tuple[str, ...], scope_tags: tuple[str, ...]) -> None:
        depth = self._depth(tags)
        if depth and depth > self._depth(scope_tags):
            self._pop_to(depth)

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._flush()
            self._depths[self._stack.pop().tag].pop()

    def _flush(self) -> None:
        if not self._pending:
            return
        current = self._stack[-1]
        # Unlike str.split, bytes.split only splits on ASCII whitespace, which matches HTML semantics.
        if text := b" ".join("".join(self._pending).encode().split()).decode():
            self._blocks.append(
                TextBlock(
                    current.branch,
                    text,
                    min(self._link_chars, len(text)),
                    current.heading,
                )
            )
        self._pending, self._link_chars = [], 0


def _is_self_closing(attributes: str) -> bool:
    """Return whether the tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes[-2:].lstrip("\"' ") == "/"


def _decode_entities(text: str) -> str:
    """Decode HTML entities. Decimal references are truncated to eight digits, already beyond the Unicode range."""
    return (
        unescape(re.sub("&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )


def _classify_element(
    tag: str, attributes: str, in_article: bool
) -> tuple[str, int, bool, bool]:
    """Return an element's site tree label, its kind, whether it is hidden, and whether it is in an article.

    Numeric suffixes, as in ``post-1234``, are stripped from the label because they vary between pages.
    """
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    role = values.get("role", "").lower()
    names = ""
    words = ""
    if "class" in values or "id" in values:
        # Ignore heading ids: they are often derived from the title and do not indicate the element's purpose.
        element_id = (
            ""
            if tag in _HEADING_TAGS
            else re.sub(r"[-_]\d+\b", "", values.get("id", ""))
        )
        classes = re.sub(r"[-_]\d{3,}\b", "", values.get("class", ""))
        names = _DESCRIPTIVE_CLASS_PATTERN.sub("", f"{classes} {element_id}")
        words = " ".join(
            re.findall("[A-Z]?[a-z0-9]+|[A-Z0-9]+(?![a-z])", names)
        ).lower()

    in_article = in_article or bool(_ARTICLE_PATTERN.search(words))
    is_header = tag == "header" or (
        tag not in _HEADING_TAGS and _HEADER_PATTERN.search(words)
    )
    if tag == "main" or role == "main":
        kind = MAIN
    elif (
        (is_header and not in_article)
        or tag in _NOISE_TAGS
        or role in _NOISE_ROLES
        or _NOISE_PATTERN.search(words)
    ):
        kind = NOISE
    elif "article" in (tag, role):
        kind = ARTICLE
    else:
        kind = CELL if tag == "td" else PLAIN if tag in _LAYOUT_TAGS else GROUPING
    is_hidden = "hidden" in values or "display:none" in values.get(
        "style", ""
    ).lower().replace(" ", "")
    return (
        " ".join([tag, *names.split()]),
        kind,
        is_hidden,
        in_article or kind in (ARTICLE, MAIN),
    )
