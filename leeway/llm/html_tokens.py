"""Tokenise an HTML page into tags and text runs, labelled by their structural context."""

import re
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

# HTML tags grouped by their role in the page layout.
SKIPPED_TAGS = frozenset("script style title textarea noscript iframe template".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = frozenset(
    "p pre blockquote li dt dd th td caption figcaption summary address".split()
)
CONTAINER_TAGS = frozenset(
    "html body main article section div header footer nav aside form fieldset details dialog center".split()
)
BLOCK_TAGS = (
    HEADING_TAGS
    | PARAGRAPH_TAGS
    | CONTAINER_TAGS
    | frozenset("br hr ul ol dl menu table thead tbody tfoot tr figure".split())
)
BOILERPLATE_TAGS = frozenset(
    "nav menu header footer aside form button select dialog svg video audio object".split()
)

# Keywords in class names, ids and roles that indicate boilerplate or main content, respectively.
BOILERPLATE_NAMES = frozenset("""
    ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner
    nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar
    header masthead footer foot contentinfo copyright sidebar side aside complementary widget related recommended
    comment comments reply replies respond share sharing social newsletter subscribe signup login search
    cookie cookies consent gdpr notice alert popup modal dialog
    """.split())
ARTICLE_NAMES = frozenset("article post entry story".split())
# Keywords that describe an element's position or layout rather than its content.
LAYOUT_NAMES = frozenset("""
    area bar block body bottom box btn button buttons container content form icons inline inner item items js left link
    links list main module page panel posts right section site slot text top unit wrap wrapper
    """.split())
# Hint prefixes for a full boilerplate match (e.g. "ad-slot") and a partial match (e.g. "related-work").
NAMED, PARTLY_NAMED = "named ", "partly named "

# Maps an opening tag to the unclosed elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?""",
    re.S,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Label parts that describe an element's context or topic rather than its role, e.g. "with-sidebar", "tag-social".
_QUALIFIER = re.compile(r"(?<![a-zA-Z])(?:has|with|without|no)(?=[-_A-Z])\S*+")
_TOPIC = re.compile(r"(?<!\S)(?:tag|category)-\S*+")
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"[\W\d]*+(?:(?:reader )?comments?|replies|leave a reply|kommentare|commentaires|comentarios)[\W\d]*+",
    re.I,
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Token(NamedTuple):
    """A tag (with a ``kind`` such as ``<p>``) or a text run (whose ``kind`` describes the enclosing element).

    Text inside an article has a ``hint`` if an ancestor's class, id or role suggests boilerplate.
    """

    kind: str
    text: str = ""
    words: int = 0
    breaks: bool = False
    hint: str = ""


class Page(NamedTuple):
    """A parsed page: its tokens, the span marked up as the article (if any) and the most text-dense span."""

    tokens: list[Token]
    article: range | None
    core: range


@dataclass(slots=True, eq=False)
class _Element:
    """A parsed HTML element.

    ``block``, ``container`` and ``hinted`` point to the nearest ancestor-or-self of each kind.
    ``prose`` counts a container's non-link words, excluding those in nested containers.
    """

    name: str
    start: int
    stop: int = 0
    is_furniture: bool = False
    is_article: bool = False
    in_article: bool = False
    hint: str = ""
    merit: float = 0
    style: str = ""
    has_blocks: bool = False
    text_kind: str = "loose"
    parent: "_Element | None" = None
    block: "_Element | None" = None
    container: "_Element | None" = None
    hinted: "_Element | None" = None
    prose: int = 0


def parse_page(html: str, score_token: Callable[[Token], float]) -> Page:
    """Tokenise possibly malformed HTML in linear time, collapsing each boilerplate element to a ``<furniture>`` tag.

    Inside an article, a boilerplate class, id or role is only a hint: the element is treated as boilerplate if
    the sum of ``score_token`` over its text is negative.
    """
    parser = _PageParser(score_token)
    position = 0
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.text(html[position : markup.start()])
        position = markup.end()
        is_closing, name, attributes = markup.groups()
        if not name:
            continue
        name = name.lower()
        if is_closing:
            parser.close(name)
        elif name not in SKIPPED_TAGS:
            parser.open(name, attributes)
        elif not attributes.endswith("/"):
            end_tag = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, position)
            position = end_tag.start() if end_tag else len(html)
    parser.text(html[position:])
    return parser.page()


class _PageParser:
    def __init__(self, score_token: Callable[[Token], float]):
        self._root = _Element("", -1)
        self._merit = score_token
        self._root.block = self._root.container = self._root.hinted = self._root
        self._tokens, self._elements, self._stack, self._open = (
            [],
            [],
            [self._root],
            Counter(),
        )

    def text(self, raw: str) -> None:
        text = _decode_entities(raw)
        parent = self._stack[-1]
        word_count = len(text.split())
        self._tokens.append(
            Token(parent.text_kind, text, word_count, hint=parent.hinted.hint)
        )
        if parent.hinted.hint:
            parent.hinted.merit += self._merit(self._tokens[-1])
        if (
            parent.text_kind == "heading"
            and not parent.container.prose
            and _COMMENTS_HEADING.fullmatch(text)
        ):
            parent.container.is_furniture |= parent.container.start >= parent.start - 2
        if parent.text_kind != "link":
            parent.container.prose += word_count

    def open(self, name: str, attributes: str) -> None:
        if name == "a":
            self.close("a")
        elif name in BLOCK_TAGS and name != "br":
            while (
                unclosed := self._stack[-1].block.name
            ) == "p" or unclosed in _IMPLIED_END_TAGS.get(name, ()):
                self.close(unclosed)
        self._tokens.append(Token(_tag_kind(name), breaks=name in BLOCK_TAGS))
        parent = self._stack[-1]
        parent.container.has_blocks |= name in BLOCK_TAGS
        if name in VOID_TAGS or (
            attributes.endswith("/") and name not in BLOCK_TAGS and name != "a"
        ):
            return
        element = _Element(
            name, len(self._tokens) - 1, text_kind=parent.text_kind, parent=parent
        )
        element.in_article, element.hinted = parent.in_article, parent.hinted
        element.block = element if name in BLOCK_TAGS else parent.block
        element.container = (
            element if name in CONTAINER_TAGS or name == "td" else parent.container
        )
        if name == "a" or parent.text_kind == "link":
            element.text_kind = "link"
        elif name in HEADING_TAGS or name in PARAGRAPH_TAGS:
            element.text_kind = (
                "title"
                if name == "h1"
                else "heading" if name in HEADING_TAGS else "paragraph"
            )
        if attributes or name in CONTAINER_TAGS or name in BOILERPLATE_TAGS:
            self._classify(element, attributes)
        self._elements.append(element)
        self._stack.append(element)
        self._open[name] += 1

    def close(self, name: str) -> None:
        if self._open[name]:
            is_block = False
            while True:
                element = self._stack.pop()
                element.stop = len(self._tokens)
                self._open[element.name] -= 1
                is_block |= element.name in BLOCK_TAGS
                if element.name == name:
                    break
            self._tokens.append(Token(_tag_kind(name, "/"), breaks=is_block))
        elif name in BLOCK_TAGS:
            self._tokens.append(Token(_tag_kind(name, "/"), breaks=True))

    def _classify(self, element: _Element, attributes: str) -> None:
        name = element.name
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE.findall(attributes)
        }
        labels = " ".join(
            attrs.get(key, "")
            for key in ("class", "role") + ("id",) * (name not in HEADING_TAGS)
        )
        labels = _QUALIFIER.sub(
            "", _TOPIC.sub("", labels) if name == "article" else labels
        )
        keywords = set(map(str.lower, _NAME_PART.findall(labels)))
        if name in ("html", "body", "main") or self._open["pre"] or self._open["code"]:
            keywords = set()
        hints = (keywords & BOILERPLATE_NAMES) | ({name} & BOILERPLATE_TAGS)
        # An article's header contains its title, so keep it. A nested article is treated as a user comment.
        if self._open["article"] or self._open["main"] or keywords & ARTICLE_NAMES:
            hints.discard("header")
        is_hidden = "hidden" in attrs or bool(
            _HIDING_STYLE.search(attrs.get("style", ""))
        )
        element.is_article, element.style = "article" in (
            name,
            attrs.get("role"),
        ), attrs.get("class", "")
        element.in_article |= element.is_article
        if element.in_article and hints and name not in hints:
            # Descendants of a full boilerplate match are scored as part of that ancestor.
            if not element.hinted.hint.startswith(NAMED):
                element.hint, element.hinted = _boilerplate_hint(labels, hints), element
            hints = set()
        element.is_furniture = (
            bool(hints)
            or is_hidden
            or (name == "article" and self._open["article"] > 0)
        )

    def page(self) -> Page:
        tokens, spans = self._without_furniture()
        cum_words, cum_titles = _cumulative_counts(tokens)

        def count_words(span: range) -> int:
            return cum_words[span.stop] - cum_words[span.start]

        def score_density(element: _Element) -> int:
            return element.prose * (
                4
                if cum_titles[spans[element].stop] > cum_titles[spans[element].start]
                else 1
            )

        article = max(
            (span for element, span in spans.items() if element.is_article),
            key=count_words,
            default=range(0),
        )
        # Merge siblings with the same structure, as they are sections or paragraphs of the same text.
        # An element that contains the title is already the complete text.
        sibling_key = attrgetter("parent", "name", "style", "has_blocks")
        densest = max(spans, key=score_density)
        sibling_spans = [
            span
            for element, span in spans.items()
            if element.prose and sibling_key(element) == sibling_key(densest)
        ]
        is_complete = (
            not sibling_spans
            or densest.name == "td"
            or score_density(densest) > densest.prose
        )
        core = (
            spans[densest]
            if is_complete
            else range(sibling_spans[0].start, sibling_spans[-1].stop)
        )
        # Extend the core to include a preceding title if there is no other text in between.
        prev_text_idx = max(
            (idx for idx in range(core.start) if tokens[idx].words), default=core.start
        )
        core = (
            range(prev_text_idx, core.stop)
            if prev_text_idx < core.start and tokens[prev_text_idx].kind == "title"
            else core
        )
        is_teaser = (
            5 * count_words(article) <= cum_words[-1]
            and cum_titles[article.stop] == cum_titles[article.start]
        )
        return Page(tokens, None if is_teaser else article, core)

    def _without_furniture(self) -> tuple[list[Token], dict[_Element, range]]:
        """Return the tokens with boilerplate collapsed, and the span of each retained element within them."""
        for element in self._stack:
            element.stop = len(self._tokens)
        cum_words, cum_titles = _cumulative_counts(self._tokens)
        tokens, index_map, retained, cursor = [], [], [], 0
        for element in self._elements:
            start, stop = element.start, element.stop
            if start < cursor:
                continue
            # An element with the title and most of the text is a page wrapper or was never closed, so always keep it.
            is_wrapper = (
                cum_titles[stop] > cum_titles[start]
                and 2 * (cum_words[stop] - cum_words[start]) > cum_words[-1]
            )
            if is_wrapper or not (element.is_furniture or element.merit < 0):
                retained.append(element)
                continue
            has_end_tag = stop < len(self._tokens) and self._tokens[
                stop
            ].kind == _tag_kind(element.name, "/")
            index_map += range(len(tokens), len(tokens) + start - cursor)
            tokens += [
                *self._tokens[cursor:start],
                Token("<furniture>", breaks=element.name in BLOCK_TAGS),
            ]
            cursor = stop + has_end_tag
            index_map += [len(tokens)] * (cursor - start)
        index_map += range(len(tokens), len(tokens) + len(self._tokens) - cursor + 1)
        tokens += self._tokens[cursor:]
        spans = {
            element: range(index_map[element.start] + 1, index_map[element.stop])
            for element in retained
        }
        return tokens, {self._root: range(len(tokens))} | spans


def _boilerplate_hint(labels: str, keywords: set[str]) -> str:
    """Build a hint from a label that contains one of ``keywords``, preferring full matches over partial ones."""
    split_labels = (
        [part.lower() for part in _NAME_PART.findall(label)] for label in labels.split()
    )
    is_partial, parts = min(
        (bool(set(parts) - BOILERPLATE_NAMES - ARTICLE_NAMES - LAYOUT_NAMES), parts)
        for parts in split_labels
        if keywords.intersection(parts)
    )
    return (PARTLY_NAMED if is_partial else NAMED) + " ".join(parts)


def _cumulative_counts(tokens: list[Token]) -> tuple[list[int], list[int]]:
    """Return the cumulative counts of non-link words and title tags (``<h1>``, ``<main>``) before each token."""
    cum_words = accumulate(
        (token.words * (token.kind != "link") for token in tokens), initial=0
    )
    return list(cum_words), list(
        accumulate((token.kind in ("<h1>", "<main>") for token in tokens), initial=0)
    )


def _tag_kind(name: str, slash: str = "") -> str:
    return f"<{slash}{name if name in BLOCK_TAGS or name == 'a' else 'inline'}>"


def _decode_entities(raw: str) -> str:
    """Decode HTML entities, truncating overlong numeric references first.

    Python refuses to parse integers with thousands of digits, which are out of range as code points anyway.
    """
    return unescape(
        re.sub(r"&#0*+(\d{1,8})\d*+", r"&#\1", re.sub(r"&#0++(?!\d)", "&#0", raw))
        if "&#" in raw
        else raw
    )
