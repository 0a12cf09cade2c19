"""Parse a web page into text blocks, with shallow features that distinguish main content from boilerplate.

The features follow Kohlschütter et al., "Boilerplate detection using shallow text features" (2010): the word count and
link density of a block and its neighbours. Additional features come from the enclosing markup, including whether the
block is inside a boilerplate element (``in_furniture``) or the main content container (``in_core``).
"""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

FEATURES = (
    *(
        "words",
        "link_density",
        "previous_words",
        "previous_link_density",
        "next_words",
        "next_link_density",
    ),
    *("is_heading", "is_title", "is_paragraph", "in_furniture", "in_core"),
)

# HTML tags, grouped by their role in text extraction.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp "
    "small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPH_TAGS = frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_GROUPING_TAGS = frozenset(
    "dl figure hgroup ol section table tbody tfoot thead tr ul".split()
)
_NON_CONTAINER_TAGS = (_HEADING_TAGS | _PARAGRAPH_TAGS | _GROUPING_TAGS) - {"td"}
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps a start tag to the elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    tag: group for group in ({"li"}, {"dt", "dd"}, {"td", "th"}) for tag in group
} | {"tr": {"td", "th", "tr"}}
# Words in an element's class, id or role that usually indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising alert banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header "
    "legal login masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo "
    "recommended related replies reply respond responses search share sharing side sidebar signup social sponsor "
    "sponsored subscribe teaser toolbar topbar widget".split()
)
_DESCRIPTIVE_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Unterminated markup is consumed up to the end of the page, so malformed HTML is parsed in linear time.
# The standard library parser takes quadratic time on some malformed pages and raises errors on others.
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<code>script|style|textarea)(?=[\s/>]).*?(?:</(?P=code)[^>]*>?|\Z)
           | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Python rejects integer strings with thousands of digits; eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAIN_CONTENT_SHARE = 0.75
_TITLED_MAIN_CONTENT_SHARE = 0.4


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    hidden: bool = False
    furniture: bool = False
    in_article: bool = False
    in_core: bool = False
    words: int = 0


@lru_cache(maxsize=4096)
def _has_boilerplate_name(names: str, in_article: bool) -> bool:
    """Return whether the class, id or role names indicate boilerplate.

    Descriptive classes such as ``has-sidebar`` are ignored, as is ``header`` in an article, where it holds the title.
    """
    names = " ".join(
        name for name in names.split() if not name.startswith(_DESCRIPTIVE_PREFIXES)
    )
    matched_words = {
        word.lower() for word in _NAME_WORD_PATTERN.findall(names)
    } & _BOILERPLATE_WORDS
    return bool(matched_words - {"header"} if in_article else matched_words)


def _implies_end_tag(start_tag: str, open_tag: str) -> bool:
    if open_tag == "p":
        return start_tag not in _INLINE_TAGS and start_tag not in _SKIPPED_TAGS
    return open_tag in _IMPLIED_END_TAGS.get(start_tag, ())


class _BlockParser:
    """Collects each block's text, word count, link word count and element. Non-inline tags delimit blocks."""

    def __init__(self):
        self.blocks: list[tuple[str, int, int, _Element]] = []
        self.elements = [_Element("")]
        self._current = self.elements[0]
        self._open = Counter()
        self._text = []
        self._linked = []
        self._in_link = False

    def read(self, html: str) -> None:
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            self._add_text(html[position : markup.start()])
            position, tag, attributes = (
                markup.end(),
                (markup["tag"] or "").lower(),
                markup["attributes"],
            )
            if tag and not markup["closing"]:
                self._start(
                    tag,
                    {
                        name.lower(): value.strip("\"'")
                        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
                    },
                )
            if markup["closing"] or tag and tag != "a" and attributes.endswith("/"):
                self._end(tag)
        self._add_text(html[position:])
        self._end_block()

    def _start(self, tag: str, attrs: dict[str, str]) -> None:
        hidden = (
            tag in _SKIPPED_TAGS
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
        )
        if tag == "br":
            self._add_text(" ")
        elif tag in _INLINE_TAGS and not (hidden or self._current.hidden):
            self._in_link = "href" in attrs if tag == "a" else self._in_link
        else:
            if not (hidden or self._current.hidden):
                self._end_block()
            while _implies_end_tag(tag, self._current.tag):
                self._leave()
            if tag not in _VOID_TAGS:
                self._enter(tag, hidden, attrs)

    def _enter(self, tag: str, hidden: bool, attrs: dict[str, str]) -> None:
        parent = self._current
        is_article = tag in ("article", "main") or attrs.get("role") in (
            "article",
            "main",
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS and not (
            tag == "header" and parent.in_article
        )
        if attrs and tag not in ("html", "body", "main"):
            names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
            is_boilerplate = is_boilerplate or _has_boilerplate_name(
                names, parent.in_article
            )
        self._current = _Element(
            tag,
            parent,
            hidden or parent.hidden,
            is_boilerplate,
            is_article or parent.in_article,
        )
        self.elements.append(self._current)
        self._open[tag] += 1

    def _leave(self) -> str:
        tag, self._current = self._current.tag, self._current.parent
        self._open[tag] -= 1
        return tag

    def _end(self, tag: str) -> None:
        self._in_link = self._in_link and tag != "a"
        if self._open[tag]:
            element = self._current
            while element.tag != tag:
                element = element.parent
            if not element.hidden:
                self._end_block()
            while self._leave() != tag:
                pass

    def _add_text(self, data: str) -> None:
        if data and not self._current.hidden:
            data = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", data))
            self._text.append(data)
            if self._in_link:
                self._linked.append(data)

    def _end_block(self) -> None:
        if words := "".join(self._text).split():
            n_link_words = min(len(" ".join(self._linked).split()), len(words))
            self.blocks.append(
                (" ".join(words), len(words), n_link_words, self._current)
            )
        self._text, self._linked = [], []


def flatten(html: str) -> list[tuple[str, list[float]]]:
    """Return the whitespace-normalized text and ``FEATURES`` of each visible block, in page order."""
    parser = _BlockParser()
    parser.read(html)
    title = _mark_boilerplate(parser)
    _mark_main_content(parser, title)
    text_stats = [
        (0, 0),
        *(
            (n_words, n_link_words / n_words)
            for _, n_words, n_link_words, _ in parser.blocks
        ),
        (0, 0),
    ]
    blocks = []
    for (text, _, _, element), prev_stats, stats, next_stats in zip(
        parser.blocks, text_stats, text_stats[1:], text_stats[2:]
    ):
        tag_flags = (
            element.tag in _HEADING_TAGS,
            element is title,
            element.tag in _PARAGRAPH_TAGS,
        )
        blocks.append(
            (
                text,
                [
                    *stats,
                    *prev_stats,
                    *next_stats,
                    *tag_flags,
                    element.furniture,
                    element.in_core,
                ],
            )
        )
    return blocks


def _mark_boilerplate(parser: _BlockParser) -> _Element | None:
    """Propagate the boilerplate flag to descendants and return the non-boilerplate title heading, if any."""
    headings = [
        element
        for _, _, n_link_words, element in parser.blocks
        if element.tag == "h1" and (element.in_article or not n_link_words)
    ]
    headings.sort(key=lambda heading: not heading.in_article)
    # Clear false positives: some sites wrap the whole page in a form, or in an element named after its sidebar.
    ancestor = headings[0].parent if headings else None
    while ancestor:
        ancestor.furniture &= not (ancestor.tag == "form" or headings[0].in_article)
        ancestor = ancestor.parent
    for element in parser.elements[1:]:
        element.furniture |= element.parent.furniture
    return next((heading for heading in headings if not heading.furniture), None)


def _mark_main_content(parser: _BlockParser, title: _Element | None) -> None:
    """Set ``in_core`` on the main content container and its descendants.

    This is the innermost container with most of the body text, or with the title and a substantial share of that text.
    """
    root, *elements = parser.elements
    word_counts = [
        (n_words - n_link_words, node)
        for _, n_words, n_link_words, node in parser.blocks
        if n_words > n_link_words and not node.furniture
    ]
    for n_words, element in [
        (n_words, node) for n_words, node in word_counts if node.in_article
    ] or word_counts:
        element.words += n_words
    title_path = {title}
    for element in reversed(elements):
        element.parent.words += element.words
        if element in title_path:
            title_path.add(element.parent)

    main_container = root
    for element in elements:
        has_titled_content = (
            element in title_path
            and element.words - title.words > _TITLED_MAIN_CONTENT_SHARE * root.words
        )
        if (
            has_titled_content or element.words > _MAIN_CONTENT_SHARE * root.words
        ) and element.tag not in _NON_CONTAINER_TAGS:
            main_container = element
            if main_container.tag == "article":
                break
    main_container.in_core = True
    for element in elements:
        element.in_core |= element.parent.in_core
