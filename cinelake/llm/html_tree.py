"""Parse a web page into a flat list of elements and flag boilerplate."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

# Tags grouped by their role in the HTML standard.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)
NON_TEXT_TAGS = set(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())

# Maps each element whose end tag may be missing to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"})

# Words in a class, id or role attribute that indicate boilerplate.
BOILERPLATE_WORDS = set(
    """ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sharing sidebar social
    sponsor sponsored subscribe widget""".split()
)
COMMENT_WORDS = set("comment commentlist comments disqus replies reply".split())
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Python's int() rejects strings with thousands of digits, so long character references are
# truncated. Eight digits are enough to exceed the maximum code point.
LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element:
    """An HTML element. `parent` is an index into the page's element list, where the body is 0."""

    def __init__(self, tag: str, parent: int, in_link: bool, in_article: bool):
        self.tag, self.parent = tag, parent
        self.in_link = in_link or tag == "a"
        self.in_article = in_article or tag in ("article", "main")
        # `is_excluded` flags hidden content and user comments; `is_furniture` flags likely boilerplate.
        self.is_excluded = tag in NON_TEXT_TAGS
        self.is_furniture = tag in BOILERPLATE_TAGS and not (
            tag == "header" and in_article
        )

    def read_attributes(self, attributes: dict[str, str | None]) -> None:
        if "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        ):
            self.is_excluded = True
        if self.tag in BLOCK_TAGS or self.tag == "ins":
            attribute_text = " ".join(
                attributes.get(name) or "" for name in ("class", "id", "role")
            )
            words = {word.lower() for word in NAME_WORD_PATTERN.findall(attribute_text)}
            words -= {"header"} if self.in_article else set()
            self.is_furniture |= not words.isdisjoint(BOILERPLATE_WORDS)
            self.is_excluded |= (
                not words.isdisjoint(COMMENT_WORDS) and "has" not in words
            )


class PageTree(HTMLParser):
    """A parsed page, with its `elements` and text `runs` in document order.

    Each run is a tuple of (element index, block ID, decoded text). The parser tolerates unmatched
    and missing end tags and supports arbitrary nesting depth.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("body", 0, in_link=False, in_article=False)]
        self.runs: list[tuple[int, int, str]] = []
        self._open = [0]
        self._open_blocks = [0]
        self._open_tags = Counter()
        self._block, self._after_break = 0, False
        self.feed(LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
        # Flush the remaining input as text, unless the page is truncated inside a tag or comment.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            self.close()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag in ("html", "head", "body"):
            return
        while tag in IMPLICITLY_CLOSED_BY.get(
            innermost := self.elements[self._open_blocks[-1]].tag, ()
        ):
            self.handle_endtag(innermost)
        if tag == "a":
            self.handle_endtag("a")
        if tag == "br":
            self.runs.append((self._open[-1], self._block, " "))
        self._block += tag in BLOCK_TAGS or (tag == "br" and self._after_break)
        self._after_break = tag == "br"
        if tag in VOID_TAGS:
            return
        parent = self.elements[self._open[-1]]
        element = Element(tag, self._open[-1], parent.in_link, parent.in_article)
        if attributes:
            element.read_attributes(dict(attributes))
        self._open.append(len(self.elements))
        self._open_blocks.append(
            len(self.elements) if tag in BLOCK_TAGS else self._open_blocks[-1]
        )
        self._open_tags[tag] += 1
        self.elements.append(element)

    def handle_endtag(self, tag: str) -> None:
        self._block += tag in BLOCK_TAGS
        while self._open_tags[tag]:
            closed_tag = self.elements[self._open.pop()].tag
            self._open_blocks.pop()
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        self._after_break &= data.isspace()
        self.runs.append((self._open[-1], self._block, data))

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse `<![...]>` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(start, report)
