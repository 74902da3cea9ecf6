"""Parse an HTML page into a tree of layout containers and the text blocks directly inside each."""

import re
from dataclasses import dataclass, field
from html import unescape

# Layout elements. A text block with a class, id or role is also treated as a container.
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav ol section table "
    "td ul".split()
)
TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary th tr".split()
)
# Tags and class, id or role keywords that mark an element as boilerplate rather than main content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form menu nav noscript select svg template".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related "
    "share sidebar social sponsored".split()
)

# Matches a comment, a raw-text element, a tag (slash, name, attributes) or a declaration. Any of these may be
# truncated at the end of the input.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|iframe)(?=[\s>])(?:[^<>]*/>|.*?(?:</\1\s*>|\Z))
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        |[!?/][^>]*+>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PATTERN = re.compile("[a-z]+")
# Class or id names that describe the element's context rather than the element itself, such as "has-sidebar".
_QUALIFIED_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*"
)


@dataclass(slots=True)
class Container:
    """A layout element. `label` is the tag name followed by the words in its class, id and role."""

    tag: str
    label: str
    parent: int
    is_side: bool = False
    in_article: bool = False
    children: list[int] = field(default_factory=list)
    chars: int = 0
    linked_chars: int = 0


class PageTree:
    """A parsed page, with `containers` (root first) and (container index, text) `blocks`, both in document order.

    An end tag implicitly closes any open descendants. Unmatched end tags are ignored.
    """

    def __init__(self, html: str):
        self.containers = [Container("body", "", -1)]
        self.blocks: list[tuple[int, str]] = []
        self._open: list[tuple[str, int]] = [("", 0)]
        self._open_tags: dict[str, int] = {}
        self._pieces: list[str] = []
        self._in_link = False

        parts = _MARKUP_PATTERN.split(html)
        self._add_text(parts[0])
        for slash, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._close(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        self._pieces.append(_unescape_html(text) if "&" in text else text)
        if self._in_link:
            self.containers[self._open[-1][1]].linked_chars += len(text.strip())

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append((self._open[-1][1], text))
            self.containers[self._open[-1][1]].chars += len(text)
        self._pieces.clear()

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in TEXT_BLOCK_TAGS or tag in CONTAINER_TAGS or tag in BOILERPLATE_TAGS:
            self._end_block()
            current_tag = self._open[-1][0]
            if (
                current_tag == "p"
                or current_tag == tag
                and tag in ("li", "td", "th", "dd", "dt")
            ):
                self._close(current_tag)
            if not (tag == "svg" and attributes.endswith("/")):
                self._open.append((tag, self._container(tag, attributes)))
                self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def _close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_tags.get(tag):
            self._end_block()
            self._in_link, closed_tag = False, None
            while closed_tag != tag:
                closed_tag, _ = self._open.pop()
                self._open_tags[closed_tag] -= 1

    def _container(self, tag: str, attributes: str) -> int:
        """Create a container for an element and return its index. Plain text blocks reuse the parent container."""
        parent = self._open[-1][1]
        names, is_hidden = _parse_attributes(attributes) if attributes else ([], False)
        if tag in TEXT_BLOCK_TAGS and not names and not is_hidden:
            return parent
        in_article = tag == "article" or self.containers[parent].in_article
        is_page_header = "header" in (tag, *names[:1]) and not (
            in_article or self._open_tags.get("main")
        )
        has_boilerplate_name = tag not in (
            "article",
            "main",
        ) and not BOILERPLATE_NAMES.isdisjoint(names)
        is_boilerplate = (
            is_hidden
            or is_page_header
            or has_boilerplate_name
            or tag in BOILERPLATE_TAGS
        )
        self.containers[parent].children.append(len(self.containers))
        self.containers.append(
            Container(tag, " ".join([tag, *names]), parent, is_boilerplate, in_article)
        )
        return len(self.containers) - 1


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    values = dict(_ATTRIBUTE_PATTERN.findall(attributes.lower()))
    names = _NAME_PATTERN.findall(
        _QUALIFIED_NAME_PATTERN.sub(
            "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
        )
    )
    return names, "hidden" in values or "display:none" in values.get(
        "style", ""
    ).replace(" ", "")


def _unescape_html(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric character reference exceeded Python's digit limit for integer conversion.
        return unescape(re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text))
