"""A lenient HTML parser that splits a page into text blocks and records their position in the element tree."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Elements whose content is never shown as text and contains no markup.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe xmp noembed noframes".split()
)
# Elements without content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that end the previous block and start a new one.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
# Elements whose text belongs to a UI control or graphic rather than prose.
IGNORED_TAGS = frozenset("button canvas datalist object select svg template".split())
# Tags, roles and class or id keywords that suggest boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply search share sidebar social sponsor sponsored subscribe
    widget""".split()
)
# Words that mark a class as a modifier rather than the element's name, as in `has-sidebar` or `tag-social`.
MODIFIER_WORDS = frozenset("category has no tag with without".split())
# Tags and class or id keywords that suggest main content.
MAIN_CONTENT_TAGS = frozenset("article main".split())
MAIN_CONTENT_WORDS = frozenset(
    "article articlebody content entry main post story".split()
)
# Maps a start tag to the open elements that it implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"""|[!?/][^>]*+(?:>|\Z)|\Z)""",
    re.DOTALL,
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_BOILERPLATE_STEM = re.compile(
    "|".join(word for word in sorted(BOILERPLATE_WORDS) if len(word) > 5)
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{1,8})\d*+")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, numbered in document order. `unseen` and `link` are inherited; the other flags are not.

    `frame_name` is set if one of its names ends in a boilerplate keyword, as in `user-comments`. `frame_part` is
    set if a name only contains such a keyword, as in `social-history` or `commentlist`.
    """

    tag: str
    number: int = 0
    parent: "Element | None" = None
    box: "Element | None" = None
    unseen: bool = False
    link: bool = False
    frame_tag: bool = False
    frame_name: bool = False
    frame_part: bool = False
    form: bool = False
    main_tag: bool = False
    main_name: bool = False


@dataclass(slots=True)
class Block:
    """Text between block boundaries. `element` is the innermost enclosing block element."""

    text: str
    link_share: float
    element: Element


def parse_page(page: str) -> tuple[list[Block], list[Element]]:
    """Return the page's visible text blocks in document order and all its elements, indexed by number.

    Character references are decoded and whitespace is collapsed. Unclosed elements end with their parent,
    unmatched end tags are ignored, and a truncated tag, comment or script is dropped. Runtime is linear in
    the page length, regardless of nesting depth.
    """
    parser, position = _PageParser(), 0
    while match := _MARKUP.search(page, position):
        parser.text(page[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            parser.end(tag)
        elif tag in RAW_TEXT_TAGS:
            end_match = _RAW_TEXT_END[tag].search(page, position)
            position = end_match.start() if end_match else len(page)
        else:
            parser.start(tag, attributes)
    parser.text(page[position:])
    parser.flush()
    return parser.blocks, parser.elements


class _PageParser:
    def __init__(self) -> None:
        self.current = Element("")
        self.current.box = self.current
        self.elements = [self.current]
        self.open: Counter[str] = Counter()
        self.blocks: list[Block] = []
        self.pieces: list[str] = []
        self.linked = 0

    def text(self, raw: str) -> None:
        if raw and not self.current.unseen:
            decoded = (
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self.pieces.append(decoded)
            self.linked += self.current.link and len(decoded.strip())

    def flush(self) -> None:
        if self.pieces:
            if text := " ".join("".join(self.pieces).split()):
                self.blocks.append(
                    Block(text, min(1.0, self.linked / len(text)), self.current.box)
                )
            self.pieces, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.flush()
            if self.current.box.tag == "p":
                self.end("p")
            if self.current.box.tag in IMPLIED_END_TAGS.get(tag, ()):
                self.end(self.current.box.tag)
        elif tag == "br":
            self.text(" ")
        elif tag == "a":
            self.end("a")
        if tag not in VOID_TAGS and not (
            tag not in BLOCK_TAGS and attributes.endswith("/") and tag != "a"
        ):
            self.current = _create_child_element(
                self.current, len(self.elements), tag, attributes
            )
            self.elements.append(self.current)
            self.open[tag] += 1

    def end(self, tag: str) -> None:
        while self.open[tag]:
            element = self.current
            if element.tag in BLOCK_TAGS:
                if tag not in BLOCK_TAGS and tag not in IGNORED_TAGS and tag != "a":
                    return
                self.flush()
            self.open[element.tag] -= 1
            self.current = element.parent
            if element.tag == tag:
                return


def _create_child_element(
    parent: Element, number: int, tag: str, attributes: str
) -> Element:
    element = Element(
        tag,
        number,
        parent,
        parent.box,
        parent.unseen or tag in IGNORED_TAGS,
        parent.link or tag == "a",
    )
    element.frame_tag, element.form, element.main_tag = (
        tag in BOILERPLATE_TAGS,
        tag == "form",
        tag in MAIN_CONTENT_TAGS,
    )
    if tag in BLOCK_TAGS:
        element.box = element
    if attributes and tag not in ("html", "body"):
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        element.unseen |= "hidden" in values or bool(
            _HIDDEN_STYLE.search(values.get("style", ""))
        )
        element.main_tag |= values.get("role") == "main"
        for name in " ".join(
            filter(None, map(values.get, ("class", "id", "role", "itemprop")))
        ).split():
            words = list(map(str.lower, _NAME_WORD.findall(name)))
            if words and MODIFIER_WORDS.isdisjoint(words):
                has_boilerplate_suffix = words[-1] in BOILERPLATE_WORDS
                has_boilerplate_word = not BOILERPLATE_WORDS.isdisjoint(words) or bool(
                    _BOILERPLATE_STEM.search(name.lower())
                )
                element.frame_name |= has_boilerplate_suffix
                element.frame_part |= (
                    has_boilerplate_word and not has_boilerplate_suffix
                )
                element.main_name |= (
                    not has_boilerplate_word
                    and not MAIN_CONTENT_WORDS.isdisjoint(words)
                )
    return element
