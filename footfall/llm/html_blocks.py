"""Parse HTML into text blocks, each with its path of block-level elements from the root."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Flow tags hold running text; region tags divide a page into layout regions.
FLOW_TAGS = HEADINGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup hr li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_REGION_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
_BLOCK_TAGS = FLOW_TAGS | _REGION_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("body head html".split())
_SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Boilerplate indicators: tags, ARIA roles, and words in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb "
    "breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar".split()
)
# Classes where those words are false positives: topics, layout states and article headers.
_NEUTRAL_CLASS = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with|without)-\S*|(?:article|entry|post|story)[-_]+header)"
)

# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
} | dict.fromkeys(HEADINGS, HEADINGS)

# As in a browser, unterminated markup extends to the end of the page. This keeps parsing time
# linear, whereas the standard library parser rescans at every unterminated tag.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(?P<raw>script|style|textarea|title)(?=[\s/>])(?![^>]*+(?<=/)>)
        .*?(?:</(?P=raw)(?=[\s/>])[^>]*+>?|\Z)
    | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
        (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False)
class TagPath:
    """A group of elements that share the same sequence of tags and classes from the root."""

    parent: "TagPath | None"
    number: int
    tag: str
    is_furniture: bool = False
    is_article: bool = False
    has_class: bool = False
    elements: int = 0
    children: dict[tuple, "TagPath"] = field(default_factory=dict)

    @property
    def is_bare(self) -> bool:
        """Whether this is a `div` with no class and no block-level children."""
        return self.tag == "div" and not self.has_class and not self.children

    def holds(self, other: "TagPath | None") -> bool:
        while other is not None and other is not self:
            other = other.parent
        return other is self


class Block(NamedTuple):
    path: TagPath
    text: str
    link_length: int


class _Element(NamedTuple):
    tag: str
    path: TagPath
    is_unread: bool


class BlockReader:
    """Parse HTML into `blocks` (document order) and `paths` (parents first). Accepts any markup."""

    def __init__(self, html: str):
        self.paths = [TagPath(None, 0, "html")]
        self.blocks = []
        self._open = [_Element("html", self.paths[0], False)]
        self._open_tags = Counter()
        self._texts, self._link_length, cursor = [], 0, 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[cursor : markup.start()])
            cursor = markup.end()
            if markup["end"]:
                self._end_tag(markup["tag"].lower())
            elif markup["tag"]:
                self._start_tag(markup["tag"].lower(), markup["attributes"])
        self._add_text(html[cursor:])
        self._end_block()

    def _start_tag(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS or tag == "br":
            self._end_block()
        if tag in _BLOCK_TAGS:
            while (
                open_tag := self._open[-1].path.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
        if (
            tag not in _VOID_TAGS
            and tag not in _DOCUMENT_TAGS
            and not raw_attrs.endswith("/")
        ):
            attrs = {
                name.lower(): max(values)
                for name, *values in _ATTRIBUTE.findall(raw_attrs)
            }
            self._open.append(self._element(tag, attrs))
            self._open_tags[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in HEADINGS and self._open[-1].path.tag in HEADINGS:
            tag = self._open[-1].path.tag
        if self._open_tags[tag]:
            self._close(tag)

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].is_unread:
            text = unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw_text))
            self._texts.append(text)
            self._link_length += len(text.strip()) if self._open_tags["a"] else 0

    def _element(self, tag: str, attrs: dict[str, str]) -> _Element:
        _, parent, is_skipped = self._open[-1]
        classes = attrs.get("class", "")
        role = attrs.get("role", "")
        # Ignore heading ids: they are generated from the heading text and don't indicate purpose.
        names = f"{classes} {role} {'' if tag in HEADINGS else attrs.get('id', '')}"
        words = _NAME_WORD.findall(_NEUTRAL_CLASS.sub("", names)) if attrs else ()
        has_boilerplate_word = not _BOILERPLATE_WORDS.isdisjoint(map(str.lower, words))
        is_hidden = "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", ""))
        is_skipped = is_skipped or tag in _SKIPPED_TAGS or bool(is_hidden)
        if tag not in _BLOCK_TAGS:
            return _Element(
                tag,
                parent,
                is_skipped or has_boilerplate_word and parent.tag not in FLOW_TAGS,
            )
        is_article = tag in ("article", "main") or role in ("article", "main")
        kind = (
            tag,
            has_boilerplate_word or tag in _BOILERPLATE_TAGS,
            is_article,
            bool(classes),
        )
        # Regions without a class may be unrelated, so each gets its own path.
        is_unique = tag in _REGION_TAGS and not classes
        key = (
            (*kind, len(self.paths))
            if is_unique
            else (*kind, *_NAME_WORD.findall(classes))
        )
        if key not in parent.children:
            parent.children[key] = TagPath(parent, len(self.paths), *kind)
            self.paths.append(parent.children[key])
        parent.children[key].elements += 1
        return _Element(tag, parent.children[key], is_skipped)

    def _close(self, tag: str) -> None:
        """Close the innermost open element with this tag and any unclosed descendants."""
        closed_tag = None
        while closed_tag != tag:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def _end_block(self) -> None:
        if text := " ".join("".join(self._texts).split()):
            self.blocks.append(
                Block(self._open[-1].path, text, min(self._link_length, len(text)))
            )
        self._texts, self._link_length = [], 0
