"""Parse HTML into a flat sequence of block elements and text nodes.

Inline tags are stripped and their text is merged with its surroundings. Scripts, styles and comments are
dropped. Missing end tags are inferred, so any string can be parsed, in time linear in its length.
"""

import html
import re
from collections import Counter
from collections.abc import Container
from dataclasses import dataclass
from functools import lru_cache

TEXT = "#text"
HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
# Elements that structure prose. Any other block element is a container (``box``) for prose or other containers.
PROSE_TAGS = frozenset(
    [
        TEXT,
        *HEADING_LEVELS,
        *"address blockquote dd dl dt figcaption figure hgroup li ol p pre ul".split(),
    ]
)
TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
# Element categories: explicit boilerplate according to the tag or role (DECLARED), likely boilerplate
# according to the class or ID (FURNITURE), or likely article content according to any of these (ARTICLE).
DECLARED = "declared"
FURNITURE = "furniture"
ARTICLE = "article"

_BOILERPLATE_TAGS = frozenset("aside button dialog footer form menu nav select".split())
_BOILERPLATE_ROLES = frozenset(
    "alert banner complementary contentinfo dialog navigation search".split()
)
_CONTAINER_TAGS = "article body center details div fieldset header legend main section summary".split()
_BLOCK_TAGS = PROSE_TAGS.union(TABLE_TAGS, _BOILERPLATE_TAGS, _CONTAINER_TAGS)
_BREAK_TAGS = frozenset({"br", "hr"})
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
# Elements whose content is never readable page text.
_SKIPPED_TAGS_PATTERN = "script|style|title|textarea|template|noscript|iframe|svg"
# Open elements that each start tag implicitly closes. Unlisted block tags close an open paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "button": set(),
    "select": set(),
}

# Keywords in class names and IDs. A name indicates boilerplate only if all its other tokens are layout words,
# so ``share-links`` matches and ``market-share`` doesn't.
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "banner breadcrumb breadcrumbs comment comments consent cookie cookies foot footer masthead menu modal"
    " nav navbar navigation newsletter notice pager pagination popup related replies reply share sidebar"
    " social subscribe toolbar widget".split()
)
_ARTICLE_WORDS = frozenset(
    "abstract article articlebody callout caption code content entry intro lead main note post quote"
    " standfirst story subtitle summary".split()
)
_LAYOUT_WORDS = _ARTICLE_WORDS | frozenset(
    "area articles bar block body bottom box buttons container form inline inner item items left links list"
    " outer page posts reader right section signup site slot text top unit user wrap wrapper".split()
)

# A value containing ``<`` counts as quoted only if properly terminated, so a stray quote can't consume page text.
_QUOTED_VALUE_PATTERN = r"""(?:"[^"<]*+"|'[^'<]*+'|(?:"[^"]*+"|'[^']*+')(?![^\s/>]))"""
_MARKUP_PATTERN = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|({_SKIPPED_TAGS_PATTERN})(?=[\s>])[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+{_QUOTED_VALUE_PATTERN}|=)*+)(?:>|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_EXCLUSION_HINT_PATTERN = re.compile("hidden|none|class|id", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NUMERIC_ENTITY_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")
# Longer attribute strings bypass the cache to keep it small.
_MAX_CACHED_CHARS = 200


@dataclass(slots=True)
class Part:
    """A block element or text node. For text nodes, ``linked`` is the number of characters inside links.

    Parts reference each other by index, and ``end`` is the exclusive end index of a part's descendants.
    ``name`` is the first class or the ID, ``box`` is the nearest container (possibly the part itself), and
    ``level`` is the level of the enclosing heading, or 0 if there is none.
    """

    tag: str
    name: str
    mark: str
    parent: int
    end: int
    box: int
    level: int
    text: str = ""
    linked: int = 0


def parse(page: str, names: Container[str] | None = None) -> list[Part]:
    """Return a root node and the page's blocks in order, with entities decoded and whitespace collapsed.

    If ``names`` from the host's template are given, any other element name is replaced with an empty string.
    """
    parser = _PageParser(names)
    tokens = _MARKUP_PATTERN.split(page)
    for text, closing_slash, tag, attributes in zip(
        tokens[::5], tokens[2::5], tokens[3::5], tokens[4::5]
    ):
        if text:
            parser.add_text(text)
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BREAK_TAGS:
            parser.end_text()
        elif tag not in _BLOCK_TAGS:
            parser.pass_inline(tag, bool(closing_slash), attributes)
        elif closing_slash:
            parser.close(tag)
        else:
            parser.open(tag, attributes)
    parser.add_text(tokens[-1])
    parser.close("")
    return parser.parts


def extract_part_names(page: str) -> set[str]:
    """Return the names of a page's block elements without building the parse tree."""
    tags = {
        (tag.lower(), attributes)
        for _, closing_slash, tag, attributes in _MARKUP_PATTERN.findall(page)
        if not closing_slash
    }
    return {
        _get_label(tag, attributes)[0] for tag, attributes in tags if tag in _BLOCK_TAGS
    }


class _PageParser:
    def __init__(self, names: Container[str] | None):
        self._names = names
        self.parts = [Part("", "", "", 0, 1, 0, 0)]
        # Stack of open elements: (index, whether the element is inside an article or section).
        self._opened = [(0, False)]
        self._open_counts = Counter([""])
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = False
        # The inline element whose text is being skipped: its tag, nesting count and enclosing block depth.
        self._muted_tag = ""
        self._muted_count = 0
        self._muted_depth = 0

    def add_text(self, text: str) -> None:
        if not self._muted_count:
            self._pieces.append(_decode_entities(text) if "&" in text else text)
            self._linked += len(self._pieces[-1]) * self._in_link

    def end_text(self) -> None:
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            parent_index = self._opened[-1][0]
            link_chars = min(self._linked, len(text))
            parent = self.parts[parent_index]
            end = len(self.parts) + 1
            self.parts.append(
                Part(
                    TEXT,
                    "",
                    "",
                    parent_index,
                    end,
                    parent.box,
                    parent.level,
                    text,
                    link_chars,
                )
            )
        self._pieces, self._linked = [], 0

    def pass_inline(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag
        if self._muted_count:
            self._muted_count += (tag == self._muted_tag) * (-1 if is_end_tag else 1)
        elif (
            attributes
            and not is_end_tag
            and _EXCLUSION_HINT_PATTERN.search(attributes)
            and _get_label(tag, attributes)[1]
        ):
            self._muted_tag, self._muted_count, self._muted_depth = (
                tag,
                1,
                len(self._opened),
            )

    def open(self, tag: str, attributes: str) -> None:
        self.end_text()
        while self.parts[self._opened[-1][0]].tag in _IMPLICITLY_CLOSED_TAGS.get(
            tag, ("p",)
        ):
            self._close_innermost()
        (parent_index, in_article), index = self._opened[-1], len(self.parts)
        name, category = _get_label(tag, attributes)
        if "header" in (tag, name.rpartition("-")[2]) and not (category or in_article):
            category = FURNITURE
        if self._names is not None and name not in self._names:
            name = ""
        parent = self.parts[parent_index]
        container_index = parent.box if tag in PROSE_TAGS else index
        level = HEADING_LEVELS.get(tag, parent.level)
        self.parts.append(
            Part(tag, name, category, parent_index, index + 1, container_index, level)
        )
        self._opened.append(
            (index, in_article or category == ARTICLE or tag == "section")
        )
        self._open_counts[tag] += 1

    def close(self, tag: str) -> None:
        self.end_text()
        self._in_link = False
        remaining = self._open_counts[tag] - 1
        while self._open_counts[tag] > remaining >= 0:
            self._close_innermost()

    def _close_innermost(self) -> None:
        element = self.parts[self._opened.pop()[0]]
        element.end = len(self.parts)
        self._open_counts[element.tag] -= 1
        if len(self._opened) < self._muted_depth:
            self._muted_count = 0


def _decode_entities(text: str) -> str:
    # Truncate numeric entities to eight digits: no code point is that long, and Python rejects very long integers.
    return html.unescape(
        _NUMERIC_ENTITY_PATTERN.sub(r"&#\1", text) if "&#" in text else text
    )


def _get_label(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's name and category. Inline elements get a category only if they are hidden or ads."""
    return (
        _parse_label
        if len(attributes) <= _MAX_CACHED_CHARS
        else _parse_label.__wrapped__
    )(tag, attributes)


@lru_cache(maxsize=4096)
def _parse_label(tag: str, attributes: str) -> tuple[str, str]:
    if tag in ("html", "body") or tag in _VOID_TAGS:
        return "", ""
    values = {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE_PATTERN.findall(attributes))
    }
    names = f"{values.get('class', '')} {values.get('id', '')}".split()
    is_hidden = "hidden" in values or _HIDDEN_STYLE_PATTERN.search(
        values.get("style", "")
    )
    if tag not in _BLOCK_TAGS:
        is_excluded = is_hidden or any(
            _matches_keywords(name, _ADVERT_WORDS) for name in names
        )
        return "", DECLARED if is_excluded and not attributes.endswith("/") else ""
    if (
        is_hidden
        or tag in _BOILERPLATE_TAGS
        or values.get("role") in _BOILERPLATE_ROLES
    ):
        category = DECLARED
    elif tag not in HEADING_LEVELS and any(
        _matches_keywords(name, _BOILERPLATE_WORDS) for name in names
    ):
        category = FURNITURE
    else:
        hints = [tag, *names, values.get("role", ""), values.get("itemprop", "")]
        category = (
            ARTICLE
            if any(_tokenize_name(hint) & _ARTICLE_WORDS for hint in hints)
            else ""
        )
    # Strip digits, which vary between pages and so aren't part of the template.
    return re.sub(r"\d+", "", names[0]) if names else "", category


def _matches_keywords(name: str, keywords: frozenset[str]) -> bool:
    tokens = _tokenize_name(name) - _LAYOUT_WORDS
    return bool(tokens) and tokens <= keywords


def _tokenize_name(name: str) -> set[str]:
    return {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
