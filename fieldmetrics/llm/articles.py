"""Extract a page's article by selecting slots based on the statistics in its host's wrapper.

1. The *body* is the slot whose containers have the most non-template prose per page across the host,
   boosted if a non-template headline precedes it. It is found even on a page where an ad is longer.
2. The *region* is the element enclosing the body, its headline and any continuations of the article.
3. Everything in the region is kept, including template table headers and headings, except what the
   statistics identify as boilerplate: notices, menus, comment lists, ads and bylines.

Semantic tags such as ``nav`` identify their content explicitly. Class names and ids are only hints for
when the statistics are inconclusive, such as on a host with a single page.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

from fieldmetrics.llm import wrappers
from fieldmetrics.llm.markup import (
    ARTICLE,
    DECLARED,
    FURNITURE,
    PROSE_TAGS,
    TABLE_TAGS,
    TEXT,
    Part,
)
from fieldmetrics.llm.wrappers import Node, Wrapper

# Body score multipliers for a preceding level 1 or 2 headline, and for article or boilerplate markup.
_HEADLINE_WEIGHTS = {1: 3.0, 2: 2.0}
_ARTICLE_FACTOR, _FURNITURE_FACTOR = 1.25, 0.25
# Maximum prose allowed between a headline and its body, as a fraction of the body's prose.
_HEADLINE_REACH = {1: 1.0, 2: 0.1}
# Non-sentence texts with an average length below this are labels, such as names and dates.
_MAX_LABEL_CHARS = 60
# A slot present on at least this fraction of its parent's pages is part of the template.
_REGULAR_RATIO = 0.8
# A container is a menu if its non-link, non-template text is at most this fraction of its link text.
_MENU_RATIO = 0.25
# A sibling ``article`` element is a continuation rather than a teaser if it has at least this fraction of
# the main one's text, or starts directly with paragraphs of comparable length.
_CONTINUATION_RATIO = 0.25

# Common byline prefixes, used as a fallback when there is no other page to compare with.
_BYLINE_PREFIXES = ("By ", "Posted ", "Published ", "Updated ")
_PAGE_TAGS = ("", "body")
_QUOTE_ATTRIBUTION_TAGS = ("footer", "blockquote")
_LIST_TAGS = ("dl", "ol", "ul")


def extract_article_text(page: list[Part], slots: list[int], wrapper: Wrapper) -> str:
    """Return the article's blocks, one per line. Parts not in the wrapper use only this page's statistics."""
    nodes = wrappers.resolve_nodes(wrapper, page, slots)
    # If only boilerplate varies, all the host's pages share one article, so retry with no text as template.
    for is_fixed in (
        [node.fixes(part.text) for part, node in zip(page, nodes)],
        [False] * len(page),
    ):
        matched = _MatchedPage(page, slots, nodes, is_fixed)
        if body := max(
            _find_body_candidates(matched), key=lambda body: body.score, default=None
        ):
            return "\n".join(_Article(matched, body).blocks())
    return ""


class _MatchedPage:
    """A page matched to its wrapper nodes, with prefix sums for constant-time subtree totals."""

    def __init__(
        self,
        parts: list[Part],
        slots: list[int],
        nodes: list[Node],
        is_fixed: list[bool],
    ):
        self.parts = parts
        self.slots = slots
        self.nodes = nodes
        self.is_fixed = is_fixed
        # For each part, the index of the nearest ancestor-or-self that is, respectively, marked as
        # boilerplate, an ``article``, or a record; 0 if there is none.
        self.doubted = [0]
        self.article = [0]
        self.record = [0]
        for idx, part in enumerate(parts[1:], 1):
            self.doubted.append(
                idx if part.mark in (DECLARED, FURNITURE) else self.doubted[part.parent]
            )
            self.article.append(
                idx if part.tag == "article" else self.article[part.parent]
            )
            self.record.append(
                idx if self._is_record(idx) else self.record[part.parent]
            )
        self.weights = [
            wrappers.prose_weight(parts, part) if part.text else 0 for part in parts
        ]
        own_chars = [
            0 if fixed else len(part.text) - part.linked
            for part, fixed in zip(parts, is_fixed)
        ]
        self.own_chars = _prefix_sums(own_chars)
        self.linked_chars = _prefix_sums(part.linked for part in parts)
        self.listed_chars = _prefix_sums(
            chars * bool(record) for chars, record in zip(own_chars, self.record)
        )
        self.plain_blocks = _prefix_sums(
            bool(part.text) and not part.level for part in parts
        )
        paragraphs = (idx for idx, part in enumerate(parts) if part.tag == "p")
        self.with_paragraphs = {
            parts[para].parent
            for para in paragraphs
            if self.within(para, self.own_chars)
        }

    def within(self, idx: int, prefix_sums: list[float]) -> float:
        return prefix_sums[self.parts[idx].end] - prefix_sums[idx]

    def holds(self, ancestor: int, descendant: int) -> bool:
        return ancestor <= descendant < self.parts[ancestor].end

    def children(self, idx: int) -> Iterator[int]:
        child = idx + 1
        while child < self.parts[idx].end:
            yield child
            child = self.parts[child].end

    def _is_record(self, idx: int) -> bool:
        """Return whether an element is a repeated record with label and text fields, such as a comment."""
        part = self.parts[idx]
        node = self.nodes[idx]
        parent_node = self.nodes[self.parts[idx].parent]
        if part.tag not in ("article", "div", "li") or node.blocks < 2 * node.count:
            return False
        if node.count == node.pages or not parent_node.content.repeats(self.slots[idx]):
            return False
        child_nodes = (self.nodes[child] for child in self.children(idx))
        fields = [
            field for field in child_nodes if field.count >= _REGULAR_RATIO * node.count
        ]
        is_section = any(
            field.tag in ("h1", "h2", "h3", *_LIST_TAGS) for field in fields
        )
        return not is_section and 0 < sum(
            field.block_chars < _MAX_LABEL_CHARS for field in fields
        ) < len(fields)


@dataclass(frozen=True)
class _BodyCandidate:
    """A scored slot with its containers, first prose block and headline (0 if none)."""

    boxes: list[int]
    first: int
    headline: int
    score: float


def _find_body_candidates(page: _MatchedPage) -> Iterator[_BodyCandidate]:
    """Yield a scored candidate for each slot that could contain the article body."""
    containers = defaultdict(list)
    template_weights = defaultdict(int)
    first_blocks = {}
    for idx, part in enumerate(page.parts):
        slot = page.slots[part.box]
        if part.box == idx:
            containers[slot].append(idx)
        elif page.is_fixed[idx]:
            template_weights[slot] += page.weights[idx]
        elif page.weights[idx] and not part.level:
            first_blocks.setdefault(slot, idx)

    weights, prose_at = {}, [0.0] * len(page.parts)
    for slot, (container, *_) in containers.items():
        node = page.nodes[container]
        if (weight := node.prose / node.pages - template_weights[slot]) > 0:
            # Normalize records by their count per page, and other repeated containers by its square root.
            weights[slot] = weight / (node.count / node.pages) ** (
                1 if page.record[container] else 0.5
            )
            first_block = first_blocks.setdefault(slot, page.parts[container].end - 1)
            prose_at[first_block] += 0 if page.doubted[container] else weights[slot]

    headlines = _find_preceding_headlines(page)
    prose_before = _prefix_sums(prose_at)
    for slot, weight in weights.items():
        container = containers[slot][0]
        first_block = first_blocks[slot]
        headline = _find_box_headline(page, headlines, container, first_block)
        # The headline boost decays with the amount of other prose between the headline and the body.
        distance = max(prose_before[first_block] - prose_before[headline], 0) / weight
        level = page.parts[headline].level
        if headline < container and distance > _HEADLINE_REACH.get(level, 0):
            headline = 0
        headline_factor = (
            max(_HEADLINE_WEIGHTS[level] * (1 - distance), 1) if headline else 1
        )
        if markup_factor := _compute_boilerplate_factor(page, container, headline):
            yield _BodyCandidate(
                containers[slot],
                first_block,
                headline,
                weight * headline_factor * markup_factor,
            )


def _compute_boilerplate_factor(
    page: _MatchedPage, container: int, headline: int
) -> float:
    """Return the markup multiplier. A container in boilerplate needs a headline or prose to score above 0."""
    boilerplate = page.doubted[container]
    node = page.nodes[container]
    if not boilerplate:
        return (
            _ARTICLE_FACTOR
            if page.article[container] or page.parts[container].mark == ARTICLE
            else 1
        )
    # Some sites wrap the whole page in a form.
    is_declared = (
        page.parts[boilerplate].mark == DECLARED
        and page.parts[boilerplate].tag != "form"
    )
    is_prose = container in page.with_paragraphs and (
        node.is_attested or node.blocks > node.count
    )
    return (
        _FURNITURE_FACTOR
        if page.holds(boilerplate, headline) or is_prose and not is_declared
        else 0
    )


def _find_preceding_headlines(page: _MatchedPage) -> list[int]:
    """Return the last of the highest-level non-template headings at or before each index, or 0 if none."""

    def is_headline_candidate(idx: int, part: Part) -> bool:
        boilerplate = page.doubted[idx]
        if part.level == 2:
            return not boilerplate and not part.linked
        # With no other pages to compare, treat a standalone heading in boilerplate as the site name.
        return (
            not boilerplate
            or page.nodes[idx].is_attested
            or part.box in page.with_paragraphs
        )

    levels = {
        idx: part.level
        for idx, part in enumerate(page.parts)
        if part.text and part.level in _HEADLINE_WEIGHTS
        if not page.is_fixed[idx] and is_headline_candidate(idx, part)
    }
    top_level = min(levels.values(), default=0)
    return list(
        accumulate(
            (idx * (levels.get(idx) == top_level) for idx in range(len(page.parts))),
            max,
        )
    )


def _find_box_headline(
    page: _MatchedPage, headlines: list[int], container: int, first_block: int
) -> int:
    """Return the container's headline, else the preceding one unless it is another article's, else 0."""
    headline = headlines[first_block]
    last_headline = headlines[page.parts[container].end - 1]
    if headline < container and page.parts[last_headline].box == container:
        return last_headline
    return headline if page.holds(page.article[headline], container) else 0


class _Article:
    """Locates the region around a body and classifies its parts as content or boilerplate."""

    def __init__(self, page: _MatchedPage, body: _BodyCandidate):
        self._page, self._body = page, body
        self._is_titled = page.parts[body.headline].level == 1
        anchors = [*body.boxes, body.headline] if body.headline else list(body.boxes)
        self._region = self._enclosing(min(anchors), max(anchors))
        # A page-level container may also have unrelated content before and after the article.
        region = page.parts[self._region]
        spans_page = (
            page.within(self._region, page.plain_blocks) == page.plain_blocks[-1]
            and not region.mark
        )
        self._is_shared = (
            region.tag in _PAGE_TAGS or spans_page and self._region not in body.boxes
        )
        if continuations := self._continuations():
            anchors += [self._region, *continuations]
            self._region = region.parent
            self._is_shared = True

        # Collect the body, the headline and their ancestors, then find the span of prose directly in them.
        self._spine = {0}
        for idx in anchors:
            while idx not in self._spine:
                self._spine.add(idx)
                idx = page.parts[idx].parent
        content_blocks = [
            idx
            for idx in range(self._region, page.parts[self._region].end)
            if page.weights[idx]
            and not page.is_fixed[idx]
            and page.parts[idx].box in self._spine
        ] or [body.first]
        self._start = (
            min(body.headline, body.first) if self._is_titled else content_blocks[0]
        )
        self._last = content_blocks[-1]

    def blocks(self) -> list[str]:
        """Return the region's texts, trimming template text and menus at both ends but not leading headings."""
        parts = self._page.parts
        passages = self._passages()
        content = [
            idx
            for idx, blocks in passages.items()
            if not self._is_template(idx, blocks)
        ]
        first = next((idx for idx in content if not parts[idx].level), 0)
        last = max(content, default=0)
        selected = (
            idx
            for idx in passages
            if idx <= last and (idx >= first or parts[idx].level)
        )
        return [parts[block].text for idx in selected for block in passages[idx]]

    def _passages(self) -> dict[int, list[int]]:
        """Map each retained paragraph, heading, list and table to its block indices."""
        parts = self._page.parts
        passages = defaultdict(list)
        idx, passage = self._region, None
        while idx < parts[self._region].end:
            is_in_passage = passage is not None and idx < parts[passage].end
            if idx not in self._spine:
                if (
                    self._is_furniture(idx)
                    or not is_in_passage
                    and self._is_foreign(idx)
                ):
                    idx = parts[idx].end
                    continue
            is_atomic = (
                parts[idx].text or idx not in self._spine and self._is_prose(idx)
            )
            if is_atomic and not is_in_passage:
                passage = idx
            if parts[idx].text:
                passages[passage].append(idx)
            idx += 1
        return passages

    def _enclosing(self, first: int, last: int) -> int:
        """Return the lowest common ancestor of two parts that spans a whole article, not just a section."""
        page, region = self._page, first
        while not page.holds(region, last):
            region = page.parts[region].parent
        if page.article[region]:
            return page.article[region]
        while region:
            part = page.parts[region]
            is_section = (
                part.tag == "section"
                or part.tag in TABLE_TAGS
                and len(self._body.boxes) > 1
            )
            is_in_prose = part.parent in page.with_paragraphs
            is_in_prose &= page.parts[part.parent].tag not in _PAGE_TAGS
            if not (is_section or is_in_prose and not self._is_titled):
                break
            region = part.parent
        return region

    def _continuations(self) -> list[int]:
        page = self._page
        region_node = self._page.nodes[self._region]
        if region_node.tag != "article":
            return []

        def is_continuation(idx: int) -> bool:
            node = page.nodes[idx]
            first = page.parts[self._first_text(idx)]
            is_long = (
                node.chars / node.count
                >= _CONTINUATION_RATIO * region_node.chars / region_node.count
            )
            return (
                is_long
                or not (first.level or first.linked)
                and node.block_chars >= region_node.block_chars / 2
            )

        return [
            idx
            for idx in page.children(page.parts[self._region].parent)
            if page.parts[idx].tag == "article"
            and idx not in (self._region, page.doubted[idx])
            if not page.record[idx] and is_continuation(idx)
        ]

    def _is_prose(self, idx: int) -> bool:
        """Return whether a part is kept or dropped as a unit. Cells next to a single-cell body are layout."""
        tag = self._page.parts[idx].tag
        is_in_data_table = tag in TABLE_TAGS and len(self._body.boxes) > 1
        return tag in PROSE_TAGS or tag in ("table", "details") or is_in_data_table

    def _is_furniture(self, idx: int) -> bool:
        """Return whether markup flags boilerplate. Class and id hints don't apply to detected article sections."""
        page, part = self._page, self._page.parts[idx]
        if part.mark != FURNITURE:
            return (
                part.mark == DECLARED
                and (part.tag, page.parts[part.parent].tag) != _QUOTE_ATTRIBUTION_TAGS
            )
        if part.tag == "header":
            return idx < self._start
        is_inner_section = part.tag == "section" and self._start < idx < self._last
        has_page_specific_name = not part.name and page.nodes[part.parent].is_attested
        return not (
            (is_inner_section or has_page_specific_name) and self._has_own_heading(idx)
        )

    def _is_foreign(self, idx: int) -> bool:
        """Return whether the statistics show that a part in the region is unrelated to the article."""
        page, part = self._page, self._page.parts[idx]
        is_sibling = self._is_shared and part.parent in self._spine
        is_sibling &= (
            part.parent == self._region
            or page.slots[part.parent] != page.slots[self._body.boxes[0]]
        )
        if self._is_prose(idx) or not page.within(idx, page.plain_blocks):
            # A level 1 template heading is the site name, unless it is the article's only title.
            is_site_name = page.parts[part.end - 1].level == 1 and not page.article[idx]
            is_site_name &= is_sibling or self._start == self._body.headline
            is_masthead = idx < self._start and (
                is_site_name or is_sibling and self._is_titled
            )
            return is_masthead or self._is_by_line(idx) or self._is_notice(idx)
        if page.within(idx, page.own_chars) <= _MENU_RATIO * page.within(
            idx, page.linked_chars
        ):
            return True
        if idx > self._last and (part.tag == "article" or self._is_listing(idx)):
            return True
        if is_sibling and not self._start <= idx <= self._last:
            return not (
                part.tag == "section" and page.parts[self._first_text(idx)].level
            )
        return self._is_by_line(idx) or self._is_advert(idx)

    def _is_template(self, idx: int, blocks: list[int]) -> bool:
        """Return whether a non-table passage is entirely template text or a link-only list."""
        page, tag = self._page, self._page.parts[idx].tag
        is_menu = tag in _LIST_TAGS and not page.within(idx, page.own_chars)
        return (
            is_menu
            or tag not in TABLE_TAGS
            and all(page.is_fixed[block] for block in blocks)
        )

    def _is_notice(self, idx: int) -> bool:
        """Return whether a paragraph is on every page and has its own slot or is a sentence, not a label."""
        page = self._page
        text_idx = self._page.parts[idx].end - 1
        if page.parts[idx].tag not in (TEXT, "p") or not page.is_fixed[text_idx]:
            return False
        is_sentence = page.parts[text_idx].text.endswith(wrappers.SENTENCE_ENDS)
        return (is_sentence or not page.nodes[text_idx].varies) and not page.within(
            idx, page.own_chars
        )

    def _is_by_line(self, idx: int) -> bool:
        """Detect a label between the headline and body. In an ``article`` it also needs a consistent prefix."""
        page, part = self._page, self._page.parts[idx]
        text_node = page.nodes[part.end - 1]
        text = page.parts[part.end - 1].text
        has_prefix = (
            text_node.opening is not None
            if text_node.pages > 1
            else text.startswith(_BYLINE_PREFIXES)
        )
        return (
            0 < self._body.headline < idx < self._body.first
            and part.tag in (TEXT, "address", "div", "p")
            and not page.parts[part.end - 1].level
            and ARTICLE
            not in (
                part.mark,
                part.parent not in self._spine and page.parts[part.parent].mark,
            )
            and page.nodes[idx].block_chars
            < min(_MAX_LABEL_CHARS, self._body_block_chars / 2)
            and 2 * text_node.sentences < text_node.count
            and (has_prefix or not page.article[idx])
        )

    def _is_listing(self, idx: int) -> bool:
        page = self._page
        is_mostly_records = 2 * page.within(idx, page.listed_chars) > page.within(
            idx, page.own_chars
        )
        return is_mostly_records and not self._has_own_heading(idx)

    def _is_advert(self, idx: int) -> bool:
        """Detect a recurring template container with a single text block much shorter than the body's."""
        page = self._page
        part = self._page.parts[idx]
        node = self._page.nodes[idx]
        text_parent_tag = page.parts[page.parts[part.end - 1].parent].tag
        return (
            part.tag == "div"
            and part.mark != ARTICLE
            and part.parent in self._spine
            and node.is_attested
            and node.pages >= _REGULAR_RATIO * page.nodes[part.parent].pages
            and node.blocks <= node.count
            and node.block_chars < self._body_block_chars / 2
            and text_parent_tag in ("div", "p")
            and idx > (self._last if text_parent_tag == "p" else self._body.first)
        )

    def _has_own_heading(self, idx: int) -> bool:
        page, first = self._page, self._first_text(idx)
        return bool(page.parts[first].level) and not (
            page.is_fixed[first] or page.record[first] > idx
        )

    def _first_text(self, idx: int) -> int:
        parts = self._page.parts
        return next(
            (
                descendant
                for descendant in range(idx, parts[idx].end)
                if parts[descendant].text
            ),
            0,
        )

    @property
    def _body_block_chars(self) -> float:
        return self._page.nodes[self._body.first].block_chars


def _prefix_sums(values: Iterable[float]) -> list[float]:
    return list(accumulate(values, initial=0))
