"""Wrapper induction: nested expressions that describe a host's pages, with per-slot statistics.

A *slot* is a position in the host's template, identified by a hash of its path from the root. A wrapper
has one node per slot. Pages are aligned with it one at a time: an element's children against the node's
expression (see ``expressions``), and a slot's texts against its constants. Constants that don't match
are removed, making the slot variable. Nodes are additive, so they can be merged as table rows.
"""

import heapq
import math
import zlib
from collections import defaultdict
from dataclasses import dataclass, field

from xxhash import xxh3_64_intdigest

from fieldmetrics.llm.expressions import Expression
from fieldmetrics.llm.markup import TEXT, Part

ROOT = 0
# Number of distinct articles required before a slot's statistics are trusted. A text in a variable slot
# may repeat by chance, so it needs twice this support to count as boilerplate.
MIN_SUPPORT = 3
SENTENCE_ENDS = tuple('.!?…"”»。！？')

# Unnamed elements with these tags are distinguished by up to ``_LEADING_TAGS`` leading descendants.
_GENERIC_TAGS = frozenset({"article", "div", "section", "table", "td", "tr", "ul"})
_LEADING_TAGS = 3


@dataclass(slots=True)
class Node:
    """A slot, with statistics summed over its ``count`` occurrences on ``pages`` pages.

    ``chars`` and ``blocks`` measure all text in the slot's subtree, and ``prose`` scores a container's
    own text. For a text slot, ``sentences`` counts texts with sentence-ending punctuation, ``distinct``
    sums the distinct texts per page, and ``constants`` holds the hashes of texts found on every page.
    ``opening`` is the hash of the first word shared by all of the slot's texts, if there is one.
    """

    tag: str
    name: str
    content: Expression
    constants: frozenset[int]
    opening: int | None
    witnesses: list[int] = field(default_factory=list)
    pages: int = 0
    count: int = 0
    chars: int = 0
    blocks: int = 0
    prose: int = 0
    sentences: int = 0
    distinct: int = 0

    @property
    def is_attested(self) -> bool:
        """Whether the slot appears on enough distinct pages for its statistics to be reliable."""
        return len(self.witnesses) >= MIN_SUPPORT

    @property
    def varies(self) -> bool:
        """Whether the slot's texts differ between pages."""
        return self.distinct > self.pages * len(self.constants)

    @property
    def block_chars(self) -> float:
        """The mean length of a text block."""
        return self.chars / max(self.blocks, 1)

    def fixes(self, text: str) -> bool:
        """Return whether a text in this slot is site boilerplate rather than page content."""
        if not self.constants or _hash_text(text) not in self.constants:
            return False
        if not self.varies:
            return self.is_attested
        # If most texts in a variable slot repeat, the pages are near-duplicates of one article.
        return (
            len(self.witnesses) >= 2 * MIN_SUPPORT
            and 2 * self.pages * len(self.constants) <= self.distinct
        )


Wrapper = dict[int, Node]


def compute_slots(page: list[Part]) -> list[int]:
    """Return the slot ID of each part of a page."""
    slots = [ROOT]
    for index, part in enumerate(page[1:], 1):
        key = f"{part.tag} {part.name} {part.mark}"
        current = part
        for child_index in range(index + 1, index + 1 + _LEADING_TAGS):
            if (
                current.tag not in _GENERIC_TAGS
                or current.name
                or current.end == child_index
            ):
                break
            current = page[child_index]
            key += f">{current.tag} {current.name} {2 * current.linked > len(current.text)}"
        slots.append(xxh3_64_intdigest(key.encode(), slots[part.parent]) >> 1)
    return slots


def prose_weight(page: list[Part], block: Part) -> int:
    """Score how strongly a text block indicates that its container holds an article.

    Several paragraphs score higher than a single paragraph of the same total length.
    """
    non_link_chars = len(block.text) - block.linked
    if block.level:
        return min(non_link_chars, 1)
    if block.parent == block.box:
        return math.ceil(non_link_chars**0.75 / 2)
    return math.ceil(max(non_link_chars, page[block.parent].tag == "p") ** 0.75)


def align(wrapper: Wrapper, page: list[Part], slots: list[int]) -> Wrapper:
    """Generalise a wrapper in place to also match this page, and accumulate the page's statistics."""
    text_hashes: dict[int, set[int]] = defaultdict(set)
    for part, slot in zip(page, slots):
        if part.text:
            text_hashes[slot].add(_hash_text(part.text))
    chars = [len(part.text) for part in page]
    blocks = [int(part.tag == TEXT) for part in page]
    for index in range(len(page) - 1, 0, -1):
        chars[page[index].parent] += chars[index]
        blocks[page[index].parent] += blocks[index]

    for index, (part, slot, child_slots) in enumerate(
        zip(page, slots, _child_slot_sequences(page, slots))
    ):
        if (node := wrapper.get(slot)) is None:
            initial_hashes = frozenset(text_hashes.get(slot, ())), _hash_first_word(
                part.text
            )
            node = wrapper[slot] = Node(
                part.tag, part.name, Expression.of_stream(child_slots), *initial_hashes
            )
        elif not node.content.accepts(child_slots):
            node.content = node.content.aligned(Expression.of_stream(child_slots))
        node.count += 1
        node.chars += chars[index]
        node.blocks += blocks[index]
        if part.text:
            node.sentences += part.text.endswith(SENTENCE_ENDS)
            if node.opening is not None and node.opening != _hash_first_word(part.text):
                node.opening = None
            wrapper[slots[part.box]].prose += prose_weight(page, part)

    fingerprint = _hash_text(
        "".join(heapq.nlargest(3, (part.text for part in page), len))
    )
    for slot in set(slots):
        node = wrapper[slot]
        node.pages += 1
        if slot in text_hashes:
            node.distinct += len(text_hashes[slot])
            node.constants &= text_hashes[slot]
        if len(node.witnesses) < 2 * MIN_SUPPORT and fingerprint not in node.witnesses:
            node.witnesses.append(fingerprint)
    return wrapper


def resolve_nodes(wrapper: Wrapper, page: list[Part], slots: list[int]) -> list[Node]:
    """Return each part's wrapper node, falling back to a node built from this page alone."""
    fallback = {} if all(slot in wrapper for slot in slots) else align({}, page, slots)
    return [wrapper.get(slot) or fallback[slot] for slot in slots]


def matches(wrapper: Wrapper, page: list[Part], slots: list[int]) -> bool:
    """Return whether a page matches the wrapper's grammar."""
    return all(
        node is not None
        and node.content.accepts(child_slots)
        and (not part.text or node.varies or _hash_text(part.text) in node.constants)
        for part, node, child_slots in zip(
            page, map(wrapper.get, slots), _child_slot_sequences(page, slots)
        )
    )


def pattern(wrapper: Wrapper) -> str:
    """Render the wrapper in regex-like notation, such as ``<ul>(<li>#SLOT</li>)+</ul>``."""
    bfs_order, rendered = [ROOT], {}
    for slot in bfs_order:
        bfs_order.extend(wrapper[slot].content.tokens)
    for slot in reversed(bfs_order):
        node = wrapper[slot]
        children, optional = node.content.tokens, node.content.optional
        child_patterns = [
            ("({})?" if child in optional else "{}").format(rendered.pop(child))
            for child in children
        ]
        rendered[slot] = "".join(node.content.terms(child_patterns))
        if node.tag == TEXT:
            rendered[slot] = "#SLOT" if node.varies else "#FIXED"
        elif node.tag:
            rendered[slot] = (
                f"<{node.tag}{node.name and '.'}{node.name}>{rendered[slot]}</{node.tag}>"
            )
    return rendered[ROOT]


def _child_slot_sequences(page: list[Part], slots: list[int]) -> list[list[int]]:
    """Return the slots of each part's children."""
    sequences: list[list[int]] = [[] for _ in page]
    for part, slot in zip(page[1:], slots[1:]):
        sequences[part.parent].append(slot)
    return sequences


def _hash_first_word(text: str) -> int:
    return _hash_text(text.partition(" ")[0])


def _hash_text(text: str) -> int:
    return zlib.crc32(text.encode(errors="replace"))
