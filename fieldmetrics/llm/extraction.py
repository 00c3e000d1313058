"""Extract the main text of web pages using per-host wrapper induction.

A first pass counts each host's class names and ids, so that page-specific ones map to a single slot.
Each task then aligns its pages (see ``wrappers``) and emits one partial row per slot, and Spark merges
those rows by slot. This avoids skew, even for a host with a third of all pages, and a wrapper's size
depends on the number of layouts rather than pages. Finally, each page is matched against its host's
wrapper, whose statistics are used to locate the article (see ``articles``).
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmetrics.llm import wrappers
from fieldmetrics.llm.articles import extract_article_text
from fieldmetrics.llm.expressions import Expression
from fieldmetrics.llm.hosts import map_with_host_lookup, with_host
from fieldmetrics.llm.markup import extract_part_names, parse
from fieldmetrics.llm.tasks import Batches, map_batches, text_slices
from fieldmetrics.llm.wrappers import Node, Wrapper
from fieldmetrics.storage import materialize, materialize_with_cleanup

_SUM_COLUMNS = ("pages", "count", "chars", "blocks", "prose", "sentences", "distinct")
_NODE_SCHEMA = (
    "host string, slot bigint, tag string, name string, content string, constants array<bigint>,"
    f" opening bigint, witnesses array<bigint>, {', '.join(f'{name} bigint' for name in _SUM_COLUMNS)}"
)
# A template name must appear on at least two pages and on at least this fraction of the host's pages.
_MIN_TEMPLATE_RATIO = 0.001
# Above this many buffered nodes, a task flushes its partial wrappers for merging and starts new ones.
_NODES_IN_MEMORY = 100_000


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer wrappers as one row per ``host`` and ``slot``, with the fields of :class:`wrappers.Node`.

    Every part of every page is counted in some slot. Pages without a host have no wrapper.
    """

    def build_wrappers() -> DataFrame:
        host_pages = with_host(pages).filter(F.col("host") != "")
        nodes = materialize(
            map_with_host_lookup(
                host_pages,
                _find_template_names(host_pages),
                _names,
                _infer_wrapper_batches,
                _NODE_SCHEMA,
            )
        )
        # Salted two-stage aggregation limits each group to about the square root of a slot's row count.
        roots = nodes.filter(F.col("slot") == wrappers.ROOT)
        max_rows = roots.groupBy("host").count().agg(F.max("count")).first()[0] or 1
        salt = F.pmod(F.xxhash64("witnesses", "chars"), F.lit(math.isqrt(max_rows)))
        return _merge_nodes(_merge_nodes(nodes.withColumn("salt", salt), "salt"))

    return materialize_with_cleanup(pages.sparkSession, build_wrappers)


def extract_main_text(
    pages: DataFrame, host_wrappers: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and ``text`` (the article's blocks in order, one per line).

    Wrappers are inferred from ``pages`` unless provided. ``fits_wrapper`` indicates whether the page
    matches its wrapper. If it doesn't, or has no host, unrecognized parts are evaluated from the page
    alone rather than dropped. Pages may be of any length and nesting depth, and a null or empty page
    yields empty text. Every input row yields one output row, including duplicates, so empty input yields
    no rows. Other columns are ignored.
    """
    nodes = infer_wrappers(pages) if host_wrappers is None else host_wrappers
    schema = "page_id bigint, url string, text string, fits_wrapper boolean"
    return map_with_host_lookup(
        with_host(pages), nodes, _parse_wrapper_rows, _extract_text_batches, schema
    )


def format_host_wrapper(host_wrappers: DataFrame, host: str) -> str:
    """Format a host's wrapper as a human-readable pattern."""
    rows = host_wrappers.filter(F.col("host") == host).toArrow().to_pylist()
    return wrappers.pattern(_parse_wrapper_rows(rows)[0])


def _find_template_names(pages: DataFrame) -> DataFrame:
    """Return each multi-page host's template names, including the empty name counted on every page."""
    counts = map_batches(
        pages.select("host", "html"),
        _count_names,
        "host string, name string, pages bigint",
    )
    counts = materialize(
        counts.groupBy("host", "name")
        .agg(F.sum("pages").alias("pages"))
        .filter("pages > 1")
    )
    totals = counts.filter(F.col("name") == "").select(
        "host", F.col("pages").alias("all_pages")
    )
    names = counts.join(totals, "host").filter(
        F.col("pages") >= _MIN_TEMPLATE_RATIO * F.col("all_pages")
    )
    return materialize(names.select("host", "name"))


def _merge_nodes(nodes: DataFrame, *extra_keys: str) -> DataFrame:
    constants = F.collect_set("constants")
    opening = F.coalesce("opening", F.lit(-1))
    witnesses = F.sort_array(F.array_distinct(F.flatten(F.collect_set("witnesses"))))
    aggregated = nodes.groupBy("host", "slot", "tag", "name", *extra_keys).agg(
        F.sort_array(F.collect_set("content")).alias("content"),
        F.aggregate(constants, constants[0], F.array_intersect).alias("constants"),
        F.when(F.min(opening) == F.max(opening), F.max("opening")).alias("opening"),
        F.slice(witnesses, 1, 2 * wrappers.MIN_SUPPORT).alias("witnesses"),
        *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
    )
    return map_batches(aggregated.drop(*extra_keys), _align_contents, _NODE_SCHEMA)


def _count_names(batches: Batches) -> Batches:
    for pages in text_slices(batches, "html"):
        host_pages = zip(pages["host"].to_pylist(), pages["html"].to_pylist())
        counts = Counter(
            (host, name)
            for host, html in host_pages
            for name in {"", *extract_part_names(html)}
        )
        yield pa.record_batch(
            [*map(list, zip(*counts)), list(counts.values())], ["host", "name", "pages"]
        )


def _infer_wrapper_batches(
    slices: Iterator[tuple[pa.RecordBatch, list[set[str] | None]]],
) -> Batches:
    wrappers_by_host: dict[str, Wrapper] = defaultdict(dict)
    for pages, name_sets in slices:
        for host, html, template_names in zip(
            pages["host"].to_pylist(), pages["html"].to_pylist(), name_sets
        ):
            page = parse(html, template_names)
            wrappers.align(wrappers_by_host[host], page, wrappers.compute_slots(page))
        if sum(map(len, wrappers_by_host.values())) > _NODES_IN_MEMORY:
            yield _wrappers_to_record_batch(wrappers_by_host)
            wrappers_by_host.clear()
    if wrappers_by_host:
        yield _wrappers_to_record_batch(wrappers_by_host)


def _align_contents(batches: Batches) -> Batches:
    for nodes in batches:
        contents = [
            (
                str(reduce(Expression.aligned, map(Expression.parse, expressions)))
                if expressions[1:]
                else expressions[0]
            )
            for expressions in nodes["content"].to_pylist()
        ]
        column_index = nodes.column_names.index("content")
        yield nodes.set_column(column_index, "content", pa.array(contents, pa.string()))


def _extract_text_batches(
    slices: Iterator[tuple[pa.RecordBatch, list[tuple[Wrapper, set[str] | None]]]],
) -> Batches:
    for pages, host_lookups in slices:
        texts, match_flags = [], []
        for html, (wrapper, template_names) in zip(
            pages["html"].to_pylist(), host_lookups
        ):
            page = parse(html, template_names)
            slots = wrappers.compute_slots(page)
            texts.append(extract_article_text(page, slots, wrapper))
            match_flags.append(wrappers.matches(wrapper, page, slots))
        result = pages.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
        yield result.append_column("fits_wrapper", pa.array(match_flags, pa.bool_()))


def _wrappers_to_record_batch(by_host: dict[str, Wrapper]) -> pa.RecordBatch:
    hosts, slots, nodes = zip(
        *(
            (host, *entry)
            for host, wrapper in by_host.items()
            for entry in wrapper.items()
        )
    )
    digest_list_type = pa.list_(pa.int64())
    return pa.record_batch(
        {
            "host": list(hosts),
            "slot": list(slots),
            "tag": [node.tag for node in nodes],
            "name": [node.name for node in nodes],
            "content": [str(node.content) for node in nodes],
            "constants": pa.array(
                [sorted(node.constants) for node in nodes], digest_list_type
            ),
            "opening": pa.array([node.opening for node in nodes], pa.int64()),
            "witnesses": pa.array([node.witnesses for node in nodes], digest_list_type),
            **{name: [getattr(node, name) for node in nodes] for name in _SUM_COLUMNS},
        }
    )


def _names(rows: list[dict]) -> set[str] | None:
    return {row["name"] for row in rows} or None


def _parse_wrapper_rows(rows: list[dict]) -> tuple[Wrapper, set[str] | None]:
    def parse_node(row: dict) -> Node:
        fields = {
            name: row[name]
            for name in ("tag", "name", "opening", "witnesses", *_SUM_COLUMNS)
        }
        content = Expression.parse(row["content"])
        return Node(content=content, constants=frozenset(row["constants"]), **fields)

    return {row["slot"]: parse_node(row) for row in rows}, _names(rows)
