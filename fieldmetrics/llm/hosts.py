"""Per-host lookup data for page-processing tasks, delivered once per task."""

from collections.abc import Callable, Iterable, Iterator
from functools import cache, partial
from itertools import groupby
from typing import TypeVar

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldmetrics.llm.tasks import Batches, map_batches, text_slices
from fieldmetrics.storage import materialize

Known = TypeVar("Known")
_Slices = Iterator[tuple[pa.RecordBatch, list[Known]]]

_BROADCAST_BYTES = 16 << 20
_SHARE_BYTES = 16 << 20


def with_host(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``host`` and ``html``. A missing host or HTML becomes an empty string."""
    url = F.col("url").cast("string")
    host = F.lower(
        F.regexp_extract(
            url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1
        )
    )
    nullable_columns = {
        "host": host,
        "html": F.make_valid_utf8(F.col("html").cast("string")),
    }
    columns = [
        F.coalesce(value, F.lit("")).alias(name)
        for name, value in nullable_columns.items()
    ]
    return pages.select(F.col("page_id").cast("bigint"), url, *columns)


def map_with_host_lookup(
    pages: DataFrame,
    table: DataFrame,
    build: Callable[[list[dict]], Known],
    func: Callable[[_Slices], Batches],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of pages, pairing each page with the result of ``build`` on its host's rows.

    A small lookup ``table`` is broadcast to avoid shuffling the pages. Otherwise each host's pages are salted
    into buckets of bounded size, and each bucket is co-partitioned with one copy of the host's lookup rows.
    """
    entries = table.select("host", F.struct("*").alias("entry"))
    entry_sizes = entries.groupBy("host").agg(
        F.sum(F.octet_length(F.to_json("entry"))).alias("size")
    )
    if (entry_sizes.agg(F.sum("size")).first()[0] or 0) <= _BROADCAST_BYTES:
        broadcast_table = pages.sparkSession.sparkContext.broadcast(
            table.toArrow().sort_by("host")
        )
        input_df, lookup_func = pages, partial(
            _lookup_from_broadcast, broadcast_table, build
        )
    else:
        input_df, lookup_func = _partition_by_salted_host(
            pages, entries, entry_sizes
        ), partial(_lookup_from_salted_partitions, build)
    return map_batches(input_df, lambda batches: func(lookup_func(batches)), schema)


def _partition_by_salted_host(
    pages: DataFrame, entries: DataFrame, entry_sizes: DataFrame
) -> DataFrame:
    """Co-partition pages and lookup entries by host and salt, sorting the entries first.

    The target bucket size is at least the size of the host's entries, so the extra replicas never take
    more space than the pages.
    """
    host_sizes = (
        pages.groupBy("host")
        .agg(F.sum(F.octet_length("html")).alias("html"))
        .join(entry_sizes, "host", "left")
    )
    max_salt = F.floor(F.col("html") / F.greatest("size", F.lit(_SHARE_BYTES))).alias(
        "last_share"
    )
    skewed_hosts = materialize(
        host_sizes.select("host", max_salt).filter("last_share > 0")
    )
    max_salt = F.zeroifnull("last_share")
    page_salt = F.pmod(F.xxhash64("page_id", "url", "html"), max_salt + 1)
    all_salts = F.explode(F.sequence(F.lit(0), max_salt))
    salted_pages = pages.join(skewed_hosts, "host", "left").withColumn(
        "share", page_salt
    )
    replicated_entries = entries.join(skewed_hosts, "host", "left").withColumn(
        "share", all_salts
    )
    combined = salted_pages.unionByName(
        replicated_entries, allowMissingColumns=True
    ).repartition("host", "share")
    return combined.sortWithinPartitions("host", "share", F.isnull("entry"))


def _lookup_from_broadcast(
    shared: Broadcast, build: Callable[[list[dict]], Known], batches: Batches
) -> _Slices:
    table: pa.Table = shared.value
    spans = {host: span for host, *span in _iter_key_runs(table["host"].to_pylist())}
    get_host_data = cache(lambda host: build(table.slice(*spans[host]).to_pylist()))
    default = build([])
    for pages in text_slices(batches, "html"):
        yield pages, [
            get_host_data(host) if host in spans else default
            for host in pages["host"].to_pylist()
        ]


def _lookup_from_salted_partitions(
    build: Callable[[list[dict]], Known], batches: Batches
) -> _Slices:
    current_key, entries, cached_data = None, [], []
    for batch in text_slices(batches, "html"):
        host_data = []
        keys = zip(
            batch["host"].to_pylist(),
            batch["share"].to_pylist(),
            batch["entry"].is_null().to_pylist(),
        )
        for (*salted_key, is_page), offset, length in _iter_key_runs(keys):
            if salted_key != current_key:
                current_key = salted_key
                entries = []
                cached_data = []
            if is_page:
                cached_data = cached_data or [build(entries)]
                host_data += cached_data * length
            else:
                entries += batch["entry"].slice(offset, length).to_pylist()
        if host_data:
            yield batch.filter(batch["entry"].is_null()), host_data


def _iter_key_runs(keys: Iterable) -> Iterator[tuple]:
    """Yield ``(key, offset, length)`` for each run of consecutive equal keys."""
    offset = 0
    for key, run in groupby(keys):
        length = sum(1 for _ in run)
        yield key, offset, length
        offset += length
