"""Main-text extraction from web pages using per-host wrapper induction.

Each task aligns its pages into one partial wrapper per host. Only the partial wrappers are shuffled and merged,
so even a host with a third of all pages causes no skew. A second pass applies the wrappers to the pages. Each
wrapper is sent to Python once per worker or per bucket of pages, never once per page.
"""

from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import lru_cache, partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, StructType

from plantlake.config import get_shuffle_partitions
from plantlake.llm.articles import ArticleExtractor, PageMismatchError
from plantlake.llm.columns import text_or_empty, expand_struct
from plantlake.llm.markup import parse
from plantlake.llm.tasks import prepare_workers
from plantlake.llm.urls import extract_host
from plantlake.llm.wrappers import Term
from plantlake.operators.joins import Lookup

_WRAPPER_SCHEMA = "host string, wrapper binary"
_MAX_CACHED_HOSTS = 128
_MERGE_FAN_IN = 64
_FOLD_INTERVAL_PAGES = 64
_BUCKETS_PER_PARTITION = 8

SerializedWrapper = tuple[str, bytes]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return (
        (host.as_py(), value.as_py())
        for batch in batches
        for host, value in zip(*batch.columns)
    )


def _to_record_batches(
    wrappers: Iterator[SerializedWrapper],
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(wrappers, _MAX_CACHED_HOSTS)):
        yield pa.record_batch(
            list(map(list, zip(*chunk))),
            pa.schema({"host": pa.string(), "wrapper": pa.binary()}),
        )


def _fold_if_oversized(wrapper: Term, max_terms: int) -> None:
    if any(islice(wrapper.walk(), max_terms, None)):
        wrapper.fold()


def _build_partial_wrappers(
    max_terms: int, pages: Iterable[tuple[str, str]]
) -> Iterator[SerializedWrapper]:
    """Yield partial wrappers per host, flushing the least recently used host whenever the cache overflows."""
    wrappers: dict[str, Term] = {}
    for host, html in pages:
        wrappers[host] = wrapper = wrappers.pop(host, Term())
        wrapper.add_page(parse(html))
        if wrapper.occurrences % _FOLD_INTERVAL_PAGES == 0:
            _fold_if_oversized(wrapper, max_terms)
        if len(wrappers) > _MAX_CACHED_HOSTS:
            wrapper = wrappers.pop(lru_host := next(iter(wrappers)))
            yield lru_host, wrapper.pack()
    yield from ((host, wrapper.pack()) for host, wrapper in wrappers.items())


def _merge_wrappers(
    max_terms: int, is_last_merge: bool, by_host: Iterable[SerializedWrapper]
) -> Iterator[SerializedWrapper]:
    for host, partial_wrappers in groupby(by_host, itemgetter(0)):
        merged = Term()
        for _, serialized in partial_wrappers:
            _fold_if_oversized(merged, max_terms)
            merged.add_wrapper(Term.unpack(serialized))
        if is_last_merge:
            merged.fold()
        yield host, merged.pack()


def infer_wrappers(
    pages: DataFrame, max_terms: int = 2000, url: str = "url", html: str = "html"
) -> DataFrame:
    """Infer one ``wrapper`` per ``host`` from all of its pages. Inspect one with ``str(Term.unpack(wrapper))``.

    Pages with no host or no HTML are skipped. All other pages are aligned, regardless of size. Page-specific labels
    and rare markup within articles are folded at the end, so wrapper size plateaus as a host's page count grows.
    To save memory, a wrapper is also folded whenever a size check finds more than ``max_terms`` terms.
    """
    prepare_workers(pages.sparkSession)

    def align_partitions(df: DataFrame, align_fn: partial) -> DataFrame:
        return df.mapInArrow(
            lambda batches: _to_record_batches(align_fn(_iter_rows(batches))),
            _WRAPPER_SCHEMA,
        )

    valid_pages = pages.select(
        extract_host(url).alias("host"), col(html).alias("html")
    ).filter("host != '' AND html != ''")
    wrappers = align_partitions(
        valid_pages, partial(_build_partial_wrappers, max_terms)
    )
    for partition_keys in (["host", spark_partition_id() % _MERGE_FAN_IN], ["host"]):
        by_host = wrappers.repartition(*partition_keys).sortWithinPartitions("host")
        wrappers = align_partitions(
            by_host, partial(_merge_wrappers, max_terms, len(partition_keys) == 1)
        )
    return wrappers


@lru_cache(_MAX_CACHED_HOSTS)
def _load_extractor(wrapper: bytes) -> ArticleExtractor:
    return ArticleExtractor(Term.unpack(wrapper))


def _extract_page_text(html: str, wrapper: bytes | None) -> str:
    if wrapper:
        with suppress(PageMismatchError):
            return "\n\n".join(_load_extractor(wrapper).read(parse(html)))
    fallback_wrapper = Term.unpack(wrapper) if wrapper else Term()
    page = parse(html)
    fallback_wrapper.add_page(page)
    return "\n\n".join(ArticleExtractor(fallback_wrapper).read(page))


def _extract_with_broadcast(
    pages: DataFrame, wrappers: DataFrame, url: str, html: str
) -> DataFrame:
    """Extract text by broadcasting the wrappers to avoid shuffling pages. The caller must check that they are small."""
    by_host = pages.sparkSession.sparkContext.broadcast(dict(wrappers.collect()))

    @arrow_udf("string")
    def extract_texts(hosts: pa.Array, htmls: pa.Array) -> pa.Array:
        page_wrappers = map(by_host.value.get, hosts.to_pylist())
        return pa.array(
            (
                _extract_page_text(page.as_py(), wrapper)
                for page, wrapper in zip(htmls, page_wrappers)
            ),
            pa.string(),
        )

    return expand_struct(
        pages,
        struct(extract_texts(extract_host(url), text_or_empty(html)).alias("text")),
    )


def _bucket_pages_by_host(pages: DataFrame, wrappers: DataFrame, url: str) -> DataFrame:
    """Group pages into salted buckets per ``host``, each preceded by a single copy of the host's ``wrapper``.

    Each input row is packed into a ``page`` struct with positional field names. A host's bucket count is
    proportional to its page count, which spreads skewed hosts across many tasks.
    """
    columns = [col(f"`{name.replace('`', '``')}`") for name in pages.columns]
    page = struct(
        *(column.alias(f"_{position}") for position, column in enumerate(columns))
    ).alias("page")
    hashable_positions = [
        i
        for i, field in enumerate(pages.schema)
        if isinstance(field.dataType, NumericType | StringType)
    ]
    keyed_pages = pages.select(extract_host(url).alias("host"), page)

    host_counts = keyed_pages.groupBy("host").count()
    total_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(pages.sparkSession)
    host_fraction = col("count") / host_counts.agg(F.sum("count")).scalar()
    skewed_hosts = Lookup(
        host_counts.select(
            "host", ceil(host_fraction * total_buckets).alias("runs")
        ).filter("runs > 1"),
        "host",
    )
    n_buckets = coalesce("runs", lit(1))
    salted_pages = skewed_hosts.join(keyed_pages).withColumn(
        "run", pmod(xxhash64(*(f"page._{i}" for i in hashable_positions)), n_buckets)
    )
    replicated_wrappers = skewed_hosts.join(wrappers).withColumn(
        "run", explode(sequence(lit(0), n_buckets - 1))
    )
    combined = salted_pages.unionByName(
        replicated_wrappers, allowMissingColumns=True
    ).repartition("host", "run")
    return combined.sortWithinPartitions("host", "run", isnotnull("page")).select(
        "host", "wrapper", "page"
    )


def _extract_from_buckets(
    html_position: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_wrapper: dict[str, bytes] = {}
    for batch in batches:
        texts = []
        for host, wrapper, page in zip(
            batch["host"].to_pylist(), batch["wrapper"], batch["page"]
        ):
            if page.is_valid:
                texts.append(
                    _extract_page_text(
                        page[html_position].as_py() or "", current_wrapper.get(host)
                    )
                )
            else:
                current_wrapper = {host: wrapper.as_py()}
        yield pa.record_batch(
            {"page": batch["page"].drop_null(), "text": pa.array(texts, pa.string())}
        )


def _extract_with_shuffle(
    pages: DataFrame, wrappers: DataFrame, url: str, html: str
) -> DataFrame:
    """Extract text by co-partitioning pages with their wrappers, so a task processes one wrapper at a time."""
    bucketed = _bucket_pages_by_host(pages, wrappers, url)
    extract_fn = partial(
        _extract_from_buckets,
        [name.lower() for name in pages.columns].index(html.lower()),
    )
    extracted = bucketed.mapInArrow(
        extract_fn, StructType([bucketed.schema["page"]]).add("text", "string")
    )
    passthrough_columns = [
        col(f"page._{i}").alias(name)
        for i, name in enumerate(pages.columns)
        if name.lower() != "text"
    ]
    return extracted.select(*passthrough_columns, "text")


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's full article, excluding menus, notices, ads, forms and reader comments.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks are joined by
    a blank line. ``wrappers`` may come from an earlier crawl; by default they are inferred from ``pages``.
    A page that doesn't match its host's wrapper is aligned with it first, and a page with no host or wrapper
    uses a wrapper built from that page alone. Null or empty HTML, and pages with no article, yield an empty string.
    Ties between candidate articles go to the first. There is no limit on page length, depth or number of classes.
    """
    prepare_workers(pages.sparkSession)
    wrappers = (
        infer_wrappers(pages, url=url, html=html) if wrappers is None else wrappers
    )
    wrapper_lookup = Lookup(wrappers.select("host", "wrapper"), "host")
    return (
        _extract_with_broadcast if wrapper_lookup.is_small else _extract_with_shuffle
    )(pages, wrapper_lookup.rows, url, html)
