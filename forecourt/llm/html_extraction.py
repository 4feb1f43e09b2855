"""Extract the main text of web pages using a wrapper induced from all pages of the same host.

The wrapper captures what a single page cannot: which text belongs to the template, which lists are menus, and which
part of the layout holds the content that varies from page to page.

Each task first pre-aggregates its pages into one partial wrapper per host and shape (page structure), and only these
are shuffled. They are merged by tree aggregation, with fewer buckets per host at each level. This spreads even the
largest host over many tasks and makes the merge order independent of the partitioning. The wrappers are then joined
to the pages.

All hosts are handled the same way regardless of size: each gets one host-level wrapper, plus one for each layout
shared by several pages. Labels unique to one page, such as a heading's slug, are pruned, because that page provides
the same statistics a wrapper would store. Wrapper size therefore grows with shared structure, not with page count.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, reduce
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from forecourt.llm.expressions import text_or_empty, unique_column_name, url_host
from forecourt.llm.html_tokens import HEADINGS, Block, parse
from forecourt.llm.tasks import (
    BATCH_BYTES,
    map_partitions,
    make_row_udf,
    shuffle_partitions,
    configure_for_text,
)
from forecourt.llm.wrappers import GROUP, TEXT, Term, generalise, induce, match
from forecourt.sources.scratch import materialize

_BUCKETS_PER_HOST = (2**16, 2**8, 1)
_SHAPES_SCHEMA = "host string, layout string, shape binary, wrapper binary, pages bigint, labels array<string>, bucket bigint"
_PARTIAL_WRAPPERS_SCHEMA = "host string, layout string, bucket bigint, shape binary, wrapper binary, pages bigint, terms bigint"
# Sentinel layout key under which all pages of a host are merged. It sorts before every other key.
_HOST_LEVEL_LAYOUT = ""
_PROSE_TAGS = HEADINGS | {TEXT, "p", "pre", "blockquote", "ul", "ol", "dl", "figure"}
# Template text must be identical on at least this many pages, and on at least half of the host's pages.
_MIN_TEMPLATE_PAGES = 3
# A container is treated as a menu if its link density exceeds this ratio.
_MENU_LINK_RATIO = 0.8


def learn_wrappers(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    max_terms: int = 4000,
) -> DataFrame:
    """Return one row per ``host`` with its ``wrapper``, readable by `Term.from_bytes`. Pages with no host are skipped.

    ``layouts`` holds the sorted keys of ``layout_wrappers``. ``is_large`` flags hosts with more than ``max_terms``
    terms in total. Their wrappers are sent once per task instead of with every page; the extracted text is the same.
    """
    configure_for_text(pages.sparkSession)
    host_pages = pages.select(
        url_host(col(url_column)).alias("host"), _valid_utf8_html(html_column)
    ).filter("host != ''")
    shapes = materialize(
        map_partitions(host_pages, _induce_wrappers_by_shape, _SHAPES_SCHEMA)
    )
    labels = shapes.select("host", "shape", "pages", explode("labels").alias("label"))
    label_counts = labels.groupBy("host", "label").agg(
        F.sum("pages").alias("pages"), F.min("shape").alias("shape")
    )
    unshared_labels = (
        label_counts.filter("pages = 1")
        .groupBy("host", "shape")
        .agg(collect_list("label").alias("lone"))
    )
    annotated = shapes.join(unshared_labels, ["host", "shape"], "left")
    partials = map_partitions(
        annotated.select("host", "layout", "bucket", "shape", "wrapper", "lone"),
        _prune_unshared_elements,
        _PARTIAL_WRAPPERS_SCHEMA,
    )
    for num_buckets in _BUCKETS_PER_HOST:
        bucketed = partials.withColumn(
            "bucket", col("bucket") % num_buckets
        ).repartition("host", "layout", "bucket")
        partials = map_partitions(
            bucketed.sortWithinPartitions("host", "layout", "bucket", "shape"),
            _merge_wrappers,
            _PARTIAL_WRAPPERS_SCHEMA,
        )

    eligible = partials.filter(
        (col("layout") == _HOST_LEVEL_LAYOUT) | (col("pages") >= _MIN_TEMPLATE_PAGES)
    )
    sorted_wrappers = sort_array(collect_list(struct("layout", "wrapper")))
    layouts = F.slice(sorted_wrappers, 2, size(sorted_wrappers))
    host_wrappers = eligible.groupBy("host").agg(
        sorted_wrappers[0]["wrapper"].alias("wrapper"),
        layouts["layout"].alias("layouts"),
        layouts["wrapper"].alias("layout_wrappers"),
        (F.sum("terms") > max_terms).alias("is_large"),
    )
    return materialize(host_wrappers)


def extract_main_text(
    pages: DataFrame,
    url_column: str = "url",
    html_column: str = "html",
    wrappers: DataFrame | None = None,
) -> DataFrame:
    """Add a ``text`` column with the article's blocks in page order, entities decoded and whitespace collapsed.

    Pass ``wrappers`` from a previous `learn_wrappers` call to skip learning them from these pages.

    Null, empty or textless HTML yields an empty string, and malformed HTML is repaired. A page with a null URL or an
    unknown host is used as its own wrapper. Duplicate rows are preserved, and empty input gives empty output.
    """
    configure_for_text(pages.sparkSession)
    wrappers = (
        learn_wrappers(pages, url_column, html_column) if wrappers is None else wrappers
    )
    site = col(site_column := unique_column_name(pages, "site"))
    extracted = col(extracted_column := unique_column_name(pages, "own"))
    host = url_host(col(url_column))
    html = _valid_utf8_html(html_column)
    small_hosts = wrappers.filter("NOT is_large").select(struct("*").alias(site_column))
    joined = pages.join(small_hosts, host == site["host"], "left")
    large_hosts = wrappers.filter("is_large").drop("is_large")
    wrapper_columns = site["wrapper"], site["layouts"], site["layout_wrappers"]
    if large_hosts.isEmpty():
        return joined.withColumn(
            "text", make_row_udf(_make_extractor, "string", html, *wrapper_columns)
        ).drop(site_column)

    digest = sha2(html, 256)
    texts = _extract_texts_by_host(
        large_hosts,
        pages.select(host.alias("host"), digest.alias("page"), html.alias("html")),
    )
    text_structs = materialize(texts.select(struct("*").alias(extracted_column)))
    joined = joined.join(
        text_structs,
        (host == extracted["host"]) & (digest == extracted["page"]),
        "left",
    )
    fallback_text = make_row_udf(
        _make_extractor,
        "string",
        when(extracted.isNull(), html).otherwise(""),
        *wrapper_columns,
    )
    return joined.withColumn("text", coalesce(extracted["text"], fallback_text)).drop(
        site_column, extracted_column
    )


def _make_extractor() -> Callable[..., str]:
    """Return a function that extracts a page's text using its layout's wrapper.

    It falls back to the host-level wrapper if the layout is rare or all of its pages are duplicates.
    """
    load_wrapper = lru_cache(maxsize=256)(Term.from_bytes)

    def extract(
        html: str,
        wrapper: bytes | None,
        layouts: Sequence | None,
        layout_wrappers: Sequence | None,
    ) -> str:
        page = induce(parse(html))
        if wrapper is not None:
            index = bisect_left(layouts, layout := _layout_key(page))
            if index < len(layouts) and layouts[index] == layout:
                match(page, load_wrapper(layout_wrappers[index]))
                if any(
                    term.constant is None or term.pages == 1
                    for term in page.walk()
                    if term.tag == TEXT
                ):
                    return _extract_page_text(page)
                page = induce(parse(html))
            match(page, load_wrapper(wrapper))
        return _extract_page_text(page)

    return extract


def _extract_texts_by_host(host_wrappers: DataFrame, pages: DataFrame) -> DataFrame:
    """Extract the ``text`` of each distinct page of the given hosts.

    A host's wrapper row is replicated to each of its buckets and sorted ahead of the bucket's pages.
    """
    num_buckets = shuffle_partitions(pages.sparkSession)
    replicated_wrappers = host_wrappers.withColumn(
        "bucket", explode(sequence(lit(0), lit(num_buckets - 1)))
    )
    distinct_pages = pages.join(
        host_wrappers.select("host"), "host", "left_semi"
    ).distinct()
    combined = replicated_wrappers.unionByName(
        distinct_pages.withColumn("bucket", pmod(F.hash("page"), num_buckets)),
        allowMissingColumns=True,
    )
    ordered = combined.repartition("host", "bucket").sortWithinPartitions(
        "host", "bucket", asc_nulls_first("page")
    )

    def extract_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        extract = _make_extractor()
        current_wrappers = None
        for host, page, html, *wrapper_fields in rows:
            if page is None:
                current_wrappers = wrapper_fields
            else:
                yield host, page, extract(html, *current_wrappers)

    rows = ordered.select(
        "host", "page", "html", "wrapper", "layouts", "layout_wrappers"
    )
    return map_partitions(
        rows, extract_partition, "host string, page string, text string"
    )


def main_text(html: str, wrapper: Term | None = None) -> str:
    """Extract the main text of a single page."""
    page = induce(parse(html))
    if wrapper:
        match(page, wrapper)
    return _extract_page_text(page)


def _extract_page_text(page: Term) -> str:
    selector = _ContentSelector(max(_MIN_TEMPLATE_PAGES, page.pages / 2))
    if not selector.weight(selector.declared_region(page)):
        # Nothing varies in the content region, so the host's pages are duplicates. Disable template detection.
        selector = _ContentSelector(page.pages + 1)
    blocks = [
        block
        for region in selector.content(page)
        for block in selector.blocks(region, region is not page)
    ]
    return " ".join(block.text for block in sorted(blocks))


class _ContentSelector:
    """Selects a page's main content using the wrapper statistics attached to its terms."""

    def __init__(self, template_pages: float):
        self.template_pages = template_pages

    def is_template(self, term: Term) -> bool:
        return term.constant is not None and term.pages >= self.template_pages

    def weight(self, term: Term) -> float:
        """Return the average number of non-template, non-link characters per occurrence of the term."""
        if term.tag == TEXT:
            return (
                0
                if self.is_template(term)
                else (term.chars - term.link_chars) / term.count
            )
        return sum(self.shares(term))

    def shares(self, term: Term) -> list[float]:
        """Return each child's contribution to the weight. A list of records, such as comments, counts as one record."""
        return [
            self.weight(c)
            * (max(1, c.count / max(term.count, 1)) if _is_prose(c) else 1)
            for c in term.children
        ]

    def declared_region(self, page: Term) -> Term:
        """Return the page's single ``article`` element, falling back to ``main`` and then to the whole page."""
        candidates = [
            term
            for term in page.walk()
            if term.tag in ("article", "main") and not term.repeated
        ]
        return max(
            candidates,
            key=lambda term: (term.tag == "article", self.weight(term)),
            default=page,
        )

    def headlines(self, term: Term) -> list[Term]:
        return [node for node in term.walk() if node.tag == "h1" and self.weight(node)]

    def content(self, page: Term) -> list[Term]:
        """Descend to the main content container and return it, preceded by the headlines of earlier siblings."""
        region, headlines = self.declared_region(page), []
        while (
            region.tag != "article"
            and (index := self.box_with_content(region)) is not None
        ):
            headlines += [
                headline
                for sibling in region.children[:index]
                for headline in self.headlines(sibling)
            ]
            region = region.children[index]
        return [*headlines, region]

    def box_with_content(self, region: Term) -> int | None:
        """Return the index of the child holding the main content, or None if the content is spread across children.

        A child with a headline and body text is preferred over one with the majority of the weight.
        """
        weights = self.shares(region)
        children = region.children
        body_text_weight = sum(
            weight for weight, child in zip(weights, children) if _is_body_text(child)
        )
        if not any(weights) or body_text_weight > sum(weights) / 10:
            return None

        def has_headline_and_body(container: Term) -> bool:
            return bool(self.headlines(container)) and any(
                term.repeated and _is_body_text(term) for term in container.walk()
            )

        best_index = max(
            range(len(children)),
            key=lambda i: (has_headline_and_body(children[i]), weights[i]),
        )
        candidate = children[best_index]
        is_repeated = (
            candidate.repeated
            and candidate.tag != "article"
            or _has_similar_sibling(candidate, children)
        )
        is_dominant = (
            has_headline_and_body(candidate) or weights[best_index] > sum(weights) / 2
        )
        return (
            best_index
            if is_dominant and not is_repeated and not _is_prose(candidate)
            else None
        )

    def blocks(self, term: Term, keep_headings: bool) -> Iterator[Block]:
        """Yield the text blocks under a term, excluding menus and template text."""
        for child in term.children:
            if keep_headings and child.tag in HEADINGS:
                yield from (block for node in child.walk() for block in node.blocks)
            elif child.tag == TEXT:
                yield from () if self.is_template(child) else child.blocks
            elif (
                child.tag in ("p", *HEADINGS)
                or child.link_chars <= _MENU_LINK_RATIO * child.chars
            ):
                yield from self.blocks(child, keep_headings)


def _is_text_only(term: Term) -> bool:
    return all(child.tag == TEXT for child in term.children)


def _is_prose(term: Term) -> bool:
    if term.tag == GROUP:
        return all(map(_is_prose, term.children))
    return term.tag in _PROSE_TAGS or term.repeated and _is_text_only(term)


def _is_body_text(term: Term) -> bool:
    return _is_prose(term) and term.tag not in HEADINGS


def _has_similar_sibling(term: Term, siblings: list[Term]) -> bool:
    """Check whether a sibling has the same label and so may continue the term's content.

    Unnamed containers can share a label by chance, so they only count if they contain nothing but text.
    """
    return (_is_text_only(term) or not term.is_layout) and sum(
        sibling.label == term.label for sibling in siblings
    ) > 1


def _valid_utf8_html(column_name: str) -> Column:
    return make_valid_utf8(text_or_empty(column_name))


def _induce_wrappers_by_shape(pages: Iterator[tuple]) -> Iterator[tuple]:
    """Pre-aggregate a partition's pages by host and shape, flushing whenever the buffer exceeds its size limit."""
    buffer, estimated_bytes = {}, 0

    def flush() -> Iterator[tuple]:
        while buffer:
            (host, shape), term = buffer.popitem()
            labels = sorted({node.label for node in term.walk()})
            yield host, _layout_key(term), sha256(
                shape
            ).digest(), term.to_bytes(), term.pages, labels, zlib.crc32(shape)

    for host, html in pages:
        page = induce(parse(html))
        for term in page.walk():
            term.blocks = []
        key = host, str(page).encode()
        if key in buffer:
            generalise(buffer[key], page)
        else:
            buffer[key], estimated_bytes = page, estimated_bytes + 8 * len(
                key[1]
            ) + len(host)
        if estimated_bytes > BATCH_BYTES:
            estimated_bytes = 0
            yield from flush()
    yield from flush()


def _prune_unshared_elements(shapes: Iterator[tuple]) -> Iterator[tuple]:
    """Drop elements whose label is unique to one page, and emit each partial wrapper for its layout and its host."""
    for host, layout, bucket, shape, serialized, unshared_labels in shapes:
        wrapper, unshared_labels = Term.from_bytes(serialized), set(
            unshared_labels or ()
        )
        for term in reversed(wrapper.walk()):
            term.children = [
                c
                for c in term.children
                if (c.children if c.tag == GROUP else c.label not in unshared_labels)
            ]
        fields = (
            bucket,
            shape,
            wrapper.to_bytes() if unshared_labels else serialized,
            wrapper.pages,
            len(wrapper.walk()),
        )
        yield from ((host, scope, *fields) for scope in (layout, _HOST_LEVEL_LAYOUT))


def _merge_wrappers(parts: Iterator[tuple]) -> Iterator[tuple]:
    """Merge sorted partial wrappers sequentially into one wrapper per host, layout and bucket."""
    for (host, layout, bucket), rows in groupby(parts, itemgetter(0, 1, 2)):
        wrapper = Term("body", "body", pages=0, count=0)
        for _, shape_rows in groupby(rows, itemgetter(3)):
            generalise(
                wrapper,
                reduce(generalise, (Term.from_bytes(row[4]) for row in shape_rows)),
            )
        yield host, layout, bucket, bucket.to_bytes(
            4
        ), wrapper.to_bytes(), wrapper.pages, len(wrapper.walk())


def _layout_key(page: Term) -> str:
    """Hash a page's outermost containers down to the first branching level, ignoring headings and body text."""
    outline, containers = [], [page]
    while len(containers) == 1:
        containers = [child for child in containers[0].children if not _is_prose(child)]
        outline.append(sorted({container.label for container in containers}))
    return sha256(repr(outline).encode()).hexdigest()[:16]
