"""Extract the main text of web pages using a per-site style tree.

Pages from the same host are merged into one tree, where elements with the same path share a node. Nodes
with similar layout and text across many pages have low entropy and are treated as boilerplate
(Yi, Liu and Li, "Eliminating noisy information in web pages for data mining", 2003). The tree is built
with aggregations, so even a very large host is distributed across all tasks.

Entropy cannot distinguish rotating ads or user comments from an article, and gives no signal for
single-page hosts. Those cases rely on markup: semantic tags, roles, class names, links and the headline.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    lower,
    regexp_extract,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from bursar.llm.batches import iter_slices, text_or_empty
from bursar.llm.html_outline import TextBlock, LayoutNode, parse_outline, stable_hash
from bursar.llm.page_pruning import NodeImportance, extract_article_text
from bursar.plans.workspace import materialize

_FEATURES_SCHEMA = """struct<layout: bigint, styles: array<struct<node: bigint, style: bigint>>,
    texts: array<struct<node: bigint, wording: bigint, chars: bigint, prose: bigint>>>"""
_OUTLINE_SCHEMA = """struct<layout: bigint, branches: array<struct<parent: int, node: bigint, style: bigint, kind: int>>,
    blocks: array<struct<branch: int, text: string, link_chars: int, heading: int>>>"""
_PRUNE_BATCH_SIZE = 256


def extract_main_text(
    pages: DataFrame, threshold: float = 0.4, name: str = "text"
) -> DataFrame:
    """Replace the ``html`` column with each page's article text, as a single line.

    Null or empty pages produce an empty string. Pages whose ``url`` has no host are grouped as one site,
    and duplicate rows count as separate pages. Other columns are preserved, except that an existing ``name``
    column is overwritten. Branches scoring below ``threshold`` times the article's importance are pruned.
    """

    def prune_pages(outlines: pa.Array, trees: pa.Array) -> pa.Array:
        texts = []
        for offset in range(0, len(trees), _PRUNE_BATCH_SIZE):
            columns = (outlines.field("branches"), outlines.field("blocks"), trees)
            for branches, blocks, nodes in zip(
                *(
                    _structs_to_tuples(column[offset : offset + _PRUNE_BATCH_SIZE])
                    for column in columns
                )
            ):
                tree = {node: NodeImportance(*metrics) for node, *metrics in nodes}
                outline = [LayoutNode(*branch) for branch in branches], [
                    TextBlock(*block) for block in blocks
                ]
                texts.append(extract_article_text(*outline, tree, threshold))
        return pa.array(texts, pa.string())

    features = materialize(
        pages.select(
            _map_page_outlines(_extract_features, _FEATURES_SCHEMA).alias("features")
        ).select("features.*")
    )
    trees = materialize(
        _trees_by_layout(features, materialize(build_style_tree(features)))
    )
    passthrough_columns = struct("*").dropFields("html")
    page_outlines = pages.select(
        passthrough_columns.alias("page"),
        _map_page_outlines(_to_outline_row, _OUTLINE_SCHEMA).alias("outline"),
    )
    joined = page_outlines.join(trees, col("outline.layout") == col("layout"), "left")
    text = arrow_udf(prune_pages, "string")("outline", "tree")
    return joined.select(col("page").withField(name, text).alias("page")).select(
        "page.*"
    )


def build_style_tree(features: DataFrame) -> DataFrame:
    """Return ``node`` and the :class:`NodeImportance` fields for every node of every site.

    Presentation importance is the entropy of a node's styles. Content importance is one minus the
    length-weighted mean entropy of its text blocks' distribution across pages. Both use the site's page
    count plus one as the logarithm base, so that a few copies of an article are not mistaken for
    boilerplate.
    """
    site_expr = "styles[0].node AS site"
    log_bases = features.groupBy(expr(site_expr)).agg(expr("ln(count(*) + 1) AS base"))
    presentation_stats = (
        features.selectExpr(site_expr, "inline(styles)")
        .groupBy("site", "node", "style")
        .count()
        .groupBy("site", "node")
        .agg(
            expr("count(*) AS styles"),
            expr("sum(count) AS pages"),
            expr(
                "ln(sum(count)) - sum(count * ln(count)) / sum(count) AS style_entropy"
            ),
        )
    )
    content_stats = (
        features.selectExpr("inline(texts)")
        .groupBy("node", "wording")
        .agg(
            expr("count(*) AS pages"),
            expr("sum(chars) AS chars"),
            expr("sum(prose) AS prose"),
        )
        .groupBy("node")
        .agg(
            expr("sum(chars * ln(pages)) / sum(chars) AS text_entropy"),
            expr("sum(prose) AS prose"),
        )
    )
    return (
        presentation_stats.join(content_stats, "node", "left")
        .join(materialize(log_bases), "site")
        .selectExpr(
            "node",
            "styles",
            "round(style_entropy / base, 9) AS presentation",
            "round(1 - coalesce(text_entropy, 0) / base, 9) AS content",
            "coalesce(prose, 0) / pages AS prose",
        )
    )


def _trees_by_layout(features: DataFrame, nodes: DataFrame) -> DataFrame:
    """Collect the style tree nodes used by each layout. Each list is bounded by the size of one page."""
    layout_nodes = features.selectExpr(
        "layout", "explode(styles.node) AS node"
    ).distinct()
    node_metrics = struct("node", *NodeImportance._fields)
    return (
        layout_nodes.join(nodes, "node")
        .groupBy("layout")
        .agg(collect_list(node_metrics).alias("tree"))
    )


def _map_page_outlines(
    func: Callable[[list[LayoutNode], list[TextBlock]], tuple], return_type: str
) -> Column:
    """Return a column that parses each page and applies ``func`` to its outline."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def parse_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for html, hosts in batches:
            hosts = iter(hosts.to_pylist())
            for html_slice in iter_slices(html):
                yield pa.array(
                    [
                        func(*parse_outline(page, next(hosts)))
                        for page in html_slice.to_pylist()
                    ],
                    arrow_type,
                )

    host = regexp_extract(
        lower(text_or_empty("url")),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:]*)",
        1,
    )
    return arrow_udf(parse_batches, return_type)(text_or_empty("html"), host)


def _extract_features(branches: list[LayoutNode], blocks: list[TextBlock]) -> tuple:
    """Extract the style and text features that a page contributes to its site's style tree.

    Texts that differ only in their numbers hash to the same feature. Purely numeric blocks are skipped
    because they are data rather than boilerplate, however often they recur.
    """
    styles = {branch.node: branch.style for branch in branches}
    char_counts = Counter()
    non_link_counts = Counter()
    for block in blocks:
        normalized_text = re.sub("[0-9]+", "0", block.text)
        if "0" in normalized_text and re.fullmatch(r"[\W0]+", normalized_text):
            continue
        feature = branches[block.branch].node, stable_hash(normalized_text)
        char_counts[feature] += len(block.text)
        non_link_counts[feature] += len(block.text) - block.link_chars
    return (
        _layout_hash(branches),
        list(styles.items()),
        [
            (*feature, char_counts[feature], non_link_counts[feature])
            for feature in char_counts
        ],
    )


def _to_outline_row(branches: list[LayoutNode], blocks: list[TextBlock]) -> tuple:
    return _layout_hash(branches), branches, blocks


def _layout_hash(branches: list[LayoutNode]) -> int:
    """Hash a page's distinct node ids, so that pages with the same nodes share a layout key."""
    return stable_hash(str(sorted({branch.node for branch in branches})))


def _structs_to_tuples(list_array: pa.ListArray) -> list[list[tuple]]:
    """Convert Arrow lists of structs to Python lists of tuples."""
    rows = list(
        zip(
            *(
                field.to_numpy(zero_copy_only=False).tolist()
                for field in list_array.flatten().flatten()
            )
        )
    )
    offsets = (list_array.offsets.to_numpy() - list_array.offsets[0].as_py()).tolist()
    return [rows[start:end] for start, end in zip(offsets, offsets[1:])]
