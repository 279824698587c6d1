"""Extract the main text of web pages using a site style tree.

The pages of a host are merged into one tree, where each node is a section at a given DOM path.
Template boilerplate has the same layout and text on every page, so a node's *presentation
importance* is the entropy of its layouts, and its *content importance* is one minus the entropy of
its text blocks' distribution across pages (Yi, Liu and Li, "Eliminating noisy information in Web
pages for data mining", 2003). Both use counts aggregated by Spark, so no task loads a whole host.

Entropy misses some boilerplate that varies by design, such as comments, and is a weak signal on
small sites. A subtree therefore gets zero importance if its markup declares a boilerplate role.
"""

from __future__ import annotations

import re
from collections import ChainMap, Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lower,
    regexp_extract,
    sha2,
    unhex,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from orderloom.functions.sql import aliased_columns
from orderloom.llm import dom
from orderloom.llm.dom import Element, Page
from orderloom.llm.runtime import (
    apply_arrow_udf,
    map_batches,
    read_table,
    checkpoint_stage,
    sanitize_text,
)

# A node's content weight is this factor raised to its layout count; presentation gets the rest.
_ATTENUATION = 0.9
# Nodes on at least this fraction of a host's pages are joined to all of its pages as one row, at
# most 200 times the size of its mean page. Rarer nodes are joined only to the pages that contain
# them. The ratio does not affect the extracted text.
_COMMON_PAGE_RATIO = 0.005
_MAX_LINK_DENSITY = 0.7
_ROOT = 0
_NUMBER = re.compile(r"[0-9]+")
_HOST_PATTERN = r"^\s*(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"


class _StyleNode(NamedTuple):
    """A style tree node. The defaults describe a node that appears on only one page.

    ``size`` is the mean text length per page, excluding nested sections.
    """

    size: float
    layouts: int = 1
    presentation: float = 1.0
    content: float = 1.0

    def importance(self, content: float) -> float:
        weight = _ATTENUATION**self.layouts
        return (1 - weight) * self.presentation + weight * content


def _hash(text: str, seed: int = 0) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1


def _map_sections(page: Page) -> tuple[dict[Element, int], dict[Element, Element]]:
    """Map each section to its style tree node id, and each element to its enclosing section."""
    root = page.elements[0]
    path_hashes = {root: _ROOT}
    section_of = {root: root}
    for element in page.elements:
        for child, name in zip(element.children, dom.sibling_names(element)):
            path_hashes[child] = _hash(name, path_hashes[element])
            section_of[child] = child if child.kind.is_section else section_of[element]
    return {
        section: path_hashes[section] for section in section_of.values()
    }, section_of


def _count_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Count the pages with each layout and text per node. Numbers in text are normalised to 0."""
    page_counts, weights = Counter(), Counter()
    for site, html in zip(batch["site"].to_pylist(), batch["html"]):
        page = dom.parse(html.as_py())
        node_ids, section_of = _map_sections(page)
        features = {}
        for section, node_id in node_ids.items():
            layout = " ".join([child.kind.label for child in section.children])
            features[site, node_id, True, _hash(layout)] = 1
        for element, section in section_of.items():
            if text := "".join(element.texts).strip():
                features[
                    site, node_ids[section], False, _hash(_NUMBER.sub("0", text))
                ] = len(text)
        page_counts.update(features.keys())
        weights.update(features)
    columns = [*zip(*page_counts), list(page_counts.values()), list(weights.values())]
    names = ["site", "node", "is_layout", "feature", "pages", "weight"]
    yield pa.record_batch([pa.array(column) for column in columns], names)


def _site_hash() -> Column:
    """Return a hash of the URL's host, or null if it has no host."""
    host = lower(regexp_extract("url", _HOST_PATTERN, 1))
    return when(host != "", xxhash64(host)).alias("site")


def build_style_trees(pages: DataFrame) -> DataFrame:
    """Build each host's style tree as rows of ``site``, ``tree`` (a node list) and ``is_common``.

    Every node that appears on more than one page is included. A site's common nodes share one row
    and each rare node gets its own, so row size does not grow with the host's page count.

    Importance scores are smoothed with one extra, unique pseudo-page, so two pages that match by
    chance are not treated as a template.
    """
    site_pages_df = pages.select(
        _site_hash(), sanitize_text("html").alias("html")
    ).where("site IS NOT NULL")
    schema = (
        "site long, node long, is_layout boolean, feature long, pages long, weight long"
    )
    features_df = (
        map_batches(site_pages_df, _count_features, schema)
        .groupBy("site", "node", "is_layout", "feature")
        .agg(*aliased_columns(pages="sum(pages)", weight="sum(weight)"))
    )

    def spread_expr(condition: str) -> str:
        return f"sum(IF({condition}, weight * ln(pages), 0)) / sum(IF({condition}, weight, NULL))"

    def importance_expr(entropy_col: str) -> str:
        return f"round(1 - coalesce({entropy_col}, 0) / ln(pages) * pages / (pages + 1), 6)"

    node_stats_df = features_df.groupBy("site", "node").agg(
        *aliased_columns(
            layouts="count_if(is_layout)",
            layout_spread=spread_expr("is_layout"),
            text_spread=spread_expr("NOT is_layout"),
            characters="sum(IF(is_layout, 0, weight))",
            pages="sum(pages) FILTER (WHERE is_layout)",
        )
    )
    nodes_df = checkpoint_stage(node_stats_df.where("pages > 1"))
    sites_df = nodes_df.where(f"node = {_ROOT}").selectExpr(
        "site", "pages AS site_pages"
    )
    entry_expr = (
        "struct(node, characters / pages AS size, layouts,"
        f" {importance_expr('layout_spread')} AS presentation, {importance_expr('text_spread')} AS content)"
    )
    entries_df = nodes_df.join(sites_df, "site").select(
        "site",
        *aliased_columns(
            entry=entry_expr, is_common=f"pages >= {_COMMON_PAGE_RATIO} * site_pages"
        ),
    )
    common_df = (
        entries_df.where("is_common")
        .groupBy("site")
        .agg(*aliased_columns(tree="collect_list(entry)"))
    )
    rare_df = entries_df.where("NOT is_common").selectExpr(
        "site", "array(entry) AS tree"
    )
    # Checkpoint separately so the common nodes can be broadcast regardless of the rare node count.
    return DataFrame.union(
        checkpoint_stage(common_df).selectExpr("*", "true AS is_common"),
        checkpoint_stage(rare_df).selectExpr("*", "false AS is_common"),
    )


class _ElementRoles:
    """Select ``eligible`` content elements from markup alone, limited to ``main`` if declared."""

    def __init__(self, page: Page):
        self._elements = page.elements
        self.own = {
            element: len("".join(element.texts).strip()) for element in page.elements
        }
        self._excluded = self._declared_furniture()
        self._measure()
        self._pardon_wrapper()
        self.main = self._declared_main()
        content_root = self.main or page.elements[0]
        self.eligible = {content_root}
        for element in page.elements:
            if element.parent in self.eligible and element not in self._excluded:
                if self.main or not self._is_menu(element):
                    self.eligible.add(element)

    def _declared_furniture(self) -> set[Element]:
        """Return elements marked as boilerplate. Headers in an article are exempt as its title."""
        excluded, in_article = set(), set()
        for element in self._elements:
            role = element.kind.role
            if role in ("article", "main") or element.parent in in_article:
                in_article.add(element)
            if (
                role in ("furniture", "suspect")
                or role == "header"
                and element not in in_article
            ):
                excluded.add(element)
        return excluded

    def _measure(self) -> None:
        """Compute text length, link length and title presence per subtree, skipping exclusions."""
        self._size, self._linked = dict(self.own), dict.fromkeys(self._elements, 0)
        self.titled = {
            element for element in self._elements if element.kind.tag == "h1"
        }
        for element in reversed(self._elements[1:]):
            if element not in self._excluded:
                size = self._size[element]
                is_link = element.kind.tag == "a"
                self._size[element.parent] += size
                self._linked[element.parent] += (
                    size if is_link else self._linked[element]
                )
                if element in self.titled or element.kind.role == "main":
                    self.titled.add(element.parent)

    def _pardon_wrapper(self) -> None:
        """Restore a wrapper (e.g. a form or "has-sidebar") with the title and most of the text."""
        root = self._elements[0]
        candidates = [
            e for e in self._elements if e in self.titled and e.kind.role == "suspect"
        ]
        wrapper = max(candidates, key=self._size.get, default=None)
        if (
            wrapper
            and root not in self.titled
            and self._size[wrapper] > self._size[root]
        ):
            while wrapper:
                if wrapper.kind.role != "furniture":
                    self._excluded.discard(wrapper)
                wrapper = wrapper.parent
            self._measure()

    def _declared_main(self) -> Element | None:
        """Return the largest article unless it is a teaser, otherwise the largest main element."""
        reachable = {None}
        elements_by_role = defaultdict(list)
        for element in self._elements:
            if element.parent in reachable and element not in self._excluded:
                reachable.add(element)
                elements_by_role[element.kind.role].append(element)
        for role in ("article", "main"):
            largest = max(elements_by_role[role], key=self._size.get, default=None)
            if largest and (
                role == "main"
                or largest in self.titled
                or 3 * self._size[largest] >= self._size[self._elements[0]]
            ):
                return largest
        return None

    def _is_menu(self, element: Element) -> bool:
        is_mostly_links = (
            self._linked[element] > _MAX_LINK_DENSITY * self._size[element]
        )
        return is_mostly_links and element.kind.is_block and element not in self.titled


class _PagePruner:
    """Prune boilerplate from a page using its site's style tree.

    The *core* is the section with the highest importance-weighted text length across the site.
    """

    def __init__(self, page: Page, tree: Mapping[int, _StyleNode], threshold: float):
        self._threshold = threshold
        self._roles = _ElementRoles(page)
        self._is_titled = page.elements[0] in self._roles.titled
        node_ids, self._section_of = _map_sections(page)
        self._above = {
            section: self._section_of.get(section.parent) for section in node_ids
        }
        self._sizes = dict.fromkeys(node_ids, 0)
        for element in self._roles.eligible:
            self._sizes[self._section_of[element]] += self._roles.own[element]
        self._nodes = {
            s: tree.get(node_id) or _StyleNode(self._sizes[s])
            for s, node_id in node_ids.items()
        }
        self._own = {
            s: node.importance(node.content) for s, node in self._nodes.items()
        }
        self._core = max(
            node_ids, key=lambda s: (self._sizes[s] > 0) * self._usual_weight(s)
        )

    def kept_elements(self) -> set[Element]:
        """Return the elements whose text is included in the output.

        If the core scores below the threshold but looks like an article, the page duplicates others
        on its site. The style tree is then uninformative, so all eligible elements are returned.
        """
        roles = self._roles
        if self._own[self._core] < self._threshold and (roles.main or self._is_titled):
            return roles.eligible
        retained = {
            s for s in self._important_branches() if self._own[s] >= self._threshold
        }
        if not roles.main:
            retained -= self._slots_beside_the_article(retained)
        return {
            element
            for element in roles.eligible
            if self._section_of[element] in retained
        }

    def _usual_weight(self, section: Element) -> float:
        return self._own[section] * self._nodes[section].size

    def _with_ancestors(self, sections: set[Element]) -> set[Element]:
        for section, parent in reversed(self._above.items()):
            if parent and section in sections:
                sections.add(parent)
        return sections

    def _important_branches(self) -> set[Element]:
        """Return the sections left after pruning subtrees with low composite importance.

        Composite importance combines a section's presentation importance with the importance of
        all text in its subtree. The core and its ancestors are never pruned.
        """
        sizes, composite = dict(self._sizes), {}
        weighted_sizes = {
            section: node.content * sizes[section]
            for section, node in self._nodes.items()
        }
        for section, node in reversed(self._nodes.items()):
            composite[section] = node.importance(
                weighted_sizes[section] / max(sizes[section], 1)
            )
            if parent := self._above[section]:
                sizes[parent] += sizes[section]
                weighted_sizes[parent] += sizes[section] * composite[section]
        retained = self._with_ancestors({self._core})
        for section, parent in self._above.items():
            if parent in retained and composite[section] >= self._threshold:
                retained.add(section)
        return retained

    def _slots_beside_the_article(self, retained: set[Element]) -> set[Element]:
        """Return low-weight sections with a fixed layout but varying text, such as rotating ads.

        Sections in the smallest subtree with both the core and a title count as article content.
        """
        titles = {
            self._section_of[e] for e in self._roles.eligible if e.kind.tag == "h1"
        } & retained
        common_ancestors = self._with_ancestors({self._core}) & self._with_ancestors(
            titles
        )
        article = {
            next(
                (s for s in reversed(self._above) if s in common_ancestors), self._core
            )
        }
        for section, parent in self._above.items():
            if parent in article:
                article.add(section)
        min_weight = self._threshold * self._usual_weight(self._core)
        fixed_layout = (
            s
            for s in retained - article
            if self._nodes[s].presentation < self._threshold
        )
        return {
            section
            for section in fixed_layout
            if self._usual_weight(section) < min_weight
        }


def _find_uncommon_nodes(
    sites: pa.Array, common_nodes: pa.Array, pages: pa.Array
) -> pa.Array:
    common_by_site, uncommon_ids = {}, []
    for site, common_ids, html in zip(sites.to_pylist(), common_nodes, pages):
        if site not in common_by_site:
            common_by_site[site] = set(common_ids.as_py())
        node_ids, _ = _map_sections(dom.parse(html.as_py()))
        uncommon_ids.append(list(set(node_ids.values()) - common_by_site[site]))
    return pa.array(uncommon_ids, pa.list_(pa.int64()))


def _lookup_rare_trees(
    pages: DataFrame, common_df: DataFrame, rare_df: DataFrame
) -> DataFrame:
    """Return each page's rare nodes as ``rare_tree``, keyed by ``site`` and ``digest``.

    Only pages from hosts that have rare nodes are parsed.
    """
    sites_df = common_df.join(rare_df.select("site").distinct(), "site", "left_semi")
    site_pages_df = pages.join(
        sites_df.selectExpr("site", "tree.node AS common_nodes"), "site"
    )
    inputs = col("site"), col("common_nodes"), sanitize_text("html")
    uncommon_ids = apply_arrow_udf(_find_uncommon_nodes, "array<long>", *inputs)
    lookup_keys_df = site_pages_df.select(
        "site", "digest", explode(uncommon_ids).alias("node")
    )
    entries_df = rare_df.selectExpr("site", "tree[0].node AS node", "tree[0] AS entry")
    matched_df = lookup_keys_df.join(entries_df, ["site", "node"])
    return checkpoint_stage(
        matched_df.groupBy("site", "digest").agg(
            *aliased_columns(rare_tree="collect_set(entry)")
        )
    )


def _index_by_node(tree: pa.ListScalar) -> dict[int, _StyleNode]:
    return {entry.pop("node"): _StyleNode(**entry) for entry in tree.as_py() or ()}


def _extract_text_batch(
    sites: pa.Array,
    trees: pa.Array,
    rare_trees: pa.Array,
    pages: pa.Array,
    threshold: float,
) -> pa.Array:
    common_by_site, texts = {}, []
    for site, common, rare, html in zip(sites.to_pylist(), trees, rare_trees, pages):
        if site not in common_by_site:
            common_by_site[site] = _index_by_node(common)
        tree = (
            ChainMap(common_by_site[site], _index_by_node(rare))
            if rare.is_valid
            else common_by_site[site]
        )
        page = dom.parse(html.as_py())
        retained = _PagePruner(page, tree, threshold).kept_elements() | {None}
        texts.append(
            " ".join("".join([text for e, text in page.texts if e in retained]).split())
        )
    return pa.array(texts, pa.string())


def extract_main_text(
    pages: DataFrame, style_trees: DataFrame | None = None, threshold: float = 0.3
) -> DataFrame:
    """Extract main content from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Subtrees with importance below ``threshold`` are pruned. Character references are decoded, and
    whitespace and block boundaries are collapsed to single spaces. If ``style_trees`` is omitted,
    it is built from ``pages``.

    Null ``html`` yields an empty string. Pages with no host or no style tree are filtered by markup
    alone. Duplicate rows are preserved, and other columns are ignored.
    """
    trees_df = build_style_trees(pages) if style_trees is None else style_trees
    common_df = trees_df.where("is_common")
    rare_df = trees_df.where("NOT is_common")
    # Join on a hash of the HTML, which determines the nodes; page_id may be null or duplicated.
    digest = unhex(sha2("html", 256)).alias("digest")
    keyed_df = pages.select("page_id", "url", "html", _site_hash(), digest)
    with_rare_df = keyed_df.join(
        _lookup_rare_trees(keyed_df, common_df, rare_df), ["site", "digest"], "left"
    )
    with_trees_df = with_rare_df.join(common_df, "site", "left")
    inputs = col("site"), col("tree"), col("rare_tree"), sanitize_text("html")
    text = apply_arrow_udf(
        partial(_extract_text_batch, threshold=threshold), "string", *inputs
    )
    extracted_df = with_trees_df.select("page_id", "url", text.alias("text"))
    return extracted_df.withColumn("n_chars", length("text").cast("long"))


def page_main_texts(spark: SparkSession, location: str) -> DataFrame:
    """Read the ``pages`` table and extract each page's main text, removing site boilerplate."""
    return extract_main_text(
        read_table(spark, location, "pages", "page_id", "url", "html")
    )
