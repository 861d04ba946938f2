"""Extract the main text of web pages using a site style tree.

The pages of a host are merged into one tree whose nodes represent element positions in the host's layout. Template
boilerplate has the same structure and text on every page, while article content varies. A node's importance is
therefore the entropy, across the host's pages, of its presentation (its sequence of children) and of its content (its
direct text). Low-importance subtrees are pruned from each page.

Entropy cannot detect boilerplate that changes on every page, such as ads and comments, or any on a single-page host.
Markup heuristics cover these cases: elements labeled as boilerplate are also removed, and link text has no importance.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellfade.llm.columns import text_of, unique_column_name
from cellfade.llm.dom import LIST_TAGS, TEXT_TAGS, Element, Page
from cellfade.llm.joins import fits_broadcast, left_join_lookup
from cellfade.llm.words import Words, lengths_to_offsets, mix64, make_text_udf
from cellfade.sources.workspace import materialize

# Each additional style of a node shifts weight from its children's importance to its own presentation entropy.
_ATTENUATION = 0.9

# Length of the word-bigram MinHash signature that represents a node's text, regardless of text length.
_N_MIN_HASHES = 4

# A child with at least this share of its parent's importance-weighted text is the better article candidate.
_DOMINANT_SHARE = 0.6

# A headline belongs to the nearest container whose other text reaches this share of the page's largest prose block.
_BODY_SHARE = 0.25

# Default (style count, presentation importance, content importance) for a node that appears on only one page.
_UNIQUE_NODE_IMPORTANCE = (1, 1.0, 1.0)

# A child with one of these tags marks its parent as article content. Rows and cells are excluded as they may be layout.
_PROSE_TAGS = TEXT_TAGS - {"tr", "td"} | {"ul", "ol", "dl"}

_ARTICLE_WORDS = frozenset(["article", "entry", "post", "story"])

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_OBSERVATIONS_TYPE = "array<struct<node: bigint, is_content: boolean, variant: bigint>>"

Importances = Mapping[int, tuple[int, float, float]]


def build_site_style_tree(
    pages: DataFrame, *, url: str = "url", html: str = "html"
) -> DataFrame:
    """Return one row per ``node`` shared by multiple pages of a host, keyed by a hash of its host and DOM path.

    Each row has ``n_pages``, ``n_styles``, and the ``presentation`` and ``content`` importance scores, which range from
    0 (identical on all pages) to 1 (different on each). Content importance is the mean entropy of a few MinHash values
    over word bigrams, ignoring digits, so a footer scores low even if its date, title or author varies by page.

    Only hashes are shuffled, and they are pre-aggregated in each task, so large hosts need no skew handling.
    """
    observations = pages.select(
        F.inline(
            make_text_udf(_extract_observations, _OBSERVATIONS_TYPE)(
                *_html_and_host(html, url)
            )
        )
    )
    variant_counts = observations.groupBy("node", "is_content", "variant").agg(
        F.count("*").alias("n")
    )

    def entropy(condition: Column, n_per_page: int = 1) -> Column:
        n = F.when(condition, F.col("n"))
        return F.coalesce(
            1
            - F.try_divide(
                F.sum(n * F.log(n)), F.sum(n) * F.log(F.sum(n) / n_per_page)
            ),
            F.lit(1.0),
        )

    is_content = F.col("is_content")
    nodes = variant_counts.groupBy("node").agg(
        F.sum(F.when(~is_content, F.col("n"))).alias("n_pages"),
        F.count_if(~is_content).alias("n_styles"),
        F.round(entropy(~is_content), 6).alias("presentation"),
        F.round(entropy(is_content, _N_MIN_HASHES), 6).alias("content"),
    )
    return nodes.filter("n_pages > 1")


def extract_main_text(
    pages: DataFrame, *, url: str = "url", html: str = "html", threshold: float = 0.5
) -> DataFrame:
    """Add ``text``, the article extracted from each full page, without menus, notices, ads, forms, comments or markup.

    Character references are decoded, whitespace is collapsed, and blocks are joined in document order. A subtree is
    pruned if none of its elements reaches ``threshold`` times the page's maximum importance. Plain paragraphs, lists
    and tables inside the article are kept even if they also appear on other pages.

    Null or empty HTML yields empty text, and malformed markup is parsed on a best-effort basis. A page whose URL has no
    host is scored in isolation, and duplicate rows get identical text. Pages are scanned twice and shuffled only if the
    tree is too large to broadcast. Empty input returns an empty DataFrame. Other columns are preserved, but an existing
    ``text`` column is overwritten.
    """
    tree = materialize(build_site_style_tree(pages, url=url, html=html).drop("n_pages"))
    source, host = _html_and_host(html, url)
    if fits_broadcast(tree, "node"):
        broadcast_tree = pages.sparkSession.sparkContext.broadcast(
            {node: tuple(scores) for node, *scores in tree.collect()}
        )
        extract_udf = make_text_udf(
            lambda sources, hosts: _extract_batch_text(
                sources, hosts, [broadcast_tree.value] * len(sources), threshold
            ),
            "string",
        )
        return pages.withColumn("text", extract_udf(source, host))

    def extract_with_page_nodes(
        sources: pa.Array, hosts: pa.Array, nodes: pa.Array
    ) -> pa.Array:
        trees = [
            {entry["node"]: tuple(entry["value"].values()) for entry in row or ()}
            for row in nodes.to_pylist()
        ]
        return _extract_batch_text(sources, hosts, trees, threshold)

    page_key = F.sha2(F.concat_ws(" ", text_of(url), source), 256)
    nodes_col = unique_column_name(pages, "_nodes")
    page_nodes = pages.select(
        page_key.alias("key"),
        F.inline(
            make_text_udf(_extract_observations, _OBSERVATIONS_TYPE)(source, host)
        ),
    )
    page_nodes = materialize(page_nodes.select("key", "node").distinct())
    score_lookup = tree.selectExpr(
        "node AS key", "struct(n_styles, presentation, content) AS value"
    )
    matched_nodes = left_join_lookup(
        page_nodes, "value", F.col("node"), score_lookup, F.col("key"), is_small=False
    ).filter("value IS NOT NULL")
    scores_by_page = matched_nodes.groupBy("key").agg(
        F.collect_list(F.struct("node", "value")).alias("value")
    )
    salt_key = F.concat_ws(
        ",", *(text_of(name) for name in pages.columns if name != html)
    )
    joined = left_join_lookup(
        pages, nodes_col, page_key, scores_by_page, salt_key, is_small=False
    )
    return joined.withColumn(
        "text",
        make_text_udf(extract_with_page_nodes, "string")(
            source, host, F.col(nodes_col)
        ),
    ).drop(nodes_col)


def _html_and_host(html: str, url: str) -> tuple[Column, Column]:
    """Return the page's HTML as valid UTF-8 and the lowercase host from its URL."""
    return F.make_valid_utf8(text_of(html)), F.regexp_extract(
        F.lower(F.make_valid_utf8(text_of(url))), _HOST_PATTERN, 1
    )


def _hash(text: str | bytes, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text, seed) >> 1


def _compute_node_ids(elements: list[Element], host: str) -> list[int]:
    """Return each element's node id. Same-label siblings share an id if they are text elements other than ``td``."""
    node_ids = [_hash(host)]
    sibling_counts = Counter()
    for element in elements[1:]:
        path_segment = element.label
        if element.tag not in TEXT_TAGS or element.tag == "td":
            sibling_counts[element.parent, path_segment] += 1
            path_segment = (
                f"{path_segment}#{sibling_counts[element.parent, path_segment]}"
            )
        node_ids.append(_hash(path_segment, node_ids[element.parent]))
    return node_ids


def _extract_observations(sources: pa.Array, hosts: pa.Array) -> pa.Array:
    """For each page, return the style hash of every node and the MinHash features of nodes that have text."""
    observations, node_texts = [], defaultdict(list)
    for row, (source, host) in enumerate(zip(sources.to_pylist(), hosts.to_pylist())):
        elements, styles = Page(source).elements if host else [], {}
        for node, element in zip(_compute_node_ids(elements, host), elements):
            styles[node] = _hash(
                "/".join(elements[child].label for child in element.children),
                styles.get(node, 0),
            )
            if element.texts:
                node_texts[row, node] += element.texts
        observations.append([(node, False, style) for node, style in styles.items()])
    for (row, node), features in zip(
        node_texts,
        _compute_min_hashes([" ".join(fragments) for fragments in node_texts.values()]),
    ):
        observations[row] += [(node, True, feature) for feature in features]
    return pa.array(
        observations,
        pa.list_(
            pa.struct(
                {"node": pa.int64(), "is_content": pa.bool_(), "variant": pa.int64()}
            )
        ),
    )


def _compute_min_hashes(texts: list[str]) -> list[list[int]]:
    """Compute each text's MinHash signature. Start and end markers ensure that every text has at least one bigram."""
    words = Words.of(
        pa.array(
            [f"^ {text} $".encode().translate(None, b"0123456789") for text in texts],
            pa.binary(),
        )
    )
    bigram_hashes = words.window_hashes(2)[1]
    offsets = lengths_to_offsets(words.counts - 1)[:-1]
    min_hashes = [
        np.minimum.reduceat(mix64(bigram_hashes, seed), offsets)
        for seed in range(_N_MIN_HASHES)
    ]
    return np.column_stack(min_hashes).view(np.int64).tolist()


def _extract_batch_text(
    sources: pa.Array, hosts: pa.Array, trees: list[Importances], threshold: float
) -> pa.Array:
    rows = zip(sources.to_pylist(), hosts.to_pylist(), trees)
    return pa.array(
        [
            _extract_page_text(Page(source), host, tree, threshold)
            for source, host, tree in rows
        ],
        pa.string(),
    )


def _extract_page_text(
    page: Page, host: str, tree: Importances, threshold: float
) -> str:
    """Join the text blocks in the page's article, skipping boilerplate and low-importance subtrees."""
    elements = page.elements
    is_boilerplate = _flag_boilerplate(page.elements)
    char_counts, weights, max_scores = _score_subtrees(
        elements,
        is_boilerplate,
        [
            tree.get(node, _UNIQUE_NODE_IMPORTANCE)
            for node in _compute_node_ids(elements, host)
        ],
    )
    is_important = [score >= threshold * max_scores[0] for score in max_scores]
    article_idx = _find_article(
        elements, weights if weights[0] else char_counts, char_counts, is_important
    )
    content_indices = {article_idx}
    for idx in range(article_idx + 1, len(elements)):
        element = elements[idx]
        is_plain = article_idx > 0 and (
            element.label in TEXT_TAGS or element.label in LIST_TAGS
        )
        if (
            element.parent in content_indices
            and not is_boilerplate[idx]
            and (is_important[idx] or is_plain)
        ):
            content_indices.add(idx)
    return " ".join(text for idx, text in page.blocks if idx in content_indices)


def _flag_boilerplate(elements: list[Element]) -> list[bool]:
    """Flag elements in subtrees that the markup identifies as boilerplate, exempting wrappers of the main content."""
    char_counts = [sum(map(len, element.texts)) for element in elements]
    headline_counts = [element.tag in ("h1", "main") for element in elements]
    for idx in range(len(elements) - 1, 0, -1):
        char_counts[elements[idx].parent] += char_counts[idx]
        headline_counts[elements[idx].parent] += headline_counts[idx]
    is_boilerplate, in_article = [False], [False]
    for idx, element in enumerate(elements[1:], start=1):
        words = element.label.split()
        in_article.append(
            in_article[element.parent]
            or element.tag == "main"
            or not _ARTICLE_WORDS.isdisjoint(words)
        )
        is_banner = "header" in words and not in_article[idx]
        if headline_counts[idx]:
            is_wrapper = element.tag in ("article", "main") or (
                not is_banner and char_counts[idx] > 0.5 * char_counts[0]
            )
        else:
            is_layout = element.tag == "div" and len(element.children) > 1
            is_wrapper = (
                is_layout
                and not headline_counts[0]
                and char_counts[idx] > 0.9 * char_counts[0]
            )
        is_boilerplate.append(
            is_boilerplate[element.parent]
            or ((element.is_aside or is_banner) and not is_wrapper)
        )
    return is_boilerplate


def _score_subtrees(
    elements: list[Element], is_boilerplate: list[bool], importances: list[tuple]
) -> tuple[list, list, list]:
    """Return each subtree's character count, importance-weighted character count and maximum composite importance."""
    char_counts = [0] * len(elements)
    weights = [0.0] * len(elements)
    max_scores = [0.0] * len(elements)
    for idx in range(len(elements) - 1, -1, -1):
        if is_boilerplate[idx]:
            continue
        element, (n_styles, presentation, content) = elements[idx], importances[idx]
        direct_chars = sum(map(len, element.texts))
        char_counts[idx] += direct_chars
        weights[idx] += content * max(direct_chars - element.link_chars, 0)
        if char_counts[idx]:
            attenuation = _ATTENUATION**n_styles if element.children else 1
            composite = (1 - attenuation) * presentation + attenuation * weights[
                idx
            ] / char_counts[idx]
            max_scores[idx] = max(max_scores[idx], composite if weights[idx] else 0)
        if idx:
            char_counts[element.parent] += char_counts[idx]
            weights[element.parent] += weights[idx]
            max_scores[element.parent] = max(
                max_scores[element.parent], max_scores[idx]
            )
    return char_counts, weights, max_scores


def _find_article(
    elements: list[Element], weights: list, char_counts: list, is_important: list[bool]
) -> int:
    """Return the index of the innermost container with most of the important text around the page's headline."""
    current = _find_headline_container(elements, weights, char_counts, is_important)
    while elements[current].tag != "article":
        children = [
            child
            for child in elements[current].children
            if is_important[child] and char_counts[child]
        ]
        best = max(children, key=weights.__getitem__, default=None)
        if (
            best is None
            or weights[best] < _DOMINANT_SHARE * weights[current]
            or not elements[best].children
        ):
            break
        has_prose = any(elements[child].tag in _PROSE_TAGS for child in children)
        has_title = any(
            _has_headline(elements, child) for child in children if child < best
        )
        if elements[best].tag != "article" and (has_prose or has_title):
            break
        current = best
    return current


def _find_headline_container(
    elements: list[Element], weights: list, char_counts: list, is_important: list[bool]
) -> int:
    """Find the highest-weighted container of a headline and its text, falling back to main, article, then the body."""

    def prose_weight(idx: int) -> float:
        wrappers = (
            k
            for k in elements[idx].children
            if elements[k].children and elements[k].tag not in _PROSE_TAGS
        )
        return weights[idx] - sum(weights[child] for child in wrappers)

    min_weight = _BODY_SHARE * max(map(prose_weight, range(len(elements))))
    headline_weights = [
        weight * (element.tag == "h1") for element, weight in zip(elements, weights)
    ]
    for idx in range(len(elements) - 1, 0, -1):
        headline_weights[elements[idx].parent] += headline_weights[idx]
    containers, candidates = [0], set()
    for idx, element in enumerate(elements[1:], start=1):
        container = containers[element.parent]
        in_article = elements[container].tag == "article"
        if (
            element.tag == "h1"
            and char_counts[idx]
            and (in_article or is_important[idx])
        ):
            candidates.add(container)
        has_body_text = (
            element.tag == "article"
            or weights[idx] - headline_weights[idx] >= min_weight
        )
        containers.append(idx if has_body_text and not in_article else container)
    for tag in ("main", "article"):
        candidates = candidates or {
            k
            for k, element in enumerate(elements)
            if element.tag == tag and weights[k] >= min_weight > 0
        }
    return max(sorted(candidates), key=weights.__getitem__, default=0)


def _has_headline(elements: list[Element], idx: int) -> bool:
    return any(elements[child].tag == "h1" for child in elements[idx].children)
