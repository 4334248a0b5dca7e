"""Extract the main text of web pages using tag-path ratios (based on Wu, Li, Hu and Wu, 2013).

Content is concentrated on a few tag paths with high text and punctuation counts, both in total and
per node. These ratios are smoothed over neighbouring paths, so an article's paragraphs boost its
headings and lists, then combined into one score and compared with the page's highest score.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.llm.batches import (
    Columns,
    apply_text_kernel,
    sanitize_text,
    with_struct_fields,
)
from footfall.llm.html_blocks import FLOW_TAGS, Block, BlockReader, TagPath

_PUNCTUATION = re.compile("[.,;:!?…、。，；：！？]")

# Fraction of a region's ratios propagated to neighbouring regions during smoothing.
_NEIGHBOUR_REGION_WEIGHT = 0.1
# Weight of paths outside the article, when the page marks one up.
_OUTSIDE_ARTICLE_WEIGHT = 0.02
# Weight of paths outside a region with a headline and a run of paragraphs, when one exists.
_AWAY_FROM_HEADLINE_WEIGHT = 0.2
# Minimum number of paragraphs, or bare divs used as paragraphs, that count as body text.
_MIN_RUN = 3


def _unmark_wrappers(paths: list[TagPath], lengths: list[float]) -> None:
    """Clear the boilerplate flag (`is_furniture`) on layout wrappers, in place.

    Any element enclosing the main element or an article's headline is a wrapper, regardless of its
    name. So is a form containing a headline, since some frameworks wrap the whole page in a form,
    and a div containing a headline if its paragraphs make up most of the page's text.
    """
    has_headline = set()
    has_article = set()
    half_length = sum(lengths) / 2
    paragraph_lengths = [lengths[path.number] * (path.tag == "p") for path in paths]
    for path in reversed(paths[1:]):
        paragraph_lengths[path.parent.number] += paragraph_lengths[path.number]
        if path.tag == "h1" or path in has_headline:
            has_headline.add(path.parent)
            is_wrapper = (
                path.tag == "form"
                or path.tag == "div"
                and paragraph_lengths[path.number] > half_length
            )
            path.is_furniture &= not is_wrapper and not path.parent.is_article
        if (
            path.tag == "main"
            or path in has_article
            or path.is_article
            and path in has_headline
        ):
            has_article.add(path.parent)
            path.is_furniture = False


def _get_paths_within(paths: list[TagPath], regions: Iterable[TagPath]) -> set[TagPath]:
    """Return the given regions and all their descendant paths."""
    subtree_paths = set(regions)
    for path in paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _find_headline_regions(paths: Iterable[TagPath]) -> set[TagPath]:
    """Return the parents of `<h1>` paths, excluding the page root."""
    return {path.parent for path in paths if path.tag == "h1" and path.parent.parent}


def _find_secondary_articles(
    paths: list[TagPath], text_paths: set[TagPath]
) -> set[TagPath]:
    """Return the paths in articles without a headline, such as comments and teasers.

    Applies only when the page also has an article with both a headline and a paragraph.
    """
    article_by_path = {None: None}
    for path in paths:
        article_by_path[path] = (
            path if path.tag == "article" else article_by_path[path.parent]
        )
    headline_articles = {
        article_by_path[path] for path in text_paths if path.tag == "h1"
    } - {None}
    if not any(
        path.tag == "p" and article_by_path[path] in headline_articles
        for path in text_paths
    ):
        return set()
    return {
        path
        for path in paths
        if article_by_path[path] and article_by_path[path] not in headline_articles
    }


def _compute_path_weights(paths: list[TagPath], blocks: list[Block]) -> np.ndarray:
    """Compute each path's content weight from the markup. Boilerplate gets a weight of zero."""
    excluded = _get_paths_within(paths, (path for path in paths if path.is_furniture))
    text_paths = {block.path for block in blocks} - excluded
    excluded |= _find_secondary_articles(paths, text_paths)
    body_regions = {
        path.parent
        for path in text_paths
        if path.tag == "p" and path.elements >= _MIN_RUN
    }
    weights = np.array([path not in excluded for path in paths], float)
    for regions, outside_weight in (
        ((path for path in paths if path.is_article), _OUTSIDE_ARTICLE_WEIGHT),
        (_find_headline_regions(text_paths) & body_regions, _AWAY_FROM_HEADLINE_WEIGHT),
    ):
        if (region_paths := _get_paths_within(paths, regions)) & text_paths:
            weights *= [
                1.0 if path in region_paths else outside_weight for path in paths
            ]
    return weights


def _compute_path_ratios(paths: list[TagPath], blocks: list[Block]) -> np.ndarray:
    """Compute each path's non-link text length and punctuation count, in total and per node."""
    counts = []
    for _, text, link_length in blocks:
        length = len(text) - link_length
        # Count the end of a block as punctuation so unpunctuated text still scores above zero.
        counts.append(
            (length, (len(_PUNCTUATION.findall(text)) + 1) * length / len(text), 1)
        )
    totals = np.zeros((len(paths), 3))
    np.add.at(totals, [block.path.number for block in blocks], counts)
    return np.hstack([totals[:, :2], totals[:, :2] / np.maximum(totals[:, 2:], 1)])


def _group_sections_by_headline(paths: list[TagPath]) -> Iterable[list[int]]:
    """Return the path indices of each headline's sibling sections that have no CSS class."""
    headline_regions = _find_headline_regions(paths)
    sections_by_region = defaultdict(list)
    for path in paths:
        if (
            path.tag == "section"
            and not path.has_class
            and path.parent in headline_regions
        ):
            sections_by_region[path.parent].append(path.number)
    return sections_by_region.values()


def _find_innermost_regions(
    paths: list[TagPath], regions: set[TagPath]
) -> set[TagPath]:
    """Return the regions that contain none of the other given regions."""
    ancestors = set()
    for path in reversed(paths[1:]):
        if path in regions or path in ancestors:
            ancestors.add(path.parent)
    return regions - ancestors


def _pool_ratios(
    paths: list[TagPath], ratios: np.ndarray, merge_paths: set[TagPath]
) -> np.ndarray:
    """Pool ratios within each page region and, at reduced weight, across neighbouring regions.

    Body text, repeated elements and `merge_paths` are merged into their enclosing region.
    Classless sections under the same headline share the element-wise maximum of their ratios.
    """
    pooled = ratios.tolist()
    bare_counts = Counter(path.parent for path in paths if path.is_bare)
    for path in reversed(paths[1:]):
        is_repeated = (
            path.elements > 1 or path.is_bare and bare_counts[path.parent] >= _MIN_RUN
        )
        should_merge = path.tag in FLOW_TAGS or is_repeated or path in merge_paths
        weight = (
            1.0 if should_merge and not path.is_article else _NEIGHBOUR_REGION_WEIGHT
        )
        length, n_punct, *per_node = (weight * ratio for ratio in pooled[path.number])
        parent = pooled[path.parent.number]
        parent[:] = (
            parent[0] + length,
            parent[1] + n_punct,
            *map(max, parent[2:], per_node),
        )
    for section_indices in _group_sections_by_headline(paths):
        max_ratios = np.max([pooled[idx] for idx in section_indices], axis=0).tolist()
        for idx in section_indices:
            pooled[idx] = max_ratios
    for path in paths[1:]:
        pooled[path.number] = list(
            map(max, pooled[path.number], pooled[path.parent.number])
        )
    return np.array(pooled)


def _smooth_ratios(paths: list[TagPath], ratios: np.ndarray) -> np.ndarray:
    """Smooth ratios by pooling all descendants of each article or innermost headline region.

    Sections next to that region or elsewhere in the main element are pooled too. Outside an
    article, a standalone text block with a CSS class next to the headline is smoothed separately,
    without merging nested regions.
    """
    article_paths = _get_paths_within(
        paths, (path for path in paths if path.tag == "article")
    )
    text_paths = [path for path in paths if ratios[path.number, 0]]
    headline_regions = (
        _find_innermost_regions(paths, _find_headline_regions(text_paths))
        - article_paths
    )
    containers = {region.parent for region in headline_regions if region.parent.parent}
    containers |= {path for path in paths if path.is_article}
    sections = {
        path
        for path in _get_paths_within(paths, containers) - containers
        if path.tag == "section"
    }
    standalone = {
        path
        for path in text_paths
        if path.parent in headline_regions
        and path.has_class
        and path.tag not in FLOW_TAGS
        if not path.children and ratios[path.number, 0] == ratios[path.number, 2]
    }
    nested = (
        (sections | _get_paths_within(paths, headline_regions))
        - headline_regions
        - standalone
    )
    smoothed = _pool_ratios(paths, ratios, article_paths | nested)
    if indices := [path.number for path in standalone]:
        smoothed[indices] = _pool_ratios(paths, ratios, article_paths)[indices]
    return smoothed


def _flag_link_heavy_paths(paths: list[TagPath], blocks: list[Block]) -> np.ndarray:
    """Return a mask of paths that are mostly link text, excluding paragraphs and headlines."""
    excess_link_length = np.zeros(len(paths))
    for path, text, link_length in blocks:
        excess_link_length[path.number] += (
            2 * link_length - len(text) if path.tag not in ("p", "h1") else 0
        )
    return excess_link_length > 0


def _find_headline_and_lead(
    preceding: list[Block], content: list[Block]
) -> list[Block]:
    """Return the headline and any lead paragraphs from `preceding` if `content` has no headline.

    Paragraphs may separate the headline from the content only if its region contains the content.
    """
    if any(block.path.tag == "h1" for block in content):
        return []
    start = len(preceding) - 1
    while start >= 0 and preceding[start].path.tag == "p":
        start -= 1
    if start < 0 or preceding[start].path.tag != "h1":
        return []
    regions = _find_headline_regions([preceding[start].path])
    is_related = start == len(preceding) - 1 or any(
        region.holds(content[0].path) for region in regions
    )
    return preceding[start:] if is_related else []


def extract_content_blocks(html: str, threshold: float) -> list[str]:
    """Return the text of blocks whose path scores at least `threshold` times the highest score."""
    page = BlockReader(html)
    if not page.blocks:
        return []
    ratios = _compute_path_ratios(page.paths, page.blocks)
    _unmark_wrappers(page.paths, ratios[:, 0].tolist())
    weights = _compute_path_weights(page.paths, page.blocks) * ~_flag_link_heavy_paths(
        page.paths, page.blocks
    )
    scores = _smooth_ratios(page.paths, ratios * weights[:, None]).prod(axis=1) * (
        weights > 0
    )
    is_content = (scores > 0) & (scores >= threshold * scores.max())
    eligible = [block for block in page.blocks if weights[block.path.number]]
    content = [block for block in eligible if is_content[block.path.number]]
    intro = (
        _find_headline_and_lead(eligible[: eligible.index(content[0])], content)
        if content
        else []
    )
    return [block.text for block in intro + content]


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, html: str = "html"
) -> DataFrame:
    """Add `text` (the page's content blocks joined by newlines) and `n_blocks` (their count).

    Menus, headers, footers, sidebars, notices, ads, forms, comments, scripts and hidden elements
    are removed. Character references are decoded, whitespace within a block is collapsed to one
    space, and `<br>` ends a block. All paths tied for the highest score are kept. Null, empty and
    contentless pages yield an empty string, and malformed HTML is parsed on a best-effort basis.
    Ratios are computed per page, so no shuffle is needed.
    """

    def extract_batch(documents: pa.Array) -> Columns:
        blocks = [
            extract_content_blocks(document, threshold)
            for document in documents.to_pylist()
        ]
        return {
            "text": list(map("\n".join, blocks)),
            "n_blocks": list(map(len, blocks)),
        }

    result = apply_text_kernel(
        pages, extract_batch, [sanitize_text(html)], "text string, n_blocks int"
    )
    return with_struct_fields(pages, result)
