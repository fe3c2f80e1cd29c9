"""Extract the main text of web pages using composite text density.

Based on Sun, Song and Liao, "DOM based content extraction via text density" (2011). Article content
has many characters per tag and little link text. Each element is scored by this density, and the
element with the highest sum of child densities is selected as the article. The minimum density on
its path from the body is the threshold for selecting additional content.
"""

from __future__ import annotations

import itertools
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame

from cinelake.llm.batches import with_arrow_columns, sanitize_text
from cinelake.llm.html_tree import BLOCK_TAGS, PageTree

# Tags that can contain a whole article. Others, such as sections or lists, contain only part of one.
CONTAINER_TAGS = set("article body center div form main td".split())
LANDMARK_TAGS = ("article", "main")

# Additional content must reach this fraction of the maximum density sum.
MIN_PART_RATIO = 0.25


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the article extracted from `html`.

    Text blocks are kept in document order and separated by blank lines. Menus, headers, footers,
    sidebars, notices, ads, forms, scripts, styles and user comments are removed. Character
    references are decoded, and whitespace within a block is collapsed. Malformed HTML is parsed on
    a best-effort basis. Null, empty and textless pages produce an empty string.
    """

    def extract_batch(htmls: pa.Array) -> dict[str, list[str]]:
        return {"text": [extract_article(html) for html in htmls.to_pylist()]}

    return with_arrow_columns(
        pages, extract_batch, "text string", sanitize_text("html")
    )


def extract_article(html: str) -> str:
    """Extract the article text from a single page."""
    page = PageTree(html.removeprefix("\ufeff"))
    is_candidate = _content_mask(page)
    is_content = Densities(page, is_candidate).content()
    runs = [
        (block_id, text)
        for element_idx, block_id, text in page.runs
        if is_content[element_idx]
    ]
    blocks = (
        " ".join("".join(text for _, text in block_runs).split())
        for _, block_runs in itertools.groupby(runs, key=lambda run: run[0])
    )
    return "\n\n".join(filter(None, blocks))


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, weighted to penalize link text and link tags."""
    if not chars:
        return 0.0
    base = log(
        chars / max(chars - link_chars, 1) * link_chars + page_link_ratio * chars + e
    )
    return (
        chars / tags * log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


class Densities:
    """Composite `density` and sum of child densities (`total`) for each candidate element."""

    def __init__(self, page: PageTree, is_candidate: list[bool]):
        self.elements = page.elements
        self.shown = is_candidate
        self.headlines = [
            idx
            for idx, el in enumerate(page.elements)
            if el.tag == "h1" and is_candidate[idx]
        ]
        size = len(page.elements)
        direct_chars = _count_direct_chars(page, is_candidate)
        chars = direct_chars.copy()
        link_chars = [count * el.in_link for count, el in zip(chars, page.elements)]
        tags = [1] * size
        link_tags = [int(el.tag == "a") for el in page.elements]
        # Clamp the ratio so the logarithm base stays above 1 on pages without links.
        link_ratio = max(sum(link_chars) / max(sum(chars), 1), 0.01)

        self.density = [0.0] * size
        self.total = [0.0] * size
        self.best_within = list(range(size))
        for idx in reversed(range(size)):
            if not is_candidate[idx]:
                continue
            element, stats = page.elements[idx], (chars, tags, link_chars, link_tags)
            self.density[idx] = composite_density(
                *(counts[idx] for counts in stats), link_ratio
            )
            if element.tag in BLOCK_TAGS and not element.in_link:
                # Treat text directly inside a block as an additional child.
                self.total[idx] += composite_density(
                    direct_chars[idx], 1, 0, 0, link_ratio
                )
            if self.total[idx] > self.total[self.best_within[idx]]:
                self.best_within[idx] = idx
            if idx:
                parent = element.parent
                best = self.best_within[idx]
                for counts in stats:
                    counts[parent] += counts[idx]
                self.total[parent] += self.density[idx]
                parent_best = self.best_within[parent]
                if parent_best == parent or self.total[best] >= self.total[parent_best]:
                    self.best_within[parent] = best

    def content(self) -> list[bool]:
        """Return a mask of the elements that belong to the article."""
        best = self._container(self.best_within[self._scope()])
        path = self._path(best)
        threshold = min(self.density[idx] for idx in path)
        # If a landmark encloses the densest element, select the whole landmark as the article.
        landmarks = [idx for idx in path if self.elements[idx].tag in LANDMARK_TAGS]
        selected = {landmarks[0] if landmarks else best}

        is_dense = [True] * len(self.elements)
        for idx, element in enumerate(self.elements):
            is_dense[idx] = is_dense[element.parent] and self.density[idx] >= threshold
            subtree_best = self.best_within[idx]
            is_large = self.total[subtree_best] >= MIN_PART_RATIO * self.total[best]
            if is_dense[idx] and is_large and (element.in_article or not landmarks):
                selected.add(subtree_best)
        # Headlines are too short to meet the threshold and often directly precede the container.
        ancestors = path[1:-1][:2]
        selected.update(
            headline
            for headline in self.headlines
            if self.elements[headline].parent in ancestors
        )

        is_content = [False] * len(self.elements)
        for idx, element in enumerate(self.elements):
            is_content[idx] = self.shown[idx] and (
                idx in selected or is_content[element.parent]
            )
        return is_content

    def _scope(self) -> int:
        """Return the search root: the landmark enclosing the only headline, otherwise the body."""
        path = self._path(self.headlines[0]) if len(self.headlines) == 1 else []
        return next((idx for idx in path if self.elements[idx].tag in LANDMARK_TAGS), 0)

    def _path(self, idx: int) -> list[int]:
        """Return the indices of an element and its ancestors, up to the body."""
        path = [idx]
        while path[-1]:
            path.append(self.elements[path[-1]].parent)
        return path

    def _container(self, idx: int) -> int:
        """Return the closest article container among an element and its ancestors."""
        for ancestor in self._path(idx):
            element = self.elements[ancestor]
            if element.tag in CONTAINER_TAGS or (
                element.tag == "section" and not element.parent
            ):
                return ancestor


def _count_direct_chars(page: PageTree, mask: list[bool]) -> list[int]:
    chars = [0] * len(page.elements)
    for element_idx, _, text in page.runs:
        chars[element_idx] += len(text.strip()) * mask[element_idx]
    return chars


def _content_mask(page: PageTree) -> list[bool]:
    """Return a mask of the elements outside boilerplate, link menus and excluded subtrees.

    Tag and class names can give false positives, such as a `with-sidebar` wrapper or a form around
    the whole page. An element that contains a headline or landmark and most of the page's non-link
    text is therefore not treated as boilerplate.
    """
    elements = page.elements
    chars = _count_direct_chars(
        page, _outside_marked_subtrees(page, [el.is_excluded for el in elements])
    )
    non_link_chars = [count * (not el.in_link) for count, el in zip(chars, elements)]
    links = [int(el.tag == "a") for el in elements]
    landmarks = [int(el.tag in (*LANDMARK_TAGS, "h1")) for el in elements]
    for idx in range(len(elements) - 1, 0, -1):
        for counts in (chars, non_link_chars, links, landmarks):
            counts[elements[idx].parent] += counts[idx]

    def is_boilerplate(idx: int) -> bool:
        element = elements[idx]
        if element.is_furniture and not (
            landmarks[idx] and 2 * non_link_chars[idx] > non_link_chars[0]
        ):
            return True
        is_list = element.tag in ("div", "ul", "ol") and not landmarks[idx]
        return is_list and links[idx] > 2 and 5 * non_link_chars[idx] < chars[idx]

    return _outside_marked_subtrees(
        page, [el.is_excluded or is_boilerplate(i) for i, el in enumerate(elements)]
    )


def _outside_marked_subtrees(page: PageTree, is_marked: list[bool]) -> list[bool]:
    """Return a mask of the elements that are unmarked and have no marked ancestor."""
    is_outside = [True] * len(is_marked)
    for idx, element in enumerate(page.elements):
        is_outside[idx] = is_outside[element.parent] and not is_marked[idx]
    return is_outside
