"""Extract a page's article text by pruning boilerplate branches using the site's style tree."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from bursar.llm.html_outline import (
    ARTICLE,
    CELL,
    GROUPING,
    MAIN,
    NOISE,
    TextBlock,
    LayoutNode,
)

# The more styles an element has, the less its children contribute to its importance.
_ATTENUATION = 0.9
# Minimum share of the page's information that the article must contain when it is identified by markup,
# by its headline, or by information content alone, respectively.
_MARKED_SHARE = 0.15
_HEADLINE_SHARE = 0.35
_UNMARKED_SHARE = 0.7
# In the first two cases, this many characters suffice regardless of how long the comment section is.
_ARTICLE_CHARS = 600


class NodeImportance(NamedTuple):
    """How much a node's presentation and its own text vary across a site, each from 0 to 1.

    ``prose`` is the node's mean number of non-link characters over the pages that contain it.
    """

    styles: int
    presentation: float
    content: float
    prose: float


def extract_article_text(
    branches: Sequence[LayoutNode],
    blocks: Sequence[TextBlock],
    style_tree: Mapping[int, NodeImportance],
    threshold: float,
) -> str:
    """Return the main branch's text blocks joined by spaces, excluding noisy branches.

    A branch is noisy if its markup identifies it as noise, or if nothing in it reaches ``threshold``
    times the mean importance of the main branch's text. The cutoff is relative so that sites made up
    of duplicate pages keep their articles. A table within the article is kept or dropped as a whole.
    """
    pruner = _PagePruner(branches, blocks, style_tree)
    main_idx = pruner.main_branch()
    peaks = pruner.peak_importances()
    min_importance = threshold * pruner.mean_importance(main_idx)
    is_kept = [False] * len(branches)
    is_kept[main_idx] = True
    for idx in range(main_idx + 1, len(branches)):
        parent = branches[idx].parent
        is_important = peaks[idx] >= min_importance or (
            branches[idx].kind == CELL and parent != main_idx
        )
        is_kept[idx] = (
            is_kept[parent] and is_important and not pruner.is_marked_noise[idx]
        )
    return " ".join(block.text for block in blocks if is_kept[block.branch])


class _PagePruner:
    def __init__(
        self,
        branches: Sequence[LayoutNode],
        blocks: Sequence[TextBlock],
        style_tree: Mapping[int, NodeImportance],
    ) -> None:
        self._branches, self._blocks = branches, blocks
        self._nodes = [style_tree[branch.node] for branch in branches]
        self._own_chars = [0] * len(branches)
        self._own_prose = [0] * len(branches)
        for block in blocks:
            self._own_chars[block.branch] += len(block.text)
            self._own_prose[block.branch] += len(block.text) - (
                block.link_chars if block.heading != 1 else 0
            )
        self.is_marked_noise = self._marked_noise()

    def main_branch(self) -> int:
        """Return the index of the smallest layout element around the article's anchor with enough information."""
        own_info = self._own_information()
        subtree_info = self._subtree_sums(own_info)
        content_indices = [
            idx for idx, is_noise in enumerate(self.is_marked_noise) if not is_noise
        ]
        node_counts = Counter(branch.node for branch in self._branches)

        def find_container(idx: int, min_info: float) -> int:
            while idx and (branch := self._branches[idx]).kind != MAIN:
                if (
                    subtree_info[idx] >= min_info
                    and branch.kind != GROUPING
                    and node_counts[branch.node] == 1
                ):
                    break
                idx = branch.parent
            return idx

        for kind in (ARTICLE, MAIN):
            candidates = [
                idx for idx in content_indices if self._branches[idx].kind == kind
            ]
            marked_idx = max(candidates, key=subtree_info.__getitem__, default=0)
            if marked_idx and subtree_info[marked_idx] >= min(
                _MARKED_SHARE * subtree_info[0], _ARTICLE_CHARS
            ):
                return self._with_headline(marked_idx)
        for level in (1, 2):
            heading_indices = {block.branch for block in self._headings(level)}
            if len(heading_indices) == 1 or (heading_indices and level == 1):
                return max(
                    find_container(
                        idx, min(_HEADLINE_SHARE * subtree_info[0], _ARTICLE_CHARS)
                    )
                    for idx in heading_indices
                )
        return find_container(
            max(content_indices, key=own_info.__getitem__),
            _UNMARKED_SHARE * subtree_info[0],
        )

    def peak_importances(self) -> list[float]:
        """Return the maximum composite importance over each branch, its own text and its descendants.

        Composite importance blends an element's presentation importance with the length-weighted mean
        importance of its contents. Link text is treated as navigation and has zero importance.
        """
        subtree_chars = self._subtree_sums(self._own_chars)
        weighted_importance = [
            node.content * prose for node, prose in zip(self._nodes, self._own_prose)
        ]
        peaks = [
            total / max(chars, 1)
            for total, chars in zip(weighted_importance, self._own_chars)
        ]
        for idx in reversed(range(1, len(self._branches))):
            node, parent = self._nodes[idx], self._branches[idx].parent
            attenuation = _ATTENUATION**node.styles
            composite = (
                1 - attenuation
            ) * node.presentation + attenuation * weighted_importance[idx] / max(
                subtree_chars[idx], 1
            )
            peaks[idx] = max(peaks[idx], composite)
            if not self.is_marked_noise[idx]:
                weighted_importance[parent] += composite * subtree_chars[idx]
                peaks[parent] = max(peaks[parent], peaks[idx])
        return peaks

    def mean_importance(self, idx: int) -> float:
        """Return the mean content importance per prose character in a branch's subtree."""
        prose = [
            0 if is_noise else chars
            for chars, is_noise in zip(self._own_prose, self.is_marked_noise)
        ]
        weighted_importance = [
            node.content * chars for node, chars in zip(self._nodes, prose)
        ]
        return self._subtree_sums(weighted_importance)[idx] / max(
            self._subtree_sums(prose)[idx], 1
        )

    def _marked_noise(self) -> list[bool]:
        """Flag branches marked as noise and their descendants, ignoring marks on page-level wrappers."""

        def propagate_to_descendants(is_marked: Sequence[bool]) -> list[bool]:
            is_noise = [False] * len(is_marked)
            for idx, branch in enumerate(self._branches):
                is_noise[idx] = is_noise[branch.parent] or is_marked[idx]
            return is_noise

        is_marked = [branch.kind == NOISE for branch in self._branches]
        h1_counts, body_chars = [0] * len(is_marked), self._own_prose.copy()
        for block in self._blocks:
            if block.heading == 1:
                h1_counts[block.branch] += 1
                body_chars[block.branch] -= len(block.text)
        has_h1_outside_noise = any(
            count and not is_noise
            for count, is_noise in zip(h1_counts, propagate_to_descendants(is_marked))
        )
        h1_counts, body_chars = self._subtree_sums(h1_counts), self._subtree_sums(
            body_chars
        )
        main_counts = self._subtree_sums(
            [branch.kind == MAIN for branch in self._branches]
        )
        for idx in range(len(is_marked)):
            if main_counts[idx] or (
                h1_counts[idx]
                and not has_h1_outside_noise
                and 2 * body_chars[idx] > body_chars[0]
            ):
                is_marked[idx] = False
        return propagate_to_descendants(is_marked)

    def _own_information(self) -> list[float]:
        """Estimate how much varying text each branch directly contains on a typical page of the site.

        Using site-wide statistics locates the article even on pages where it is short or empty.
        Branches that map to the same node split its value in proportion to their lengths.
        """
        prose_by_node = Counter()
        for branch, prose in zip(self._branches, self._own_prose):
            prose_by_node[branch.node] += prose + 1
        shares = [
            (prose + 1) / prose_by_node[branch.node]
            for branch, prose in zip(self._branches, self._own_prose)
        ]
        return [
            0.0 if is_noise else node.content * node.prose * share
            for node, share, is_noise in zip(self._nodes, shares, self.is_marked_noise)
        ]

    def _with_headline(self, marked_idx: int) -> int:
        """Return the marked branch, or its enclosing main element if only that contains a headline."""
        heading_indices = {block.branch for block in self._headings(1)}
        heading_counts = self._subtree_sums(
            [idx in heading_indices for idx in range(len(self._branches))]
        )
        idx = marked_idx
        while idx and not heading_counts[idx]:
            idx = self._branches[idx].parent
        return idx if self._branches[idx].kind == MAIN else marked_idx

    def _headings(self, level: int) -> list[TextBlock]:
        return [
            b
            for b in self._blocks
            if b.heading == level and not self.is_marked_noise[b.branch]
        ]

    def _subtree_sums(self, values: Sequence[float]) -> list[float]:
        sums = list(values)
        for idx in reversed(range(1, len(sums))):
            sums[self._branches[idx].parent] += sums[idx]
        return sums
