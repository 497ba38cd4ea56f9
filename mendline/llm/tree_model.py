"""A conditional random field over HTML page nodes, with exact inference by sum-product message passing.

Each node is labelled as boilerplate, frame (an ancestor of the article) or content. Its features determine a unary
potential for each state, and its tag selects a table of pairwise potentials linking that state to its parent's. This
lets a one-word paragraph be kept based on its neighbours, and a long comment be dropped with its enclosing section.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np

from mendline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    find_run_offsets,
)
from mendline.llm.html_tree import TEXT_TAG, Node, extract_node_features
from mendline.llm.optimizers import minimize_lbfgs

BOILERPLATE, FRAME, CONTENT = STATES = range(3)
BLOCK_SEPARATOR = "\n\n"
# Child tags in the same group share a table of parent-child potentials; all other tags share the last table.
_EDGE_GROUPS = (
    TEXT_TAG,
    "p h1 h2 h3 h4 h5 h6 pre blockquote",
    "li dt dd thead tbody tr td th caption figcaption",
)
_EDGE_GROUP_BY_TAG = {
    tag: index for index, tags in enumerate(_EDGE_GROUPS) for tag in tags.split()
}


@dataclass(frozen=True)
class _Forest:
    """The nodes of several pages as flat arrays. ``levels`` groups non-root nodes by depth for vectorized updates."""

    parent: np.ndarray
    edge: np.ndarray
    levels: list[np.ndarray]
    features: np.ndarray
    feature_bounds: np.ndarray

    @classmethod
    def of(cls, pages: Sequence[list[Node]], vocabulary: Mapping[str, int]) -> _Forest:
        """Build a forest from ``pages``, mapping out-of-vocabulary features to index ``len(vocabulary)``."""
        nodes = [node for page in pages for node in page]
        node_features = [
            names for page in pages for names in extract_node_features(page)
        ]
        page_sizes = np.array([len(page) for page in pages], np.int64)
        depth = np.array([node.depth for node in nodes], np.int64)
        depth_order = np.argsort(depth, kind="stable")
        return cls(
            parent=np.array([node.parent for node in nodes], np.int64)
            + np.repeat(lengths_to_offsets(page_sizes)[:-1], page_sizes),
            edge=np.array(
                [_EDGE_GROUP_BY_TAG.get(node.tag, len(_EDGE_GROUPS)) for node in nodes],
                np.int64,
            ),
            levels=np.split(depth_order, find_run_offsets(depth[depth_order])[1:-1])[
                1:
            ],
            features=np.array(
                [
                    vocabulary.get(name, len(vocabulary))
                    for names in node_features
                    for name in names
                ],
                np.int64,
            ),
            feature_bounds=lengths_to_offsets(
                np.array([len(names) for names in node_features], np.int64)
            ),
        )


@dataclass(frozen=True)
class ContentModel:
    """CRF log potentials: ``node_weights[feature, state]`` and ``edge_weights[group, parent_state, child_state]``."""

    vocabulary: dict[str, int]
    node_weights: np.ndarray
    edge_weights: np.ndarray

    def content_marginals(self, pages: Sequence[list[Node]]) -> list[np.ndarray]:
        """Return the probability that each node is content, as one array per page."""
        marginals, _, _ = self._infer(_Forest.of(pages, self.vocabulary))
        return np.split(
            marginals[:, CONTENT], np.cumsum([len(page) for page in pages])[:-1]
        )

    def _infer(self, forest: _Forest) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each node's marginals, pairwise marginals with its parent, and subtree log partition function."""
        inside_scores = row_sums(
            self.node_weights[forest.features], forest.feature_bounds
        )
        conditionals = np.zeros((len(inside_scores), len(STATES), len(STATES)))
        for level in reversed(forest.levels):
            conditionals[level], message = _softmax_with_logsumexp(
                self.edge_weights[forest.edge[level]] + inside_scores[level, None, :]
            )
            np.add.at(inside_scores, forest.parent[level], message)

        # Downward pass: the message to a child is its parent's belief, excluding that child's upward message.
        marginals, log_partition = _softmax_with_logsumexp(inside_scores)
        for level in forest.levels:
            marginals[level] = np.einsum(
                "np,npc->nc", marginals[forest.parent[level]], conditionals[level]
            )
        return (
            marginals,
            marginals[forest.parent][:, :, None] * conditionals,
            log_partition,
        )

    @classmethod
    def train(
        cls,
        pages: Sequence[list[Node]],
        main_texts: Sequence[str],
        steps: int = 80,
        penalty: float = 0.5,
    ) -> ContentModel:
        """Maximise the L2-regularised likelihood of the node labels derived from each page's main text."""
        feature_names = sorted(
            {
                name
                for page in pages
                for node_features in extract_node_features(page)
                for name in node_features
            }
        )
        vocabulary = {name: index for index, name in enumerate(feature_names)}
        forest = _Forest.of(pages, vocabulary)
        states = np.array(
            [
                state
                for page, text in zip(pages, main_texts)
                for state in _label_node_states(page, text)
            ],
            np.int64,
        )
        state_one_hot = np.eye(len(STATES))[states]
        is_child = forest.parent != np.arange(len(states))
        pair_one_hot = (
            state_one_hot[forest.parent][:, :, None]
            * state_one_hot[:, None, :]
            * is_child[:, None, None]
        )
        node_indices = offsets_to_row_indices(forest.feature_bounds)
        group_one_hot = np.eye(len(_EDGE_GROUPS) + 1)[forest.edge]

        def count_features(
            marginals: np.ndarray, pair_marginals: np.ndarray
        ) -> np.ndarray:
            feature_counts = [
                np.bincount(
                    forest.features, state_probs[node_indices], len(feature_names) + 1
                )
                for state_probs in marginals.T
            ]
            return np.append(
                np.column_stack(feature_counts),
                np.tensordot(group_one_hot, pair_marginals, (0, 0)),
            )

        def build_model(weights: np.ndarray) -> ContentModel:
            node_weights, edge_weights = np.split(
                weights.reshape(-1, len(STATES)), [len(feature_names) + 1]
            )
            return cls(
                vocabulary,
                node_weights,
                edge_weights.reshape(-1, len(STATES), len(STATES)),
            )

        def compute_loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            *marginals, log_partition = build_model(weights)._infer(forest)
            loss = (
                log_partition[~is_child].sum()
                - weights @ observed_counts
                + penalty * weights @ weights / 2
            )
            return (
                loss,
                count_features(*marginals) - observed_counts + penalty * weights,
            )

        observed_counts = count_features(state_one_hot, pair_one_hot)
        return build_model(
            minimize_lbfgs(
                compute_loss_and_gradient, np.sqrt(observed_counts + 1), steps
            )
        )


def _softmax_with_logsumexp(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and log-sum-exp of ``scores`` along the last axis."""
    max_score = scores.max(axis=-1, keepdims=True)
    exp_scores = np.exp(scores - max_score)
    total = exp_scores.sum(axis=-1, keepdims=True)
    return exp_scores / total, (max_score + np.log(total))[..., 0]


def _label_node_states(page: list[Node], main_text: str) -> list[int]:
    """Label nodes containing main text as content up to their lowest common container, and as frame above it."""
    text_indices = [index for index, node in enumerate(page) if node.tag == TEXT_TAG]
    target_blocks = [
        " ".join(block.split()) for block in main_text.split(BLOCK_SEPARATOR)
    ]
    match_counts = [0] * len(page)
    for start, _, size in SequenceMatcher(
        None, [page[i].text for i in text_indices], target_blocks, False
    ).get_matching_blocks():
        for index in text_indices[start : start + size]:
            match_counts[index] = 1
    for index in range(len(page) - 1, 0, -1):
        match_counts[page[index].parent] += match_counts[index]
    paragraphs = {
        node.parent
        for node in page
        if node.tag == TEXT_TAG and page[node.parent].blocks == 1
    } - {0}
    article_root = max(
        i
        for i, node in enumerate(page)
        if match_counts[i] == match_counts[0]
        and node.tag != TEXT_TAG
        and i not in paragraphs
    )
    return [
        BOILERPLATE if not count else FRAME if index < article_root else CONTENT
        for index, count in enumerate(match_counts)
    ]
