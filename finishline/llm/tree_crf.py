"""A tree-structured conditional random field with exact inference by sum-product message passing.

Every node has a state. Each edge has a log-potential over the parent and child states, which is
the sum of one learned weight table per feature of the child. Trees are batched into a forest so
that message passing is vectorized across all nodes at the same depth.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from finishline.llm.ascent import maximise_with_adam
from finishline.llm.batches import lengths_to_offsets


@dataclass(frozen=True)
class Forest:
    """A batch of trees stored as arrays. Roots have parent -1, a virtual node fixed in state 0.

    Node ``owners[i]`` has the feature ``features[i]``.
    """

    parents: np.ndarray
    depths: np.ndarray
    owners: np.ndarray
    features: np.ndarray

    def levels(self) -> Sequence[np.ndarray]:
        nodes_by_depth = np.argsort(self.depths, kind="stable")
        return np.split(
            nodes_by_depth, lengths_to_offsets(np.bincount(self.depths))[1:-1]
        )


def edge_marginals(forest: Forest, weights: np.ndarray) -> np.ndarray:
    """Return pairwise marginal probabilities, indexed by node, parent state and node state."""
    potentials = _scatter_add_tables(
        weights, forest.features, forest.owners, len(forest.parents)
    )
    n_nodes, n_states, _ = potentials.shape
    levels = forest.levels()

    # The last row of ``incoming`` and ``beliefs`` represents the virtual parent of the roots.
    incoming = np.zeros((n_nodes + 1, n_states))
    conditionals = np.empty_like(potentials)
    for nodes in reversed(levels):
        log_joint = potentials[nodes] + incoming[nodes, None, :]
        messages = np.logaddexp.reduce(log_joint, axis=2)
        conditionals[nodes] = np.exp(log_joint - messages[:, :, None])
        np.add.at(incoming, forest.parents[nodes], messages)

    beliefs = np.zeros((n_nodes + 1, n_states))
    marginals = np.empty_like(potentials)
    beliefs[-1, 0] = 1
    for nodes in levels:
        marginals[nodes] = beliefs[forest.parents[nodes], :, None] * conditionals[nodes]
        beliefs[nodes] = marginals[nodes].sum(axis=1)
    return marginals


def fit_weights(
    forest: Forest,
    labels: np.ndarray,
    fixed_weights: np.ndarray,
    patterns: np.ndarray,
    steps: int,
    penalty: float,
) -> np.ndarray:
    """Maximise the log-likelihood of the labelled states with an L2 ``penalty``.

    Each feature's table is its ``fixed_weights`` plus a learned linear combination of
    ``patterns``. State pairs in the same pattern therefore share a parameter.
    """
    observed = np.zeros((len(labels), *fixed_weights.shape[1:]))
    observed[np.arange(len(labels)), np.append(labels, 0)[forest.parents], labels] = 1

    def build_weights(coefficients: np.ndarray) -> np.ndarray:
        return fixed_weights + np.einsum("fp,pij->fij", coefficients, patterns)

    def compute_gradient(coefficients: np.ndarray) -> np.ndarray:
        residuals = observed - edge_marginals(forest, build_weights(coefficients))
        gradient = _scatter_add_tables(
            residuals, forest.owners, forest.features, len(fixed_weights)
        )
        return np.einsum("fij,pij->fp", gradient, patterns) - penalty * coefficients

    initial_coefficients = np.zeros((len(fixed_weights), len(patterns)))
    return build_weights(
        maximise_with_adam(
            compute_gradient, initial_coefficients, steps, first_rate=0.2
        )
    )


def _scatter_add_tables(
    tables: np.ndarray, sources: np.ndarray, targets: np.ndarray, n_outputs: int
):
    """Scatter-add each ``tables[sources[i]]`` into index ``targets[i]`` of ``n_outputs`` tables."""
    cells = np.ascontiguousarray(tables.reshape(len(tables), -1).T)
    sums = [np.bincount(targets, cell[sources], n_outputs) for cell in cells]
    return np.column_stack(sums).reshape(n_outputs, *tables.shape[1:])
