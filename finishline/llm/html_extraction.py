"""Extract the main text of web pages with a conditional random field (CRF) over the DOM tree.

Each node is labelled *content* (inside the article), *frame* (an ancestor of the article) or
*boilerplate*. The model learns parent-to-child state transitions, so it can keep a short paragraph
based on its neighbours and drop a long comment based on its container. A text block is kept if
its marginal probability of being content meets a threshold.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from finishline.errors import FinishlineError
from finishline.llm.batches import lengths_to_offsets, text_slices, release_memory_after
from finishline.llm.frames import text_column
from finishline.llm.html_tree import Node, node_features, parse_page
from finishline.llm.tree_crf import Forest, edge_marginals, fit_weights
from finishline.runtime import require_columns

STATES = FRAME, CONTENT, BOILERPLATE = range(3)

_FORBIDDEN_POTENTIAL = -100.0
# Indexed by (parent state, child state). Content cannot have frame children, and boilerplate can
# only have boilerplate children.
_FIXED_POTENTIALS = _FORBIDDEN_POTENTIAL * np.array([[0, 0, 0], [1, 0, 0], [1, 1, 0]])
# Transition patterns with one learned weight per feature. Transitions into boilerplate share a
# weight because the same evidence applies inside and outside the article.
_LEARNED_PATTERNS = np.array(
    [
        [[1, 0, 0], [0, 0, 0], [0, 0, 0]],
        [[0, 1, 0], [0, 0, 0], [0, 0, 0]],
        [[0, 0, 0], [0, 1, 0], [0, 0, 0]],
        [[0, 0, 1], [0, 0, 1], [0, 0, 0]],
    ]
)


@dataclass(frozen=True)
class ContentModel:
    """A feature-to-index vocabulary and a matrix of transition potentials for each feature."""

    vocabulary: Mapping[str, int]
    weights: np.ndarray

    def blocks(self, htmls: Sequence[str]) -> list[list[tuple[str, float]]]:
        """Return each page's text blocks with their content probabilities."""
        pages = [parse_page(html) for html in htmls]
        features = (names for nodes in pages for names in node_features(nodes))
        marginals = edge_marginals(
            _build_forest(pages, features, self.vocabulary), self.weights
        )
        probabilities = marginals[:, :, CONTENT].sum(axis=1).tolist()
        return [
            [
                (node.text, probabilities[offset + i])
                for i, node in enumerate(nodes)
                if node.text
            ]
            for nodes, offset in zip(
                pages, lengths_to_offsets([len(nodes) for nodes in pages]).tolist()
            )
        ]


def fit_content_model(
    examples: Iterable[tuple[str, str]], steps: int = 80, penalty: float = 0.03
) -> ContentModel:
    """Fit a model on (HTML, main text) pairs, where the main text has one block per line."""
    pages, labels = [], []
    for html, text in examples:
        pages.append(parse_page(html))
        labels += _label_nodes(pages[-1], text)
    if CONTENT not in labels:
        raise FinishlineError("no labelled page holds a block of its main text")
    features = [names for nodes in pages for names in node_features(nodes)]
    unique_names = sorted({name for names in features for name in names})
    vocabulary = {name: feature_id for feature_id, name in enumerate(unique_names)}
    fixed_weights = np.zeros((len(vocabulary), len(STATES), len(STATES)))
    fixed_weights[vocabulary["node"]] = _FIXED_POTENTIALS
    # Forbid labelling the page root as boilerplate, so each subtree is classified separately.
    fixed_weights[vocabulary["tag=#page"], FRAME, BOILERPLATE] = _FORBIDDEN_POTENTIAL
    forest = _build_forest(pages, features, vocabulary)
    weights = fit_weights(
        forest, np.array(labels), fixed_weights, _LEARNED_PATTERNS, steps, penalty
    )
    return ContentModel(vocabulary, weights)


def train_content_model(
    labelled_pages: DataFrame, max_pages: int = 1000
) -> ContentModel:
    """Fit a model on at most ``max_pages`` rows of ``html`` and ``main_text``, sampled by hash.

    Rows with a null in either column are unusable for training and are dropped.
    """
    require_columns(labelled_pages, ["html", "main_text"], "Learning page layouts")
    examples = labelled_pages.select("html", "main_text").dropna()
    examples = examples.select(text_column("html"), text_column("main_text"))
    return fit_content_model(
        examples.orderBy(xxhash64("html", "main_text")).take(max_pages)
    )


def extract_main_text(
    model: ContentModel, column: str = "html", threshold: float = 0.5
) -> Column:
    """Extract each page's content blocks in document order, one block per line.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Null pages, empty pages and pages without content yield an empty string. Malformed markup is
    parsed on a best-effort basis, with no limit on page length or depth. The probability
    ``threshold`` is inclusive. The result depends only on the HTML, so duplicate rows produce
    identical text and other columns are ignored.
    """

    @arrow_udf("string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for htmls in release_memory_after(batches):
            texts = (
                "\n".join(
                    text for text, probability in blocks if probability >= threshold
                )
                for row_slice in text_slices(htmls)
                for blocks in model.blocks(htmls[row_slice].to_pylist())
            )
            yield pa.array(texts, pa.string())

    return extract(text_column(column))


def _label_nodes(nodes: Sequence[Node], text: str) -> list[int]:
    """Label each node, rooting the content at the deepest element containing all the main text."""
    target_blocks = {" ".join(line.split()) for line in text.split("\n")} - {""}
    match_counts = [int(node.text in target_blocks) for node in nodes]
    for i in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[i].parent] += match_counts[i]
    if not match_counts[0]:
        return [FRAME] + [BOILERPLATE] * (len(nodes) - 1)
    element_indices = (i for i, node in enumerate(nodes) if not node.text)
    article_index = max(
        i for i in element_indices if match_counts[i] == match_counts[0]
    )
    return [
        BOILERPLATE if not count else FRAME if i < article_index else CONTENT
        for i, count in enumerate(match_counts)
    ]


def _build_forest(
    pages: Sequence[Sequence[Node]],
    features: Iterable[list[str]],
    vocabulary: Mapping[str, int],
) -> Forest:
    sizes = [len(nodes) for nodes in pages]
    parents = np.array([node.parent for nodes in pages for node in nodes])
    feature_ids = [
        sorted(vocabulary[name] for name in names if name in vocabulary)
        for names in features
    ]
    return Forest(
        parents=np.where(
            parents < 0, -1, parents + np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        ),
        depths=np.array([node.depth for nodes in pages for node in nodes]),
        owners=np.repeat(
            np.arange(len(feature_ids)), [len(ids) for ids in feature_ids]
        ),
        features=np.array(
            [feature_id for ids in feature_ids for feature_id in ids], np.int64
        ),
    )
