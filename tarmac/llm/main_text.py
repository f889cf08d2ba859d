"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A small neural network predicts each text block's log-odds of being content, which set the block's source or
sink capacity. Adjacent blocks, and blocks that are close in the DOM, are connected by edges that penalise
giving them different labels. As a result, a short line between paragraphs is kept, while a long sentence among
menus is dropped. Both the network and the edge costs are learned from pages labelled with their main text.
"""

from collections.abc import Iterable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from tarmac.llm.frames import collect_training_sample, sanitize_text
from tarmac.llm.min_cut import label_by_min_cut
from tarmac.llm.page_examples import generate_labelled_pages
from tarmac.llm.page_graph import EDGE_KINDS, FEATURES, build_page_graph

NUM_SYNTHETIC_PAGES = 2_000

# Scale capacities to integer hundredths so that the flow computation is exact.
_SCALE = 100
_HIDDEN = 24
_STEPS = 2_500
_BATCH = 512
_RATE = 0.02
_DECAY = 1e-4


class BlockModel(NamedTuple):
    """A network with one hidden layer and a skip connection, plus the cut cost of each edge kind in log-odds.

    The last row of `hidden` and of `direct` is the bias.
    """

    hidden: np.ndarray
    readout: np.ndarray
    direct: np.ndarray
    edge_costs: np.ndarray

    def log_odds(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log-odds of being content, and its hidden-layer activations."""
        activations = np.maximum(features @ self.hidden[:-1] + self.hidden[-1], 0)
        return (
            activations @ self.readout + features @ self.direct[:-1] + self.direct[-1],
            activations,
        )


def main_text(html: str | Column, model: BlockModel) -> Column:
    """Extract each page's content blocks in document order, separated by blank lines.

    Null, empty and contentless pages return an empty string. Malformed or truncated markup is parsed on a
    best-effort basis, and there is no page size limit. Rows are processed independently, so duplicate rows get
    the same text and other columns are ignored. Ties are broken in favour of the labelling with the least content.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            (extract_main_text(page.as_py(), model) for page in pages),
            pa.string(),
            size=len(pages),
        )

    return extract(sanitize_text(html))


def extract_main_text(html: str, model: BlockModel) -> str:
    blocks, features, edges = build_page_graph(html)
    logits = model.log_odds(np.array(features, np.float32).reshape(-1, len(FEATURES)))[
        0
    ]
    gains, costs = (
        np.rint(_SCALE * values).astype(int).tolist()
        for values in (logits, model.edge_costs)
    )
    labels = label_by_min_cut(gains, [(a, b, costs[kind]) for a, b, kind in edges])
    return "\n\n".join(
        block.text
        for block, is_content in zip(blocks, labels, strict=True)
        if is_content
    )


def fit_block_model(
    labelled: DataFrame | None = None,
    max_pages: int = 1_000,
    n_composed: int = NUM_SYNTHETIC_PAGES,
    seed: int = 7,
) -> BlockModel:
    """Train on `n_composed` synthetic pages from `page_examples` and up to `max_pages` labelled pages, sampled by hash.

    `labelled` has each page's `html` and its ground-truth main `text`; rows with a null `text` are ignored.
    """
    pages = []
    if labelled is not None:
        valid_df = labelled.filter(col("text").isNotNull())
        pages = collect_training_sample(
            valid_df.select(sanitize_text("html").alias("html"), "text"), max_pages
        )
    return _train(
        *_build_training_examples(
            chain(generate_labelled_pages(n_composed, seed), pages)
        ),
        seed,
    )


def _build_training_examples(
    pages: Iterable[tuple[str, str]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each block's features, label, and neighbour votes (content minus boilerplate) per edge kind."""
    features, labels, edges = [], [], []
    for html, text in pages:
        graph, content_texts, offset = (
            build_page_graph(html),
            set(text.split("\n\n")),
            len(labels),
        )
        features += graph.features
        labels += [block.text in content_texts for block in graph.blocks]
        edges += [(offset + a, offset + b, kind) for a, b, kind in graph.edges]
    if not labels:
        raise ValueError("there is no block to train on")
    labels, (a, b, kinds) = np.float32(labels), np.array(edges, int).reshape(-1, 3).T
    votes = np.zeros((len(labels), len(EDGE_KINDS)), np.float32)
    np.add.at(votes, (a, kinds), 2 * labels[b] - 1)
    np.add.at(votes, (b, kinds), 2 * labels[a] - 1)
    return np.array(features, np.float32), labels, votes


def _train(
    features: np.ndarray, labels: np.ndarray, votes: np.ndarray, seed: int
) -> BlockModel:
    """Maximise the label likelihood with Adam, conditioning half of each batch on the neighbours' labels.

    That half fits the edge costs by pseudo-likelihood. The other half trains the network to predict without neighbours.
    """
    rng = np.random.default_rng(seed)
    input_dim = len(FEATURES) + 1
    shapes = (input_dim, _HIDDEN), _HIDDEN, input_dim, len(EDGE_KINDS)
    model = BlockModel(
        *(rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes)
    )
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in model] for _ in range(2)
    )
    for step in range(1, _STEPS + 1):
        indices = rng.integers(len(labels), size=_BATCH)
        inputs = np.ones((_BATCH, input_dim), np.float32)
        batch_votes = votes[indices]
        inputs[:, :-1], batch_votes[::2] = features[indices], 0
        logits, activations = model.log_odds(inputs[:, :-1])
        errors = (
            (1 + np.tanh((logits + batch_votes @ model.edge_costs) / 2)) / 2
            - labels[indices]
        ) / _BATCH
        hidden_gradient = inputs.T @ (
            errors[:, None] * model.readout * (activations > 0)
        )
        gradients = (
            hidden_gradient,
            errors @ activations,
            errors @ inputs,
            errors @ batch_votes,
        )
        step_size = (
            _RATE
            * (1 - (step - 1) / _STEPS)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weight, gradient, m, v in zip(
            model, gradients, first_moments, second_moments, strict=True
        ):
            gradient += _DECAY * weight
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-8)
        # The minimum cut solver requires non-negative edge costs.
        np.maximum(model.edge_costs, 0, out=model.edge_costs)
    return model
