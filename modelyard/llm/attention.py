"""A one-layer causal self-attention network in numpy, small enough to read a whole corpus.

A text is cut into blocks of ``stride`` positions. The positions of a block attend to themselves,
to what precedes them in the block, and to the whole block before. So windows of two blocks overlap
by half, and each position is predicted exactly once, with at least ``stride`` ids of context
wherever the text has that many.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np

from modelyard.llm.batches import lengths_to_offsets
from modelyard.llm.runs import expand_ranges

Weights = dict[str, np.ndarray]

START_ROW = 0
MAX_LOGIT = 30.0
# A pass over this many blocks stays in a core's cache.
PASS_BLOCKS = 512
# BLAS multiplies so few rows where they lie. More of them it would first copy and rearrange.
TILE_ROWS = 256


@dataclass(frozen=True)
class NetworkConfig:
    """The size of the network: its embedding rows and their width, its classes and its stride."""

    n_rows: int = 4096
    width: int = 16
    n_classes: int = 32
    stride: int = 8

    def initial_weights(self, seed: int) -> Weights:
        random = np.random.default_rng(seed)
        # Attention starts on the nearest ids. Spread evenly, it would get too faint a gradient.
        distance = np.subtract.outer(
            np.arange(self.stride), np.arange(-self.stride, self.stride)
        )
        weights = {
            "embedding": random.normal(0, 0.1, (self.n_rows, self.width)),
            "query": random.normal(0, 0.1, (self.width, self.width)),
            "position": -np.abs(distance - 1.0),
            "direct": random.normal(0, 0.1, (self.width, self.n_classes)),
            "attended": random.normal(0, 0.1, (self.width, self.n_classes)),
            "bias": np.zeros(self.n_classes),
        }
        return {name: values.astype(np.float32) for name, values in weights.items()}


@dataclass(frozen=True)
class Blocks:
    """Consecutive blocks. ``inputs`` has one more in front, which is only looked at."""

    inputs: np.ndarray
    targets: np.ndarray
    is_real: np.ndarray
    opens_text: np.ndarray

    @classmethod
    def of(
        cls, rows: np.ndarray, classes: np.ndarray, starts: np.ndarray, stride: int
    ) -> "Blocks":
        """Lay out non-empty sequences, given the embedding row and the class of each id."""
        lengths = np.diff(starts)
        first_block = lengths_to_offsets(-(-lengths // stride))
        n_blocks = first_block[-1]
        is_real = np.ones(n_blocks * stride, bool)
        is_real[
            expand_ranges(first_block[:-1] * stride + lengths, -lengths % stride)
        ] = False
        inputs = np.full((n_blocks + 1) * stride + 1, START_ROW, rows.dtype)
        inputs[stride + 1 :][is_real] = rows
        inputs[(first_block[:-1] + 1) * stride] = START_ROW
        targets = np.zeros(n_blocks * stride, classes.dtype)
        targets[is_real] = classes
        opens_text = np.zeros(n_blocks, bool)
        opens_text[first_block[:-1]] = True
        by_block = (
            values.reshape(-1, stride) for values in (inputs[:-1], targets, is_real)
        )
        return cls(*by_block, opens_text)

    def batches(self, n_blocks: int) -> Iterator["Blocks"]:
        for first in range(0, len(self.targets), n_blocks):
            some = slice(first, first + n_blocks)
            inputs = self.inputs[first : first + n_blocks + 1]
            yield Blocks(
                inputs, self.targets[some], self.is_real[some], self.opens_text[some]
            )


def _split_row_tiles(matrix: np.ndarray) -> np.ndarray:
    """The rows of ``matrix``, whatever its leading axes, in strips of equal height."""
    width = matrix.shape[-1]
    return matrix.reshape(-1, math.gcd(matrix.size // width, TILE_ROWS), width)


def _tiled_matmul(matrix: np.ndarray, small: np.ndarray) -> np.ndarray:
    """``matrix @ small``, strip by strip."""
    return (_split_row_tiles(matrix) @ np.ascontiguousarray(small)).reshape(
        *matrix.shape[:-1], -1
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The outer products of matching rows, added up."""
    return (_split_row_tiles(left).mT @ _split_row_tiles(right)).sum(axis=0)


def _broadcast_row_sums(matrix: np.ndarray) -> np.ndarray:
    """Each row's sum in all its cells. Summing and broadcasting short rows is much slower."""
    return _tiled_matmul(matrix, np.ones(matrix.shape[-1:] * 2, matrix.dtype))


def _sliding_windows(embedded: np.ndarray, stride: int) -> np.ndarray:
    """A view of the rows of each block and the next, for rows or columns that are contiguous."""
    shape = len(embedded) // stride - 1, 2 * stride, embedded.shape[1]
    strides = stride * embedded.strides[0], *embedded.strides
    return np.ndarray(shape, embedded.dtype, embedded.ravel("K"), strides=strides)


@cache
def _flat_indices(n_rows: int, width: int) -> np.ndarray:
    return np.arange(n_rows * width).reshape(n_rows, width)


def _scatter_add_rows(values: np.ndarray, rows: np.ndarray, n_rows: int) -> np.ndarray:
    """``values`` added up under their ``rows``. As complex numbers, they go two at a time."""
    pairs = (
        values
        if values.shape[1] % 2
        else values.view(np.result_type(values, np.complex64))
    )
    sums = np.zeros((n_rows, pairs.shape[1]), pairs.dtype)
    np.add.at(
        sums.ravel(),
        _flat_indices(*sums.shape).take(rows, axis=0).ravel(),
        pairs.ravel(),
    )
    return sums.view(values.dtype)


def fast_exp(logits: np.ndarray) -> np.ndarray:
    """The exponential to within 3%, written straight into a float's bits (Schraudolph, 1999).

    A softmax of these still sums to one, and costs a third as much. It uses up ``logits``.
    """
    logits = logits.astype(np.float32, copy=False)
    if max(logits.max(), -logits.min()) > MAX_LOGIT:
        np.clip(logits, -MAX_LOGIT, MAX_LOGIT, out=logits)
    logits *= 1 / math.log(2)
    # Above 512, the biased power of two lies in the mantissa, nine bits below where it belongs.
    logits += 512 + 127 - 0.0436
    bits = logits.view(np.uint32)
    bits <<= 9
    return logits


class AttentionNetwork:
    """Some weights, ready for any number of passes.

    Keys and values are the embeddings themselves: their usual matrices would only multiply
    ``query`` and ``attended``, which are learnt anyway.
    """

    def __init__(
        self, weights: Weights, exp: Callable[[np.ndarray], np.ndarray] = fast_exp
    ):
        self.weights = weights
        self.exp = exp
        stride = len(weights["position"])
        self.block_bias = np.tile(weights["bias"], (stride, 1))
        self.causal_prior = np.tril(exp(weights["position"].copy()), stride)

    def log_probabilities(self, blocks: Blocks) -> np.ndarray:
        """The natural logarithm of the probability of each real position's class."""
        passes = (ForwardPass(self, some) for some in blocks.batches(PASS_BLOCKS))
        return np.concatenate([one.log_probabilities() for one in passes])

    def gradients(self, blocks: Blocks) -> Weights:
        """The gradient of the cross-entropy, summed over all real positions."""
        parts = (
            ForwardPass(self, some).gradients() for some in blocks.batches(PASS_BLOCKS)
        )
        total = next(parts)
        for part in parts:
            for name, gradient in part.items():
                total[name] += gradient
        return total


class ForwardPass:
    """One forward pass over a batch of blocks, and on request the backward one."""

    def __init__(self, network: AttentionNetwork, blocks: Blocks):
        weights, (n_blocks, stride) = network.weights, blocks.targets.shape
        self.weights, self.blocks = weights, blocks
        embedded = weights["embedding"].take(blocks.inputs.ravel(), axis=0)
        self.current = embedded[stride:].reshape(n_blocks, stride, -1)
        self.keys = _sliding_windows(embedded, stride)
        self.keys_across = _sliding_windows(np.asfortranarray(embedded), stride).mT
        self.queries = _tiled_matmul(self.current, weights["query"])

        self.attention = network.exp(self.queries @ self.keys_across)
        self.attention *= network.causal_prior
        self.attention[blocks.opens_text, :, :stride] = 0
        self.attention /= _broadcast_row_sums(self.attention)
        self.context = self.attention @ self.keys

        logits = _tiled_matmul(self.context, weights["attended"])
        logits += _tiled_matmul(self.current, weights["direct"])
        logits += network.block_bias
        self.odds = network.exp(logits)
        self.right = (
            np.arange(0, logits.size, logits.shape[-1]) + blocks.targets.ravel()
        )

    def log_probabilities(self) -> np.ndarray:
        """The natural logarithm of the probability of each real position's class."""
        totals = _split_row_tiles(self.odds) @ np.ones(
            self.odds.shape[-1], self.odds.dtype
        )
        probabilities = self.odds.take(self.right) / totals.ravel()
        return np.log(probabilities[self.blocks.is_real.ravel()])

    def gradients(self) -> Weights:
        """The gradient of the summed cross-entropy. It uses up ``odds``."""
        weights, (n_blocks, stride, width) = self.weights, self.queries.shape
        d_logits = self.odds
        d_logits /= _broadcast_row_sums(d_logits)
        d_logits.ravel()[self.right] -= 1
        d_logits.reshape(n_blocks * stride, -1)[
            np.flatnonzero(~self.blocks.is_real)
        ] = 0

        d_context = _tiled_matmul(d_logits, weights["attended"].T)
        d_scores = d_context @ self.keys_across
        d_scores -= _broadcast_row_sums(d_scores * self.attention)
        d_scores *= self.attention
        d_queries = d_scores @ self.keys
        d_keys = self.attention.mT @ d_context
        d_keys += d_scores.mT @ self.queries

        d_embedded = np.empty((n_blocks + 1, stride, width), d_keys.dtype)
        d_embedded[:-1], d_embedded[-1] = d_keys[:, :stride], 0
        d_embedded[1:] += d_keys[:, stride:]
        d_embedded[1:] += _tiled_matmul(d_logits, weights["direct"].T)
        d_embedded[1:] += _tiled_matmul(d_queries, weights["query"].T)
        every_block = np.ones(n_blocks, d_logits.dtype)
        return {
            "embedding": _scatter_add_rows(
                d_embedded.reshape(-1, width),
                self.blocks.inputs,
                len(weights["embedding"]),
            ),
            "query": _sum_outer_products(self.current, d_queries),
            "position": (every_block @ d_scores.reshape(n_blocks, -1)).reshape(
                stride, -1
            ),
            "direct": _sum_outer_products(self.current, d_logits),
            "attended": _sum_outer_products(self.context, d_logits),
            "bias": (every_block @ d_logits.reshape(n_blocks, -1))
            .reshape(stride, -1)
            .sum(axis=0),
        }


class Adam:
    """Adam on a copy of ``weights``, at a rate that falls with the number of steps."""

    def __init__(self, weights: Weights, rate: float):
        self.weights = {name: values.copy() for name, values in weights.items()}
        self._mean = {name: np.zeros_like(values) for name, values in weights.items()}
        self._square = {name: np.zeros_like(values) for name, values in weights.items()}
        self._rate, self._n_steps = rate, 0

    def step(self, gradients: Weights) -> None:
        """Move the weights. It uses up ``gradients``."""
        self._n_steps += 1
        unbiased = (1 - 0.99**self._n_steps) ** 0.5 / (1 - 0.9**self._n_steps)
        rate = self._rate * unbiased / (1 + self._n_steps / 50) ** 0.5
        for name, gradient in gradients.items():
            mean = self._mean[name]
            square = self._square[name]
            # The small term keeps the moments of unused rows from becoming denormal, and slow.
            gradient += 1e-12
            mean *= 0.9
            mean += gradient
            square *= 0.99
            square += np.square(gradient, out=gradient)
            # Both moments are kept without their factors, 0.1 and the square of that, which cancel.
            change = np.sqrt(square, out=gradient)
            change += 1e-2
            np.divide(mean, change, out=change)
            change *= rate
            self.weights[name] -= change
