"""A small causal self-attention model over symbols, in numpy.

One head looks back over at most 31 symbols. Its output shifts the log-odds that the
previous symbol alone gives, which come from counts over the whole corpus, so training only
has to learn what longer context adds. Outputs lie in groups that grow as symbols get rarer:
the model predicts the group of the next symbol and then the symbol within it, so a frequent
symbol is told from few others at a time. Symbols beyond the outputs share output ``OTHER``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import pairwise

import numpy as np

#: Symbols scored in a window, after as many that are context only.
STRIDE = 16
SPAN = 2 * STRIDE
#: Windows scored at a time.
BATCH = 256
#: Where groups of outputs begin. Symbols are numbered from frequent to rare.
GROUPS = (0, 32, 64, 128, 256, 512, 1024)
#: The shared output, and the symbol that ends a text and stands before its first.
OTHER, END = 0, 1


def windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over each text, and the text each belongs to.

    A text and its end symbol are cut into blocks of ``STRIDE``; a window is a block with the
    one before it (end symbols at the start), so every symbol is scored in one window.
    """
    blocks = [-(-(len(t) + 1) // STRIDE) for t in texts]
    starts = np.concatenate([[0], np.cumsum([b + 1 for b in blocks])]).astype(np.int64)
    lines = np.full((starts[-1], STRIDE), END, np.int64)
    flat = lines.reshape(-1)
    for text, start in zip(texts, starts, strict=False):
        flat[(start + 1) * STRIDE:(start + 1) * STRIDE + len(text)] = text
    owner = np.repeat(np.arange(len(texts)), blocks)
    current = np.arange(len(owner)) + owner + 1
    return np.concatenate([lines[current - 1], lines[current]], axis=1), owner


def grouped(outputs: int) -> list[slice]:
    """The groups of so many outputs."""
    edges = [*(g for g in GROUPS if g < outputs), outputs]
    return [slice(*edge) for edge in pairwise(edges)]


@dataclass
class Attention:
    """Parameters; ``bigram`` holds the outputs' log-probabilities, a row a previous symbol."""

    bigram: np.ndarray
    embed: np.ndarray
    place: np.ndarray
    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    out: np.ndarray
    groups: np.ndarray

    LEARNED = ("embed", "place", "query", "key", "value", "out", "groups")

    @classmethod
    def start(cls, bigram: np.ndarray, size: int = 16, seed: int = 0) -> Attention:
        rng, (n, outputs) = np.random.default_rng(seed), bigram.shape
        some = lambda *shape: (rng.standard_normal(shape) / np.sqrt(size)).astype(np.float32)
        return cls(bigram.astype(np.float32), some(n, size), some(SPAN - 1, size), some(size, size), some(size, size),
                   some(size, size), np.zeros((size, outputs), np.float32), np.zeros((size, len(grouped(outputs))), np.float32))

    @cached_property
    def _usual(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """``bigram`` for the groups, and for the outputs within each group."""
        parts = [np.ascontiguousarray(self.bigram[:, columns]) for columns in grouped(self.bigram.shape[1])]
        return np.log(np.stack([np.exp(part).sum(axis=1) for part in parts], axis=1)), parts

    def _attend(self, symbols: np.ndarray) -> tuple[np.ndarray, ...]:
        """Embedded symbols, queries, keys, values, weights with their sums, and the weighted means of the values.

        Values end in a constant one, whose weighted sum is the sum of the weights.
        """
        x = self.embed.take(symbols[:, :-1], axis=0, mode="clip")
        x += self.place
        n, places, size = x.shape
        # One product over all windows instead of a small one for each.
        q = (x[:, STRIDE - 1:].reshape(-1, size) @ (self.query / np.float32(np.sqrt(size)))).reshape(n, STRIDE, size)
        k = (x.reshape(-1, size) @ self.key).reshape(n, places, size)
        v = np.ones((n, places, size + 1), np.float32)
        v[:, :, :-1] = (x.reshape(-1, size) @ self.value).reshape(n, places, size)
        weights = q @ k.transpose(0, 2, 1)
        np.exp(np.minimum(weights, 60, out=weights), out=weights)
        weights *= SEEN
        mixed = weights @ v
        total = mixed[:, :, -1:]
        return x, q, k, v, weights, total, mixed[:, :, :-1] / total

    def _targets(self, symbols: np.ndarray) -> np.ndarray:
        scored = symbols[:, STRIDE:].reshape(-1)
        return np.where(scored < self.out.shape[1], scored, OTHER)

    def _choices(self, before: np.ndarray, targets: np.ndarray) -> Iterator[tuple]:
        """The choices that lead to ``targets``: among the groups, and for each group among its outputs.

        Each has its places in ``targets``, the name and the columns of its parameters, usual log-odds, and what is chosen.
        """
        among, within = self._usual
        columns = grouped(self.out.shape[1])
        group = np.repeat(np.arange(len(columns), dtype=np.uint8), [c.stop - c.start for c in columns])[targets]
        yield slice(None), "groups", slice(None), among.take(before, axis=0, mode="clip"), group
        order = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group, minlength=len(within)))
        for g, (start, end) in enumerate(zip([0, *ends[:-1]], ends, strict=True)):
            if end > start:
                at = order[start:end]
                yield at, "out", columns[g], within[g].take(before[at], axis=0, mode="clip"), targets[at] - columns[g].start

    def log_probs(self, symbols: np.ndarray) -> np.ndarray:
        """Natural log-probability of the output of each scored symbol of each window."""
        result = np.zeros((len(symbols), STRIDE), np.float32)
        for start in range(0, len(symbols), BATCH):
            part = symbols[start:start + BATCH]
            mixed, found = self._attend(part)[-1].reshape(-1, len(self.query)), result[start:start + BATCH].reshape(-1)
            for at, name, columns, odds, chosen in self._choices(part[:, STRIDE - 1:-1].reshape(-1), self._targets(part)):
                odds += mixed[at] @ getattr(self, name)[:, columns]
                np.minimum(odds, 60, out=odds)
                right = odds[np.arange(len(odds)), chosen]
                found[at] += right - np.log(np.exp(odds, out=odds) @ np.ones(odds.shape[1], np.float32))
        return result

    def gradients(self, symbols: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean loss over the scored symbols of a batch."""
        x, q, k, v, weights, total, mixed = self._attend(symbols)
        size = q.shape[2]
        real = np.flatnonzero(~padding(symbols))
        flat, d_flat = mixed.reshape(-1, size)[real], np.zeros((len(real), size), np.float32)
        found = {"groups": np.zeros_like(self.groups), "out": np.zeros_like(self.out)}
        for at, name, columns, p, chosen in self._choices(symbols[:, STRIDE - 1:-1].reshape(-1)[real], self._targets(symbols)[real]):
            here, learned = flat[at], getattr(self, name)[:, columns]
            p += here @ learned
            np.exp(np.minimum(p, 60, out=p), out=p)
            # Rows are scaled where they are short: in the states, not in the odds.
            sums = p @ np.ones((p.shape[1], 1), np.float32)
            p[np.arange(len(p)), chosen] -= sums[:, 0]
            sums *= mixed.size // size
            found[name][:, columns] = (here / sums).T @ p
            d_flat[at] += (p @ learned.T) / sums
        d_mixed = np.zeros((mixed.size // size, size), np.float32)
        d_mixed[real] = d_flat
        d_mixed = d_mixed.reshape(mixed.shape)
        # The last column takes off what a larger sum of weights costs.
        d_sums = np.concatenate([d_mixed, -(d_mixed * mixed).sum(axis=2, keepdims=True)], axis=2) / total
        d_scores = d_sums @ v.transpose(0, 2, 1)
        d_scores *= weights
        d_q, d_k = d_scores @ k / np.float32(np.sqrt(size)), d_scores.transpose(0, 2, 1) @ q
        d_v = weights.transpose(0, 2, 1) @ d_sums[:, :, :-1]
        rows = lambda a: a.reshape(-1, size)
        # A parameter a row: sums by symbol then read one row after another.
        d_x = self.key @ rows(d_k).T
        d_x += self.value @ rows(d_v).T
        d_x = d_x.reshape(size, *symbols[:, :-1].shape)
        d_x[:, :, STRIDE - 1:] += (self.query @ rows(d_q).T).reshape(size, -1, STRIDE)
        past = symbols[:, :-1].reshape(-1)
        d_embed = np.stack([np.bincount(past, row, len(self.embed)) for row in d_x.reshape(size, -1)], axis=1).astype(np.float32)
        return {"embed": d_embed, "place": d_x.sum(axis=1).T, "query": rows(x[:, STRIDE - 1:]).T @ rows(d_q), "key": rows(x).T @ rows(d_k),
                "value": rows(x).T @ rows(d_v)} | found

    def train(self, parts: Iterable[np.ndarray], rate: float = 0.01, batch: int = 512, seed: int = 0) -> tuple[Attention, int]:
        """The model after Adam steps over every window of ``parts`` once, and how many there were."""
        rng, model, step, seen = np.random.default_rng(seed), replace(self), 0, 0
        first = {n: np.zeros_like(getattr(self, n)) for n in self.LEARNED}
        second = {n: np.zeros_like(getattr(self, n)) for n in self.LEARNED}
        for symbols in parts:
            seen += len(symbols)
            for chosen in np.array_split(rng.permutation(len(symbols)), -(-len(symbols) // batch) or 1):
                if not len(chosen):
                    continue
                step += 1
                for n, g in model.gradients(symbols[chosen]).items():
                    first[n] = 0.9 * first[n] + 0.1 * g
                    second[n] = 0.99 * second[n] + 0.01 * g * g
                    change = first[n] / (1 - 0.9 ** step) / (np.sqrt(second[n] / (1 - 0.99 ** step)) + 1e-8)
                    setattr(model, n, (getattr(model, n) - rate * change).astype(np.float32))
        return model, seen

    def weights(self) -> np.ndarray:
        """All learned parameters in one row."""
        return np.concatenate([getattr(self, n).reshape(-1) for n in self.LEARNED])

    def with_weights(self, weights: np.ndarray) -> Attention:
        ends = np.cumsum([getattr(self, n).size for n in self.LEARNED])
        return replace(self, **{n: part.reshape(getattr(self, n).shape).astype(np.float32)
                                for n, part in zip(self.LEARNED, np.split(weights, ends[:-1]), strict=True)})


def padding(symbols: np.ndarray) -> np.ndarray:
    """Which scored places lie behind a text's end symbol."""
    ended = symbols[:, STRIDE:] == END
    return np.cumsum(ended, axis=1) - ended > 0


#: What each place sees: nothing that comes after its previous symbol.
SEEN = (np.arange(SPAN - 1)[None, :] <= np.arange(STRIDE)[:, None] + STRIDE - 1).astype(np.float32)
