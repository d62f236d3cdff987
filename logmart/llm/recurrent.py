"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words.  The input of a word is its own embedding beside the
mean embedding of its character runs, so that spellings never seen in fitting
still tell something.
"""

from __future__ import annotations

import numpy as np

from logmart.llm.decontaminate import TO_WORDS

PAD = b""


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and characters beyond ASCII, in UTF-8."""
    return (text or "").lower().encode("utf-8", "replace").translate(TO_WORDS).split()


def character_runs(words: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all runs of 3 to 5 bytes of each word between two spaces, and where each word's begin."""
    joined = np.frombuffer(b" " + b" ".join(words) + b"     ", dtype=np.uint8).astype(np.uint32)
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    owner = np.repeat(np.arange(len(words)), lengths + 1)
    left = np.repeat(np.cumsum(lengths + 1), lengths + 1) - np.arange(len(owner)) + 1
    runs, owners = [], []
    value = joined[:len(owner)]
    for length in range(2, 6):
        value = value * np.uint32(16777619) + joined[length - 1:length - 1 + len(owner)] + np.uint32(length)
        inside = left >= max(length, 3)
        if length >= 3:
            runs.append(((value[inside] * np.uint32(2654435761)) >> np.uint32(5)) % np.uint32(buckets))
            owners.append(owner[inside])
    order = np.argsort(np.concatenate(owners), kind="stable")
    counts = np.bincount(np.concatenate(owners), minlength=len(words))
    return np.concatenate(runs)[order], np.cumsum(counts) - counts


def windows(count: int, size: int, stride: int) -> list[int]:
    """Starts of the overlapping windows that cover ``count`` words; the last one ends with the text."""
    return [*range(0, max(1, count - size), stride), *([count - size] if count > size else [])]


class RecurrentScorer:
    """Scores windows of word numbers; ``table`` holds the input vector of each number, row 0 being padding."""

    def __init__(self, width: int = 12, hidden: int = 8, buckets: int = 1 << 16, seed: int = 1):
        random = np.random.default_rng(seed)
        normal = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
        self.buckets, self.hidden, self.width = buckets, hidden, width
        self.word_vectors = normal(buckets, width, scale=0.1)
        self.run_vectors = normal(buckets, width, scale=0.3)
        self.weights = {
            "inputs": normal(2, 2 * width, 3 * hidden, scale=(2 * width) ** -0.5), "gates": np.zeros((2, 1, 3 * hidden), np.float32),
            "state": normal(2, hidden, 3 * hidden, scale=hidden ** -0.5), "attention": normal(2 * hidden, scale=0.1),
            "output": normal(2 * hidden, scale=0.3), "bias": np.zeros(1, np.float32)}

    def drop_rare(self, words: list[bytes], documents: np.ndarray, fewest: int) -> None:
        """Set the embeddings of what occurs in too few documents to zero, so that it can't be learned by heart."""
        seen = np.bincount(character_hash(words, self.buckets), weights=documents, minlength=self.buckets)
        self.word_vectors[seen < fewest] = 0
        runs, starts = character_runs(words, self.buckets)
        each = np.repeat(documents, np.diff(np.append(starts, len(runs))))
        self.run_vectors[np.bincount(runs, weights=each, minlength=self.buckets) < fewest] = 0

    def start_from_counts(self, words: list[bytes], with_word: np.ndarray, totals: np.ndarray) -> None:
        """Let the first component of a word's embedding start as its log-odds between two classes of documents.

        ``with_word`` counts the documents of each class (columns 0 and 1) that have the word, ``totals`` all of
        them.  Differences that chance explains, given the number of words compared, start as zero, so that with
        few documents only telling words stand out.
        """
        place = character_hash(words, self.buckets)
        seen = np.stack([np.bincount(place, weights=with_word[:, k], minlength=self.buckets) for k in (0, 1)], axis=1)
        share = seen / np.maximum(seen.sum(axis=1, keepdims=True), 1)
        surprise = (seen * np.log(np.maximum(share, 1e-12) / (totals / totals.sum()))).sum(axis=1)
        rates = np.log((seen + 0.5) / (totals + 1))
        self.word_vectors[:, 0] = np.where(surprise > np.log(len(words) + 1), rates[:, 1] - rates[:, 0], 0)

    def inputs(self, words: list[bytes]) -> tuple[np.ndarray, tuple]:
        """Input vectors of words, and the embedding rows they come from."""
        runs, starts = character_runs(words, self.buckets)
        own = character_hash(words, self.buckets)
        counts = np.diff(np.append(starts, len(runs)))
        mean = np.add.reduceat(self.run_vectors[runs], starts, axis=0) / counts[:, None].astype(np.float32)
        return np.concatenate([self.word_vectors[own], mean], axis=1), (own, runs, counts)

    def forward(self, x: np.ndarray, mask: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Logits of windows ``x`` (windows, words, inputs); ``mask`` marks real words."""
        w, h = self.weights, self.hidden
        count, length = mask.shape
        steps = np.ascontiguousarray(np.stack([x, x[:, ::-1]]).transpose(0, 2, 1, 3)).reshape(2, length * count, -1)
        drive = (steps @ w["inputs"] + w["gates"]).reshape(2, length, count, 3 * h)
        state = np.zeros((2, count, h), np.float32)
        states, trace = np.empty((2, length, count, h), np.float32), []
        for t in range(length):
            pull = state @ w["state"]
            gate = np.tanh((drive[:, t, :, :2 * h] + pull[:, :, :2 * h]) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
            new = np.tanh(drive[:, t, :, 2 * h:] + gate[:, :, h:] * pull[:, :, 2 * h:])
            if keep:
                trace.append((state, gate, new, pull[:, :, 2 * h:]))
            state = state + gate[:, :, :h] * (new - state)
            states[:, t] = state
        both = np.concatenate([states[0], states[1, ::-1]], axis=2)
        focus = np.where(mask.T, both @ w["attention"], np.float32(-1e9))
        focus = np.exp(focus - focus.max(axis=0))
        focus /= focus.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", focus, both)
        return pooled @ w["output"] + w["bias"][0], (steps, trace, both, focus, pooled)

    def backward(self, wrong: np.ndarray, kept: tuple) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the weights and of the inputs, given those of the logits."""
        steps, trace, both, focus, pooled = kept
        w, h = self.weights, self.hidden
        length, count = focus.shape
        grads = {"output": pooled.T @ wrong, "bias": wrong.sum(keepdims=True)}
        d_pooled = np.outer(wrong, w["output"])
        d_focus = np.einsum("tnh,nh->tn", both, d_pooled)
        d_focus = focus * (d_focus - (focus * d_focus).sum(axis=0))
        grads["attention"] = np.einsum("tn,tnh->h", d_focus, both)
        d_both = focus[:, :, None] * d_pooled + d_focus[:, :, None] * w["attention"]
        d_states = np.stack([d_both[:, :, :h], d_both[::-1, :, h:]])
        d_drive = np.empty((2, length, count, 3 * h), np.float32)
        grads["state"] = np.zeros_like(w["state"])
        back = np.zeros((2, count, h), np.float32)
        for t in reversed(range(length)):
            state, gate, new, pull = trace[t]
            update, reset = gate[:, :, :h], gate[:, :, h:]
            d = d_states[:, t] + back
            d_new = d * update * (1 - new * new)
            d_gates = np.concatenate([d * (new - state) * update * (1 - update), d_new * pull * reset * (1 - reset)], axis=2)
            d_pull = np.concatenate([d_gates, d_new * reset], axis=2)
            grads["state"] += state.transpose(0, 2, 1) @ d_pull
            back = d * (1 - update) + d_pull @ w["state"].transpose(0, 2, 1)
            d_drive[:, t, :, :2 * h], d_drive[:, t, :, 2 * h:] = d_gates, d_new
        flat = d_drive.reshape(2, length * count, 3 * h)
        grads["inputs"], grads["gates"] = steps.transpose(0, 2, 1) @ flat, flat.sum(axis=1, keepdims=True)
        d_x = (flat @ w["inputs"].transpose(0, 2, 1)).reshape(2, length, count, -1)
        return grads, (d_x[0] + d_x[1, ::-1]).transpose(1, 0, 2)


def character_hash(words: list[bytes], buckets: int) -> np.ndarray:
    """One bucket number per word."""
    joined = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8).astype(np.uint32)
    lengths = np.array([len(w) + 1 for w in words], dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max()), 2654435761, dtype=np.uint32), dtype=np.uint32)
    value = np.add.reduceat(joined * powers[np.arange(len(joined)) - np.repeat(starts, lengths)], starts, dtype=np.uint32)
    return ((value ^ (value >> np.uint32(15))) * np.uint32(2246822519) >> np.uint32(7)) % np.uint32(buckets)
