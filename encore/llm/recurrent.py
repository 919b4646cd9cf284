"""A gated recurrent word model in numpy, with a class-factored softmax.

The next word's probability is that of its class times that of the word in its class, so a step
costs two small softmaxes in place of one over the vocabulary. Documents run in parallel lanes, one
after another; the hidden state starts anew with a document and is carried from each window of
steps to the next, so a document's score covers its whole text whatever its length.
"""

from __future__ import annotations

import heapq

import numpy as np

#: The vocabulary has CLASSES * CLASS_SIZE entries; the first two are the end and unknown words.
CLASSES = CLASS_SIZE = 64
END, UNKNOWN, FIRST_WORD = 0, 1, 2
WIDTH, HIDDEN = 16, 24
#: Steps between two updates, through which the error is carried back.
STEPS = 32

#: Rows whose class probabilities are computed at once; they fit a core's cache.
ROWS_TOGETHER = 1024
#: Longer texts are trained on in pieces of this many tokens, so that no lane runs on alone.
PIECE = 512

#: Steps times lanes that scoring holds at once, unless the texts themselves are longer.
CELLS = 8_000_000

Weights = dict[str, np.ndarray]


def initial(counts: np.ndarray, seed: int = 5) -> Weights:
    """Small random weights, with output biases that already give each entry its frequency."""
    rng = np.random.default_rng(seed)
    share = (counts + 0.5).reshape(CLASSES, CLASS_SIZE)
    inside = np.log(share / share.sum(axis=1, keepdims=True))
    shapes = {"embed": (CLASSES * CLASS_SIZE, WIDTH), "enter": (WIDTH, 3 * HIDDEN), "carry": (HIDDEN, 3 * HIDDEN)}
    out = {name: rng.normal(0, 0.2, shape) for name, shape in shapes.items()}
    out |= {"gate": np.zeros(3 * HIDDEN), "to_class": np.zeros((HIDDEN, CLASSES)), "class_bias": np.log(share.sum(axis=1) / share.sum()),
            "to_word": np.zeros((CLASSES, HIDDEN, CLASS_SIZE)), "word_bias": inside}
    return {name: value.astype(np.float32) for name, value in out.items()}


def lanes(lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deal documents to lanes of even length: lane and first step of each, and lanes' lengths, longest first."""
    ends = [(0, lane) for lane in range(min(width, len(lengths)))]
    lane, start = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    for doc in np.argsort(-lengths, kind="stable").tolist():
        end, free = ends[0]
        lane[doc], start[doc] = free, end
        heapq.heapreplace(ends, (end + int(lengths[doc]), free))
    sizes = np.zeros(len(ends), dtype=np.int64)
    for end, free in ends:
        sizes[free] = end
    order = np.argsort(-sizes, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return place[lane], start, sizes[order]


def _softmax(x: np.ndarray, picked: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Log-probability of the picked entry of each row, and the parts of all; overwrites `x`."""
    if len(x) and (x.max() > 60 or x.min() < -60):  # beyond what exponentials of this type hold
        x -= x.max(axis=1, keepdims=True)
    logs = x[np.arange(len(x)), picked]
    np.exp(x, out=x)
    sums = x @ np.ones(x.shape[1], dtype=x.dtype)
    logs -= np.log(sums)
    return logs, (x, sums)


def _error(parts: tuple[np.ndarray, np.ndarray], picked: np.ndarray, scale: float) -> np.ndarray:
    """Gradient of the scaled loss with respect to the inputs of a softmax."""
    delta = parts[0] / parts[1][:, None]
    delta[np.arange(len(delta)), picked] -= 1
    return delta * np.asarray(scale, dtype=delta.dtype)


class Reader:
    """Runs the model over tokens of documents dealt to lanes."""

    def __init__(self, tokens: np.ndarray, first: np.ndarray, width: int):
        lengths = np.diff(first)
        lane, start, self.sizes = lanes(lengths, width)
        at = np.arange(len(tokens)) - np.repeat(first[:-1] - start, lengths)
        self.where = at * len(self.sizes) + np.repeat(lane, lengths)
        shape = int(self.sizes.max(initial=0)), len(self.sizes)
        self.tokens = np.zeros(shape, dtype=np.int32)
        self.tokens.ravel()[self.where] = tokens
        self.before = np.zeros(shape, dtype=np.int32)  # a document starts after an end
        self.before[1:] = self.tokens[:-1]
        self.fresh = np.zeros(shape, dtype=bool)
        self.fresh[start, lane] = True

    def windows(self, steps: int):
        """Step ranges with the number of lanes that are busy at their start."""
        for at in range(0, len(self.tokens), steps):
            yield at, min(at + steps, len(self.tokens)), int((self.sizes > at).sum())


def _by_gate(weight: np.ndarray) -> np.ndarray:
    """The weights of the reset, stay and new gates as three matrices."""
    return np.ascontiguousarray(weight.reshape(len(weight), 3, HIDDEN).transpose(1, 0, 2))


def _run(w: Weights, before: np.ndarray, fresh: np.ndarray, h: np.ndarray, keep: bool):
    """States after each step of a window, and what the way back needs."""
    steps, width = before.shape
    gates = np.matmul(w["embed"][before.ravel()], _by_gate(w["enter"]))
    gates += w["gate"].reshape(3, 1, HIDDEN)
    gates, carry = gates.reshape(3, steps, width, HIDDEN), _by_gate(w["carry"])
    states = np.empty((steps, width, HIDDEN), dtype=h.dtype)
    held, inners = (np.empty_like(states), np.empty_like(states)) if keep else (None, None)
    starts = fresh.any(axis=1)
    for t in range(steps):
        if starts[t]:
            h = np.where(fresh[t][:, None], np.float32(0), h)
        inner = np.matmul(h, carry)
        both, new = gates[:2, t], gates[2, t]
        both += inner[:2]
        both *= 0.5
        np.tanh(both, out=both)
        both += 1
        both *= 0.5
        new += both[0] * inner[2]
        np.tanh(new, out=new)
        if keep:
            held[t], inners[t] = h, inner[2]
        h = new + both[1] * (h - new)
        states[t] = h
    return states, (held, inners, gates), h


def _outputs(w: Weights, states: np.ndarray, tokens: np.ndarray, grads: Weights | None, scale: float = 1.0):
    """Natural log-probability of each token; with `grads`, also the error of each state."""
    group, word = np.divmod(tokens, CLASS_SIZE)
    out = np.empty(len(tokens), dtype=states.dtype)
    error = np.empty_like(states) if grads is not None else None
    for at in range(0, len(tokens), ROWS_TOGETHER):
        rows = slice(at, at + ROWS_TOGETHER)
        out[rows], parts = _softmax(states[rows] @ w["to_class"] + w["class_bias"], group[rows])
        if grads is not None:
            delta = _error(parts, group[rows], scale)
            grads["to_class"] += states[rows].T @ delta
            grads["class_bias"] += delta.sum(axis=0)
            error[rows] = delta @ w["to_class"].T
    order = np.argsort(group.astype(np.int8), kind="stable")
    edges = np.searchsorted(group[order], np.arange(CLASSES + 1))
    ranges = [(c, slice(edges[c], edges[c + 1])) for c in np.flatnonzero(np.diff(edges)).tolist()]
    inside, word = states[order], word[order]
    scores = np.empty((len(order), CLASS_SIZE), dtype=states.dtype)
    for c, rows in ranges:
        np.matmul(inside[rows], w["to_word"][c], out=scores[rows])
        scores[rows] += w["word_bias"][c]
    logs, parts = _softmax(scores, word)
    out[order] += logs
    if grads is not None:
        delta, back = _error(parts, word, scale), np.empty_like(inside)
        for c, rows in ranges:
            grads["to_word"][c] += inside[rows].T @ delta[rows]
            grads["word_bias"][c] += delta[rows].sum(axis=0)
            np.matmul(delta[rows], w["to_word"][c].T, out=back[rows])
        error[order] += back
    return out, error


def _back(w: Weights, grads: Weights, before: np.ndarray, fresh: np.ndarray, trail: tuple, error: np.ndarray) -> None:
    """Carry the states' errors back through a window and add up the gradients."""
    held, inners, (reset, stay, new) = trail
    to_new, to_stay, to_reset = (1 - stay) * (1 - new * new), (held - new) * stay * (1 - stay), inners * reset * (1 - reset)
    errors = np.empty((3, *error.shape), dtype=error.dtype)  # of the three gates
    through = np.empty_like(error)  # of the part of the new gate that comes from the state
    later = np.zeros(error.shape[1:], dtype=error.dtype)
    carry = np.ascontiguousarray(_by_gate(w["carry"]).transpose(0, 2, 1))
    for t in range(len(error) - 1, -1, -1):
        down = error[t] + later
        d_new = np.multiply(down, to_new[t], out=errors[2, t])
        np.multiply(d_new, to_reset[t], out=errors[0, t])
        np.multiply(down, to_stay[t], out=errors[1, t])
        np.multiply(d_new, reset[t], out=through[t])
        later = down * stay[t]
        for gate, part in zip(carry, (errors[0, t], errors[1, t], through[t])):
            later += part @ gate
        if fresh[t].any():
            later[fresh[t]] = 0
    flat, x = errors.reshape(3, -1, HIDDEN), w["embed"][before.ravel()]
    states = held.reshape(-1, HIDDEN).T
    grads["carry"] += np.concatenate([states @ part for part in (flat[0], flat[1], through.reshape(-1, HIDDEN))], axis=1)
    grads["enter"] += np.concatenate([x.T @ part for part in flat], axis=1)
    grads["gate"] += flat.sum(axis=1).ravel()
    back = sum(part @ gate.T for part, gate in zip(flat, _by_gate(w["enter"])))
    order = np.argsort(before.ravel(), kind="stable")
    ids = before.ravel()[order]
    heads = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    grads["embed"][ids[heads]] += np.add.reduceat(back[order], heads, axis=0)


def log_probabilities(w: Weights, tokens: np.ndarray, first: np.ndarray, width: int = 512) -> np.ndarray:
    """Log10 probability of every document; document i is `tokens[first[i]:first[i + 1]]`.

    Documents far longer than the others get lanes of their own, so memory follows the number of tokens.
    """
    if not len(tokens):
        return np.zeros(len(first) - 1)
    lengths, width = np.diff(first), min(width, len(first) - 1)
    if lengths.max() * width > max(CELLS, 4 * len(tokens)):
        out, long = np.empty(len(lengths)), lengths * width > 4 * len(tokens)
        for part in (long, ~long):
            out[part] = log_probabilities(w, tokens[np.repeat(part, lengths)], np.append(0, np.cumsum(lengths[part])), width)
        return out
    reader = Reader(tokens, first, width)
    logs = np.zeros(reader.tokens.shape, dtype=np.float32)
    h = np.zeros((reader.tokens.shape[1], HIDDEN), dtype=np.float32)
    for start, end, busy in reader.windows(STEPS):
        states, _, h = _run(w, reader.before[start:end, :busy], reader.fresh[start:end, :busy], h[:busy], False)
        found, _ = _outputs(w, states.reshape(-1, HIDDEN), reader.tokens[start:end, :busy].ravel(), None)
        logs[start:end, :busy] = found.reshape(end - start, busy)
    sums = np.concatenate([[0.0], np.cumsum(logs.ravel()[reader.where], dtype=float)])
    return np.diff(sums[first]) / np.log(10)


def gradients(w: Weights, before, tokens, fresh, real, h) -> tuple[Weights, np.ndarray, float]:
    """Gradient of the mean loss over the real tokens of a window, the last state, and the loss."""
    grads = {name: np.zeros_like(value) for name, value in w.items()}
    states, trail, h = _run(w, before, fresh, h, True)
    picked = np.flatnonzero(real.ravel())
    flat = states.reshape(-1, HIDDEN)
    logs, error = _outputs(w, flat[picked], tokens.ravel()[picked], grads, 1 / len(picked))
    errors = np.zeros_like(flat)
    errors[picked] = error
    _back(w, grads, before, fresh, trail, errors.reshape(states.shape))
    return grads, h, float(-logs.mean())


def train(w: Weights, tokens: np.ndarray, first: np.ndarray, rate: float = 0.01, width: int = 128) -> Weights:
    """One pass over the documents by truncated backpropagation, with Adam's step sizes.

    Few tokens go through fewer lanes, so that even they make for many updates.
    """
    if not len(tokens):
        return w
    cuts = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    first = np.append(np.flatnonzero(cuts % PIECE == 0), len(tokens))
    w = {name: value.copy() for name, value in w.items()}
    reader = Reader(tokens, first, min(width, max(8, len(tokens) // 2048)))
    mean, square = ({name: np.zeros_like(value) for name, value in w.items()} for _ in range(2))
    h = np.zeros((reader.tokens.shape[1], HIDDEN), dtype=np.float32)
    for step, (start, end, busy) in enumerate(reader.windows(STEPS), 1):
        real = np.arange(start, end)[:, None] < reader.sizes[:busy]
        grads, h, _ = gradients(w, *(x[start:end, :busy] for x in (reader.before, reader.tokens, reader.fresh)), real, h[:busy])
        size = rate * min(1.0, real.sum() / 2048) ** 0.5 * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for name, grad in grads.items():
            mean[name] += 0.1 * (grad - mean[name])
            square[name] += 0.01 * (grad * grad - square[name])
            w[name] -= np.float32(size) * mean[name] / (np.sqrt(square[name]) + np.float32(1e-6))
    return w
