"""A gated recurrent language model in numpy.

Each token updates a hidden state through an update and a reset gate.  The next token is predicted in two
steps: its class, then the token within the class, so a prediction costs two short softmaxes
instead of one over all tokens.  Tokens from ``words`` on are classes of their own without members.
"""

from __future__ import annotations

import numpy as np

CLASS = 32


def _softmax(z: np.ndarray) -> np.ndarray:
    """The probabilities for each row of ``z``, which is overwritten.  Beyond 80 either way values count as 80."""
    np.clip(z, -80, 80, out=z)
    np.exp(z, out=z)
    z /= (z @ np.ones(z.shape[1], z.dtype))[:, None]
    return z


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Moments:
    """Adam's running means of gradients and of their squares."""

    def __init__(self, size: int):
        self.first, self.second, self.step = np.zeros(size, np.float32), np.zeros(size, np.float32), 0

    def change(self, grads: np.ndarray, rate: float) -> np.ndarray:
        self.step += 1
        self.first *= np.float32(0.9)
        self.first += np.float32(0.1) * grads
        self.second *= np.float32(0.999)
        grads *= grads
        grads *= np.float32(0.001)
        self.second += grads
        out = np.sqrt(self.second, out=grads)
        out += np.float32(1e-8)
        np.divide(self.first, out, out=out)
        out *= np.float32(rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step))
        return out


class GatedModel:
    """``words`` tokens in classes of CLASS neighbours, and ``kinds`` tokens that stand for all other words."""

    def __init__(self, words: int, kinds: int, hidden: int = 16, seed: int = 0):
        r = np.random.default_rng(seed)
        self.words, self.hidden = words, hidden
        self.groups = -(-words // CLASS)
        self.shapes = [(words + kinds, 3 * hidden), (hidden, 3 * hidden), (hidden, self.groups + kinds),
                       (self.groups, hidden, CLASS), (self.groups + kinds,), (self.groups, CLASS)]
        drawn = sum(int(np.prod(s)) for s in self.shapes[:4])
        self.weights = np.zeros(sum(int(np.prod(s)) for s in self.shapes), np.float32)
        self.weights[:drawn] = 0.1 * r.standard_normal(drawn)
        if words % CLASS:
            self.parts(self.weights)[5][-1, words % CLASS :] = -1e9
        self.load(self.weights)

    def begin_with(self, counts: np.ndarray) -> None:
        """Sets the biases so that, before any learning, each token is as probable as its count says."""
        n = np.maximum(counts, 0.5).astype(np.float64)
        known = np.zeros(self.groups * CLASS)
        known[: self.words] = n[: self.words]
        known = known.reshape(self.groups, CLASS)
        self.class_bias[:] = np.log(np.r_[known.sum(axis=1), n[self.words :]] / n.sum())
        with np.errstate(divide="ignore"):
            self.word_bias[:] = np.maximum(np.log(known / known.sum(axis=1, keepdims=True)), -1e9)

    def parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Views of a vector of all weights (or of their gradients), one for each layer."""
        cuts = np.cumsum([int(np.prod(s)) for s in self.shapes])[:-1]
        return [x.reshape(s) for x, s in zip(np.split(flat, cuts), self.shapes)]

    def load(self, weights: np.ndarray) -> None:
        self.weights = weights.astype(np.float32)
        self.given, self.recur, self.to_class, self.to_word, self.class_bias, self.word_bias = self.parts(self.weights)

    def __getstate__(self) -> dict:
        return {k: getattr(self, k) for k in ("words", "hidden", "groups", "shapes", "weights")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.load(self.weights)

    def step(self, state: np.ndarray, token: np.ndarray):
        """The state after ``token``, and the gates (for training)."""
        n = self.hidden
        x, h = self.given[token], state @ self.recur
        gates = _sigmoid(x[:, : 2 * n] + h[:, : 2 * n])
        new = np.tanh(x[:, 2 * n :] + gates[:, n:] * h[:, 2 * n :])
        return new + gates[:, :n] * (state - new), (gates, new, h[:, 2 * n :])

    def _class_of(self, token: np.ndarray) -> np.ndarray:
        return np.where(token < self.words, token // CLASS, token - self.words + self.groups)

    def log_probability(self, state: np.ndarray, token: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each token in its state."""
        group, out = self._class_of(token), np.empty(len(token), np.float32)
        for i in range(0, len(token), 4096):
            some = slice(i, i + 4096)
            p = _softmax(state[some] @ self.to_class + self.class_bias)
            out[some] = np.log(p[np.arange(len(p)), group[some]])
        for g, at in self._members(group):
            p = _softmax(state[at] @ self.to_word[g] + self.word_bias[g])
            out[at] += np.log(p[np.arange(len(at)), token[at] % CLASS])
        return out

    def _members(self, group: np.ndarray):
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(self.groups + 1))
        return [(g, order[a:b]) for g, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]

    def gradients(self, state: np.ndarray, tokens: np.ndarray, fresh: np.ndarray, real: np.ndarray):
        """For a window (time, stream) of tokens: the gradients, and the state behind it.

        ``fresh`` marks the first token of a text, before which the state is zero; others than ``real`` don't count.
        """
        n, states, kept = self.hidden, [], []
        for token, first in zip(tokens, fresh):
            state = np.where(first[:, None], np.float32(0), state)
            states.append(state)
            state, gates = self.step(state, token)
            kept.append(gates)
        flat, h, weight = tokens.ravel(), np.concatenate(states), real.ravel() * np.float32(1 / max(1, int(real.sum())))
        grads = np.zeros_like(self.weights)
        given, recur, to_class, to_word, class_bias, word_bias = self.parts(grads)
        group = self._class_of(flat)
        d = _softmax(h @ self.to_class + self.class_bias)
        d[np.arange(len(d)), group] -= 1
        d *= weight[:, None]
        to_class += h.T @ d
        class_bias += d.sum(axis=0)
        back = d @ self.to_class.T
        for g, at in self._members(group):
            d = _softmax(h[at] @ self.to_word[g] + self.word_bias[g])
            d[np.arange(len(d)), flat[at] % CLASS] -= 1
            d *= weight[at][:, None]
            to_word[g] = h[at].T @ d
            word_bias[g] = d.sum(axis=0)
            back[at] += d @ self.to_word[g].T
        back = back.reshape(*tokens.shape, n)
        later, to_x, to_h = np.zeros_like(state), np.empty((*tokens.shape, 3 * n), np.float32), np.empty((*tokens.shape, 3 * n), np.float32)
        for t in range(len(tokens) - 1, -1, -1):
            (gates, new, inner), before = kept[t], states[t]
            z, r = gates[:, :n], gates[:, n:]
            d_new = later * (1 - z) * (1 - new * new)
            d_x, d_h = to_x[t], to_h[t]
            d_x[:, :n], d_x[:, n : 2 * n], d_x[:, 2 * n :] = later * (before - new) * z * (1 - z), d_new * inner * r * (1 - r), d_new
            d_h[:, : 2 * n], d_h[:, 2 * n :] = d_x[:, : 2 * n], d_new * r
            later = (later * z + d_h @ self.recur.T + back[t]) * ~fresh[t][:, None]
        recur += h.T @ to_h.reshape(-1, 3 * n)
        order = np.argsort(flat, kind="stable")
        begin = np.flatnonzero(np.r_[True, np.diff(flat[order]) != 0])
        given[flat[order[begin]]] = np.add.reduceat(to_x.reshape(-1, 3 * n)[order], begin)
        return grads, state

    def fit(self, texts: list[np.ndarray], moments: Moments, rate: float = 4e-3, window: int = 32) -> None:
        """One pass of Adam over truncated windows; ``texts`` are laid end to end in parallel streams.

        Few tokens are laid in few streams, so that there are still about 64 steps to learn from them.
        """
        flat = np.concatenate(texts)
        streams = int(np.clip(len(flat) // (64 * window), 16, 512))
        fresh = np.zeros(len(flat), bool)
        fresh[np.cumsum([0, *map(len, texts[:-1])])] = True
        length = -(-len(flat) // (streams * window)) * window
        fill = streams * length - len(flat)
        lay = lambda x, with_: np.r_[x, np.full(fill, with_, x.dtype)].reshape(streams, length).T
        real, flat, fresh = lay(np.ones(len(flat), bool), False), lay(flat, 0), lay(fresh, True)
        state = np.zeros((streams, self.hidden), np.float32)
        for t in range(0, length, window):
            at = slice(t, t + window)
            grads, state = self.gradients(state, flat[at], fresh[at], real[at])
            self.weights -= moments.change(grads, rate)

    def score(self, flat: np.ndarray, edges: np.ndarray, window: int = 32) -> np.ndarray:
        """Sum of the natural log probabilities of each text ``flat[edges[i]:edges[i + 1]]``.

        Texts advance side by side, the longest first; the state goes from window to window, so
        every token is judged after all that come before it.
        """
        size = np.diff(edges)
        order = np.argsort(-size, kind="stable")
        begin, size, total = edges[:-1][order], size[order], np.zeros(len(order))
        state = np.zeros((len(order), self.hidden), np.float32)
        for t in range(0, int(size[0]) if len(size) else 0, window):
            states, tokens, rows = [], [], []
            for k in range(t, min(t + window, int(size[0]))):
                n = int(np.searchsorted(-size, -k, side="left"))
                token = flat[begin[:n] + k]
                states.append(state[:n])
                tokens.append(token)
                rows.append(np.arange(n))
                state = self.step(state[:n], token)[0]
            got = self.log_probability(np.concatenate(states), np.concatenate(tokens))
            total += np.bincount(np.concatenate(rows), got, len(total))
        out = np.empty(len(total))
        out[order] = total
        return out
