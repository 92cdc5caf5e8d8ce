"""A character-level sequence tagger in NumPy: a bidirectional LSTM whose outputs are scored
together by a linear-chain CRF. Small on purpose; it trains in seconds on a few thousand windows."""

from __future__ import annotations

import numpy as np

#: Characters are told apart by kind: digits, capital and small letters, each ASCII sign, the rest.
SYMBOLS = 128 + 2


def symbols(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _KIND[np.minimum(codes, 128)]


_KIND = np.arange(129, dtype=np.int64)
_KIND[ord("0") : ord("9") + 1] = ord("0")
_KIND[ord("A") : ord("Z") + 1] = ord("A")
_KIND[ord("a") : ord("z") + 1] = ord("a")
#: Stands for places before and after a text.
PADDING = 129


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class Tagger:
    def __init__(self, tags: int, hidden: int = 16, seed: int = 0):
        draw = np.random.default_rng(seed).normal
        self.tags, self.hidden = tags, hidden
        self.p = {"out": draw(0, 0.1, (2 * hidden, tags)), "bias": np.zeros(tags), "step": np.zeros((tags, tags))}
        for way in ("on", "back"):
            self.p[f"{way}_in"] = draw(0, 0.3, (SYMBOLS, 4 * hidden))
            self.p[f"{way}_in"][:, hidden : 2 * hidden] += 1.0  # remember at first
            self.p[f"{way}_state"] = draw(0, 0.2, (hidden, 4 * hidden))
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def _states(self, x: np.ndarray, way: str, kept: list | None = None) -> np.ndarray:
        """Hidden states for symbols ``x`` (time, batch), read in the order given."""
        n, into, state = self.hidden, self.p[f"{way}_in"], self.p[f"{way}_state"]
        h = c = np.zeros((x.shape[1], n), np.float32)
        out = np.empty((*x.shape, n), np.float32)
        for t, symbol in enumerate(x):
            z = into[symbol] + h @ state
            gates, new = _sigmoid(z[:, : 3 * n]), np.tanh(z[:, 3 * n :])
            before, c = (h, c), gates[:, n : 2 * n] * c + gates[:, :n] * new
            squashed = np.tanh(c)
            h = gates[:, 2 * n :] * squashed
            out[t] = h
            if kept is not None:
                kept.append((before, gates, new, squashed))
        return out

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The score of each tag at each place, for symbols ``x`` (batch, time)."""
        on, back = self._states(x.T, "on"), self._states(x.T[::-1], "back")[::-1]
        return (np.concatenate([on, back], axis=2) @ self.p["out"] + self.p["bias"]).transpose(1, 0, 2)

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """The best tags (batch, time) for ``scores`` (batch, time, tag) under the transitions."""
        best, came = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            options = best[:, :, None] + self.p["step"]
            came.append(options.argmax(axis=1).astype(np.int8))
            best = options.max(axis=1) + scores[:, t]
        path = [best.argmax(axis=1)]
        rows = np.arange(len(scores))
        for origin in reversed(came):
            path.append(origin[rows, path[-1]])
        return np.array(path[::-1]).T

    def gradients(self, x: np.ndarray, gold: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of tags ``gold`` (batch, time), and its gradients."""
        n, (size, time) = self.hidden, x.shape
        kept = {"on": [], "back": []}
        on, back = self._states(x.T, "on", kept["on"]), self._states(x.T[::-1], "back", kept["back"])[::-1]
        states = np.concatenate([on, back], axis=2)
        scores, step = states @ self.p["out"] + self.p["bias"], self.p["step"]

        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, time):
            ahead.append(_logsumexp(ahead[-1][:, :, None] + step, 1) + scores[t])
            behind.append(_logsumexp(step + (scores[time - t] + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _logsumexp(ahead[-1], 1)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        share = np.exp(np.array(ahead) + np.array(behind) - total[:, None])
        rows, hits = np.arange(size), 0.0
        for t in range(time):
            share[t, rows, gold[:, t]] -= 1
            hits += scores[t, rows, gold[:, t]].sum()
            if t:
                pair = np.exp(ahead[t - 1][:, :, None] + step + (scores[t] + behind[t])[:, None, :] - total[:, None, None])
                g["step"] += pair.sum(axis=0)
                np.subtract.at(g["step"], (gold[:, t - 1], gold[:, t]), 1)
                hits += step[gold[:, t - 1], gold[:, t]].sum()
        g["out"], g["bias"] = np.einsum("tbh,tbk->hk", states, share), share.sum(axis=(0, 1))
        into = share @ self.p["out"].T
        for way, xs, part in (("on", x.T, into[:, :, :n]), ("back", x.T[::-1], into[::-1, :, n:])):
            dh = dc = np.zeros((size, n), np.float32)
            state = self.p[f"{way}_state"]
            for t in reversed(range(time)):
                (h, c), gates, new, squashed = kept[way][t]
                keep, forget, show = gates[:, :n], gates[:, n : 2 * n], gates[:, 2 * n :]
                dh = dh + part[t]
                dc = dc + dh * show * (1 - squashed**2)
                dz = np.concatenate([dc * new * keep * (1 - keep), dc * c * forget * (1 - forget),
                                     dh * squashed * show * (1 - show), dc * keep * (1 - new**2)], axis=1)
                np.add.at(g[f"{way}_in"], xs[t], dz)
                g[f"{way}_state"] += h.T @ dz
                dh, dc = dz @ state.T, dc * forget
        return float(total.sum() - hits) / size, {k: v / size for k, v in g.items()}

    def fit(self, x: np.ndarray, gold: np.ndarray, passes: int = 12, batch: int = 64, rate: float = 0.02, seed: int = 0) -> float:
        """Adam over shuffled batches; returns the last pass's mean loss."""
        shuffled = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        t, losses = 0, [0.0]
        for turn in range(passes):
            order, losses = shuffled.permutation(len(x)), []
            for at in range(0, len(x), batch):
                rows = order[at : at + batch]
                loss, g = self.gradients(x[rows], gold[rows])
                losses.append(loss)
                t += 1
                for k, v in g.items():
                    v = np.clip(v, -5, 5)
                    mean[k] = 0.9 * mean[k] + 0.1 * v
                    square[k] = 0.99 * square[k] + 0.01 * v * v
                    scale = rate * (1 - turn / passes) / (1 - 0.9**t)
                    self.p[k] -= scale * mean[k] / (np.sqrt(square[k] / (1 - 0.99**t)) + 1e-6)
        return float(np.mean(losses))
