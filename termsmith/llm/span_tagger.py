"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Windows of character classes go in; every character gets a tag: outside, or
the first or a later character of a span of some kind.  Training follows the
exact gradient of the CRF's likelihood; decoding finds each window's most
likely tags and how sure the model is of them.
"""

from __future__ import annotations

import numpy as np

#: Classes of characters, in order; then letters beyond ASCII, and all others.  0 fills up windows.
_GROUPS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "@", ".", "-", "+", "(", ")", " ", "\n", "%_", "=:/", ",;")
_CLASSES = len(_GROUPS) + 3
_ASCII = np.full(128, _CLASSES - 1)
for _k, _group in enumerate(_GROUPS):
    _ASCII[[ord(c) for c in _group]] = _k + 1


def classes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _ASCII[np.minimum(points, 127)], _CLASSES - 2)


def _gate(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class SpanTagger:
    """Tags: 0 outside, 2k + 1 the first and 2k + 2 any later character of a span of kind k."""

    def __init__(self, n_kinds: int, hidden: int = 16, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.hidden, self.n_tags = hidden, 2 * n_kinds + 1
        weights = {}
        for way in ("on", "back"):
            weights[f"{way}_in"] = rng.normal(0, 0.3, (_CLASSES, 4 * hidden))
            weights[f"{way}_state"] = rng.normal(0, hidden**-0.5, (hidden, 4 * hidden))
        weights["out"] = rng.normal(0, hidden**-0.5, (2 * hidden, self.n_tags))
        weights["bias"] = np.zeros(self.n_tags)
        weights["next"] = np.zeros((self.n_tags, self.n_tags))
        self.weights = {name: w.astype(np.float32) for name, w in weights.items()}

    def _run(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States for windows x (step, window) in one direction, and what their gradient needs."""
        h = c = np.zeros((x.shape[1], self.hidden), np.float32)
        states, memory, size = [], [], self.hidden
        for column in x:
            z = self.weights[f"{way}_in"][column] + h @ self.weights[f"{way}_state"]
            gates, new = _gate(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
            before, c = c, gates[:, size : 2 * size] * c + gates[:, :size] * new
            out = np.tanh(c)
            memory.append((h, before, gates, new, out))
            h = gates[:, 2 * size :] * out
            states.append(h)
        return np.stack(states), memory

    def _learn(self, x: np.ndarray, way: str, memory: list, slopes: np.ndarray, found: dict[str, np.ndarray]) -> None:
        size = self.hidden
        into, state = np.zeros_like(self.weights[f"{way}_in"]), np.zeros_like(self.weights[f"{way}_state"])
        dh = dc = np.zeros_like(slopes[0])
        for column, (h, before, gates, new, out), slope in zip(x[::-1], memory[::-1], slopes[::-1], strict=True):
            dh = dh + slope
            dc = dc + dh * gates[:, 2 * size :] * (1 - out * out)
            inner = np.concatenate([dc * new, dc * before, dh * out], 1) * gates * (1 - gates)
            dz = np.concatenate([inner, dc * gates[:, :size] * (1 - new * new)], 1)
            np.add.at(into, column, dz)
            state += h.T @ dz
            dh, dc = dz @ self.weights[f"{way}_state"].T, dc * gates[:, size : 2 * size]
        found[f"{way}_in"], found[f"{way}_state"] = into, state

    def _emissions(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        on, on_memory = self._run(x, "on")
        back, back_memory = self._run(x[::-1], "back")
        both = np.concatenate([on, back[::-1]], 2)
        return both @ self.weights["out"] + self.weights["bias"], both, on_memory, back_memory

    def _marginals(self, emissions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of every tag at every step, and expected transitions."""
        own = np.exp(emissions - emissions.max(2, keepdims=True))
        step = np.exp(self.weights["next"])
        ahead = [own[0] / own[0].sum(1, keepdims=True)]
        for e in own[1:]:
            a = (ahead[-1] @ step) * e
            ahead.append(a / a.sum(1, keepdims=True))
        behind, expected = np.ones_like(own[0]), np.zeros_like(step)
        marginals = [ahead[-1]]
        for t in range(len(own) - 2, -1, -1):
            later = own[t + 1] * behind
            behind = later @ step.T
            total = (ahead[t] * behind).sum(1, keepdims=True)
            expected += (ahead[t] / total).T @ later * step
            marginals.append(ahead[t] * behind / total)
            behind = behind / behind.max(1, keepdims=True)
        return np.stack(marginals[::-1]), expected

    def train(self, windows: np.ndarray, tags: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.02) -> SpanTagger:
        """Fit to windows and tags, both (window, step)."""
        rng = np.random.default_rng(11)
        first, second = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        steps, every = 0, np.eye(self.n_tags, dtype=np.float32)
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                x, y = windows[order[at : at + batch]].T, tags[order[at : at + batch]].T
                emissions, both, on, back = self._emissions(x)
                marginals, expected = self._marginals(emissions)
                pull = (marginals - every[y]) / x.shape[1]
                np.subtract.at(expected, (y[:-1], y[1:]), 1)
                flat = pull.reshape(-1, self.n_tags)
                found = {"out": both.reshape(len(flat), -1).T @ flat, "bias": flat.sum(0), "next": expected / x.shape[1]}
                slopes = pull @ self.weights["out"].T
                self._learn(x, "on", on, slopes[:, :, : self.hidden], found)
                self._learn(x[::-1], "back", back, slopes[::-1, :, self.hidden :], found)
                scale = min(1.0, 5 / (1e-9 + sum(float((d * d).sum()) for d in found.values()) ** 0.5))
                steps += 1
                for name, d in found.items():
                    first[name] += 0.1 * (scale * d - first[name])
                    second[name] += 0.01 * ((scale * d) ** 2 - second[name])
                    self.weights[name] -= rate * (first[name] / (1 - 0.9**steps)) / (np.sqrt(second[name] / (1 - 0.99**steps)) + 1e-6)
        return self

    def tag(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Most likely tags of windows (window, step), and the probability of each."""
        emissions = self._emissions(windows.T)[0]
        best, back = emissions[0], []
        for e in emissions[1:]:
            reach = best[:, :, None] + self.weights["next"]
            back.append(reach.argmax(1))
            best = reach.max(1) + e
        tags = [best.argmax(1)]
        for choice in back[::-1]:
            tags.append(choice[np.arange(len(choice)), tags[-1]])
        tags = np.stack(tags[::-1])
        return tags.T, np.take_along_axis(self._marginals(emissions)[0], tags[:, :, None], 2)[:, :, 0].T
