"""A small bidirectional gated recurrent network with attention pooling, in NumPy.

Inputs are windows of words. A word has two parts: an embedding of the word itself, if the
vocabulary has it, and the mean embedding of its hashed character trigrams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WIDTH, HIDDEN = 8, 8
#: Rows of the word table: padding, words outside the vocabulary, then the vocabulary.
WORD_SLOTS, CHAR_SLOTS = 1 << 13, 1 << 11


def new_parameters(seed: int = 11) -> dict[str, np.ndarray]:
    """Random starting values."""
    rng = np.random.default_rng(seed)

    def draw(*shape: int, scale: float = 0.3) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    p = {"words": draw(WORD_SLOTS, WIDTH), "chars": draw(CHAR_SLOTS, WIDTH)}
    for side in "fb":
        p |= {f"in_{side}": draw(2 * WIDTH, 3 * HIDDEN), f"rec_{side}": draw(HIDDEN, 3 * HIDDEN), f"bias_{side}": np.zeros(3 * HIDDEN, np.float32)}
    return p | {"attend": draw(2 * HIDDEN, HIDDEN), "focus": draw(HIDDEN), "out": draw(2 * HIDDEN), "shift": np.zeros(1, np.float32)}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def run_gates(drive: np.ndarray, recurrent: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """Hidden states over time of one direction; drive is (steps, windows, 3 * HIDDEN)."""
    steps, n, _ = drive.shape
    h, states, past = np.zeros((n, HIDDEN), np.float32), np.empty((steps, n, HIDDEN), np.float32), []
    for t in range(steps):
        s = h @ recurrent
        zr = sigmoid(drive[t, :, : 2 * HIDDEN] + s[:, : 2 * HIDDEN])
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        new = np.tanh(drive[t, :, 2 * HIDDEN :] + r * s[:, 2 * HIDDEN :])
        if keep:
            past.append((h, z, r, new, s[:, 2 * HIDDEN :]))
        h = new + z * (h - new)
        states[t] = h
    return states, past


def pool(p: dict[str, np.ndarray], states: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, ...]:
    """Attention over time: the pooled state, its weights and the attention's hidden layer."""
    layer = np.tanh(states @ p["attend"])
    energy = np.where(there, layer @ p["focus"], -1e9)
    share = np.exp(energy - energy.max(axis=0))
    share /= share.sum(axis=0)
    return np.einsum("tn,tnh->nh", share, states), share, layer


def logits(p: dict[str, np.ndarray], drive_f: np.ndarray, drive_b: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Window logits from both directions' gate inputs, (steps, windows, 3 * HIDDEN) each."""
    forward, _ = run_gates(drive_f, p["rec_f"])
    backward, _ = run_gates(drive_b[::-1], p["rec_b"])
    pooled, _, _ = pool(p, np.concatenate([forward, backward[::-1]], axis=2), there)
    return pooled @ p["out"] + p["shift"]


def gates_back(d_states: np.ndarray, past: list, recurrent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one direction's gate inputs and recurrent weights."""
    steps, n, _ = d_states.shape
    d_drive, d_rec, dh = np.empty((steps, n, 3 * HIDDEN), np.float32), np.zeros_like(recurrent), np.zeros((n, HIDDEN), np.float32)
    for t in range(steps - 1, -1, -1):
        h, z, r, new, s = past[t]
        dh = dh + d_states[t]
        d_new = dh * (1 - z) * (1 - new * new)
        gates = np.concatenate([dh * (h - new) * z * (1 - z), d_new * s * r * (1 - r), d_new * r], axis=1)
        d_rec += h.T @ gates
        d_drive[t] = gates
        d_drive[t, :, 2 * HIDDEN :] = d_new
        dh = dh * z + gates @ recurrent.T
    return d_drive, d_rec


def gradients(p: dict[str, np.ndarray], words: np.ndarray, spelled: np.ndarray, chars: np.ndarray, sizes: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Gradients of the weighted log loss, and the logits.

    `words` is (windows, steps) of word slots with 0 for padding, and `spelled` the number of
    each word's spelling. `chars` holds the trigram slots of all spellings one after another,
    `sizes` how many each has.
    """
    words, spelled = words.T, spelled.T
    there, of = words > 0, np.repeat(np.arange(len(sizes)), sizes)
    share = (1 / np.maximum(1, sizes)).astype(np.float32)[:, None]
    means = share * np.stack([np.bincount(of, p["chars"][chars, k], len(sizes)) for k in range(WIDTH)], axis=1).astype(np.float32)
    x = np.concatenate([p["words"][words], means[spelled]], axis=2)
    forward, past_f = run_gates(x @ p["in_f"] + p["bias_f"], p["rec_f"], True)
    backward, past_b = run_gates((x @ p["in_b"] + p["bias_b"])[::-1], p["rec_b"], True)
    states = np.concatenate([forward, backward[::-1]], axis=2)
    pooled, alpha, layer = pool(p, states, there)
    out = pooled @ p["out"] + p["shift"]
    d_out = ((sigmoid(out) - y) * weight / weight.sum()).astype(np.float32)
    g = {"out": pooled.T @ d_out, "shift": d_out.sum(keepdims=True)}
    d_pooled = d_out[:, None] * p["out"]
    d_alpha = np.einsum("nh,tnh->tn", d_pooled, states)
    d_energy = alpha * (d_alpha - (alpha * d_alpha).sum(axis=0))
    d_layer = d_energy[:, :, None] * p["focus"] * (1 - layer * layer)
    g["focus"] = np.einsum("tn,tnh->h", d_energy, layer)
    g["attend"] = np.einsum("tnh,tnk->hk", states, d_layer)
    d_states = alpha[:, :, None] * d_pooled + d_layer @ p["attend"].T
    d_f, g["rec_f"] = gates_back(d_states[:, :, :HIDDEN], past_f, p["rec_f"])
    d_b, g["rec_b"] = gates_back(d_states[::-1, :, HIDDEN:], past_b, p["rec_b"])
    d_b = d_b[::-1]
    flat, d_x = x.reshape(-1, 2 * WIDTH), 0
    for side, d in (("f", d_f), ("b", d_b)):
        d = d.reshape(-1, 3 * HIDDEN)
        g[f"in_{side}"], g[f"bias_{side}"] = flat.T @ d, d.sum(axis=0)
        d_x = d_x + d @ p[f"in_{side}"].T
    g["words"] = np.stack([np.bincount(words.ravel(), d_x[:, k], WORD_SLOTS) for k in range(WIDTH)], axis=1)
    d_means = share * np.stack([np.bincount(spelled.ravel(), d_x[:, WIDTH + k], len(sizes)) for k in range(WIDTH)], axis=1)
    g["chars"] = np.stack([np.bincount(chars, d_means[of, k], CHAR_SLOTS) for k in range(WIDTH)], axis=1)
    return g, out


@dataclass
class Sample:
    """Texts as rows of distinct words.

    `words` numbers the distinct word at each place of all texts and `begins` has each text's
    first place. `slots` is each distinct word's row in the word table; its trigram slots are
    `chars` from `spelling[word]` to `spelling[word + 1]`. The last distinct word is padding.
    """

    words: np.ndarray
    begins: np.ndarray
    slots: np.ndarray
    chars: np.ndarray
    spelling: np.ndarray

    def windows(self, at: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
        """Words, spellings, trigrams and their numbers, as `gradients` takes them."""
        places = at[:, None] + np.arange(width)
        there = places < self.begins[1:][owner][:, None]
        names = np.where(there, self.words[np.where(there, places, 0)], len(self.slots) - 1)
        used, spelled = np.unique(names, return_inverse=True)
        sizes = self.spelling[used + 1] - self.spelling[used]
        chars = np.repeat(self.spelling[used] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return self.slots[names], spelled.reshape(names.shape), self.chars[chars], sizes


def train(sample: Sample, at: np.ndarray, owner: np.ndarray, y: np.ndarray, width: int, steps: int = 400, passes: int = 4, batch: int = 256, rate: float = 0.01) -> dict[str, np.ndarray]:
    """Fit on windows whose texts are labelled as a whole (Adam, with learning by instances).

    At first, for a fifth of `steps` steps and one whole pass at least, each window has its
    text's label. Later a positive text only teaches by its highest-scoring window, as the
    others may be harmless. Learning takes at least `steps` steps and `passes` passes. Some
    words are hidden at random, and weights decay, so that rare words are not learned by
    heart. Windows of `width` words begin at the places `at`; `owner` has the number of each
    window's text and `y` its label.
    """
    p, rng = new_parameters(), np.random.default_rng(5)
    first, second = {k: np.zeros_like(v) for k, v in p.items()}, {k: np.zeros_like(v) for k, v in p.items()}
    level, step, done = np.zeros(len(y), np.float32), 0, 0
    while step < steps or done < passes:
        use = np.ones(len(y), bool)
        if step >= steps // 5:
            order = np.lexsort((-level, owner))
            top = np.zeros(len(y), bool)
            top[order[np.r_[True, owner[order][1:] != owner[order][:-1]]]] = True
            use = (y == 0) | top
        chosen = rng.permutation(np.flatnonzero(use))
        positive = max(1, (y[chosen] > 0).sum())
        weight = np.where(y > 0, max(1.0, (len(chosen) - positive) / positive / 2), 1.0).astype(np.float32)
        for low in range(0, len(chosen), batch):
            i = chosen[low : low + batch]
            words, *spelling = sample.windows(at[i], owner[i], width)
            shown = np.where((words > 1) & (rng.random(words.shape) < 0.1), 1, words)
            g, out = gradients(p, shown, *spelling, y[i], weight[i])
            level[i], step = out, step + 1
            for k, d in g.items():
                first[k] += 0.1 * (d - first[k])
                second[k] += 0.01 * (d * d - second[k])
                p[k] -= 1e-3 * p[k] + rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-6)
        done += 1
    return p
