"""A small causal self-attention model over classes of subwords, trained and applied with numpy.

Long texts are read in overlapping windows, in batches, and every token is scored once.
"""

from __future__ import annotations

import numpy as np

CLASSES = 128
OWN = 112  # classes of single subwords; the others are shared
WIDTH, HIDDEN = 16, 32
WINDOW, STEP = 32, 24  # tokens a window reads, and how many of them are new
LOG10 = np.log(10)
BEFORE = np.tril(np.ones((WINDOW, WINDOW), np.float32))  # which places each place reads
SHAPES = {
    "embed": (CLASSES, WIDTH), "place": (WINDOW, WIDTH), "q": (WIDTH, WIDTH), "k": (WIDTH, WIDTH), "v": (WIDTH, WIDTH),
    "o": (WIDTH, WIDTH), "w1": (WIDTH, HIDDEN), "b1": (HIDDEN,), "w2": (HIDDEN, CLASSES), "b2": (CLASSES,),
}

Weights = dict[str, np.ndarray]


def unpack(flat: np.ndarray) -> Weights:
    """Named matrices from one array of all weights."""
    ends = np.cumsum([int(np.prod(s)) for s in SHAPES.values()])
    return {n: x.reshape(s) for (n, s), x in zip(SHAPES.items(), np.split(np.asarray(flat, np.float32), ends[:-1]), strict=True)}


def pack(weights: Weights) -> np.ndarray:
    return np.concatenate([weights[n].ravel() for n in SHAPES])


def first_weights() -> np.ndarray:
    rng = np.random.default_rng(11)
    return pack({n: (rng.normal(0, 0.3 / s[0] ** 0.5, s) if len(s) > 1 else np.zeros(s)).astype(np.float32) for n, s in SHAPES.items()})


def flat(m: np.ndarray) -> np.ndarray:
    return m.reshape(-1, m.shape[-1])


def forward(w: Weights, x: np.ndarray) -> tuple:
    """The last hidden layer at every place of the windows ``x``, and what led to it; places lie one after another."""
    h = flat(w["embed"][x] + w["place"])
    into = np.concatenate([w["q"] * np.float32(WIDTH**-0.5), w["k"], w["v"]], axis=1)
    qkv = (h @ into).reshape(*x.shape, -1)
    a = qkv[..., :WIDTH] @ qkv[..., WIDTH : 2 * WIDTH].transpose(0, 2, 1)
    np.exp(np.clip(a, -60, 60, out=a), out=a)
    a *= BEFORE
    a /= (flat(a) @ np.ones(x.shape[1], np.float32)).reshape(*x.shape, 1)
    c = flat(a @ qkv[..., 2 * WIDTH :])
    u = h + c @ w["o"]
    g = u @ w["w1"] + w["b1"]
    return np.maximum(g, 0, out=g), h, into, qkv, a, c, u


def gradient(w: Weights, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The gradient of the mean loss of the targets ``y`` (-1: none)."""
    g, h, into, qkv, a, c, u = forward(w, x)
    back = lambda m: m.transpose(0, 2, 1)
    q, k, v = (qkv[..., i : i + WIDTH] for i in range(0, 3 * WIDTH, WIDTH))
    y, every = y.ravel(), np.ones(y.size, np.float32)
    real = (y >= 0) / np.float32(max(1, np.count_nonzero(y >= 0)))
    z = g @ w["w2"]
    z += w["b2"]
    np.exp(np.minimum(z, 80, out=z), out=z)
    z *= (real / (z @ np.ones(CLASSES, np.float32)))[:, None]
    z[np.arange(len(y)), y] -= real
    d = {"w2": g.T @ z, "b2": every @ z}
    dg = z @ w["w2"].T
    dg *= g > 0
    d |= {"w1": u.T @ dg, "b1": every @ dg}
    du = dg @ w["w1"].T
    d["o"] = c.T @ du
    dc = (du @ w["o"].T).reshape(v.shape)
    ds = dc @ back(v)
    ds -= np.einsum("bij,bij->bi", dc, c.reshape(v.shape))[..., None]
    ds *= a
    dqkv = flat(np.concatenate([ds @ k, back(ds) @ q, back(a) @ dc], axis=2))
    d["q"], d["k"], d["v"] = np.split(h.T @ dqkv, 3, axis=1)
    d["q"] = d["q"] * np.float32(WIDTH**-0.5)
    dh = du + dqkv @ into.T
    d["place"] = dh.reshape(*x.shape, -1).sum(0)
    hot = np.zeros((CLASSES, len(y)), np.float32)
    hot[x.ravel(), np.arange(len(y))] = 1
    d["embed"] = hot @ dh
    return pack(d)


def train(
    flat: np.ndarray, x: np.ndarray, y: np.ndarray, *, turn: int = 0, turns: int = 1, rate: float = 0.01, batch: int = 64
) -> np.ndarray:
    """Weights after a pass over the windows, the ``turn``-th of ``turns`` (Adam, with a rate that falls over all)."""
    flat, mean, square, step = np.array(flat, np.float32), 0.0, 0.0, 0
    order = np.random.default_rng(2 + turn).permutation(len(x))
    total = -(-len(x) // batch)
    for at in range(0, len(x), batch):
        own = order[at : at + batch]
        d = gradient(unpack(flat), x[own], y[own])
        step += 1
        mean, square = 0.9 * mean + 0.1 * d, 0.99 * square + 0.01 * d * d
        speed = rate * (1 - (turn + step / (total + 1)) / turns)
        flat = flat - speed * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return flat.astype(np.float32)


def windows(texts: list[np.ndarray], step: int = STEP) -> tuple[np.ndarray, np.ndarray]:
    """Windows over texts of classes, each beginning with the class that comes before the first to be predicted.

    A window starts ``step`` places after the one before it, so they overlap if that is less than ``WINDOW``. Returns what each window reads, and the class that follows each place (-1 where another window
    scores it or the text is over).
    """
    counts = np.array([len(t) - 1 for t in texts])
    n = 1 + np.maximum(0, -(-(counts - WINDOW) // step))
    which = np.repeat(np.arange(len(texts)), n)
    turn = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
    place = turn[:, None] * step + np.arange(WINDOW)
    inside = place < counts[which, None]
    joined = np.concatenate(texts)
    start = np.cumsum(counts + 1) - counts - 1
    at = np.where(inside, start[which, None] + place, 0)
    new = inside & ((turn == 0)[:, None] | (np.arange(WINDOW) >= WINDOW - step))
    return joined[at], np.where(new, joined[np.minimum(at + 1, len(joined) - 1)], -1)


def class_scores(w: Weights, texts: list[np.ndarray], at_once: int = 32) -> np.ndarray:
    """Log10 probability of every class but each text's first, in the order of the texts.

    Few windows are read at once, so that their numbers stay in the processor's cache.
    """
    x, y = windows(texts)
    scores = [np.zeros(0)]
    for i in range(0, len(x), at_once):
        own = y[i : i + at_once]
        new = own >= 0
        z = forward(w, x[i : i + at_once])[0][new.ravel()] @ w["w2"]
        z += w["b2"]
        own = own[new]
        found = z[np.arange(len(own)), own].astype(float)
        np.exp(np.minimum(z, 80, out=z), out=z)
        scores.append(found - np.log(z @ np.ones(CLASSES, np.float32)))
    return np.concatenate(scores) / LOG10
