"""A small gated recurrent word model in numpy with a class-factored output.

Words are numbered by frequency and cut into classes of ``CLASS_WORDS``. The output first picks a
class and then a word in it, so a step costs two short softmaxes. The word ``ALONE``, which stands for
all rare words and is about half of a text, has a class to itself and needs only the first. Output biases start at the corpus
frequencies: an untrained model is the unigram model, and training only adds context.
"""

from __future__ import annotations

import numpy as np

WIDTH = 32
CLASS_WORDS = 64
ALONE = 1
WINDOW = 32
STREAMS = 256
RATE = 0.02
# Outputs of so many words are worked out together; more would not stay in the processor's cache.
OUTPUT_ROWS = 1 << 13
Parameters = dict[str, np.ndarray]
Spans = list[tuple[int, slice]]


def initial_parameters(counts: np.ndarray, width: int = WIDTH, seed: int = 3) -> Parameters:
    """Random weights and unigram biases for words with the given (positive) counts."""
    rng = np.random.default_rng(seed)
    words = -(-len(counts) // CLASS_WORDS) * CLASS_WORDS
    share = np.full(words, 1e-12)
    share[:len(counts)] = counts
    share /= share.sum()
    alone, share[ALONE] = share[ALONE], 1e-12
    share = share.reshape(-1, CLASS_WORDS)
    of_class = share.sum(1, keepdims=True)

    def small(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    return {"inputs": small(words, 3 * width), "recur": small(width, 3 * width), "classes": small(width, len(share) + 1),
            "class_bias": np.log(np.append(of_class, alone)).astype(np.float32), "words": small(len(share), width, CLASS_WORDS),
            "word_bias": np.log(share / of_class).astype(np.float32)}


def _step(p: Parameters, h: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, ...]:
    width = h.shape[1]
    given, gates, own = p["inputs"].take(ids, 0), h @ p["recur"][:, :2 * width], h @ p["recur"][:, 2 * width:]
    gates += given[:, :2 * width]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    z, r = gates[:, :width], gates[:, width:]
    new = r * own
    new += given[:, 2 * width:]
    np.tanh(new, out=new)
    after = h - new
    after *= z
    after += new
    return after, z, r, new, own


def _class_outputs(p: Parameters, h: np.ndarray) -> np.ndarray:
    """Outputs (class by row) after every state."""
    x = p["classes"].T @ h.T
    x += p["class_bias"][:, None]
    return x


def _word_outputs(p: Parameters, h: np.ndarray, spans: Spans) -> np.ndarray:
    """Outputs (word by row) within the class of every row; rows of one class lie side by side."""
    x = np.empty((CLASS_WORDS, len(h)), h.dtype)
    for kind, at in spans:
        np.matmul(p["words"][kind].T, h[at].T, out=x[:, at])
        x[:, at] += p["word_bias"][kind][:, None]
    return x


def _log_softmax(x: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Log probability of the one wanted output of every row; ``x`` is used up."""
    x -= x.max(0)
    out = x[wanted, np.arange(len(wanted))]
    np.exp(x, out=x)
    return out - np.log(x.sum(0))


def _misses(x: np.ndarray, wanted: np.ndarray, scale: np.float32) -> np.ndarray:
    """Outputs turned into probabilities less one for the wanted output, times ``scale``, in place."""
    x -= x.max(0)
    np.exp(x, out=x)
    x *= scale / x.sum(0)
    x[wanted, np.arange(len(wanted))] -= scale
    return x


def _classes(p: Parameters, ids: np.ndarray) -> np.ndarray:
    """The class of every word; the one of ``ALONE`` comes last."""
    return np.where(ids == ALONE, len(p["words"]), ids // CLASS_WORDS).astype(np.int16)  # short numbers sort fastest


def _by_class(p: Parameters, of_class: np.ndarray) -> tuple[np.ndarray, Spans]:
    """Positions of all words but ``ALONE`` in the order of their classes, and where each class lies among them."""
    order = np.argsort(of_class, kind="stable")
    first = np.searchsorted(of_class[order], np.arange(len(p["words"]) + 1, dtype=np.int16))
    return order[:first[-1]], [(int(k), slice(first[k], first[k + 1])) for k in np.flatnonzero(np.diff(first))]


def _log_probability(p: Parameters, h: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Natural log probability of each word after its state."""
    of_class = _classes(p, ids)
    out = _log_softmax(_class_outputs(p, h), of_class)
    order, spans = _by_class(p, of_class)
    out[order] += _log_softmax(_word_outputs(p, h.take(order, 0), spans), ids[order] % CLASS_WORDS)
    return out


def score_documents(p: Parameters, ids: np.ndarray, first: np.ndarray, end_id: int, together: int = 4_096) -> np.ndarray:
    """Natural log probability of whole documents ``ids[first[i]:first[i + 1]]``.

    Documents of similar length run side by side; each keeps its state from one window to the next
    until its last word, so nothing is cut off.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    out = np.zeros(len(lengths))
    for at in range(0, len(order), together):
        docs = order[at:at + together]
        size, start = lengths[docs], first[docs]
        h = np.zeros((len(docs), p["recur"].shape[0]), np.float32)
        before = np.full(len(docs), end_id)
        for window in range(0, int(size[0]) if len(size) else 0, WINDOW):
            states, wanted, owner = [], [], []
            for t in range(window, min(window + WINDOW, int(size[0]))):
                live = int(np.searchsorted(-size, -t, "left"))  # lengths fall, so the open documents lead
                h = _step(p, h[:live], before[:live])[0]
                before = ids[start[:live] + t]
                states.append(h)
                wanted.append(before)
                owner.append(np.arange(live))
            h_all, ids_all = np.concatenate(states), np.concatenate(wanted)
            logp = np.concatenate([_log_probability(p, h_all[k:k + OUTPUT_ROWS], ids_all[k:k + OUTPUT_ROWS])
                                   for k in range(0, len(ids_all), OUTPUT_ROWS)])
            out[docs] += np.bincount(np.concatenate(owner), logp, len(docs))
    return out


def _gradients(p: Parameters, h: np.ndarray, before: np.ndarray, wanted: np.ndarray,
               fresh: np.ndarray, room: tuple[np.ndarray, ...]) -> tuple[Parameters, np.ndarray]:
    """Gradients of the mean loss over one window (time by stream) and the state after it.

    ``room`` holds the arrays that every window fills anew.
    """
    steps, streams = wanted.shape
    width = h.shape[1]
    old, z, r, new, own, states, errors = (x[:steps] for x in room)
    for t in range(steps):
        old[t] = h
        old[t][fresh[t]] = 0
        h, z[t], r[t], new[t], own[t] = _step(p, old[t], before[t])
        states[t] = h
    grads = {k: np.zeros_like(v) for k, v in p.items()}
    flat, ids = states.reshape(-1, width), wanted.ravel()
    scale = np.float32(1 / len(ids))
    of_class = _classes(p, ids)
    miss = _misses(_class_outputs(p, flat), of_class, scale)
    grads["classes"], grads["class_bias"] = (miss @ flat).T, miss.sum(1)
    d_flat = miss.T @ p["classes"].T
    order, spans = _by_class(p, of_class)
    some = flat.take(order, 0)
    miss, d_some = _misses(_word_outputs(p, some, spans), ids[order] % CLASS_WORDS, scale), np.empty_like(some)
    for kind, at in spans:
        grads["words"][kind], grads["word_bias"][kind] = (miss[:, at] @ some[at]).T, miss[:, at].sum(1)
        np.matmul(miss[:, at].T, p["words"][kind].T, out=d_some[at])
    d_flat[order] += d_some
    # What an error at a state becomes at the candidate and at both gates, for the whole window at once.
    own *= r
    own *= 1 - r
    to_z = old - new
    to_z *= z
    new *= new
    np.subtract(1, new, out=new)
    keep = 1 - z
    to_z *= keep
    new *= keep
    later, back = np.zeros((streams, width), np.float32), np.ascontiguousarray(p["recur"].T)
    d_flat = d_flat.reshape(steps, streams, width)
    # Errors at the candidate, both gates and the candidate's recurrent part lie side by side: the inputs
    # see the first three, the recurrent weights the last three.
    for t in reversed(range(steps)):
        d, e = d_flat[t], errors[t]
        d += later
        d_new = d * new[t]
        e[:, :width] = d_new
        np.multiply(d, to_z[t], out=e[:, width:2 * width])
        np.multiply(d_new, own[t], out=e[:, 2 * width:3 * width])
        np.multiply(d_new, r[t], out=e[:, 3 * width:])
        d *= z[t]
        later = e[:, width:] @ back
        later += d
        later[fresh[t]] = 0
        grads["recur"] += old[t].T @ e[:, width:]
    errors = errors.reshape(-1, 4 * width)
    ids = before.ravel()
    order, spans = _by_class(p, _classes(p, ids))
    some, chosen = errors.take(order, 0), np.zeros((CLASS_WORDS, len(order)), errors.dtype)
    chosen[ids[order] % CLASS_WORDS, np.arange(len(order))] = 1
    found = np.zeros((len(p["words"]), CLASS_WORDS, 3 * width), errors.dtype)
    for kind, at in spans:
        np.matmul(chosen[:, at], some[at, :3 * width], out=found[kind])
    found = found.reshape(-1, 3 * width)
    found[ALONE] = (ids == ALONE).astype(errors.dtype) @ errors[:, :3 * width]
    grads["inputs"][:, :2 * width], grads["inputs"][:, 2 * width:] = found[:, width:], found[:, :width]
    return grads, h


def train(p: Parameters, ids: np.ndarray, end_id: int, rate: float = RATE) -> Parameters:
    """One pass of truncated backpropagation over documents that each close with ``end_id``.

    The text is cut into parallel streams; states carry over from window to window and start anew
    after every end. Every word is learned from: the last window may be shorter, and the first words
    fill up the last stream.
    """
    p = {k: v.copy() for k, v in p.items()}
    streams = max(1, min(STREAMS, len(ids) // (2 * WINDOW)))
    length = -(-len(ids) // streams)
    text = np.resize(ids, streams * length).reshape(streams, length).T
    before = np.vstack([np.full((1, streams), end_id), text[:-1]])
    h = np.zeros((streams, p["recur"].shape[0]), np.float32)
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    room = tuple(np.empty((WINDOW, streams, k * h.shape[1]), np.float32) for k in (1, 1, 1, 1, 1, 1, 4))
    for n, at in enumerate(range(0, length, WINDOW), 1):
        prev = before[at:at + WINDOW]
        grads, h = _gradients(p, h, prev, text[at:at + WINDOW], prev == end_id, room)
        norm = np.sqrt(sum(float(np.vdot(g, g)) for g in grads.values()))
        # Both running means are kept as plain sums; their factors 0.1 and 0.001 are part of the step.
        step = rate * np.sqrt(1 - 0.999 ** n) / (1 - 0.9 ** n) * 0.1 / np.sqrt(0.001)
        for k, g in grads.items():
            g *= np.float32(min(1.0, 1.0 / max(norm, 1e-9)))
            first[k] *= np.float32(0.9)
            first[k] += g
            g *= g
            second[k] *= np.float32(0.999)
            second[k] += g
            np.sqrt(second[k], out=g)
            g += np.float32(1e-6 / np.sqrt(0.001))
            np.divide(first[k], g, out=g)
            g *= np.float32(step)
            p[k] -= g
    return p
