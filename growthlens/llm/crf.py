"""A linear-chain conditional random field over the words of texts.

A word's score for each label is the sum of learned weights of its features:
the whole word (lexicon), the byte n-grams inside it, and those at its start
and end (affixes).  Learned transition weights link neighbouring words, and
forward-backward gives each word's label probabilities within its text.
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from growthlens.llm.bytewords import Words, mix

BUCKETS = 1 << 18
GRAMS = (2, 3, 4)
PREFIXES = (6, 8)
LEXICON = 4   # how many n-grams the whole word counts for

_MARK = np.ones(256, dtype=bool)
_MARK[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


class Features(NamedTuple):
    """Features of distinct words: a part of ``bucket`` for each."""
    of_word: np.ndarray   # for each word of the texts, its distinct word
    core: np.ndarray      # hash of each distinct word without marks at its ends; 0 if nothing is left
    bucket: np.ndarray
    first: np.ndarray     # where each distinct word's features begin, and the end


def features(words: Words) -> Features:
    _, one, of_word = np.unique(words.hash, return_index=True, return_inverse=True)
    start, end = words.start[one].copy(), words.end[one].copy()
    for _ in range(8):
        start += (start < end) & _MARK[words.data[np.minimum(start, len(words.data) - 1)]]
        end -= (start < end) & _MARK[words.data[end - 1]]
    # Each word's bytes between two zeros, one word after the other.
    length = np.where(end > start, end - start + 2, 0)
    base = np.cumsum(length) - length
    word = np.repeat(np.arange(len(one)), length)
    at = np.arange(len(word)) - base[word]
    edge = (at == 0) | (at == length[word] - 1)
    data = np.where(edge, 0, words.data[np.where(edge, 0, start[word] + at - 1)]).astype(np.uint64)
    rank, bucket = [], []
    code = data.copy()
    for n in range(2, max(PREFIXES) + 1):
        code = code[:-1] * np.uint64(256) + data[n - 1:] if len(code) else code
        if n in GRAMS or n in PREFIXES:
            fits = np.flatnonzero(at[:len(code)] + n <= length[word[:len(code)]]) if n in GRAMS else base[length >= n]
            rank.append(word[fits])
            bucket.append(mix(code[fits] + np.uint64(n << 40)))
    # The lexicon feature: a hash of all bytes, by position.
    core = np.zeros(len(one), dtype=np.uint64)
    full = np.flatnonzero(length)
    if len(full):
        core[full] = mix(np.add.reduceat(mix(data + (at.astype(np.uint64) << np.uint64(8))), base[full]))
    rank.extend([full] * LEXICON)
    bucket.extend([core[full]] * LEXICON)
    rank, bucket = np.concatenate(rank), np.concatenate(bucket)
    order = np.argsort(rank, kind="stable")
    count = np.bincount(rank, minlength=len(one))
    return Features(of_word, core, (bucket[order] % np.uint64(BUCKETS)).astype(np.int64),
                    np.concatenate([[0], np.cumsum(count)]))


def _scores(weights: np.ndarray, found: Features) -> np.ndarray:
    """For each label, the score of every distinct word."""
    return np.stack([np.diff(np.concatenate([[0.0], np.cumsum(w[found.bucket])])[found.first]) for w in weights])


def forward_backward(scores: np.ndarray, begins: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, ...]:
    """For each label and word (column) the probability, and the forward and
    backward messages it comes from; ``begins`` marks the first word of each
    text.

    All words form one chain, cut into equal blocks that advance together: first
    each block's transfer matrix, then the messages between blocks, then those
    inside.  So the number of steps grows with the root of the number of words,
    whatever the lengths of the texts.
    """
    labels, size = scores.shape
    steps = max(1, int(np.sqrt(size) / 3))
    blocks = -(-size // steps)
    emit = np.ones((labels, blocks * steps))
    emit[:, :size] = np.exp(scores - scores.max(axis=0))
    emit = np.ascontiguousarray(emit.reshape(labels, blocks, steps).transpose(2, 0, 1))
    place = np.flatnonzero(begins)
    order = np.argsort(place % steps, kind="stable")
    begin = np.split(place[order] // steps, np.searchsorted(place[order] % steps, np.arange(1, steps)))
    link = np.exp(transitions)

    # through[j, i]: from label i before the block to label j at its end.
    through = np.repeat(np.eye(labels)[:, :, None], blocks, axis=2)
    for t in range(steps):
        after = (link.T @ through.reshape(labels, -1)).reshape(through.shape)
        if len(begin[t]):
            after[:, :, begin[t]] = through[:, :, begin[t]].sum(axis=0)
        after *= emit[t][:, None, :]
        through = after / after.sum(axis=(0, 1))
    left, right = np.full((labels, blocks), 1 / labels), np.full((labels, blocks), 1 / labels)
    across = np.ascontiguousarray(through.transpose(2, 0, 1))
    for k in range(1, blocks):
        x = across[k - 1] @ left[:, k - 1]
        left[:, k] = x / x.sum()
    for k in range(blocks - 1, 0, -1):
        x = right[:, k] @ across[k]
        right[:, k - 1] = x / x.sum()

    forward, backward = np.empty_like(emit), np.empty_like(emit)
    for t in range(steps):
        left = link.T @ left
        left[:, begin[t]] = 1
        left *= emit[t]
        left /= left.sum(axis=0)
        forward[t] = left
    for t in range(steps - 1, -1, -1):
        backward[t] = right
        seen = emit[t] * right
        right = link @ seen
        right[:, begin[t]] = seen[:, begin[t]].sum(axis=0)
        right /= right.sum(axis=0)
    likely = forward * backward
    likely /= likely.sum(axis=1, keepdims=True)
    flat = lambda x: x.transpose(1, 2, 0).reshape(labels, -1)[:, :size]
    emit *= backward
    del backward
    return flat(likely), flat(forward), flat(emit)


class Crf(NamedTuple):
    weights: np.ndarray       # a row for each label, a column for each feature bucket
    transitions: np.ndarray

    def marginals(self, words: Words, found: Features | None = None) -> np.ndarray:
        """For each label, the probability of every word."""
        if not len(words.hash):
            return np.zeros((len(self.weights), 0))
        found = found or features(words)
        begins = np.zeros(len(words.hash) + 1, dtype=bool)
        begins[words.first] = True
        return forward_backward(_scores(self.weights, found)[:, found.of_word], begins[:-1], self.transitions)[0]

    def pack(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, weights=self.weights.astype(np.float32), transitions=self.transitions)
        return out.getvalue()

    @classmethod
    def unpack(cls, data: bytes) -> Crf:
        held = np.load(io.BytesIO(data))
        return cls(held["weights"], held["transitions"])


def fit(found: Features, order: np.ndarray, labels: np.ndarray, begins: np.ndarray, n_labels: int, steps: int = 20,
        rate: float = 0.2, penalty: float = 1e-6) -> Crf:
    """Maximises the likelihood of ``labels`` by gradient steps with momentum.

    ``order`` lists the words in the order of the training chain, ``begins``
    marks where a text of that chain begins.
    """
    word = found.of_word[order]
    weights, links = np.zeros((n_labels, BUCKETS)), np.zeros((n_labels, n_labels))
    truth = np.eye(n_labels)[:, labels]
    follows = np.flatnonzero(~begins[1:])
    pairs = np.zeros_like(links)
    np.add.at(pairs, (labels[follows], labels[follows + 1]), 1)
    counts = np.diff(found.first)
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(links), np.zeros_like(links)]
    for step in range(1, steps + 1):
        likely, forward, behind = forward_backward(_scores(weights, found)[:, word], begins, links)
        np.subtract(truth, likely, out=likely)
        per_word = (np.bincount(word, gap, len(counts)) for gap in likely)
        slope = np.stack([np.bincount(found.bucket, np.repeat(x, counts), BUCKETS) for x in per_word])
        link = np.exp(links)
        before, after = forward[:, follows], behind[:, follows + 1]
        expected = link * (before @ (after / ((link.T @ before) * after).sum(axis=0)).T)
        for x, g, m, v in ((weights, slope / len(word) - penalty * weights, *moments[:2]),
                           (links, (pairs - expected) / len(word), *moments[2:])):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            x += rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-9)
    return Crf(weights, links)
