"""A small causal self-attention language model in numpy.

Each token attends to those before it in a short window.  What it gathers
sets the weights of a mixture of token distributions, so a token's
probability takes one table row instead of a softmax over the vocabulary.
Further heads reach back over the whole text: they attend equally to every
earlier place that followed the same one to four tokens, and copy what came
there.  The probabilities of all tokens that can come next add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

WINDOW = 16
STRIDE = 12
"""A following window scores its last ``STRIDE`` tokens; the first gives them context."""

WIDTH = 16
HIDDEN = 48
MIXTURE = 64
BATCH_WINDOWS = 64
"""Windows scored at once, few enough that their arrays stay in the processor's cache."""

SUMS = MIXTURE + WIDTH
LEARNED_WINDOWS = 256
LEARNING_RATE = 0.01
SLOW_STEPS = 100
"""Steps in which a learner comes to its full rate."""

SCALE = np.float32(WIDTH**-0.5)
SMOOTHING = 20.0
"""Tokens of the whole corpus's distribution that are added to each of the others."""

RECALL = (100.0, 40.0, 12.0, 4.0)
"""How many earlier places the shorter contexts count for, beside those after the
same one to four tokens."""

TOKENS = 1 << 16
"""Ids are smaller than this."""

LARGEST_LOGIT = 30.0

_ONES = np.ones((64, 1), dtype=np.float32)
_SEEN = np.tril(np.ones((WINDOW, WINDOW), dtype=np.float32))
_MASK = np.where(np.tril(np.ones((WINDOW, WINDOW), dtype=bool)), 0, -1e9).astype(np.float32)


def softmax(values: np.ndarray) -> np.ndarray:
    """Softmax over the last axis, in place."""
    values -= values.max(axis=-1, keepdims=True)
    np.exp(values, out=values)
    values /= values.sum(axis=-1, keepdims=True)
    return values


@dataclass
class AttentionModel:
    """Trained parameters.  ``emissions[token, m]`` is the token's probability in
    distribution m; queries, keys and values are tables by token and by place."""

    tables: dict[str, np.ndarray]
    places: dict[str, np.ndarray]
    inner: np.ndarray
    outer: tuple[np.ndarray, np.ndarray]
    emissions: np.ndarray

    def _mixture(self, tokens: np.ndarray, first: int) -> np.ndarray:
        """Weights of the distributions, not yet divided by their sum, for the token
        after each place from ``first`` on; windows follow each other."""
        query = self.tables["query"][tokens[:, first:]] + self.places["query"][first:]
        key = self.tables["key"][tokens] + self.places["key"]
        value = self.tables["value"][tokens] + self.places["value"]
        weights = np.matmul(query, key.transpose(0, 2, 1))
        np.exp(np.clip(weights, -LARGEST_LOGIT, LARGEST_LOGIT, out=weights), out=weights)
        weights *= _SEEN[first:]
        gathered = np.matmul(weights, value).reshape(-1, WIDTH) / (weights.reshape(-1, WINDOW) @ _ONES[:WINDOW])
        hidden = self.tables["inner"][tokens[:, first:].ravel()]
        hidden += gathered @ self.inner
        hidden.reshape(len(tokens), -1, HIDDEN)[:] += self.places["inner"][first:]
        np.maximum(hidden, 0, out=hidden)
        mixture = hidden @ self.outer[0]
        mixture += self.outer[1]
        return np.exp(np.clip(mixture, -LARGEST_LOGIT, LARGEST_LOGIT, out=mixture), out=mixture)

    def window_probabilities(self, tokens: np.ndarray, targets: np.ndarray, first: int) -> np.ndarray:
        """Probability of each target from place ``first`` on; one row per window."""
        mixture = self._mixture(tokens, first)
        total = mixture @ _ONES[:MIXTURE]
        mixture *= self.emissions[targets[:, first:].ravel()]
        return (mixture @ _ONES[:MIXTURE] / total).reshape(len(tokens), -1)

    def token_log10(self, texts: list[np.ndarray], end: int) -> np.ndarray:
        """log10 probability of every token of the texts, each text followed by ``end``.

        Windows overlap, but each token is scored in one of them only."""
        chances = self._in_windows(texts, end).astype(np.float64)
        for weight, (places, same) in zip(RECALL, earlier_places(texts, end, len(RECALL))):
            chances = (same + weight * chances) / (places + weight)
        return np.log10(chances)

    def _in_windows(self, texts: list[np.ndarray], end: int) -> np.ndarray:
        stream, begins = token_stream(texts, end)
        lengths = np.diff(begins)
        result = np.zeros(begins[-1] + WINDOW, np.float32)
        every = np.arange(len(texts))
        later = np.maximum(-(-(lengths - WINDOW) // STRIDE), 0)
        owners = np.repeat(every, later)
        number = np.arange(len(owners)) - np.repeat(np.cumsum(later) - later, later) + 1
        for owner, starts, first in ((owners, begins[:-1][owners] + number * STRIDE, WINDOW - STRIDE), (every, begins[:-1], 0)):
            for some in range(0, len(owner), BATCH_WINDOWS):
                places = starts[some : some + BATCH_WINDOWS, None] + np.arange(WINDOW + 1)
                tokens = stream[places]
                chances = self.window_probabilities(tokens[:, :-1], tokens[:, 1:], first)
                places = places[:, first:-1]
                inside = places < begins[owner[some : some + BATCH_WINDOWS] + 1][:, None]
                result[places[inside]] = chances[inside]
        return result[: begins[-1]]


def stable_order(keys: np.ndarray) -> np.ndarray:
    """What a stable ``argsort`` of numbers from 0 gives.  Sorting each key together with
    its place is several times faster, where both fit into 63 bits."""
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(keys, kind="stable")
    return np.sort((keys << bits) + np.arange(len(keys))) & ((1 << bits) - 1)


def earlier_places(texts: list[np.ndarray], end: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For contexts of one to ``longest`` tokens: at how many earlier places of its text
    each token's context stood, and at how many of those the same token followed."""
    stream, begins = token_stream(texts, end)
    tokens = stream[1 : begins[-1] + 1].astype(np.int64)
    context = np.repeat(np.arange(len(texts)), np.diff(begins))
    places = None
    for _ in range(longest + 1):
        # Equal runs of tokens get one number, which is the context of the next token.
        keys = context * TOKENS + tokens
        order = stable_order(keys)
        is_first = np.diff(keys[order], prepend=-1) != 0
        firsts = np.flatnonzero(is_first)
        runs = np.cumsum(is_first) - 1
        same, context = np.empty_like(keys), np.empty_like(keys)
        same[order] = np.arange(len(keys)) - firsts[runs]
        context[order] = runs
        if places is not None:
            yield places, same
        places, context = np.roll(same, 1), np.roll(context, 1)
        # No run reaches into the text before.
        places[begins[:-1]] = 0
        context[begins[:-1]] = len(keys) + np.arange(len(texts))


def token_stream(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts in a row with ``end`` before, between and after them, and where each begins."""
    begins = np.concatenate([[0], np.cumsum([len(text) + 1 for text in texts])]).astype(np.int64)
    stream = np.full(begins[-1] + WINDOW + 1, end, np.int32)
    for begin, text in zip(begins, texts):
        stream[begin + 1 : begin + 1 + len(text)] = text
    return stream, begins


def all_windows(texts: list[np.ndarray], end: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that together predict every token and the end of every text once, and
    which of their places do so: a text's last window may reach into the next text."""
    stream, begins = token_stream(texts, end)
    windows = -(-np.diff(begins) // WINDOW)
    owners = np.repeat(np.arange(len(texts)), windows)
    number = np.arange(len(owners)) - np.repeat(np.cumsum(windows) - windows, windows)
    places = (begins[owners] + number * WINDOW)[:, None] + np.arange(WINDOW + 1)
    return stream[places], places[:, :-1] < begins[owners + 1][:, None]


def unigram_distribution(counts: np.ndarray) -> np.ndarray:
    """Token probabilities with one added to every count."""
    return (counts + 1.0) / (counts.sum() + len(counts))


def token_distributions(explained: np.ndarray, unigram: np.ndarray, smoothing: float) -> np.ndarray:
    """The token distributions by what each explained; the first is ``unigram``."""
    table = (explained + smoothing * unigram[:, None]) / (explained.sum(axis=0) + smoothing)
    table[:, 0] = unigram
    return table.astype(np.float32)


def sums_by_token(tokens: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different tokens and the sum of the rows of ``values`` that each has."""
    order = stable_order(tokens.astype(np.int64))
    ordered = tokens[order]
    firsts = np.flatnonzero(np.diff(ordered, prepend=-1))
    return ordered[firsts], np.add.reduceat(values[order], firsts, axis=0)


@dataclass
class Weights:
    """What is learned: the network's weights by name and the token distributions."""

    network: dict[str, np.ndarray]
    emissions: np.ndarray

    def model(self) -> AttentionModel:
        """The tables that give probabilities."""
        p = self.network
        maps = {"query": p["query"] * SCALE, "key": p["key"], "value": p["value"], "inner": p["inner"][:WIDTH]}
        places = {name: p["places"] @ weight for name, weight in maps.items()}
        places["inner"] = places["inner"] + p["inner_bias"]
        return AttentionModel({name: p["tokens"] @ weight for name, weight in maps.items()}, places,
                              p["inner"][WIDTH:], (p["outer"], p["outer_bias"]), self.emissions)


class Descent:
    """Changes a network's weights in place along the gradient, by Adam."""

    def __init__(self, network: dict[str, np.ndarray]):
        self.network, self.step = network, 0
        self.mean = {name: np.zeros_like(value) for name, value in network.items()}
        self.square = {name: np.zeros_like(value) for name, value in network.items()}

    def follow(self, windows: np.ndarray, emissions: np.ndarray, rate: float, counted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Take a step for some windows, or for those of their places that are ``counted``.
        Returns the different target tokens and how often each distribution explained them."""
        p = self.network
        tokens, targets = windows[:, :-1], windows[:, 1:].ravel()
        x = p["tokens"][tokens]
        x += p["places"]
        flat = x.reshape(-1, WIDTH)
        query, key, value = [(flat @ p[name]).reshape(x.shape) for name in ("query", "key", "value")]
        query *= SCALE
        attention = np.matmul(query, key.transpose(0, 2, 1))
        np.exp(np.clip(attention, -LARGEST_LOGIT, LARGEST_LOGIT, out=attention), out=attention)
        attention *= _SEEN
        attention /= (attention.reshape(-1, WINDOW) @ _ONES[:WINDOW]).reshape(*attention.shape[:2], 1)
        gathered = np.matmul(attention, value).reshape(-1, WIDTH)
        hidden = flat @ p["inner"][:WIDTH]
        hidden += gathered @ p["inner"][WIDTH:]
        hidden += p["inner_bias"]
        np.maximum(hidden, 0, out=hidden)
        mixture = hidden @ p["outer"]
        mixture += p["outer_bias"]
        np.exp(np.clip(mixture, -LARGEST_LOGIT, LARGEST_LOGIT, out=mixture), out=mixture)
        mixture /= mixture @ _ONES[:MIXTURE]
        share = emissions[targets]
        share *= mixture
        share /= share @ _ONES[:MIXTURE]
        if counted is not None:
            left_out = np.flatnonzero(~counted.ravel())
            share[left_out] = mixture[left_out] = 0
        explained = sums_by_token(targets, share)
        d_outer = mixture
        d_outer -= share
        d_outer *= np.float32(1 / len(targets))

        g = {}
        g["outer"], g["outer_bias"] = hidden.T @ d_outer, d_outer.sum(axis=0)
        d_hidden = d_outer @ p["outer"].T
        d_hidden *= hidden > 0
        g["inner"], g["inner_bias"] = np.concatenate([flat.T @ d_hidden, gathered.T @ d_hidden]), d_hidden.sum(axis=0)
        d_x = d_hidden @ p["inner"][:WIDTH].T
        d_gathered = (d_hidden @ p["inner"][WIDTH:].T).reshape(x.shape)
        d_logits = np.matmul(d_gathered, value.transpose(0, 2, 1))
        d_value = np.matmul(attention.transpose(0, 2, 1), d_gathered)
        d_logits *= attention
        d_logits -= attention * (d_logits.reshape(-1, WINDOW) @ _ONES[:WINDOW]).reshape(*attention.shape[:2], 1)
        d_query, d_key = np.matmul(d_logits, key), np.matmul(d_logits.transpose(0, 2, 1), query)
        d_query *= SCALE
        for name, d in (("query", d_query), ("key", d_key), ("value", d_value)):
            d = d.reshape(-1, WIDTH)
            g[name] = flat.T @ d
            d_x += d @ p[name].T
        g["places"] = d_x.reshape(x.shape).sum(axis=0)
        rows, by_token = sums_by_token(tokens.ravel(), d_x)

        self.step += 1
        mean, square = self.mean, self.square
        for name, some, slope in [("tokens", rows, by_token), *[(name, slice(None), slope) for name, slope in g.items()]]:
            mean[name][some] = 0.9 * mean[name][some] + 0.1 * slope
            square[name][some] = 0.99 * square[name][some] + 0.01 * slope**2
            p[name][some] -= rate * mean[name][some] / (1 - 0.9**self.step) / (np.sqrt(square[name][some] / (1 - 0.99**self.step)) + 1e-8)
        return explained


def train(windows: np.ndarray, counts: np.ndarray, steps: int = 2000, batch: int = 256, rate: float = 0.01,
          smoothing: float = SMOOTHING, seed: int = 1) -> Weights:
    """Learn from rows of ``WINDOW`` + 1 consecutive tokens.

    The network's weights follow the gradient by Adam; the token distributions are
    re-estimated from the running counts of what each explained.  The first
    distribution stays that of ``counts``."""
    random = np.random.default_rng(seed)
    vocabulary = len(counts)
    unigram = unigram_distribution(counts)
    shape = {"tokens": (vocabulary, WIDTH), "places": (WINDOW, WIDTH), "query": (WIDTH, WIDTH), "key": (WIDTH, WIDTH),
             "value": (WIDTH, WIDTH), "inner": (2 * WIDTH, HIDDEN), "inner_bias": (HIDDEN,), "outer": (HIDDEN, MIXTURE), "outer_bias": (MIXTURE,)}
    p = {name: (random.normal(size=size) * (0.5 if name in ("tokens", "places") else size[0] ** -0.5)).astype(np.float32)
         for name, size in shape.items()}
    p["inner_bias"][:] = 0
    p["outer_bias"][:] = 0
    descent = Descent(p)
    explained = unigram[:, None] * random.lognormal(sigma=1.0, size=(vocabulary, MIXTURE)) * 1000
    emissions = token_distributions(explained, unigram, smoothing)
    for step in range(1, steps + 1 if len(windows) else 1):
        chosen = windows[random.integers(0, len(windows), batch)]
        rows, more = descent.follow(chosen, emissions, rate * min(1.0, 2 * (1 - step / (steps + 1))))
        explained *= 0.995
        explained[rows] += more
        if step % 10 == 0:
            emissions = token_distributions(explained, unigram, smoothing)
    return Weights(p, token_distributions(explained, unigram, smoothing))


class Learner:
    """Learns on from a start, by one pass over texts in which every token counts once.

    Several learners with one start can share a corpus: their ``sums`` are added up
    and ``joined``."""

    def __init__(self, start: Weights):
        self.emissions = start.emissions
        self.descent = Descent({name: value.copy() for name, value in start.network.items()})
        self.explained = np.zeros((len(start.emissions), MIXTURE))

    def read(self, texts: list[np.ndarray], end: int) -> None:
        """Learn from every token of the texts and from their ends."""
        windows, counted = all_windows(texts, end)
        order = np.random.default_rng(len(windows)).permutation(len(windows))
        for chosen in np.array_split(order, -(-len(order) // LEARNED_WINDOWS)):
            # A learner with few texts hardly moves.
            rate = LEARNING_RATE * min(1.0, (self.descent.step + 1) / SLOW_STEPS)
            tokens, sums = self.descent.follow(windows[chosen], self.emissions, rate, counted[chosen])
            self.explained[tokens] += sums

    def sums(self) -> np.ndarray:
        """A row per token: what each distribution explained of it, and its embedding times
        its occurrences.  The other weights follow, times all tokens."""
        times = self.explained.sum(axis=1, keepdims=True)
        rest = _flat(self.descent.network)
        rest = np.pad(rest, (0, -len(rest) % SUMS)).reshape(-1, SUMS)
        return np.concatenate([np.hstack([self.explained, times * self.descent.network["tokens"]]), times.sum() * rest])


def _flat(network: dict[str, np.ndarray]) -> np.ndarray:
    """All weights but the embeddings, in a row."""
    return np.concatenate([value.ravel() for name, value in network.items() if name != "tokens"])


def sums_shape(weights: Weights) -> tuple[int, int]:
    """The shape of what ``Learner.sums`` gives."""
    return len(weights.emissions) - (-len(_flat(weights.network)) // SUMS), SUMS


def joined(start: Weights, sums: np.ndarray, smoothing: float = SMOOTHING) -> Weights:
    """The mean of learners by the added-up ``sums`` of all.  The token distributions
    follow from what each explained; the first is that of all tokens."""
    vocabulary = len(start.emissions)
    explained, embeddings = sums[:vocabulary, :MIXTURE], sums[:vocabulary, MIXTURE:]
    times = explained.sum(axis=1)
    network = dict(start.network)
    if times.any():
        met = times > 0
        network["tokens"] = network["tokens"].copy()
        network["tokens"][met] = embeddings[met] / times[met, None]
        rest, begin = (sums[vocabulary:] / times.sum()).ravel().astype(np.float32), 0
        for name, value in start.network.items():
            if name != "tokens":
                network[name] = rest[begin : begin + value.size].reshape(value.shape)
                begin += value.size
    return Weights(network, token_distributions(explained, unigram_distribution(times), smoothing))
