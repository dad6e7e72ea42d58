"""A weighted backoff automaton over word n-grams, walked over many texts at once.

States are the last words of a text, up to one fewer than the longest n-gram has.
A state has an arc for every word that followed it in training, which leads to the
longest state that the new last words form, and a failure arc to the state without
its first word. Reading a word takes its arc, after as many failure arcs as it
needs to find one; weights are log10 probabilities and add up on the way.

A failure arc weighs what the state's own arcs leave over. With counts smoothed by
``prior`` observations of the shorter context, that share is
``prior / (count of the state + prior)``.
"""

from __future__ import annotations

import numpy as np

# Texts are read in runs of this many tokens, side by side.
RUN = 64
ROOT = 0


def before(values: np.ndarray, first: np.ndarray, start) -> np.ndarray:
    """The value at the token before each one; ``start`` for a text's first token."""
    out = np.empty_like(values)
    out[1:] = values[:-1]
    out[first[:-1]] = start
    return out


class Automaton:
    """Built for the n-grams of given texts, of which only those seen in training become arcs.

    ``numbers[k]`` numbers the distinct n-grams of ``k + 1`` words that end at each
    token, ``counts[k]`` tells how often training has each of them. ``first`` has
    each text's first token, ``texts`` is the number of texts in training, and
    ``rare`` the probability of a word that training has not seen.
    """

    def __init__(self, numbers: list[np.ndarray], counts: list[np.ndarray], first: np.ndarray, texts: int, rare: float, prior: float):
        self.order, self.words, self.rare = len(numbers), len(counts[0]), np.log10(rare)
        # States by their number of words: the root, then for each number the n-grams and last the beginning of a text.
        self.base = np.cumsum([ROOT, 1, *(len(c) + 1 for c in counts[:-1])])
        self.start = self.base[1:] - 1
        seen, self.failure = np.zeros(self.base[-1]), np.zeros(self.base[-1], np.int32)
        seen[self.start[1:]], self.failure[self.start[1:]] = texts, self.start[:-1]
        self.arcs, chance = [], None
        for k, (number, count) in enumerate(zip(numbers, counts)):
            token = np.empty(len(count), np.int32)
            token[number] = np.arange(len(number), dtype=np.int32)  # a place where the n-gram stands
            if k == 0:
                source, shorter, chance = np.zeros(len(count), np.int32), None, (count + 1) * rare
            else:
                source = before(numbers[k - 1] + self.base[k], first, self.start[k])[token]
                shorter = numbers[k - 1][token]
                chance = (count + prior * chance[shorter]) / (seen[source] + prior)
            if k < self.order - 1:
                target = np.arange(len(count)) + self.base[k + 1]
                seen[target], self.failure[target] = count, shorter + self.base[k] if k else ROOT
            else:
                target = shorter + self.base[k] if k else source
            keys = source.astype(np.int64) * self.words + numbers[0][token]
            del token, source, shorter
            arcs = np.argsort(keys)
            arcs = arcs[count[arcs] > 0]
            self.arcs.append((keys[arcs], np.log10(chance[arcs]), target[arcs].astype(np.int32)))
        self.failure_weight = np.log10(prior / (seen + prior))

    def read(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after reading a word in each state, and the weights on the way."""
        state, after, weight, left = state.copy(), np.full(len(state), ROOT), np.zeros(len(state)), np.arange(len(state))
        for base, (keys, weights, targets) in zip(self.base[-2::-1], reversed(self.arcs)):
            longest = state[left] >= base
            here = left[longest]
            key = state[here] * self.words + word[here]
            by_key = np.argsort(key)  # neighbouring arcs lie together in memory
            here, key = here[by_key], key[by_key]
            arc = np.searchsorted(keys, key)
            found = arc < len(keys)
            found[found] = keys[arc[found]] == key[found]
            weight[here[found]] += weights[arc[found]]
            after[here[found]] = targets[arc[found]]
            failed = here[~found]
            weight[failed] += self.failure_weight[state[failed]] if base else self.rare
            state[failed] = self.failure[state[failed]]
            left = np.concatenate([left[~longest], failed])
        return after, weight

    def walk(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The log10 probability of every token, each read once from left to right.

        A state depends on the last words only. So a run that starts in the middle of
        a text is in the right state after reading as many words before it as a state has.
        """
        begins = np.zeros(len(words), bool)
        begins[first[:-1]] = True
        chance, runs = np.zeros(len(words)), np.arange(0, len(words), RUN)
        state = np.full(len(runs), ROOT)
        for step in range(1 - self.order, RUN):
            here = np.maximum(runs + step, 0)
            here = here[here < len(words)]
            state = state[:len(here)]
            state[begins[here]] = self.start[-1]
            state, weight = self.read(state, words[here])
            if step >= 0:
                chance[here] = weight
        return chance
