"""Exact nearest neighbours by cosine over sparse vectors, with a block-max inverted index."""

from __future__ import annotations

import numpy as np

BLOCK = 64


def _runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places from each start up to its end, one run after the other."""
    lengths = ends - starts
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class BlockMaxIndex:
    """Unit vectors by posting lists. A list is cut by blocks of BLOCK vectors, and each piece has its
    largest weight; their products bound every similarity in a block, so most blocks are never scored."""

    def __init__(self, vectors: np.ndarray, terms: np.ndarray, weights: np.ndarray, n: int, n_terms: int):
        """From the entries (vector, term, weight) of n vectors, sorted by vector."""
        # Vectors that share a heavy and frequent term stand side by side, which makes the bounds tight.
        heavy, top = np.full(n, n_terms), np.lexsort((weights * np.bincount(terms, minlength=n_terms)[terms], vectors))
        last = np.flatnonzero(np.diff(vectors, append=-1))
        heavy[vectors[last]] = terms[top[last]]
        self.order = np.argsort(heavy, kind="stable")
        place = np.empty(n, np.int64)
        place[self.order] = np.arange(n)
        by_term = np.lexsort((place[vectors], terms))
        self.n, self.ids, self.weights = n, place[vectors][by_term], weights[by_term]
        blocks, terms = self.ids // BLOCK, terms[by_term]
        new = np.ones(len(terms), bool)
        new[1:] = (np.diff(terms) != 0) | (np.diff(blocks) != 0)
        first = np.flatnonzero(new)
        self.cuts = np.append(first, len(terms))
        self.blocks, self.bounds = blocks[first], np.maximum.reduceat(self.weights, first) if len(first) else np.zeros(0)
        self.pieces = np.searchsorted(terms[first], np.arange(n_terms + 1))

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k vectors nearest to a unit vector, and all that tie with the last, with their
        similarities. Vectors without a common term are no neighbours."""
        start, end = self.pieces[terms], self.pieces[terms + 1]
        pieces, factors = _runs(start, end), np.repeat(weights, end - start)
        blocks = self.blocks[pieces]
        limits = np.bincount(blocks, factors * self.bounds[pieces], -(-self.n // BLOCK))
        # The best blocks tell how near the k nearest are at least, and so which others can hold one.
        best_first = np.argsort(-limits, kind="stable")[: np.count_nonzero(limits)]
        near, similar, at, step = np.zeros(0, np.int64), np.zeros(0), 0, 1 + k // BLOCK
        while at < len(best_first):
            rest = limits[best_first[at:]]
            if len(similar) >= k:
                step = np.count_nonzero(rest >= np.partition(similar, -k)[-k] - 1e-9)
                if not step:
                    break
            chosen = np.zeros(len(limits), bool)
            chosen[best_first[at : at + step]] = True
            inside = np.flatnonzero(chosen[blocks])
            first, last = self.cuts[pieces[inside]], self.cuts[pieces[inside] + 1]
            postings = _runs(first, last)
            scores = np.bincount(self.ids[postings], np.repeat(factors[inside], last - first) * self.weights[postings], self.n)
            found = np.flatnonzero(scores)
            near, similar = np.concatenate([near, found]), np.concatenate([similar, scores[found]])
            at += step
        if len(similar) > k:
            keep = similar >= np.partition(similar, -k)[-k] - 1e-9
            near, similar = near[keep], similar[keep]
        return self.order[near], similar
