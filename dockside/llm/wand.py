"""An inverted index that evaluates batches of queries with block-max WAND.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Unlike in top-k retrieval, the
threshold is fixed, so every item that reaches it is returned. Each query has its own cursors, and each iteration is
vectorized across all queries.
"""

import numpy as np

from dockside.llm.arrays import search_sorted_hashes, offsets_to_group_ids, run_offsets

# Weights are quantized to integer multiples of this unit, so bounds and scores are exact in any summation order.
_WEIGHT_QUANTUM = 2.0**-30


class BlockMaxIndex:
    """Postings sorted by term and item, with the maximum weight per term and per block of postings.

    Item ids start at 0. Each posting is encoded as the single integer ``term * stride + item``.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        weights: np.ndarray,
        block_size: int = 16,
    ):
        self._terms, term_ids = np.unique(terms, return_inverse=True)
        self._stride = int(items.max(initial=0)) + 2
        self._exhausted = self._stride - 1
        # Every posting list ends with a zero-weight sentinel past the last item, where exhausted cursors stop.
        sentinels = np.arange(len(self._terms)) * self._stride + self._exhausted
        postings = np.concatenate([term_ids * self._stride + items, sentinels])
        order = np.argsort(postings)
        self._postings = postings[order]
        self._weights = np.concatenate(
            [np.round(weights / _WEIGHT_QUANTUM), np.zeros(len(sentinels))]
        ).astype(np.int64)[order]
        list_offsets = run_offsets(self._postings // self._stride)
        block_starts = np.flatnonzero(
            (
                np.arange(len(postings))
                - list_offsets[offsets_to_group_ids(list_offsets)]
            )
            % block_size
            == 0
        )
        self._term_max = np.maximum.reduceat(self._weights, list_offsets[:-1])
        self._block_max = np.maximum.reduceat(self._weights, block_starts)
        self._block_last = np.maximum.reduceat(self._postings, block_starts)

    def known(self, term_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the ``term_hashes`` that are in the index, and their term ids."""
        return search_sorted_hashes(self._terms, term_hashes)

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every (query, item, score) whose score is positive and at least ``threshold``.

        ``query_ids`` and ``term_ids`` are parallel arrays. Duplicate terms within a query count once.
        """
        min_score = max(1, round(threshold / _WEIGHT_QUANTUM))
        pairs = np.sort(query_ids * len(self._terms) + term_ids)
        query, term = np.divmod(pairs[run_offsets(pairs)[:-1]], len(self._terms))
        item = self._item_at(self._seek(term, 0))
        results = []
        while len(query):
            order = np.argsort(query * self._stride + item, kind="stable")
            query = query[order]
            term = term[order]
            item = item[order]
            pivot = self._pivots(query, term, item, min_score)
            active = (pivot < self._exhausted) & (item < self._exhausted)
            query = query[active]
            term = term[active]
            item = item[active]
            pivot = pivot[active]
            offsets = run_offsets(query)
            query_starts = offsets[:-1]
            group_ids = offsets_to_group_ids(offsets)
            up_to_pivot = np.flatnonzero(item <= pivot)

            block = np.searchsorted(
                self._block_last, term[up_to_pivot] * self._stride + pivot[up_to_pivot]
            )
            is_candidate = (
                np.bincount(group_ids[up_to_pivot], self._block_max[block]) >= min_score
            )
            to_score = up_to_pivot[is_candidate[group_ids[up_to_pivot]]]
            posting = self._seek(term[to_score], pivot[to_score])
            weights = self._weights[posting] * (
                self._item_at(posting) == pivot[to_score]
            )
            scores = np.bincount(group_ids[to_score], weights, len(query_starts))
            hits = np.flatnonzero(scores >= min_score)
            results += zip(
                query[query_starts[hits]].tolist(),
                pivot[query_starts[hits]].tolist(),
                (scores[hits] * _WEIGHT_QUANTUM).tolist(),
            )

            # If the block-max bound is below the threshold, no item can match until a block ends or the next
            # cursor's item is reached, so skip ahead.
            skip_to = item.copy()
            skip_to[up_to_pivot] = np.minimum(
                self._block_last[block] % self._stride + 1, self._exhausted
            )
            target = np.where(
                is_candidate,
                pivot[query_starts] + 1,
                np.minimum.reduceat(skip_to, query_starts),
            )
            item[up_to_pivot] = self._item_at(
                self._seek(term[up_to_pivot], target[group_ids[up_to_pivot]])
            )
        return results

    def _pivots(
        self, query: np.ndarray, term: np.ndarray, item: np.ndarray, min_score: int
    ) -> np.ndarray:
        """Return each cursor's pivot: the first item where its query's cumulative upper bound reaches ``min_score``."""
        offsets = run_offsets(query)
        upper_bounds = np.cumsum(self._term_max[term])
        upper_bounds -= np.repeat(
            np.append(0, upper_bounds)[offsets[:-1]], np.diff(offsets)
        )
        pivots = np.minimum.reduceat(
            np.where(upper_bounds >= min_score, item, self._exhausted), offsets[:-1]
        )
        return np.repeat(pivots, np.diff(offsets))

    def _seek(self, term: np.ndarray, item: np.ndarray | int) -> np.ndarray:
        return np.searchsorted(self._postings, term * self._stride + item)

    def _item_at(self, posting: np.ndarray) -> np.ndarray:
        return self._postings[posting] % self._stride
