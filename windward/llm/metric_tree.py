"""An M-tree over integer vectors for exact search by largest inner product.

Inner products are not distances, so every vector x gets one more coordinate
that lifts it to a common length M; a query gets a zero there. The squared
distance is then |q|^2 + M^2 - 2 q.x, and the nearest points have the largest
inner products.

Points lie in pages. A page has a centre and a covering radius, and every entry
keeps its distance to the centre of its page. The triangle inequality turns
these into bounds, and a search computes only what the bounds leave open. It
takes pages by their lower bound, the best first, and ends when no page can
still hold a point as near as the k-th found.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

PAGE, FANOUT = 768, 12


@dataclass
class Page:
    members: np.ndarray  # points of a leaf, or centres of the pages below
    to_centre: np.ndarray  # their distances to this page's centre
    radii: np.ndarray  # covering radii of the pages below; zeros in a leaf
    below: list[Page] | None


class MetricTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        """``longest`` is the largest squared length of any vector searched."""
        #: No score is above ``longest``; beyond 53 bits a double would round it.
        self.number = float if longest < 2**53 else np.longdouble
        self.ids, self.vectors, self.longest = ids, vectors.astype(self.number), longest
        whole = vectors.astype(float)
        self.points = np.column_stack([whole, np.sqrt(np.maximum(0, longest - (whole**2).sum(axis=1)))])
        #: Room for rounding in distances.
        self.slack = 1e-6 * (1 + np.sqrt(longest))
        self.root = self._page(np.arange(len(ids)), 0)

    def _distances(self, members: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((self.points[members] - self.points[centre]) ** 2).sum(axis=1))

    def _page(self, members: np.ndarray, centre: int) -> Page:
        """Points that are far apart become centres; each draws what is nearest."""
        away = self._distances(members, centre)
        if len(members) <= PAGE or away.max() <= self.slack:
            return Page(members, away, np.zeros(len(members)), None)
        centres = [int(members[away.argmax()])]
        nearest, owner = self._distances(members, centres[0]), np.zeros(len(members), int)
        while len(centres) < FANOUT and nearest.max() > self.slack:
            centres.append(int(members[nearest.argmax()]))
            found = self._distances(members, centres[-1])
            closer = found < nearest
            nearest[closer], owner[closer] = found[closer], len(centres) - 1
        groups = [members[owner == i] for i in range(len(centres))]
        radii = np.array([nearest[owner == i].max() for i in range(len(centres))])
        at = np.array(centres)
        return Page(
            at,
            self._distances(at, centre),
            radii,
            [self._page(g, c) for g, c in zip(groups, centres)],
        )

    def search(
        self, query: np.ndarray, own_id: int, k: int, least: float = -np.inf
    ) -> list[tuple[int, int]]:
        """The ``k`` best (score, id) but ``own_id``, ties to the smaller id.

        Scores below ``least`` may be left out.
        """
        query = query.astype(self.number)
        reach = query @ query + self.longest
        scores, ids = np.empty(0), np.empty(0, np.int64)

        def distance(score):
            return np.sqrt(np.maximum(0, reach - 2 * score))

        limit = distance(least) if least > -np.inf else np.inf
        start = float(distance(self.vectors[0] @ query))
        queue = [(0.0, 0, start, self.root)]
        order = 1
        while queue:
            bound, _, to_centre, page = heapq.heappop(queue)
            if bound > limit + self.slack:
                break
            open_ = np.abs(to_centre - page.to_centre) - page.radii <= limit + self.slack
            members = page.members[open_]
            if not len(members):
                continue
            found = self.vectors[members] @ query
            if page.below is None:
                own_ids = self.ids[members]
                worth = (own_ids != own_id) & (found >= least)
                scores = np.concatenate([scores, found[worth]])
                ids = np.concatenate([ids, own_ids[worth]])
                if len(ids) > k:
                    best = np.lexsort((ids, -scores))[:k]
                    scores, ids = scores[best], ids[best]
                if len(ids) == k:
                    least = max(least, scores.min())
                    limit = min(limit, float(distance(least)))
                continue
            away = distance(found)
            bounds = np.maximum(0, away - page.radii[open_])
            for i, at in enumerate(np.flatnonzero(open_)):
                if bounds[i] <= limit + self.slack:
                    heapq.heappush(queue, (float(bounds[i]), order, float(away[i]), page.below[at]))
                    order += 1
        best = np.lexsort((ids, -scores))
        return [(int(scores[i]), int(ids[i])) for i in best]
