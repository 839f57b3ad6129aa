"""Exact search for the largest inner products with two cover trees."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: A node with more points than this is split, into at most so many children.
LEAF, CHILDREN = 48, 16
#: Points whose products a group of queries takes at a time.
STEP = 2048


class Tree(NamedTuple):
    centers: np.ndarray
    norms: np.ndarray            # lengths of the centers
    radii: np.ndarray            # no point of a node lies farther from its center
    points: list[np.ndarray]     # rows of all points below each node
    children: list[np.ndarray]   # nodes right below each node


def build(vectors: np.ndarray) -> Tree:
    """Cover tree over rows of ``vectors``; node 0 is its root.

    The first child keeps its parent's center; each further one is centred on the point
    farthest from all centers so far, until every point lies within half the node's radius
    of a center or there are CHILDREN of them. Points go to the nearest center.
    """
    centers, radii, members, children = [0], [], [np.arange(len(vectors))], []
    for center, points in zip(centers, members):  # both lists grow as nodes are split
        own = vectors[points]
        nearest = np.sqrt(((own - vectors[center]) ** 2).sum(axis=1))
        radius, chosen = float(nearest.max()), [center]
        radii.append(radius)
        if len(points) <= LEAF or not radius:
            children.append(np.zeros(0, np.int64))
            continue
        owner = np.zeros(len(points), np.int64)
        while len(chosen) < CHILDREN and nearest.max() > radius / 2:
            chosen.append(int(points[nearest.argmax()]))
            new = np.sqrt(((own - vectors[chosen[-1]]) ** 2).sum(axis=1))
            owner[new < nearest], nearest = len(chosen) - 1, np.minimum(nearest, new)
        children.append(np.arange(len(centers), len(centers) + len(chosen)))
        centers += chosen
        members += [points[owner == i] for i in range(len(chosen))]
    own = vectors[centers]
    return Tree(own, np.linalg.norm(own, axis=1), np.array(radii), members, children)


class Best:
    """The k best (score, id) of each query so far; of equal scores the smaller id is better."""

    def __init__(self, query_ids: np.ndarray, ids: np.ndarray, k: int):
        self.query_ids, self.ids, self.k = query_ids, ids, k
        self.scores = np.full((len(query_ids), k), -np.inf)
        self.found = np.full((len(query_ids), k), np.iinfo(np.int64).max)

    def offer(self, queries: np.ndarray, points: np.ndarray, scores: np.ndarray) -> None:
        ids = self.ids[points]
        good = (scores >= self.scores[queries, -1:]) & (ids != self.query_ids[queries, None])
        for i in np.flatnonzero(good.any(axis=1)):
            q, hits = queries[i], np.flatnonzero(good[i])
            every = np.concatenate([self.scores[q], scores[i, hits]])
            names = np.concatenate([self.found[q], ids[hits]])
            names, once = np.unique(names, return_index=True)
            order = np.lexsort((names, -every[once]))[:self.k]
            self.scores[q, :len(order)], self.found[q, :len(order)] = every[once][order], names[order]


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query, not counting its own id.

    Both trees are walked together. For centers q and p with radii r and s, no product of
    their points exceeds q.p + |q| s + |p| r + r s. A pair of nodes whose bound is below
    the worst k-th score of its queries is left out with all that lies below it.
    """
    best = Best(query_ids, ids, k)
    if not len(queries) or not len(vectors):
        return best

    data, asked = build(vectors), build(queries)
    sizes, leaf = np.fromiter(map(len, data.points), np.int64), np.array([not len(c) for c in data.children])

    def below(nodes: np.ndarray) -> np.ndarray:
        """The nodes' children, and those nodes that have none."""
        return np.concatenate([nodes[leaf[nodes]], *(data.children[i] for i in nodes[~leaf[nodes]])])

    def promising(a: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nodes that may matter to the queries of node ``a``, and their bounds, highest first."""
        top = (data.centers[nodes] @ asked.centers[a] + asked.norms[a] * data.radii[nodes]
               + data.norms[nodes] * asked.radii[a] + asked.radii[a] * data.radii[nodes])
        top += 1e-9 * np.abs(top)
        order = np.argsort(-top, kind="stable")
        order = order[top[order] >= best.scores[asked.points[a], -1].min()]
        return nodes[order], top[order]

    def walk(a: int, nodes: np.ndarray) -> None:
        nodes, top = promising(a, nodes)
        if len(asked.children[a]):
            nodes = below(nodes)
            for child in asked.children[a]:
                walk(child, nodes)
            return
        while not leaf[nodes].all():
            nodes, top = promising(a, below(nodes))
        own = asked.points[a]
        group = np.cumsum(sizes[nodes]) // STEP
        for g in np.unique(group):  # the most promising leaves first, some at a time
            near = nodes[(group == g) & (top >= best.scores[own, -1].min())]
            if not len(near):
                return
            points = np.concatenate([data.points[i] for i in near])
            best.offer(own, points, queries[own] @ vectors[points].T)

    start = 0  # a first k for every query, from the points around one center, so that bounds bite early
    while len(data.children[start]):
        start = max(data.children[start], key=lambda i: sizes[i])
    best.offer(np.arange(len(queries)), data.points[start], queries @ vectors[data.points[start]].T)
    walk(0, np.array([0]))
    return best
