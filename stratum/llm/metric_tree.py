"""Metric trees of points with whole-number coordinates, built from anchors.

An anchor is a point that owns all points nearer to it than to any other anchor.
A tree is built from the middle out: about sqrt(n) anchors are chosen, each one's
points are divided the same way, and the anchors are merged in pairs up to the
root. Every ball holds the sum and the number of its points, so a ball whose
points all belong to one codebook entry counts as a whole.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF_POINTS = 32
# Allowance for rounding when a ball is compared with a bisector.
MARGIN = 1e-6


class Tree(NamedTuple):
    """Points in tree order, their rows, and arrays over the balls; the root is ball 0.

    A ball holds the points from ``start`` to ``stop``. ``left`` and ``right``
    are the balls within it, -1 for leaves.
    """
    points: np.ndarray
    rows: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    left: np.ndarray
    right: np.ndarray
    center: np.ndarray
    radius: np.ndarray
    sums: np.ndarray


def _length(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(-1))


def anchors(points: np.ndarray, count: int) -> np.ndarray:
    """The anchor that owns each point, for up to ``count`` anchors.

    A new anchor is the point farthest from its own one. By the triangle
    inequality it can only win points that are farther from their anchor than
    half the way between the two anchors, so no others are looked at.
    """
    pivots, owner = [0], np.zeros(len(points), int)
    away = _length(points - points[0])
    while len(pivots) < count and away.max() > 0:
        new = int(away.argmax())
        half = _length(points[pivots] - points[new]) / 2
        near = np.flatnonzero(away >= half[owner])
        there = _length(points[near] - points[new])
        won = there < away[near]
        owner[near[won]], away[near[won]] = len(pivots), there[won]
        pivots.append(new)
    return owner


def _divide(points: np.ndarray, rows: np.ndarray):
    """A leaf (its rows), or the pair of trees below the root."""
    if len(rows) <= LEAF_POINTS:
        return rows
    owner = anchors(points[rows], int(np.ceil(np.sqrt(len(rows)))))
    parts = [rows[owner == a] for a in range(owner.max() + 1)]
    return _merge(points, parts, [_divide(points, part) if len(parts) > 1 else part for part in parts])


def _merge(points: np.ndarray, parts: list[np.ndarray], trees: list):
    """Join the two balls that fit into the smallest one, until one is left."""
    centers = np.array([points[part].mean(0) for part in parts])
    radii = np.array([_length(points[part] - c).max() for part, c in zip(parts, centers)])
    sizes = np.array([len(part) for part in parts], float)
    joint = _length(centers[:, None] - centers) + radii[:, None] + radii
    np.fill_diagonal(joint, np.inf)
    for _ in range(len(trees) - 1):
        a, b = divmod(int(joint.argmin()), len(trees))
        trees[a], trees[b] = (trees[a], trees[b]), None
        center = (centers[a] * sizes[a] + centers[b] * sizes[b]) / (sizes[a] + sizes[b])
        radii[a] = max(_length(centers[i] - center) + radii[i] for i in (a, b))
        centers[a], sizes[a] = center, sizes[a] + sizes[b]
        gone = np.isinf(joint[a])
        gone[b] = True
        joint[a] = joint[:, a] = np.where(gone, np.inf, _length(centers - center) + radii + radii[a])
        joint[b] = joint[:, b] = np.inf
    return next(tree for tree in trees if tree is not None)


def build(points: np.ndarray) -> Tree:
    """The tree of one point or more."""
    order, balls = [], []

    def place(tree, start: int) -> tuple[int, int]:
        """Add a ball and all within it. Returns its number and where its points end."""
        me = len(balls)
        balls.append(None)
        if isinstance(tree, tuple):
            left, middle = place(tree[0], start)
            right, stop = place(tree[1], middle)
        else:
            order.append(tree)
            left, right, stop = -1, -1, start + len(tree)
        balls[me] = start, stop, left, right
        return me, stop
    place(_divide(points.astype(float), np.arange(len(points))), 0)
    rows = np.concatenate(order)
    start, stop, left, right = np.array(balls).T
    points = points[rows]
    sums = np.diff(np.concatenate([np.zeros_like(points[:1]), np.cumsum(points, 0)])[
        np.stack([start, stop], 1)], axis=1)[:, 0]
    center = sums / (stop - start)[:, None]
    radius = np.array([_length(points[i:j] - c).max() for i, j, c in zip(start, stop, center)])
    return Tree(points, rows, start, stop, left, right, center, radius, sums)


def owners(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, ...]:
    """Which codebook entry is nearest to each point; ties go to the first entry.

    Balls are visited from the root down with a list of entries that may be
    nearest to some point in them. A ball takes over its parent's list and drops
    every entry whose bisector with the entry nearest to the centre lies outside
    the ball. Returns the balls that have one entry left and these entries, then
    the points of leaves with several, by place in the tree, and their entries.
    """
    first = np.zeros(len(entries), bool)
    first[np.unique(entries, axis=0, return_index=True)[1]] = True
    spread = _length((entries[:, None] - entries).astype(float))
    ball, listed = np.zeros(1, int), first[None]
    whole, leaves = [], []
    while len(ball):
        away = ((tree.center[ball, None] - entries) ** 2).sum(-1)
        best = np.where(listed, away, np.inf).argmin(1)
        nearest = away[np.arange(len(ball)), best][:, None]
        listed = listed & (away - nearest <= 2 * spread[best] * tree.radius[ball, None]
                           + MARGIN * (away + nearest + 1))
        done, leaf = listed.sum(1) == 1, tree.left[ball] < 0
        whole.append((ball[done], best[done]))
        leaves.append((ball[~done & leaf], listed[~done & leaf]))
        down = ~done & ~leaf
        ball = np.concatenate([tree.left[ball[down]], tree.right[ball[down]]])
        listed = np.concatenate([listed[down]] * 2)
    balls, owner = map(np.concatenate, zip(*whole))
    leaf, listed = map(np.concatenate, zip(*leaves))
    size = tree.stop[leaf] - tree.start[leaf]
    places = np.repeat(tree.start[leaf] - np.cumsum(size) + size, size) + np.arange(size.sum())
    away = ((tree.points[places, None] - entries) ** 2).sum(-1)
    far = np.iinfo(away.dtype).max
    return balls, owner, places, np.where(np.repeat(listed, size, 0), away, far).argmin(1)


def totals(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sum and the number of the points that each entry is nearest to."""
    balls, owner, places, nearest = owners(tree, entries)
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    for index, points, n in ((owner, tree.sums[balls], tree.stop[balls] - tree.start[balls]),
                             (nearest, tree.points[places], 1)):
        np.add.at(sums, index, points)
        np.add.at(counts, index, n)
    return sums, counts


def assign(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row and its squared distance."""
    balls, owner, places, nearest = owners(tree, entries)
    found = np.empty(len(tree.rows), np.int64)
    for i, j, entry in zip(tree.start[balls], tree.stop[balls], owner):
        found[i:j] = entry
    found[places] = nearest
    back = np.argsort(tree.rows)
    return found[back], ((tree.points - entries[found]) ** 2).sum(1)[back]
