"""What a task does with its share of a forest's rows: draw samples, count, split and predict."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: A split sends rows whose bin is above ``cut`` to node ``left + 1``, others to ``left``; leaves have feature -1.
NODE = np.dtype([("feature", "<i2"), ("cut", "u1"), ("left", "<i4"), ("value", "<f8")])
GROWN = pa.schema([("group", pa.int32()), ("tree", pa.int32()), ("path", pa.list_(pa.list_(pa.int32()))), ("nodes", pa.binary()), ("gains", pa.list_(pa.float64()))])
#: Splits have to lower the squared error by more than this share of it, which rounding may do.
LEAST_GAIN = 1e-12
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])


class Rule(NamedTuple):
    """How trees grow: bins of each feature, limits, features tried at a split, seed, greatest absolute label."""

    widths: tuple[int, ...]
    max_depth: int
    min_split: int
    min_leaf: int
    tried: int
    seed: int
    scale: float


class Node(NamedTuple):
    """A node of a tree, by the splits (feature, cut, right) above it."""

    group: int
    tree: int
    path: tuple[tuple[int, int, int], ...]


class Limits(NamedTuple):
    """What sets a forest of a search apart: its trees, their depth, and the least rows of a split and of a leaf."""

    trees: int
    max_depth: int
    min_split: int
    min_leaf: int


class Grown(NamedTuple):
    """Nodes below a top node, the decrease of the squared error by each feature, and each node's rows and depth."""

    nodes: np.ndarray
    gains: np.ndarray
    rows: np.ndarray
    depth: np.ndarray

    def stopped(self, limits: Limits) -> np.ndarray:
        """The nodes of the tree that stricter limits on depth and splits would have given."""
        nodes = self.nodes.copy()
        nodes["feature"][(self.depth >= limits.max_depth) | (self.rows < limits.min_split)] = -1
        return nodes


def on_path(bins: np.ndarray, path: Sequence[Sequence[int]]) -> np.ndarray:
    """Which rows the splits of a path lead to its end."""
    held = np.ones(bins.shape[1], bool)
    for feature, cut, right in path:
        held &= (bins[feature] > cut) == bool(right)
    return held


@dataclass
class Block:
    """Rows in columns: label, number to draw by, times in the groups' samples, bins of the features."""

    label: np.ndarray
    draw: np.ndarray
    bags: np.ndarray
    bins: np.ndarray

    @classmethod
    def of(cls, row: dict, rule: Rule) -> Block:
        label = np.asarray(row["label"], float)
        return cls(label, np.asarray(row["draw"], np.int64), np.asarray(row["bags"], np.uint8).T, np.frombuffer(row["bins"], np.uint8).reshape(len(rule.widths), -1))

    @classmethod
    def joined(cls, rows: Sequence[dict], rule: Rule) -> Block:
        """The rows of one group's sample, which ``within`` took out, in an order of their own."""
        label, draw, bags = (np.concatenate([np.frombuffer(r[c], kind) for r in rows]) for c, kind in (("label", float), ("draw", np.int64), ("bags", np.uint8)))
        bins = np.concatenate([np.frombuffer(r["bins"], np.uint8).reshape(len(rule.widths), -1) for r in rows], axis=1)
        order = np.lexsort((label, draw))
        return cls(label[order], draw[order], bags[order], bins[:, order])

    def within(self, nodes: Sequence[Node], rule: Rule) -> Block:
        """The rows at nodes of the same group and path that are in the sample of one of their trees."""
        times = self.bags[nodes[0].group]
        held = (times > 0) & on_path(self.bins, nodes[0].path)
        if len(nodes) == 1:
            held &= drawn(self.draw, times, nodes[0].tree, rule) > 0
        return Block(self.label[held], self.draw[held], times[held], self.bins[:, held])

    def reaching(self, node: Node) -> tuple[Block, np.ndarray]:
        """The rows at a node, in its group's sample or not, and their places in this block."""
        held = np.flatnonzero(on_path(self.bins, node.path))
        return Block(self.label[held], self.draw[held], self.bags[node.group][held], self.bins[:, held]), held.astype(np.int32)


def drawn(draw: np.ndarray, times: np.ndarray, tree: int, rule: Rule) -> np.ndarray:
    """How often each row is in a tree's sample: a Poisson(1) draw for each time it is in its group's."""
    x = draw.astype(np.uint64) + np.uint64((0x9E3779B97F4A7C15 * (tree + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    uniform = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / 2.0**53
    return np.searchsorted(_POISSON, uniform, side="right") * times.astype(float)


def histogram(block: Block, node: Node, rule: Rule) -> np.ndarray:
    """Rows and sum of labels in each bin of each feature, one feature after the other."""
    held = on_path(block.bins, node.path)
    weight = drawn(block.draw[held], block.bags[node.group][held], node.tree, rule)
    labels, bins = weight * block.label[held], block.bins[:, held]
    return np.array([np.concatenate([np.bincount(bins[f], w, width) for f, width in enumerate(rule.widths)]) for w in (weight, labels)])


def _gains(rows: np.ndarray, labels: np.ndarray, weight: np.ndarray, total: np.ndarray, rule: Rule) -> tuple[np.ndarray, np.ndarray]:
    """For nodes and one feature: the best cut and by how much it lowers the squared error."""
    left, below = rows.cumsum(1)[:, :-1], labels.cumsum(1)[:, :-1]
    right = weight[:, None] - left
    fits = (left >= rule.min_leaf) & (right >= rule.min_leaf) & (left > 0) & (right > 0)
    gain = below**2 / np.where(fits, left, 1) + (total[:, None] - below) ** 2 / np.where(fits, right, 1)
    gain = np.where(fits, gain, -np.inf)
    cut = gain.argmax(1)
    return cut, gain[np.arange(len(cut)), cut] - total**2 / weight


def _tried(nodes: int, rule: Rule, tree: int, level: int) -> np.ndarray | None:
    """For each feature, which nodes of a level may split by it; None stands for all nodes."""
    if rule.tried >= len(rule.widths):
        return None
    order = np.random.default_rng([rule.seed, tree, level, nodes]).random((nodes, len(rule.widths))).argsort(1)
    return np.ascontiguousarray((order.argsort(1) < rule.tried).T)


def best_split(sums: np.ndarray, node: Node, rule: Rule) -> dict:
    """The split of a single node from its histogram, with the rows on both sides; feature -1 if there is none."""
    ends = np.cumsum(rule.widths)
    weight, total = (s[: rule.widths[0]].sum(keepdims=True) for s in sums)
    best = {"feature": -1, "cut": 0, "gain": LEAST_GAIN * float(weight[0]) * rule.scale**2, "left": 0.0, "right": 0.0}
    if weight[0] < rule.min_split or len(node.path) >= rule.max_depth:
        return best
    tried = _tried(1, rule, node.tree, hash(node.path) % 2**31)
    for f, (width, end) in enumerate(zip(rule.widths, ends)):
        if width > 1 and (tried is None or tried[f, 0]):
            rows, labels = (s[None, end - width : end] for s in sums)
            cut, gain = _gains(rows, labels, weight, total, rule)
            if gain[0] > best["gain"]:
                left = float(rows[0, : cut[0] + 1].sum())
                best = {"feature": f, "cut": int(cut[0]), "gain": float(gain[0]), "left": left, "right": float(weight[0]) - left}
    return best


def grow(block: Block, nodes: Sequence[Node], rule: Rule) -> Iterator[dict]:
    """Grows all that is below some nodes with the same rows; nodes whose sample is empty are left out."""
    for node in nodes:
        weight = drawn(block.draw, block.bags, node.tree, rule)
        held = np.flatnonzero(weight)
        if len(held):
            grown = _subtree(block.bins[:, held], block.label[held], weight[held], node, rule)
            grown.nodes["value"][grown.nodes["feature"] >= 0] = 0
            yield {"group": node.group, "tree": node.tree, "path": [list(s) for s in node.path], "nodes": grown.nodes.tobytes(), "gains": grown.gains.tolist()}


def held_out_sums(parts: Sequence[dict], work: Sequence[tuple[Rule, Node]], forests: Sequence[Limits]) -> Iterator[dict]:
    """Grows trees on the rows in their group's sample and adds up what each forest's trees predict for the other rows.

    ``parts`` hold the rows that reach the nodes, by block. Forests share the trees of the rule with their leaf size.
    """
    width, fold = len(work[0][0].widths), work[0][1].group
    sample = Block.joined(parts, work[0][0])
    outside = [np.flatnonzero(np.frombuffer(p["bags"], np.uint8) == 0) for p in parts]
    bins = np.concatenate([np.frombuffer(p["bins"], np.uint8).reshape(width, -1)[:, o] for p, o in zip(parts, outside)], axis=1)
    sums = np.zeros((len(forests), bins.shape[1]))
    for rule, node in work:
        weight = drawn(sample.draw, sample.bags, node.tree, rule)
        if not weight.any():  # so few rows that none was drawn
            weight = sample.bags.astype(float)
        held = np.flatnonzero(weight)
        grown = _subtree(sample.bins[:, held], sample.label[held], weight[held], node, rule)
        members = defaultdict(list)
        for i, limits in enumerate(forests):
            if limits.min_leaf == rule.min_leaf and node.tree < limits.trees:
                members[limits._replace(trees=0)].append(i)
        for limits, alike in members.items():
            found = np.zeros(bins.shape[1])
            add_predictions(found, bins, (), grown.stopped(limits))
            sums[alike] += found
    ends = np.cumsum([len(o) for o in outside])
    for part, rows, end in zip(parts, outside, ends):
        label, place = np.frombuffer(part["label"])[rows], np.frombuffer(part["place"], np.int32)[rows]
        yield {"block": part["block"], "fold": fold, "place": place.tobytes(), "label": label.tobytes(), "sums": sums[:, end - len(rows) : end].tobytes()}


def _subtree(bins: np.ndarray, label: np.ndarray, weight: np.ndarray, top: Node, rule: Rule) -> Grown:
    """Grows a tree level by level; all nodes of a level are split at once."""
    # Values are multiples of a small power of two, so sums of predictions don't depend on their order.
    unit = 2.0 ** (math.ceil(math.log2(rule.scale)) - 40) if rule.scale else 1.0
    least = LEAST_GAIN * weight.sum() * rule.scale**2
    levels, weights, gains, size = [], [], np.zeros(len(rule.widths)), 1
    labels, at, count = weight * label, np.zeros(len(label), np.int64), 1
    for level in range(len(top.path), rule.max_depth + 1):
        rows, total = np.bincount(at, weight, count), np.bincount(at, labels, count)
        made = np.zeros(count, NODE)
        made["feature"], made["value"] = -1, np.round(total / rows / unit) * unit
        levels.append(made)
        weights.append(rows)
        open_ = np.flatnonzero(rows >= max(rule.min_split, 2 * rule.min_leaf))
        if level == rule.max_depth or not len(open_):
            break
        place = np.full(count, -1)
        place[open_] = np.arange(len(open_))
        at = place[at]
        bins, weight, labels, at = _kept(at >= 0, bins, weight, labels, at)
        rows, total = rows[open_], total[open_]
        best, feature, cut = np.full(len(open_), least), np.full(len(open_), -1), np.zeros(len(open_), np.int64)
        tried = _tried(len(open_), rule, top.tree, level)
        for f, width in enumerate(rule.widths):
            if width < 2:
                continue
            if tried is None:
                some, cell, w, y = slice(None), at * width + bins[f], weight, labels
                n = len(open_)
            else:
                some = np.flatnonzero(tried[f])
                n, rank = len(some), np.full(len(open_), -1)
                rank[some] = np.arange(n)
                mine = np.flatnonzero(tried[f].take(at))
                cell, w, y = rank[at[mine]] * width + bins[f, mine], weight[mine], labels[mine]
            if not n:
                continue
            c, g = _gains(np.bincount(cell, w, n * width).reshape(n, width), np.bincount(cell, y, n * width).reshape(n, width), rows[some], total[some], rule)
            better = np.flatnonzero(g > best[some])
            found = better if tried is None else some[better]
            best[found], feature[found], cut[found] = g[better], f, c[better]
        split = np.flatnonzero(feature >= 0)
        if not len(split):
            break
        np.add.at(gains, feature[split], best[split])
        made["feature"][open_[split]], made["cut"][open_[split]] = feature[split], cut[split]
        made["left"][open_[split]] = size + 2 * np.arange(len(split))
        place = np.full(len(open_), -1)
        place[split] = 2 * np.arange(len(split))
        right = bins[feature[at], np.arange(len(at))] > cut[at]
        at = np.where(place[at] >= 0, place[at] + right, -1)
        bins, weight, labels, at = _kept(at >= 0, bins, weight, labels, at)
        count = 2 * len(split)
        size += count
    depth = np.repeat(len(top.path) + np.arange(len(levels)), [len(made) for made in levels])
    return Grown(np.concatenate(levels), gains, np.concatenate(weights), depth)


def _kept(held: np.ndarray, bins: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The held rows of all columns."""
    if held.all():
        return bins, *columns
    return bins[:, held], *[c[held] for c in columns]


def add_predictions(sums: np.ndarray, bins: np.ndarray, path: Sequence[Sequence[int]], nodes: bytes | np.ndarray) -> None:
    """Adds what a grown tree predicts to the sums of the rows that reach it."""
    tree = np.frombuffer(nodes, NODE)
    feature, cut, left, value = (np.ascontiguousarray(tree[c]) for c in NODE.names)
    rows = np.flatnonzero(on_path(bins, path))
    at = np.zeros(len(rows), np.int64)
    while len(rows):
        leaf = feature[at] < 0
        sums[rows[leaf]] += value[at[leaf]]
        rows, at = rows[~leaf], at[~leaf]
        at = left[at] + (bins[feature[at], rows] > cut[at])
