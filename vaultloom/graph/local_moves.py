"""Local moves that reassign one block's vertices to communities, individually and in groups."""

import random
from collections import defaultdict, deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc

# Neighbours in different blocks would oscillate if they all moved at once, so only a fraction of
# the boundary vertices below this degree may move in each sweep.
_STABLE_DEGREE = 8
_MOVE_FRACTION = 0.7
_ROWS_PER_BATCH = 1 << 16


@dataclass(slots=True)
class _Part:
    """A vertex or vertex group, with its edges to other parts and to communities across blocks."""

    label: int
    degree: int
    waits: bool
    inner: dict[int, int]
    outer: dict[int, int]

    def pulls(self, parts: dict[int, "_Part"]) -> dict[int, int]:
        """Return this part's edge weight to each community. Callers must not mutate the result."""
        if not self.inner:
            return self.outer
        weights = self.outer.copy()
        for neighbour, weight in self.inner.items():
            label = parts[neighbour].label
            weights[label] = weights.get(label, 0) + weight
        return weights


def _merged(parts: dict[int, _Part], group_ids: dict[int, int]) -> dict[int, _Part]:
    """Merge parts with the same group ID into a single part."""
    groups = {}
    for part_id, part in parts.items():
        if (group := groups.get(group_id := group_ids[part_id])) is None:
            label = parts[group_id].label
            group = groups[group_id] = _Part(
                label, part.degree, part.waits, {}, part.outer.copy()
            )
        else:
            group.degree += part.degree
            group.waits |= part.waits
            for label, weight in part.outer.items():
                group.outer[label] = group.outer.get(label, 0) + weight
        for neighbour, weight in part.inner.items():
            if (neighbour := group_ids[neighbour]) != group_id:
                group.inner[neighbour] = group.inner.get(neighbour, 0) + weight
    return groups


@dataclass(slots=True)
class _LocalMoveOptimizer:
    """Moves parts between communities while updating their ``volumes`` (sums of degrees)."""

    volumes: defaultdict[int, int]
    total: int
    dice: random.Random

    def improve(self, parts: dict[int, _Part]) -> bool:
        """Move parts, then recursively move groups of them. Return whether anything moved."""
        moved = self._move(parts)
        group_ids = self._group(parts)
        if len(set(group_ids.values())) == len(parts):
            return moved
        moved |= self.improve(groups := _merged(parts, group_ids))
        for part_id, part in parts.items():
            part.label = groups[group_ids[part_id]].label
        return moved

    def _best(
        self, degree: int, weights: dict, volumes: dict, current: int
    ) -> tuple[int, int]:
        """Return a part's best gain and label. Ties favour ``current``, then the largest label."""
        total, best_label = self.total, current
        best_gain = weights.get(current, 0) * total - degree * volumes[current]
        for label, weight in weights.items():
            gain = weight * total - degree * volumes[label]
            if gain >= best_gain and (
                gain > best_gain or best_label != current and label > best_label
            ):
                best_gain, best_label = gain, label
        return best_gain, best_label

    def _move(self, parts: dict[int, _Part]) -> bool:
        queue = deque(parts)
        queued = set(parts)
        volumes = self.volumes
        moved = False
        while queue:
            queued.remove(part_id := queue.popleft())
            if (part := parts[part_id]).waits:
                continue
            volumes[part.label] -= part.degree
            gain, label = self._best(
                part.degree, part.pulls(parts), volumes, part.label
            )
            if gain < 0:
                # Start a singleton community. Negative labels cannot collide with vertex IDs.
                label = ~self.dice.getrandbits(63)
            volumes[label] += part.degree
            if label != part.label:
                part.label, moved = label, True
                queue.extend(
                    [neighbour for neighbour in part.inner if neighbour not in queued]
                )
                queued.update(part.inner)
        return moved

    def _group(self, parts: dict[int, _Part]) -> dict[int, int]:
        """Assign each singleton part to the best group within its own community."""
        group_ids = {part_id: part_id for part_id in parts}
        volumes = {part_id: part.degree for part_id, part in parts.items()}
        for part_id in self.dice.sample(list(parts), len(parts)):
            if not (part := parts[part_id]).inner or volumes[part_id] != part.degree:
                continue
            weights = {}
            for neighbour, weight in part.inner.items():
                if parts[neighbour].label == part.label:
                    weights[group_ids[neighbour]] = (
                        weights.get(group_ids[neighbour], 0) + weight
                    )
            if weights:
                volumes[part_id] = 0
                _, group_ids[part_id] = self._best(
                    part.degree, weights, volumes, part_id
                )
                volumes[group_ids[part_id]] += part.degree
        return group_ids


def _iter_rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    for batch in table.select(columns).to_batches(_ROWS_PER_BATCH):
        yield from zip(*(column.to_numpy().tolist() for column in batch.columns))


def optimize_block_labels(block: pa.Table, total: float, sweep: int) -> pa.Table:
    """Relabel a block's vertices until no vertex or group move improves modularity.

    In the input, each ``vertex`` has one row with its ``degree``, ``label`` and community
    ``volume``. Its other rows hold its edge ``weight`` to a ``dst`` in the same block or, for
    cross-block edges, to a community ``label``.

    The output also has each vertex's intra-community weight (``inside``) and community ``volume``
    before any moves. Aggregated over all blocks, these give the sweep's initial modularity.
    """
    is_vertex = block["degree"].is_valid()
    is_inner = block["dst"].is_valid()
    vertices = block.filter(is_vertex).sort_by("vertex")
    outer = block.filter(pc.invert(pc.or_(is_vertex, is_inner)))
    parts, volumes = {}, defaultdict(int)
    for vertex, degree, label, volume in _iter_rows(
        vertices, "vertex", "degree", "label", "volume"
    ):
        parts[vertex], volumes[label] = _Part(label, degree, False, {}, {}), volume
    inner = block.filter(is_inner).sort_by("dst")
    for vertex, dst, weight in _iter_rows(inner, "vertex", "dst", "weight"):
        parts[vertex].inner[dst] = weight
    for vertex, label, volume, weight in _iter_rows(
        outer, "vertex", "label", "volume", "weight"
    ):
        parts[vertex].outer[label], volumes[label] = weight, volume
    rng = random.Random(f"{sweep} {vertices['vertex'][0]}")
    for part in parts.values():
        may_oscillate = bool(part.outer) and part.degree < _STABLE_DEGREE
        part.waits = may_oscillate and rng.random() >= _MOVE_FRACTION

    internal_weights = [part.pulls(parts).get(part.label, 0) for part in parts.values()]
    optimizer = _LocalMoveOptimizer(volumes, int(total), rng)
    while optimizer.improve(parts):
        pass
    return pa.table(
        {
            "vertex": vertices["vertex"],
            "degree": vertices["degree"],
            "label": [part.label for part in parts.values()],
            "inside": internal_weights,
            "volume": vertices["volume"],
        }
    )
