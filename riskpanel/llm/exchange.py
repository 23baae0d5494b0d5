"""Distributed exchange clustering for Brown class bigram models (Martin, Liermann and Ney, 1998).

Each unit (vocabulary entry) is reassigned to the class that most increases the corpus likelihood.
Each shard of the bigram table stores the successor and predecessor counts of its units and
reassigns them sequentially against a local copy of the class table. Only a subset of the shards
is updated per round, to limit conflicting moves (Uszkoreit and Brants, 2008).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskpanel.llm.sparse_counts import unpack_counts

# Marks the start and end of each text. Class 0 is reserved for it.
BOUNDARY_UNIT = 0
_NUM_PHASES = 3
# Minimum log-likelihood gain required to move a unit, so that noise does not trigger moves.
_MIN_GAIN = 2.0


@dataclass(frozen=True)
class BigramLayout:
    """Sharded layout of bigram counts: each unit's successors, followed by its predecessors."""

    units: int
    units_per_shard: int = 16

    @property
    def shard_cells(self) -> int:
        """The number of cells in a shard."""
        return 2 * self.units * self.units_per_shard

    @property
    def _shards(self) -> int:
        return -(-self.units // self.units_per_shard)

    def cells(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the successor and predecessor cell indices of each bigram.

        Consecutive units have similar frequencies, so they are assigned to shards round-robin.
        """
        slot, shard = np.divmod(np.arange(self.units), self._shards)
        starts = shard * self.shard_cells + slot * 2 * self.units
        return np.concatenate(
            [starts[first] + second, starts[second] + self.units + first]
        )

    def rows(
        self, shard: int, packed: bytes
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each observed unit in a shard with its row-relative cell indices and counts."""
        cells, counts = unpack_counts(packed)
        starts = np.arange(self.units_per_shard + 1) * 2 * self.units
        offsets = np.searchsorted(cells, starts)
        for slot in np.flatnonzero(np.diff(offsets)):
            row = slice(offsets[slot], offsets[slot + 1])
            yield int(slot * self._shards + shard), cells[row] - starts[slot], counts[
                row
            ]


def _x_log_x(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(table: np.ndarray) -> float:
    """Return the class-dependent part of the corpus log-likelihood."""
    return float(_x_log_x(table).sum() - 2 * _x_log_x(table.sum(axis=1)).sum())


def insertion_gains(
    table: np.ndarray,
    sizes: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: float,
) -> np.ndarray:
    """Return the log-likelihood gain from inserting an unassigned unit into each class.

    ``successors`` and ``predecessors`` are per-class counts of its neighbours, excluding the unit
    itself. ``self_loops`` is the number of times it follows itself.
    """
    baseline = _x_log_x(table)
    diagonal = table.diagonal()
    row_gains = (_x_log_x(table + successors) - baseline).sum(axis=1)
    column_gains = (_x_log_x(table + predecessors[:, None]) - baseline).sum(axis=0)
    diagonal_correction = (
        _x_log_x(diagonal + successors + predecessors + self_loops)
        + baseline.diagonal()
    )
    diagonal_correction -= _x_log_x(diagonal + successors) + _x_log_x(
        diagonal + predecessors
    )
    size_penalty = _x_log_x(sizes + successors.sum() + self_loops) - _x_log_x(sizes)
    return row_gains + column_gains + diagonal_correction - 2 * size_penalty


def find_best_classes(
    table: np.ndarray,
    sources: np.ndarray,
    successors: np.ndarray,
    predecessors: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Return the best class for each unit (one per row), assuming that no other unit moves.

    ``table`` includes the units in their current classes, ``sources``. Gains match
    :func:`insertion_gains` but are summed only over a unit's neighbouring classes. A unit never
    moves to a class whose total count is below its own: that gain comes from dominating the class,
    and would not hold if several units moved there at once.
    """
    is_source = sources[:, None] == np.arange(len(table))
    intra_class = successors + predecessors + self_loops[:, None]
    diag = table.diagonal() - is_source * intra_class
    gains = (
        _x_log_x(diag + intra_class)
        + _x_log_x(diag)
        - _x_log_x(diag + successors)
        - _x_log_x(diag + predecessors)
    )
    for matrix, neighbours, opposite in (
        (table.T, successors, predecessors),
        (table, predecessors, successors),
    ):
        units, neighbour_classes = np.nonzero(neighbours)
        added = neighbours[units, neighbour_classes][:, None]
        base = matrix[neighbour_classes] - is_source[units] * added
        at_source = neighbour_classes == sources[units]
        base[at_source] -= (opposite + is_source * self_loops[:, None])[
            units[at_source]
        ]
        starts = np.flatnonzero(np.diff(units, prepend=-1))
        gains[units[starts]] += np.add.reduceat(
            _x_log_x(base + added) - _x_log_x(base), starts
        )
    counts = (successors.sum(axis=1) + self_loops)[:, None]
    sizes = table.sum(axis=1) - is_source * counts
    gains += _MIN_GAIN * is_source - 2 * (_x_log_x(sizes + counts) - _x_log_x(sizes))
    gains[(sizes < counts) & ~is_source] = -np.inf
    return 1 + gains[:, 1:].argmax(axis=1)


def _iter_units(
    batches: Iterator[pa.RecordBatch], layout: BigramLayout
) -> Iterator[tuple]:
    for batch in batches:
        for shard, packed in zip(batch["shard"].to_pylist(), batch["packed"]):
            yield layout.rows(shard, packed.as_py())


def _count_class_bigrams(
    batches: Iterator[pa.RecordBatch],
    layout: BigramLayout,
    classes: np.ndarray,
    count: int,
) -> Iterator[pa.RecordBatch]:
    table = np.zeros((count, count))
    cell_classes = np.append(classes, classes + count)
    for shard_rows in _iter_units(batches, layout):
        for unit, cells, counts in shard_rows:
            table[classes[unit]] += np.bincount(cell_classes[cells], counts, 2 * count)[
                :count
            ]
    yield pa.record_batch({"cell": np.arange(table.size), "pairs": table.ravel()})


def _propose_moves(
    batches: Iterator[pa.RecordBatch],
    layout: BigramLayout,
    classes: np.ndarray,
    start: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    count, moves = len(start), []
    for shard_rows in _iter_units(batches, layout):
        table = start.copy()
        sizes = start.sum(axis=1)
        cell_classes = np.append(classes, classes + count)
        for unit, cells, counts in shard_rows:
            if unit == BOUNDARY_UNIT:
                continue
            source = cell_classes[unit]
            self_loops = counts[cells == unit].sum()
            neighbours = np.bincount(cell_classes[cells], counts, 2 * count).reshape(
                2, count
            )
            neighbours[:, source] -= self_loops
            _update_class_counts(table, sizes, source, -neighbours, -self_loops)
            gains = insertion_gains(table, sizes, *neighbours, self_loops)
            gains[source] += _MIN_GAIN
            target = 1 + gains[1:].argmax()
            _update_class_counts(table, sizes, target, neighbours, self_loops)
            cell_classes[[unit, layout.units + unit]] = target, count + target
            moves.append((unit, target))
    yield pa.record_batch(
        list(np.array(moves, np.int64).reshape(-1, 2).T), ["unit", "target"]
    )


def _update_class_counts(
    table: np.ndarray,
    sizes: np.ndarray,
    class_id: int,
    neighbours: np.ndarray,
    self_loops: float,
) -> None:
    table[class_id] += neighbours[0]
    table[:, class_id] += neighbours[1]
    table[class_id, class_id] += self_loops
    sizes[class_id] += neighbours[0].sum() + self_loops


def cluster_units(
    bigrams: DataFrame, layout: BigramLayout, num_word_classes: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return their class assignments and the class bigram count table.

    Moves that improve the likelihood individually can reduce it when combined. Such a round is
    rejected and the next one updates half as many shards, so the likelihood never decreases.
    """
    num_classes = num_word_classes + 1

    def build_class_table(classes: np.ndarray) -> np.ndarray:
        counter = partial(
            _count_class_bigrams, layout=layout, classes=classes, count=num_classes
        )
        partial_counts = bigrams.mapInArrow(counter, "cell bigint, pairs double")
        cells, counts = partial_counts.groupBy("cell").sum("pairs").toArrow().columns
        return np.bincount(
            cells.to_numpy(), counts.to_numpy(), num_classes**2
        ).reshape(num_classes, num_classes)

    classes = np.append(0, 1 + np.arange(layout.units - 1) % num_word_classes)
    table = build_class_table(classes)
    shard_stride = _NUM_PHASES
    for iteration in range(sweeps * _NUM_PHASES):
        active_shards = bigrams.filter(f"pmod(shard - {iteration}, {shard_stride}) = 0")
        exchange = partial(_propose_moves, layout=layout, classes=classes, start=table)
        moves = active_shards.mapInArrow(
            exchange, "unit bigint, target bigint"
        ).toArrow()
        new_classes = classes.copy()
        new_classes[moves["unit"].to_numpy()] = moves["target"].to_numpy()
        if log_likelihood(
            new_table := build_class_table(new_classes)
        ) >= log_likelihood(table):
            classes, table, shard_stride = new_classes, new_table, _NUM_PHASES
        else:
            shard_stride *= 2
    return classes, table
