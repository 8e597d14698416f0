"""Find near-duplicate embeddings by lattice hashing.

Each table projects unit vectors at random to two groups of eight dimensions and rounds each group to the
E8 lattice. A vector enters the cell of its nearest lattice points and the cells next to it in the
direction of its rounding error, so close vectors meet in some cell even when a cell border parts them.
Vectors of one cell are compared exactly, by matrix products in double precision. Close vectors share many cells,
often with no others in them; of the cells that hold the same vectors, only one gets to see them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from threadlens.operators.components import components
from threadlens.llm.words import scramble

TABLES = 10
CELL_SIZE = 1.7
COSINE = 0.95
BLOCK = 2_048
SLICE = 2_000  # vectors whose cells are computed at once
_ROW = "embedding array<double>, id bigint, copies bigint, vector binary, cells array<bigint>"


def nearest_d8(x: np.ndarray) -> np.ndarray:
    """The nearest points with whole coordinates of even sum."""
    near = np.rint(x)
    error = x - near
    worst = np.abs(error).argmax(axis=-1)[..., None]
    step = np.where(np.take_along_axis(error, worst, -1) < 0, -1.0, 1.0)
    odd = near.sum(axis=-1, keepdims=True) % 2 != 0
    np.put_along_axis(near, worst, np.take_along_axis(near, worst, -1) + np.where(odd, step, 0.0), -1)
    return near


def lattice_points(x: np.ndarray) -> np.ndarray:
    """Twice the nearest E8 point in each of the lattice's two halves, as integers; the nearer first."""
    both = np.stack([nearest_d8(x), nearest_d8(x - 0.5) + 0.5])
    far = ((both - x) ** 2).sum(axis=-1)
    return (2 * np.where((far[0] <= far[1])[..., None], both, both[::-1])).astype(np.int64)


def lattice_cells(units: np.ndarray, tables: int = TABLES, cell_size: float = CELL_SIZE) -> np.ndarray:
    """The cells of each unit vector: one row per vector, four cells per table."""
    draw = np.random.RandomState(7).standard_normal((units.shape[1], tables * 16))
    points = lattice_points((units @ draw).reshape(len(units), tables, 2, 8) / cell_size)
    place = scramble(np.arange(1, tables * 16 + 1, dtype=np.uint64)).reshape(tables, 2, 8)
    hashes = scramble((points.astype(np.uint64) * place).sum(axis=-1))  # nearer or farther, vector, table, group
    cells = hashes[:, None, :, :, 0] + hashes[None, :, :, :, 1] * np.uint64(3)
    return scramble(cells.transpose(2, 3, 0, 1).reshape(len(units), tables * 4)).view(np.int64)


def near_duplicates(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """One row per ``vec_id`` of ``vectors`` (``vec_id``, ``embedding``): ``n_links`` (other rows within the
    ``cosine``), ``component_id`` (smallest id reachable by links) and ``kept`` (whether it is that id).

    Vectors that are null, empty, zero or hold null or non-finite numbers link with nothing, as do vectors
    of different lengths. Equal vectors are compared once and counted as often as they occur; rows without
    an id are left out, and a repeated id counts once for each of its vectors. Other columns are ignored.
    """
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"),
                                                      F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where(F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))), F.lit(False))
                        & F.exists("embedding", lambda x: x != 0))
    # Adding zero makes -0.0 and 0.0 one value.
    usable = usable.withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0.0)))
    distinct = usable.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    placed = distinct.mapInArrow(_with_cells, _ROW).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    dealt = placed.select("number", F.explode("cells").alias("cell"))
    shared = dealt.groupBy("cell").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("number")).alias("members")).where("size > 1")
    compared = shared.groupBy("size", "members").agg(F.min("cell").alias("cell")).select(
        "cell", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))
    # Spark takes the cells for far fewer rows than they are. Merge joins keep it from sending them all to every executor.
    places = dealt.join(compared.hint("merge"), "cell")
    held = placed.select("number", "id", "copies", "vector").join(places.hint("merge"), "number")
    held = held.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")  # a full cell is compared block by block
    held = held.select("cell", "id", "copies", "vector", "block", other).select(
        "cell", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "copies", "vector")
    found = held.repartition("cell", "low", "high").sortWithinPartitions("cell", "low", "high", "id").mapInArrow(
        _comparer(cosine), "id bigint, links bigint, hangs_on bigint").checkpoint()

    # A vector that occurs once belongs to the row with its id; only copies are looked up by their values.
    once = placed.where("copies = 1").select(F.col("id").alias("vec_id"), "id", "copies")
    copied = usable.join(placed.where("copies > 1").select("embedding", "id", "copies"), "embedding").select("vec_id", "id", "copies")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("id").alias("a"), F.col("hangs_on").alias("b"))).withColumnRenamed("id", "id_")
    linked = once.union(copied).join(counts, "id", "left").join(joined, F.col("id") == F.col("id_"), "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"))
    unlinked = rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.lit(None).cast("long").alias("component_id"))
    every = linked.union(unlinked).groupBy("vec_id").agg(F.sum("n_links").alias("n_links"), F.min("component_id").alias("component_id"))
    return every.select("vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id"),
                        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def _units(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _with_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths = pc.list_value_length(batch.column("embedding")).to_numpy()
        for length in np.unique(lengths).tolist():
            same = batch.filter(pa.array(lengths == length))
            for i in range(0, same.num_rows, SLICE):
                rows = same.slice(i, SLICE)
                units = _units(rows.column("embedding").flatten().to_numpy().reshape(rows.num_rows, length))
                cells = lattice_cells(units)
                ends = pa.array(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([u.tobytes() for u in units], pa.binary()), pa.ListArray.from_arrays(ends, cells.ravel())],
                    names=[*rows.schema.names, "vector", "cells"])


def _comparer(cosine: float):
    """Links of each cell's vectors, which come sorted by id; only equal lengths are compared.

    A pair that meets in several cells counts in the smallest of them; each vector then hangs on the smallest
    one that it reaches inside the cell, which keeps components whole.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_cells(batches):
            lengths = pc.binary_length(rows.column("vector")).to_numpy()
            for length in np.unique(lengths).tolist():
                yield from _links(rows.filter(pa.array(lengths == length)), cosine)
    return run


def _cell_begins(rows: pa.Table) -> np.ndarray:
    """Where the rows of each cell, or of two blocks of a full one, begin."""
    changes = [np.diff(rows.column(c).to_numpy()) != 0 for c in ("cell", "low", "high")]
    return np.append(0, np.flatnonzero(np.any(changes, axis=0)) + 1)


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in parts that end where a cell ends."""
    waiting = None
    for batch in batches:
        for i in range(0, batch.num_rows, 1_000):
            part = pa.Table.from_batches([batch.slice(i, 1_000)])
            rows = pa.concat_tables([waiting, part]) if waiting else part
            last = int(_cell_begins(rows)[-1])
            if last:
                yield rows.slice(0, last)
            waiting = rows.slice(last)
    if waiting:
        yield waiting


def _links(rows: pa.Table, cosine: float) -> Iterator[pa.RecordBatch]:
    """The links within each cell of ``rows``, whose vectors are equally long."""
    cell, low, high, block, ids, copies = (rows.column(c).to_numpy() for c in ("cell", "low", "high", "block", "id", "copies"))
    units = np.frombuffer(b"".join(rows.column("vector").to_pylist()), np.float64).reshape(len(ids), -1)
    begins = _cell_begins(rows)
    pairs: list[np.ndarray] = []
    for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(ids)]):
        if end - begin > 1:
            near = units[begin:end] @ units[begin:end].T >= cosine
            if low[begin] != high[begin]:
                near &= block[begin:end, None] != block[begin:end]
            np.fill_diagonal(near, False)
            if near.any():  # most cells hold no link
                pairs.append(np.argwhere(np.triu(near)) + begin)
    a, b = np.concatenate([np.zeros((0, 2), np.int64), *pairs]).T
    if not len(a):
        return
    linked = np.zeros(len(ids), bool)
    linked[a] = linked[b] = True
    cells = np.zeros((len(ids), 4 * TABLES), np.int64)
    for some in np.split(np.flatnonzero(linked), range(SLICE, linked.sum(), SLICE)):
        cells[some] = lattice_cells(units[some])
    first = np.concatenate([_smallest_common(cells[a[i:i + 20_000]], cells[b[i:i + 20_000]]) for i in range(0, len(a), 20_000)])
    counted = first == cell[a]
    a, b = a[counted], b[counted]
    links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
    root = np.arange(len(ids))
    while True:
        before = root.copy()
        np.minimum.at(root, a, root[b])
        np.minimum.at(root, b, root[a])
        root = root[root]
        if (root == before).all():
            break
    found = np.flatnonzero(links)
    yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(links[found].astype(np.int64)), pa.array(ids[root[found]])],
                                     names=["id", "links", "hangs_on"])


def _smallest_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest cell that both rows of cells share; cells lie in groups of four, one group per table."""
    a, b = (x.reshape(len(x), -1, 4) for x in (a, b))
    same = a == b
    for turn in (1, 2, 3):
        same |= a == np.roll(b, turn, axis=2)
    return np.where(same, a, np.iinfo(np.int64).max).reshape(len(a), -1).min(axis=1)
