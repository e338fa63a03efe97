"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in a few bits are linked.

Equal fingerprints are merged first, so a text with thousands of copies is one
entry. The comparison is exact. Fingerprints that differ in at most ``radius``
bits are equal in at least one of ``radius + 1`` bands, so they meet in the tile
of that band's value; large tiles are cut into slices that are compared pair by
pair in separate tasks. Inside a tile, fingerprints are ordered by their number
of set bits and compared in blocks by exclusive-or and bit counts; blocks whose
numbers of set bits differ by more than the radius are skipped.

Defined cases: a null text counts as empty; a text without words has fingerprint
zero and is linked like any other; a text shorter than a shingle is one shingle;
rows that repeat an id give a row each; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import slices, written
from basketry.llm.components import connected_components

# Fingerprints per slice of a tile, and per block of a slice.
SLICE_ROWS = 8192
BLOCK_ROWS = 1024


def fingerprint(text: bytes, width: int, seed: int) -> int:
    """Bits set in over half of the shingles' hashes; shingles of ``width`` lower-case words."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()  # bytes: only A-Z change, and only ASCII white space splits
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[k:] for k in range(width)])) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``print`` (the fingerprint as a signed number) of every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [fingerprint(t.encode(), width, seed) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(np.array(found, np.uint64).view(np.int64))], names=["id", "print"])

    return rows.mapInArrow(prints, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """For every fingerprint that has another within ``radius`` bits: its number and that of its group's first."""
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    prints = prints[order]
    weight = np.bitwise_count(prints).astype(np.int64)
    group = np.arange(len(prints))
    for i in range(0, len(prints), BLOCK_ROWS):
        block = prints[i:i + BLOCK_ROWS]
        reach = np.searchsorted(weight, weight[min(i + BLOCK_ROWS, len(prints)) - 1] + radius, side="right")
        for j in range(i, reach, BLOCK_ROWS):
            a, b = np.nonzero(np.bitwise_count(block[:, None] ^ prints[None, j:min(j + BLOCK_ROWS, reach)]) <= radius)
            a, b = a + i, b + j
            new = group[a] != group[b]  # pairs inside a group known so far add nothing
            _merge(group, a[new], b[new])
    linked = np.flatnonzero(group != np.arange(len(group)))
    return order[linked], order[group[linked]]


def _merge(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of the linked pairs; a group is named by its first member."""
    while len(a):
        low = np.minimum(group[a], group[b])
        before = group.copy()
        for side in (a, b):
            np.minimum.at(group, group[side], low)
            np.minimum.at(group, side, low)
        while (group != group[group]).any():
            group[:] = group[group]
        if (before == group).all():
            return


def near_duplicates(docs: DataFrame, radius: int = 3, width: int = 3, seed: int = 42, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row: id, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest id reachable by links."""
    found = written(fingerprints(docs, width, seed, id_col, text_col), "fingerprints")
    merged = written(found.groupBy("print").agg(F.min("id").alias("first")), "distinct-fingerprints")
    cuts = [64 * k // (radius + 1) for k in range(radius + 2)]
    bands = [F.struct(F.lit(k).alias("band"), F.expr(f"shiftrightunsigned(print, {a}) & {(1 << (b - a)) - 1}L").alias("value"))
             for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    tiles = merged.select("print", "first", F.explode(F.array(*bands)).alias("t")).select("print", "first", "t.*")
    sizes = tiles.groupBy("band", "value").agg(F.ceil(F.count("*") / SLICE_ROWS).alias("n"))
    cells = tiles.join(sizes, ["band", "value"]).withColumn("own", F.pmod(F.xxhash64("print"), "n")).select(
        "print", "first", "band", "value", "own", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1)).alias("other"))
    cells = cells.select("print", "first", F.struct(
        "band", "value", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("cell"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []

        def ready(table: pa.Table) -> pa.RecordBatch:
            prints = table.column("print").to_numpy().view(np.uint64)
            cell, first = table.column("cell").to_numpy(), table.column("first")
            edges = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1], [True]]))
            a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for start, stop in zip(edges[:-1], edges[1:]):
                if stop - start > 1:
                    x, y = links(prints[start:stop], radius)
                    a.append(x + start)
                    b.append(y + start)
            return pa.table({"a": first.take(pa.array(np.concatenate(a))), "b": first.take(pa.array(np.concatenate(b)))})

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            tail = int(np.searchsorted(batch.column("cell").to_numpy(), batch.column("cell")[-1].as_py()))
            if tail or held and held[0].column("cell")[0] != batch.column("cell")[0]:  # the cell held back is complete
                yield from ready(pa.concat_tables([*held, table.slice(0, tail)])).to_batches()
                held = []
            held.append(table.slice(tail))
        if held:
            yield from ready(pa.concat_tables(held)).to_batches()

    ids = merged.schema["first"].dataType.simpleString()
    edges = (cells.select("print", "first", F.xxhash64("cell").alias("cell")).repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(compare, f"a {ids}, b {ids}"))
    roots = connected_components(edges).withColumnRenamed("node", "first")
    named = merged.join(roots, "first", "left").select("print", F.coalesce("root", "first").alias("component_id"))
    return found.join(named, "print").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                                             "component_id")


def drop_near_duplicates(docs: DataFrame, radius: int = 3, width: int = 3, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id."""
    groups = near_duplicates(docs, radius, width, seed, id_col, text_col)
    return docs.join(groups.where(F.col(id_col) == F.col("component_id")).select(id_col), id_col, "left_semi").select(docs.columns)
