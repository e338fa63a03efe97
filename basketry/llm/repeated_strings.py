"""Removes long strings that occur more than once anywhere in a corpus.

Every byte is removed that lies in a string of ``LENGTH`` bytes which also starts
somewhere else, in the same document or another. Documents are taken as they
came, not as they are after removals.

Each start names an anchor: of all shorter strings inside its long string, the
one with the smallest hash. Equal strings name the same anchor at the same
distance, and neighbouring starts mostly share theirs, so they travel as one run
of starts with two hashes, that of the anchor and that of all bytes that the run
covers. Runs whose anchor is unique hold nothing repeated; runs whose whole bytes
occur again are repeated throughout. Only the rest, at the edges of repeated
passages, send their bytes: they meet at the task of their anchor, which sorts the
suffixes from every start and compares neighbours byte for byte. Where very many
different runs share an anchor, as after a passage that half the corpus holds, no task
gathers them: each start sends a 128-bit digest of its string, and digests are counted.

Defined cases: null and empty texts, and texts shorter than a string, lose
nothing; ids should be unique, and rows that repeat an id share their removed
spans; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import slices, text_bytes, written

LENGTH, ANCHOR = 200, 100
_ROOM = LENGTH - ANCHOR + 1
_FACTOR = 0x9E3779B97F4A7C15
_PLACE = np.uint64((1 << 24) - 1)
_BYTES = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64)
# Edge runs whose suffixes are sorted together.
BATCH_RUNS = 20_000
# Different runs of one anchor that a task may gather; the starts of more are counted by digest.
MANY_RUNS = 1_000


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(factor: int, n: int) -> np.ndarray:
    out = np.full(n, factor, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def runs(flat: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of starts with one anchor: text number, first start in it, number of starts, distance to the anchor, both hashes."""
    n = len(flat) - LENGTH + 1
    if n < 1:
        return {k: np.zeros(0, np.int64) for k in ("text", "start", "n", "at", "anchor", "whole")}
    back = _powers(pow(_FACTOR, -1, 1 << 64), len(flat))
    before = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[flat] * _powers(_FACTOR, len(flat)), dtype=np.uint64)])
    hashes = _mix((before[ANCHOR:] - before[:-ANCHOR]) * back[:len(flat) - ANCHOR + 1])
    # The least hash of each window, by the least so far from both ends of blocks as long as a window.
    blocks = np.full(-(-(len(hashes) + _ROOM) // _ROOM) * _ROOM, ~np.uint64(0))
    blocks[:len(hashes)] = (hashes & ~_PLACE) | (np.arange(len(hashes), dtype=np.uint64) & _PLACE)
    blocks = blocks.reshape(-1, _ROOM)
    right = np.minimum.accumulate(blocks, axis=1).ravel()[_ROOM - 1:_ROOM - 1 + n]
    least = np.minimum(np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:n], right)
    start = np.arange(n)
    at = start + (((least & _PLACE).astype(np.int64) - start) & int(_PLACE))
    text = np.searchsorted(offsets, start, side="right") - 1
    inside = start + LENGTH <= offsets[text + 1]
    new = np.concatenate([[True], (at[1:] != at[:-1]) | (text[1:] != text[:-1])])
    first = np.flatnonzero(inside & (new | ~np.concatenate([[False], inside[:-1]])))
    last = np.flatnonzero(inside & np.concatenate([new[1:] | ~inside[1:], [True]]))
    whole = _mix((before[last + LENGTH] - before[first]) * back[first] + (last - first).astype(np.uint64))
    return {"text": text[first], "start": first - offsets[text[first]], "n": last - first + 1, "at": at[first] - first,
            "anchor": hashes[at[first]].view(np.int64), "whole": whole.view(np.int64)}


def repeated_suffixes(anchor: np.ndarray, at: np.ndarray, n: np.ndarray, covered: list[bytes]) -> np.ndarray:
    """For each run and start whether another run holds the same string; runs with the same anchor must come together."""
    found = np.zeros((len(at), _ROOM), bool)
    # Runs are laid side by side with their anchors in one column, so equal strings begin in the same column.
    side = np.zeros((len(at), _ROOM + LENGTH - 1), np.uint8)
    for row, a, text in zip(side, at, covered):
        row[_ROOM - 1 - a:_ROOM - 1 - a + len(text)] = np.frombuffer(text, np.uint8)
    group = np.unique(anchor, return_inverse=True)[1].astype(np.uint32)
    for column in range(_ROOM):
        start = column - (_ROOM - 1 - at)
        rows = np.flatnonzero((start >= 0) & (start < n))
        if len(rows) > 1:
            suffix = np.empty((len(rows), 4 + LENGTH), np.uint8)
            suffix[:, :4] = group[rows].view(np.uint8).reshape(-1, 4)
            suffix[:, 4:] = side[rows, column:column + LENGTH]
            order = np.argsort(suffix.view(f"V{4 + LENGTH}").ravel(), kind="stable")
            same = (suffix[order[1:]] == suffix[order[:-1]]).all(axis=1)
            twice = np.concatenate([[False], same]) | np.concatenate([same, [False]])
            found[rows[order[twice]], start[rows[order[twice]]]] = True
    return found


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", 2_000_000):
        found = runs(*text_bytes(part.column("text")))
        yield pa.RecordBatch.from_arrays([part.column("id").take(pa.array(found["text"]))] + [
            pa.array(found[k].astype(np.int32)) for k in ("start", "n", "at")] + [pa.array(found[k]) for k in ("anchor", "whole")],
            names=["id", "start", "n", "at", "anchor", "whole"])


def _send_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            text, edges = row["text"].encode(), row["edges"]
            yield pa.RecordBatch.from_pydict(
                {"id": pa.array([row["id"]] * len(edges), batch.schema.field("id").type)}
                | {k: pa.array([e[k] for e in edges], pa.int32()) for k in ("start", "n", "at")}
                | {"anchor": pa.array([e["anchor"] for e in edges], pa.int64()),
                   "covered": pa.array([text[e["start"]:e["start"] + e["n"] + LENGTH - 1] for e in edges], pa.binary())})


def _send_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            text = row["text"].encode()
            starts = sorted({s for e in row["edges"] for s in range(e["start"], e["start"] + e["n"])})
            for k in range(0, len(starts), 100_000):
                part = starts[k:k + 100_000]
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array([row["id"]] * len(part), batch.schema.field("id").type), "start": pa.array(part, pa.int32()),
                    "digest": pa.array([hashlib.blake2b(text[s:s + LENGTH], digest_size=16).digest() for s in part], pa.binary())})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []

    def compared(table: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor, at, n, start = (table.column(k).to_numpy() for k in ("anchor", "at", "n", "start"))
        begins = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1], [True]]))
        low = 0
        while low < len(anchor):  # whole groups, about BATCH_RUNS runs at a time
            high = int(begins[min(np.searchsorted(begins, low + BATCH_RUNS), len(begins) - 1)])
            part = slice(low, high)
            found = repeated_suffixes(anchor[part], at[part], n[part], table.column("covered")[low:high].to_pylist())
            edge = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
            (run, first), (_, last) = np.nonzero(edge == 1), np.nonzero(edge == -1)
            yield pa.RecordBatch.from_arrays([
                table.column("id").combine_chunks().take(pa.array(run + low)), pa.array((start[run + low] + first).astype(np.int32)),
                pa.array((last - first).astype(np.int32))], names=["id", "start", "n"])
            low = high

    for batch in batches:
        if batch.num_rows:
            tail = int(np.searchsorted(batch.column("anchor").to_numpy(), batch.column("anchor")[-1].as_py()))
            if tail or held and held[0].column("anchor")[0] != batch.column("anchor")[0]:  # the group held back is complete
                yield from compared(pa.Table.from_batches([*held, batch.slice(0, tail)]))
                held = []
            held.append(batch.slice(tail))
    if held:
        yield from compared(pa.Table.from_batches(held))


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        rows = []
        for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
            flat = np.frombuffer(text.encode(), np.uint8)
            change = np.zeros(len(flat) + LENGTH + 1, np.int64)
            for s in spans or ():
                change[min(s["start"], len(flat))] += 1
                change[min(s["start"] + s["n"] + LENGTH - 1, len(flat))] -= 1
            gone = np.cumsum(change)[:len(flat)] > 0
            kept = flat[~gone].tobytes()
            rows.append((len(flat), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest(), kept))
        columns = [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(),) * 3 + (pa.string(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([part.column("id"), *columns], names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` and ``kept``, the bytes left."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ids = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(_find_runs, f"id {ids}, start int, n int, at int, anchor long, whole long")
    shared = written(found.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    repeated = written(found.join(shared, "anchor"), "repeated-runs")
    kinds = repeated.groupBy("anchor", "whole").agg(F.count("*").alias("times"), F.min(F.struct("id", "start")).alias("first"))
    mixed = kinds.groupBy("anchor").agg((F.count("*") > 1).alias("mixed"), (F.count("*") > MANY_RUNS).alias("many"))
    placed = written(repeated.join(kinds, ["anchor", "whole"]).join(mixed, "anchor"), "placed-runs")
    # One run stands for all whose bytes are equal.
    first = placed.where(F.col("mixed") & (F.col("first") == F.struct("id", "start")))
    few, many = (first.where(which).groupBy("id").agg(F.collect_list(F.struct("start", "n", "at", "anchor")).alias("edges"))
                 for which in (~F.col("many"), F.col("many")))
    sent = texts.join(few, "id").mapInArrow(_send_bytes, f"id {ids}, start int, n int, at int, anchor long, covered binary")
    partly = sent.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, f"id {ids}, start int, n int")
    digests = written(texts.join(many, "id").mapInArrow(_send_digests, f"id {ids}, start int, digest binary"), "digests")
    twice = digests.groupBy("digest").count().where("count > 1").select("digest")
    partly = partly.union(digests.join(twice, "digest").select("id", "start", F.lit(1).alias("n")))
    spans = placed.where("times > 1").select("id", "start", "n").union(partly).groupBy("id").agg(
        F.collect_list(F.struct("start", "n")).alias("spans"))
    return texts.join(spans, "id", "left").mapInArrow(
        _remove, f"id {ids}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary").withColumnRenamed("id", id_col)
