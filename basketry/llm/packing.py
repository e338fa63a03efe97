"""Packs documents into training sequences of equal length with next to no padding.

Each task packs its own documents, so nothing is shuffled. Documents longer than
a sequence are cut into full sequences first. The rests are spread over windows
by Karmarkar-Karp multiway differencing: partial partitions are merged largest
spread first, so that the heavy windows of one meet the light windows of the
other, until all windows are nearly equal. If the fullest window exceeds a
sequence, the number of windows rises and the rests are spread anew.

The small gaps that remain are then filled by cutting up the last window or
two; what is left of those is cut at powers of two, lengths that need no
padding.

Documents can be packed by a column such as their language. Then no sequence mixes
its values, and a null is a value of its own.

Defined cases: a null or empty text is the end id alone; rows that repeat an id
are packed as documents of their own; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import slices
from basketry.llm.subwords import word_encoder
from basketry.llm.token_store import with_end

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Spread items over nearly equal windows, at most so many; gives the item numbers of each window."""
    # A partial partition lists its windows as (sum, tie-break, items), ascending; windows without items are left out.
    heap = [(-size, i, [(size, i, [i])]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        if len(a) < len(b):
            a, b = b, a
        both = max(0, len(a) + len(b) - windows)  # the lightest of one meet the heaviest that don't fit an empty window
        merged = sorted([(x + y, t, more + items) for (x, t, items), (y, _, more) in zip(a[:both], reversed(b[:both]))]
                        + b[both:] + a[both:])
        low = merged[0][0] if len(merged) == windows else 0
        heapq.heappush(heap, (low - merged[-1][0], i, merged))
    return [items for _, _, items in heap[0][2]] if heap else []


def pack(lengths: np.ndarray, capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of (document, start, length) pieces; all are full or as long as a power of two."""
    full = [[(d, s, capacity)] for d, n in enumerate(lengths) for s in range(0, int(n) - capacity + 1, capacity)]
    rests = [(d, int(n) // capacity * capacity, int(n) % capacity) for d, n in enumerate(lengths) if n % capacity]
    sizes = [r[2] for r in rests]
    count = max(1, -(-sum(sizes) // capacity))
    while True:
        windows = [[rests[i] for i in w] for w in difference(sizes, count)]
        if max((sum(p[2] for p in w) for w in windows), default=0) <= capacity:
            break
        count += max(1, count // 100)
    spare: list[tuple[int, int, int]] = []
    done = []
    windows.sort(key=lambda w: sum(p[2] for p in w))
    gaps = sum(capacity - sum(p[2] for p in w) for w in windows)
    while windows and gaps:  # the lightest windows fill the gaps of the others
        lightest = windows.pop(0)
        gaps -= capacity
        spare += lightest
        if gaps <= 0:
            break

    def take(room: int) -> list[tuple[int, int, int]]:
        taken = []
        while room and spare:
            d, s, n = spare.pop()
            taken.append((d, s, min(n, room)))
            if n > room:
                spare.append((d, s + room, n - room))
            room -= taken[-1][2]
        return taken

    for w in windows:
        done.append(w + take(capacity - sum(p[2] for p in w)))
    while left := sum(p[2] for p in spare):
        done.append(take(min(capacity, 1 << (left.bit_length() - 1))))
    return full + done


def pack_documents(docs: DataFrame, end_id: int, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text",
                   tokenizer_file: str | None = None, block_bytes: int = 1_000_000, by: str | None = None) -> DataFrame:
    """One row per piece: its document and place there, its sequence and offset there, and a checksum of its ids.

    With ``by``, a sequence holds only documents that are equal in this column, which the pieces keep.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        sequence = TaskContext.get().partitionId() << 40
        for part in slices(batches, "text", block_bytes):
            ids, counts = with_end(*encoder.encode(part.column("text")), end_id)
            ids, first = ids.astype("<u4"), np.cumsum(counts) - counts
            rows = []
            for members in alike(part):
                for content in pack(counts[members], capacity):
                    offset = 0
                    for m, s, n in content:
                        d = members[m]
                        rows.append((d, s, n, zlib.crc32(ids[first[d] + s:first[d] + s + n]), sequence, offset))
                        offset += n
                    sequence += 1
            d, s, n, crc, seq, offset = np.array(rows, np.int64).T
            yield pa.RecordBatch.from_pydict({
                "doc_id": part.column("id").take(pa.array(d)), "start": s, "length": n, "ids_crc32": crc,
                "doc_tokens": counts[d], "sequence_id": seq, "offset": offset,
                **({by: part.column("by").take(pa.array(d))} if by else {})})

    def alike(part: pa.RecordBatch) -> list[np.ndarray]:
        """Row numbers of the documents that may share sequences."""
        if not by:
            return [np.arange(part.num_rows)]
        value = part.column("by").dictionary_encode(null_encoding="encode").indices.to_numpy()
        return [np.flatnonzero(value == k) for k in np.unique(value)]

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       *([F.col(by).alias("by")] if by else []))
    return rows.mapInArrow(pieces, PIECES + (f", `{by}` {rows.schema['by'].dataType.simpleString()}" if by else ""))
