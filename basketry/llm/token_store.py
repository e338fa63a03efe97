"""Token ids of a corpus in a compressed binary format with random access.

Documents are written in ascending id order as blocks of whole documents. A
block's ids are compressed by a Re-Pair grammar: the most frequent pairs of
neighbouring ids are replaced by new symbols, again and again, until no pair is
frequent or a round hardly shortens the block. The block stores the pairs (the rules), the shortened sequence, and
the number of ids each symbol expands to, so that any range of ids can be
decoded without expanding the rest.

Blocks are rows of a Parquet table, which any store that Spark reaches can hold:
``shard`` (range partition, ascending), ``before`` (ids of the shard before the
block), ``first_symbol``, ``rules`` (pairs), ``rounds`` (rules added per round), ``symbols``
and ``spans`` (expansion lengths of the symbols), all little-endian 32-bit
integers, and ``doc_ids`` with ``doc_lengths``.

Defined cases: a null text counts as empty and has the end id alone; rows that
repeat an id are written one after the other; an empty table gives an empty
store; other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.llm.common import slices
from basketry.llm.subwords import gather, word_encoder

BLOCK_SCHEMA = ("before long, doc_ids array<long>, doc_lengths array<long>, first_symbol long, "
                "rules binary, rounds binary, symbols binary, spans binary")
# Pairs are replaced while they occur at least this often in a block, for at most so many rounds.
MIN_COUNT = 24
MAX_ROUNDS = 12
# A round that shortens the sequence by less than this share is the last.
MIN_GAIN = 0.01
# Odd numbers that spread pairs over the slots of a hash table, another way each round.
MULTIPLIERS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def compress(ids: np.ndarray, first_symbol: int, min_count: int = MIN_COUNT, max_rounds: int = MAX_ROUNDS) -> dict[str, np.ndarray]:
    """Re-Pair grammar of ``ids``, all below ``first_symbol``, which numbers the first new symbol."""
    seq, rules, rounds, spans = ids.astype(np.int64), [], [], [np.ones(first_symbol, np.int64)]
    top = first_symbol
    for turn in range(max_rounds):
        if len(seq) < 2:
            break
        # Pairs are counted in a hash table; of pairs that share a slot one is counted, the others wait for the next round.
        # Most slots hold too few pairs in all, so only the pairs of the others are told apart.
        pairs = (seq[:-1] << 32) | seq[1:]
        bits = min(20, len(pairs).bit_length() + 1)
        slot = ((pairs.view(np.uint64) * MULTIPLIERS[turn % len(MULTIPLIERS)]) >> np.uint64(64 - bits)).view(np.int64)
        hits = np.flatnonzero((np.bincount(slot, minlength=1 << bits) >= min_count)[slot])
        slot, pairs = slot[hits], pairs[hits]
        table = np.zeros(1 << bits, np.int64)
        table[slot] = pairs
        own = table[slot] == pairs
        hits, slot = hits[own], slot[own]
        frequent = np.bincount(slot, minlength=1 << bits) >= min_count
        often = frequent[slot]
        hits, slot = hits[often], slot[often]
        if not len(hits):
            break
        # Where pairs overlap, every other one from the left is replaced.
        fresh = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
        run = np.repeat(fresh, np.diff(fresh, append=len(hits)))
        first = (np.arange(len(hits)) - run) & 1 == 0
        hits, slot = hits[first], slot[first]
        keep = np.ones(len(seq), bool)
        keep[hits + 1] = False
        seq[hits] = top - 1 + np.cumsum(frequent)[slot]
        seq = seq[keep]
        kinds = table[frequent]
        pair = np.stack([kinds >> 32, kinds & 0xFFFFFFFF], axis=1)
        spans.append(np.concatenate(spans)[pair].sum(axis=1))
        rules.append(pair)
        rounds.append(len(pair))
        top += len(pair)
        if len(hits) < MIN_GAIN * len(seq):
            break
    return {
        "rules": np.concatenate(rules) if rules else np.zeros((0, 2), np.int64),
        "rounds": np.array(rounds, np.int64), "symbols": seq, "spans": np.concatenate(spans)[seq],
    }


def expand(symbols: np.ndarray, rules: np.ndarray, rounds: np.ndarray, first_symbol: int) -> np.ndarray:
    """The ids that ``symbols`` stand for; undoes the rounds from the last to the first."""
    seq = symbols.astype(np.int64)
    for low in (first_symbol + np.cumsum(rounds) - rounds)[::-1]:
        new = seq >= low
        out = np.repeat(seq, 1 + new)
        left = np.flatnonzero(new) + np.arange(int(new.sum()))
        pair = rules[seq[new] - first_symbol]
        out[left], out[left + 1] = pair[:, 0], pair[:, 1]
        seq = out
    return seq


def decode_range(block: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` (exclusive) of a stored block; only the symbols that cover them are expanded."""
    numbers = {k: np.frombuffer(block[k], "<u4").astype(np.int64) for k in ("rules", "rounds", "symbols", "spans")}
    ends = np.cumsum(numbers["spans"])
    first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    ids = expand(numbers["symbols"][first:last], numbers["rules"].reshape(-1, 2), numbers["rounds"], block["first_symbol"])
    skip = start - int(ends[first - 1] if first else 0)
    return ids[skip:skip + stop - start]


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """``end_id`` appended to each text's ids; ids and counts with it."""
    out = np.full(len(ids) + len(counts), end_id, np.uint32)
    out[gather(np.cumsum(counts + 1) - counts - 1, counts)] = ids
    return out, counts + 1


def write_tokens(docs: DataFrame, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer_file: str | None = None, block_bytes: int = 4_000_000) -> None:
    """Write the ids of all documents to ``path``, in ascending order of ``id_col``."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        first_symbol = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        before = 0
        for part in slices(batches, "text", block_bytes):
            ids, counts = with_end(*encoder.encode(part.column("text")), end_id)
            packed = {k: [v.astype("<u4").tobytes()] for k, v in compress(ids, first_symbol).items()}
            yield pa.RecordBatch.from_pydict({
                "before": [before], "doc_ids": [part.column("id").to_numpy()], "doc_lengths": [counts],
                "first_symbol": [first_symbol]} | packed)
            before += len(ids)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(blocks, BLOCK_SCHEMA).select(
        F.spark_partition_id().alias("shard"), "*").write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids_crc32``."""
    stored = spark.read.parquet(path)
    total = F.aggregate("doc_lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    shards = stored.groupBy("shard").agg(F.sum(total).alias("n"))
    # One row per shard, so one small task adds them up, and the sums fit every executor.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                counts = np.array(block["doc_lengths"], np.int64)
                ends = np.cumsum(counts)
                ids = decode_range(block, 0, int(ends[-1])).astype("<u4")
                yield pa.RecordBatch.from_pydict({
                    "doc_id": block["doc_ids"], "start": block["offset"] + ends - counts, "n_tokens": counts,
                    "ids_crc32": np.array([zlib.crc32(ids[e - n:e]) for e, n in zip(ends, counts, strict=True)], np.int64)})

    placed = stored.join(F.broadcast(starts), "shard").withColumn("offset", F.col("shard_start") + F.col("before"))
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
