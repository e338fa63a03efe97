"""How the sources of a language differ in the words they use.

Texts are cut into terms, and each term travels as a 64-bit digest: counting,
the choice of kept terms and all sums work on digests. The terms themselves stay
in the stored counts. Only the smallest and the largest string of each digest are
compared, once; where they differ, different terms share the digest, and
those terms are told apart by their strings from then on. At the end, the strings
of the few terms that are reported are joined back.

A term is kept in a language if enough of its documents use it. Every group (a
source within a language) and every language as a whole gives each kept term the
share p = 1 + floor(10^9 (count + 1) / (total + number of kept terms)). A term
sets two shares p and q apart by floor((p - q)^2 / q).

Defined cases: null texts, languages and sources count as empty; a group without
kept terms still meets the others; equal values rank by name in UTF-8 order; an
empty table gives an empty result; rows that repeat an id count as documents of
their own; other columns are ignored.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.sizing import bounded_broadcast
from basketry.llm.common import slices, text_bytes, written

SHARE = 1_000_000_000
# Letters of terms: ASCII letters, in lower case, and every byte of a character beyond ASCII.
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Text counted at once. A slice gives each of its terms once a group, so larger slices store fewer rows.
COUNTED_BYTES = 8_000_000


def _counter(groups: dict[tuple[str, str], int]):
    """Counts the terms of documents; ``groups`` numbers the pairs of language and source."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Occurrences (``n``) and documents (``docs``) of every term of each group, slice by slice."""
        for part in slices(batches, limit=COUNTED_BYTES):
            flat, offsets = text_bytes(part.column("text"))
            letter, edge = LETTER[flat], np.zeros(len(flat) + 1, bool)
            edge[offsets] = True
            starts, ends = letter.copy(), letter.copy()
            starts[1:] &= ~letter[:-1] | edge[1:-1]
            ends[:-1] &= ~letter[1:] | edge[1:-1]
            starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
            if not len(starts):
                continue
            bounds = np.concatenate([[0], np.cumsum(ends - starts)])
            terms = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(LOWER[flat[letter]])).dictionary_encode()
            width = len(terms.dictionary)
            doc = np.searchsorted(offsets, starts, side="right") - 1
            each, n = np.unique(doc * width + terms.indices.to_numpy(), return_counts=True)
            group = np.fromiter(map(groups.__getitem__, zip(part.column("lang").to_pylist(), part.column("source").to_pylist())),
                                np.int64, part.num_rows)
            found, where = np.unique(group[each // width] * width + each % width, return_inverse=True)
            yield pa.RecordBatch.from_pydict({
                "group": found // width, "term": terms.dictionary.take(pa.array(found % width)).cast(pa.string()),
                "n": np.bincount(where, n).astype(np.int64), "docs": np.bincount(where)})

    return count_terms


def share(count: Column, total: Column, kept: Column) -> Column:
    """A term's share p of a group, in billionths."""
    scaled = (count + 1).cast("decimal(20,0)") * F.lit(SHARE)
    return whole(scaled, (total + kept).cast("decimal(20,0)")) + 1


def whole(value: Column, by: Column) -> Column:
    """Integer quotient."""
    return F.call_function("div", value, by)


def shares(counts: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The same for arrays; ``size`` is total + kept. Divides three digits at a time, so that nothing overflows."""
    out, rest = np.zeros_like(counts), counts + 1
    for _ in range(3):
        more, rest = np.divmod(rest * 1000, size)
        out = out * 1000 + more
    return out + 1


def told_apart(counts: DataFrame) -> DataFrame:
    """``counts`` with ``twin``, which numbers the terms that share a digest; 0 for all others."""
    ends = counts.groupBy("digest").agg(F.min("term").alias("low"), F.max("term").alias("high"))
    clashing = written(ends.where("low <> high").select("digest"), "clashing-digests")
    if clashing.isEmpty():
        return counts.withColumn("twin", F.lit(0))
    shared = counts.select("digest", "term").join(clashing, "digest", "left_semi").distinct()
    twins = shared.withColumn("twin", F.row_number().over(Window.partitionBy("digest").orderBy("term")))
    return counts.join(twins, ["digest", "term"], "left").na.fill(0, "twin")


def _distances(languages: dict[int, tuple[int, np.ndarray]]):
    """Sums, over the terms of a task, of what sets each two groups of a language apart.

    ``languages`` has, for each, the number of its first group and the sizes of all
    its groups for ``shares``. A task holds one sum for each pair of groups, as
    many as there are rows in the result.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apart = {}
        for batch in batches:
            language = batch.column("language").to_numpy()
            for k in np.unique(language).tolist():
                first, size = languages[k]
                total = apart.setdefault(k, np.zeros((len(size), len(size)), np.int64))
                rows, step = np.flatnonzero(language == k), max(1, 1_000_000 // len(size))
                for at in range(0, len(rows), step):
                    uses = batch.column("uses").take(pa.array(rows[at:at + step]))
                    group, n = uses.flatten().flatten()
                    counts = np.zeros((len(uses), len(size)), np.int64)
                    counts[np.repeat(np.arange(len(uses)), uses.value_lengths().to_numpy()), group.to_numpy() - first] = n.to_numpy()
                    p = shares(counts, size)
                    for i in range(len(size)):
                        total[i] += ((p[:, i:i + 1] - p) ** 2 // p).sum(axis=0)
        for k, total in apart.items():
            groups = np.arange(len(total)) + languages[k][0]
            for i, value in enumerate(total):
                yield pa.RecordBatch.from_pydict({"group": np.full(len(total), groups[i]), "other": groups, "value": value})

    return sums


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """The distance of every group from each other one of its language."""
    languages: dict[int, list] = defaultdict(list)
    for row in groups.select("language", "group", (F.col("total") + F.col("kept")).alias("size")).orderBy("group").collect():
        languages[row.language].append(row)
    sizes = {k: (rows[0].group, np.array([r.size for r in rows], np.int64)) for k, rows in languages.items()}
    sums = kept.select("language", "uses").mapInArrow(_distances(sizes), "group long, other long, value long")
    others = groups.select("language", F.col("group").alias("other"), F.col("source").alias("item"))
    every = groups.select("language", "lang", "source", "group").join(others, "language").where("group <> other")
    return every.join(sums.groupBy("group", "other").agg(F.sum("value").alias("value")), ["group", "other"], "left").na.fill(0, "value")


def _terms(kept: DataFrame, groups: DataFrame, counts: DataFrame, top: int) -> DataFrame:
    """The terms that set a group apart from its language most, among those it uses more."""
    uses = kept.select("digest", "twin", "n", F.inline("uses").alias("group", "uses"))
    p, q = F.col("p"), F.col("q")
    more = uses.join(bounded_broadcast(groups), "group").select(
        "lang", "source", "group", "digest", "twin", share(F.col("uses"), F.col("total"), F.col("kept")).alias("p"),
        share(F.col("n"), F.col("lang_total"), F.col("kept")).alias("q")).where(p > q)
    best = Window.partitionBy("group").orderBy(F.desc("value"))
    # All terms that tie for the last rank stay until their names decide.
    chosen = written(more.withColumn("value", whole((p - q) * (p - q), q)).withColumn("place", F.rank().over(best))
                     .where(F.col("place") <= top), "chosen-terms")
    wanted = bounded_broadcast(chosen.select("digest", "twin").distinct())
    names = counts.select("digest", "twin", "term").join(wanted, ["digest", "twin"]).distinct()
    return chosen.join(names.withColumnRenamed("term", "item"), ["digest", "twin"])


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200, digest=F.xxhash64) -> DataFrame:
    """``lang, source, part, item, value, rank``: how far each source lies from others, and its typical terms.

    Part ``pair`` ranks the other sources of the language by their distance, part
    ``term`` the ``top`` terms that the source uses more than its language does.
    ``docs`` has ``text``, ``lang`` and ``source``; ``digest`` maps a term to a long.
    """
    spark = docs.sparkSession
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    # The result has a row for every two groups of a language, so the list of groups is small beside it.
    names = [tuple(row) for row in docs.select("lang", "source").distinct().orderBy("lang", "source").collect()]
    numbers = {name: k for k, name in enumerate(names)}
    languages = {lang: k for k, lang in enumerate(dict.fromkeys(lang for lang, _ in names))}
    groups = spark.createDataFrame([(languages[lang], k, lang, source) for k, (lang, source) in enumerate(names)],
                                   "language int, group long, lang string, source string")

    counted = docs.mapInArrow(_counter(numbers), "group long, term string, n long, docs long").withColumn("digest", digest("term"))
    counts = told_apart(written(counted, "term-counts"))

    # One shuffle by digest serves the sums of groups and of languages; all its columns are numbers.
    language = F.element_at(F.lit([languages[lang] for lang, _ in names] or [0]), F.col("group").cast("int") + 1)
    dealt = counts.select("digest", "twin", "group", "n", "docs").repartition("digest").withColumn("language", language)
    key = ["language", "digest", "twin"]
    uses = dealt.groupBy(*key, "group").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    kept = written(uses.groupBy(*key).agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("group", "n")).alias("uses"))
                   .where(F.col("docs") >= min_docs), "kept-terms")

    wholes = kept.groupBy("language").agg(F.sum("n").alias("lang_total"), F.count("*").alias("kept"))
    totals = kept.select(F.inline("uses").alias("group", "uses")).groupBy("group").agg(F.sum("uses").alias("total"))
    sizes = written(groups.join(totals, "group", "left").join(wholes, "language", "left").na.fill(0), "group-sizes")
    return _ranked(_pairs(kept, sizes), "pair").unionByName(_ranked(_terms(kept, sizes, counts, top), "term").where(F.col("rank") <= top))
