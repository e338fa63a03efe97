"""Scores texts by a small causal self-attention model on subword ids, trained here in numpy.

The subwords fall into classes: the most frequent ones stand alone, the rest
share classes by frequency. The model gives the next class from the bigram
counts of the whole training corpus, corrected by one head of causal
self-attention over the words before; the subword's share of its class comes
from the corpus counts too. Its probabilities add up to one over all texts, the
end of a text included.

Training is data-parallel: every task cuts its training documents into consecutive
windows, runs gradient steps over all of them from the same start, and Spark
averages the weights. For scoring, a text is cut into overlapping windows: the first half of
a window is context only, so every token is scored once, with a batch of masked
attention for many windows at a time.

Beside it stands a plain baseline: whitespace-separated words with add-one counts.

Defined cases: a null text counts as empty, which is the end alone; rows that
repeat an id are counted each time and get equal rows; without training texts all counts
are zero and every token is equally likely within its class; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import slices, text_bytes, written
from basketry.llm.subwords import gather, word_encoder
from basketry.llm.token_store import with_end

CLASSES, ALONE, WIDTH, WINDOW = 256, 192, 32, 64
# The word before is known by itself if it is among the most frequent, else by its group of rare ones.
CONTEXTS = 2048
# The most frequent pairs of neighbouring subwords, whose counts every task holds; the counts of all others are joined.
COMMON_PAIRS = 1_000_000
# The most frequent words, whose counts every task holds; the counts of all others are joined.
COMMON_WORDS = 200_000
END_WORD = ""


# --- the model ----------------------------------------------------------------------

def grouped(counts: np.ndarray, groups: int, alone: int) -> np.ndarray:
    """Group of every subword id: the most frequent ones alone, the rest together by frequency."""
    order = np.argsort(-counts, kind="stable")
    group = np.empty(len(counts), np.int64)
    alone = min(alone, len(counts))
    group[order[:alone]] = np.arange(alone)
    mass = np.cumsum(np.sqrt(counts[order[alone:]] + 1.0))
    share = mass / mass[-1] if len(mass) else mass
    group[order[alone:]] = alone + np.minimum(share * (groups - alone), groups - alone - 1).astype(np.int64)
    return group


class Vocabulary:
    """Class and context group of every subword id, and what the counts say of neighbours; the last id ends a text."""

    def __init__(self, counts: np.ndarray):
        self.size = len(counts)
        self.group, self.context = grouped(counts, CLASSES, ALONE), grouped(counts, CONTEXTS, CONTEXTS - 64)
        self.share = (counts + 1.0) / np.bincount(self.group, counts + 1.0, CLASSES)[self.group]

    def cells(self, code: np.ndarray) -> np.ndarray:
        """Context group and class of pairs, as one number."""
        before, after = np.divmod(code, self.size)
        return before * CLASSES + self.group[after]

    def learn_pairs(self, code: np.ndarray, n: np.ndarray) -> None:
        """From the counts ``n`` of all pairs, coded as context group times ``size`` plus subword id, ascending."""
        self.learn_classes(self.cells(code), n)
        self.keep_pairs(code, n)

    def learn_classes(self, cell: np.ndarray, n: np.ndarray) -> None:
        """From the counts ``n`` of all pairs by their ``cells``."""
        seen = np.bincount(cell, n, CONTEXTS * CLASSES).reshape(CONTEXTS, CLASSES)
        single = (seen.sum(axis=0) + 1) / (seen.sum() + CLASSES)
        self.bigrams = np.log((seen + 5 * single) / (seen.sum(axis=1, keepdims=True) + 5)).astype(np.float32)
        self.seen = seen

    def keep_pairs(self, code: np.ndarray, n: np.ndarray) -> None:
        """Hold the counts of these pairs, ascending; those whose subword has a class of its own need none."""
        rare = self.group[code % self.size] >= ALONE
        self.pairs, self.pair_counts = np.append(code[rare], 1 << 62), np.append(n[rare], 0.0)

    def log_share(self, before: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Logarithm of a subword's share of its class after the context group ``before``."""
        out = np.zeros(len(ids))
        rare = np.flatnonzero(self.group[ids] >= ALONE)
        ids, before = ids[rare].astype(np.int64), before[rare]
        code = before * self.size + ids
        at = np.searchsorted(self.pairs, code)
        n = np.where(self.pairs[at] == code, self.pair_counts[at], 0)
        out[rare] = np.log((n + 5 * self.share[ids]) / (self.seen[before, self.group[ids]] + 5))
        return out

    def gain(self, code: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What a pair's count adds to the logarithm to base 10 of its probability, against a pair never seen."""
        return np.log10(n / (5 * self.share[code % self.size]) + 1)

    def others(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs in the texts that ``log_share`` takes for unseen, and how many each text has."""
        before, begin = np.roll(self.context[ids], 1), np.cumsum(counts) - counts
        before[begin] = self.context[self.size - 1]
        code = before * self.size + ids
        at = np.flatnonzero((self.group[ids] >= ALONE) & (self.pairs[np.searchsorted(self.pairs, code)] != code))
        return code[at], np.diff(np.searchsorted(at, np.append(begin, len(ids))))


def start_weights(seed: int = 11) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    tables = {k: rng.normal(0, 0.3, (CLASSES, WIDTH)) for k in ("query", "key", "value")}
    return {k: v.astype(np.float32) for k, v in (tables | {"out": np.zeros((WIDTH, CLASSES)), "near": -0.05 * np.arange(WINDOW)}).items()}


def softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(axis=-1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=-1, keepdims=True)
    return x


def attend(weights: dict[str, np.ndarray], x: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
    """Attention of the positions from ``first`` on over themselves and all before, in each row of ``x``."""
    distance = np.arange(first, x.shape[1])[:, None] - np.arange(x.shape[1])
    bias = np.where(distance >= 0, weights["near"][np.maximum(distance, 0)], np.float32(-1e9))
    scores = weights["query"][x[:, first:]] @ weights["key"][x].transpose(0, 2, 1)
    scores *= np.float32(WIDTH ** -0.5)
    scores += bias
    share = softmax(scores)
    return share, share @ weights["value"][x]


def attended(weights: dict[str, np.ndarray], x: np.ndarray, first: int) -> np.ndarray:
    """What ``attend`` sees, without the shares: a column of ones beside the values adds up the weights."""
    distance = np.arange(first, x.shape[1])[:, None] - np.arange(x.shape[1])
    scores = (weights["query"] * np.float32(WIDTH ** -0.5))[x[:, first:]] @ weights["key"][x].transpose(0, 2, 1)
    scores += np.where(distance >= 0, weights["near"][np.maximum(distance, 0)], np.float32(-1e9))
    np.exp(np.minimum(scores, 80, out=scores), out=scores)
    seen = scores @ np.hstack([weights["value"], np.ones((CLASSES, 1), np.float32)])[x]
    return seen[..., :-1] / seen[..., -1:]


def gradients(weights: dict[str, np.ndarray], prior: np.ndarray, x: np.ndarray, y: np.ndarray,
              real: np.ndarray | None = None) -> tuple[float, dict[str, np.ndarray]]:
    """Mean loss in nats of the next classes ``y`` after ``x``, given their ``prior`` logits, and its gradients; over the ``real`` places, if given."""
    share, seen = attend(weights, x, 0)
    p = softmax(prior + seen @ weights["out"])
    n = x.size
    real = np.ones(x.shape, bool) if real is None else real
    picked = np.take_along_axis(p, y[..., None], 2)
    loss = -np.log(np.maximum(picked[real], 1e-30)).mean()
    np.put_along_axis(p, y[..., None], picked - 1, 2)
    p *= (real / p.dtype.type(real.sum())).astype(p.dtype)[..., None]
    d_seen = p @ weights["out"].T
    d_share = d_seen @ weights["value"][x].transpose(0, 2, 1)
    d_scores = share * (d_share - (d_share * share).sum(axis=2, keepdims=True))
    distance = np.maximum(np.arange(x.shape[1])[:, None] - np.arange(x.shape[1]), 0)
    scaled = d_scores * np.float32(WIDTH ** -0.5)
    to = {"query": scaled @ weights["key"][x], "key": scaled.transpose(0, 2, 1) @ weights["query"][x], "value": share.transpose(0, 2, 1) @ d_seen}
    one_hot = np.zeros((CLASSES, n), np.float32)
    one_hot[x.ravel(), np.arange(n)] = 1
    found = {k: one_hot @ v.reshape(n, WIDTH) for k, v in to.items()}
    found["out"] = seen.reshape(n, WIDTH).T @ p.reshape(n, CLASSES)
    found["near"] = np.bincount(distance.ravel(), d_scores.sum(axis=0).ravel(), WINDOW).astype(np.float32)
    return float(loss), found


def training_windows(ids: np.ndarray, counts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``WINDOW`` + 1 ids, in which every token of every text follows the one before it once; and which places are real, not filled up."""
    pieces = -(-counts // WINDOW)
    stop, floor = np.repeat(np.cumsum(counts), pieces)[:, None], np.repeat(np.cumsum(counts) - counts, pieces)[:, None]
    at = floor + WINDOW * gather(np.zeros(len(counts), np.int64), pieces)[:, None] + np.arange(-1, WINDOW)
    return np.where((at >= floor) & (at < stop), ids[np.clip(at, 0, len(ids) - 1)], end), at[:, 1:] < stop


def train(weights: dict[str, np.ndarray], vocabulary: Vocabulary, windows: Iterator[tuple[np.ndarray, np.ndarray]],
          rate: float = 0.05) -> dict[str, np.ndarray]:
    """Gradient steps with per-weight rates, one for each batch of ``training_windows``."""
    weights = {k: v.copy() for k, v in weights.items()}
    past = {k: np.full_like(v, 1e-8) for k, v in weights.items()}
    for batch, real in windows:
        classes = vocabulary.group[batch]
        _, found = gradients(weights, vocabulary.bigrams[vocabulary.context[batch[:, :-1]]], classes[:, :-1], classes[:, 1:], real)
        for k, g in found.items():
            past[k] += g * g
            weights[k] -= np.float32(rate) * g / np.sqrt(past[k])
    return weights


def log_probabilities(weights: dict[str, np.ndarray], vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray, batch: int = 64) -> np.ndarray:
    """Natural logarithm of each subword's probability after those before it in its text; texts lie one after the other."""
    half = WINDOW // 2
    out, end = np.empty(len(ids), np.float32), vocabulary.size - 1
    classes, contexts = vocabulary.group[ids], vocabulary.context[ids]
    ends = np.cumsum(counts)
    pieces = -(-counts // half)
    begin = np.repeat(ends - counts, pieces) + half * gather(np.zeros(len(counts), np.int64), pieces)  # first token scored
    floor, stop = np.repeat(ends - counts, pieces), np.repeat(ends, pieces)
    before = np.roll(contexts, 1)
    before[ends - counts] = vocabulary.context[end]
    for k in range(0, len(begin), batch):
        # Token t is given by the inputs t - 1, t - 2, ...; before a text there is the end of another.
        at = begin[k:k + batch, None] + np.arange(-half - 1, half - 1)
        inside = (at >= floor[k:k + batch, None]) & (at < stop[k:k + batch, None])
        x = np.where(inside, classes[np.clip(at, 0, len(ids) - 1)], vocabulary.group[end])
        seen = attended(weights, x, half)
        target = at[:, half:] + 1
        good = target < stop[k:k + batch, None]
        target = target[good]
        z = seen[good] @ weights["out"]
        z += vocabulary.bigrams[before[target]]
        picked = z[np.arange(len(z)), classes[target]]
        np.exp(z, out=z)
        out[target] = picked - np.log(z @ np.ones(CLASSES, np.float32))
    return out + vocabulary.log_share(before, ids)


# --- learning from the corpus -------------------------------------------------------

def _ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    flat, offsets = text_bytes(column)
    return np.frombuffer(flat.tobytes(), "<u2"), np.diff(offsets) // 2


def encoded(docs: DataFrame, held_out: Column, id_col: str, text_col: str, tokenizer_file: str | None) -> DataFrame:
    """Subword ids of every text as 16-bit numbers, the end included."""
    rows = docs.select(F.col(id_col).alias("id"), held_out.alias("held_out"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for part in slices(batches):
            ids, counts = with_end(*encoder.encode(part.column("text")), encoder.tokenizer.get_vocab_size())
            offsets = np.concatenate([[0], 2 * np.cumsum(counts)]).astype(np.int32)
            column = pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u2"))])
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("held_out"), column], names=["id", "held_out", "ids"])

    return written(rows.mapInArrow(encode, f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, ids binary"), "subwords")


def _counted(training: DataFrame, code) -> DataFrame:
    """How often each number occurs among those that ``code`` makes of the ids, over all texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "ids", 8_000_000):
            found, n = np.unique(code(_ids(part.column("ids"))[0]), return_counts=True)
            yield pa.RecordBatch.from_pydict({"code": found.astype(np.int64), "n": n})

    return training.select("ids").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


@dataclass
class AttentionModel:
    vocabulary: Vocabulary
    weights: dict[str, np.ndarray]

    def score(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Logarithm to base 10 of the probability of every text."""
        if not len(counts):
            return np.zeros(0)
        each = log_probabilities(self.weights, self.vocabulary, ids, counts)
        return np.add.reduceat(each.astype(np.float64), np.cumsum(counts) - counts) / np.log(10)


def learn(texts: DataFrame, size: int, batch: int = 32) -> tuple[AttentionModel, DataFrame | None]:
    """Counts and weights from all encoded texts that aren't held out; ``size`` is the number of subword ids.

    With it ``code`` and ``gain`` of the pairs, if there are more than the model holds.
    """
    training = texts.where("not held_out")
    found, counts = _counted(training, lambda ids: ids).toArrow(), np.zeros(size)
    counts[found.column("code").to_numpy()] = found.column("n").to_numpy()
    vocabulary = Vocabulary(counts)
    # Texts are counted one after the other, so that a text follows the end of another.
    pairs = written(_counted(training, lambda ids: np.roll(vocabulary.context[ids], 1) * size + ids), "subword-pairs")

    def by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            yield pa.RecordBatch.from_pydict({"cell": vocabulary.cells(part.column("code").to_numpy()), "n": part.column("n")})

    def with_gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            code, n = part.column("code").to_numpy(), part.column("n").to_numpy()
            rare = vocabulary.group[code % size] >= ALONE
            yield pa.RecordBatch.from_pydict({"code": code[rare], "n": n[rare], "gain": vocabulary.gain(code[rare], n[rare])})

    cells = pairs.mapInArrow(by_cell, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    rare = pairs.mapInArrow(with_gain, "code long, n long, gain double")
    common = rare.select("code", "n").orderBy(F.desc("n"), "code").limit(COMMON_PAIRS).toArrow().sort_by("code")
    others = written(rare.select("code", "gain"), "pair-gains") if common.num_rows == COMMON_PAIRS else None
    vocabulary.learn_classes(cells.column("cell").to_numpy(), cells.column("n").to_numpy())
    vocabulary.keep_pairs(common.column("code").to_numpy(), common.column("n").to_numpy())
    start = start_weights()

    def windows(batches: Iterator[pa.RecordBatch], done: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rng, held, real = np.random.default_rng(5), np.zeros((0, WINDOW + 1), np.int64), np.zeros((0, WINDOW), bool)
        for part in slices(batches, "ids", 1_000_000):
            more, places = training_windows(*_ids(part.column("ids")), size - 1)
            order = rng.permutation(len(more))  # a step sees windows of many texts
            held, real = np.concatenate([held, more[order]]), np.concatenate([real, places[order]])
            whole = len(held) - len(held) % batch
            for k in range(0, whole, batch):
                done[0] += 1
                yield held[k:k + batch], real[k:k + batch]
            held, real = held[whole:], real[whole:]
        if len(held):
            done[0] += 1
            yield held, real

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = [0]
        flat = np.concatenate([w.ravel() for w in train(start, vocabulary, windows(batches, done)).values()])
        if done[0]:
            yield pa.RecordBatch.from_pydict({"at": np.arange(len(flat)), "w": flat.astype(np.float64) * done[0], "n": np.full(len(flat), done[0])})

    mean = training.select("ids").mapInArrow(fit, "at long, w double, n long").groupBy("at").agg(
        (F.sum("w") / F.sum("n")).alias("w")).orderBy("at").toArrow().column("w").to_numpy().astype(np.float32)
    if len(mean):
        cuts = np.cumsum([w.size for w in start.values()])[:-1]
        start = {k: m.reshape(w.shape) for (k, w), m in zip(start.items(), np.split(mean, cuts))}
    return AttentionModel(vocabulary, start), others


# --- the baseline -------------------------------------------------------------------

def words(column: pa.Array) -> pa.ListArray:
    """Lower-case words between ASCII white space, A-Z alone being lowered; with empty strings between white space."""
    flat, offsets = text_bytes(column)
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[9:14] = 32
    plain = pa.Array.from_buffers(pa.string(), len(column), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(table[flat])])
    return pc.split_pattern(plain, " ")


def word_counts(docs: DataFrame, text_col: str) -> DataFrame:
    """``word`` and its count ``c``; the end of a text is the empty word."""
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 8_000_000):
            found = words(part.column("text")).flatten().value_counts()
            word, n = found.field("values"), found.field("counts")
            real = pc.not_equal(word, END_WORD)
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([word.filter(real), pa.array([END_WORD])]),
                                              pa.concat_arrays([n.filter(real), pa.array([part.num_rows], pa.int64())])], names=["word", "c"])

    return rows.mapInArrow(count, "word string, c long").groupBy("word").agg(F.sum("c").alias("c"))


def baseline(docs: DataFrame, held_out: Column, id_col: str, text_col: str) -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score`` of every distinct row."""
    counts = written(word_counts(docs.where(~held_out), text_col), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("c"), "word").limit(COMMON_WORDS).toArrow().combine_chunks()
    common = top.column("word").combine_chunks() if top.num_rows else pa.array([], pa.string())
    logs = np.concatenate([np.log10(top.column("c").to_numpy() + 1.0), [0.0]])
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            split = words(part.column("text"))
            flat = split.flatten().dictionary_encode()
            kind = pc.index_in(flat.dictionary, common).fill_null(-1).to_numpy(zero_copy_only=False)[flat.indices.to_numpy()]
            real = pc.not_equal(flat.dictionary, END_WORD).to_numpy(zero_copy_only=False)[flat.indices.to_numpy()]
            owner = np.repeat(np.arange(part.num_rows), np.diff(split.offsets.to_numpy()))
            n = part.num_rows
            rare = np.flatnonzero(real & (kind < 0))
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner[rare], minlength=n))]).astype(np.int32)
            others = pa.ListArray.from_arrays(pa.array(offsets), flat.dictionary.take(flat.indices.take(pa.array(rare))))
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(np.bincount(owner[real], minlength=n) + 1),
                pa.array(np.bincount(owner[real & (kind >= 0)], minlength=n)),
                pa.array(np.bincount(owner[real], logs[kind[real]], n)), others], names=["id", "n_tokens", "known", "logs", "rare"])

    ids = rows.schema["id"].dataType.simpleString()
    found = written(rows.mapInArrow(look_up, f"id {ids}, n_tokens long, known long, logs double, rare array<string>")
                    .withColumn("row", F.monotonically_increasing_id()), "common-words")
    rare = found.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("c") + 1)).alias("more_logs"))
    end = counts.where(F.col("word") == END_WORD).select("c").first()
    end = end.c if end else 0
    return found.drop("rare").join(rare, "row", "left").select(
        "id", "n_tokens", (F.col("known") + F.coalesce("more", F.lit(0)) + int(end > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) + log10(end + 1) - F.col("n_tokens") * log10(total + kinds + 1)).alias("base_score")).distinct()


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """Model and baseline scores of every text, learned from the rows that aren't held out."""
    texts = encoded(docs, held_out, id_col, text_col, tokenizer_file)
    model, others = learn(texts, word_encoder(tokenizer_file).tokenizer.get_vocab_size() + 1)

    complete = others is None

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "ids", 1_000_000):
            ids, counts = _ids(part.column("ids"))
            columns = {"id": part.column("id"), "held_out": part.column("held_out"), "score": pa.array(model.score(ids, counts))}
            if not complete:
                codes, n = model.vocabulary.others(ids, counts)
                columns["codes"] = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(n)).astype(np.int32)), pa.array(codes))
            yield pa.RecordBatch.from_pydict(columns)

    schema = f"id {texts.schema['id'].dataType.simpleString()}, held_out boolean, score double"
    if complete:
        scores = texts.mapInArrow(score, schema)
    else:
        found = written(texts.mapInArrow(score, f"{schema}, codes array<long>").withColumn("row", F.monotonically_increasing_id()), "common-pairs")
        more = found.select("row", F.explode("codes").alias("code")).join(others, "code").groupBy("row").agg(F.sum("gain").alias("more"))
        scores = found.join(more, "row", "left").select("id", "held_out", (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score"))
    plain = baseline(docs, held_out, id_col, text_col)
    return scores.join(plain, "id").select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
