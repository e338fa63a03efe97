"""Exact duplicates: one row stays of all documents whose texts are equal byte for byte.

Rows are grouped by a 128-bit hash of the text together with the text itself,
so the grouping compares bytes and two texts that share a hash stay apart.
Copies are merged before the shuffle: however often a text occurs, each task
sends it once.

Defined cases: a null text counts as an empty one; all empty texts are copies of
each other; rows that repeat an id count as copies like any others; an empty
table gives an empty result; other columns are ignored, or kept as they are by
``drop_copies``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.common import written


def distinct_texts(docs: DataFrame, text: Column, digest=F.md5, *results: Column) -> DataFrame:
    """One row per distinct text: ``_hash``, ``_text`` and the aggregates ``results``."""
    text = F.coalesce(text, F.lit(""))
    return docs.groupBy(digest(text).alias("_hash"), text.alias("_text")).agg(*results)


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                digest=F.md5) -> DataFrame:
    """One row per input row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    ``keep`` says which id of a group stays, ``smallest`` or ``largest``.
    ``digest`` maps a text column to its hash.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    texts = written(
        distinct_texts(rows, F.col("_text"), digest, chosen("_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("_hash", "keep_id", "group_size", F.sha2("_text", 256).alias("text_sha256")),
        "distinct-texts",
    )
    hashed = rows.select("_id", digest(F.col("_text")).alias("_hash"), "_text")
    shared = texts.groupBy("_hash").count().where("count > 1").select("_hash")
    found = ["_id", "keep_id", "group_size", "text_sha256"]
    if shared.isEmpty():
        out = hashed.drop("_text").join(texts, "_hash").select(*found)
    else:  # different texts with one hash: these few rows find their group by the text's own digest
        alone = texts.join(shared, "_hash", "left_anti")
        clashing = hashed.join(shared, "_hash", "left_semi").select("_id", F.sha2("_text", 256).alias("text_sha256"))
        out = hashed.drop("_text").join(alone, "_hash").select(*found).unionByName(
            clashing.join(texts.join(shared, "_hash", "left_semi"), "text_sha256").select(*found))
    return out.select(F.col("_id").alias(id_col), "keep_id", "group_size",
                      (F.col("_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one whole row per distinct text, the one with the smallest or largest id."""
    chosen = {"smallest": F.min_by, "largest": F.max_by}[keep]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    row = F.col("_row")
    return distinct_texts(rows, row[text_col], F.md5, chosen(row, row[id_col]).alias("_row")).select("_row.*")
