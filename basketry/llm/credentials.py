"""Secret scan with credential linking, in DataFrame expressions only.

Strong kinds are reported wherever they stand: ``assign`` (a password, secret,
token or key with its value), ``access`` (a cloud access id) and ``hex`` (a long
hexadecimal run). Weak kinds look like parts of a credential but are mostly
harmless alone: ``login`` (a user or client name), ``key40`` (a 40-character
mixed key) and ``endpoint`` (a service address). A weak part is reported only
if a complementary part stands close to it in the same scope: an identifier or
endpoint needs a secret, a secret needs an identifier or endpoint. A scope is a
run of text without a blank line.

Positions come from the lengths of the pieces between the matches. The parts of
a document are swept in order of position, and each looks up the nearest
complementary interval before and behind it: the join is linear, no pairs are built.

Defined cases: a null text counts as empty; a text without findings gives a row
with zero counts and empty ``spans``; rows that repeat both id and text count
once; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 8

# (kind, pattern, role in a credential, reported alone), in the order in which spans of one start are listed.
KINDS = [
    ("assign", ASSIGNED, "secret", True),
    ("access", r"AKIA[A-Z0-9]{12,}", "name", True),
    ("hex", r"[0-9a-f]{32,}", "secret", True),
    ("login", r"""(?i)\b(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""",
     "name", False),
    ("key40", r"(?<![A-Za-z0-9+/=])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
     "secret", False),
    ("endpoint", r"""\b(?:https?|s3|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb(?:\+srv)?|redis|amqps?)://[^\s"'<>]{3,}""",
     "place", False),
]
BLANK_LINE = r"\n[\x20\t\r]*\n"
BREAK = len(KINDS)


def _matches(text: Column, kind: int, pattern: str, role: str, strong: bool) -> Column:
    """One struct per match: its kind, number, the characters since the last match, and its length."""
    hits = F.col(f"_hits{kind}")
    between = F.when(F.size(hits) > 0, F.split(text, pattern, -1))
    usable = (lambda hit: F.length(F.regexp_extract(hit, pattern, 2)) >= MIN_ASSIGNED) if pattern == ASSIGNED else (
        lambda hit: F.lit(True))
    return F.transform(hits, lambda hit, i: F.struct(
        F.lit(kind).alias("kind"), F.lit(role).alias("role"), F.lit(strong).alias("strong"), i.alias("i"), F.length(F.get(between, i)).alias("gap"),
        F.length(hit).alias("length"), usable(hit).alias("usable")))


def credential_parts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every candidate with its kind and place, and one row without a kind for every text."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_key"), text.alias("_text"))
    patterns = [p for _, p, _, _ in KINDS]
    rows = rows.select("*", *[F.regexp_extract_all("_text", F.lit(p), F.lit(0)).alias(f"_hits{k}")
                              for k, p in enumerate(patterns)])
    weak = [F.size(f"_hits{k}") > 0 for k, x in enumerate(KINDS) if not x[3]]
    breaks = F.when(weak[0] | weak[1] | weak[2], F.regexp_extract_all("_text", F.lit(BLANK_LINE), F.lit(0)))
    rows = rows.withColumn(f"_hits{BREAK}", F.coalesce(breaks, F.array().cast("array<string>")))
    own = F.expr("""named_struct('kind', int(null), 'role', string(null), 'strong', false, 'i', 0, 'gap', 0, 'length', 0,
                                 'usable', true)""")
    found = F.concat(F.array(own), *[_matches(F.col("_text"), k, p, role, strong) for k, (_, p, role, strong) in enumerate(KINDS)],
                     _matches(F.col("_text"), BREAK, BLANK_LINE, "break", False))
    parts = (rows.select("_id", "_key", F.explode(found).alias("m")).select("_id", "_key", "m.*")
             .repartition("_id", "_key").dropDuplicates(["_id", "_key", "kind", "i"]))
    so_far = Window.partitionBy("_id", "_key", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    return parts.select(
        "_id", "_key", "kind", "role", "strong", (end - F.col("length")).alias("start"), end.alias("end"), "usable"
    ).where("usable or kind is null").drop("usable")


def linked_parts(parts: DataFrame, max_gap: int = 200) -> DataFrame:
    """The parts to report: strong ones, and weak ones with a complementary part within ``max_gap`` characters."""
    document = Window.partitionBy("_id", "_key").orderBy("start", "end", "kind")
    rows = parts.withColumn("scope", F.count(F.when(F.col("role") == "break", 1)).over(document))
    scope = Window.partitionBy("_id", "_key", "scope")
    before = scope.orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    after = scope.orderBy(F.desc("start"), F.desc("end"), F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    secret, other, strong = F.col("role") == "secret", F.col("role").isin("name", "place"), F.col("strong")
    far = 1 << 40
    for name, which in (("secret", secret), ("other", other), ("strong", strong)):
        rows = rows.withColumn(f"{name}_end", F.max(F.when(which, F.col("end"))).over(before))
    for name, which in (("secret", secret), ("other", other), ("strong", strong)):
        rows = rows.withColumn(f"{name}_start", F.min(F.when(which, F.col("start"))).over(after))
    rows = rows.na.fill(-far, ["secret_end", "other_end", "strong_end"]).na.fill(far, ["secret_start", "other_start", "strong_start"])
    return rows.where(f"""
        role is null or strong
        or strong_end <= start and strong_start >= end and (
            role = 'secret' and (start - other_end <= {max_gap} or other_start - end <= {max_gap})
            or role in ('name', 'place') and (start - secret_end <= {max_gap} or secret_start - end <= {max_gap}))
    """).select("_id", "_key", "kind", "start", "end")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_gap: int = 200) -> DataFrame:
    """One row per document: counts of the strong kinds, a digest of their spans, and all spans.

    Spans read ``kind:start:end`` in characters, end exclusive, ordered by start and
    then by kind, joined by commas; ``base_sha256`` covers those of the strong kinds.
    """
    name = F.element_at(F.array(*[F.lit(k) for k, _, _, _ in KINDS]), F.col("kind") + 1)
    span = F.when(F.col("kind").isNotNull(), F.struct(
        "start", "kind", F.concat_ws(":", name, F.col("start"), F.col("end")).alias("span")))
    strong = sum(1 for x in KINDS if x[3])
    found = linked_parts(credential_parts(docs, id_col, text_col), max_gap).groupBy("_id", "_key").agg(
        F.sort_array(F.collect_list(span)).alias("all"))
    number = lambda test: F.size(F.filter("all", test)).cast("long")
    of_kind = lambda k: lambda x: x["kind"] == k
    count = [number(of_kind(k)).alias(f"n_{KINDS[k][0]}") for k in range(strong)]
    base = F.filter("all", lambda x: x["kind"] < strong)
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: x["span"]), ",")
    return found.select(F.col("_id").alias(id_col), *count, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("all")).alias("spans"),
                        number(lambda x: x["kind"] >= strong).alias("n_linked"))
