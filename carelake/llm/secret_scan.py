"""Secrets in text, with the number of repositories and owners that each value occurs in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.storage import write_table

# The kinds, in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "bare"]
ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"(AKIA[A-Z0-9]{14,})"
HEX = r"((?<![0-9a-f])[0-9a-f]{16,})"
BARE = r"((?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,})"
ASSIGNED_LENGTH = 12
WIDELY_COPIED = 3
MASK = "[SECRET]"
SPANS = "array<struct<start:int,kind:int,end:int,hash:string>>"


def _spans(text: Column, kind: str, pattern: str, keep=lambda value: F.lit(True)) -> Column:
    """Spans of a pattern's matches, leftmost first and not overlapping; `keep` drops some after matching.

    The texts between the matches come in the same order, so running lengths give the positions.
    """
    none = F.array().cast(SPANS)
    gaps = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    matches = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(1)))
    matches = F.transform(matches, lambda x: F.struct(x["0"].alias("match"), x["1"].alias("value")))

    def step(done: Column, x: Column) -> Column:
        first = done["at"] + x["gap"]
        end = first + F.coalesce(F.length(x["found"]["match"]), F.lit(0))
        span = F.struct(first.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), F.sha2(x["found"]["value"], 256).alias("hash"))
        kept = x["found"].isNotNull() & keep(x["found"]["value"])
        return F.struct(end.alias("at"), F.when(kept, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    steps = F.zip_with(gaps, matches, lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")))
    return F.when(text.rlike(pattern), F.aggregate(
        steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])).otherwise(none)


def scan_secrets(docs: DataFrame, repository: str, owner: str, widely_copied: int = WIDELY_COPIED, keep_text: bool = True) -> DataFrame:
    """Find secrets in every whole `text` and tell live-looking ones from examples that many copy.

    Candidates are assigned values, access keys, long hexadecimal numbers, and bare words of at least
    24 characters that mix letters and digits. The hash of each value is counted by distinct
    repositories and owners over the whole corpus: a value that `widely_copied` or more owners have
    is an example. A bare word counts only if it is no example and no other span covers part of it.

    Returns the rows of `docs` (without `text` unless `keep_text`) with `secrets`, which replaces a
    column of that name: an array of (start, kind, end, repositories, owners, example), in order.
    Positions are code points, `end` exclusive. A null text has no secrets; null repositories and
    owners aren't counted. Repeated rows each get their own result.
    """
    text = F.coalesce("text", F.lit(""))
    base = docs.withColumn("_found", F.array_sort(F.concat(
        _spans(text, "assign", ASSIGN, lambda value: F.length(value) >= ASSIGNED_LENGTH), _spans(text, "access", ACCESS), _spans(text, "hex", HEX))))
    bare = _spans(text, "bare", BARE, lambda value: value.rlike("[0-9]") & value.rlike("[A-Za-z]"))
    apart = F.filter(F.col("_bare"), lambda b: ~F.exists(F.col("_found"), lambda s: (s["start"] < b["end"]) & (b["start"] < s["end"])))
    found = base.withColumn("_bare", bare).withColumn("_found", F.concat("_found", apart)).drop("_bare", "secrets")
    kept = found if keep_text else found.drop("text")
    table = write_table(kept.withColumn("_row", F.monotonically_increasing_id()), "secrets")

    spans = table.select("_row", F.col(repository).alias("_repository"), F.col(owner).alias("_owner"), F.explode("_found").alias("_span"))
    owned = spans.select(F.col("_span.hash").alias("_hash"), "_repository", "_owner").distinct()
    copies = owned.groupBy("_hash").agg(F.count_distinct("_repository").alias("repositories"), F.count_distinct("_owner").alias("owners"))
    judged = spans.withColumn("_hash", F.col("_span.hash")).join(copies, "_hash").withColumn("example", F.col("owners") >= widely_copied)
    judged = judged.where((F.col("_span.kind") != KINDS.index("bare")) | ~F.col("example"))
    by_row = judged.groupBy("_row").agg(F.array_sort(F.collect_list(
        F.struct("_span.start", "_span.kind", "_span.end", "repositories", "owners", "example"))).alias("secrets"))
    none = F.array().cast(by_row.schema["secrets"].dataType)
    with_spans = table.where(F.size("_found") > 0).join(by_row, "_row", "left").withColumn("secrets", F.coalesce("secrets", none))
    return with_spans.unionByName(table.where(F.size("_found") == 0).withColumn("secrets", none)).drop("_row", "_found")


def span_list(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def mask_secrets(text: Column, spans: Column) -> Column:
    """The text with every given span, or run of spans that overlap, replaced by a mask."""
    def step(done: Column, s: Column) -> Column:
        before = F.concat(done["text"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.lit(MASK))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(s["start"] >= done["at"], before).otherwise(done["text"]).alias("text"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    masked = F.aggregate(spans, start, step, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
