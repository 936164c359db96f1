"""Near-duplicate documents by consistent weighted sampling over TF-IDF word shingles.

Texts become weighted sets of five-word shingles. Improved consistent weighted sampling draws
samples that two sets share with the probability of their weighted Jaccard similarity; bands of
samples name buckets, and pairs in a bucket are verified by the similarity itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.components import connected_components
from carelake.llm.shingles import text_shingles
from carelake.llm.storage import share_code, write_table

SIMILARITY = 0.8
BANDS, BAND_SAMPLES = 12, 3
SLOT_BITS = 18
IDF_SPREAD = 0.25
LEAST_SHARED = 20  # of BANDS * BAND_SAMPLES
BLOCK = 400
COLUMNS_AT_ONCE = 4_096
ROWS_AT_ONCE = 512
_POOL = 1 << 16


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            part = batch.slice(at, ROWS_AT_ONCE)
            yield part, [t or "" for t in part.column("text").to_pylist()]


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency per hashed shingle slot, counted over all documents.

    The table has a fixed size. Weights run from 1 (in every document) to 1 + IDF_SPREAD: copies make
    what they share frequent, and a steep weight would make large groups of copies look unlike.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents = np.zeros(1 << SLOT_BITS, "i4"), 0
        for _, texts in _texts(batches):
            for _, shingles, _, _ in text_shingles(texts):
                seen[np.unique(shingles >> np.uint64(64 - SLOT_BITS))] += 1
                documents += 1
        if documents:
            yield pa.RecordBatch.from_pylist([{"documents": documents, "seen": seen.tobytes()}])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents = np.zeros(1 << SLOT_BITS, "i8"), 0
        for batch in batches:
            for row in batch.to_pylist():
                seen += np.frombuffer(row["seen"], "i4")
                documents += row["documents"]
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(slots, -1)), pa.array(np.append(seen[slots], documents))], ["slot", "n"])

    counted = docs.select("text").mapInArrow(count, "documents long, seen binary").repartition(8)
    total = counted.mapInArrow(add, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas().set_index("slot")["n"]
    documents = int(total.get(-1, 0))
    seen = np.zeros(1 << SLOT_BITS)
    seen[total.index[total.index >= 0]] = total[total.index >= 0]
    return (1 + IDF_SPREAD * np.log((1 + documents) / (1 + seen)) / np.log(2 + documents)).astype("f4")


def weigh(shingles: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF weight of each shingle."""
    return counts * idf[shingles >> np.uint64(64 - SLOT_BITS)]


class WeightedSampler:
    """Improved consistent weighted sampling; the random numbers of a shingle come from its hash."""

    def __init__(self, samples: int = BANDS * BAND_SAMPLES, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.keys = rng.integers(1 << 63, size=samples, dtype="u8") | np.uint64(1)
        self.rate = rng.gamma(2, 1, _POOL).astype("f4")
        self.log_scale = np.log(rng.gamma(2, 1, _POOL)).astype("f4")
        self.shift = rng.random(_POOL, "f4")

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One hash a sample: of the chosen shingle and its quantized weight."""
        best, chosen = np.full(len(self.keys), np.inf, "f4"), np.zeros(len(self.keys), "u8")
        for at in range(0, len(shingles), 1 << 14):
            own, log_weight = shingles[at:at + (1 << 14)], np.log(weights[at:at + (1 << 14)]).astype("f4")[:, None]
            drawn = own[:, None] * self.keys
            drawn ^= drawn >> np.uint64(32)
            draws = drawn.astype("<u8", copy=False).view("<u2").reshape(*drawn.shape, 4)
            rate, shift = self.rate.take(draws[..., 0]), self.shift.take(draws[..., 1])
            level = np.floor(log_weight / rate + shift)
            rank = self.log_scale.take(draws[..., 3]) - rate * (level - shift + 1)
            row = rank.argmin(0)
            columns = np.arange(len(self.keys))
            better = rank[row, columns] < best
            best = np.where(better, rank[row, columns], best)
            made = own[row] + level[row, columns].astype("i8").astype("u8") * np.uint64(0x9E3779B97F4A7C15)
            chosen = np.where(better, made, chosen)
        return chosen

    def bands(self, samples: np.ndarray) -> np.ndarray:
        """One bucket number a band."""
        samples = samples.reshape(-1, BAND_SAMPLES) * self.keys[:BAND_SAMPLES]
        mixed = (samples ^ samples >> np.uint64(29)).sum(1, dtype="u8") * self.keys[:len(samples)]
        return (mixed ^ mixed >> np.uint64(32)).astype("i8")


def similar_pairs(sets: list[tuple[np.ndarray, np.ndarray, np.ndarray]], idf: np.ndarray, at_least: float) -> np.ndarray:
    """Which of the sets (shingles, counts, weights) are similar: a matrix of weighted Jaccard >= `at_least`.

    A shingle that a text has k times counts as k members, so two texts share the weight of their
    common members. Members of one text only can't be shared; the others make up a matrix product.
    """
    owner = np.repeat(np.arange(len(sets)), [int(c.sum()) for _, c, _ in sets])
    shingles = np.concatenate([np.repeat(s, c) for s, c, _ in sets])
    repeat = np.concatenate([np.arange(c.sum()) - np.repeat(np.cumsum(c) - c, c) for _, c, _ in sets]).astype("u8")
    members, column, holders = np.unique(shingles + repeat * np.uint64(0xD6E8FEB86659FD93), return_inverse=True, return_counts=True)
    weight = np.zeros(len(members), "f4")
    weight[column] = idf[shingles >> np.uint64(64 - SLOT_BITS)]
    total = np.bincount(owner, weight[column], len(sets))
    number = np.cumsum(holders > 1) - 1
    inside = holders[column] > 1
    owner, column, weight = owner[inside], number[column[inside]], weight[holders > 1]
    shared = np.zeros((len(sets), len(sets)))
    order = column.argsort(kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, len(weight), COLUMNS_AT_ONCE):
        own = slice(*np.searchsorted(column, [first, first + COLUMNS_AT_ONCE]))
        part = np.zeros((len(sets), min(COLUMNS_AT_ONCE, len(weight) - first)), "f4")
        part[owner[own], column[own] - first] = 1
        shared += (part * weight[first:first + COLUMNS_AT_ONCE]) @ part.T
    return shared >= (at_least - 1e-6) * (total[:, None] + total[None] - shared)


def group_near_duplicates(docs: DataFrame, at_least: float = SIMILARITY) -> DataFrame:
    """Adds class_id and kept to `docs`, replacing columns of these names.

    Documents whose weighted Jaccard similarity is `at_least` 0.8 or more are linked, and linked ones
    form a class; its id is its smallest doc_id, and that one document is kept. Texts with the same
    words are joined first and compared once. Sampling finds a pair at 0.8 with probability 0.999.
    A null text, or one without a word, is alone in its class and kept. Documents without an id can
    be in a class; its id is null only if all its members' are. Repeated rows are copies like others.
    """
    share_code(docs.sparkSession)
    docs = docs.drop("class_id", "kept")
    idf = docs.sparkSession.sparkContext.broadcast(shingle_weights(docs))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        for part, texts in _texts(batches):
            words, samples, bands = ([None] * len(texts) for _ in range(3))
            for row, shingles, counts, whole in text_shingles(texts):
                words[row] = whole.to_bytes(8, "little") + int(shingles.sum(dtype="u8")).to_bytes(8, "little")
                drawn = sampler.sample(shingles, weigh(shingles, counts, idf.value))
                samples[row], bands[row] = (drawn >> np.uint64(56)).astype("u1").tobytes(), sampler.bands(drawn)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(words, pa.binary()), pa.array(samples, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                [*part.schema.names, "_words", "_samples", "_bands"])

    extra = [T.StructField("_words", T.BinaryType()), T.StructField("_samples", T.BinaryType()), T.StructField("_bands", T.ArrayType(T.LongType()))]
    signed = docs.mapInArrow(sign, T.StructType(docs.schema.fields + extra))
    table = write_table(signed.withColumn("_row", F.monotonically_increasing_id()), "signed")
    texts = table.where("_words is not null").groupBy("_words").agg(
        F.min(F.struct("_row", "_samples", "_bands")).alias("first"), F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("least"))
    texts = write_table(texts.select("_words", F.col("first._row").alias("node"), "first._samples", "first._bands", "least"), "texts")

    links = _link(table, texts, idf, at_least)
    components = write_table(connected_components(links), "components")
    nodes = texts.select("_words", "node", "least").join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    nodes = write_table(nodes, "nodes")
    classes = nodes.groupBy("component").agg(F.min("least").alias("least"))
    classes = nodes.select("_words", "component").join(classes, "component").select("_words", F.col("least.doc_id").alias("class_id"), F.col("least._row").alias("_kept"))
    columns = docs.columns
    worded = table.where("_words is not null").join(classes, "_words").select(*columns, "class_id", (F.col("_row") == F.col("_kept")).alias("kept"))
    return worded.union(table.where("_words is null").select(*columns, F.col("doc_id").alias("class_id"), F.lit(True)))


def _link(table: DataFrame, texts: DataFrame, idf, at_least: float) -> DataFrame:
    """Links (a, b) between texts that connect what the similar pairs of all buckets connect.

    First the samples of the texts in a bucket are compared; pairs that share fewer than LEAST_SHARED
    of them aren't similar (at 0.8, one in 5,000 is lost). What is left forms families, mostly of a few
    texts, in which the texts themselves are compared. Both steps compare large groups in blocks and
    return one link for each text and block, not all pairs.
    """
    members = texts.select("node", F.col("_samples").alias("content"), F.explode("_bands").alias("group")).distinct()

    def alike(batch: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column("content").to_pylist()), "u1").reshape(batch.num_rows, -1)

    def share_samples(samples: np.ndarray) -> np.ndarray:
        same = np.zeros((len(samples), len(samples)), "u1")
        for column in samples.T:
            same += column[:, None] == column[None]
        return same >= LEAST_SHARED

    near = _compare_groups(members, alike, share_samples)
    families = write_table(connected_components(near), "families")
    contents = families.select("node", F.col("component").alias("group")).join(
        table.select(F.col("_row").alias("node"), F.col("text").alias("content")), "node")

    def weighted(batch: pa.RecordBatch) -> np.ndarray:
        sets = np.empty(batch.num_rows, object)
        for row, shingles, counts, _ in text_shingles(batch.column("content").to_pylist()):
            sets[row] = shingles, counts, None
        return sets

    return _compare_groups(contents, weighted, lambda sets: similar_pairs(list(sets), idf.value, at_least))


def _compare_groups(members: DataFrame, read, linked) -> DataFrame:
    """Links (a, b) within the groups of `members(node, group, content)`, written to a table.

    `read` turns the contents of a batch into an array; `linked` gives the link matrix of some of its
    rows. A group of more than BLOCK members is cut into blocks, and each two of them meet in one unit.
    """
    sizes = members.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    own, other = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"), F.col("other")
    dealt = members.join(sizes.drop("n"), "group").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where((F.col("blocks") == 1) | (F.col("own") != other))
    units = dealt.select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node", "content")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # the rows of the last unit, which may go on in the next batch
        for batch in _parts(batches):
            key = np.stack([batch.column(k).to_numpy() for k in ("group", "low", "high")], 1)
            nodes, contents = batch.column("node").to_numpy(), read(batch)
            bounds = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1), len(key)]
            made = []
            for k in range(len(bounds) - 1):
                rows = slice(bounds[k], bounds[k + 1])
                unit = tuple(key[bounds[k]])
                if held and held[0][0] != unit:
                    made.append(_unit_links(held, linked))
                    held = []
                held.append((unit, nodes[rows], contents[rows]))
            yield from _link_rows(made)
        if held:
            yield from _link_rows([_unit_links(held, linked)])

    ordered = units.repartition("group", "low", "high").sortWithinPartitions("group", "low", "high")
    return write_table(ordered.mapInArrow(compare, "a long, b long"), "links")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(at, ROWS_AT_ONCE)


def _unit_links(held: list[tuple], linked) -> tuple[np.ndarray, np.ndarray]:
    """Each member of a unit that has a link, with the smallest member it is connected to."""
    nodes = np.concatenate([n for _, n, _ in held])
    if len(nodes) < 2:
        return nodes[:0], nodes[:0]
    links = linked(np.concatenate([c for _, _, c in held]))
    least, far = nodes, np.iinfo("i8").max
    while True:
        lower = np.minimum(least, np.where(links, least[None], far).min(1))
        if (lower == least).all():
            return nodes[nodes != least], least[nodes != least]
        least = lower


def _link_rows(made: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    if made:
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*made, strict=True)], ["a", "b"])
