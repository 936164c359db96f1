"""Hard negatives: for an anchor and each of its positives, rows of other labels that score a little lower."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, prod

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.storage import share_code, write_table

PRIMES = (251, 241, 239, 233, 229, 227, 223, 211, 199)  # their product covers every signed 64-bit score
DIMENSIONS_AT_ONCE = 1_024  # 125 * 125 * 1,024 < 2 ** 24: sums of residue products are exact in float32
MOST_SQUARED_LENGTH = 2.0 ** 62
ROW_BLOCK, ANCHOR_BLOCK, ANCHORS_AT_ONCE = 4_096, 16_384, 256
NO_SCORE = -(2 ** 62)


def _balanced(values: np.ndarray, prime: int) -> np.ndarray:
    """Residues from -(prime - 1) / 2 to (prime - 1) / 2."""
    half = prime // 2
    return (values + half) % prime - half


def enough_primes(most: float) -> tuple[int, ...]:
    """As many primes as tell all whole numbers from -most to most apart."""
    return next((PRIMES[:n] for n in range(1, len(PRIMES)) if prod(PRIMES[:n]) > 2.001 * most + 2), PRIMES)


def residue_products(a: np.ndarray, b: np.ndarray, primes: tuple[int, ...]) -> np.ndarray:
    """Exact inner products of the rows of two whole-number matrices.

    One float32 matrix product for each prime gives the scores' residues. Chinese remaindering in mixed
    radix with balanced digits puts them together to signed scores, without a number above the result.
    """
    digits: list[np.ndarray] = []
    for prime in primes:
        left, right = _balanced(a, prime).astype("f4"), _balanced(b, prime).astype("f4")
        residue = np.zeros((len(a), len(b)), "i4")
        for at in range(0, a.shape[1], DIMENSIONS_AT_ONCE):
            part = slice(at, at + DIMENSIONS_AT_ONCE)
            residue = (residue + (left[:, part] @ right[:, part].T).astype("i4")) % prime
        for digit, earlier in zip(digits, primes):
            residue = (residue - digit) * pow(earlier, -1, prime) % prime
        digits.append(_balanced(residue, prime))
    scores = digits[-1].astype("i8")
    for digit, prime in zip(digits[-2::-1], primes[len(digits) - 2::-1]):
        scores = scores * prime + digit
    return scores


def _best_positives(own: pd.DataFrame, rows: pd.DataFrame, scores: np.ndarray, many: int) -> pd.DataFrame:
    """The `many` best rows with each anchor's label, the anchor itself left out."""
    ids = rows["vec_id"].to_numpy()
    fits = (own["label"].to_numpy()[:, None] == rows["label"].to_numpy()) & (own["vec_id"].to_numpy()[:, None] != ids)
    scores = np.where(fits, scores, NO_SCORE)
    best = np.argsort(-scores, axis=1, kind="stable")[:, :many]  # rows come by id, so ties do too
    anchor, place = np.nonzero(np.take_along_axis(fits, best, 1))
    return pd.DataFrame({"anchor_id": own["vec_id"].to_numpy()[anchor], "positive_id": ids[best[anchor, place]],
                         "positive_score": scores[anchor, best[anchor, place]]})


def _best_negatives(own: pd.DataFrame, rows: pd.DataFrame, scores: np.ndarray, many: int, window: tuple[int, int]) -> pd.DataFrame:
    """The `many` best rows with other labels in the score window of each anchor and positive."""
    ids, found = rows["vec_id"].to_numpy(), []
    fits = own["label"].to_numpy()[:, None] != rows["label"].to_numpy()
    order = np.argsort(np.where(fits, -scores, -NO_SCORE), axis=1, kind="stable")
    falling = np.take_along_axis(np.where(fits, -scores, -NO_SCORE), order, 1)
    for i, (anchor, positives) in enumerate(zip(own["vec_id"], own["positives"])):
        for positive in positives:
            score = int(positive["positive_score"])
            least, most = -(-window[0] * score // 100), window[1] * score // 100
            if least > most:
                continue
            start = np.searchsorted(falling[i], -most)
            for at in range(start, min(start + many, len(ids))):
                if falling[i, at] > -least:
                    break
                found.append((anchor, positive["positive_id"], score, ids[order[i, at]], -falling[i, at]))
    return pd.DataFrame(found, columns=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _in_blocks(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], primes: tuple[int, ...],
               choose: Callable[[pd.DataFrame, pd.DataFrame, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """Scores of all anchors against all rows, a block of each at a time; `choose` keeps a few of each block."""
    def dealt(table: DataFrame, own: int, other: int, name: str, other_name: str) -> DataFrame:
        return table.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("int")).withColumn(
            other_name, F.explode(F.sequence(F.lit(0), F.lit(other - 1))))

    def compare(anchor_block: pd.DataFrame, row_block: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({c.split()[0]: pd.Series(dtype="i8") for c in schema.split(", ")})]
        row_block = row_block.sort_values("vec_id", ignore_index=True)
        sizes = row_block["values"].map(len)
        for size, group in anchor_block.groupby(anchor_block["values"].map(len)):
            rows = row_block[sizes == size]
            if rows.empty:
                continue
            matrix = np.stack(rows["values"]).astype("i8")
            for at in range(0, len(group), ANCHORS_AT_ONCE):
                own = group.iloc[at:at + ANCHORS_AT_ONCE]
                found.append(choose(own, rows, residue_products(np.stack(own["values"]).astype("i8"), matrix, primes)))
        return pd.concat([f for f in found if len(f)] or found[:1])

    keys = ["anchor_part", "row_part"]
    return dealt(anchors, blocks[0], blocks[1], *keys).groupBy(*keys).cogroup(
        dealt(rows, blocks[1], blocks[0], *keys[::-1]).groupBy(*keys)).applyInPandas(compare, schema)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """Hard negatives of the anchors among all rows of `vectors(vec_id, embedding, label)`.

    Components become floor(scale * x), so scores are whole numbers and don't depend on the order of
    additions. `is_anchor` is a condition on vec_id. An anchor's positives are its best other rows of the
    same label; the negatives of a positive are the best rows of other labels that score from window[0]
    to window[1] percent of it. Equal scores go by the smaller vec_id.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score). Rows without a
    vec_id, label or vector, with a null or non-finite component, or so long that scores could leave 64
    bits (a squared length of 2 ** 62) take no part. Vectors meet only those of their length. Rows with
    the same vec_id count once, the least label and vector for all. Other columns are left out.

    Anchors meet all rows in blocks of bounded size, and each block hands on only its best rows.
    """
    spark = vectors.sparkSession
    share_code(spark)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    squares = F.aggregate(F.transform("embedding", lambda x: x.cast("double") * scale), F.lit(0.0), lambda s, x: s + (F.abs(x) + 1) * (F.abs(x) + 1))
    usable = vectors.select("vec_id", "label", "embedding", F.when(finite, squares).alias("squares")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.col("squares") < MOST_SQUARED_LENGTH))
    once = usable.groupBy("vec_id").agg(F.min(F.struct("label", whole.alias("values"), "squares")).alias("kept"))
    rows = write_table(once.select("vec_id", "kept.*"), "whole-vectors")
    anchors = rows.where(is_anchor)
    n_rows, longest, n_anchors = rows.agg(F.count("*"), F.max("squares"), F.count_if(is_anchor)).first()
    primes, blocks = enough_primes(longest or 0), (max(1, ceil(n_anchors / ANCHOR_BLOCK)), max(1, ceil(n_rows / ROW_BLOCK)))
    rows, anchors = rows.drop("squares"), anchors.drop("squares")

    score = "anchor_id long, positive_id long, positive_score long"
    near = _in_blocks(anchors, rows, blocks, primes, lambda own, rows, s: _best_positives(own, rows, s, positives), score)
    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    paired = write_table(anchors.join(near, "vec_id"), "anchors")

    hard = _in_blocks(paired, rows, blocks, primes, lambda own, rows, s: _best_negatives(own, rows, s, negatives, window),
                      score + ", negative_id long, negative_score long")
    best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return hard.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
