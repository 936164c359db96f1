"""Near-duplicate vectors: spherical k-means cells, and blocked cosine products within cells."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.components import connected_components
from carelake.llm.storage import share_code, write_table
from carelake.session import apply_runtime_conf

SIMILARITY = 0.93
CELL_VECTORS = 2_000
MOST_CELLS = 1_024
SAMPLE_PER_CELL = 50
BLOCK = 1_500


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_cells(vectors: np.ndarray, cells: int, rounds: int = 8) -> np.ndarray:
    """Unit centres of spherical k-means; a cell that gets no vector keeps its centre."""
    centres = vectors[np.linspace(0, len(vectors) - 1, min(cells, len(vectors))).astype(int)]
    for _ in range(rounds if len(centres) > 1 else 1):
        nearest = (vectors @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return centres


def _centres(vectors: DataFrame) -> dict[tuple[int, int], np.ndarray]:
    """Cell centres by (group, dimensions), fitted on a sample of SAMPLE_PER_CELL vectors a cell.

    A group gets a cell for each CELL_VECTORS vectors, up to MOST_CELLS; only the fit is sampled.
    Each group is fitted on an executor, so the driver gets the centres but never the sample.
    """
    sizes = {(r[0], r[1]): r[2] for r in vectors.groupBy("label", "size").count().collect()}
    if not sizes:
        return {}
    cells = {k: min(MOST_CELLS, math.ceil(n / CELL_VECTORS)) for k, n in sizes.items()}
    share = F.create_map(*[x for (label, size), n in sizes.items() for x in (
        F.lit(f"{label}/{size}"), F.lit(min(1.0, cells[label, size] * SAMPLE_PER_CELL / n)))])
    wanted = share[F.concat_ws("/", "label", "size")] * 1_000_000
    sample = vectors.where(F.pmod(F.xxhash64("embedding"), F.lit(1_000_000)) < wanted).select("label", "size", "embedding")

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        label, size = int(group["label"].iloc[0]), int(group["size"].iloc[0])
        centres = fit_cells(_unit(np.array(group["embedding"].tolist(), "f8")), cells[label, size])
        return pd.DataFrame({"label": label, "size": size, "centre": list(centres)})

    made = defaultdict(list)
    for r in sample.groupBy("label", "size").applyInPandas(fit, "label int, size int, centre array<double>").collect():
        made[r["label"], r["size"]].append(r["centre"])
    return {k: np.array(made[k], "f8") if k in made else np.eye(1, k[1]) for k in sizes}


def link_vectors(vectors: DataFrame, at_least: float = SIMILARITY) -> DataFrame:
    """Link vectors of equal, non-null `label` whose cosine is `at_least`, and group linked ones.

    Reads vec_id, embedding and label. Returns per row: vec_id, n_links (other rows linked directly),
    component_id (the smallest vec_id reachable by links) and kept (whether that is its own).

    Equal vectors are compared once. Each vector belongs to the k-means cell with the nearest centre,
    and meets the members of every cell that can hold a partner: by the triangle inequality of angles,
    those whose centre is no farther away than the cell's radius plus the angle of a link. So no link
    is lost. Cells are compared in blocks, which bounds a task's memory; a block hands on link counts
    and one link for each vector and group, not all pairs. Null and zero vectors, and those with null
    or non-finite components, link with nothing, nor do rows without a label or vec_id.
    """
    spark = apply_runtime_conf(vectors.sparkSession)
    share_code(spark)
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = F.col("embedding").isNotNull() & F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.forall(
        numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding", F.coalesce(usable, F.lit(False)).alias("usable"))
    same = rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
    same = write_table(same.withColumn("size", F.size("embedding")).withColumn("node", F.monotonically_increasing_id()), "vectors")
    centres = spark.sparkContext.broadcast(_centres(same))
    reach = math.acos(at_least)

    def angles(label: int, embedding: list) -> np.ndarray:
        of = centres.value[label, len(embedding[0])]
        return np.arccos(np.clip(_unit(np.array(embedding, "f8")) @ of.T, -1, 1))

    def by_group(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
        for batch in batches:
            for (label, _), own in batch.groupby(["label", "size"]):
                yield own, angles(label, own["embedding"].tolist())

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own, angle in by_group(batches):
            yield own.assign(cell=angle.argmin(1), angle=angle.min(1))

    def meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for own, angle in by_group(batches):
            label, size = own["label"].iloc[0], own["size"].iloc[0]
            row, cell = np.nonzero(angle <= np.array(radii.value[label, size]) + reach + 1e-9)
            yield own.iloc[row][["node", "label", "size"]].assign(cell=cell)

    placed = write_table(same.mapInPandas(place, T.StructType(same.schema.fields + [
        T.StructField("cell", T.LongType()), T.StructField("angle", T.DoubleType())])), "cells")
    found = {k: [-10.0] * len(v) for k, v in centres.value.items()}
    members = placed.groupBy("label", "size", "cell").agg(F.max("angle").alias("radius"), F.count("*").alias("members"))
    for r in members.collect():  # at most MOST_CELLS rows a label
        found[r["label"], r["size"]][r["cell"]] = r["radius"]
    radii = spark.sparkContext.broadcast(found)
    guests = write_table(placed.mapInPandas(meet, "node long, label int, size int, cell long"), "guests")

    cell = ["label", "size", "cell"]
    blocks = F.broadcast(members.select(*cell, F.ceil(F.col("members") / BLOCK).alias("hosts")).join(
        guests.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).alias("visits")), cell))  # a row per cell
    hosts = placed.join(blocks, cell).select(
        *cell, F.pmod("node", "hosts").alias("host"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("visits") - 1)).alias("visit"),
        "node", "copies", "embedding", F.lit(False).alias("guest"))
    visits = guests.join(blocks, cell).join(placed.select("node", "copies", "embedding"), "node").select(
        *cell, F.explode(F.sequence(F.lit(0).cast("long"), F.col("hosts") - 1)).alias("host"), F.pmod(F.xxhash64("node"), F.col("visits")).alias("visit"),
        "node", "copies", "embedding", F.lit(True).alias("guest"))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        host, guest = block[~block["guest"]], block[block["guest"]]
        if host.empty or guest.empty:
            return pd.DataFrame({"node": [], "n_links": [], "other": []})
        linked = _unit(np.array(guest["embedding"].tolist(), "f8")) @ _unit(np.array(host["embedding"].tolist(), "f8")).T >= at_least
        linked &= guest["node"].to_numpy()[:, None] != host["node"].to_numpy()[None]
        n_links = linked @ host["copies"].to_numpy()
        some, with_some = linked.any(1), linked.any(0)
        ids, hub = group_linked(linked[some][:, with_some], guest["node"].to_numpy()[some], host["node"].to_numpy()[with_some])
        return pd.concat([pd.DataFrame({"node": guest["node"][some], "n_links": n_links[some], "other": guest["node"][some]}),
                          pd.DataFrame({"node": ids, "n_links": 0, "other": hub})])

    made = write_table(hosts.union(visits).groupBy(*cell, "host", "visit").applyInPandas(compare, "node long, n_links long, other long"), "links")
    components = connected_components(made.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = made.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = same.join(components, "node", "left").join(counts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    nodes = write_table(nodes.select("label", "embedding", "copies", "n_links", "component", "least"), "nodes")
    least = nodes.groupBy("component").agg(F.min("least").alias("component_id"))
    nodes = nodes.join(least, "component").select("label", "embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    linked = rows.where("usable").join(nodes, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def group_linked(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One link for each row and column of a link matrix: to the smallest id that it reaches in it."""
    ids = np.concatenate([rows, columns])
    if not len(rows):
        return ids, ids
    row, column, far = rows.copy(), columns.copy(), np.iinfo("i8").max
    while True:
        new_row = np.minimum(row, np.where(linked, column[None], far).min(1))
        new_column = np.minimum(column, np.where(linked, new_row[:, None], far).min(0))
        if (new_row == row).all() and (new_column == column).all():
            return ids, np.concatenate([row, column])
        row, column = new_row, new_column
