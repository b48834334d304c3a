"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosines.

Each of ``TABLES`` hash tables projects unit vectors on ``PROJECTIONS`` random
lines and rounds down to steps of ``STEP``. Vectors with a cosine of 0.98 are
at most 0.2 apart and share a bucket of some table with a chance of 99.9 %.
Vectors that share a bucket and a label are compared exactly, in double
precision. A pair counts only in the first table where it meets.

Equal vectors are one class, compared once. A bucket of more than ``TILE``
classes is dealt into parts, and each pair of parts is a task's tile.

Defined results: vectors that are null, zero, or hold null or non-finite
components, and those without a label, link with nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeledger.llm.components import connected_components
from lakeledger.llm.words import ODD, mix
from lakeledger.session import materialize

COSINE = 0.98
TABLES = 24
PROJECTIONS = 8
STEP = 1.0
TILE = 1024


def _units(vectors: list[bytes]) -> np.ndarray:
    matrix = np.frombuffer(b"".join(vectors), dtype=np.float64).reshape(len(vectors), -1)
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)  # squares of huge components stay finite
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _usable(batches):
    """Vectors as bytes, null where they can't link."""
    for batch in batches:
        out = []
        for vector, label in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            usable = bool(vector) and label is not None and None not in vector
            values = np.array(vector if usable else [0.0], dtype=np.float64)
            out.append(values.tobytes() if np.isfinite(values).all() and values.any() else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(out, pa.binary())],
                                         ["vec_id", "label", "vector"])


def _codes(units: np.ndarray) -> np.ndarray:
    """Each vector's bucket in every table, as 32-bit hashes."""
    random = np.random.default_rng(units.shape[1])
    lines = random.standard_normal((units.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((units @ lines + random.uniform(0, STEP, TABLES * PROJECTIONS)) / STEP).astype(np.int64).view(np.uint64)
    steps = steps.reshape(len(units), TABLES, PROJECTIONS)
    total = np.full(steps.shape[:2], units.shape[1], dtype=np.uint64)
    for k in range(PROJECTIONS):
        total = mix(total * ODD + steps[:, :, k])
    return (total >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _hashed(batches):
    for batch in batches:
        vectors = batch.column(1).to_pylist()
        codes = [None] * len(vectors)
        for size in {len(v) for v in vectors}:
            same = [i for i, v in enumerate(vectors) if len(v) == size]
            for i, row in zip(same, _codes(_units([vectors[i] for i in same])).tolist()):
                codes[i] = row
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.list_(pa.int32()))], ["class_id", "codes"])


def _tile_links(rows: list[tuple]):
    """For each class of a tile with new links: how many vectors it links to,
    and a class it is connected with."""
    table, low, high = rows[0][1], rows[0][2], rows[0][3]
    ids, part, weight = (np.array([r[i] for r in rows]) for i in (4, 5, 6))
    codes, units = np.array([r[7] for r in rows]), _units([r[8] for r in rows])
    linked = units @ units.T >= COSINE
    np.fill_diagonal(linked, False)
    if low != high:
        linked &= part[:, None] != part[None]
    for earlier in range(table):
        if not linked.any():
            return
        linked &= codes[:, earlier, None] != codes[None, :, earlier]
    counts = linked @ weight
    group = np.arange(len(ids))
    while True:
        least = np.minimum(group, np.where(linked, group[None], len(ids)).min(axis=1))
        least = least[least]
        if (least == group).all():
            break
        group = least
    for i in np.flatnonzero(counts).tolist():
        yield int(ids[i]), int(counts[i]), int(ids[group[i]])


def _tiles(batches):
    """Tiles arrive in a row; vectors of different length never link."""
    def links(rows):
        out = []
        for size in {len(r[8]) for r in rows} if len(rows) > 1 else ():
            same = [r for r in rows if len(r[8]) == size]
            out += _tile_links(same) if len(same) > 1 else ()
        columns = list(zip(*out)) or [[]] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["a", "n", "b"])

    tile, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[:4] != tile:
                if len(rows) > 1:
                    yield links(rows)
                tile, rows = row[:4], []
            rows.append(row)
    yield links(rows)


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """For each vector (vec_id, embedding, label): its direct links, the smallest
    id of its component, and whether it is that vector."""
    usable = materialize(vectors.select("vec_id", "embedding", "label").mapInArrow(
        _usable, "vec_id long, label int, vector binary"))
    classes = materialize(usable.filter("vector is not null").groupBy("label", "vector").agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("weight")))
    codes = materialize(classes.select("class_id", "vector").mapInArrow(_hashed, "class_id long, codes array<int>"))
    bucket = Window.partitionBy("bucket", "table")
    members = (codes.join(classes.select("class_id", "label"), "class_id")
               .select("class_id", "label", F.posexplode("codes").alias("table", "code"))
               .select("class_id", "table", F.xxhash64("label", "code").alias("bucket"))
               .withColumn("parts", F.ceil(F.count("*").over(bucket) / TILE)).withColumn("size", F.count("*").over(bucket))
               .filter("size > 1")
               .withColumn("part", F.pmod(F.xxhash64("class_id"), F.col("parts")))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))))
    tiles = (members.join(codes, "class_id").join(classes.select("class_id", "weight", "vector"), "class_id")
             .select("bucket", "table", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
                     "class_id", "part", "weight", "codes", "vector")
             .repartition("bucket", "table", "low", "high").sortWithinPartitions("bucket", "table", "low", "high"))
    links = materialize(tiles.mapInArrow(_tiles, "a long, n long, b long"))
    components = connected_components(links.select("a", "b"))
    found = (classes.join(links.groupBy(F.col("a").alias("class_id")).agg(F.sum("n").alias("n")), "class_id", "left")
             .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
             .select(F.col("label").alias("of"), F.col("vector").alias("same"),
                     (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
                     F.coalesce("component", "class_id").alias("component_id")))
    placed = usable.join(found, (F.col("label") == F.col("of")) & (F.col("vector") == F.col("same")), "left")
    component = F.coalesce("component_id", "vec_id")
    return placed.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                         component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near duplicates among all vectors, label by label."""
    return near_duplicates(spark.read.parquet(f"{folder}/embeddings.parquet"))
