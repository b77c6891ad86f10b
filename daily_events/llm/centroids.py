"""Cluster vectors around centroids, with distances looked up by subvector.

The components of a vector are whole numbers, and they are cut into blocks of a few
dimensions.  Once, groups of vectors are dictionary-encoded: each block of a group becomes
the list of its distinct subvectors and one code per vector, which loses nothing.  A round
computes each subvector's squared distance to its part of every centroid once per group,
and a vector's distance is the sum of the entries its codes name.  Copies and common
subvectors thus cost one distance, however often they occur.

Encoded groups are a work table, so that no round reads the vectors again.  A round sends
one partial sum per group and cluster through Spark's aggregation and only the finished
centroids to the driver, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from daily_events.llm.work import read_table, settled

#: Dimensions of one subvector.
BLOCK = 2
#: Vectors after which a task starts new dictionaries; bounds the memory of a task.
GROUP_ROWS = 1 << 16
#: Vectors whose distances are summed at once, so that the sums stay in the processor's cache.
SLICE_ROWS = 2048
#: Components may reach this size in either direction, so that distances fit into 64 bits.
LARGEST = 1 << 27

_IDS, _WHOLE = pa.list_(pa.int64()), pa.list_(pa.int32())
ENCODED = pa.schema({"vec_ids": _IDS, "subvectors": pa.list_(_WHOLE), "codes": pa.list_(pa.binary())})
SUMS = pa.schema({"cluster": pa.int32(), "size": pa.int64(), "total": _IDS})
ASSIGNED = pa.schema({"vec_id": pa.int64(), "cluster": pa.int32(), "distance": pa.int64()})


def _batch(schema: pa.Schema, *columns: Sequence) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def whole_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """vec_id and the components as floor(scale * x), of vectors of full length without gaps.

    Vectors that are null, of another length, or hold null, NaN or infinite components are
    left out.  Components beyond ``LARGEST`` after scaling stop the job.
    """
    x = F.col("embedding")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale))
    fits = F.forall("whole", lambda c: F.abs(c) <= LARGEST)
    return (
        vectors.filter((F.size(x) == dimensions) & finite)
        .select(F.col("vec_id").cast("long"), whole.alias("whole"))
        .withColumn("whole", F.when(fits, F.col("whole")).otherwise(F.raise_error(F.lit("a component is too large"))))
        .select("vec_id", F.col("whole").cast("array<int>").alias("whole"))
    )


def _encoded_group(ids: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
    """One group: per block its distinct subvectors, and the code of every vector."""
    subvectors, codes = [], []
    for start in range(0, rows.shape[1], BLOCK):
        part = np.ascontiguousarray(rows[:, start : start + BLOCK])
        # Subvectors are compared as single values made of their bytes.
        as_one = part.view(np.dtype((np.void, part.dtype.itemsize * part.shape[1]))).ravel()
        _, first, code = np.unique(as_one, return_index=True, return_inverse=True)
        subvectors.append(part[first].ravel())
        codes.append(code.astype(np.uint16 if len(first) <= 1 << 16 else np.uint32).tobytes())
    return _batch(ENCODED, [ids], [subvectors], [codes])


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, rows, held = [], [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        # Ids may be null, which numpy has no place for.
        ids += batch.column(0).to_pylist()
        rows.append(batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1))
        held += batch.num_rows
        if held >= GROUP_ROWS:
            yield _encoded_group(ids, np.concatenate(rows))
            ids, rows, held = [], [], 0
    if held:
        yield _encoded_group(ids, np.concatenate(rows))


def _groups(batches: Iterator[pa.RecordBatch], dimensions: int) -> Iterator[tuple[list, list, list]]:
    """Ids, subvectors per block, and codes per block of each encoded group."""
    for batch in batches:
        for ids, subvectors, codes in zip(*(c for c in batch.columns), strict=True):
            blocks = [s.values.to_numpy() for s in subvectors]
            widths = [min(BLOCK, dimensions - k * BLOCK) for k in range(len(blocks))]
            blocks = [b.reshape(-1, w).astype(np.int64) for b, w in zip(blocks, widths, strict=True)]
            kinds = (np.uint16 if len(b) <= 1 << 16 else np.uint32 for b in blocks)
            yield ids.values, blocks, [np.frombuffer(c.as_py(), k) for c, k in zip(codes, kinds, strict=True)]


def _nearest(blocks: list[np.ndarray], codes: list[np.ndarray], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid (the first of equally near ones) and squared distance of every vector."""
    tables, start = [], 0
    for block in blocks:
        part = centroids[:, start : start + block.shape[1]]
        tables.append(((block[:, None, :] - part[None, :, :]) ** 2).sum(axis=2))
        start += block.shape[1]
    cluster = np.empty(len(codes[0]), np.int32)
    distance = np.empty(len(codes[0]), np.int64)
    for at in range(0, len(cluster), SLICE_ROWS):
        here = slice(at, at + SLICE_ROWS)
        total = tables[0][codes[0][here]]
        for table, code in zip(tables[1:], codes[1:], strict=True):
            total += table[code[here]]
        cluster[here] = total.argmin(axis=1)
        distance[here] = total.min(axis=1)
    return cluster, distance


def _sums(encoded: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Vectors and componentwise totals of each cluster, one row per cluster and group of vectors."""
    count, dimensions = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, blocks, codes in _groups(batches, dimensions):
            cluster, _ = _nearest(blocks, codes, centroids)
            size = np.bincount(cluster, minlength=count)
            total = []
            for block, code in zip(blocks, codes, strict=True):
                # How often each cluster holds each subvector, times the subvector.
                held = np.bincount(cluster.astype(np.int64) * len(block) + code, minlength=count * len(block))
                total.append(held.reshape(count, -1) @ block)
            used = np.flatnonzero(size)
            yield _batch(SUMS, used, size[used], list(np.concatenate(total, axis=1)[used]))

    return encoded.mapInArrow(run, from_arrow_schema(SUMS))


def _moved(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid as the floor of its vectors' mean; those without vectors stay."""
    totals = [F.sum(F.col("total")[k].cast("decimal(38,0)")).alias(f"t{k}") for k in range(centroids.shape[1])]
    moved = centroids.copy()
    for row in _sums(encoded, centroids).groupBy("cluster").agg(F.sum("size").alias("size"), *totals).collect():
        moved[row["cluster"]] = [int(t) // row["size"] for t in row[2:]]
    return moved


def _assigned(encoded: DataFrame, centroids: np.ndarray) -> DataFrame:
    dimensions = centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks, codes in _groups(batches, dimensions):
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, _nearest(blocks, codes, centroids))], schema=ASSIGNED)

    return encoded.mapInArrow(run, from_arrow_schema(ASSIGNED))


def clusters(
    vectors: DataFrame, count: int = 40, rounds: int = 5, seed: int = 2, dimensions: int = 64, scale: int = 256
) -> DataFrame:
    """Cluster ``vectors`` (vec_id, embedding) by Lloyd's rounds on whole numbers.

    Components count as floor(scale * x).  The first centroids are the vectors whose
    ``seed:vec_id`` has the smallest SHA-256; a centroid moves to the floor of its vectors'
    mean.  All sums are exact, so reruns and other partitions give the same clusters.

    Returns one row per vector: vec_id, cluster, distance (squared), cluster_inertia and
    inertia (distances summed over the cluster and over all), centroid_sha256 (of the
    centroid's components joined by commas).  Vectors of another length or with null, NaN or
    infinite components are left out.  Repeated rows stay; rows without an id are clustered
    but come last as first centroids.  Fewer vectors than ``count`` give fewer centroids.
    """
    spark = vectors.sparkSession
    whole = whole_vectors(vectors, dimensions, scale)
    place: Column = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(place.asc_nulls_last(), "whole").limit(count).select("whole").collect()
    centroids = np.array([r["whole"] for r in first], np.int64).reshape(-1, dimensions)
    encoded = settled(spark, whole.mapInArrow(_encode, from_arrow_schema(ENCODED)), "encoded-vectors")
    for _ in range(rounds if first else 0):
        centroids = _moved(encoded, centroids)
    assigned = settled(spark, _assigned(encoded, centroids), "assigned")

    digests = [(k, sha256(",".join(map(str, c)).encode()).hexdigest()) for k, c in enumerate(centroids.tolist())]
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).toArrow().to_pylist()
    total = sum(r["cluster_inertia"] for r in inertia)
    of_cluster = {r["cluster"]: r["cluster_inertia"] for r in inertia}
    facts = spark.createDataFrame(
        [(k, of_cluster.get(k, 0), total, digest) for k, digest in digests],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    # One row per centroid.
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def vector_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Forty clusters of all embeddings."""
    return clusters(read_table(spark, tables, "embeddings"))
