"""Uniform random sharding with exact shard sizes.

A uniform shuffle sends a random number of rows from each source bucket to
each shard, but those numbers are not free: every shard must end with exactly
its size.  They follow the multivariate hypergeometric law, so the whole
communication matrix (buckets x shards) is drawn first.  Each bucket then
permutes its rows and deals them out by its row of the matrix, and each shard
permutes what it received.  Whole rows travel, so a shard holds its documents.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

#: Rows that one bucket or one segment of a shard sorts at most, on average.
ROWS_PER_TASK = 50_000
LEAST_BUCKETS = 64


def hypergeometric(rng: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of ``n`` rows drawn from ``good + bad`` are good; exact integers of any size.

    Inverts the distribution over twelve standard deviations around its mode,
    with weights relative to the mode, so that no factorial is formed.
    """
    low, high = max(0, n - bad), min(n, good)
    if low == high:
        return low
    total = good + bad
    mode = min(max((n + 1) * (good + 1) // (total + 2), low), high)
    spread = math.sqrt(n * (good / total) * (bad / total) * (total - n) / max(total - 1, 1))
    reach = int(12 * spread) + 12
    up = np.arange(mode, min(high, mode + reach), dtype=np.float64)
    down = np.arange(mode, max(low, mode - reach), -1, dtype=np.float64)
    above = np.cumprod((good - up) * (n - up) / ((up + 1) * (bad - n + up + 1)))
    below = np.cumprod(down * (bad - n + down) / ((good - down + 1) * (n - down + 1)))
    weights = np.concatenate([below[::-1], [1.0], above])
    cumulative = np.cumsum(weights)
    k = int(np.searchsorted(cumulative, rng.random() * cumulative[-1], side="right"))
    return mode - len(below) + min(k, len(weights) - 1)


def communication_matrix(bucket_rows: list[int], shard_rows: list[int], seed: int) -> list[list[int]]:
    """Rows that each bucket sends to each shard in a uniform shuffle with these exact sums."""
    rng = np.random.default_rng(seed)
    left = list(shard_rows)
    matrix = []
    for n in bucket_rows:
        row, rest = [], sum(left)
        for j, room in enumerate(left):
            rest -= room
            take = hypergeometric(rng, room, rest, n)
            row.append(take)
            left[j] -= take
            n -= take
        matrix.append(row)
    return matrix


def shard_rows(docs: DataFrame, shards: int = 16, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` in one of ``shards`` shards of equal row counts.

    Returns the columns of ``docs`` with shard and slot, the row's place in its
    shard, gapless from 0; columns of these names are replaced.  Shard sizes
    differ by one row at most.  The result depends on the rows and the seed
    only, so a task that runs again gives the same rows.

    Rows without an id are sharded like others.  Repeated rows each get their
    own slot.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    total = docs.count()
    buckets = max(1, min(-(-total // 2_000), max(LEAST_BUCKETS, -(-total // ROWS_PER_TASK))))
    segments = max(4, -(-total // (shards * ROWS_PER_TASK)))
    # Maps have no hash in Spark; all other columns tell rows apart.
    hashed = [f.name for f in docs.schema if "map<" not in f.dataType.simpleString()]
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c not in ("shard", "slot")]).alias("row"),
        F.pmod(F.xxhash64(*hashed, F.lit(seed)), F.lit(buckets)).cast("int").alias("bucket"),
        F.xxhash64(*hashed, F.lit(seed + 1)).alias("first_order"),
        F.xxhash64(*hashed, F.lit(seed + 2)).alias("second_order"),
    )
    # One small number for each bucket comes to the driver, which draws the matrix.
    counts = dict(rows.groupBy("bucket").count().collect())
    sizes = [total // shards + (j < total % shards) for j in range(shards)]
    matrix = communication_matrix([counts.get(b, 0) for b in range(buckets)], sizes, seed)
    ends = spark.createDataFrame(
        [(b, [int(x) for x in np.cumsum(row)]) for b, row in enumerate(matrix)],
        "bucket int, ends array<long>")

    # First permutation: the rank in the bucket says which shard's share the row falls in.
    dealt = (
        rows.withColumn("rank", F.row_number().over(
            Window.partitionBy("bucket").orderBy("first_order", "second_order")))
        .join(ends, "bucket")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("rank"))))
        .withColumn("segment", F.pmod("second_order", F.lit(segments)).cast("int"))
        .select("row", "first_order", "second_order", "shard", "segment")
    )
    # Second permutation: a random segment of the shard, then a random order inside it.
    offsets = (
        dealt.groupBy("shard", "segment").count()
        .withColumn("offset", F.sum("count").over(
            Window.partitionBy("shard").orderBy("segment")) - F.col("count"))
        .drop("count")
    )
    place = F.row_number().over(
        Window.partitionBy("shard", "segment").orderBy("second_order", "first_order"))
    return (
        dealt.withColumn("place", place)
        .join(offsets, ["shard", "segment"])
        .select("row.*", "shard", (F.col("offset") + F.col("place") - 1).cast("long").alias("slot"))
    )
