"""Whitening of embedding vectors with distributed block matrices.

Whitened vectors have uncorrelated components of equal variance. The rows of
a table become blocks of a matrix that stays on the executors; only a square
matrix of the vectors' dimension reaches the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendframe.llm.common import staged

#: Rows of one block.
BLOCK_ROWS = 1024
#: monotonically_increasing_id keeps the row number in its low 33 bits.
ROW_BITS = 33


def grid_steps(vector: Column, steps: int = 64, offset: int = 1_000_000) -> Column:
    """Vector entries as whole steps of 1/steps, plus offset; null if an entry is null or not finite."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    fine = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(F.coalesce(fine, F.lit(False)), F.transform(entries, lambda c: F.floor(c * steps) + offset))


def numbered(rows: DataFrame) -> DataFrame:
    """The written rows with `row`, their number from 0 on without gaps."""
    rows = staged(rows.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", ROW_BITS)
    # one row for each partition of the writing job
    sizes = rows.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    row = F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return rows.withColumn("_part", part).join(F.broadcast(sizes), "_part").withColumn("row", row).drop("_at", "_part", "_before")


def blocks(rows: DataFrame, vector: str, width: int) -> BlockMatrix:
    """A matrix of the numbered rows' vectors, in blocks of whole rows."""
    table = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(vector).alias("vector")), "vector")
    return IndexedRowMatrix(table).toBlockMatrix(BLOCK_ROWS, width)


def scatter(matrix: BlockMatrix, splits: int) -> np.ndarray:
    """The matrix's transpose times itself; the blocks are shared out among `splits` tasks, which add up their part."""
    left, right = (m._java_matrix_wrapper for m in (matrix.transpose(), matrix))
    product = left.call("multiply", right._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def table_of(matrix: BlockMatrix) -> DataFrame:
    """(row, vector) of a block matrix."""
    rows = callMLlibFunc("getIndexedRows", matrix.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    return rows.select(F.col("index").alias("row"), vector_to_array("vector").alias("vector"))


def column_sums(rows: DataFrame, vector: str) -> tuple[int, list]:
    """Number of rows and the sum of each dimension."""
    sums = rows.select(F.posexplode(vector).alias("dimension", "x")).groupBy("dimension").agg(
        F.sum("x").alias("sum"), F.count("*").alias("n")).orderBy("dimension").collect()
    return (sums[0]["n"] if sums else 0), [r["sum"] for r in sums]


def whiten(rows: DataFrame, vector: str = "x", most_components: int = 32) -> DataFrame:
    """Rows with n, deviation, and one row per component: component, whitened, explained, identity_error.

    vector holds whole numbers. Rows without one are left out, and so are
    vectors of another length than most have (the longer, if two lengths tie).
    Components are the eigenvectors of the covariance, largest variance first;
    those without variance, as of equal vectors, are left out. n: rows;
    deviation: exact sum over dimensions of (n * x - sum)^2, null beyond a long;
    whitened: the centred vector along the component, over its deviation;
    explained: the component's share of the variance; identity_error: how far
    the covariance of all whitened vectors is from the identity.
    """
    kept = staged(rows.where(F.col(vector).isNotNull() & (F.size(vector) > 0)))
    lengths = kept.groupBy(F.size(vector).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    width = lengths["size"] if lengths else 0
    kept = numbered(kept.where(F.size(vector) == width))
    n, sums = column_sums(kept, vector)
    total = F.array(*[F.lit(s) for s in sums]).cast("array<bigint>")
    apart = F.zip_with(vector, total, lambda x, s: x * F.lit(n) - s)
    squares = F.aggregate(
        apart, F.lit(0).cast("decimal(38,0)"),
        lambda a, d: (a + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast("decimal(38,0)"))
    kept = kept.withColumn("n", F.lit(n).cast("bigint")).withColumn("deviation", squares.try_cast("bigint"))
    nothing = kept.limit(0).select(
        *[c for c in kept.columns if c != "row"], F.lit(0).alias("component"), F.lit(0.0).alias("whitened"),
        F.lit(0.0).alias("explained"), F.lit(0.0).alias("identity_error"))
    if not n:
        return nothing
    centred = staged(kept.select("row", F.transform(apart, lambda d: d / F.lit(float(n))).alias("centred")))
    splits = max(1, min(-(-n // BLOCK_ROWS), rows.sparkSession.sparkContext.defaultParallelism * 4))
    matrix = blocks(centred, "centred", width)
    covariance = scatter(matrix, splits) / n
    variance, vectors = np.linalg.eigh(covariance)
    variance, vectors = variance[::-1], vectors[:, ::-1]
    found = int((variance > max(variance[0], 0.0) * width * np.finfo(float).eps).sum())
    found = min(found, most_components)
    if not found:
        return nothing
    project = vectors[:, :found] / np.sqrt(variance[:found])
    step = BlockMatrix(
        rows.sparkSession.sparkContext.parallelize([((0, 0), DenseMatrix(width, found, project.ravel(order="F")))]), width, found)
    white = staged(table_of(matrix.multiply(step)))
    error = float(np.abs(scatter(blocks(white, "vector", found), splits) / n - np.eye(found)).max())
    explained = F.array(*[F.lit(float(v)) for v in variance[:found] / np.trace(covariance)])
    out = kept.join(white.withColumnRenamed("vector", "_white"), "row").select(
        *[c for c in kept.columns if c != "row"], F.posexplode("_white").alias("_k", "whitened"))
    return out.withColumns({
        "component": F.col("_k") + 1, "explained": F.get(explained, F.col("_k")), "identity_error": F.lit(error)}).drop("_k")
