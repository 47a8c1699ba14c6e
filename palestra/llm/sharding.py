"""Sharding along a Hilbert curve, so that filters on any of several columns skip most shards.

The metadata columns are quantised to a grid, the grid's cells are put in the order in which a Hilbert curve
visits them, and the ordered rows are cut into runs of equal length.  Neighbours on the curve are neighbours in
every column, so each shard covers a small range of each of them.
"""

from __future__ import annotations

from itertools import product
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from .ranks import numbered
from .text import below

SHARDS = 24
#: The curve's lookup table has 2 ** (columns * bits) entries.
LARGEST_GRID = 1 << 16


def hilbert_index(point: tuple[int, ...], bits: int) -> int:
    """The place of a grid point on the Hilbert curve through a grid of ``2 ** bits`` cells a side."""
    x, last = list(point), len(point) - 1
    for level in range(bits - 1, 0, -1):
        side, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            if x[i] & side:
                x[0] ^= low
            else:
                swap = (x[0] ^ x[i]) & low
                x[0], x[i] = x[0] ^ swap, x[i] ^ swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = 0
    for level in range(bits - 1, 0, -1):
        if x[last] >> level & 1:
            flip ^= (1 << level) - 1
    place = 0
    for level in range(bits - 1, -1, -1):
        for v in x:
            place = place << 1 | (v ^ flip) >> level & 1
    return place


def _scales(df: DataFrame, columns: list[str]) -> list[Column]:
    """Each column as a number in the column's own order; strings by six bytes after what all values begin with."""
    texts = [c for c in columns if isinstance(df.schema[c].dataType, StringType)]
    ends = df.agg(*[f(F.col(c)).alias(f"{f.__name__}_{i}") for i, c in enumerate(texts) for f in (F.min, F.max)]).first() if texts else None
    scales = []
    for c in columns:
        if c in texts:
            i = texts.index(c)
            shared = len(commonprefix([(ends[f"{k}_{i}"] or "").encode() for k in ("min", "max")]))
            digits = F.rpad(F.substring(F.hex(F.encode(c, "utf-8")), 2 * shared + 1, 12), 12, "0")
            scales.append(F.conv(digits, 16, 10).cast("double"))
        elif isinstance(df.schema[c].dataType, NumericType):
            scales.append(F.col(c).cast("double"))
        else:
            scales.append(F.col(c).cast("timestamp").cast("double"))
    return scales


def curve_position(df: DataFrame, columns: list[str], bits: int = 4) -> Column:
    """The place on the curve of each row of ``df`` by ``columns``, quantised at equal shares of all rows.

    Nulls take the lowest cell of their column.
    """
    if 1 << bits * len(columns) > LARGEST_GRID:
        raise ValueError(f"{len(columns)} columns of {bits} bits make more than {LARGEST_GRID} cells")
    side, scales = 1 << bits, _scales(df, columns)
    shares = [i / side for i in range(1, side)]
    edges = df.agg(*[F.percentile_approx(s, shares, 10_000).alias(f"e{i}") for i, s in enumerate(scales)]).first()
    cell = F.lit(0)
    for found, scale in zip(edges, scales, strict=True):
        cell = cell * side + F.when(scale.isNull(), F.lit(0)).otherwise(below([float(e) for e in found or []], scale))
    curve = [hilbert_index(p, bits) for p in product(range(side), repeat=len(columns))]
    return F.element_at(F.lit(curve), cell + 1)


def hilbert_shards(df: DataFrame, columns: list[str], order: list[str], shards: int = SHARDS, bits: int = 4) -> DataFrame:
    """Add ``curve``, ``shard`` and ``slot``: the rows cut into ``shards`` runs along the Hilbert curve by ``columns``.

    The shards' row counts are at most one apart, and slots run from 0 without gaps in each shard.  Rows in one cell
    of the grid keep an order given by ``order``.  Columns of these three names in ``df`` are replaced.  Nulls
    are allowed everywhere, repeated rows each get a slot of their own, and an empty table stays empty.
    """
    own = [c for c in df.columns if c not in ("curve", "shard", "slot")]
    by = [F.col(c).alias(f"order{i}") for i, c in enumerate(order)]
    placed = df.select(F.struct(*own).alias("row"), curve_position(df, columns, bits).alias("curve"), *by)
    upto = Window.orderBy("curve")
    cells = placed.groupBy("curve").agg(F.count(F.lit(1)).alias("_rows"))  # a row for each cell of the grid at most
    cells = cells.select("curve", (F.sum("_rows").over(upto) - F.col("_rows")).alias("_first"), F.sum("_rows").over(Window.partitionBy()).alias("_all"))
    ranked = numbered(placed, ["curve"], [f"order{i}" for i in range(len(order))], "_place").join(F.broadcast(cells), "curve")
    ranked = ranked.withColumn("_place", F.col("_place") + F.col("_first"))
    ranked = ranked.withColumn("shard", F.expr(f"int(_place * {shards} div _all)"))
    first = F.expr(f"(shard * _all + {shards - 1}) div {shards}")
    return ranked.select("row.*", "curve", "shard", (F.col("_place") - first).alias("slot"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and slot, by language, source and length, with equal row counts in all shards.

    ``size`` is the text's bytes plus 8 for the id, and ``text_crc32`` the checksum of those bytes; a null text has no bytes.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "lang", "source", "n_chars", (F.octet_length(text) + F.lit(8)).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = hilbert_shards(rows, ["lang", "source", "n_chars"], ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")
