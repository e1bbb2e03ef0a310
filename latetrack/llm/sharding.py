"""Shard a corpus along a Hilbert curve through its metadata.

Several columns are cut into quantile cells, the cells are numbered along a Hilbert curve, and the
rows sorted by that number are cut into equal runs. Neighbours on the curve are close in every
column, so each run covers a narrow range of all of them and readers can skip files by any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latetrack.llm.tables import numbered
from latetrack.operators.ordering import global_prefix

BITS = 4
SHARDS = 8


def curve_table(dims: int, bits: int) -> list[int]:
    """Position on the Hilbert curve of every cell of a grid, cells counted row by row."""
    out = []
    for cell in range(1 << (dims * bits)):
        x = [(cell >> (bits * (dims - 1 - d))) & ((1 << bits) - 1) for d in range(dims)]
        step = 1 << (bits - 1)
        while step > 1:  # undo the turns and mirrorings of the coarser levels
            low = step - 1
            for d in range(dims):
                if x[d] & step:
                    x[0] ^= low
                else:
                    swap = (x[0] ^ x[d]) & low
                    x[0] ^= swap
                    x[d] ^= swap
            step >>= 1
        for d in range(1, dims):
            x[d] ^= x[d - 1]
        flips, step = 0, 1 << (bits - 1)
        while step > 1:
            if x[-1] & step:
                flips ^= step - 1
            step >>= 1
        place = 0
        for bit in reversed(range(bits)):
            for d in range(dims):
                place = place << 1 | ((x[d] ^ flips) >> bit & 1)
        out.append(place)
    return out


def _texts(columns: dict[str, Column]) -> dict[str, Column]:
    """Each column as text that sorts like its values (numbers must not be negative)."""
    return {k: F.coalesce(c, F.lit("")) for k, c in columns.items()}


def _up_to(lows: Column, value: Column) -> Column:
    return F.filter(lows, lambda low: low <= value)


def quantile_cells(df: DataFrame, columns: dict[str, Column], bits: int = BITS) -> Column:
    """Hilbert position of a row from the quantile cells of ``columns`` (sortable text).

    Values are counted first and the counts ordered on the cluster; only the at most ``2 ** bits``
    lower bounds of each column reach the driver. Nulls count as the empty text, in the first cell.
    """
    texts = _texts(columns)
    names = list(texts)
    long = df.select(F.explode(F.array(*[F.struct(F.lit(k).alias("dim"), texts[name].alias("v"))
                                         for k, name in enumerate(names)])).alias("e")).select("e.*")
    counts = long.groupBy("dim", "v").agg(F.count(F.lit(1)).alias("n"))
    ordered, totals = global_prefix(counts, ["dim", "v"], {"upto": F.col("n").cast("double")})
    rows = max(totals["upto"] / len(names), 1.0)
    cell = F.floor((F.col("upto") - F.col("n") - F.col("dim") * F.lit(rows)) * (1 << bits) / F.lit(rows))
    bounds = ordered.groupBy("dim", cell.alias("cell")).agg(F.min("v").alias("v")).orderBy("dim", "cell").collect()
    place: Column = F.lit(0)
    for k, name in enumerate(names):
        lows = F.array(*[F.lit(r["v"]) for r in bounds if r["dim"] == k] or [F.lit("")])
        place = place * (1 << bits) + F.greatest(F.size(_up_to(lows, texts[name])) - 1, F.lit(0))
    table = F.split(F.lit(",".join(map(str, curve_table(len(names), bits)))), ",").cast("array<int>")
    return F.element_at(table, (place + 1).cast("int"))


def shard_rows(df: DataFrame, columns: dict[str, Column], ties: list[Column], shards: int = SHARDS,
               bits: int = BITS) -> DataFrame:
    """Add ``shard``, ``slot`` and ``curve``: equal runs of rows along the curve.

    Shard sizes differ by one row at most and slots count from 0 in each shard. ``ties`` orders rows
    of one cell; rows equal in all of them are interchangeable. Rows stay written in curve order.
    """
    curve = quantile_cells(df, columns, bits)
    placed, total = numbered(df.withColumn("curve", curve), [F.col("curve"), *ties], "shards", "_row")
    shard = F.floor(F.col("_row") * shards / F.lit(max(total, 1)))
    first = F.ceil(F.col("shard") * F.lit(total) / shards)
    # Whole numbers below 2**53 divide exactly enough here; integer division would do the same.
    return (placed.withColumn("shard", shard.cast("int")).withColumn("slot", (F.col("_row") - first).cast("long")).drop("_row"))


def _sortable(number: Column) -> Column:
    return F.lpad(number.cast("string"), 20, "0")


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def _metadata(size: Column) -> dict[str, Column]:
    return {"source": F.col("source"), "lang": F.col("lang"), "size": _sortable(size)}


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Whole documents in curve order with their shard and slot.

    Null source or language sorts as the empty text, a null text as size 0; repeated rows get a slot
    each. Columns of the same names as the added ones are replaced.
    """
    size = text_bytes(F.col("text"))
    ties = [F.col("source"), F.col("lang"), size, F.crc32(F.col("text").cast("binary")), F.col("doc_id")]
    return shard_rows(docs, _metadata(size), ties, shards)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into eight shards by source, language and size."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select(
        "doc_id", (text_bytes(F.col("text")) + 1).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), "source", "lang")
    out = shard_rows(docs, _metadata(F.col("size")),
                     [F.col(c) for c in ("source", "lang", "size", "text_crc32", "doc_id")])
    return out.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                      F.lit(None).cast("int").alias("grown_shard"), "curve")
