"""Cut a corpus into shards that all have its mixture of sources.

The rows of each source are put in a seeded random order.  A row's place
there, as a fraction of the source, is its place in the whole corpus; cutting
that order into equal parts gives every shard the same share of every source.

No source or shard is ordered in one task: ranks are counted within slices of
the order, to which the number of rows before the slice is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Slices of each source's order and of the whole order.
SLICES = 4096


def source_key(source: str):
    """A source's name, with a value of its own for null."""
    return F.when(F.col(source).isNull(), "-").otherwise(F.concat(F.lit("="), F.col(source).cast("string")))


def interleave(rows: DataFrame, shards: int, source: str = "source", seed: int = 0,
               order_by: list[str] | None = None) -> DataFrame:
    """Put every row into one of ``shards`` shards of equal mixture.

    Returns ``row`` (a struct of the input columns, so no name can clash),
    ``shard`` (from 0) and ``slot`` (the place in the shard, from 0 without
    gaps).  Shards differ by at most one row.  ``order_by`` names the columns
    whose seeded hash orders a source (default: all); equal rows may change
    places.  A null source is a source; an empty table gives no rows.
    """
    order_by = order_by or rows.columns
    hashed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                         source_key(f"`{source}`").alias("s"),
                         F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in order_by]).alias("h"))
    # The highest bits of the hash number the slice.
    hashed = hashed.withColumn("slice", F.shiftright("h", 64 - SLICES.bit_length() + 1))
    sizes = hashed.groupBy("s", "slice").count()
    of_source = Window.partitionBy("s")
    before = sizes.select("s", "slice", F.sum("count").over(of_source).alias("n"),
                          (F.sum("count").over(of_source.orderBy("slice")) - F.col("count")).alias("before"))
    # Twice a row's rank less one; over twice the source's rows, this is its fraction.
    odd = 2 * (F.col("before") + F.row_number().over(Window.partitionBy("s", "slice").orderBy("h"))) - 1
    ranked = (hashed.join(before, ["s", "slice"])
              .select("row", "h", "n", odd.alias("odd"))
              .withColumn("part", F.expr(f"odd * {SLICES} div (2 * n)")))

    # Rows of all sources before each part of the whole order follow from the sources' sizes.
    starts = (sizes.groupBy("s").agg(F.sum("count").alias("n"))
              .select("n", F.explode(F.expr(f"sequence(0L, {SLICES - 1}L)")).alias("part"))
              .groupBy("part").agg(
                  F.sum(F.expr(f"if(part = 0, 0, ((2 * n * part - 1) div {SLICES} + 1) div 2)")).alias("start"),
                  F.sum("n").alias("total")))
    place = F.col("start") + F.row_number().over(
        Window.partitionBy("part").orderBy(F.col("odd") / F.col("n"), "h")) - 1
    placed = ranked.join(starts, "part").select("row", "total", place.alias("place"))
    shard = F.expr(f"place * {shards} div total")
    return placed.withColumn("shard", shard.cast("int")).select(
        "row", "shard", (F.col("place") - F.expr(f"(shard * total + {shards} - 1) div {shards}")).alias("slot"))
