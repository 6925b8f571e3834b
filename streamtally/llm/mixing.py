"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are).  The exponent is bisected to the
lowest that keeps within a limit on how often a source repeats, or to the one
that gives the weights a wanted entropy.  Each source then fills its part of
the token budget with whole blocks, every block a new permutation of all its
documents, and one last block of as many as still fit.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtally.llm.common import small_side, stored
from streamtally.llm.sharding import SLICES, source_key

# Exponents tried in one pass over the sources, and passes.
CUTS, PASSES = 31, 4


def token_count(text: str):
    """Words of a text and one end mark."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def find_exponent(sources: DataFrame, entropy: float | None = None, repeats: float | None = None) -> float:
    """Bisect the exponent; ``sources`` has one row with ``tokens`` per source.

    ``entropy`` is the wanted entropy of the weights as a share of the
    greatest possible one, ``repeats`` the most times that any source may be
    used where the least repeated one is used once.  An entropy out of reach
    gives the nearest exponent in 0 to 1.
    """
    if (entropy is None) == (repeats is None):
        raise ValueError("give either entropy or repeats")
    low, high = 0.0, 1.0
    size = F.log(F.col("tokens"))
    top = sources.agg(F.max(size), F.count("*")).first()
    if not top[1]:
        return 1.0
    for _ in range(PASSES):
        tried = [low + (high - low) * (i + 1) / (CUTS + 1) for i in range(CUTS)]
        sums = []
        for a in tried:
            power = F.exp(a * (size - top[0]))
            used = (a - 1) * size
            sums += [F.sum(power), F.sum(power * a * (size - top[0])), F.max(used) - F.min(used)]
        found = sources.agg(*[c.alias(f"c{i}") for i, c in enumerate(sums)]).first()
        for i, a in enumerate(tried):
            total, weighted, used = found[3 * i:3 * i + 3]
            if entropy is None:
                enough = used > math.log(repeats)
            else:
                enough = math.log(total) - weighted / total > entropy * math.log(top[1])
            # Both fall as the exponent grows.
            if enough:
                low = a
            else:
                high = a
                break
    return high


def mix(rows: DataFrame, text: str = "text", source: str = "source", entropy: float | None = None,
        repeats: float | None = None, budget: int | None = None, seed: int = 0) -> DataFrame:
    """Repeat or thin out each source to its target weight.

    Returns ``row`` (a struct of the input columns, so no name can clash),
    ``weight`` (the source's), ``block`` (from 0) and ``place``, whose order
    within a source's block is that block's permutation.  ``budget`` is the
    number of tokens to fill; by default it is the least that uses every
    document at least once.  A null source is a source, null and empty texts
    count one token, equal rows are used equally often, an empty table gives
    no rows.
    """
    hashed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                         source_key(f"`{source}`").alias("s"), F.col(f"`{text}`").alias("text"),
                         F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in rows.columns]).alias("h"))
    hashed = hashed.withColumn("slice", F.shiftright("h", 64 - SLICES.bit_length() + 1))
    counted = hashed.select("s", "slice", "h", token_count("text").alias("tokens"))
    slices = stored(counted.groupBy("s", "slice").agg(F.sum("tokens").alias("tokens")), "mixing-slices")
    sources = stored(slices.groupBy("s").agg(F.sum("tokens").alias("tokens")), "mixing-sources")
    exponent = find_exponent(sources, entropy, repeats)
    weight = F.exp(exponent * F.log("tokens"))
    total, least, count = sources.agg(F.sum(weight), F.min(weight / F.col("tokens")), F.count("*")).first()
    # Tokens for one unit of weight.
    unit = budget / total if budget is not None and total else 1 / least if least else 0.0
    wanted = sources.select(
        "s", "tokens", (weight / F.lit(total or 1.0)).alias("weight"),
        # A hair more, lest rounding take the last document of a whole block.
        (weight * F.lit(unit) / F.col("tokens") + 1e-9).alias("times"))
    wanted = wanted.select("s", "weight", F.floor("times").alias("blocks"),
                           ((F.col("times") - F.floor("times")) * F.col("tokens")).alias("rest"))

    # The last block ends inside one slice of each source; only there are rows ordered.
    upto = F.sum("tokens").over(Window.partitionBy("s").orderBy("slice"))
    ends = (slices.withColumn("upto", upto).join(small_side(wanted, count), "s")
            .where((F.col("upto") > F.col("rest")) & (F.col("upto") - F.col("tokens") <= F.col("rest")))
            .select("s", "slice", "rest", (F.col("upto") - F.col("tokens")).alias("before")))
    used = F.col("before") + F.sum("tokens").over(Window.partitionBy("s").orderBy("h"))
    last = (counted.join(small_side(ends, count), ["s", "slice"])
            .select("s", "h", (used > F.col("rest")).alias("over"))
            .where("over").groupBy("s").agg(F.min("h").alias("end")))
    plan = stored(wanted.join(last, "s", "left"), "mixing-plan")

    blocks = F.col("blocks") + (F.col("h") < F.col("end")).cast("int")
    return (hashed.join(small_side(plan, count), "s")
            .select("row", "weight", "h", F.explode(F.sequence(F.lit(1), blocks)).alias("n"), blocks.alias("blocks"))
            .where("blocks > 0")
            .select("row", "weight", (F.col("n") - 1).cast("int").alias("block"),
                    F.xxhash64("n", "h").alias("place")))
