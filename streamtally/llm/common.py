"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from streamtally.plans.common import work_dir
from streamtally.sources.tables import table_path

# Largest number of rows of a lookup table that is broadcast; a larger one is
# joined by a shuffle.
BROADCAST_ROWS = 100_000

# Maps UTF-8 bytes for word splitting: A-Z to lower case, letters, digits and
# all bytes of non-ASCII characters to themselves, everything else to a space.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
    for b in range(256)
)


def lower_words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased."""
    return text.translate(WORD_BYTES).split()


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A named table of a folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back.

    What follows then starts from files every executor can read, so a lost
    executor costs only its own tasks, and Spark knows the table's real size.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int) -> DataFrame:
    """``df`` marked for broadcast if its counted ``rows`` are few, else as it is."""
    return F.broadcast(df) if rows <= BROADCAST_ROWS else df


def annotate(rows: DataFrame, text: str, work: Callable[[list[bytes | None]], list],
             result: DataType, keep: list[str] | None = None) -> DataFrame:
    """Run ``work`` on batches of a text column, given as UTF-8 bytes.

    Returns ``row`` (a struct of the columns in ``keep``, or all) and
    ``result`` (what ``work`` returned for that row).  The input row travels
    inside a struct, so its column names cannot clash with the result.
    """
    keep = rows.columns if keep is None else keep
    inside = text in keep
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                         *([] if inside else [F.col(f"`{text}`").alias("text")]))
    schema = StructType([packed.schema["row"], StructField("result", result)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column(0)
            texts = row.field(keep.index(text)) if inside else batch.column(1)
            values = work(texts.cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [row, pa.array(values, arrow.field("result").type)], names=["row", "result"])

    return packed.mapInArrow(run, schema)
