"""Narrowing a large table to rows whose 64-bit key may be in a set.

The set becomes a bitmap of fixed size, held as 64-bit words in a table small
enough to broadcast whatever the set's size.  Rows outside the set that pass
by chance are told apart by the join that follows; the filter only keeps most
rows, and their texts, out of its shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 23  # at most 131,072 words


def key_bitmap(keys: DataFrame, column: str = "key") -> DataFrame:
    """Bitmap (word, bits) of the keys in ``column``; null keys are left out."""
    at = F.pmod(F.col(column), F.lit(FILTER_BITS))
    return (keys.select(F.floor(at / 64).alias("word"), (at % 64).cast("int").alias("bit"))
            .filter("word is not null").groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits")))


def possible(df: DataFrame, bitmap: DataFrame, key: Column, wanted: bool = True) -> DataFrame:
    """Rows of ``df`` whose key may be in the set, or with ``wanted=False``
    the others, which certainly are not."""
    at = F.pmod(key, F.lit(FILTER_BITS))
    words = F.broadcast(bitmap.select(F.col("word").alias("_word"), F.col("bits").alias("_bits")))
    joined = df.withColumn("_at", at).join(words, F.floor(F.col("_at") / 64) == F.col("_word"),
                                           "inner" if wanted else "left")
    bit = F.coalesce(F.expr("getbit(_bits, cast(_at % 64 as int))"), F.lit(0))
    return joined.filter(bit == int(wanted)).select(*df.columns)


def with_items(texts: DataFrame, items: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
    """Joins ``texts`` (with ``key``) with ``items`` (``key`` and more) gathered
    per key into the array column ``name``.  Returns the texts that have items,
    and those that have none, which stay where they are; a few of the latter
    may come with the former, their array null."""
    rest = [c for c in items.columns if c != "key"]
    items = items.groupBy("key").agg(F.collect_list(F.struct(*rest)).alias(name)).checkpoint()
    bitmap = key_bitmap(items).checkpoint()
    touched = possible(texts, bitmap, F.col("key")).join(items, "key", "left").select(*texts.columns, name)
    others = possible(texts, bitmap, F.col("key"), wanted=False).withColumn(
        name, F.lit(None).cast(items.schema[name].dataType))
    return touched, others


def map_with_spans(texts: DataFrame, spans: DataFrame, run: Callable, schema: str) -> DataFrame:
    """Applies ``run`` to all rows of ``texts``, each with the ``spans`` (key,
    first, last) of its key as an array, null where it has none."""
    touched, others = with_items(texts, spans, "spans")
    return others.mapInArrow(run, schema).unionByName(touched.mapInArrow(run, schema))
