"""Mixing sources to target weights by repeating documents.

Sizes are summed per source, targets follow from the weights, and every document
is taken ``floor(rate)`` times plus once more with a probability equal to the
rate's fraction. A seeded hash starts the draws of a source, which then go through
its documents by size: each document has exactly its probability, and documents of
any size are taken in proportion, so even a small source comes near its target. All
steps are Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from geotally.llm.common import saved, small_side

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source that are drawn in one go, about.
STRATUM = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3) -> DataFrame:
    """Share the total size among sources by weight, none above ``max_repeats`` times its size.

    ``totals`` has one row per source: ``source, source_size``. Sources in code-point
    order, null last, take the weights in turn. What a full source leaves over goes to
    the others by weight. With sources ordered by the level at which they fill up, a
    source is full when filling all of them to its level takes no more than the total;
    the rest share what remains, so one pass replaces repeated resharing.
    """
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("level", F.col("source").asc_nulls_last())
    so_far = by_level.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    choices = F.array(*[F.lit(float(w)) for w in weights])
    rows = (totals
            .withColumn("weight", F.element_at(choices, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
            .withColumn("most", F.col("source_size").cast("double") * max_repeats)
            .withColumn("level", F.col("most") / F.col("weight"))
            .withColumn("total", F.sum("source_size").over(everything).cast("double"))
            .withColumn("other_weight", F.sum("weight").over(everything) - F.sum("weight").over(so_far))
            .withColumn("full", F.sum("most").over(so_far) + F.col("level") * F.col("other_weight") <= F.col("total"))
            .withColumn("left", F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(everything), F.lit(0.0)))
            .withColumn("open_weight", F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)))
    target = F.when(F.col("full"), F.col("most")).otherwise(F.col("left") * F.col("weight") / F.col("open_weight"))
    return rows.select("source", "source_size", target.alias("target"))


def seeded_uniform(key: Column, seed: int) -> Column:
    """A number in [0, 1) that depends only on the key and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) * F.lit(2.0 ** -53)


def mix_plan(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             source_column: str = "source", weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3,
             seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id, size, source_size, target, copies``, one row per document, with ``id``
    named as in the input. Null and empty texts have size 0; a null source is a source of
    its own; rows that repeat an identifier are drawn one by one. Texts are read once.
    """
    sizes = saved(documents.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"),
                                   word_count(F.col(text_column)).alias("size")), "sizes")
    totals = saved(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")), "totals")
    strata = totals.select(F.col("source").alias("name"), F.ceil(F.col("n") / STRATUM).alias("strata"))
    targets = source_targets(totals, weights, max_repeats).withColumnRenamed("source", "other")
    targets = small_side(saved(strata.join(targets, F.col("name").eqNullSafe(F.col("other"))).drop("other"), "targets"), 50_000)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    rated = (sizes.join(targets, F.col("source").eqNullSafe(F.col("name"))).withColumn("rate", rate)
             .withColumn("stratum", F.pmod(F.xxhash64(F.lit(seed), "id"), "strata")))
    nth = F.row_number().over(Window.partitionBy("source", "stratum").orderBy("size", F.xxhash64(F.lit(seed), "id"), "id"))
    drawn = rated.withColumn("whole", F.floor("rate")).withColumn("part", F.col("rate") - F.col("whole")).withColumn(
        "from", seeded_uniform(F.concat_ws("/", "source", "stratum"), seed) + (nth - 1) * F.col("part"))
    copies = F.col("whole") + F.floor(F.col("from") + F.col("part")) - F.floor("from")
    return drawn.select(F.col("id").alias(id_column), "size", "source_size", "target", copies.cast("long").alias("copies"))


def mixed_documents(documents: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The mix itself: each document's row as often as ``mix_plan`` takes it, columns unchanged.

    Rows that repeat an identifier are all taken as often as the one taken most.
    """
    plan = mix_plan(documents, id_column, **options)
    plan = plan.groupBy(F.col(id_column).alias("key")).agg(F.max("copies").alias("copies"))
    other = small_side(saved(plan.where("copies <> 1"), "copies"))
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("id"))
    times = F.coalesce("copies", F.lit(1)).cast("int")
    return (rows.join(other, F.col("id").eqNullSafe(F.col("key")), "left")
            .select("row", F.explode(F.array_repeat(F.lit(True), times))).select("row.*"))
