"""Chat logs: collapse of cumulative snapshots, then rendering.

A client that logs the whole conversation after every turn leaves many conversations that
are only the beginning of a longer one. Every turn's digest is tagged with its place, and
the running exclusive-or of these digests is a rolling hash of each prefix. A conversation
whose full hash is a proper prefix of another goes, by an anti-join on hashes alone; of
equal conversations the smallest identifier stays. Only what is left is rendered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from geotally.llm.common import saved

HASHES = ["n_turns", "hash_a", "hash_b"]


def turn_rows(conversations: DataFrame) -> DataFrame:
    """Distinct turns with a 128-bit digest of role and text, in two halves."""
    content = F.struct(F.col("role").alias("role"), F.col("text").alias("text"))
    return conversations.select("conv_id", "turn", "role", "text", F.xxhash64(F.lit(1), content).alias("a"),
                                F.xxhash64(F.lit(2), F.length("text"), content).alias("b"))


def prefixes(conversations: DataFrame) -> DataFrame:
    """A row per turn: the number of turns so far, their rolling hash, and whether the chat ends."""
    rows = turn_rows(conversations).select("conv_id", "turn", "a", "b").distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "a", "b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.withColumn("n_turns", F.row_number().over(order)).withColumn("ends", F.lead(F.lit(1)).over(order).isNull())
    return placed.select("conv_id", "n_turns", "ends", *[
        F.bit_xor(F.xxhash64("n_turns", c, other)).over(so_far).alias(f"hash_{c}") for c, other in (("a", "b"), ("b", "a"))])


def longest_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations that begin no longer one: ``conv_id, n_turns, n_logged`` (equal logs)."""
    rows = saved(prefixes(conversations), "prefixes")
    whole = rows.where("ends").groupBy(*HASHES).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_logged"))
    begun = rows.where("not ends").select(*HASHES).distinct()
    return whole.join(begun, HASHES, "left_anti").select("conv_id", "n_turns", "n_logged")


def render_conversations(conversations: DataFrame, begin: str = "<|", middle: str = "|>\n", end: str = "\n") -> DataFrame:
    """The longest logged conversations as training text, one row each.

    Turns are ordered by number, null last; turns of one number by a digest of their content;
    repeated rows count once. A null text is empty and a null role is ``unknown``. Where a
    turn's own text holds the ``begin`` mark, a space breaks the mark, so that no text can pass
    for a turn. Turns with a null ``conv_id`` form one conversation. Other columns are ignored.
    Returns ``conv_id, n_turns, n_logged, text``.
    """
    kept = saved(longest_conversations(conversations), "longest")
    kept = kept.withColumnRenamed("conv_id", "kept_id")
    turns = turn_rows(conversations).join(kept, F.col("conv_id").eqNullSafe(F.col("kept_id")))
    content = F.replace(F.coalesce("text", F.lit("")), F.lit(begin), F.lit(f"{begin[:1]} {begin[1:]}"))
    rendered = F.concat(F.lit(begin), F.coalesce("role", F.lit("unknown")), F.lit(middle), content, F.lit(end))
    turn = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "a", "b", rendered.alias("text"))
    return (turns.groupBy("conv_id", "n_turns", "n_logged").agg(F.sort_array(F.collect_set(turn)).alias("turns"))
            .select("conv_id", "n_turns", "n_logged", F.array_join("turns.text", "").alias("text")))
