"""Near-duplicate texts by a chosen-path join on word shingles.

Texts are joined when the Jaccard similarity of their shingle sets reaches a threshold.

1. Texts of equal shingle sets form a class, represented by its smallest identifier. Each
   class gets a sketch of min-hashed shingles, a sample of its set on which two sets agree
   as often as they are similar.
2. A run splits all classes by one sampled shingle, the sets of a large bucket by another
   one, and so on. Small buckets are compared by brute force on sketches. A similar pair
   shares each choice with a probability of at least the threshold, so runs are repeated
   for a class until the chance that all of them parted a pair falls below the target.
   No two choices use the same min-hash, so that runs are independent: when a sketch is used
   up, the classes that need more runs get a new one.
3. The recall is measured: sets drawn at random are compared with all others, and if too many
   similar ones are in another group, further runs follow.
4. The candidate groups are verified on the exact shingle sets of their texts, in blocks of
   bounded size. This gives each class's links and the final groups.

A large bucket that keeps most of its parent's sets after another choice holds sets that are
similar to each other; it becomes a candidate group as it is, without comparisons. So does one
that is still large at the last level. Nothing is capped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from geotally.llm.common import saved, small_side, table_of
from geotally.llm.components import connected_components, local_roots
from geotally.llm.shingles import mixed, shingle_sets
from geotally.llm.tokens import text_groups

SKETCH = 128      # min-hashes per set
BUCKET = 300      # sets compared by brute force at most
LEVELS = 8        # choices in a path at most
BLOCK = 800       # sets verified against each other at once
RUNS = 8          # runs between two looks at the recall
SKETCH_RUNS = SKETCH // LEVELS  # runs that a sketch has min-hashes for
AUDITED = 500     # sets compared with all others to measure the recall

SETS = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("sketch", pa.binary())])
SETS_SQL = "id long, n_shingles long, set_a long, set_b long, sketch binary"


def sketched(size: int, number: int = 0):
    """Per text: the number of shingles, a 128-bit hash of their set and its sketch of a number."""
    factors = mixed(np.arange(1, SKETCH + 1, dtype=np.uint64) + np.uint64(SKETCH * number)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, texts in text_groups(batch.column(1).to_pylist()):
                hashes, at = shingle_sets(texts, size)
                n_shingles = np.diff(at)
                full = np.flatnonzero(n_shingles)
                starts = at[:-1][full]
                sums, least = np.zeros((2, len(texts)), np.uint64), np.zeros((len(texts), SKETCH), np.uint32)
                if len(full):
                    sums[0, full] = np.add.reduceat(hashes, starts)
                    sums[1, full] = np.add.reduceat(mixed(hashes), starts)
                    for k, factor in enumerate(factors):
                        least[full, k] = np.minimum.reduceat(((hashes ^ (hashes >> np.uint64(k % 29 + 3))) * factor) >> np.uint64(32), starts)
                yield table_of({"id": names[first:first + len(texts)], "n_shingles": n_shingles, "set_a": sums[0].view(np.int64),
                                "set_b": sums[1].view(np.int64), "sketch": [row.tobytes() for row in least]}, SETS)

    return sketch


def chosen_paths(runs: range):
    """For each run the hashes of a set's path after every choice: ``id, run, path``."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint32).reshape(-1, SKETCH).astype(np.uint64)
            for run in runs:
                path, steps = np.full(len(sketch), run + 1, np.uint64), []
                for level in range(LEVELS):
                    path = mixed(path * np.uint64(3) + mixed(sketch[:, run % SKETCH_RUNS * LEVELS + level] + np.uint64(level)))
                    steps.append(path.view(np.int64))
                flat = np.column_stack(steps).ravel()
                lists = pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, LEVELS, dtype=np.int32), flat)
                yield pa.RecordBatch.from_arrays([batch["id"], lists], names=["id", "path"])

    return choose


def linked_in_bucket(least_equal: int):
    """Brute force on the sketches of one bucket: an edge from each similar set to its group's first."""

    def compare(rows: pa.Table) -> pa.Table:
        ids = rows["id"].to_numpy()
        sketch = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint32).reshape(-1, SKETCH).astype(np.uint8)
        order = np.argsort(ids)
        ids, sketch = ids[order], sketch[order]
        pairs = [(i, i + 1 + np.flatnonzero((sketch[i + 1:] == sketch[i]).sum(axis=1) >= least_equal)) for i in range(len(ids) - 1)]
        b = np.concatenate([p for _, p in pairs]) if pairs else np.zeros(0, np.int64)
        a = np.repeat([i for i, _ in pairs], [len(p) for _, p in pairs]).astype(np.int64)
        root = local_roots(len(ids), a, b)
        other = root != np.arange(len(ids))
        return pa.table({"a": ids[other], "b": ids[root[other]]})

    return compare


def measured_recall(sets: DataFrame, groups: DataFrame, similarity: float) -> float:
    """The share of similar sets that are in one group, over all partners of ``AUDITED`` random sets.

    Sets count as similar if their sketches agree in that share of places.
    """
    grouped = sets.select("id", "sketch").join(small_side(groups), F.col("id") == F.col("node"), "left").select(
        "id", F.coalesce("component", "id").alias("component"), "sketch")
    audited = grouped.orderBy(F.xxhash64(F.lit("audit"), "id")).limit(AUDITED).collect()
    least_equal = math.ceil(SKETCH * similarity)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        similar = together = 0
        for batch in batches:
            ids, component = batch["id"].to_numpy(), batch["component"].to_numpy()
            places = np.frombuffer(b"".join(batch["sketch"].to_pylist()), np.uint32).reshape(-1, SKETCH).astype(np.uint8).T.copy()
            for row in audited:
                own = np.frombuffer(row.sketch, np.uint32).astype(np.uint8)
                partner = ((places == own[:, None]).sum(axis=0, dtype=np.uint8) >= least_equal) & (ids != row.id)
                similar += int(partner.sum())
                together += int((partner & (component == row.component)).sum())
        yield pa.RecordBatch.from_pydict({"similar": [similar], "together": [together]})

    total = grouped.mapInArrow(count, "similar long, together long").agg(F.sum("similar"), F.sum("together")).first()
    return total[1] / total[0] if total[0] else 1.0


def candidate_edges(sets: DataFrame, texts: DataFrame, shingle_words: int, similarity: float, recall: float,
                    number: int = 0) -> tuple[DataFrame, int]:
    """Edges that connect every pair of similar sets with probability ``recall`` at least.

    ``number`` is the first sketch to use; the next unused one is returned too.
    """
    same_set = ["id", "set_a", "set_b", "n_shingles"]

    def sketched_again(ids: DataFrame, number: int) -> DataFrame:
        again = texts.join(small_side(ids), "id").select("id", "text").mapInArrow(sketched(shingle_words, number), SETS_SQL)
        return saved(again.join(sets.select(*same_set), same_set).select("id", "sketch").dropDuplicates(["id"]), "active")

    spread = math.sqrt(similarity * (1 - similarity) / SKETCH)
    compare = linked_in_bucket(math.floor(SKETCH * (similarity - 4 * spread)))
    active = sketched_again(sets.select("id"), number) if number else sets.select("id", "sketch")
    run, missed, found = number * SKETCH_RUNS, None, None
    while True:
        paths = saved(active.mapInArrow(chosen_paths(range(run, run + RUNS)), "id long, path array<long>"), "paths")
        rows, small, dense, deeper = paths.withColumn("parent", F.lit(None).cast("long")), [], [], []
        for level in range(1, LEVELS + 1):
            keyed = rows.withColumn("bucket", F.element_at("path", level))
            similar = F.lit(level == LEVELS) | F.coalesce(F.col("n") >= similarity * F.col("parent"), F.lit(False))
            kind = F.when(F.col("n") <= BUCKET, "small").when(similar, "dense").otherwise("large")
            sizes = saved(keyed.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("first"), F.max("parent").alias("parent"))
                          .where("n > 1").select("bucket", "n", "first", kind.alias("kind")), "buckets")
            number = {r.kind: r[1] for r in sizes.groupBy("kind").count().collect()}
            shared = saved(keyed.drop("parent").join(small_side(sizes, count=sum(number.values())), "bucket"), "shared")
            small.append(shared.where("kind = 'small'").select("bucket", "id"))
            if "dense" in number:
                dense.append(shared.where("kind = 'dense' and id <> first").select(F.col("id").alias("a"), F.col("first").alias("b")))
            if "large" not in number:
                break
            rows = shared.where("kind = 'large'").select("id", "path", F.col("n").alias("parent"))
            deeper.append(rows.select("id", F.lit(level).alias("level")))
        compared = (reduce(DataFrame.unionByName, small).join(active, "id")
                    .groupBy("bucket").applyInArrow(compare, "a long, b long"))
        edges = saved(reduce(DataFrame.unionByName, dense, compared).distinct(), "links")
        found = edges if found is None else found.unionByName(edges)
        run += RUNS
        if not deeper:
            break
        # A pair that stays together for k choices in a run does so with probability similarity**k.
        chance = lambda k: F.log(1 - F.pow(F.lit(similarity), k))
        more = reduce(DataFrame.unionByName, deeper).select("id", (chance(F.col("level") + 1) - chance(F.col("level"))).alias("log_miss"))
        every = active.select("id", F.lit(RUNS * math.log(1 - similarity)).alias("log_miss")).unionByName(more)
        missed = every if missed is None else missed.unionByName(every)
        missed = saved(missed.groupBy("id").agg(F.sum("log_miss").alias("log_miss")), "missed")
        still = missed.where(F.col("log_miss") > math.log(1 - recall)).select("id")
        if run % SKETCH_RUNS == 0:
            active = sketched_again(saved(still, "still"), run // SKETCH_RUNS)
        else:
            active = saved(active.join(still, "id"), "active")
        if not active.head(1):
            break
    return found, math.ceil(run / SKETCH_RUNS)


def with_shingles(size: int):
    """Replace the last column, the text, by its sorted shingle hashes."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_groups(batch.column(batch.num_columns - 1).to_pylist()):
                hashes, at = shingle_sets(texts, size)
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], pa.array([hashes[a:b].tobytes() for a, b in zip(at, at[1:])])],
                                                 names=[*batch.schema.names[:-1], "shingles"])

    return shingle


def verified_links(similarity: float):
    """Exact similarities between the sets of one block, or of two blocks of one group."""

    def verify(rows: pa.Table) -> pa.Table:
        order = np.lexsort((rows["id"].to_numpy(), rows["block"].to_numpy()))
        rows = rows.take(pa.array(order))
        ids, block, weight = (rows[c].to_numpy() for c in ("id", "block", "weight"))
        sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].to_pylist()]
        size = np.array([len(s) for s in sets])
        _, code, number = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner = np.repeat(np.arange(len(ids)), size)
        shared = number[code] > 1
        column = (np.cumsum(number > 1) - 1)[code[shared]]
        owner, by_column = owner[shared], np.argsort(column, kind="stable")
        owner, column = owner[by_column], column[by_column]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for first in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, (first, first + 4096))
            has = np.zeros((len(ids), 4096), np.float32)
            has[owner[a:b], column[a:b] - first] = 1
            common += has @ has.T
        linked = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-3
        np.fill_diagonal(linked, False)
        if block[0] != block[-1]:  # pairs within a block are another task's
            linked &= block[:, None] != block[None, :]
        a, b = np.nonzero(linked)
        root = local_roots(len(ids), a, b)
        return pa.table({"id": ids, "links": linked @ weight, "root": ids[root]})

    return verify


def near_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = 0.8,
               shingle_words: int = 5, recall: float = 0.999) -> DataFrame:
    """For every document its near-duplicate group and its number of links.

    Words end at white space and are compared in lower case. Texts of fewer than
    ``shingle_words`` words have one shingle; null texts and texts without words link with
    nothing. Rows that repeat an identifier count as copies; null identifiers link with nothing.
    ``recall`` is the share of similar pairs found at least, by calculation and as measured.

    Returns ``id, group_id, n_links, kept``, one row per document: the smallest identifier
    reachable by links, the number of other documents with a similarity of at least
    ``similarity``, and whether the document stays for its group.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    every = saved(texts.mapInArrow(sketched(shingle_words), SETS_SQL), "sketches")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = saved(every.where("n_shingles > 0 and id is not null").groupBy(*same_set)
                    .agg(F.min("id").alias("class_id"), F.count("*").alias("copies")), "classes")
    sets = saved(every.where("n_shingles > 0").join(classes.select(F.col("class_id").alias("id")), "id").dropDuplicates(["id"]), "sets")
    edges, number = candidate_edges(sets, texts, shingle_words, similarity, recall)
    groups = saved(connected_components(edges), "groups")
    while measured_recall(sets, groups, similarity) < recall:
        more, number = candidate_edges(sets, texts, shingle_words, similarity, recall, number)
        edges = edges.unionByName(more)
        groups = saved(connected_components(edges), "groups")
    members = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    members = members.join(classes, F.col("node") == F.col("class_id")).select("node", "component", "copies")
    number = members.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = saved(members.join(number, "component").withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")), "members")
    rows = texts.join(small_side(members), F.col("id") == F.col("node")).dropDuplicates(["id"]).select(
        "id", "component", "block", "blocks", F.col("copies").alias("weight"), "text")
    shingled = rows.mapInArrow(with_shingles(shingle_words), "id long, component long, block int, blocks int, weight long, shingles binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    paired = shingled.select("*", other).select(
        "component", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "id", "block", "weight", "shingles")
    verified = saved(paired.groupBy("component", "x", "y").applyInArrow(verified_links(similarity), "id long, links long, root long"), "verified")
    links = verified.groupBy("id").agg(F.sum("links").alias("links")).select(F.col("id").alias("linked"), "links")
    final = connected_components(verified.select("id", "root"))
    facts = saved(classes.join(links, F.col("class_id") == F.col("linked"), "left").join(final, F.col("class_id") == F.col("node"), "left")
                  .select(*same_set, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                          F.coalesce("component", "class_id").alias("group_id")).where("n_links > 0"), "facts")
    group_id = F.coalesce("group_id", "id")
    return every.select("id", *same_set).join(facts, same_set, "left").select(
        F.col("id").alias(id_column), group_id.alias("group_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.col("id").eqNullSafe(group_id).alias("kept"))
