"""Near-duplicate vectors, found through a flat proximity graph.

1. Equal vectors of a label form one node.
2. Every node joins the shards of its nearest centres, which are nodes taken by hash. Each shard
   links its nodes to near ones by robust pruning: a candidate is skipped when a neighbour
   already chosen is clearly closer to it. The lists of a node from all of its shards are united.
3. Each shard then searches for its own nodes, on the united lists and including neighbours
   from other shards: greedily from the shard's medoid, then outwards through every node
   within range. Nodes connected by what is found are compared pair by pair, in blocks of bounded
   size, so that each link counts for both of its nodes, whichever of them found it.
4. Recall is audited in every run. Probes are planted beside sampled nodes, so there is something
   to find even where links are rare, and the links of other sampled nodes are counted by brute
   force. If too many are missed, the graph is built again with more overlap, candidates and
   links, until it holds every near node.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from geotally.llm.common import saved, small_side
from geotally.llm.components import connected_components, local_roots

SHARD = 4000        # nodes per centre, about
MOST_CENTRES = 4096
CANDIDATES = 32     # nearest nodes considered for links at first
DEGREE = 14         # links kept per node and shard
SLACK = 1.1         # how much closer a chosen neighbour must be to make a candidate redundant
BEAM = 16           # nodes kept by the greedy search
MARGIN = 0.06       # the search goes on through nodes this far outside the range
AUDITED = 500       # nodes whose links are counted by brute force
PROBES = 300        # vectors planted near other nodes
PROBE = 0.3         # where their cosine lies between the least one of a link and 1
ROWS = 512          # queries handled at once
BLOCK = 16 << 20    # bytes of vectors compared with each other at once
PAIRS = 1 << 22     # links held before they are merged into components

NODE_SQL = "id long, space long, unit binary"


def units(raw: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(raw), np.float64).reshape(len(raw), -1)


def normalised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length one in double precision; those without a direction are left out."""
    for batch in batches:
        rows = []
        for id_, space, values in zip(*(c.to_pylist() for c in batch.columns)):
            if values and None not in values:
                vector = np.array(values, np.float64)
                largest = np.abs(vector).max()
                if 0 < largest < math.inf:
                    vector = vector / largest
                    rows.append((id_, space, (vector / np.linalg.norm(vector)).tobytes()))
        ids, spaces, vectors = zip(*rows) if rows else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(spaces, pa.int64()), pa.array(vectors, pa.binary())], names=["id", "space", "unit"])


def nearest_centres(centres: dict[int, np.ndarray], overlap: int):
    """Each node's shards, the nearest centre first: ``shard, home`` beside the node."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = batch["unit"].to_pylist()
            size = np.array([len(u) for u in unit])
            for width in np.unique(size):
                rows = np.flatnonzero(size == width)
                near = centres.get(int(width))
                if near is None:
                    order = np.zeros((len(rows), 1), np.int64)
                else:
                    order = np.argsort(-units([unit[i] for i in rows]) @ near.T, axis=1, kind="stable")[:, :overlap]
                each = order.shape[1]
                taken = batch.take(pa.array(np.repeat(rows, each)))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(order.ravel().astype(np.int32)), pa.array(np.tile(np.arange(each) == 0, len(rows)))],
                    names=[*taken.schema.names, "shard", "home"])

    return assign


def pruned_links(candidates: int, degree: int):
    """The links of one shard's nodes, in both directions: ``id, near``."""

    def link(rows: pa.Table) -> pa.Table:
        ids, x = rows["id"].to_numpy(), units(rows["unit"].to_pylist())
        number = min(candidates, len(ids) - 1)
        pairs = [np.zeros((0, 2), np.int64)]
        for first in range(0, len(ids) if number > 0 else 0, ROWS):
            own = np.arange(first, min(first + ROWS, len(ids)))
            similar = x[own] @ x.T
            similar[np.arange(len(own)), own] = -2
            near = np.argpartition(-similar, number - 1, axis=1)[:, :number]
            near = np.take_along_axis(near, np.argsort(-np.take_along_axis(similar, near, 1), axis=1), 1)
            far = 1 - np.take_along_axis(similar, near, 1)
            open_, chosen = np.ones(near.shape, bool), np.zeros(near.shape, bool)
            for k in range(number):
                take = open_[:, k] & (chosen.sum(axis=1) < degree)
                chosen[:, k] = take
                between = 1 - np.einsum("rd,rkd->rk", x[near[:, k]], x[near])
                open_ &= ~(take[:, None] & (SLACK * between <= far))
            row, k = np.nonzero(chosen)
            pairs.append(np.column_stack([own[row], near[row, k]]))
        links = np.concatenate(pairs)
        links = np.unique(np.concatenate([links, links[:, ::-1]]), axis=0)
        starts = np.searchsorted(links[:, 0], np.arange(len(ids) + 1)).astype(np.int32)
        return pa.table({"id": ids, "near": pa.ListArray.from_arrays(starts, ids[links[:, 1]])})

    return link


def expanded(queries: np.ndarray, nodes: np.ndarray, starts: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (query, neighbour) pairs of some (query, node) pairs."""
    number = starts[nodes + 1] - starts[nodes]
    at = np.repeat(starts[nodes], number) + np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
    return np.repeat(queries, number), links[at]


def search(x: np.ndarray, asked: np.ndarray, starts: np.ndarray, links: np.ndarray, similarity: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes within range of the asked nodes: pairs of positions."""
    medoid = int(np.argmax(x @ x.mean(axis=0)))
    own = np.arange(len(asked))
    seen = np.zeros((len(asked), len(x)), bool)
    seen[:, medoid] = True
    beam = np.full((len(asked), width), medoid)
    value = np.full((len(asked), width), -2.0)
    value[:, 0] = x[asked] @ x[medoid]
    spent = np.ones((len(asked), width), bool)
    spent[:, 0] = False
    active = own
    while len(active):  # greedy: open each query's best node until all in its beam are open
        best = np.argmax(np.where(spent[active], -3.0, value[active]), axis=1)
        spent[active, best] = True
        query, node = expanded(active, beam[active, best], starts, links)
        new = ~seen[query, node]
        query, node = query[new], node[new]
        seen[query, node] = True
        similar = np.einsum("nd,nd->n", x[asked[query]], x[node])
        good = similar > value[query].min(axis=1)
        query, node, similar = query[good], node[good], similar[good]
        order = np.lexsort((-similar, query))
        query, node, similar = query[order], node[order], similar[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        query, node, similar, rank = (v[rank < width] for v in (query, node, similar, rank))
        more = np.full((len(asked), width), -2.0)
        other = np.zeros((len(asked), width), np.int64)
        more[query, rank], other[query, rank] = similar, node
        rows = np.unique(query)
        values = np.concatenate([value[rows], more[rows]], axis=1)
        order = np.argsort(-values, axis=1, kind="stable")[:, :width]
        value[rows] = np.take_along_axis(values, order, 1)
        beam[rows] = np.take_along_axis(np.concatenate([beam[rows], other[rows]], axis=1), order, 1)
        spent[rows] = np.take_along_axis(np.concatenate([spent[rows], more[rows] == -2.0], axis=1), order, 1)
        active = active[~spent[active].all(axis=1)]
    inside = value >= similarity - MARGIN
    query, node = np.r_[np.nonzero(inside)[0], own], np.r_[beam[inside], asked]  # the query is a node too
    reached = np.zeros_like(seen)
    reached[query, node] = True
    query, node = np.nonzero(reached)
    while len(query):  # outwards through all nodes within range
        query, node = expanded(query, node, starts, links)
        new = ~reached[query, node]
        query, node = np.unique(np.column_stack([query[new], node[new]]), axis=0).T
        near = np.einsum("nd,nd->n", x[asked[query]], x[node]) >= similarity - MARGIN
        query, node = query[near], node[near]
        reached[query, node] = True
    query, node = np.nonzero(reached)
    exact = (np.einsum("nd,nd->n", x[asked[query]], x[node]) >= similarity) & (asked[query] != node)
    return asked[query[exact]], node[exact]


def searched(similarity: float, beam: int):
    """Nodes that the search of one shard connects: ``id, root``."""

    def find(rows: pa.Table) -> pa.Table:
        ids, x = rows["id"].to_numpy(), units(rows["unit"].to_pylist())
        near = rows["near"].combine_chunks()
        number = near.value_lengths().to_numpy()
        order = np.argsort(ids)
        linked = near.flatten().to_numpy()
        at = order[np.minimum(np.searchsorted(ids, linked, sorter=order), len(ids) - 1)]
        here = ids[at] == linked
        owner = np.repeat(np.arange(len(ids)), number)[here]
        starts, links = np.searchsorted(owner, np.arange(len(ids) + 1)), at[here]
        asked = np.flatnonzero(rows["home"].to_numpy())
        found = [search(x, asked[i:i + ROWS], starts, links, similarity, beam) for i in range(0, len(asked), ROWS)]
        a, b = (np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))
        root = local_roots(len(ids), a, b)
        other = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"id": ids[other], "root": ids[root[other]]})

    return find


def verified_links(similarity: float):
    """All links within one block, or between two blocks of one group: ``id, links, root``."""

    def verify(rows: pa.Table) -> pa.Table:
        rows = rows.take(pa.array(np.lexsort((rows["id"].to_numpy(), rows["block"].to_numpy()))))
        ids, block, weight = (rows[c].to_numpy() for c in ("id", "block", "copies"))
        x = units(rows["unit"].to_pylist())
        rough = x.astype(np.float32)
        unsure = (x.shape[1] + 4) * 2.0 ** -23  # bounds the rounding error of single precision
        second = int(np.searchsorted(block, block[0], "right"))
        two = second < len(ids)  # pairs within a block are another task's
        links, root, held, waiting = np.zeros(len(ids)), np.arange(len(ids)), [], 0
        for first in range(0, second, ROWS // 4):
            start = second if two else first
            similar = rough[first:min(first + ROWS // 4, second)] @ rough[start:].T
            a, b = np.nonzero(similar >= similarity - unsure)
            close = similar[a, b] <= similarity + unsure
            a, b = a + first, b + start
            good = a < b
            check = np.flatnonzero(good & close)
            for i in range(0, len(check), 1 << 16):
                part = check[i:i + (1 << 16)]
                good[part] = np.einsum("nd,nd->n", x[a[part]], x[b[part]]) >= similarity
            a, b = a[good], b[good]
            links += np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
            held.append((a, b))
            waiting += len(a)
            if waiting > PAIRS or first + ROWS // 4 >= second:
                held.append((np.arange(len(ids)), root))
                root = local_roots(len(ids), *(np.concatenate([h[k] for h in held]) for k in (0, 1)))
                held, waiting = [], 0
        said = np.flatnonzero(links)
        return pa.table({"id": ids[said], "links": links[said].astype(np.int64), "root": ids[root[said]]})

    return verify


def compared(nodes: DataFrame, similarity: float) -> DataFrame:
    """All links between nodes of equal ``space``, ``part`` and length: ``id, links, root``."""
    keys = ["space", "width", "part"]
    nodes = nodes.withColumn("width", F.length("unit"))
    number = saved(nodes.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
                   .select(*keys, F.ceil(F.col("n") * F.col("width") / BLOCK).cast("int").alias("blocks")), "sizes")
    placed = nodes.join(small_side(number), keys).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *keys, F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"), "id", "block", "copies", "unit")
    return saved(paired.groupBy(*keys, "x", "y").applyInArrow(verified_links(similarity), "id long, links long, root long"), "verified")


def brute_force_links(nodes: DataFrame, sample: list, similarity: float) -> dict[int, int]:
    """The true number of links of sampled nodes, from one pass over all nodes."""
    groups = {}
    for row in sample:
        groups.setdefault((row.space, len(row.unit)), []).append(row)
    groups = {key: (np.array([r.id for r in rows]), units([bytes(r.unit) for r in rows])) for key, rows in groups.items()}

    def count(batches):
        for batch in batches:
            ids, space, unit, copies = batch["id"].to_numpy(), batch["space"].to_numpy(), batch["unit"].to_pylist(), batch["copies"].to_numpy()
            size = np.array([len(u) for u in unit])
            for (own, width), (asked, x) in groups.items():
                rows = np.flatnonzero((space == own) & (size == width))
                if len(rows):
                    linked = (x @ units([unit[i] for i in rows]).T >= similarity) & (asked[:, None] != ids[rows])
                    yield pa.RecordBatch.from_pydict({"id": asked, "links": linked @ copies[rows]})

    found = nodes.mapInArrow(count, "id long, links long").groupBy("id").agg(F.sum("links").alias("links"))
    return {r.id: r.links for r in found.collect()}


def sampled(nodes: DataFrame, purpose: str, number: int) -> list:
    """Nodes in an order by hash that is independent for each purpose."""
    return nodes.withColumn("place", F.xxhash64(F.lit(purpose), "id")).orderBy("place", "id").limit(number).collect()


def planted_probes(nodes: DataFrame, similarity: float) -> dict[int, tuple]:
    """Vectors in range of sampled nodes: for each new identifier its node, space and vector."""
    lowest = nodes.agg(F.min("id")).first()[0]
    cosine, rng = similarity + PROBE * (1 - similarity), np.random.default_rng(0)
    probes = {}
    for i, row in enumerate(sampled(nodes, "probe", PROBES)):
        vector = units([bytes(row.unit)])[0]
        aside = rng.normal(size=len(vector))
        aside -= (aside @ vector) * vector
        length = np.linalg.norm(aside)
        if length > 1e-9:  # vectors of one component have nothing beside them
            probe = cosine * vector + math.sqrt(1 - cosine ** 2) * aside / length
            probes[lowest - 1 - i] = (row.id, row.space, (probe / np.linalg.norm(probe)).tobytes())
    return probes


def linked_by_graph(nodes: DataFrame, similarity: float, overlap: int, least_recall: float) -> DataFrame:
    """All links found through the graph: ``id, links, root``."""
    number = nodes.count()
    centres: dict[int, list[bytes]] = {}
    for row in sampled(nodes, "centre", min(MOST_CENTRES, math.ceil(number / SHARD))):
        centres.setdefault(len(row.unit), []).append(bytes(row.unit))
    matrices = {width: units(rows) for width, rows in centres.items()}
    probes = planted_probes(nodes, similarity)
    truth = brute_force_links(nodes, sampled(nodes, "audit", AUDITED), similarity)
    planted = nodes.sparkSession.createDataFrame([(i, space, bytearray(unit)) for i, (_, space, unit) in probes.items()], NODE_SQL)
    every = saved(nodes.select("id", "space", "unit").unionByName(planted), "probed")
    effort = 1
    while True:
        placed = saved(every.mapInArrow(nearest_centres(matrices, overlap * effort), f"{NODE_SQL}, shard int, home boolean"), "shards")
        width = F.length("unit").alias("width")
        lists = placed.groupBy("space", "shard", width).applyInArrow(pruned_links(CANDIDATES * effort, DEGREE * effort), "id long, near array<long>")
        graph = saved(lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")), "graph")
        members = placed.select("space", "shard", width, "id", "home")
        beyond = members.where("home").join(graph, "id").select("space", "shard", "width", F.explode("near").alias("id"), F.lit(False).alias("home"))
        members = members.unionByName(beyond).groupBy("space", "shard", "width", "id").agg(F.max("home").alias("home"))
        found = (members.join(every.select("id", "unit"), "id").join(graph, "id")
                 .groupBy("space", "shard", "width").applyInArrow(searched(similarity, BEAM * effort), "id long, root long"))
        parts = saved(connected_components(found), "parts")
        parts = parts.unionByName(parts.select(F.col("component").alias("node"), "component").distinct())
        asked = [*probes, *(own for own, _, _ in probes.values())]
        part = {r.node: r.component for r in parts.where(F.col("node").isin(asked)).collect()}
        reached = sum(part.get(probe, probe) == part.get(own, own) for probe, (own, _, _) in probes.items())
        links = compared(nodes.join(parts, F.col("id") == F.col("node")).select("id", "space", "unit", "copies", F.col("component").alias("part")), similarity)
        counted = {r.id: r.links for r in links.where(F.col("id").isin(list(truth))).groupBy("id").agg(F.sum("links").alias("links")).collect()}
        right = sum(min(counted.get(i, 0), n) for i, n in truth.items())
        complete = CANDIDATES * effort >= number and overlap * effort >= max(map(len, matrices.values()), default=0)
        if complete or (reached >= least_recall * len(probes) and right >= least_recall * sum(truth.values())):
            return links
        effort *= 2


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                 similarity: float = 0.93, overlap: int = 3, least_recall: float = 0.97) -> DataFrame:
    """Vectors of equal label linked by a cosine of at least ``similarity``.

    Null labels, null or empty vectors, zero vectors and vectors with null or non-finite
    components link with nothing, nor do vectors of different length. Rows that repeat an
    identifier count as copies. Returns ``id, n_links, component_id, kept``, one row per vector:
    other vectors linked directly, the smallest identifier reachable by links, and whether it
    is the vector's own.

    At least ``least_recall`` of the links of sampled vectors and of the probes are found.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(label_column).alias("space"), F.col(vector_column).alias("values"),
                          F.col(label_column).isNotNull().alias("labelled"))
    every = saved(rows.where("labelled and id is not null").select("id", "space", "values").mapInArrow(normalised, NODE_SQL), "vectors")
    nodes = saved(every.groupBy("space", "unit").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "nodes")
    found = linked_by_graph(nodes, similarity, overlap, least_recall)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    final = connected_components(found.select("id", "root"))
    facts = (nodes.join(links, "id", "left").join(final, F.col("id") == F.col("node"), "left")
             .select("space", "unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    linked = saved(every.join(facts.where("n_links > 0"), ["space", "unit"]).select(F.col("id").alias("linked"), "n_links", "component_id").distinct(), "linked")
    component = F.coalesce("component_id", "id")
    return rows.select("id").join(linked, F.col("id") == F.col("linked"), "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))
