"""Near-duplicate vectors through a robust-pruned flat graph.

Vectors of one label are dealt to overlapping shards: a vector lies in the shard of its
nearest cluster centre and in all others whose border is so near that partners may lie
beyond it.  Each shard builds a graph in which a vector keeps its nearest neighbours that
aren't better reached through one another, and a vector's lists from all shards are united.
Every vector is then searched for in the shard of its nearest centre: greedily from the
medoids, then widening over all neighbours within the wanted range.  Cosines are computed
in double precision, so no link below the limit is reported.

Each run is audited: for a sample of vectors the links are counted by brute force, and
while too few of them were found, the search is repeated with a wider overlap.

Equal vectors are one node with a count.  A shard that outgrows ``SHARD_ROWS`` is cut into
pieces, and a vector is searched for in every piece of its shard.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import connected_components, smallest_reachable
from shelfcast.llm.stored import stored
from shelfcast.session import broadcast_if_small

SHARD_ROWS = 2000
#: Vectors that cluster centres are fitted on at most, and centres in all.
SAMPLE = 50_000
CENTRES = 4096
#: Standard deviations of a partner's place, across a border, that the overlap reaches.  With
#: 480 centres a label, 2 reach 99 % of the partners at a cosine of 0.93, in 12 shards.
SPREAD = 2.0
#: Share of the links that must be found, vectors it is measured on, and tries to reach it.
RECALL = 0.95
AUDITED = 1000
TRIES = 3
#: Vectors searched for by one task, about.
QUERY_ROWS = 8000
#: Neighbours that a vector keeps in a shard, and candidates they are chosen from.
DEGREE = 24
CANDIDATES = 64
#: A neighbour is dropped if one already kept is closer to it by this factor.
REACH = 1.2
BEAM = 32
MEDOIDS = 8
QUERIES_AT_ONCE = 512


def unit_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str) -> DataFrame:
    """(id, label, x, vector): rows that can link, with vectors of length one.

    The label holds the number of components too, so only vectors of one kind meet.
    """
    x = F.transform(vector_column, lambda v: v.cast("double"))
    usable = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.concat_ws("/", F.col(label_column).cast("string"), F.size(x)).alias("label"),
        F.col(label_column).isNotNull().alias("_labelled"),
        x.alias("x"),
    ).where("_labelled AND x IS NOT NULL AND size(x) > 0 AND NOT exists(x, v -> v IS NULL OR isnan(v) OR abs(v) = double('inf'))")
    largest = F.array_max(F.transform("x", F.abs))
    scaled = usable.withColumn("_most", largest).where("_most > 0").withColumn("x", F.expr("transform(x, v -> v / _most)"))
    norm = F.sqrt(F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v))
    unit = scaled.withColumn("_norm", norm).withColumn("x", F.expr("transform(x, v -> v / _norm + 0D)"))
    return unit.select("id", "label", "x", F.xxhash64("label", "x").alias("vector"))


def _centres(nodes: DataFrame) -> dict[str, np.ndarray]:
    """Cluster centres of each label, fitted on a sample of bounded size."""
    total = max(1, nodes.count())
    per_shard = max(SHARD_ROWS, total / CENTRES)
    # Smaller labels are one shard and need no centre, so at most CENTRES labels are left.
    large = nodes.groupBy("label").count().where(F.col("count") > 1.5 * per_shard)
    counts = {x["label"]: x["count"] for x in large.collect()}
    drawn = nodes.where(F.col("label").isin(list(counts))).where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < SAMPLE / total * 1_000_000).limit(2 * SAMPLE).toPandas()
    centres = {}
    for label, rows in drawn.sort_values("node").groupby("label"):
        x = np.stack(rows["x"].to_numpy()).astype(float)
        k = min(len(x), max(1, round(counts[label] / per_shard)))
        found = x[np.linspace(0, len(x) - 1, k).astype(int)]
        for _ in range(6):
            own = (x @ found.T).argmax(axis=1)
            sums = np.stack([x[own == c].sum(axis=0) if (own == c).any() else found[c] for c in range(k)])
            found = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        centres[label] = found
    return centres


def near_shards(x: np.ndarray, centres: np.ndarray, limit: float, spread: float = SPREAD) -> list[np.ndarray]:
    """For each vector the shards that may hold its partners, its own first.

    A partner at the ``limit`` lies off the vector by the tangent of their angle.  Of that,
    the part that points across a border is about normally distributed, and at most the sine.
    """
    cosine = x @ centres.T
    own = cosine.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))[own]
    border = (cosine[np.arange(len(x)), own][:, None] - cosine) / apart
    reach = 2.0
    if limit > 0:
        sine = np.sqrt(max(0.0, 1 - limit * limit))
        reach = min(sine, spread * sine / limit / np.sqrt(max(1, x.shape[1] - 1))) + 1e-9
    border[np.arange(len(x)), own] = -1
    return [np.concatenate([[k], np.flatnonzero((row >= 0) & (row <= reach))]) for k, row in zip(own, border, strict=True)]


def _assign(centres, limit: float, spread: float) -> Callable:
    """The shards that each vector lies in, that of its nearest centre first."""

    def run(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        out = [[0]] * len(labels)
        names = labels.to_numpy(zero_copy_only=False)
        for label in set(names):
            at = np.flatnonzero(names == label)
            if label in centres.value:
                for some in np.array_split(at, -(-len(at) // QUERIES_AT_ONCE)):
                    x = vectors.take(pa.array(some)).flatten().to_numpy().reshape(len(some), -1)
                    for k, row in zip(some, near_shards(x, centres.value[label], limit, spread), strict=True):
                        out[k] = row.tolist()
        return pa.array(out, pa.list_(pa.int32()))

    return run


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    flat = flat.flatten() if isinstance(flat, pa.Array) else flat.chunk(0).flatten()
    return flat.to_numpy().reshape(len(column), -1)


def robust_prune(x: np.ndarray) -> list[np.ndarray]:
    """Neighbours of each vector: close ones, but none that a kept one leads to."""
    n = len(x)
    if n < 2:
        return [np.zeros(0, np.int64)] * n
    near = x @ x.T
    np.fill_diagonal(near, -2)
    width = min(CANDIDATES, n - 1)
    order = np.argpartition(-near, width - 1, axis=1)[:, :width]
    order = np.take_along_axis(order, np.argsort(-np.take_along_axis(near, order, axis=1), axis=1, kind="stable"), axis=1)
    apart = 1 - np.take_along_axis(near, order, axis=1)
    open_, kept, count = np.ones((n, width), bool), np.zeros((n, width), bool), np.zeros(n, np.int64)
    for c in range(width):
        chosen = open_[:, c] & (count < DEGREE)
        kept[:, c] = chosen
        count += chosen
        between = 1 - near[order[:, c][:, None], order]
        between[order == order[:, c][:, None]] = 0
        open_ &= ~(chosen[:, None] & (REACH * between <= apart))
    rows, columns = np.nonzero(kept)
    return np.split(order[rows, columns], np.cumsum(np.bincount(rows, minlength=n))[:-1])


def _build(piece: pa.Table) -> pa.Table:
    """Neighbour lists of one piece, with each edge in both directions."""
    nodes = piece["node"].to_numpy()
    lists = robust_prune(_matrix(piece["x"]))
    a = np.repeat(np.arange(len(nodes)), [len(v) for v in lists])
    b = np.concatenate([np.zeros(0, np.int64), *lists])
    both = pd.DataFrame({"a": np.concatenate([a, b]), "b": np.concatenate([b, a])}).drop_duplicates()
    both = both.sort_values("a", kind="stable")
    at = np.searchsorted(both["a"].to_numpy(), np.arange(len(nodes) + 1)).astype(np.int32)
    return pa.table({"node": nodes, "near": pa.ListArray.from_arrays(pa.array(at), pa.array(nodes[both["b"].to_numpy()]))})


def range_search(queries: np.ndarray, x: np.ndarray, starts: np.ndarray, near: np.ndarray, limit: float) -> np.ndarray:
    """For each query, the rows of ``x`` with at least the ``limit`` cosine that the graph leads to.

    Row k's neighbours are ``near[starts[k] : starts[k + 1]]``.  The search starts at medoids.
    """
    n, q = len(x), len(queries)
    seen, found = np.zeros((q, n), bool), np.zeros((q, n), bool)
    beam = np.full((q, BEAM), -1)
    beam_near, beam_open = np.full((q, BEAM), -2.0), np.zeros((q, BEAM), bool)

    def look(rows: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Cosines of the pairs not seen before."""
        pairs = np.unique((rows * n + at)[~seen[rows, at]])
        rows, at = pairs // n, pairs % n
        seen[rows, at] = True
        cosine = np.concatenate(
            [np.zeros(0), *(np.einsum("ij,ij->i", queries[r], x[a]) for r, a in zip(*(np.array_split(v, len(v) // 65536 + 1) for v in (rows, at)), strict=True))]
        )
        found[rows, at] = cosine >= limit
        return rows, at, cosine

    def around(rows: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each query with all neighbours of the row beside it."""
        count = starts[at + 1] - starts[at]
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - starts[at], count)
        return np.repeat(rows, count), near[place]

    def keep_best(rows: np.ndarray, at: np.ndarray, cosine: np.ndarray) -> None:
        count = np.bincount(rows, minlength=q)
        place = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
        width = BEAM + (int(count.max()) if len(rows) else 0)
        all_at, all_near, all_open = np.full((q, width), -1), np.full((q, width), -2.0), np.zeros((q, width), bool)
        all_at[:, :BEAM], all_near[:, :BEAM], all_open[:, :BEAM] = beam, beam_near, beam_open
        all_at[rows, BEAM + place], all_near[rows, BEAM + place], all_open[rows, BEAM + place] = at, cosine, True
        best = np.argpartition(-all_near, BEAM - 1, axis=1)[:, :BEAM]
        for held, every in ((beam, all_at), (beam_near, all_near), (beam_open, all_open)):
            held[:] = np.take_along_axis(every, best, axis=1)

    middle = x @ x.mean(axis=0)
    medoids = np.unique(np.argsort(-middle, kind="stable")[np.linspace(0, n - 1, min(MEDOIDS, n)).astype(int)])
    keep_best(*look(np.repeat(np.arange(q), len(medoids)), np.tile(medoids, q)))
    while len(going := np.flatnonzero(beam_open.any(axis=1))):
        nearest = np.where(beam_open[going], beam_near[going], -3).argmax(axis=1)
        at = beam[going, nearest]
        beam_open[going, nearest] = False
        keep_best(*look(*around(going, at)))
    rows, at = np.nonzero(found)
    while len(rows):
        rows, at, cosine = look(*around(rows, at))
        rows, at = rows[cosine >= limit], at[cosine >= limit]
    return found


def _search(limit: float) -> Callable:
    """Links of one piece's queries: how many each has, and what hangs together."""

    def run(piece: pa.Table) -> pa.Table:
        role, nodes, copies = (piece[c].to_numpy() for c in ("role", "node", "copies"))
        x = _matrix(piece["x"])
        targets, queries = np.flatnonzero(role == 1), np.flatnonzero(role == 2)
        ids = nodes[targets]
        out = [pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})]
        if not len(targets) or not len(queries):
            return out[0]
        order = np.argsort(ids)
        lists = piece["near"].combine_chunks().take(pa.array(targets))
        flat = lists.flatten().to_numpy()
        row = np.repeat(np.arange(len(targets)), lists.value_lengths().fill_null(0).to_numpy())
        at = order[np.minimum(np.searchsorted(ids, flat, sorter=order), len(ids) - 1)]
        row, at = row[ids[at] == flat], at[ids[at] == flat]
        starts = np.searchsorted(row, np.arange(len(targets) + 1))
        for own in np.array_split(queries, -(-len(queries) // QUERIES_AT_ONCE)):
            found = range_search(x[own], x[targets], starts, at, limit)
            found &= nodes[own][:, None] != ids[None, :]
            out.append(pa.table({"a": nodes[own], "b": nodes[own], "n": found @ copies[targets]}))
            q, t = np.nonzero(found)
            if len(q):
                node, root = smallest_reachable(nodes[own][q], ids[t])
                out.append(pa.table({"a": node, "b": root, "n": np.zeros(len(node), np.int64)}))
        return pa.concat_tables(out)

    return run


def _find_links(nodes: DataFrame, centres, limit: float, spread: float) -> DataFrame:
    """(a, b, n): rows with a = b count links of node a, the others say what hangs together."""
    near = F.arrow_udf(_assign(centres, limit, spread), "array<int>")
    placed = stored(nodes.select("label", "node", "copies", "x", near("label", "x").alias("shards")), "vector-shards")
    members = placed.withColumn("centre", F.explode("shards"))
    queries = placed.withColumn("centre", F.col("shards")[0])
    sizes = (
        placed.select("label", F.posexplode("shards").alias("rank", "centre"))
        .groupBy("label", "centre")
        .agg(
            F.ceil(F.count("*") / (2 * SHARD_ROWS)).cast("int").alias("pieces"),
            F.ceil(F.count_if(F.col("rank") == 0) / QUERY_ROWS).cast("int").alias("parts"),
        )
    )
    sizes = broadcast_if_small(stored(sizes, "shard-sizes"))
    members = members.join(sizes, ["label", "centre"]).withColumn("target", F.expr("pmod(xxhash64(node), pieces)").cast("int"))
    queries = queries.join(sizes, ["label", "centre"]).withColumn("query", F.expr("pmod(xxhash64(node, 1), parts)").cast("int"))

    lists = members.select("label", "centre", "target", "node", "x").groupBy("label", "centre", "target").applyInArrow(_build, "node bigint, near array<bigint>")
    united = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    # Role 1 is searched, role 2 is searched for.
    searched = members.where("parts > 0").join(united, "node").withColumns({"query": F.explode(F.expr("sequence(0, parts - 1)")), "role": F.lit(1)})
    wanted = queries.withColumns({"target": F.explode(F.expr("sequence(0, pieces - 1)")), "role": F.lit(2), "near": F.lit(None).cast("array<bigint>")})
    columns = ["label", "centre", "target", "query", "role", "node", "copies", "x", "near"]
    both = searched.select(columns).union(wanted.select(columns))
    return stored(both.groupBy("label", "centre", "target", "query").applyInArrow(_search(limit), "a bigint, b bigint, n bigint"), "vector-links")


def near_duplicate_vectors(
    vectors: DataFrame,
    limit: float = 0.93,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """(id, n_links, component_id, kept, audited_recall) for every row of ``vectors``.

    Two vectors link when their labels are equal and their cosine is at least
    ``limit``.  ``n_links`` counts the others a vector links with, copies included;
    ``component_id`` is the smallest id reachable by links.  Null, empty and zero
    vectors, vectors with a null or non-finite component and those without a label
    link with nothing.  The search is approximate: it may miss a few links but never
    reports one below the limit.  ``audited_recall``, equal in all rows, is the share of
    links that it found for the audited vectors, 1 if these have none.
    """
    spark = vectors.sparkSession
    unit = stored(unit_vectors(vectors, id_column, vector_column, label_column), "unit-vectors")
    nodes = unit.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("x").alias("x"))
    nodes = stored(nodes, "vector-nodes")
    centres = spark.sparkContext.broadcast(_centres(nodes.select("label", "node", "x")))
    true = stored(true_links(unit, limit, AUDITED), "audited-vectors")
    for attempt in range(TRIES):
        found = _find_links(nodes, centres, limit, SPREAD * 1.5**attempt)
        links = found.groupBy("a").agg(F.sum("n").alias("n")).withColumnRenamed("a", "node")
        counted = nodes.select("vector", "node", "copies").join(links, "node", "left")
        counted = counted.withColumn("n_links", F.coalesce("n", F.lit(0)) + F.col("copies") - 1).drop("n")
        recall = found_share(true, unit.select("id", "vector").join(counted, "vector"))
        if recall >= RECALL:
            break
    groups = connected_components(found.where("a != b").select("a", "b"))
    known = unit.select("id", "vector").join(counted.join(groups, "node", "left"), "vector")
    known = known.select("id", "n_links", F.coalesce("component", "node").alias("component_id"))
    rows = vectors.select(F.col(id_column).cast("long").alias("id")).join(known.dropDuplicates(["id"]), "id", "left")
    component = F.coalesce("component_id", "id")
    return rows.select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
        F.lit(recall).alias("audited_recall"),
    )


def true_links(unit: DataFrame, limit: float, queries: int) -> DataFrame:
    """(id, true): links of ``queries`` rows of ``unit``, each compared with all rows."""
    drawn = unit.orderBy(F.xxhash64("id"), "id").limit(queries).toPandas()
    shared = unit.sparkSession.sparkContext.broadcast(
        {label: (own["id"].to_numpy(), np.stack(own["x"].to_numpy())) for label, own in drawn.groupby("label")}
    )

    def count(batches):
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            for label, (ids, x) in shared.value.items():
                own = batch.filter(pa.array(labels == label))
                if own.num_rows:
                    y = own.column(2).flatten().to_numpy().reshape(own.num_rows, -1)
                    linked = (x @ y.T >= limit) & (ids[:, None] != own.column(0).to_numpy()[None, :])
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked.sum(axis=1))], ["id", "true"])

    compared = unit.select("id", "label", "x").mapInArrow(count, "id bigint, true bigint")
    return compared.groupBy("id").agg(F.sum("true").alias("true"))


def found_share(true: DataFrame, found: DataFrame) -> float:
    """Share of the links in ``true`` (id, true) that ``found`` (id, n_links) counts too; 1 without any."""
    got, every = true.join(found, "id").agg(F.sum(F.least("true", "n_links")), F.sum("true")).first()
    return got / every if every else 1.0


def link_recall(vectors: DataFrame, found: DataFrame, limit: float = 0.93, queries: int = 500) -> float:
    """Share of true links that ``found`` counts, for ``queries`` vectors compared with all rows.

    Takes the default column names.
    """
    true = true_links(unit_vectors(vectors, "vec_id", "embedding", "label"), limit, queries)
    return found_share(true, found.withColumnRenamed("vec_id", "id"))
