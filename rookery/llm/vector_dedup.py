"""Near-duplicate vectors by an exact metric range join.

On unit vectors, a cosine of c or more is a distance of at most
r = sqrt(2 - 2c). Pivots divide the vectors of a label into cells, each vector
being at home with its nearest pivot. The triangle inequality bounds how far
beyond the border of its home cell a partner can lie: a vector y at home with
pivot q can only be within r of one at home with pivot p if
y.q - y.p <= r * d(p, q), so y is copied to exactly those cells. (With x the one
at home with p, x.q <= x.p, and y.q - y.p exceeds x.q - x.p by (y - x).(q - p)
at most.) Every cell then holds all partners of its home vectors and is joined
by itself. A label gets more pivots the more vectors it has. Cells are cut into blocks of bounded
size, so a dense cell is many tasks; a block returns link counts and a
spanning set of links, never its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rookery.llm.common import stored
from rookery.operators.graph import component_stars

#: Least and greatest number of pivots of a label; between them, one for so many vectors.
FEWEST_PIVOTS, MOST_PIVOTS, ROWS_A_PIVOT = 8, 256, 1536
BLOCK_ROWS = 2048


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.array([np.asarray(v, np.float64) for v in vectors])
    x /= np.abs(x).max(1, keepdims=True)  # squares of very large or small values stay finite
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _cells(pivots: np.ndarray, radius: float):
    apart = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in frames:
            for (length, count), part in rows.groupby([rows.vector.map(len).rename("length"), "pivots"]):
                part = part.drop(columns="pivots")
                if length != pivots.shape[1]:  # pivots of another length say nothing: one cell
                    yield part.assign(home=-1, cells=[[-1]] * len(part))
                    continue
                along = _units(part.vector) @ pivots[:count].T
                home = along.argmax(1)
                near = along.max(1, keepdims=True) - along <= radius * apart[home, :count] + 1e-9
                yield part.assign(home=home, cells=[np.flatnonzero(n).tolist() for n in near])

    return run


def _links(cosine: float):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        home, partner = (block[block.at_home == flag] for flag in (True, False))
        if home.empty or partner.empty:
            return pd.DataFrame({"id": [], "n_links": [], "linked": []})
        i, j = np.nonzero(_units(home.vector) @ _units(partner.vector).T >= cosine)
        a, b = home.id.to_numpy(), partner.id.to_numpy()
        other = a[i] != b[j]
        i, j = i[other], j[other]
        counts = np.bincount(i, partner.copies.to_numpy()[j], len(a))
        nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        low, u, v = np.arange(len(nodes)), place[i], place[len(a) + j]
        while True:  # the smallest node that links within the block reach
            new = low.copy()
            np.minimum.at(new, u, low[v])
            np.minimum.at(new, v, low[u])
            new = new[new]
            if (new == low).all():
                break
            low = new
        at = np.flatnonzero(counts)
        rows = pd.DataFrame({"id": a[at], "n_links": counts[at].astype(np.int64), "linked": nodes[low[place[at]]]})
        rest = np.setdiff1d(np.flatnonzero(low != np.arange(len(nodes))), place[at])
        return pd.concat([rows, pd.DataFrame({"id": nodes[rest], "n_links": 0, "linked": nodes[low[rest]]})])

    return run


def _part(blocks: str) -> Column:
    return F.pmod(F.xxhash64("id"), blocks).cast("int")


def _every(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = 0.98) -> DataFrame:
    """Vectors of equal label linked by a cosine of at least ``cosine``.

    Returns one row per vector: the id column (bigint), ``n_links`` (other
    vectors linked directly, copies included), ``component_id`` (smallest id
    reachable) and ``kept`` (whether that is the vector itself). Null and zero
    vectors, those with null or non-finite components and those without a label
    link with nothing; nor do vectors of different lengths. Ids must not be
    null; a repeated row is one more vector. Other columns are ignored.
    """
    own = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    key = [F.when(usable, F.xxhash64(*(F.lit(seed), "label", "vector"))).alias(f"key_{seed}") for seed in (1, 2)]
    marked = own.select("*", *key)
    distinct = marked.where("key_1 is not null").groupBy("key_1", "key_2").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )
    distinct = stored(distinct, "distinct-vectors")

    picked = distinct.orderBy("key_1").select("vector").limit(MOST_PIVOTS).toPandas().vector
    picked = picked[picked.map(len) == (len(picked.iloc[0]) if len(picked) else 0)]
    pivots = _units(picked) if len(picked) else np.zeros((1, 0))
    radius = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
    kind = dict(own.dtypes)
    schema = f"id bigint, copies bigint, label {kind['label']}, vector {kind['vector']}, home int, cells array<int>"
    wanted = F.ceil(F.count(F.lit(1)) / ROWS_A_PIVOT)
    counts = distinct.groupBy("label").agg(F.greatest(F.lit(FEWEST_PIVOTS), F.least(F.lit(MOST_PIVOTS), wanted)).cast("int").alias("pivots"))
    placed = distinct.join(stored(counts, "label-pivots"), "label").select("id", "copies", "label", "vector", "pivots").mapInPandas(_cells(pivots, radius), schema)
    placed = stored(placed.withColumn("length", F.size("vector")), "vector-cells")

    cell = ["label", "length", "cell"]
    entries = placed.select("*", F.explode("cells").alias("cell")).drop("cells")
    sizes = entries.groupBy(*cell).agg(F.count(F.lit(1)).alias("rows"), F.sum((F.col("home") == F.col("cell")).cast("int")).alias("homes"))
    sizes = sizes.select(*cell, *(F.ceil(F.col(c) / BLOCK_ROWS).cast("int").alias(c) for c in ("rows", "homes"))).where("homes > 0")
    entries = entries.join(stored(sizes, "cell-sizes"), cell)
    columns = [*cell, "id", "copies", "vector"]
    at_home = entries.where("home = cell").select(*columns, F.lit(True).alias("at_home"), _part("homes").alias("a"), _every("rows").alias("b"))
    partners = entries.select(*columns, F.lit(False).alias("at_home"), _every("homes").alias("a"), _part("rows").alias("b"))
    blocks = at_home.unionByName(partners).groupBy(*cell, "a", "b")
    found = stored(blocks.applyInPandas(_links(cosine), "id bigint, n_links bigint, linked bigint"), "vector-links")

    links = found.select(F.least("id", "linked").alias("lo"), F.greatest("id", "linked").alias("hi")).where("lo < hi")
    component = component_stars(links).select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n"))
    named = distinct.join(counts, "id", "left").join(component, "id", "left")
    named = named.select("key_1", "key_2", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component"))
    out = marked.select("id", "key_1", "key_2").join(stored(named, "vector-components"), ["key_1", "key_2"], "left")
    component = F.coalesce("component", "id")
    return out.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))
