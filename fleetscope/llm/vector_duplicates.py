"""Near-duplicate vectors of equal label, by an inverted multi-index.

Two codebooks, one for each half of the unit vectors, form a grid of cells. A
vector lies in the cell of its nearest code words. It is then compared with
the vectors of its own and nearby cells. The cells come from a multi-sequence
traversal: the code words of each half are sorted by distance, and a heap gives their pairs in order
of the total. The traversal ends where even the nearest point of the next cell is further
away than a link allows, so the recall is one. The grid is as fine as the label's number of vectors asks
for, so a small label is a single cell.

Equal vectors are compared once, with the number of their copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.llm.blocks import compare_blocks
from fleetscope.llm.components import components
from fleetscope.llm.vectors import matrix, unit, usable
from fleetscope.session import WorkTables

#: Most code words per half, and the most vectors that the codebooks are fitted on.
CODE_WORDS, FIT_VECTORS = 16, 20_000
#: Vectors that a task holds at once on each side of a comparison.
BLOCK_ROWS = 2_000
#: Vectors that a task places in cells at once.
SLICE_ROWS = 256


def fit_codebook(points: np.ndarray, words: int, steps: int = 10) -> np.ndarray:
    """Cluster centres of ``points`` by k-means from evenly spaced starts."""
    points = np.unique(points, axis=0)
    centres = points[np.linspace(0, len(points) - 1, min(words, len(points))).astype(int)]
    for _ in range(steps):
        nearest = _squares(points, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=len(centres))
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return np.unique(centres, axis=0)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0)


def least_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """A lower bound (points x centres) on the distance from each point to anything in each centre's cell.

    What lies in a cell is nearer to its centre than to any other, so it lies
    beyond the plane half way to each other centre.
    """
    squares, between = _squares(points, centres), np.sqrt(_squares(centres, centres))
    bound = np.zeros_like(squares)
    for k in range(len(centres)):
        apart = between[k] > 1e-12
        bound[:, apart] = np.maximum(bound[:, apart], (squares[:, apart] - squares[:, k:k + 1]) / (2 * between[k][apart]))
    return bound


def nearest_cells(first: np.ndarray, second: np.ndarray, limit: float) -> Iterator[int]:
    """Cells of the grid in ascending order of ``first[i] + second[j]``, up to ``limit``."""
    rows, columns = np.argsort(first, kind="stable").tolist(), np.argsort(second, kind="stable").tolist()
    heap = [(first[rows[0]] + second[columns[0]], 0, 0)]
    while heap:
        total, i, j = heappop(heap)
        if total > limit:
            return
        yield rows[i] * len(columns) + columns[j]
        if j == 0 and i + 1 < len(rows):
            heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
        if j + 1 < len(columns):
            heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))


def cells_to_visit(unit_rows: np.ndarray, books: tuple[np.ndarray, np.ndarray], radius: float) -> Iterator[np.ndarray]:
    """Per vector, the cells that can hold a vector within ``radius``, nearest first."""
    half = unit_rows.shape[1] // 2
    first, second = least_distances(unit_rows[:, :half], books[0]), least_distances(unit_rows[:, half:], books[1])
    for a, b in zip(first, second):
        yield np.fromiter(nearest_cells(a * a, b * b, radius * radius + 1e-9), np.int64)


def home_cell(unit_rows: np.ndarray, books: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    half = unit_rows.shape[1] // 2
    return _squares(unit_rows[:, :half], books[0]).argmin(axis=1) * len(books[1]) + _squares(unit_rows[:, half:], books[1]).argmin(axis=1)


def _place(books: dict[tuple[int, int], tuple], radius: float, visit: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                rows = batch.iloc[at:at + SLICE_ROWS]
                for grid, group in rows.groupby([rows["embedding"].map(len), "words"]):
                    yield from place(grid, group.drop(columns="words"))

    def place(grid: tuple[int, int], group: pd.DataFrame) -> Iterator[pd.DataFrame]:
        size = grid[0]
        if grid not in books:  # a small label, or a length that the fitted sample lacks, is one cell
            yield group.assign(size=size, cell=0, at_home=True)
            return
        units = unit(matrix(group["embedding"]))
        own = home_cell(units, books[grid])
        if not visit:
            yield group.assign(size=size, cell=own, at_home=True)
            return
        # Of two cells, the vectors of the one with the lower number visit the other.
        cells = [c[c >= home] for c, home in zip(cells_to_visit(units, books[grid], radius), own)]
        times, cells = [len(c) for c in cells], np.concatenate(cells)
        yield group.loc[group.index.repeat(times)].assign(size=size, cell=cells, at_home=cells == np.repeat(own, times))

    return run


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Pairs that connect the same ids as the links (left x right) do, at most one per row and column."""
    rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    linked, roots, far = linked[np.ix_(rows, columns)], np.arange(len(columns)), len(columns)
    while len(columns):
        own = np.where(linked, roots, far).min(axis=1)
        new = np.where(linked, own[:, None], far).min(axis=0)
        if (new == roots).all():
            break
        roots = new
    root_ids = right[columns]
    pairs = [(a, root_ids[r]) for a, r in zip(left[rows], own)] if len(columns) else []
    return [(a, b) for a, b in pairs + list(zip(root_ids, root_ids[roots])) if a != b]


def _compare(least: float):
    """(a, a, links of a) for vectors with links, and (a, b, 0) for pairs that connect them.

    Vectors of one cell meet both ways round, those of different cells only once.
    """

    def run(homes: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(homes) and len(visitors):
            ids, seekers = homes["vec"].to_numpy(), visitors["vec"].to_numpy()
            linked = unit(matrix(visitors["embedding"])) @ unit(matrix(homes["embedding"])).T >= least
            linked &= seekers[:, None] != ids
            counts = linked @ homes["copies"].to_numpy()
            found = linked.T @ np.where(visitors["at_home"], 0, visitors["copies"])
            out = [(a, a, n) for a, n in [*zip(seekers, counts), *zip(ids, found)] if n]
            out += [(a, b, 0) for a, b in _forest(linked, seekers, ids)]
        return pd.DataFrame(out, columns=["a", "b", "links"], dtype="int64")

    return run


def near_duplicate_vectors(vectors: DataFrame, least_cosine: float = 0.98) -> DataFrame:
    """Links between rows of ``vectors`` (vec_id, embedding, label) of equal label and cosine >= ``least_cosine``.

    Returns vec_id, n_links (other vectors linked directly), component_id
    (smallest vec_id reachable over links, itself included) and kept (whether
    vec_id is that smallest). Rows without a label, and vectors that are null,
    zero, or hold null or non-finite components, are linked with nothing. So are
    vectors of different length. Repeated vectors are linked with each other. An
    empty table gives an empty result.
    """
    spark = vectors.sparkSession
    tables = WorkTables(spark, "near-duplicate-vectors")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), "label")
    good = rows.filter(usable(F.col("embedding")) & F.col("label").isNotNull())
    # The vector's hash stands first: comparing it settles nearly every comparison of keys.
    good = good.withColumn("mark", F.xxhash64("embedding"))
    key = ["mark", "label", "embedding"]
    classes = tables.save(good.groupBy(*key).agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies")), "classes")

    # Code words per half, so that a cell holds about one block of its label.
    words = F.least(F.lit(CODE_WORDS), F.ceil(F.sqrt(F.count("*") / BLOCK_ROWS))).cast("int")
    grids = tables.save(classes.groupBy("label").agg(words.alias("words")), "grids")
    counts = [row.words for row in grids.filter("words > 1").select("words").distinct().collect()]

    sample = classes.select("embedding", "vec").orderBy(F.xxhash64("vec"), "vec").limit(FIT_VECTORS if counts else 0).toArrow().to_pandas()
    books = {}
    for size, group in sample.groupby(sample["embedding"].map(len)):
        units = unit(matrix(group["embedding"]))
        for n in counts if size > 1 else []:
            books[size, n] = (fit_codebook(units[:, :size // 2], n), fit_codebook(units[:, size // 2:], n))
    radius = float(np.sqrt(max(0.0, 2 - 2 * least_cosine)))

    plain = classes.select("vec", "label", "embedding", "copies")
    schema = plain.schema.simpleString()[len("struct<"):-1] + ",size:int,cell:int,at_home:boolean"
    plain = plain.join(grids, "label").select(*plain.columns, "words")
    homes = plain.mapInPandas(_place(books, radius, visit=False), schema)
    visitors = plain.mapInPandas(_place(books, radius, visit=True), schema)
    found = tables.save(compare_blocks(homes, visitors, ["label", "size", "cell"], ("vec", "vec"), BLOCK_ROWS,
                                       _compare(least_cosine), "a long, b long, links long"), "found")
    groups = components(found.filter("a <> b").select("a", "b"), tables)
    counts = found.groupBy("a").agg(F.sum("links").alias("links")).withColumnRenamed("a", "vec")
    of_class = (classes.join(counts, "vec", "left").join(groups.withColumnRenamed("id", "vec"), "vec", "left")
                .select(*key, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "vec").alias("component")))
    placed = good.join(of_class, key).select("vec_id", "n_links", F.col("component").alias("component_id"))
    alone = (rows.filter(~usable(F.col("embedding")) | F.col("label").isNull())
             .select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return placed.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
