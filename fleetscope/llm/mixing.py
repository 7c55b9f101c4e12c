"""Mix sources to target weights by repeating and dropping documents.

Sizes are summed per source. Each source gets a target, hence a repetition rate
(target / size). A document is taken floor(rate) times, and once more with
probability equal to the rate's fraction, drawn from a hash of its id. The draw
needs nothing but the document's own row and its source's rate, so a source may
hold any share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.session import WorkTables

#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: Words to take in all, as a share of all words, and the most that one source may be repeated.
SHARE, MOST = 1.5, 2.0
#: Draws that each source tries.
SEEDS = 32


def word_count(text) -> F.Column:
    """Number of runs of bytes other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """``target`` of every source, for ``sizes`` (source, source_size): one row per source.

    Targets are in proportion to the weights and add up to ``share`` of all
    words. A source whose target would pass ``most`` times its size stops there,
    and the others share the excess by weight. A source is capped when its cap
    per weight lies below the level that the sources after it would reach, so
    one pass in order of cap per weight finds them all.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(w) for w in weights])
    ranked = (sizes.withColumn("place", F.row_number().over(named))
              .withColumn("weight", F.get(cycle, ((F.col("place") - 1) % len(weights)).cast("int")))
              .withColumn("cap", F.col("source_size") * F.lit(float(most))))
    level = Window.orderBy(F.col("cap") / F.col("weight"), "place")
    before, onward = level.rowsBetween(Window.unboundedPreceding, -1), level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    reach = ranked.withColumn("level", left / F.sum("weight").over(onward))
    capped = reach.withColumn("capped", F.col("cap") <= F.col("level") * F.col("weight"))
    shared = F.min(F.when(~F.col("capped"), F.struct(F.col("cap") / F.col("weight"), "place", "level"))).over(everything)["level"]
    return capped.select("source", "source_size", F.when(F.col("capped"), F.col("cap")).otherwise(F.col("weight") * shared).alias("target"))


def _draw(seed) -> F.Column:
    """A number in [0, 1) that a document's id and the seed fix."""
    return F.pmod(F.xxhash64(seed, F.col("doc_id").cast("string")), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _copies() -> F.Column:
    return (F.floor("rate") + (_draw(F.col("seed")) < F.col("rate") - F.floor("rate")).cast("long")).cast("int")


def _rates(sized: DataFrame, seed: int, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """named (the source), source_size, target, rate and seed of every source.

    A few long documents can carry a source's draw far from its target. So each
    source tries several seeds and keeps the one whose words come nearest.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = (source_targets(sizes, weights, share, most).withColumn("rate", rate)
             .select(F.col("source").alias("named"), "source_size", "target", "rate"))
    seeds = [F.lit(seed * SEEDS + k) for k in range(SEEDS)]
    taken = [F.sum(F.when(_draw(s) < F.col("rate") - F.floor("rate"), F.col("size")).otherwise(0)) for s in seeds]
    wanted = F.first("target") - F.floor(F.first("rate")) * F.first("source_size")
    nearest = F.array_min(F.array(*[F.struct(F.abs(t - wanted).alias("off"), s.alias("seed")) for s, t in zip(seeds, taken)]))
    chosen = (sized.join(rates, sized["source"].eqNullSafe(rates["named"])).groupBy("source")
              .agg(nearest["seed"].alias("seed")).withColumnRenamed("source", "drawn"))
    return rates.join(chosen, F.col("named").eqNullSafe(F.col("drawn"))).drop("drawn")


def mix_sources(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """How often the mix takes each document of ``docs`` (doc_id, text, source; others are ignored).

    Returns doc_id, source, size (words), source_size, target (its source's),
    copies (0 or more) and taken (copies * size). Documents without a source form
    a source of their own, last in order. Empty and null texts have size 0; a
    source of such texts alone has target 0 and no copies. Repeated rows are drawn
    alike. An empty table gives an empty result. The same seed gives the same mix.
    """
    tables = WorkTables(docs.sparkSession, "mix")
    sized = tables.save(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    rates = tables.save(_rates(sized, seed, weights, share, most), "rates")
    return (sized.join(rates, sized["source"].eqNullSafe(rates["named"])).withColumn("copies", _copies())
            .select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).cast("long").alias("taken")))


def mixed_documents(docs: DataFrame, seed: int = 0, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """The documents of the mix, all columns kept, each repeated as often as ``mix_sources`` takes it."""
    tables = WorkTables(docs.sparkSession, "mix")
    sized = tables.save(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    rates = tables.save(_rates(sized, seed, weights, share, most), "rates")
    packed = docs.select("doc_id", "source", F.struct(*docs.columns).alias("row"))
    return (packed.join(rates, packed["source"].eqNullSafe(rates["named"])).withColumn("copies", _copies()).filter("copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
