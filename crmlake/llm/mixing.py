"""Mixing of sources to target weights by entropy balancing.

Each source is to contribute a given number of words. Among all document rates
that reach those totals, entropy balancing takes the ones closest to "every
document once" in relative entropy. Their form is an exponential tilt,

    rate = limit * e^(l * size) / (limit - 1 + e^(l * size)),

with one multiplier ``l`` per source; the denominator keeps rates under the
limit on repeats. The multipliers maximise a concave dual whose gradient is the
gap between target and mixed words, and Newton's method finds them: every
iteration is one aggregation over the counts of equal sizes per source, which
stay small however many documents there are.

Rates then become whole copies. Running sums along the sizes of a source round
them without drift, a few corrections close the remaining gap, and the
documents of one size share their copies as evenly as possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.llm.common import WORD, read_documents, stored
from crmlake.session import RoundTables

LIMIT = 3
SALTS = 256
_CYCLE = (5.0, 2.0, 1.0)


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sources: DataFrame, limit: int = LIMIT) -> DataFrame:
    """Share the total of ``words`` by ``weight``, no source above ``limit`` times its own.

    ``sources`` holds ``source, words, weight``. What a capped source cannot
    take is shared again by weight among the others, until none is above.
    Returns ``source, words, target``. Only two sums per step reach the driver.
    """
    ceiling = F.col("words") * limit
    total = sources.agg(F.sum("words")).first()[0] or 0
    per_weight = 0.0
    while True:
        full = ceiling <= F.col("weight") * per_weight
        taken, weight = sources.agg(
            F.coalesce(F.sum(F.when(full, ceiling)), F.lit(0)), F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))
        ).first()
        share = (total - taken) / weight if weight else per_weight
        if share <= per_weight * (1 + 1e-12):
            break
        per_weight = share
    return sources.select("source", "words", F.least(ceiling.cast("double"), F.col("weight") * per_weight).alias("target"))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def balanced_rates(sizes: DataFrame, targets: DataFrame, limit: int = LIMIT, tolerance: float = 1e-6, steps: int = 60) -> DataFrame:
    """Add ``rate`` to ``sizes`` (``source, size, documents``) so that sources meet ``targets``.

    Newton steps on the dual, kept inside a bracket that every step narrows.
    Sources at the limit take every document ``limit`` times.
    """
    scale = F.col("words") / F.greatest(F.col("n"), F.lit(1))
    counted = sizes.groupBy("source").agg(F.sum("documents").alias("n"), F.min("size").alias("least"))
    rounds = RoundTables("mix-state")
    state = rounds.write(
        targets.alias("t")
        .join(counted.alias("c"), _same(F.col("t.source"), F.col("c.source")))
        .select(
            "t.source",
            "target",
            scale.alias("scale"),
            F.lit(0.0).alias("tilt"),
            (-50 * scale / F.col("least")).alias("low"),
            (50 * scale / F.col("least")).alias("high"),
            (F.col("target") >= F.col("words") * limit * (1 - 1e-12)).alias("full"),
            F.lit(False).alias("met"),
        )
    )

    def rated(at: DataFrame) -> DataFrame:
        power = F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), F.col("tilt") * F.col("size") / F.col("scale"))))
        rate = F.when(F.col("full"), F.lit(float(limit))).otherwise(F.lit(float(limit)) / (1 + (limit - 1) / power))
        return sizes.alias("s").join(at.alias("a"), _same(F.col("s.source"), F.col("a.source"))).select("s.*", *[f"a.{c}" for c in at.columns if c != "source"], rate.alias("rate"))

    for _ in range(steps):
        words = F.col("documents") * F.col("size")
        sums = rated(state).groupBy("source", *[c for c in state.columns if c != "source"]).agg(
            (F.sum(words * F.col("rate")) - F.col("target")).alias("gap"),
            F.sum(words * F.col("size") / F.col("scale") * F.col("rate") * (1 - F.col("rate") / limit)).alias("slope"),
        )
        low = F.when(F.col("gap") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("gap") > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide(F.col("gap"), F.col("slope"))
        inside = (newton > low) & (newton < high)
        met = F.col("full") | (F.abs("gap") <= tolerance * F.col("target"))
        state = rounds.write(
            sums.select(
                "source",
                "target",
                "scale",
                F.when(met, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2).alias("tilt"),
                low.alias("low"),
                high.alias("high"),
                "full",
                met.alias("met"),
            )
        )
        if state.where("NOT met").isEmpty():
            break
    else:
        raise RuntimeError(f"no rates meet the targets within {steps} steps")
    return rated(state).select("source", "size", "documents", "target", "rate")


def whole_copies(rates: DataFrame, limit: int = LIMIT, corrections: int = 4) -> DataFrame:
    """Round rates to ``copies``, the number that all documents of a size take together."""
    along = Window.partitionBy("source").orderBy("size")
    upto = F.sum(F.col("documents") * F.col("rate")).over(along.rowsBetween(Window.unboundedPreceding, 0))
    most = F.col("documents") * limit
    cells = rates.withColumn("upto", F.floor(upto + 0.5)).select(
        "source",
        "size",
        "documents",
        "target",
        F.greatest(F.lit(0), F.least(most, F.col("upto") - F.coalesce(F.lag("upto").over(along), F.lit(0)))).cast("long").alias("copies"),
    )
    for _ in range(corrections):
        # One size per source gives or takes as many copies as bring the source nearest its target.
        cells = stored(cells, "mix-copies")
        gaps = cells.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
        wanted = F.round(F.col("gap") / F.col("size"))
        change = F.greatest(-F.col("copies"), F.least(most - F.col("copies"), wanted)).cast("long")
        offers = (
            cells.alias("c")
            .join(gaps.alias("g"), _same(F.col("c.source"), F.col("g.source")))
            .select("c.*", "gap")
            .withColumn("change", change)
            .groupBy("source")
            .agg(F.min(F.struct(F.abs(F.col("gap") - F.col("change") * F.col("size")).alias("left"), F.col("size"), F.col("change"))).alias("best"))
        )
        cells = (
            cells.alias("c")
            .join(offers.alias("o"), _same(F.col("c.source"), F.col("o.source")))
            .select(
                "c.source",
                "c.size",
                "documents",
                "target",
                (F.col("copies") + F.when(F.col("c.size") == F.col("best.size"), F.col("best.change")).otherwise(0)).alias("copies"),
            )
        )
    return stored(cells, "mix-copies")


def mix(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", limit: int = LIMIT) -> DataFrame:
    """How often the mix takes each document: ``id_col, source, size, source_size, target, copies``.

    ``weights`` (``source, weight``) says how sources share the total number of
    words; without it, sources in code point order, null last, weigh 5, 2 and 1
    in turn. Documents without words take part with size 0 and 1 copy. A null
    source is a source. Rows that repeat an id are documents of their own. The
    result does not depend on the order of the rows.
    """
    counted = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size")).withColumn(
            "salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")
        ),
        "mix-sizes",
    )
    salted = stored(counted.groupBy("source", "size", "salt").agg(F.count(F.lit(1)).alias("documents")), "mix-counts")
    cells = salted.groupBy("source", "size").agg(F.sum("documents").alias("documents"))
    sources = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("words"))
    if weights is None:
        # One row per source, numbered in one task.
        place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
        sources = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, _CYCLE)), place % len(_CYCLE) + 1))
    else:
        sources = sources.alias("s").join(weights.alias("w"), _same(F.col("s.source"), F.col("w.source"))).select("s.*", F.col("weight").cast("double"))
    targets = stored(capped_targets(stored(sources, "mix-sources"), limit), "mix-targets")
    copies = whole_copies(balanced_rates(cells.where("size > 0"), targets.where("words > 0"), limit), limit)
    # Documents of one size are numbered within their salt; earlier salts come first.
    before = F.sum("documents").over(Window.partitionBy("source", "size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1))
    shares = stored(
        salted.withColumn("before", F.coalesce(before, F.lit(0)))
        .drop("documents")
        .alias("s")
        .join(copies.alias("c"), _same(F.col("s.source"), F.col("c.source")) & (F.col("s.size") == F.col("c.size")), "left")
        .select("s.*", "documents", "copies"),
        "mix-shares",
    )
    shares = shares.alias("s").join(targets.alias("t"), _same(F.col("s.source"), F.col("t.source"))).select("s.*", "words", "target")
    place = F.row_number().over(Window.partitionBy("source", "size", "salt").orderBy("id")) - 1
    each = F.floor(F.col("copies") / F.col("documents"))
    extra = (F.col("before") + F.col("place") < F.col("copies") % F.col("documents")).cast("long")
    return (
        counted.withColumn("place", place)
        .alias("d")
        .join(shares.alias("s"), _same(F.col("d.source"), F.col("s.source")) & (F.col("d.size") == F.col("s.size")) & (F.col("d.salt") == F.col("s.salt")))
        .select(
            F.col("id").alias(id_col),
            F.col("d.source").alias("source"),
            F.col("d.size").alias("size"),
            F.col("words").alias("source_size"),
            "target",
            F.coalesce(each + extra, F.lit(1)).cast("int").alias("copies"),
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, sources sharing the total 5 : 2 : 1."""
    return mix(read_documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "source"
    )
