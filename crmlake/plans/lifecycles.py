"""How deals run from creation to their end: how long they stay open, and
which stages they go through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmlake.operators.latest import newest_version_order, pick_per_key
from crmlake.plans import sqlparts as sql
from crmlake.plans.common import ARRIVAL, deal_versions, with_raw_fields
from crmlake.session import RoundTables, written
from crmlake.sources.tables import deal_property, read_deal_records

WON, LOST = "closedwon", "closedlost"
MICROS_PER_DAY = 86_400_000_000


def deal_close_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of deals still open n days after their creation, per pipeline (Kaplan-Meier).

    A deal closes with its first won or lost version. Deals that never closed
    count as at risk until the newest version of all deals. Deals whose newest
    version is archived are left out. One row per day at which a deal closed.
    """
    records = read_deal_records(spark, data_dir)
    order = F.struct(*ARRIVAL)
    row = F.struct("archived", deal_property("pipeline").alias("pipeline"), deal_property("dealstage").alias("stage"))
    versions = records.groupBy("id", "updated_at").agg(F.min_by(row, order).alias("v"), F.min("created_at").alias("created"))
    closing = F.col("v.stage").isin(WON, LOST) & F.col("updated_at").isNotNull()
    deals = written(
        versions.groupBy("id")
        .agg(
            F.max_by("v", "updated_at").alias("newest"),
            F.min("created").alias("created"),
            F.min(F.when(closing, F.col("updated_at"))).alias("closed_at"),
            F.max("updated_at").alias("seen"),
        )
        .where("seen IS NOT NULL")
        .select("newest.archived", "newest.pipeline", "created", "closed_at", "seen"),
        "deal-lives",
    )
    # Every deal's newest version is here, so the newest of all is too.
    end = deals.agg(F.max("seen").alias("end"))
    lived = F.unix_micros(F.coalesce("closed_at", "end")) - F.unix_micros("created")
    days = (
        deals.where(~F.col("archived"))
        .crossJoin(F.broadcast(end))  # one row
        .groupBy("pipeline", F.greatest(F.floor(lived / MICROS_PER_DAY), F.lit(0)).cast("int").alias("day"))
        .agg(F.count("*").alias("deals"), F.count("closed_at").alias("closed"))
    )
    # Per pipeline one row a day.
    later = Window.partitionBy("pipeline").orderBy(F.col("day").desc())
    upto = Window.partitionBy("pipeline").orderBy("day")
    left = 1 - F.col("closed") / F.col("at_risk")
    return (
        days.withColumn("at_risk", F.sum("deals").over(later))
        .where("closed > 0")
        .select("pipeline", "day", "at_risk", "closed", F.product(left).over(upto).alias("open_share"))
    )


def frequent_paths(sequences: DataFrame, groups: list[str], enough: dict[str, int]) -> DataFrame:
    """Every path that enough of the sequences follow, with the number of those that do.

    ``sequences`` has ``stages``, an array without repeats, and per group a
    column with the number of sequences of that kind. A path is frequent if any
    group's number reaches the one in ``enough``. Others may lie between its stages.

    Paths grow by one stage a round. Since no path is followed more often than its
    beginning, only frequent ones grow on, and only in what is left of the
    sequences behind them.
    """
    totals = [F.sum(g).alias(g) for g in groups]
    common = F.lit(False)
    for g, n in enough.items():
        common |= F.col(g) >= n
    rounds = RoundTables("stage-paths")
    found = None
    open_ = sequences.select(F.array().cast("array<string>").alias("path"), F.col("stages").alias("rest"), *groups)
    while True:
        longer = open_.select("path", "rest", F.posexplode("rest").alias("at", "stage"), *groups).select(
            F.concat("path", F.array("stage")).alias("path"), F.expr("slice(rest, at + 2, size(rest))").alias("rest"), *groups
        )
        # What is left of different sequences may be alike.
        longer = rounds.write(longer.groupBy("path", "rest").agg(*totals))
        level = written(longer.groupBy("path").agg(*totals).where(common), "frequent-paths")
        found = level if found is None else found.unionByName(level)
        if level.isEmpty():
            return found
        open_ = longer.join(level.select("path"), "path", "left_semi")


def common_stage_paths(spark: SparkSession, data_dir: str, share: int = 20) -> DataFrame:
    """Stage paths that at least one in ``share`` won or lost deals go through, and how often they lead to a win."""
    records = read_deal_records(spark, data_dir)
    current = pick_per_key(with_raw_fields(records, ["dealstage"]), ["id"], newest_version_order(), ["archived", "dealstage"])
    closed = current.where(~F.col("archived") & F.col("dealstage").isin(WON, LOST))
    first = (
        deal_versions(records, ["dealstage"])
        .where(F.col("dealstage").isNotNull() & ~F.col("dealstage").isin(WON, LOST))
        .groupBy("id", "dealstage")
        .agg(F.min("updated_at").alias("since"))
    )
    # One entry for each stage that the deal had.
    stages = first.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("since", "dealstage")))["dealstage"].alias("stages"))
    sequences = written(
        closed.join(stages, "id", "left")
        .groupBy(F.coalesce("stages", F.array().cast("array<string>")).alias("stages"))
        .agg(F.count_if(F.col("dealstage") == WON).alias("won_deals"), F.count_if(F.col("dealstage") == LOST).alias("lost_deals")),
        "stage-sequences",
    )
    won, lost = sequences.agg(F.coalesce(F.sum("won_deals"), F.lit(0)), F.coalesce(F.sum("lost_deals"), F.lit(0))).head()
    paths = frequent_paths(sequences, ["won_deals", "lost_deals"], {"won_deals": -(-won // share), "lost_deals": -(-lost // share)})
    return paths.select("path", "won_deals", "lost_deals", (F.col("won_deals") / (F.col("won_deals") + F.col("lost_deals"))).alias("win_rate"))


# --- reference SQL ------------------------------------------------------------

# Kaplan-Meier estimate of the share of deals still open, per pipeline.
DEAL_CLOSE_SURVIVAL_SQL = "WITH" + sql.VERSIONS + f""",
newest AS (SELECT id, archived, {sql.prop('pipeline')} AS pipeline FROM ver
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1),
closing AS (SELECT id, min(updated_at) AS closed_at FROM ver
            WHERE {sql.prop('dealstage')} IN ('{WON}', '{LOST}') GROUP BY id),
born AS (SELECT id, min(created_at) AS created FROM deal_records GROUP BY id),
life AS (SELECT pipeline, closed_at IS NOT NULL AS done, greatest(0, CAST(floor(
           (epoch_us(coalesce(closed_at, (SELECT max(updated_at) FROM deal_records))) - epoch_us(created)) / 86400000000) AS INTEGER)) AS day
         FROM newest JOIN born USING (id) LEFT JOIN closing USING (id) WHERE NOT archived),
days AS (SELECT a.pipeline, a.day, (SELECT count(*) FROM life b WHERE b.pipeline IS NOT DISTINCT FROM a.pipeline AND b.day >= a.day) AS at_risk,
                count(*) AS closed
         FROM life a WHERE done GROUP BY a.pipeline, a.day)
SELECT pipeline, day, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY pipeline ORDER BY day) AS open_share
FROM days"""
