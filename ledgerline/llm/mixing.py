"""Mix overlapping sources of documents to target shares of words.

Documents are added up by the set of sources they belong to.  A source that
shares no document with another simply gives its quota.  Where sources overlap,
a flow of least cost leads words from each set to its sources' quotas; taking
words again costs more each time, so nothing repeats while fresh words are
left.  So every set has a number of words to give, and a seeded order of its
documents says which.

There may be any number of sources, web domains for instance; their sizes and
quotas stay in Spark.  Only sets of sources that overlap reach the driver;
``MOST_SETS`` bounds them.  The order is found from sums over slices of it, so
no task holds a source's documents.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.groups import dealt, joined_back, totals
from ledgerline.session import materialize

BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
MOST_TIMES = 3
#: Sets of overlapping sources that the flow takes.
MOST_SETS = 20_000
#: Up to so many sets, what they give is sent to every task instead of shuffling the documents.
MOST_BROADCAST = 200_000
_SLICES = 1 << 14


def n_words(text: Column) -> Column:
    """The text's words, anything between white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")).cast("long")


def with_targets(sources: DataFrame, weights: Sequence[float] = (5, 2, 1), most_times: int = MOST_TIMES) -> DataFrame:
    """The rows ``source``, ``size`` with ``target``, the words wanted of each source.

    The weights are dealt to the sources in order of code points, null last, from
    the start again when used up.  All words are shared by weight, but a source
    gives at most ``most_times`` its own; what it can't take is shared again among
    the others.
    """
    # Tasks number their part of the sorted sources; what other parts hold before it is added.
    place = F.monotonically_increasing_id()
    ordered = materialize(sources.orderBy(F.col("source").asc_nulls_last()).withColumn("place", place))
    parts = dict(ordered.groupBy(F.shiftright("place", 33).alias("part")).count().collect())
    before, so_far = [], 0
    for part in range(max(parts, default=-1) + 1):
        before.append(F.lit(so_far))
        so_far += parts.get(part, 0)
    place = F.get(F.array(*before), F.shiftright("place", 33).cast("int")) + F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights)).cast("int"))
    weighed = ordered.withColumn("weight", weight) if parts else ordered.withColumn("weight", F.lit(1.0))
    words, unit, n_full = float(weighed.agg(F.sum("size")).first()[0] or 0), 0.0, -1
    own = F.col("size") * most_times
    while True:  # the words for one unit of weight grow until no more sources are full
        full = F.col("weight") * unit > own
        found = weighed.agg(F.count_if(full), F.sum(F.when(full, own)), F.sum(F.when(~full, F.col("weight")))).first()
        if found[0] == n_full or not found[2]:
            break
        n_full, unit = found[0], (words - (found[1] or 0)) / found[2]
    return weighed.withColumn("target", F.least(F.col("weight") * unit, own.cast("double"))).drop("place", "weight")


def cheapest_flow(sizes: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int],
                  most_times: int = MOST_TIMES) -> list[int]:
    """Words to take of each set, so that quotas fill at the least cost of repetition.

    Set i has ``sizes[i]`` words and may serve the quotas in ``members[i]``.
    Its words cost 0 the first time, 1 the second, and so on.  Successive
    shortest paths; the first paths are free, later ones cost more.
    """
    start, end = 0, 1
    links: list[list[int]] = [[] for _ in range(2 + len(sizes) + len(quotas))]
    to, room, cost = [], [], []

    def link(a: int, b: int, capacity: int, price: int) -> None:
        for x, y, c, p in ((a, b, capacity, price), (b, a, 0, -price)):
            links[x].append(len(to))
            to.append(y)
            room.append(c)
            cost.append(p)

    for i, size in enumerate(sizes):
        for times in range(most_times):
            link(start, 2 + i, size, times)
        for s in members[i]:
            link(2 + i, 2 + len(sizes) + s, most_times * size, 0)
    for s, quota in enumerate(quotas):
        link(2 + len(sizes) + s, end, quota, 0)
    while True:
        far, via, waiting = {start: 0}, {}, deque([start])
        while waiting:
            a = waiting.popleft()
            for e in links[a]:
                if room[e] and far[a] + cost[e] < far.get(to[e], 1 << 60):
                    far[to[e]], via[to[e]] = far[a] + cost[e], e
                    waiting.append(to[e])
        if end not in far:
            break
        path, at = [], end
        while at != start:
            path.append(via[at])
            at = to[via[at] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount
    given = [0] * len(sizes)
    for e in links[start]:
        given[to[e] - 2] += room[e ^ 1]
    return given


def _from_flow(sets: DataFrame, sources: DataFrame) -> DataFrame:
    """What each set of overlapping sources gives: ``set``, ``given``."""
    found = sets.limit(MOST_SETS + 1).collect()
    if len(found) > MOST_SETS:
        raise ValueError(f"more than {MOST_SETS} different sets of overlapping sources")
    found.sort(key=lambda x: x.set)
    quotas = {x.source: round(x.target) for x in sources.where("shared").collect()}
    names = {s: i for i, s in enumerate(sorted(quotas, key=lambda s: (s is None, s or "")))}
    given = cheapest_flow([x.words for x in found], [[names[s] for s in x.of] for x in found], [quotas[s] for s in names])
    return sets.sparkSession.createDataFrame([(x.set, g) for x, g in zip(found, given, strict=True)], "set string, given long")


def mix(docs: DataFrame, sources: Column, weights: Sequence[float] = (5, 2, 1), seed: int = 7) -> DataFrame:
    """How often each document goes into the mix.

    ``sources`` is an array column with the sources a document belongs to (null
    may be one of them); ``weights`` are dealt to them as ``with_targets`` says.
    Returns the columns of ``docs`` with ``size`` (its words), ``copies`` (0 to
    3), ``taken`` (size times copies), ``source_size`` and ``target`` (both of its
    smallest source); columns of these names are replaced.  A document with no
    text, no words or no source has no copies.  Documents that are equal in all
    columns are taken alike.  Reruns agree.
    """
    added = ["size", "copies", "taken", "source_size", "target"]
    rows = docs.select([c for c in docs.columns if c not in added])
    order = F.xxhash64(F.lit(seed), *[c for c in rows.columns if rows.schema[c].dataType.typeName() != "map"])
    of = F.coalesce(F.array_sort(F.array_distinct(sources)), F.array().cast("array<string>"))
    rows = rows.select(F.struct("*").alias("doc"), of.alias("of"), order.alias("order"), n_words(F.col("text")).alias("size"))
    rows = rows.withColumn("set", F.to_json(F.struct("of"), {"ignoreNullFields": "false"}))
    rows = rows.withColumn("slice", F.shiftrightunsigned("order", 50).cast("int"))

    slices = materialize(rows.groupBy("set", "slice").agg(F.sum("size").alias("words"), F.first("of").alias("of")))
    sets = slices.groupBy("set").agg(F.sum("words").alias("words"), F.first("of").alias("of"))
    members = sets.select("set", "words", F.explode("of").alias("source"), (F.size("of") > 1).alias("shared"))
    sized = members.groupBy("source").agg(F.sum("words").alias("size"), F.max("shared").alias("shared"))
    wanted = materialize(with_targets(sized, weights))

    first = F.get("of", F.lit(0))
    known = sets.join(wanted.withColumnRenamed("size", "source_size"), first.eqNullSafe(F.col("source")) & (F.size("of") > 0), "left")
    alone = F.least(F.round("target").cast("long"), F.col("words") * MOST_TIMES)
    plan = known.withColumn("given", F.when(F.size("of") == 0, 0).when(~F.col("shared"), alone))
    if wanted.where("shared").head(1):
        overlapping = members.join(wanted.where("shared").select(F.col("source").alias("other")), F.col("source").eqNullSafe(F.col("other")))
        touched = sets.join(overlapping.select("set").distinct(), "set")
        flow = _from_flow(touched, wanted).withColumnRenamed("given", "flow")
        plan = plan.join(flow, "set", "left").withColumn("given", F.coalesce("flow", "given"))
    per_word = F.when(F.col("words") > 0, F.col("words"))
    plan = plan.select("set", F.coalesce(F.expr("given div nullif(words, 0)"), F.lit(0)).alias("whole"),
                       F.coalesce(F.col("given") % per_word, F.lit(0)).alias("rest"), "source_size", "target")

    # The slice in which the rest of a set's words ends; all slices before it are taken whole.
    so_far = F.sum("words").over(Window.partitionBy("set").orderBy("slice"))
    last = (slices.withColumn("before", so_far - F.col("words")).join(plan.select("set", "rest"), "set")
            .where("before < rest and before + words >= rest")
            .select("set", F.col("slice").alias("last"), (F.col("rest") - F.col("before")).alias("missing")))
    plan = materialize(plan.join(last, "set", "left").fillna({"last": -1, "missing": 0}))
    if plan.count() <= MOST_BROADCAST:
        rows = rows.join(F.broadcast(plan), "set")
    else:
        rows = dealt(rows, F.col("order"))
        rows = joined_back(rows, totals(rows, ["set"]).join(plan, "set"), ["set"])
    sure = rows.where("slice != last").withColumn("more", (F.col("slice") < F.col("last")).cast("int"))
    upto = F.sum("size").over(Window.partitionBy("set").orderBy("order"))
    split = rows.where("slice = last").withColumn("more", (upto - F.col("size") / 2 <= F.col("missing")).cast("int"))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("more")).otherwise(0).cast("int")
    return sure.unionByName(split).select(
        "doc.*", "size", copies.alias("copies"), (F.col("size") * copies).alias("taken"), "source_size", "target")


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each, its sources weighing 5, 2, 1 and so on again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix(docs, F.array("source")).select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
