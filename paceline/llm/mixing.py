"""Training mixes that meet target weights on a tree of domains, languages and sources.

A token budget is passed down the tree by weight. Where a branch has too little
text, its siblings take over what it lacks, by their own weights; only when all
of them are used up does the shortage reach their parent's siblings. Each leaf
then gives its documents in a seeded order, over again for every epoch, and
stops where it is nearest to its budget.

Everything is built from DataFrame operations. The tables of nodes and leaves
have a row per source at most. They are written before documents are joined to
them, so Spark knows their size: it sends small ones to all tasks, and only
shuffles documents by leaf if there are too many sources for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from paceline.llm.stored import stored

#: Documents per bucket in which a leaf's last, partly used epoch is cut, on average.
_BUCKET = 1000


def _weight(value: Column, weights: dict[str, float]) -> Column:
    """The weight of a value; 1 for those without an entry."""
    out = F.lit(1.0)
    for name, weight in weights.items():
        out = F.when(value == name, F.lit(float(weight))).otherwise(out)
    return out


def allocate(leaves: DataFrame, levels: list[str], weights: list[dict[str, float]], budget: float) -> DataFrame:
    """Add the column `budget` to leaves, which have the columns `levels` and their `capacity`.

    Among siblings with budget B, each gets min(capacity, weight * rate). The
    rate that uses up B is the largest, over the siblings in the order in which
    they run dry, of the budget left by those before divided by the weights of
    those that remain. A branch of weight 0 gets nothing, and what lies in it
    doesn't count as its parent's capacity.
    """
    used = leaves
    for level, own in zip(levels, weights, strict=True):
        used = used.where(_weight(F.col(level), own) > 0)
    nodes = leaves.sparkSession.range(1).select(F.lit(float(budget)).alias("budget"))
    for depth, level in enumerate(levels):
        parents, path = levels[:depth], levels[: depth + 1]
        children = used.groupBy(*path).agg(F.sum("capacity").alias("capacity")).withColumn("weight", _weight(F.col(level), weights[depth]))
        children = children.join(nodes, parents) if parents else children.withColumn("budget", F.lit(float(budget)))
        order = Window.partitionBy(*parents).orderBy(F.col("capacity") / F.col("weight"), level)
        dry = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        left = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
        rates = children.withColumn("rate", (F.col("budget") - dry) / left)
        rate = F.max("rate").over(Window.partitionBy(*parents))
        nodes = rates.withColumn("budget", F.least("capacity", F.col("weight") * rate)).select(*path, "budget")
    return leaves.join(nodes, levels, "left").withColumn("budget", F.coalesce("budget", F.lit(0.0)))


def _sized(documents: DataFrame, levels: dict[str, Column], tokens: Column, *more: Column) -> DataFrame:
    """The columns `more`, each document's value on every level (_level0, ...) and its `_tokens`."""
    values = [F.coalesce(c.cast("string"), F.lit("")).alias(f"_level{k}") for k, c in enumerate(levels.values())]
    return documents.select(*more, *values, F.greatest(F.coalesce(tokens.cast("double"), F.lit(1.0)), F.lit(1.0)).alias("_tokens"))


def _budgets(sized: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], share: float, epochs: int) -> DataFrame:
    """The leaves of sized documents, with their supply of tokens, number of documents and budget."""
    names = [f"_level{k}" for k in range(len(levels))]
    leaves = sized.groupBy(*names).agg(F.sum("_tokens").alias("supply"), F.count("*").alias("documents"))
    total = sized.agg(F.sum("_tokens")).first()[0] or 0.0
    leaves = leaves.withColumn("capacity", F.col("supply") * epochs)
    return allocate(leaves, names, [weights.get(level, {}) for level in levels], share * total)


def mix_documents(documents: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], tokens: Column, share: float, epochs: int = 1, seed: int = 0, id_column: str = "doc_id") -> DataFrame:
    """Select documents so that their tokens meet the weights: all columns, and `epoch` from 1.

    `levels` name the tree's levels from the top and say how to get a
    document's value; null values are a branch of their own, named "". `weights`
    give a level's values their weights, 1 by default; a weight of 0 leaves a
    branch out. The budget is `share` of all tokens, and no document is used
    more than `epochs` times. A leaf takes the document that crosses its budget
    if that brings it nearer to the budget, so it is off by half a document at most.

    Repeated rows share a place in the order, so they are taken or left
    together. A document of null or no tokens counts as one token. Only the
    input's own column `epoch` is replaced, if it has one.
    """
    names = [f"_level{k}" for k in range(len(levels))]
    own = [c for c in documents.columns if c != "epoch"]
    keyed = _sized(documents, levels, tokens, F.struct(*own).alias("_row"), F.col(id_column).alias("_id"))
    narrow = stored(keyed.select("_id", *names, "_tokens"), "sizes")
    leaves = _budgets(narrow, levels, weights, share, epochs)
    # whole epochs, and what is left for a part of one more; a millionth guards against rounding
    whole = F.floor(F.col("budget") / F.col("supply") + 1e-6)
    leaves = stored(leaves.select(*names, "documents", whole.alias("whole"), (F.col("budget") - whole * F.col("supply")).alias("rest")), "budgets")

    place = F.xxhash64(F.lit(seed), F.col("whole"), F.col("_id"))
    bucket = F.pmod(F.shiftright(place, 20), F.floor(F.col("documents") / _BUCKET) + 1)
    placed = narrow.join(leaves, names).withColumn("_place", place).withColumn("_bucket", bucket)
    sums = placed.groupBy(*names, "_bucket").agg(F.sum("_tokens").alias("size"), F.max("rest").alias("rest"))
    running = F.sum("size").over(Window.partitionBy(*names).orderBy("_bucket"))
    cuts = sums.withColumn("before", running - F.col("size")).where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("size") >= F.col("rest")))
    cuts = stored(cuts.select(*names, F.col("_bucket").alias("cut"), "before"), "cuts")
    last = placed.join(cuts, names).where("_bucket = cut")
    within = F.col("before") + F.sum("_tokens").over(Window.partitionBy(*names).orderBy("_place"))
    # the place after which the leaf is nearest to its budget; null if that is before the bucket's first document
    off = F.abs(F.col("_sum") - F.col("rest"))
    nearest = F.min_by(F.when(off < F.col("rest") - F.col("before"), F.col("_place")), F.struct(off, "_sum"))
    ends = last.withColumn("_sum", within).groupBy(*names).agg(F.max("cut").alias("cut"), nearest.alias("end"))
    plan = stored(leaves.join(ends, names, "left"), "plan")

    chosen = keyed.join(plan, names).withColumn("_place", place).withColumn("_bucket", bucket)
    more = F.coalesce((F.col("_bucket") < F.col("cut")) | ((F.col("_bucket") == F.col("cut")) & (F.col("_place") <= F.col("end"))), F.lit(False))
    times = (F.col("whole") + more.cast("long")).cast("int")
    repeated = chosen.withColumn("_times", times).where("_times > 0").withColumn("_epoch", F.explode(F.sequence(F.lit(1), F.col("_times"))))
    return repeated.select(*(F.col("_row")[c].alias(c) for c in own), F.col("_epoch").alias("epoch"))


def mix_totals(documents: DataFrame, mixed: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], tokens: Column, share: float, epochs: int = 1) -> DataFrame:
    """Tokens that a mix of `documents` was to have and has in every branch: the levels, `target` and `selected`.

    `mixed` is what `mix_documents` returned for the same arguments. A branch
    above the leaves has nulls for the levels below it, the whole mix only nulls.
    """
    names = [f"_level{k}" for k in range(len(levels))]
    target = _budgets(_sized(documents, levels, tokens), levels, weights, share, epochs).select(*names, "budget", F.lit(0.0).alias("_tokens"))
    both = target.unionByName(_sized(mixed, levels, tokens, F.lit(0.0).alias("budget")))
    named = both.select(*(F.col(n).alias(level) for n, level in zip(names, levels, strict=True)), "budget", "_tokens")
    return named.rollup(*levels).agg(F.sum("budget").alias("target"), F.sum("_tokens").alias("selected"))
