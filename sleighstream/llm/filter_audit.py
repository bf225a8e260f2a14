"""What each of several filters contributes, in every order they can run in.

Filters that run one after another hide each other's work: what the first one
removes, the second never sees.  The sets of filters that have already run form
a lattice; an edge leads from a set to the same set with one more filter, and an
order of the filters is a path from the empty set to the full one.  How many
documents an edge removes depends only on which filters each document fails, so

1. documents are counted once, by the set of filters they fail;
2. each edge sums up those counts;
3. the orders that reach a set are counted forwards and those that leave it
   backwards.  Their product is the number of orders that use an edge, the weight
   that turns its removals into Shapley values;
4. the steps of every single order are read off the same edges.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sleighstream.session import cut_lineage

#: The number of orders grows with the factorial of the filters; eight have 40,320.
MOST_FILTERS = 8


def path_counts(filters: int) -> tuple[list[int], list[int]]:
    """For every set of filters as a bit mask: how many orders reach it, and how many leave it for the full set."""
    full = (1 << filters) - 1
    reach, leave = [1] + [0] * full, [0] * full + [1]
    for state in range(1, full + 1):
        reach[state] = sum(reach[state ^ 1 << i] for i in range(filters) if state >> i & 1)
    for state in range(full - 1, -1, -1):
        leave[state] = sum(leave[state | 1 << i] for i in range(filters) if not state >> i & 1)
    return reach, leave


def audit(docs: DataFrame, failures: dict[str, Column], part: Column, losses: dict[str, Column] | None = None) -> DataFrame:
    """One row per part, order of the filters and step, with what the step's filter does.

    ``failures`` maps each filter's name to a condition that is TRUE for the documents it
    would remove; NULL counts as passing.  ``losses`` names conditions whose removed
    documents are counted as well.  Returned are ``part``, ``filter_order`` (the names joined),
    ``step`` (from 1), ``filter``, and as long numbers ``kept`` (documents left after the step),
    ``removed`` (by it), ``redundant`` (failing its filter but removed earlier), ``unique_fails``
    (failing no other filter), each of ``losses``, and ``shapley`` (what its filter removes,
    summed over all orders).  Equal rows count each.  A part without removals has rows of
    zeros; without documents there are no rows.
    """
    names, losses = list(failures), losses or {}
    if not 1 <= len(names) <= MOST_FILTERS:
        raise ValueError(f"an audit takes 1 to {MOST_FILTERS} filters")
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    rows = docs.select(part.alias("part"), failed.alias("failed"), *[F.coalesce(c, F.lit(False)).alias(n) for n, c in losses.items()])
    counts = rows.groupBy("part", "failed").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(n).alias(n) for n in losses])

    reach, leave = path_counts(len(names))
    edges = [(s, 1 << i, reach[s] * leave[s | 1 << i]) for s in range(1 << len(names)) for i in range(len(names)) if not s >> i & 1]
    edge = F.explode(F.array(*[F.struct(F.lit(s).alias("state"), F.lit(f).alias("filter"), F.lit(w).alias("orders")) for s, f, w in edges]))
    failed, fails = F.col("failed"), F.col("failed").bitwiseAND(F.col("filter")) != 0
    earlier = failed.bitwiseAND(F.col("state")) != 0

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    effects = counts.select("*", edge.alias("edge")).select("*", "edge.*").groupBy("part", "state", "filter", "orders").agg(
        total(~fails & ~earlier).alias("kept"),
        total(fails & ~earlier).alias("removed"),
        total(fails & earlier).alias("redundant"),
        total(failed == F.col("filter")).alias("unique_fails"),
        *[total(fails & ~earlier, n).alias(n) for n in losses],
    )
    shapley = F.sum(F.col("removed") * F.col("orders")).over(W.partitionBy("part", "filter"))
    effects = effects.withColumn("shapley", shapley.cast("long")).drop("orders")

    steps = []
    for order in permutations(range(len(names))):
        state = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(names[j] for j in order), step, names[i], state, 1 << i))
            state |= 1 << i
    steps = docs.sparkSession.createDataFrame(steps, "filter_order string, step int, name string, state int, filter int")
    joined = effects.join(F.broadcast(steps), ["state", "filter"])
    measures = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    return joined.select("part", "filter_order", "step", F.col("name").alias("filter"), *measures)


def with_copies_marked(docs: DataFrame, key: str, id_column: str, mark: str) -> DataFrame:
    """``docs`` with a column that is TRUE where a row with a smaller id has the same ``key``.

    ``docs`` is written once and read twice, so it should hold no whole texts.  Rows without an
    id come after all others and aren't copies of each other.  The join is on key and id together,
    so a key that a third of the rows share is spread over all tasks.
    """
    docs = cut_lineage(docs)
    first = docs.groupBy(F.col(key).alias("_key")).agg(F.min(id_column).alias("_id")).withColumn("_first", F.lit(True))
    same = docs[key].eqNullSafe(first["_key"]) & docs[id_column].eqNullSafe(first["_id"])
    return docs.join(first, same, "left").withColumn(mark, F.col("_first").isNull()).drop("_key", "_id", "_first")
