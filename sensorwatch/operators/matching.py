"""One-to-one matching of pairs, the best pairs first.

Going through all pairs one by one would need a single task. But a pair that comes
first among those of both its members is matched whatever else happens. So each pass
matches all such pairs at once and leaves out the others of their members. Every pass
matches something, and pairs far apart never wait for each other: there are as many
passes as the longest chain of pairs that share members and come one after the other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorwatch.session import stored


def matched_pairs(pairs: DataFrame, a: list[str], b: list[str], order: list[str]) -> DataFrame:
    """The pairs taken if one goes through ``pairs`` by ``order`` and takes each
    pair of which neither member is taken yet.

    ``a`` and ``b`` are the columns that identify a pair's two members, and no two
    pairs may be equal in all columns of ``order``. Nulls in them come first.

    Pairs that come dealt out to tasks by columns of ``b`` are moved only once in the
    first pass, which has most of the work. Rows are sorted by the columns of a member as
    given, so one that differs most should stand first.
    """
    taken = []
    while True:
        own_a, own_b = Window.partitionBy(*a), Window.partitionBy(*b)
        judged = pairs.withColumn("_first", F.row_number().over(own_b.orderBy(*order)) == 1)
        judged = judged.withColumn("_rivals", F.count("*").over(own_b) > 1)
        judged = judged.withColumn("_taken", F.col("_first") & (F.row_number().over(own_a.orderBy(*order)) == 1))
        # The other pairs of a matched member of ``a`` are left out before anything is written.
        judged = judged.withColumn("_gone", F.max("_taken").over(own_a)).where("_taken OR NOT _gone")
        judged = stored(judged.drop("_first", "_gone"), "judged-pairs")
        now = judged.where("_taken")
        taken.append(now.drop("_taken", "_rivals"))
        pairs = judged.where("NOT _taken").drop("_taken", "_rivals")
        if pairs.isEmpty():
            return reduce(DataFrame.unionByName, taken)
        # Only members with several pairs can have one left.
        pairs = pairs.join(now.where("_rivals").select(*b), b, "left_anti")
