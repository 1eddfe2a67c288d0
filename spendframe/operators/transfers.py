"""Money that account holders move between their own accounts, such as card payments.

Such a payment leaves one account as spending and arrives in another, so it is
found by pairing lines that go out with lines that come in.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendframe.operators.lines import LINE_KEY, SOURCE_KEY

PAIR_SCHEMA = "file_id bigint, line_no bigint, in_file_id bigint, in_line_no bigint"


def transfers(lines: DataFrame, days: int = 3) -> DataFrame:
    """Outgoing lines with the incoming line that each one took.

    lines holds a day, a signed_amount and came_in, what a line brought in. Two
    lines fit if they have one holder, different sources, equal size and at
    most `days` days between them. In order of day, file and line, each
    outgoing line takes the first fitting incoming line that is still free.
    Lines without a day are never paired.

    Only runs of days that hold both kinds are sorted and walked through. A
    walk keeps no more than the incoming lines of 2 x days + 1 days.
    """
    kinds = F.array(F.struct(F.lit(False).alias("incoming"), (-F.col("signed_amount")).alias("size")),
                    F.struct(F.lit(True).alias("incoming"), F.col("came_in").alias("size")))
    moves = lines.filter(F.col("day").isNotNull()).select(
        "owner_id", *SOURCE_KEY, *LINE_KEY, F.unix_date("day").alias("day"), F.inline(kinds)).filter(F.col("size") > 0)
    # an incoming line can be taken from `days` days before its own day on
    moves = moves.join(_runs(moves, days), ["owner_id", "size", "day"]).withColumn(
        "free_from", F.when(F.col("incoming"), F.col("day") - days).otherwise(F.col("day")))
    run = ["owner_id", "size", "run"]
    ordered = moves.repartition(*run).sortWithinPartitions(*run, "free_from", F.desc("incoming"), *LINE_KEY)
    return ordered.mapInPandas(_pairing(days), PAIR_SCHEMA)


def _runs(moves: DataFrame, days: int) -> DataFrame:
    """(owner_id, size, day, run) of runs with both kinds of lines; lines of different runs never fit.

    Lines are combined per day first, so a holder has one row per size and day.
    """
    per_day = moves.groupBy("owner_id", "size", "day").agg(
        F.max("incoming").alias("has_in"), F.min("incoming").alias("only_in"))
    by_day = Window.partitionBy("owner_id", "size").orderBy("day")
    begins = F.coalesce(F.col("day") - F.lag("day").over(by_day) > days, F.lit(True))
    marked = per_day.withColumn("begins", F.when(begins, F.col("day")))
    marked = marked.withColumn("run", F.max("begins").over(by_day))
    whole = Window.partitionBy("owner_id", "size", "run")
    both = F.max("has_in").over(whole) & ~F.min("only_in").over(whole)
    return marked.withColumn("both", both).filter("both").select("owner_id", "size", "day", "run")


def _pairing(days: int):
    """Function that walks through ordered lines, run after run, and yields the pairs."""

    def pair(batches):
        run, free = None, {}  # free: source -> its incoming lines, oldest first
        for batch in batches:
            pairs = []
            for line in batch.itertuples(index=False):
                if run != (line.owner_id, line.size, line.run):
                    run, free = (line.owner_id, line.size, line.run), {}
                for source, queue in list(free.items()):
                    while queue and queue[0][0] < line.free_from - days:
                        queue.popleft()
                    if not queue:
                        del free[source]
                own = (line.source_dir, line.source_file)
                if line.incoming:
                    free.setdefault(own, deque()).append((line.day, line.file_id, line.line_no))
                    continue
                fitting = [queue for source, queue in free.items() if source != own]
                if fitting:
                    _, in_file, in_line = min(fitting, key=lambda queue: queue[0]).popleft()
                    pairs.append((line.file_id, line.line_no, in_file, in_line))
            yield pd.DataFrame(pairs, columns=["file_id", "line_no", "in_file_id", "in_line_no"])

    return pair
