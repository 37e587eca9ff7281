"""Ordering collection tasks by how many businesses each adds to those before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadlake.functions.phones import DialRule, normalize_phone
from leadlake.operators.coverage import raw_task_key


# So many of the richest tasks are settled at once, unless they share phones in more than MOST_SHARES combinations.
CANDIDATES, FEWER_CANDIDATES = 60, 16
MOST_SHARES = 1 << FEWER_CANDIDATES


def settled_gains(candidates: list[tuple[str, int]], shares: list[tuple[int, int]], rival: tuple[str, int] | None) -> dict[str, int]:
    """What each of the ``candidates`` adds when the richest goes first, as far as that is certain.

    ``candidates`` are tasks with what they would add now.  ``shares`` says how
    many phones are reached by exactly the candidates whose bits are set.  The
    others add no more than ``rival``, so candidates that fall behind it wait.
    """
    gains = [gain for _, gain in candidates]
    holding = [[] for _ in candidates]
    for share in shares:
        for i in range(len(candidates)):
            if share[0] >> i & 1:
                holding[i].append(share)
    left, reached, settled = set(range(len(candidates))), set(), {}
    while left:
        i = min(left, key=lambda i: (-gains[i], candidates[i][0]))
        if rival and (-rival[1], rival[0]) < (-gains[i], candidates[i][0]):
            break
        left.remove(i)
        settled[candidates[i][0]] = gains[i]
        for bits, n in holding[i]:
            if bits not in reached:
                reached.add(bits)
                for j in left:
                    gains[j] -= n * (bits >> j & 1)
    return settled


def added_phones(reached: DataFrame) -> DataFrame:
    """``task_key, new_phones``: what each task adds when the richest always goes first; those that add nothing may be missing.

    ``reached`` holds distinct pairs ``task_key, phone``.  Phones that the same
    tasks reach are counted together, so rounds work on combinations of tasks
    and not on phones.  A task's gain only shrinks as others go before it.  So
    every round takes the richest tasks, counts the phones that they share with
    each other, and settles all that stay ahead of the remaining tasks.
    """
    spark = reached.sparkSession
    teams = reached.groupBy("phone").agg(F.array_sort(F.collect_set("task_key")).alias("team")) \
        .groupBy("team").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    own = teams.where(F.size("team") == 1).select(F.get("team", 0).alias("task_key"), F.col("n").alias("own"))
    shared, settled = teams.where(F.size("team") > 1), {}
    while True:
        gains = shared.select(F.explode("team").alias("task_key"), "n").groupBy("task_key").agg(F.sum("n").alias("shared")) \
            .join(own, "task_key", "left").select("task_key", (F.col("shared") + F.coalesce("own", F.lit(0))).alias("gain"))
        richest = [tuple(r) for r in gains.orderBy(F.desc("gain"), "task_key").limit(CANDIDATES + 1).collect()]
        if not richest:
            break
        for size in (CANDIDATES, FEWER_CANDIDATES):
            candidates, rival = richest[:size], next(iter(richest[size:]), None)
            bit = F.create_map(*[x for i, (task, _) in enumerate(candidates) for x in (F.lit(task), F.lit(1 << i).cast("long"))])
            bits = F.aggregate("team", F.lit(0).cast("long"), lambda sum_, task: sum_ + F.coalesce(bit[task], F.lit(0).cast("long")))
            shares = shared.groupBy(bits.alias("bits")).agg(F.sum("n")).where("bits <> 0").limit(MOST_SHARES + 1).collect()
            if len(shares) <= MOST_SHARES:
                break
        now = settled_gains(candidates, [tuple(s) for s in shares], rival)
        settled |= now
        shared = shared.where(~F.arrays_overlap("team", F.array(*[F.lit(task) for task in now]))).checkpoint()
    # One row per task, of which there are as many as cities and keywords to search for.
    final = spark.createDataFrame([*settled.items()], "task_key string, new_phones long")
    return own.join(final, "task_key", "full").select("task_key", F.coalesce("new_phones", "own").alias("new_phones"))


def rank_tasks(raw: DataFrame, rules: list[DialRule]) -> DataFrame:
    """Every task with its step, the phones it reaches, those no earlier step reached, and the share reached so far.

    The task that adds most goes first; of equal ones, that with the smaller key.
    """
    pairs = raw.select(raw_task_key().alias("task_key"), normalize_phone("phone", rules).alias("phone")) \
        .where("task_key IS NOT NULL").distinct().checkpoint()
    added = added_phones(pairs.where("phone IS NOT NULL"))
    tasks = pairs.groupBy("task_key").agg(F.count("phone").alias("phones")).join(added, "task_key", "left") \
        .withColumn("new_phones", F.coalesce("new_phones", F.lit(0)))
    # One row per task, of which there are as many as cities and keywords to search for.
    order = Window.orderBy(F.desc("new_phones"), "task_key")
    total = F.sum("new_phones").over(Window.partitionBy())
    return tasks.select("task_key", F.row_number().over(order).cast("long").alias("step"), "phones", "new_phones",
                        F.try_divide(F.sum("new_phones").over(order.rowsBetween(Window.unboundedPreceding, 0)), total).alias("reached"))
