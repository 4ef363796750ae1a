"""How rows are dealt to tasks before they are grouped."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Tasks that group rows for each task that reads them.
TASKS_PER_READ = 16


def grouping_tasks(*tables: DataFrame) -> int:
    """In how many tasks the rows of stored tables are grouped; it grows with their files.

    Rows for up to ``spark.shuffle.sort.bypassMergeThreshold`` tasks go straight to disk. For more,
    each reading task first holds all its rows in memory, so the number stays there until
    four times as many tasks are due.
    """
    due = TASKS_PER_READ * max(1, sum(t.rdd.getNumPartitions() for t in tables))
    direct = int(tables[0].sparkSession.sparkContext.getConf().get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    return direct if direct < due < 4 * direct else due


def deal(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Rows with equal keys together, in tasks that stay small however many rows there are.

    Most observations are groups of their own, so that combining them where they are read
    keeps nearly every row in memory. They also compress so well that Spark, which joins
    small shuffle partitions by compressed size, gives millions of groups to one task.
    A fixed number of partitions is left as it is. Without ``tasks``, ``rows`` should be
    a stored table or a selection from one: other plans would run to find their number.
    """
    return rows.repartition(tasks or grouping_tasks(rows), *keys)
