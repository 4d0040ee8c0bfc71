import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from planscope.operators.ordered import previous_value, rank_and_running_sum


def _made_up(spark):
    # Made-up groups: one large group spanning many blocks, small ones, and a null key part.
    rnd = random.Random(11)
    rows = [("big", None, o, rnd.randint(0, 30)) for o in rnd.sample(range(0, 50_000), 3000)]
    rows += [("small", "z", o, rnd.randint(0, 5)) for o in (0, 25, 50, 75)]
    rows += [("one", "z", 7, 3)]
    return spark.createDataFrame(rows, "g string, h string, o long, v int")


def test_blocked_rank_and_sum_equal_a_plain_window(spark):
    df = _made_up(spark)
    w = Window.partitionBy("g", "h").orderBy("o")
    want = df.select("g", "h", "o", F.row_number().over(w).alias("rank"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running"))
    got = rank_and_running_sum(df, ["g", "h"], "o", "v", block=512).select("g", "h", "o", "rank", "running")
    assert sorted(got.collect()) == sorted(want.collect())


def test_blocked_previous_value_equals_lag(spark):
    df = _made_up(spark)
    want = df.select("g", "h", "o", F.lag("v").over(Window.partitionBy("g", "h").orderBy("o")).alias("p"))
    got = previous_value(df, ["g", "h"], "o", "v", "p", block=512).select("g", "h", "o", "p")
    assert sorted(got.collect(), key=str) == sorted(want.collect(), key=str)
