import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from circulation.functions.ranking import with_positions


def test_positions_equal_row_number_with_hot_and_null_groups(spark):
    rnd = random.Random(3)
    # group 1 holds half the rows; None is a group of its own
    rows = [(rnd.choice([1, 1, 1, 2, 3, None]), rnd.randint(0, 50), i) for i in range(4000)]
    df = spark.createDataFrame(rows, "g long, p int, id long")
    got = with_positions(df, ["p", "id"], ["g"])
    want = df.withColumn("position", F.row_number().over(Window.partitionBy("g").orderBy("p", "id")).cast("long"))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.count() == 4000


def test_global_positions_descending(spark):
    rows = [(i % 7, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "p int, id long")
    got = {r["id"]: r["position"] for r in with_positions(df, [F.desc("p"), "id"]).collect()}
    want = {id_: k + 1 for k, (_, id_) in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])))}
    assert got == want
