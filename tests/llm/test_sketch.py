import numpy as np
from pyspark.sql import functions as F

from circulation.llm.sketch import CELLS, MOST_CELLS, cells_for, cells_from, gaps, sketch
from circulation.llm.store import Scratch


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}


def test_kept_tables_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    with Scratch(spark, "test") as scratch:
        kept = scratch.keep(spark.range(1000).repartition(4, "id"))
        assert not shuffle_files(spark) - before
        assert kept.count() == 1000


def test_sketches_grow_with_the_corpus(spark):
    texts = spark.range(10).select(F.repeat(F.lit("x"), 1000).alias("text"))
    assert cells_for(texts, 1 / 8) == CELLS
    assert cells_for(texts, CELLS / 5000) == 4 * CELLS
    assert cells_for(texts, 1e9, rows=1) == MOST_CELLS
    assert cells_for(texts.limit(0), 1 / 8) == CELLS


def test_gaps_of_any_width_are_read_back():
    cells = np.array([0, 0, 65534, 131069, 131070, 4_000_000_000], np.uint32)
    assert cells_from(gaps(cells)).tolist() == cells.tolist()
    assert cells_from(gaps(cells[:0])).tolist() == []


def test_one_row_reports_every_repeated_key(spark):
    keys = spark.range(500).select(F.xxhash64("id").alias("key"))
    seen = sketch(keys.unionByName(keys.limit(100)), lambda batch: [np.asarray(batch["key"]).view(np.uint64)], rows=1)
    every = np.array([r.key for r in keys.collect()], np.int64).view(np.uint64)
    assert 100 <= seen.reported(every).sum() <= 110
