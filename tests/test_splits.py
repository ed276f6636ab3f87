"""Tranche and holdout sizes, stability and laws of the version build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lensfold.operators import splits

T0 = dt.datetime(2026, 1, 1)
JPEG = b"\xff\xd8\xff\xc0\x00\x11\x08\x00\x10\x00\x20\x03\x01\x22\x00\x02\x11\x01\x03\x11\x01"


def raw_rows(spark, files):
    """files: (dataset, class_name, file_name); made-up camera exports."""
    rows = [(f"/data/raw/{d}/{c}/{f}", d, c, f, 1000 + i, T0, JPEG) for i, (d, c, f) in enumerate(files)]
    return spark.createDataFrame(rows, "path string, dataset string, class_name string, file_name string, "
                                       "length long, modified_at timestamp, content binary")


def many(dataset, cls, n, start=1):
    return [(dataset, cls, f"{cls} ({i}).jpg") for i in range(start, start + n)]


def test_tranche_sizes_truncate_each_ratio(spark):
    raw = raw_rows(spark, many("a", "good", 100) + many("a", "defective", 180))
    totals = {r.class_name: r for r in splits.class_totals(raw).collect()}
    g, d = totals["good"], totals["defective"]
    assert (g.size_1, g.size_2, g.size_3, g.size_4, g.unassigned) == (15, 35, 20, 30, 0)
    assert (d.size_1, d.size_2, d.size_3, d.size_4, d.unassigned) == (27, 62, 36, 54, 1)
    t = splits.tranche_assign(raw)
    got = {(r.class_name, r.tranche): r["count"] for r in t.groupBy("class_name", "tranche").count().collect()}
    assert got[("defective", 2)] == 62 and got[("defective", None)] == 1 and got[("good", 4)] == 30


def test_holdout_sizes(spark):
    raw = raw_rows(spark, many("a", "good", 100) + many("a", "defective", 180) + many("b", "good", 1))
    h = splits.holdout_split(raw)
    got = {(r.dataset, r.class_name, r.tranche, r.split): r["count"]
           for r in h.groupBy("dataset", "class_name", "tranche", "split").count().collect()}
    assert got[("a", "good", 1, "test")] == 3 and got[("a", "good", 1, "train")] == 12
    assert got[("a", "defective", 1, "test")] == 6 and got[("a", "defective", 1, "train")] == 21
    assert ("b", "good", 1, "test") not in got  # one file: size 0 in every tranche


def test_versions_nest_and_keep_splits(spark):
    raw = raw_rows(spark, many("a", "good", 230) + many("a", "defective", 97) + many("c", "good", 40))
    allv = splits.build_all_versions(raw)
    for k in (1, 2, 3):
        lower = splits.build_version(raw, k).select("dataset", "key", "split", "class_name", "source_path")
        upper = splits.build_version(raw, k + 1).select("dataset", "source_path", F.col("split").alias("s2"))
        j = lower.join(upper, ["dataset", "source_path"], "left")
        assert j.where(F.col("s2").isNull() | (F.col("s2") != F.col("split"))).count() == 0
        one = allv.where(F.col("version") == k).drop("version")
        assert one.exceptAll(splits.build_version(raw, k)).count() == 0
    # train and test of one version never share a name within a dataset and class
    v4 = splits.build_version(raw, 4).withColumn("name", F.element_at(F.split("key", "/"), -1))
    shared = v4.groupBy("dataset", "class_name", "name").agg(F.countDistinct("split").alias("n"))
    assert shared.where("n > 1").count() == 0


def test_rank_does_not_depend_on_partitioning(spark):
    raw = raw_rows(spark, many("a", "good", 500) + many("b", "good", 10))
    one = splits.tranche_assign(raw.coalesce(1)).select("path", "rank", "tranche")
    spread = splits.tranche_assign(raw.repartition(7, "file_name")).select("path", "rank", "tranche")
    assert one.exceptAll(spread).count() == 0 and spread.exceptAll(one).count() == 0


def test_adding_files_elsewhere_changes_nothing(spark):
    base = many("a", "good", 60)
    before = splits.build_version(raw_rows(spark, base + many("b", "good", 5)), 4).where("dataset = 'a'")
    after = splits.build_version(raw_rows(spark, base + many("b", "good", 50)), 4).where("dataset = 'a'")
    cols = ["key", "split", "tranche", "source_path"]
    assert before.select(cols).exceptAll(after.select(cols)).count() == 0


def test_bad_names_are_kept_as_quarantine(spark):
    files = [("a", "good", "good (1).jpg"), ("a", "good", "good (1) (1).jpg"), ("a", "good", "good.jpg"),
             ("a", "good", "good (2).JPG"), ("a", "good", "good (3).jpg"), ("a", "unsorted", "x (4).jpg")]
    v = {r.file_name: r.status for r in splits.raw_name_validation(raw_rows(spark, files)).collect()}
    assert v == {"good (1).jpg": "collision", "good (1) (1).jpg": "collision", "good.jpg": "no_number",
                 "good (2).JPG": "not_jpg", "good (3).jpg": "ok"}


@pytest.mark.parametrize("k", [0, 5, "2", 2.0, True])
def test_version_out_of_range_is_rejected(spark, k):
    with pytest.raises(ValueError):
        splits.build_version(raw_rows(spark, many("a", "good", 3)), k)


def test_ranks_with_many_buckets_equal_a_plain_window(spark):
    from pyspark.sql import Window

    from lensfold.operators.ranking import rank_by_hash
    raw = raw_rows(spark, many("a", "good", 3000) + many("b", "good", 40) + many("c", "defective", 1))
    md5 = F.md5(F.col("file_name"))
    small = rank_by_hash(raw, ["dataset", "class_name"], md5, "file_name", bucket_rows=3)
    w = Window.partitionBy("dataset", "class_name").orderBy(md5, F.col("file_name"))
    plain = raw.withColumn("rank", F.row_number().over(w).cast("long"))
    a = small.select("path", "rank", "group_size")
    b = plain.select("path", "rank", F.count(F.lit(1)).over(Window.partitionBy("dataset", "class_name")).alias("group_size"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
