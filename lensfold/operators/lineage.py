"""Where images come from and what they were used for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lensfold.functions.names import IMAGE_SUFFIX, LANDING_PREFIX, SERVING_PREFIX, SERVING_VERSION_PATTERN
from lensfold.operators.feed import TRAINING_RUN_LINEAGE_SQL, training_run_lineage
from lensfold.operators.joins import broadcast_if_small
from lensfold.operators.ordering import with_running
from lensfold.operators.splits import RAW_NAME_VALIDATION_SQL, accepted_files

# An image entry below a store's prefix: <version>/<split>/<class>/<name>.jpg.
ENTRY = r"^{prefix}(0|[1-9][0-9]{{0,17}})/(train|test)/(good|defective)/([^/]*\.jpg)\z"
FOLDERS = [(s, c) for s in ("train", "test") for c in ("good", "defective")]


def image_lineage(raw: DataFrame, landing: DataFrame, serving: DataFrame) -> DataFrame:
    """Every image by dataset, class and name: its raw file, and the versions and splits that hold it.

    ``altered`` tells whether its length differs between the places where it was
    found.  All three inventories meet in one aggregation.
    """
    def placed(objects: DataFrame, prefix: str, versions: str) -> DataFrame:
        pattern = ENTRY.format(prefix=prefix)
        part = lambda i: F.regexp_extract("key", pattern, i)
        return objects.where(F.col("key").rlike(pattern)).select(
            "dataset", part(3).alias("class_name"), part(4).alias("image_name"), part(1).cast("long").alias(versions),
            part(2).alias("split"), "length")

    files = accepted_files(raw).select("dataset", "class_name", F.col("new_name").alias("image_name"), "path", "length")
    found = files.unionByName(placed(landing, LANDING_PREFIX, "landing_version"), allowMissingColumns=True).unionByName(
        placed(serving, SERVING_PREFIX, "served_version"), allowMissingColumns=True)
    return found.groupBy("dataset", "class_name", "image_name").agg(
        F.min("path").alias("path"), F.array_sort(F.collect_set("landing_version")).alias("landing_versions"),
        F.array_sort(F.collect_set("served_version")).alias("served_versions"), F.array_sort(F.collect_set("split")).alias("splits"),
        (F.min("length") != F.max("length")).alias("altered"))


def training_run_inputs(records: DataFrame, folder_log: DataFrame, serving: DataFrame) -> DataFrame:
    """What each training run had to learn from and be tested on, and what spoils its result.

    ``leaked`` test images are also training images by content, ``conflicting``
    ones occur under both classes, and ``changed_later`` ones were modified after
    the run began.  Each version is judged once, however many runs used it; how
    many of its images a run's start precedes is a running count over both.
    """
    runs = training_run_lineage(records, folder_log).select("run_id", "dataset", "started_at", F.when(
        F.col("version").isNotNull(), F.concat(F.lit(SERVING_PREFIX), F.regexp_extract("path", SERVING_VERSION_PATTERN, 1), F.lit("/"))).alias("folder"))
    used = broadcast_if_small(runs.where("folder IS NOT NULL").select("dataset", "folder").distinct())
    rest = F.substr("key", F.length("folder") + 1)
    within: Column = F.lit(None).cast("string")
    for split, label in FOLDERS:
        within = F.when(rest.startswith(f"{split}/{label}/"), f"{split}_{label}").otherwise(within)
    images = serving.where(F.col("key").endswith(IMAGE_SUFFIX)).select("dataset", "key", "length", "etag", "modified_at").join(
        used, "dataset").where(F.col("key").startswith(F.col("folder"))).withColumn("within", within).where("within IS NOT NULL").distinct()
    names = [f"{s}_{c}" for s, c in FOLDERS]
    contents = images.groupBy("dataset", "folder", "length", "etag").agg(*(F.count_if(F.col("within") == n).alias(n) for n in names))
    versions = contents.groupBy("dataset", "folder").agg(
        *(F.sum(n).alias(n) for n in names),
        F.sum(F.when(F.expr("train_good + train_defective > 0"), F.expr("test_good + test_defective")).otherwise(0)).alias("leaked"),
        F.sum(F.when(F.expr("train_good + test_good > 0 AND train_defective + test_defective > 0"), F.expr(" + ".join(names))).otherwise(0)).alias("conflicting"))
    sequence = runs.where("folder IS NOT NULL").select("run_id", "dataset", "folder", F.col("started_at").alias("at")).unionByName(
        images.groupBy("dataset", "folder", F.col("modified_at").alias("at")).agg(F.count("key").alias("n")), allowMissingColumns=True)
    before = with_running(sequence, ["dataset", "folder"], F.col("at"), F.floor(F.unix_seconds("at") / 86_400), F.col("n"), "before",
                          total=True).where("run_id IS NOT NULL").select("run_id", "before")
    counts = [*names, "leaked", "conflicting"]
    found = runs.join(versions, ["dataset", "folder"], "left").join(before, "run_id", "left").withColumn(
        "changed_later", F.expr(" + ".join(names)) - F.col("before"))
    return found.select("run_id", "dataset", "folder", *(
        F.when(F.col("folder").isNotNull(), F.coalesce(c, F.lit(0))).alias(c) for c in [*counts, "changed_later"]))


# Reference SQL (DuckDB, over the tables as views); tests compare the jobs with it.

def _entries_sql(table: str, prefix: str) -> str:
    pattern = ENTRY.format(prefix=prefix).replace(r"\z", "$")
    return f"""SELECT dataset, regexp_extract(key, '{pattern}', 3) AS class_name, regexp_extract(key, '{pattern}', 4) AS image_name,
       regexp_extract(key, '{pattern}', 1)::BIGINT AS version, regexp_extract(key, '{pattern}', 2) AS split, length
FROM {table} WHERE regexp_matches(key, '{pattern}')"""


IMAGE_LINEAGE_SQL = f"""
WITH r AS (SELECT v.dataset, v.class_name, v.new_name AS image_name, path, i.length FROM ({RAW_NAME_VALIDATION_SQL}) v
           JOIN raw_images i USING (path) WHERE v.status = 'ok'),
a AS (SELECT dataset, class_name, image_name, path, NULL::BIGINT AS l, NULL::BIGINT AS s, NULL AS split, length FROM r
      UNION ALL SELECT dataset, class_name, image_name, NULL, version, NULL, split, length FROM ({_entries_sql("landing_objects", "split_ver_")})
      UNION ALL SELECT dataset, class_name, image_name, NULL, NULL, version, split, length FROM ({_entries_sql("serving_objects", "version_")}))
SELECT dataset, class_name, image_name, min(path) AS path,
       coalesce(list_sort(list_distinct(list(l) FILTER (l IS NOT NULL))), []) AS landing_versions,
       coalesce(list_sort(list_distinct(list(s) FILTER (s IS NOT NULL))), []) AS served_versions,
       coalesce(list_sort(list_distinct(list(split) FILTER (split IS NOT NULL))), []) AS splits, min(length) <> max(length) AS altered
FROM a GROUP BY ALL
"""

TRAINING_RUN_INPUTS_SQL = f"""
WITH r AS (SELECT run_id, dataset, started_at,
                  CASE WHEN version IS NOT NULL THEN 'version_' || regexp_extract(path, 'version_([0-9]+)/?$', 1) || '/' END AS folder
           FROM ({TRAINING_RUN_LINEAGE_SQL})),
i AS (SELECT DISTINCT run_id, key, length, etag, modified_at > started_at AS later, split_part(substr(key, length(folder) + 1), '/', 1) AS split,
             split_part(substr(key, length(folder) + 1), '/', 2) AS class FROM r JOIN serving_objects o
      ON o.dataset = r.dataset AND starts_with(key, folder) AND suffix(key, '.jpg')
      AND regexp_matches(substr(key, length(folder) + 1), '^(train|test)/(good|defective)/')),
c AS (SELECT *, count(*) FILTER (split = 'train') OVER w AS trained, count(DISTINCT class) OVER w AS classes FROM i
      WINDOW w AS (PARTITION BY run_id, length, etag)),
n AS (SELECT run_id, count(*) FILTER (split = 'train' AND class = 'good') AS a, count(*) FILTER (split = 'train' AND class = 'defective') AS b,
             count(*) FILTER (split = 'test' AND class = 'good') AS c, count(*) FILTER (split = 'test' AND class = 'defective') AS d,
             count(*) FILTER (split = 'test' AND trained > 0) AS e, count(*) FILTER (classes > 1) AS f, count(*) FILTER (later) AS g FROM c GROUP BY ALL)
SELECT run_id, dataset, folder, {", ".join(f"CASE WHEN folder IS NOT NULL THEN coalesce(n.{x}, 0) END AS {y}" for x, y in zip(
        "abcdefg", ("train_good", "train_defective", "test_good", "test_defective", "leaked", "conflicting", "changed_later"), strict=True))}
FROM r LEFT JOIN n USING (run_id)
"""
