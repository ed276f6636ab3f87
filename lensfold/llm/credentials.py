"""Secret scans: find what looks like a credential, then drop false positives.

Candidates are tokens of eight or more characters with a digit, whatever is
assigned to a name like ``password``, and what follows ``Bearer`` in a header.  A random forest, trained from labelled findings, tells credentials from card numbers,
digests, dates and identifiers by length, changes between kinds of
characters, how much of the token dictionary words cover, the path, and the
neighbouring words.  Everything runs as DataFrame expressions and Spark ML.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lensfold.sources.tables import read_table

TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{8,}+(?:={1,2}(?![^\s\"',;.)]))?"
NAMED = (r"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|auth|bearer|credentials?|(?:api|access|private|secret)[_ -]?key)"
         r"[\"']?[ \t]{0,8}[:=]{1,2}>?[ \t]{0,8}")
# Values in quotes up to the closing quote, others up to white space; the first look back is a quick one.
ASSIGNED = (rf"(?<=[:=> \t\"'])(?:(?<=[:=>][ \t]{{0,8}}\")(?<={NAMED}\")[^\"\r\n]+(?=\")|(?<=[:=>][ \t]{{0,8}}')(?<={NAMED}')[^'\r\n]+(?=')"
            rf"|(?<=[:=>][ \t]{{0,8}})(?<={NAMED})[^\s\"'](?:[^\s\"']*[^\s\"',;.)])?"
            r"|(?=[A-Za-z0-9+/_.~-]{20})(?<=(?i:bearer)[ \t]{1,8})[A-Za-z0-9+/_.~-]*[A-Za-z0-9+/_~-]=*)")
CANDIDATE = f"{ASSIGNED}|{TOKEN}"
# The name of a setting in an environment file or a shell, up to its value.
SETTING = r"(?:^|[\s;])[A-Z][A-Z0-9_]*=$"
# Text kept on either side of a candidate.
CONTEXT = 40
# Words that name things in code, files and pages rather than occur by chance.
DICTIONARY = ("account address admin archive article author backup build cache chapter client code config content copy "
              "count customer data date default device document download draft edition email error event example export "
              "field figure file final folder format group header height host html image import index info input invoice "
              "item journal label large layout level line link list local main manual medium member message model month "
              "name news node note number object order output page part password path phone photo picture point post "
              "preview price product profile project public query record release report request result room sample "
              "screen section serial series server service session small source staff start state status step style "
              "summary system table target task test text theme thumb time title topic track type update upload user "
              "value version video view volume week width window year").split()
CREDENTIAL_WORDS = r"(?i)(pass(word|wd|phrase)?|pwd|secret|token|api[_ -]?key|(access|private|secret)[_ -]?key|auth|bearer|credentials?)\W*$"
OTHER_WORDS = r"(?i)\b(sha-?\d*|md5|commit|checksum|digest|hash|revision|uuid|isbn|doi|phone|tel|call|card|invoice|order|on|since|version|file|page)\W*$"
PATH_WORDS = r"(?i)(test|example|sample|fixture|mock|docs?|lock|vendor)"

FEATURES = ("length", "changes", "digits", "capitals", "different", "dictionary", "hexadecimal", "test_path", "credential",
            "other", "assigned", "quoted", "setting")


def features(token: Column, left: Column, right: Column, path: Column) -> dict[str, Column]:
    """The forest's inputs for a candidate, the text around it and its path."""
    size = F.greatest(F.length(token), F.lit(1)).cast("double")
    share = lambda pattern: F.regexp_count(token, F.lit(pattern)) / size
    words = "(?i)(" + "|".join(sorted(DICTIONARY, key=len, reverse=True)) + ")"
    return dict(zip(FEATURES, (
        size,
        share(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        share("[0-9]"), share("[A-Z]"),
        F.size(F.array_distinct(F.split(token, ""))) / size,
        1 - F.length(F.regexp_replace(token, words, "")) / size,
        token.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$").cast("double"),
        F.coalesce(path.rlike(PATH_WORDS), F.lit(False)).cast("double"),
        left.rlike(CREDENTIAL_WORDS).cast("double"), left.rlike(OTHER_WORDS).cast("double"),
        left.rlike(r"[=:]\s*[\"']?$").cast("double"), right.rlike(r"^[\"']").cast("double"),
        left.rlike(SETTING).cast("double")), strict=True))


def candidates(docs: DataFrame, text: str = "text", key: str = "doc_id", path: str | None = "source") -> DataFrame:
    """``(key, start, token, left, right, path)`` of every candidate in whole texts.

    ``start`` counts characters from 0.  Repeated rows give their candidates once.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       (F.col(path) if path else F.lit(None)).cast("string").alias("path")).where(F.col("text").rlike(CANDIDATE))
    between = F.split("text", CANDIDATE, -1)
    parts = F.arrays_zip(F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("token"), between.alias("before"),
                         F.slice(between, F.lit(2), F.size(between)).alias("after"))
    found = rows.select("key", "path", F.xxhash64("text").alias("copy"), F.posexplode(parts).alias("at", "p")).where("p.token IS NOT NULL")
    found = found.select("key", "path", "copy", "at", F.col("p.token").alias("token"), F.length("p.before").alias("gap"),
                         F.right("p.before", F.lit(CONTEXT)).alias("left"), F.left("p.after", F.lit(CONTEXT)).alias("right")).distinct()
    upto = Window.partitionBy("key", "copy", "path").orderBy("at")
    # Each neighbour has a character at least, so that these hold the whole context.
    near = lambda first, last, *parts: F.array_join(F.collect_list(F.concat(*parts)).over(upto.rowsBetween(first, last)), "")
    return found.select("key", (F.sum(F.col("gap") + F.length("token")).over(upto) - F.length("token")).alias("start"), "token",
                        F.right(F.concat(near(-CONTEXT, -1, "left", F.right("token", F.lit(CONTEXT))), "left"), F.lit(CONTEXT)).alias("left"),
                        F.left(F.concat("right", near(1, CONTEXT, F.left("token", F.lit(CONTEXT)), "right")), F.lit(CONTEXT)).alias("right"), "path")


def starter_findings(spark: SparkSession, rows: int = 6_000) -> DataFrame:
    """Labelled findings to begin with: invented credentials and their look-alikes.

    Teams replace or extend them by findings that they have reviewed, in the
    same columns: ``token, left, right, path, secret``.
    """
    noise = lambda salt: F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 256)
    pick = lambda salt, *options: F.element_at(F.array(*map(F.lit, options)), F.pmod(
        F.xxhash64("id", F.lit(salt)), F.lit(len(options))).cast("int") + 1)
    base64 = F.translate(F.base64(F.unhex(noise("b"))), "+/=", "xyz")
    longer = lambda text, low, high: F.substring(text, F.lit(1), F.pmod(F.xxhash64("id"), F.lit(high - low + 1)).cast("int") + low)
    digits = F.translate(noise("d"), "abcdef", "714902")
    word = pick("w", *DICTIONARY)
    prose = pick("p", "and then the ", "le ou de la ", "over it. ", "und der ", "", "que los ")
    assigned = pick("n", "password", "token", "secret", "api_key", "passwd", "auth_token", "access_key")
    sign = pick("s", " = \"", "=", ": ", ":\"", " = '", " ")
    letters = F.translate(noise("l"), "0123456789abcdef", "etaoinshrdlucmfw")
    quoted = pick("s", " = \"", ": \"", "='", "\": \"")
    setting = F.concat(pick("m", "", "run with ", "export "), pick("x", "DB_PASS=", "PASSWORD=", "ADMIN_PWD=", "API_TOKEN=", "APP_SECRET=", "AUTH="))
    kinds = [  # token, text to its left, secret
        (longer(letters, 7, 14), setting, 1),
        (pick("v", "true", "false", "none", "yes", "no", "on", "off", *DICTIONARY), setting, 0),
        (longer(F.translate(base64, "0123456789", "qWzXkVjYgH"), 20, 43), F.concat(prose, pick("r", "Authorization: Bearer ", "authorization: bearer ", "Bearer ")), 1),
        (longer(noise("a"), 12, 64), F.concat(prose, assigned, sign), 1),
        (longer(base64, 12, 43), F.concat(prose, assigned, sign), 1),
        (F.concat(F.lit("AKIA"), F.substring(F.upper(base64), 9, 16)), prose, 1),
        (F.concat(pick("k", "ghp_", "sk_live_", "xoxb-", "glpat-", "eyJ"), longer(base64, 20, 40)), prose, 1),
        (F.concat(word, F.substring(digits, 1, 4)), F.concat(prose, pick("n", "password", "passwd", "pwd"), sign), 1),
        (F.upper(longer(base64, 16, 40)), F.concat(prose, pick("q", "", "key ")), 1),
        (F.concat(F.substring(letters, 1, 6), F.substring(digits, 1, 1)), F.concat(prose, assigned, sign), 1),
        (longer(letters, 5, 12), F.concat(prose, assigned, quoted), 1),
        (F.concat(F.substring(letters, 1, 7), pick("g", "-", " ", "_", "."), F.substring(letters, 9, 5), pick("g", "-", " ", "_", "."), F.substring(letters, 20, 7)),
         F.concat(prose, assigned, quoted), 1),
        (longer(letters, 2, 10), F.concat(prose, assigned, pick("s", ": ", " = ", "=")), 0),
        (F.concat(word, pick("j", ".", "_", "("), pick("v", *DICTIONARY[::-1]), pick("e", "", "()")), F.concat(prose, assigned, pick("s", ": ", " = ", "=")), 0),
        (F.substring(digits, 1, 16), prose, 0),
        (F.concat(F.substring(digits, 1, 3), F.lit("-"), F.substring(digits, 5, 4)), F.concat(prose, F.lit("+1 ("), F.substring(digits, 9, 3), F.lit(") ")), 0),
        (longer(digits, 8, 20), F.concat(prose, pick("o", "invoice ", "order no. ", "isbn ", "", "call ")), 0),
        (F.concat(F.lit("20"), F.substring(digits, 1, 2), F.lit("-"), F.substring(digits, 3, 2), F.lit("-"), F.substring(digits, 6, 2)), F.concat(prose, pick("t", "on ", "since ", "")), 0),
        (longer(noise("a"), 32, 64), F.concat(prose, pick("h", "sha256:", "commit ", "md5 ", "checksum: ", "digest=")), 0),
        (F.concat(word, pick("j", "-", "_", "/", ""), pick("v", *DICTIONARY[::-1]), F.substring(digits, 1, 3)), prose, 0),
        (F.regexp_replace(F.substring(noise("u"), 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.concat(prose, pick("i", "uuid ", "id ", "")), 0),
    ]
    kind = F.pmod("id", F.lit(len(kinds)))
    value = lambda n: reduce(lambda done, i: done.when(kind == i, kinds[i][n]), range(1, len(kinds)), F.when(kind == 0, kinds[0][n]))
    secret = kind.isin([i for i, k in enumerate(kinds) if k[2]])
    left = value(1)
    return spark.range(rows).select(
        value(0).alias("token"), left.alias("left"),
        F.when(left.rlike("[\"']$"), F.concat(F.right(left, F.lit(1)), F.lit(" and"))).otherwise(" of the").alias("right"),
        pick("path", "src0", "app/config.py", "news", "docs/readme", "tests/data", "web").alias("path"),
        secret.cast("double").alias("secret"))


def train(findings: DataFrame, trees: int = 40, depth: int = 9) -> PipelineModel:
    """A random forest from labelled findings ``(token, left, right, path, secret)``."""
    rows = findings.where("token IS NOT NULL AND secret IS NOT NULL").fillna("", ["left", "right"]).withColumns(
        features(F.col("token"), F.col("left"), F.col("right"), F.col("path")))
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="inputs"),
                            RandomForestClassifier(featuresCol="inputs", labelCol="secret", numTrees=trees, maxDepth=depth, seed=5)]).fit(
        rows.select("secret", *FEATURES))


def scan(docs: DataFrame, model: PipelineModel, threshold: float = 0.5, text: str = "text",
         key: str = "doc_id", path: str | None = "source") -> DataFrame:
    """``(key, start, length, score, token)`` of every secret found.

    Null and empty texts have none; an empty table gives an empty result.
    Equal tokens at different places are findings of their own.
    """
    found = candidates(docs, text, key, path).withColumns(features(F.col("token"), F.col("left"), F.col("right"), F.col("path")))
    return model.transform(found).select(
        F.col("key").alias(key), F.col("start").cast("long"), F.length("token").cast("long").alias("length"),
        vector_to_array("probability")[1].alias("score"), "token").where(F.col("score") >= threshold)


def redact(docs: DataFrame, findings: DataFrame, mark: str = "[SECRET]", text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with every found token replaced by ``mark``; all rows stay.

    Tokens that are words or short are replaced only where they are candidates.
    Only texts with a candidate meet the findings, so most never move.  Rows that
    share a key, or have none, are cleaned of each other's tokens too.
    """
    tokens = findings.groupBy(F.col(key).alias("__key")).agg(F.sort_array(F.collect_set("token"), asc=False).alias("__tokens"))
    doubtful = F.coalesce(F.col(text).rlike(CANDIDATE), F.lit(False))
    placed = F.array_join(F.zip_with(
        F.split(text, CANDIDATE, -1), F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)),
        lambda before, token: F.concat(before, F.when(F.array_contains("__tokens", token), F.lit(mark)).otherwise(F.coalesce(token, F.lit(""))))), "")
    clean = F.aggregate(F.filter("__tokens", lambda token: token.rlike(f"^{TOKEN}$")), placed, lambda done, token: F.replace(done, token, F.lit(mark)))
    changed = docs.where(doubtful).join(tokens, F.col(key).eqNullSafe(F.col("__key")), "left")
    return docs.where(~doubtful).unionByName(changed.withColumn(text, F.coalesce(clean, text)).drop("__key", "__tokens"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential in the documents, by place; the value itself only as a digest."""
    found = scan(read_table(spark, folder, "documents"), train(starter_findings(spark)))
    return found.select("doc_id", "start", "length", "score", F.sha2("token", 256).alias("digest"))
