"""Token counts of whole texts, without any text's ids.

The tokenizer builds its pieces within a pre-token only: the spaces before a
word and the word itself, up to the next space or line end.  A text's count is
so the sum over its pre-tokens.  Each different pre-token of the corpus is
encoded once.  The counts of the most frequent ones, which make up nearly all
text, are sent to every task; documents keep a list of their other pre-tokens,
which a join resolves.  No frequent pre-token thus reaches a shuffle.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.llm.encoding import tokenizer_file
from lensfold.runtime import cut_lineage
from lensfold.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
# The most pre-tokens sent to every task, and the most counted between two outputs.
FREQUENT, COUNTED = 200_000, 400_000
PRE_TOKEN = re.compile(r"\n| *[^ \n]+| +")
SPACE = "▁"  # how pieces write a space


def pre_tokens(text: str | None) -> list[str]:
    """The parts of a text that are encoded on their own; together they are the text behind one space."""
    return PRE_TOKEN.findall(" " + text.replace(SPACE, " ")) if text else []


@lru_cache(maxsize=2)
def _processor(model: str):
    """This worker's tokenizer, after checking that its pieces keep within pre-tokens."""
    import sentencepiece
    found = sentencepiece.SentencePieceProcessor(model_file=model)
    pieces = [found.id_to_piece(i) for i in range(found.vocab_size())]
    if found.normalize("  AÉ\n ") != f"{SPACE * 3}AÉ\n{SPACE}" or any("\n" in p or SPACE in p.lstrip(SPACE) for p in pieces):
        raise ValueError(f"{model} joins text across words, or changes it first")
    return found


def piece_counts(tokens: list[str], model: str) -> list[int]:
    """How many pieces each pre-token has."""
    # A line end before it keeps the tokenizer from adding a space to the pre-token itself.
    ids = _processor(model).encode(["\n", *("\n" + t for t in tokens)], num_threads=1)
    return [len(x) - len(ids[0]) for x in ids[1:]]


def _frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: Counter[str] = Counter()
    for batch in batches:
        for text in batch.text:
            found.update(pre_tokens(text))
            if len(found) >= COUNTED:
                yield pd.DataFrame(found.items(), columns=["token", "n"])
                found.clear()
    yield pd.DataFrame(found.items(), columns=["token", "n"])


def _most_frequent(counted: DataFrame, most: int) -> dict[str, int]:
    """The pieces of at most ``most`` pre-tokens, those above a common frequency."""
    level = F.floor(F.log2("n") * 8)
    above, kept = 0, None
    for r in counted.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        above += r["count"]
        if above > most:
            break
        kept = r.level
    if kept is None:
        return {}
    return {r.token: r.pieces for r in counted.where(level >= kept).select("token", "pieces").toLocalIterator()}


def token_counts(docs: DataFrame, model: str, limit: int = 4096, text: str = "text", key: str = "doc_id",
                 frequent: int = FREQUENT) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens, over_limit)`` of every row.

    ``n_tokens`` is the number of ids that the sentencepiece file ``model``
    gives for the whole text, without begin or end; ``n_bytes`` is the text's
    size in UTF-8.  Null and empty texts have none.  Keys may repeat or be
    null: every row is counted by itself.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(pieces=piece_counts(batch.token.tolist(), model))

    counted = cut_lineage(texts.select("text").mapInPandas(_frequencies, "token string, n long").groupBy("token").agg(
        F.sum("n").alias("n")).mapInPandas(encode, "token string, n long, pieces long"), "pre-tokens")
    shared = docs.sparkSession.sparkContext.broadcast(_most_frequent(counted, frequent))

    @F.pandas_udf("known long, tokens array<string>, times array<long>")
    def split(texts: pd.Series) -> pd.DataFrame:
        pieces, rows = shared.value, []
        for text in texts:
            known, tokens, times = 0, [], []
            for token, n in Counter(pre_tokens(text)).items():
                if token in pieces:
                    known += n * pieces[token]
                else:
                    tokens.append(token)
                    times.append(n)
            rows.append((known, tokens, times))
        return pd.DataFrame(rows, columns=["known", "tokens", "times"])

    # Written once, so that a row keeps its number.
    rows = cut_lineage(texts.select("key", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                    split("text").alias("s")).select(
        F.monotonically_increasing_id().alias("row"), "key", "n_bytes", "s.*"), "frequencies")
    others = rows.select("row", F.explode(F.arrays_zip("tokens", "times")).alias("t")).select(
        "row", "t.tokens", "t.times").join(counted.select(F.col("token").alias("tokens"), "pieces"), "tokens").groupBy(
        "row").agg(F.sum(F.col("times") * F.col("pieces")).alias("others"))
    n = F.col("known") + F.coalesce("others", F.lit(0))
    return rows.select("row", "key", "n_bytes", "known").join(others, "row", "left").select(
        F.col("key").alias(key), "n_bytes", n.alias("n_tokens"), (n > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4,096 tokens."""
    return token_counts(read_table(spark, folder, "documents"), tokenizer_file(MODEL))
