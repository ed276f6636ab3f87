"""How far the word use of a language's sources differs from source to source.

A first pass finds exactly which terms occur in enough documents of a
language.  They get dense numbers from minimal perfect hashes, built in shards
by executors and sent to all tasks.  A second pass over the documents looks up
every term there, compares it with the kept one, and adds to the dense counts
of its source; rare terms, which are most of all terms, never reach a shuffle.
A vocabulary too large for one broadcast is counted in several passes.

Shares of a language's terms are whole numbers of billionths and all further
arithmetic is exact, so results don't depend on the order of rows.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lensfold.llm.perfect_hash import WordShard, digests
from lensfold.runtime import cut_lineage
from lensfold.sources.tables import read_table

# Terms are runs of ASCII letters and of all characters beyond ASCII; A to Z count as lower case.
TERMS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
# Bytes of hashes and terms in one broadcast, and of terms in a shard.
BROADCAST_BYTES, SHARD_BYTES = 128 << 20, 1 << 20
# Counts held by a task between two outputs.
HELD_COUNTS = 1 << 24
# Sources in half a tile, and cells (sources x terms) of a tile.
TILE_SOURCES, TILE_CELLS = 512, 1 << 21


def terms_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(TERMS).split()


def _documents_by_term(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many documents each term of each language occurs."""
    found: dict[str, Counter[bytes]] = {}

    def rows() -> Iterator[pd.DataFrame]:
        for lang, terms in found.items():
            yield pd.DataFrame({"lang": lang, "term": list(terms), "docs": list(terms.values())})
        found.clear()

    for batch in batches:
        for lang, text in zip(batch.lang, batch.text, strict=True):
            found.setdefault(lang, Counter()).update(set(terms_of(text)))
        if sum(map(len, found.values())) >= 400_000:
            yield from rows()
    yield from rows()


def share(count: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 (count + 2) / (total + 2 terms)), by long division within 64 bits."""
    whole = total + 2 * terms
    out, left = (count + 2) // whole, (count + 2) % whole
    for _ in range(3):
        out, left = out * 1000 + left * 1000 // whole, left * 1000 % whole
    return out + 1


def _share(count: str, total: str) -> Column:
    """The same as a column, where ``terms`` holds the number of kept terms."""
    return F.expr(f"1 + (cast({count} + 2 as decimal(20)) * 1000000000) div ({total} + 2 * terms)")


def _difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def _shards(kept: DataFrame, shard_bytes: int) -> DataFrame:
    """``(lang, shards, shard, terms, size, data)``: perfect hashes over each language's kept terms."""
    sizes = kept.groupBy("lang").agg(F.ceil(F.sum(F.octet_length("term") + 8) / shard_bytes).cast("int").alias("shards"))

    @F.pandas_udf("int")
    def shard_of(terms: pd.Series, shards: pd.Series) -> pd.Series:
        return pd.Series(digests(terms.tolist())[:, 0] % shards.to_numpy().astype(np.uint64)).astype("int32")

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        data = pickle.dumps(WordShard.build(rows.term.tolist()))
        return pd.DataFrame({"lang": [key[0]], "shards": [key[1]], "shard": [key[2]], "terms": [len(rows)],
                             "size": [len(data)], "data": [data]})

    return kept.join(sizes, "lang").withColumn("shard", shard_of("term", "shards")).groupBy(
        "lang", "shards", "shard").applyInPandas(build, "lang string, shards int, shard int, terms long, size long, data binary")


def _count(docs: DataFrame, loaded: dict[str, list[tuple[int, int, int, WordShard]]]) -> DataFrame:
    """``(lang, source, number, n, term)`` for the terms of the loaded shards.

    A language's shards are given with the number of all its shards, their own
    number and the number of their first term.
    """
    shared = docs.sparkSession.sparkContext.broadcast(loaded)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[tuple[str, str], np.ndarray] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for (lang, source), n in held.items():
                at = np.flatnonzero(n)
                yield pd.DataFrame({"lang": lang, "source": source, "number": at + shared.value[lang][0][2], "n": n[at]})
            held.clear()

        for batch in batches:
            for (lang, source), texts in batch.groupby(["lang", "source"]).text:
                found: Counter[bytes] = Counter()
                for text in texts:
                    found.update(terms_of(text))
                words, times = list(found), np.fromiter(found.values(), np.int64, len(found))
                hashes, shards = digests(words), shared.value[lang]
                first, end = shards[0][2], shards[-1][2] + len(shards[-1][3])
                if (lang, source) not in held:
                    if sum(map(len, held.values())) + end - first > HELD_COUNTS:
                        yield from rows()
                    held[lang, source] = np.zeros(end - first, np.int64)
                of = hashes[:, 0] % np.uint64(shards[0][0])
                for _, shard, start, terms in shards:
                    some = np.flatnonzero(of == shard)
                    slots = terms.slots([words[i] for i in some], hashes[some])
                    held[lang, source][start - first + slots[slots >= 0]] += times[some[slots >= 0]]
        yield from rows()

    @F.pandas_udf("string")
    def term(langs: pd.Series, numbers: pd.Series) -> pd.Series:
        starts = {lang: [s[2] for s in shards] for lang, shards in shared.value.items()}
        out = []
        for lang, number in zip(langs, numbers, strict=True):
            _, _, start, terms = shared.value[lang][bisect_right(starts[lang], number) - 1]
            out.append(terms.word(number - start).decode("utf-8"))
        return pd.Series(out, dtype=object)

    return docs.where(F.col("lang").isin(list(loaded))).mapInPandas(
        count, "lang string, source string, number long, n long").groupBy("lang", "source", "number").agg(
        F.sum("n").alias("n")).withColumn("term", term("lang", "number"))


def _recount(docs: DataFrame, shards: DataFrame, limit: int) -> DataFrame:
    """How often each kept term occurs in each source, in as many passes as the broadcasts need."""
    passes: list[list[tuple]] = []
    upto, room = Counter(), -1
    for r in shards.drop("data").orderBy("lang", "shard").collect():  # a row for each mebibyte of terms
        if r["size"] > room:
            passes.append([])
            room = limit
        room -= r["size"]
        passes[-1].append((r.lang, r.shard, r.shards, upto[r.lang]))
        upto[r.lang] += r.terms
    counts = docs.sparkSession.createDataFrame([], "lang string, source string, number long, n long, term string")
    place = F.struct("lang", "shard")
    for some in passes:
        first, last = (F.struct(F.lit(x[0]).alias("lang"), F.lit(x[1]).alias("shard")) for x in (some[0], some[-1]))
        data = {(r.lang, r.shard): r.data for r in shards.where(place.between(first, last)).select("lang", "shard", "data").collect()}
        loaded: dict[str, list[tuple]] = {}
        for lang, shard, many, start in some:
            loaded.setdefault(lang, []).append((many, shard, start, pickle.loads(data.pop((lang, shard)))))
        counts = counts.union(cut_lineage(_count(docs, loaded), "counts"))
    return counts


def _pairs(counts: DataFrame, groups: DataFrame, tile_sources: int, tile_cells: int) -> DataFrame:
    """``(lang, a, b, value)``: the difference of each two sources over all kept terms, by source number.

    Terms are cut into blocks and sources into tiles, so that no task holds more
    than a tile of counts.
    """
    span = F.greatest(F.lit(1), F.floor(tile_cells / F.least("sources", F.lit(2 * tile_sources)))).cast("long")
    groups = groups.where("terms > 0").withColumn("span", span).withColumn("part", F.expr(f"i div {tile_sources}")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(sources - 1) div {tile_sources}")))).withColumns(
        {"x": F.least("part", "other"), "y": F.greatest("part", "other")})
    tiles = groups.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(terms - 1) div span"))))
    tiles = tiles.toDF(*tiles.columns)  # columns of their own, apart from those joined to the counts
    placed = counts.join(groups.select("lang", "source", "i", "span", "x", "y"), ["lang", "source"]).select(
        "lang", F.expr("number div span").alias("block"), "x", "y", "i", (F.col("number") % F.col("span")).alias("at"), "n")

    def compare(key: tuple, found: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        sources = sources.sort_values("i")
        terms, span = int(sources.terms.iloc[0]), int(sources.span.iloc[0])
        n = np.zeros((len(sources), min(span, terms - key[1] * span)), np.int64)
        numbers = sources.i.to_numpy()
        n[np.searchsorted(numbers, found.i), found["at"]] = found.n
        p = share(n, sources.total.to_numpy()[:, None], terms)
        out = []
        for a in np.flatnonzero(sources.part == key[2]):
            others = np.flatnonzero((sources.part == key[3]) & (numbers > numbers[a]))
            for at in range(0, len(others), 64):
                b = others[at:at + 64]
                value = ((p[b] - p[a]) ** 2 // (p[b] + p[a])).sum(axis=1)
                out.append(pd.DataFrame({"lang": key[0], "a": numbers[a], "b": numbers[b], "value": value}))
        return pd.concat(out) if out else pd.DataFrame(columns=["lang", "a", "b", "value"])

    keys = ["lang", "block", "x", "y"]
    return placed.groupBy(*keys).cogroup(tiles.groupBy(*keys)).applyInPandas(
        compare, "lang string, a long, b long, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10, text: str = "text", lang: str = "lang",
                      source: str = "source", broadcast_bytes: int = BROADCAST_BYTES, shard_bytes: int = SHARD_BYTES,
                      tile_sources: int = TILE_SOURCES, tile_cells: int = TILE_CELLS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how each source's word use differs.

    Of each language the terms in at least ``least_documents`` documents count.
    Rows of part ``pair`` give the distance to each other source of the
    language; rows of part ``term`` the ``top`` terms that the source uses more
    than its language as a whole.  Higher values rank first, equal ones by item.
    Null texts, languages and sources are read as empty ones.  A language
    without kept terms has distances of 0 and no terms.  An empty table gives
    an empty result.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(a) for c, a in ((lang, "lang"), (source, "source"), (text, "text"))))
    kept = cut_lineage(docs.select("lang", "text").mapInPandas(
        _documents_by_term, "lang string, term binary, docs long").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs")).where(F.col("docs") >= least_documents).select("lang", "term"), "terms")
    counts = _recount(docs, cut_lineage(_shards(kept, shard_bytes), "hashes"), broadcast_bytes)
    groups = docs.select("lang", "source").distinct().join(
        kept.groupBy("lang").agg(F.count("term").alias("terms")), "lang", "left").join(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
    by_lang = Window.partitionBy("lang")
    groups = cut_lineage(groups.fillna(0, ["terms", "total"]).withColumns({
        "i": F.row_number().over(by_lang.orderBy("source")).cast("long") - 1,
        "sources": F.count("source").over(by_lang), "whole": F.sum("total").over(by_lang)}), "sources")

    named = groups.select("lang", "source", "i")
    found = _pairs(counts, groups, tile_sources, tile_cells)
    both = found.union(found.select("lang", "b", "a", "value")).toDF("lang", "i", "j", "value")
    # The result itself holds each two sources of a language.
    pairs = named.join(named.toDF("lang", "item", "j"), "lang").where("i <> j").join(both, ["lang", "i", "j"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    in_all = counts.groupBy("lang", "number").agg(F.sum("n").alias("n_all"))
    terms = counts.join(in_all, ["lang", "number"]).join(groups, ["lang", "source"]).withColumns(
        {"p": _share("n", "total"), "q": _share("n_all", "whole")}).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference("p", "q").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words."""
    return source_divergence(read_table(spark, folder, "documents"))
