"""How far the word use of each source differs from the rest of its language.

Web corpora repeat many texts, often under several sources. Identical texts of a
language are therefore collapsed first: each is cut into words once, and its
words count as often as every source holds it. Sources are then compared by the
divergence of their smoothed word frequencies. Most words occur in few sources,
so a pair is summed over the words that occur; all others share one value.

Frequencies are whole numbers (parts in a thousand million, rounded down), so
results don't depend on the order of additions.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelflow.llm.steps import saved
from parcelflow.session import table_path

# Words are runs of ASCII letters and characters beyond ASCII; A-Z become lower case.
WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)).lower()
SCALE = 1_000_000_000
# Table entries that a task holds before it passes them on.
HELD_ENTRIES = 400_000


def text_multiplicities(docs: DataFrame) -> DataFrame:
    """(lang, body, sources) for each distinct text of a language; ``sources``
    lists every source that holds it and how often.

    Repeats are added up within each batch of rows before any text moves, so one
    text that fills a large part of the table doesn't meet in one task.
    """
    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.Table.from_batches([batch]).group_by(["lang", "source", "body"]).aggregate([([], "count_all")])
            yield from found.rename_columns([*found.column_names[:3], "n"]).to_batches()

    counted = docs.mapInArrow(collapsed, "lang string, source string, body binary, n long")
    # Both groupings below find their rows where this puts them.
    dealt = counted.withColumn("place", F.xxhash64("body")).repartition("lang", "place")
    per_source = dealt.groupBy("lang", "place", "body", "source").agg(F.sum("n").alias("n"))
    return per_source.groupBy("lang", "place", "body").agg(F.collect_list(F.struct("source", "n")).alias("sources")).drop("place")


def word_counts(texts: DataFrame) -> DataFrame:
    """(lang, source, term, docs, n): documents of the source that have the term,
    and how often it occurs in them. All rows of a term lie in one partition."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs: dict[tuple, Counter] = defaultdict(Counter)
        uses: dict[tuple, Counter] = defaultdict(Counter)

        def report() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in uses.items():
                terms, held = list(found), docs[lang, source]
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(terms), pa.string()), "source": pa.array([source] * len(terms), pa.string()),
                    "term": pa.array(terms, pa.binary()), "docs": pa.array([held[t] for t in terms], pa.int64()),
                    "n": pa.array(list(found.values()), pa.int64())})
            docs.clear()
            uses.clear()

        for batch in batches:
            for lang, body, sources in zip(*(batch.column(c) for c in ("lang", "body", "sources")), strict=True):
                lang, words = lang.as_py(), body.as_py().translate(WORD_BYTES).split()
                for source, copies in (held.values() for held in sources.as_py()):
                    if copies == 1:
                        uses[lang, source].update(words)
                        docs[lang, source].update(set(words))
                    else:
                        uses[lang, source].update({w: copies * n for w, n in Counter(words).items()})
                        docs[lang, source].update(dict.fromkeys(words, copies))
            if sum(map(len, uses.values())) > HELD_ENTRIES:
                yield from report()
        yield from report()

    found = texts.mapInArrow(count, "lang string, source string, term binary, docs long, n long")
    return found.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"))


def _share(count: str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (count + 2) / (total + 2 * terms)), in exact numbers."""
    part = (F.col(count) + 2).cast("decimal(20,0)") * F.lit(SCALE)
    return 1 + F.call_function("div", part, F.greatest(F.lit(1), F.col(total) + 2 * F.col(terms)).cast("decimal(20,0)"))


def _gap(p: str, q: str) -> Column:
    """floor((p - q)^2 / (p + q)): what a word adds to the divergence."""
    return F.call_function("div", (F.col(p) - F.col(q)) * (F.col(p) - F.col(q)), F.col(p) + F.col(q))


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the other sources of the language by divergence; part
    ``term`` lists up to ``top_terms`` words that the source uses more than its
    language does. Words in fewer than ``min_docs`` documents of a language are
    left out. Null texts, languages and sources count as empty strings. A
    language without words that qualify has pairs of value 0 and no terms. Ties
    are ranked by item, in the order of UTF-8 bytes. An empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(to) for c, to in ((lang, "lang"), (source, "source"))),
                       F.coalesce(F.col(text), F.lit("")).cast("binary").alias("body"))
    in_lang = Window.partitionBy("lang", "term")
    kept = saved(word_counts(text_multiplicities(docs)).withColumn("lang_docs", F.sum("docs").over(in_lang)).withColumn(
        "lang_n", F.sum("n").over(in_lang)).where(F.col("lang_docs") >= min_docs).select(
        "lang", "source", F.col("term").cast("string").alias("term"), "n", "lang_n"))

    totals = kept.groupBy("lang", "term").agg(F.max("lang_n").alias("n")).groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("n").alias("lang_total"))
    sums = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, "lang", "left").join(sums, ["lang", "source"], "left")
    groups = saved(groups.fillna(0, ["terms", "lang_total", "total"]).withColumn("none", F.lit(0)).select(
        "*", _share("none", "total", "terms").alias("base")))

    rows = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "base", _share("n", "total", "terms").alias("p"), _share("lang_n", "lang_total", "terms").alias("q"))
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = rows.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _gap("p", "q").alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top_terms)
    pairs = _pair_values(rows, groups)
    both = pairs.select("lang", "a", "b", "value").union(pairs.select("lang", "b", "a", "value")).toDF("lang", "source", "item", "value")
    ranked = both.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(by_value))
    return ranked.union(terms)


def _pair_values(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, a, b, value) for the sources a < b of each language.

    A word that neither source has adds the gap of their ``base`` shares. The sum
    starts as if all words were like that. Words of one source then add what
    their share changes, counted once per share instead of per word, and only
    words of both are looked up together.
    """
    one = groups.select("lang", F.col("source").alias("a"), F.col("base").alias("base_a"), "terms")
    other = groups.select("lang", F.col("source").alias("b"), F.col("base").alias("base_b"))
    none = one.join(other, "lang").where("a < b").select("lang", "a", "b", (F.col("terms") * _gap("base_a", "base_b")).alias("value"))

    shares = rows.groupBy("lang", F.col("source").alias("a"), F.col("base").alias("base_a"), "p").agg(F.count("*").alias("words"))
    single = shares.join(other, "lang").where("a != b").select(
        "lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"),
        (F.col("words") * (_gap("p", "base_b") - _gap("base_a", "base_b"))).alias("value"))

    held = rows.select("lang", "term", F.col("source").alias("a"), F.col("base").alias("base_a"), F.col("p").alias("p_a"))
    shared = held.join(held.toDF("lang", "term", "b", "base_b", "p_b"), ["lang", "term"]).where("a < b").select(
        "lang", "a", "b", (_gap("p_a", "p_b") - _gap("p_a", "base_b") - _gap("base_a", "p_b") + _gap("base_a", "base_b")).alias("value"))
    return none.union(single).union(shared).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of every source of ``documents`` from the others of its
    language, and the words that set it apart."""
    return source_divergence(spark.read.parquet(table_path(data_dir, "documents")))
