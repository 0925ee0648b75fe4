"""How far the words of each source of a language diverge from its other sources, and which words do it.

Term frequencies come from single-pass indexing: a task counts the terms of its documents in memory,
and whenever the postings reach `MAX_POSTINGS` it sends them off as a run in term order and starts
anew. The shuffle deals runs to shards by a hash of the term and merges them in order, on disk where
memory is short; one pass over a shard then adds up equal postings and keeps the terms that enough
documents hold.

Sources are compared by smoothed shares of their language's kept terms, in whole billionths. Most
terms are missing from most sources, so a pair of sources starts from the value it would have if
neither held any term, and streamed corrections follow: for the terms that one side holds, by
how many terms it holds equally often, and for the terms that both hold.

Defined cases: NULL texts, languages and sources count as empty; a source without terms still takes
part; a language without kept terms has divergences of 0; repeated rows count as documents of their
own; extra columns are ignored.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from goalline.llm.tables import read
from goalline.storage import materialize

TERM = re.compile("[^\x00-@\\[-`{-\x7f]+")
"""A run of ASCII letters and characters beyond ASCII."""
MIN_DOCS = 10
TOP_TERMS = 10
UNIT = 1_000_000_000
MAX_POSTINGS = 400_000
TEXT_PART = 1 << 20
MERGE_ROWS = 1 << 16


def text_terms(text: str) -> Iterator[list[str]]:
    """The terms of a text with A-Z in lower case, in lists of bounded size."""
    text, start = text.encode("utf-8", "replace").lower().decode(), 0
    while len(text) - start > TEXT_PART:
        end = start + TEXT_PART
        end += len(found[0]) if (found := TERM.match(text, end)) else 0
        yield TERM.findall(text, start, end)
        start = end
    yield TERM.findall(text, start)


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of postings in the order of language, term and source."""
    counts, docs = defaultdict(Counter), defaultdict(Counter)

    def run() -> Iterator[pa.RecordBatch]:
        rows = sorted((lang, term, source, n, docs[lang, source][term]) for (lang, source), terms in counts.items() for term, n in terms.items())
        for start in range(0, len(rows), MERGE_ROWS):
            columns = map(pa.array, zip(*rows[start : start + MERGE_ROWS]))
            yield pa.RecordBatch.from_arrays(list(columns), names=["lang", "term", "source", "n", "docs"])
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "source", "text"))):
            held = set()
            for terms in text_terms(text):
                counts[lang, source].update(terms)
                held.update(terms)
            docs[lang, source].update(held)
        if sum(map(len, counts.values())) >= MAX_POSTINGS:
            yield from run()
    yield from run()


def changes(rows: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """Where a row differs from the one before in any of the columns."""
    found = np.zeros(rows.num_rows, bool)
    found[0] = True
    for column in map(rows.column, names):
        found[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
    return found


def add_up(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Rows in order, with equal postings as one."""
    starts = np.flatnonzero(changes(rows, ["lang", "term", "source"]))
    sums = {name: pa.array(np.add.reduceat(rows.column(name).to_numpy(), starts)) for name in ("n", "docs")}
    return pa.RecordBatch.from_pydict({name: sums.get(name, rows.column(name).take(pa.array(starts))) for name in rows.schema.names})


def merge_runs(min_docs: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of equal postings in a shard that is in order, for terms in at least `min_docs` documents."""
    held: list[pa.RecordBatch] = []

    def settle(rows: pa.RecordBatch) -> pa.RecordBatch:
        rows = add_up(rows)
        first = changes(rows, ["lang", "term"])
        docs = np.add.reduceat(rows.column("docs").to_numpy(), np.flatnonzero(first))
        return rows.filter(pa.array((docs >= min_docs)[np.cumsum(first) - 1])).select(["lang", "term", "source", "n"])

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= MERGE_ROWS:
            rows = pa.concat_batches(held)
            last = int(np.flatnonzero(changes(rows, ["lang", "term"]))[-1])
            if last:
                yield settle(rows.slice(0, last))
            held = [add_up(rows.slice(last))]
    if held := [b for b in held if b.num_rows]:
        yield settle(pa.concat_batches(held))


def term_frequencies(documents: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Occurrences `n` by lang, term and source, for terms in at least `min_docs` documents of the lang."""
    filled = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    postings = filled.mapInArrow(runs, "lang string, term string, source string, n long, docs long")
    shards = postings.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return shards.mapInArrow(lambda batches: merge_runs(min_docs, batches), "lang string, term string, source string, n long")


def share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in whole billionths, from 1 on, in exact decimal arithmetic."""
    whole = lambda c: c.cast("decimal(28,0)")
    return F.lit(1) + F.call_function("div", F.lit(UNIT).cast("decimal(10,0)") * whole(n + 2), whole(total + 2 * terms))


def divergence(p: Column | np.ndarray, q: Column | np.ndarray) -> Column | np.ndarray:
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), p + q)
    return (p - q) * (p - q) // (p + q)


def shared_corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections for terms that both of two sources hold, added up by pair of sources. Rows are
    terms with, for each source in order, its share and the share of a term it lacks."""
    sums: dict[tuple, int] = defaultdict(int)

    def flush() -> Iterator[pa.RecordBatch]:
        if sums:
            columns = [*zip(*sums), tuple(sums.values())]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["lang", "source", "other", "value"])
            sums.clear()

    for batch in batches:
        sizes = pc.list_value_length(batch.column("held")).to_numpy()
        held = batch.column("held").flatten()
        names = held.field("source").dictionary_encode()
        source, p, none = names.indices.to_numpy(), held.field("p").to_numpy(), held.field("none").to_numpy()
        langs = batch.column("lang").dictionary_encode()
        lang = np.repeat(langs.indices.to_numpy(), sizes)
        row = np.repeat(np.arange(len(sizes)), sizes)
        names, langs = names.dictionary.to_pylist(), langs.dictionary.to_pylist()
        for step in range(1, int(sizes.max(initial=0))):
            i = np.flatnonzero(row[step:] == row[:-step])
            j = i + step
            value = divergence(p[i], p[j]) - divergence(p[i], none[j]) - divergence(none[i], p[j]) + divergence(none[i], none[j])
            keys, place = np.unique((lang[i].astype(np.int64) * len(names) + source[i]) * len(names) + source[j], return_inverse=True)
            totals = np.zeros(len(keys), np.int64)
            np.add.at(totals, place, value)
            for key, total in zip(keys.tolist(), totals.tolist()):
                pair, b = divmod(key, len(names))
                a, b = sorted((names[pair % len(names)], names[b]))
                sums[langs[pair // len(names)], a, b] += total
        if len(sums) >= MAX_POSTINGS:
            yield from flush()
    yield from flush()


def compare_sources(documents: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Per language and source: its divergence from every other source (`part` pair), and the
    `top_terms` terms it uses most beyond their share in the language (`part` term), ranked."""
    terms = materialize(term_frequencies(documents, min_docs), "term-frequencies")
    names = documents.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source"))).distinct()
    kept = terms.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    zero = lambda name: F.coalesce(F.col(name), F.lit(0).cast("long")).alias(name)
    groups = materialize(
        names.join(terms.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(kept, "lang", "left")
        .select("lang", "source", zero("total"), zero("terms"), zero("lang_total"))
        .withColumn("none", F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(F.lit(1).cast("long"))),
        "source-totals",
    )
    postings = terms.join(groups, ["lang", "source"]).withColumn("p", share(F.col("n"), F.col("total"), F.col("terms")))
    others = groups.select("lang", F.col("source").alias("other"), F.col("none").alias("other_none"))

    both = (
        postings.groupBy("lang", "term")
        .agg(F.collect_list(F.struct("source", "p", "none")).alias("held"))
        .select("lang", "held")
        .mapInArrow(shared_corrections, "lang string, source string, other string, value long")
    )
    both = both.unionByName(both.select("lang", F.col("source").alias("other"), F.col("other").alias("source"), "value"))
    base = divergence(F.col("none"), F.col("other_none"))
    one = (
        postings.groupBy("lang", "source", "none", "p")
        .agg(F.count("*").alias("equal"))
        .join(others, "lang")
        .where("source != other")
        .groupBy("lang", "source", "other")
        .agg(F.sum(F.col("equal") * (divergence(F.col("p"), F.col("other_none")) - base)).alias("value"))
    )
    one = one.unionByName(one.select("lang", F.col("source").alias("other"), F.col("other").alias("source"), "value"))
    neither = groups.join(others, "lang").where("source != other").select("lang", "source", "other", (F.col("terms") * base).alias("value"))
    pairs = neither.unionByName(one).unionByName(both).groupBy("lang", "source", "other").agg(F.sum("value").alias("value"))

    in_lang = terms.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    marked = (
        postings.join(in_lang, ["lang", "term"])
        .withColumn("q", share(F.col("lang_n"), F.col("lang_total"), F.col("terms")))
        .where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marked = marked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), F.col("other").alias("item"), "value")
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(marked)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of the sources of every language, and the terms that mark each source."""
    return compare_sources(read(spark, data_dir, "documents").select("lang", "source", "text"))
