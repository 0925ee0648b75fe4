"""Divergence of sources against a plain count over small made-up texts, with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from goalline.llm import source_divergence

WORDS = ["alpha", "Beta", "GAMMA", "Ärger", "ärger", "straße", "数据", "it's", "x1y", "-", "to", "of", "the"]


def plain(rows: list[tuple], min_docs: int) -> set[tuple]:
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups.add((lang, source))
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
    result = set()
    for lang in {lang for lang, _ in groups}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = [s for g, s in groups if g == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // total for t in kept}

        f = lambda p, q: (p - q) ** 2 // (p + q)
        all_shares, ours = shares(whole), {s: shares(counts[lang, s]) for s in sources}
        for s in sources:
            pairs = {o: sum(f(ours[s][t], ours[o][t]) for t in kept) for o in sources if o != s}
            terms = {t: f(ours[s][t], all_shares[t]) for t in kept if counts[lang, s][t] and ours[s][t] > all_shares[t]}
            for part, values, limit in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:limit]
                result |= {(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ranked)}
    return result


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(5)
    made = []
    for i in range(400):
        lang, source = pick.choice(["en", "de", None, ""]), pick.choice(["web", "web", "web", "books", "news", "", None, "Ünï"])
        made.append((i, " ".join(f"{pick.choice(WORDS)}{pick.choice('abcdefgh')}" for _ in range(pick.randrange(60))), lang, source))
    return [*made, made[0], (900, None, "en", "silent"), (901, "", "fr", "a"), (902, "!!", "fr", "b"), (903, "alphaa " * 90000, "en", "long")]


def test_values_match_a_plain_count(spark, rows):
    documents = spark.createDataFrame([(*r, "other") for r in rows], "doc_id long, text string, lang string, source string, term string").repartition(3)
    found = source_divergence.compare_sources(documents, min_docs=5)
    result = [tuple(r) for r in found.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(result) == len(set(result)) and set(result) == plain(rows, 5)


def test_many_small_runs_add_up(rows, monkeypatch):
    columns = [[r[i] or "" for r in rows] for i in (1, 2, 3)]
    batches = pa.table(columns, names=["text", "lang", "source"]).to_batches(max_chunksize=10)

    def frequencies() -> dict:
        made = list(source_divergence.runs(iter(batches)))
        postings = pa.Table.from_batches(made).sort_by([(name, "ascending") for name in ("lang", "term", "source")])
        merged = [b.to_pylist() for b in source_divergence.merge_runs(5, iter(postings.to_batches(max_chunksize=3)))]
        found = [tuple(row.values()) for rows in merged for row in rows]
        assert len(found) == len({row[:3] for row in found})
        return len(made), set(found)

    _, whole = frequencies()
    for name, value in {"MAX_POSTINGS": 20, "MERGE_ROWS": 7, "TEXT_PART": 1000}.items():
        monkeypatch.setattr(source_divergence, name, value)
    runs, cut = frequencies()
    assert runs > 40 and cut == whole and len(whole) > 50


def test_empty_table(spark):
    assert source_divergence.compare_sources(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
