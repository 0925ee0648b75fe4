"""Corpus operators against plain versions of themselves, on small made-up texts that include
NULLs, empty and long texts, repeated rows and columns with the operators' own names."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from goalline.llm import decontamination, license_scan, line_dedup, near_dedup, passage_dedup, pii, quality, suffix_dedup, tokenizer, vector_search

WORDS = "alpha Bravo charlie delta echo Foxtrot golf hotel india juliet été straße данные 数据 x, y.".split()
ODD_COLUMNS = "doc_id long, text string, doc string, window string"


def prose(n: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"{pick.choice(WORDS)}{pick.randrange(99)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    shared, line = prose(40, 1), prose(12, 2)
    texts = [prose(60, 10), prose(60, 10), f"{prose(30, 11)} {shared} {prose(30, 12)}", f"{prose(20, 13)} {shared}", "", None, "=" * 500, "a b " * 200, prose(3000, 14)]
    texts += [f"{prose(9, 20 + i)}\n  {line.upper() if i % 2 else line}\t\n{prose(9, 40 + i)}" for i in range(6)]
    near = prose(200, 15).split()
    texts += [" ".join(near[:i] + ["changed"] + near[i + 1 :]) for i in (5, 90, 160)]
    return [(i, t, "other", "column") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([*rows, rows[0]], ODD_COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], ODD_COLUMNS)


def test_repeated_bytes(documents, rows):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                gone[at : at + 100] = True
            seen.add(part)
        expected[i] = bytes(b for b, g in zip(data, gone) if not g)
    for docs, block in ((documents, suffix_dedup.BLOCK_BYTES), (documents.repartition(7), 300)):
        found = suffix_dedup.remove_repeated_bytes(docs, block_bytes=block).collect()
        assert len(found) == len(rows) + 1 and {r.doc_id: bytes(r.kept) for r in found} == expected


def test_repeated_passages(documents, rows):
    first, expected = {}, {}
    for i, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for at in range(len(words) - 12):
            if first.setdefault(tuple(words[at : at + 13]), i) < i:
                gone |= set(range(at, at + 13))
        expected[i] = " ".join(w for k, w in enumerate(words) if k not in gone)
    found = passage_dedup.remove_repeated_passages(documents).collect()
    assert {r.doc_id: r.kept_text for r in found} == expected


def test_shared_lines(documents, rows):
    key = lambda line: re.sub("[A-Z]+", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    holders = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    stays = lambda i, line: len(key(line)) < 40 or len(holders[key(line)]) < 5 or max(holders[key(line)]) == i
    expected = {i: "\n".join(x for x in (text or "").split("\n") if stays(i, x)) for i, text, *_ in rows}
    found = line_dedup.drop_repeated_lines(documents)
    assert {r.doc_id: r.kept_text for r in found.collect()} == expected
    assert found.columns[:4] == documents.columns


def test_near_duplicates(documents, rows):
    found = {r.doc_id: r.component_id for r in near_dedup.group_near_duplicates(documents).collect()}
    n = len(rows)
    assert found == {i: 0 if i == 1 else n - 3 if i >= n - 3 else i for i in range(n)}


def test_chains_of_links_are_one_group(spark):
    words = prose(400, 3).split()
    texts = [" ".join(words[12 * i : 12 * i + 200]) for i in range(12)]
    found = near_dedup.group_near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}


def test_groups_equal_those_of_all_pairs(spark):
    pick = random.Random(8)
    texts = []
    for group in range(12):
        base = prose(pick.choice((3, 12, 60, 150)), 700 + group).split()
        for _ in range(8):
            words = list(base)
            for _ in range(pick.randrange(4)):
                words[pick.randrange(len(words))] = f"edit{pick.randrange(9)}"
            texts.append(" ".join(words))
    sets = []
    for text in texts:
        words = text.lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))})
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = near_dedup.group_near_duplicates(docs, words=4).orderBy("doc_id").collect()
    assert [(r.component_id, r.n_shingles) for r in found] == [(c, len(s)) for c, s in zip(expected, sets)]


def test_tokens_round_trip_and_match_the_public_library(documents, rows):
    import tiktoken

    path = tokenizer.ranks_path()
    own = tiktoken.Encoding("own", pat_str=tokenizer.PATTERN, mergeable_ranks=tokenizer.read_ranks(path), special_tokens={})
    found = tokenizer.decode(tokenizer.encode(documents, path), path).collect()
    assert {r.doc_id: list(r.token_ids) for r in found} == {i: own.encode_ordinary(t or "") for i, t, *_ in rows}
    assert {r.doc_id: bytes(r.decoded).decode() for r in found} == {i: t or "" for i, t, *_ in rows}


def test_stream_decoding_waits_for_whole_characters():
    data = "é数👍".encode()
    assert "".join(tokenizer.decode_stream(data[i : i + 1] for i in range(len(data)))) == "é数👍"


def test_quality_on_held_out_rows(spark):
    junk = lambda i: " | ".join(prose(30, i).split())
    rows = [(i, junk(i) if i % 4 == 0 else prose(40, i), int(i % 4 != 0)) for i in range(400)] + [(None, "text", 1), (999, None, 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = quality.fit(table.drop("quality"), quality.training_rows(table.drop("text")))
    scored = quality.score(table, weights).withColumn("held_out", quality.held_out()).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    held_out = [r for r in scored if r.held_out and r.text]
    assert np.mean([(r.score >= 0.5) == r.quality for r in held_out]) > 0.95


def test_top_k_against_all_products(spark):
    pick = np.random.default_rng(1)
    vectors = [(i, [float(np.float32(x)) for x in pick.normal(size=6)]) for i in range(60)] + [(60, [1.0] * 6), (61, [1.0] * 6)]
    odd = [(70, None), (71, [1.0, None]), (72, [float("nan")] * 6), (73, [float("inf")] * 6), (None, [9.0] * 6), vectors[3]]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    found = defaultdict(list)
    for r in vector_search.top_k(table, table.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(1024 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors}
    for query in range(0, 61, 10):
        scores = sorted(((-int(whole[query] @ v), i) for i, v in whole.items() if i != query))[:10]
        assert found[query] == [(i, -s) for s, i in scores]


def test_top_k_of_equal_vectors_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 4)
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(40)], "vec_id long, embedding array<float>").coalesce(1)
    found = vector_search.top_k(table, table.where("vec_id = 0")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == list(range(1, 11))


def test_leaks_with_edits_are_found(spark):
    item = prose(40, 5)
    edited = " ".join("new" if k % 7 == 3 else w for k, w in enumerate(item.split()))
    texts = [f"{prose(80, 6)} {item} {prose(80, 7)}", f"{prose(30, 8)} {edited.upper().lower()}", prose(300, 9), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, prose(30, 99)), (9, "two words"), (None, item), (10, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.score for r in decontamination.find_leaks(docs, items).collect()}
    assert set(found) == {(0, 7), (1, 7)} and found[0, 7] == 1.0 > found[1, 7]


def test_leaks_in_a_large_group_of_edited_copies_are_found(spark):
    item = prose(20, 5)
    edited = " ".join("new" if k % 5 == 4 else w for k, w in enumerate(item.split()))
    texts = [item, *(f"{prose(30, 10 + i)} {edited} {prose(30, 50 + i)}" for i in range(12))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_leaks(docs, items).collect()} == set(range(13))


def test_surrogates(spark):
    # Made-up personal data and secrets.
    texts = [
        "Call +1 (555) 010-7788 or +1 555 010 7788, mail ann.lee42@mail.example.com from 10.20.30.40.",
        'Mrs. Maria Lindt paid with 4539578763621486. Maria left. token = "0123456789abcdef0123456789abcdef"',
        "Nothing private: 12 apples, version 3.2.1, 2024-01-02.", "", None,
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    replaced = pii.replace_entities(docs, b"key of this test").cache()
    found = {r.doc_id: r for r in replaced.collect()}
    assert [found[i].text for i in (2, 3, 4)] == texts[2:]
    for secret in ("010-7788", "ann.lee42", "10.20.30.40", "Maria", "Lindt", "4539578763621486", "0123456789abcdef"):
        assert not any(secret in (r.text or "") for r in found.values())
    phones = [re.sub(r"\D", "", e.surrogate) for e in found[0].entities if e.kind == "phone"]
    assert len(phones) == 2 and len(set(phones)) == 1
    card = [int(c) for e in found[1].entities if e.kind == "card" for c in e.surrogate]
    assert pii.check_digit(card[:-1]) == card[-1]
    assert pii.shared_surrogates(replaced).count() == 0
    surrogates = pii.Surrogates(b"k")
    assert sorted(surrogates.number(i, 500, "n") for i in range(500)) == list(range(500))
    assert all(surrogates.number(i, 500, "n") != i for i in range(500))


def test_phone_numbers_in_every_spelling():
    # Made-up phone numbers.
    surrogates = pii.Surrogates(b"k")
    for code, spellings in {
        "1": ["+1 555 010 7788", "+15550107788"], "44": ["+44 20 7946 0958", "+442079460958", "+44-20-7946-0958"], "353": ["+353 20 915 6789", "+353209156789"],
    }.items():
        found = {re.sub(r"\D", "", surrogates.phone(text)) for text in spellings}
        assert len(found) == 1 and found.pop().startswith(code)


def test_labelled_secrets():
    # Made-up secrets.
    for text, secret in [
        ("DB_PASSWORD=Tr0ub4dor&3", "Tr0ub4dor&3"), ("GITHUB_TOKEN=gh12345678 next", "gh12345678"), ("the password: hunter2x.", "hunter2x"),
        ('client_secret: "s p@ce d1!"', "s p@ce d1!"), ("export AWS_SECRET_ACCESS_KEY='Ab/Cd+Ef12'", "Ab/Cd+Ef12"), ('{"dbPassword":"a1b2c3d4","n":1}', "a1b2c3d4"),
        ("/?token=abc12345&page=next", "abc12345"), ("token:\n0123456789abcdef", "0123456789abcdef"), ("password=p@ss.word1", "p@ss.word1"),
    ]:
        assert [(text[a:b], kind) for a, b, kind in pii.find_entities(text)] == [(secret, "secret")]
        new = pii.Surrogates(b"k").secret(secret)
        assert new != secret and len(new) == len(secret)
    for text in ("max_tokens=4096", "token::Kind", "password: ''", "secretary: Wednesday", "a token of thanks"):
        assert pii.find_entities(text) == []


def test_license_notices(spark):
    texts = [f"{prose(50, 1)}\nReleased under the MIT License.\n{prose(9, 2)}", "licensed under cc by-nc 4.0", prose(80, 3), "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.license_id) for r in license_scan.find_notices(docs).collect()} == {(0, "MIT"), (1, "CC-BY-NC-4.0")}


def test_notices_of_a_few_words(spark):
    texts = [f"{prose(50, 1)}\nAll rights reserved.\n{prose(9, 2)}", "ALL RIGHTS RESERVED", "all rights", "all of the rights reserved"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.license_id, r.first_word) for r in license_scan.find_notices(docs).collect()} == {
        (0, "All-Rights-Reserved", len(re.findall(r"[^\W_]+", prose(50, 1)))), (1, "All-Rights-Reserved", 0)
    }


def test_short_notices_between_long_ones(spark):
    known = license_scan.NOTICES
    long, other = known["Apache-2.0"][1], known["BSD"][0]
    shorts = {f"short-{i}": [f"Released under the {word} License."] for i, word in enumerate(sorted({w.split()[0] for w in prose(200, 4).split()}))}
    docs = spark.createDataFrame([(i, f"{long} {text} {other}") for i, (text,) in enumerate(shorts.values())], "doc_id long, text string")
    found = {(r.doc_id, r.license_id) for r in license_scan.find_notices(docs, known | shorts).collect()}
    assert found == {(i, name) for i, short in enumerate(shorts) for name in (short, "Apache-2.0", "BSD")}


def test_empty_tables(empty):
    assert suffix_dedup.remove_repeated_bytes(empty).count() == 0
    assert passage_dedup.remove_repeated_passages(empty).count() == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0
    assert near_dedup.group_near_duplicates(empty).count() == 0
    assert license_scan.find_notices(empty).count() == 0
    assert pii.replace_entities(empty, b"k").count() == 0
    items = empty.select(F.col("doc_id").alias("item_id"), "text")
    assert decontamination.find_leaks(empty, items).count() == 0
    vectors = empty.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1.0)).alias("embedding"))
    assert vector_search.top_k(vectors, vectors).count() == 0
