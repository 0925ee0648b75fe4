"""Encoding by pair index and alignment of two vocabularies against the public tokenizer libraries."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from goalline.llm import alignment, pair_index, pieces

PARTS = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", " ", "7", "²", "A", "é", "数", "!?", "👍", "ab", "the", "aaaa", "=====", "▁", "<|endoftext|>", " of the"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    pick = random.Random(1)
    made = ["".join(pick.choices(PARTS, k=pick.randrange(1, 40))) for _ in range(300)]
    return [*made, made[0], None, "", " ", "=" * 5000, "the cat's hat " * 3000]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "other", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", "x", 2)], "doc_id long, text string, id string, n_tokens int").repartition(3)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(pair_index.vocabulary_path())


def test_ids_and_texts_match_the_public_library(documents, texts, library):
    path = pair_index.vocabulary_path()
    found = pair_index.decode(pair_index.encode(documents, path), path).where("doc_id is not null").collect()
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r.doc_id: list(r.token_ids) for r in found} == ids
    assert {r.doc_id: r.decoded for r in found} == {i: library.decode(x, skip_special_tokens=False) for i, x in ids.items()}
    digests = pair_index.digests(documents, path).where("doc_id is not null").collect()
    sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in digests} == {
        i: (len(x), sha256(",".join(map(str, x))), sha256(texts[i] or "")) for i, x in ids.items()
    }


def test_long_texts_are_cut_where_it_changes_nothing(monkeypatch, library):
    monkeypatch.setattr(pieces, "SECTION_BYTES", 50)
    text = "it's  a long\n text, with 12 numbers " * 40
    ids, counts = pair_index.Encoder(pair_index.Vocabulary(pair_index.vocabulary_path())).encode([text.encode(), b"x"])
    assert len(list(pieces.sections(text.encode()))) > 10
    assert ids[: counts[0]].tolist() == library.encode(text, add_special_tokens=False).ids


def test_pieces_with_misleading_hashes_stand_alone(monkeypatch):
    monkeypatch.setattr(pieces, "span_hashes", lambda sums, starts, ends: starts * 0)
    data = np.frombuffer(b"ab cd ab cde", np.uint8)
    chosen, place = pieces.distinct(data, np.array([0, 2, 5, 8]))
    assert place[0] == 0 and len(set(place[1:])) == 3 and list(chosen[place[1:]]) == [1, 2, 3]


def token_bytes(library, model):
    letters = pair_index.byte_letters()
    first = lambda i: bytes(letters[c] for c in library.id_to_token(i))
    second = lambda i: bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
    return first, second


def expected_groups(text, library, model):
    """Both encodings of a text cut at their common ends, and all overlapping pairs, token by token."""
    first, second = token_bytes(library, model)
    a, b = library.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    if not text or b"".join(map(first, a)) != f" {text}".encode() or b"".join(map(second, b)) != f" {text}".encode():
        return [], []
    groups, links, j, end_b = [], [], 0, len(second(b[0]))
    start = end_a = 0
    for i, token in enumerate(a):
        start, end_a = end_a, end_a + len(first(token))
        if not groups or groups[-1] is None:
            groups[-1 if groups else 0 :] = [([], [b[j]])]
        groups[-1][0].append(token)
        links.append((token, b[j]))
        while end_b < end_a:
            j += 1
            end_b += len(second(b[j]))
            groups[-1][1].append(b[j])
            links.append((token, b[j]))
        if end_b == end_a and i + 1 < len(a):
            j += 1
            end_b += len(second(b[j]))
            groups.append(None)
    return groups, links


def test_alignment_matches_a_plain_walk(documents, texts, library, monkeypatch):
    monkeypatch.setattr(alignment, "PIECE_WORK", 64)
    model = alignment.piece_model(alignment.pieces_path())[0]
    library.encode_special_tokens = True
    walked = {i: expected_groups(t or "", library, model) for i, t in enumerate([*texts, "no id"])}
    library.encode_special_tokens = False
    count = Counter(pair for _, links in walked.values() for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in count.items():
        most[a] = max(most[a], n)
    expected = {}
    for i, (groups, links) in walked.items():
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        sizes = [sum(len(g[side]) for g in groups) for side in (0, 1)]
        best = sum(count[x] == most[x[0]] for x in links)
        expected[i] = (*sizes, len(groups), len(links), best, sum(count[x] for x in links), text and hashlib.sha256(text.encode()).hexdigest())
    number = lambda r: len(texts) if r.doc_id is None else r.doc_id
    paths = pair_index.vocabulary_path(), alignment.pieces_path()
    found = alignment.compare_tokens(documents, *paths)
    assert {number(r): tuple(r[1:]) for r in found.collect()} == expected
    found = alignment.token_groups(documents, *paths).collect()
    assert {number(r): [(list(a), list(b)) for a, b in r.groups] for r in found} == {i: groups for i, (groups, _) in walked.items()}


def test_merge_path_pieces_agree_with_one_piece():
    pick = np.random.default_rng(3)
    for _ in range(50):
        a, b = (np.append(np.sort(pick.choice(99, pick.integers(0, 60), replace=False)) + 1, 100) for _ in range(2))
        whole = [set(zip(*part)) for part in (next(alignment.overlaps(a, b, 1000))[:2], next(alignment.overlaps(a, b, 1000))[2:])]
        for work in (1, 2, 7):
            cut = [np.concatenate(part) for part in zip(*alignment.overlaps(a, b, work))]
            assert [set(zip(*cut[:2])), set(zip(*cut[2:]))] == whole and len(cut[0]) == len(a) + len(b) - len(cut[2])


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert pair_index.digests(empty, pair_index.vocabulary_path()).count() == 0
    assert alignment.compare_tokens(empty, pair_index.vocabulary_path(), alignment.pieces_path()).count() == 0


def test_large_batches_are_cut_into_blocks():
    batch = pa.RecordBatch.from_pydict({"text": [b"x" * 1000] * 100 + [b"", None, b"y" * 9000]})
    blocks = list(pieces.text_blocks(iter([batch, batch]), "text", 4000))
    assert pa.concat_tables(blocks).equals(pa.Table.from_batches([batch, batch]))
    assert max(block.column("text").nbytes for block in blocks) < 20_000


def test_aligned_documents_are_stored_one_by_one(spark, monkeypatch):
    stored, keep = [], alignment.materialize
    monkeypatch.setattr(alignment, "materialize", lambda df, name: stored.append(keep(df, name)) or stored[-1])
    rows = spark.createDataFrame([(i, None if i < 5 else f"match report {i}") for i in range(40)], "doc_id long, text string")
    for documents in (rows.coalesce(1), rows.where("doc_id < 5")):
        found = alignment.compare_tokens(documents, pair_index.vocabulary_path(), alignment.pieces_path())
        assert found.where("n_links = 0").count() == 5
        assert stored[-1].count() == found.count() == documents.count()
