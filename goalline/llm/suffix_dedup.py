"""Remove byte strings that occur earlier in the corpus, found with suffix arrays.

A byte goes when a string of `LENGTH` bytes that covers it also starts earlier:
in a document with a smaller id, or further to the front of the same document.

Strings are brought together by content, so that no suffix array ever has to hold
the corpus:

* Every string start gets a signature: the smallest hash of the short grams inside its
  `LENGTH` bytes. Equal strings have equal signatures, and neighbouring positions
  mostly share theirs, so a document falls into runs of about 30 positions.
* A sketch over all runs drops those whose signature occurs once.
* Each task groups its other runs by their bytes. The earliest of equal ones stands for
  all; the rest are known to repeat and travel without their bytes. A passage copied into
  a third of all documents so reaches its shard once a task, not once a document.
* The shard of a signature gets its runs in order of document and position. A run equal to
  one before it repeats as a whole. Where a signature has several different runs, the shard
  builds suffix arrays over bounded blocks by Larsson-Sadakane refinement and takes common
  prefixes by Kasai's method. If the runs of one signature fill several blocks, equal strings
  of different blocks meet by binary search in the sorted strings of the blocks before.

Defined cases: a NULL text is empty; a NULL id sorts before all others; rows with the
same id and text are one document and take nothing from each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goalline.llm import sketch
from goalline.llm.hashing import BYTE_VALUES, prefix_sums, sliding_min, span_hashes, window_hashes
from goalline.llm.tables import doc_key, read, text_bytes, total_bytes

LENGTH = 100
BLOCK_BYTES = 2 << 20
"""Text that one suffix array covers; a task needs about a hundred times as much memory."""
GROUP_BYTES = 16 << 20
"""Text that a task holds while it groups equal runs."""
RUN_ROWS = 10_000
RUN_COLUMNS = ["signature", "doc", "start", "version", "size", "loops", "bytes"]
SPAN_COLUMNS = ["doc", "version", "first", "last"]


def content_runs(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signature, first position, end position and number of anchors of each run of
    string starts.

    A string's anchor is its leftmost gram with the smallest hash, so equal strings have
    theirs at the same distance from the start. Neighbouring anchors with equal grams
    (a repeated word, a ruled line) form one run; it may repeat strings within itself.
    """
    gram = max(1, length * 2 // 5)
    if len(text) < length:
        empty = np.zeros(0, np.int64)
        return empty.view(np.uint64), empty, empty, empty
    grams = window_hashes(BYTE_VALUES[np.frombuffer(text, np.uint8)], gram)
    place = np.uint64((1 << 31) - 1)
    ranked = (grams & ~place) | np.arange(len(grams), dtype=np.uint64)
    anchors = sliding_min(ranked, length - gram + 1) & place
    moves = np.flatnonzero(np.concatenate(([True], anchors[1:] != anchors[:-1])))
    keys = grams[anchors[moves]]
    new = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    starts = moves[new]
    return keys[new], starts, np.append(starts[1:], len(anchors)), np.diff(np.append(new, len(moves)))


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffix array of `text`, ordered by at least `depth` leading bytes.

    Larsson-Sadakane refinement: suffixes start out grouped by eight bytes; each step
    orders every group that still has several members by the ranks found `h`
    positions further on, which doubles the depth.
    """
    n = len(text)
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    keys = np.zeros(n, np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k : k + n]
    order = np.argsort(keys, kind="stable")
    new = np.concatenate(([True], keys[order][1:] != keys[order][:-1]))
    ranks = np.empty(n, np.int64)
    ranks[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    h = 8
    while h < depth:
        alone = new & np.append(new[1:], True)
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            break
        members = order[open_]
        further = members + h
        nexts = np.where(further < n, ranks[np.minimum(further, n - 1)] + 1, 0)
        by = np.argsort(ranks[members] * (n + 1) + nexts, kind="stable")
        members, nexts = members[by], nexts[by]
        order[open_] = members
        group = ranks[members]
        new[open_] = np.concatenate(([True], (group[1:] != group[:-1]) | (nexts[1:] != nexts[:-1])))
        ranks[members] = open_[np.maximum.accumulate(np.where(new[open_], np.arange(len(open_)), 0))]
        h *= 2
    return order


def common_prefixes(text: np.ndarray, firsts: np.ndarray, counts: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Bytes, up to `depth`, that each suffix in `order` shares with the one before it.

    Kasai's method: if the suffix at i shares k bytes with its neighbour j, and j + 1 is
    sorted before i + 1, then i + 1 shares at least k - 1 with its own. All segments
    (`counts` positions from `firsts` on) advance side by side.
    """
    place = np.full(len(text) + 1, -1, np.int64)
    place[order] = np.arange(len(order))
    before = np.full(len(text), -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(text), np.int16)
    current = np.zeros(len(firsts), np.int64)
    by_length = np.argsort(-counts, kind="stable")
    firsts, counts = firsts[by_length], counts[by_length]
    live = len(firsts)
    for step in range(int(counts[0]) if live else 0):
        live = int(np.searchsorted(-counts, -step, side="left"))
        at = firsts[:live] + step
        other = before[at]
        if step:
            follower = place[before[at - 1] + 1]
            carried = (other >= 0) & (before[at - 1] >= 0) & (follower >= 0) & (follower < place[at])
            length = np.maximum(current[:live] - 1, 0) * carried
        else:
            length = current[:live]
        growing = np.flatnonzero((other >= 0) & (length < depth))
        while len(growing):
            a, b = at[growing] + length[growing], other[growing] + length[growing]
            same = text[a] == text[b]
            growing = growing[same]
            length[growing] += 1
            growing = growing[length[growing] < depth]
        current[:live] = length
        shared[at] = length
    return shared


class Earlier:
    """Strings seen in earlier blocks: a few sorted arrays of hashes, searched by bisection."""

    def __init__(self):
        self.sorted: list[np.ndarray] = []

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes), bool)
        for known in self.sorted:
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            found |= known[at] == hashes
        return found

    def add(self, hashes: np.ndarray) -> None:
        hashes = np.unique(hashes)
        while self.sorted and len(self.sorted[-1]) <= 2 * len(hashes):
            hashes = np.union1d(self.sorted.pop(), hashes)
        if len(hashes):
            self.sorted.append(hashes)


def sharing(hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Which of `n` segments own a hash that occurs more than once."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = np.flatnonzero(ranked[1:] == ranked[:-1])
    shares = np.zeros(n, bool)
    shares[owners[order[same]]] = shares[owners[order[same + 1]]] = True
    return shares


def repeated_starts(segments: list[bytes], length: int, earlier: Earlier, more: bool) -> list[np.ndarray]:
    """For each segment, in order of document and position: which of its string
    starts repeat a string that starts earlier. Every segment ends `length` - 1 bytes
    after its last start. With `more` to come, `earlier` keeps this block's strings.

    Equal strings have equal hashes, so segments whose hashes are all single have no
    repeats among each other and stay out of the suffix array.
    """
    sizes = np.array([len(s) for s in segments], np.int64)
    counts = sizes - (length - 1)
    owners = np.repeat(np.arange(len(segments)), counts)
    starts = np.arange(len(owners)) + (owners * (length - 1))
    sums = prefix_sums(BYTE_VALUES[np.frombuffer(b"".join(segments), np.uint8)])
    hashes = span_hashes(sums, starts, starts + length)
    flags = np.split(earlier.holds(hashes), np.cumsum(counts)[:-1])
    if more:
        earlier.add(hashes)
    chosen = np.flatnonzero(sharing(hashes, owners, len(segments)))
    if len(chosen):
        for k, repeats in zip(chosen.tolist(), repeats_within([segments[k] for k in chosen], length)):
            flags[k] = flags[k] | repeats
    return flags


def repeats_within(segments: list[bytes], length: int) -> list[np.ndarray]:
    """Which string starts of each segment repeat one further to the front, by suffix array."""
    sizes = np.array([len(s) for s in segments], np.int64)
    text = np.frombuffer(b"".join(segments) + bytes(length), np.uint8)
    firsts = np.cumsum(sizes) - sizes
    counts = sizes - (length - 1)
    order = suffix_array(text, length)
    is_start = np.zeros(len(text) + 1, np.int8)
    np.add.at(is_start, firsts, 1)
    np.add.at(is_start, firsts + counts, -1)
    is_start = np.cumsum(is_start[:-1]) > 0
    order = order[is_start[order]]
    shared = common_prefixes(text, firsts, counts, order, length)[order]
    group = np.cumsum(shared < length)
    by = np.lexsort((order, group))
    order, group = order[by], group[by]
    repeats = np.zeros(len(text), bool)
    repeats[order[1:][group[1:] == group[:-1]]] = True
    return [repeats[a : a + n] for a, n in zip(firsts, counts)]


def flag_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[0::2], edges[1::2]


def remove_repeated_bytes(
    documents: DataFrame, length: int = LENGTH, block_bytes: int = BLOCK_BYTES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per input row: id, `n_bytes`, `n_removed`, `spans` (start and end of each maximal
    removed stretch, in bytes) and `kept`, the bytes that stay."""
    spark = documents.sparkSession
    docs = documents.select(F.col(id_col).alias("doc_id"), doc_key(id_col).alias("doc"), text_bytes(text_col).alias("text"))
    docs = docs.withColumn("version", F.xxhash64("text"))
    texts = docs.select("doc", "version", "text")

    def signatures(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for text in batch.column("text"):
            keys, _, _, anchors = content_runs(text.as_py(), length)
            yield np.concatenate((keys, keys[anchors > 1]))

    filled = sketch.build(texts, signatures, total_bytes(documents, text_col) // 30)
    repeated = spark.sparkContext.broadcast(filled)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, size = {}, 0

        def grouped():
            rows = []
            for data, (signature, loops, places) in groups.items():
                first, *copies = sorted(set(places)) if len(places) > 1 else places
                rows.append((signature, *first, len(data), loops, data))
                # Copies need no shard; their own place spreads them over all tasks.
                rows.extend((doc ^ start, doc, start, version, len(data), False, None) for doc, start, version in copies)
            kinds = (*[pa.int64()] * 5, pa.bool_(), pa.binary())
            for k in range(0, len(rows), RUN_ROWS):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows[k : k + RUN_ROWS]), kinds)], names=RUN_COLUMNS)

        for batch in batches:
            for doc, version, text in zip(*(c.to_pylist() for c in batch.columns)):
                keys, starts, ends, anchors = content_runs(text, length)
                kept = repeated.value.may_repeat(keys)
                runs = keys[kept].view(np.int64), starts[kept], ends[kept] + length - 1, anchors[kept] > 1
                for signature, start, end, loops in zip(*(x.tolist() for x in runs)):
                    data = text[start:end]
                    group = groups.get(data)
                    if group is None:
                        groups[data] = signature, loops, [(doc, start, version)]
                        size += len(data) + 200
                    else:
                        group[2].append((doc, start, version))
                        size += 100
                if size >= GROUP_BYTES:
                    yield from grouped()
                    groups, size = {}, 0
        yield from grouped()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earlier = Earlier()
        block, block_size = [], 0  # runs for the next suffix array
        group, group_size, loops = {}, 0, False  # different runs of the signature at hand
        now = before = None
        found = []

        def solve(more):
            flags = repeated_starts([data for data, _ in block], length, earlier, more)
            for (_, (doc, start, version)), repeats in zip(block, flags):
                found.extend((doc, version, start + a, start + b + length - 1) for a, b in zip(*(x.tolist() for x in flag_runs(repeats))))
            if not more:
                earlier.sorted.clear()
            block.clear()

        def spans_found():
            out = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=SPAN_COLUMNS)
            found.clear()
            return out

        for batch in batches:
            copies = batch.filter(pc.is_null(batch.column("bytes")))
            if len(copies):
                last = pc.add(copies.column("start"), copies.column("size"))
                yield pa.RecordBatch.from_arrays([*(copies.column(c) for c in ("doc", "version", "start")), last], names=SPAN_COLUMNS)
            runs = batch.filter(pc.is_valid(batch.column("bytes")))
            for signature, doc, start, version, size, loop, data in zip(*(c.to_pylist() for c in runs.columns)):
                if signature != now:
                    if len(group) > 1 or loops or earlier.sorted:
                        block.extend(group.items())
                        block_size += group_size
                        if block_size >= block_bytes:
                            solve(more=False)
                            block_size = 0
                    group, group_size, loops, now = {}, 0, False, signature
                place = doc, start, version
                if data not in group:
                    group[data] = place
                    group_size += size
                    loops |= loop
                    if group_size >= block_bytes:
                        block.extend(group.items())
                        solve(more=True)
                        group, group_size, block_size = {}, 0, 0
                elif place != before:  # else a repeated row of the same document
                    found.append((doc, version, start, start + size))
                before = place
            if found:
                yield spans_found()
        if len(group) > 1 or loops or earlier.sorted:
            block.extend(group.items())
        if block:
            solve(more=False)
        if found:
            yield spans_found()

    spans = (
        texts.mapInArrow(suspects, "signature long, doc long, start long, version long, size long, loops boolean, bytes binary")
        .repartition("signature")
        .sortWithinPartitions("signature", "doc", "start", "version")
        .mapInArrow(find, "doc long, version long, first long, last long")
        .groupBy("doc", "version")
        .agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts"))
    )

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, found, kept = [], [], []
            for text, firsts, lasts in zip(batch.column("text"), batch.column("firsts"), batch.column("lasts")):
                text, runs = text.as_py(), []
                if firsts.is_valid:
                    edges = np.zeros(len(text) + 1, np.int32)
                    np.add.at(edges, firsts.values.to_numpy(), 1)
                    np.add.at(edges, lasts.values.to_numpy(), -1)
                    gone = np.cumsum(edges[:-1]) > 0
                    runs = list(zip(*(x.tolist() for x in flag_runs(gone))))
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                removed.append(sum(b - a for a, b in runs))
                found.append([{"start": a, "end": b} for a, b in runs])
                kept.append(text)
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(found, pa.list_(span)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "spans", "kept"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.join(spans, ["doc", "version"], "left")
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text", "firsts", "lasts")
        .mapInArrow(strip, f"doc_id {id_type}, n_bytes long, n_removed long, spans array<struct<start: long, end: long>>, kept binary")
        .withColumnRenamed("doc_id", id_col)
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of every document and how many repeat a longer string found earlier."""
    kept = remove_repeated_bytes(read(spark, data_dir, "documents"))
    return kept.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
