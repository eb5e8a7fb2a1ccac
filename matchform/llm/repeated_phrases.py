"""Removing passages that an earlier document already has, with phrase automata.

A window is 13 consecutive words. Windows that hold the same words also hold the same smallest hash of
six words in a row, their anchor. Only anchors that different texts share can belong to repeated
windows, so only the passages around those leave their documents. Of equal texts only the first
counts; the others go whole. Passages with one anchor meet in one shard. There the recurring windows
are confirmed by their hashes and compiled into an Aho-Corasick automaton, which then reads all of the
shard's passages and locates every occurrence.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchform.session import work_dir

from .groups import runs
from .text_arrays import inside_text, mix, ngrams, slices, words

WINDOW, ANCHOR = 13, 6
#: An anchor in more documents than this is replaced by the hashes of its whole windows.
COMMON = 1000
SHARD_PASSAGES = 20_000
#: Passages, and anchors, that a task holds before it hands them on.
MOST_TOLD, MOST_COUNTED = 150_000, 2_000_000
#: Size in bits of the tables that tell tasks which anchors are shared; 8 MB each. The fuller they get, the more
#: passages are sent in vain, but none is missed.
_BITS, _SEGMENT = 1 << 26, 1 << 19
#: A word in UTF-8, between the same white space as words() knows.
_WORD = re.compile(rb"[^ \t-\r]+")


def anchors(texts: pa.Array, buckets: int) -> tuple:
    """The words of all texts, where each window starts, and each window's anchor.

    An anchor is the number of one of ``buckets`` buckets, followed by 32 bits within it.
    """
    found = words(texts)
    grams = mix(ngrams(found.hash, ANCHOR))
    size = max(0, len(found.row) - WINDOW + 1)
    low = grams[:size]
    for k in range(1, WINDOW - ANCHOR + 1):
        low = np.minimum(low, grams[k : k + size])
    start = np.flatnonzero(inside_text(found.row, WINDOW))
    low = mix(low[start])  # the smallest hashes have few high bits
    return found, start, ((low >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (low & np.uint64(0xFFFFFFFF))


def _once_per_text(texts: pa.Array, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of texts and their anchors, each anchor of a text once."""
    at = 0
    for part in slices(texts):
        found, start, anchor = anchors(part, buckets)
        new = np.ones(len(start), bool)  # most repeats are neighbours
        new[1:] = (anchor[1:] != anchor[:-1]) | (found.row[start[1:]] != found.row[start[:-1]])
        row, anchor = found.row[start[new]], anchor[new]
        _, once = np.unique(mix(anchor + row.astype(np.uint64)), return_index=True)
        once.sort()
        yield at + row[once], anchor[once]
        at += len(part)


def _shared_anchors(docs: DataFrame, buckets: int) -> DataFrame:
    """(anchor, documents) of every anchor that two different texts have.

    Tasks add up what they hold and send one row for each bucket. A text is known by its checksum and length.
    """
    columns = ["low", "documents", "least", "apart"]  # apart: largest checksum XOR least, mostly 0

    def run(batches):
        def added(held):
            anchor, text = (np.concatenate(c) for c in zip(*held))
            order = np.argsort(anchor)
            anchor, text = anchor[order], text[order]
            new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
            least = np.minimum.reduceat(text, new)
            sums = [np.diff(new, append=len(anchor)), least, least ^ np.maximum.reduceat(text, new)]
            anchor = anchor[new]
            bucket, first = np.unique(anchor >> np.uint64(32), return_index=True)
            ends = pa.array(np.append(first, len(anchor)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(c.astype(np.uint32).view(np.int32))) for c in (anchor, *sums)]
            return pa.RecordBatch.from_arrays([pa.array(bucket.astype(np.int32)), *lists], names=["bucket", *columns])

        held, size = [], 0
        for batch in batches:
            texts = batch.column(0)
            names = np.array([zlib.crc32(raw := (t.as_py() or "").encode()) ^ len(raw) for t in texts], np.uint32)
            for row, anchor in _once_per_text(texts, buckets):
                held.append((anchor, names[row]))
                size += len(anchor)
                if size > MOST_COUNTED:
                    yield added(held)
                    held, size = [], 0
        if size:
            yield added(held)

    return (
        docs.select("text")
        .mapInArrow(run, "bucket int, " + ", ".join(f"{c} array<int>" for c in columns))
        .repartition("bucket")
        .select("bucket", F.inline(F.arrays_zip(*columns)))
        .groupBy("bucket", "low")
        .agg(F.sum("documents").alias("documents"), F.min("least").alias("_a"), F.max("least").alias("_b"), F.bit_or("apart").alias("_apart"))
        .where("_a <> _b OR _apart <> 0")
        .select(F.expr("shiftleft(bigint(bucket), 32) | (bigint(low) & 4294967295)").alias("anchor"), "documents")
    )


def _place(anchor: np.ndarray) -> np.ndarray:
    return (mix(anchor) & np.uint64(_BITS - 1)).astype(np.int64)


def _anchor_tables(anchors_found: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Two bit tables of fixed size: anchors that texts share, and those in over ``COMMON`` documents."""

    def place(batches):
        for batch in batches:
            at = _place(batch.column(0).to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(at // _SEGMENT), pa.array(at % _SEGMENT), pa.array(batch.column(1).to_numpy() > COMMON)],
                names=["segment", "bit", "common"],
            )

    def fill(part: pa.Table) -> pa.Table:
        bit, common = part.column("bit").to_numpy(), part.column("common").to_numpy()
        tables = []
        for chosen in (bit, bit[common]):
            bits = np.zeros(_SEGMENT, bool)
            bits[chosen] = True
            tables.append(pa.array([np.packbits(bits).tobytes()], pa.binary()))
        return pa.Table.from_arrays([part.column("segment").slice(0, 1), *tables], names=["segment", "shared", "common"])

    places = anchors_found.mapInArrow(place, "segment long, bit long, common boolean").distinct()
    rows = places.groupBy("segment").applyInArrow(fill, "segment long, shared binary, common binary").collect()
    out = np.zeros((2, _BITS // _SEGMENT, _SEGMENT // 8), np.uint8)
    for r in rows:  # at most one for each segment
        out[:, r.segment] = np.frombuffer(r.shared, np.uint8), np.frombuffer(r.common, np.uint8)
    return out[0].ravel(), out[1].ravel()


def _marked(table: np.ndarray, place: np.ndarray) -> np.ndarray:
    return (table[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1 == 1


def _copies(docs: DataFrame) -> DataFrame:
    """(id, copies, original), once for each id, of texts that occur several times; the original has the smallest id."""
    named = docs.where("text IS NOT NULL").select("id", F.unhex(F.md5("text")).alias("name"))
    groups = named.groupBy("name").agg(F.count("*").alias("copies"), F.min("id").alias("original")).where("copies > 1")
    return named.join(groups, "name").select("id", "copies", "original").dropDuplicates(["id"])


def _passages(docs: DataFrame, buckets: int, tables: Broadcast) -> DataFrame:
    """Two kinds of rows: places of passages around shared anchors, and those passages.

    Places have ``at``, the first word, and the passage's digest. The passages themselves come once
    for each task, with the smallest and the largest document there, so that one that many documents
    share is not sent along with each. ``tables`` are the ``_anchor_tables``.
    """
    schema = "id long, at long, passage binary, anchor long, low long, high long, words string"

    def run(batches):
        names, kinds = zip(*(f.split(" ") for f in schema.split(", ")))
        types = [{"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[k] for k in kinds]
        told: dict[bytes, list] = {}

        def table(rows):
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=list(names))

        for batch in batches:
            offset = 0
            for part in slices(batch.column("text")):
                here = batch.slice(offset, len(part))
                offset += len(part)
                found, start, anchor = anchors(part, buckets)
                row = found.row[start]
                shared, common = (_marked(t, _place(anchor)) for t in tables.value)
                key = np.where(common, ngrams(found.hash, WINDOW)[start], anchor).view(np.int64)
                chosen = np.flatnonzero(shared)
                if not len(chosen):
                    continue
                joined = np.zeros(len(chosen), bool)
                before, after = chosen[:-1], chosen[1:]
                joined[1:] = (start[after] == start[before] + 1) & (key[after] == key[before]) & (row[after] == row[before])
                first = np.flatnonzero(~joined)
                last = np.append(first[1:], len(chosen)) - 1
                by_row: dict[int, list] = {}
                for a, b in zip(chosen[first].tolist(), chosen[last].tolist()):
                    by_row.setdefault(int(row[a]), []).append((int(start[a]), int(start[b]) + WINDOW, int(key[a])))
                places = []
                for i, spans in by_row.items():
                    id_, each = here.column("id")[i].as_py(), part[i].as_py().encode().split()  # splits as words() does
                    base = int(found.first[i])
                    for a, b, anchor_ in spans:
                        passage = b" ".join(each[a - base : b - base])
                        name = hashlib.blake2b(passage, digest_size=16).digest()
                        places.append((id_, a - base, name, *(None,) * 4))
                        about = told.get(name)
                        if about is None:
                            told[name] = [anchor_, id_, id_, passage.decode()]
                        else:
                            about[1], about[2] = min(about[1], id_), max(about[2], id_)
                yield table(places)
                if len(told) > MOST_TOLD:
                    yield table([(None, None, name, *about) for name, about in told.items()])
                    told.clear()
        if told:
            yield table([(None, None, name, *about) for name, about in told.items()])

    return docs.select("id", "text").mapInArrow(run, schema)


def recurring(keys: np.ndarray, owner: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct window that several documents have first stands, and its smallest owner.

    ``keys`` has the hash of each window, ``owner`` the smallest document with its passage, ``shared``
    whether others have that passage too.
    """
    if not len(keys):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    order = np.argsort(keys, kind="stable")
    keys, owner, shared = keys[order], owner[order], shared[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    least, most = np.minimum.reduceat(owner, new), np.maximum.reduceat(owner, new)
    several = np.logical_or.reduceat(shared, new) | (least < most)
    return order[new[several]], least[several]


def locate(passages: pa.Array, owners: np.ndarray, shared: np.ndarray) -> pa.ListArray:
    """For each passage, and each of its windows: the smallest owner of that window, NULL unless it recurs.

    Each distinct word becomes one character, so that a window is a pattern of 13 characters. The
    automaton reads all passages as one text, with a mark between two of them.
    """
    found = words(passages)
    _, number = np.unique(found.hash, return_inverse=True)
    start = np.flatnonzero(inside_text(found.row, WINDOW))
    keys = mix(ngrams(found.hash, WINDOW)[start])
    row = found.row[start]
    at, least = recurring(keys, owners[row], shared[row])
    letters = np.insert(number + 0xE001, found.first[1:-1], 0xE000).astype(np.uint32)  # past the surrogates
    text = letters.tobytes().decode("utf-32-le")
    place = start + row  # one mark stands before each passage but the first
    automaton = ahocorasick.Automaton()
    for begin, owner in zip(place[at].tolist(), least.tolist()):
        automaton.add_word(text[begin : begin + WINDOW], owner)
    automaton.make_automaton()
    hits = np.array(list(automaton.iter(text)) if len(at) else [], np.int64).reshape(-1, 2)
    owner = np.zeros(len(start), np.int64)
    missing = np.ones(len(start), bool)
    window = np.searchsorted(place, hits[:, 0] - WINDOW + 1)
    owner[window], missing[window] = hits[:, 1], False
    first = np.searchsorted(row, np.arange(len(passages) + 1))
    return pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(owner, mask=missing))


def _located(passages: DataFrame) -> DataFrame:
    """(passage, owners) of every distinct passage that has a repeated window."""

    def run(batches):
        def shard(tables):
            # several tasks may send one passage
            rows = pa.concat_tables(tables).group_by("passage", use_threads=False)
            table = rows.aggregate([("words", "first"), ("low", "min"), ("high", "max")])
            low, high = table.column("low_min").to_numpy(), table.column("high_max").to_numpy()
            owners = locate(table.column("words_first").combine_chunks(), low, low < high)
            known = np.concatenate([[0], np.cumsum(owners.values.is_valid().to_numpy(zero_copy_only=False))])
            ends = owners.offsets.to_numpy()
            keep = pa.array(np.flatnonzero(known[ends[1:]] > known[ends[:-1]]))
            names = table.column("passage").combine_chunks()
            return pa.RecordBatch.from_arrays([names.take(keep), owners.take(keep)], names=["passage", "owners"])

        held, size = [], 0
        for group in runs(batches, ["anchor"]):
            held.append(group)
            size += group.num_rows
            if size >= SHARD_PASSAGES:
                yield shard(held)
                held, size = [], 0
        if held:
            yield shard(held)

    return (
        passages.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(run, "passage binary, owners array<long>")
    )


def cut(text: bytes, gone: np.ndarray) -> bytes:
    """The text without its marked words and the white space between two of them; all else stays as it is."""
    spans = np.array([m.span() for m in _WORD.finditer(text)])
    edge = np.diff(gone.astype(np.int8), prepend=0, append=0)
    kept, at = [], 0
    for start, end in zip(spans[edge[:-1] == 1, 0].tolist(), spans[edge[1:] == -1, 1].tolist()):
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]])


def _removed(rows: pa.RecordBatch, texts: pa.Array) -> tuple[list[int], np.ndarray]:
    """Where the words of each text start among all words, and whether each word lies in an earlier document's window."""
    first = words(texts).first
    hits = rows.column("hits")
    lists = hits.flatten()
    doc = np.repeat(np.arange(len(texts)), hits.value_lengths().fill_null(0).to_numpy())
    owners = lists.field("owners")
    size = owners.value_lengths().to_numpy()
    owner = owners.flatten()
    # windows of one hit follow each other
    step = np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size)
    window = np.repeat(first[doc] + lists.field("at").to_numpy(), size) + step
    earlier = owner.fill_null(np.iinfo(np.int64).max).to_numpy() < np.repeat(rows.column("id").to_numpy(zero_copy_only=False)[doc], size)
    window = window[earlier]
    edge = np.bincount(window, minlength=first[-1] + 1) - np.bincount(window + WINDOW, minlength=first[-1] + 1)
    return first.tolist(), np.cumsum(edge)[: first[-1]] > 0


def _without(docs: DataFrame) -> DataFrame:
    """Take the found windows out of the texts."""
    added = StructType.fromDDL("n_words long, n_removed long, kept_sha256 string, kept_text string")
    types = [pa.int64(), pa.int64(), pa.string(), pa.string()]

    def run(batches):
        for batch in batches:
            offset = 0
            for part in slices(batch.column("text")):
                here = batch.slice(offset, len(part))
                offset += len(part)
                rows = []
                first, removed = _removed(here, part)
                copied = here.column("copied").to_pylist()
                for text, copy, a, b in zip(part.to_pylist(), copied, first, first[1:]):
                    raw = (text or "").encode()
                    each = raw.split()  # splits at the same white space as words()
                    n, left = len(each), text
                    if copy and n >= WINDOW:
                        each, left = [], ""
                    elif (gone := removed[a:b]).any():
                        each = [w for w, g in zip(each, gone.tolist()) if not g]
                        left = cut(raw, gone).decode() if each else ""
                    rows.append((n, n - len(each), hashlib.sha256(b" ".join(each)).hexdigest(), left))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([here.column("id"), here.column("carried"), *columns], names=["id", "carried", *added.names])

    docs = docs.select("id", "carried", "text", "hits", "copied")
    return docs.mapInArrow(run, StructType([*docs.schema.fields[:2], *added.fields]))


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, carried, n_words, n_removed, kept_sha256, kept_text) of every document.

    A word goes if it lies in a window of 13 words that also occurs in a document with a smaller key;
    all windows are judged on the input. ``kept_text`` is the text without the removed passages; line
    breaks and other white space around them stay. ``kept_sha256`` is the digest
    of the remaining words joined by one space. ``carried`` holds the document's other columns. A NULL
    text has no words. Keys are integers; a row that comes several times comes out as often.
    """
    spark = docs.sparkSession
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (key, text)]
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"), F.struct(F.lit(0).alias("_"), *others).alias("carried"))
    buckets = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = spark.sparkContext.broadcast(_anchor_tables(_shared_anchors(docs, buckets)))
    path = f"{work_dir(spark, 'passages')}/rows"
    _passages(docs, buckets, tables).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    hits = (
        stored.where("at IS NOT NULL")
        .select("id", "at", "passage")
        .join(_located(stored.where("words IS NOT NULL").drop("id", "at")), "passage")
        .where(F.exists("owners", lambda o: o < F.col("id")))
        .groupBy("id")
        .agg(F.collect_list(F.struct("at", "owners")).alias("hits"))
    )
    copied = _copies(docs).where("id > original").select("id", F.lit(True).alias("copied"))
    # merged at every size, so that the texts are shuffled once and never held back for a small table
    found = hits.join(copied, "id", "full").hint("merge")
    return _without(docs.join(found, "id", "left")).withColumnRenamed("id", key)
