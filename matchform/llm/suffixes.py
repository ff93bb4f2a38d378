"""Remove byte strings that repeat anywhere in a corpus, by merging sorted suffixes.

Sorting every suffix of a corpus would move each byte many times.  Here every
window of ``length`` bytes is assigned to an anchor, the leftmost smallest hash
among the short grams in it, so equal windows have equal anchors in equal
places.  A crowded anchor, one amid many different texts, is divided by what else
equal windows must share (see ``_divide``).  Only the suffixes that begin at anchors which occur again, around text
that isn't simply equal, are sorted: each task sorts its own into runs, runs are
exchanged with shared prefixes left out, and a loser tree merges them, comparing
only bytes beyond the prefix that is already known to agree.  The merged order
with its common prefixes tells which windows are equal to the right of their
anchors; hashes of the bytes to the left settle the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.common import checkpointed, mix, sorted_groups, tasks_for

GRAM = 24
_RNG = np.random.default_rng(31)
_BYTES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_RUN = 100_000
#: One document in so many is looked at to find crowded anchors.
_SAMPLE = 16


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest text needs."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def reach(self, n: int) -> None:
        if n > len(self.up):
            ones = np.ones(max(n, 2 * len(self.up)), np.uint64)
            self.up, self.down = (np.cumprod(np.concatenate(([np.uint64(1)], ones[1:] * f)), dtype=np.uint64)
                                  for f in (_BASE, _INVERSE))


def _leftmost_lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the leftmost lowest value in each window of ``width`` values."""
    low, at, span = values, np.arange(len(values), dtype=np.int32), 1

    def join(shift: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        later = low[shift:shift + count] < low[:count]
        return np.where(later, low[shift:shift + count], low[:count]), np.where(later, at[shift:shift + count], at[:count])

    while span * 2 <= width:
        low, at = join(span, len(low) - span)
        span *= 2
    return join(width - span, len(values) - width + 1)[1]


def _divide(first, count, place, key, length: int, region, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments in which those under a crowded key are divided into up to four, again and again.

    A part has the windows whose anchor lies ``low`` to ``high`` bytes from their
    start.  All of them hold the same stretch of text around the anchor, whose
    hash becomes the part's key, so equal windows keep equal keys.  A passage
    shorter than a window fills that stretch in one part at most; the others
    reach into the text around it and part ways.  A single window's key stands
    for all of its text, so dividing comes to an end.
    """
    low, high = np.zeros(len(first), np.int64), np.full(len(first), length - GRAM, np.int64)
    done = []
    while True:
        hit = (low < high) & (crowded[np.minimum(np.searchsorted(crowded, key), len(crowded) - 1)] == key)
        done.append([x[~hit] for x in (first, count, place, key)])
        if not hit.any():
            break
        first, count, place, low, high = (x[hit] for x in (first, count, place, low, high))
        parts = []
        for k in range(4):
            a, b = low + (high - low + 1) * k // 4, low + (high - low + 1) * (k + 1) // 4 - 1
            start, stop = np.maximum(first, place - b), np.minimum(first + count, place - a + 1)
            some = start < stop
            start, stop, at, a, b = (x[some] for x in (start, stop, place, a, b))
            parts.append((start, stop - start, at, mix(region(at - a, at - b + length) + (a * 4096 + b).astype(np.uint64)), a, b))
        first, count, place, key, low, high = (np.concatenate(x) for x in zip(*parts))
    first, count, place, key = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(first)
    return first[order], count[order], place[order], key[order]


def segments(text: bytes, length: int, powers: _Powers, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows of a text by anchor: first window, number of windows, anchor's position, anchor, and a
    hash of all the text that the windows cover.  ``crowded`` has the sorted keys to divide."""
    powers.reach(len(text) + 1)
    size = len(text)
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTES[np.frombuffer(text, np.uint8)] * powers.up[:size], out=sums[1:])
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * powers.down[:size - GRAM + 1])
    anchor = _leftmost_lowest(grams, length - GRAM + 1)
    first = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(first, append=len(anchor))
    place = anchor[first].astype(np.int64)
    key = grams[place]

    def region(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((sums[end] - sums[start]) * powers.down[start])

    if len(crowded):
        first, count, place, key = _divide(first, count, place, key, length, region, crowded)
    covered = region(first, first + count - 1 + length) + mix(((place - first) * 4096 + count).astype(np.uint64))
    return first, count, place, key, covered


def _first_of_equals(ids, first, count, place, anchor, covered) -> list[np.ndarray]:
    """Segments with ``known``: whether an equal one is among them.

    Only the first of equal segments stays under its anchor.  The others are
    known to repeat; they are joined where they adjoin and put under a key of
    their own, so that common passages and copies don't gather in one place.
    """
    _, lead, group, size = np.unique(mix(anchor) ^ covered, return_index=True, return_inverse=True, return_counts=True)
    leads = np.zeros(len(ids), bool)
    leads[lead] = True
    known = size[group] > 1
    rest = np.flatnonzero(~leads)
    joins = np.zeros(len(rest), bool)
    joins[1:] = (ids[rest[1:]] == ids[rest[:-1]]) & (first[rest[1:]] == first[rest[:-1]] + count[rest[:-1]])
    starts = np.flatnonzero(~joins)
    total = np.add.reduceat(count[rest], starts) if len(rest) else count[:0]
    begin = rest[starts]
    own = mix(ids[begin].astype(np.uint64) * _BASE + first[begin].astype(np.uint64))
    columns = [(ids, ids[begin]), (first, first[begin]), (count, total), (place, first[begin]),
               (anchor.view(np.int64), own.view(np.int64)), (covered.view(np.int64), own.view(np.int64))]
    return [*(np.concatenate([a[leads], b]) for a, b in columns), np.concatenate([known[leads], np.ones(len(begin), bool)])]


def _anchors(length: int, crowded: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _Powers()
        for batch in batches:
            parts, ids = [], []
            for doc, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist()):
                data = (text or "").encode("utf-8", "surrogatepass")
                if doc is not None and len(data) >= length:
                    parts.append(segments(data, length, powers, crowded))
                    ids.append(np.full(len(parts[-1][0]), doc, np.int64))
            if parts:
                rows = [np.concatenate(ids), *(np.concatenate(x) for x in zip(*parts))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c.astype(t)) for c, t in zip(_first_of_equals(*rows), ("i8", "i4", "i4", "i4", "i8", "i8", "?"))],
                    ["id", "first", "windows", "place", "anchor", "covered", "known"])
    return run


def _agree(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of a and b, of which ``known`` bytes agree."""
    most = min(len(a), len(b))
    while known + 16 <= most and a[known:known + 16] == b[known:known + 16]:
        known += 16
    while known < most and a[known] == b[known]:
        known += 1
    return known


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted, front-coded runs with a loser tree: (run, index, bytes shared with the one before).

    A run is a list of shared prefix lengths and a list of the rests.  Of two
    candidates the one that shares more with the last output is smaller, and
    what the other shares with it is known; only if both share the same are
    bytes compared, from there on.
    """
    width = 1
    while width < len(runs):
        width *= 2
    current: list[bytes | None] = [None] * width
    shared, index = [0] * width, [-1] * width

    def advance(k: int) -> None:
        index[k] += 1
        if k < len(runs) and index[k] < len(runs[k][1]):
            shared[k] = runs[k][0][index[k]]
            current[k] = (current[k] or b"")[:shared[k]] + runs[k][1][index[k]]
        else:
            current[k] = None

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's shared prefix becomes that with the winner."""
        if current[a] is None or current[b] is None:
            return (b, a) if current[a] is None else (a, b)
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        known = _agree(current[a], current[b], shared[a])
        first, second = (a, b) if current[a][known:known + 1] <= current[b][known:known + 1] else (b, a)
        shared[second] = known
        return first, second

    losers = [0] * width
    winners = [0] * width + list(range(width))
    for k in range(width):
        advance(k)
    for node in range(width - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while current[best] is not None:
        yield best, index[best], shared[best]
        advance(best)
        node = (best + width) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _runs(length: int, buckets: int):
    """Sorted runs of the suffixes at the marked anchors of each task, by bucket of the anchor."""

    def coded(rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=lambda r: (r[0], r[1]))
        out: dict[int, list[list]] = {}
        last = {}
        for bucket, suffix, left, doc, place, low, high in rows:
            known = _agree(last.get(bucket, b""), suffix, 0)
            last[bucket] = suffix
            for column, value in zip(out.setdefault(bucket, [[] for _ in range(7)]), (known, suffix[known:], left, doc, place, low, high)):
                column.append(value)
        kinds = [pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        return pa.RecordBatch.from_arrays(
            [pa.array(list(out), pa.int32()), *(pa.array([c[i] for c in out.values()], pa.list_(k)) for i, k in enumerate(kinds))],
            ["bucket", "shared", "rest", "before", "id", "place", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for doc, text, marks in zip(*(batch.column(c).to_pylist() for c in ("id", "text", "marks"))):
                if not marks:
                    continue
                data = text.encode("utf-8", "surrogatepass")
                for m in marks:
                    first, place, end = m["first"], m["place"], m["first"] + m["windows"] - 1 + length
                    rows.append((m["anchor"] % buckets, data[place:end], data[first:place], doc, place,
                                 place - first - m["windows"] + 1, place - first))
                if len(rows) >= _RUN:
                    yield coded(rows)
                    rows = []
        if rows:
            yield coded(rows)

    return run


def _repeats(length: int):
    """Merges the runs of a bucket and returns the spans of windows that occur more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, "bucket"):
            columns = {c: group.column(c).to_pylist() for c in group.column_names if c != "bucket"}
            runs = list(zip(columns["shared"], columns["rest"]))
            starts = np.cumsum([0] + [len(r[1]) for r in runs])
            merged = np.array([(starts[k] + i, s) for k, i, s in merge_runs(runs)], np.int64).reshape(-1, 2)
            order, shared = merged[:, 0], merged[:, 1]
            doc, place, low, high = (np.concatenate([np.asarray(x, np.int64) for x in columns[c]])[order]
                                     for c in ("id", "place", "low", "high"))
            lefts = [x for part in columns["before"] for x in part]
            width = int(high.max()) + 1
            back = np.zeros((len(order), width), np.uint8)
            for i, k in enumerate(order):
                back[i, :len(lefts[k])] = np.frombuffer(lefts[k], np.uint8)[::-1]
            found = np.zeros((len(order), width + 1), bool)
            before = np.zeros(len(order), np.uint64)
            for offset in range(width):
                if offset:
                    before = before * _BASE + _BYTES[back[:, offset - 1]]
                rows = np.flatnonzero((low <= offset) & (offset <= high))
                after = np.cumsum(shared < length - offset).astype(np.uint64)
                key = mix(before[rows] + mix(after[rows]))
                by = np.argsort(key)
                same = key[by[1:]] == key[by[:-1]]
                found[rows[by[1:][same]], offset] = found[rows[by[:-1][same]], offset] = True
            edges = np.diff(found.ravel().astype(np.int8), prepend=0)
            begin, stop = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            row = begin // (width + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[row]), pa.array(place[row] - (stop - 1) % (width + 1)),
                 pa.array(place[row] - begin % (width + 1) + length)], ["id", "start", "end"])

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, spans, kept = [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("found").to_pylist()):
            data, joined, parts, at = (text or "").encode("utf-8", "surrogatepass"), [], [], 0
            for s in sorted((f["start"], f["end"]) for f in found or ()):
                if joined and s[0] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], s[1])
                else:
                    joined.append({"start": s[0], "end": s[1]})
            for s in joined:
                parts.append(data[at:s["start"]])
                at = s["end"]
            sizes.append(len(data))
            spans.append(joined)
            kept.append(b"".join(parts) + data[at:])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "spans", "kept"])


def _anchored(texts: DataFrame, length: int, crowded: np.ndarray) -> DataFrame:
    return texts.mapInArrow(_anchors(length, crowded),
                            "id long, first int, windows int, place int, anchor long, covered long, known boolean")


def crowded_anchors(texts: DataFrame, length: int, most: int) -> np.ndarray:
    """Sorted keys under which more than about ``most`` different segments would meet, from a sample of (id, text).

    They come to the driver, at most one for each ``most`` segments.  Which keys
    are divided has no influence on what is found.
    """
    sample = checkpointed(texts.where(F.pmod(F.xxhash64("id"), F.lit(_SAMPLE)) == 0))
    crowded = np.zeros(0, np.uint64)
    while True:
        found = (_anchored(sample, length, crowded).select("anchor", "covered").distinct().groupBy("anchor").count()
                 .where(F.col("count") > max(1, most // _SAMPLE)).select("anchor").toArrow().column("anchor").to_numpy())
        new = np.setdiff1d(found.view(np.uint64), crowded)
        if not len(new):
            return crowded
        crowded = np.union1d(crowded, new)


def repeat_marks(texts: DataFrame, length: int, most: int) -> DataFrame:
    """Segments of (id, text) that have an equal one (``equal``) or may share windows with others of their anchor (``sorted``)."""
    anchors = _anchored(texts, length, crowded_anchors(texts, length, most))
    near, all_ = Window.partitionBy("anchor").orderBy("covered"), Window.partitionBy("anchor")
    return (
        anchors.select("*", F.lag("covered").over(near).alias("previous"), F.lead("covered").over(near).alias("next"),
                       (F.min("covered").over(all_) < F.max("covered").over(all_)).alias("mixed"))
        .select("id", "first", "windows", "place", "anchor",
                (F.col("known") | F.coalesce((F.col("covered") == F.col("previous")) | (F.col("covered") == F.col("next")), F.lit(False)))
                .alias("equal"),
                (F.col("mixed") & ~F.col("covered").eqNullSafe(F.col("previous"))).alias("sorted"))
        .where("equal or sorted"))


def cut_repeats(docs: DataFrame, length: int = 200, most: int = 256) -> DataFrame:
    """Cut out every byte covered by a string of ``length`` bytes that also starts elsewhere.

    Takes (doc_id, text).  Texts are UTF-8, null is empty, and strings don't
    cross texts; the other place may be in the same text and may overlap.  All
    copies go, the first included.  Returns doc_id, n_bytes, spans (what was cut,
    in bytes, ends exclusive) and kept (the bytes left).  Rows that share a
    doc_id must hold the same text; rows without one are returned whole.

    Anchors amid more than about ``most`` different texts are divided, so that a
    short passage in very many documents doesn't gather in one task.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    marks = checkpointed(repeat_marks(texts, length, most))
    wanted = marks.where("sorted").groupBy("id").agg(F.collect_list(F.struct("first", "windows", "place", "anchor")).alias("marks"))
    runs = texts.join(wanted, "id", "left").mapInArrow(
        _runs(length, 8 * tasks_for(docs)),
        "bucket int, shared array<int>, rest array<binary>, before array<binary>, id array<long>, place array<int>, "
        "low array<int>, high array<int>")
    merged = (runs.repartition("bucket").sortWithinPartitions("bucket")
              .mapInArrow(_repeats(length), "id long, start long, end long"))
    equal = marks.where("equal").selectExpr("id", "cast(first as long) as start", f"cast(first + windows - 1 + {length} as long) as end")
    found = equal.union(merged).groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("found"))
    return (texts.join(found, "id", "left").select("id", "text", "found")
            .mapInArrow(_cut, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"))
