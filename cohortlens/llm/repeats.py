"""Remove passages that an earlier document already holds, byte by byte.

Every stretch of ``length`` bytes is compared with all others of the corpus. To spread them over
tasks, each stretch is dealt out by its anchor: of the short strings inside it, the one with the
least hash, so equal stretches meet. Neighbouring stretches with one anchor travel as one string.
Whatever a string holds around its anchor that no other document has is dropped beforehand by a
filter: each stretch reaches at least half of its other bytes to one side of the anchor, so it can
only be elsewhere if the anchor with that many bytes on that side is.

A task sorts the suffixes of its strings by external induction. A queue on disk holds the suffixes
that start at one distance from the anchor, in order, each with the length of the prefix it shares
with the one before. Read in that order and put into another queue by the byte in front, they are
in order for the next distance, and the shared prefixes follow from the least ones passed on the
way. So one step is derived from the last until all strings are used up. Text, strings and queues
lie in temporary files: a task holds only a block of them in memory. Each task first sorts the
strings of its own documents, so of a passage with very many copies only one for each such group
of documents goes on to the others.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.bloom import build_filters
from cohortlens.llm.tables import stored

NO_ID = 2**63 - 1  # a document without an id comes last
BLOCK = 1 << 17  # strings or suffixes in memory at a time
SLICE = 1 << 20  # bytes of text that are hashed at a time
GONE = 256  # stands for the byte in front of a string's first one


class Column:
    """Numbers in a temporary file: appended, then read and changed in place."""

    def __init__(self, dtype: type):
        self._file, self.dtype, self.size = tempfile.TemporaryFile(), np.dtype(dtype), 0

    def append(self, values: np.ndarray) -> None:
        self._file.write(np.ascontiguousarray(values, dtype=self.dtype).data)
        self.size += len(values)

    def map(self) -> np.ndarray:
        self._file.flush()
        return np.memmap(self._file, self.dtype, "r+") if self.size else np.zeros(0, self.dtype)


class SuffixQueue:
    """Suffixes on disk, taken out by the byte they were put in with and then in order of arrival.

    A suffix is one number: its string's, and in the low byte the length of the prefix that it
    shares with the suffix taken out before it.
    """

    def __init__(self, length: int):
        self._items, self._places, self._length = Column(np.int64), [[] for _ in range(GONE)], length
        self._least = np.full(GONE + 1, -1, dtype=np.int16)  # shared prefix of all since the last with this byte

    def put(self, suffixes: np.ndarray, front: np.ndarray) -> None:
        shared = (suffixes & 255).astype(np.int16)
        order = np.argsort(front, kind="stable")
        keys = front[order]
        first = np.flatnonzero(np.diff(keys, prepend=np.uint16(999)))
        before = np.roll(order, 1)
        before[first] = -1
        least = _least_between(shared, before, order)
        least[first] = np.minimum(least[first], self._least[keys[first]])
        # What lies behind a byte's last suffix counts for its next one.
        behind = np.append(np.minimum.accumulate(shared[::-1])[::-1], np.int16(self._length))
        self._least = np.where(self._least < 0, self._least, np.minimum(self._least, behind[0]))
        last = np.append(first[1:], len(keys)) - 1
        self._least[keys[first]] = behind[order[last] + 1]
        now = np.minimum(least + 1, self._length)
        for key, a, b in zip(keys[first].tolist(), first.tolist(), (last + 1).tolist(), strict=True):
            if key != GONE:
                self._places[key].append((self._items.size + a, b - a))
        self._items.append(suffixes[order] & ~255 | now)

    def take(self) -> Iterator[np.ndarray]:
        """All suffixes in blocks; those that share ``length`` bytes are never parted."""
        items, waiting, size = self._items.map(), [], 0
        for at, count in (place for places in self._places for place in places):
            waiting.append(items[at : at + count])
            size += count
            if size >= BLOCK:
                block = np.concatenate(waiting)
                cut = int(np.flatnonzero(np.append((block & 255) < self._length, True))[-2:][0]) or len(block)
                if cut < len(block):
                    yield block[:cut]
                    waiting, size = [block[cut:]], len(block) - cut
                else:
                    waiting = [block]
        if size:
            yield np.concatenate(waiting)


def _least_between(values: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The least of ``values`` behind each position ``before`` and up to ``at``."""
    out, span = values[at], at - before
    level, width = values, 1
    while width <= span.max(initial=0):
        some = np.flatnonzero((span >= width) & (span < 2 * width))
        out[some] = np.minimum(level[before[some] + 1], level[at[some] - width + 1])
        level = np.minimum(level[:-width], level[width:]) if len(level) > width else level
        width *= 2
    return out


class Strings:
    """Strings around anchors, with their document, and a mark for each stretch of theirs that
    a document with a smaller id holds too (bit i: the stretch that starts i bytes before the anchor)."""

    def __init__(self, length: int):
        self.length = length
        self._text, self._anchor, self._ahead, self._behind, self._document = (
            Column(t) for t in (np.uint8, np.int64, np.uint8, np.uint8, np.int64))

    def add_text(self, text: np.ndarray) -> int:
        """Take in some text and return where it begins."""
        begin = self._text.size
        self._text.append(text)
        return begin

    def add(self, anchor: np.ndarray, ahead: np.ndarray, behind: np.ndarray, documents: np.ndarray) -> None:
        """Strings by their anchor's place in the text, with ``ahead`` bytes before that place and ``behind`` from it on."""
        for column, values in zip((self._anchor, self._ahead, self._behind, self._document), (anchor, ahead, behind, documents), strict=True):
            column.append(values)

    def marks(self) -> np.ndarray:
        text, anchor, ahead, behind, document = (c.map() for c in (self._text, self._anchor, self._ahead, self._behind, self._document))
        marks, queue = np.zeros(len(anchor), dtype=np.uint64), SuffixQueue(self.length)
        for distance in range(int(behind.max(initial=0)) - 1, -int(ahead.max(initial=0)) - 1, -1):
            following = SuffixQueue(self.length)
            for at in range(0, len(behind), BLOCK):  # strings that end here: nothing follows, so they come first
                ended = at + np.flatnonzero(behind[at : at + BLOCK] == distance + 1)
                if len(ended):
                    following.put(ended << 8, text[anchor[ended] + distance].astype(np.uint16))
            for suffixes in queue.take():
                number = suffixes >> 8
                if distance < 0:
                    self._mark(marks, document, suffixes, number, -distance - 1)
                here = ahead[number] >= -distance if distance < 0 else np.ones(len(number), dtype=bool)
                front = np.full(len(number), GONE, dtype=np.uint16)
                front[here] = text[anchor[number[here]] + distance]
                following.put(suffixes, front)
            queue = following
        for suffixes in queue.take():
            self._mark(marks, document, suffixes, suffixes >> 8, int(ahead.max(initial=0)))
        return marks

    def _mark(self, marks: np.ndarray, document: np.ndarray, suffixes: np.ndarray, number: np.ndarray, start: int) -> None:
        alike = (suffixes & 255) == self.length
        if alike.any():
            group = np.flatnonzero(~alike | (np.arange(len(alike)) == 0))
            owner = np.minimum.reduceat(document[number], group)
            later = document[number] > np.repeat(owner, np.diff(group, append=len(number)))
            marks[number[later]] |= np.uint64(1 << start)


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` bytes in a row."""
    factor, whole, done, part, width = 0x9E3779B97F4A7C15, None, 0, data.astype(np.uint64) + np.uint64(1), 1
    while width <= size:
        if size & width:
            whole = part if whole is None else whole[: len(data) - done - width + 1] * np.uint64(pow(factor, width, 2**64)) + part[done:]
            done += width
        if 2 * width <= size:
            part = part[:-width] * np.uint64(pow(factor, width, 2**64)) + part[width:]
        width *= 2
    whole = (whole ^ (whole >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return whole ^ (whole >> np.uint64(29))


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A hash of two hashes in the upper 48 bits, never 0."""
    both = (first * np.uint64(0x94D049BB133111EB) + second) * np.uint64(0xD6E8FEB86659FD93)
    return ((both ^ (both >> np.uint64(32))) | np.uint64(1 << 16)) & ~np.uint64(0xFFFF)


def _anchored(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The strings of some documents: joined text, first and last start of a stretch, anchor, the
    document's position in ``texts``, the anchor's hash, and the hashes of the anchor with the bytes
    before and behind it (0 where no stretch of the string reaches that far)."""
    data, ends = np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([len(t) for t in texts])
    short = anchor_size(length)
    window, side = length - short + 1, side_size(length)
    inside = np.ones(max(0, len(data) - length + 1), dtype=bool)
    for end in ends.tolist():
        inside[max(0, end - length + 1) : end] = False
    out = []
    for at in range(0, len(inside), SLICE):
        hashes = _hashes(data[at : at + SLICE + length - 1], short)
        least, offset, width = hashes, np.zeros(len(hashes), dtype=np.uint8), 1
        while width < window:
            step = min(width, window - width)
            later = least[step:] < least[:-step]  # of equal ones the first counts
            offset = np.where(later, offset[step:] + np.uint8(step), offset[:-step])
            least = np.where(later, least[step:], least[:-step])
            width += step
        start = np.flatnonzero(inside[at : at + SLICE])
        anchor = start + offset[start]
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        last = np.append(first[1:], len(start))[: len(first)] - 1
        first, last, anchor = start[first], start[last], anchor[first]
        least = hashes[anchor]
        before = np.where(anchor - first >= side, _joined(hashes[np.maximum(anchor - side, 0)], least), np.uint64(0))
        behind = np.where(anchor - last < side, _joined(least, hashes[np.minimum(anchor + side, len(hashes) - 1)]), np.uint64(0))
        out.append((first + at, last + at, anchor + at, least, before, behind))
    none = (*(np.zeros(0, dtype=np.int64) for _ in range(3)), *(np.zeros(0, dtype=np.uint64) for _ in range(3)))
    first, last, anchor, *hashes = (np.concatenate(x) for x in zip(*out, strict=True)) if out else none
    return data, first, last, anchor, np.searchsorted(ends, anchor, "right"), *hashes


def anchor_size(length: int) -> int:
    return max(1, length // 3, length - 62)


def side_size(length: int) -> int:
    """Bytes on one side of the anchor that a stretch holds at least, on the side where it has more."""
    return (length - anchor_size(length)) // 2


def _groups(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Documents with about ``size`` bytes together, as one table each, of at most 65,536 rows."""
    waiting, total, rows = [], 0, 0
    for batch in batches:
        encoded = batch.assign(text=[(t or "").encode() for t in batch["text"]])
        start = 0
        for i, n in enumerate(map(len, encoded["text"]), 1):
            total, rows = total + n, rows + 1
            if total >= size or rows == 1 << 16:
                yield pd.concat([*waiting, encoded.iloc[start:i]])
                waiting, total, rows, start = [], 0, 0, i
        if start < len(encoded):
            waiting.append(encoded.iloc[start:])
    if waiting:
        yield pd.concat(waiting)


SPANS = "document long, text_hash long, start long, marks long"


def repeated_stretches(documents: DataFrame, length: int, limit: int, group_bytes: int) -> DataFrame:
    """Stretches that a document with a smaller id holds too, for documents (document, text_hash,
    text): ``start`` is an anchor's place in the text, and bit i of ``marks`` the stretch that
    starts i bytes before it."""
    names, side = ["document", "text_hash", "start", "marks"], side_size(length)

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, group_bytes):
            *_, row, _, before, behind = _anchored(group["text"].tolist(), length)
            row = row.astype(np.uint64)  # a group's rows fit the 16 bits that the hashes leave free
            found = np.sort(np.concatenate([before[before != 0] | row[before != 0], behind[behind != 0] | row[behind != 0]]))
            hashes, row = found & ~np.uint64(0xFFFF), found & np.uint64(0xFFFF)
            first = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
            last = np.append(first[1:], len(hashes))[: len(first)] - 1
            yield pd.DataFrame({"hash": hashes[first].view(np.int64), "documents": 1 + (row[first] != row[last])})

    shared = (documents.select("text").mapInPandas(anchors, "hash long, documents int")
              .groupBy("hash").agg(F.sum("documents").alias("n")).where("n > 1").select(F.lit(0).alias("shard"), "hash"))
    filters = documents.sparkSession.sparkContext.broadcast(build_filters(stored(shared, "shared-anchors"), limit))

    def own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _groups(batches, group_bytes):
            data, *strings = _anchored(group["text"].tolist(), length)
            before, behind = (np.isin(np.arange(len(x)), filters.value.contains(0, x)) & (x != 0) for x in strings[-2:])
            first, last, anchor, row, hashes = (x[before | behind] for x in strings[:-2])
            before, behind = before[before | behind], behind[before | behind]
            # Only the stretches on a side that passed go on.
            first, last = np.where(before, first, np.maximum(first, anchor - side + 1)), np.where(behind, last, np.minimum(last, anchor - side))
            if not len(first):
                continue
            begins = np.cumsum([0, *map(len, group["text"])])[row]
            document, text_hash = group["document"].to_numpy()[row], group["text_hash"].to_numpy()[row]
            local = Strings(length)
            local.add_text(data)
            local.add(anchor, anchor - first, last + length - anchor, document)
            marks = local.marks()
            all_marks = (np.uint64(2) << (anchor - first).astype(np.uint64)) - (np.uint64(1) << (anchor - last).astype(np.uint64))
            raw, goes_on = data.tobytes(), marks != all_marks
            texts = [raw[a:b] if c else None for a, b, c in zip(first.tolist(), (last + length).tolist(), goes_on.tolist(), strict=True)]
            out = pd.DataFrame({"document": document, "text_hash": text_hash, "start": anchor - begins, "marks": marks.view(np.int64),
                                "part": hashes * np.uint64(0x94D049BB133111EB) >> np.uint64(33), "ahead": anchor - first, "text": pd.Series(texts, dtype=object)})
            yield out[goes_on | (marks != 0)]

    def across(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        strings, places = Strings(length), [Column(np.int64) for _ in range(4)]
        for batch in batches:
            done = batch["text"].isna()
            yield batch.loc[done, names]
            batch = batch[~done]
            if len(batch):
                sizes, ahead = np.fromiter(map(len, batch["text"]), dtype=np.int64), batch["ahead"].to_numpy()
                begin = strings.add_text(np.frombuffer(b"".join(batch["text"]), dtype=np.uint8)) + sizes.cumsum() - sizes
                strings.add(begin + ahead, ahead, sizes - ahead, batch["document"].to_numpy())
                for column, name in zip(places, names, strict=True):
                    column.append(batch[name].to_numpy())
        *places, before = (column.map() for column in places)
        marks = strings.marks() | before.view(np.uint64)
        for at in range(0, len(marks), BLOCK):
            found = at + np.flatnonzero(marks[at : at + BLOCK])
            yield pd.DataFrame(dict(zip(names, (*(p[found] for p in places), marks[found].view(np.int64)), strict=True)))

    # As many tasks as the session's shuffles have: small ones aren't merged, since each needs room for its queues.
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (documents.mapInPandas(own, f"{SPANS}, part int, ahead int, text binary")
            .repartition(tasks, "part").mapInPandas(across, SPANS))


def _remover(length: int):
    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        backs = np.arange(length - anchor_size(length) + 1, dtype=np.uint64)
        for batch in batches:
            rows = []
            for doc_id, text, found, marks in zip(batch["doc_id"], batch["text"], batch["start"], batch["marks"], strict=True):
                data = (text or "").encode()
                change = np.zeros(len(data) + 1, dtype=np.int64)
                if found is not None and len(found):
                    step = max(BLOCK // 8, len(data) // 64)  # a long text has few steps, too
                    for at in range(0, len(found), step):
                        some = marks[at : at + step].view(np.uint64)
                        string, back = np.nonzero((some[:, None] >> backs) & np.uint64(1))
                        starts = found[at + string] - back
                        change += np.bincount(starts, minlength=len(change)) - np.bincount(starts + length, minlength=len(change))
                gone = change.cumsum()[:-1] > 0
                kept = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((doc_id, len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])
            yield out.astype({"doc_id": "Int64"})

    return remove


def remove_repeats(documents: DataFrame, length: int = 50, limit: int = 256 << 20, group_bytes: int = 24 << 20) -> DataFrame:
    """Take out of each text of ``documents`` (doc_id, text) every byte that lies in a stretch of
    ``length`` bytes which also starts in a document with a smaller id.

    Texts count as UTF-8, a null one as empty; stretches never reach over the end of a text and are
    judged on the given texts. Per row: doc_id, n_bytes, n_removed, n_spans (runs of removed bytes),
    kept_sha256 and kept (what is left, as bytes: a cut may part a character). Rows with one id don't
    remove each other's text; a null id counts as the largest. ``length`` is 2 to 255. ``limit``
    bounds the bytes of the filter of anchors that documents share, and ``group_bytes`` the text that
    a task compares within itself at once.
    """
    keyed = documents.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("document"),
                             F.xxhash64("text").alias("text_hash"))
    found = (repeated_stretches(keyed.select("document", "text_hash", "text"), length, limit, group_bytes)
             .groupBy("document", "text_hash").agg(F.collect_list(F.struct("start", "marks")).alias("found")))
    return (keyed.join(found, ["document", "text_hash"], "left").select("doc_id", "text", "found.start", "found.marks")
            .mapInPandas(_remover(length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"))
