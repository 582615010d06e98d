"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut into whole sequences; what is left over comes
first and is packed with the rest. Packing runs in groups of some thousand pieces, each in
one task: best-fit decreasing places every piece in the fullest sequence that still has
room. A dual-feasible function gives a lower bound for the number of sequences that the
group needs. The sequences that a group used beyond its bound, and its emptiest one, are
dissolved; their pieces meet those of other groups and are packed again. This goes on until
one group is left or a round saves no sequence, so the waste of single groups is gathered up.

Groups are dealt by a hash, or, for documents in training order, are stretches of that order:
a sequence then holds documents that training reads at about the same time, and sequences
are numbered along the run.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import in_written_order, stored
from cohortlens.llm.tokens import byte_encoder

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
ORDERED = f"{PIECES}, place long, ids array<int>"
#: Sequence numbers leave this many bits for the piece of a document: enough for the longest text that a row can hold.
PIECE_BITS = 21


def pieces(documents: DataFrame, ranks: str, capacity: int = 2048, end_id: int = 0, ordered: bool = False) -> DataFrame:
    """Tokenise whole texts and cut them into pieces of at most ``capacity`` ids.

    ``documents`` has doc_id and text; ``ranks`` is the path of a ``.tiktoken`` file. A null
    text counts as empty and gives one piece with the end id alone. With ``ordered``, the rows
    of ``documents`` are in training order: pieces also have ``place``, their document's number
    in it, which tells the copies of a document apart, and their token ``ids``.
    """
    columns = [c.split()[0] for c in (ORDERED if ordered else PIECES).split(", ")]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = byte_encoder(ranks).encode_ordinary
        table = lambda rows: pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})
        for batch in batches:
            rows = []
            for doc_id, text, *place in batch.itertuples(index=False):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                at, number = 0, 0
                while at < len(ids):
                    to = at + (len(ids) - at - 1) % capacity + 1
                    rows.append((doc_id, number, at, to - at, zlib.crc32(ids[at:to]), *place, *([ids[at:to].astype("i4")] if ordered else [])))
                    at, number = to, number + 1
                if ordered and len(rows) > 2000:  # bounds the ids that a task holds
                    yield table(rows)
                    rows = []
            yield table(rows)

    documents = in_written_order(documents, "doc_id", "text") if ordered else documents.select("doc_id", "text")
    return documents.withColumn("doc_id", F.col("doc_id").cast("long")).mapInPandas(cut, ORDERED if ordered else PIECES)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound for the number of sequences that ``lengths`` need.

    For each limit up to half a sequence, a dual-feasible function counts pieces within the
    limit of a whole sequence as whole ones and drops those below the limit.
    """
    if not len(lengths):
        return 0
    number = np.bincount(lengths, minlength=capacity + 1)
    tokens = np.cumsum(number * np.arange(capacity + 1))
    number = np.cumsum(number)
    limit = np.arange(1, capacity // 2 + 1)
    counted = (number[-1] - number[capacity - limit]) * capacity + tokens[capacity - limit] - tokens[limit - 1]
    return -(-int(max(tokens[-1], counted.max(initial=0))) // capacity)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: each piece's sequence and offset, and the room left in each sequence."""
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    room: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r is set while a sequence has room r
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        if fits := some >> length:
            left = length + (fits & -fits).bit_length() - 1
            at = with_room[left].pop()
            if not with_room[left]:
                some ^= 1 << left
        else:
            at, left = len(room), capacity
            room.append(capacity)
        sequence[i], offset[i] = at, capacity - left
        room[at] = left - length
        with_room[room[at]].append(at)
        some |= 1 << room[at]
    return sequence, offset, np.array(room, dtype=np.int64)


def _placer(turn: int, capacity: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    """The packing of one group, in which the pieces of sequences to dissolve are marked ``open``."""
    def place(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ordered = "place" in rows.columns
        rows = rows.drop(columns="group").sort_values(["length", *(["place"] if ordered else ["doc_id"]), "piece", "ids_crc32"])
        lengths = rows["length"].to_numpy()
        sequence, offset, room = best_fit(lengths, capacity)
        dissolved = np.zeros(len(room), dtype=bool)
        excess = (len(room) - least_sequences(lengths, capacity)) * capacity
        emptiest = np.argsort(-room, kind="stable")
        dissolved[emptiest[: 1 + np.searchsorted(np.cumsum(room[emptiest]), excess)]] = True
        dissolved &= room > 0
        if ordered:  # a sequence is numbered by the first of its pieces
            number = (rows["place"] * 2**PIECE_BITS + rows["piece"]).groupby(sequence).transform("min")
        else:
            number = (turn << 52) + (int(key[0]) << 24) + sequence
        return rows.assign(sequence_id=number, offset=offset, open=dissolved[sequence])

    return place


def pack(items: DataFrame, capacity: int = 2048, group_size: int = 4000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of :func:`pieces`.

    Sequence ids are unique, not consecutive; the pieces of a sequence leave no gap. Repeated
    rows are packed each for itself. Pieces in training order are packed with others nearby;
    their sequence ids rise along it, and the result is sorted by them.
    """
    items, ordered = stored(items, "pieces"), "place" in items.columns
    schema = f"{PIECES}, {'place long, ' * ordered}sequence_id long, offset long, open boolean"
    waiting, packed, before = items.drop("ids"), None, math.inf
    number = waiting.count()
    documents = (items.agg(F.max("place")).first()[0] or 0) + 1 if ordered else 0
    for turn in itertools.count():
        groups = max(1, math.ceil(number / group_size))
        if ordered:
            group = F.floor(F.col("place") / math.ceil(documents / groups))
        else:  # row numbers of the stored table deal out pieces evenly, whatever repeats among them
            group = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups))
        done = stored(waiting.withColumn("group", group).groupBy("group").applyInPandas(_placer(turn, capacity), schema), "packed")
        # Each sequence has one piece at offset 0.
        first = F.col("offset") == 0
        used, dissolved, number = done.agg(F.count_if(first), F.count_if(first & F.col("open")), F.count_if("open")).first()
        last = groups == 1 or used >= before or not number
        kept = (done if last else done.where(~F.col("open"))).drop("open")
        packed = kept if packed is None else packed.unionByName(kept)
        if last:
            break
        waiting, before = done.where("open").drop("open", "sequence_id", "offset"), dissolved
    if not ordered:
        return packed
    return (packed.join(items.select("place", "piece", "ids"), ["place", "piece"])
            .repartitionByRange("sequence_id").sortWithinPartitions("sequence_id", "offset"))
