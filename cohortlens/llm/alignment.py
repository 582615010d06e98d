"""Align the tokens of two tokenizers over a corpus, and count which ids go together.

Both tokenizers cut the same bytes, so each stretch between two neighbouring token ends
links one token of either side. How many documents hold an id pair linked is counted outside
memory: tasks sort the pair-document records of some millions of links, cut them by the first
id's low byte and keep them as compressed runs. A heap merges the runs of each part and counts
every pair. As pairs of the same first id follow each other, its highest count is known when
its last pair has passed. The totals go back to the runs they came from, which hold the records
that turn them into sums for each document. Only different pairs of a run are shuffled to be
counted, so an id that occurs in every document weighs no more than any other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import merge
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import stored
from cohortlens.llm.tokens import byte_encoder

PARTS = 256
NO_IDS = 0xFFFF  # stands for a word whose pieces don't give its text back
FACTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
RUNS = f"run long, documents array<struct<{FACTS.replace(' long', ':long').replace(' string', ':string')}>>, pairs array<binary>, links array<binary>"


class PairedEncoder:
    """Token ids of both vocabularies for a text after a space.

    No token of either reaches over a space that stands between other characters, so words are
    encoded one by one and kept, for ``remembered`` words at a time. Texts with other white space
    next to a space are encoded as a whole.
    """

    def __init__(self, ranks: str, pieces: str, remembered: int = 300_000):
        self._a = byte_encoder(ranks)
        self._b = sentencepiece.SentencePieceProcessor(model_file=pieces)
        names = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        if max(self._a.n_vocab, len(names)) >= NO_IDS:
            raise ValueError("ids of both vocabularies must fit 16 bits")
        self._bytes = [bytes([int(n[3:5], 16)]) if self._b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        self.length_a = np.array([len(self._a.decode_single_token_bytes(i)) for i in range(self._a.n_vocab)])
        self.length_b = np.array([len(b) for b in self._bytes])
        self._apart = not any("▁" in name.lstrip("▁") for name in names)
        self._odd = re.compile(r"^ | (?=\s|$)")
        self._known: dict[str, tuple[bytes, bytes]] = {}
        self._remembered = remembered

    def _encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        for text, b in zip(texts, self._b.encode(texts, num_threads=1), strict=True):
            if b"".join([self._bytes[i] for i in b]) != b" " + text.encode():
                b = [NO_IDS]
            yield np.array(self._a.encode_ordinary(" " + text), dtype=np.uint16).tobytes(), np.array(b, dtype=np.uint16).tobytes()

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the first and second vocabulary; none if the text is empty or doesn't come back from them."""
        if not text:
            a = b = b""
        elif not self._apart or self._odd.search(text):
            a, b = next(self._encode([text]))
        else:
            words = text.split(" ")
            if len(self._known) > self._remembered:
                self._known.clear()
            if new := [word for word in set(words) if word not in self._known]:
                self._known.update(zip(new, self._encode(new), strict=True))
            both = [self._known[word] for word in words]
            a, b = b"".join([x for x, _ in both]), b"".join([x for _, x in both])
        a, b = np.frombuffer(a, dtype=np.uint16), np.frombuffer(b, dtype=np.uint16)
        return (a[:0], b[:0]) if NO_IDS in b else (a, b)


@lru_cache(maxsize=2)
def paired_encoder(ranks: str, pieces: str) -> PairedEncoder:
    return PairedEncoder(ranks, pieces)


def _squeeze(numbers: np.ndarray) -> bytes:
    """32-bit numbers, compressed with equal bytes side by side."""
    return zstandard.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def _expand(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel()


# The decimal text of each id before a comma, before the other side's ids, and before the next group.
WRITTEN = [str(i).encode() + mark for mark in (b",", b"|", b";") for i in range(1 << 16)]


def _link(a: list[np.ndarray], b: list[np.ndarray], encoder: PairedEncoder) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Link the tokens of some texts: pairs (ids side by side in 32 bits) in order, the number of
    links and of groups for each text, and the digest of its groups."""
    ids_a, ids_b = np.concatenate(a), np.concatenate(b)
    ends_a, ends_b = encoder.length_a[ids_a].cumsum(), encoder.length_b[ids_b].cumsum()
    ended_a, ended_b = (np.zeros(ends_a[-1] + 1 if len(ends_a) else 1, dtype=bool) for _ in "ab")
    ended_a[ends_a], ended_b[ends_b] = True, True
    at = np.flatnonzero(ended_a | ended_b)  # each link ends where a token of either side ends
    before_a, before_b = ended_a[at].cumsum(), ended_b[at].cumsum()
    pairs = ids_a[before_a - ended_a[at]].astype(np.uint32) << np.uint32(16) | ids_b[before_b - ended_b[at]]
    common = ended_a[at] & ended_b[at]
    # In writing, the ids of the first side come before those of the second within each group.
    to_a, to_b = before_a[common], before_b[common]
    group = common.cumsum() - common
    text = np.empty(len(ids_a) + len(ids_b), dtype=np.int64)
    own = ended_a[at]
    text[np.arange(len(ids_a)) + np.append(0, to_b)[group[own]]] = ids_a + (common[own].astype(np.int64) << 16)
    own = ended_b[at]
    text[np.arange(len(ids_b)) + to_a[group[own]]] = ids_b + (common[own].astype(np.int64) << 17)
    size_a, size_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
    last = np.searchsorted(at, np.append(0, ends_a)[size_a.cumsum()], "right")
    links, groups = np.diff(last, prepend=0), np.diff(np.append(0, common.cumsum())[last], prepend=0)
    ends, digests = (size_a + size_b).cumsum(), []
    for end, size in zip(ends.tolist(), (size_a + size_b).tolist(), strict=True):
        written = b"".join([WRITTEN[i] for i in text[end - size : end].tolist()])[:-1]
        digests.append(hashlib.sha256(written).hexdigest() if size else "")
    return pairs, links, groups, digests


def _run(number: int, doc_ids: list, linked: list[tuple], sizes: list[tuple[int, int]]) -> pd.DataFrame:
    """A run of some documents: its different pairs with their number of documents, and the records
    (document and number of links) behind them, both cut into parts."""
    pairs, links, groups = (np.concatenate([x[i] for x in linked]) for i in range(3))
    # The low byte of the first id leads, and then its high byte and the second id.
    pairs = (pairs >> np.uint32(16) & np.uint32(255)) << np.uint32(24) | pairs >> np.uint32(24) << np.uint32(16) | pairs & np.uint32(0xFFFF)
    records, times = np.unique(pairs.astype(np.uint64) << np.uint64(32) | np.repeat(np.arange(len(links)), links).astype(np.uint64), return_counts=True)
    pair, first = np.unique((records >> np.uint64(32)).astype(np.uint32), return_index=True)
    count = np.diff(first, append=len(records))
    cuts = np.searchsorted(pair >> np.uint32(24), np.arange(PARTS + 1))
    record_cuts = np.append(first, len(records))[cuts]
    document = records.astype(np.uint32)
    packed = {"pairs": [], "links": []}
    for a, b, c, d in zip(cuts, cuts[1:], record_cuts, record_cuts[1:], strict=False):
        packed["pairs"].append(_squeeze(np.concatenate([np.diff(pair[a:b], prepend=np.uint32(0)), count[a:b]])))
        packed["links"].append(_squeeze(np.concatenate([np.diff(document[c:d], prepend=np.uint32(0)), times[c:d]])))
    digests = [digest for x in linked for digest in x[3]]
    facts = [{"doc_id": i, "n_a": a, "n_b": b, "n_groups": int(g), "n_links": int(n), "groups_sha256": digest}
             for i, (a, b), g, n, digest in zip(doc_ids, sizes, groups, links, digests, strict=True)]
    return pd.DataFrame([{"run": number, "documents": facts} | packed])


def _runs(documents: DataFrame, ranks: str, pieces: str, size: int) -> DataFrame:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, number = paired_encoder(ranks, pieces), (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        doc_ids, linked, sizes, tokens, waiting, total = [], [], [], 0, ([], []), 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                a, b = encoder.encode(text or "")
                waiting[0].append(a)
                waiting[1].append(b)
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                sizes.append((len(a), len(b)))
                tokens += len(a)
                if tokens >= size // 16 or len(waiting[0]) >= 4096:
                    linked.append(_link(*waiting, encoder))
                    total, tokens, waiting = total + len(linked[-1][0]), 0, ([], [])
                    if total >= size:
                        yield _run(number, doc_ids, linked, sizes)
                        number, doc_ids, linked, sizes, total = number + 1, [], [], [], 0
        if waiting[0]:
            linked.append(_link(*waiting, encoder))
        if linked:
            yield _run(number, doc_ids, linked, sizes)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(encode, RUNS)


def _count(key: tuple, runs: pd.DataFrame) -> pd.DataFrame:
    """Merge the runs of one part, and give each run the totals of its pairs; the top bit marks
    the highest count of a first id."""
    halves = [np.split(_expand(data), 2) for data in runs["pairs"]]
    sorted_runs = [(np.cumsum(steps, dtype=np.uint32), counts) for steps, counts in halves]
    pairs, totals = [], []
    records = merge(*(zip(pair.tolist(), count.tolist(), strict=True) for pair, count in sorted_runs), key=itemgetter(0))
    for _, side in groupby(records, key=lambda record: record[0] >> 16):
        start, highest = len(pairs), 0
        for pair, same in groupby(side, key=itemgetter(0)):
            total = sum(count for _, count in same)
            pairs.append(pair)
            totals.append(total)
            highest = max(highest, total)
        totals[start:] = [total | 1 << 63 if total == highest else total for total in totals[start:]]
    pairs, totals = np.array(pairs, dtype=np.uint32), np.array(totals, dtype=np.uint64)
    found = [totals[np.searchsorted(pairs, pair)] for pair, _ in sorted_runs]
    return pd.DataFrame({"run": runs["run"], "part": key[0], "totals": [zstandard.compress(x.tobytes(), 3) for x in found]})


def _add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn the totals of a run's pairs into sums over the links of each document."""
    for batch in batches:
        for row in batch.itertuples(index=False):
            out = pd.DataFrame(list(row.documents))
            best, sums = np.zeros(len(out), dtype=np.int64), np.zeros(len(out), dtype=np.int64)
            for part in row.parts:
                totals = np.frombuffer(zstandard.decompress(part["totals"]), dtype=np.uint64)
                counts = np.split(_expand(row.pairs[part["part"]]), 2)[1]
                steps, times = np.split(_expand(row.links[part["part"]]), 2)
                document, totals = np.cumsum(steps, dtype=np.uint32), np.repeat(totals, counts)
                np.add.at(best, document, times * (totals >> np.uint64(63)).astype(np.int64))
                np.add.at(sums, document, times * (totals & np.uint64(2**63 - 1)).astype(np.int64))
            yield out.astype({"doc_id": "Int64"}).assign(n_best=best, count_sum=sums)


def align_tokens(documents: DataFrame, ranks: str, pieces: str, run_links: int = 8_000_000) -> DataFrame:
    """Link the tokens that two vocabularies cut from each text of ``documents`` (doc_id, text).

    ``ranks`` is a ``.tiktoken`` file and ``pieces`` a SentencePiece model; both encode the text after
    a space. Per row: doc_id, n_a and n_b (tokens), n_groups (stretches between common token ends),
    n_links (overlapping tokens), groups_sha256 (of the groups' ids), n_best (links whose pair is in
    as many documents as any pair of its first id) and count_sum (over links, documents with that pair).
    A null or empty text, or one that its pieces don't give back, has no tokens: zeros and an empty
    digest. Repeated rows count each for itself. A task holds the records of ``run_links`` links.
    """
    runs = stored(_runs(documents, ranks, pieces, run_links), "token-pairs")
    totals = (runs.select("run", F.posexplode("pairs").alias("part", "pairs"))
              .groupBy("part").applyInPandas(_count, "run long, part int, totals binary")
              .groupBy("run").agg(F.collect_list(F.struct("part", "totals")).alias("parts")))  # 256 for each run
    return runs.join(totals, "run").select("documents", "pairs", "links", "parts").mapInPandas(_add_up, f"{FACTS}, n_best long, count_sum long")
