import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cohortlens.llm import rangecoder
from cohortlens.llm.packing import PIECES, best_fit, least_sequences, pack, pieces
from cohortlens.llm.tokenfiles import read_token_files, write_token_files
from cohortlens.llm.tokens import byte_encoder, word_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = ["", "Σας ΟΔΟΣ İstanbul ﬁ é", "it's I'LL 1234 ½² ...,!", "a\0b \0", "\x1c x\x85y", "<|endoftext|> </w> 中文 字", "🙂 ok,", "  a   b \n \n c "]


def reference(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, name))
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_encoders_agree_with_the_tokenizers_library(corpus):
    texts = [*ODD, *(t or "" for t in corpus)]
    words, letters = word_encoder(f"{FOLDER}/word_bpe_49k.json"), byte_encoder(f"{FOLDER}/byte_bpe_50k.tiktoken")
    assert [np.frombuffer(words.encode(t), dtype=np.uint16).tolist() for t in texts] == reference("word_bpe_49k.json", texts)
    assert [letters.encode_ordinary(t) for t in texts] == reference("byte_bpe_50k.json", texts)


@pytest.mark.parametrize("ids", [[], [5], [7] * 5000, [65535, 0] * 3000, np.random.default_rng(1).integers(0, 65536, 5000),
                                 np.random.default_rng(1).zipf(1.3, 9000) % 49_000])
def test_range_coder_round_trip(ids):
    ids = np.array(ids, dtype=np.uint16)
    coded = rangecoder.encode(ids)
    assert np.array_equal(rangecoder.decode(len(ids), **coded), ids)


def test_damaged_block_is_an_error():
    coded = rangecoder.encode(np.arange(5000, dtype=np.uint16))
    damaged = bytearray(coded["payload"])
    damaged[len(damaged) // 3] ^= 255  # corrupted on purpose
    with pytest.raises(ValueError, match="damaged"):
        rangecoder.decode(5000, **coded | {"payload": bytes(damaged)})


def test_token_files_hold_the_corpus_in_order(spark, corpus, documents, empty, scratch):
    table = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string").repartition(3)
    write_token_files(table, f"{scratch}/ids", f"{FOLDER}/word_bpe_49k.json")
    expected, start = [], 0
    for i, ids in enumerate(reference("word_bpe_49k.json", corpus)):
        ids = np.array([*ids, 2], dtype="<u4")
        expected.append((i, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, read_token_files(spark, f"{scratch}/ids").collect())) == expected
    for name, rows in (("odd", documents), ("empty", empty)):
        write_token_files(rows, f"{scratch}/{name}", f"{FOLDER}/word_bpe_49k.json")
        assert read_token_files(spark, f"{scratch}/{name}").count() == rows.count()


def test_packing_places_every_piece(documents, empty):
    ranks = f"{FOLDER}/byte_bpe_50k.tiktoken"
    packed = pack(pieces(documents, ranks), group_size=20).toPandas()
    assert packed["piece"].eq(0).sum() == documents.count()
    assert packed["length"].between(1, 2048).all()
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 2048
    assert packed["sequence_id"].nunique() <= -(-packed["length"].sum() // 2048) + 1
    assert pack(pieces(empty, ranks)).count() == 0


def test_pieces_agree_with_the_tokenizers_library(spark, corpus):
    table = spark.createDataFrame(list(enumerate(corpus)), "doc_id long, text string")
    found = pieces(table, f"{FOLDER}/byte_bpe_50k.tiktoken").toPandas().sort_values(["doc_id", "piece"])
    expected = []
    for i, ids in enumerate(reference("byte_bpe_50k.json", corpus)):
        ids = np.array([*ids, 0], dtype="<u4")
        cuts = [0, *range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)]
        expected += [(i, n, a, b - a, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
    assert list(found.itertuples(index=False, name=None)) == expected


def test_packing_keeps_the_training_order(spark, corpus, scratch):
    # Every text comes up several times; the table is written in training order, over several files.
    texts = [corpus[i * 7 % len(corpus)] for i in range(1500)]
    table = spark.createDataFrame([(i * 7 % len(corpus), t, i) for i, t in enumerate(texts)], "doc_id long, text string, at long")
    table.repartitionByRange(12, "at").sortWithinPartitions("at").write.parquet(f"{scratch}/ordered")
    packed = pack(pieces(spark.read.parquet(f"{scratch}/ordered"), f"{FOLDER}/byte_bpe_50k.tiktoken", ordered=True), group_size=200)
    packed = packed.toPandas()
    assert packed["sequence_id"].is_monotonic_increasing
    order = packed.groupby("sequence_id")["place"].agg(["min", "max"])
    assert order["min"].is_monotonic_increasing
    assert (order["max"] - order["min"] <= 200).mean() > 0.9
    for _, sequence in packed.groupby("sequence_id"):
        assert list(sequence["offset"]) == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 2048
    assert packed["sequence_id"].nunique() <= 1.01 * least_sequences(packed["length"].to_numpy(), 2048) + 1
    read = packed.sort_values(["place", "piece"]).groupby("place")["ids"]
    assert [np.concatenate(list(ids)).tolist() for _, ids in read] == [[*ids, 0] for ids in reference("byte_bpe_50k.json", texts)]


def test_packing_goes_on_while_sequences_are_saved(spark):
    items = spark.createDataFrame([(i, 0, 0, 10, 0) for i in range(3000)], PIECES)
    packed = pack(items, capacity=100, group_size=15).toPandas()
    assert sorted(packed["doc_id"]) == list(range(3000))
    assert packed.groupby("sequence_id")["length"].sum().max() <= 100
    assert packed["sequence_id"].nunique() <= 303  # 300 would do


def test_bound_and_best_fit():
    assert least_sequences(np.array([6, 6, 6]), 10) == 3  # 18 tokens would fit into two, three halves don't
    assert least_sequences(np.array([], dtype=int), 10) == 0
    sequence, offset, room = best_fit(np.array([6, 4, 7, 3]), 10)
    assert sequence.tolist() == [1, 1, 0, 0]
    assert offset.tolist() == [0, 6, 0, 7]
    assert room.tolist() == [0, 0]
