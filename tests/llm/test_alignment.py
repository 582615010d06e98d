import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from cohortlens.llm.alignment import align_tokens, paired_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"
ODD = ["  two  spaces ", "a \n b\n\nc", "tab\tand no-break   em", "▁ real block", "", None, " ", "it's <s> </s> <|endoftext|>",
       "中文 字 🙂", "a\0b \0", "naïve ﬁ ½ 1234567", "x", "  y", "é é"]


def expected(texts):
    """All overlapping pairs of tokens, found token by token."""
    first = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    facts, pairs, held = [], [], Counter()
    for text in texts:
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            a = b = []
        spans = []
        for side in (a, b):
            at = 0
            spans.append([(i, at, at := at + len(x)) for i, x in side])
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        common = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
        groups = ["|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in spans)
                  for start, end in zip([0, *common], common, strict=False)]
        facts.append((len(a), len(b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
        pairs.append(links)
        held.update(set(links))
    top = defaultdict(int)
    for (i, _), n in held.items():
        top[i] = max(top[i], n)
    return [(*f, sum(held[p] == top[p[0]] for p in links), sum(held[p] for p in links)) for f, links in zip(facts, pairs, strict=True)]


@pytest.mark.parametrize("run_links", [300, 8_000_000])
def test_links_match_a_search_token_by_token(spark, corpus, run_links):
    texts = [*ODD, *(t and t[:3000] for t in corpus)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = sorted(map(tuple, align_tokens(table, *FILES, run_links).collect()))
    assert [row[1:] for row in found] == expected(texts)


def test_words_are_encoded_as_whole_texts_are(corpus):
    encoder = paired_encoder(*FILES)
    for text in [t for t in (*ODD, *corpus) if t]:
        a, b = next(encoder._encode([text]))
        kept = encoder.encode(text)
        assert [x.tobytes() for x in kept] == ([a, b] if b != b"\xff\xff" else [b"", b""])


def test_odd_and_empty_tables(documents, empty):
    rows = align_tokens(documents, *FILES)
    assert rows.count() == documents.count()
    assert align_tokens(empty, *FILES).count() == 0
