import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessellate.llm import token_alignment
from tessellate.llm.token_alignment import align_tokens, encode_texts, tokenizer_files

# Made-up texts: odd spacing, control strings, other scripts, a piece marker, characters without a piece.
TEXTS = ["The cat sat.", "", None, "  two  spaces\n\nand\ttabs ", "<|endoftext|> </s> <s>", "naïve café Straße", "日本語のテキスト 🎉🎉",
         "a ▁ marker", "\x00null", "The cat sat.", "xxxxxxxxxxxxxx" * 40, "ererthinthe andthou 12345 re-entry don't", " ", "𒀀𒀀"]


def token_bytes():
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_files()[1])
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letter = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}

    def encode(text):
        if not text:
            return [], []
        a = [(i, bytes(letter[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text)]
        data = (" " + text).encode()
        return (a, b) if b"".join(t for _, t in a) == b"".join(t for _, t in b) == data else ([], [])

    return encode


def spans(tokens):
    at, out = 0, []
    for i, data in tokens:
        out.append((i, at, at + len(data)))
        at += len(data)
    return out


def expected(texts):
    encode = token_bytes()
    sides = [tuple(spans(s) for s in encode(t)) for t in texts]
    linked = [[(i, j) for i, s, e in a for j, u, v in b if s < v and u < e] for a, b in sides]
    pairs = Counter(p for links in linked for p in links)
    best = {}
    for (_, j), n in pairs.items():
        best[j] = max(best.get(j, 0), n)
    out = []
    for (a, b), links in zip(sides, linked, strict=True):
        cuts = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = ["|".join(",".join(str(i) for i, _, e in side if lo < e <= hi) for side in (a, b)) for lo, hi in zip([0, *cuts], cuts)]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        out.append((len(a), len(b), len(groups), len(links), sum(pairs[p] == best[p[1]] for p in links), sum(pairs[p] for p in links), digest))
    return out


@pytest.mark.parametrize("frequent", [None, 20])
def test_equals_comparing_all_tokens(spark, monkeypatch, frequent):
    if frequent:
        monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
        monkeypatch.setattr(token_alignment, "HELD_PAIRS", 10)
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_links int").repartition(3)
    got = align_tokens(encode_texts(df, *tokenizer_files()), *tokenizer_files()).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == expected(TEXTS)
    assert sum(r["n_links"] > 0 for r in got) == len(TEXTS) - 3


def test_ids_may_be_null_repeated_or_absent(spark):
    rows = [(None, "same text"), (4, "same text"), (4, "same text"), (5, None)]
    files = tokenizer_files()
    got = align_tokens(encode_texts(spark.createDataFrame(rows, "doc_id long, text string"), *files), *files)
    assert len({tuple(r)[1:] for r in got.where("n_links > 0").select("doc_id", "n_groups", "count_sum").collect()}) == 1
    assert got.count() == 4 and align_tokens(encode_texts(spark.createDataFrame([], "doc_id long, text string"), *files), *files).count() == 0


def test_packed_ids_read_back(spark):
    files = tokenizer_files()
    row = encode_texts(spark.createDataFrame([(1, "The cat sat.")], "doc_id long, text string"), *files).first()
    assert [i for i, _ in token_bytes()("The cat sat.")[0]] == list(memoryview(bytes(row["first"])).cast("H"))
