"""Token alignment, shared lines and collocations against brute force on small made-up texts."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from staffcast.llm import alignment, collocations, linededup, queries

SCHEMA = "doc_id long, text string, lang string, n_lines int, n int"


def frame(spark, rows):
    """Rows of ``(doc_id, text, lang)`` with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, 7, 7) for row in rows], SCHEMA)


def expected_phrases(rows, top):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang, text = lang or "und", "".join(c.lower() if c.isascii() else c for c in text or "")
        for c in ".,;:!?\n\x0b\x0c\r":
            text = text.replace(c, "\0")
        for piece in text.split("\0"):
            found = [w for w in piece.replace("\t", " ").split(" ") if w]
            words[lang] += len(found)
            counts[lang].update(tuple(found[i : i + m]) for m in range(1, 5) for i in range(len(found) - m + 1))
    out = []
    for lang, f in counts.items():
        good = {p: a for p, a in f.items() if len(p) > 1 and a >= 30}
        rows = []
        for p, a in good.items():
            around = [b for q, b in good.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * b >= 80 * a for b in around):
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top", [2000, 7])
def test_collocations_equal_brute_force(spark, top):
    pick = random.Random(3)
    vocabulary = ["the", "The", "cat", "sat", "é", "on", "a-b", "mat", "of", "x" * 40]
    rows = [(i, "".join(pick.choice(vocabulary) + pick.choice([" ", " ", " ", "\t ", ". ", "\n", "\r"]) for _ in range(pick.randint(0, 60))), pick.choice(["en", "en", "de", None])) for i in range(300)]
    rows += [(900, None, "en"), (901, "", None), (902, "one", "fr"), (903, " ...\n", "fr")] + [(1000 + i, "new york city hall", "en") for i in range(40)]
    found = sorted(map(tuple, collocations.collocations(frame(spark, rows), top).collect()))
    assert found == expected_phrases(rows, top)


def test_collocations_of_a_text_longer_than_a_chunk(spark):
    rows = [(1, "red green blue " * 60000, "en"), (2, "w" * 700000 + " red", "en")]
    assert sorted(map(tuple, collocations.collocations(frame(spark, rows)).collect())) == expected_phrases(rows, 2000)


def test_collocations_of_an_empty_table(spark):
    assert collocations.collocations(frame(spark, [])).collect() == []


def test_suffixes_are_grouped_by_their_first_rare_word():
    ids = np.array([5, 6, 7, 5, 6, 8], np.uint64)
    rows = collocations._suffixes(ids, np.zeros(6, np.int64), 6, np.array([5, 6], np.uint64)).to_pydict()
    named = {tuple(w): n % 8 for *w, n in zip(*rows.values())}
    assert named == {(5, 6, 7, 5): 3, (6, 7, 5, 6): 2, (7, 5, 6, 8): 1, (5, 6, 8, 0): 3, (6, 8, 0, 0): 2}


def expected_lines(rows, least):
    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\x0b\x0c\r"))

    held = Counter(k for _, text, _ in rows for k in {key(line) for line in (text or "").split("\n")} if k)
    out = {}
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if held[key(line)] < least]
        out[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


def test_shared_lines_equal_brute_force(spark):
    pick = random.Random(5)
    lines = ["Menu", " menu\t", "MENU\r", "", "  ", "É", "é", " x", "own", "Imprint", "a|b"]
    rows = [(i, "\n".join(pick.choice(lines) if pick.random() < 0.6 else f"line {i} {j}" for j in range(pick.randint(1, 30))), "en") for i in range(60)]
    rows += [(100, None, None), (101, "", None), (102, "rare\n" * 50, None), (103, "Menu", None), (104, "\n", None)]
    docs = frame(spark, rows)
    kept = linededup.apply_bitmaps(docs, linededup.keep_bitmaps(docs))
    assert kept.columns == ["doc_id", "text", "lang", "n", "n_lines", "n_lost"]
    assert {r.doc_id: (r.n_lines, r.n_lost, r.text) for r in kept.collect()} == expected_lines(rows, 10)


def test_bitmaps_hold_runs_of_kept_lines(spark):
    rows = [(i, f"top\na{i}\nb{i}\nend\nc{i}", None) for i in range(10)] + [(50, "own", None)]
    found = {r.doc_id: (r.n_lost, [tuple(run) for run in r.keep]) for r in linededup.keep_bitmaps(frame(spark, rows)).collect()}
    assert found == {i: (2, [(1, 2), (4, 1)]) for i in range(10)}
    assert linededup.keep_bitmaps(frame(spark, [])).collect() == []


ODD_TEXTS = [
    "The quick brown fox", "", None, " ", "  two  spaces ", "<|endoftext|> and </s> are text", "naïve café 東京 🙂", "tab\tand\nline\r\n",
    "▁ is no space", "12345 67890", "a" * 3000, "\x00\x01", "ﬁ ligature and   space", "The quick brown fox",
]


def expected_alignment(texts):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    tokenizer.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_path(queries.PIECE_MODEL))
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    groups = []
    for text in texts:
        found = []
        a = [(i, bytes(byte[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()) for i in (model.encode(text) if text else []) for p in [model.id_to_piece(i)]]
        if text and b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
            while a:
                left, right = [a.pop(0)], [b.pop(0)]
                while (n := sum(len(t) for _, t in left)) != (m := sum(len(t) for _, t in right)):
                    (left if n < m else right).append((a if n < m else b).pop(0))
                found.append(([i for i, _ in left], [i for i, _ in right]))
        groups.append(found)
    counts = Counter((x[-1], y[-1]) for found in groups for x, y in found)
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    out = []
    for found in groups:
        links = [(x[-1], y[-1]) for x, y in found]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in found)
        out.append((sum(len(x) for x, _ in found), sum(len(y) for _, y in found), len(found), len(links),
                    sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), hashlib.sha256(text.encode()).hexdigest() if found else ""))
    return out


def test_alignment_equals_brute_force(spark, sf001):
    texts = ODD_TEXTS + [r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("text").collect()]
    docs, paths = frame(spark, [(i, t, "en") for i, t in enumerate(texts)]), (queries.tokenizer_path(), queries.tokenizer_path(queries.PIECE_MODEL))
    found = sorted(map(tuple, alignment.alignment_report(docs, *paths).collect()))
    assert [row[1:] for row in found] == expected_alignment(texts)
    lists = sorted(map(tuple, alignment.align_tokens(docs, *paths).collect()))
    assert [(len(a), len(b), len(x)) for _, a, b, x, y in lists] == [row[1:4] for row in found]
    assert all((sum(x), sum(y)) == (len(a), len(b)) for _, a, b, x, y in lists)


def test_alignment_without_tokens(spark):
    paths = queries.tokenizer_path(), queries.tokenizer_path(queries.PIECE_MODEL)
    for rows in ([], [(1, None, None), (1, None, None)]):
        assert [tuple(r) for r in alignment.alignment_report(frame(spark, rows), *paths).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)


def test_pointers_reach_the_last_token_of_their_group():
    ends_a, ends_b = np.array([2, 4, 6, 7, 9]), np.array([1, 3, 5, 7, 8, 9])
    last_a, last_b = alignment.last_tokens(ends_a, ends_b)
    assert last_a.tolist() == [3, 3, 3, 3, 4] and last_b.tolist() == [3, 3, 3, 3, 4, 4]
