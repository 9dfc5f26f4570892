"""Near copies, benchmark leaks and repeated passages against brute-force versions."""

import itertools
import random
import re
from collections import Counter

import pytest

from staffcast.llm import decontaminate, neardup, repeats

SCHEMA = "doc_id long, text string, lang string, component long"


def words(text):
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def grams(text):
    w = words(text)
    return [tuple(w[k : k + 5]) for k in range(len(w) - 4)] if len(w) >= 5 else [tuple(w)] * bool(w)


@pytest.fixture(scope="module")
def rows():
    """Random texts with exact copies, edited copies, a shared passage and odd ones."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(400)] + ["Über", "a", "b"]
    write = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    base, passage = write(120), write(45)
    texts = [" ".join(write(rng.randint(1, 90))) for _ in range(60)]
    for edits in range(40):
        copy = list(base)
        for _ in range(edits % 9):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        texts.append("\n".join([" ".join(copy[:60]), " ".join(copy[60:])]))
    texts += [" ".join(write(30) + passage + write(20)) for _ in range(12)]
    texts += [None, "", " \n\t ", "one", "One", "x y z", "ab " * 200, "ab " * 200, "z" * 3000]
    rng.shuffle(texts)
    return [(i * 3, text, "en", None) for i, text in enumerate(texts)], " ".join(passage)


def test_near_duplicates(spark, rows):
    docs, _ = rows
    sets = {i: set(grams(text)) for i, text, *_ in docs}
    root = {i: i for i in sets}
    find = lambda i: i if root[i] == i else find(root[i])
    for a, b in itertools.combinations(sets, 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    got = {r["doc_id"]: r for r in neardup.near_duplicates(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert {i: (len(sets[i]), find(i), find(i) == i) for i in sets} == {
        i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()
    }


def test_posterior_keeps_pairs_at_the_threshold():
    assert neardup.fewest_matches(128) < 128 * 0.6
    assert neardup.fewest_matches(16) <= 3


def test_benchmark_leaks(spark, rows):
    docs, passage = rows
    items = [(1, passage), (2, None), (3, ""), (4, "never seen in any of these texts at all"), (5, passage)]
    found = decontaminate.contaminated(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(items, "item_id int, text string"))
    want = {(i, item) for i, text, *_ in docs if text and passage in text for item in (1, 5)}
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want


def test_edited_leak_is_measured_exactly(spark):
    item = [f"t{k}" for k in range(40)]
    edited = [*item[:20], "changed", *item[21:]]
    docs = spark.createDataFrame([(1, " ".join(["x"] * 9 + edited + ["y"] * 9))], "doc_id long, text string")
    (row,) = decontaminate.contaminated(docs, spark.createDataFrame([(7, " ".join(item))], "item_id int, text string")).collect()
    a, b = Counter(grams(" ".join(item))), Counter(grams(" ".join(edited)))
    assert row["similarity"] == pytest.approx(sum((a & b).values()) / sum((a | b).values()))
    assert (row["start_word"], row["n_words"]) == (9, 40)


def test_repeated_passages(spark, rows):
    docs, _ = rows
    seen, want = set(), {}
    for i, text, *_ in docs:
        data = (text or "").encode()
        covered = bytearray(len(data))
        for k in range(len(data) - 99):
            window = data[k : k + 100]
            if window in seen:
                covered[k : k + 100] = b"\1" * 100
            seen.add(window)
        want[i] = bytes(b for b, c in zip(data, covered) if not c)
    got = {r["doc_id"]: r for r in repeats.remove_repeats(spark.createDataFrame(docs, SCHEMA)).collect()}
    assert {i: bytes(r["kept"]) for i, r in got.items()} == want
    for i, row in got.items():
        assert row["n_bytes"] - sum(s["end"] - s["start"] for s in row["spans"]) == len(want[i])
        assert all(a["end"] < b["start"] for a, b in itertools.pairwise(row["spans"]))


def test_passage_that_a_third_of_the_documents_share(spark):
    """A large group is dealt over tasks; its first member alone keeps the passage."""
    notice = " ".join(f"shared{k}" for k in range(30))
    docs = [(k, f"{k * k:>60} {notice} {k * 7:<60}" if k % 3 == 2 else f"text {k}") for k in range(1800)]
    got = {r["doc_id"]: bytes(r["kept"]).decode() for r in repeats.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert len(got) == len(docs)
    for k, text in docs:
        assert (notice in got[k]) == (k == 2)
        assert k % 3 == 2 or got[k] == text


def test_long_text_in_pieces(spark, monkeypatch):
    """Pieces of a long text meet without losing a window."""
    unit = "".join(chr(97 + (k * k) % 23) for k in range(400))
    text = "".join(f"{k}{unit}" for k in range(2000))  # longer than one chunk
    (row,) = repeats.remove_repeats(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    seen, covered = set(), bytearray(len(text))
    for k in range(len(text) - 99):
        if text[k : k + 100] in seen:
            covered[k : k + 100] = b"\1" * 100
        seen.add(text[k : k + 100])
    assert len(row["kept"]) == len(text) - sum(covered)


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert neardup.near_duplicates(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert decontaminate.contaminated(none, spark.createDataFrame([(1, "a b c d e f")], "item_id int, text string")).count() == 0
    assert decontaminate.contaminated(none, spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_best_window_between_aligned_places(spark):
    """A made-up item with both ends replaced and two words put into its middle."""
    item = [f"w{k}" for k in range(46)]
    text = ["before", "x", *item[1:23], "i", "j", *item[23:45], "y", "after"]
    docs = spark.createDataFrame([(1, " ".join(text))], "doc_id long, text string")
    found = decontaminate.contaminated(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string"))
    assert [tuple(r) for r in found.collect()] == [(1, 7, 2, 46, 0.75)]
