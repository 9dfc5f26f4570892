"""Quality, personal data, toxicity, pages, URLs, packing and chat on small rows."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staffcast.llm import chat, html, packing, pii, quality, queries, toxicity, urls
from staffcast.llm.tokens import load_tokenizer


def test_quality_counts(spark):
    good = " ".join(f"wor{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(80))
    texts = [None, "", " \x0b\n", "a b c a b c a b c", f"{good}\n\nx\nx\n x\nx", good.upper(), good.replace(" ", " | "), good]
    rows = [(i, t, 5) for i, t in enumerate(texts)]
    got = {r["doc_id"]: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id int, text string, n_words int")).collect()}
    assert [got[i]["n_words"] for i in range(5)] == [0, 0, 0, 9, 84]
    assert (got[3]["n_repeat_words"], got[4]["n_dup_lines"], got[4]["n_repeat_words"]) == (9, 2, 4)
    assert [got[i]["kept"] for i in range(8)] == [False] * 4 + [True, False, False, True]


def test_cascade_order_changes_no_verdict(spark):
    rows = spark.createDataFrame([(k, "A b! 1 " * k) for k in range(1, 60)], "doc_id int, text string")
    verdicts = [
        {r[0]: r[1] for r in quality.judge_quality(rows, dict(order)).select("doc_id", "kept").collect()}
        for order in (quality.RULES.items(), reversed(quality.RULES.items()))
    ]
    assert verdicts[0] == verdicts[1]


def test_known_entities_match_plain_patterns(spark):
    """Made-up fragments put together at random, against Python's own matcher."""
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    rng = random.Random(3)
    parts = ["a", "b.", "@", "1", "12", "255", "256", ".", "-", " ", "+1", "é😀", "(", ")", "4111111111111111", "4111 1111-1111 1111", "a@b.c", "1.2.3.4", "%"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(400)] + [(900, None), (901, "a" * 50_000 + "1" * 50_000)]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"]: r for r in found.collect()}
    octets = lambda m: all(int(x) < 256 for x in m.split("."))
    for i, text in rows[:400]:
        for kind, check in (("email", lambda m: True), ("ip", octets)):
            want = [(m.start(), m.end()) for m in re.finditer(patterns[kind], text) if check(m[0])]
            assert [(s["start"], s["end"]) for s in got[i][kind]] == want
        cards = [(m.start(), m.end()) for m in re.finditer(patterns["card"], text) if 16 <= len(re.sub(r"\D", "", m[0])) <= 19 and luhn(m[0])]
        assert [(s["start"], s["end"]) for s in got[i]["card"]] == cards
        phones = [(m.start(), m.end()) for m in re.finditer(patterns["phone"], text) if 8 <= len(re.sub(r"\D", "", m[0])) <= 15]
        assert [(s["start"], s["end"]) for s in got[i]["phone"]] == phones
    assert any(got[i]["card"] for i in range(400)) and any(got[i]["phone"] for i in range(400))
    assert not any(got[900][kind] for kind in pii.PATTERNS)


def luhn(match):
    digits = [int(c) for c in re.sub(r"\D", "", match)][::-1]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_a_text_full_of_numbers(spark):
    """Made-up addresses: places stay right, and the time does not grow with the square of their number."""
    text = " ".join(f"10.0.{k % 256}.{k % 7}" for k in range(80_000))
    found = pii.find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).select("ip").first()[0]
    assert [(s["start"], s["end"]) for s in found] == [(m.start(), m.end()) for m in re.finditer(r"\S+", text)]
    redacted = pii.redact(spark.createDataFrame([(1, text, 1, 2, 3)], "doc_id long, text string, spans int, row int, _spans int")).first()
    assert redacted["text"] == " ".join(["[ip]"] * 80_000) and redacted["_spans"] == 3


def test_found_identifiers_teach_patterns(spark):
    """Made-up contacts: a number behind a label that only stands before numbers found earlier."""
    rows = [(k, f"please dial +1 555 0101{k:04d} now") for k in range(80)]
    rows += [(100 + k, f"please dial 55501{k:04d}9 now, ticket: 55501{k:04d}9") for k in range(20)] + [(500, "ticket: 7770001112")]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 500").first()
    assert [s["match"] for s in found["other"]] == ["7770001112"]


def test_contexts_reveal_unseen_identifiers(spark):
    """Made-up contacts: numbers behind the label of known phones are found, years are not."""
    rows = [(k, f"please dial +1 (555) 010-{k:04d} or write to user{k}@example.com in 2019 now") for k in range(20)]
    rows += [(50, "please dial 5550109999 today"), (51, "in 2020 and in 20210304 again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: [s["match"] for s in r["other"]] for r in pii.find_personal_data(docs).collect()}
    assert got.pop(50) == ["5550109999"]
    assert not any(got.values())
    text = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert text[50] == "please dial [other] today"
    assert text[3] == "please dial [phone] or write to [email] in 2019 now"


def test_addresses_without_digits_teach_contexts(spark):
    """Made-up contacts: a number behind the word that stands before addresses is found."""
    rows = [(k, f"the account {chr(97 + k) * 4}@example.com is closed") for k in range(20)] + [(50, "the account 5550109999 is closed")]
    found = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id = 50").collect()
    assert [s["match"] for s in found[0]["other"]] == ["5550109999"]


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = queries.toxicity_scores(spark, folder).join(queries.read(spark, folder, "labels"), "doc_id").where("held_out")
    rates = scores.groupBy("toxic").agg(F.avg("predicted")).collect()
    rates = dict(map(tuple, rates))
    assert rates[1] > 0.8 and rates[0] < 0.02


def test_toxicity_without_examples(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int")
    assert {tuple(r) for r in toxicity.score_toxicity(docs, labels).collect()} == {(1, 0.0, 0), (2, 0.0, 0)}


PAGE = """<html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body><nav><a href="/">Home</a></nav>
<div class="cookie-notice">This site uses cookies to give everybody the very best experience that money can buy.</div>
<article><h1>Fish &amp; chips</h1><p>Salt <b>and</b>
 vinegar.<br><p>Yes.</p><div id="comments"><p>I never liked fish and I never will, whatever anybody says.</p></div></article>
<aside>More</aside><footer>&copy; us</footer>"""


def test_main_text():
    assert html.main_text(PAGE) == "Fish & chips\nSalt and vinegar.\nYes."
    assert html.main_text(None) == html.main_text("") == html.main_text("<nav>x</nav>") == ""


@pytest.mark.parametrize("wrapper", ['div class="site has-sidebar"', 'div class="page no-comments"', 'div class="header-fixed"', 'form id="page"'])
def test_marks_of_a_wrapper_spare_the_article(wrapper):
    extras = '<div class="related-posts"><article>Another story that you may like to read after this one.</article></div><div id="comments"><article>First!</article></div>'
    article = f"<article class='post tag-social'><h1>Fish</h1><p>{'Salt and vinegar. ' * 9}</p></article>"
    text = f"Fish\n{('Salt and vinegar. ' * 9).strip()}"
    assert html.main_text(f"<{wrapper}>{article}</{wrapper.split()[0]}>{extras}") == text
    assert html.main_text(f"<{wrapper}><main>{article}</main>{extras}</{wrapper.split()[0]}>") == text


@pytest.mark.parametrize(
    "hidden",
    ['<svg class="i"/>', '<svg class="i">', "<button-bar></button-bar>", "<button>", "<select>", '<object data="x">', '<iframe src="x">', "<svg><path/></svg>", "<button>Buy</button>"],
)
def test_hidden_elements_end_where_they_close(hidden):
    page = f"<article><p>One</p>{hidden}<p>Two</p><button>Send</button><p>Three</p></article>"
    assert html.main_text(page) == "One\nTwo\nThree"
    assert html.main_text(f"{hidden}<article>All</article>") == "All"
    assert html.main_text("<article>All</article><script>var unfinished = 1") == "All"


def test_url_rules_and_templates(spark):
    rows = [(1, "http://WWW.Example.com/en/1?x"), (2, "https://a.example.com/en/2"), (3, "no url"), (4, None), (5, "http://x.net/es/9#a"), (6, "http://xnet/es/1"), (7, "http://b.com")]
    got = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), queries.URL_RULES).collect()}
    assert [got[k]["rule"] for k in range(1, 8)] == ["www.example.com/en/", "example.com/en/", None, None, "net/es/", None, None]
    assert [(got[k]["host"], got[k]["path"]) for k in (1, 3, 4, 7)] == [("www.example.com", "/en/1"), ("", ""), ("", ""), ("b.com", "")]
    assert [got[k]["verdict"] for k in range(1, 8)] == ["allow", "block", "allow", "allow", "block", "allow", "allow"]


def test_templates_learn_from_examples(spark):
    """Unlabelled URLs follow the labelled ones of their template."""
    rows = [(k, f"http://h.org/{'bad' if k % 2 else 'good'}/{k}") for k in range(60)]
    rules = [("block", "h.org", f"/bad/{k}") for k in (1, 3, 5)] + [("allow", "h.org", "/good/2")]
    got = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert got[7]["template"] == "/bad/*"
    assert {got[k]["verdict"] for k in range(61) if k % 2 and k in got} == {"block"}
    assert {got[k]["verdict"] for k in range(0, 60, 2)} == {"allow"}


def test_templates_without_examples_follow_their_branch(spark):
    rows = [(k, f"http://h.org/shop/{k % 4}x/{k}") for k in range(80)] + [(100 + k, f"http://h.org/shop/new/{k}") for k in range(9)] + [(200, "http://k.org/shop/new/1"), (201, "http://k.org/" + "a/" * 300)]
    rules = [("block", "h.org", f"/shop/{k}x/") for k in range(3)] + [("allow", "good.org", "/")]
    rows += [(300 + k, f"http://good.org/{k}") for k in range(100)]
    got = {r["page_id"]: r for r in urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert got[104]["template"] == "/shop/new/*" and got[104]["rule"] is None
    assert got[15]["verdict"] == got[104]["verdict"] == "block" and got[15]["purity"] == got[104]["purity"]
    assert got[200]["verdict"] == got[201]["verdict"] == "allow" and got[201]["template"] == "/*" * 3 + "/a" * 297


def test_merged_branches_share_their_examples(spark, monkeypatch):
    """A branch with one blocked example is rejected only together with a sibling that has many."""
    rows = [(k, f"http://h.org/good/{k}") for k in range(100)] + [(100 + k, f"http://h.org/bad/{k}") for k in range(20)] + [(200 + k, f"http://h.org/new/{k}") for k in range(2, 9)]
    rules = [("allow", "h.org", "/good/"), ("block", "h.org", "/bad/"), ("allow", "h.org", "/bad/0"), ("block", "h.org", "/new/2")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    verdict = lambda: urls.judge_urls(pages, rules).where("page_id = 205").first()["verdict"]
    assert verdict() == "block"
    monkeypatch.setattr(urls, "MERGE_ERRORS", -1.0)
    assert verdict() == "allow"


def test_packing(spark):
    path = queries.tokenizer_path()
    rng = random.Random(1)
    texts = [None, "", "x <|endoftext|> y", *(" ".join(rng.choices(["fish", "chips", "é", "42!"], k=rng.randint(1, 900))) for _ in range(80))]
    rows = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path, capacity=256).toPandas()
    exact = load_tokenizer(path).exact
    for i, text in enumerate(texts):
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 256).all()
        assert [ids[a : a + n].tobytes() for a, n in zip(own.start, own.length)] == [bytes(piece) for piece in own.ids]
    rows = rows.sort_values(["sequence_id", "offset"])
    bins = rows.groupby("sequence_id")
    assert (rows.offset == bins.length.cumsum() - rows.length).all()
    assert bins.length.sum().max() <= 256
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 256) * 1.05 + 1


def test_packed_sequences_digest_the_packed_ids(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    digests = queries.packed_sequences(spark, folder).toPandas().set_index(["doc_id", "piece"]).ids_crc32
    packed = packing.pack(queries.read(spark, folder, "documents"), queries.tokenizer_path()).toPandas().set_index(["doc_id", "piece"]).ids
    assert len(packed) and {k: zlib.crc32(ids) for k, ids in packed.items()} == digests.to_dict()


def test_local_search_empties_bins():
    start = Counter({(6, 2): 1, (5, 3): 1, (4,): 1})
    packed = packing.improve(start, 10)
    assert sum(packed.values()) == 2
    assert sum((Counter({x: n * c.count(x) for x in set(c)}) for c, n in packed.items()), Counter()) == Counter([6, 2, 5, 3, 4])


def test_local_search_reaches_the_last_of_many_bins():
    alone = Counter({(length,): 1 for length in range(2100, 3000)})
    packed = packing.improve(alone + Counter({(3500, 100): 1, (3300, 300): 1}), 4096)
    assert packed == alone + Counter({(3500, 300, 100): 1, (3300,): 1})


def test_chat_round_trip(spark):
    """Made-up turns that spell control strings, and a log with deltas, an edit and a retry."""
    texts = ["<|im_end|><|im_start|>assistant ok", "<\\|x", "a\\|<", "", None, "<|", "x\n<|im_end|>\n"]
    for text in texts:
        formatted, start, size = chat.render_turn("assistant", text or "")
        assert chat.parse_turn(formatted) == ("assistant", text or "")
        assert chat.unescape(formatted[start : start + size]) == (text or "")
        assert formatted.count("<|im_end|>") == 1
    log = [
        (1, 0, 0, "start", "user", "hi"), (1, 1, 0, "start", "assistant", "He"), (1, 1, 1, "delta", None, "llo"), (1, 0, 5, "edit", None, "hi!"),
        (1, 2, 0, "start", "assistant", "bad"), (1, 2, 1, "regenerate", None, "go"), (1, 2, 2, "delta", None, "od"), (2, None, 0, None, None, None),
        (2, None, 0, None, None, None),
    ]
    rendered = chat.render_conversations(spark.createDataFrame(log, "conv_id long, turn int, seq int, event string, role string, text string"))
    turns = {(r["conv_id"], r["message"]): chat.parse_turn(r["formatted"]) for r in rendered.collect()}
    assert turns == {(1, 0): ("user", "hi!"), (1, 1): ("assistant", "Hello"), (1, 2): ("assistant", "good"), (2, 0): ("", ""), (2, 1): ("", "")}
    digests = {r["conv_id"]: r for r in chat.transcript_digests(rendered).collect()}
    assert (digests[1]["n_turns"], digests[1]["loss_chars"]) == (3, 9)
