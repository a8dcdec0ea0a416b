"""Pages, addresses, quality, tokens, packing and vectors, on small made-up rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadence.llm.html_content import extract_main_text, parse, train_content_model
from cadence.llm.labelled_pages import labelled_pages
from cadence.llm.packing import fullest_window, load_encoding, pack, pack_documents
from cadence.llm.pieces import PieceDecoder, PieceEncoder, decode_pieces, encode_pieces
from cadence.llm.quality import fit_quality, score_quality
from cadence.llm.url_filter import judge_urls
from cadence.llm.vector_search import top_k
from tests.llm.unseen_pages import UNSEEN

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = ["", " ", "  a  b ", "\n\n a\t b\r\n", "日本語 漢字", "🙂🙂 x🙂", "it's a.com 12345 3.14 --- ==>", "▁▁a▁",
             "\x00a\x1cb\x85", "<0x0A><s></s><unk>", " " * 40 + "x", "ab" * 300, "a<|endoftext|> b  <|endoftext|>"]


def made_up_texts(n=1500):
    dice = random.Random(4)
    letters = " .,'-_=<>()abcdethinoSTER01239▁\n\téß漢🙂/:;"
    return ODD_TEXTS + ["".join(dice.choices(letters, k=dice.randint(1, 60))) for _ in range(n)]


def test_pieces_equal_the_library():
    texts, library = made_up_texts(), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    encoder, decoder = PieceEncoder(PIECES), PieceDecoder(PIECES)
    for text in texts:
        ids = np.frombuffer(encoder.encode(text), "<i4")
        assert ids.tolist() == library.encode(text), text
        assert decoder.decode(ids) == library.decode(ids.tolist()), text


def test_piece_columns(spark):
    docs = spark.createDataFrame([(1, "The ferry leaves."), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in decode_pieces(encode_pieces(docs, PIECES), PIECES).collect()}
    assert got[1].decoded == "The ferry leaves." and got[2].token_ids == got[3].token_ids == [] and got[2].decoded == ""


def test_byte_tokens_equal_the_library():
    library, encoding = Tokenizer.from_file(BYTES), load_encoding(BYTES)
    for text in made_up_texts():
        ids = encoding.encode(text, allowed_special="all")
        assert ids == library.encode(text, add_special_tokens=False).ids, text


def test_fullest_window_against_all_choices():
    dice = random.Random(2)
    for _ in range(200):
        counts = {dice.randint(1, 40): dice.randint(1, 3) for _ in range(5)}
        sums = {max(counts)}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + (length != max(counts)))}
        taken = fullest_window(counts, 64)
        assert all(0 < n <= counts[length] for length, n in taken.items())
        assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= 64)


@pytest.mark.parametrize("lengths", [[], [1], [700] * 50, [1024, 2048], [3, 5000, 12, 1, 1023], list(range(1, 900))])
def test_packing_keeps_every_token_and_needs_no_padding(lengths):
    sequences = pack(lengths, 1024)
    sizes = [sum(length for _, _, length in pieces) for pieces in sequences]
    assert all(0 < size <= 1024 and size & (size - 1) == 0 for size in sizes)
    held = sorted((doc, place) for pieces in sequences for doc, start, n in pieces for place in range(start, start + n))
    assert held == [(doc, place) for doc, n in enumerate(lengths) for place in range(n)]


def test_packed_documents_round_trip(spark):
    texts = dict(enumerate([*ODD_TEXTS, "ferry " * 3000, None], 1))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    rows = pack_documents(docs, BYTES, pool_tokens=2000).collect()
    library = Tokenizer.from_file(BYTES)
    for doc, text in texts.items():
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.token_ids for r in pieces), "<u4").tolist()
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [0]
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length


def test_main_text(spark):
    article = "<h1>Fish &amp; ships</h1><p>The ferry <b>leaves</b> at\n dawn, and most of the village comes to see it.<br>" \
              "<p>It is back at noon, and then the harbour is quiet for the rest of the day.</p>"
    page = ("<html><head><title>t</title><script>var t='</p>';</script><style>p{}</style></head><body><nav><ul><li>"
            f"<a href='/'>Home</a></li></ul></nav><!-- <p>no</p> --><div class=ad>Buy now.</div><article>{article}"
            "</article><div class='comments'><p>Nice!</p></div><footer>&copy; us</footer></body></html>")
    rows = [(1, page), (2, None), (3, ""), (4, "<nav><a>Home</a></nav>"), (5, "<" * 500)]
    got = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert got[1].text.split("\n") == [
        "Fish & ships", "The ferry leaves at dawn, and most of the village comes to see it.",
        "It is back at noon, and then the harbour is quiet for the rest of the day."]
    assert got[1].n_chars == len(got[1].text) and [got[i].text for i in (2, 3, 4)] == [""] * 3


def test_tree_of_careless_markup():
    page = parse("<div><p>one<p>two<li>a<li>b</div></b>three<table><tr><td>c<td>d</table>")
    assert [text for _, text in page.blocks] == ["one", "two", "a", "b", "three", "c", "d"]


@pytest.mark.parametrize("html", [
    "<html><head><title>t</title><meta charset=utf-8><body><p>one</p><p>two</p>",
    "<head><script>x</script><template><p>no</p></template><p>one</p><p>two</p>",
    "<head><title>t</title> one<p>two</p>",
    "<article><p>one</p><svg class='i'/><p>two</p></article>",
    "<p>one</p><svg width=1/><style/><path d='M0'/>no</svg><math/><p>two</p>",
])
def test_open_heads_and_closed_drawings_hide_no_text(html):
    assert [text for _, text in parse(html).blocks] == ["one", "two"]


def test_main_text_of_unseen_templates():
    model = train_content_model(labelled_pages())
    for name, html in UNSEEN.items():
        text = html[html.index(" data-main>") + 11:html.index("</div></div><div ")]
        assert model.extract(html) == "\n".join(t for _, t in parse(text).blocks), name


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("com", "/x", "block"), ("com", "/x", "allow"), (None, "/", "block")]
    urls = {"http://b.net/": "net/", "http://b.net": None, "https://C.A.NET/en/?q": "a.net/en/", "http://xa.net/en/": "net/",
            "x://com/xy#z": "com/x", "http://com.org/x": None, "no address": None, "": None, None: None}
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)] * 2, "page_id long, url string, best string")
    judged = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    got = judged.collect()
    assert len(got) == 2 * len(urls)
    for r in got:
        rule = list(urls.values())[r.page_id]
        assert (r.rule, r.verdict) == (rule, "block" if rule in ("net/", "com/x") else "allow")


def test_url_rules_with_a_full_filter(spark):
    rules = spark.range(3000).selectExpr("concat('h', id, '.org') host", "'/' path", "'block' verdict")
    pages = spark.range(6000).selectExpr("concat('http://www.h', id, '.org/') url")
    judged = judge_urls(pages, rules, max_blocks=4)
    assert judged.where("verdict = 'block'").count() == 3000
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == 6000


def test_quality_on_held_out_texts(spark):
    dice = random.Random(6)
    def text(good):
        words = ["".join(dice.choices("aeioulnrst", k=dice.randint(2, 8))) for _ in range(80)]
        return " ".join(words) if good else " ".join(w + "$$$" for w in words)
    rows = [(i, text(i % 4 > 0), i % 4 > 0) for i in range(600)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(-1, None), (-2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(good)) for i, _, good in rows if i < 300], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert sum(got[i].predicted == good for i, _, good in rows[300:]) >= 295
    assert got[-1].score == got[-2].score and 0 <= got[-1].score <= 1
    unlabelled = score_quality(docs, fit_quality(docs, labels.limit(0))).agg(F.min("score"), F.max("score")).first()
    assert tuple(unlabelled) == (0.5, 0.5)


def test_top_k_against_all_pairs(spark):
    dice = np.random.default_rng(1)
    vectors = {i: v.tolist() for i, v in enumerate(dice.normal(0, 0.3, (300, 20)).astype("float32"))}
    vectors |= {300: vectors[7], 301: vectors[7], 302: [], 303: [0.5]}
    bad = [(400, None), (401, [None, 1.0]), (402, [float("nan")]), (403, [float("inf")]), (None, [1.0])]
    rows = spark.createDataFrame([*vectors.items(), *bad], "vec_id long, embedding array<float>")
    wanted = rows.where("vec_id % 7 = 0")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in top_k(wanted, rows, block=64).collect()}
    whole = {i: np.pad(np.floor(1024 * np.array(v, "f8")), (0, 20 - len(v))).astype(int) for i, v in vectors.items()}
    expected = {}
    for q in (i for i in whole if i % 7 == 0):
        scores = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(scores, 1)}
    assert got == expected
    assert top_k(rows.limit(0), rows).count() == 0 and top_k(wanted, rows.limit(0)).count() == 0
