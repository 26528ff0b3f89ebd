"""Tokenizer, page extraction, classifier, line templates and preference pairs."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bourse.llm.chosen_path_join import shingles
from bourse.llm.line_templates import drop_recurring_lines, signature, similarity
from bourse.llm.piece_tokenizer import decode, encode, read_model, round_trip
from bourse.llm.preference_format import preference_pairs
from bourse.llm.subword_classifier import fit, quality_score
from bourse.llm.text_density import main_text

TEXTS = ["", None, " ", "  two  spaces ", "\n\n line\n", "a" * 3000, "日本語 漢字テキスト", "▁▁a ▁b", "🙂👍🏽 ok", "<s></s><0x0A>",
         "\x00\x01\t\r\n", "====== ----", "def f(x):\n        return x", "The quick brown fox. " * 200]


def test_ids_and_text_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library, model = SentencePieceProcessor(model_file=path), read_model(path)
    letters = np.array(list(" \n▁aehnorst.,=-#é字🙂0"))
    random = np.random.default_rng(1)
    texts = TEXTS + ["".join(random.choice(letters, n)) for n in random.integers(1, 80, 300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").select(
        "i", encode("text", model).alias("ids"), round_trip("text", model).alias("both")).withColumn(
        "text", decode("ids", model)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        wanted = library.encode(texts[row.i] or "")
        assert row.ids == row.both.ids == wanted
        assert row.text == row.both.decoded == library.decode(wanted)


def test_main_text_of_pages():
    # Made-up pages.
    article = "<h1>Title</h1><p>One <b>b</b>old &amp; <a href=x>linked</a>\n word.<p>As.<br>Two &lt;i&gt;"
    around = ("<html><head><title>t</title><style>p{}</style></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
              "<div class='ad'>Buy this now, it is very cheap today.</div>{}<!-- x --><aside>Side</aside>"
              "<div class=comments><p>A reader's long comment about the long article.</p></div>"
              "<form>Mail <input></form><script>var a = '</p>';</script><footer>&copy; us</footer>")
    text = "Title One bold & linked word. As. Two <i>"
    assert main_text(around.replace("{}", f"<article>{article}</article>")) == text
    assert main_text(around.replace("{}", f"<div><div>{article}</div></div>")) == text
    assert [main_text(h) for h in (None, "", "<nav>Menu</nav>", "plain &amp; simple", "<p>cut <b")] == [
        "", "", "", "plain & simple", "cut"]
    assert main_text("<div>" * 3000 + "deep") == "deep"


LONG = "A long paragraph of the article, without any links in it."
LINKS = "<div><a href=x>One page</a><a href=y>Another page</a><a href=z>A third page</a></div>"


@pytest.mark.parametrize("page, text", [  # made-up pages; L stands for LONG
    ("<article><p>L</p><p>L</p></article><article><p>L</p></article>", "L L L"),
    ("<article><p>L</p><p>L</p></article><article><a href=x>Read the other story</a></article>", "L L"),
    ("<main><h1>Head</h1><p>Intro.</p><article><p>L</p></article></main>", "Head Intro. L"),
    ("<div><section><p>L</p><p>L</p><p>L</p></section><section><h2>Two</h2><p>Short.</p></section></div>", "L L L Two Short."),
    ("<h1>Head</h1><div><p>L</p><p>L</p></div><p>(c) us</p>", "Head L L"),
    ("<div><p>L <span class=advert>Buy <span>it</span> now</span>more</p><p>L</p></div>", "L more L"),
    ("<div><a class=nav-link href=/>Home</a><a class=nav-link href=/a>About us</a></div><div><p>L</p><p>L</p></div>", "L L"),
])
def test_parts_of_the_article_stay_together(page, text):
    assert main_text(LINKS + page.replace("L<", LONG + "<").replace("L ", LONG + " ")) == " ".join(
        LONG if word == "L" else word for word in text.split())


def test_deep_pages_take_linear_time():
    start = time.monotonic()
    assert main_text("<div>" * 100_000 + "deep") == main_text("<ul><li>" * 50_000 + "deep") == "deep"
    assert time.monotonic() - start < 20


def test_wrappers_with_telling_names_keep_the_article():
    # Made-up pages.
    article = "<p>" + "</p><p>".join(["A long paragraph of the article, without any links."] * 4) + "</p>"
    text = " ".join(["A long paragraph of the article, without any links."] * 4)
    beside = "<div class=sidebar><p>Other news of today</p></div><div class=share-bar>Share this</div>"
    for start, end in (("<div class='layout has-sidebar'>", "</div>"), ("<div class=elementor-widget>", "</div>"),
                       ("<form id=aspnetForm><div class='page has-sidebar'>", "</div></form>")):
        assert main_text(f"<body>{start}<div>{article}</div>{beside}{end}</body>") == text
    comments = "<div id=comments>" + "<p>What a reader thinks of it, at some length.</p>" * 20 + "</div>"
    assert main_text(f"<body><div>{article}</div>{comments}</body>") == text
    advert = "<div class=ad>" + "Buy this now, it is very cheap today. " * 20 + "</div>"
    assert main_text(f"<body>{advert}<article>{article}</article></body>") == text


def test_dense_blocks_below_the_body_belong_to_the_article():
    # A made-up page.
    first, second = ["word " * 99 + "first"] * 10, ["word " * 138 + "second"] * 5
    links = "<div>" + "<p><a href=x>Another page</a></p>" * 5 + "</div>"
    page = "".join("<div>" + "".join(f"<p>{p}</p>" for p in part) + "</div>" for part in (first, second))
    assert main_text(f"<body>{page}{links}</body>") == " ".join(first + second)


def test_classifier_learns_and_scores_every_row(spark):
    # Made-up words; bad texts shout.
    random = np.random.default_rng(2)
    words = np.array("sun tree river stone bird house road light".split())
    rows = []
    for i in range(400):
        text = " ".join(random.choice(words, 30))
        rows.append((i, text if i % 4 else text.upper().replace(" ", "!! "), int(i % 4 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    labels = docs.where("doc_id % 5 <> 0").select("doc_id", F.col("label").alias("quality")).union(
        spark.createDataFrame([(5, None)], "doc_id long, quality int"))
    model = fit(docs.select("doc_id", "text"), labels)
    scored = docs.select("doc_id", "label", (quality_score(model) >= 0.5).cast("int").alias("found")).where("doc_id % 5 = 0")
    assert scored.where("label = found").count() / scored.count() >= 0.95
    odd = spark.createDataFrame([(None,), ("",), ("word " * 50_000,)], "text string").select(quality_score(model).alias("s"))
    assert all(0 <= r.s <= 1 for r in odd.collect())
    assert docs.limit(0).select(quality_score(model)).count() == 0


def test_recurring_lines_stay_in_one_document(spark):
    own = [" ".join(f"w{chr(97 + d)}{chr(97 + i)}" for i in range(12)) for d in range(6)]
    notice = "Page 7 of the licensed company handbook"
    varied = "All of these words are the same but the name of {} is another"
    docs = [(1, f"{own[0]}\n{notice}\n{varied.format('Ann')}"), (2, f"{notice.replace('7', '12')}\n{own[1]}\n{own[5]}\nYes.\n"),
            (3, f"{own[2]}\n{varied.format('Bob')}\n{own[3]}\nYes."), (4, f"{own[2]}\n{varied.format('Bob')}\n{own[3]}\nYes."),
            (5, None), (6, ""), (7, own[4]), (8, f"{' '.join(own[:5])} eight\n{' '.join(own[::-1])}"),
            (9, f"{' '.join(own[:5])} eight\nNothing else is in here")]
    table = spark.createDataFrame([(i, t, len(t or ""), "x") for i, t in docs], "doc_id long, text string, n_chars int, line string")
    found = {r.doc_id: r for r in drop_recurring_lines(table).collect()}
    assert found[1].text == docs[0][1]
    assert found[2].text == f"{own[1]}\n{own[5]}\nYes.\n" and found[2].n_chars == len(found[2].text)
    assert found[3].text == f"{own[2]}\n{own[3]}\nYes." and found[3].dropped_lines == 1
    assert found[4].text == docs[3][1]  # a copy as a whole is left to near-duplicate detection
    assert (found[5].text, found[6].text, found[7].text) == (None, "", own[4])
    assert found[9].text == "Nothing else is in here"  # most of it is a passage of a longer document
    assert drop_recurring_lines(table.limit(0)).count() == 0


def test_only_near_duplicates_of_one_document_keep_recurring_lines(spark):
    random = np.random.default_rng(6)
    passages = [" ".join("".join(random.choice(list("abcdefgh"), 6)) for _ in range(40)) for _ in range(12)]
    edited = [" ".join("new" if i in (10, 30) else w for i, w in enumerate(p.split())) for p in passages]
    docs = {1: passages[:4], 2: passages[4:8], 3: [*passages[:3], passages[8]],  # three quarters of one document
            4: [*passages[:2], *passages[4:6]],  # put together from two documents
            5: [passages[0], *passages[1:3], passages[3] + " end"],
            6: [*passages[9:], *passages[9:]], 7: passages[9:],  # the same text, once and twice
            8: [passages[4], edited[5], passages[6], passages[7]]}
    table = spark.createDataFrame([(i, "\n".join(t)) for i, t in docs.items()], "doc_id long, text string")
    found = {r.doc_id: r.text.split("\n") for r in drop_recurring_lines(table).collect()}
    assert found == docs | {3: [passages[8]], 4: [""]}


def test_preference_pairs_share_the_prompt_once(spark):
    # Made-up chat turns.
    kind = "conv_id long, turn long, role string, text string"
    start = [("user", "Hi"), ("assistant", "Hello"), ("user", None)]
    def table(ends):
        return spark.createDataFrame([(c, i, *t) for c, end in ends.items() for i, t in enumerate(start + end)], kind)
    chosen = table({1: [("assistant", "Yes")], 2: [], 3: []})
    rejected = table({1: [("assistant", "No"), ("user", "Why")], 2: [], 4: []})
    rows = {r.conv_id: r for r in preference_pairs(chosen, rejected).collect()}
    assert set(rows) == {1, 2} and rows[1].common_turns == 3 and rows[2].chosen == rows[2].rejected == []
    assert rows[1].prompt.count("Hello") == 1 and rows[1].prompt == rows[2].prompt
    assert [tuple(s) for s in rows[1].rejected] == [
        ("<|im_start|>assistant\n", False), ("No<|im_end|>\n", True), ("<|im_start|>user\n", False), ("Why<|im_end|>\n", False)]


def test_signatures_estimate_similarity():
    random = np.random.default_rng(8)
    words = [f"w{i}" for i in random.integers(0, 10_000, 400)]
    for changed in (0, 3, 10, 40, 400):
        other = list(words)
        for i in random.choice(400, changed, replace=False):
            other[i] = "x"
        texts = " ".join(words), " ".join(other)
        a, b = (set(shingles(t).tolist()) for t in texts)
        own, its = (np.frombuffer(signature(t), np.uint16)[None] for t in texts)
        assert similarity(own, its)[0] == pytest.approx(len(a & b) / len(a | b), abs=0.15 if changed else 0)
    assert signature("") is None
