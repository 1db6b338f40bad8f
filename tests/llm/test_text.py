"""Token counts, languages and page text."""

import itertools
import os
import random

import numpy as np
import pytest

from paddock.llm.language_id import forward_backward, identify_languages, learn_languages
from paddock.llm.main_text import ARTICLE, DROPPED, main_text, page_lines, shared_lines
from paddock.llm.token_counts import token_counts


def test_token_counts_equal_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    alphabet = "aeiou  \n\t'stréß0129.,!\x1c\x85\xa0日本🙂́"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 80))) for _ in range(300)]
    texts += ["", "a<|endoftext|>b <|endoftext|>", "x" * 20_000, "it's   we'll  ", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    for r in token_counts(rows, path).collect():
        text = texts[r["doc_id"]] or ""
        assert r["n_tokens"] == len(tokenizer.encode(text, add_special_tokens=False).ids), text[:80]
        assert r["n_bytes"] == len(text.encode()) and r["over_limit"] == (r["n_tokens"] > 512)


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(1)
    sizes, scores, moves = np.array([1, 4, 0, 3]), rng.normal(size=(8, 3)), rng.normal(size=(3, 3))
    found, moved = forward_backward(scores, sizes, moves)
    want, flow, begin = np.zeros((8, 3)), np.zeros((3, 3)), 0
    for size in sizes[sizes > 0]:
        paths = list(itertools.product(range(3), repeat=size))
        weights = np.array([
            np.exp(sum(scores[begin + i, p[i]] for i in range(size)) + sum(moves[a, b] for a, b in zip(p, p[1:])))
            for p in paths
        ])
        for path, weight in zip(paths, weights / weights.sum()):
            for i, label in enumerate(path):
                want[begin + i, label] += weight
            for a, b in zip(path, path[1:]):
                flow[a, b] += weight
        begin += size
    assert np.allclose(found, want) and np.allclose(moved, flow)


def test_languages(spark):
    rng = random.Random(2)
    words = {"en": ["the", "with", "house", "thing"], "de": ["der", "und", "schön", "haus"]}
    text = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    rows = [(i, text(lang, 30), lang) for i, lang in enumerate(["en", "de"] * 40)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    new = [text("en", 20), text("de", 20), text("en", 30) + " " + text("de", 10), "12 !?", "", None]
    found = identify_languages(spark.createDataFrame(list(enumerate(new)), "doc_id bigint, text string"), model)
    rows = sorted(found.collect(), key=lambda r: r["doc_id"])
    assert [r["lang_pred"] for r in rows] == ["en", "de", "en", "und", "und", "und"]
    assert rows[2]["score"] == pytest.approx(0.75, abs=0.1) and rows[0]["score"] > 0.9


def test_no_languages_to_learn(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    model = learn_languages(empty)
    assert identify_languages(empty, model).count() == 0
    one = spark.createDataFrame([(1, "word")], "doc_id bigint, text string")
    assert identify_languages(one, model).first()["lang_pred"] == "und"


def test_languages_of_long_texts_only(spark):
    # Invented words; every text is longer than those that are learned from whole.
    rows = [(i, "1234 " * 5000 + w * 5000, lang) for i, (w, lang) in enumerate([("the house ", "en"), ("das haus ", "de")] * 4)]
    model = learn_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    new = spark.createDataFrame([(1, "the house"), (2, "das haus")], "doc_id bigint, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in identify_languages(new, model).collect()} == {1: "en", 2: "de"}


def test_main_text(spark):
    # Invented pages.
    marked = (
        "<html><head><title>t</title></head><body><nav>Home</nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1>"
        "<p>One\n <b>two</b>&nbsp;x<p>Three<script>var a='</p>';</script><form>Name</form></article>"
        "<section class=comments><p>Me too</p></section><footer>f</footer></body></html>"
    )
    bare = "<div>Menu here</div><div>Story {}</div><div>Imprint</div>"
    rows = [
        (1, "http://a.example/1", marked), (2, "http://a.example/2", marked),
        (3, "http://b.example/x/1", bare.format(1)), (4, "http://b.example/x/2", bare.format(2)),
        (5, "http://c.example/", None), (6, None, ""), (7, "http://d.example/", "<article>cut <b"),
    ]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = {r["page_id"]: r["text"] for r in main_text(pages.coalesce(1)).collect()}
    assert got[1] == got[2] == "A & B\nOne two x\nThree"
    assert got[5] == got[6] == "" and got[7] == "cut"
    assert "Story 1" in got[3] and "Story 2" in got[4]
    assert main_text(pages.limit(0)).count() == 0


def test_copies_of_pages_keep_their_text(spark):
    # Invented pages without an article element.
    page = "<div>Menu here</div><div>Imprint</div>" + "".join(f"<p>{{0}} has line {i}</p>" for i in range(8))
    rows = [(i, f"http://a.example/1?v={i}", page.format("First")) for i in range(3)]
    rows += [(3, "http://a.example/1?v=3", page.format("First") + "<p>New</p>"), (4, "http://a.example/2", page.format("Other"))]
    rows += [(5, "http://b.example/", page.format("Lone")), (5, "http://b.example/", page.format("Lone"))]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = sorted((r["page_id"], r["text"]) for r in main_text(pages.coalesce(1)).collect())
    text = lambda name: "\n".join(f"{name} has line {i}" for i in range(8))
    assert [t for _, t in got[:5]] == [text("First")] * 3 + [text("First") + "\nNew", text("Other")]
    assert [t for _, t in got[5:]] == ["Menu here\nImprint\n" + text("Lone")] * 2


def test_shared_lines_are_gone_wherever_pages_are_cut(spark):
    # Invented pages: one long site and many with two pages.
    page = "<div>Menu here</div><main><p>Sign up now</p><p>Story number {}</p></main>"
    marked = "<div>Menu here</div><article>Same</article><p>Note number {}</p>"
    urls = [f"http://a.example/{i:03}" for i in range(150)] + [f"http://b{i // 2:02}.example/{i}" for i in range(100)]
    rows = [(i, url, (marked if i % 5 == 4 and i < 150 else page).format(i)) for i, url in enumerate(urls)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    got = main_text(pages).collect()
    assert len(got) == len(rows)
    for r in got:
        i = r["page_id"]
        assert r["text"] == (f"Same\nNote number {i}" if i % 5 == 4 and i < 150 else f"Story number {i}")


def test_parts_of_a_page_by_their_markup():
    # Invented pages.
    kept = lambda html: [line for line, at in page_lines(html) if at != DROPPED]
    assert kept("<body class='has-sidebar'><p>Story</p><div class='sidebar wide'>Links</div></body>") == ["Story"]
    assert kept("<form id=f><p>A long story</p><select><option>1</select></form>") == ["A long story"]
    assert kept("<p>A long story</p><form>Search</form>") == ["A long story"]
    inside = "<header class='entry-header'><h1>Title</h1></header><h2 id='social-effects'>Effects</h2>"
    inside += "<section id='related-work'><p>Work</p></section><div class='cookie-notice'>Cookies</div>"
    for page in ("<article>{}</article>", "<form><article>{}</article></form>", "<div class=menu><article>{}</article></div>"):
        assert kept(page.format(inside)) == ["Title", "Effects", "Work"]
    comments = "<article>Story</article><div class=comments><article>Me too</article></div>"
    assert page_lines(comments) == [("Story", ARTICLE), ("Me too", DROPPED)]


@pytest.mark.parametrize("name", [
    "comment-list", "comments-section", "comment-body", "related-posts", "share-buttons", "social-links",
    "newsletter-signup", "ad-slot", "ad-container", "sidebar-right", "site-footer", "cookie-banner", "commentList",
    "ad_2", "comment-list__item",
])
def test_parts_named_for_what_stands_around_an_article(name):
    page = f"<article><p>Story</p><div class='x {name}'><p>Other</p></div><p>End</p></article>"
    assert [line for line, at in page_lines(page) if at != DROPPED] == ["Story", "End"]


@pytest.mark.parametrize("name", [
    "post-body", "has-sidebar", "entry-header", "article-header", "header", "header-top", "shared-memory", "address", "list", "content",
    "social-history", "no-comments-yet", "",
])
def test_names_of_content(name):
    page = f"<article><p>Story</p><div class='{name}'><p>More</p></div></article>"
    assert [line for line, at in page_lines(page) if at != DROPPED] == ["Story", "More"]


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(200):
        a, b = ([rng.choice("abc") for _ in range(rng.randint(0, 7))] for _ in range(2))
        ours, theirs = shared_lines(a, b)
        assert [a[i] for i in sorted(ours)] == [b[j] for j in sorted(theirs)]
        best = max(
            n for n in range(len(a) + 1) for pick in itertools.combinations(a, n)
            if all(x in it for it in [iter(b)] for x in pick)
        )
        assert len(ours) == best
