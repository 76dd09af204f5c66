"""Text operators against plain versions, on small invented texts and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from leaguelens.llm import leaks, quality, secrets, shingle_join, toxicity
from leaguelens.llm.automata import Automaton
from leaguelens.llm.content import extract_text, main_text
from leaguelens.llm.tokens import shingle_sets, word_hashes

DOCS = "doc_id long, text string, lang string, score double"


def words(rng, count, size=400):
    return [f"w{rng.randrange(size)}" for _ in range(count)]


def near_copies(rng):
    """Random texts with exact copies, near copies of several degrees, and odd rows."""
    texts = []
    for _ in range(25):
        base = words(rng, rng.choice([3, 8, 40, 90]))
        texts.append(" ".join(base))
        for _ in range(rng.randrange(5)):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(99999)}"
            texts.append("  ".join(copy).upper())
    return [*texts, None, "", " \t\n", "one", "ONE", "a b c d", "a b c"]


def shingles(text):
    found = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def plain_components(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return {k: (len(s), group[k]) for k, s in enumerate(sets)}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_equal_those_of_all_pairs(spark, seed):
    texts = near_copies(random.Random(seed))
    docs = spark.createDataFrame([(k, t, None, 0.5) for k, t in enumerate(texts)], DOCS)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.link_documents(docs).collect()}
    assert got == plain_components(texts)


def test_a_notice_in_every_document_overfills_no_group(spark):
    # Made-up texts: near copies, each followed by the same 60 words.
    notice = " ".join(f"notice{k}" for k in range(60))
    texts = [f"{t} {notice}" for t in near_copies(random.Random(5)) if t]
    docs = spark.createDataFrame([(k, t, None, 0.5) for k, t in enumerate(texts)], DOCS).repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.link_documents(docs, group_shingles=200).collect()}
    assert got == plain_components(texts)

    total = sum(n for n, _ in got.values())
    frequent = shingle_join.frequent_shingles(docs, 5, total, len(texts))
    assert 56 <= len(frequent.shingles) <= 2 * total / len(texts)
    held = Counter()
    for row in shingle_join.sent_shingles(docs, 5, -(-total // 200), frequent, 200).collect():
        held[row.place] += len(shingle_join.unpack(row.shingles))
    assert sum(held.values()) == total and max(held.values()) < 3 * 200 + 60


def test_documents_without_id_and_with_repeated_ids(spark):
    docs = spark.createDataFrame([(1, "a b", None, 0.0), (1, "a b", None, 0.0), (None, "a b", None, 0.0)], DOCS)
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in shingle_join.link_documents(docs).collect()}
    assert got == {(1, 1, 1), (None, 1, None)}
    assert shingle_join.link_documents(docs.limit(0)).collect() == []


def test_one_of_each_group_stays_with_all_columns(spark):
    docs = spark.createDataFrame([(5, "a b c", "en", 1.0), (3, "A  b c", "de", 2.0), (9, None, None, None)], DOCS)
    kept = shingle_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 9]


def test_similarity_exactly_at_the_threshold_links(spark):
    # 6 shared shingles of 8 in all: exactly three quarters.
    text = " ".join(f"t{k}" for k in range(11))
    docs = spark.createDataFrame([(1, text, "", 0.0), (2, text.replace("t10", "u"), "", 0.0)], DOCS)
    assert {r.component_id for r in shingle_join.link_documents(docs).collect()} == {1}
    stricter = shingle_join.link_documents(docs, threshold=Fraction(4, 5))
    assert {r.component_id for r in stricter.collect()} == {1, 2}


def test_word_hashes_ignore_position_and_ascii_case():
    texts = pa.array(["Ab c", "zz  ab", None, "É é"])
    data = "".join(x or "" for x in texts.to_pylist()).encode()
    bounds = np.cumsum([0, *(len((x or "").encode()) for x in texts.to_pylist())])
    hashes, owner = word_hashes(np.frombuffer(data, np.uint8), bounds)
    assert owner.tolist() == [0, 0, 1, 1, 3, 3]
    assert hashes[0] == hashes[3] and len(set(hashes.tolist())) == 5
    assert [len(s) for _, s in shingle_sets(texts, 1)] == [2, 2, 0, 2]


def edit_distance_within(pattern, text):
    row = [0] * (len(text) + 1)
    for a, x in enumerate(pattern, 1):
        new = [a]
        for b, y in enumerate(text, 1):
            new.append(min(row[b - 1] + (x != y), row[b] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_bit_vectors_equal_the_edit_distance_table():
    rng = random.Random(4)
    for _ in range(200):
        pattern, text = ("".join(rng.choices("abc", k=rng.randrange(1, n))) for n in (12, 30))
        assert leaks.least_edits(pattern, text) == edit_distance_within(pattern, text)


def test_leaks_are_found_up_to_the_error_budget(spark):
    rng = random.Random(8)
    items = [" ".join(words(rng, 14)) for _ in range(6)]
    texts = []
    for item in items:
        for edits in (0, 3, 6, 9, 30):
            copy = list(item)
            for at in rng.sample(range(len(copy)), min(edits, len(copy))):
                copy[at] = "#"
            texts.append(" ".join(words(rng, 30)) + " " + "".join(copy).upper() + "\n" + " ".join(words(rng, 30)))
    docs = spark.createDataFrame([(k, t, "", 0.0) for k, t in enumerate([*texts, None, "", texts[0]])], DOCS)
    benchmark = spark.createDataFrame([*enumerate(items), (90, None), (91, "short"), (None, items[0])], "item_id long, text string")
    expected = {
        (d, i) for d, t in enumerate([*texts, None, "", texts[0]]) for i, item in enumerate(items)
        if edit_distance_within(leaks.folded(item), leaks.folded(t or "")) <= int(0.1 * len(item))
    }
    for block in (2_000_000, 150):
        found = leaks.find_leaks(docs, benchmark, block_chars=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected)
    kept = leaks.drop_leaked(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == set(range(docs.count())) - {d for d, _ in expected}
    assert leaks.find_leaks(docs, benchmark.limit(0)).collect() == []


def test_short_items_are_found_as_exact_copies_between_word_borders(spark):
    # Questions and documents are made up for this test.
    items = ["What is the capital of Australia?", "art", "首都是哪里", "", None, "Art", "+5"]
    texts = [
        "Q: what is  the capital\nof AUSTRALIA? A: Canberra", "What is the capital of Austria?", "a party of artists", "state of the art",
        "澳大利亚的首都是哪里呢", "3+5", "3+55", "art\u0301", "", None,
    ]
    docs = spark.createDataFrame([(k, t, "", 0.0) for k, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = leaks.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(0, 0, 0), (3, 1, 0), (3, 5, 0), (4, 2, 0), (5, 6, 0)]
    assert {r.doc_id for r in leaks.drop_leaked(docs, benchmark).collect()} == {1, 2, 6, 7, 8, 9}


# The credentials below are made up for these tests.
FAKE = "0123456789abcdef0123456789abcdef"


def test_known_secrets(spark):
    text = f'é token = "{FAKE}" secret: secret: abcdefghijkl PASSWD=short AKIA{"Z" * 14}'
    docs = spark.createDataFrame([(1, text, "", 0.0), (2, None, "", 0.0), (3, "", "", 0.0)], DOCS)
    found = {r.doc_id: [(s.kind, text[s.start : s.end]) for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert found[1] == [("assign", f'token = "{FAKE}'), ("hex", FAKE), ("access", "AKIA" + "Z" * 14)]
    assert found[2] == found[3] == []
    masked = {r.doc_id: r.text for r in secrets.redact_secrets(docs).collect()}
    assert masked[1] == 'é [secret]" secret: secret: abcdefghijkl PASSWD=short [secret]'
    assert masked[2] is None and masked[3] == ""


def test_inferred_format_finds_bare_credentials():
    rng = random.Random(6)
    make = lambda: "K-" + "".join(rng.choices("0123456789GHJKMNPQ", k=20))
    model = Automaton(make() for _ in range(400))
    least = np.quantile([model.score(make()) for _ in range(200)], 0.02)
    assert np.mean([model.score(make()) >= least for _ in range(200)]) > 0.9
    assert model.score("K-lowercase0words0here") < least and model.score("thequickbrownfoxjumps0") < least
    assert len(model.ends) > 100 and secrets.all_secrets(f"see {make()} now", [(model, least)])[0][0] == "format"


@pytest.mark.parametrize("symbols", ["0123456789GHJKMNPQ", "GHJKMNPQ"])
def test_inferred_format_finds_short_credentials_with_and_without_digits(symbols):
    rng = random.Random(7)
    make = lambda: "K-" + "".join(rng.choices(symbols, k=10))  # made-up credentials of 12 characters
    examples = [make() for _ in range(400)]
    model = Automaton(examples)
    least = np.quantile([model.score(x) for x in examples], 0.05)
    found = secrets.all_secrets(f"international {examples[0]} K-acknowledge", [(model, min(least, model.score(examples[0])))])
    assert found == [("format", 14, 26)]


def test_ordinary_words_are_no_secrets(spark):
    # Made-up credentials: two in five are plain words, as careless users choose them.
    rng = random.Random(8)
    word = lambda: "".join(rng.choice(["ba", "con", "ter", "mi", "na", "tion", "ly", "re"]) for _ in range(6))
    key = lambda: "".join(rng.choices("0123456789GHJKMNPQghjkmnpq", k=24))
    texts = [f"a {word()} and {word()} password={word() if k % 5 < 2 else key()} end" for k in range(1000)]
    bare = [key() for _ in range(20)]
    docs = spark.createDataFrame([(k, t, "", 0.0) for k, t in enumerate(texts + bare)], DOCS)
    found = {r.doc_id: [s.kind for s in r.secrets] for r in secrets.find_secrets(docs).collect()}
    assert sum("format" in found[k] for k in range(1000)) <= 10
    assert sum(found[k] == ["format"] for k in range(1000, 1020)) >= 16


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class="ad">Buy this now</div>
<article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>
 text<br>goes on and on, with a good number of words in it.<p>Short.</p><div class="comments"><p>me too</p></div>
<p>Last paragraph of the article.</article><footer>&copy; me</footer>"""


def test_main_text(spark):
    expected = "A & B\n\nFirst bold text goes on and on, with a good number of words in it.\n\nShort.\n\nLast paragraph of the article."
    assert main_text(PAGE) == expected
    pages = spark.createDataFrame([(1, "u", PAGE, 7), (2, None, None, 7), (3, "", "<p", 7)], "page_id long, url string, html string, text int")
    got = {r.page_id: (r.text, r.n_chars) for r in extract_text(pages).collect()}
    assert got == {1: (expected, len(expected)), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize("tag", ["html", "body", "main", "article"])
def test_classes_of_the_whole_page_drop_nothing(tag):
    page = f'<{tag} class="no-sidebar"><div class="sidebar">Links</div><p>The text of the page.</p></{tag}>'
    assert main_text(page) == "The text of the page."


def labelled(spark, rng, make):
    rows = [(k, *make(k % 4 == 0)) for k in range(600)]
    docs = spark.createDataFrame([(k, t, "", 0.0) for k, t, _ in rows] + [(1000, None, "", 0.0), (1001, "", "", 0.0)], DOCS)
    return docs, spark.createDataFrame([(k, y, y) for k, _, y in rows], "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("which", ["toxic", "quality"])
def test_classifiers_on_held_out_documents(spark, which):
    rng = random.Random(3)

    def make(marked):
        text = words(rng, 60)
        if which == "toxic":  # an invented insult stands for toxic language
            return " ".join([*text, *["blorgface"] * marked]), int(marked)
        return (" ".join(f"{w}!!" for w in text) if marked else " ".join(text)), int(not marked)

    docs, labels = labelled(spark, rng, make)
    score = toxicity.score_toxicity if which == "toxic" else quality.score_quality
    rows = score(docs, labels).join(labels, "doc_id", "left").collect()
    tested = [r for r in rows if r.held_out and r[which] is not None]
    assert len(tested) > 100 and np.mean([(r.score >= 0.5) == (r[which] == 1) for r in tested]) > 0.97
    assert len(rows) == 602 and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in score(docs, labels.limit(0)).collect()} == {0.5}


REAL = "The real text of the article, which is long enough to stand for itself. " * 3


@pytest.mark.parametrize("page", [
    f"<html><head><title>Menu</title><body><p>{REAL}</body></html>",
    f"<head><title>Menu</title><div><p>{REAL}</div>",
    f"<head><title>Menu</title>{REAL}",
    f'<body><p class="ad">Buy now<p>{REAL}</body>',
    f'<ul><li class="ad">Buy now<li>{REAL}</ul>',
    f'<dl><dt class="ad">Buy<dd>{REAL}</dl>',
    f'<table><tr><td class="menu">Home<td>{REAL}<tr><td class="ad">Buy</table>',
    f'<div class="content-sidebar-wrap"><main><p>{REAL}</main><div class="sidebar"><p>More</div></div>',
    f'<div class="site has-sidebar"><article><p>{REAL}</article><div class="sidebar">More</div></div>',
    f'<div class="no-sidebar"><div><p>{REAL}</div></div>',
    f'<article><p>{REAL}</article><div id="comments"><article><p>{"I disagree with all of it. " * 40}</article></div>',
    f'<div><p>{REAL}</div><div class="sidebar"><article>Read this next</article></div>',
])
def test_articles_survive_open_tags_and_class_words(page):
    assert main_text(page) == REAL.strip()
