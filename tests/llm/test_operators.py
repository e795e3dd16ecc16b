"""Training-data operators against brute-force results on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import (fingerprints, html_text, jaccard_join, language_id, language_model, ngram_trie, packing, quality,
                            sharding, url_filter)
from ledgerloom.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, score string"
RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow"}


def _words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


@pytest.fixture(scope="module")
def made():
    """Made-up documents: near copies, exact copies, a shared passage, NULL, empty, tiny and long texts."""
    draw = random.Random(5)
    stock = [f"word{i}" for i in range(300)]
    passage, texts = draw.choices(stock, k=30), []
    for _ in range(12):
        base = draw.choices(stock, k=draw.choice([7, 30, 120]))
        for _ in range(draw.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(len(copy))] = draw.choice(stock)
            texts.append(" ".join(copy + (passage if draw.random() < 0.3 else [])))
    texts += [None, "", " \n ", "One two", "one TWO", "same text here for all of us", "same text here for all of us",
              " ".join(draw.choices(stock, k=9000)), "x" * 5000, "日本語 のテキスト\n\n#### |||"]
    return [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", "7", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, made):
    return spark.createDataFrame(made, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components(spark):
    chain = [(i, i + 1) for i in range(20)] + [(50, 40), (40, 45), (60, 60)]
    got = {r.key: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(21)}, 50: 40, 40: 40, 45: 40}


def _edited_copies():
    """A made-up text of 120 words in 90 copies with two to seven words changed, so that many pairs lie near the limit."""
    draw = random.Random(12)
    base = [f"w{i}" for i in range(120)]
    for i in range(90):
        copy = list(base)
        for at in draw.sample(range(120), draw.randint(2, 7)):
            copy[at] = draw.choice(["x", "y", f"own{i}"])
        yield 1000 + i, " ".join(copy)


@pytest.mark.parametrize("frequent,small,members", [
    (jaccard_join.FREQUENT, jaccard_join.SMALL, 400), (((4, 2), (15, 3)), jaccard_join.SMALL, 400), (jaccard_join.FREQUENT, (2, 3, 4), 7)])
def test_jaccard_components_equal_all_pairs(spark, docs, made, frequent, small, members, monkeypatch):
    for name, value in (("FREQUENT", frequent), ("SMALL", small), ("MEMBERS", members), ("COLUMNS", 64)):
        monkeypatch.setattr(jaccard_join, name, value)
    copies = [(i, text, None, None, None, None) for i, text in _edited_copies()]
    made, docs = made + copies, docs.union(spark.createDataFrame(copies, SCHEMA))
    sets = {}
    for i, text, *_ in made:
        w = _words(text)
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.jaccard_components(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_whole_sets_travel_only_for_texts_that_may_link(spark, monkeypatch):
    shared = [f"word{i}" for i in range(85)]
    texts = [" ".join(shared + [f"own{i}-{k}" for k in range(15)]) for i in range(5)]  # 81 of 111 shingles in common
    copies = ["a b c d e f g h i j k l m n o p q r s t u v", "a b c d e f g h i j k l m n o p q r s t u w"]
    wanted, whole_sets = [], jaccard_join._whole_sets

    def recorded(docs, sets, ids):
        wanted.extend(ids.distinct().collect())
        return whole_sets(docs, sets, ids)

    monkeypatch.setattr(jaccard_join, "_whole_sets", recorded)
    rows = spark.createDataFrame(list(enumerate(texts + copies)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.jaccard_components(rows).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 5}
    assert len(wanted) == 2


def test_sketches_tell_long_texts_apart():
    draw = np.random.default_rng(3)
    shared = draw.integers(0, 1 << 63, 15000).astype(np.uint64)
    parts = [(9000, 6000), (9000, 6000), (15000, 0), (14900, 100), (1000, 10)]  # shingles in common, own shingles
    sets = [np.concatenate([shared[:n], draw.integers(0, 1 << 63, own).astype(np.uint64)]) for n, own in parts]
    groups = jaccard_join.possible_groups([jaccard_join._sketch(s) for s in sets], np.array([len(s) for s in sets]), np.arange(5))
    assert groups.tolist() == [0, 1, 2, 2, 4]


def test_sets_that_share_many_entries_meet_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "MEMBERS", 10)
    overlapping = [(e, (e + i) % 40, 30) for e in range(1000, 1020) for i in range(30)]
    chain = [(e, 9 * e + i, 10) for e in range(2000, 2010) for i in range(10)]  # neighbours have one set in common
    clouds = spark.createDataFrame([(e, s, s, n) for e, s, n in overlapping + chain], "entry long, set_id long, component long, _size long")
    got = {(r.entry, r.set_id, r.component, r._size) for r in jaccard_join._merged(clouds).collect()}
    assert got == {(0, s, s, 40) for s in range(40)} | {(e, s, s, n) for e, s, n in chain}


def test_near_copies_are_linked_when_a_copy_has_no_id(spark):
    text = " ".join(f"word{i}" for i in range(100))
    rows = spark.createDataFrame([(None, text), (1, text), (2, text + " more"), (3, "something else")], "doc_id long, text string")
    got = [(r.doc_id, r.component_id) for r in jaccard_join.jaccard_components(rows).collect()]
    assert sorted(got, key=str) == [(1, 1), (2, 1), (3, 3), (None, None)]


def test_fingerprints_of_edits(docs, made):
    rows = {r.doc_id: r for r in fingerprints.fingerprint_edits(docs, ranges=4).collect()}
    texts = [t or "" for _, t, *_ in made]
    prints = {}
    for i, text in enumerate(texts):
        following = texts[(i + 1) % len(texts)]
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, rows[i].fingerprint) == rows[i].fingerprint
    long_ones = [rows[i] for i, t in enumerate(texts) if len(_words(t)) > 100]
    assert all(r.near_edited > 0.5 for r in long_ones)


def test_quality_counts_and_verdicts(docs, made):
    rows = quality.with_verdict(quality.with_statistics(docs)).collect()
    assert len(rows) == len(made)
    for r in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        seen = Counter(windows)
        repeated = {i + k for i, x in enumerate(windows) if seen[x] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and not (r.kept and r.base_failed)


def test_shards_are_even_gapless_and_keep_copies_together(docs, made):
    rows = sharding.assign_shards(docs, 4).collect()
    shards = {i: [r for r in rows if r.shard == i] for i in range(4)}
    assert sorted(r.doc_id for r in rows) == [i for i, *_ in made]
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in shards.values())
    assert len({r.shard for r in rows if made[r.doc_id][1] == "same text here for all of us"}) == 1
    assert sharding.longest_first({"a": 7, "b": 5, "c": 4, "d": 4}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0}


def test_packing_keeps_every_word_and_conflicts_apart(docs, made):
    rows = packing.pack_documents(docs, capacity=200).collect()
    length, held = Counter(), Counter()
    for r in rows:
        length[r.sequence] += r.length
        held[r.doc_id] += r.length
    assert max(length.values()) <= 200
    assert held == {i: len(_words(t)) + 1 for i, t, *_ in made}
    sequences = packing.best_fit([5, 5, 3, 3, 2], ["a", "b", "c", "d", "e"], ["x", "x", "y", "y", "z"], 10)
    assert sequences == [0, 1, 0, 1, 0]
    assert packing.best_fit([3] * 6, ["a", "a", "b", "a", "a", "c"], list("uvwxyz"), 10) == [0, 1, 0, 2, 3, 0]


def test_language_model_base_is_exact_and_model_is_a_distribution(spark, docs, made):
    held_out = F.col("doc_id") % 5 == 1
    rows = language_model.score_texts(docs, held_out).collect()
    learned = Counter(w for i, t, *_ in made if i % 5 != 1 for w in [*_words(t), None])
    total, scale = sum(learned.values()), sum(learned.values()) + 0.5 * (len(learned) + 1)
    for r in rows:
        tokens = [*_words(made[r.doc_id][1]), None]
        assert r.base_score == pytest.approx(sum(math.log10((learned[w] + 0.5) / scale) for w in tokens), abs=1e-6)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(learned[w] > 0 for w in tokens), total)


@pytest.mark.parametrize("nodes, words, n", [(300, 400, 3000), (3, 10 ** 5, 3000), (5000, 7, 40), (1, 1, 1)])
def test_trie_levels_find_every_child_and_no_other(nodes, words, n):
    keys = np.unique(np.random.default_rng(1).integers(0, nodes * words, n))
    level = ngram_trie.level(keys // words, keys % words, np.full(len(keys), 0.5), nodes)
    level = ngram_trie.mapped([(name, x.dtype.str, x.tobytes()) for name, x in level.items()])
    asked = np.arange(nodes * words)
    expected = np.where(np.isin(asked, keys), np.searchsorted(keys, asked), -1)
    assert (ngram_trie.find(level, asked // words, asked % words) == expected).all()
    assert (ngram_trie.find(level, np.array([-1, 0]), np.array([0, -1])) == -1).all()


def test_new_texts_are_scored_from_a_stored_model(spark, docs):
    """Texts score alike whether they were held out from learning or come later, and known words raise a score."""
    held_out = F.col("doc_id") % 5 == 1
    expected = {r.doc_id: r for r in language_model.score_texts(docs, held_out).where("held_out").collect()}
    model = language_model.learn(docs.where(~held_out))
    got = {r.doc_id: r for r in language_model.score_new_texts(docs.where(held_out), model).collect()}
    assert got.keys() == expected.keys()
    for i, r in got.items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (expected[i].n_tokens, expected[i].n_known, expected[i].train_tokens)
        assert (r.base_score, r.score) == pytest.approx((expected[i].base_score, expected[i].score), abs=1e-3)


@pytest.mark.parametrize("partition", [language_model.PARTITION, 20_000])
def test_language_model_keeps_pairs_and_triples_of_all_words(spark, made, partition, monkeypatch):
    monkeypatch.setattr(language_model, "PARTITION", partition)
    monkeypatch.setattr(language_model, "LISTED", 15_000)
    many = " ".join(f"rare{i}" for i in range(20_000))
    texts = [*[t for _, t, *_ in made], many, many, many + " the end"]
    rows = language_model.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3),
                                      F.col("doc_id") % 5 == 1).collect()
    grams = [[(a, b, c) if b else (None, c) for a, b, c in zip([None, None, *w], [None, *w], [*w, None])] for w in map(_words, texts)]
    learned = [g for i, own in enumerate(grams) if i % 5 != 1 for g in own]
    level = {k: Counter(g[-k:] for g in learned if len(g) >= k) for k in (1, 2, 3)}
    total = {k: Counter() for k in (2, 3)}
    left = {k: Counter() for k in (2, 3)}
    for k in (2, 3):
        for g, n in level[k].items():
            total[k][g[:-1]] += n
            left[k][g[:-1]] += n - (n - 0.75 if n > 1 else 0)
    scale = len(learned) + 0.5 * (len(level[1]) + 1)

    def chance(g):
        p = (level[1][g[-1:]] + 0.5) / scale
        for k in range(2, len(g) + 1):
            context, n = g[-k:-1], level[k][g[-k:]]
            if total[k][context]:
                p = ((n - 0.75 if n > 1 else 0) + left[k][context] * p) / total[k][context]
        return p

    assert len(rows) == len(texts)
    for r in rows:
        assert r.score == pytest.approx(sum(math.log10(chance(g)) for g in grams[r.doc_id]), abs=1e-3 * r.n_tokens)


def test_quality_keeps_clean_texts_of_rare_languages(spark):
    """Twelve languages with four ordinary texts each, of words of their own: all of them stay, and a text of symbols goes."""
    draw = random.Random(7)
    rows = []
    for language in range(12):
        stock = ["".join(draw.choices("abcdefghijklmnoprstuvz", k=draw.randint(2, 9))) for _ in range(300)]
        for _ in range(4):
            sentences = [" ".join(draw.sample(stock, draw.randint(6, 14))).capitalize() + "." for _ in range(draw.randint(3, 12))]
            rows.append((len(rows), " ".join(sentences), f"l{language}", "web"))
    rows.append((len(rows), " ".join(f"{'#$%&|<>' * 6}{i}" for i in range(80)), "l0", "web"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality.with_verdict(quality.with_statistics(docs)).collect()}
    assert [i for i, k in kept.items() if not k] == [len(rows) - 1]


def test_language_identification_on_held_out_texts(spark):
    draw = random.Random(2)
    stock = {"en": "the house with green windows stands near that river".split(), "de": "das haus mit grünen fenstern steht nahe am fluss".split()}
    text = lambda name: " ".join(draw.choices(stock[name], k=12))
    learned = [(text(n), n) for n in stock for _ in range(40)]
    model = language_id.fit_on_sample(spark.createDataFrame(learned, "text string, lang string"))
    asked = [(i, text(n), n) for i, n in enumerate(list(stock) * 20)] + [(98, None, "en"), (99, "12 #", "en")]
    rows = language_id.with_language(spark.createDataFrame(asked, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang_pred == (r.lang if r.doc_id < 98 else "und") and 0 <= r.score <= 1 for r in rows)


def test_language_model_is_fitted_in_a_task(spark, monkeypatch):
    monkeypatch.setattr(language_id, "fit_presence", None)  # in this process only
    rows = [("the house near the river", "en"), ("das haus am fluss", "de"), ("a green window", "en"), ("ein fenster", "de")] * 5
    assert language_id.fit_on_sample(spark.createDataFrame(rows, "text string, lang string")).languages == ["de", "en"]


def test_texts_like_no_learned_language_are_rejected():
    draw = random.Random(4)
    stock = {"en": "the house with green windows stands near that river".split(), "de": "das haus mit grünen fenstern steht nahe am fluss".split()}
    text = lambda words: " ".join(draw.choices(words, k=12))
    names = [n for n in stock for _ in range(40)]
    model = language_id.fit([text(stock[n]) for n in names], names)
    # The last two texts are made up: random letters and a language that was not learned.
    asked = [*[text(stock[n]) for n in names], text(stock["en"] + stock["de"]), "qzx vkjw pfyq xxgz wqpk", "kaksi pientä lasta juoksi kotiin illalla"]
    found, scores = language_id.predict(model, asked, reject=True)
    assert found[:80] == names and found[80] in stock and found[81:] == ["und", "und"] and not scores[81:].any()


def test_quality_keeps_clean_texts_among_copies(spark):
    draw = random.Random(3)
    stock = ["of", "the", "river", "House", "standing", "near", "window.", "green,", "a", "considerable", "London", "walks"]
    stock += [f"{a}{b}" for a in ("re", "un", "inter", "o") for b in ("port", "do", "national", "ver")]
    clean = [" ".join(draw.choices(stock, weights=[draw.random() ** 2 for _ in stock], k=draw.randint(60, 200))) for _ in range(300)]
    texts = clean + clean[:1] * 1500
    rows = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    judged = quality.with_verdict(quality.with_statistics(rows)).where("not base_failed")
    assert judged.where("not kept").count() == 0


def test_url_rules(spark):
    urls = [None, "no host", "http://A.Example.NET/en/1?x", "https://example.net/de/", "http://x.org/fr/a#b", "http://net?/en/", "x://badnet/"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES)
    got = {r.page_id: (r.host, r.path, r.rule) for r in rows.collect()}
    assert got == {0: ("", "", None), 1: ("", "", None), 2: ("a.example.net", "/en/1", "example.net/en/"), 3: ("example.net", "/de/", "net/"),
                   4: ("x.org", "/fr/a", "org/fr/"), 5: ("net", "", None), 6: ("badnet", "/", None)}


def test_url_models_equal_plain_counts(spark):
    """Made-up URLs that differ in punctuation only; letters are alike in both cases, and so are digits."""
    learned = [("a-b.c/1/x", False), ("a-b.c/2/y", False), ("a.b-c/x_1", True), ("A.B-C/x_22?q", True), ("a~b", True)]
    plain = lambda url: [*re.sub("[0-9]", "0", url.lower()), "end"]

    def log_likelihood(url, of):
        total, text = 0.0, plain(url)
        for i, x in enumerate(text):
            p = 1 / 64
            for order in range(url_filter.ORDERS):
                context = lambda t, j: tuple(t[j - k] if j >= k else "end" for k in range(1, order + 1))
                after = Counter(t[j] for u, blocked in learned if blocked is of for t in [plain(u)] for j in range(len(t))
                                if context(t, j) == context(text, i))
                p = (after[x] + (len(after) + 0.5) * p) / (after.total() + len(after) + 0.5)
            total += math.log(p)
        return total / len(text)

    asked = ["a-b.c/7/x", "a.b-c/x_3", "anb/c", "", "a+b"]
    found = url_filter.likelihood_ratios(url_filter.train(spark.createDataFrame(learned, "site string, blocked boolean")), asked)
    assert found == pytest.approx([log_likelihood(u, True) - log_likelihood(u, False) for u in asked], rel=1e-4)


def test_urls_are_judged_by_their_query(spark):
    urls = [f"http://a{i}.{end}?{query}{i}" for i in range(300) for end, query in (("net/fr/item", "bet=casino"), ("org/fr/item", "page=news"))]
    urls += ["http://b.com/fr/item?bet=casino7", "http://b.com/fr/item?page=news7"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES)
    assert {r.page_id: r.verdict for r in rows.where("rule is null").collect()} == {600: "block", 601: "allow"}


def test_page_text(spark):
    html = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="cookie-notice">We use cookies</div><div class="post-12"><h1>A &amp; B</h1><p>First <b>bold
    text.<p>Second&nbsp;one.</div><div id="comments"><p>Nice!</p></div><aside>More</aside><footer>&copy; x</footer>"""
    rows = [(1, "http://h/1", html), (2, "http://h/2", None), (3, None, "")]
    got = {r.page_id: (r.text, r.n_chars) for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: ("A & B\n\nFirst bold text.\n\nSecond one.", 36), 2: ("", 0), 3: ("", 0)}


def test_page_text_of_nested_and_several_sections():
    long = "A long sentence of the body. " * 9
    nav = '<div class="links"><a href="/a">Another page</a> <a href="/b">And one more page</a></div>'
    nested = f"<body>{nav}<article><h1>Title</h1><p>Lead.</p><div class=body><p>{long}</p></div></article></body>"
    several = f"<body>{nav}<article><section class=intro><p>Lead.</p></section><section class=main><p>{long}</p></section></article></body>"
    for page, first in ((nested, ["Title", "Lead."]), (several, ["Lead."])):
        found = html_text.Page(page)
        assert found.path(found.best_container()) == "body article"
        assert found.text_below(None) == "\n\n".join([*first, long.strip()])


@pytest.mark.parametrize("page", [
    '<html class="has-header"><body class="no-sidebar">{}</body></html>', '<body><div class="content with-sidebar">{}</div></body>',
    '<body><article class="share-enabled">{}</article></body>', '<body><div class="page"><div class="post">{}</div></div></body>',
    '<body><div class="post"><h1>Title</h1><div class="text">{}</div></div></body>',
    '<body><div class="post">{}</div><div class="comments"><p>' + "A long reply of a reader. " * 90 + "</p></div></body>"])
@pytest.mark.parametrize("after", ["", '<div class="legal">Copyright of the test, all rights reserved</div>'])
def test_page_text_below_layout_classes(page, after):
    """Made-up pages with classes that speak of other parts of the page, and a last line without links."""
    menu = '<div class="top"><a href="/a">Another page</a> <a href="/b">And one more page</a></div>'
    long = "A long sentence of the body. " * 9
    html = page.format(f"<p>{long}</p><p>End.</p>").replace("<body>", f"<body>{menu}").replace("</body>", f"{after}</body>")
    title = ["Title"] if "h1" in page else []
    wanted = "\n\n".join([*title, long.strip(), "End."])
    if 'class="no-sidebar"' in page:  # here the text stands in the body itself, with the last line
        wanted = "\n\n".join([wanted, *re.findall("Copyright[^<]*", after)])
    assert html_text.Page(html).text_below(None) == wanted


def test_pages_of_a_host_agree(spark):
    """The third page has a longer list of offers than article; the host's other pages show where its article is."""
    page = lambda text, offers: f"<body><div class='text-{len(text)}'><p>{text}</p></div><div class='offers'><p>{offers}</p></div></body>"
    long, short = "A long sentence of the body. " * 9, "A short note."
    rows = [(1, "http://a.example/1", page(long, "Buy.")), (2, "http://a.example/2", page(long, "Buy.")), (3, "http://a.example/3", page(short, long)),
            (4, "http://b.example/3", page(short, long))]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: long.strip(), 2: long.strip(), 3: short, 4: long.strip()}


@pytest.mark.parametrize("piece", ["<div>", "<a ", "<a '", "<b><div></b>", "<!", "</p", "<li>", "<p>x", "<div class=a><a>x", '<a x=">'])
def test_broken_pages_are_read_in_good_time(piece):
    start = time.perf_counter()
    html_text.Page("<p>Text</p>" + piece * (1_000_000 // len(piece))).text_below(None)
    assert time.perf_counter() - start < 30


def test_pieces_are_sampled_across_long_runs():
    from types import SimpleNamespace

    from ledgerloom.llm import piece_sampling
    pieces = {"abc": (0, 1.0), "a": (1, 1e-6), "b": (2, 1e-6), "c": (3, 1e-6)}
    sampler = piece_sampling.Sampler(SimpleNamespace(pieces=pieces, longest=3, byte_ids={ord("x"): 4}))
    found = sampler.sample(["abc" * 50, "x" * 500 + "abc" * 50], np.array([1, 2], np.uint64))
    assert [f.tolist() for f in found] == [[0] * 50, [4] * 500 + [0] * 50]


def test_sampled_pieces_spell_the_text(spark, docs, made):
    piece_sampling = pytest.importorskip("ledgerloom.llm.piece_sampling")
    import os
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    vocabulary = piece_sampling.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    first, again = ({r.doc_id: list(r.pieces) for r in piece_sampling.sample_pieces(d).collect()} for d in (docs, docs.repartition(5)))
    assert first == again
    assert {i: vocabulary.decode(ids) for i, ids in first.items()} == {i: t or "" for i, t, *_ in made}


def test_url_and_page_columns_of_the_same_name(spark):
    rows = spark.createDataFrame([(1, "http://a.net/x", "<p>Text</p>", "clash", 5)], "page_id long, url string, html string, host string, text int")
    assert [(r.host, r.verdict) for r in url_filter.judge_urls(rows, RULES).collect()] == [("a.net", "block")]
    assert [(r.page_id, r.text) for r in html_text.extract_text(rows).collect()] == [(1, "Text")]
    assert url_filter.judge_urls(rows.limit(0), RULES).count() == html_text.extract_text(rows.limit(0)).count() == 0


def test_documents_without_a_source_share_sequences():
    assert packing.best_fit([3] * 6, [None] * 4 + ["a", "a"], range(6), 9) == [0, 0, 0, 1, 1, 2]


def test_empty_tables(nothing):
    assert jaccard_join.jaccard_components(nothing).count() == 0
    assert fingerprints.fingerprint_edits(nothing).count() == 0
    assert quality.with_verdict(quality.with_statistics(nothing)).count() == 0
    assert sharding.assign_shards(nothing).count() == 0
    assert packing.pack_documents(nothing).count() == 0
    assert language_model.score_texts(nothing, F.lit(False)).count() == 0
    assert language_id.with_language(nothing, language_id.fit_on_sample(nothing)).count() == 0
