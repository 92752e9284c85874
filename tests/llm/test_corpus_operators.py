"""The corpus operators on small tables, odd rows included, against direct computation."""

import hashlib
import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from catprism.llm import byte_bpe, chat_format, decontamination, exact_dedup, html_text, language_id, line_dedup, ppm, shingle_join, url_filter
from catprism.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, score double"


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up rows: nulls, empty and very long texts, copies, near copies and a repeated row. ``score`` clashes with result columns."""
    rng = random.Random(5)
    base = [words(rng, 60) for _ in range(6)]
    near = base[0].split()
    near[30] = "changed"
    texts = [*base, base[1], base[1].upper(), " ".join(near), None, "", "  \n ", "one two", "ONE  two", words(rng, 30_000), "Straße é 日本 😀"]
    rows = [(i, t, "en", 0.5) for i, t in enumerate(texts)] + [(3, base[3], None, None), (None, base[4], None, 1.0)]
    return spark.createDataFrame(rows, DOCS)


def test_bpe_equals_the_reference_encoder(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    exact = tiktoken.Encoding("own", pat_str=byte_bpe.GPT2_PATTERN, mergeable_ranks=ranks, special_tokens={})
    codec, rng = byte_bpe.BytePairCodec(ranks), random.Random(1)
    for _ in range(500):
        text = "".join(rng.choice(["a", "the", "ing", " ", "\n", "é", "12", "!", "***", "\x85", "日本", "😀", "'s", "Z"]) for _ in range(rng.randrange(40)))
        assert np.frombuffer(codec.encode(text), "<u4").tolist() == exact.encode_ordinary(text)
    shared = byte_bpe.share_ranks(spark, path)
    for row in byte_bpe.decode(byte_bpe.encode(docs, shared), shared).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == exact.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_bpe.encode(docs.limit(0), shared).count() == 0


def test_exact_copies(docs):
    rows, groups = docs.collect(), defaultdict(list)
    for row in rows:
        groups[(row.text or "").encode().lower()].append(row.doc_id)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected.update((i, keep, len(ids), i == keep, hashlib.sha256(text).hexdigest()) for i in ids)
    assert Counter(map(tuple, exact_dedup.text_owners(docs).collect())) == expected
    # Tries that are written out after every text, and copies that part from their owner, change nothing.
    for limits in ({"trie_bytes": 0}, {"ids_held": 1}, {"trie_bytes": 0, "ids_held": 0}):
        assert Counter(map(tuple, exact_dedup.text_owners(docs.unionAll(docs).coalesce(1), **limits).collect())) == Counter(
            {(i, keep, 2 * size, *rest): 2 * n for (i, keep, size, *rest), n in expected.items()}
        )
    assert exact_dedup.text_owners(docs.limit(0)).count() == 0


def test_trie_tells_prefixes_apart():
    trie, texts = exact_dedup.PatriciaTrie(), [b"", b"a", b"abc", b"abd", b"ab", b"b", b"abcd"]
    assert [trie.insert(x, i) for i, x in enumerate(texts)] == list(range(7))
    assert [trie.insert(x, 99) for x in texts] == list(range(7))
    assert sorted(trie.owners()) == list(range(7))


def test_long_texts_are_looked_up_in_parts(monkeypatch):
    model = language_id.LanguageModel(["a", "b"], np.log(np.random.default_rng(1).dirichlet(np.ones(language_id.CELLS), 2).T).astype(np.float32))
    texts = [b" made up words for this test " * n for n in (1, 40, 3)]
    whole = language_id.language_shares(texts, model)
    monkeypatch.setattr(language_id, "SPANS_AT_ONCE", 2)
    assert np.allclose(language_id.language_shares(texts, model), whole)


def test_url_rules_and_terms(spark):
    policy = url_filter.UrlPolicy({"net/": "block", "example.net/en/": "allow"}, strict=("spam",), soft=("free", "win"))
    cases = {
        "http://A.example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de": ("example.net", "/de", "net/", "block"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://a.org/spam": ("a.org", "/spam", None, "block"),
        "http://a.org/spammer": ("a.org", "/spammer", None, "allow"),
        "http://a.org/free-free": ("a.org", "/free-free", None, "allow"),
        "http://a.org/free-win#x": ("a.org", "/free-win", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in cases], "url string")
    for row in url_filter.judge_urls(pages, policy).collect():
        assert (row.judged.host, row.judged.path, row.judged.rule, row.judged.verdict) == cases[row.url]


def ppm_log(counts, symbol, context):
    """The probability of a symbol after a context, by escapes to ever shorter contexts; ``counts`` has the followers of each."""
    ruled_out, total = set(), 0.0
    for k in range(len(context), -1, -1):
        seen = counts.get(context[len(context) - k :], {})
        left = {s: n for s, n in seen.items() if s not in ruled_out}
        size = sum(left.values())
        if symbol in left:
            return total + np.log10((left[symbol] - 0.5) / size)
        if size:
            total += np.log10(len(left) / 2 / size)
        ruled_out = set(seen)
    return total - np.log10(max(ppm.END + 1 - len(counts.get((), {})), 1))


@pytest.mark.parametrize("order", [2, 5])
def test_ppm_scores_equal_direct_prediction(spark, docs, order):
    texts = [(r.doc_id, b" ".join((r.text or "").encode().lower().split())) for r in docs.collect()]
    symbols = [(i, (ppm.START,) * order + tuple(text) + (ppm.END,)) for i, text in texts]
    counts = {}
    for i, text in symbols:
        if i is None or i % 4 != 1:
            for at in range(order, len(text)):
                for k in range(order + 1):
                    counts.setdefault(text[at - k : at], Counter())[text[at]] += 1
    log = cache(lambda symbol, context: ppm_log(counts, symbol, context))
    expected = sorted(sum(log(text[at], text[at - order : at]) for at in range(order, len(text))) for _, text in symbols)
    got = sorted(r.score for r in ppm.score_documents(docs, F.col("doc_id") % 4 == 1, order).collect())
    assert got == pytest.approx(expected, rel=1e-6)
    for context in [*counts][:: max(1, len(counts) // 50)]:
        whole = (ppm.START,) * (order - len(context)) + context
        assert sum(10 ** ppm_log(counts, s, whole) for s in range(257)) == pytest.approx(1)


def test_word_scores(docs):
    result = ppm.score_documents(docs, F.col("doc_id") % 4 == 1).collect()
    tokens = lambda text: [*(text or "").encode().lower().split(), None]
    rows = [(r.doc_id, tokens(r.text)) for r in docs.collect()]
    seen = Counter(w for i, t in rows if i is None or i % 4 != 1 for w in t)
    total, distinct = sum(seen.values()), len(seen)
    expected = sorted((len(t), sum(seen[w] > 0 for w in t), round(sum(np.log10((seen[w] + 1) / (total + distinct + 1)) for w in t), 4)) for _, t in rows)
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 4)) for r in result) == expected
    assert all(r.train_tokens == total and r.score < 0 for r in result)


def test_buckets_follow_the_length_of_texts(spark, docs, monkeypatch):
    texts = spark.range(400).selectExpr("id AS doc_id", "CAST(repeat('word ', 100) AS BINARY) AS text")
    count = lambda rows: ppm.in_buckets(rows)[0].select("bucket").distinct().count()
    assert count(texts) > 1 or spark.sparkContext.defaultParallelism == 1
    monkeypatch.setattr(ppm, "BUCKET_BYTES", 2_000)
    assert count(texts) > 50
    assert ppm.score_documents(docs, F.lit(False)).count() == docs.count()


def test_languages(spark):
    rng = random.Random(2)
    letters = {"aa": "abcde", "bb": "vwxyz"}  # two made-up languages
    text = lambda lang, n: " ".join("".join(rng.choices(letters[lang], k=4)) for _ in range(n))
    train = spark.createDataFrame([(i, text(lang, 50), lang, 0.0) for i in range(20) for lang in letters] + [(99, None, "aa", None), (98, "x", None, None)], DOCS)
    model = language_id.train(train)
    cases = [(0, text("aa", 40), "aa"), (1, text("bb", 3), "bb"), (2, None, "und"), (3, " 12 !", "und"), (4, text("aa", 60) + text("bb", 40), "aa"), (5, "", "und")]
    found = {r.doc_id: r for r in language_id.identify(spark.createDataFrame(cases, "doc_id long, text string, language string"), model).collect()}
    assert {i: r.language.lang for i, r in found.items()} == {i: lang for i, _, lang in cases}
    assert set(found[4].language.languages) == {"aa", "bb"} and 0.5 < found[4].language.score < 0.7
    assert language_id.identify(train, language_id.train(train.limit(0))).where("language.lang != 'und'").count() == 0


def test_control_strings_round_trip():
    rng = random.Random(3)
    for _ in range(3000):  # made-up turns full of control strings
        text, role = ("".join(rng.choice(["<", "|", ">", "\\", "\n", "a", *chat_format.CONTROL]) for _ in range(rng.randrange(8))) for _ in range(2))
        assert not any(x in chat_format.escape(text) for x in chat_format.CONTROL)
        assert chat_format.read_turns(chat_format.format_turns([(role, text), ("assistant", None)])[0]) == [(role, text), ("assistant", "")]


def test_best_branch_of_a_reply_tree(spark):
    # Made-up replies: 1 -> 2 -> 4 and 1 -> 3; 8 and 9 answer each other and have no root.
    rows = [(7, 1, None, "user", "q", 0.0), (7, 2, 1, "assistant", "low", 0.0), (7, 4, 2, "user", "x", 0.1), (7, 3, 1, "assistant", "high", 0.9)]
    rows += [(7, 8, 9, "user", "c", 1.0), (7, 9, 8, "user", "c", 1.0), (None, 1, 5, None, None, None), (7, 1, None, "user", "q", 0.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    done = {r.tree_id: r for r in chat_format.format_conversations(messages).collect()}
    assert set(done) == {7, None} and chat_format.read_turns(done[7].formatted) == [("user", "q"), ("assistant", "high")]
    start, end = done[7].loss_spans[0]
    assert done[7].formatted[start:end] == "high"
    both = chat_format.format_conversations(messages, branches=2).where("tree_id = 7")
    assert {r.rank: len(chat_format.read_turns(r.formatted)) for r in both.collect()} == {1: 2, 2: 3}
    assert chat_format.format_conversations(messages.limit(0)).count() == 0


def _components(sets, share):
    root = {i: i for i in range(len(sets))}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= share * len(a | b):
                old, new = root[i], root[j]
                root = {k: new if v == old else v for k, v in root.items()}
    return root


def test_near_copies(docs):
    rows = docs.where("doc_id is not null").collect()
    tokens = [(r.text or "").encode().lower().split() for r in rows]
    sets = [frozenset(tuple(t[i : i + 4]) for i in range(len(t) - 3)) or frozenset([tuple(t)] if t else []) for t in tokens]
    roots, smallest = _components(sets, 85), {}
    for i, r in enumerate(rows):
        smallest[roots[i]] = min(smallest.get(roots[i], r.doc_id), r.doc_id)
    expected = sorted((r.doc_id, len(sets[i]), smallest[roots[i]]) for i, r in enumerate(rows))
    assert sorted(map(tuple, shingle_join.document_components(docs.where("doc_id is not null"), 4, 85).collect())) == expected
    assert shingle_join.document_components(docs).count() == docs.count()
    assert shingle_join.document_components(docs.limit(0)).count() == 0


def test_keys_meet_for_every_similar_pair():
    rng = np.random.default_rng(4)
    for size in (6, 7, 13, 40, 300):
        for _ in range(30):
            own = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
            changes = rng.integers(0, size // 5 + 1)
            other = np.unique(np.concatenate((own[changes // 2 :], rng.integers(0, 2**63, changes - changes // 2).astype(np.uint64))))
            common = len(np.intersect1d(own, other))
            if common * 100 < 85 * (len(own) + len(other) - common) or common == len(own) == len(other):
                continue
            keys, owner = shingle_join.segment_keys(np.concatenate((own, other)), np.array([len(own), len(other)]), 85, 1000)
            assert len(np.intersect1d(keys[owner == 0], keys[owner == 1]))


def test_repeated_lines(spark):
    # Made-up lines: one exact copy, one with a changed character, and one that is alone.
    line = "the quick brown fox jumps over the lazy dog near the quiet river bank at dawn"
    texts = [f"{line}\n\nalone in this text", f"x\n{line.upper()}", line.replace("quiet", "quiex"), None, "  ", "é"]
    docs = spark.createDataFrame([(i, t, None, 0.0) for i, t in enumerate(texts)], DOCS)
    groups = {(r.doc_id, r.line_no): (r.first_doc_id, r.first_line_no, r.group_size, r.kept) for r in line_dedup.line_groups(docs).collect()}
    assert groups == {
        (0, 0): (0, 0, 3, True), (0, 2): (0, 2, 1, True), (1, 0): (1, 0, 1, True), (1, 1): (0, 0, 3, False), (2, 0): (0, 0, 3, False), (5, 0): (5, 0, 1, True),
    }
    assert {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()} == {0: texts[0], 1: "x", 3: None, 4: "  ", 5: "é"}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(60, 50), (50, 60), (7, 7), (None, 3)], "a long, b long")
    assert {r.id: r.root for r in connected_components(edges).collect()} == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50}


def test_benchmark_items_are_found(spark):
    rng = random.Random(6)
    items = [(i, words(rng, 20, 3000), words(rng, 4, 3000)) for i in range(30)] + [(90, None, None), (91, "", " ")]
    held = f"{words(rng, 500)} {items[3][1].upper()}, {items[3][2]}! {words(rng, 300)}"
    docs = spark.createDataFrame([(1, held, "en", 0.0), (2, words(rng, 900, 3000), "en", 0.0), (3, None, None, None), (4, items[5][1], "en", 0.0)], DOCS)
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    assert [(r.doc_id, r.item_id) for r in decontamination.contaminated_documents(docs, table).collect()] == [(1, 3)]
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, table).collect()} == {2, 3, 4}
    assert decontamination.contaminated_documents(docs, table.limit(0)).count() == 0


def test_results_do_not_depend_on_the_size_of_an_index(spark, monkeypatch):
    rng = random.Random(8)
    items = [(i, words(rng, rng.randrange(5, 20), 300), words(rng, 3, 300)) for i in range(12)] + [(90, None, " ")]
    texts = [f"{words(rng, 80)} {q} {a} {words(rng, 50)}" for _, q, a in items[:6]]
    docs = spark.createDataFrame([(i, x, "en", 0.0) for i, x in enumerate(texts)], DOCS)
    table = spark.createDataFrame(items, "item_id long, question string, answer string")
    found = lambda: sorted(map(tuple, decontamination.contaminated_passages(docs, table).collect()))
    whole = found()
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 5)
    assert {(i, i) for i in range(6)} <= {(x[0], x[2]) for x in whole}
    assert len(list(decontamination.item_indexes(table))) == 3
    assert [x[:3] for x in found()] == [x[:3] for x in whole] and np.allclose([x[3:] for x in found()], [x[3:] for x in whole])


def test_search_equals_full_scoring():
    rng = random.Random(7)
    index = decontamination.ItemIndex([(i, words(rng, rng.randrange(1, 12), 50), "end") for i in range(100)])
    for _ in range(100):
        query, scores = sorted(rng.sample(range(len(index.words)), 12)), Counter()
        for term in query:
            scores.update(dict(zip(index.postings[term].items, index.postings[term].scores)))
        assert [i for i, _ in index.search(query, 0.4)] == sorted(i for i, x in scores.items() if x >= 0.4)


def test_main_text(spark):
    page = """<html><head><title>t</title></head><body><header><h1>Site</h1></header><nav><a>Home</a></nav><script>var a="</p>"</script>
    <article><h1>Head &amp; line</h1><p><b>First,\n  part.<p>Second <i>part</i>.<div class="ad">Buy!</div><form>x</form></article>
    <div class="comments"><p>I like this, a lot. Really.</p></div><footer>(c)</footer>"""
    plain = "<div class=menu>Home</div><div id=content><h2>Short</h2><p>A long text, with marks. And more.</p></div>"
    cases = {page: "Head & line\nFirst, part.\nSecond part.", plain: "Short\nA long text, with marks. And more.", None: "", "": "", "just  text": "just text", "<p": ""}
    pages = spark.createDataFrame([(x, 1) for x in cases], "html string, text int")
    assert {r.html: r.text for r in html_text.extract_text(pages).collect()} == cases


# Made-up prose for pages: long paragraphs, short ones and cells.
LONG = " ".join(["The river rose, and the town waited for news."] * 13)
SHORT = "A short remark, made late. It was heard by all who had stayed behind that night."


def test_amount_and_ratios_choose_the_main_text():
    story, teaser = f"<p>{LONG}</p>" * 3, "<article><h3>Other headline</h3></article>"
    text = "\n".join([LONG] * 3)
    assert html_text.main_text(f'<body><div class="story">{story}</div>{teaser}</body>') == text
    assert html_text.main_text(f'<body>{teaser * 5}<div class="story">{story}</div></body>') == text
    assert html_text.main_text(f"<body><article>{story}</article>{teaser}</body>") == text
    assert html_text.main_text(f"<body><div><a>Home</a> <a>News</a></div><h1>Head</h1><div>{story}</div></body>") == f"Head\n{text}"
    assert html_text.main_text("<body><div><a>Nothing but links</a></div></body>") == "Nothing but links"


@pytest.mark.parametrize(
    "page",
    [
        '<div class="layout with-sidebar">{}</div>',
        '<article class="post category-social">{}</article>',
        '<form id="page"><div class="menu">Home</div><div>{}</div></form>',
        '<div class="sidebar"><div>{}</div></div><p>Cookies, yes.</p>',
        '<article><div class="share">{}</div></article>',
        '<article>{}</article><div class="comments"><p>' + LONG * 9 + "</p></div>",
        '<article>{}</article><div class="sidebar"><p>' + LONG * 9 + "</p></div>",
    ],
)
def test_a_frame_around_the_text_is_no_boilerplate(page):
    assert html_text.main_text(f"<body>{page.format(f'<p>{LONG}</p>')}<footer>(c)</footer></body>") == LONG


def test_short_parts_of_the_main_text_stay():
    sections = f'<section id="a"><p>{LONG}</p></section><section id="b"><p>{SHORT}</p></section>'
    assert html_text.main_text(f"<body>{sections}</body>") == f"{LONG}\n{SHORT}"
    table = "<table><tr><th>Year<th>Level<tr><td>1990<td>7 m</table>"
    for page in (f"<div><p>{LONG}</p>{table}</div>", f"<article>{sections}{table}</article>", f"<p>{LONG}</p>{table}"):
        assert html_text.main_text(f"<body>{page}</body>").endswith("\nYear\nLevel\n1990\n7 m")
