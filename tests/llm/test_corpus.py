"""Corpus operators against brute-force versions, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import random
import textwrap
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridgeline.llm import decontaminate, exact_dedup, html_text, language, licences, line_dedup, mixing, near_dedup, personal_data, url_rules

DOCS = "doc_id long, text string, source string, size string"  # the last name clashes with a result's


def made_up_words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    text = made_up_words(1, 300)
    near = text[:150] + ["changed"] + text[151:]
    far = text[:100] + made_up_words(2, 200)
    texts = [None, "", " \n", "one", "one", "One", "a b c", " ".join(text), " ".join(near), " ".join(far), " ".join(text), " ".join(made_up_words(3, 20_000))]
    return [(i, t, "s" if i % 3 else None, "x") for i, t in enumerate(texts)]


def result(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


@pytest.mark.parametrize("room", [1, 1 << 20])
def test_exact_duplicates(spark, rows, room):
    got = result(exact_dedup.exact_duplicates(spark.createDataFrame(rows, DOCS), room), "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    for i, text, *_ in rows:
        same = [j for j, t, *_ in rows if (t or "") == (text or "")]
        assert got[i] == (max(same), len(same), i == max(same), hashlib.sha256((text or "").encode()).hexdigest())


def test_near_duplicates(spark, rows):
    got = result(near_dedup.near_duplicates(spark.createDataFrame(rows, DOCS), 5, 85), "doc_id", "n_shingles", "component_id")
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_forest_joins_what_all_pairs_join():
    import numpy as np

    pick = random.Random(5)
    sets = [np.unique(np.array(pick.sample(range(60), 40), np.uint64)) for _ in range(60)]
    links = near_dedup.forest(list(range(60)), sets, 60)
    assert len(links) < 60

    def groups(pairs):
        label = list(range(60))
        for a, b in pairs:
            label = [label[a] if x == label[b] else x for x in label]
        return {frozenset(i for i in range(60) if label[i] == x) for x in label}

    every = [(a, b) for a, b in combinations(range(60), 2) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 60 * len(np.union1d(sets[a], sets[b]))]
    assert groups(links) == groups(every)


def test_contaminated_allows_substitutions(spark):
    item = made_up_words(7, 30)
    changed = item[:6] + ["other"] + item[7:]
    torn = [w if i % 3 else "x" for i, w in enumerate(item)]
    docs = [(1, " ".join(made_up_words(8, 40) + item)), (2, "Start. " + ", ".join(changed).upper()), (3, " ".join(torn)), (4, None), (5, "")]
    got = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(0, " ".join(item)), (1, None)], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 0), (2, 0)}


def test_contaminated_reads_documents_once_and_finds_items_cut_at_their_ends(spark, scratch_dir):
    item, other = made_up_words(7, 40), made_up_words(8, 40)
    docs = [(1, item[20:] + other), (2, other + item[:15]), (3, item[10:30]), (4, other), (4, other[:9] + item), (None, item)]
    spark.createDataFrame([(i, " ".join(words)) for i, words in docs], "doc_id long, text string").write.parquet(f"{scratch_dir}/docs")
    got = decontaminate.contaminated(spark.read.parquet(f"{scratch_dir}/docs"), spark.createDataFrame([("a", " ".join(item))], "item_id string, text string"))
    assert got._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert {(r.doc_id, r.item_id, r.first_word, r.same_words) for r in got.collect()} == {(1, "a", 0, 13), (2, "a", 40, 13), (3, "a", 0, 13), (4, "a", 9, 13)}


def test_html_main_text():
    page = "<body><nav><a>Menu</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p><b>Long  text<br>goes on</p><p>End.</p><div class=comments>Nice</div></article><footer>c</footer>"
    assert html_text.main_text(page) == "A & B\nLong text goes on\nEnd."
    assert html_text.main_text(None) == html_text.main_text("<p>") == ""


def test_html_keeps_the_long_text_beside_an_article():
    long = [f"{i} " + "word " * 300 for i in range(4)]
    items = [f"item {i} of a list with some short text" for i in range(12)]
    text = "".join(f"<p>{p}</p>" for p in long[:2]) + "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" + "".join(f"<p>{p}</p>" for p in long[2:])
    page = f"<body class='layout has-sidebar'><div class='page with-nav'><div>{text}</div><article><h3>Other</h3><p>A teaser of some other page.</p></article></div></body>"
    assert html_text.main_text(page).split("\n") == [p.strip() for p in [*long[:2], *items, *long[2:]]]
    assert html_text.main_text("<div><p>Text</p><div class='no-border sidebar'>Aside</div></div>") == "Text"


def test_full_licence_texts(spark):
    full = {file.stem: file.read_text("utf-8") for file in licences.TEXTS.glob("*.txt")}
    mit = next(text for name, text in licences.KNOWN if name == "MIT" and len(text) > 500)
    heads = ["MIT License\n\nCopyright (c) Microsoft Corporation.\n\n", "The MIT License (MIT)\n© 2020 Somebody\nCopyright Somebody Else\n"]
    docs = [(name, text) for name, text in full.items()] + [("MIT", head + textwrap.fill(mit, width)) for head in heads for width in range(40, 100)]
    docs += [(name, textwrap.fill(full[name], width)) for name in ("BSD-2-Clause", "BSD-3-Clause") for width in range(40, 100)]
    docs += [("BSD-2-Clause", full["BSD-2-Clause"].replace("1. ", "* ").replace("2. ", "* "))]
    docs.append(("Apache-2.0", full["Apache-2.0"].split("   APPENDIX")[0]))
    got = licences.scan_licences(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(docs)], "doc_id long, text string"), licences.known_licences(spark))
    assert {(r.doc_id, r.licence) for r in got.where("whole_text").collect()} == {(i, name) for i, (name, _) in enumerate(docs)}


def test_licences(spark):
    docs = [(1, "Some text.\nReleased under the MIT licence!"), (2, "Copyright 2020 Somebody\n" + licences.KNOWN[-1][1].upper()), (3, None), (4, "a licence")]
    got = licences.scan_licences(spark.createDataFrame(docs, "doc_id long, text string"), licences.known_licences(spark))
    assert {tuple(r) for r in got.collect()} == {(1, "MIT", False, 1), (2, "ISC", True, 0)}


def test_mix_meets_targets(spark):
    docs = [(i, " ".join(["w"] * (1 + i % 9)), [None, "a", "b", "c"][i % 4], "x") for i in range(4_000)] + [(9_999, None, "empty", "x")]
    got = mixing.mix_sources(spark.createDataFrame(docs, DOCS)).join(spark.createDataFrame(docs, DOCS).select("doc_id", "source"), "doc_id")
    assert got.where("taken > 3 * size").isEmpty()
    by = {r.source: r for r in got.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect()}
    assert sum(r.target for r in by.values()) == pytest.approx(sum(r.size for r in by.values()))
    assert all(abs(r.taken - r.target) <= 9 for r in by.values())
    assert by["b"].target == pytest.approx(2 * by["a"].target) and by["empty"].target == 0


def test_mix_passes_on_while_documents_fit(spark):
    pick = random.Random(3)
    docs = [(i, " ".join(["w"] * int(pick.paretovariate(0.7))), "abc"[i % 3], "x") for i in range(600)]
    docs = [(i, text[:20_000], *rest) for i, text, *rest in docs]
    got = mixing.mix_sources(spark.createDataFrame(docs, DOCS)).join(spark.createDataFrame(docs, DOCS).select("doc_id", "source"), "doc_id").collect()
    for source in "abc":
        rows = [r for r in got if r.source == source]
        need = rows[0].target - sum(r.taken for r in rows)
        fewest = min(r.copies for r in rows)
        assert need >= 0 and not [r for r in rows if r.copies == fewest < 3 and r.size <= need]


def test_identifiers():
    text = "Ü mail a.b@c.example or a@b@c.de, 10.0.0.1 and 999.1.1.1, 4111 1111 1111 1111, +49 (30) 1234567"  # made up for the test
    found = [(k, text[a:b]) for k, a, b in personal_data.identifiers(text)]
    assert found == [("email", "a.b@c.example"), ("email", "b@c.de"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+49 (30) 1234567")]
    assert personal_data.sanitise("x 10.0.0.1 y", [("ip", 2, 10)]) == "x [ip] y"


def test_terms_that_disclose_an_identifier(spark):
    texts = [f"{w} write to Quillon at q@x.example {w}" for w in made_up_words(4, 6)] + made_up_words(5, 200) + [None, ""]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: {texts[r.doc_id][s.start : s.end] for s in r.spans} for r in personal_data.find_personal_data(docs).collect()}
    assert len(spans) == len(texts) and {"Quillon", "q@x.example"} <= spans[0] and not spans[100]


def test_terms_far_from_the_identifier(spark):
    texts = [f"Quillon {' '.join(made_up_words(20 + i, 60))} quill@x.example" for i in range(4)] + made_up_words(5, 200)  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r.doc_id: {texts[r.doc_id][s.start : s.end] for s in r.spans} for r in personal_data.find_personal_data(docs).collect()}
    assert spans[0] == {"Quillon", "quill@x.example"} and not spans[100]


def test_documents_without_language_labels_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None), (3, "12 !", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [(1, "some text", None)]
    pick = random.Random(9)
    docs = [(i, " ".join(pick.choices(words.split(), k=12)), lang if i > 1 else None) for i, (lang, words) in enumerate([("aa", "the and of that with"), ("bb", "der die und nicht ein")] * 9)]
    got = result(corpus_pipeline.known_language(spark, spark.createDataFrame(docs, "doc_id long, text string, lang string"), ""), "doc_id", "lang")
    assert got == {i: (["aa", "bb"][i % 2],) for i in range(18)}


def test_repeated_lines_go(spark):
    line = " ".join(made_up_words(6, 120))
    docs = [(1, f"{line}\nfirst"), (2, f"second\n{line.upper()}!"), (3, None), (4, ""), (5, "---\n---")]
    got = result(line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")), "doc_id", "text", "n_removed")
    assert got == {1: (docs[0][1], 0), 2: ("second", 1), 3: (None, 0), 4: ("", 0), 5: ("---\n---", 0)}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_lines_join_as_all_pairs_do(spark):
    base = made_up_words(11, 40)
    pick = random.Random(12)
    texts = [" ".join(base[:i] + [base[i][::-1]] + base[i + 1 :]) for i in range(40)]
    texts += [" ".join(pick.sample(base, 40)) for _ in range(8)]  # same words, so equal hashes, in another order
    texts += [t[:-1] + "z" for t in texts[40:44]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    group = list(range(len(texts)))
    for a, b in combinations(group, 2):
        if 100 * edits(texts[a], texts[b]) <= 20 * max(len(texts[a]), len(texts[b])):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = result(line_dedup.drop_repeated_lines(docs), "doc_id", "n_removed")
    assert {i for i, (n,) in got.items() if not n} == set(group) and len(set(group)) < len(texts)


def test_lines_with_one_changed_word_are_found(spark):
    pick, words = random.Random(13), made_up_words(14, 2000)
    pairs = []
    for i in range(400):
        line = pick.choices(words, k=(8, 10, 14, 20)[i % 4])
        changed = list(line)
        changed[pick.randrange(len(line))] = pick.choice(words)
        pairs.append((" ".join(line), " ".join(changed)))
    docs = [(i, line) for i, line in enumerate(line for pair in pairs for line in pair)]
    got = result(line_dedup.drop_repeated_lines(spark.createDataFrame(docs, "doc_id long, text string")), "doc_id", "n_removed")
    alike = [100 * edits(a, b) <= 20 * max(len(a), len(b)) for a, b in pairs]
    found = [got[2 * i + 1] == (1,) for i in range(len(pairs))]
    assert not any(n for i, (n,) in got.items() if i % 2 == 0)
    assert not any(f and not a for f, a in zip(found, alike))
    assert sum(found) >= 0.9 * sum(alike) > 300


def test_languages(spark):
    pick = random.Random(9)
    say = {"aa": "the and of that with", "bb": "der die und nicht ein"}
    docs = [(i, " ".join(pick.choices(say[lang].split(), k=12)), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    df = spark.createDataFrame([*docs, (100, None, "aa"), (101, "12 !", "bb")], "doc_id long, text string, lang string")
    got = result(language.identify(df, language.prototypes(df)), "doc_id", "lang_pred", "score")
    assert all(got[i][0] == lang and 0 < got[i][1] <= 1 for i, _, lang in docs)
    assert got[100] == got[101] == ("und", 0.0)


def test_url_rules(spark):
    rules = [url_rules.Rule("block", "net"), url_rules.Rule("allow", "example.net", "/en/"), url_rules.Rule("block", "example.com", "/de/")]
    urls = ["http://A.example.NET/en/1?x", "https://b.net/en/", "http://example.com/de/#a", "http://notexample.com/de/", "http://x.com", None, "nothing"]
    got = result(url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules), "page_id", "host", "path", "rule", "verdict")
    assert got == {
        0: ("a.example.net", "/en/1", "example.net/en/", "allow"),
        1: ("b.net", "/en/", "net/", "block"),
        2: ("example.com", "/de/", "example.com/de/", "block"),
        3: ("notexample.com", "/de/", None, "allow"),
        4: ("x.com", "", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
    }


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert exact_dedup.exact_duplicates(docs).isEmpty()
    assert near_dedup.near_duplicates(docs).isEmpty()
    assert mixing.mix_sources(docs).isEmpty()
    assert line_dedup.drop_repeated_lines(docs).isEmpty()
    assert personal_data.find_personal_data(docs).isEmpty()
