"""Malformed pages, hostile texts and short benchmark items; all texts here are made up for the tests."""

from __future__ import annotations

import random
import re
import time
from itertools import combinations

import pytest

from ridgeline.llm import decontaminate, html_text, personal_data


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p>ok</p><![foo[bar]]>", "ok"),
        ("<p>ok<![if lt IE 9]>", "ok"),
        ('<article><p class="notice">Ad<p>Real text that goes on for a while</article>', "Real text that goes on for a while"),
        ('<ul><li>one item<li class="share">x<li>two items</ul>', "one item\ntwo items"),
        ('<table><tr><td class="ad">x<td>cell<tr><td>next</table>', "cell\nnext"),
        ('<p class="ad"><span>x<div>kept text</div>', "kept text"),
    ],
)
def test_malformed_pages_keep_their_text(html, text):
    assert html_text.main_text(html) == text


def test_no_markup_stops_the_parser():
    pick = random.Random(1)
    parts = "<p> </p> <li> <ul> </ul> <div class=ad> </div> <![ <![if <!-- --> <! </ <a <td> </table> ]]> <![CDATA[ &amp &#x; word > <!doctype <? ?>".split()
    for _ in range(5000):
        html_text.main_text("".join(pick.choices(parts, k=pick.randrange(1, 15))))


@pytest.mark.parametrize("work", [lambda n: html_text.main_text("<p><a href=x>y" * n), lambda n: personal_data.identifiers("1" * n), lambda n: personal_data.identifiers("a" * n + "/@"), lambda n: personal_data.identifiers("0" * n + ".1.1.1")])
def test_time_grows_with_length_alone(work):
    start = time.process_time()
    work(100_000)
    assert time.process_time() - start < 20


def test_identifiers_equal_the_plain_patterns():
    email, ip = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    pick = random.Random(2)
    for _ in range(20_000):
        text = "".join(pick.choices("aB1.@@-_ %2.", k=pick.randrange(1, 22)))
        want = [("email", *m.span()) for m in email.finditer(text)] + [("ip", *m.span()) for m in ip.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
        assert [s for s in personal_data.identifiers(text) if s[0] in ("email", "ip")] == want


def test_clean_text_names_what_was_removed(spark):
    docs = spark.createDataFrame([(1, "Mail ann@x.org, call +1 555 010 9999."), (2, None), (3, "nothing")], "doc_id long, text string")
    got = personal_data.digest_columns(personal_data.without_personal_data(docs, personal_data.find_personal_data(docs))).collect()
    assert {r.doc_id: (r.n_email, r.n_phone, r.clean_text) for r in got} == {1: (1, 1, "Mail [email], call [phone]."), 2: (0, 0, ""), 3: (0, 0, "nothing")}


def alike(words: list[str], item: list[str]) -> bool:
    """Brute force: a passage of the item, or the whole of a short one, stands somewhere in the text."""
    span = min(13, len(item))
    allowed = span * 2 // 13 if span >= 8 else 0
    return any(
        sum(a != b for a, b in zip(words[i : i + span], item[k : k + span])) <= allowed for k in range(len(item) - span + 1) for i in range(len(words) - span + 1)
    )


def test_contaminated_equals_brute_force(spark):
    pick = random.Random(3)
    word = [f"w{i}" for i in range(400)]
    items = {n: pick.choices(word, k=n) for n in (1, 3, 7, 8, 10, 12, 13, 14, 30)} | {99: []}
    docs = {}
    for item in items.values():
        for wrong in [(), *combinations(range(min(13, len(item))), 1), *pick.sample(list(combinations(range(13), 2)), 12), (0, 4, 8)]:
            words = [f"x{i}" if i in wrong else w for i, w in enumerate(item)]
            docs[len(docs)] = pick.choices(word, k=5) + words + pick.choices(word, k=5)
    got = decontaminate.contaminated(
        spark.createDataFrame([(i, '"' + ", ".join(w) + '!"') for i, w in docs.items()] + [(-1, None), (-2, "?!")], "doc_id long, text string"),
        spark.createDataFrame([(i, "«" + " ".join(w).upper() + "?»") for i, w in items.items()] + [(100, None)], "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(d, i) for d, words in docs.items() for i, item in items.items() if item and alike(words, item)}
