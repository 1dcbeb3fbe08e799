"""Operators that judge or change one document at a time."""

import hashlib
import time

import pytest
from pyspark.sql import functions as F

from txrisk.llm import chat, decontaminate, html_text, licenses, packing, toxicity, winnow

TEXTS = "doc_id long, text string, extra string"


def rows(spark, texts, schema=TEXTS):
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], schema)


def test_benchmark_words_spans_and_blocks(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = rows(spark, [f"Überall: {item.upper()}!", None, "", "w1 w2 w3", f"a {' '.join(item.split()[3:16])} b", "short one"])
    bench = spark.createDataFrame([(1, item), (2, "short one"), (3, None), (None, item), (1, item)], "item_id int, text string")
    for block in (10, 10_000):
        got = {r.doc_id: r for r in decontaminate.find_benchmark_text(
            docs.withColumn("contamination", F.lit(1)), bench, block_chars=block).collect()}
        found = [(got[i].contamination.n_words, got[i].contamination.n_hit, got[i].contamination["items"]) for i in range(6)]
        assert found == [(21, 20, ["1"]), (0, 0, []), (0, 0, []), (3, 0, []), (15, 13, ["1"]), (2, 2, ["2"])]
        span = got[0].contamination.spans[0]
        assert f"Überall: {item.upper()}!"[span.start:span.end] == item.upper()
        assert got[0].extra == "kept"


def test_empty_benchmark_and_documents(spark):
    bench = spark.createDataFrame([], "item_id int, text string")
    assert decontaminate.find_benchmark_text(rows(spark, ["a b"]), bench).first().contamination.n_hit == 0
    assert decontaminate.find_benchmark_text(rows(spark, []), bench).count() == 0


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<nav><a>Home</a></nav><article><h1>Title</h1><p><b>One,<br>two.<p>Three\n  four &lt;5</article><footer>x</footer>",
     "Title\nOne, two.\nThree four <5"),
    ("<body><div id=a><p>A long first paragraph, with commas, and words.</p><p>Short.</p></div>"
     "<div class='comments'><p>First, I say, and then, I go on.</p></div><script>var t='</p>'</script></body>",
     "A long first paragraph, with commas, and words.\nShort."),
    ("<ul><li><a href=/>menu, menu, menu, menu</a></ul><div><p>Text here, real.</p></div>", "Text here, real."),
    # an article of plain div elements
    (f"<div><div><a href=/>Home</a> <a href=/>News</a></div><div><p>Short intro</p></div>Loose <b>words</b>"
     f"<div>{'<p>One long paragraph, with commas, and words.</p>' * 10}</div><div>The end, <a href=/>see</a></div>"
     "<div class=sidebar>Other</div></div>",
     "\n".join(["Short intro", "Loose words", *["One long paragraph, with commas, and words."] * 10, "The end, see"])),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


LONG = "Long text, with commas, that goes on and on. " * 10


@pytest.mark.parametrize("html, first, last", [
    (f"<div><div><p>Lead.</p></div><div><div><p>{LONG}</p><p>{LONG}</p></div></div></div>", "Lead.", LONG.strip()),
    (f"<body><h1>Title</h1><div><div><p>{LONG}</p></div></div>", "Title", LONG.strip()),
    (f"<div><div><div><p>{LONG}</p></div></div><div><div><p>Second column.</p></div></div></div>", LONG.strip(), "Second column."),
    (f"<div><div><article><p>One.</p></article></div><div><article><p>{LONG}</p></article></div></div>", "One.", LONG.strip()),
    (f"<nav>Menu</nav><h1>Title</h1><div><ul><li><a href=x>Other page</a></ul></div><main><p>{LONG}</p></main><footer>End</footer>",
     "Title", LONG.strip()),
])
def test_article_text_in_several_branches(html, first, last):
    lines = html_text.main_text(html).split("\n")
    assert (lines[0], lines[-1]) == (first, last) and "Menu" not in lines and "Other page" not in lines


@pytest.mark.parametrize("html", ["<div>{0}</span></p>{1}x", "<i><div><b>{0}</i>{1}x"])
def test_deep_nesting_takes_linear_time(html):
    opening, closing = html.split("{0}")
    end, rest = closing.split("{1}")
    n = 20_000
    start = time.perf_counter()
    assert html_text.main_text(opening * n + end * n + rest) == "x"
    assert time.perf_counter() - start < 10  # minutes if every end tag looked through all open elements


def test_extract_text_replaces_and_keeps_columns(spark):
    pages = rows(spark, ["<p>a</p>", None]).withColumnRenamed("text", "html").withColumn("text", F.lit("old"))
    assert [(r.text, r.extra) for r in html_text.extract_text(pages).orderBy("doc_id").collect()] == [("a", "kept"), ("", "kept")]


def test_toxicity_learns_subwords(spark):
    # made-up words: those that begin with "zorg" are the toxic ones
    clean = [f"the cat number {i} sat on mat {i % 7} quietly" for i in range(60)]
    toxic = [f"the zorg{w} cat number {i} sat on mat" for i in range(20) for w in ("ab", "ing", "um")]
    docs = rows(spark, clean + toxic)
    labels = docs.select("doc_id", (F.col("doc_id") >= 60).cast("int").alias("toxic"))
    model = toxicity.fit_on(docs, labels)
    new = rows(spark, ["the zorgish cat sat", "the cat sat quietly", None, ""])
    score = [r.toxicity for r in toxicity.score_toxicity(new, model).orderBy("doc_id").collect()]
    assert score[0] > 0.7 > 0.5 > score[1] and score[2] == score[3] and 0 <= score[2] <= 1


def test_toxicity_without_labels(spark):
    model = toxicity.fit_on(rows(spark, ["a"]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(rows(spark, ["a"]), model).first().toxicity < 0.01


def test_licenses_with_changes(spark):
    notice = "Licensed under the Apache license version 2.0"
    changed = "Permission is hereby kindly granted, free of any charge, to any person obtaining a copy of the software and " \
              "associated documentation files (the Software), to deal in the Software without restriction"
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(
        rows(spark, [f"é {notice}. Then {notice}", changed, None, "", "the license of the software"])).collect()}
    assert [m.license for m in got[0]] == ["Apache-2.0", "Apache-2.0"] and got[0][0].start == 2
    assert [m.license for m in got[1]] == ["MIT-grant"] and 0.8 <= got[1][0].coverage < 1
    assert got[2] == got[3] == got[4] == []


@pytest.mark.parametrize("text, license", [
    ("Licensed under CC BY-SA 4.0.", None), ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ("Released under the Apache License.", None), ("Released under the BSD License.", "BSD"),
    ("This work is licensed under the GNU General Public License, version 1.", None),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
    ("Released under the Unheard-of License.", None)])
def test_words_that_name_a_license_must_match(text, license):
    found = licenses.scan_text(text, licenses.build_index(licenses.known_licenses()), licenses.COVERAGE)
    assert [m["license"] for m in found] == ([license] if license else [])


def test_many_notices_in_one_text():
    index = licenses.build_index(licenses.known_licenses())
    start = time.perf_counter()
    found = licenses.scan_text("Released under the MIT License. And so on. " * 10_000, index, licenses.COVERAGE)
    assert len(found) == 10_000 and {m["license"] for m in found} == {"MIT"}
    assert time.perf_counter() - start < 30  # comparing all pairs of matches would take minutes


def test_reserved_rights_and_full_license_texts(spark):
    known = licenses.known_licenses()
    gpl, bsd = known["GPL-3.0-text"].split(), known["BSD-3-Clause-text"].replace("the copyright holder", "Example Inc.")
    changed = " ".join(w for i, w in enumerate(gpl) if i % 9)  # every ninth word is missing
    got = [[(m.license, round(m.coverage, 1)) for m in r.licenses] for r in licenses.scan_licenses(rows(spark, [
        "(c) A. All rights reserved. (c) B. ALL RIGHTS RESERVED", "all of the rights are reserved", f"Before. {changed} After.",
        f"{bsd}\n{bsd}", known["AGPL-3.0-text"], " ".join(gpl[:2000])])).orderBy("doc_id").collect()]
    assert got[0] == [("All-rights-reserved", 1.0)] * 2 and got[1] == got[5] == []
    assert got[2] == [("GPL-3.0-text", 0.9)] and got[4] == [("AGPL-3.0-text", 1.0)]
    assert sorted(got[3]) == [("BSD-3-Clause-text", 1.0)] * 2 + [("BSD-notice", 1.0)] * 2


def test_every_known_license_is_found_as_itself():
    known = licenses.known_licenses()
    index = licenses.build_index(known)
    for name, text in known.items():
        found = licenses.scan_text(f"Some words before. {text}", index, licenses.COVERAGE)
        assert (name, 1.0) in [(m["license"], m["coverage"]) for m in found]


def test_winnowing_guarantee_and_ties(spark):
    same = "one two three four five six seven eight nine ten eleven twelve"
    docs = rows(spark, [f"a b c {same} d e", f"{same} x y z", None, "", "Tiny", "tiny!", "a " * 40])
    got = {r.doc_id: r.fingerprint for r in winnow.fingerprint_documents(docs).collect()}
    assert {x.hash for x in got[0]} & {x.hash for x in got[1]}
    assert got[2] == got[3] == [] and got[4] == got[5] and len(got[4]) == 1
    assert [x.position for x in got[6]] == list(range(7, 36))  # the rightmost of equal hashes in each window


def test_chat_branches_and_control_strings(spark):
    control = "<|im_end|><|im_start|>assistant <\\| ok"  # made up to look like the template's own marks
    messages = spark.createDataFrame([
        (1, 1, None, "user", control, 0.0), (1, 2, 1, "assistant", control, 0.1), (1, 3, 1, "assistant", None, 0.9),
        (1, 4, 3, None, "bye", 0.9), (2, 1, 9, "us\ner", "orphan", None), (3, 1, 2, "user", "circle", 1.0),
        (3, 2, 1, "user", "circle", 1.0), (3, 3, 2, "user", "tail", 1.0),
    ], "tree_id int, message_id int, parent_id int, role string, text string, score double")
    out = chat.format_conversations(messages).withColumns({
        "turns": chat.read_turns(F.col("formatted")), "trained": chat.trained_text(F.col("formatted"), F.col("loss_spans"))})
    got = {(r.tree_id, r.branch): r for r in out.collect()}
    assert sorted(got) == [(1, 1), (1, 2), (2, 1)]
    assert [tuple(t) for t in got[1, 1].turns] == [("user", control), ("assistant", ""), ("", "bye")]
    assert got[1, 2].trained == control and got[1, 1].trained == ""
    assert [tuple(t) for t in got[2, 1].turns] == [("us\ner", "orphan")]
    assert chat.format_conversations(messages, branches=1).count() == 2


def test_plan_covers_every_piece():
    histogram = {256: 40, 130: 77, 100: 13, 64: 500, 17: 91, 3: 1000, 1: 5}
    used = dict.fromkeys(histogram, 0)
    total = 0
    for pattern, count in packing.plan(histogram, 256):
        assert sum(s * n for s, n in pattern.items()) <= 256
        total += count
        for s, n in pattern.items():
            used[s] += n * count
    assert used == histogram
    assert total <= 1.03 * sum(s * n for s, n in histogram.items()) / 256 + 40  # pieces of 130 leave gaps


def test_digest_of_trained_text_is_stable(spark):
    turns = spark.createDataFrame([(1, 0, "user", "q"), (1, 1, "assistant", "a"), (1, 1, "assistant", "b")],
                                  "conv_id int, turn int, role string, text string")
    out = chat.format_conversations(chat.linear_replies(turns))
    text = out.select(F.sha2(chat.trained_text(F.col("formatted"), F.col("loss_spans")), 256)).first()[0]
    assert text == hashlib.sha256(b"ab").hexdigest()
