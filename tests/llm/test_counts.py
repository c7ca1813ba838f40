"""Word-based operators against plain Python."""

import hashlib
import re

from rosterspark.llm.decontamination import mark_benchmark_text
from rosterspark.llm.line_quality import clean_lines, judge_lines, line_fault
from tests.llm.conftest import TEXTS


def split(text):
    return (text or "").encode().split()


def quality(text):
    words, text = split(text), text or ""
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in range(i, i + 8)} if len(words) < 500 else set(range(len(words)))
    lines = text.split("\n")
    repeats = sum(bool(split(line)) and line in lines[:i] for i, line in enumerate(lines))
    return (len(words), sum(len(w.decode()) for w in words), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(inside),
            len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_quality_counts_match_plain_python(rows):
    found = {r["doc_id"]: r for r in judge_lines(rows, ["doc_id"]).collect()}
    for i, text in enumerate(TEXTS):
        assert tuple(found[i])[1:7] == quality(text), text
    assert found[0]["kept"] and found[0]["clean_text"] == TEXTS[0]


def test_failing_lines_are_cut_and_sink_the_document(spark, no_rows):
    prose = "The council met again on Tuesday to talk about the bridge that nobody wants to pay for this year."
    junk = "Home | News | Sport | Shop | Contact"
    texts = [f"{prose}\n{junk}\nNothing was decided, and the next meeting will take place in June.", f"{prose}\n" + f"{junk}\n" * 9 + "### $$$ &&& ***" * 9]
    found = judge_lines(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), ["doc_id"]).orderBy("doc_id").collect()
    assert found[0]["kept"] and junk not in found[0]["clean_text"]
    assert not found[1]["kept"]
    assert line_fault("Read more about our privacy policy") == "boilerplate"
    assert judge_lines(no_rows, ["doc_id"]).count() == 0


def test_prose_after_a_menu_on_its_line_stays(spark):
    prose = " ".join(f"On day {i} the council talked about bridge number {i * i} and went home." for i in range(400))
    menus = ["Home > News > Local > ", "Home | News | Sport | Shop | " * 20]
    texts = [menu + prose for menu in menus]
    found = judge_lines(spark.createDataFrame(enumerate(texts), "doc_id long, text string"), ["doc_id"]).orderBy("doc_id").collect()
    assert [(r["kept"], r["clean_text"], r["lost_chars"]) for r in found] == [(True, prose, len(menu)) for menu in menus]
    assert line_fault("Home > News > Local > Council talks about the bridge") == "navigation"
    for line in (f"He/she and/or they/them said: {prose}", "新闻 > 本地 > 城市 > " + "市议会今天讨论了那座桥的问题。" * 50):
        assert clean_lines(line)[0] == line.removeprefix("新闻 > 本地 > 城市 > ")


def marks(text, items):
    """Words, hit words and items by trying every window of every item."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hit, seen = set(), set()
    for name, item in items:
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), item or ""))
        width = min(13, len(own))
        for run in {tuple(own[i : i + width]) for i in range(len(own) - width + 1)} if width else ():
            for i in range(len(words) - width + 1):
                if tuple(words[i : i + width]) == run:
                    hit.update(range(i, i + width))
                    seen.add(str(name))
    digest = hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest()
    return len(words), len(hit), len(seen), digest, bool(hit) and 20 * len(hit) >= len(words)


ITEMS = [(1, TEXTS[0]), (10, "One, two; THREE"), (2, None), (3, "..."), (7, "é"), (7, "other line same")]


def test_benchmark_hits_match_plain_python_in_any_number_of_blocks(spark, rows, no_rows):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    for block_words in (2_000_000, 1):
        found = mark_benchmark_text(rows, items, ["doc_id"], block_words=block_words)
        assert {r["doc_id"]: tuple(r)[1:] for r in found.collect()} == {i: marks(t, ITEMS) for i, t in enumerate(TEXTS)}
    assert mark_benchmark_text(no_rows, items, ["doc_id"]).count() == 0
    assert mark_benchmark_text(rows, items.where("false"), ["doc_id"]).where("n_hit > 0").count() == 0


def test_a_short_and_a_long_text_of_one_item_are_both_found(spark):
    passage, question = (" ".join(f"{kind}{i}" for i in range(n)) for kind, n in (("p", 100), ("q", 10)))
    items = [(1, passage), (1, question)]
    texts = [f"{passage} {question}", f"{question} {passage}", f"so {passage} and {question} end"]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    found = mark_benchmark_text(docs, spark.createDataFrame(items, "item_id long, text string"), ["doc_id"], with_text=True).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in found} == {i: marks(t, items) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["clean_text"].split() for r in found} == {0: [], 1: [], 2: ["so", "and", "end"]}


def test_hit_spans_are_cut_out(spark):
    docs = spark.createDataFrame([(1, f"Before this. {TEXTS[0]} After that.")], "doc_id long, text string")
    items = spark.createDataFrame([(1, TEXTS[0])], "item_id long, text string")
    assert mark_benchmark_text(docs, items, ["doc_id"], with_text=True).first()["clean_text"] == "Before this. . After that."


def test_lines_of_any_script_and_prose_with_common_phrases():
    fair = [
        "去年出口增长12%，进口增长8%，其中农产品占35%，机械产品占41%，其余为24%，总额比前一年高出6%。",
        "မြန်မာနိုင်ငံသည် အရှေ့တောင်အာရှတွင် တည်ရှိသော နိုင်ငံတစ်ခု ဖြစ်သည်။",
        "He had to log in to the system before he could file the report, so the others waited for him.",
        "हिन्दी भारत की एक प्रमुख भाषा है और इसे देवनागरी लिपि में लिखा जाता है।",
    ]
    assert [line_fault(line) for line in fair] == [None] * 4
    assert line_fault("Log in or sign up") == line_fault("© 2019 Example Ltd. All rights reserved.") == "boilerplate"
    assert line_fault("=== 12345 :: 67890 :: 24680 == 13579 ===") == "punctuation"
