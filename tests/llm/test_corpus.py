"""Corpus operators against brute-force versions on small made-up texts with odd rows."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens.llm.benchmark_leaks import benchmark_leaks, drop_leaking_documents
from crashlens.llm.components import connected_components
from crashlens.llm.exact_duplicates import exact_duplicates
from crashlens.llm.language_id import identify_languages, keep_identified
from crashlens.llm.line_templates import drop_template_lines
from crashlens.llm.near_duplicates import drop_near_duplicates, near_duplicates
from crashlens.llm.personal_data import KINDS, find_personal_data, remove_personal_data
from crashlens.llm.quality_grades import grade_documents
from crashlens.llm.repeated_passages import drop_repeated_passages
from crashlens.llm.reply_trees import escape, format_reply_trees, format_turns, read_turns, unescape
from crashlens.llm.source_mix import mix_plan, mix_sources

# Column names that the operators use themselves, so that clashes would show.
SCHEMA = "doc_id long, text string, lang string, source string, row string, kept string, copies long"
LETTERS = str.maketrans("0123456789", "abcdefghij")
SPACES = r"[\x20\x09-\x0D]+"


def documents(spark, texts, langs=None, sources=None):
    rows = [(i, t, langs[i] if langs else None, sources[i] if sources else None, "r", None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(text):
    return [w for w in re.split(SPACES, text or "") if w]


def prose(rng, n):
    return ["w" + str(rng.randrange(5000)).translate(LETTERS) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    base = prose(rng, 120)
    out = [None, "", " \n\t", "One two", "one  TWO", "é x", "same " * 80, " ".join(base), " ".join(base), "\n".join(base)]
    for edits in range(1, 12):
        copy = list(base)
        for at in rng.sample(range(120), edits):
            copy[at] = f"new{rng.random()}"
        out.append(" ".join(copy))
    out.append(" ".join(prose(rng, 30) + base[20:70] + prose(rng, 30)))
    out.append(" ".join(prose(rng, 30000)))
    return out


def test_near_duplicates_equal_brute_force(spark, texts):
    sets, group = {}, {}
    for i, text in enumerate(texts):
        w = words((text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
        group[i] = i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    docs = documents(spark, texts)
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {i for i in group if group[i] == i}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 101), (None, 3)], "x long, y long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {101: 100}


def test_exact_duplicates(spark, texts):
    plain = {i: re.sub(SPACES, " ", t or "") for i, t in enumerate(texts)}
    sizes = Counter(plain.values())
    want = {}
    for i, t in plain.items():
        first = min(k for k, v in plain.items() if v == t)
        want[i] = (first, sizes[t], first == i, hashlib.sha256(t.encode()).hexdigest())
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_duplicates(documents(spark, texts)).collect()}
    assert got == want


def test_repeated_passages_equal_brute_force(spark, texts):
    length = 35
    split = {i: words(t) for i, t in enumerate(texts)}
    runs = Counter(tuple(w[k : k + length]) for w in split.values() for k in range(len(w) - length + 1))
    want = {}
    for i, w in split.items():
        keep = [True] * len(w)
        for k in range(len(w) - length + 1):
            if runs[tuple(w[k : k + length])] > 1:
                keep[k : k + length] = [False] * length
        want[i] = (" ".join(x for x, k in zip(w, keep, strict=True) if k), len(w), keep.count(False))
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in drop_repeated_passages(documents(spark, texts), length).collect()}
    assert got == want


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(2)
    items = [prose(rng, n) for n in (15, 40, 60)]
    edited = list(items[1])
    edited[5:6], edited[20] = [], "changed"
    texts = [None, "", " ".join(prose(rng, 200)), " ".join(prose(rng, 50) + edited + prose(rng, 50)), " ".join(items[0]).upper(), " ".join(items[2][:30])]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(8, None), (9, "too short"), (None, " ".join(items[0]))], "item_id long, text string")
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id, r.edits, r.stop) for r in benchmark_leaks(docs, benchmark).collect()} == {(3, 1, 2, 89), (4, 0, 0, 15)}
    assert {r.doc_id for r in drop_leaking_documents(docs, benchmark).collect()} == {0, 1, 2, 5}
    assert benchmark_leaks(docs, benchmark.limit(0)).isEmpty()


def test_short_items_with_many_edits_are_found(spark):
    rng = random.Random(7)
    items, texts = [prose(rng, 13) for _ in range(400)], []
    for item in items:
        copy = list(item)
        for at in rng.sample(range(13), 3):
            copy[at] = f"new{rng.random()}"
        texts.append(" ".join(prose(rng, 20) + copy + prose(rng, 20)))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    # Every text holds its item with 3 edits, so a full alignment finds all 400.
    assert sum(r.doc_id == r.item_id for r in benchmark_leaks(documents(spark, texts), benchmark).collect()) >= 380


def test_short_benchmark_items_are_found_when_exact(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote the red book"), (2, "why"), (3, "")], "item_id long, text string")
    docs = documents(spark, ["he asked who wrote the red book today", "who wrote the blue book", "who wrote the red", "so why", None])
    assert {(r.doc_id, r.item_id, r.edits, r.stop) for r in benchmark_leaks(docs, benchmark).collect()} == {(0, 1, 0, 7), (3, 2, 0, 2)}


def test_template_lines_go_and_copies_stay(spark):
    rng = random.Random(3)
    footer = "Page {} of the printed edition by {} house press"
    own = [" ".join(prose(rng, 30)) for _ in range(12)]
    texts = [f"{own[i]}\n{footer.format(i, f'name{chr(97 + i)}')}\n{own[i][::-1]}" for i in range(12)]
    copy = "\n".join(" ".join(prose(rng, 12)) for _ in range(4))
    texts += [copy] * 12 + [None, "", "\n"]
    got = {r.doc_id: r.text for r in drop_template_lines(documents(spark, texts)).collect()}
    assert got == {i: t if i >= 12 else f"{own[i]}\n{own[i][::-1]}" for i, t in enumerate(texts)}


def test_pages_that_are_mostly_boilerplate_lose_it_and_near_copies_stay(spark):
    rng = random.Random(13)
    footer = "\n".join(" ".join(prose(rng, 9)) for _ in range(3))
    pages = [" ".join(prose(rng, 12)) for _ in range(12)]
    copied = [" ".join(prose(rng, 12)) for _ in range(20)]
    copies = ["\n".join([*copied[:i], " ".join(prose(rng, 12)), *copied[i + 1 :]]) for i in range(20)]
    texts = [f"{x}\n{footer}" for x in pages] + copies + [footer, f"{copies[0]}\n{footer}"]
    docs = documents(spark, texts)
    got = {r.doc_id: r.text for r in drop_template_lines(docs).collect()}
    assert got == dict(enumerate([*pages, *copies, "", copies[0]]))
    assert drop_template_lines(docs).columns == docs.columns


def test_short_lines_go_when_repeated_word_for_word(spark):
    rng = random.Random(8)
    own = [" ".join(prose(rng, 30)) for _ in range(12)]
    texts = [f"{x}\nAll rights reserved.\nPage {i}" for i, x in enumerate(own)]
    got = {r.doc_id: r.text for r in drop_template_lines(documents(spark, texts)).collect()}
    assert got == {i: f"{x}\nPage {i}" for i, x in enumerate(own)}


def test_lines_of_numbers_go_only_when_repeated_word_for_word(spark):
    rng = random.Random(9)
    own = [" ".join(prose(rng, 30)) for _ in range(12)]
    # An invented contact line.
    contact = "Tel. +49 30 1234567 Fax +49 30 1234568"
    texts = [f"{x}\n{contact}\nrow {i} 10 20 30 40 50 60" for i, x in enumerate(own)]
    got = {r.doc_id: r.text for r in drop_template_lines(documents(spark, texts)).collect()}
    assert got == {i: f"{x}\nrow {i} 10 20 30 40 50 60" for i, x in enumerate(own)}


def test_languages_of_unseen_texts(spark):
    rng = random.Random(4)
    stems, ends = [f"{a}{b}" for a in "bdfgklm" for b in "aeiou"], {"aa": ["ing", "ed"], "bb": ["eux", "ois"]}
    make = lambda lang: " ".join(rng.choice(stems) + rng.choice(stems) + rng.choice(ends[lang]) for _ in range(40))
    langs = ["aa", "bb"] * 40 + [None] * 3
    texts = [make(x) for x in langs[:80]] + [None, "", "123 !"]
    docs = documents(spark, texts, langs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, F.col("doc_id") < 60).collect()}
    assert [got[i][0] for i in range(83)] == langs[:80] + ["und"] * 3
    assert all(0 <= score <= 1 for _, score in got.values())
    assert {r.doc_id: r.lang for r in keep_identified(docs).collect()} == dict(enumerate(langs[:80]))
    # Documents without a language take the predicted one.
    unnamed = docs.withColumn("lang", F.when(F.col("doc_id") < 60, F.col("lang")))
    assert {r.doc_id: r.lang for r in keep_identified(unnamed).collect()} == dict(enumerate(langs[:80]))
    assert {r.lang_pred for r in identify_languages(documents(spark, ["½ ²", "Ⅷ", "_1"]).unionByName(docs), F.col("lang").isNotNull()).where("doc_id < 3 AND score = 0").collect()} == {"und"}
    assert {r.lang_pred for r in identify_languages(docs, F.lit(False)).collect()} == {"und"}


def test_unlabelled_texts_are_kept(spark):
    docs = documents(spark, ["some words", "é", None, "", "123 !"])
    assert {r.doc_id for r in keep_identified(docs).collect()} == {0, 1}


def test_grades_order_unseen_texts(spark):
    rng = random.Random(5)
    marks = ["awful", "weak", None]
    texts = [" ".join(prose(rng, 60) + [marks[i % 3] or "fine"] * 2) for i in range(300)] + [None, ""]
    docs = documents(spark, texts)
    rated = docs.where("doc_id < 200").withColumn("grade", (F.col("doc_id") % 3).cast("int"))
    rows = {r.doc_id: r for r in grade_documents(docs, rated).collect()}
    right = sum(round(rows[i].expected_grade) == i % 3 for i in range(200, 300))
    assert len(rows) == 302 and right >= 90
    assert all(r.kept for r in grade_documents(docs, rated.where("grade = 1")).collect())


def test_mix_reaches_targets(spark):
    texts = ["a b c d"] * 400 + ["e f"] * 10 + [None, ""]
    sources = ["x"] * 200 + ["y"] * 200 + ["z"] * 10 + [None, None]
    docs = documents(spark, texts, sources=sources)
    plan = mix_plan(docs).collect()
    # 1620 words in all: z stops at 3 x 20, a source without words gets none, and x and y share the rest 1 to 2.
    targets = {s: r.target for r in plan for s in [sources[r.doc_id]]}
    assert targets == pytest.approx({"x": 520, "y": 1040, "z": 60, None: 0})
    taken = Counter()
    for r in plan:
        taken[sources[r.doc_id]] += r.copies * r.size
    assert all(abs(taken[s] - t) <= 0.15 * t for s, t in targets.items())
    assert sorted(mix_plan(docs).collect()) == sorted(plan)
    assert mix_sources(docs).count() == sum(r.copies for r in plan)


def test_personal_data_spans_and_disclosing_words(spark):
    # Invented addresses, numbers and names.
    texts = ["é me@x.io, 1.2.3.4 or 999.1.1.1; 4111 1111 1111 1111, +1 (017) 555-7713", None, "", "a@b.com_x@y.zz", "x" * 100_000, "1" * 100_000]
    texts += ["written by zorblax and others to z@q.org"] * 3 + ["written by others today"] * 30
    docs = documents(spark, texts)
    kinds = [*KINDS, "general", "removed"]
    got = {r.doc_id: [(kinds[s.kind], s.start, s.end) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert got[0] == [("email", 2, 9), ("ip", 11, 18), ("card", 33, 52), ("phone", 54, 71)]
    assert got[3] == [("email", 0, 7), ("email", 7, 14)]
    assert got[6] == [("removed", 11, 18), ("email", 33, 40)]
    assert all(not got[i] for i in (1, 2, 4, 5, 9))
    clean = {r.doc_id: r.text for r in remove_personal_data(docs).collect()}
    assert clean[6] == "written by  and others to [EMAIL]" and clean[1] is None and clean[9] == texts[9]


def test_names_are_found_throughout_the_document(spark):
    # Invented names and addresses.
    filler = "written by others today " * 10
    texts = [f"Kim Quennell {filler}a@one.org {filler}Quennell"] * 3 + [filler] * 60
    clean = {r.doc_id: r.text for r in remove_personal_data(documents(spark, texts)).collect()}
    assert clean == {i: f" \x20{filler}[EMAIL] {filler}" if i < 3 else filler for i in range(63)}


def test_names_beside_single_addresses_are_found(spark):
    # Invented names and addresses.
    filler = "written by others today " * 10
    texts = [f"Quennell {filler}mail to a@one.org {filler}Quennell", f"Kim {filler}b@two.org"] + [filler + "mail to"] * 60
    clean = {r.doc_id: r.text for r in remove_personal_data(documents(spark, texts)).collect()}
    assert clean[0] == f"[WORD] {filler}mail to [EMAIL] {filler}[WORD]"
    assert clean[1] == f"[WORD] {filler}[EMAIL]"
    assert all(clean[i] == texts[i] for i in range(2, 62))


def test_ordinary_rare_words_stay_and_scores_equal_brute_force(spark):
    # Invented addresses and words: some follow an address, some occur once, some everywhere.
    rng = random.Random(12)
    vocabulary, texts = prose(rng, 60), []
    for i in range(120):
        filler = " ".join([*rng.choices(vocabulary, k=12), *prose(rng, 2)])
        group = i % 10
        texts.append(f"{filler} secret{"abcd"[group]} mail@host{group}.org" if group < 4 and i % 3 else filler)
    docs = documents(spark, texts)
    found = [set(re.findall("[a-z]+", re.sub(r"\S+@\S+", " ", t))) for t in texts]
    values = [set(re.findall(r"(?:mail)?@host\d.org", t)) | {m[4:] for m in re.findall(r"mail@host\d.org", t)} for t in texts]
    marked = {}
    for i, words_here in enumerate(found):
        for word in words_here:
            shares = []
            for value in values[i]:
                both = sum(word in w and value in v for w, v in zip(found, values, strict=True))
                rarity = math.log(len(texts) / sum(value in v for v in values))
                shares += [1 + math.log(both / sum(word in w for w in found)) / rarity] if both >= 3 and len(word) >= 4 else []
            if max(shares, default=0) >= 0.8:
                marked.setdefault(i, set()).add((word, "removed" if max(shares) >= 0.95 else "general"))
    kinds = [*KINDS, "general", "removed"]
    got = {r.doc_id: {(texts[r.doc_id][s.start : s.end], kinds[s.kind]) for s in r.spans if s.kind >= len(KINDS)} for r in find_personal_data(docs).collect()}
    assert {i: x for i, x in got.items() if x} == marked and len(marked) > 20


def test_control_strings_survive_formatting():
    # Made-up turns that imitate the format.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "\\<s>\\\\</s> é\n"), ("", ""), ("a</s>[/INST]", "[INST")]
    text, starts, stops = format_turns(turns)
    assert read_turns(text) == turns
    assert [unescape(text[a:b]) for a, b in zip(starts, stops, strict=True)] == [turns[1][1]]
    assert "</s>" not in escape(turns[0][1])


def test_reply_trees_give_one_conversation_per_leaf(spark):
    # Made-up thread: a question with two answers, one of them followed up; and a loop.
    rows = [("t", "1", None, "user", "q", 0), ("t", "2", "1", "assistant", "a", 5), ("t", "3", "1", "assistant", "b", 1), ("t", "4", "3", "user", "c", 1),
            ("u", "5", "6", "user", "x", 0), ("u", "6", "5", "user", "y", 0), ("v", "7", "missing", None, None, None)]
    messages = spark.createDataFrame(rows, "tree_id string, message_id string, parent_id string, role string, text string, score int")
    got = {(r.tree_id, r.branch): read_turns(r.text) for r in format_reply_trees(messages).collect()}
    q = ("user", "q")
    assert got == {("t", 1): [q, ("assistant", "a")], ("t", 2): [q, ("assistant", "b"), ("user", "c")], ("v", 1): [("", "")]}
    assert format_reply_trees(messages, branches=1).count() == 2


@pytest.mark.parametrize("operator", [near_duplicates, exact_duplicates, drop_repeated_passages, drop_template_lines, identify_languages, mix_plan, find_personal_data])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(documents(spark, [None]).where("doc_id < 0")).isEmpty()
