"""The whole corpus pipeline on a small made-up table with copies, nulls, boilerplate and a benchmark item."""

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, n):
    return " ".join(rng.choice(["ba", "do", "ki", "lu"]) + rng.choice(["rem", "sat", "tun", "vel"]) + rng.choice("aeiou") + rng.choice(["nd", "st", "rk"]) for _ in range(n))


@pytest.fixture
def tables(spark, scratch):
    rng = random.Random(6)
    texts = [f"{prose(rng, 60)}\nRead more of our news and offers" for _ in range(40)]
    first, footer = texts[0].split("\n")
    texts += [texts[0], f"{first.upper()}\n{footer}", None, "", "12 ½", f"{prose(rng, 30)} {(item := prose(rng, 25))} {prose(rng, 30)}"]
    docs = spark.createDataFrame([(i, t, None if i % 4 == 3 else "xx", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)], COLUMNS)
    docs.write.parquet(os.path.join(scratch, "documents.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(os.path.join(scratch, "benchmark.parquet"))
    docs.where("false").write.parquet(os.path.join(scratch, "none", "documents.parquet"))
    spark.read.parquet(os.path.join(scratch, "benchmark.parquet")).write.parquet(os.path.join(scratch, "none", "benchmark.parquet"))
    return scratch


def test_each_stage_takes_out_what_it_should(spark, tables):
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "test-stage")
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        kept.append({r.doc_id: r for r in docs.collect()})
    languages, lines, distinct, clean = kept
    assert set(range(46)) - set(languages) == {42, 43, 44}
    assert all(r.lang == "xx" for r in languages.values())
    assert all("offers" not in r.text for r in lines.values()) and set(lines) == set(languages)
    assert set(distinct) == {*range(40), 45}
    assert set(clean) == set(range(40))


def test_runs_to_the_end_also_on_an_empty_table(spark, tables):
    mixed = corpus_pipeline.run(spark, tables)
    assert 0 < mixed.count() <= 120 and {r.doc_id for r in mixed.collect()} <= set(range(40))
    assert corpus_pipeline.run(spark, os.path.join(tables, "none")).count() == 0
