"""Each stage of the corpus pipeline, over small texts made up for the test with clashing column names."""

import random

import pytest

import corpus_pipeline
from headway.llm import boilerplate

COLUMNS = "doc_id long, text string, source string, n_chars long, key long, row string, wide string, document int, cut int"


def _text(rng, n=60):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return [_text(rng) for _ in range(30)]


def _docs(spark, rows):
    return spark.createDataFrame([(i, t, s, len(t or ""), 1, "r", "w", 2, 3) for i, t, s in rows], COLUMNS)


def _kept(df, docs):
    assert df.columns == docs.columns and df.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    rows = df.collect()
    assert all((r.key, r.row, r.wide, r.document, r.cut) == (1, "r", "w", 2, 3) for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=repr)


def test_line_stage_cuts_shared_lines_and_counts_characters_again(spark, texts):
    rows = [(i, f"{t}\nshared menu line", f"s{i % 15}") for i, t in enumerate(texts)] + [(99, None, None)]
    docs = _docs(spark, rows)
    cut = corpus_pipeline.without_boilerplate(spark, docs, "")
    assert _kept(cut, docs) == sorted([*enumerate(texts), (99, None)], key=repr)
    assert {r.doc_id: r.n_chars for r in cut.collect()}[3] == len(texts[3])


def test_sites_near_the_threshold_are_counted_exactly(spark):
    rows = [(100 * n + i, f"own {n} {i}\nline on {n} sites", f"s{i % n}") for n in range(7, 14) for i in range(3 * n)]
    removed = {r.doc_id // 100 for r in boilerplate.without_boilerplate(_docs(spark, rows)).collect() if r.lines_removed}
    assert removed == {10, 11, 12, 13}


def test_duplicate_stage_keeps_one_of_each_group(spark, texts):
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    docs = _docs(spark, [*rows, rows[4], (40, texts[5], "t"), (None, texts[6], "t"), (41, None, "s"), (42, "", "s")])
    kept = [t or "" for _, t in _kept(corpus_pipeline.one_of_each(spark, docs, ""), docs)]
    assert sorted(kept) == sorted([*texts, ""])


def test_benchmark_stage_drops_documents_with_an_item(spark, texts, tmp_path):
    item = " ".join(texts[0].split()[10:40])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = _docs(spark, [*((i, t, "s") for i, t in enumerate(texts)), (50, f"{texts[1]} {item} {texts[2]}", "s"),
                         (51, None, None), (51, None, None)])
    want = [*enumerate(texts[1:], 1), (51, None), (51, None)]
    assert _kept(corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path)), docs) == sorted(want, key=repr)
