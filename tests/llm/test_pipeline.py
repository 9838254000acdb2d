"""Every stage of the corpus pipeline on small made-up documents, odd ones among them."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

COLUMNS = "doc_id long, text string, n_chars long, n_lines string, n_dropped string, entry long, name string, score double, `a.b` string"
LINE = "All rights reserved by the people of this site"


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    draw = random.Random(21)
    words = lambda n: " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(n))
    item, copied = words(30), words(60)
    known = words(60).split()
    prose = lambda: " ".join(draw.choices(known, k=40))
    texts = {1000 + i: prose() + "." if i % 2 else prose().replace(" ", "$$$ ") for i in range(300)}
    texts |= {100: copied, 101: copied + " end", 102: copied, 110: words(20) + " " + item + " " + words(20)}
    texts |= {120 + i: f"{words(30)}\n{LINE}" for i in range(4)} | {130: None, 131: "", 132: " \n", 133: LINE}
    rows = [(d, t, len(t or ""), "lines", "dropped", d, "n", 0.5, "ab") for d, t in texts.items()]
    folder = tmp_path_factory.mktemp("corpus")
    # One row is stored twice.
    spark.createDataFrame(rows + rows[:1], COLUMNS).repartition(3).write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame([(1000 + i, i % 2, 0) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def _stage(spark, base, name):
    docs = spark.read.parquet(f"{base}/documents.parquet")
    out = dict(STAGES)[name](spark, docs, base)
    if name != "tokens":
        assert out.schema == docs.schema
    rows = out.collect()
    assert all((r["name"], r["score"], r["a.b"], r["entry"]) == ("n", 0.5, "ab", r["doc_id"]) for r in rows)
    return {r["doc_id"]: r for r in rows}, len(rows), docs.count()


def test_rejected_documents_go(spark, base):
    kept, _, _ = _stage(spark, base, "quality")
    assert {d for d in kept if d >= 1000} == set(range(1001, 1300, 2))


def test_shared_lines_stay_once(spark, base):
    kept, count, before = _stage(spark, base, "lines")
    assert count == before and kept[130]["text"] is None and kept[131]["text"] == ""
    assert [d for d, r in kept.items() if LINE in (r["text"] or "")] == [133]
    assert all((r["n_lines"], r["n_dropped"]) == ("lines", "dropped") and r["n_chars"] in (None, len(r["text"] or "")) for r in kept.values())


def test_one_of_each_group_of_copies_stays(spark, base):
    kept, count, before = _stage(spark, base, "near_copies")
    assert count == before - 3 and {100, 130, 131, 132} <= set(kept) and not {101, 102} & set(kept)


def test_documents_with_benchmark_items_go(spark, base):
    kept, count, before = _stage(spark, base, "benchmark")
    assert count == before - 1 and 110 not in kept and kept[130]["text"] is None


def test_texts_become_tokens(spark, base):
    pytest.importorskip("tokenizers")
    kept, count, before = _stage(spark, base, "tokens")
    assert count == before and all(4 * r["n_tokens"] == len(r["token_ids"]) for r in kept.values())
    assert kept[130]["text"] == "" and kept[130]["n_tokens"] == 0 and kept[133]["text"] == LINE


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    pytest.importorskip("tokenizers")
    for name, columns in (("documents", COLUMNS), ("labels", "doc_id long, quality int"), ("benchmark", "item_id long, text string")):
        spark.createDataFrame([], columns).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
