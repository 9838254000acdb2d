"""Languages, draws towards a target, and repeated stretches, on small made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import jobs
from ledgerline.llm.language import LanguageModel
from ledgerline.llm.periodic import collapse_runs, find_runs
from ledgerline.llm.resampling import draw_like_target
from tests.llm.plain import LOWER, sha

DOCS = "doc_id long, text string"


def _language(draw: random.Random, letters: str):
    """A made-up language: a few hundred words of the given letters."""
    words = ["".join(draw.choices(letters, k=draw.randrange(2, 9))) for _ in range(300)]
    return lambda count: " ".join(draw.choices(words, k=count))


@pytest.fixture(scope="module")
def languages(spark):
    draw = random.Random(11)
    speak = {"aa": _language(draw, "abcdefgh"), "bb": _language(draw, "efghijkl"), "éé": _language(draw, "éñefghij")}
    rows = [(i, speak[lang](draw.randrange(20, 200)), lang) for i, lang in enumerate(list(speak) * 60)]
    odd = [(900, None, "aa"), (901, "123", "bb"), (902, "words", None)]
    return speak, LanguageModel(spark.createDataFrame(rows + odd, DOCS + ", lang string"))


def test_languages_of_unseen_texts(spark, languages):
    speak, model = languages
    texts = [(lang, speak[lang](40)) for lang in speak for _ in range(30)] + [("bb", speak["bb"](30_000).upper())]
    got = spark.createDataFrame(texts, "want string, text string").repartition(4).select("want", model.identify(F.col("text")).alias("found")).collect()
    assert sum(r["want"] == r["found"]["lang"] for r in got) >= 90
    assert all(0 <= r["found"]["score"] <= 1 for r in got)


def test_texts_without_letters_have_no_language(spark, languages):
    speak, model = languages
    texts = [(None,), ("",), ("12 + 3 = _",), ("é",), (speak["aa"](20) + speak["bb"](20),)]
    got = [r[0] for r in spark.createDataFrame(texts, "text string").coalesce(1).select(model.identify(F.col("text"))).collect()]
    assert [r["lang"] for r in got[:3]] == ["und"] * 3 and all(r["score"] == 0 and r["narrow"] for r in got[:3])
    assert got[3]["lang"] in speak and got[3]["narrow"]
    nothing = LanguageModel(spark.createDataFrame([], DOCS + ", lang string"))
    assert spark.createDataFrame([("text",)], "text string").select(nothing.identify(F.col("text")).alias("f")).first()["f"]["lang"] == "und"


def _plain_draw(docs, target, percent, max_words, buckets, min_words, seed):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        runs = [" ".join(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    found = {d: features(t) for d, t in docs}
    own, wanted = Counter(b for _, f in found.values() for b in f), Counter(b for t in target for b in features(t)[1])
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (own.total() + buckets) / ((own[b] + 1) * (wanted.total() + buckets))))
    scores = {}
    for d, (words, f) in found.items():
        u = (int(hashlib.sha256(f"{seed}:{d}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(map(gain, f))
        scores[d] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log(u))), words)
    able = sorted((d for d, s in scores.items() if s[3] >= min_words), key=lambda d: (-scores[d][2], d))
    ranks = {d: i + 1 for i, d in enumerate(able[: percent * len(able) // 100])}
    return {d: (*s[:3], ranks.get(d)) for d, s in scores.items()}


@pytest.mark.parametrize(("max_words", "buckets"), [(1, 10_000), (3, 50)])
def test_draws_equal_a_plain_version(spark, max_words, buckets):
    draw = random.Random(12)
    texts = [" ".join(draw.choices(["Ab", "c", "é1", "x.y", "--", "zz"], k=draw.randrange(60))) for _ in range(150)]
    docs = list(enumerate([*texts, None, "", "...", "W" * 5000, texts[3], texts[3]]))
    target = ["c c c zz", None, "é1 x"]
    frame = spark.createDataFrame([(d, t, "old") for d, t in docs], DOCS + ", rank string").repartition(3)
    got = draw_like_target(frame, spark.createDataFrame([(t,) for t in target], "text string"), 25, max_words, buckets, 10, 7)
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in got.collect()} == _plain_draw(docs, target, 25, max_words, buckets, 10, 7)


def test_draws_from_many_megabytes(spark):
    draw = random.Random(15)
    docs = [(d, " ".join(draw.choices(["Ab", "c", "é1", "zz" * 50], k=40_000))) for d in range(12)]
    got = draw_like_target(spark.createDataFrame(docs, DOCS).coalesce(1), spark.createDataFrame([("c zz",)], "text string"), 50)
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"], r["rank"]) for r in got.collect()} == _plain_draw(docs, ["c zz"], 50, 1, 10_000, 20, 2024)


def test_draws_from_odd_tables(spark):
    none = spark.createDataFrame([], DOCS)
    some = spark.createDataFrame([(None, "a " * 30), (1, "a " * 30), (1, "b " * 30), (2, None)], DOCS)
    assert draw_like_target(none, some).count() == 0
    assert sorted(r["rank"] for r in draw_like_target(some, none, percent=100).collect() if r["rank"]) == [1, 2, 3]


def _plain_runs(words, min_words):
    """Every period in turn."""
    found, n = {}, len(words)
    for period in range(1, n // 2 + 1):
        start = 0
        for i in range(n - period + 1):
            if i == n - period or words[i] != words[i + period]:
                if i + period - start >= max(min_words, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted((a, b, q) for (a, b), q in found.items())


def test_runs_equal_a_search_of_every_period():
    draw = random.Random(13)
    for _ in range(1500):
        kinds, count = draw.choice([1, 2, 2, 3, 6]), draw.randrange(1, 70)
        words = [draw.randrange(kinds) for _ in range(count)]
        loop = [draw.randrange(kinds) for _ in range(draw.randrange(1, 12))] * 9
        words[count // 3 : count // 3] = loop[: draw.randrange(60)]
        min_words = draw.choice([2, 3, 5, 12])
        assert find_runs(np.array(words), min_words) == _plain_runs(words, min_words)


def test_runs_stay_within_their_text(spark):
    texts = ["a b c " * 5, "a b c", None, "", " \n", "x " + "y\tZ " * 7 + "z", "y Z " * 3, "é " * 40_000 + "end"]
    frame = spark.createDataFrame(list(enumerate(texts)), DOCS).coalesce(1)
    rows = [r["f"] for r in frame.orderBy("doc_id").select(collapse_runs(F.col("text")).alias("f")).collect()]
    assert [[tuple(run) for run in r["runs"]] for r in rows] == [[(0, 15, 3)], [], [], [], [], [(1, 14, 2)], [], [(0, 40_000, 1)]]
    assert [r["collapsed"] for r in rows] == ["a b c", "a b c", "", "", "", "x y Z z", "y Z y Z y Z", "é end"]


def test_jobs_name_every_document(spark, tmp_path):
    draw = random.Random(14)
    speak = {"aa": _language(draw, "abcdefgh"), "bb": _language(draw, "ijklmnop")}
    rows = [(i, speak[lang](40), lang) for i, lang in enumerate(list(speak) * 40)] + [(200, None, "aa"), (201, "...", None)]
    spark.createDataFrame(rows, DOCS + ", lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, speak["bb"](3000))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = {r["doc_id"]: r for r in jobs.document_languages(spark, str(tmp_path)).collect()}
    assert {d: r["lang_pred"] for d, r in found.items()} == {d: lang if d < 200 else "und" for d, _, lang in rows}
    assert all(r["held_out"] == (zlib.crc32(str(d).encode()) % 4 == 2) for d, r in found.items())
    drawn = {r["doc_id"]: r["rank"] for r in jobs.benchmark_like_documents(spark, str(tmp_path)).collect()}
    assert len(drawn) == 82 and {rows[d][2] for d, rank in drawn.items() if rank} == {"bb"}


def test_coding_in_one_pass(spark, tmp_path):
    pytest.importorskip("tokenizers")
    texts = [(1, "it's é\n\n x"), (2, None), (3, "")]
    spark.createDataFrame(texts, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    job = jobs.token_digests(spark, str(tmp_path))
    plan = job._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "decode(" not in plan
    assert {r["doc_id"]: r["decoded_sha256"] for r in job.collect()} == {d: sha(t or "") for d, t in texts}
