"""Corpus operators on small made-up texts, compared with plain versions."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import class_model
from ledgerline.llm.bpe import ByteCodec, TextCodec
from ledgerline.llm.class_model import ClassModel
from ledgerline.llm.decontamination import common_subsequence, contaminated
from ledgerline.llm.fingerprints import containment, distinct_shingles, fingerprint, merged, resemblance
from ledgerline.llm.html_text import main_text
from ledgerline.llm.jaccard_join import Prefixes, near_copies
from ledgerline.llm.lines import drop_shared_lines
from ledgerline.llm.quality import QualityModel
from ledgerline.llm.repeats import drop_repeated_passages
from ledgerline.llm.seen import count_repeated
from ledgerline.llm.sharding import shuffle_into_shards
from tests.llm import plain

SCHEMA = "doc_id long, text string, lang string, n_lines string"
CELLS = 12  # few cells, so that many hashes share one


def _texts(seed: int = 1, count: int = 60) -> list[tuple]:
    """Random words, near copies with a few words changed, shared lines, and odd texts."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    line = "Share this page with all of your friends "
    docs = []
    for i in range(count):
        if i % 3 and docs:
            words = docs[draw.randrange(len(docs))].split(" ")
            for _ in range(draw.randrange(4)):
                words[draw.randrange(len(words))] = draw.choice(vocabulary)
        else:
            words = draw.choices(vocabulary, k=draw.randrange(1, 90))
        docs.append(" ".join(words) + ("\n" + line.upper() if i % 5 == 0 else "\n " + line if i % 7 == 0 else ""))
    odd = [None, "", " \t\n", "one", "two words", "\n\n", "é " * 50, "a" * 3000, "And " * 400, "And " * 400, "x  y  z\r\n"]
    return list(enumerate(docs + odd))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, None, "extra") for i, t in _texts()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_near_copies_are_grouped_like_all_pairs(docs, words, percent):
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies(docs, words, percent, CELLS).collect()}
    assert got == plain.near_copy_groups(_texts(), words, percent)


def test_hashes_that_occur_once_do_not_fill_the_filters(spark):
    draw = np.random.default_rng(5)
    once, often = (draw.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) for n in (40_000, 60))
    rows = spark.createDataFrame([(int(h),) for h in np.concatenate([once, often, often]).view(np.int64)], "hash long").repartition(3)
    seen = count_repeated(rows, lambda batch: [batch["hash"].to_numpy().view(np.uint64)], CELLS)
    assert (seen.times(often) >= 2).all()
    assert (seen.times(once) >= 2).mean() < 0.05  # 40,000 hashes in 4,096 cells would all look repeated


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_of_frequent_shingles_meet_only_if_similar(percent):
    draw = np.random.Generator(np.random.PCG64(1))
    prefixes = Prefixes(percent)
    entries = lambda shingles: set(prefixes.entries(np.unique(shingles), np.full(len(np.unique(shingles)), 3)).tolist())
    fresh = lambda size: draw.integers(0, 1 << 63, size).astype(np.uint64)
    for size in (5, 8, 20, 64, 65, 80, 200, 600):
        own = [entries(fresh(size)) for _ in range(100)]
        assert len(set().union(*own)) == sum(map(len, own))
        for _ in range(60):
            whole = fresh(size)
            # The most shingles that may be left out, put in, or exchanged.
            out = size - -(-percent * size // 100)
            new = 100 * size // percent - size
            both = (100 - percent) * size // (100 + percent)
            draw.shuffle(whole)
            for other in (whole[out:], np.append(whole, fresh(new)), np.append(whole[both:], fresh(both))):
                assert entries(whole) & entries(other)


def test_shared_lines_stay_in_one_document(docs):
    rows = drop_shared_lines(docs, cell_bits=CELLS).collect()
    assert {r["doc_id"]: (r["n_lines"], r["n_dropped"], r["text"] or "") for r in rows} == plain.without_shared_lines(_texts())


@pytest.mark.parametrize("length", [8, 41, 150])
def test_repeated_passages_go_byte_by_byte(docs, length):
    rows = drop_repeated_passages(docs, length, CELLS).collect()
    got = {r["doc_id"]: (len((r["text"] or "").encode()), r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows}
    assert got == plain.without_repeats(_texts(), length)


def test_empty_tables_give_empty_results(no_docs, spark):
    for result in (near_copies(no_docs, cell_bits=CELLS), drop_shared_lines(no_docs, cell_bits=CELLS), drop_repeated_passages(no_docs, 8, CELLS), shuffle_into_shards(no_docs, 3)):
        assert result.count() == 0
    assert contaminated(no_docs, spark.createDataFrame([(1, "a b c")], "item_id long, text string")).count() == 0
    assert ClassModel(no_docs).score(no_docs).count() == 0


def test_repeated_ids_and_null_ids_are_kept(spark):
    rows = [(1, "same words in both of these rows"), (1, "same words in both of these rows"), (None, "other words in this row here"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_copies(docs, cell_bits=CELLS).count() == 4
    assert drop_shared_lines(docs, cell_bits=CELLS).count() == 4
    assert drop_repeated_passages(docs, 8, CELLS).count() == 4


def test_shards_are_even_and_do_not_depend_on_partitions(spark):
    rows = spark.range(1003).select("id", F.lit("x").alias("shard"))
    one = {r["id"]: (r["shard"], r["slot"]) for r in shuffle_into_shards(rows.repartition(5), 40).collect()}
    other = {r["id"]: (r["shard"], r["slot"]) for r in shuffle_into_shards(rows.coalesce(1), 40).collect()}
    assert one == other and len(one) == 1003
    for shard in range(40):
        slots = sorted(s for k, s in one.values() if k == shard)
        assert slots == list(range(len(slots))) and len(slots) in (25, 26)
    assert [shard for _, (shard, _) in sorted(one.items())][:40] != list(range(40))


def test_ids_are_those_of_the_whole_text(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, codec = tokenizers.Tokenizer.from_file(path), TextCodec(spark, path)
    special = [(900, "ends <|endoftext|> here<|endoftext|>"), (901, "it's  we'll\n\n x \t 12  3é  ñ 　 a")]
    texts = docs.select("doc_id", "text").union(spark.createDataFrame(special, "doc_id long, text string"))
    for r in texts.withColumn("ids", codec.encode(F.col("text"))).withColumn("back", codec.decode(F.col("ids"))).collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == whole.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["back"] == (r["text"] or "")


def test_many_new_words_are_encoded_a_few_at_a_time():
    pytest.importorskip("tokenizers")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        codec = ByteCodec(file.read())
    whole, sizes = codec.tokenizer, []

    class Counting:
        def encode_batch_fast(self, texts, **how):
            sizes.append(len(texts))
            return whole.encode_batch_fast(texts, **how)

    codec.tokenizer = Counting()
    text = " ".join(f"w{i}x" for i in range(10_000))
    data = np.frombuffer(text.encode(), np.uint8)
    (ids,) = codec.encode(data, np.array([0, len(data)]))
    assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    assert sum(sizes) >= 10_000 and max(sizes) <= 4096


def test_fingerprints_estimate_and_merge(spark):
    a, b = (" ".join(f"w{i}" for i in r) for r in (range(1000), range(500, 1500)))
    row = spark.createDataFrame([(a, b, a + " " + b)], "a string, b string, c string").select(*[fingerprint(c).alias(c) for c in "abc"])
    row = row.select(resemblance("a", "b"), containment("a", "c"), distinct_shingles("a"), resemblance(merged("a", "b"), "c"), resemblance("a", "a")).first()
    assert row[0] == pytest.approx(1 / 3, abs=0.15) and row[1] == pytest.approx(1, abs=0.05)
    assert row[2] == pytest.approx(996, rel=0.3) and row[3] > 0.9 and row[4] == 1


@pytest.mark.parametrize("text", ["one", "one two", "one two three", "one two three four"])
def test_a_table_of_one_short_text_has_one_shingle(spark, text):
    row = spark.createDataFrame([(text,)], "text string").select(fingerprint("text").alias("f")).select("f", distinct_shingles("f")).first()
    assert len(row[0]) == 8 and row[1] == 1


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        ("<p>only", "only"),
        ("<body><nav><a href=/>Home</a></nav><article><h1>Title</h1><p>Some <b>bold</b> text &amp; more.<p>Next\n line<br>here</article><footer>(c)</footer>", "Title Some bold text & more. Next line here"),
        ("<div class='sidebar'>Other</div><main><p>Text</p><form>Name</form><div id=comments><p>Nice one</p></div></main>", "Text"),
        ("<script>var a='</p>';</script><div><p>" + "Long text. " * 30 + "</p><p>End.</p></div><ul><li><a href=a>x</a><li><a href=b>y</a></ul>", ("Long text. " * 30) + "End."),
        ("<article><header class='entry-header'><h1><a href=/a>Title</a></h1></header><div class='share-price'>Up 3 %.</div><div id=search-results><p>Two found.</p></div><p>Text.</p></article>", "Title Up 3 %. Two found. Text."),
        ("<article class='post comments-open'><p>Text.</p><div class='social-share'><a href=a>Post</a> <a href=b>Mail</a></div><div class='ad-slot-2'>Buy</div><p>End.</p></article>", "Text. End."),
        # Elements beside the article end without an end tag where HTML ends them.
        ("<article><p class='notice'>Cookies.<p>First paragraph.</p><ul><li class=ad>Buy<li>One<li>Two</ul></article>", "First paragraph. One Two"),
        ("<div><p class='menu'>Home<p>" + "Long text. " * 30 + "<div class=sidebar>Other</div></div>", ("Long text. " * 30).strip()),
        ("<table><tr><td class=ad>Buy<td>" + "Words here. " * 30 + "</table><nav><a href=a>x</a>", ("Words here. " * 30).strip()),
        ("<head><title>T</title><meta name=a><p>Text without a body.", "Text without a body."),
        ("<article><p>Text.<div class=newsletter>Join</div><div class='site-notice'>Note</div><div class=sidebar>Side</div><div class='user-comments'><p>Me too</div><ol><li class='comment-list-item'>First!</ol><p class='notice-period'>Ten days.</article>", "Text. Ten days."),
    ],
)
def test_main_text_of_pages(page, text):
    assert main_text(page) == text


def test_class_model_counts_and_beats_word_counts(spark):
    draw = random.Random(4)
    first, second = [[f"{k}{i}" for i in range(40)] for k in "ab"]
    texts = [" ".join(draw.choice((first, second)[j % 2]) for j in range(60)) for _ in range(200)]
    model = ClassModel(spark.createDataFrame([(t,) for t in texts], "text string"), classes=6)
    assert (model.tokens, model.distinct) == (200 * 61, 81)
    rows = model.score(spark.createDataFrame([(1, texts[0]), (2, "a1 unseen"), (3, None)], "doc_id long, text string")).collect()
    rows = {r["doc_id"]: r for r in rows}
    assert rows[1]["score"] > rows[1]["base_score"] + 5
    assert (rows[2]["n_tokens"], rows[2]["n_known"]) == (3, 2) and rows[3]["n_tokens"] == 1


def test_quality_is_learned_for_unseen_texts(spark):
    draw = random.Random(5)
    good = lambda: " ".join(draw.choices([f"word{chr(97 + i)}" for i in range(26)], k=40)) + "."
    bad = lambda: " ".join(w + "$$$" for w in draw.choices([f"word{chr(97 + i)}" for i in range(26)], k=40))
    docs = spark.createDataFrame([(i, good() if i % 2 else bad()) for i in range(300)] + [(300, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)] + [(201, None)], "doc_id long, quality int")
    scores = {r[0]: r[1] for r in docs.select("doc_id", QualityModel(docs, labels).score(F.col("text"))).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(200, 300)) and 0 <= scores[300] <= 1


def test_reworded_items_are_found_and_clean_texts_left(spark):
    draw = random.Random(6)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    items = [[word() for _ in range(30)] for _ in range(5)]
    reworded = items[2][:10] + ["new"] + items[2][11:20] + items[2][21:]
    filler = lambda: [word() for _ in range(70)]
    texts = [filler(), filler() + items[0] + filler(), filler() + reworded, items[4], filler() + items[1][:8]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(9, None)], "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(1, 0), (2, 2), (3, 4)}
    assert common_subsequence([1, 2, 3, 4], [9, 1, 3, 2, 4]) == 3


@pytest.mark.parametrize("holders", [25, 75])
def test_items_in_many_documents_are_found_in_each(spark, holders):
    draw = random.Random(7)
    words = lambda n: ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]
    items = [words(40) for _ in range(3)]
    texts = [words(50) + (items[1] if i < holders else []) + words(50) for i in range(75)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, 1) for i in range(holders)]


def test_short_items_are_found_between_rare_words(spark):
    draw = random.Random(8)
    words = lambda n: ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]
    common = words(12)
    items = [common[:4], common[3:9], common[5:6], common[::-1]]
    texts = [words(30) + items[i % 4] + words(30) for i in range(80)] + [items[0]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string"))
    found = {(r["doc_id"], r["item_id"]): r for r in found.collect()}
    copies = [found.get((i, i % 4)) for i in range(81)]
    assert all(r and r["covered"] == 1 and r["cosine"] > 0.999 for r in copies)


def test_rare_words_have_classes_of_their_own(spark, monkeypatch):
    monkeypatch.setattr(class_model, "KNOWN_WORDS", 30)
    monkeypatch.setattr(class_model, "SEED_WORDS", 20)
    draw = random.Random(9)
    often, seldom = ([[f"{k}{i}" for i in range(*ends)] for k in "ab"] for ends in ((0, 12), (12, 300)))
    texts = [" ".join(draw.choice((often if draw.random() < 0.7 else seldom)[j % 2]) for j in range(60)) for _ in range(200)]
    model = ClassModel(spark.createDataFrame([(t,) for t in texts], "text string"), classes=4)
    assert model.rare.count() > 500 and model.rare.where("kind is null").count() == 0
    rows = model.score(spark.createDataFrame([(1, "a0 b50 a60 b70 a1 b1"), (2, "a0 a60 b70 b50 a1 b1")], "doc_id long, text string")).collect()
    in_turn, mixed = (r["score"] for r in sorted(rows, key=lambda r: r["doc_id"]))
    assert in_turn > mixed + 2


def test_base_scores_equal_plain_counts(spark, docs):
    texts = _texts()
    counts = Counter(w for _, t in texts for w in [*plain.words(t), "\n"])
    model = ClassModel(docs, classes=4)
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))
    new = [(1, "And w1 w2 never-seen"), (2, None), (3, " \n")]
    share = lambda w: math.log10((counts[w] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
    got = {r["doc_id"]: r for r in model.score(docs.select("doc_id", "text").union(spark.createDataFrame(new, "doc_id long, text string").where("doc_id > 0").selectExpr("-doc_id", "text"))).collect()}
    for d, t in [*texts, *((-d, t) for d, t in new)]:
        tokens = [*plain.words(t), "\n"]
        assert (got[d]["n_tokens"], got[d]["n_known"]) == (len(tokens), sum(w in counts for w in tokens))
        assert got[d]["base_score"] == pytest.approx(sum(map(share, tokens)), rel=1e-9)
