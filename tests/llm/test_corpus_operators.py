"""Every corpus operator on small rows with nulls, empty and long texts, copies and clashing columns.

The texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from advertflow.llm import language, line_dedup, mixing, permutation_index, quality, shingle_join, tiling, token_counts, url_filters, warc
from advertflow.llm.store import shared_folder

WORDS = [a + b for a in ("ba", "de", "ki", "lo", "mu", "ra") for b in ("n", "st", "ve", "xi", "po")]
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, node string, class string"


def sentence(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def documents(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, "en", source, len(t or ""), "x", "y") for i, t in enumerate(texts)], DOCS)


def test_near_duplicates_match_all_pairs(spark):
    texts = [None, "", " \n", "one two", "One  TWO"]
    for base in range(6):
        words = sentence(base, 30 + 60 * base)
        for copy in range(5):
            changed = list(words)
            for at in random.Random(copy).sample(range(len(words)), copy * len(words) // 60):
                changed[at] = f"new{base}{copy}{at}"
            texts.append(" ".join(changed))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w)} if 0 < len(w) < 5 else {tuple(w[i : i + 5]) for i in range(len(w) - 4)})
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(component[a], component[b]), min(component[a], component[b])
            component = [new if c == old else c for c in component]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}


def test_near_duplicates_list_no_pairs_of_a_large_group_that_almost_links(spark, monkeypatch):
    words, texts = sentence(1, 84), []
    for own in range(40):  # any two of them share 70 of 90 shingles
        texts.append(" ".join([*words[:20], f"a{own}", *words[21:50], f"b{own}", *words[51:]]))
    texts.append(texts[7] + " end")
    rows = {}

    def counted(df, name):
        table = shared(df, name)
        rows[name] = max(rows.get(name, 0), table.count())
        return table

    shared = shingle_join.stored
    monkeypatch.setattr(shingle_join, "stored", counted)
    found = {r.doc_id: r.component_id for r in shingle_join.near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: i for i in range(40)} | {40: 7}
    assert 0 < rows["boundary-pairs"] < 2 * len(texts)


def test_sets_of_a_group_meet_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 300)
    test_near_duplicates_match_all_pairs(spark)


def test_quality_tables_learn_and_score_any_text(spark):
    texts = [" ".join(sentence(i, 40)) + ("" if i % 2 else " !!! ### |") * 8 for i in range(80)] + [None, ""]
    docs = documents(spark, texts)
    labels = docs.where("doc_id < 60").select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    model = quality.learn_quality(docs, labels)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(F.col("text"), model).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(60, 80))
    assert scores[80] == scores[81] and 0 <= scores[80] <= 1
    assert quality.learn_quality(docs, labels.limit(0)).scores(quality.text_features(pa.array(["a b"])))[0] == 0.5


def test_mix_meets_every_target_to_the_word(spark):
    docs = documents(spark, [" ".join(sentence(i, i % 9)) for i in range(90)] + [None])
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 4 != 0, F.concat(F.lit("s"), F.col("doc_id") % 4)))
    rows = mixing.mix_sources(docs.unionByName(docs.where("doc_id = 7"))).collect()
    assert len(rows) == 92 and all(0 <= r.taken <= 2 * r.size for r in rows)
    total = sum(r["size"] for r in rows)
    sources = {r.source: r for r in rows}
    assert sum(r.target for r in sources.values()) == pytest.approx(1.5 * total)
    for name, r in sources.items():
        assert abs(sum(x.taken for x in rows if x.source == name) - r.target) <= 2
    read = mixing.mixed_texts(mixing.mix_sources(docs)).collect()
    assert all(len(r.text.split()) == r.words for r in read)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the folder of tokenizer files")
def test_token_counts_equal_the_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", " ", "  a  b\n\tc ", "<s>hi</s>", "日本語 🙂👍🏽", "x" * 5000, " ".join(sentence(1, 500)), "▁a ▁ b"]
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {r.doc_id: r for r in token_counts.count_tokens(documents(spark, texts), path, limit=100).collect()}
    for i, t in enumerate(texts):
        n = len(model.encode(t or ""))
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((t or "").encode()), n, n > 100)


def test_archive_round_trip_with_revisits(spark):
    large = "WARC/1.1\r\n\r\n" + "ü" * 100
    pages = spark.createDataFrame(
        [(3, "http://a/\r\nx", large), (1, None, large), (1, None, large), (2, "http://b/", "tiny"), (4, "http://c/", "tiny"), (5, "http://d/", None), (None, "http://e/", large)],
        "page_id bigint, url string, html string",
    )
    path = shared_folder(spark, "archive-test")
    warc.write_archive(pages, path)
    found = sorted(((r.page_id or 99, r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archive(spark, path).collect()), key=str)
    size = len(large.encode())
    expected = [(1, size, "response", None), (1, size, "revisit", 1), (3, size, "revisit", 1), (99, size, "revisit", 1), (2, 4, "response", None), (4, 4, "response", None), (5, 0, "response", None)]
    assert found == sorted(expected, key=str)


def test_large_pages_come_back_whole(spark):
    texts = ["é" * 3_000_000, "a" * 70_000, "b" * 70_000, "c" * 200]
    pages = spark.createDataFrame([(i, None, t) for i, t in enumerate(texts)], "page_id bigint, url string, html string")
    path = shared_folder(spark, "archive-test")
    warc.write_archive(pages.repartition(1), path)
    found = {r.page_id: (r.payload_bytes, r.payload_digest) for r in warc.read_archive(spark, path).collect()}
    assert found == {i: (len(t.encode()), hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(texts)}


def test_permutation_index_recall_and_odd_vectors(spark):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(600)]
    odd = [(1001, None), (1002, [0.0] * 8), (1003, [float("nan")] * 8), (1004, [1.0]), (1005, [None] * 8), (1006, rows[0][1]), (1007, rows[0][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    found = permutation_index.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0")).collect()
    usable, hits = rows + odd[-2:], 0
    for q, v in rows[::100]:
        true = sorted((sum((a - b) ** 2 for a, b in zip(v, w)) ** 0.5, i) for i, w in usable if i != q)[:10]
        got = sorted((r["rank"], r.vec_id) for r in found if r.query_id == q)
        hits += len({i for _, i in true} & {i for _, i in got})
        assert [n for n, _ in got] == list(range(1, 11))
        if q == 0:
            assert [i for _, i in got[:2]] == [1006, 1007]
    assert hits >= 54


def test_tiling_finds_reordered_passages_only(spark):
    item, other = sentence(1, 40), sentence(2, 400)
    texts = [None, "", " ".join(other), " ".join(other[:50] + item + other[50:]), " ".join(item[20:] + other[:30] + item[:20]), " ".join(item[:10] + other)]
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "a b")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.matched_words for r in tiling.leaked_items(documents(spark, texts), benchmark).collect()}
    assert set(found) == {(3, 7), (4, 7)} and min(found.values()) >= 40
    assert {r.doc_id for r in tiling.without_leaks(documents(spark, texts), benchmark).collect()} == {0, 1, 2, 5}


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    captures = spark.createDataFrame(
        [(1, "http://www.Bad.example/x#y", "2024-01-05"), (2, "http://www.bad.example/x", "2024-02-05"), (3, "https://good.example/page?a=1", "2024-01-05"), (4, None, "2024-01-05"), (5, "no url", None)],
        "page_id int, url string, fetched string",
    ).withColumn("fetched", F.to_date("fetched"))
    entries = spark.createDataFrame(
        [("l1", "bad.example", "add", "2024-01-01"), ("l1", "bad.example", "remove", "2024-02-01"), ("l2", "good.example/page?a=1", "add", "2024-01-05"), ("l2", None, "add", None)],
        "list string, pattern string, action string, day string",
    ).withColumn("day", F.to_date("day"))
    found = {r.page_id: (r.blocked_by, r.blocked) for r in url_filters.judge_captures(captures, entries).collect()}
    assert found == {1: (["l1"], True), 2: ([], False), 3: (["l2"], True), 4: ([], False), 5: ([], False)}


def test_lines_one_word_apart_are_cut(spark):
    line, short = "this is one long line of text", "see below"
    texts = [f"{line}\n{short}", f"{short}\n{line.upper()}\nanother line that nobody else has here", line.replace("long", "short"), line + " again", line.replace("one ", ""), "of this is one long line text", None, ""]
    found = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(documents(spark, texts)).collect()}
    assert found == {0: texts[0], 1: f"{short}\nanother line that nobody else has here", 2: "", 3: "", 4: "", 5: texts[5], 6: None, 7: ""}


def test_languages_are_told_apart(spark):
    kinds = {"xx": ["kalo", "muni", "tabe"], "yy": ["strom", "wicht", "pfund"], "zz": ["eaux", "oire", "quele"]}
    rows = [(i, " ".join(random.Random(i).choices(w, k=30)), lang) for i, (lang, w) in enumerate(list(kinds.items()) * 6)]
    docs = spark.createDataFrame(rows + [(90, None, "xx"), (91, "12 !", "yy"), (92, "muni kalo", None)], "doc_id bigint, text string, lang string")
    found = {r.doc_id: r for r in language.identify_languages(docs, language.learn_languages(docs)).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert (found[90].lang_pred, found[91].lang_pred, found[92].lang_pred) == ("und", "und", "xx")
    nothing = language.identify_languages(docs, language.learn_languages(docs.limit(0)))
    assert {r.lang_pred for r in nothing.collect()} == {"und"}


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["a"]).limit(0)
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    for result in (shingle_join.near_duplicates(docs), mixing.mix_sources(docs), tiling.leaked_items(docs, benchmark), line_dedup.without_repeated_lines(docs), permutation_index.nearest_neighbours(vectors, vectors)):
        assert result.count() == 0


def test_extra_columns_come_back_unchanged(spark):
    """Names that the operators use for columns of their own are free for the input."""
    line = " ".join(sentence(1, 12))
    names = "row doc found part epochs cut_key mix_source mix_size mix_key cut_lines line_row at line first url_host url_address url_host_lists capture pattern language_found words n kept_text".split()
    docs = documents(spark, [line, f"{line}\nother", None, ""]).withColumns({c: F.concat(F.lit(c), F.col("doc_id")) for c in names})
    pages = docs.withColumns({"url": F.lit("http://a.example/"), "fetched": F.lit("2024-01-01").cast("date")})
    entries = spark.createDataFrame([("l", "a.example", "add", "2024-01-01")], "list string, pattern string, action string, day string").withColumn("day", F.to_date("day"))
    results = {
        "mix": mixing.mix_sources(docs),
        "lines": line_dedup.without_repeated_lines(docs),
        "languages": language.identify_languages(docs, language.learn_languages(docs)),
        "lists": url_filters.judge_captures(pages, entries),
        "near copies": shingle_join.without_near_duplicates(docs),
        "leaks": tiling.without_leaks(docs, spark.createDataFrame([], "item_id bigint, text string")),
    }
    for name, result in results.items():
        rows = result.select("doc_id", *names).collect()
        assert len(rows) >= 3, name
        assert all(r[c] == f"{c}{r.doc_id}" for r in rows for c in names), name


def test_long_words_are_not_remembered():
    """Texts without spaces would otherwise fill a worker's memory."""
    letters = {c: 1 for c in "abc"}
    counts = token_counts.Counter(letters | {"ab": 2, "▁": 1})
    assert counts.text("ab" * 5000) == 5001 and counts.text("ab") == 2
    for n in range(100, 200):
        counts.text("abc" * n)
    assert sum(map(len, counts)) + sum(map(len, counts.parts)) < 100
