"""The whole corpus pipeline on a small corpus, and models that must not learn from held-out rows.

The texts are made up for the tests.
"""

from __future__ import annotations

import os
import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from advertflow.llm import jobs
from advertflow.llm.store import settled, stored

WORDS = [a + b + c for a in ("ba", "de", "ki", "lo", "mu", "ra") for b in ("n", "st", "v", "x", "p") for c in ("a", "en", "il", "o", "ur")]
TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}
GOOD, BAD = range(60), range(60, 90)
EXACT, NEAR, LEAK, REPEATS, EMPTY, ABSENT = range(90, 96)


def sentence(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def write(spark, folder: str, **rows) -> str:
    for name, schema in TABLES.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def junk(seed: int) -> str:
    return " ".join(random.Random(seed).choices(["###", "$$", "|||", "!!!", "<>", "%%"], k=60))


def corpus() -> dict[int, str | None]:
    texts = {i: sentence(i, 120) for i in GOOD} | {i: junk(i) for i in BAD}
    # whole lines that repeat are cut before copies are looked for, so the copies differ in two words a line
    changed = texts[3].split()
    changed[10] = changed[100] = "other"
    texts[NEAR] = " ".join(changed)
    texts[EXACT] = texts[4]
    texts[LEAK] = f"{sentence(200, 40)} {sentence(900, 40)} {sentence(201, 40)}"
    texts[REPEATS] = f"{sentence(202, 100)}\n{texts[5]}\n{sentence(203, 20)}"
    return texts | {EMPTY: "", ABSENT: None}


def test_pipeline_keeps_clean_documents_once_and_whole(spark, scratch_dir):
    texts = corpus()
    folder = write(
        spark,
        os.path.join(scratch_dir, "corpus"),
        documents=[(i, t, "en", "web", len(t or "")) for i, t in texts.items()],
        labels=[(i, int(i in GOOD), 0) for i in [*GOOD, *BAD]],
        benchmark=[(1, sentence(900, 40)), (2, sentence(901, 40)), (3, None)],
    )
    mix = corpus_pipeline.run(spark, folder)
    first = {r.doc_id: r.text for r in mix.where("epoch = 1").collect()}
    assert set(first) == {*GOOD, REPEATS}
    assert first[REPEATS] == f"{sentence(202, 100)}\n{sentence(203, 20)}"
    assert all(first[i] == texts[i] for i in GOOD)
    words = sum(len(t.split()) for t in first.values())
    assert mix.agg(F.sum("words")).first()[0] == int(1.5 * words)


def test_every_stage_but_the_last_returns_the_columns_it_got(spark, scratch_dir):
    folder = write(spark, os.path.join(scratch_dir, "none"))
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        assert found.count() == 0, name
        assert name == "mix" or found.dtypes == docs.dtypes, name


@pytest.mark.parametrize(("job", "folds", "held_out", "judged"), [(jobs.quality_scores, 3, 1, "score"), (jobs.document_languages, 5, 0, "lang_pred")])
def test_held_out_rows_teach_nothing(spark, scratch_dir, job, folds, held_out, judged):
    """Turning the labels and languages of all held-out rows around changes no prediction."""
    texts = {i: t for i, t in corpus().items() if i < EXACT}
    found = []
    for turned in (False, True):
        lying = {i for i in texts if turned and zlib.crc32(str(i).encode()) % folds == held_out}
        folder = write(
            spark,
            os.path.join(scratch_dir, f"turned-{turned}"),
            documents=[(i, t, "xx" if (i in GOOD) != (i in lying) else "yy", "web", len(t)) for i, t in texts.items()],
            labels=[(i, int((i in GOOD) != (i in lying)), 0) for i in texts],
        )
        found.append({r.doc_id: (r.held_out, r[judged]) for r in job(spark, folder).collect()})
    assert found[0] == found[1]
    assert {i for i, (out, _) in found[0].items() if out} == {i for i in texts if zlib.crc32(str(i).encode()) % folds == held_out}


def test_tables_stored_on_the_way_are_removed(spark):
    on_the_way = []

    def work():
        inner = settled(lambda: stored(spark.range(5), "inmost").where("id > 0"), "inner")
        on_the_way.extend([*inner.inputFiles(), *(other := stored(spark.range(3), "other")).inputFiles()])
        return inner.join(other, "id")

    before = stored(spark.range(2), "before")
    found = settled(work, "result")
    assert sorted(r.id for r in found.collect()) == [1, 2] and before.count() == 2
    assert on_the_way and not any(os.path.exists(f.removeprefix("file://")) for f in on_the_way)
