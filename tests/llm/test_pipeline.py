"""The whole corpus pipeline on small documents made up for the test."""

from __future__ import annotations

import random
import uuid

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Made-up words of two languages, only to have letters to learn from.
WORDS = {"en": "the house with green door was sold when they came back from other town".split(),
         "de": "das haus mit grünen tür wurde verkauft als sie aus anderen stadt zurückkamen".split()}
SECRET = "AKIA" + "Q7" * 9  # made up


@pytest.fixture(scope="module")
def folder(make_docs, scratch_dir):
    rnd = random.Random(8)

    def text(lang, n=60):
        return " ".join(rnd.choice(WORDS[lang]) + rnd.choice(["", "", "s", "x"]) for _ in range(n))

    rows = [(i, text(lang), lang, f"s{i % 5}") for i, lang in enumerate(["en", "de"] * 20)]
    rows += [(100, rows[0][1], "en", "s1"), (101, rows[1][1] + " " + WORDS["de"][0], None, None), (102, f"{text('en')} {SECRET} end", "en", "s2"),
             (103, None, None, None), (104, "12 34", None, "s1"), (105, text("de", 3_000), "de", "s3")]
    path = f"{scratch_dir}/corpus-{uuid.uuid4().hex}"
    make_docs(rows).withColumns({"kept": F.lit("mine"), "score": F.lit(7)}).write.parquet(f"{path}/documents.parquet")
    return path


def test_each_stage_works_on_what_the_one_before_kept(spark, folder):
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        made = stage(spark, docs, folder)
        assert made.columns == docs.columns
        rows = {r.doc_id: r for r in made.collect()}
        assert {(r.kept, r.score) for r in rows.values()} == {("mine", 7)}
        seen.append(rows)
        docs = spark.createDataFrame(list(rows.values()), docs.schema)
    named, single, masked = seen
    assert set(range(40)) | {100, 101, 102, 105} == set(named) and named[101].lang == "de"
    assert set(named) - set(single) == {100, 101}
    assert SECRET in single[102].text and SECRET not in masked[102].text and masked[102].n_chars == len(masked[102].text)
    assert {i: r.text for i, r in masked.items() if i != 102} == {i: r.text for i, r in single.items() if i != 102}


def test_every_kept_document_gets_its_place(spark, folder):
    places = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in places} == {*range(40), 102, 105}
    used = {}
    for p in places:
        used.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for pieces in used.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 1_024


def test_an_empty_corpus_stays_empty(spark, make_docs, scratch_dir):
    path = f"{scratch_dir}/corpus-{uuid.uuid4().hex}"
    make_docs([]).write.parquet(f"{path}/documents.parquet")
    assert corpus_pipeline.run(spark, path).count() == 0


@pytest.mark.parametrize("before,after", [(10_000, corpus_pipeline.TEXTS_AT_ONCE), (7, 7)])
def test_python_functions_get_few_texts_at_once(spark, make_docs, before, after):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    try:
        spark.conf.set(name, before)
        assert corpus_pipeline.pack_sequences(spark, make_docs([(1, "made up")]), "").count() == 1
        assert int(spark.conf.get(name)) == after
    finally:
        spark.conf.set(name, usual)
