"""The stages from documents to training sequences on rows with odd ids; all texts are made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("etaoinshr", k=6)) for _ in range(40))


@pytest.fixture(scope="module")
def docs(spark):
    """A row five times, one id with two texts, a short and a blank row three times, and rows without an id, one of them a copy."""
    texts = [(1, _text(1))] * 5 + [(2, _text(2)), (2, _text(3)), (3, _text(4))] + [(4, "short")] * 3 + [(5, " ")] * 3
    texts += [(None, _text(5)), (None, _text(6)), (None, _text(4))]
    return spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts], DOCS).repartition(3)


def _rows(frame) -> Counter:
    return Counter((r.doc_id, r.text) for r in frame.collect())


def test_documents_without_any_label_stay(spark):
    texts = [(1, "the cat"), (2, "漢字"), (3, "12 !"), (4, ""), (5, None)]
    unlabelled = spark.createDataFrame([(i, t, None, "web", 0) for i, t in texts], DOCS)
    assert {(r.doc_id, r.lang) for r in corpus_pipeline.keep_languages(spark, unlabelled, "").collect()} == {(1, "und"), (2, "und")}


def test_near_copy_removal_keeps_every_document_once(spark, docs):
    expected = [(1, _text(1)), (2, _text(2)), (2, _text(3)), (3, _text(4)), (4, "short"), (5, " "), (None, _text(5)), (None, _text(6))]
    assert _rows(corpus_pipeline.keep_one_of_similar(spark, docs, "")) == Counter(expected)


def test_repeated_string_removal_returns_every_row_once(spark, docs):
    found = _rows(corpus_pipeline.cut_repeated_strings(spark, docs, ""))
    full = [(1, _text(1)), (2, _text(2)), (2, _text(3)), (3, _text(4)), (None, _text(5)), (None, _text(6))]
    assert found == Counter(full + [(1, "")] * 4 + [(4, "short")] * 3 + [(5, " ")] * 3 + [(None, "")])


def test_all_stages_pack_every_document_once(spark, docs):
    packed = docs
    for _, stage in corpus_pipeline.STAGES:
        packed = corpus_pipeline.stored(stage(spark, packed, ""), spark)
    assert Counter(r.doc_id for r in packed.filter("start = 0").collect()) == {1: 1, 2: 2, 3: 1, 4: 1, None: 2}
