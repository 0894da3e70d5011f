import numpy as np
import pytest

from curata.llm import quality
from curata.llm.quality import CHUNK, score_quality, train_quality_model


@pytest.fixture(scope="module")
def labelled(spark, sf01):
    read = lambda name: spark.read.parquet(f"{sf01}/{name}.parquet")
    return read("documents").join(read("labels"), "doc_id").select("doc_id", "text", "quality")


@pytest.fixture(scope="module")
def model(labelled):
    return train_quality_model(labelled, labelled.where("crc32(cast(doc_id as string)) % 5 != 0").select("doc_id", "quality"))


def test_held_out_accuracy(labelled, model):
    held_out = score_quality(labelled.where("crc32(cast(doc_id as string)) % 5 = 0"), model).toPandas()
    right = (held_out.score >= 0.3) == (held_out.quality == 1)
    assert right.mean() > 0.93 and right[held_out.quality == 1].mean() > 0.95


def test_blocks_cover_the_whole_text(model, monkeypatch):
    """Reading a text in small blocks gives what reading it at once gives, wherever its odd part lies."""
    plain, junk = b"some plain words in a row, and so on. " * 200, b"bad### words$$$ here%%% " * 20
    texts = [plain[:at] + junk + plain[at:] for at in (0, 1000, 1024, 4090, len(plain))]
    at_once = [model.pooled(text) for text in texts]
    monkeypatch.setattr(quality, "BLOCK", 1024)
    for text, want in zip(texts, at_once):
        assert np.abs(model.pooled(text) - want).mean() < 0.1
        assert np.abs(model.pooled(text) - model.pooled(plain)).mean() > 0.1


def test_learns_from_all_blocks(spark, monkeypatch):
    """Only the end of a made-up text tells its class."""
    monkeypatch.setattr(quality, "BLOCK", 1024)
    rows = [(i, "some plain words in a row, and so on. " * 60 + ("#$%@! " * 30 if i % 2 else "well then, that is all. "), i % 2) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality_model(table, table.select("doc_id", "quality"))
    scores = [model.score(text.encode()) for _, text, _ in rows]
    assert min(scores[1::2]) > 0.5 > max(scores[::2])


def test_learns_a_class_that_has_long_texts_only(spark):
    rows = [(i, "It was a calm day by the sea, and nobody spoke. " * 3 if i % 2 else "buy now!!! $$$ " * 400, i % 2) for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality_model(table, table.select("doc_id", "quality"))
    assert model.score(rows[1][1].encode()) > 0.8 and model.score(rows[0][1].encode()) < 0.2


def test_odd_rows_and_labels(spark, model):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "a", None), (3, "é" * CHUNK, "x")], "doc_id long, text string, score string")
    rows = score_quality(docs, model).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    label = lambda rows: train_quality_model(docs, spark.createDataFrame(rows, "doc_id long, quality int")).score(b"text")
    assert label([]) == 0.5 and label([(1, 1), (2, None)]) > 0.99 and label([(1, 0), (None, 1)]) < 0.01
    assert 0 <= label([(1, 0), (2, 1), (99, 1)]) <= 1
