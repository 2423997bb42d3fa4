"""Every stage of the corpus pipeline on rows without ids, repeated rows and different texts that share an id. All texts are made up for the test."""

import os
import random

import pytest

import corpus_pipeline as pipeline
from tidyfeed.llm import byte_bpe, decontamination, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, _row string, key string"


def prose(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeghiklmnoprstu", k=rng.randrange(3, 9))) for _ in range(n))


@pytest.fixture()
def frame(spark):
    return lambda rows: spark.createDataFrame([(i, text, "en", "s", len(text or ""), "x", "y") for i, text in rows], SCHEMA).repartition(3)


def texts(df):
    return sorted((row.doc_id if row.doc_id is not None else -1, row.text or "") for row in df.collect())


def test_one_of_each_near_duplicate_group_stays(spark, frame):
    rows = [(None, prose(1)), (None, prose(1)), (None, prose(2)), (7, prose(3)), (7, prose(3)), (7, prose(4)), (8, None), (9, "")]
    kept = pipeline.drop_near_duplicates(spark, frame(rows), "")
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars", "_row", "key"]
    got = texts(kept)
    assert sorted(text for _, text in got) == sorted([prose(1), prose(2), prose(3), prose(4), ""])
    assert pipeline.drop_near_duplicates(spark, frame([]), "").count() == 0


@pytest.mark.parametrize("shard", [20_000_000, 400])
def test_only_leaking_rows_go(spark, frame, shard, monkeypatch):
    """Also when the benchmark is split: words then still weigh what they weigh over all items."""
    items = spark.createDataFrame([(i, prose(100 + i, 30) + ". " + prose(200 + i, 8) + ".") for i in range(12)], "item_id int, text string")
    held = [row.text for row in items.collect()]
    rows = [(None, prose(5)), (None, prose(6) + " " + held[0]), (3, held[7]), (3, prose(7)), (4, None)]
    whole = decontamination.find_leaks(frame(rows), items).collect()
    monkeypatch.setattr(decontamination, "SHARD_CHARACTERS", shard)
    found = decontamination.find_leaks(frame(rows), items).collect()
    assert sorted(map(str, found)) == sorted(map(str, whole)) and len(found) == 2
    assert texts(decontamination.drop_leaks(frame(rows), items)) == sorted([(-1, prose(5)), (3, prose(7)), (4, "")])


def test_toxic_rows_go(spark, frame, monkeypatch):
    rng = random.Random(3)
    insults = ["blorgface", "snivelgrub", "mudbrain"]
    model = toxicity.learn([(prose(i) + (" " + " ".join(rng.choices(insults, k=3)) if i % 3 == 0 else ""), i % 3 == 0) for i in range(300)])
    monkeypatch.setattr(toxicity, "corpus_model", lambda spark, folder: model)
    kept = pipeline.drop_toxic(spark, frame([(None, prose(900)), (None, prose(901) + " blorgface mudbrain snivelgrub"), (1, None)]), "")
    assert texts(kept) == [(-1, prose(900)), (1, "")]


def test_secrets_are_masked_and_texts_encoded(spark, frame):
    masked = pipeline.mask_secrets(spark, frame([(None, "token=abcdefgh1234 end"), (2, "plain"), (3, None)]), "")
    assert [text for _, text in texts(masked)] == [next(text for i, text in texts(masked) if i == -1), "plain", ""]
    assert "abcdefgh1234" not in texts(masked)[0][1]
    assert all(row.n_chars == len(row.text or "") for row in masked.collect())
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    decoded = byte_bpe.decode(pipeline.encode(spark, masked, ""), ranks).collect()
    assert sorted(row.decoded.decode() for row in decoded) == sorted(text for _, text in texts(masked))


def test_the_whole_run_leaves_no_intermediate_tables(spark, sf001):
    from tidyfeed.session import checkpoint_dir

    count = lambda: len(os.listdir(folder)) if os.path.isdir(folder := f"{checkpoint_dir(spark).removeprefix('file:')}/tidyfeed") else 0
    before = count()
    out = pipeline.run(spark, sf001)
    assert out.columns == ["doc_id", "n_tokens", "ids"] and out.count() > 0
    assert count() == before + 1
