"""Each stage of the corpus pipeline on small made-up rows, and all of them in a row."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from cardsentry.llm.common import stored

KIND = "doc_id long, text string, lang string, source string, n_chars int, mix_pass string, n string"
rng = random.Random(21)
WORDS = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(900)]
PASSAGE = " ".join(f"{w}q" for w in WORDS[:30])


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def made_up():
    rows = [(i, prose(120, i), "en", "big" if i % 4 else f"small{i % 3}") for i in range(160)]
    changed = rows[5][1].split()
    changed[70] = "changed"
    rows += [(200, " ".join(changed), "en", "big"), (201, rows[6][1], "en", "big"), (202, f"{prose(80, 500)} {PASSAGE}", "en", "big"),
             (203, None, None, None), (204, "", "en", "big"), (205, "123 !!!", "en", "big"), (206, prose(9_000, 501), "en", "big")]
    return [(*row, 1, "x", "y") for row in [*rows, rows[7], rows[7]]]


@pytest.fixture(scope="module")
def corpus(spark):
    from cardsentry.session import new_run_dir

    folder = new_run_dir(spark, "test-corpus")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(made_up(), KIND).write.parquet(f"{folder}/documents.parquet")
    return folder


def ids(df):
    return Counter(r.doc_id for r in df.select("doc_id").collect())


def test_stages_in_a_row(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, before = docs.columns, ids(docs)
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, corpus), "test-stage")
        results.append(docs)
    languages, unique, clean, mixed, tokens = results
    assert all(df.columns == columns for df in results[:4])
    assert ids(languages) == before - Counter([203, 204, 205])  # no text, no letters
    assert ids(unique) == ids(languages) - Counter([200, 201])  # rows that repeat an id stay together
    assert ids(clean) == ids(unique) - Counter([202])
    assert set(ids(mixed)) == set(ids(clean)) and all(ids(mixed)[i] >= n for i, n in ids(clean).items())
    assert ids(tokens) == ids(mixed)
    texts = {r.doc_id: r.text for r in mixed.collect()}
    place = 0
    rows = sorted(tokens.collect(), key=lambda r: r.start)
    for row in rows:
        assert row.start == place and row.n_tokens > len(texts[row.doc_id].split())
        place += row.n_tokens
    assert all(len({r.ids_crc32 for r in rows if r.doc_id == i}) == 1 for i in (1, 7))
    # Copies of a document and documents of a source lie apart.
    order = [r.doc_id for r in rows]
    assert sum(a == b for a, b in zip(order, order[1:])) <= 3 and order != sorted(order)


def test_empty_tables(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, corpus), "test-stage")
        assert docs.count() == 0, name


def test_run_is_all_stages(spark, corpus):
    assert corpus_pipeline.run(spark, corpus).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
