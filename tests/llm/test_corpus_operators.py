"""Corpus operators on small made-up rows: nulls, empty and odd texts, ties, repeats, brute force."""

import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardsentry.llm.backoff_lm import backoff_scores
from cardsentry.llm.boilerplate_lines import remove_shared_lines
from cardsentry.llm.decontamination import benchmark_matches, common_subsequence
from cardsentry.llm.exact_topk import exact_top_k
from cardsentry.llm.language_id import identify_language, learn_profiles
from cardsentry.llm.license_scan import scan_licenses
from cardsentry.llm.mixing import mix_sources
from cardsentry.llm.near_duplicates import near_duplicates
from cardsentry.llm.token_planes import read_token_files, write_token_files
from cardsentry.llm.warc import WarcError, parse_record, read_archives, write_archives

DOCS = "doc_id long, text string, source string, n string, id string"
rng = random.Random(5)
WORDS = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def docs(spark, rows):
    """Rows with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "x", "y") for i, t, s in rows], DOCS)


def sample():
    base = prose(120, 1)
    near = base.split()
    near[60] = "changed"
    return [(1, None, None), (2, "", "a"), (3, " \n\t ", "a"), (4, "one two", "b"), (5, "ONE two", "b"),
            (7, base, "a"), (6, base, "b"), (8, " ".join(near), "c"), (9, prose(20_000, 2), "a"), (10, "!!! 123", None)]


def test_near_duplicates(spark):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs(spark, sample())).collect()}
    assert found[1] == (0, 1, True) and found[2] == (0, 2, True) and found[3] == (0, 3, True)
    assert found[4] == (1, 4, True) and found[5] == (1, 4, False)
    assert [found[i][1:] for i in (6, 7, 8)] == [(6, True), (6, False), (6, False)]


def test_near_duplicates_in_crowded_buckets(spark):
    """Variants of one text share crowded buckets, and only those of a pair are similar enough."""
    r, base, rows = random.Random(11), prose(150, 3).split(), []
    for i in range(400):
        words = list(base)
        for at in r.sample(range(150), 8):
            words[at] = f"own{i}x{at}"
        rows.append((2 * i, " ".join(words), "a"))
        if i % 4 == 0:
            words[r.randrange(150)] = "last"
            rows.append((2 * i + 1, " ".join(words), "a"))
    found = near_duplicates(docs(spark, rows), words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _, _ in rows}


def test_near_duplicates_under_few_keys(spark):
    """Variants of one text share few, crowded buckets, and only those of a pair are similar enough."""
    base, rows = [f"common{i}" for i in range(120)], []
    for i in range(60):
        own = [f"own{i // 2}x{j}" for j in range(60)]
        rows.append((i, " ".join([*base, *own, f"last{i}"]), "a"))
    found = near_duplicates(docs(spark, rows), words=1, percent=90, bands=4, rows=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(60)}


def test_near_duplicates_equal_all_pairs(spark):
    """Texts of one origin with few or many changes, some shared, against a comparison of all pairs."""
    r, base, texts = random.Random(12), prose(150, 4).split(), []
    for _ in range(500):
        words = list(r.choice(texts) if texts and r.random() < 0.3 else base)
        for at in r.sample(range(150), r.randrange(12)):
            words[at] = r.choice(WORDS)
        texts.append(words)
    sets = [{tuple(words[i:i + 3]) for i in range(148)} for words in texts]
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if root[i] != root[j] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            low, high = sorted((root[i], root[j]))
            root = [low if x == high else x for x in root]
    found = near_duplicates(docs(spark, [(i, " ".join(t), "a") for i, t in enumerate(texts)]), words=3, percent=85)
    assert [r.component_id for r in sorted(found.collect())] == root


def test_shared_lines(spark):
    line = "This line stands on many sites."
    rows = [(i, f"own text number {i} of this site\n{line}", f"s{i}") for i in range(6)] + [(9, None, "s1"), (10, "", None)]
    found = {r.doc_id: (r.text, r.n_removed) for r in remove_shared_lines(docs(spark, rows)).collect()}
    assert found[0] == ("own text number 0 of this site", 1) and found[9] == (None, 0) and found[10] == ("", 0)
    kept = remove_shared_lines(docs(spark, rows[:4])).collect()
    assert all(r.n_removed == 0 for r in kept)


def test_shared_lines_with_other_blanks_and_no_ids(spark):
    """Tabs and carriage returns at the ends of a line do not matter; rows without an id are cleaned too."""
    rows = [(None if i == 7 else i, f"own text {i}\nMore like this{chr(9) + chr(13) if i % 2 else ''}", f"s{i}") for i in range(8)]
    found = remove_shared_lines(docs(spark, rows).withColumn("n_removed", F.lit("x"))).collect()
    assert sorted(r.text for r in found) == [f"own text {i}" for i in range(8)] and {r.n_removed for r in found} == {1}


def test_training_texts_come_from_the_whole_table(spark):
    """Only the last ids hold the letter z, and the profile knows it."""
    rows = [(i, "abc" if i < 5_000 else "zzz", "a") for i in range(10_000)]
    learned = learn_profiles(docs(spark, rows).withColumn("lang", F.lit("xx")), per_language=50)
    assert {ord("a"), ord("z")} <= set(learned["xx"])


def test_short_shared_lines(spark):
    rows = [(i, f"Home\nown text {i}\n---\nMENÜ ", f"s{i}") for i in range(6)]
    found = remove_shared_lines(docs(spark, rows)).collect()
    assert {(r.text, r.n_removed) for r in found} == {(f"own text {i}\n---", 2) for i in range(6)}


def test_archives(spark):
    pages = spark.createDataFrame(
        [(1, "u", "<p>é</p>"), (2, "u", "<p>é</p>"), (3, None, None), (4, "bad\r\nurl", ""), (5, "u", "x" * 3_000_000)]
        + [(i, "u", f"<html>{prose(300, i)}</html>") for i in range(10, 200)], "page_id long, url string, html string")
    found = {r.page_id: r for r in read_archives(write_archives(pages)).collect()}
    assert len(found) == 195
    assert (found[1].record_type, found[1].refers_to, found[1].payload_bytes) == ("revisit", 2, 9)
    assert (found[2].record_type, found[2].payload.decode()) == ("response", "<p>é</p>")
    assert (found[3].refers_to, found[4].record_type) == (4, "response")
    assert found[150].payload.decode() == f"<html>{prose(300, 150)}</html>"
    with pytest.raises(WarcError):
        parse_record(b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: a\r\nWARC-Date: b\r\n"
                     b"Content-Length: 5\r\n\r\nabc\r\n\r\n")  # deliberately wrong length


def test_licenses_in_repeated_rows(spark):
    """Rows that repeat an id, or have none, find their phrases too."""
    text = "the mit license and the apache license"
    found = scan_licenses(docs(spark, [(1, text, "a"), (1, text, "a"), (None, "Apache License", "a")])).collect()
    assert sorted((r.n_base, r.labels) for r in found) == [(1, "apache"), (2, "apache,mit"), (2, "apache,mit")]


def test_licenses(spark):
    rows = [(1, "Under the MIT-License and the gnu GENERAL public license", "a"), (2, None, "a"), (3, "mit", "a"),
            (4, "Redistribution and use in source or binary forms with or without modification are permitted provided "
                "that the following conditions are met", "a")]
    found = {r.doc_id: r for r in scan_licenses(docs(spark, rows)).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 2, 7, "gpl,mit")
    assert (found[2].n_words, found[2].labels, found[2].score) == (0, "", 0.0) and found[3].n_base == 0
    assert (found[4].base_labels, found[4].labels) == ("", "bsd")


def test_token_files(spark):
    rows = [*sample(), (11, "W̊ it's\x01 Don'T <|endoftext|> 日本 ½", "a")]
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, files = 0, write_token_files(docs(spark, rows))
    found = {r.doc_id: r for r in read_token_files(files).collect()}
    for doc_id, text, _ in sorted(rows):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        row = found[doc_id]
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_top_k_of_repeated_queries(spark):
    rows = [(50, [1.0, 0.0]), (50, [0.0, 2.0]), (1, [1.0, 1.0]), (2, [0.0, 3.0]), (2, [0.0, 3.0])]
    found = exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0", k=2)
    assert sorted(map(tuple, found.collect())) == [(50, 1, 2, 512 * 768), (50, 2, 2, 512 * 768)]
    assert exact_top_k(spark.createDataFrame([], "vec_id long, embedding array<double>"), "vec_id % 50 = 0").count() == 0


def test_top_k(spark):
    numbers = np.random.default_rng(3).normal(size=(120, 8)).round(1)
    numbers[50:60] = numbers[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(numbers)] + [(200, None), (250, [float("nan")] * 8), (201, [None] * 8)]
    found = exact_top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id % 50 = 0", block=2)
    whole = np.floor(256 * numbers).astype(int)
    want = []
    for query in (0, 50, 100):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(120), -scores)) if i != query][:5]
        want += [(query, rank, i, scores[i]) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, found.collect())) == want


def test_weights_are_powers_of_shares(spark):
    """The exponent stops at the wanted entropy or where the smallest source is read often enough."""
    sizes = {"a": 400, "b": 100, "c": 50}
    rows = [(1000 * k + i, prose(100, i), name) for k, (name, n) in enumerate(sizes.items()) for i in range(n)]
    for limits in ({"min_entropy": 0.9, "max_passes": 50.0}, {"min_entropy": 1.0, "max_passes": 2.0}):
        weight = {r.source: r.mix_weight for r in mix_sources(docs(spark, rows), block_tokens=500, **limits).collect()}
        exponents = [np.log(weight["a"] / weight[s]) / np.log(sizes["a"] / sizes[s]) for s in ("b", "c")]
        assert sum(weight.values()) == pytest.approx(1) and exponents[0] == pytest.approx(exponents[1], abs=1e-6)
        entropy = -sum(w * np.log(w) for w in weight.values()) / np.log(3)
        passes = 8 ** (1 - exponents[0])
        reached = entropy if limits["min_entropy"] < 1 else passes / 2
        assert reached == pytest.approx(min(limits["min_entropy"], 1), abs=1e-4)


def test_mixing_replaces_columns_of_its_names(spark):
    rows = docs(spark, [(i, prose(20, i), "a") for i in range(5)]).withColumns(
        {name: F.lit(7) for name in ("blocks", "mix_pass", "mix_weight", "tokens", "passes")})
    mixed = mix_sources(rows)
    assert mixed.count() == 5 and mixed.columns.count("mix_pass") == 1 and {r.blocks for r in mixed.collect()} == {7}


def test_mixing(spark):
    rows = [(i, prose(100, i), "big" if i < 900 else f"small{i % 3}") for i in range(990)] + [(2000, None, None), (2001, "", "big")]
    mixed = mix_sources(docs(spark, rows), block_tokens=500).toPandas()
    assert set(mixed.doc_id) == {r[0] for r in rows}
    assert mixed[mixed.source == "big"].mix_pass.max() == 0
    small = mixed[mixed.source == "small0"]
    assert 2.5 <= len(small) / 30 <= 3 and mixed.mix_position.between(0, 1).all()


def test_benchmark_matches(spark):
    passage = prose(30, 77)
    reworded = passage.split()
    reworded[5:7] = ["other", "words", "here"]
    rows = [(i, prose(400, 100 + i), "a") for i in range(60)]
    rows += [(100, f"{prose(200, 5)} {passage.upper()}, {prose(50, 6)}", "a"), (101, " ".join(reworded), "a"), (102, None, "a")]
    rare = [(i, " ".join(w + str(i) if i < 60 else w for w in (t or "").split()) if t else t, s) for i, t, s in rows]
    benchmark = spark.createDataFrame([(1, passage), (2, None), (3, "")], "item_id long, text string")
    found = benchmark_matches(docs(spark, rare), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100, 1), (101, 1)}
    assert common_subsequence([b"a", b"b", b"c", b"a"], [b"b", b"a", b"a"]) == 2


def test_benchmark_passage_in_many_documents(spark):
    """However many documents hold a passage, each is found, also where its words are common anyway."""
    rare, common = prose(30, 78), " ".join(random.Random(79).choices(WORDS[:40], k=30))
    texts = [" ".join(f"{w}{i}" for w in prose(60, i).split()) + " " + " ".join(random.Random(i).choices(WORDS[:40], k=60))
             for i in range(200)]
    rows = [(i, f"{t} {rare if i < 100 else ''} {common if i % 2 else ''} end{i}", "a") for i, t in enumerate(texts)]
    benchmark = spark.createDataFrame([(1, rare), (2, common), (3, "words of no document")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_matches(docs(spark, rows), benchmark).collect()}
    assert {i for i, item in found if item == 1} == set(range(100))
    assert {i for i, item in found if item == 2} >= set(range(1, 200, 2))


def test_long_benchmark_passages(spark):
    """Whole copies are found at any length of the passage."""
    passages = {n: " ".join(f"{w}{n}x{i}" for i, w in enumerate(prose(n, n).split())) for n in (60, 400, 1000, 3000)}
    rows = [(n, f"{prose(300, n + 1)} {text} {prose(300, n + 2)}", "a") for n, text in passages.items()]
    benchmark = spark.createDataFrame(list(passages.items()), "item_id long, text string")
    found = benchmark_matches(docs(spark, [*rows, (1, prose(5000, 3), "a")]), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(n, n) for n in passages]


def test_backoff_scores(spark):
    found = {r.doc_id: r for r in backoff_scores(docs(spark, [(1, "a b a b", "x"), (2, "a c", "x"), (3, None, "x")])).collect()}
    # a 3, b 2, c 1 of 6 words; "a b" twice; every other pair once.
    first = np.log(0.4 * 3 / 6)
    assert found[1].log_score == pytest.approx(first + np.log(2 / 3) + first + np.log(2 / 3))
    assert found[2].log_score == pytest.approx(first + np.log(0.4 * 1 / 6))
    assert (found[3].n_words, found[3].mean_log_score) == (0, None)


def test_backoff_scores_of_many_blocks(spark):
    """Against counts of all texts at once, with repeated rows, in more than one block and part."""
    texts = {i: prose(rng.randrange(300), i % 150) for i in range(200)}
    words, pairs = Counter(), Counter()
    for text in texts.values():
        words.update(text.split())
        pairs.update(itertools.pairwise(text.split()))
    total = words.total()
    found = backoff_scores(docs(spark, [(i, t, "a") for i, t in texts.items()]), block_bytes=20_000).collect()
    assert len(found) == len(texts)
    for row in found:
        own = texts[row.doc_id].split()
        want = sum(np.log(pairs[b, w] / words[b]) if pairs[b, w] >= 2 else np.log(0.4 * words[w] / total)
                   for b, w in zip([None, *own], own))
        assert row.n_words == len(own) and row.log_score == pytest.approx(want)


def test_language(spark):
    texts = {"en": "the cat and the dog with the other", "de": "der hund und die katze mit der anderen"}
    rows = [(i, texts[lang], lang) for i, lang in enumerate(["en", "de"] * 5)]
    table = spark.createDataFrame([*rows, (50, None, "en"), (51, "123", None)], "doc_id long, text string, lang string")
    profiles = learn_profiles(table)
    asked = docs(spark, [(1, "the other dog", "a"), (2, "die andere katze und der hund", "a"), (3, None, "a"), (4, "42 !", "a")])
    found = {r.doc_id: r.lang_pred for r in identify_language(asked, profiles).collect()}
    assert found == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_empty_tables(spark):
    none = docs(spark, [])
    for result in (near_duplicates(none), remove_shared_lines(none), scan_licenses(none), mix_sources(none),
                   backoff_scores(none), identify_language(none, {}), read_token_files(write_token_files(none))):
        assert result.count() == 0
