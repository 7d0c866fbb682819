"""Byte-pair ids, self-repeating stretches and rearranged texts, against plain versions of each."""

import base64
import hashlib
import os
import random
import re

import tiktoken
from pyspark.sql import functions as F

from cardsentry.llm.byte_pairs import SPLIT_PATTERN, decode_byte_pairs, encode_byte_pairs
from cardsentry.llm.fill_in_middle import fill_in_middle, original_text
from cardsentry.llm.periodic_runs import find_runs, periodic_runs
from cardsentry.llm.queries import run_summaries

ROWS = "doc_id long, text string, id string, n long, ids string, form string, runs int"
TEXTS = [None, "", " ", "\n\t ", "one", " It's  DON'T we'll\r\n\r\n x y ", "日本語 और हिन्दी ½ Ⅷ 🙂🙂🙂",
         "՘ ࢏࢏ a౜ \U000323b0\U000323b1", "�\x00\x1c\x85 ", "a" * 30_000, "ab " * 5_000,
         "zqxj" * 999 + "!?" * 500, "<P>x<M>", "a < <S b <S <P b", "<|endoftext|> 12345678", "x" * 3 + " " * 2_000 + "y"]


def rows(spark, texts):
    """Texts under ids from 0 on, one id repeated and one null, with columns named as the operators' own."""
    numbered = [*enumerate(texts), (4, texts[4]), (None, "a row without an id, and without an id again")]
    return spark.createDataFrame([(i, t, "x", 1, "y", "z", 2) for i, t in numbered], ROWS)


def made_up(count, seed):
    r = random.Random(seed)
    return ["".join(r.choices("aabcdeé \n'sté1?.", k=r.randrange(60))) for _ in range(count)]


def test_byte_pairs_equal_tiktoken(spark):
    texts = TEXTS + made_up(300, 1)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as source:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, source)}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = decode_byte_pairs(encode_byte_pairs(rows(spark, texts))).collect()
    assert len(found) == len(texts) + 2
    for row in found:
        text = (texts[row.doc_id] or "") if row.doc_id is not None else "a row without an id, and without an id again"
        ids = [int.from_bytes(row.ids[i:i + 4], "little") for i in range(0, len(row.ids), 4)]
        assert ids == plain.encode_ordinary(text)
        assert row.decoded.decode() == text


def runs_by_definition(words, least):
    periods = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - start + q >= max(least, 2 * q):
                periods.setdefault((start, i - start + q), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in periods.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_their_definition():
    r = random.Random(7)
    for _ in range(3_000):
        words = [b"%d" % r.randrange(r.choice([1, 2, 3, 5])) for _ in range(r.randrange(80))]
        for _ in range(r.randrange(3)):
            start, period = r.randrange(80), r.randrange(1, 20)
            for i in range(start + period, min(len(words), start + r.randrange(60))):
                words[i] = words[i - period]
        least = r.choice([2, 5, 12, 17])
        assert find_runs(words, least) == runs_by_definition(words, least)


def test_long_runs_take_little_work():
    two_periods = ([b"a", b"b"] * 5_000 + [b"c"]) * 5
    assert find_runs([b"a"] * 200_000, 12) == [(0, 200_000, 1)]
    assert find_runs(two_periods, 12) == [(0, 10_000, 2), (0, 50_005, 10_001), *((10_001 * i, 10_000, 2) for i in range(1, 5))]


def test_texts_without_their_repeats(spark):
    stuck = "start " + "so it goes on " * 5 + "end"
    texts = [None, "", " \n", stuck, "no repeats here", "word " * 11, "word " * 12, *TEXTS]
    found = {r.doc_id: r for r in periodic_runs(rows(spark, texts)).collect() if r.doc_id is not None}
    assert [(r.start, r.length, r.period) for r in found[3].runs] == [(1, 20, 4)]
    assert found[3].collapsed == "start so it goes on end"
    assert [(found[i].n_words, found[i].runs, found[i].collapsed) for i in (0, 1, 2)] == [(0, [], "")] * 3
    assert found[5].runs == [] and found[6].collapsed == "word" and found[4].collapsed == texts[4]
    summary = {r.doc_id: r for r in run_summaries(rows(spark, texts)).collect()}
    assert tuple(summary[3])[1:6] == (1, 1, 20, 4, 5_000) and tuple(summary[0])[1:6] == (0, None, None, None, None)
    assert summary[3].runs_sha256 == hashlib.sha256(b"1,20,4\n").hexdigest()
    assert summary[0].runs_sha256 == summary[0].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def test_fill_in_middle(spark):
    texts = TEXTS + made_up(400, 2)
    moved = fill_in_middle(rows(spark, texts)).withColumn("restored", original_text(F.col("output"), F.col("form")))
    forms = set()
    for row in moved.collect():
        if row.doc_id is None:
            assert row.form == "plain"
            continue
        text = texts[row.doc_id] or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = hashlib.sha256(f"42:{row.doc_id}".encode()).hexdigest()
        h1, h2, h3, h4 = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
        a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        if not text or re.search("<[PSM]>", text) or h3 % 100 >= 50:
            want = ("plain", None, None, text)
        elif h4 % 100 < 80:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row.n, row.restored) == (len(units), text)
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == want
        forms.add(row.form)
    assert forms == {"plain", "spm", "psm"}


def test_empty_tables(spark):
    none = rows(spark, TEXTS).where("false")
    for made in (decode_byte_pairs(encode_byte_pairs(none)), run_summaries(none), fill_in_middle(none)):
        assert made.count() == 0
