"""Benchmark passages in documents: latent semantic retrieval, then word-by-word checks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.llm.common import stored

#: ASCII characters that end a word.
_SPACE = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "replace").translate(_SPACE).split()


def common_subsequence(a: list[bytes], b: list[bytes]) -> int:
    """Length of the longest common subsequence, one bit per word of ``a``."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | (1 << i)
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        match = row & places.get(word, 0)
        row = ((row + match) | (row - match)) & full
    return len(a) - row.bit_count()


def _document_frequencies(texts: DataFrame, terms: dict[bytes, int]) -> np.ndarray:
    """In how many texts each term occurs; the last entry is the number of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found[[i for i in set(map(terms.get, words_of(text.as_py()))) if i is not None]] += 1
            found[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found))), pa.array(found)], names=["term", "n"])

    rows = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    result = np.zeros(len(terms) + 1, np.int64)
    for row in rows:
        result[row.term] = row.n
    return result


def _gram_product(passages: DataFrame, terms: dict[bytes, int], idf: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """A'A times ``basis``, where A holds the passages' TF-IDF rows; each task sums its own share."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(basis)
        for batch in batches:
            for text in batch.column(0):
                at, weights = _weights(words_of(text.as_py()), terms, idf)
                total[at] += weights[:, None] * (weights @ basis[at])
        rows = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(rows), pa.array(list(total[rows]), pa.list_(pa.float64()))], names=["term", "row"])

    sums = F.array(*(F.sum(F.col("row")[i]) for i in range(basis.shape[1])))
    rows = passages.mapInArrow(multiply, "term long, row array<double>").groupBy("term").agg(sums.alias("row")).collect()
    result = np.zeros_like(basis)
    for row in rows:
        result[row.term] = row.row
    return result


def _weights(words: list[bytes], terms: dict[bytes, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms of a passage and their TF-IDF weights at unit length."""
    at, counts = np.unique([terms[w] for w in words if w in terms], return_counts=True)
    weights = (1 + np.log(counts)) * idf[at.astype(np.int64)]
    return at.astype(np.int64), weights / (np.linalg.norm(weights) or 1.0)


def latent_basis(passages: DataFrame, terms: dict[bytes, int], idf: np.ndarray, rank: int, rounds: int = 2) -> np.ndarray:
    """Leading right singular vectors (term x rank) by randomised subspace iteration."""
    rank = min(rank, len(terms))
    basis = np.linalg.qr(np.random.default_rng(7).standard_normal((len(terms), rank)))[0]
    for _ in range(rounds):
        basis = np.linalg.qr(_gram_product(passages, terms, idf, basis))[0]
    values, turn = np.linalg.eigh(basis.T @ _gram_product(passages, terms, idf, basis))
    return basis @ turn[:, np.argsort(-values)]


def _windows(scores: np.ndarray, squares: np.ndarray, size: int, min_cosine: float) -> Iterator[tuple[int, float]]:
    """Begin and cosine of the windows of ``size`` words that resemble a passage, best first.

    ``scores`` and ``squares`` are running sums over the text. Windows within
    ``size`` words of an earlier one are left out, as its surroundings hold them.
    """
    begins = np.arange(max(1, len(scores) - size))
    ends = np.minimum(begins + size, len(scores) - 1)
    cosines = (scores[ends] - scores[begins]) / np.sqrt(np.maximum(squares[ends] - squares[begins], 1.0))
    while cosines[begin := int(cosines.argmax())] >= min_cosine:
        yield begin, min(1.0, float(cosines[begin]))
        cosines[max(0, begin - size):begin + size + 1] = -np.inf


def _matches(docs: DataFrame, terms: dict[bytes, int], idf: np.ndarray, basis: np.ndarray, items: list[tuple[int, list[bytes]]],
             min_cosine: float, min_overlap: float, min_answer: float) -> DataFrame:
    """Texts with a window that resembles a passage, follows its order and holds its telling words.

    Only passages with enough telling words in the text are looked for; no other could match.
    """
    # Words outside all passages have index -1, the row of zeros at the end.
    latent = np.vstack([basis * idf[:, None], np.zeros(basis.shape[1])]).astype(np.float32)
    square = np.append(idf**2, 0)
    targets = np.zeros((len(items), basis.shape[1]), np.float32)
    telling = [set(sorted(set(words), key=lambda w: (-idf[terms[w]], w))[:5]) for _, words in items]
    asked: dict[bytes, list[int]] = {}
    for i, (_, words) in enumerate(items):
        at, weights = _weights(words, terms, idf)
        targets[i] = weights @ basis[at]
        for word in telling[i]:
            asked.setdefault(word, []).append(i)
    asked_words, n_telling = frozenset(asked), np.array([len(t) for t in telling])

    def matches_of(words: list[bytes]) -> Iterator[tuple[int, float, float, float]]:
        present = np.zeros(len(items), np.int64)
        for word in asked_words.intersection(words):
            present[asked[word]] += 1
        wanted = np.flatnonzero(present / n_telling >= min_answer)
        if not words or not len(wanted):
            return
        at = np.fromiter((terms.get(w, -1) for w in words), np.int64, len(words))
        own, squares = latent[at], np.append(0, np.cumsum(square[at]))
        for i in wanted.tolist():
            item_id, passage = items[i]
            scores = np.append(0, np.cumsum(own @ targets[i], dtype=np.float64))
            size = len(passage)
            for begin, cosine in _windows(scores, squares, size, min_cosine):
                near = words[max(0, begin - size):begin + 2 * size]
                overlap = common_subsequence(passage, near) / len(passage)
                answer = len(telling[i].intersection(near)) / len(telling[i])
                if overlap >= min_overlap and answer >= min_answer:
                    yield item_id, cosine, overlap, answer
                    break

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc_id, *match) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                    for match in matches_of(words_of(text.as_py()))]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             names=["id", "item_id", "cosine", "overlap", "answer"])

    return docs.mapInArrow(search, "id long, item_id long, cosine double, overlap double, answer double")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text", rank: int = 256, min_cosine: float = 0.4,
                      min_overlap: float = 0.6, min_answer: float = 0.5, block: int = 256) -> DataFrame:
    """Documents that hold a benchmark passage, copied or reworded.

    Returns one row per document and passage: the id, ``item_id``, ``cosine``
    (TF-IDF, in the latent space), ``overlap`` (share of the passage's words in
    the longest common subsequence) and ``answer`` (share of its five rarest
    words found nearby).

    Passages are taken in blocks of ``block`` rows, which bounds what tasks
    receive. Inverse document frequencies come from all documents. They weight
    common words down but leave none out, so passages that very many documents
    hold are found too. Texts are searched in windows as long as the passage.
    Null, empty and word-less texts match nothing, nor do rows without an id.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where(
        "id is not null and text is not null")
    passages = stored(benchmark.select(F.col(item_col).cast("long").alias("item_id"), F.col(item_text_col).alias("passage"))
                      .where("item_id is not null and passage is not null"), "passages")
    blocks = -(-passages.count() // block)
    found = spark.createDataFrame([], "id long, item_id long, cosine double, overlap double, answer double")
    for number in range(blocks):
        own = passages.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number)
        items = [(row.item_id, words) for row in own.orderBy("item_id").collect() if (words := words_of(row.passage))]
        terms = {word: i for i, word in enumerate(sorted({w for _, words in items for w in words}))}
        if not terms:
            continue
        counts = _document_frequencies(texts.select("text"), terms)
        idf = np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1
        basis = latent_basis(own.select("passage"), terms, idf, rank)
        found = found.union(_matches(texts, terms, idf, basis, items, min_cosine, min_overlap, min_answer))
    return found.withColumnRenamed("id", id_col).distinct()
