"""Language identification: multinomial naive Bayes over hashed character n-grams.

Learning counts n-grams per language in Spark and turns the counts into one
matrix of log-probabilities, ``CELLS`` rows by one column per language.  Its
size does not depend on the corpus, so it is broadcast.  Scoring hashes whole
texts in numpy, a bounded number of characters at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pista.llm.text import fold

#: N-grams of these lengths are hashed into this many cells.
LENGTHS = (1, 2, 3)
CELLS = 1 << 16
#: About this many labelled texts are learned from; fewer when there are fewer.
LEARNED_TEXTS = 40_000
#: Characters hashed at a time.
SLAB = 1 << 19
UNKNOWN = "und"


def _pieces(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Texts in slabs: owners and pieces.  Pieces overlap so that each n-gram of a text lies in exactly one."""
    most, owners, pieces, held = max(LENGTHS), [], [], 0
    for i, text in enumerate(texts):
        padded = " " + (text or "").lower() + " " * most
        for a in range(0, len(padded) - most + 1, SLAB):
            owners.append(i)
            pieces.append(padded[a:a + SLAB + most - 1])
            held += len(pieces[-1])
            if held >= SLAB:
                yield owners, pieces
                owners, pieces, held = [], [], 0
    if owners:
        yield owners, pieces


def _cells(pieces: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """Per n-gram length the cell of the n-gram that starts at each character, and the pieces' bounds.

    Starts at odd positions of the bounds belong to the overlap and count for no piece.
    """
    most = max(LENGTHS)
    chars = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([len(p) for p in pieces])
    bounds = np.stack([ends - [len(p) for p in pieces], ends - most + 1], 1).ravel()
    mixed = (chars + np.uint32(1)) * np.uint32(2654435761)
    mixed ^= mixed >> np.uint32(15)
    gram, cells = np.zeros(len(chars) - most + 1, np.uint32), []
    for n in range(1, most + 1):
        gram = gram * np.uint32(2246822519) + mixed[n - 1:n - 1 + len(gram)]
        if n in LENGTHS:
            hashed = (gram ^ np.uint32(n)) * np.uint32(3266489917)
            cells.append((hashed >> np.uint32(32 - CELLS.bit_length() + 1)).astype(np.int32))
    return cells, bounds


def _count_cells(batches):
    """Count rows ``lang, cell, n`` of the texts of a partition."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs, texts = (c.to_pylist() for c in batch.columns)
        for owners, pieces in _pieces(texts):
            cells, bounds = _cells(pieces)
            for k, i in enumerate(owners):
                total = counts.setdefault(langs[i], np.zeros(CELLS, np.int64))
                for c in cells:
                    total += np.bincount(c[bounds[2 * k]:bounds[2 * k + 1]], minlength=CELLS)
    for lang, total in counts.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at.astype(np.int32)), pa.array(total[at])],
                                         ["lang", "cell", "n"])


def learn_languages(docs: DataFrame, most_texts: int = LEARNED_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probabilities (cells by languages) from labelled documents.

    Learns from documents outside the held-out fold that have a text and a
    language; when there are more than ``most_texts``, from about that many,
    chosen by a hash of the id.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold(F.col("doc_id")) != 0))
    share = most_texts / max(1, known.count())
    if share < 1:
        known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    counts = (known.select("lang", "text").mapInArrow(_count_cells, "lang string, cell int, n bigint")
              .groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.full((CELLS, len(langs)), 0.5)
    table[counts["cell"], counts["lang"].map({x: i for i, x in enumerate(langs)})] += counts["n"]
    return langs, np.log(table / table.sum(0)).astype(np.float32)


def predict_languages(docs: DataFrame, langs: list[str], table: np.ndarray) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for every document.

    A null text, one without a letter, or any text when nothing was learned is
    ``und`` with score 0.  The score is the language's posterior probability
    under equal priors, each text counting as at most 100 n-grams' evidence.
    Ties go to the language that sorts first.
    """
    model = docs.sparkSession.sparkContext.broadcast(table)

    def predict(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            total, grams = np.zeros((len(texts), len(langs))), np.zeros(len(texts))
            for owners, pieces in _pieces(texts) if langs else ():
                cells, bounds = _cells(pieces)
                for k in range(len(langs)):
                    column = np.ascontiguousarray(model.value[:, k])
                    run = np.concatenate([[0.0], np.cumsum(sum(column[c] for c in cells), dtype=np.float64)])
                    np.add.at(total[:, k], owners, run[bounds[1::2]] - run[bounds[0::2]])
                np.add.at(grams, owners, (bounds[1::2] - bounds[0::2]) * len(cells))
            best = total.argmax(1) if langs else np.zeros(len(texts), int)
            known = [bool(langs and t and any(map(str.isalpha, t))) for t in texts]
            gap = np.exp((total - total.max(1, keepdims=True, initial=-np.inf)) * (np.minimum(grams, 100) / np.maximum(grams, 1))[:, None])
            score = 1 / np.maximum(gap.sum(1), 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"),
                 pa.array([langs[b] if k else UNKNOWN for b, k in zip(best, known)]), pa.array(np.where(known, score, 0.0))],
                ["doc_id", "held_out", "lang_pred", "score"])

    return (docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "text")
            .mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, "
                                 "lang_pred string, score double"))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled part of ``docs`` and predict the language of all of it."""
    return predict_languages(docs, *learn_languages(docs))
