"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every distinct shingle hash below a fixed share of the hash
range.  The sketch of a union is the union of the sketches, and containment
can be estimated between texts of very different lengths.  Everything here is
a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
SHINGLE = 5
#: One shingle hash in this many is kept.
SCALE = 4


def sketch(words: Column) -> Column:
    """Sorted kept hashes of a text's shingles.

    ``words`` is a column of ``text_words``, best named in a select of its own.  A text of fewer than five
    words is one shingle.  A text whose hashes all lie above the threshold
    keeps its smallest, so only a text without words has an empty sketch.
    """
    n = F.size(words)
    shingles = F.when(n >= SHINGLE, F.transform(
        F.sequence(F.lit(0), F.greatest(n - SHINGLE, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(SHINGLE))))).when(
        n > 0, F.array(F.xxhash64(words))).otherwise(F.array().cast("array<bigint>"))
    below = -(1 << 63) + (1 << 64) // SCALE
    pair = F.transform(F.array(shingles), lambda all_hashes: F.struct(
        F.filter(all_hashes, lambda h: h < below).alias("kept"), F.array_min(all_hashes).alias("least")))[0]
    return F.transform(F.array(pair), lambda p: F.when(
        (F.size(p["kept"]) == 0) & p["least"].isNotNull(), F.array(p["least"])).otherwise(F.sort_array(F.array_distinct(p["kept"]))))[0]


def text_words(text: Column) -> Column:
    """64-bit hashes of the lower-cased words in order; empty for null and blank texts."""
    inner = F.btrim(F.lower(text), F.lit(BLANKS))
    words = F.transform(F.split(inner, f"[{BLANKS}]+"), lambda w: F.xxhash64(w))
    return F.when(F.btrim(text, F.lit(BLANKS)) != "", words).otherwise(F.array().cast("array<bigint>"))


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two sketches' texts, 0 to 1; two empty sketches are alike."""
    shared = F.size(F.array_intersect(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second holds; 1 for an empty first."""
    return F.when(F.size(a) == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def written(a: Column) -> Column:
    """A sketch as text: its hashes in hexadecimal, 16 digits each."""
    return F.array_join(F.transform(a, lambda h: F.lower(F.hex(h))), "")
