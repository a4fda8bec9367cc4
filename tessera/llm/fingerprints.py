"""Document fingerprints by one-permutation MinHash, made and compared with column functions alone.

Each word shingle is hashed once.  The top bits of the hash choose a bin, and a bin keeps
its smallest hash.  Empty bins borrow from bins that a fixed random order names, which is
the same for all documents, and only the low bits of each bin are stored.
"""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS = 256
#: Stored per bin: one hexadecimal digit.
BITS = 4
#: Bins that an empty one asks in turn, before it draws lots among those that are not empty.
ASKED = 12


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once a row, however often the expression names it."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column, size: int = 5) -> Column:
    """Hashes of all runs of ``size`` words; of the whole text if it has fewer words."""
    words = F.transform(F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " ")), " "), lambda w: F.xxhash64(w))
    runs = lambda h: F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - size, F.lit(0))), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(size))))
    return _let(words, runs)


def fingerprint(text: Column, size: int = 5) -> Column:
    """The fingerprint of a text as BINS hexadecimal digits.

    Texts with the same words in the same order have equal fingerprints, and so do all texts without words,
    null among them.
    """
    number = lambda h: F.shiftrightunsigned(h, 64 - BINS.bit_length() + 1).cast("int")
    rng = random.Random(1)
    orders = [F.array(*(F.lit(rng.randrange(BINS)) for _ in range(BINS))) for _ in range(ASKED)]

    # signed order keeps equal top bits together, so the first hash of each run is its bin's smallest
    def smallest(hashes: Column) -> Column:
        return F.filter(hashes, lambda h, i: (i == 0) | (number(h) != number(F.get(hashes, i - 1))))

    # hashed with its number, a bin that borrows agrees by chance no more often than others do
    def digits(filled: Column) -> Column:
        by_bin = F.map_from_arrays(F.transform(filled, number), filled)
        return _let(_let(by_bin, lambda m: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda i: m[i])), lambda bins: F.array_join(
            F.transform(bins, lambda h, i: F.substring(F.hex(F.xxhash64(F.coalesce(h, *(F.get(bins, F.get(o, i)) for o in orders), borrowed(filled, i)), i)), -1, 1)), ""))

    def borrowed(filled: Column, i: Column) -> Column:
        return F.array_min(F.transform(filled, lambda h: F.struct(F.xxhash64(i, number(h)).alias("order"), h.alias("hash"))))["hash"]

    return _let(_let(F.sort_array(shingle_hashes(text, size)), smallest), digits)


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of shingles that two texts have in common, from their fingerprints.

    Digits of different hashes agree by chance once in 16, which is taken off again.
    """
    part = lambda f, k: F.conv(F.substring(f, 16 * k + 1, 16), 16, -10).cast("long")
    same = F.lit(0)
    for k in range(BINS // 16):
        x = part(a, k).bitwiseXOR(part(b, k))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x1111111111111111))
        same = same + 16 - F.bit_count(x)
    chance = 2.0 ** -BITS
    return F.greatest(F.lit(0.0), (same / BINS - chance) / (1 - chance))
