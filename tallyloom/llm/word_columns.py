"""Words and runs of words as column expressions, for plans made of built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than the space and U+0009 to U+000D.
GAP = r"[\x20\x09-\x0D]+"
# A plain word is a run of letters and digits.
NOT_PLAIN = r"[^\p{L}\p{N}]+"


def split_words(text: Column, gap: str = GAP) -> Column:
    """The words of ``text`` between gaps; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), gap), lambda w: w != "")


def runs(words: Column, size: int, join) -> Column:
    """``join(words of the run)`` for every run of ``size`` words, in order. Fewer words give one
    run of them all, and no words give none. ``words`` should be a plain column reference."""
    n = F.size(words)
    starts = F.when(n > size, F.sequence(F.lit(0), n - size)).when(n > 0, F.array(F.lit(0)))
    return F.coalesce(F.transform(starts, lambda i: join(*[F.get(words, i + k)
                                                          for k in range(size)])),
                      F.array())
