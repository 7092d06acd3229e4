"""Document fingerprints from the terms of medium rarity (I-Match).

Very common terms say little about a document and very rare ones are often typing errors, so
a lexicon keeps the terms within a band of inverse document frequency. One hash of all terms
that a document has in the lexicon would change with any one of them. Instead, many random
subsets of the lexicon, from a quarter of it down to a 512th, each give one hash of the
document's terms in that subset; an edit leaves the hashes of the subsets it does not touch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.common import SavedTable

# Inverse document frequencies, ln(documents / documents with the term), that the lexicon keeps.
BAND = (3.0, 7.0)
SUBSETS = 64
# One subset in eight keeps a quarter of the lexicon, one an eighth of it, and so on.
SHARES = [2.0 ** -(2 + k % 8) for k in range(SUBSETS)]
LOW_BITS = (1 << 32) - 1
# Terms of a lexicon that are sent to every task; a larger one is joined by term.
MOST_SENT = 2_000_000
# Everything in ASCII that separates terms, once they are lower-cased.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def terms(text: Column) -> Column:
    """The distinct terms of a text: lower-cased runs of letters and digits; all but ASCII counts as letters."""
    return F.array_remove(F.array_distinct(F.split(F.lower(text), SEPARATORS)), "")


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """(term, code, subsets): the terms of ``docs.text`` in the band, and the subsets that each belongs to.

    A term in the band is in at least one of e^7 documents, so the lexicon holds at most
    e^7 times the mean number of terms in a document, however many documents there are.
    """
    total = docs.count()
    counts = docs.select(F.explode(terms(F.col("text"))).alias("term")).groupBy("term").count()
    kept = counts.filter(F.col("count").between(total * math.exp(-band[1]), total * math.exp(-band[0])))
    draw = lambda k: F.shiftrightunsigned(F.xxhash64(F.lit(k), "term"), 32)
    subsets = F.array_compact(F.array(*[F.when(draw(k) < int(share * 2**32), k) for k, share in enumerate(SHARES)]))
    return SavedTable(kept.select("term", F.xxhash64("term").alias("code"), subsets.alias("subsets"))).df


def fingerprints(docs: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``fingerprint``, the hashes of a document's terms in each subset of the lexicon.

    ``keys`` are the columns that tell the rows of ``docs`` apart; its text column is ``text``
    and null counts as empty. A hash has 32 bits and the number of its subset above them;
    subsets without a term of the document are left out, so a document without any term in
    the lexicon has an empty fingerprint.
    """
    # The empty term is in every document and in a subset of its own, which keeps a row for each.
    known = lexicon.unionByName(lexicon.sparkSession.createDataFrame([("", 0, [-1])], lexicon.schema))
    sent = F.broadcast(known) if lexicon.count() <= MOST_SENT else known
    found = (docs.select(*keys, F.explode(F.array_append(terms(F.coalesce("text", F.lit(""))), F.lit(""))).alias("term"))
             .join(sent, "term").select(*keys, "code", F.explode("subsets").alias("subset")))
    # Distinct terms combined without regard to order stand for the sorted list, and need no list for each subset.
    hashed = found.groupBy(*keys, "subset").agg(F.xxhash64(F.bit_xor("code"), F.count("*")).alias("hash"))
    numbered = F.when(F.col("subset") >= 0, F.shiftleft(F.col("subset").cast("long"), 32).bitwiseOR(F.col("hash").bitwiseAND(LOW_BITS)))
    return hashed.groupBy(*keys).agg(F.sort_array(F.collect_list(numbered)).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal hashes among the subsets in which either of two fingerprints has terms, from 0 to 1."""
    subsets = lambda hashes: F.transform(hashes, lambda h: F.shiftright(h, 32))
    either = F.size(F.array_union(subsets(a), subsets(b)))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as ten hexadecimal digits for each hash."""
    return F.array_join(F.transform(fingerprint, lambda h: F.lower(F.lpad(F.hex(h), 10, "0"))), "")
