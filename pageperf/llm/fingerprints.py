"""I-Match fingerprints of texts, built from DataFrame functions alone.

Only terms within a band of inverse document frequency count: neither those
that stand everywhere nor those so rare that a typing error makes one.  The
distinct terms of a text are sorted, and several random subsets of the lexicon
each give a hash of the terms that fall in them.  Subsets are so small that a
text has one or two terms in each; an edit then changes some of the hashes and
leaves the others, and their overlap tells how alike two texts are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEPARATORS = r"[\s\p{Punct}]+"
SUBSETS = 16


def terms(text: Column) -> Column:
    """Distinct lower-case terms; the empty term is always one."""
    return F.array_union(F.array(F.lit("")), F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS)))


def lexicon(documents: DataFrame, min_idf: float = 3.0, max_idf: float = 7.0) -> DataFrame:
    """Hashes (``term``) of the terms with ``min_idf <= ln(texts / texts with the term) <= max_idf``.

    All texts count.  There are at most ``exp(max_idf)`` times as many terms as
    a text has on average, however many texts there are.
    """
    n = documents.count()
    found = documents.select(F.explode(terms(F.col("text"))).alias("term")).select(F.xxhash64("term").alias("term"))
    idf = F.log(F.lit(float(max(n, 1))) / F.count("*"))
    return found.groupBy("term").agg(idf.alias("idf")).where(F.col("idf").between(min_idf, max_idf)).select("term")


def fingerprints(texts: DataFrame, keys: list[str], known: DataFrame) -> DataFrame:
    """``keys`` and ``fingerprint`` of every text: short hashes with spaces between.

    ``known`` is a ``lexicon``; its size is bounded, so every task gets all of
    it.  Equal texts have equal fingerprints.  A text without terms of the
    lexicon is hashed by all its terms; NULL counts as empty.  Rows that agree
    in ``keys`` and text give one row.
    """
    # There is always a term; the outer explode saves a filter that would split the text once more.
    listed = texts.select(*keys, terms(F.col("text")).alias("terms"))
    listed = listed.withColumn("all", F.xxhash64(F.sort_array("terms"))).select(*keys, "all", F.explode_outer("terms").alias("term"))
    empty = texts.sparkSession.range(1).select(F.xxhash64(F.lit("")).alias("term"))
    hashed = listed.withColumn("term", F.xxhash64("term")).join(F.broadcast(known.union(empty).distinct()), "term")
    member = F.when(F.col("term") != F.xxhash64(F.lit("")), F.col("term"))
    rows = hashed.groupBy(*keys, "all").agg(F.sort_array(F.collect_set(member)).alias("found"))
    # Each step is a column of its own, so that none is computed again for every term.
    rows = rows.select(*keys, "all", "found", F.pow(F.lit(2.0), F.floor(F.log2(F.size("found").cast("double")))).cast("long").alias("some"))
    rows = rows.select(*keys, "all", F.col("some"), (F.col("some") * 2).alias("few"), "found")
    for share in ("some", "few"):
        rows = rows.withColumn(f"in_{share}", F.filter("found", lambda term: F.pmod(term, F.col(share)) < SUBSETS))
    for share in ("some", "few"):
        near = F.col(f"in_{share}")
        rows = rows.withColumn(f"of_{share}", F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda subset: F.filter(near, lambda term: F.pmod(term, F.col(share)) == subset)))
    for share in ("some", "few"):
        held = F.filter(f"of_{share}", lambda found: F.size(found) > 0)
        rows = rows.withColumn(f"of_{share}", F.transform(held, lambda found: F.substring(F.lower(F.lpad(F.hex(F.xxhash64(F.col(share), found)), 16, "0")), 1, 8)))
    listed = F.array_join(F.array_union("of_some", "of_few"), " ")
    return rows.select(*keys, F.when(F.size("found") > 0, listed).otherwise(F.lower(F.hex("all"))).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of the hashes in either fingerprint that stand in both: 1 for equal ones, 0 if none does."""
    a, b = F.split(a, " "), F.split(b, " ")
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))
