"""Order MinHash fingerprints of texts: likeness that falls with edits and with reordering.

A text's k-mers are its windows of three words, each with the number of its earlier occurrences.
Every numbered k-mer has one hash value. The hash range is cut into bins; in each bin the two
smallest k-mers are selected and hashed together in the order in which they stand in the text. Two
texts agree in a bin when they share both k-mers and their order. Only built-in column functions
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.columns import positions, words

BIN_BITS = 6
_PLACE_BITS = 24  # a k-mer's place shares a long with 40 bits of its hash
_PLACES = (1 << _PLACE_BITS) - 1


def _hash_of(x: Column) -> Column:
    return F.shiftright(x, _PLACE_BITS)


def _bin_of(x: Column) -> Column:
    return F.shiftright(x, 64 - BIN_BITS)


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~_PLACES)).bitwiseOR(place.cast("long"))


def with_fingerprint(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``, an array with one signature (8 hex digits) per bin that has a k-mer.

    NULL and texts without words have an empty array; a text of one or two words has one k-mer per
    word. Places beyond 16,777,215 count as equal.
    """
    w, s, starts, f = f"_{out}_words", f"_{out}_kmers", f"_{out}_runs", f"_{out}_numbered"
    df = df.withColumn(w, words(F.col(text)))
    n = F.size(w)
    kmer = lambda i: F.xxhash64(F.get(F.col(w), i), F.get(F.col(w), i + 1), F.get(F.col(w), i + 2))
    df = df.withColumn(s, F.sort_array(F.transform(
        positions(0, n), lambda i: _packed(kmer(i), F.least(i, F.lit(_PLACES))))))
    # Equal k-mers are neighbours now: a run's members are numbered by their place in it.
    at = lambda c, i: F.get(F.col(c), i)
    df = df.withColumn(starts, F.filter(positions(0, F.size(s)), lambda i: (i == 0) | (
        _hash_of(at(s, i)) != _hash_of(at(s, i - 1)))))
    numbered = lambda a, r: F.transform(
        F.sequence(a, F.coalesce(at(starts, r + 1), F.size(s)) - 1),
        lambda i: _packed(F.xxhash64(_hash_of(at(s, i)), i - a), at(s, i).bitwiseAND(F.lit(_PLACES))))
    df = df.withColumn(f, F.sort_array(F.flatten(F.transform(F.col(starts), numbered))))

    def signature(i: Column) -> Column:
        a, b = at(f, i), at(f, i + 1)
        place = lambda x: x.bitwiseAND(F.lit(_PLACES))
        both = F.when(place(a) <= place(b), F.xxhash64(_hash_of(a), _hash_of(b))).otherwise(
            F.xxhash64(_hash_of(b), _hash_of(a)))
        alone = b.isNull() | (_bin_of(a) != _bin_of(b))
        return F.substring(F.lpad(F.hex(F.when(alone, F.xxhash64(_hash_of(a))).otherwise(both)), 16, "0"), 1, 8)

    firsts = F.filter(positions(0, F.size(f)), lambda i: (i == 0) | (_bin_of(at(f, i)) != _bin_of(at(f, i - 1))))
    return df.withColumn(out, F.transform(firsts, signature)).drop(w, s, starts, f)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of either text that stands in the other in the same order, 0 to 1.

    A bin agrees when both of its k-mers are shared, so the root of the agreeing share estimates the
    texts' Jaccard similarity J, and 2J / (1 + J) is the shared part of a text. Two empty
    fingerprints are alike; an empty and a filled one are not.
    """
    most = F.greatest(F.size(a), F.size(b))
    j = F.sqrt(F.size(F.array_intersect(a, b)) / most)
    return F.when(most == 0, F.lit(1.0)).otherwise(2 * j / (1 + j))


def with_next(rows: DataFrame, columns: list[str], ranges: int | None = None) -> DataFrame:
    """Add ``_next_<column>``: the column's value in the row with the next higher ``doc_id``, and in the
    first row after the last. Rows with equal ids follow one another in the order of ``columns``; a NULL
    id stands first.

    Rows are dealt into ranges of ids. Each range also gets the first row of the following range, so
    no window is larger than a range and no task sees all documents.
    """
    ranges = ranges or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = rows.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 100 * ranges),
                     F.min("doc_id"), F.count(F.when(F.col("doc_id").isNull(), 1))).first()
    cuts = sorted(set(found[0] or []) - {found[1]})
    first_id = None if found[2] else found[1]
    bounds = F.array(*[F.lit(c).cast("long") for c in cuts]) if cuts else F.array().cast("array<long>")
    own = F.when(F.col("doc_id").isNull(), 0).otherwise(F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))))
    follows = (F.when(F.col("doc_id").eqNullSafe(F.lit(first_id).cast("long")), F.array(own, F.lit(len(cuts))))
                .when(F.array_contains(bounds, F.col("doc_id")), F.array(own, own - 1)).otherwise(F.array(own)))
    order = Window.partitionBy("_range").orderBy("_guest", "doc_id", *columns)
    return (rows.select("*", F.posexplode(follows).alias("_guest", "_range"))
                .withColumns({f"_next_{c}": F.lead(c).over(order) for c in columns})
                .where(F.col("_guest") == 0).drop("_guest", "_range"))


def fingerprint_edits(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint every text and a copy whose last quarter comes from the next document.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``. Texts are taken whole and a NULL text is empty; an empty table gives an empty result.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    df = with_next(with_fingerprint(rows, "text", "print"), ["text", "print"], ranges)
    n = F.length("text")
    cut = F.floor(n / 4).cast("int")
    df = df.select("doc_id", n.cast("long").alias("n_chars"), "print", "_next_print", F.concat(
        F.substring(F.col("text"), F.lit(1), n - cut), F.substring(F.col("_next_text"), F.lit(1), cut)).alias("edited"))
    df = with_fingerprint(df, "edited", "edited_print")
    return df.select("doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
                     F.array_join("print", "").alias("fingerprint"),
                     F.array_join("edited_print", "").alias("edited_fingerprint"),
                     likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                     likeness(F.col("print"), F.col("_next_print")).alias("near_next"))
