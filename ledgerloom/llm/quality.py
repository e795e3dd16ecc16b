"""Quality rules for documents: fixed limits on repetition and length, then robust outlier rejection.

The second part estimates, for each language and source, the centre and covariance of a vector of
text statistics by minimum covariance determinant: starting from medians, it repeatedly keeps the
most central part of the documents and re-estimates from them. Documents far from the centre in
Mahalanobis distance are rejected. Only built-in column functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.columns import SPACES, positions, words
from ledgerloom.llm.stored import stored, stored_ids
from ledgerloom.session import broadcast_if_small

WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PCT = 20

#: Counts that are compared, as rates per word.
RATES = ["word_chars", "n_symbols", "n_upper", "n_stops", "n_stutters"]
#: A text's rates are blended with the group's median as if it had so many more words of that kind.
PRIOR_WORDS = 50
#: Documents that agree in all of these count once when a group is estimated, so copies don't narrow it.
COUNTS = ["n_words", "n_symbols", "n_dup_lines", "n_repeat_words", "word_chars", "n_upper", "n_stops", "n_stutters"]
#: Sources with fewer different documents of a language are estimated together, and so are languages with fewer in such sources.
MIN_GROUP = 200
CORE = 0.75
STEPS = 3
#: Added to each variance: a statistic that is constant among central documents stays comparable.
FLOOR = 0.03 ** 2
#: The median of a chi-squared variable with five degrees of freedom.
CHI2_MEDIAN = 4.351
MAX_DISTANCE2 = 100.0


def _repeat_words(w: Column, hashes: Column) -> Column:
    """Words inside windows whose hash occurs at least twice, each word counted once."""
    pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(p: Column) -> Column:
        same = lambda x, j: F.get(p, j)["h"] == x["h"]
        again = F.filter(p, lambda x, i: F.coalesce(same(x, i - 1), F.lit(False)) | F.coalesce(same(x, i + 1), F.lit(False)))
        places = F.sort_array(F.transform(again, lambda x: x["i"]))
        gaps = lambda q: F.aggregate(
            F.transform(q, lambda x, i: F.when(i == 0, F.lit(WINDOW)).otherwise(F.least(F.lit(WINDOW), x - F.get(q, i - 1)))),
            F.lit(0), lambda total, x: total + x)
        return _with(places, gaps)

    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_with(pairs, covered))


def _with(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add ``base_failed`` and the counts ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_upper`` (capitals), ``n_stops`` (punctuation) and ``n_stutters`` (words equal to the one before).

    A NULL text has no words. Existing columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    df = docs.withColumn("_words", words(F.col("text"))).withColumn("_lines", lines)
    n = F.size("_words")
    at = lambda i: [F.get(F.col("_words"), i + k) for k in range(WINDOW)]
    df = df.withColumn("_windows", F.transform(positions(0, n - WINDOW + 1), lambda i: F.xxhash64(*at(i))))
    return (df.withColumns({
        "n_words": n.cast("long"),
        "word_chars": F.length(F.regexp_replace(text, SPACES, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, "[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeat_words(F.col("_words"), F.col("_windows")).cast("long"),
        "n_upper": F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).cast("long"),
        "n_stops": F.length(F.regexp_replace(text, "[^.,;:!?]+", "")).cast("long"),
        "n_stutters": F.size(F.filter("_words", lambda w, i: w == F.get(F.col("_words"), i - 1))).cast("long"),
    }).drop("_words", "_lines", "_windows")
      .withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                  | (100 * F.col("n_repeat_words") > MAX_REPEAT_PCT * F.col("n_words"))))


def _per_group(rows: DataFrame, *measures: Column) -> DataFrame:
    return stored_ids(rows.groupBy("_lang", "_source").agg(*measures), "quality-groups")


def _with_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    return rows.join(broadcast_if_small(groups), ["_lang", "_source"], "left")


def _cholesky(groups: DataFrame) -> DataFrame:
    """``_l<i><j>``: the lower triangular root of each group's covariance ``_c<i><j>``."""
    for j in range(len(RATES)):
        for i in range(j, len(RATES)):
            rest = F.col(f"_c{j}{i}")
            for k in range(j):
                rest = rest - F.col(f"_l{i}{k}") * F.col(f"_l{j}{k}")
            root = F.sqrt(F.greatest(rest, F.lit(FLOOR / 100))) if i == j else rest / F.col(f"_l{j}{j}")
            groups = groups.withColumn(f"_l{i}{j}", root)
    return groups


def _with_distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``_d2``, the squared Mahalanobis distance from the group's centre ``_m<i>``."""
    df = _with_groups(rows, groups)
    for i in range(len(RATES)):
        rest = F.col(f"_x{i}") - F.col(f"_m{i}")
        for k in range(i):
            rest = rest - F.col(f"_l{i}{k}") * F.col(f"_z{k}")
        df = df.withColumn(f"_z{i}", rest / F.col(f"_l{i}{i}"))
    d2 = sum((F.col(f"_z{i}") * F.col(f"_z{i}") for i in range(1, len(RATES))), F.col("_z0") * F.col("_z0"))
    return df.select(*rows.columns, d2.alias("_d2"))


def with_verdict(rows: DataFrame) -> DataFrame:
    """Add ``kept``: false for ``base_failed`` rows and for outliers of their language and source.

    ``rows`` come from ``with_statistics`` and have ``lang`` and ``source``, where NULL is a value of
    its own. A group in which no document passes the fixed limits has no estimate and no outliers. Documents of rare
    languages are judged by one estimate over all of these, which is wide, so that a handful of texts doesn't set a norm.
    ``rows`` are stored once, with all their columns, under the session's work folder.
    """
    d = range(len(RATES))
    rows = stored(rows.withColumns({"_lang": F.coalesce("lang", F.lit("")), "_from": F.coalesce("source", F.lit(""))}),
                   "quality-statistics")
    different = stored_ids(rows.where(~F.col("base_failed")).select("_lang", "_from", *COUNTS).distinct(), "quality-different")
    sizes = different.groupBy("_lang", "_from").agg(F.count(F.lit(1)).alias("_n"))
    named = stored_ids(sizes.where(F.col("_n") >= MIN_GROUP).select("_lang", "_from", F.col("_from").alias("_source")),
                    "quality-sources")
    few = stored_ids(sizes.where(F.col("_n") < MIN_GROUP).groupBy("_lang").agg(F.sum("_n").alias("_n"))
                     .where(F.col("_n") < MIN_GROUP).select("_lang", F.lit(True).alias("_few")), "quality-languages")
    rows, different = ((df.join(broadcast_if_small(named), ["_lang", "_from"], "left").drop("_from")
                          .join(broadcast_if_small(few), "_lang", "left")
                          .withColumn("_lang", F.when(F.col("_source").isNull() & F.col("_few"), "\0").otherwise(F.col("_lang")))
                          .withColumn("_source", F.coalesce(F.col("_source"), F.lit("\0"))).drop("_few")) for df in (rows, different))
    middle = lambda x: F.percentile_approx(x, 0.5)
    typical = _per_group(different,
                         *[middle(F.col(c) / F.col("n_words")).alias(f"_r{i}") for i, c in enumerate(RATES)])

    def value(i: int) -> Column:
        rate = (F.col(RATES[i]) + PRIOR_WORDS * F.col(f"_r{i}")) / (F.col("n_words") + PRIOR_WORDS)
        return F.log(rate) if RATES[i] == "word_chars" else F.sqrt(rate)

    columns = [*rows.columns]
    rows = _with_groups(rows, typical).select(*columns, *[value(i).alias(f"_x{i}") for i in d])
    sound = _with_groups(different, typical).select("_lang", "_source", *[value(i).alias(f"_x{i}") for i in d])

    centres = _per_group(sound, *[middle(f"_x{i}").alias(f"_m{i}") for i in d])
    spread = _per_group(_with_groups(sound, centres), *[middle(F.col(f"_m{i}")).alias(f"_m{i}") for i in d], *[
        (F.pow(1.4826 * middle(F.abs(F.col(f"_x{i}") - F.col(f"_m{i}"))), 2) + FLOOR).alias(f"_c{i}{i}") for i in d])
    groups = _cholesky(spread.withColumns({f"_c{i}{j}": F.lit(0.0) for i in d for j in d if i < j}))
    for _ in range(STEPS):
        near = _with_distance(sound, groups)
        limit = _per_group(near, F.percentile_approx("_d2", CORE).alias("_limit"))
        core = _with_groups(near, limit).where(F.col("_d2") <= F.col("_limit"))
        groups = _cholesky(_per_group(core, *[F.avg(f"_x{i}").alias(f"_m{i}") for i in d], *[
            (F.covar_pop(f"_x{i}", f"_x{j}") + (FLOOR if i == j else 0)).alias(f"_c{i}{j}") for i in d for j in d if i <= j]))
    scale = _per_group(_with_distance(sound, groups), (F.greatest(middle("_d2") / CHI2_MEDIAN, F.lit(0.1))).alias("_scale"))
    judged = _with_groups(_with_distance(rows, groups), scale).withColumn("distance2", F.col("_d2") / F.col("_scale"))
    outlier = F.coalesce(F.col("distance2") > MAX_DISTANCE2, F.lit(False))
    return judged.withColumn("kept", ~F.col("base_failed") & ~outlier).drop(
        "_lang", "_source", "_d2", "_scale", *[f"_x{i}" for i in d])
