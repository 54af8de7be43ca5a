"""Quality rules with cutoffs that provably spare good documents.

Each text gets a few measures of junk: signs, capitals, words repeated side by
side and repeated lines. One strictness level sets the cutoffs of all of them.
Per stratum (language), documents labelled good show how many a level would
wrongly reject; an exact binomial test decides whether the true share is below
the allowed one. Levels are tried from lenient to strict until the first fails,
which keeps the error rate of the whole sequence, and the strata share the
allowed error between them (Bonferroni). Strata with too few labels are judged
together, and none of them at a level that rejects one of its own good documents.
Only DataFrame functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propspark.sources.storage import new_run_dir

LEVELS = 24
# Cutoffs at the most lenient and the strictest level; those between are spaced geometrically.
CUTOFFS = {
    "sign_share": (0.5, 0.03),
    "capital_share": (0.8, 0.2),
    "echo_share": (0.9, 0.1),
    "dup_line_share": (0.95, 0.5),
}
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


def _sum(values: str) -> str:
    return f"aggregate({values}, 0L, (total, x) -> total + x)"


def measured(rows: DataFrame) -> DataFrame:
    """Add counts of words, signs and repeated lines, and the first level that rejects the text.

    Expects a column ``text``. A null text has no words. ``level`` is
    ``LEVELS`` for texts that even the strictest level accepts.
    """
    words = rows.withColumn("text", F.coalesce("text", F.lit(""))).withColumn(
        "words", F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    ).withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    ).withColumn("hashed", F.transform("words", lambda w: F.xxhash64(w)))
    counted = words.select(
        "*",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("[A-Z]")).alias("capitals"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("size(filter(hashed, (h, i) -> h = get(hashed, i - 1)))").alias("echoes"),
    )
    shares = {
        "sign_share": F.try_divide("n_symbols", "word_chars"),
        "capital_share": F.try_divide("capitals", "word_chars"),
        "echo_share": F.try_divide("echoes", "n_words"),
        "dup_line_share": F.try_divide("n_dup_lines", F.size("lines")),
    }

    def first_level(share: Column, lenient: float, strict: float) -> Column:
        place = F.log(F.lit(lenient) / share) * ((LEVELS - 1) / math.log(lenient / strict))
        return F.when(share > strict, F.greatest(F.lit(0), F.floor(place) + 1)).otherwise(LEVELS)

    return counted.withColumn(
        "level", F.least(*(first_level(share, *CUTOFFS[name]) for name, share in shares.items())).cast("int"))


def with_repeats(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside windows of eight words that occur twice or more in the text."""
    # Hashes of two, four and eight words, each from two of the size before.
    doubled = rows
    for source, size in (("hashed", 1), ("pairs", 2), ("fours", 4)):
        target = {1: "pairs", 2: "fours", 4: "eights"}[size]
        doubled = doubled.withColumn(
            target, F.expr(f"transform({source}, (h, i) -> xxhash64(h, get({source}, i + {size})))"))
    hashed = doubled.withColumn("hashes", F.expr("slice(eights, 1, greatest(size(eights) - 7, 0))"))
    # Most texts repeat nothing, which a hash set tells without sorting.
    ordered = hashed.withColumn("ordered", F.expr(
        "IF(size(array_distinct(hashes)) < size(hashes), "
        "sort_array(transform(hashes, (h, i) -> struct(h, i))), NULL)"))
    starts = ordered.withColumn("starts", F.expr(
        "sort_array(transform(filter(ordered, (e, k) -> "
        "(k > 0 AND get(ordered, k - 1).h = e.h) OR coalesce(get(ordered, k + 1).h = e.h, false)), e -> e.i))"))
    covered = _sum("transform(starts, (p, k) -> CAST(least(8, coalesce(get(starts, k + 1) - p, 8)) AS BIGINT))")
    return starts.withColumn("n_repeat_words", F.expr(f"coalesce({covered}, 0L)")).drop("pairs", "fours", "eights", "hashes", "ordered", "starts")


def certified_levels(good: DataFrame, most_rejected: float, error: float) -> DataFrame:
    """The strictest level per stratum whose false rejections are certified.

    ``good`` has a row (stratum, level) for each document labelled good; rows
    with a null level only name a stratum. A level passes if, were the true
    share of good documents it rejects ``most_rejected`` or more, so few
    rejections as seen would have a probability of at most ``error`` over the
    number of groups. A stratum is a group of its own if it has enough labels to
    pass without rejections. All others form one group, which borrows the labels
    of the smallest large stratum if its own are too few. A stratum of that group
    stops before the first level that rejects one of its own good documents.
    Strata for which no level passes do not appear.
    """
    spark = good.sparkSession
    levels = [f"at_{g}" for g in range(LEVELS)]
    counted = good.groupBy("stratum").agg(
        F.count("level").alias("n"), *(F.count_if(F.col("level") <= g).alias(c) for g, c in enumerate(levels)))
    # Stored, because several small queries follow.
    folder = new_run_dir(spark, "quality")
    counted.write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    def enough(groups: int) -> int:
        return math.ceil(math.log(error / groups) / math.log1p(-most_rejected))

    size = counts.agg(F.count("*").alias("strata"), F.count_if(F.col("n") >= enough(1)).alias("able")).first()
    least = enough(max(1, min(size.strata, size.able + 1)))
    few = F.col("n") < least
    found = counts.agg(
        F.count_if(few).alias("few"), F.sum(F.when(few, F.col("n"))).alias("n"),
        F.min(F.when(~few, F.struct("n", "stratum"))).alias("next")).first()
    groups = size.strata - found.few + (1 if found.few else 0)
    grouped = counts.withColumn("group", F.when(few, "").otherwise(F.concat(F.lit("="), "stratum")))
    labelled = grouped
    if found.few and found.n < least and found.next:
        labelled = grouped.unionByName(grouped.where(F.col("stratum") == found.next.stratum).withColumn("group", F.lit("")))
    tested = labelled.groupBy("group").agg(F.sum("n").alias("n"), *(F.sum(c).alias(c) for c in levels)).select(
        "group", "n", F.posexplode(F.array(*levels)).alias("level", "k"))
    # Sum of the binomial probabilities of 0 to k rejections, each from the one before, in logarithms.
    p = most_rejected
    tail = F.expr(
        f"IF(k >= n * {p}D, 1D, aggregate(sequence(0L, k), struct(0D AS term, 0D AS total), (a, i) -> struct("
        f"IF(i = 0, n * ln(1 - {p}D), a.term + ln((n - i + 1) / i) + ln({p}D / (1 - {p}D))) AS term, a.total + exp("
        f"IF(i = 0, n * ln(1 - {p}D), a.term + ln((n - i + 1) / i) + ln({p}D / (1 - {p}D)))) AS total), a -> a.total))")
    failed = F.min(F.when(tail > F.lit(error / max(1, groups)), F.col("level")))
    strictest = tested.groupBy("group").agg((F.coalesce(failed, F.lit(LEVELS)) - 1).alias("certified"))
    own = F.coalesce(*(F.when(F.col(c) > 0, g - 1) for g, c in enumerate(levels)), F.lit(LEVELS - 1))
    cutoffs = grouped.join(strictest, "group").select("stratum", F.when(
        F.col("group") == "", F.least("certified", own)).otherwise(F.col("certified")).alias("strictest"))
    # Stored, so that Spark knows how small the table is before it meets the texts.
    cutoffs.where("strictest >= 0").write.parquet(f"{folder}/cutoffs")
    return spark.read.parquet(f"{folder}/cutoffs")


def judged(
    documents: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
    stratum_col: str = "lang", most_rejected: float = 0.01, error: float = 0.05,
) -> DataFrame:
    """Measure every document and decide whether it stays.

    ``labels`` has the ids of labelled documents and ``quality`` (1 is good).
    Returns ``document`` (the whole input row), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under
    20 words, or over 30 % of them in repeated passages) and ``kept``. With
    probability 1 - ``error``, the fitted cutoffs reject less than
    ``most_rejected`` of the good documents that pass the base rules, in every
    stratum with enough labels and in all others together. If even those have
    too few labels, all that pass the base rules are kept. Null strata are one
    stratum, null texts have no words, and rows that repeat an id are judged each
    by its own text.
    """
    stratum = F.coalesce(F.col(stratum_col).cast("string"), F.lit(""))
    good = labels.groupBy(F.col(id_col).alias("id")).agg(F.min("quality").alias("quality")).where("quality = 1")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), stratum.alias("stratum"))
    # Texts are measured where they are read; only ids and levels meet the labels. The
    # generator computes a level once, not once per count.
    measures = with_repeats(measured(texts)).select(
        F.inline(F.array(F.struct("id", "stratum", F.when(~F.expr(BASE_FAILED), F.col("level")).alias("level")))))
    levels = measures.join(good, "id").select("stratum", "level")
    strata = documents.select(stratum.alias("stratum")).distinct().withColumn("level", F.lit(None).cast("int"))
    cutoffs = certified_levels(levels.unionByName(strata), most_rejected, error)
    rows = documents.select(
        F.struct("*").alias("document"), F.col(text_col).alias("text"), stratum.alias("stratum"))
    found = with_repeats(measured(rows)).join(cutoffs, "stratum", "left").withColumn(
        "base_failed", F.expr(BASE_FAILED)
    ).withColumn("kept", F.expr("NOT base_failed AND level > coalesce(strictest, -1)"))
    # A later filter on a result would be pushed down as its whole formula, many
    # times over; results that pass through a generator are computed once.
    results = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
    return found.select("document", F.inline(F.array(F.struct(*results))))
