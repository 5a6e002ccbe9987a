"""Phrases whose words belong together: the best collocations of each language.

A phrase of two to four words scores twice its count over the summed counts of its
two parts, at the cut where that is lowest. Finding the best ones does not take the
counts of all longer phrases. The score of anything that starts with a phrase is
bounded by that phrase's own count, so the search grows phrases best bound first:

1. All pairs are counted, and with them their scores and bounds.
2. Per language, a bar is set; pairs whose bound reaches it are grown by a word on
   either side, then such triples likewise. Phrases at or above the bar are then
   fully known, with every longer phrase that could replace them.
3. Where fewer phrases survive than are wanted, the bar is lowered and the search
   goes on with what it had left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.common import read, stored, text_bytes
from shelfwise.llm.phrase_counts import Seeds, count_phrases, frequent_words

TOP = 2000  # phrases reported per language
LEAST = 30  # occurrences of a phrase
REPLACED = 80  # percent of a phrase's occurrences inside one longer phrase that make it redundant
MAX_WORDS = 4
FRONTIER = 200_000  # phrases grown in one pass over the texts; more take more passes


def scored(grams: DataFrame, counts: DataFrame) -> DataFrame:
    """Score phrases (``lang``, ``phrase``, ``a``, ``size``) by the counts of their parts.

    Adds ``score``, ``l`` and ``r`` of the lowest-scoring cut (ties: the first), ``bound``
    (no longer phrase that starts with this one scores more) and ``missing``: a part
    without a count, taken as no more frequent than the phrase.
    """
    cuts = grams.withColumn("k", F.explode(F.expr("sequence(1, size - 1)"))).withColumns(
        {"left": F.expr("substring_index(phrase, ' ', k)"), "right": F.expr("substring_index(phrase, ' ', k - size)")}
    )
    for part, count in (("left", "l"), ("right", "r")):
        known = counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(count))
        cuts = cuts.join(known, ["lang", part], "left")
    missing = F.when(F.col("l").isNull(), F.col("left")).when(F.col("r").isNull(), F.col("right"))
    cuts = cuts.withColumns({"missing": missing, "l": F.coalesce("l", "a"), "r": F.coalesce("r", "a")})
    twice = "cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + {})"
    lowest = F.min(F.struct(F.expr(twice.format("r")).alias("score"), "k", "l", "r")).alias("cut")
    return (
        cuts.groupBy("lang", "phrase", "size", "a")
        .agg(lowest, F.min(F.expr(twice.format("a"))).alias("bound"), F.max("missing").alias("missing"))
        .select("lang", "phrase", "size", "a", "cut.score", "cut.l", "cut.r", "bound", "missing")
    )


def surviving(found: DataFrame) -> DataFrame:
    """Phrases of which no phrase one word longer holds ``REPLACED`` percent of the occurrences.

    Phrases longer by several words need no look: the one in between is at least as frequent.
    """
    parts = F.expr("explode(array(substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size)))")
    inside = found.where("size > 2").select("lang", parts.alias("phrase"), "a")
    most = inside.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    ample = F.expr(f"cast(inside as decimal(20, 0)) * 100 >= cast(a as decimal(20, 0)) * {REPLACED}")
    return found.join(most, ["lang", "phrase"], "left").where(~F.coalesce(ample, F.lit(False))).drop("inside")


def _seeds(phrases: DataFrame) -> Seeds:
    found = phrases.toArrow()
    seeds: Seeds = {}
    for lang, phrase in zip(found["lang"].to_pylist(), found["phrase"].to_pylist()):
        seeds.setdefault(lang, []).append(tuple(phrase.encode().split(b" ")))
    return seeds


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """The ``top`` phrases of each language by score, count and text.

    Columns: ``lang`` (null counts as ``und``), ``rank``, ``phrase``, ``a`` (its count), ``l`` and
    ``r`` (counts of its parts), ``n`` (all words of the language), ``score``. Letters A-Z
    are lower-cased; phrases do not cross ``. , ; : ! ?`` or line ends. Null and empty
    texts add nothing, repeated rows count each time, other columns are ignored. A
    language without frequent phrases, like an empty table, gives no rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_bytes().alias("text"))
    every = stored(count_phrases(texts, 1), "words")
    totals = every.groupBy("lang").agg(F.sum("a").alias("n"))
    words = every.where(F.col("a") >= least)
    frequent = frequent_words(words)
    pairs = stored(count_phrases(texts, 2, frequent).where(F.col("a") >= least).withColumn("size", F.lit(2)), "pairs")
    pairs_scored = scored(pairs, words)
    running = F.sum("pairs").over(Window.partitionBy("lang").orderBy(F.col("score").desc()))
    per_score = pairs_scored.groupBy("lang", "score").agg(F.count(F.lit(1)).alias("pairs"))  # a million scores at most
    ranked = stored(per_score.select("lang", "score", running.alias("above")), "pair-ranks")

    grams = pairs
    grown = spark.createDataFrame([], "lang string, phrase string")
    bars = pairs.select("lang").distinct().withColumns({"bar": F.lit(None).cast("long"), "reach": F.lit(2 * top).cast("long")})
    while True:
        in_reach = ranked.join(bars.select("lang", "reach"), "lang").where("above >= reach")
        at_reach = in_reach.groupBy("lang").agg(F.max("score").alias("at"))
        bars = stored(
            bars.join(at_reach, "lang", "left").select(
                "lang", F.when(F.col("bar").isNull(), F.coalesce("at", F.lit(0))).otherwise(F.col("bar")).alias("bar"), "reach"
            ),
            "bars",
        )
        while True:
            found = stored(scored(grams, words.unionByName(grams.drop("size"))), "scored-phrases")
            known = found.join(bars, "lang")
            wanted = known.where("score >= bar and missing is not null").select(
                "lang", F.substring_index("missing", " ", 2).alias("phrase"), F.lit(2).alias("size"), "bound"
            )
            opened = known.where(f"bound >= bar and size < {MAX_WORDS}").select("lang", "phrase", "size", "bound")
            opened = stored(opened.unionByName(wanted).join(grown, ["lang", "phrase"], "left_anti"), "frontier")
            size = opened.agg(F.min("size")).first()[0]
            if size is None:
                break
            nearest = opened.where(F.col("size") == size).groupBy("lang", "phrase").agg(F.max("bound").alias("bound"))
            batch = stored(nearest.orderBy(F.col("bound").desc()).limit(FRONTIER).drop("bound"), "batch")
            longer = count_phrases(texts, size + 1, frequent, _seeds(batch)).where(F.col("a") >= least)
            grams = stored(
                grams.unionByName(longer.withColumn("size", F.lit(size + 1))).dropDuplicates(["lang", "phrase"]), "phrases"
            )
            grown = stored(grown.unionByName(batch), "grown")
        settled = surviving(found).join(bars, "lang").where("score >= bar")
        enough = settled.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
        short = (F.coalesce("kept", F.lit(0)) < top) & (F.col("bar") > 0)
        states = stored(bars.join(enough, "lang", "left").withColumn("short", short), "states")
        if states.where("short").isEmpty():
            break
        bars = states.select(
            "lang", F.when(~F.col("short"), F.col("bar")).alias("bar"),
            F.when(F.col("short"), F.col("reach") * 4).otherwise(F.col("reach")).alias("reach"),
        )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase"))
    best = settled.withColumn("rank", rank.cast("long")).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Collocations of the whole ``documents`` table."""
    return collocations(read(spark, folder, "documents"))
