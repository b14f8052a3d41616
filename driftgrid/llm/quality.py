"""Quality rules by divergence from how a language is usually written.

Two histograms describe a text: how its characters fall into classes (small and
other letters, capitals, digits, signs), and how its words fall on the
commonest short words of its language. Both are compared with the same
histograms over the documents of the language by the Jensen-Shannon distance; each
reference is made of all documents that are long enough to be judged by it.
A text that is far off in either is rejected, but only if it is long enough for
the histogram to mean something. How far is too far for words depends on the
language: the limit lies between the median distance of its documents and that
of a text without any of its common words. Two base rules come first: a text needs
``MIN_WORDS`` words, and at most half of them may stand in repeated phrases.

Everything here is a column expression, so it runs inside Spark's own engine.
Repeated phrases are found by 64-bit hashes of three words.

Defined results: a null text counts as having no words and is rejected by the
base rules. Documents without a language are compared with each other. Where
half of a language's documents are as far off as a text without its common
words, words give no verdict. Rows are judged one by one against the common
references.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftgrid.session import checkpointed

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Common words are sought among those of up to so many characters.
COMMON_CHARS = 5
COMMON_WORDS = 12
#: Least characters for a verdict by character classes, and the distance that is too far (0 to 1).
MIN_CHARS_JUDGED, MAX_CLASS_DISTANCE = 300, 0.3
#: Least words for a verdict by words, and how far the limit lies on the way from the median
#: distance of a language's documents to the distance of a text without common words.
MIN_WORDS_JUDGED, LIMIT_AT = 100, 0.65


def _without(text: str, pattern: str) -> Column:
    """Characters of the text outside the pattern."""
    return F.length(F.regexp_replace(text, pattern, ""))


def _repeated_words(words: str) -> Column:
    """Words inside windows of three that occur twice or more in the array."""
    n = F.size(words)
    windows = F.transform(F.slice(words, 1, F.greatest(n - 2, F.lit(0))), lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(hashes: Column) -> Column:
        def among(ordered: Column) -> Column:
            same = lambda x, j: F.coalesce(F.get(ordered, j)["h"] == x["h"], F.lit(False))
            twice = F.filter(ordered, lambda x, j: same(x, j - 1) | same(x, j + 1))
            return F.size(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_bound(ordered, among))

    return _bound(windows, covered)


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _common_words(texts: DataFrame) -> dict[str, list[str]]:
    """The commonest short words of each language, over all documents."""
    short = texts.select("lang", F.explode(F.filter("words", lambda w: F.length(w) <= COMMON_CHARS)).alias("word"))
    counts = short.groupBy("lang", "word").agg(F.count("*").alias("n"))
    counts = counts.groupBy("lang", F.lower("word").alias("word")).agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top: dict[str, list[str]] = {}
    for r in counts.withColumn("rank", rank).where(F.col("rank") <= COMMON_WORDS).orderBy("lang", "rank").collect():
        top.setdefault(r["lang"], []).append(r["word"])
    return top


def _shares(counts: Column, total: Column) -> Column:
    return F.transform(counts, lambda n: n / F.greatest(total, F.lit(1)))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, base 2: 0 for equal ones, 1 for disjoint ones."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda x, y: (part(x, y) + part(y, x)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: the counts, both distances from its language, and the verdict ``kept``."""
    text = F.coalesce("text", F.lit(""))
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), text.alias("text"))
    split = texts.withColumn("words", F.explode(F.array(F.array_remove(F.split("text", SPACE), ""))))
    top = _common_words(split)

    lines = F.filter(F.split("text", "\n"), lambda line: F.length(F.regexp_replace(line, SPACE, "")) > 0)
    letters = F.length("text") - _without("text", r"\p{L}+")
    capitals = F.length("text") - _without("text", r"\p{Lu}+")
    digits = F.length("text") - _without("text", r"\p{N}+")
    common = F.filter("words", lambda w: F.lower(w).isin(sorted({w for ws in top.values() for w in ws})))
    own = F.create_map(*(F.lit(x) for lang, ws in top.items() for x in (lang, ws))) if top else F.create_map().cast("map<string,array<string>>")
    of_each = lambda found: F.transform(F.coalesce(own[F.col("lang")], F.array().cast("array<string>")), lambda t: F.size(F.filter(found, lambda w: F.lower(w) == t)).cast("long"))
    counted = checkpointed(
        split.select(
            "doc_id", "lang", F.size("words").cast("long").alias("n_words"), _without("text", SPACE).cast("long").alias("word_chars"),
            (F.length("text") - _without("text", SYMBOLS)).cast("long").alias("n_symbols"),
            _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words("words").cast("long").alias("n_repeat_words"),
            letters.cast("long").alias("letters"), capitals.cast("long").alias("capitals"), digits.cast("long").alias("digits"),
            _bound(common, of_each).alias("common"),
        )
    )
    classes = F.array(F.col("letters") - F.col("capitals"), "capitals", "digits", F.col("word_chars") - F.col("letters") - F.col("digits"))
    bins = F.concat("common", F.array(F.col("n_words") - F.aggregate("common", F.lit(0).cast("long"), lambda a, x: a + x)))
    shared = counted.withColumns({"classes": _shares(classes, F.col("word_chars")), "bins": _shares(bins, F.col("n_words"))})

    def mean(column: str, n: int, judged: Column) -> Column:
        return F.array(*(F.coalesce(F.avg(F.when(judged, F.get(column, F.lit(i)))), F.lit(0.0)) for i in range(n)))

    usual = shared.groupBy("lang").agg(
        mean("classes", 4, F.col("word_chars") >= MIN_CHARS_JUDGED).alias("usual_classes"),
        mean("bins", COMMON_WORDS + 1, F.col("n_words") >= MIN_WORDS_JUDGED).alias("usual_bins"),
    )
    usual = usual.withColumn("usual_bins", F.slice("usual_bins", 1, F.size(F.coalesce(own[F.col("lang")], F.array().cast("array<string>"))) + 1))
    compared = shared.join(F.broadcast(usual), "lang").select(
        "*", js_distance(F.col("classes"), F.col("usual_classes")).alias("class_distance"), js_distance(F.col("bins"), F.col("usual_bins")).alias("word_distance")
    )
    without = F.transform("usual_bins", lambda x, i: F.when(i == F.size("usual_bins") - 1, 1.0).otherwise(0.0))
    middle = compared.where(F.col("n_words") >= MIN_WORDS_JUDGED).groupBy("lang").agg(F.percentile_approx("word_distance", 0.5, 1000).alias("usual_distance"))
    limits = usual.join(middle, "lang").withColumn("bare", js_distance(without, F.col("usual_bins"))).where("usual_distance < bare")
    limits = limits.select("lang", (F.col("usual_distance") + LIMIT_AT * (F.col("bare") - F.col("usual_distance"))).alias("word_limit"))
    compared = compared.join(F.broadcast(limits), "lang", "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    odd_signs = (F.col("word_chars") >= MIN_CHARS_JUDGED) & (F.col("class_distance") > MAX_CLASS_DISTANCE)
    odd_words = (F.col("n_words") >= MIN_WORDS_JUDGED) & F.coalesce(F.col("word_distance") > F.col("word_limit"), F.lit(False))
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~odd_signs & ~odd_words).alias("kept"), "class_distance", "word_distance",
    )
