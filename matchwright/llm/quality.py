"""Quality rules for documents: repetition counts and a hashed n-gram likelihood ratio.

Two multinomials over hashed n-grams are counted, one over texts that are trusted
to be good, one over the whole raw corpus. A document's score is the mean log
ratio of the two over its n-grams, so it does not depend on the text's length:
above zero it reads more like the trusted texts than the corpus does. Every
document is compared with the same threshold. The n-grams at a word are the word
itself, its last two characters and the pair that it makes with the next word. The
endings catch markup and signs that are glued to words no other text holds, the pairs
words in an order that good texts don't have.

Everything runs as DataFrame expressions. The weights fill a fixed number of
buckets, whatever the corpus, and are broadcast. A document's words never leave
the task that reads them: its score is summed there before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchwright.llm.texts import words_of

WINDOW = 5


def grams(words: str | Column) -> Column:
    """Each word with the one after it, which is null at the end."""
    own = F.col(words) if isinstance(words, str) else words
    return F.arrays_zip(own.alias("word"), F.slice(own, F.lit(2), F.size(own)).alias("next"))


def gram_buckets(buckets: int) -> Column:
    """The buckets of the columns ``word`` and ``next``: of the word, of its last two characters and of the pair if there is one."""
    w, pair = F.col("word"), F.pmod(F.xxhash64("word", "next"), F.lit(buckets))
    single = F.array(F.pmod(F.xxhash64(w), F.lit(buckets)), F.pmod(F.xxhash64(F.substring(w, -2, 2), F.lit("ending")), F.lit(buckets)))
    return F.when(F.col("next").isNull(), single).otherwise(F.array_append(single, pair))


def ratio_weights(docs: DataFrame, trusted_col: str, text_col: str = "text", buckets: int = 1 << 16,
                  smoothing: float = 0.5) -> DataFrame:
    """``bucket, weight``: log probability among trusted texts less that in the whole corpus, for each bucket seen.

    Without any trusted text all weights are zero.
    """
    counts = docs.select(F.coalesce(F.col(trusted_col), F.lit(False)).alias("trusted"),
                         words_of(text_col).alias("words")).select("trusted", F.inline(grams("words")).alias("word", "next")).select(
        "trusted", F.explode(gram_buckets(buckets)).alias("bucket")
    ).groupBy("bucket").agg(F.count(F.lit(1)).alias("raw"), F.count_if("trusted").alias("good"))
    share = lambda n: (F.col(n) + smoothing) / F.sum(F.col(n) + smoothing).over(Window.partitionBy())
    ratio = F.when(F.sum("good").over(Window.partitionBy()) == 0, 0.0).otherwise(F.log(share("good") / share("raw")))
    return counts.select("bucket", ratio.alias("weight"))


def bind(value: Column, body) -> Column:
    """``body(value)`` with the value worked out once, where functions of array elements refer to it."""
    return F.get(F.transform(F.array(value), body), 0)


def window_hashes(words: Column) -> Column:
    """Hashes of all five-word windows in text order; null for a text with fewer than two."""
    return bind(words, lambda own: F.when(F.size(own) > WINDOW, F.transform(
        F.sequence(F.lit(0), F.size(own) - WINDOW),
        lambda i: F.xxhash64(*[F.get(own, i + k) for k in range(WINDOW)]))))


def words_under_repeats(windows: Column) -> Column:
    """Number of words that lie under windows whose hash occurs twice or more.

    Sorting brings equal windows together; the places of the repeated ones are
    then walked in text order, each adding the words that the one before left.
    """
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    starts = bind(placed, lambda own: F.array_sort(F.array_compact(F.transform(own, lambda x, k: F.when(
        F.coalesce(F.get(own, k - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get(own, k + 1)["h"] == x["h"], F.lit(False)), x["i"])))))
    return F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda done, i: F.struct((done["n"] + F.least(i - done["last"], F.lit(WINDOW))).alias("n"), i.alias("last")),
        lambda done: done["n"])


def rule_figures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text and with its ``words`` and the figures that the fixed rules look at.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (markup and
    currency signs), ``n_dup_lines`` (lines with a word that equal an earlier
    line) and ``n_repeat_words`` (words in five-word windows that occur twice or
    more). A null text has no words.
    """
    text = F.coalesce(F.col("_text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    kept = [F.col(c) for c in docs.columns if c != text_col]
    repeats = bind(window_hashes(F.col("words")), lambda windows: F.when(
        F.size(F.array_distinct(windows)) < F.size(windows), words_under_repeats(windows)))
    return docs.select(*kept, F.col(text_col).alias("_text")).withColumn("words", words_of("_text")).select(
        *kept, "words", F.size("words").cast("bigint").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        bind(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(repeats, F.lit(0)).cast("bigint").alias("n_repeat_words"))


def judge_quality(docs: DataFrame, weights: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = -0.3, buckets: int = 1 << 16) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, the rules' figures, ``base_failed``, ``likelihood_ratio`` and ``kept``.

    Fewer than ten words, or repeated windows over more than a fifth of the
    words, fail the fixed rules. Other documents are kept if their mean log ratio
    reaches ``threshold``. ``weights`` comes from :func:`ratio_weights` with the
    same number of buckets.
    """
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    own = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
    rows = rule_figures(own, "_text").withColumn("_row", F.monotonically_increasing_id())
    scored = rows.select("_row", "_id", *figures, F.inline_outer(grams("words")).alias("word", "next")).select(
        "_row", "_id", *figures, F.explode(gram_buckets(buckets)).alias("bucket")
    ).join(F.broadcast(weights), "bucket", "left").groupBy("_row", "_id", *figures).agg(
        F.coalesce(F.avg("weight"), F.lit(0.0)).alias("likelihood_ratio"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return scored.select(F.col("_id").alias(id_col), *figures, failed.alias("base_failed"), "likelihood_ratio",
                         (~failed & (F.col("likelihood_ratio") >= threshold)).alias("kept"))
