"""Quality rules whose cutoffs are calibrated on labelled documents.

A rule rejects a document whose share of symbols, repeated lines, repeated
words or exclamation marks exceeds a cutoff. The shares are combined into one
score, so that a single cutoff per stratum serves all rules. It comes from
labelled good documents: a cutoff is used only where an exact binomial test
shows that it rejects no more than the allowed share of good documents. Strata
with too few labels take the cutoff proven on all strata together.
Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tempora.session import new_location
from tempora.sources.tables import save_and_reload

SYMBOLS = "#*$%&|<>"
_BLANK = r"\t\n\x0B\f\r "
_STEPS = 50  # cutoffs tried between 0 and 1

RULES = {
    "symbols": "n_symbols / nullif(word_chars, 0)",
    "lines": "n_dup_lines / nullif(n_lines, 0)",
    "words": "n_repeat_words / nullif(n_words, 0)",
    "exclamations": "n_exclamations / nullif(n_words, 0)",
}


def _without(text: Column, characters: str) -> Column:
    return F.char_length(F.translate(text, characters, ""))


def with_repeats(df: DataFrame, bits: Column) -> DataFrame:
    """``df`` with ``_twins``, the places where three ``_words`` start that also start elsewhere.

    ``bits`` is the room for a place beside the hash, at least that of the last one.
    """
    # Part of the hash of each three-word window, and its position, in one number. One quick sort then
    # brings windows together that may be equal; only those are compared by their whole hash.
    df = df.withColumn("_bits", bits)
    windows = F.expr("""
        if(size(_words) < 3, cast(array() AS array<bigint>), sort_array(transform(
          sequence(0, size(_words) - 3),
          i -> (shiftleft(xxhash64(_words[i], _words[i + 1], _words[i + 2]), _bits) | i)
        )))""")
    df = df.withColumn("_windows", windows)
    alike = F.expr("""
        sort_array(transform(
          filter(_windows, (w, i) ->
            (i > 0 AND shiftright(_windows[greatest(i - 1, 0)], _bits) = shiftright(w, _bits))
            OR (i < size(_windows) - 1 AND shiftright(_windows[least(i + 1, size(_windows) - 1)], _bits) = shiftright(w, _bits))),
          w -> transform(array(cast(w & (shiftleft(1L, _bits) - 1) AS int)),
                         i -> named_struct('hash', xxhash64(_words[i], _words[i + 1], _words[i + 2]), 'at', i))[0]))""")
    df = df.withColumn("_alike", alike)
    twins = F.expr("""
        sort_array(transform(
          filter(_alike, (w, i) -> (i > 0 AND _alike[greatest(i - 1, 0)].hash = w.hash)
                                OR (i < size(_alike) - 1 AND _alike[least(i + 1, size(_alike) - 1)].hash = w.hash)),
          w -> w.at))""")
    return df.withColumn("_twins", twins).drop("_bits", "_windows", "_alike")


def text_statistics(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with word, symbol, line and repetition counts of ``text``.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_lines
    and n_exclamations (all bigint) and replaces columns of these names. A
    missing text counts as an empty one.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    blank = " \t\n\x0b\f\r"
    inner = F.btrim(value, F.lit(blank))
    df = df.withColumn("_words", F.when(inner == "", F.expr("cast(array() AS array<string>)")).otherwise(F.split(inner, f"[{_BLANK}]+")))
    df = with_repeats(df, F.length(F.bin(F.size("_words").cast("long"))))
    covered = F.expr("""
        if(size(_twins) = 0, 0L, 3L + aggregate(
          sequence(0, size(_twins) - 1), 0L,
          (n, i) -> n + if(i = 0, 0L, least(3L, cast(_twins[i] - _twins[greatest(i - 1, 0)] AS bigint)))))""")
    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(blank)) != "")
    df = df.withColumn("_lines", lines)
    return df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": _without(value, blank).cast("long"),
        "n_symbols": (F.char_length(value) - _without(value, SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": covered,
        "n_lines": F.size("_lines").cast("long"),
        "n_exclamations": (F.char_length(value) - F.char_length(F.replace(value, F.lit("!"), F.lit("")))).cast("long"),
    }).drop("_words", "_twins", "_lines")


def _log_gamma(x: str) -> str:
    """ln(gamma(x)) for x >= 1 by Stirling's series, moved up by 7 for accuracy."""
    z = f"({x} + 7D)"
    rising = " * ".join(f"({x} + {i}D)" for i in range(7))
    return (
        f"(({z} - 0.5D) * ln({z}) - {z} + 0.5D * ln(2D * pi()) + 1D / (12D * {z}) - 1D / (360D * pow({z}, 3))"
        f" + 1D / (1260D * pow({z}, 5)) - ln({rising}))"
    )


def binomial_tail(k: str, n: str, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), or 1 where k is at or above the mean.

    Sums 200 terms downwards from k. The terms fall faster than the geometric
    series that bounds the rest, so the result is never too low.
    """
    log_term = (
        f"{_log_gamma(f'({n} + 1D)')} - {_log_gamma(f'({k} + 1D)')} - {_log_gamma(f'({n} - {k} + 1D)')}"
        f" + {k} * ln({p}D) + ({n} - {k}) * ln(1D - {p}D)"
    )
    ratio = f"(({k} - i) * (1D - {p}D) / (({n} - {k} + i + 1D) * {p}D))"
    return F.expr(f"""
        if({k} >= {n} * {p}D, 1D, exp({log_term}) * aggregate(
          sequence(0, 199), named_struct('sum', 1D, 'term', 1D, 'next', 0D),
          (s, i) -> named_struct(
            'sum', s.sum + s.term * greatest({ratio}, 0D),
            'term', s.term * greatest({ratio}, 0D),
            'next', greatest({ratio}, 0D)),
          s -> s.sum + s.term * s.next / (1D - s.next)))""")


def calibrate(
    scores: DataFrame, max_rejected: float = 0.02, error: float = 0.05
) -> DataFrame:
    """The lowest proven cutoff per stratum.

    ``scores`` holds (stratum, score) of labelled good documents, scores from 0
    to 1. With probability ``1 - error``, the cutoffs reject at most
    ``max_rejected`` of the good documents in every stratum. The error is
    divided by the number of strata; within one, cutoffs are tried from the
    most lenient down and the first failure ends the search, which needs no
    further correction. The first is 1, which rejects nothing and only fails
    for want of labels: a stratum without a row has too few of them.
    """
    steps = F.ceil(F.least(F.col("score"), F.lit(1.0)) * _STEPS).cast("int")
    counts = scores.groupBy("stratum", steps.alias("step")).agg(F.count("*").alias("rows"))
    own = Window.partitionBy("stratum")
    grid = (
        counts.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("step", "rows"))).alias("rows"))
        .withColumn("tests", F.count("*").over(Window.partitionBy(F.lit(1))))
        .withColumn("n", F.expr("aggregate(map_values(rows), 0L, (a, x) -> a + x)"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(_STEPS))))
    )
    # Documents above the cutoff step / _STEPS would be rejected.
    grid = grid.withColumn("k", F.expr("aggregate(map_values(map_filter(rows, (s, x) -> s > step)), 0L, (a, x) -> a + x)"))
    tested = grid.withColumn("proven", binomial_tail("k", "n", max_rejected) * F.col("tests") <= error)
    failed = F.coalesce(F.max(F.when(~F.col("proven"), F.col("step"))).over(own), F.lit(-1))
    return (
        tested.withColumn("failed", failed)
        .where("step > failed")
        .groupBy("stratum")
        .agg((F.min("step") / _STEPS).alias("cutoff"))
    )


def _combined_score(good: DataFrame, max_rejected: float) -> str:
    """One score from 0 to 1 for all rules, as an expression over text statistics.

    Each rule's share is measured against the value that few of the ``good``
    documents exceed, and the largest of these ratios counts. A ratio of 1
    scores 0.5.
    """
    usual = 1 - max_rejected / len(RULES)
    row = good.agg(*[
        F.expr(f"percentile(ceil(least(coalesce({s}, 0D), 1D) * {_STEPS}) / {_STEPS}, {usual}D)").alias(r)
        for r, s in RULES.items()
    ]).first()
    ratios = ", ".join(f"coalesce({s}, 0D) / {max(row[r] or 0, 1 / _STEPS)}D" for r, s in RULES.items())
    return f"(1D - 1D / (1D + greatest({ratios})))"


def apply_rules(
    docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
    stratum: str = "lang", max_rejected: float = 0.02, error: float = 0.05,
) -> DataFrame:
    """(key, statistics, base_failed, kept) for every document.

    ``base_failed`` marks texts under 50 words or with more than half of their
    words in repeated three-word windows. Others are kept unless their combined
    score exceeds the cutoff of their stratum. Rows without a stratum form one
    of their own; labels other than 1 are not used.

    With probability ``1 - error``, at most ``max_rejected`` of the good
    documents are rejected in each stratum that has enough labels for a proof
    (some 300 at the defaults and four strata). For the other strata the cutoff
    is the one proven on all labels together, and so is the guarantee: it holds
    for documents of all strata in the mix of the labels, not for each of these
    strata. A fifth of the good labels shapes the score; the rest prove cutoffs.
    If even all labels together are too few for a proof, only ``base_failed``
    rejects documents.
    """
    stats = text_statistics(docs.select(key, F.col(stratum).alias("_stratum"), text), text).drop(text)
    stats = stats.withColumn("_stratum", F.to_json(F.struct("_stratum")))
    stats = save_and_reload(stats, new_location(docs.sparkSession, "text-statistics"))
    base = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    good = stats.where(f"NOT ({base})").join(labels.where(F.col(label) == 1).select(key).distinct(), key, "left_semi")
    shaping = F.pmod(F.xxhash64(key), F.lit(5)) == 0
    score = _combined_score(good.where(shaping), max_rejected)
    # Every document counts in its stratum and in "", which stands for all.
    labelled = good.where(~shaping).select(F.explode(F.array("_stratum", F.lit(""))).alias("stratum"), F.expr(score).alias("score"))
    cutoffs = calibrate(labelled, max_rejected, error).agg(
        F.map_from_entries(F.collect_list(F.struct("stratum", "cutoff"))).alias("_cutoffs")
    )
    rejected = f"coalesce({score} > coalesce(_cutoffs[_stratum], _cutoffs['']), false)"
    return (
        stats.crossJoin(F.broadcast(cutoffs)).withColumn("base_failed", F.expr(base))
        .withColumn("kept", F.expr(f"NOT base_failed AND NOT {rejected}"))
        .drop("_stratum", "_cutoffs")
    )
