"""Quality rules with cutoffs learned per language and source, in built-in functions only.

Every text gets a few counts (``text_measures``). For each language and source, mergeable
quantile sketches of the measures' ratios give the group's own normal range, and a text far
outside it is rejected. The sketches are partial aggregates: a source with a third of all
rows sends one sketch per task, not its rows. Groups are joined back on their keys; there is
one row per group.

A text also fails outright with fewer than 10 words, or when over a fifth of its words stand
in repeated five-word windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.naming import row_key, without
from strata.session import checkpoint_dir
from strata.sources.tables import table_path

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = r"#*$%&|<>"
WINDOW = 5
#: Positions take the low bits of a packed window; a text holds fewer words than this.
_POSITION_BITS = 24

#: Ratios judged against their group, and the slack that a group without spread still allows.
RATIOS = {"symbol_ratio": 0.05, "dup_line_ratio": 0.4, "repeat_ratio": 0.15,
          "shout_ratio": 0.2, "mean_word_chars": 2.0}


def _word_list(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(WHITE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "[ \t-\r]+", -1))


def _count(text: Column, characters: str) -> Column:
    """How many characters of a text are in a regular-expression class."""
    return F.char_length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def _repeated_words(words: str, packed: str) -> Column:
    """Words inside windows that occur again, from windows sorted by hash.

    ``packed`` holds 40 bits of each window's hash above its position. Neighbours with equal
    hashes are compared word by word, so a collision counts nothing.
    """
    ordered, texts = F.col(packed), F.col(words)
    low = (1 << _POSITION_BITS) - 1

    def window(x: Column) -> Column:
        return F.slice(texts, x.bitwiseAND(F.lit(low)).cast("int") + 1, F.lit(WINDOW))

    def same(x: Column, y: Column) -> Column:
        return (F.shiftright(x, _POSITION_BITS) == F.shiftright(y, _POSITION_BITS)) & (
            window(x) == window(y))

    again = F.filter(ordered, lambda x, i: F.coalesce(
        same(x, F.get(ordered, i + 1)) | ((i > 0) & same(x, F.get(ordered, F.greatest(i - 1, F.lit(0))))),
        (i > 0) & same(x, F.get(ordered, F.greatest(i - 1, F.lit(0))))))
    places = F.array_sort(F.transform(again, lambda x: x.bitwiseAND(F.lit(low))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(places, start, lambda a, p: F.struct(
        (a["n"] + p + WINDOW - F.greatest(p, a["end"])).alias("n"),
        (p + WINDOW).alias("end")), lambda a: a["n"])


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, n_capitals.

    Words are split by white space. NULL text has no words and counts 0 throughout. Columns
    of ``docs`` with one of these names are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    staged = docs.withColumns({"_words": _word_list(body)})
    words = F.col("_words")
    windows = F.transform(words, lambda w, i: F.shiftleft(
        F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]), _POSITION_BITS
    ).bitwiseOR(i.cast("long")))
    lines = F.filter(F.split(body, "\n", -1), lambda x: F.btrim(x, F.lit(WHITE)) != "")
    staged = staged.withColumns({
        "_windows": F.when(F.size(words) > WINDOW, F.sort_array(
            F.slice(windows, F.lit(1), F.size(words) - (WINDOW - 1)))),
        "_lines": lines})
    measures = {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.char_length(F.regexp_replace(body, "[ \t-\r]+", "")).cast("long"),
        "n_symbols": _count(body, SYMBOLS),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_repeat_words": F.coalesce(_repeated_words("_words", "_windows"), F.lit(0).cast("long")),
        "n_capitals": _count(body, "A-Z"),
    }
    # Generated columns keep the optimizer from copying these expressions into later filters.
    row = F.struct(*[value.alias(name) for name, value in measures.items()])
    return staged.select(*[c for c in docs.columns if c not in measures], F.inline(F.array(row)))


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def judge(measured: DataFrame, groups: list[str], spread: float = 4.0,
          accuracy: int = 1000) -> DataFrame:
    """``measured`` with base_failed and kept.

    For every group (NULL keys form groups of their own) the quartiles of each ratio are
    estimated with a relative rank error of 1 / ``accuracy`` over its texts that pass the
    base rules. A text is rejected when a ratio exceeds the upper quartile by more than
    ``spread`` interquartile ranges plus the ratio's slack.
    """
    chars, n = F.greatest(F.col("word_chars"), F.lit(1)), F.greatest(F.col("n_words"), F.lit(1))
    ratios = {"symbol_ratio": F.col("n_symbols") / chars,
              "dup_line_ratio": F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)),
              "repeat_ratio": F.col("n_repeat_words") / n,
              "shout_ratio": F.col("n_capitals") / chars,
              "mean_word_chars": F.col("word_chars") / n}
    rated = measured.withColumns({"base_failed": base_failed(), **ratios})
    keys = [F.col(g).alias(f"_group{i}") for i, g in enumerate(groups)]
    limits = (rated.where(~F.col("base_failed")).groupBy(*keys)
              .agg(*[F.percentile_approx(r, [0.25, 0.75], accuracy).alias(f"_q_{r}") for r in RATIOS])
              .select(*[f"_group{i}" for i in range(len(groups))],
                      *[(F.col(f"_q_{r}")[1] + spread * (F.col(f"_q_{r}")[1] - F.col(f"_q_{r}")[0])
                         + slack).alias(f"_most_{r}") for r, slack in RATIOS.items()]))
    match = F.lit(True)
    for i, g in enumerate(groups):
        match = match & rated[g].eqNullSafe(limits[f"_group{i}"])
    within = F.lit(True)
    for r in RATIOS:
        within = within & F.coalesce(F.col(r) <= F.col(f"_most_{r}"), F.lit(True))
    return (rated.join(limits, match, "left")
            .withColumn("kept", ~F.col("base_failed") & within)
            .drop(*limits.columns))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict of every row of ``documents``."""
    docs = spark.read.parquet(table_path(source_dir, "documents"))
    checkpoint_dir(spark)
    measured = text_measures(docs).drop("text").checkpoint()
    return judge(measured, ["lang", "source"]).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", *RATIOS)


def passing_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with the columns of ``docs``.

    A rejected text removes every row with its ``doc_id``; rows without one are judged by what they hold.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(row_key().alias("key"), "text", "lang", "source")
    judged = judge(text_measures(rows).drop("text").checkpoint(), ["lang", "source"])
    return without(docs, judged.where("NOT kept").select("key"))
