"""Quality rules for texts: a table of thresholds compiled into one projection.

All measures are built-in column expressions, so the whole check runs inside
Spark's executors without Python. ``THRESHOLDS`` states what a text must reach
or may not exceed; ``judge`` turns any such table into one boolean column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inmoframe.llm.batches import text_column

# Frequent function words of English, French, German and Spanish; running text has them in lower case.
STOP_WORDS = (
    "the of and to in is was for that with this are it on by at from "
    "le la les de des du et un une en est que qui dans pour pas sur "
    "der die das und den dem ein eine ist nicht mit von zu auf sich "
    "el los las y del se por con para no al lo como"
).split()

# Measure, least and greatest accepted value (None: no bound), reason given for a rejected text.
THRESHOLDS = [
    ("n_words", 50, None, "too short"),
    ("repeated_share", None, 0.5, "repeated phrases"),
    ("mean_word_length", 2.0, 15.0, "odd word lengths"),
    ("symbols_per_word", None, 0.2, "symbols"),
    ("stop_word_share", 0.01, None, "no running text"),
    ("duplicate_line_share", None, 0.5, "repeated lines"),
]

_SPACE = " \t\n\x0b\f\r"
_SYMBOLS = "#*$%&|<>"


def _repeated_words(words: str, triples: str) -> tuple[Column, Column]:
    """Two steps to the words in three-word windows that occur more than once.

    First the sorted (window hash, place) pairs, only for texts where a hash
    repeats; then the distinct places that windows with an equal neighbour cover.
    """
    hashes = F.col(triples)
    ordered = F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        F.sort_array(F.transform(hashes, lambda value, place: F.struct(value.alias("hash"), place.alias("place")))),
    )
    pairs = F.col("_ordered")
    again = F.filter(
        pairs,
        lambda pair, k: (pair["hash"] == F.get(pairs, k - 1)["hash"]).eqNullSafe(True)
        | (pair["hash"] == F.get(pairs, k + 1)["hash"]).eqNullSafe(True),
    )
    covered = F.flatten(F.transform(again, lambda pair: F.array(*[pair["place"] + step for step in range(3)])))
    return ordered, F.coalesce(F.size(F.array_distinct(covered)), F.lit(0))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with counts and ratios of each whole text; a null text counts as empty.

    Adds ``n_words`` (runs of anything but ASCII white space), ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier
    one), ``n_repeat_words`` (words in three-word windows that occur more than
    once) and the ratios that ``THRESHOLDS`` names. Ratios of a text without
    words are zero. The stop words are those of languages in Latin script, so
    ``stop_word_share`` is null for texts in other scripts, and no bound applies.
    """
    text = F.col("_text")
    split = docs.withColumn("_text", text_column(docs)).withColumn(
        "_words", F.array_remove(F.split("_text", r"[\x20\x09-\x0D]+"), "")
    )
    words, count = F.col("_words"), F.size("_words")
    windows = F.when(
        count >= 3,
        F.transform(
            F.sequence(F.lit(0), count - 3),
            lambda k: F.xxhash64(F.get(words, k), F.get(words, k + 1), F.get(words, k + 2)),
        ),
    )
    lines = F.filter(F.split("_text", "\n"), lambda line: F.length(F.translate(line, _SPACE, "")) > 0)
    counted = split.withColumns(
        {
            "n_words": count.cast("long"),
            "word_chars": F.length(F.translate(text, _SPACE, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).cast("long"),
            "_stop_words": F.size(F.filter(words, lambda word: word.isin(STOP_WORDS))),
            "_lines": lines,
            "_windows": windows,
        }
    )
    ordered, repeated = _repeated_words("_words", "_windows")
    counted = counted.withColumns(
        {"_ordered": ordered, "_n_lines": F.size("_lines"), "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")}
    ).withColumn("n_repeat_words", repeated.cast("long"))

    # Letters beyond Latin script take one byte more than a character or two; accents are too few to matter.
    latin = F.octet_length("_text") - F.length("_text") < 0.3 * F.col("word_chars")

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    ratios = {
        "repeated_share": share("n_repeat_words", "n_words"),
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": F.when(latin | (F.col("n_words") == 0), share("_stop_words", "n_words")),
        "duplicate_line_share": share("n_dup_lines", "_n_lines"),
    }
    return counted.withColumns(ratios).drop(
        "_text", "_words", "_stop_words", "_lines", "_windows", "_ordered", "_n_lines"
    )


def judge(thresholds: list[tuple[str, float | None, float | None, str]] = THRESHOLDS) -> Column:
    """The reasons (an array, empty for a good text) why measured values break the table's bounds."""
    broken = []
    for name, least, most, reason in thresholds:
        bounds = [F.col(name) < least] if least is not None else []
        bounds += [F.col(name) > most] if most is not None else []
        broken.append(F.when(reduce(lambda a, b: a | b, bounds), F.lit(reason)))
    return F.array_compact(F.array(*broken))


def quality_rules(docs: DataFrame) -> DataFrame:
    """The counts of every document, whether it fails the basic rules, and whether it is kept.

    A null text counts as empty. Repeated rows are judged each; other columns are ignored.
    """
    basic = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = _fixed(measure(docs.select("doc_id", "text")))
    return measured.withColumn("reasons", judge()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        basic.alias("base_failed"), (~basic & (F.size("reasons") == 0)).alias("kept"), "reasons",
    )


def _fixed(measured: DataFrame) -> DataFrame:
    """Keep Spark from moving filters below the measures.

    It would compute each measure once for every mention in the filter. A filter
    never passes a row number, and here the number of words depends on one.
    """
    numbered = measured.withColumn("_row_number", F.monotonically_increasing_id())
    return numbered.withColumn("n_words", F.when(F.col("_row_number") >= 0, F.col("n_words"))).drop("_row_number")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with their own columns."""
    names = docs.columns
    own = docs.select(F.struct(*names).alias("_row"), F.col("text"))
    kept = _fixed(measure(own)).where(F.size(judge()) == 0)
    return kept.select(*[F.col("_row")[name].alias(name) for name in names])
