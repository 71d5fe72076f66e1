"""Quality rules that look at lines first and at the document last.

Lines that look like navigation, boilerplate or noise are removed; a document
that loses too much of its text that way is rejected, as are very short ones
and those that mostly repeat themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents with fewer words, or with a larger share of words in repeated three-word windows, are rejected.
LEAST_WORDS = 50
MOST_REPEATED = 0.5
#: Share of a document's characters that may go with its failing lines.
MOST_LOST = 0.5

SPACE = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
#: Phrases of page furniture and licence notices, lower case.
BOILERPLATE = ["all rights reserved", "cookie policy", "enable javascript", "licensed under", "lorem ipsum", "privacy policy", "released under the", "terms of service", "terms of use"]
#: Marks that end a sentence in Latin, Greek and Cyrillic, East Asian, Indic, Arabic, Armenian, Ethiopic, Burmese and Khmer text.
END_MARKS = ".!?…:;" "。｡？！．：；" "।॥" "؟۔؛" "։՞՜" "።፧" "။" "។៕"
#: The same with closing quotes or brackets that may follow them.
SENTENCE_END = rf"""[{END_MARKS}]["'”’“»›)\]」』）】]*$"""
#: Lines with fewer words may end without a mark, as headings and list items do.
LONG_LINE_WORDS = 20
#: Share of a line's words that may be separators or carry noise marks.
MOST_MARKED = 0.3


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def _count(text: Column, part: str) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(part), F.lit("")))) / len(part)


def _line_passes(line: Column) -> Column:
    """The rules for one line, trimmed and not empty."""
    words = _count(line, " ") + 1
    noise = F.length(line) - F.length(_without(line, SYMBOLS)) + _count(line, "!!")
    boilerplate = F.lit(False)
    for phrase in BOILERPLATE:
        boilerplate |= F.contains(F.lower(line), F.lit(phrase))
    return (noise <= MOST_MARKED * words) & ((words < LONG_LINE_WORDS) | line.rlike(SENTENCE_END)) & ~boilerplate


def clean_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with ``cleaned``, their text without failing lines, and the counts behind the verdict ``kept``.

    Words are runs of anything but space and the control characters TAB to
    CR.  Adds n_words, word_chars, n_symbols, n_dup_lines (lines with a word
    that equal an earlier line), n_repeat_words (words in three-word windows
    that occur twice or more in the text), base_failed, cleaned and kept.
    Null text counts as empty and is rejected.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "cleaned", "kept"]
    others = [c for c in documents.columns if c not in names]
    text = F.coalesce("text", F.lit(""))
    plain = F.btrim(F.translate(text, SPACE, " " * len(SPACE)))
    step = documents.select(
        *others,
        F.filter(F.split(plain, " "), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "").alias("_lines"),
        F.length(_without(text, SPACE)).cast("long").alias("word_chars"),
        (F.length(text) - F.length(_without(text, SYMBOLS))).cast("long").alias("n_symbols"),
    )
    window = F.transform("_words", lambda w, k: F.xxhash64(w, F.get("_words", k + 1), F.get("_words", k + 2)))
    step = step.withColumn("_windows", F.slice(window, F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = F.sort_array(F.transform("_windows", lambda h, k: F.struct(h.alias("h"), k.alias("at"))))
    step = step.withColumn("_placed", F.when(repeats, placed))
    twice = F.filter("_placed", lambda x, k: F.coalesce(x["h"] == F.get("_placed", k - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get("_placed", k + 1)["h"], F.lit(False)))
    step = step.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["at"])))
    # a window covers three words, or as many as there are before the next one starts
    covers = F.transform("_starts", lambda at, k: F.least(F.lit(3), F.coalesce(F.get("_starts", k + 1) - at, F.lit(3))))
    step = step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.aggregate(covers, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long")),
        "_good": F.filter("_lines", lambda line: _line_passes(F.btrim(line, F.lit(SPACE)))),
    })
    size = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda a, line: a + F.length(line))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    step = step.withColumns({"base_failed": failed, "cleaned": F.array_join("_good", "\n")})
    return step.withColumn("kept", ~failed & (size("_good") >= (1 - MOST_LOST) * size("_lines"))).select(*others, *names)
