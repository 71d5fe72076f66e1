"""Remove passages that repeat across documents, by overlapping windows of lines and of words.

A window starts at each line that has a word and takes three such lines, or
fewer once they hold fifty words: a long line is a passage of its own.  The
first occurrence of a window in the whole table, by document and line, stays.
Later ones mark the lines they cover, and the merged marks are removed.

In the long lines that stay, every run of fifty words is a window, too, and
only the words of later occurrences go.  Few runs can repeat: two equal ones
hold the same marked words, since the word itself decides whether it is marked,
so a run is compared only if the words after each of its marked words occur
twice.  For a run without a marked word, its own first words must occur twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripwise.llm.common import discard, parted, staged, with_found

WINDOW_LINES = 3
LONG_WORDS = 50
#: Words that are looked up together (a probe), from a marked word on, and the places in a run where they can begin.
PROBE_WORDS = 16
PROBE_PLACES = LONG_WORDS - PROBE_WORDS + 1
#: Words that are hashed together before the hashes of a run's parts are.
PART_WORDS = 5

_BLANK = " \t\n\u000b\f\r"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` needs it for each element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _trimmed(line: Column) -> Column:
    blank_edge = F.lit(False)
    for blank in _BLANK:
        blank_edge = blank_edge | line.startswith(blank) | line.endswith(blank)
    return F.when(blank_edge, F.btrim(line, F.lit(_BLANK))).otherwise(line)


def _windows(documents: DataFrame) -> DataFrame:
    """One row per window: doc_id, from_line, to_line and a 128-bit hash of the trimmed lines."""
    trimmed = F.transform(F.split("text", "\n"), lambda line, k: F.struct(k.alias("at"), _trimmed(line).alias("line")))
    spoken = F.filter(trimmed, lambda x: x["line"] != "")

    def count(line: Column) -> Column:
        """Words of ``line``; of a long one, only that they are enough."""
        long = F.octet_length(F.substring_index(line, " ", LONG_WORDS - 1)) < F.octet_length(line)
        return F.when(long, LONG_WORDS).otherwise(F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "))) + 1)

    counted = F.transform(spoken, lambda x: F.struct(x["at"], x["line"], count(x["line"]).alias("words")))
    lines = documents.select("doc_id", counted.alias("lines"))

    def window(x: Column, k: Column) -> Column:
        second, third = F.get("lines", k + 1), F.get("lines", k + 2)
        one, two = x["words"] >= LONG_WORDS, x["words"] + second["words"] >= LONG_WORDS
        last = F.when(one, x["at"]).when(two, second["at"]).otherwise(third["at"])
        # null lines are skipped by the hash, so the number of lines goes in as well
        parts = [F.when(one, 1).when(two, 2).otherwise(3), x["line"], F.when(~one, second["line"]), F.when(~one & ~two, third["line"])]
        return F.struct(x["at"].alias("from_line"), last.alias("to_line"), F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit("second"), *parts).alias("h2"))

    found = lines.select("doc_id", F.explode(F.filter(F.transform("lines", window), lambda w: w["to_line"].isNotNull())).alias("w"))
    return found.select("doc_id", "w.*")


def _word_hashes(line: Column) -> Column:
    """A hash of each word of ``line``."""
    # splitting at one character is much faster than at a pattern, and few lines have other blanks than spaces
    other_blanks = line.contains("\t") | line.contains("\u000b") | line.contains("\f") | line.contains("\r")
    by_pattern = F.split(F.btrim(line, F.lit(_BLANK)), f"[{_BLANK}]+")
    words = F.when(other_blanks, by_pattern).otherwise(F.array_remove(F.split(line, " "), ""))
    return F.transform(words, lambda word: F.xxhash64(word))


def _marked(word_hash: Column) -> Column:
    return word_hash.bitwiseAND(F.lit(7)) == 0


def _starts_without(places: Column, words: Column) -> Column:
    """First words of all runs in ``words`` that have none of the sorted ``places`` where probes can begin."""

    def between(edges: Column) -> Column:
        following = lambda k: F.get(edges, k + 1)
        starts = lambda a, k: F.when(following(k) - a > PROBE_PLACES, F.sequence(a + 1, following(k) - PROBE_PLACES)).otherwise(F.array().cast("array<int>"))
        return F.flatten(F.transform(edges, starts))

    return _bound(F.concat(F.array(F.lit(-1)), places, F.array(F.size(words) - PROBE_WORDS + 1)), between)


def _probe_places(words: Column) -> Column:
    """The marked words, then the first words of the runs without any."""
    marked = F.filter(F.sequence(F.lit(0), F.size(words) - PROBE_WORDS), lambda k: _marked(F.get(words, k)))
    return _bound(marked, lambda places: F.concat(places, _starts_without(places, words)))


def _probes(documents: DataFrame, covered: DataFrame) -> DataFrame:
    """doc_id, line, word and a hash of the next words for each place where a probe begins in the long lines that are not ``covered``."""
    lines = with_found(documents.select("doc_id", "text"), covered).select("doc_id", "_covered", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    lines = lines.where((F.octet_length("text") >= 2 * LONG_WORDS - 1) & ~F.coalesce(F.array_contains("_covered", F.col("line")), F.lit(False)))

    def probes(words: Column) -> Column:
        probe = lambda k: F.xxhash64(*[F.get(words, k + n) for n in range(PROBE_WORDS)])
        return F.when(F.size(words) >= LONG_WORDS, F.transform(_probe_places(words), lambda k: F.struct(k.alias("word"), probe(k).alias("probe"))))

    found = lines.select("doc_id", "line", F.explode(_bound(_word_hashes(F.col("text")), probes)).alias("p"))
    return found.select("doc_id", "line", "p.*")


def _runs(documents: DataFrame, covered: DataFrame) -> DataFrame:
    """doc_id, line, word and a 128-bit hash of each run of words that may repeat, outside the ``covered`` lines."""
    probes = staged(_probes(documents, covered), "word-probes")
    twice = probes.groupBy("probe").agg(F.count("*").alias("times")).where("times > 1").select("probe")
    asked = probes.join(twice, "probe").groupBy("doc_id", "line").agg(F.collect_list("word").alias("words"))
    asked = staged(asked.groupBy("doc_id").agg(F.collect_list(F.struct("line", "words")).alias("asked")), "shared-probes")
    discard(probes)

    with_text = lambda lines: F.transform("asked", lambda x: F.struct(x["line"].alias("line"), x["words"].alias("shared"), F.get(lines, x["line"]).alias("text")))
    some, _ = parted(documents.select("doc_id", "text"), asked)
    lines = some.join(asked, "doc_id").select("doc_id", F.explode(_bound(F.split("text", "\n"), with_text)).alias("x")).select("doc_id", "x.*")

    def runs(words: Column) -> Column:
        def starts(single: Column) -> Column:
            """First words of the runs whose probes all occur twice."""
            marked = F.filter(single, lambda k: _marked(F.get(words, k)))
            return F.array_except(_starts_without(marked, words), single)

        def hashed(found: Column) -> Column:
            parts = F.transform(words, lambda word, k: F.xxhash64(word, *[F.get(words, k + n) for n in range(1, PART_WORDS)]))
            both = lambda k: lambda run: F.struct(k.alias("word"), F.xxhash64(run).alias("h1"), F.xxhash64(F.lit("second"), run).alias("h2"))
            run = lambda parts, k: F.array(*[F.get(parts, k + n) for n in range(0, LONG_WORDS, PART_WORDS)])
            return F.when(F.size(found) > 0, _bound(parts, lambda parts: F.transform(found, lambda k: _bound(run(parts, k), both(k)))))

        return _bound(_bound(F.array_except(_probe_places(words), F.col("shared")), starts), hashed)

    return lines.select("doc_id", "line", F.explode(_bound(_word_hashes(F.col("text")), runs)).alias("r")).select("doc_id", "line", "r.*")


def _later(windows: DataFrame, *place: str) -> DataFrame:
    """The ``windows`` (h1, h2 and the columns of their ``place``) that are not the first with their hash."""
    first = windows.groupBy("h1", "h2").agg(F.min(F.struct(*place)).alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    return windows.join(first, ["h1", "h2"]).where(F.struct(*place) > F.col("first"))


def _without(line: Column, starts: Column) -> Column:
    """``line`` without the runs of words at the sorted ``starts``; null if no word is left."""
    begins = F.filter(starts, lambda s, k: F.coalesce(s - F.get(starts, k - 1) > LONG_WORDS, F.lit(True)))
    ends = F.transform(F.filter(starts, lambda s, k: F.coalesce(F.get(starts, k + 1) - s > LONG_WORDS, F.lit(True))), lambda s: s + LONG_WORDS)

    def left(words: Column) -> Column:
        parts = F.zip_with(F.concat(F.array(F.lit(0)), ends), F.concat(begins, F.array(F.size(words))), lambda a, b: F.array_join(F.slice(words, a + 1, b - a), ""))
        return F.rtrim(F.array_join(parts, ""), F.lit(_BLANK))

    indent = F.regexp_extract(line, f"^[{_BLANK}]*", 0)
    # each word with the blanks behind it
    text = _bound(F.split(F.ltrim(line, F.lit(_BLANK)), f"(?<=[{_BLANK}])(?=[^{_BLANK}])"), left)
    return F.when(text != "", F.concat(indent, text))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id unique, text, any others) without later occurrences of repeated passages.

    Adds ``n_lines`` and ``n_removed`` lines; a line that loses only some of
    its words is not counted as removed.  Texts without a repeated passage stay
    as they are, null included; a text that is all repeated becomes empty.
    """
    others = [c for c in documents.columns if c not in ("n_lines", "n_removed")]
    documents = documents.select(*others)
    windows = staged(_windows(documents), "line-windows")
    later = _later(windows, "doc_id", "from_line")
    covered = later.groupBy("doc_id").agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("from_line", "to_line")))).alias("_covered"))
    covered = staged(covered, "covered-lines")
    discard(windows)
    runs = staged(_runs(documents, covered), "word-runs")
    cut = _later(runs, "doc_id", "line", "word").groupBy("doc_id", "line").agg(F.sort_array(F.collect_list("word")).alias("starts"))
    cut = cut.groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("line", "starts"))).alias("_cut"))
    cut = staged(cut, "cut-words")
    discard(runs)
    joined = with_found(documents, covered.join(cut, "doc_id", "full"))

    def left(lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce("_covered", F.array().cast("array<int>")))
        shortened = lambda line, starts: F.when(starts.isNull(), line).otherwise(_without(line, starts))
        return F.array_compact(F.transform(kept, lambda k: shortened(F.get(lines, k), F.try_element_at("_cut", k))))

    touched = F.col("_covered").isNotNull() | F.col("_cut").isNotNull()
    joined = joined.withColumn("_left", F.when(touched, _bound(F.split("text", "\n"), left)))
    # most texts stay whole, and to count their lines is faster than to split them
    n_lines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"))) + 1
    out = joined.withColumns({
        "text": F.when(F.col("_left").isNull(), F.col("text")).otherwise(F.array_join("_left", "\n")),
        "n_lines": F.coalesce(F.when(F.col("text") != "", n_lines), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.when(F.col("_left").isNotNull(), n_lines - F.size("_left")), F.lit(0)).cast("long"),
    })
    return out.select(*others, "n_lines", "n_removed")
