"""Toxic passages: stretches of words whose summed log-odds of toxicity stand out.

Words and their stems get log-odds from labelled texts.  The estimate of each
longer stem starts from that of the next shorter one, and a whole word's from
its longest stem (a Dirichlet prior), so rare words lean on their beginnings.  All other words count as slightly harmless.  One
linear scan finds every maximal scoring passage; how surprising its score is
in a harmless text of that length follows the extreme-value law of such
maxima, and the surprise of all passages gives the document's probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripwise.llm.common import once_per_worker
from tripwise.llm.labelled import Calibration, labelled_texts
from tripwise.session import ship_by_value

ship_by_value(__name__)

#: Labelled texts of each class to count words in, and to calibrate with.
COUNTED_TEXTS = 6_000
CALIBRATION_TEXTS = 3_000
#: Letters of the stems; a word that isn't known itself counts by its longest known stem.
STEMS = range(4, 9)
#: Follows a whole word among the stems.
WHOLE = " "
#: Occurrences of the shorter stem that a longer one starts from.
PRIOR = 10.0
#: What every word costs a passage, in log-odds.
DRIFT = 1.0
#: Stems seen less often are left to their shorter ones.
LEAST_SEEN = 5

FOUND = "passages array<struct<first_word:long,last_word:long,log_odds:double>>, surprise double, score double"


def _stem_scores(texts: DataFrame) -> tuple[dict[str, float], np.ndarray, np.ndarray]:
    """Log-odds, less the drift, of the stems that say something; then the positive ones with their rates among harmless words.

    A word counts once a text, so that repetition inside one text is no evidence.
    """
    found = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    words = texts.select("label", F.explode(found).alias("word")).groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("seen"))
    parts = [F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in STEMS]
    stems = words.select(F.explode(F.array(F.concat("word", F.lit(WHOLE)), *parts)).alias("stem"), "toxic", "seen")
    stems = stems.where("stem is not null").groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen"))
    table = stems.where(F.col("seen") >= LEAST_SEEN).toPandas()
    texts_of = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    if len(texts_of) < 2:
        return {}, np.empty(0), np.empty(0)
    base = texts_of[1] / (texts_of[0] + texts_of[1])
    share: dict[str, float] = {}
    kept: dict[str, float] = {}
    harmless: dict[str, float] = {}
    order = table.assign(n=table["stem"].str.len()).sort_values("n")
    for stem, toxic, seen in zip(order["stem"], order["toxic"], order["seen"]):
        share[stem] = own = (toxic + PRIOR * _longest(share, stem[:-1], base)) / (seen + PRIOR)
        score = np.log(own / (1 - own)) - np.log(base / (1 - base)) - DRIFT
        if score > 0 or _longest(kept, stem[:-1], 0.0) > 0:
            kept[stem] = max(score, -DRIFT)
            harmless[stem] = seen * (1 - own)
    positive = [s for s in kept if kept[s] > 0]
    total = words.agg(F.sum(F.col("seen") - F.col("toxic"))).first()[0] or 1
    return kept, np.array([kept[s] for s in positive]), np.array([harmless[s] for s in positive]) / total


def _longest(values: dict[str, float], stem: str, unknown: float) -> float:
    """The value of the longest known beginning of ``stem``."""
    for n in range(min(len(stem), STEMS[-1]), 0, -1):
        if stem[:n] in values:
            return values[stem[:n]]
    return unknown


def _finder(stems: dict[str, float]):
    """A function from a text to its number of words and the scores of the words with known stems."""
    parts: dict[str, list[float | None]] = {}
    for stem, score in stems.items():
        parts.setdefault(stem.removesuffix(WHOLE), [None, None])[stem.endswith(WHOLE)] = score
    known = ahocorasick.Automaton()
    for part, scores in parts.items():
        known.add_word(part, (len(part), *scores))
    if parts:
        known.make_automaton()

    def find(text: str) -> tuple[int, list[tuple[int, float]]]:
        words = text.lower().split()
        line = " ".join(words)
        best: dict[int, tuple[int, float]] = {}
        for end, (n, stem, whole) in known.iter(line) if parts else ():
            start = end + 1 - n
            if start and line[start - 1].isalnum():
                continue
            score = whole if whole is not None and not line[end + 1 : end + 2].isalnum() else stem
            if score is not None and n > best.get(start, (0,))[0]:
                best[start] = (n, score)
        out, at, word = [], 0, 0
        for start in sorted(best):
            word += line.count(" ", at, start)
            at = start
            # a word said again at once adds nothing
            if (not out or out[-1][0] < word) and (not word or words[word] != words[word - 1]):
                out.append((word, best[start][1]))
        return len(words), out

    return find


def maximal_passages(scores: list[tuple[int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring runs of words, in one pass.

    ``scores`` lists (word number, score) of the words that don't just cost
    ``DRIFT``, in order.  Returns (first word, last word, sum), each sum
    positive; no run can be made longer or joined without losing.
    """
    runs: list[tuple[int, int, float, float]] = []  # first, last, sum before the run, sum after it
    total, at = 0.0, 0
    for word, score in scores:
        total -= DRIFT * (word - at)
        at = word + 1
        before, total = total, total + score
        if score <= 0:
            continue
        run = (word, word, before, total)
        while True:
            k = next((k for k in range(len(runs) - 1, -1, -1) if runs[k][2] < run[2]), None)
            if k is None or runs[k][3] >= run[3]:
                runs.append(run)
                break
            run = (runs[k][0], run[1], runs[k][2], run[3])
            del runs[k:]
    return [(a, b, after - before) for a, b, before, after in runs]


@dataclass
class ToxicityModel:
    """Stem scores, the extreme-value law of harmless texts, and the calibration."""

    stems: dict[str, float]
    decay: float = 1.0
    scale: float = 1.0
    calibration: Calibration | None = None
    key: str = field(default_factory=lambda: np.random.bytes(8).hex())

    def passages(self, documents: DataFrame) -> DataFrame:
        """The columns of ``documents`` but text, with ``passages``, their ``surprise`` and the ``score`` from 0 to 1.

        A null text counts as empty; texts without passages get the lowest score.
        """
        shared = documents.sparkSession.sparkContext.broadcast(self.stems)
        key, decay, scale, calibration = self.key, self.decay, self.scale, self.calibration
        kept = [c for c in documents.columns if c not in ("text", "passages", "surprise", "score")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = once_per_worker(("toxic stems", key), lambda: _finder(shared.value))
            for batch in batches:
                found, surprise = [], np.zeros(len(batch))
                for k, text in enumerate(batch["text"]):
                    words, scores = find(text.as_py() or "")
                    runs = maximal_passages(scores) if scores else []
                    beyond = [(r, decay * r[2] - np.log(scale * words)) for r in runs]
                    found.append([{"first_word": a, "last_word": b, "log_odds": s} for (a, b, s), x in beyond if x > 0])
                    surprise[k] = sum(x for _, x in beyond if x > 0)
                score = calibration(np.log1p(surprise)[:, None]) if calibration else np.full(len(batch), 0.5)
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(found, _PASSAGES), pa.array(surprise), pa.array(score)], [*kept, "passages", "surprise", "score"])

        schema = StructType([*documents.select(*kept).schema, *StructType.fromDDL(FOUND)])
        return documents.select(*kept, "text").mapInArrow(run, schema)


_PASSAGES = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("log_odds", pa.float64())]))


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", usable: Column | None = None) -> ToxicityModel:
    """Learn stems, law and calibration from bounded samples of the labelled texts (class 1 is toxic).

    ``usable`` tells which labels may be seen.  Texts whose words are counted
    take no part in the calibration.  Without labels of both classes every
    score is 0.5.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(3))
    usable = F.lit(True) if usable is None else usable
    stems, scores, rates = _stem_scores(labelled_texts(documents, labels, label, COUNTED_TEXTS, usable & (part < 2)))
    model = ToxicityModel(stems)
    if len(scores):
        # the decay of the law is the positive root of: mean of exp(decay * score) over harmless words = 1
        low, high = 1e-3, 20.0
        for _ in range(60):
            middle = (low + high) / 2
            mean = rates @ np.exp(middle * scores) + (1 - rates.sum()) * np.exp(-middle * DRIFT)
            low, high = (middle, high) if mean < 1 else (low, middle)
        model.decay, model.scale = low, float(rates @ np.exp(low * scores))
    judged = model.passages(labelled_texts(documents, labels, label, CALIBRATION_TEXTS, usable & (part == 2))).select("label", "surprise").toPandas()
    counts: pd.Series = judged["label"].value_counts()
    if len(counts) == 2:
        shares = {r["label"]: r["count"] for r in labels.where(usable).groupBy(F.col(label).cast("int").alias("label")).count().collect()}
        weights = judged["label"].map({c: shares[c] / counts[c] for c in (0, 1)}).to_numpy()
        model.calibration = Calibration(np.log1p(judged[["surprise"]].to_numpy()), judged["label"].to_numpy(float), weights / weights.mean(), quadratic=False)
    return model
