"""Quality of a text by how well it compresses with good and with bad text in mind.

Two zstandard dictionaries hold labelled text of either class.  A text that
resembles the good one gets smaller with the first.  The difference, divided
by the text's size, becomes a probability through a logistic calibration that
also sees the plain compressed share (repetition) and the length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType

from tripwise.llm.common import once_per_worker
from tripwise.llm.labelled import Calibration, labelled_texts
from tripwise.session import ship_by_value

ship_by_value(__name__)

#: Labelled texts of each class whose contents may enter the dictionaries, and those that set the calibration.
DICTIONARY_TEXTS = 1_000
CALIBRATION_TEXTS = 4_000
#: Size of each dictionary.
DICTIONARY_BYTES = 1 << 20
LEVEL = 3
#: Added to a text's size in the shares, so that a few bytes of frame don't matter in very short texts.
FRAME_BYTES = 20


def _dictionary(texts: DataFrame) -> bytes:
    """Texts in random order, up to the size of a dictionary; very long ones give a part from their middle."""
    most = DICTIONARY_BYTES // 32
    middle = F.substring("text", F.greatest(F.lit(1), F.floor(F.length("text") / 2).cast("int") - most // 2), F.lit(most))
    parts = texts.select(F.xxhash64("doc_id", F.lit(7)).alias("_order"), F.when(F.octet_length("text") < 4 * most, F.col("text")).otherwise(middle).alias("text"))
    out = b""
    for row in parts.orderBy("_order").select("text").toLocalIterator():
        text = row["text"].encode() + b"\n"
        if len(out) + len(text) > DICTIONARY_BYTES:
            break
        out += text
    return out


class _Sizes:
    """Compressed sizes of texts: features of the calibration."""

    def __init__(self, good: bytes, bad: bytes):
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        self.good, self.bad = (self._with(x) for x in (good, bad))

    def _with(self, content: bytes) -> zstandard.ZstdCompressor:
        if len(content) < 8:
            return self.plain
        known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=known)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        rows = []
        for text in texts:
            data = (text.as_py() or "").encode()
            size = len(data) + FRAME_BYTES
            rows.append(((len(self.bad.compress(data)) - len(self.good.compress(data))) / size, len(self.plain.compress(data)) / size, np.log(size)))
        return np.array(rows, float).reshape(-1, 3)


class QualityModel:
    """Two dictionaries and the calibration; ``score`` applies them to a table."""

    def __init__(self, good: bytes, bad: bytes, calibration: Calibration | None = None):
        self.good, self.bad, self.calibration = good, bad, calibration

    def features(self, documents: DataFrame) -> DataFrame:
        """The columns of ``documents`` but text, with the compressed sizes as ``features``."""
        return self._apply(documents, "features", ArrayType(DoubleType()), lambda x: pa.array(list(x), pa.list_(pa.float64())))

    def score(self, documents: DataFrame, keep_text: bool = False) -> DataFrame:
        """The columns of ``documents``, text only if asked for, with ``score`` from 0 to 1; higher means better.  Null text counts as empty."""
        calibration = self.calibration
        return self._apply(documents, "score", DoubleType(), lambda x: pa.array(calibration(x) if calibration else np.full(len(x), 0.5)), keep_text)

    def _apply(self, documents: DataFrame, name: str, kind: DataType, result, keep_text: bool = False) -> DataFrame:
        spark = documents.sparkSession
        shared = spark.sparkContext.broadcast((self.good, self.bad))
        kept = [c for c in documents.columns if c != name and (keep_text or c != "text")]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sizes = once_per_worker(("zstd sizes", hash(shared.value)), lambda: _Sizes(*shared.value))
            for batch in batches:
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), result(sizes(batch["text"]))], [*kept, name])

        return documents.select(*dict.fromkeys([*kept, "text"])).mapInArrow(run, documents.select(*kept).schema.add(name, kind))


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", usable: Column | None = None) -> QualityModel:
    """Learn from bounded samples of the labelled texts (class 1 is good).

    ``usable`` tells which labels may be seen.  Texts in the dictionaries take
    no part in the calibration.  Without labels of both classes every score
    is 0.5.
    """
    part = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(5))
    usable = F.lit(True) if usable is None else usable
    shown = labelled_texts(documents, labels, label, DICTIONARY_TEXTS, usable & (part < 2))
    model = QualityModel(_dictionary(shown.where("label = 1")), _dictionary(shown.where("label = 0")))
    judged = model.features(labelled_texts(documents, labels, label, CALIBRATION_TEXTS, usable & (part >= 2))).select("label", "features").toPandas()
    counts = judged["label"].value_counts()
    if len(counts) == 2:
        # both classes are sampled to a limit of their own; the weights restore their shares among all labels
        shares = {r["label"]: r["count"] for r in labels.where(usable).groupBy(F.col(label).cast("int").alias("label")).count().collect()}
        weights = judged["label"].map({c: shares[c] / counts[c] for c in (0, 1)}).to_numpy()
        model.calibration = Calibration(np.stack(judged["features"]), judged["label"].to_numpy(float), weights / weights.mean())
    return model
