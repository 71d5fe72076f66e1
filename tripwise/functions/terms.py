"""Search for many terms at once with one automaton per worker, a whole Arrow batch of texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType

from tripwise.session import ship_by_value

ship_by_value(__name__)

#: Terms that are searched for in one pass over the texts.
TERMS_PER_PASS = 200_000


def with_terms(texts: DataFrame, terms: list[str], text: str = "text", found: str = "terms") -> DataFrame:
    """``texts`` with the distinct ``terms`` that occur anywhere in column ``text``, in place of it.

    An automaton over all terms reads each text once, however many terms there
    are.  Overlapping terms and terms inside others are all found.  Null text
    has no terms.
    """
    shared = texts.sparkSession.sparkContext.broadcast(terms)
    others = [c for c in texts.columns if c not in (text, found)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = ahocorasick.Automaton()
        for term in shared.value:
            known.add_word(term, term)
        if shared.value:
            known.make_automaton()
        for batch in batches:
            hits = [sorted({term for _, term in known.iter(x.as_py() or "")}) if shared.value else [] for x in batch[text]]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), pa.array(hits, pa.list_(pa.string()))], [*others, found])

    return texts.select(*others, text).mapInArrow(run, texts.select(*others).schema.add(found, ArrayType(StringType())))
