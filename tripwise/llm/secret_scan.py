"""Find credentials in texts with a trigram index in front of the expressions.

Each rule's expression says which runs of letters a match must contain.  Their
trigrams are looked up in an index of the texts, and only texts that hold all
trigrams of one of the rule's alternatives are searched with the expression.
Rules without such trigrams search every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_parser = re._parser


@dataclass(frozen=True)
class Rule:
    """A kind of secret: an expression that Python and Java read alike, and the least size of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: A private key from its first line to its last; without a last line, what follows is the key as far as it looks like one:
#: the headers of encrypted keys, long runs of base64 signs, and lines of nothing else.  Line breaks may be written as two signs, \n.
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:[ \t\r\n]|\\[rn])++(?:(?:Proc-Type|DEK-Info): [^\r\n\\]*+|[A-Za-z0-9+/]{40,}+=*+)"
    r"|(?:[ \t\r]|\\r)*+(?:\n|\\n)(?:[ \t\r\n]|\\[rn])*+[A-Za-z0-9+/]++=*+(?=[ \t]*+(?:[\r\n\\]|$)))*+)"
)

#: The order of the rules settles ties between spans with the same start.
RULES = [
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", _PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
]

_GAP = "\0"  # something unknown between known letters
_MOST_ALTERNATIVES = 64


def _alternatives(nodes) -> list[str]:
    """Texts that a match may look like, with gaps; every match fits one of them."""
    found = [""]
    for kind, value in nodes:
        name = str(kind)
        if name == "LITERAL":
            own = [chr(value)]
        elif name == "SUBPATTERN":
            own = _alternatives(value[3])
        elif name == "BRANCH":
            own = [x for branch in value[1] for x in _alternatives(branch)]
        elif name == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
            own = [chr(v) for _, v in value]
        elif name == "MAX_REPEAT":
            least, most, inner = value
            once = _alternatives(inner)
            own = once if (least, most) == (1, 1) else ["", *once] if most == 1 else [x + _GAP for x in once] if least else [_GAP]
        else:
            own = [_GAP]
        own = own if len(found) * len(own) <= _MOST_ALTERNATIVES else [_GAP]
        found = [a + b for a in found for b in own]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams, one of which lies wholly in every text that matches; empty if there is no such condition."""
    runs = [text.lower().split(_GAP) for text in _alternatives(_parser.parse(pattern))]
    sets = {frozenset(run[k : k + 3] for run in own for k in range(len(run) - 2)) for own in runs}
    return [] if frozenset() in sets else sorted((s for s in sets if not any(t < s for t in sets)), key=sorted)


def _candidates(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """doc_id and the kinds of the rules with trigrams whose condition it meets."""
    queries = {rule.kind: query for rule in rules if (query := trigram_query(rule.pattern))}
    used = sorted({t for query in queries.values() for one in query for t in one})
    lowered = documents.select("doc_id", F.lower("text").alias("text"))
    index = lowered.select("doc_id", F.explode(F.filter(F.array(*map(F.lit, used)), lambda t: F.contains("text", t))).alias("trigram"))
    postings = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    holds = lambda one: F.size(F.array_except(F.array(*map(F.lit, sorted(one))), "held")) == 0
    met = [F.when(reduce(Column.__or__, map(holds, query)), F.lit(kind)) for kind, query in queries.items()]
    return postings.select("doc_id", F.array_compact(F.array(*met)).alias("_kinds")).where(F.size("_kinds") > 0)


def _spans(rule: Rule, number: int) -> Column:
    """Matches of a rule in ``text``, left to right without overlap: start, number of the rule, end (in code points)."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    judged = F.regexp_extract_all("text", pattern, F.lit(rule.group))
    between = F.split("text", rule.pattern, -1)
    # the text between matches and the matches take turns, so their lengths add up to the places
    sizes = F.zip_with(F.transform(between, F.length), F.arrays_zip(F.transform(matches, F.length).alias("size"), F.transform(judged, F.length).alias("judged")),
                       lambda gap, m: F.struct(gap.alias("gap"), m["size"].alias("size"), m["judged"].alias("judged")))
    none = F.array().cast("array<struct<start:int,rule:int,end:int,judged:int>>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def add(a: Column, m: Column) -> Column:
        begin = a["at"] + m["gap"]
        end = begin + F.coalesce(m["size"], F.lit(0))
        one = F.struct(begin.alias("start"), F.lit(number).alias("rule"), end.alias("end"), F.coalesce(m["judged"], F.lit(-1)).alias("judged"))
        return F.struct(end.alias("at"), F.concat(a["found"], F.array(one)).alias("found"))

    found = F.aggregate(sizes, start, add)["found"]
    return F.transform(F.filter(found, lambda x: x["judged"] >= rule.least), lambda x: F.struct(x["start"], x["rule"], x["end"]))


def find_secrets(documents: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``documents`` (doc_id unique, text, any others) with ``secrets``: an array of start, kind, end.

    Places count code points, ends excluded, ordered by start and then by the
    order of the rules.  Texts without secrets, null ones included, get an
    empty array.
    """
    others = [c for c in documents.columns if c != "secrets"]
    joined = documents.select(*others).join(_candidates(documents, rules), "doc_id", "left")
    none = F.array().cast("array<struct<start:int,rule:int,end:int>>")
    found = []
    for number, rule in enumerate(rules):
        # the index knows texts by their id, so those without one are all searched
        asked = F.array_contains("_kinds", rule.kind) | F.col("doc_id").isNull() if trigram_query(rule.pattern) else F.lit(True)
        found.append(F.when(asked & F.col("text").rlike(rule.pattern), _spans(rule, number)).otherwise(none))
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    named = F.transform(F.sort_array(F.concat(*found)), lambda x: F.struct(x["start"], F.get(kinds, x["rule"]).alias("kind"), x["end"]))
    return joined.select(*others, named.alias("secrets"))


def redact(found: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``found`` with each stretch of ``secrets`` in ``text`` replaced by ``mask``; overlapping ones share a mask."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))

    def hide(a: Column, s: Column) -> Column:
        before = F.when(s["start"] >= a["at"], F.concat(F.substring(F.col("text"), a["at"] + 1, s["start"] - a["at"]), F.lit(mask))).otherwise("")
        return F.struct(F.concat(a["text"], before).alias("text"), F.greatest(a["at"], s["end"]).alias("at"))

    done = F.aggregate("secrets", start, hide, lambda a: F.concat(a["text"], F.substring(F.col("text"), a["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, done).otherwise(F.col("text")))
