"""Secrets in texts, found through an inverted index of trigrams.

Each rule is a regular expression.  From it follows a Boolean trigram query: a
text can only match if it holds these trigrams.  The index lists, per trigram
that some rule asks for, the documents holding it.  Intersecting the lists gives
each rule's candidates, and only those are searched with the expression.  A rule
without mandatory trigrams, such as a run of hexadecimal digits, scans every text.

Only built-in DataFrame functions run on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from operator import and_, or_
from re import _constants as kind
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.llm.tables import read_table, stored, whole_text

# Alternatives of one literal passage that are written out before it counts as free text.
MOST_ALTERNATIVES = 64
WORD_BITS = 62


@dataclass(frozen=True)
class Rule:
    """``shortest`` applies to ``group`` of each match; shorter matches are dropped after matching."""

    name: str
    pattern: str
    group: int = 0
    shortest: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Key formats with a fixed opening, published by their issuers or by standards.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _literals(items) -> set[str] | None:
    """Every string the items can match, or None if there are many."""
    found = {""}
    for op, arg in items:
        if op is kind.LITERAL:
            more = {chr(arg)}
        elif op is kind.IN and all(o is kind.LITERAL for o, _ in arg):
            more = {chr(c) for _, c in arg}
        elif op is kind.SUBPATTERN:
            more = _literals(arg[3])
        elif op is kind.BRANCH:
            parts = [_literals(branch) for branch in arg[1]]
            more = None if None in parts else set().union(*parts)
        elif op is kind.MAX_REPEAT and arg[1] == 1:
            more = _literals(arg[2])
            more = more and more | ({""} if arg[0] == 0 else set())
        else:
            more = None
        if more is None or len(found) * len(more) > MOST_ALTERNATIVES:
            return None
        found = {a + b for a, b in product(found, more)}
    return found


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """What a match needs: of each listed set, all trigrams of at least one member (lower case).

    An empty list means that the pattern has no mandatory trigram.
    """
    query, run = [], []

    def close() -> None:
        texts = _literals(run) or {""}
        if min(map(len, texts)) >= 3:
            needs = {frozenset(t.lower()[i:i + 3] for i in range(len(t) - 2)) for t in texts}
            query.append({n for n in needs if not any(other < n for other in needs)})
        run.clear()

    for item in _parser.parse(pattern):
        if _literals([*run, item]) is None:
            close()
            if _literals([item]) is None:
                continue
        run.append(item)
    close()
    return query


def trigram_postings(docs: DataFrame, trigrams: Sequence[str], id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The inverted index (trigram, id), for the given trigrams in lower case."""
    text = F.lower(whole_text(F.col(text_col)))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("text", t))
    return (docs.select(F.col(id_col).alias("id"), text.alias("text"))
            .select("id", F.explode(held).alias("trigram")).select("trigram", "id"))


def candidates(postings: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(id, rules): the rules whose trigram query the document's postings satisfy.

    The lists are intersected by setting one bit per trigram, ``WORD_BITS`` to a number, for every document they name.
    """
    queries = {r.name: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({t for q in queries.values() for s in q for a in s for t in a})
    place = F.array_position(F.array(*map(F.lit, trigrams)), F.col("trigram")) - 1
    words = range(0, len(trigrams), WORD_BITS)
    numbered = postings.withColumn("place", place)
    bits = [F.bit_or(F.when(F.col("place").between(w, w + WORD_BITS - 1),
                            F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("place") - w).cast("int")))).alias(f"bits{w}")
            for w in words]

    def holds(query: list[set[frozenset[str]]]) -> Column:
        return reduce(and_, [reduce(or_, [has_all(a) for a in alternatives]) for alternatives in query])

    def has_all(needed: frozenset[str]) -> Column:
        places = [trigrams.index(t) for t in needed]
        masks = {w: sum(1 << (p - w) for p in places if w <= p < w + WORD_BITS) for w in words}
        return reduce(and_, [F.coalesce(F.col(f"bits{w}").bitwiseAND(F.lit(m)) == m, F.lit(False))
                             for w, m in masks.items() if m])

    matched = F.array_compact(F.array(*[F.when(holds(q), F.lit(n)) for n, q in queries.items()]))
    return numbered.groupBy("id").agg(*bits).select("id", matched.alias("rules")).where(F.size("rules") > 0)


def _spans(text: Column, rule: Rule) -> Column:
    """The rule's leftmost non-overlapping matches as an array of (start, name, end), in code points.

    Splitting at the matches gives the passages between them; adding up lengths gives the positions.
    """
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    parts = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("whole"), checked.alias("checked"))
    none = F.array().cast("array<struct<start:int,name:string,end:int>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["whole"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rule.name).alias("name"), end.alias("end")))
        good = F.coalesce(F.char_length(part["checked"]) >= max(rule.shortest, 1), F.lit(False))
        return F.struct(end.alias("at"), F.when(good, F.concat(state["found"], span)).otherwise(state["found"]).alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])
    return F.when(F.rlike(text, F.lit(rule.pattern)), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per input row: id and ``spans``, an array of (start, name, end) in order of start, then rule.

    Null and empty texts have no spans.  Rows that share an id share candidates, and each is then searched by its own text.
    Other columns are not read.  An empty table gives an empty result.
    """
    queries = {r.name: trigram_query(r.pattern) for r in rules}
    wanted = sorted({t for q in queries.values() for s in q for a in s for t in a})
    texts = docs.select(F.col(id_col).alias("__id"), whole_text(F.col(text_col)).alias("__text"))
    found = stored(candidates(trigram_postings(docs, wanted, id_col, text_col), rules), "secret-candidates")
    joined = texts.join(found, texts["__id"].eqNullSafe(found["id"]), "left")
    empty = F.array().cast("array<struct<start:int,name:string,end:int>>")
    parts = [F.when(F.coalesce(F.array_contains("rules", r.name), F.lit(False)), _spans(F.col("__text"), r)).otherwise(empty)
             if queries[r.name] else _spans(F.col("__text"), r) for r in rules]
    rank = F.create_map(*[x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))])
    keyed = F.transform(F.concat(*parts), lambda s: F.struct(s["start"].alias("start"), rank[s["name"]].alias("rank"),
                                                             s["name"].alias("name"), s["end"].alias("end")))
    ordered = F.transform(F.array_sort(keyed), lambda s: F.struct(s["start"], s["name"], s["end"]))
    return joined.select(F.col("__id").alias(id_col), ordered.alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest for the base rules, and all spans as kind:start:end."""
    found = find_secrets(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["name"].isin([r.name for r in BASE_RULES]))

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["name"] == name)).cast("long").alias(f"n_{name}")

    return found.select("doc_id", *[count(r.name) for r in BASE_RULES], F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
