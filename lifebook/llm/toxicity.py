"""Toxicity of texts, scored by a weighted grammar of clauses.

Five small transducers read a clause word by word: insults, threats, targets,
negation and reported speech.  They are composed into one automaton whose state
remembers what the clause has shown so far, and whose output at the clause's end
is the kind of attack it makes: plain, aimed at somebody, denied, reported or a
threat.  A document's score is a logistic function of how many clauses of each
kind it holds, so a single word counts by the clause around it.

The insults and the weights are learned from labelled documents.  Insults are
words or word stems found in toxic documents and hardly anywhere else.  Learning
reads a bounded sample of the labelled rows; scoring reads every text whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.llm.tables import read_table, stored, whole_text

# Labelled rows that a model is learned from, at most; taken in order of a hash of the id.
SAMPLE_ROWS = 20_000
MOST_INSULTS = 5_000
# A learned insult occurs in this share of toxic documents and this many at least, and rarely in clean ones.
LEAST_SHARE, LEAST_DOCUMENTS, MOST_CLEAN = 0.015, 5, 0.05
STEMS = (4, 5, 6, 7)

INSULTS = ("idiot", "moron", "stupid", "worthless", "pathetic", "scum", "loser", "disgusting")
THREATS = ("kill you", "hurt you", "destroy you", "beat you", "find you", "burn you", "make you pay")
TARGETS = ("you", "your", "he", "she", "they", "them", "tu", "vous", "du", "sie", "ihr", "ustedes")
NEGATIONS = ("not", "never", "no", "nobody", "isn't", "aren't", "nicht", "kein", "keine", "pas", "jamais", "nunca")
REPORTS = ("said", "says", "called", "quoted", "wrote", "reported", "sagte", "dit", "dijo")
KINDS = ("plain", "aimed", "denied", "reported", "threat")
# Weights before any labels are seen: an intercept, then one per kind of clause.
BELIEF = (-3.0, 3.5, 4.0, 1.0, 1.0, 4.0)
MOST_COUNTED = 3

WORDS = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n]")


def _composed() -> dict[tuple[tuple[bool, bool, bool, str], str], tuple[bool, bool, bool, str]]:
    """The product of the five transducers: (state, symbol) -> state.

    A state holds whether negation, reporting and a target were seen, and the worst attack so far.
    """
    flags = [(n, r, t) for n in (False, True) for r in (False, True) for t in (False, True)]
    table = {}
    for negated, reported, aimed in flags:
        for attack in ("", "insult", "threat"):
            state = (negated, reported, aimed, attack)
            table[state, "negation"] = (True, reported, aimed, attack)
            table[state, "report"] = (negated, True, aimed, attack)
            table[state, "target"] = (negated, reported, True, attack)
            table[state, "insult"] = (negated, reported, aimed, attack or "insult")
            table[state, "threat"] = (negated, reported, aimed, "threat")
    return table


GRAMMAR = _composed()
START = (False, False, False, "")


def _kind(state: tuple[bool, bool, bool, str]) -> str:
    """The final output of a clause that ends in ``state`` with an attack."""
    negated, reported, aimed, attack = state
    if reported:
        return "reported"
    if negated:
        return "denied"
    return "threat" if attack == "threat" else "aimed" if aimed else "plain"


@dataclass(frozen=True)
class Grammar:
    """Insults (a trailing * marks a stem) and the weights of an intercept and each kind of clause."""

    insults: tuple[str, ...] = INSULTS
    weights: tuple[float, ...] = BELIEF


class Reader:
    """Finds the attacks in a text and runs the grammar over the clauses that hold them."""

    def __init__(self, grammar: Grammar):
        self.weights = np.array(grammar.weights)
        self.finder = ahocorasick.Automaton()
        for term, symbol in [*((t, "threat") for t in THREATS), *((t, "insult") for t in grammar.insults)]:
            self.finder.add_word(term.rstrip("*"), (len(term.rstrip("*")), term.endswith("*"), symbol))
        self.finder.make_automaton()
        self.symbols = {w: s for words, s in ((TARGETS, "target"), (NEGATIONS, "negation"), (REPORTS, "report")) for w in words}

    def clauses(self, text: str) -> Counter[str]:
        """How many clauses of each kind attack somebody or something."""
        text, attacks = text.lower(), {}
        for last, (size, stem, symbol) in self.finder.iter(text):
            start, end = last + 1 - size, last + 1
            if (start and text[start - 1].isalpha()) or (not stem and text[end:end + 1].isalpha()):
                continue
            attacks[start] = symbol
        found, done = Counter(), 0
        for start in sorted(attacks):
            if start < done:
                continue
            begin = max(done, *(text.rfind(c, done, start) + 1 for c in ".!?;:\n"))
            stop = CLAUSE_END.search(text, start)
            done = stop.end() if stop else len(text)
            state = START
            for word in WORDS.finditer(text, begin, done):
                symbol = attacks.get(word.start()) or self.symbols.get(word[0])
                if symbol:
                    state = GRAMMAR[state, symbol]
            found[_kind(state)] += 1
        return found

    def score(self, text: str) -> float:
        return float(probabilities(self.weights, [features(self.clauses(text))])[0])


def features(clauses: Counter[str]) -> list[int]:
    return [min(clauses[k], MOST_COUNTED) for k in KINDS]


def probabilities(weights: np.ndarray, rows: Sequence[Sequence[int]]) -> np.ndarray:
    values = np.hstack([np.ones((len(rows), 1)), np.array(rows, float).reshape(len(rows), len(KINDS))])
    return 1 / (1 + np.exp(-np.clip(values @ weights, -30, 30)))


def fit_weights(rows: Sequence[Sequence[int]], toxic: Sequence[int], count: Sequence[int], steps: int = 25) -> tuple[float, ...]:
    """Logistic weights by Newton's method, drawn towards ``BELIEF`` where the labels say little."""
    values = np.hstack([np.ones((len(rows), 1)), np.array(rows, float).reshape(len(rows), len(KINDS))])
    toxic, count, belief = np.array(toxic, float), np.array(count, float), np.array(BELIEF)
    weights, pull = belief.copy(), np.eye(len(belief))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(values @ weights, -30, 30)))
        slope = values.T @ (toxic - count * p) - pull @ (weights - belief)
        curve = (values * (count * p * (1 - p))[:, None]).T @ values + pull
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return tuple(map(float, weights))


def _terms(text: Column) -> Column:
    """The text's distinct words, and their stems marked with *."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0)))

    def cut(size: int) -> Column:
        longer = F.filter(words, lambda w: F.char_length(w) > size)
        return F.transform(longer, lambda w: F.concat(F.substring(w, 1, size), F.lit("*")))

    return F.array_distinct(F.concat(words, *map(cut, STEMS)))


def learn_grammar(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Grammar:
    """A grammar learned from at most ``sample_rows`` labelled rows (doc_id, toxic).

    Rows with a null label are left out.  Without toxic rows the result is the built-in grammar.
    """
    chosen = (labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select(F.col("doc_id").alias("__id"), (F.col("toxic") > 0).alias("toxic"))
              .orderBy(F.xxhash64("__id"), "__id").limit(sample_rows))
    sample = stored(docs.join(F.broadcast(chosen), docs["doc_id"] == chosen["__id"])
                    .select(whole_text(docs["text"]).alias("text"), "toxic"), "labelled-texts")
    n_toxic = sample.where("toxic").count()
    least = max(LEAST_DOCUMENTS, math.ceil(LEAST_SHARE * n_toxic))
    frequent = (sample.where("toxic").select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("bad"))
                .where(F.col("bad") >= least).orderBy(F.desc("bad"), "term").limit(4 * MOST_INSULTS))
    frequent = stored(frequent, "frequent-terms")
    clean = (sample.where("NOT toxic").select(F.explode(_terms(F.col("text"))).alias("term"))
             .join(F.broadcast(frequent.select("term")), "term").groupBy("term").agg(F.count("*").alias("good")))
    rates = frequent.join(clean, "term", "left").na.fill(0, ["good"])
    insults = [r["term"] for r in rates.where(F.col("good") <= MOST_CLEAN * F.col("bad"))
               .orderBy(F.desc("bad"), "term").limit(MOST_INSULTS).collect()]
    innocent = {r["term"] for r in rates.where((F.col("good") > F.col("bad")) & F.col("term").isin(*INSULTS)).collect()}
    grammar = Grammar(tuple(dict.fromkeys([*insults, *(i for i in INSULTS if i not in innocent)])))
    seen = _matched(sample, grammar, ["toxic boolean"]).groupBy("toxic", *KINDS).count().collect()
    count, toxic = Counter(), Counter()
    for row in seen:
        key = tuple(row[k] for k in KINDS)
        count[key] += row["count"]
        toxic[key] += row["count"] * row["toxic"]
    return Grammar(grammar.insults, fit_weights(list(count), [toxic[k] for k in count], list(count.values())) if n_toxic else BELIEF)


def _matched(texts: DataFrame, grammar: Grammar, others: Sequence[str]) -> DataFrame:
    """``others`` (name and type) and, per kind, how many clauses of the column ``text`` match, up to the most that count."""
    shared = texts.sparkSession.sparkContext.broadcast(grammar)
    names = [o.split()[0] for o in others]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = Reader(shared.value)
        for batch in batches:
            found = pd.DataFrame([features(reader.clauses(t or "")) for t in batch["text"]], columns=list(KINDS))
            yield pd.concat([batch[names].reset_index(drop=True), found], axis=1)

    return texts.mapInPandas(read, ", ".join([*others, *(f"{k} int" for k in KINDS)]))


def score_toxicity(docs: DataFrame, grammar: Grammar, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, and ``score`` from 0 to 1, the probability that the text is toxic.

    Null and empty texts get the score of a text without any match.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    found = _matched(texts, grammar, [f"id {texts.schema['id'].dataType.simpleString()}"])
    total = F.lit(grammar.weights[0])
    for kind, weight in zip(KINDS, grammar.weights[1:]):
        total = total + F.col(kind) * F.lit(weight)
    return found.select(F.col("id").alias(id_col), (1 / (1 + F.exp(-total))).alias("score"))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score of every document by a grammar learned from the labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, learn_grammar(docs, labels))
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the texts scored 0.5 or more by a grammar learned from ``labels``; all columns stay."""
    grammar = docs.sparkSession.sparkContext.broadcast(learn_grammar(docs, labels))

    def toxic(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(grammar.value)
        for batch in texts:
            yield pd.Series([reader.score(t or "") >= 0.5 for t in batch], dtype=bool)

    return docs.where(~F.pandas_udf(toxic, "boolean")(F.col("text")))
