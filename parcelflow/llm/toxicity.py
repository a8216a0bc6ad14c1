"""Toxicity scoring with a weighted finite-state grammar over clauses.

Words are first classed (insult, threat, target, negation, reporting verb).
Small transducers then read a clause's classes in turn: one tells insults
that are negated, one those that are only reported, one those aimed at
somebody, and one turns threats with a target into attacks. They are composed
into a single machine, so each clause is read once, and what it puts out says
how much a matched word counts. Which words insult, and how strongly, is learnt
from labelled texts; word beginnings are learnt too, because many languages
inflect the rest of the word.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.labels import labelled_texts
from parcelflow.llm.steps import saved
from parcelflow.session import table_path

WORD = re.compile(r"\w+")
CLAUSE = re.compile(r"[.!?;:\n]+")
STEM_LENGTHS = (4, 5, 6)

# Classes of words and, in the machine's output, of matched words.
INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = "itynro"
NEGATED, REPORTED, AIMED = "NRA"
FACTORS = {INSULT: 1.0, AIMED: 1.3, THREAT: 0.5, NEGATED: 0.3, REPORTED: 0.5}

# Closed word classes of English, German, French and Spanish.
CLASSES = {
    TARGET: "you your youre u they them he she him her du dich dir ihr euch sie tu toi te vous usted ustedes ti",
    NEGATION: "not never isnt arent wasnt nicht kein keine nie pas jamais nunca jamás",
    REPORT: "said says called wrote quoted claimed sagte nannte schrieb dit disait appelé dijo llamó escribió",
    THREAT: "kill hurt destroy stab shoot töten umbringen schlagen tuer frapper matar golpear",
}
# Insults known without any labels, and their weight.
KNOWN_INSULTS = "idiot moron scum worthless stupid pathetic loser disgusting trash clown arschloch connard imbécil"
KNOWN_WEIGHT = 4.0


@dataclass(frozen=True)
class Transducer:
    """A deterministic transducer: ``arcs[state, symbol]`` is (next state,
    output symbol). Symbols without an arc pass unchanged and keep the state."""

    arcs: dict[tuple[int, str], tuple[int, str]]

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.arcs.get((state, symbol), (state, symbol))

    def states(self) -> set[int]:
        return {0} | {s for s, _ in self.arcs} | {s for s, _ in self.arcs.values()}

    def then(self, after: Transducer, alphabet: str) -> Transducer:
        """The machine that feeds this one's output to ``after``."""
        width = max(after.states()) + 1
        arcs = {}
        for a in self.states():
            for b in after.states():
                for symbol in alphabet:
                    next_a, middle = self.step(a, symbol)
                    next_b, out = after.step(b, middle)
                    arcs[a * width + b, symbol] = (next_a * width + next_b, out)
        return Transducer(arcs)


def clause_grammar() -> Transducer:
    """The composed machine that reads one clause's word classes."""
    symbols = INSULT + THREAT + TARGET + NEGATION + REPORT + OTHER
    negation = {(s, NEGATION): (3, NEGATION) for s in range(4)}  # holds for the next three words
    for s in (1, 2, 3):
        negation |= {(s, x): (s - 1, x) for x in symbols if x not in NEGATION + INSULT + THREAT}
        negation |= {(s, INSULT): (s - 1, NEGATED), (s, THREAT): (s - 1, OTHER)}
    reported = {(0, REPORT): (1, REPORT), (1, INSULT): (1, REPORTED), (1, THREAT): (1, OTHER)}
    aimed = {(0, TARGET): (1, TARGET), (1, INSULT): (1, AIMED)}
    threat = {(0, TARGET): (1, TARGET), (1, THREAT): (1, INSULT), (0, THREAT): (2, THREAT), (2, TARGET): (1, INSULT)}
    return Transducer(negation).then(Transducer(reported), symbols).then(
        Transducer(aimed), symbols).then(Transducer(threat), symbols)


@dataclass(frozen=True)
class ToxicityModel:
    """``words`` and ``stems`` give the weight of each learnt insult; a text's
    log-odds are ``bias`` plus the weights of its matched clauses."""

    words: dict[str, float]
    stems: dict[str, float]
    bias: float = -5.0
    grammar: Transducer = field(default_factory=clause_grammar)
    classes: dict[str, str] = field(default_factory=lambda: {w: k for k, ws in CLASSES.items() for w in ws.split()})

    def weight(self, word: str) -> float:
        return max(self.words.get(word, 0.0), *(self.stems.get(word[:k], 0.0) for k in STEM_LENGTHS))

    def clause_score(self, clause: str) -> float:
        state, total = 0, 0.0
        for word in WORD.findall(clause):
            weight = self.weight(word)
            symbol = INSULT if weight else self.classes.get(word, OTHER)
            state, out = self.grammar.step(state, symbol)
            total += FACTORS.get(out, 0.0) * (weight or KNOWN_WEIGHT * (symbol == THREAT or out == INSULT))
        return total

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic; low for null or empty texts."""
        lowered = (text or "").lower()
        seen = set(WORD.findall(lowered))
        hit = not seen.isdisjoint(self.words) or any(
            w[:4] in self.stems or w[:5] in self.stems or w[:6] in self.stems for w in seen)
        total = self.bias
        if hit or not seen.isdisjoint(THREATS):
            total += sum(map(self.clause_score, CLAUSE.split(lowered)))
        return 1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, total))))


THREATS = frozenset(CLASSES[THREAT].split())


def _patterns(text: str) -> set[str]:
    """Words and word beginnings (marked ``*``) of a text."""
    words = set(WORD.findall(text.lower()))
    return words | {f"{w[:k]}*" for w in words for k in STEM_LENGTHS if len(w) > k}


def learn_toxicity(labelled: DataFrame, text: str = "text", label: str = "toxic", evidence: float = 30.0,
                   purity: float = 0.9) -> ToxicityModel:
    """Learn insults from labelled texts (1 toxic, 0 clean), each text once.

    A word or word beginning is learnt if at least ``purity`` of the texts that
    have it are toxic and the log-likelihood ratio against chance reaches
    ``evidence``. Null texts and labels are left out. ``labelled`` is read whole,
    and what is counted grows with it, so pass a bounded table.
    """
    known = saved(labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull()).select(
        F.col(text).alias("body"), F.col(label).cast("int").alias("toxic")).distinct())
    sizes = dict(map(tuple, known.groupBy("toxic").agg(F.count("*")).collect()))
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    words = dict.fromkeys(KNOWN_INSULTS.split(), KNOWN_WEIGHT)
    stems: dict[str, float] = {}
    if not n_toxic or not n_clean:
        return ToxicityModel(words, stems)
    base = n_toxic / (n_toxic + n_clean)

    def counts(toxic: int, wanted: frozenset[str] | None, least: float) -> dict[str, int]:
        def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found: Counter[str] = Counter()
            for body in (b for batch in batches for b in batch["body"]):
                patterns = _patterns(body)
                found.update(patterns if wanted is None else patterns & wanted)
            if found:
                yield pd.DataFrame({"pattern": list(found), "n": list(found.values())})

        rows = known.where(F.col("toxic") == toxic).select("body").mapInPandas(count, "pattern string, n long")
        return dict(map(tuple, rows.groupBy("pattern").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect()))

    # A pattern in fewer toxic texts can't reach the evidence, even if no clean text has it.
    toxic = counts(1, None, evidence / (2 * math.log(1 / base)))
    clean = counts(0, frozenset(toxic), 1)
    for pattern, t in toxic.items():
        c = clean.get(pattern, 0)
        rate = t / (t + c)
        if rate < max(purity, base):
            continue
        ratio = 2 * (t * math.log(rate / base) + (c * math.log((1 - rate) / (1 - base)) if c else 0.0))
        if ratio >= evidence:
            # Two more clean texts are assumed, so that rare words weigh less.
            weight = min(6.0, math.log(t / n_toxic) - math.log((c + 2) / (n_clean + 2)))
            (stems if pattern.endswith("*") else words)[pattern.rstrip("*")] = max(weight, 0.0, words.get(pattern, 0.0))
    return ToxicityModel(words, stems)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability (0 to 1) that each text is toxic, from its whole length."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array((model.score(x.as_py()) for x in texts), pa.float64())

    return score(text)


def learnt_from(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """The model learnt from a bounded sample of labelled documents. A fifth of
    all documents, by a checksum of their id, is left out of it."""
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "toxic").where(
        F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    return learn_toxicity(labelled_texts(docs, labels.where("toxic is not null")))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. ``held_out`` marks the fifth whose labels
    were not learnt from; ``predicted`` is 1 from a score of 0.5 on."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    score = toxicity_score(F.col("text"), learnt_from(spark, docs, data_dir))
    return docs.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
                       score.alias("score")).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Drop documents that score ``threshold`` or more."""
    return docs.where(toxicity_score(F.col("text"), learnt_from(spark, docs, data_dir)) < threshold)
