"""Language identification for mixed-language text.

A text is cut into words. The script of a word (a code-point range) narrows
the candidate languages, character trigrams score each candidate, and a
Viterbi pass with a penalty for switching labels spans of one language. The
document's language is the one that covers most letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.session import table_path

UNDETERMINED = "und"
BUCKETS = 1 << 16
# First code point of each script range; a range lasts until the next start.
SCRIPT_STARTS = np.array([
    0x0000,  # Latin
    0x0370,  # Greek
    0x0400,  # Cyrillic
    0x0530,  # Armenian
    0x0590,  # Hebrew
    0x0600,  # Arabic
    0x0900,  # Indic scripts
    0x0E00,  # Thai and Lao
    0x0F00,  # Tibetan, Burmese, Georgian, Ethiopic and Khmer
    0x1E00,  # Latin, extended
    0x1F00,  # Greek, extended
    0x2000,  # symbols
    0x3040,  # Japanese kana
    0x3100,  # Han ideographs
    0xAC00,  # Hangul
    0xD7B0,  # other
])
LATIN_EXTENDED = 9
OUT_OF_SCRIPT = -60.0
SPAN_TYPE = "array<struct<lang:string,begin:int,end:int>>"
RESULT_TYPE = f"struct<lang:string,score:double,spans:{SPAN_TYPE}>"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@cache
def _lower_case() -> np.ndarray:
    """For every code point, its lower-case form where that is one code point."""
    return np.fromiter((ord(x) if len(x := chr(i).lower()) == 1 else i for i in range(0x110000)), np.uint32, 0x110000)


def _trigrams(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigram at each letter, where words start among those letters,
    each word's begin and end in the text, and its script."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
    letter = _letters()[points]
    points = np.where(letter, _lower_case()[points], 32).astype(np.uint64)
    at = np.flatnonzero(letter)
    gram = (points[at - 1] * np.uint64(0x9E3779B1) + points[at]) * np.uint64(0x85EBCA77) + points[at + 1]
    gram = (gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
    starts = np.flatnonzero(~letter[at - 1])
    ends = at[np.append(starts[1:], len(at)) - 1] if len(at) else at
    return gram.astype(np.int64), starts, at[starts] - 1, ends, _script(points[at[starts]])


def _script(first: np.ndarray) -> np.ndarray:
    found = np.searchsorted(SCRIPT_STARTS, first, side="right") - 1
    return np.where(found == LATIN_EXTENDED, 0, found)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` is log P(trigram bucket | language); ``scripts`` tells
    which script ranges each language is written in."""

    languages: tuple[str, ...]
    weights: np.ndarray
    scripts: np.ndarray
    switch_penalty: float = 14.0

    def spans(self, text: str | None) -> tuple[list[tuple[int, int, int]], float]:
        """(language number, begin, end) of each span of ``text``, and the share of
        its letters in a script that some known language uses."""
        if not text:
            return [], 0.0
        gram, starts, begins, ends, script = _trigrams(text)
        if not len(starts):
            return [], 0.0
        readable = 1.0
        scores = np.add.reduceat(self.weights[gram], starts, axis=0)
        allowed = self.scripts[script]
        if not allowed.all():
            # A script that no known language uses says nothing about any of them.
            scores = np.where(allowed, scores, OUT_OF_SCRIPT + scores.min(1, keepdims=True))
            scores[~allowed.any(1)] = 0
            readable = float((ends - begins)[allowed.any(1)].sum() / (ends - begins).sum())
        path = best_path(scores, self.switch_penalty)
        cuts = np.append(0, np.flatnonzero(np.diff(path)) + 1)
        lasts = np.append(cuts[1:], len(path)) - 1
        return [(int(path[a]), int(begins[a]), int(ends[b])) for a, b in zip(cuts, lasts, strict=True)], readable

    def identify(self, text: str | None) -> dict:
        spans, readable = self.spans(text)
        if not spans:
            return {"lang": UNDETERMINED, "score": 0.0, "spans": []}
        covered = np.zeros(len(self.languages))
        for language, begin, end in spans:
            covered[language] += end - begin
        best = int(covered.argmax())
        return {"lang": self.languages[best], "score": readable * float(covered[best] / covered.sum()),
                "spans": [{"lang": self.languages[k], "begin": b, "end": e} for k, b, e in spans]}


def best_path(scores: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi path over per-word ``scores`` (words x languages) where each
    change of language costs ``penalty``."""
    best = int(scores.sum(0).argmax())
    if scores.shape[1] == 1:
        return np.zeros(len(scores), np.int64)
    # What leaving the best single language gains over any stretch; when no
    # stretch pays for one switch, the constant path is optimal.
    gain = np.append(0.0, np.cumsum(np.delete(scores, best, 1).max(1) - scores[:, best]))
    if (gain - np.minimum.accumulate(gain)).max() <= penalty:
        return np.full(len(scores), best)
    back = np.empty(scores.shape, np.int32)
    same = np.arange(scores.shape[1])
    total = np.zeros(scores.shape[1])
    for t, row in enumerate(scores):
        top = int(total.argmax())
        stay = total >= total[top] - penalty
        back[t] = np.where(stay, same, top)
        total = np.where(stay, total, total[top] - penalty) + row
    path = np.empty(len(scores), np.int64)
    state = int(total.argmax())
    for t in range(len(scores) - 1, -1, -1):
        path[t] = state
        state = back[t, state]
    return path


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    sample_docs: int = 2_000) -> LanguageModel:
    """Fit trigram profiles on a random sample of about ``sample_docs`` labelled
    texts of each language, so that rare languages are learnt too. Rows without
    text or language are ignored."""
    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    shares = {r["lang"]: min(1.0, sample_docs / r["n"]) for r in known.groupBy(F.col(lang).alias("lang")).agg(F.count("*").alias("n")).collect()}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams: dict[str, np.ndarray] = {}
        scripts: dict[str, np.ndarray] = {}
        for batch in batches:
            for body, language in zip(batch["body"], batch["language"], strict=True):
                gram, _, _, _, script = _trigrams(body)
                if len(gram):
                    grams[language] = grams.get(language, 0) + np.bincount(gram, minlength=BUCKETS)
                    scripts[language] = scripts.get(language, 0) + np.bincount(script, minlength=len(SCRIPT_STARTS))
        for language, seen in grams.items():
            for kind, counts in (("gram", seen), ("script", scripts[language])):
                used = np.flatnonzero(counts)
                yield pd.DataFrame({"language": language, "kind": kind, "bucket": used, "n": counts[used]})

    # At most BUCKETS + len(SCRIPT_STARTS) rows per language reach the driver.
    counts = (known.sampleBy(lang, shares, seed=17).select(F.col(text).alias("body"), F.col(lang).alias("language"))
              .mapInPandas(count, "language string, kind string, bucket int, n long")
              .groupBy("language", "kind", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = tuple(sorted(counts["language"].unique()))
    if not languages:
        return LanguageModel((UNDETERMINED,), np.zeros((BUCKETS, 1), np.float32), np.ones((len(SCRIPT_STARTS), 1), bool))
    number = counts["language"].map({x: k for k, x in enumerate(languages)}).to_numpy()
    seen = np.zeros((BUCKETS, len(languages)))
    scripts = np.zeros((len(SCRIPT_STARTS), len(languages)))
    for table, kind in ((seen, "gram"), (scripts, "script")):
        own = (counts["kind"] == kind).to_numpy()
        table[counts["bucket"].to_numpy()[own], number[own]] = counts["n"].to_numpy()[own]
    weights = np.log((seen + 0.5) / (seen.sum(0) + 0.5 * BUCKETS))
    return LanguageModel(languages, weights.astype(np.float32), scripts >= 0.01 * scripts.sum(0))


def identify_language(text: Column, model: LanguageModel) -> Column:
    """Struct of the text's language, the share of its letters in that
    language, and its spans (character offsets, end exclusive). Letters in a script
    that was not learnt count for no language. Null texts and
    texts without a letter get ``und``, score 0 and no spans."""

    @F.arrow_udf(RESULT_TYPE)
    def identify(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(
            pa.struct([("lang", pa.string()), ("begin", pa.int32()), ("end", pa.int32())])))])
        return pa.array((model.identify(x.as_py()) for x in texts), kind)

    return identify(text)


def training_rows(docs: DataFrame) -> DataFrame:
    """Two thirds of the documents, by a checksum of their id, for learning."""
    return docs.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from two thirds of them.

    One row per document. ``held_out`` marks the third that was not learnt
    from; ``score`` is the share of letters in the predicted language.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    found = identify_language(F.col("text"), learn_languages(training_rows(docs)))
    return docs.select(
        "doc_id", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"), found.alias("found"),
    ).select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")


# The least share of a text's letters in its language. Texts in several known
# languages reach it; it's not reached in a script that no known language uses.
LEAST_SHARE = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without text or letters
    and those in a script that was not learnt."""
    return docs.where(identify_language(F.col("text"), learn_languages(training_rows(docs)))["score"] >= LEAST_SHARE)
