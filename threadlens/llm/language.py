"""Language of a text: first its family, then the language within the family.

Both levels use one-versus-one linear support vector machines over hashed letter
trigrams. Learning uses a bounded sample of labelled rows; prediction reads whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.frames import fold, store

# Languages that are close to each other; any other language is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb", "fy"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc", "la"),
    "slavic": ("ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "cs", "sk", "pl"),
    "baltic": ("lt", "lv"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indo-aryan": ("hi", "ur", "bn", "mr", "ne", "pa", "gu"),
    "semitic": ("ar", "he", "mt"),
}
SIZE_BITS = 11
SIZE = 1 << SIZE_BITS
PIECE_BYTES = 1 << 20
# ASCII letters in lower case, bytes of other characters as they are, and a space for the rest.
LETTERS = np.array([b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint32)


def trigram_profiles(texts: list[bytes]) -> np.ndarray:
    """A row per text of unit length: square roots of the hashed trigrams' shares."""
    out = np.zeros((len(texts), SIZE), np.float32)
    for i, text in enumerate(texts):
        for at in range(0, len(text), PIECE_BYTES):
            codes = LETTERS[np.frombuffer(text, np.uint8)[at:at + PIECE_BYTES + 2]]
            if len(codes) > 2:
                grams = codes[:-2] | codes[1:-1] << 8 | codes[2:] << 16
                places = grams * np.uint32(2654435761) >> np.uint32(32 - SIZE_BITS)
                out[i] += np.bincount(places, minlength=SIZE)
    return np.sqrt(out / np.maximum(out.sum(1, keepdims=True), 1))


@dataclass
class Duels:
    """One-versus-one machines: row i of ``weights`` is positive for the first of ``pairs[i]``."""

    names: list[str]
    pairs: list[tuple[int, int]]
    weights: np.ndarray
    bias: np.ndarray

    def decide(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the winner of each row by summed margins, and its weakest duel's probability."""
        margins = profiles @ self.weights.T + self.bias
        total, weakest = np.zeros((len(profiles), len(self.names))), np.full((len(profiles), len(self.names)), np.inf)
        for k, (a, b) in enumerate(self.pairs):
            for name, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                total[:, name] += np.clip(margin, -1, 1)
                weakest[:, name] = np.minimum(weakest[:, name], margin)
        best = total.argmax(1)
        return best, 1 / (1 + np.exp(-2 * np.clip(weakest[np.arange(len(best)), best], -20, 20)))


def _fit_duels(rows: DataFrame, label: str, names: list[str]) -> Duels:
    pairs = list(combinations(range(len(names)), 2))
    weights, bias = np.zeros((len(pairs), SIZE)), np.zeros(len(pairs))
    for k, (a, b) in enumerate(pairs):
        two = rows.where(F.col(label).isin(names[a], names[b])).select(
            (F.col(label) == names[a]).cast("double").alias("label"), "features")
        model = LinearSVC(maxIter=25, regParam=1e-4, standardization=False).fit(two)
        weights[k], bias[k] = model.coefficients.toArray(), model.intercept
    return Duels(names, pairs, weights, bias)


def family_of(lang: str) -> str:
    """The family of a language code such as ``de`` or ``de-AT``."""
    base = re.split("[-_]", lang.lower())[0]
    return next((f for f, members in FAMILIES.items() if base in members), lang)


@dataclass
class LanguageModel:
    families: Duels
    languages: dict[str, Duels]

    def predict(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and score (0 to 1) of each row."""
        family, score = self.families.decide(profiles)
        langs = np.empty(len(profiles), object)
        for i, name in enumerate(self.families.names):
            if len(rows := np.flatnonzero(family == i)):
                duels = self.languages[name]
                best, sure = duels.decide(profiles[rows])
                langs[rows], score[rows] = np.array(duels.names, object)[best], np.minimum(score[rows], sure)
        return langs, score


def _profile_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
            profiles = trigram_profiles(part.column(1).to_pylist())
            flat = pa.array(profiles.ravel().astype(np.float64))
            offsets = pa.array(np.arange(len(profiles) + 1, dtype=np.int32) * SIZE)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.ListArray.from_arrays(offsets, flat)], ["lang", "profile"])


def fit_languages(
    labelled: DataFrame, rows_per_language: int = 1500, text_col: str = "text", lang_col: str = "lang",
) -> LanguageModel | None:
    """Learn from about ``rows_per_language`` different texts of each language, chosen by their hash.

    A language with fewer gives all of them, and copies of a text count once. Rows with a null
    text or language are left out; None if no row is left.
    """
    rows = labelled.select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash")).where(
        "lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.select("lang", "hash").distinct().groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, rows_per_language / n))])
    chosen = rows.where(F.pmod("hash", F.lit(1_000_000)) < shares[F.col("lang")] * 1_000_000).dropDuplicates(["lang", "hash"])
    profiles = store(
        chosen.select("lang", F.col("text").cast("binary")).mapInArrow(_profile_rows, "lang string, profile array<double>"),
        "language-profiles")
    found = sorted(r["lang"] for r in profiles.select("lang").distinct().collect())
    members: dict[str, list[str]] = {}
    for lang in found:
        members.setdefault(family_of(lang), []).append(lang)
    names = F.create_map(*[F.lit(x) for lang in found for x in (lang, family_of(lang))]) if found else F.lit(None)
    rows = profiles.select("lang", names[F.col("lang")].alias("family"), array_to_vector("profile").alias("features"))
    return LanguageModel(
        _fit_duels(rows, "family", sorted(members)),
        {family: _fit_duels(rows, "lang", langs) for family, langs in members.items()}) if found else None


def predict_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score) of every row; ``und`` with score 0 for a null text, a text
    without letters, or where there is no model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = part.column(1).to_pylist()
                named = np.array([model is not None and any(map(str.isalpha, t or "")) for t in texts], bool)
                langs, scores = np.full(len(texts), "und", object), np.zeros(len(texts))
                if named.any():
                    langs[named], scores[named] = model.predict(
                        trigram_profiles([t.encode("utf-8", "replace") for t, ok in zip(texts, named) if ok]))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(langs, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "doc_id long, lang_pred string, score double")


def identify_languages(docs: DataFrame, folds: int = 3, held_out: int = 1) -> DataFrame:
    """(doc_id, held_out, lang_pred, score): learn from all folds of ``docs`` but one, predict all rows.

    Only ``text`` is seen by a prediction; ``lang`` is read from the other folds alone. A row
    with a null id teaches nothing and is not held out.
    """
    part = fold("doc_id", folds)
    model = fit_languages(docs.where((part >= 0) & (part != held_out)))
    predicted = predict_languages(docs, model)
    return predicted.select("doc_id", (fold("doc_id", folds) == held_out).alias("held_out"), "lang_pred", "score")
