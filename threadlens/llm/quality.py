"""Quality score of whole texts, learned from pairs of a better and a worse document.

Bradley-Terry: each document has a worth, linear in a few text statistics, and the
log-odds that one document is preferred over another are the difference of their
worths. So the weights are a logistic regression on feature differences without an
intercept. The worth below which a document is rejected is the quantile that leaves as
many labelled documents below it as are labelled poor.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.frames import fold, free_name, store
from threadlens.operators.numbering import number_rows

# The score that a document at the threshold gets; lower scores mean rejection.
CUT = 0.3
MARK_AFTER_LETTER = re.compile(rb"[^\W\d_][^\w\s.,;:'\x80-\xff-]+(?=\s|$)")
BYTE_CLASSES = {
    "upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "space": (9, 10, 11, 12, 13, 32),
    "stops": b".,;:'\"!?()-", "marks": b"#$%&*+/<=>@[\\]^_`{|}~", "control": (*range(9), *range(14, 32), 127),
}
CLASS_TABLE = np.array([[b in members for b in range(256)] for members in BYTE_CLASSES.values()], float).T
FEATURES = len(BYTE_CLASSES) + 7


def text_statistics(text: bytes) -> np.ndarray:
    """Logarithms of shares that tell prose from junk, over the whole text."""
    size = max(len(text), 1)
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ CLASS_TABLE / size
    words = text.split()
    n = max(len(words), 1)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    more = [
        sum(map(eq, words, words[1:])) / n,
        len(set(words)) / n ** 0.8,
        lengths.sum() / n / 10,
        (lengths > 25).mean() if words else 0.0,
        sum(1 for _ in MARK_AFTER_LETTER.finditer(text)) / n,
        text.count(b"!") / n,
        1 / n,
    ]
    return np.log(np.concatenate([shares, more]) + 1e-3)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = [text_statistics(x.as_py() or b"") for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(values, pa.list_(pa.float64())), batch.column(2)], ["good", "values", "seed"])


@dataclass
class QualityModel:
    """Worth of a text is ``weights`` times its statistics; ``threshold`` is the worth at ``CUT``."""

    weights: np.ndarray
    threshold: float

    def score(self, text: bytes) -> float:
        """0 to 1, higher for better texts; at least ``CUT`` for texts to keep."""
        logit = float(self.weights @ text_statistics(text)) - self.threshold + np.log(CUT / (1 - CUT))
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def exact_quantile(rows: DataFrame, column: str, share: float) -> float:
    """The interpolated quantile of all rows, found by one distributed sort.

    Other columns of ``rows`` order equal values, so that many of them can be split over tasks.
    """
    place = share * (rows.count() - 1)
    near = number_rows(rows, [column, *[c for c in rows.columns if c != column]], "place").where(
        F.col("place").isin(math.floor(place), math.ceil(place))).orderBy("place").collect()
    low, high = near[0][column], near[-1][column]
    return low + (high - low) * (place - math.floor(place))


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 8000, pair_groups: int = 100,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
) -> QualityModel:
    """Learn weights from about ``max_rows`` labelled documents, chosen by a hash of their id.

    Each label gives up to half of them, so rare poor documents are all used. The threshold comes from all labelled documents.

    ``labels`` has 1 for good and 0 for poor documents; other values and nulls are left
    out. The chosen rows are dealt over ``pair_groups`` groups (fewer if a label is rare), and every
    good document of a group is compared with every poor one of it. Without both kinds the model
    gives every text the same score, above ``CUT`` unless all labels are 0.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good")).where(
        "good in (0, 1) and id is not null")
    sizes = {r["good"]: r["count"] for r in known.groupBy("good").count().collect()}
    good_share, poor_share = (min(1.0, max_rows / 2 / sizes.get(label, 1)) for label in (1, 0))
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * F.when(F.col("good") == 1, good_share).otherwise(poor_share))
    good_rows, poor_rows = (min(sizes.get(label, 0), max_rows / 2) for label in (1, 0))
    groups = max(1, round(pair_groups * good_rows * poor_rows / (max_rows / 2) ** 2))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    # The sample is bounded by max_rows, so it may be sent to every executor.
    rows = store(
        texts.join(F.broadcast(chosen), "id").select("good", "text", F.xxhash64("id", F.lit(1)).alias("seed"))
        .mapInArrow(_statistics, "good int, values array<double>, seed long")
        .withColumn("part", F.pmod("seed", F.lit(groups))), "quality-sample")
    good, poor = rows.where("good = 1"), rows.where("good = 0")
    flip = F.pmod(F.xxhash64("g_seed", "p_seed"), F.lit(2))
    pairs = store(
        good.select("part", F.col("values").alias("g"), F.col("seed").alias("g_seed"))
        .join(poor.select("part", F.col("values").alias("p"), F.col("seed").alias("p_seed")), "part")
        .select((1 - flip).cast("double").alias("label"),
                F.zip_with("g", "p", lambda a, b: (a - b) * (1 - 2 * flip)).alias("difference")), "quality-pairs")
    if pairs.select("label").distinct().count() < 2:
        return QualityModel(np.zeros(FEATURES), 1.0 if good.isEmpty() and not poor.isEmpty() else -1.0)
    fitted = LogisticRegression(fitIntercept=False, regParam=1e-3, maxIter=50).fit(
        pairs.select("label", array_to_vector("difference").alias("features")))
    weights = fitted.coefficients.toArray()

    @F.arrow_udf("double")
    def worth(texts: pa.Array) -> pa.Array:
        return pa.array([float(weights @ text_statistics(x.as_py() or b"")) for x in texts], pa.float64())

    # Texts become numbers before the join, so that it moves little.
    worths = store(
        texts.select("id", worth("text").alias("worth")).join(known, "id")
        .select("good", "worth", F.xxhash64("id").alias("seed")), "quality-worths")
    share = worths.agg(F.avg(1 - F.col("good"))).first()[0]
    return QualityModel(weights, exact_quantile(worths, "worth", share))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a quality score per row; a null text counts as an empty one.

    An existing column named like ``score_col`` is replaced.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(x.as_py() or b"") for x in texts], pa.float64())

    return docs.withColumn(score_col, score(F.col(text_col).cast("binary")))


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that score at least ``CUT``, with their columns as they were."""
    name = free_name(docs, "quality_score")
    return score_quality(docs, model, text_col, name).where(F.col(name) >= CUT).drop(name)


def rate_documents(docs: DataFrame, labels: DataFrame, folds: int = 5, held_out: int = 0) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row, learning from all folds but one."""
    part = fold("doc_id", folds)
    model = fit_quality(docs, labels.where((part >= 0) & (part != held_out)))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", (part == held_out).alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
