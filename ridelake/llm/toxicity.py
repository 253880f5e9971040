"""Toxicity severity by cumulative-link ordinal regression on sparse text features.

One weight vector places a text on a severity scale; ordered thresholds cut
the scale into grades: P(grade > k) = sigmoid(w.x - threshold_k).  The expected
severity is the sum of these probabilities.  Grades: 0 clean, 1 toxic, 2 toxic
with at least the usual dose of abusive wording.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ridelake.llm.common import bounded_sample
from ridelake.operators.ranking import reliable_checkpoint

_WORD = re.compile(r"\w+")
# Letters kept of a word: insults are inflected and compounded behind their stem.
_STEMS = (4, 5, 7)
# Below this log-likelihood ratio a feature's link with toxic texts can be chance, and below
# this ratio of its shares in toxic and clean texts it tells the language or topic instead.
_MIN_EVIDENCE = 20.0
_MIN_LIFT = 5.0


def _features(text: str) -> Counter:
    """Counts of the word stems of a text: each word cut to each length of ``_STEMS``."""
    found: Counter = Counter()
    for word, n in Counter(_WORD.findall(text.lower())).items():
        for stem in {word[:size] for size in _STEMS}:
            found[stem] += n
    return found


@dataclass(frozen=True)
class SeverityModel:
    """Weights by feature and the ordered thresholds between the grades."""

    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def expected(self, text: str | None) -> float:
        """Expected severity, from 0 to the number of thresholds; 0 without any known feature."""
        found: Counter = Counter()
        for word in _WORD.findall((text or "").lower()):
            if word[: _STEMS[0]] in self.openings:
                found.update({word[:size] for size in _STEMS} & self.weights.keys())
        if not found:
            return 0.0
        score = sum(self.weights[f] * np.log1p(n) for f, n in found.items())
        return float(sum(1 / (1 + np.exp(np.clip(t - score, -50, 50))) for t in self.thresholds))

    @cached_property
    def openings(self) -> frozenset[str]:
        """The first letters of all known stems, by which most words are passed over."""
        return frozenset(f[: _STEMS[0]] for f in self.weights)


def fit_cumulative_link(
    x: np.ndarray, grade: np.ndarray, row_weight: np.ndarray, steps: int = 1000, ridge: float = 1e-5
):
    """Weights and ordered thresholds that minimise the mean ordinal log loss.

    Every threshold k is a yes/no question, "is the grade above k?", asked with
    the same weights.  Grades run from 0 to the largest in ``grade``.
    """
    n_grades = int(grade.max()) + 1
    above = (grade[:, None] > np.arange(n_grades - 1)).astype(np.float32)
    row_weight = (row_weight / row_weight.sum()).astype(np.float32)[:, None]
    w = np.zeros(x.shape[1], np.float32)
    t = np.linspace(0.5, 1.5, n_grades - 1).astype(np.float32)
    moments = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(t), np.zeros_like(t)]
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(np.clip(t - (x @ w)[:, None], -50, 50)))
        error = (p - above) * row_weight
        for value, gradient, i in ((w, x.T @ error.sum(1) + ridge * w, 0), (t, -error.sum(0), 2)):
            moments[i] = 0.9 * moments[i] + 0.1 * gradient
            moments[i + 1] = 0.99 * moments[i + 1] + 0.01 * gradient**2
            value -= 0.05 * (moments[i] / (1 - 0.9**step)) / (np.sqrt(moments[i + 1] / (1 - 0.99**step)) + 1e-8)
        t = np.maximum.accumulate(t)
    return w, t


def train_severity(
    documents: DataFrame, labels: DataFrame, per_class: int = 2000, max_features: int = 1000
) -> SeverityModel:
    """Fit the model on at most about ``per_class`` toxic and as many clean labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values and NULL are
    not labels.  The features are those that mark toxic texts most clearly
    (log-likelihood ratio).  Without labels of both kinds the model scores every text 0.
    """

    @arrow_udf("map<string,int>")
    def feature_counts(texts: pa.Array) -> pa.Array:
        return pa.array([list(_features(t.as_py() or "").items()) for t in texts], pa.map_(pa.string(), pa.int32()))

    known = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    chosen = bounded_sample(known, "doc_id", "toxic", per_class).dropDuplicates(["doc_id"])
    sample = reliable_checkpoint(
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", feature_counts("text").alias("f"))
    )
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not (sizes.get(0) and sizes.get(1)):
        return SeverityModel({}, (0.0, 0.0))
    population = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    n0, n1 = float(sizes[0]), float(sizes[1])
    a, b = F.col("toxic_docs"), F.col("docs") - F.col("toxic_docs")
    both = n0 + n1
    evidence = 2 * (a * F.log(a * both / (F.col("docs") * n1)) + F.when(b > 0, b * F.log(b * both / (F.col("docs") * n0))).otherwise(0))
    best = (
        sample.select("toxic", F.explode(F.map_keys("f")).alias("feature"))
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic_docs"), F.count(F.lit(1)).alias("docs"))
        .where(a / n1 > _MIN_LIFT * b / n0)
        .withColumn("evidence", evidence)
        .where(F.col("evidence") > _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
        .collect()
    )
    if not best:
        return SeverityModel({}, (0.0, 0.0))
    place = {r["feature"]: i for i, r in enumerate(best)}

    @arrow_udf("array<struct<place:int,n:int>>")
    def selected(features: pa.Array) -> pa.Array:
        kept = [[{"place": place[k], "n": n} for k, n in f.as_py() if k in place] for f in features]
        return pa.array(kept, pa.list_(pa.struct([("place", pa.int32()), ("n", pa.int32())])))

    rows = sample.select("toxic", selected("f").alias("f")).collect()
    counts = np.zeros((len(rows), len(place)), np.float32)
    for i, row in enumerate(rows):
        for feature in row["f"]:
            counts[i, feature["place"]] = feature["n"]
    toxic = np.array([r["toxic"] for r in rows], bool)
    dose = counts.sum(1)
    grade = toxic.astype(int) + (toxic & (dose >= np.median(dose[toxic])) & (dose > 0))
    # The sample has its own mix of toxic and clean; weigh its rows back to that of all labels.
    weight = np.where(toxic, population[1] / n1, population[0] / n0)
    w, t = fit_cumulative_link(np.log1p(counts), grade, weight)
    return SeverityModel({f: float(w[i]) for f, i in place.items()}, tuple(map(float, t)))


def expected_severity(text: Column | str, model: SeverityModel) -> Column:
    """Expected severity of each text; 0 for NULL and empty texts."""

    @arrow_udf("double")
    def severity(texts: pa.Array) -> pa.Array:
        return pa.array([model.expected(t.as_py()) for t in texts], pa.float64())

    return severity(text)
