"""Language identification in two steps: first the family, then the language.

Linear support vector machines on byte-trigram profiles.  Telling families
apart is easy; the machines within a family see only its languages and so spend
their weights on what separates close relatives.  Both steps vote one against
one.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ridelake.llm.common import bounded_sample

# Languages by family, as ISO 639-1 codes.  A language not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("bg", "cs", "hr", "pl", "ru", "sk", "sl", "sr", "uk"),
}
UNDETERMINED = "und"

_BUCKETS = 4096
_CHUNK = 1 << 20


def trigram_profile(text: bytes) -> np.ndarray:
    """Unit-length vector of the square roots of a text's byte-trigram counts, in ``_BUCKETS`` hash buckets."""
    counts = np.zeros(_BUCKETS)
    for at in range(0, len(text), _CHUNK):
        b = np.frombuffer(text[at : at + _CHUNK + 2].lower(), np.uint8).astype(np.int64)
        counts += np.bincount((b[:-2] * 961 + b[1:-1] * 31 + b[2:]) % _BUCKETS, minlength=_BUCKETS)
    counts = np.sqrt(counts)
    return (counts / max(np.linalg.norm(counts), 1e-9)).astype(np.float32)


@dataclass(frozen=True)
class PairwiseSvm:
    """One linear machine for each pair of classes; a positive margin votes for the pair's first."""

    classes: tuple[str, ...]
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, profile: np.ndarray) -> tuple[str, float]:
        """The class with the most votes (ties: larger summed margin) and its probability-like score."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = profile @ self.weights + self.bias
        votes, total = np.zeros(len(self.classes)), np.zeros(len(self.classes))
        worst = np.full(len(self.classes), np.inf)
        for m, (i, j) in zip(margins, combinations(range(len(self.classes)), 2), strict=True):
            votes[i if m > 0 else j] += 1
            total[i] += m
            total[j] -= m
            worst[i], worst[j] = min(worst[i], m), min(worst[j], -m)
        best = max(range(len(self.classes)), key=lambda c: (votes[c], total[c]))
        return self.classes[best], float(1 / (1 + np.exp(-np.clip(2 * worst[best], -50, 50))))


def fit_pairwise(profiles: np.ndarray, classes: np.ndarray, steps: int = 200, ridge: float = 1e-4) -> PairwiseSvm:
    """Train a squared-hinge machine for each pair of classes by accelerated gradient descent."""
    names = tuple(sorted(set(classes.tolist())))
    pairs = list(combinations(names, 2))
    weights, bias = np.zeros((profiles.shape[1], len(pairs)), np.float32), np.zeros(len(pairs), np.float32)
    for k, (first, second) in enumerate(pairs):
        rows = np.isin(classes, (first, second))
        x = np.c_[profiles[rows], np.ones(rows.sum(), np.float32)]
        y = np.where(classes[rows] == first, 1.0, -1.0).astype(np.float32)
        balance = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(np.float32)
        w = ahead = np.zeros(x.shape[1], np.float32)
        for step in range(steps):
            slack = np.maximum(0, 1 - y * (x @ ahead))
            # Rows have length sqrt(2) at most, so the gradient's slope is under 4 + ridge.
            new = ahead - (x.T @ (-2 * balance * y * slack) + ridge * ahead) / (4 + ridge)
            ahead = new + step / (step + 3) * (new - w)
            w = new
        weights[:, k], bias[k] = w[:-1], w[-1]
    return PairwiseSvm(names, weights, bias)


@dataclass(frozen=True)
class LanguageModel:
    """The machine between families and one for the languages of each family."""

    families: PairwiseSvm
    languages: dict[str, PairwiseSvm]

    def predict(self, text: bytes) -> tuple[str, float]:
        profile = trigram_profile(text)
        family, sure = self.families.predict(profile)
        language, score = self.languages[family].predict(profile)
        return language, sure * score


def train_language(documents: DataFrame, per_language: int = 600) -> LanguageModel | None:
    """Fit on about ``per_language`` whole texts of each ``lang`` in ``documents`` (``doc_id``, ``text``, ``lang``).

    Texts that are NULL or hold no letter teach nothing.  Returns None when no
    text is left.
    """

    @arrow_udf("binary")
    def profiles(texts: pa.Array) -> pa.Array:
        return pa.array([trigram_profile(t.as_py()).tobytes() for t in texts], pa.binary())

    usable = documents.where(F.col("text").rlike(r"\p{L}"))
    rows = (
        bounded_sample(usable, "doc_id", "lang", per_language)
        .select("doc_id", "lang", profiles(F.col("text").cast("binary")).alias("profile"))
        .collect()
    )
    if not rows:
        return None
    rows.sort(key=lambda r: (r["doc_id"], r["lang"]))
    x = np.stack([np.frombuffer(r["profile"], np.float32) for r in rows])
    language = np.array([r["lang"] for r in rows])
    of = {code: family for family, codes in FAMILIES.items() for code in codes}
    family = np.array([of.get(code, code) for code in language])
    return LanguageModel(
        fit_pairwise(x, family), {f: fit_pairwise(x[family == f], language[family == f]) for f in set(family.tolist())}
    )


def identify_language(text: Column, model: LanguageModel | None) -> Column:
    """Struct of ``lang`` and ``score`` (0 to 1) for each text.

    ``und`` with score 0 where the text is NULL or holds no letter, and
    everywhere without a model.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    @arrow_udf("struct<lang:string,score:double>")
    def predicted(texts: pa.Array) -> pa.Array:
        found = [(UNDETERMINED, 0.0) if (t := x.as_py()) is None or model is None else model.predict(t) for x in texts]
        return pa.array([{"lang": a, "score": b} for a, b in found], kind)

    return predicted(F.when(text.rlike(r"\p{L}"), text.cast("binary")))
