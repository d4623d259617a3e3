"""Score how likely a document is good training text, learned from labelled documents.

Each text is reduced to a few statistics of its words and characters. Random Fourier
features of these approximate a Gaussian kernel, so a linear fit in them is a kernel
fit: every partition sums its share of the normal equations, and the driver solves
them once. An isotonic fit on labelled rows kept aside turns scores into
probabilities.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.tables import texts
from logloom.session import new_work_dir

N_FREQUENCIES = 256
BANDWIDTH = 2.0
RIDGE = 1e-3
#: The fit uses at most about this many labelled rows, chosen by a hash of their id.
MAX_LABELLED = 200_000
SUMMING_TASKS = 8
SCORE_STEPS = 2000
#: Statistics that vary less than this are hardly informative and not scaled up further.
LEAST_DEVIATION = 0.02

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_CLASSES = {
    "upper": range(65, 91),
    "digit": range(48, 58),
    "symbol": b"#*$%&|<>",
    "stop": b".,;:",
    "shout": b"!?",
    "line": b"\n",
}


def text_statistics(text: str) -> list[float]:
    """Size, word and character figures of a text; zeros for one without words."""
    words = _WORD.findall(text)
    if not words:
        return [0.0] * (5 + len(_CLASSES))
    data = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    n = len(words)
    codes = np.fromiter(map(hash, words), np.int64, n)
    shares = [data[list(members)].sum() / len(text) for members in _CLASSES.values()]
    return [
        np.log(n),
        np.log(sum(map(len, words)) / n),
        len(set(words)) / n,
        np.count_nonzero(codes[1:] == codes[:-1]) / n,
        np.count_nonzero(codes[2:] == codes[:-2]) / n,
        *np.sqrt(shares),
    ]


@dataclass
class KernelModel:
    """Ridge regression on random Fourier features, and its calibration."""

    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray = field(init=False)
    phases: np.ndarray = field(init=False)
    weights: np.ndarray | None = None
    steps: tuple[np.ndarray, np.ndarray] | None = None  # scores, and what they stand for

    def __post_init__(self):
        rng = np.random.default_rng(7)
        self.frequencies = rng.normal(0, 1 / BANDWIDTH, (len(self.mean), N_FREQUENCIES))
        self.phases = rng.uniform(0, 2 * np.pi, N_FREQUENCIES)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos((statistics - self.mean) / self.scale @ self.frequencies + self.phases)
        return np.column_stack([waves * np.sqrt(2 / N_FREQUENCIES), np.ones(len(waves))])

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(self.features(statistics) @ self.weights, -1, 2)

    def probabilities(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw_scores(statistics), *self.steps)


def isotonic(scores: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge neighbours until the share of good rows never falls as the score rises."""
    blocks: list[list[float]] = []
    for score, g, n in zip(scores, good, count):
        blocks.append([score * n, g, n])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    total, good_sum, sizes = np.array(blocks).T
    return total / sizes, good_sum / sizes


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability of label 1, for each document.

    ``labels`` has ``doc_id`` and ``quality``, 0 or 1; rows with other or null labels
    teach nothing. Without any usable label every score is 0.5. Only statistics of the
    text enter a score, so equal texts score alike; null and empty texts are scored as
    texts without words.
    """
    measured = measure(docs)
    model = fit(measured, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = model.probabilities(_matrix(batch)) if model else np.full(batch.num_rows, 0.5)
                yield pa.record_batch([batch.column("doc_id"), pa.array(found)], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")


def drop_poor(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows, with all their columns, whose score is at least ``threshold``."""
    model = fit(measure(docs), labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                statistics = np.array([text_statistics(t.as_py() or "") for t in batch.column("text")])
                yield batch.filter(pa.array(model.probabilities(statistics) >= threshold))

    return docs.mapInArrow(keep, docs.schema) if model else docs


def measure(docs: DataFrame) -> DataFrame:
    """The statistics of every text, as a small table of their own."""
    path = new_work_dir(docs.sparkSession, "statistics")
    texts(docs).mapInArrow(_measure, "doc_id long, statistics array<double>").write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def fit(measured: DataFrame, labels: DataFrame) -> KernelModel | None:
    """Learn from labelled rows: three quarters for the fit, the rest for calibration."""
    usable = labels.where(F.col("quality").isin(0, 1)).select("doc_id", F.col("quality").cast("double").alias("quality"))
    share = MAX_LABELLED / max(usable.count(), MAX_LABELLED)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    known = measured.join(usable.where(place < share), "doc_id").withColumn("fits", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) > 0)
    path = new_work_dir(measured.sparkSession, "labelled")
    known.write.parquet(path)
    known = measured.sparkSession.read.parquet(path)
    fitting, aside = known.where("fits").coalesce(SUMMING_TASKS), known.where("not fits")

    value = F.posexplode("statistics").alias("place", "value")
    spread = fitting.select(value).groupBy("place").agg(F.avg("value"), F.stddev_pop("value")).orderBy("place").collect()
    if not spread:
        return None
    _, mean, deviation = np.array(spread).T
    model = KernelModel(mean, np.maximum(deviation, LEAST_DEVIATION))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((N_FREQUENCIES + 1, N_FREQUENCIES + 2))
        for batch in batches:
            if batch.num_rows:
                x, y = model.features(_matrix(batch)), batch.column("quality").to_numpy()
                sums += x.T @ np.column_stack([x, y])
        yield pa.record_batch([pa.array([sums.tobytes()])], ["sums"])

    sums = sum(np.frombuffer(bytes(r.sums)) for r in fitting.mapInArrow(add_up, "sums binary").collect())
    sums = sums.reshape(N_FREQUENCIES + 1, N_FREQUENCIES + 2)
    rows = sums[-1, -2]  # the last feature is one for every row
    model.weights = np.linalg.solve(sums[:, :-1] + RIDGE * rows / N_FREQUENCIES * np.eye(len(sums)), sums[:, -1])

    def place_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                steps = np.round(model.raw_scores(_matrix(batch)) * SCORE_STEPS) / SCORE_STEPS
                yield pa.record_batch([pa.array(steps), batch.column("quality")], ["score", "quality"])

    placed = aside.mapInArrow(place_scores, "score double, quality double").groupBy("score")
    counted = placed.agg(F.sum("quality"), F.count("*")).orderBy("score").collect()
    if counted:
        model.steps = isotonic(*np.array(counted, float).T)
    else:
        model.steps = np.array([0.0, 1.0]), np.array([0.0, 1.0])
    return model


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [text_statistics(t.as_py()) for t in batch.column("text")]
        yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.list_(pa.float64()))], ["doc_id", "statistics"])


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("statistics")
    return values.flatten().to_numpy().reshape(len(values), -1)
