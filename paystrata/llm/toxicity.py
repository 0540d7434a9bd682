"""Toxicity by compression distance.

Two Zstandard dictionaries are trained: one on ordinary text, and one that holds
the word beginnings typical of toxic text in front of it, so that ordinary
matches cost the same in both. A text is cut into windows, each
is compressed with both, and the bytes that the toxic dictionary saves show how
much of the window it knows. The savings of all windows make a score between 0
and 1, with weights and offset calibrated on labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystrata.operators.lineage import cut_lineage

WINDOW = 100
#: Runs of ASCII letters and bytes beyond ASCII.
_WORDS = re.compile(rb"[^\x00-\x40\x5b-\x60\x7b-\x7f]+").findall


def windows(text: str | None) -> list[bytes]:
    """The whole text in lower case as windows of 100 bytes, white space and marks as single spaces."""
    data = b" " + b" ".join(_WORDS((text or "").lower().encode())) + b" "
    return [data[at : at + WINDOW] for at in range(0, len(data), WINDOW - 12)]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    how = zstandard.ZstdCompressionParameters.from_level(
        6, source_size=WINDOW, dict_size=len(content), min_match=5, write_content_size=0, write_checksum=0, write_dict_id=0
    )
    words.precompute_compress(compression_params=how)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=how)


@dataclass
class ToxicityModel:
    """Dictionary contents and the calibrated weights of a text's features."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0, 0.0, -2.0)

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def features(self, text: str | None) -> tuple[float, ...]:
        """Mean saving, shares of windows that save one and two bytes or more, log of the latter's number, and 1."""
        if "_tools" not in self.__dict__:
            self._tools = _compressor(self.ordinary), _compressor(self.toxic + self.ordinary)
        plain, toxic = (tool.compress for tool in self._tools)
        saved = np.array([len(plain(w)) - len(toxic(w)) for w in windows(text)])
        some, more = saved >= 1, saved >= 2
        return float(saved.mean()), float(some.mean()), float(more.mean()), float(np.log1p(more.sum())), 1.0

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(np.dot(self.features(text), self.weights), -30, 30))))


def calibrate(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3) -> tuple[float, ...]:
    """Weights of a logistic regression, by Newton steps."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (labels - chance) / len(labels) - penalty * weights
        bend = (features * (chance * (1 - chance))[:, None]).T @ features / len(labels) + penalty * np.eye(len(weights))
        step = np.linalg.solve(bend, slope)
        weights += step * min(1.0, 5 / max(1e-9, float(np.abs(step).max())))
    return tuple(weights.tolist())


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_texts: int = 8000
) -> DataFrame:
    """About ``max_texts`` different texts of ``docs`` with their labels, to train on.

    Only ids and hashes meet the labels; whole texts are read again for the
    chosen ids alone and are never shuffled. Each text comes once for each label
    that its copies have. Null labels and texts are left out.
    """
    hashes = docs.where(F.col(text_col).isNotNull()).select(id_col, F.xxhash64(text_col).alias("text_hash"))
    known = hashes.join(labels.where(F.col(label_col).isNotNull()).select(id_col, label_col), id_col)
    share = min(1.0, max_texts / max(1, known.select(F.count_distinct("text_hash")).first()[0]))
    chosen = known.where(F.pmod("text_hash", F.lit(1 << 20)) < share * (1 << 20)).groupBy("text_hash", label_col).agg(F.min(id_col).alias(id_col))
    # One row for each chosen text and label, so max_texts bounds what is broadcast.
    return docs.select(id_col, text_col).join(F.broadcast(chosen.select(id_col, label_col)), id_col)


def train_toxicity(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "toxic",
    max_texts: int = 8000,
    least_evidence: float = 30.0,
    times_as_common: float = 10.0,
) -> ToxicityModel:
    """Learn dictionaries and calibration from labelled texts (1: toxic, 0: not).

    About ``max_texts`` whole texts are used, chosen by a hash of the text; this
    bound keeps training short at any size of the table. Copies of a text count once. Typical of toxic text
    is a word beginning that makes up ``times_as_common`` times as much of the toxic texts
    as of the others, in so many texts that chance is ruled out: ``least_evidence`` is
    the least log-likelihood ratio (G), 30 being about seven texts when a tenth is toxic.
    So the more labelled texts there are, the rarer the words that are learned. Null labels are left
    out. Without texts of both kinds the model gives every text the same score.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    rows = rows.where("toxic IS NOT NULL AND text IS NOT NULL")
    share = min(1.0, max_texts / max(1, rows.select(F.count_distinct(F.xxhash64("text"))).first()[0]))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).distinct()
    rows = cut_lineage(chosen, "toxicity-texts")
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return ToxicityModel(b" ", b" ")

    def beginnings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each word beginning: its summed share of the toxic and of the other texts, and the texts of both that hold it."""
        sums: tuple[Counter, ...] = (Counter(), Counter(), Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                words = _WORDS(text.lower().encode())
                own: Counter = Counter()
                for word, n in Counter(words).items():
                    word = b" " + word + b" "
                    for k in range(5, min(len(word), 12) + 1):
                        own[word[:k]] += n / len(words)
                sums[0 if toxic else 1].update(own)
                sums[2 if toxic else 3].update(own.keys())
        rows = [(piece, *(s[piece] for s in sums)) for piece in {*sums[0], *sums[1]}]
        yield pd.DataFrame(rows, columns=["piece", "toxic", "other", "toxic_texts", "other_texts"]).astype({"toxic_texts": int, "other_texts": int})

    counts = rows.mapInPandas(beginnings, "piece binary, toxic double, other double, toxic_texts long, other_texts long").groupBy("piece")
    toxic, other = F.sum("toxic") / sizes[1], F.sum("other") / sizes[0]
    held, texts = (F.sum("toxic_texts"), F.sum("other_texts")), sizes[0] + sizes[1]
    evidence = sum(
        2 * F.when(n > 0, n * F.log(n * texts / ((held[0] + held[1]) * sizes[label]))).otherwise(0) for n, label in zip(held, (1, 0))
    )
    typical = counts.agg(toxic.alias("a"), (other + 1e-5).alias("b"), evidence.alias("evidence")).where(
        (F.col("evidence") >= least_evidence) & (F.col("a") >= times_as_common * F.col("b"))
    )
    # Only beginnings found in several of the max_texts texts pass, so few reach the driver.
    chosen: list[bytes] = []
    ranked = sorted((-r["a"] * np.log(r["a"] / r["b"]), -len(r["piece"]), bytes(r["piece"])) for r in typical.collect())
    for *_, piece in ranked:
        if not any(piece.startswith(c) or c.startswith(piece) for c in chosen):
            chosen.append(piece)

    def some_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cut = [windows(text) for text in batch["text"]]
            yield pd.DataFrame({"w": [w for own in cut for w in own[:: max(1, len(own) // 4)]]})

    samples = sorted(bytes(r["w"]) for r in rows.where("toxic = 0").mapInPandas(some_windows, "w binary").collect())
    try:
        ordinary = zstandard.train_dictionary(8192, samples).as_bytes()[-8000:]
    except zstandard.ZstdError:  # too few samples for a trained dictionary
        ordinary = b"".join(samples)[-8000:]
    model = ToxicityModel(ordinary, b"".join(reversed(chosen)) or b" ")

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.array([model.features(t) for t in batch["text"]]).reshape(-1, 5)
            yield pd.DataFrame({"a": values[:, 0], "b": values[:, 1], "c": values[:, 2], "d": values[:, 3], "toxic": batch["toxic"]})

    known = rows.mapInPandas(measured, "a double, b double, c double, d double, toxic int").toPandas().sort_values(["a", "b", "c", "d", "toxic"])
    features = np.column_stack([known[["a", "b", "c", "d"]].to_numpy(), np.ones(len(known))])
    model.weights = calibrate(features, known["toxic"].to_numpy(float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Whole texts are scored; null and empty texts get the score of a text without
    any toxic window. Input columns of these names are replaced.
    """

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    found = docs.withColumn("score", scored(F.col(text_col)))
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
