"""Document quality from a text classifier and the record of the site a document comes from.

A logistic regression on the words, word pairs and character frequencies of a text gives each document's
own evidence, as far as the text is written in characters that the labelled documents showed. The evidence of a
site's documents, and of those under one path of it, sets how likely another document from there is
to be good. Sites and paths with few documents are pulled toward the level above by as much as sites
(paths) in general agree with that level, which is estimated from all documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calorix.llm.stages import stored

#: Labelled documents used to fit the classifier, chosen by a hash of their ids.
TRAINING_ROWS = 5000
TRAINING_BYTES = 20_000
RIDGE = 1.0
#: Up to this many host and path pairs (some 50 bytes each), their records are broadcast to the documents.
BROADCAST_PATHS = 200_000
#: In the sums of a site and path, evidence is capped at these log-odds, so that no document counts as certain there.
FIRMEST = 6.0


#: Hashed words, and as many hashed pairs of neighbouring words, that the classifier tells apart.
BUCKETS = 1 << 20
#: Documents that a word is taken to have been in before any was seen, split like all documents between good and bad.
WORD_PRIOR = 2.0
#: A frequency counts as at most this many standard deviations from the usual.
FARTHEST = 5.0


def character_shape(raw: bytes) -> np.ndarray:
    """Share of each byte value, and the number, mean length and variety of words."""
    words = raw.split()
    shape = [np.log1p(len(words)), len(raw) / (len(words) + 1), len(set(words)) / (len(words) + 1)]
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / (len(raw) + 1)
    return np.concatenate([np.sqrt(counts), shape])


def word_buckets(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed words and pairs of neighbouring words, whatever their ASCII case."""
    words = raw.lower().split()
    codes = np.fromiter(map(crc32, words), np.uint32, len(words))
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
    pairs ^= pairs >> np.uint32(15)
    return np.unique(codes % BUCKETS), np.unique(pairs % BUCKETS) + BUCKETS


def characters(raw: bytes) -> np.ndarray:
    """Code points of a text without ASCII white space and control characters; those above 65,535 share numbers with others."""
    points = np.frombuffer(raw.decode("utf-8", "replace").encode("utf-32-le"), "<u4")
    return points[points > 32] & 0xFFFF


def word_ratios(buckets: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray) -> np.ndarray:
    """Per bucket, the log of how much more often good documents have it than bad ones; zero for unseen ones."""
    counts = np.zeros((2, 2 * BUCKETS))
    for pair, label in zip(buckets, good):
        for side in pair:
            counts[int(label), side] += 1
    bad, fine = len(good) - good.sum(), good.sum()
    if not bad or not fine:
        return np.zeros(2 * BUCKETS, np.float32)
    share = fine / len(good)
    ratio = np.log((counts[1] + WORD_PRIOR * share) / (counts[0] + WORD_PRIOR * (1 - share))) - np.log(fine / bad)
    return ratio.astype(np.float32)


def word_scores(buckets: tuple[np.ndarray, np.ndarray], ratios: np.ndarray) -> list[float]:
    return [float(ratios[side].mean()) if len(side) else 0.0 for side in buckets]


@dataclass
class TextClassifier:
    """Logistic regression over standardised character and word features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    intercept: float
    ratios: np.ndarray
    familiar: np.ndarray
    """Whether training texts had each character."""
    seen: np.ndarray
    """Whether they had each word."""
    usual: float
    """Log-odds of a document about whose text nothing is known."""

    @classmethod
    def fit(cls, texts: list[bytes], good: np.ndarray) -> TextClassifier:
        """Penalised maximum likelihood by Newton steps; constant odds if there is only one class."""
        share = (good.sum() + 1) / (len(good) + 2)
        usual = float(np.log(share / (1 - share)))
        buckets = [word_buckets(t) for t in texts]
        familiar, seen = np.zeros(1 << 16, bool), np.zeros(BUCKETS, bool)
        for text, (words, _) in zip(texts, buckets):
            familiar[characters(text)] = True
            seen[words] = True
        width = 256 + 3 + 2
        ratios = word_ratios(buckets, good)
        if len(set(good.tolist())) < 2:
            return cls(np.zeros(width), np.ones(width), np.zeros(width), usual, ratios, familiar, seen, usual)
        # Each half is scored by the words of the other one, as unseen documents will be.
        halves = [np.arange(len(good)) % 2 == h for h in (0, 1)]
        other = [word_ratios([b for b, inside in zip(buckets, half) if not inside], good[~half]) for half in halves]
        features = np.array([[*character_shape(t), *word_scores(b, other[i % 2])] for i, (t, b) in enumerate(zip(texts, buckets))])
        mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
        inputs = np.hstack([np.clip((features - mean) / scale, -FARTHEST, FARTHEST), np.ones((len(features), 1))])
        penalty = np.full(width + 1, RIDGE)
        penalty[-1] = 1e-6
        weights = np.zeros(width + 1)
        for _ in range(25):
            odds = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            slope = inputs.T @ (good - odds) - penalty * weights
            bend = (inputs * (odds * (1 - odds))[:, None]).T @ inputs + np.diag(penalty)
            step = np.linalg.solve(bend, slope)
            weights += step
            if np.abs(step).max() < 1e-6:
                break
        return cls(mean, scale, weights[:-1], float(weights[-1]), ratios, familiar, seen, usual)

    def judge(self, raw: bytes) -> float:
        """Log-odds that a text is good.

        They stay near the usual ones as far as its characters are unknown. What speaks for a text counts
        only as far as its words are known: letters in the usual mix do not make it a good one.
        """
        buckets = word_buckets(raw)
        features = np.array([*character_shape(raw), *word_scores(buckets, self.ratios)])
        found = float(np.clip((features - self.mean) / self.scale, -FARTHEST, FARTHEST) @ self.weights) + self.intercept
        points = characters(raw)
        if not len(points):
            return found
        known = float(self.familiar[points].mean())
        if found > self.usual:
            known *= float(self.seen[buckets[0]].mean())
        return self.usual + (found - self.usual) * known

    def log_odds(self, texts: pd.Series) -> pd.Series:
        return pd.Series([self.judge(t or b"") for t in texts], dtype=float)


def train_classifier(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> TextClassifier:
    """Fit on at most ``rows`` labelled documents that are there. ``labels`` has ``doc_id`` and ``quality`` (1: good).

    Texts of more than ``TRAINING_BYTES`` are not used for fitting, so that the driver's share stays small.
    """
    known = labels.where("doc_id is not null and quality is not null").select("doc_id", "quality")
    usable = docs.where(F.coalesce(F.octet_length("text"), F.lit(0)) <= TRAINING_BYTES)
    order = [F.xxhash64("doc_id"), "doc_id", "quality"]
    present = known.join(usable.select("doc_id"), "doc_id", "left_semi").orderBy(*order).limit(rows)
    found = usable.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(present), "doc_id")
    # An id may repeat in either table; the bound on rows holds all the same.
    chosen = found.orderBy(*order, "text").limit(rows).select("quality", "text").collect()
    return TextClassifier.fit([bytes(r.text or b"") for r in chosen], np.array([r.quality > 0 for r in chosen], float))


def agreement(groups: DataFrame, mean: Column) -> float:
    """How many documents of its own a group needs to count as much as the level above.

    Compares how much the groups' means differ with what chance would give. ``groups`` has the number
    ``n`` and sum ``good`` of its documents' probabilities and the ``mean`` expected from above.
    """
    gap = F.col("good") / F.col("n") - mean
    row = groups.where("n > 1").agg(
        F.sum(F.col("n") * gap * gap).alias("seen"), F.sum(mean * (1 - mean)).alias("chance"), F.sum("n").alias("n"),
        F.sum(F.col("n") * mean * (1 - mean)).alias("spread"),
    ).first()
    if not row.n or row.seen <= row.chance:
        return 1000.0
    return float(min(1000.0, max(2.0, row.spread / (row.seen - row.chance))))


def classify(docs: DataFrame, model: TextClassifier, host: str, path: str, least: float = 0.5) -> DataFrame:
    """``docs`` with ``evidence``, ``site_quality``, ``quality`` and ``kept`` added (or replaced).

    ``evidence`` is the text's own log-odds of being good, ``site_quality`` the chance of a good document
    at its ``host`` and ``path`` judged by the other documents there, and ``quality`` both combined. Only the
    site's record is bounded, so a text that is clear enough outweighs any site.
    Documents with a ``quality`` of ``least`` or more are kept. Null hosts, and null paths of a host,
    are groups like any other. A null text is judged as an empty one. Repeated rows each count.
    """
    # Called nondeterministic, or Spark would judge every text a second time to filter by a result of it.
    score = F.pandas_udf(model.log_odds, "double").asNondeterministic()
    given = [c for c in docs.columns if c not in ("evidence", "site_quality", "quality", "kept")]
    scored = docs.select(*given, score(F.col("text").cast("binary")).alias("evidence"))
    chance = 1 / (1 + F.exp(-F.least(F.greatest("evidence", F.lit(-FIRMEST)), F.lit(FIRMEST))))

    paths = docs.select(F.col(host).alias("_host"), F.col(path).alias("_path"), score(F.col("text").cast("binary")).alias("evidence"))
    paths = stored(paths.groupBy("_host", "_path").agg(F.count("*").alias("n"), F.sum(chance).alias("good")), "site-paths")
    hosts = paths.groupBy(F.col("_host").alias("_site")).agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good"))
    total = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_good").alias("good")).first()
    overall = (total.good + 1) / (total.n + 2) if total.n else 0.5

    host_weight = agreement(hosts.select(F.col("host_n").alias("n"), F.col("host_good").alias("good")), F.lit(overall))
    known = paths.join(hosts, F.col("_host").eqNullSafe(F.col("_site"))).drop("_site")
    host_mean = (F.col("host_good") + host_weight * overall) / (F.col("host_n") + host_weight)
    path_weight = agreement(known, host_mean)

    if paths.count() <= BROADCAST_PATHS:
        known = F.broadcast(known)

    # A document's own evidence is taken out of its site's record before the two are combined.
    others_host = (F.col("host_good") - chance + host_weight * overall) / (F.col("host_n") - 1 + host_weight)
    others_path = (F.col("good") - chance + path_weight * others_host) / (F.col("n") - 1 + path_weight)
    same = scored[host].eqNullSafe(F.col("_host")) & scored[path].eqNullSafe(F.col("_path"))
    prior = F.col("_prior")
    odds = F.col("evidence") + F.log(prior / (1 - prior)) - float(np.log(overall / (1 - overall)))
    return (
        scored.join(known, same)
        .select(*(scored[c] for c in given), "evidence", F.least(F.greatest(others_path, F.lit(0.01)), F.lit(0.99)).alias("_prior"))
        .select(*given, "evidence", prior.alias("site_quality"), (1 / (1 + F.exp(-odds))).alias("quality"))
        .withColumn("kept", F.col("quality") >= least)
    )


def classified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, with its source as the site and its language as the path."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source", "lang")
    model = train_classifier(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return classify(docs, model, "source", "lang").drop("text")
