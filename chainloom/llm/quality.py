"""Quality classifier learned without labels: rules of thumb vote, and a model of the voters labels the texts.

Each rule objects to a text or stays silent; one speaks for it.  Expectation-
maximisation estimates from where the votes of all documents overlap how far
each rule can be trusted, and so how likely each combination of votes belongs
to a poor text.  Those likelihoods label a sample on which a linear scorer over
hashed features learns; the scorer then judges every document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm.linear import balanced_sample, fit_svm, trigram_shares
from chainloom.session import materialize

#: Documents that the scorer learns from, for each combination of votes; each costs the driver 16 kB.
SAMPLE_PER_PATTERN = 100
#: Documents below this score are rejected.
LEAST_SCORE = 0.5

#: Measures and the value from which a rule objects to a text.
RULES = [
    ("symbols a word", 0.15),
    ("doubled exclamation marks a word", 0.1),
    ("capitals among cased letters", 0.6),
    ("words equal to the word before", 0.2),
    ("words in lines seen before", 0.3),
    ("five-word runs seen before", 0.3),
]
#: One more rule speaks for texts with at least this share of common short words.
COMMON_SHARE = 0.08
COMMON_WORDS = frozenset(
    "the of and to in is that for it a der die und das ist von zu den mit ein la le les de et des un une est que el los las en y por con se".split()
)
#: How often a rule is taken to be right before the votes are seen, and the share of poor texts among those no rule speaks of.
TRUST = 0.95
POOR_SHARE = 0.3
#: Words added to each text's count, so that a few odd words do not condemn a short text.
_SLACK = 20
_SYMBOLS = str.maketrans("", "", "#*$%&|<>{}~^\\")
_BANDS = 4


def measures(text: str) -> list[float]:
    """The values of :data:`RULES` for a whole text, and its share of common words."""
    words = text.split()
    n = len(words) + _SLACK
    symbols = len(text) - len(text.translate(_SYMBOLS))
    lowers = sum(map(text.count, "aeinorst"))
    capitals = sum(map(text.count, "AEINORST"))
    doubled = sum(map(str.__eq__, words, words[1:]))
    lines = Counter(text.split("\n"))
    again = sum(len(line.split()) * (k - 1) for line, k in lines.items() if k > 1)
    runs = max(0, len(words) - 4) - len(set(zip(words, words[1:], words[2:], words[3:], words[4:])))
    common = max(0, sum(map(COMMON_WORDS.__contains__, words)) - doubled)
    cased = lowers + capitals + _SLACK
    return [symbols / n, text.count("!!") / n, capitals / cased, doubled / n, again / n, runs / n, common / n]


def votes(values: list[float]) -> str:
    """A digit for each rule: 1 if it speaks, against the text or, the last one, for it."""
    against = (value >= limit for value, (_, limit) in zip(values, RULES))
    return "".join("01"[spoken] for spoken in (*against, values[-1] >= COMMON_SHARE))


def likely_poor(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """How likely each combination of votes comes from a poor text, by expectation-maximisation.

    A rule has one accuracy: how often it is right when it speaks; silence
    tells nothing.  Where rules speak of the same texts, the likelier side
    raises or lowers their accuracies, and those in turn the likelihoods.
    Accuracies start from :data:`TRUST`, which keeps the weight of twice a
    rule's votes, so a rule that mostly speaks alone stays near it.
    """
    against = np.append(np.ones(patterns.shape[1] - 1), 0)
    spoken = counts @ patterns
    accuracy = np.full(patterns.shape[1], TRUST)
    for _ in range(rounds):
        weight = np.log(accuracy / (1 - accuracy)) * (2 * against - 1)
        poor = 1 / (1 + np.exp(-(np.log(POOR_SHARE / (1 - POOR_SHARE)) + patterns @ weight)))
        right = np.where(against, (counts * poor) @ patterns, (counts * (1 - poor)) @ patterns)
        before, accuracy = accuracy, (right + 2 * spoken * TRUST + 1e-9 * TRUST) / (3 * spoken + 1e-9)
        if np.abs(before - accuracy).max() < 1e-9:
            break
    return poor


def features(text: str, values: list[float]) -> np.ndarray:
    """Trigrams and, as slots of their own, the band in which each measure lies."""
    bands = np.zeros((len(RULES) + 1, _BANDS), np.float32)
    for band, value, limit in zip(bands, values, [*(limit for _, limit in RULES), COMMON_SHARE]):
        band[min(_BANDS - 1, int(2 * value / limit))] = 1
    # Trigrams weigh as much as one measure: they refine what the rules measure.
    row = np.concatenate([np.sqrt(trigram_shares(text)), bands.ravel()])
    return row / np.float32(np.sqrt(len(bands) + 1))


@dataclass
class QualityModel:
    weights: np.ndarray
    patterns: dict[str, float]  # how likely each combination of votes is poor

    def score(self, text: str | None) -> float:
        """From 0, poor, to 1, good; 0 for texts without words."""
        if not text or not text.strip():
            return 0.0
        return float(1 / (1 + np.exp(-4 * (features(text, measures(text)) @ self.weights[:-1] + self.weights[-1]))))


def fit_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_per_pattern: int = SAMPLE_PER_PATTERN
) -> QualityModel:
    """Learn from the votes on all documents and from the texts of a bounded sample.

    At most 128 combinations of votes exist, so the driver gets a small table
    of counts.  With no documents every text
    scores 0.5.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said = [votes(measures(t.as_py() or "")) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(said, pa.string())], ["id", "votes"])

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(0)]
            values = [measures(t) for t in texts]
            rows = [features(t, v).tobytes() for t, v in zip(texts, values)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(map(votes, values), pa.string()), pa.array(rows, pa.binary())], ["votes", "row"]
            )

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    voted = materialize(texts.mapInArrow(vote, f"id {kind}, votes string"))
    counted = sorted(voted.groupBy("votes").count().collect())
    width = len(features("", measures(""))) + 1
    if not counted:
        return QualityModel(np.zeros(width, np.float32), {})
    patterns = np.array([[int(v) for v in said] for said, _ in counted])
    counts = np.array([n for _, n in counted], float)
    poor = dict(zip((said for said, _ in counted), likely_poor(patterns, counts)))
    # The sample has a stated bound, so its ids may go to every task.
    chosen = F.broadcast(balanced_sample(voted, "votes", sample_per_pattern).select("id").distinct())
    # Of rows with the same id only one is learned from, or the bound would not hold.
    sample = texts.join(chosen, "id", "left_semi").groupBy("id").agg(F.min("text").alias("text")).select("text")
    found = sample.mapInArrow(rows_of, "votes string, row binary").toArrow()
    rows = np.frombuffer(b"".join(found.column("row").to_pylist()), np.float32).reshape(len(found), -1)
    good = np.array([1 - poor[v] for v in found.column("votes").to_pylist()])
    order = np.lexsort((*rows.T[:2], good))  # the same whatever order the rows came in
    return QualityModel(fit_svm(rows[order], good[order]), {v: float(p) for v, p in poor.items()})


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text", least_score: float = LEAST_SCORE
) -> DataFrame:
    """``docs`` with ``quality_score`` and ``kept`` (columns of those names are replaced)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.array([model.score(t.as_py()) for t in batch.column(text_col)], float)
            keep = [k for k, name in enumerate(batch.schema.names) if name not in ("quality_score", "kept")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keep), pa.array(scores), pa.array(scores >= least_score)],
                [*(batch.schema.names[k] for k in keep), "quality_score", "kept"],
            )

    schema = docs.drop("quality_score", "kept").schema.add("quality_score", "double").add("kept", "boolean")
    return docs.mapInArrow(run, schema)
