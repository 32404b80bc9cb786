"""Language identification in two levels: first the family, then the language in it.

Linear support vector machines, one for each pair of classes, tell families
apart and then the closely related languages of the winning family.  They
look at hashed byte trigrams of the whole text in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainloom.llm.linear import balanced_sample, fit_svm, trigram_shares

#: Languages (ISO 639-1) of some families; any other language is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
    "turkic": ["tr", "az", "kk", "uz"],
    "uralic": ["fi", "et", "hu"],
}
UNDETERMINED = "und"
#: Documents that the training takes of each language; each costs the driver 16 kB.
SAMPLE_PER_LANGUAGE = 500

_LETTER = regex.compile(r"\p{L}")
_family_of = {language: family for family, own in FAMILIES.items() for language in own}


@dataclass
class Separator:
    """One-versus-one machines for a set of classes."""

    classes: list[str]
    weights: np.ndarray  # one column for each pair of classes

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray) -> Separator:
        classes = sorted(set(labels))
        columns = []
        for a, b in combinations(classes, 2):
            own = (labels == a) | (labels == b)
            columns.append(fit_svm(rows[own], labels[own] == a))
        return cls(classes, np.array(columns).T if columns else np.empty((rows.shape[1] + 1, 0)))

    def decide(self, row: np.ndarray) -> tuple[str, float]:
        """The class that wins most pairs (then by margin, then by name) and the chance of its closest win."""
        margins = row @ self.weights[:-1] + self.weights[-1]
        wins = np.zeros((len(self.classes), 2))
        closest = np.full(len(self.classes), 20.0)
        for (a, b), margin in zip(combinations(range(len(self.classes)), 2), margins):
            wins[a] += margin >= 0, margin
            wins[b] += margin < 0, -margin
            closest[a], closest[b] = min(closest[a], margin), min(closest[b], -margin)
        best = max(range(len(self.classes)), key=lambda k: (*wins[k], -k))
        return self.classes[best], float(1 / (1 + np.exp(-4 * closest[best])))


@dataclass
class LanguageModel:
    families: Separator
    languages: dict[str, Separator]

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score from 0 to 1; ``und`` with score 0 for texts that are null or have no letter, or if nothing was learned."""
        if not self.languages or not text or not _LETTER.search(text):
            return UNDETERMINED, 0.0
        row = np.sqrt(trigram_shares(text.lower()))
        family, sure = self.families.decide(row)
        language, surer = self.languages[family].decide(row)
        return language, min(sure, surer)


def fit_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Learn from at most ``sample_per_language`` documents of each language.

    Rows without language, or whose text has no letter, are passed over; if
    none is left, the model knows no language.  Only features reach the driver.
    """
    usable = labelled.filter(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    chosen = balanced_sample(usable.select(id_col, lang_col), lang_col, sample_per_language).select(id_col)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.sqrt(trigram_shares(t.as_py().lower())).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["lang", "row"])

    # The sample has a stated bound, so its ids may go to every task.
    sample = usable.join(F.broadcast(chosen.distinct()), id_col, "left_semi")
    # Of rows with the same id only one is learned from, or the bound would not hold.
    one = F.min(F.struct(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))).alias("one")
    found = sample.groupBy(id_col).agg(one).select("one.*").mapInArrow(features, "lang string, row binary").toArrow()
    if not len(found):
        return LanguageModel(Separator([], np.empty((0, 0))), {})
    rows = np.frombuffer(b"".join(found.column("row").to_pylist()), np.float32).reshape(len(found), -1)
    languages = np.array(found.column("lang").to_pylist(), object)
    order = np.lexsort((*rows.T[:2], languages.astype(str)))  # the same whatever order the rows came in
    rows, languages = rows[order], languages[order]
    family = np.array([_family_of.get(x, x) for x in languages], object)
    return LanguageModel(
        Separator.fit(rows, family),
        {f: Separator.fit(rows[family == f], languages[family == f]) for f in set(family)},
    )


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (columns of those names are replaced)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(text_col)]
            keep = [k for k, name in enumerate(batch.schema.names) if name not in ("lang_pred", "score")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keep), pa.array([x for x, _ in found], pa.string()),
                 pa.array([s for _, s in found], pa.float64())],
                [*(batch.schema.names[k] for k in keep), "lang_pred", "score"],
            )

    schema = docs.drop("lang_pred", "score").schema.add("lang_pred", "string").add("score", "double")
    return docs.mapInArrow(run, schema)
