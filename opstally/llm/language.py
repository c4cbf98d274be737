"""Two-stage language identification: predict the family, then the language within it.

One-vs-rest linear SVMs predict the family. Within that family, one-vs-one SVMs vote on the
language, so each classifier only has to separate two related languages (Goutte et al., 2014).
Features are hashed character n-grams of the full text. Each SVM is trained in a separate task on a
bounded sample.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    row_number,
    xxhash64,
)

from opstally.llm.columns import nested_literal, text_or_empty
from opstally.llm.features import SparseVector, hashed_ngrams
from opstally.llm.texts import code_points, normalize_text, map_values
from opstally.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# ISO 639-1 codes by language family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az ba kk ky tk tr tt uz",
    "iranian": "fa ku ps tg",
    "indo-aryan": "as bn gu hi mr ne or pa si ur",
    "dravidian": "kn ml ta te",
    "semitic": "am ar he mt",
    "austronesian": "id jv mg ms su tl",
    "bantu": "rw sn sw xh zu",
}


def group_by_family(languages: Iterable[str]) -> dict[str, list[str]]:
    """Group language tags by the family of their primary subtag (``pt`` for ``pt-BR``).

    An unlisted code forms its own family.
    """
    family_by_code = {
        code: family for family, codes in FAMILIES.items() for code in codes.split()
    }
    groups = defaultdict(list)
    for language in sorted(languages):
        code = re.split("[-_]", language.lower())[0]
        groups[family_by_code.get(code, code)].append(language)
    return dict(groups)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Feature settings, SVM hyperparameters and the training sample size limit.

    At most ``examples_per_language`` documents per language are selected by hash-based sampling.
    """

    examples_per_language: int = 1_000
    ngram_chars: int = 3
    hash_bits: int = 15
    cost: float = 10.0
    epochs: int = 10

    def features(self, text: str) -> SparseVector:
        return hashed_ngrams(
            code_points(f" {normalize_text(text)} "), self.ngram_chars, self.hash_bits
        )

    def fit(self, vectors: Sequence[SparseVector], labels: Sequence[int]) -> np.ndarray:
        """Fit hinge-loss SVM weights using dual coordinate descent (Hsieh et al., 2008)."""
        weights = np.zeros(2**self.hash_bits)
        duals = np.zeros(len(vectors))
        rng = np.random.default_rng(0)
        for _ in range(self.epochs):
            for i in rng.permutation(len(vectors)):
                # All vectors have unit norm, so the update step simplifies to 1 - margin.
                dual = min(
                    max(duals[i] + 1 - labels[i] * vectors[i].dot(weights), 0),
                    self.cost,
                )
                if dual != duals[i]:
                    weights[vectors[i].buckets] += (
                        (dual - duals[i]) * labels[i] * vectors[i].values
                    )
                    duals[i] = dual
        return weights


def _build_svm_labels(
    families: Mapping[str, Sequence[str]],
) -> dict[tuple[str, ...], dict[str, int]]:
    """Return +1/-1 labels by language for each family SVM and each within-family pairwise SVM."""
    languages = [language for members in families.values() for language in members]
    svm_labels = {}
    for family, members in families.items():
        svm_labels[family,] = {
            language: 1 if language in members else -1 for language in languages
        }
        svm_labels |= {
            (positive, negative): {positive: 1, negative: -1}
            for positive, negative in combinations(members, 2)
        }
    return svm_labels


def _margin_to_confidence(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(2 * margin)


class LanguageModel:
    """A language classifier holding the languages by family and one row of weights per SVM."""

    def __init__(
        self,
        config: LanguageTrainingConfig,
        families: Mapping[str, Sequence[str]],
        weights: np.ndarray,
    ):
        self.training = config
        self.families = families
        self.weights = weights
        self.rows = {
            svm_key: row for row, svm_key in enumerate(_build_svm_labels(families))
        }

    def _margins(
        self, vector: SparseVector, svm_keys: Sequence[tuple[str, ...]]
    ) -> list[float]:
        return [vector.dot(self.weights[self.rows[svm_key]]) for svm_key in svm_keys]

    def identify(self, text: str) -> tuple[str, str | None, float]:
        if not self.families or not any(map(str.isalpha, text)):
            return UNDETERMINED, None, 0.0
        vector = self.training.features(text)
        family_margins = self._margins(vector, [(family,) for family in self.families])
        best, second_best, *_ = [*sorted(family_margins, reverse=True), -math.inf]
        family = list(self.families)[family_margins.index(best)]

        pairs = list(combinations(self.families[family], 2))
        pair_margins = {language: [math.inf] for language in self.families[family]}
        for (positive, negative), margin in zip(pairs, self._margins(vector, pairs)):
            pair_margins[positive].append(margin)
            pair_margins[negative].append(-margin)
        language = max(
            pair_margins,
            key=lambda lang: (
                sum(m > 0 for m in pair_margins[lang]),
                min(pair_margins[lang]),
            ),
        )
        score = _margin_to_confidence((best - second_best) / 2) * _margin_to_confidence(
            min(pair_margins[language])
        )
        return language, family, score


def _sample_examples(docs: DataFrame, max_per_language: int) -> DataFrame:
    """Sample up to ``max_per_language`` examples of each language.

    Each language is first downsampled to about twice the limit, so no task processes all its rows.
    """
    labelled = docs.filter(isnotnull("lang"))
    doc_count = count_distinct("doc_id") + count_if(isnull("doc_id"))
    counts = labelled.groupBy("lang").agg(doc_count).take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    fractions = nested_literal(
        {lang: 2 * max_per_language / count for lang, count in counts},
        "map<string,double>",
    )
    sample_key = xxhash64("doc_id", "text") / 2.0**64 + 0.5
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return (
        labelled.select("lang", text_or_empty().alias("text"), sample_key.alias("draw"))
        .filter((col("draw") < fractions[col("lang")]) & col("text").rlike(r"\p{L}"))
        .distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= max_per_language)
    )


def train_language_model(
    docs: DataFrame, config: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel:
    """Train a classifier to predict ``lang`` from ``text``.

    Duplicates, unlabelled rows and texts with no letters are ignored.
    """
    examples = materialize(
        _sample_examples(docs, config.examples_per_language), "language-sample"
    )
    families = group_by_family(
        row.lang for row in examples.select("lang").distinct().collect()
    )
    svm_labels = _build_svm_labels(families)
    if not svm_labels:
        return LanguageModel(config, families, np.empty(0))

    def fit_svm(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("rank", "ascending"), ("lang", "ascending")])
        vectors = [config.features(text.as_py()) for text in table["text"]]
        weights = config.fit(vectors, table["sign"].to_pylist()).astype(np.float32)
        return pa.table({"contest": pa.array(key), "weights": [weights]})

    # Balance each SVM's classes: both get one language's quota, split evenly among their languages.
    assignments = defaultdict(list)
    for svm_id, labels in enumerate(svm_labels.values()):
        for language, label in labels.items():
            quota = math.ceil(
                config.examples_per_language / list(labels.values()).count(label)
            )
            assignments[language].append(
                {"contest": svm_id, "sign": label, "quota": quota}
            )
    assignment_map = nested_literal(
        assignments, "map<string, array<struct<contest int, sign int, quota int>>>"
    )
    fitted = (
        examples.select("lang", "text", "rank", inline(assignment_map[col("lang")]))
        .filter(col("rank") <= col("quota"))
        .repartitionById(len(svm_labels), "contest")
        .groupBy("contest")
        .applyInArrow(fit_svm, "contest int, weights array<float>")
        .toArrow()
        .sort_by("contest")
    )
    return LanguageModel(config, families, np.stack(fitted["weights"].to_numpy()))


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a ``language`` struct with the predicted ``code``, ``family`` and confidence ``score``.

    The score ranges from 0 to 1 and increases with the margin at both stages. Vote ties are broken
    by the largest minimum margin, then by code order. The code is ``UNDETERMINED``, with score 0,
    if the text is null or has no letters, or if the model had no training data.
    """
    result_type = "struct<code string, family string, score double>"
    return docs.withColumn(
        "language", map_values(model.identify, result_type, text_or_empty())
    )
