"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear SVMs over hashed character n-grams, with one SVM per pair of
families and one per pair of languages within a family. An SVM trained on only two related
languages can focus on the features that distinguish them. The SVMs are trained in parallel in
Spark tasks, on a bounded sample.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martworks.llm.corpus import deterministic_uniform
from martworks.llm.shingles import iter_lowercase_chunks
from martworks.sources.tables import from_records
from martworks.storage.scratch import Checkpoint
from martworks.workers import map_rows, map_values

UNDETERMINED = "und"
EXAMPLES_PER_LANGUAGE = 1000
# Labels are collected to the driver, and each one adds several SVMs to the model.
MAX_LANGUAGES = 256
FEATURE_BITS = 15
MAX_NGRAM_LENGTH = 4
# Augment each sampled text with excerpts of these word counts so the SVMs handle short texts.
EXCERPT_WORD_COUNTS = (1, 2, 4, 12)
SVM_COST = 2.0
SVM_EPOCHS = 12
# Sigmoid slope mapping margin to confidence: 0.5 at the decision boundary, 0.98 at a margin of 1.
CONFIDENCE_SLOPE = 4.0

_BLANK_NON_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
_GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B1)

Family = tuple[str, ...]
Vector = tuple[np.ndarray, np.ndarray]


def features(text: str) -> Vector:
    """Encode the full text as a sparse unit vector of square-rooted byte n-gram frequencies."""
    counts = 0
    for chunk in iter_lowercase_chunks(text):
        padded = b" %b " % b" ".join(chunk.translate(_BLANK_NON_LETTERS).split())
        ngrams = [np.frombuffer(padded, np.uint8).astype(np.uint32)]
        for size in range(1, MAX_NGRAM_LENGTH):
            ngrams.append(ngrams[-1][:-1] << 8 | ngrams[0][size:])
        hashed = np.concatenate(ngrams) * _GOLDEN_RATIO_MULTIPLIER >> (
            32 - FEATURE_BITS
        )
        counts += np.bincount(hashed, minlength=1 << FEATURE_BITS)
    ids = np.flatnonzero(counts > 0)
    nonzero_counts = counts[ids]
    return ids, np.sqrt(nonzero_counts / nonzero_counts.sum(), dtype=np.float32)


@dataclass(frozen=True)
class OneVsOneClassifier:
    """One-vs-one SVMs over the classes in `sides`, with one `weights` row per pair, in order."""

    sides: tuple[Family, ...]
    weights: np.ndarray

    def winner(self, vector: Vector) -> tuple[int, float]:
        """Return the index of the class with most votes and the confidence at its lowest margin."""
        if len(self.sides) == 1:
            return 0, 1.0
        ids, values = vector
        class_margins = [[] for _ in self.sides]
        margins = (self.weights.take(ids, axis=1) @ values).tolist()
        for (first, second), margin in zip(combinations(class_margins, 2), margins):
            first.append(margin)
            second.append(-margin)
        scores = [
            (sum(margin > 0 for margin in row), min(row)) for row in class_margins
        ]
        best = max(scores)
        return scores.index(best), (1 + math.tanh(CONFIDENCE_SLOPE * best[1] / 2)) / 2


@dataclass(frozen=True)
class LanguageModel:
    among_families: OneVsOneClassifier
    within_family: tuple[OneVsOneClassifier, ...]

    @property
    def families(self) -> tuple[Family, ...]:
        return self.among_families.sides

    def classify(self, text: str | None) -> tuple[str, float]:
        if not self.families or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        vector = features(text)
        family_index, family_confidence = self.among_families.winner(vector)
        lang_index, confidence = self.within_family[family_index].winner(vector)
        return self.families[family_index][lang_index], family_confidence * confidence

    def predict(self, text: Column | str) -> Column:
        """Classify each full text, returning a struct of `lang` and a confidence `score` in [0, 1].

        Null texts and texts without letters get "und" with score 0, as does every text if the
        model had no training data.
        """
        model = SparkSession.active().sparkContext.broadcast(self)
        return map_values(
            lambda t: model.value.classify(t), text, "lang string, score double"
        )


def train_language_model(
    labelled: DataFrame,
    families: Mapping[str, str] | None = None,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
) -> LanguageModel:
    """Train on the `text` and `lang` of at most `examples_per_language` rows per language.

    `doc_id` is used only to seed sampling. Rows with no label or no letters are skipped.
    `families` maps languages to family names, and each unmapped language forms its own family.
    If it is not given, languages are clustered by n-gram similarity.
    """
    schema = "lang string, rank int, excerpt int, ids binary, values binary"
    examples = Checkpoint(
        map_rows(
            _sample_per_language(labelled, examples_per_language),
            _build_training_examples,
            schema,
        )
    )
    by_language = examples.rows.filter("excerpt = 0").repartition("lang")
    profiles = map_rows(
        by_language.sortWithinPartitions("lang", "rank"),
        _profiles,
        "lang string, profile binary",
    )
    profile_by_lang = {
        lang: np.frombuffer(data, np.float32)
        for lang, data in sorted(profiles.collect())
    }
    groups = (
        _cluster_languages(profile_by_lang)
        if families is None
        else _group(list(profile_by_lang), families)
    )
    class_sets = [groups, *(tuple((lang,) for lang in family) for family in groups)]
    among_families, *within_family = _fit_classifiers(
        examples.rows, class_sets, examples_per_language
    )
    examples.release()
    return LanguageModel(among_families, tuple(within_family))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows, unchanged, whose `text` is in one of `languages` (default: any known language).

    If the model had no training data, the default drops only texts without letters.
    """
    if not model.families and not languages:
        return docs.filter(_has_letter())
    lang = F.col("found.lang")
    is_allowed = lang.isin(list(languages)) if languages else lang != UNDETERMINED
    predictions = docs.select(
        F.struct("*").alias("document"), model.predict("text").alias("found")
    )
    return predictions.filter(is_allowed & (F.col("found.score") >= min_score)).select(
        "document.*"
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_per_language(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` per language, downsampling before ranking to keep tasks small."""
    usable = labelled.select("doc_id", "lang", "text").filter(
        F.isnotnull("lang") & _has_letter()
    )
    counts = usable.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"The labels name more than {MAX_LANGUAGES} languages")
    records = [
        {"lang": lang, "share": 1.2 * max_rows / count} for lang, count in counts
    ]
    fractions = from_records(
        labelled.sparkSession, records, "lang string, share double"
    )
    return (
        usable.join(F.broadcast(fractions), "lang")
        .withColumn("lot", deterministic_uniform("doc_id", "text"))
        .filter("lot < share")
        .dropDuplicates(["lang", "lot"])
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
        )
        .filter(F.col("rank") <= max_rows)
        .select("lang", "rank", "text")
    )


def _build_training_examples(rows: Iterator[tuple]) -> Iterator[tuple]:
    for lang, rank, text in rows:
        words = text.split()
        starts = np.random.default_rng(rank).integers(
            len(words), size=len(EXCERPT_WORD_COUNTS)
        )
        excerpts = (
            " ".join(words[start : start + size])
            for start, size in zip(starts, EXCERPT_WORD_COUNTS)
        )
        for excerpt_index, example in enumerate([text, *excerpts]):
            if any(map(str.isalpha, example)):
                ids, values = features(example)
                yield lang, rank, excerpt_index, ids.astype(
                    np.uint16
                ).tobytes(), values.tobytes()


def _unpack_vector(ids: bytes, values: bytes) -> Vector:
    return np.frombuffer(ids, np.uint16), np.frombuffer(values, np.float32)


def _profiles(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each language's L2-normalised mean feature vector."""
    for lang, examples in groupby(rows, itemgetter(0)):
        total = np.zeros(1 << FEATURE_BITS, np.float32)
        for *_, ids, values in examples:
            np.add.at(total, *_unpack_vector(ids, values))
        yield lang, (total / np.linalg.norm(total)).tobytes()


def _cluster_languages(profiles: Mapping[str, np.ndarray]) -> tuple[Family, ...]:
    """Cluster n languages into about sqrt(n) families by complete linkage on cosine similarity."""
    similarity = {(a, b): profiles[a] @ profiles[b] for a in profiles for b in profiles}
    families = [(lang,) for lang in profiles]
    while len(families) > math.ceil(math.sqrt(len(profiles))):
        closest_pair = max(
            combinations(families, 2),
            key=lambda pair: min(similarity[a, b] for a in pair[0] for b in pair[1]),
        )
        families = [
            *(family for family in families if family not in closest_pair),
            closest_pair[0] + closest_pair[1],
        ]
    return tuple(sorted(tuple(sorted(family)) for family in families))


def _group(languages: Sequence[str], families: Mapping[str, str]) -> tuple[Family, ...]:
    members = {}
    for lang in languages:
        members.setdefault(families.get(lang, (lang,)), []).append(lang)
    return tuple(map(tuple, members.values()))


def _fit_classifiers(
    examples: DataFrame,
    class_sets: Sequence[tuple[Family, ...]],
    examples_per_class: int,
) -> list[OneVsOneClassifier]:
    """Fit one classifier per class set, training each SVM in its own task on a bounded sample."""
    class_pairs = [pair for classes in class_sets for pair in combinations(classes, 2)]
    assignments = [
        {
            "duel": pair_id,
            "lang": lang,
            "sign": sign,
            "quota": -(-examples_per_class // len(class_langs)),
        }
        for pair_id, pair in enumerate(class_pairs)
        for class_langs, sign in zip(pair, (1, -1))
        for lang in class_langs
    ]
    schema = "duel int, lang string, sign int, quota int"
    partitioned = (
        examples.join(
            F.broadcast(from_records(examples.sparkSession, assignments, schema)),
            "lang",
        )
        .filter("rank <= quota")
        .repartitionById(max(1, len(class_pairs)), "duel")
        .sortWithinPartitions("duel", "lang", "rank", "excerpt")
        .select("duel", "sign", "ids", "values")
    )
    fitted = map_rows(
        partitioned, _fit_pairwise_svms, "duel int, weights binary"
    ).collect()
    weights = {
        class_pairs[pair_id]: np.frombuffer(data, np.float32)
        for pair_id, data in fitted
    }
    return [
        OneVsOneClassifier(
            classes, np.array([weights[pair] for pair in combinations(classes, 2)])
        )
        for classes in class_sets
    ]


def _fit_pairwise_svms(rows: Iterator[tuple]) -> Iterator[tuple]:
    for pair_id, pair_rows in groupby(rows, itemgetter(0)):
        examples = [
            (sign, _unpack_vector(ids, values)) for _, sign, ids, values in pair_rows
        ]
        yield pair_id, fit_svm(examples).tobytes()


def fit_svm(examples: Sequence[tuple[int, Vector]]) -> np.ndarray:
    """Fit a hinge-loss SVM on unit vectors labelled +1 or -1 and return its weights.

    Uses dual coordinate descent (Hsieh et al., 2008).
    """
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(SVM_EPOCHS):
        for index in rng.permutation(len(examples)).tolist():
            sign, (ids, values) = examples[index]
            slack = 1 - sign * float(weights.take(ids) @ values)
            dual = min(max(duals[index] + slack, 0.0), SVM_COST)
            if dual != duals[index]:
                weights[ids] += (dual - duals[index]) * sign * values
                duals[index] = dual
    return weights
