"""Telling the language of texts in two steps: first the family, then the language within it.

A text is the profile of its hashed byte n-grams. At each step, one linear support vector machine
per pair of candidates decides between the two, so that close relatives are told apart by a model
that has seen nothing else. The machines are fitted side by side in tasks, on a bounded sample.
Prediction reads all rows and shuffles nothing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.arrays import to_matrix, logistic, offsets_to_parent_indices
from tallymill.llm.sampling import sample_per_group
from tallymill.llm.tasks import annotate, prepare_tasks, slice_batches, to_strings
from tallymill.llm.words import SPLIT_ON_ASCII_NON_LETTERS, concat_texts
from tallymill.operators.columns import named
from tallymill.storage import materialize, scratch_released

UNDETERMINED = "und"

# ISO 639-1 codes by language family. All other labels form one more family, or several if many.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}
_OTHER_FAMILY = "other"
_OTHER_FAMILY_SIZE = 12

_FEATURE_HASH_BITS = 12
_NUM_FEATURES = 1 << _FEATURE_HASH_BITS
_GRAM_MASKS = (0xFFFF, 0xFFFFFF, 0xFFFFFFFF)
_PENALTY = 10.0
_MAX_EPOCHS = 20
_TOLERANCE = 0.05
# A text exactly on a machine's margin gets a confidence of 0.98.
_SHARPNESS = 4.0


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Candidates, and for each pair of them a row of weights that is positive for the first."""

    candidates: Sequence[str]
    weights: np.ndarray

    def decide(self, profiles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per profile the candidate whose worst duel is best, the first on a tie, and how sure."""
        worst = np.full((len(self.candidates), len(profiles)), np.inf)
        pairs = combinations(range(len(self.candidates)), 2)
        for (first, second), margins in zip(
            pairs, np.vecdot(self.weights[:, None], profiles)
        ):
            worst[first] = np.minimum(worst[first], margins)
            worst[second] = np.minimum(worst[second], -margins)
        winners = np.array(self.candidates, object)[worst.argmax(axis=0)]
        return winners, logistic(_SHARPNESS * worst.max(axis=0))


@dataclass(frozen=True)
class LanguageModel:
    """One tournament among the families, and one within each. A pair takes 16 KB."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The language, family and confidence of each text."""
        language, family = np.full((2, len(texts)), UNDETERMINED, object)
        score = np.zeros(len(texts))
        lettered = np.array([any(map(str.isalpha, text)) for text in to_strings(texts)])
        if self.languages:
            profiles = _extract_ngram_features(texts)
            family[lettered], score[lettered] = self.families.decide(profiles[lettered])
            for name, tournament in self.languages.items():
                own = family == name
                language[own], confidence = tournament.decide(profiles[own])
                score[own] *= confidence
        return language, family, score


@scratch_released()
def fit_languages(
    docs: DataFrame,
    max_per_language: int = 500,
    max_languages: int | None = None,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Learn every label from up to ``max_per_language`` texts each.

    Labels outside ``families`` form the family ``other``. If there are over twelve, they are
    grouped by the likeness of their texts into families named after a member, like ``other-ja``.
    A caller who wants a model of just the commonest labels gives their number as ``max_languages``.

    Repeated texts count once, and rows without a label or without a letter are ignored. A model
    without any examples calls every text undetermined.
    """
    prepare_tasks(docs.sparkSession)
    labelled = docs.select(
        named(label).cast("string").alias("lang"),
        named(text).cast("string").alias("text"),
    ).filter(F.col("lang").isNotNull())
    if max_languages is not None:
        commonest = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang")
        wanted = [row.lang for row in commonest.take(max_languages)]
        labelled = labelled.filter(F.col("lang").isin(wanted))
    usable = labelled.filter(F.col("text").rlike(r"\p{L}"))
    sample = materialize(sample_per_group(usable, "lang", "text", max_per_language))

    family_of = {code: family for family, codes in families.items() for code in codes}
    members: dict[str, list[str]] = {}
    for code in sorted(row.lang for row in sample.select("lang").distinct().collect()):
        members.setdefault(family_of.get(code, _OTHER_FAMILY), []).append(code)
    if len(members.get(_OTHER_FAMILY, ())) > _OTHER_FAMILY_SIZE:
        others = sample.filter(F.col("lang").isin(members.pop(_OTHER_FAMILY)))
        for codes in _cluster_languages(others):
            members.setdefault(f"{_OTHER_FAMILY}-{codes[0]}", []).extend(codes)

    # A side of a duel is a tuple of languages: a whole family, or one language of it.
    fields = [[tuple(codes) for codes in members.values()]]
    fields += [[(code,) for code in codes] for codes in members.values()]
    weights = _fit_pairwise_classifiers(
        sample, [duel for sides in fields for duel in combinations(sides, 2)]
    )
    among_families, *within = (
        OneVsOneClassifier(
            names,
            np.reshape(
                [weights[d] for d in combinations(sides, 2)], (-1, _NUM_FEATURES)
            ),
        )
        for names, sides in zip([list(members), *members.values()], fields)
    )
    return LanguageModel(among_families, dict(zip(members, within)))


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``lang_family`` and ``lang_score`` (0 to 1), judging the whole text.

    A text that is null or has no letter is ``und`` with score 0. Repeated rows each get their
    result, and existing columns of those names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs,
        {text: "STRING"},
        lambda texts: shared.value.predict(texts),
        "lang_pred STRING, lang_family STRING, lang_score DOUBLE",
    )


def _extract_ngram_features(texts: pa.Array) -> np.ndarray:
    """Per text the roots of the shares of its hashed 2-, 3- and 4-grams: a vector of length 1."""
    content, offsets = concat_texts(texts, b"    ")
    data = b" " + content.translate(SPLIT_ON_ASCII_NON_LETTERS) + b"  "
    grams = np.ndarray(len(content), "<u4", data, strides=1)
    # N-grams that begin with two spaces say nothing, and only they could reach the next text.
    telling = grams & 0xFFFF != 0x2020
    grams = grams[telling]
    rows = offsets_to_parent_indices(offsets)[telling] << _FEATURE_HASH_BITS
    counts = np.zeros((len(texts), _NUM_FEATURES), np.float32)
    for mask in _GRAM_MASKS:
        slots = (grams & mask) * np.uint32(0x9E3779B1) >> 32 - _FEATURE_HASH_BITS
        counts += np.bincount(rows + slots, minlength=counts.size).reshape(counts.shape)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _cluster_languages(sample: DataFrame) -> list[list[str]]:
    """All languages in groups of bounded size, joining those with the closest profiles first."""

    def average(rows: pa.Table) -> pa.Table:
        parts = slice_batches(rows.sort_by("text").to_batches(), "text")
        total = sum(_extract_ngram_features(part["text"]).sum(axis=0) for part in parts)
        return pa.table(
            {"lang": rows["lang"][:1], "profile": [total / np.linalg.norm(total)]}
        )

    means = sample.groupBy("lang").applyInArrow(
        average, "lang STRING, profile ARRAY<FLOAT>"
    )
    means = means.toArrow().sort_by("lang")
    codes = means["lang"].to_pylist()
    profiles = to_matrix(means["profile"])
    pairs = np.triu_indices(len(codes), 1)
    closest_first = np.argsort(-(profiles @ profiles.T)[pairs], kind="stable")
    groups = {number: (number,) for number in range(len(codes))}
    for first, second in np.transpose(pairs)[closest_first].tolist():
        merged = groups[first] + groups[second]
        if groups[first] is not groups[second] and len(merged) <= _OTHER_FAMILY_SIZE:
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        sorted(codes[number] for number in group) for group in set(groups.values())
    )


def _fit_pairwise_classifiers(
    sample: DataFrame, duels: Sequence[tuple]
) -> dict[tuple, np.ndarray]:
    """The weights of each duel. One task per duel gets the sample texts of both its sides."""
    seats = [
        (number, code, sign)
        for number, duel in enumerate(duels)
        for side, sign in zip(duel, (1, -1))
        for code in side
    ]
    seating = sample.sparkSession.createDataFrame(
        seats, "duel INT, lang STRING, sign INT"
    )

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("text", "ascending"), ("sign", "ascending")])
        profiles = [
            _extract_ngram_features(part["text"])
            for part in slice_batches(rows.to_batches(), "text")
        ]
        weights = _fit_linear_svm(
            [row for part in profiles for row in part], rows["sign"].to_pylist()
        )
        return pa.table({"duel": rows["duel"][:1], "weights": [weights]})

    # A short excerpt of each text teaches the machines what a few words look like.
    choice = F.xxhash64("text")
    excerpt = F.substring(
        "text",
        (1 + F.pmod(choice, F.length("text"))).cast("int"),
        (12 + F.pmod(choice, F.lit(48))).cast("int"),
    )
    examples = sample.withColumn("text", F.explode(F.array("text", excerpt)))
    fitted = (
        examples.join(F.broadcast(seating), "lang")
        .repartition(max(len(duels), 1), "duel")
        .groupBy("duel")
        .applyInArrow(fit, "duel INT, weights ARRAY<FLOAT>")
    )
    return {
        duels[row.duel]: np.array(row.weights, np.float32) for row in fitted.collect()
    }


def _fit_linear_svm(profiles: Sequence[np.ndarray], signs: Sequence[int]) -> np.ndarray:
    """A linear machine with squared hinge loss, by dual coordinate descent (Hsieh, 2008)."""
    weights = np.zeros(_NUM_FEATURES, np.float32)
    duals = [0.0] * len(signs)
    softness = 0.5 / _PENALTY
    random = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        largest_step = 0.0
        for example in random.permutation(len(signs)).tolist():
            profile = profiles[example]
            sign = signs[example]
            dual = duals[example]
            gradient = sign * float(weights @ profile) - 1 + softness * dual
            if step := max(-dual, -gradient / (1 + softness)):
                duals[example] += step
                weights += step * sign * profile
                largest_step = max(largest_step, abs(step))
        if largest_step < _TOLERANCE:
            break
    return weights
