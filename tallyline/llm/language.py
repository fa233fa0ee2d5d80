"""Hierarchical language identification: predict the family, then the language within it.

Each level uses one-vs-one linear support vector machines (SVMs) on hashed character n-grams.
Related languages thus get a classifier that learns only what distinguishes them, and a hundred
languages need a few hundred classifiers instead of five thousand. Each classifier is trained in
its own task on a bounded sample; prediction needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline.llm.batches import (
    to_struct_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    iter_slices,
)
from tallyline.llm.calibration import fit_sigmoid
from tallyline.llm.corpus import sample_per_label, text_or_empty, with_struct_fields
from tallyline.llm.words import SPACE, to_code_points, normalize_code_points, is_letter
from tallyline.operators.joins import lookup_join

UNDETERMINED = "und"

# Language families and their members' ISO 639-1 codes.
LANGUAGE_FAMILIES = {
    "Baltic": "lt lv",
    "Bantu": "rw sn sw xh zu",
    "Celtic": "br cy ga gd",
    "Dravidian": "kn ml ta te",
    "Germanic": "af da de en fo fy is lb nb nl nn no sv",
    "Indo-Aryan": "as bn gu hi mr ne or pa si ur",
    "Iranian": "fa ku ps tg",
    "Malayo-Polynesian": "id jv mg ms su tl",
    "Romance": "ca es fr gl it la oc pt ro",
    "Semitic": "am ar he mt ti",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Turkic": "az kk ky tk tr tt uz",
    "Uralic": "et fi hu",
}

_MAX_NGRAM_LENGTH = 5
_FEATURE_BITS = 14
_N_FEATURES = 2**_FEATURE_BITS
_EXCERPT_WORDS = (2, 6, 20)
_SLACK_COST = 4.0
_MAX_EPOCHS = 30
_TOLERANCE = 0.1


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages by family, with one row of weights in ``machines`` per class pair.

    Each classifier outputs the log-odds of its first class. Pairs of families come first, then
    pairs of languages within each family, all in ``itertools.combinations`` order.
    """

    families: Sequence[Sequence[str]]
    machines: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        texts_per_language: int = 2000,
        families: Mapping[str, str] = LANGUAGE_FAMILIES,
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, using at most ``texts_per_language`` distinct texts.

        Rows with no language or no letters are ignored. A tag such as ``pt-BR`` belongs to the
        family of ``pt``, and a language missing from ``families`` forms its own family.
        """
        label = F.col("lang").cast("string").alias("label")
        labelled_df = docs.select(label, text_or_empty().alias("text"))
        sample_df = sample_per_label(
            labelled_df.filter(_has_letter()), "text", texts_per_language
        )
        languages = sorted(
            row.label for row in sample_df.select("label").distinct().collect()
        )
        family_groups = _group_by_family(languages, families)
        class_pairs = list(combinations(family_groups, 2))
        for family in family_groups:
            class_pairs += combinations([[language] for language in family], 2)
        assignments_df = docs.sparkSession.createDataFrame(
            [
                (
                    pair_id,
                    language,
                    group is pair[0],
                    -(-texts_per_language // len(group)),
                )
                for pair_id, pair in enumerate(class_pairs)
                for group in pair
                for language in group
            ],
            "contest int, label string, is_first boolean, quota int",
        )
        classifiers_df = (
            lookup_join(sample_df, assignments_df, "label")
            .filter("place < quota")
            .repartitionById(max(len(class_pairs), 1), "contest")
            .groupBy("contest")
            .applyInArrow(_train_pairwise_classifier, "contest int, machine binary")
        )
        weight_bytes = b"".join(row.machine for row in sorted(classifiers_df.collect()))
        return cls(
            family_groups,
            np.frombuffer(weight_bytes, np.float32).reshape(-1, _N_FEATURES + 1),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, the predicted language of ``text``, and ``score``, its probability.

        A text that is null or has no letters gets ``und`` with score 0, as does every text if the
        model is empty. Ties go to the earlier tag. Rows are scored independently, on the full text.
        """
        families = self.families
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.machines)

        @F.arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            languages = np.full(len(texts), UNDETERMINED, dtype=object)
            scores = np.zeros(len(texts))
            valid_rows = np.flatnonzero(texts.is_valid()) if families else np.arange(0)
            for chunk, features in _extract_features(texts.take(valid_rows)):
                predictions = _predict_from_features(
                    families, broadcast_weights.value, features
                )
                languages[valid_rows[chunk]], scores[valid_rows[chunk]] = predictions
            return to_struct_array(
                lang_pred=pa.array(languages, pa.string()), score=scores
            )

        return with_struct_fields(
            docs, predict_language(F.when(_has_letter(), text_or_empty()))
        )


def _predict_from_features(
    families: Sequence[Sequence[str]], weights: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the predicted language and its probability for each row of features."""
    n_classes = np.array([len(families), *map(len, families)])
    weight_groups = np.split(weights, np.cumsum(n_classes * (n_classes - 1) // 2)[:-1])
    family_ids, scores = _predict_by_pairwise_coupling(
        features, weight_groups[0], len(families)
    )
    languages = np.empty(len(features), dtype=object)
    for family_id in np.unique(family_ids):
        mask = family_ids == family_id
        family = families[family_id]
        language_ids, probs = _predict_by_pairwise_coupling(
            features[mask], weight_groups[family_id + 1], len(family)
        )
        languages[mask] = np.array(family, dtype=object)[language_ids]
        scores[mask] *= probs
    return languages, scores


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, str]
) -> list[list[str]]:
    family_by_code = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    languages_by_family = defaultdict(list)
    for language in languages:
        code = language.lower().replace("_", "-").partition("-")[0]
        languages_by_family[family_by_code.get(code, code)].append(language)
    return list(languages_by_family.values())


def _extract_features(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield features by chunk: square roots of relative n-gram frequencies, then a bias of 1."""
    n_columns = _N_FEATURES + 1
    for chunk in iter_slices(texts, 2**17, row_bytes=2**11):
        code_points, offsets = to_code_points(texts[chunk])
        code_points = normalize_code_points(code_points, is_letter)
        keep_mask = code_points != SPACE
        keep_mask[1:] |= code_points[:-1] != SPACE
        keep_mask[offsets[:-1]] = True
        code_points = code_points[keep_mask]
        offsets = lengths_to_offsets(
            np.add.reduceat(keep_mask, offsets[:-1], dtype=int)
        )
        row_offsets = (offsets_to_parent_indices(offsets) * n_columns).astype(np.uint32)
        hashes = np.ones(len(code_points) + 1, dtype=np.uint32)
        counts = np.zeros((len(offsets) - 1) * n_columns, dtype=np.uint32)
        for shift in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
            hashes = (hashes[:-1] + code_points[shift:]) * np.uint32(0x9E3779B1)
            ngram_row_offsets = row_offsets[: len(hashes)]
            flat_indices = ngram_row_offsets + (hashes >> (32 - _FEATURE_BITS))
            np.add.at(
                counts,
                flat_indices[ngram_row_offsets == row_offsets[shift:]],
                np.uint32(1),
            )
        counts = counts.reshape(-1, n_columns).astype(np.float32)
        features = np.sqrt(counts / counts.sum(axis=1, keepdims=True))
        features[:, -1] = 1
        yield chunk, features


def _predict_by_pairwise_coupling(
    features: np.ndarray, weights: np.ndarray, n_classes: int
) -> tuple[np.ndarray, ...]:
    """Return the most likely class and its probability by pairwise coupling (Price et al., 1994)."""
    odds = np.exp(np.clip(features @ weights.T, -40, 40), dtype=np.float64)
    inverse_probs = np.ones((len(features), n_classes))
    for pair_id, (first, second) in enumerate(combinations(range(n_classes), 2)):
        inverse_probs[:, first] += 1 / odds[:, pair_id]
        inverse_probs[:, second] += odds[:, pair_id]
    probs = 1 / inverse_probs
    return probs.argmax(axis=1), probs.max(axis=1) / probs.sum(axis=1)


def _train_pairwise_classifier(entries: pa.Table) -> pa.Table:
    """Train a calibrated SVM for one class pair, adding excerpts so that it handles short texts."""
    entries = entries.sort_by([("label", "ascending"), ("place", "ascending")])
    rng = np.random.default_rng(0)
    texts = []
    for text in entries["text"].to_pylist():
        words = text.split()
        starts = rng.integers(len(words), size=len(_EXCERPT_WORDS))
        texts += [
            text,
            *(
                " ".join(words[start : start + n])
                for start, n in zip(starts, _EXCERPT_WORDS)
            ),
        ]
    examples = [
        (indices := np.flatnonzero(row).astype(np.int32), row[indices])
        for _, features in _extract_features(pa.array(texts, pa.large_string()))
        for row in features
    ]
    is_positive = np.repeat(entries["is_first"].to_numpy(), 1 + len(_EXCERPT_WORDS))
    weights = _fit_svm(examples, np.where(is_positive, 1.0, -1.0), rng)
    margins = np.array([weights.take(indices) @ values for indices, values in examples])
    slope, intercept = fit_sigmoid(margins, is_positive)
    weights *= slope
    weights[-1] += intercept
    return pa.table({"contest": entries["contest"][:1], "machine": [weights.tobytes()]})


def _fit_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(_N_FEATURES + 1, dtype=np.float32)
    dual_coefs = np.zeros(len(examples))
    diagonal_term = 1 / (2 * _SLACK_COST)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(examples)):
            indices, values = examples[i]
            gradient = (
                labels[i] * (weights.take(indices) @ values)
                - 1
                + diagonal_term * dual_coefs[i]
            )
            if gradient < 0 or dual_coefs[i] > 0:
                step = max(
                    -gradient / (values @ values + diagonal_term), -dual_coefs[i]
                )
                dual_coefs[i] += step
                weights[indices] += step * labels[i] * values
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights
