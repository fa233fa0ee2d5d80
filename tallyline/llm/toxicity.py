"""Toxicity classification using maximal-scoring segments.

1. Score each word by its toxic-to-clean log-odds, smoothed with a Dirichlet prior. Words and stems
   significantly associated with toxic text get their own score; the rest share a negative one.
2. Find all passages with a maximal sum of log-odds in a linear scan.
3. Correct for chance matches, which grow with text length. The extreme-value model
   E = K * n * exp(-decay * sum) (Karlin and Altschul, 1990), fitted on clean texts, gives the
   expected number of passages scoring at least as high in n clean words.
4. Sum -log E over a text's passages and calibrate this evidence to a probability with a sigmoid.

This detects a single toxic paragraph in a long document without penalizing long clean documents.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyline import tuning
from tallyline.llm.batches import to_struct_array, iter_slices, iter_text_batches
from tallyline.llm.calibration import fit_sigmoid
from tallyline.llm.corpus import (
    sample_per_label,
    store,
    find_unused_prefix,
    text_or_empty,
)
from tallyline.llm.segments import maximal_segments
from tallyline.llm.words import TokenizedTexts
from tallyline.operators.joins import lookup_join

_STEM_LENGTHS = range(3, 9)
_STEM_SUFFIX = "-"
_PRIOR_COUNT = 1.0
_MIN_RATIO = 3.0
_MIN_G_STATISTIC = 12.0
_SEGMENT_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "log_odds": pa.float64()}
)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds for words and stems (marked by a trailing hyphen), with a background default."""

    entries: Mapping[str, float]
    background: float

    def log_odds(self, words: pa.Array) -> np.ndarray:
        """Look up each word's log-odds, falling back to its longest stem, then the background."""
        scores = np.full(len(words), self.background)
        for length in [*_STEM_LENGTHS, None]:
            lookup = {
                entry.removesuffix(_STEM_SUFFIX): log_odds
                for entry, log_odds in self.entries.items()
                if (len(entry) - 1 if entry.endswith(_STEM_SUFFIX) else None) == length
            }
            if lookup:
                keys = pc.utf8_slice_codeunits(words, 0, length) if length else words
                indices = (
                    pc.index_in(keys, pa.array(list(lookup))).fill_null(-1).to_numpy()
                )
                scores = np.where(
                    indices >= 0, np.array(list(lookup.values()))[indices], scores
                )
        return scores

    def scan(self, text: Column) -> Column:
        """Return a struct with the text's ``n_words`` and maximal-scoring ``segments``."""

        @F.arrow_udf(
            "n_words long, segments array<struct<start:long, end:long, log_odds:double>>"
        )
        def scan(texts: pa.Array) -> pa.Array:
            n_words = np.zeros(len(texts), dtype=np.int64)
            segments = [[]] * len(texts)
            for chunk in iter_slices(texts):
                words = TokenizedTexts(texts[chunk])
                n_words[chunk] = np.diff(words.bounds)
                scores = self.log_odds(words.vocabulary).take(words.codes)
                for row in np.unique(words.owners[scores > 0]):
                    row_slice = slice(*words.bounds[row : row + 2])
                    segments[chunk.start + row] = [
                        (
                            words.starts[row_slice][start],
                            words.ends[row_slice][end - 1],
                            log_odds,
                        )
                        for start, end, log_odds in maximal_segments(scores[row_slice])
                    ]
            return to_struct_array(
                n_words=n_words, segments=pa.array(segments, pa.list_(_SEGMENT_TYPE))
            )

        # Mark the UDF nondeterministic so the optimizer doesn't inline it at every reference.
        return scan.asNondeterministic()(text)


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier combining a lexicon, an extreme-value null model and sigmoid calibration."""

    lexicon: Lexicon
    passages_per_word: float = 1.0
    decay: float = 1.0
    slope: float = 0.0
    intercept: float = -math.inf

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, *, texts_per_label: int = 5000
    ) -> "ToxicityModel":
        """Fit the model on at most ``texts_per_label`` full texts per class (``toxic`` 0 or 1).

        ``labels`` has the columns ``doc_id`` and ``toxic``. Rows with a null or invalid label or no
        matching document are ignored, and duplicates count once. If either class has no examples,
        the returned model scores every text as 0.
        """
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        labelled = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
        labelled = labelled.filter("label IN (0, 1)").distinct()
        labelled = store(labelled.join(texts.select("doc_id").distinct(), "doc_id"))
        n_labelled = dict(labelled.groupBy("label").count().collect())
        if len(n_labelled) < 2:
            return cls(Lexicon({}, 0.0))
        sampled_texts = lookup_join(
            texts, sample_per_label(labelled, "doc_id", texts_per_label), "doc_id"
        )
        repartitioned = sampled_texts.repartition(
            tuning.get_shuffle_partitions(docs.sparkSession), "label", "place"
        )
        sample = store(
            repartitioned.groupBy("label", "place").agg(F.max("text").alias("text")),
            wide=True,
        )
        model = cls(_build_lexicon(_count_independent_occurrences(sample)))

        scanned = store(
            sample.select("label", model.lexicon.scan(F.col("text")).alias("scan"))
        )
        scores = F.col("scan.segments.log_odds")
        total = F.aggregate(scores, F.lit(0.0), lambda acc, x: acc + x)
        clean_stats = (
            scanned.filter("label = 0")
            .select("scan.n_words", F.size(scores), total)
            .collect()
        )
        n_words, n_passages, log_odds = (
            math.fsum(column) + 1 for column in zip(*clean_stats)
        )
        model = replace(
            model, passages_per_word=n_passages / n_words, decay=n_passages / log_odds
        )

        evidence_rows = scanned.select(
            "label", model._evidence(F.col("scan"))
        ).collect()
        label, evidence = np.array(sorted(evidence_rows)).T
        # Reweight because the sample's class balance may differ from that of the corpus.
        weights = np.array([n_labelled[k] / np.sum(label == k) for k in (0, 1)])[
            label.astype(int)
        ]
        slope, intercept = fit_sigmoid(evidence, label == 1, weights)
        return replace(model, slope=slope, intercept=intercept)

    def score(self, docs: DataFrame, *, significance: float = 0.05) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic, and its toxic ``passages``.

        Each passage has zero-based ``start`` and ``end`` code point offsets, ``log_odds``, and an
        E-value, ``expected``, of at most ``significance``. Null and empty texts get the same score
        as any text with no evidence. Rows are scored independently and without truncation.
        """
        scan_col = find_unused_prefix(docs)
        scan = F.col(scan_col)
        passages = F.transform(
            scan["segments"],
            lambda segment: segment.withField(
                "expected", F.exp(-self._surprise(scan, segment))
            ),
        )
        output_columns = {
            "score": self._probability(scan),
            "passages": F.filter(
                passages, lambda passage: passage["expected"] <= significance
            ),
        }
        scanned = docs.withColumn(scan_col, self.lexicon.scan(text_or_empty()))
        return scanned.withColumns(output_columns).drop(scan_col)

    def drop_toxic(self, docs: DataFrame, *, threshold: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
        scan_col = find_unused_prefix(docs)
        scanned = docs.withColumn(scan_col, self.lexicon.scan(text_or_empty()))
        return scanned.filter(self._probability(F.col(scan_col)) < threshold).drop(
            scan_col
        )

    def _surprise(self, scan: Column, segment: Column) -> Column:
        return self.decay * segment["log_odds"] - F.log(
            self.passages_per_word * scan["n_words"]
        )

    def _evidence(self, scan: Column) -> Column:
        def add_evidence(acc: Column, segment: Column) -> Column:
            return acc + F.greatest(self._surprise(scan, segment), F.lit(0.0))

        return F.log1p(F.aggregate(scan["segments"], F.lit(0.0), add_evidence))

    def _probability(self, scan: Column) -> Column:
        return 1 / (1 + F.exp(-self.slope * self._evidence(scan) - self.intercept))


def _count_independent_occurrences(sample: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts in which each ``word`` occurs in a new context.

    A context is new if no earlier text had the word with the same left or right neighbour. This
    stops duplicates and near-duplicates of one toxic text from making its rare words look toxic.
    """
    schema = "label int, place int, word string, side int, neighbour bigint"
    return store(
        sample.mapInArrow(_iter_first_occurrences, schema)
        .groupBy("label", "word", "side", "neighbour")
        .agg(F.min("place").alias("place"))
        .groupBy("label", "word", "place")
        .count()
        .filter("count = 2")
        .groupBy("word")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    )


def _iter_first_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_batches(batches):
        words = TokenizedTexts(batch["text"])
        _, first_indices = np.unique(
            words.owners * len(words.vocabulary) + words.codes, return_index=True
        )
        rows = words.owners[first_indices]
        hashes = words.hashes().view(np.int64)
        for side in (-1, 1):
            neighbour_indices = np.clip(
                first_indices + side, words.bounds[rows], words.bounds[rows + 1] - 1
            )
            yield pa.record_batch(
                {
                    "label": batch["label"].take(rows),
                    "place": batch["place"].take(rows),
                    "word": words.vocabulary.take(words.codes[first_indices]),
                    "side": np.full(len(first_indices), side, dtype=np.int32),
                    "neighbour": hashes[neighbour_indices],
                }
            )


def _build_lexicon(word_counts: DataFrame) -> Lexicon:
    """Build a lexicon, assigning each word to its most specific significant entry or background."""
    sums = [F.sum(label).alias(label) for label in ("toxic", "clean")]
    n_toxic, n_clean = ((n or 0) + 1 for n in word_counts.agg(*sums).first())
    word = F.col("word")
    stems = [
        F.when(
            F.length(word) >= n, F.concat(F.left(word, F.lit(n)), F.lit(_STEM_SUFFIX))
        )
        for n in _STEM_LENGTHS
    ]
    entries = word_counts.select(
        "*", F.posexplode(F.array(*stems, word)).alias("depth", "entry")
    ).dropna()

    # G-test for whether an entry is more than _MIN_RATIO times as frequent in toxic texts.
    p_toxic = _MIN_RATIO * n_toxic / (_MIN_RATIO * n_toxic + n_clean)
    toxic, clean = F.col("toxic"), F.col("clean")
    terms = (
        n * F.log(n / (p * (toxic + clean)))
        for n, p in ((toxic, p_toxic), (clean, 1 - p_toxic))
    )
    g_statistic = 2 * sum(F.coalesce(term, F.lit(0.0)) for term in terms)
    is_significant = (toxic > p_toxic * (toxic + clean)) & (
        g_statistic >= _MIN_G_STATISTIC
    )
    significant = store(
        entries.groupBy("entry").agg(*sums).filter(is_significant).select("entry")
    )
    counts = (
        lookup_join(entries, significant, "entry")
        .groupBy("word", "toxic", "clean")
        .agg(F.max_by("entry", "depth").alias("entry"))
        .groupBy("entry")
        .agg(*sums)
        .collect()
    )

    def log_odds(toxic_count: int, clean_count: int) -> float:
        prior = _PRIOR_COUNT / (n_toxic + n_clean)
        return math.log(
            (toxic_count / n_toxic + prior) / (clean_count / n_clean + prior)
        )

    entry_scores = {row.entry: log_odds(row.toxic, row.clean) for row in sorted(counts)}
    matched_toxic, matched_clean = (
        sum(row[label] for row in counts) for label in ("toxic", "clean")
    )
    return Lexicon(
        entry_scores, log_odds(n_toxic - matched_toxic, n_clean - matched_clean)
    )
