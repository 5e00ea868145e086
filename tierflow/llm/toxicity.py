"""Toxicity scoring by maximum-scoring segment search.

Tokens that are much more likely in toxic documents score their log-odds under a Dirichlet prior, and every other token
incurs a small gap penalty. A linear scan finds all maximal-scoring segments, so a short toxic passage is not diluted by
a long text. Extreme-value statistics estimate how often such segments occur in clean text of the same length, and a
logistic curve fitted on out-of-fold scores calibrates this into a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    exp,
    lit,
    log1p,
    make_valid_utf8,
    pmod,
    when,
)

from tierflow.llm import corpus
from tierflow.llm.arrays import RaggedArray, run_start_mask
from tierflow.llm.examples import MAX_EXAMPLES, sample_examples
from tierflow.llm.segments import joint_surprisal, maximal_segments, tail_decay_rate
from tierflow.llm.tasks import (
    Batches,
    Columns,
    apply_arrow_udf,
    map_batches,
    struct_array,
)
from tierflow.llm.words import TokenizedTexts, split_words
from tierflow.sources.workspace import ScratchFolder

FOLDS = 5

# Tokens are also counted by prefix, so that learned weights generalize to other forms of the same word.
STEM_LENGTHS = (4, 6)

_CELLS = 2 * FOLDS
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "log_odds": pa.float64(),
        "expected": pa.float64(),
    }
)
_RESULT_SCHEMA = "surprise double, passages array<struct<start: long, stop: long, log_odds: double, expected: double>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Hyperparameters for fitting a toxicity model.

    Training uses at most `max_examples` documents and `max_terms` candidate terms. The Dirichlet prior adds `prior`
    pseudo-counts to each term, split in proportion to class size. A term is kept if its log-odds reach `min_log_odds`
    and the log-likelihood ratio of its counts reaches `min_evidence`. Other tokens are penalized by `gap_cost`.
    A passage is reported if its E-value (the expected number of segments scoring at least as high in clean text of
    the same length) is at most `max_expected`.
    """

    max_examples: int = MAX_EXAMPLES
    max_terms: int = 100_000
    prior: float = 1.0
    min_log_odds: float = 2.5
    min_evidence: float = 9.0
    gap_cost: float = 0.05
    max_expected: float = 0.5


@dataclass(frozen=True)
class Lexicon:
    """Toxic `terms` with their `log_odds`, and the tail `decay` rate of segment scores in clean text."""

    terms: list[str]
    log_odds: list[float]
    gap_cost: float
    decay: float
    max_expected: float

    def search(self, text: Column) -> Column:
        """Return a struct of a text's significant `passages` and the joint surprisal of all segments (`surprise`)."""
        return apply_arrow_udf(
            partial(_find_toxic_passages, lexicon=self),
            _RESULT_SCHEMA,
            make_valid_utf8(text),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic calibration that maps a text's log-surprisal to its probability of being toxic."""

    lexicon: Lexicon
    intercept: float
    slope: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, a `score` from 0 to 1, and the significant `passages` in text order for each row.

        Each passage has its UTF-8 byte range (start, stop), its log_odds, and its E-value in clean text (`expected`).
        Ties between segments go to the shorter one. Scoring uses only the full text, so ids may be null or duplicated.
        Null or empty text gets the lowest score. Other columns are ignored, and empty input gives empty output.
        """
        results = docs.select(
            corpus.doc_id(), self.lexicon.search(corpus.text()).alias("found")
        )
        logit = self.intercept + self.slope * log1p("found.surprise")
        return results.select(
            "doc_id", (1 / (1 + exp(-logit))).alias("score"), "found.passages"
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the documents that `labels` (doc_id, label) marks as toxic (1) or clean (0).

    See `sample_examples` for label edge cases. If either class has no examples, every text scores the smoothed base
    rate of the toxic class.
    """
    with ScratchFolder(docs.sparkSession) as scratch:
        sampled = sample_examples(docs, labels, settings.max_examples)
        fold = pmod(F.hash("doc_id"), lit(FOLDS)).alias("fold")
        examples = scratch.table(
            sampled.select(make_valid_utf8("text").alias("text"), "label", fold)
        )
        terms, counts, totals = _count_terms(examples, settings.max_terms, scratch)

        def fit_lexicon(folds: list[int]) -> Lexicon:
            return _build_lexicon(
                terms, counts[:, folds].sum(axis=1), totals[folds].sum(axis=0), settings
            )

        oof_lexicons = [
            fit_lexicon([other for other in range(FOLDS) if other != fold])
            for fold in range(FOLDS)
        ]
        oof_scores = map_batches(
            examples,
            partial(_score_out_of_fold, lexicons=oof_lexicons),
            "surprise double, label int",
        )
        surprisals, targets = (
            column.to_numpy()
            for column in oof_scores.toArrow().sort_by("surprise").columns
        )
    return ToxicityModel(
        fit_lexicon(list(range(FOLDS))),
        *_fit_logistic_curve(np.log1p(surprisals), targets),
    )


def _extract_tokens_and_terms(
    words: TokenizedTexts,
) -> tuple[np.ndarray, list[pa.Array]]:
    """Return each word's token id, and the term arrays: the distinct tokens, then their stems for each stem length.

    A token is a lowercased word stripped of surrounding punctuation and symbols. A stem is null unless the token is
    longer than the stem length.
    """
    lowered = pc.utf8_lower(words.vocabulary.cast(pa.string()))
    encoded = pc.dictionary_encode(
        pc.replace_substring_regex(lowered, r"^[^\pL\pN]+|[^\pL\pN\pM]+$", "")
    )
    tokens = encoded.dictionary
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()
    stems = [
        pc.if_else(lengths > n, pc.utf8_replace_slice(tokens, n, 2**31, "-"), None)
        for n in STEM_LENGTHS
    ]
    return encoded.indices.to_numpy().astype(np.int64)[words.ids.values], [
        tokens,
        *stems,
    ]


def _count_in_batches(batches: Batches) -> Iterator[Columns]:
    """Count each `term` per (fold, label) `cell`. Tokens count once per document; the null term holds the totals."""
    for batch in batches:
        words = split_words(RaggedArray.of_texts(batch["text"]), _SEPARATORS)
        (token_ids, terms), cells = (
            _extract_tokens_and_terms(words),
            2 * batch["fold"].to_numpy() + batch["label"].to_numpy(),
        )
        pairs = np.sort(token_ids * len(cells) + words.ids.owners())
        token_id, row = np.divmod(pairs[run_start_mask(pairs)], len(cells))
        yield {
            "term": [None] * _CELLS,
            "cell": np.arange(_CELLS),
            "n": np.bincount(cells[row], minlength=_CELLS),
        }
        keys, doc_counts = np.unique(token_id * _CELLS + cells[row], return_counts=True)
        for term_array in terms:
            counts = pa.record_batch(
                {
                    "term": term_array.take(keys // _CELLS),
                    "cell": keys % _CELLS,
                    "n": doc_counts,
                }
            )
            yield counts.drop_null()


def _count_terms(
    examples: DataFrame, max_terms: int, scratch: ScratchFolder
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the top terms by toxic-to-clean ratio, counts by (term, fold, label), and totals by (fold, label)."""
    cells = [
        F.sum(when(col("cell") == cell, col("n")).otherwise(0))
        for cell in range(_CELLS)
    ]
    toxic, clean = sum(cells[1::2]), sum(cells[::2])
    counts = scratch.table(
        map_batches(examples, _count_in_batches, "term string, cell long, n long")
        .groupBy("term")
        .agg(
            array(*cells).alias("cells"),
            toxic.alias("toxic"),
            (toxic / (clean + 1)).alias("leaning"),
        )
        .filter(col("term").isNull() | (col("toxic") > 1) & (col("term") != ""))
    )
    ranked = (
        counts.filter(col("term").isNotNull())
        .orderBy(desc("leaning"), "term")
        .limit(max_terms)
        .toArrow()
    )
    totals = counts.filter(col("term").isNull()).first()
    return (
        ranked["term"].to_numpy(),
        pc.list_flatten(ranked["cells"]).to_numpy().reshape(-1, FOLDS, 2),
        np.reshape(totals["cells"] if totals else [0] * len(cells), (FOLDS, 2)),
    )


def _build_lexicon(
    terms: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    settings: ToxicitySettings,
) -> Lexicon:
    """Build a lexicon from counts by (term, label) and the totals of both labels."""
    if not totals.all():
        return Lexicon([], [], settings.gap_cost, 1.0, settings.max_expected)
    class_priors = totals / totals.sum()
    smoothed = counts + settings.prior * class_priors
    odds = smoothed / (totals - counts + settings.prior)
    log_odds = np.log(odds[:, 1] / odds[:, 0])
    expected_counts = np.maximum(counts.sum(axis=1, keepdims=True), 1) * class_priors
    evidence = (counts * np.log(np.maximum(counts, 1) / expected_counts)).sum(axis=1)
    selected = (log_odds >= settings.min_log_odds) & (evidence >= settings.min_evidence)

    scores = log_odds[selected]
    clean_probs = smoothed[selected, 0] / (totals[0] + smoothed[selected, 0].sum())
    # The expected token score in clean text must be negative, or segments would grow with text length.
    gap_cost = max(
        settings.gap_cost, float(2 * (clean_probs @ scores) / (1 - clean_probs.sum()))
    )
    decay = tail_decay_rate(scores, clean_probs, gap_cost)
    return Lexicon(
        terms[selected].tolist(),
        scores.tolist(),
        gap_cost,
        decay,
        settings.max_expected,
    )


def _find_toxic_passages(column: pa.Array, lexicon: Lexicon) -> pa.StructArray:
    texts = RaggedArray.of_texts(column)
    words = split_words(texts, _SEPARATORS)
    toxic_terms = pa.array(lexicon.terms, pa.string())
    weights = np.append(lexicon.log_odds, 0.0)
    token_ids, terms = _extract_tokens_and_terms(words)
    scores = np.max(
        [
            weights[pc.index_in(term_array, toxic_terms).fill_null(-1).to_numpy()]
            for term_array in terms
        ],
        axis=0,
    )[token_ids]
    positions = np.flatnonzero(scores)
    hits = RaggedArray(positions, np.searchsorted(positions, words.ids.offsets))
    n_words = words.ids.lengths

    surprisals = np.zeros(len(texts))
    passages = [[] for _ in range(len(texts))]
    for row in np.flatnonzero(hits.lengths):
        segments = maximal_segments(
            hits[row].tolist(), scores[hits[row]].tolist(), lexicon.gap_cost
        )
        neg_log_evalues = [
            lexicon.decay * segment.score - math.log(n_words[row])
            for segment in segments
        ]
        surprisals[row], text_offset = (
            joint_surprisal(neg_log_evalues),
            texts.offsets[row],
        )
        passages[row] = [
            (
                words.starts[start] - text_offset,
                words.stops[stop - 1] - text_offset,
                score,
                math.exp(-neg_log_evalue),
            )
            for (start, stop, score), neg_log_evalue in zip(segments, neg_log_evalues)
            if math.exp(-neg_log_evalue) <= lexicon.max_expected
        ]
    return struct_array(
        surprise=surprisals, passages=pa.array(passages, pa.list_(_PASSAGE_TYPE))
    )


def _score_out_of_fold(batches: Batches, lexicons: list[Lexicon]) -> Iterator[Columns]:
    """Yield each example's surprisal under the lexicon fitted with its fold held out."""
    for batch in batches:
        for fold, lexicon in enumerate(lexicons):
            examples = batch.filter(pc.equal(batch["fold"], fold))
            yield {
                "surprise": _find_toxic_passages(examples["text"], lexicon).field(
                    "surprise"
                ),
                "label": examples["label"],
            }


def _fit_logistic_curve(
    scores: np.ndarray, labels: np.ndarray, ridge: float = 0.05
) -> tuple[float, float]:
    """Fit intercept and slope by damped Newton steps. The ridge penalty keeps them finite for separable classes."""
    positives = int(labels.sum())
    negatives = int((1 - labels).sum())
    design = np.column_stack([np.ones(len(scores)), scores])
    weights = np.zeros(2)
    for _ in range(100):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = design.T * (probs * (1 - probs)) @ design + ridge * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (labels - probs) - ridge * weights)
        weights += step / max(1, np.abs(step).max())
    if not (positives and negatives and weights[1] > 0):
        return math.log((positives + 1) / (negatives + 1)), 0.0
    return float(weights[0]), float(weights[1])
