"""Multi-label toxicity classification with a classifier chain (Read et al., 2011).

Each category has a linear model whose features are the words and stems predictive of any category, plus
the probabilities of the preceding categories. Later models are trained on out-of-fold probabilities, so
the weight given to an earlier model reflects its accuracy on unseen documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickermart.llm.arrays import (
    Ragged,
    apply_kernel,
    concat_rowwise,
    sigmoid,
    make_struct_array,
)
from tickermart.llm.documents import sanitize_text
from tickermart.llm.logistic import fit_logistic
from tickermart.llm.training import (
    FEATURES_SCHEMA,
    Features,
    collect_sample,
    sample_labelled_docs,
)
from tickermart.llm.words import Words
from tickermart.operators.pinning import pin_table
from tickermart.scratch import scratch_scope

# Keywords used to derive weak category labels for documents that only have an overall toxic label.
CATEGORY_KEYWORDS = {
    "insult": (
        "cretin",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "parasite",
        "scum",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("beat", "burn", "hang", "hurt", "kill", "murder", "shoot", "stab"),
}

# Lengths in bytes. Stems let a model generalise from a few inflections of a word to the rest.
_STEM_LENGTHS = (4, 5, 7)
# Minimum likelihood-ratio (G-test) statistic for selecting a term, corresponding to a p-value of about 1e-5.
_MIN_EVIDENCE = 20
_TERM_PENALTY, _CHAIN_PENALTY = 0.01, 1.0


@dataclass(frozen=True)
class ClassifierChain:
    """A trained classifier chain.

    Attributes:
        terms: Hashes of the words and stems used as features.
        weights: One vector per category, covering the terms, bias, text length and preceding categories.
    """

    categories: tuple[str, ...]
    terms: pa.Array
    weights: tuple[np.ndarray, ...]

    def probabilities(self) -> Column:
        """Return a struct of per-category probabilities for a row's full `text`. All are 0 if it has no words."""
        fields = ", ".join(f"`{category}`: double" for category in self.categories)
        return apply_kernel(self._predict, sanitize_text(), f"struct<{fields}>")

    def _predict(self, texts: pa.Array) -> pa.Array:
        words = Words.without_punctuation(texts)
        features = _extract_features(words, self.terms)
        probabilities = {}
        for category, weights in zip(self.categories, self.weights, strict=True):
            probabilities[category] = np.where(
                words.starts.sizes > 0, sigmoid(features.times(weights)), 0
            )
            features = features.extended(len(weights), probabilities[category][:, None])
        return make_struct_array(**probabilities)


@scratch_scope()
def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    cues: Mapping[str, Sequence[str]] = CATEGORY_KEYWORDS,
    folds: int = 4,
    max_terms: int = 4096,
    max_rows: int = 40_000,
    max_cells: int = 4_000_000,
) -> ClassifierChain:
    """Fit a chain on a bounded sample of the labelled documents. If there are none, every probability is 0.5.

    Args:
        labels: doc_id and one 0/1 column per category. Rows containing a null are ignored.
        categories: Labelled categories in chain order, with the most general last.
        cues: Keywords for additional, weakly labelled categories placed at the start of the chain. A document
            is positive for one if it is positive for the last category and contains one of the keywords.
            The keywords are only used to derive labels, not for scoring.
        max_terms: Maximum number of words and stems to use as features.
        max_rows: Maximum number of documents in the sample.
        max_cells: Maximum number of feature values in the sample.
    """
    if folds < 2:
        raise ValueError("Out-of-fold predictions need at least two folds.")
    label_array = F.array(
        *(F.col(category).cast("boolean").cast("int") for category in categories)
    )
    valid_labels = labels.dropna(subset=list(categories)).select(
        "doc_id", label_array.alias("label")
    )
    weak_labels = (
        F.when(F.element_at("label", -1) == 1, _contains_any_word(words)).otherwise(0)
        for words in cues.values()
    )
    sample = sample_labelled_docs(
        docs.select("doc_id", sanitize_text().alias("text")), valid_labels, max_rows
    )
    sample = sample.withColumn("label", F.concat(F.array(*weak_labels), "label"))

    all_categories = (*cues, *categories)
    positive_counts = {
        f"n_{i}": F.expr(f"coalesce(sum(label[{i}]), 0)")
        for i in range(len(all_categories))
    }
    sample = pin_table(sample, **positive_counts)
    terms = _select_discriminative_terms(
        sample.rows,
        [sample.metrics[name] / max(sample.count, 1) for name in positive_counts],
        max_terms,
    )

    def featurise(texts: pa.Array) -> pa.Array:
        return _extract_features(Words.without_punctuation(texts), terms).to_structs()

    features_col = apply_kernel(featurise, F.col("text"), FEATURES_SCHEMA)
    features, targets = collect_sample(
        sample.rows.withColumn("features", features_col), max_cells
    )
    targets = Ragged.of_lists(targets).values.reshape(-1, len(all_categories))
    return ClassifierChain(
        all_categories, terms, fit_chain(features, targets, len(terms) + 2, folds)
    )


def fit_chain(
    rows: Features, labels: np.ndarray, width: int, folds: int
) -> tuple[np.ndarray, ...]:
    """Fit one weight vector per label column, over `width` features plus predictions for the preceding columns."""
    fold_ids = np.arange(len(rows)) % folds
    penalties = np.full(width, _TERM_PENALTY)
    chain_weights = []
    for targets in labels.T:
        chain_weights.append(fit_logistic(rows, targets, penalties))
        if len(chain_weights) < labels.shape[1]:
            out_of_fold = np.zeros((len(rows), 1))
            for fold in range(folds):
                train_indices = np.flatnonzero(fold_ids != fold)
                test_indices = np.flatnonzero(fold_ids == fold)
                weights = fit_logistic(
                    rows.take(train_indices), targets[train_indices], penalties
                )
                out_of_fold[test_indices, 0] = sigmoid(
                    rows.take(test_indices).times(weights)
                )
            rows = rows.extended(len(penalties), out_of_fold)
            penalties = np.append(penalties, _CHAIN_PENALTY)
    return tuple(chain_weights)


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Return doc_id, toxic, score (the last category's probability) and p_<name> for each preceding category.

    A document is toxic if its score is strictly above the threshold. Text that is null or has no words gets
    probabilities of 0, and long text is not truncated. Rows are scored independently, so ids may be null or
    duplicated. Other columns are ignored, and empty input gives empty output.
    """
    *preceding_categories, last_category = chain.categories
    score = F.col("found")[last_category]
    return docs.select("doc_id", chain.probabilities().alias("found")).select(
        "doc_id",
        (score > threshold).alias("toxic"),
        score.alias("score"),
        *(
            F.col("found")[category].alias(f"p_{category}")
            for category in preceding_categories
        ),
    )


def drop_toxic(
    docs: DataFrame, chain: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the documents that `score_toxicity` flags as toxic, preserving all columns."""
    return docs.where(chain.probabilities()[chain.categories[-1]] <= threshold)


def _contains_any_word(words: Sequence[str]) -> Column:
    return F.arrays_overlap(
        F.split(F.lower("text"), r"\P{L}+"), F.lit(list(words))
    ).cast("int")


def _select_discriminative_terms(
    sample: DataFrame, base_rates: list[float], limit: int
) -> pa.Array:
    """Select the top terms by G-test among those whose documents are in a category at well above its base rate."""

    def extract_distinct_terms(texts: pa.Array) -> pa.Array:
        return _hash_terms(Words.without_punctuation(texts)).tallies()[0].to_lists()

    def build_g_test_sql(label_index: int, base_rate: float) -> str:
        positives_sql = f"sum(label[{label_index}])"
        outcomes = (
            (positives_sql, base_rate),
            (f"(count(*) - {positives_sql})", 1 - base_rate),
        )
        statistic_sql = " + ".join(
            f"coalesce(2 * {observed} * ln({observed} / count(*) / {expected_rate}D), 0)"
            for observed, expected_rate in outcomes
        )
        # Require over three times the base odds. Weaker terms are mostly common words that would bloat the sample.
        return f"if({positives_sql} / count(*) > {3 * base_rate / (1 + 2 * base_rate)}D, {statistic_sql}, 0)"

    g_tests_sql = ", ".join(
        [
            "0",
            "0",
            *(
                build_g_test_sql(i, rate)
                for i, rate in enumerate(base_rates)
                if 0 < rate < 1
            ),
        ]
    )
    return (
        sample.select(
            "label",
            apply_kernel(extract_distinct_terms, F.col("text"), "array<bigint>").alias(
                "terms"
            ),
        )
        .select("label", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.expr(f"greatest({g_tests_sql}) AS evidence"))
        .where(F.col("evidence") >= _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "term")
        .limit(limit)
        .toArrow()["term"]
        .combine_chunks()
    )


def _hash_terms(words: Words) -> Ragged:
    return concat_rowwise(words.hashes(), *map(words.stem_hashes, _STEM_LENGTHS))


def _extract_features(words: Words, terms: pa.Array) -> Features:
    """Extract each text's term counts divided by sqrt(length), followed by a bias term and log10(length)."""
    term_hashes = _hash_terms(words)
    lengths = words.starts.sizes + 1
    indices = (
        pc.index_in(term_hashes.values.view(np.int64), terms).fill_null(-1).to_numpy()
    )
    columns, counts = term_hashes.holding(indices).where(indices >= 0).tallies()
    dense = np.column_stack([np.ones(len(lengths)), np.log10(lengths)])
    return Features(columns, counts / np.sqrt(lengths[columns.owners])).extended(
        len(terms) + np.arange(2), dense
    )
