"""A toxicity classifier trained with counterfactual logit pairing (Garg et al., 2019).

The model is a logistic regression over word presence and word prefix (stem) counts. Its weights are sparse and
non-negative, so no amount of harmless text can offset a clear insult. Each example that mentions an identity group is
paired with a counterfactual that mentions a different group, and training penalises the difference between their
scores. This keeps the model from learning that mentioning a group is toxic just because the group is often attacked.
"""

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    log,
    xxhash64,
    zeroifnull,
)

from orderwake.llm.batches import (
    lists,
    map_texts,
    release_memory,
    find_run_starts,
    encode_utf8,
    slice_texts_by_size,
)
from orderwake.llm.paired_logistic import Incidence, fit_paired_logistic, logistic
from orderwake.llm.tables import materialize
from orderwake.llm.words import (
    ALPHANUMERIC,
    FingerprintSet,
    Words,
    mix_bits,
    split_words,
)
from orderwake.sources.scratch import scratch_scope

# Identity terms by category. Terms in the same category can be swapped without changing a sentence's toxicity.
IDENTITY_TERMS = (
    (
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "homosexual",
        "heterosexual",
        "straight",
    ),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "protestant",
        "buddhist",
        "hindu",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "protestants",
        "buddhists",
        "hindus",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "american",
        "hispanic",
        "arab",
        "indian",
        "chinese",
        "mexican",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("blind", "deaf", "disabled", "autistic", "elderly", "young"),
)

# Byte lengths of the word prefixes used as stem features, so that inflected forms share weights.
STEM_BYTES = (4, 5, 6, 7, 8)
# (minimum count, minimum fraction) of a text's distinct words that must share a stem. A stem emits one feature for
# each level whose thresholds it meets.
STEM_LEVELS = ((1, 0), (2, 0), (3, 0), (5, 0), (1, 0.01), (2, 0.005))
THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model with one weight per entry in `features`. `bias` is the log-odds of a text with no features."""

    features: FingerprintSet
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null and empty texts get the lowest score."""

        def compute_logits(texts: pa.Array) -> np.ndarray:
            return self.bias + _build_feature_incidence(texts, self.features).times(
                self.weights
            )

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                logistic(
                    np.concatenate(
                        [
                            compute_logits(texts[chunk])
                            for chunk in slice_texts_by_size(texts)
                        ]
                    )
                )
            )

        @arrow_udf("double")
        def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(predict_proba, batches)
            release_memory()

        return toxicity(text)


@scratch_scope()
def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing: float = 1.0,
    max_examples: int = 50_000,
    max_features: int = 4096,
) -> ToxicityModel:
    """Train a model on the `text` of `docs`, joined on `doc_id` to the binary `toxic` column of `labels`.

    At most `max_examples` labels are used, sampled by a hash of the id. Spark selects the `max_features` features most
    predictive of toxicity, and only the example-feature incidence matrix is collected to the driver for fitting.
    `pairing` weights the squared difference between the log-odds of an example and its counterfactual.

    Null labels and null ids are dropped, and null text is treated as empty. Identical texts are deduplicated into one
    example, which is toxic if any of its labels is. Other columns are ignored. The model is constant unless both
    classes are present, and predicts 0.5 if there are no examples.
    """
    labels_by_doc = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    sample_df = labels_by_doc.agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    sample_df = sample_df.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts_df = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    examples_df = materialize(
        texts_df.join(broadcast(sample_df), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )

    _, identity_features = _extract_features(
        pa.array([term for group in identity_terms for term in group], pa.string())
    )
    features = FingerprintSet(
        np.concatenate([_select_features(examples_df, max_features), identity_features])
    )
    swapper = IdentitySwapper(identity_terms)

    def featurize_pairs(batch: pa.RecordBatch) -> list:
        original = _build_feature_incidence(batch["text"], features)
        counterfactual = _build_feature_incidence(
            swapper.counterfactuals(batch["text"]), features
        )
        matrices = (
            original,
            original.without(counterfactual),
            counterfactual.without(original),
        )
        return [
            batch["key"],
            batch["toxic"],
            *[
                lists(matrix.columns.astype(np.int32), matrix.offsets)
                for matrix in matrices
            ],
        ]

    schema = (
        "key long, toxic boolean, held array<int>, lost array<int>, gained array<int>"
    )
    training_table = (
        map_texts(
            examples_df.withColumn("key", xxhash64("text")), featurize_pairs, schema
        )
        .toArrow()
        .sort_by("key")
    )
    matrices = [
        Incidence.of_lists(training_table[name], len(features))
        for name in ("held", "lost", "gained")
    ]
    weights, bias = fit_paired_logistic(
        *matrices, training_table["toxic"].to_numpy(), pairing
    )
    return ToxicityModel(
        FingerprintSet(features.prints[weights > 0]), weights[weights > 0], bias
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a `score` column and a `predicted` column that is 1 if the score is at least `threshold`, else 0.

    Reads only `text`, in full and without a shuffle; null is treated as empty. All rows are preserved, including
    duplicates, as are all columns not overwritten by the added ones. Empty input yields an empty result.
    """
    scored_df = docs.withColumn("score", model.score("text"))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


class IdentitySwapper:
    """Generates counterfactual texts by swapping identity terms."""

    def __init__(self, identity_terms: Sequence[Sequence[str]]):
        groups = [
            [term.lower() for term in group]
            for group in identity_terms
            if len(group) > 1
        ]
        self._others = {
            term: [other for other in group if other != term]
            for group in groups
            for term in group
        }
        self._terms = FingerprintSet(
            _split_lowercase_words(
                pa.array(list(self._others), pa.string())
            ).fingerprints()
        )
        self._pattern = re.compile(
            "|".join(rf"\b{re.escape(term)}\b" for term in self._others)
        )

    def counterfactuals(self, texts: pa.Array) -> pa.Array:
        """Replace each identity term with another from the same category. Modified texts are lowercased."""
        words = _split_lowercase_words(texts)
        output_texts = encode_utf8(texts)
        for index in np.unique(
            words.text_of(self._terms.find(words.fingerprints())[0])
        ):
            output_texts[index] = self._swap(
                output_texts[index].decode(errors="replace")
            ).encode()
        return pa.array(output_texts, pa.binary()).view(pa.string())

    def _swap(self, text: str) -> str:
        choose = random.Random(text).choice
        return self._pattern.sub(
            lambda match: choose(self._others[match[0]]), text.lower()
        )


def _split_lowercase_words(texts: pa.Array) -> Words:
    try:
        return split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    except pa.ArrowInvalid:
        return _split_lowercase_words(
            pa.array([text.decode(errors="replace") for text in encode_utf8(texts)])
        )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features as parallel arrays of text indices and feature fingerprints."""
    words = _split_lowercase_words(texts)
    text_indices = np.repeat(np.arange(len(texts)), words.counts)
    fingerprints = words.fingerprints()
    unique_indices, _ = _count_term_frequencies(text_indices, fingerprints)
    words = replace(
        words, starts=words.starts[unique_indices], ends=words.ends[unique_indices]
    )
    text_indices = text_indices[unique_indices]
    features = [(text_indices, fingerprints[unique_indices])]
    vocab_sizes = np.bincount(text_indices)
    for stem_bytes in STEM_BYTES:
        has_stem = words.ends - words.starts >= stem_bytes
        stem_text_indices = text_indices[has_stem]
        stems = words.fingerprints(stem_bytes)[has_stem]
        stem_indices, counts = _count_term_frequencies(stem_text_indices, stems)
        fractions = counts / vocab_sizes[stem_text_indices[stem_indices]]
        for level, (min_count, min_fraction) in enumerate(STEM_LEVELS):
            selected_indices = stem_indices[
                (counts >= min_count) & (fractions >= min_fraction)
            ]
            features.append(
                (
                    stem_text_indices[selected_indices],
                    mix_bits(stems[selected_indices] + np.uint64(level)),
                )
            )
    return tuple(map(np.concatenate, zip(*features)))


def _count_term_frequencies(
    text_indices: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the occurrence count for each distinct (text, fingerprint) pair."""
    pair_hashes = fingerprints + mix_bits(text_indices.astype(np.uint64))
    order = np.argsort(pair_hashes)
    run_starts = find_run_starts(pair_hashes[order])
    return order[run_starts], np.diff(run_starts, append=len(order))


def _build_feature_incidence(texts: pa.Array, features: FingerprintSet) -> Incidence:
    """Build the sparse incidence matrix of `texts` by `features`."""
    text_indices, fingerprints = _extract_features(texts)
    match_indices, feature_indices = features.find(fingerprints)
    return Incidence.of_pairs(
        text_indices[match_indices], feature_indices, (len(texts), len(features))
    )


def _select_features(examples_df: DataFrame, max_features: int) -> np.ndarray:
    """Select the features whose toxic rate is most significantly above the base rate.

    The rate must also exceed the square root of the base rate. On large samples, common words reach significance with
    a tiny effect size; they carry no useful signal and would bloat the training matrix.
    """

    def count_features(batch: pa.RecordBatch) -> list:
        text_indices, fingerprints = _extract_features(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        features, feature_indices, counts = np.unique(
            fingerprints, return_inverse=True, return_counts=True
        )
        return [
            features.view(np.int64),
            counts,
            np.bincount(feature_indices[is_toxic], minlength=len(counts)),
        ]

    base_rate = examples_df.agg(avg(col("toxic").cast("int"))).first()[0] or 1.0
    counts_df = map_texts(
        examples_df,
        count_features,
        "feature long, texts long, toxic long",
        slice_bytes=4 << 20,
    )
    totals_df = counts_df.groupBy("feature").agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    n_toxic = col("toxic")
    n_nontoxic = col("texts") - col("toxic")
    toxic_rate = col("toxic") / col("texts")
    log_likelihood_ratio = n_toxic * log(toxic_rate / base_rate) + zeroifnull(
        n_nontoxic * log((1 - toxic_rate) / (1 - base_rate))
    )
    top_features_df = (
        totals_df.filter(toxic_rate > base_rate**0.5)
        .orderBy(log_likelihood_ratio.desc(), "feature")
        .limit(max_features)
    )
    return top_features_df.toArrow()["feature"].to_numpy().view(np.uint64)
