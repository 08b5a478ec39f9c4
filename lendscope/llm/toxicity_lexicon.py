"""Learn a lexicon of abusive words and stems from labelled texts.

Each text casts a vote with its label for every distinct term it contains, regardless of text
length. Near-duplicates share one vote, so a widely copied insult does not inflate the weights of
its harmless words. However, a toxic text always casts a full vote for the term that best explains
its label, so texts that are similar only because of a long shared footer keep their signal.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    get,
    posexplode,
    sort_array,
    struct,
    tanh,
    when,
)

from lendscope.llm.arrays import (
    to_list_array,
    is_run_start,
    rebatch_by_bytes,
    split_words,
)
from lendscope.llm.toxicity_features import Lexicon, normalize, stem_terms
from lendscope.plans.lineage import materialize, materialize_selection
from lendscope.plans.sieve import sieved
from lendscope.plans.skew import lookup_join

NUM_FOLDS = 6

# Priors for abusive terms: their share of the vocabulary, and the probability that one makes a
# text toxic. All other terms are assumed to occur in toxic texts at the base rate.
ABUSIVE_TERM_PRIOR = 0.002
TOXIC_IF_ABUSIVE = 0.9

# Votes are fixed-point integers, so their sums do not depend on row order.
_VOTE_SCALE = 1 << 20

_NUM_MINHASHES = 9
_BATCH_BYTES = 8 * 1024**2
_TERM_KEY = ["term", "is_stem"]
_OCCURRENCES_SCHEMA = (
    "term string, is_stem boolean, text_hash long, fold int, vote long"
)
_COUNTS_SCHEMA = "term string, is_stem boolean, texts array<long>, votes array<long>"


def learn_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Return one lexicon per held-out fold, followed by one trained on all folds.

    ``examples`` is a materialized, bounded sample with ``text_hash``, ``text``, ``toxic`` and
    ``fold``. Weights are computed on the executors, and only positive ones are collected.
    """
    toxic_count, total_count = examples.agg(
        count_if(col("toxic") == 1), count("*")
    ).first()
    toxic_rate = (toxic_count + 1) / (total_count + 2)
    weighted_examples = examples.join(
        broadcast(_compute_near_duplicate_votes(examples)), "text_hash", "left"
    )
    weighted_examples = weighted_examples.fillna(_VOTE_SCALE, ["vote"])
    toxic_examples = materialize_selection(weighted_examples.where(col("toxic") == 1))
    terms = materialize(
        _find_candidate_terms(
            toxic_examples, weighted_examples.where(col("toxic") == 0)
        )
    )
    weights = array(
        *(
            _abuse_probability(toxic_rate, held_out_fold)
            for held_out_fold in range(NUM_FOLDS + 1)
        )
    )
    # Only terms with a positive log-likelihood ratio can gain votes, so any other term without a
    # weight can be filtered out early.
    has_evidence = (
        _log_likelihood_ratio(col("texts")[0], col("texts")[1], toxic_rate) > 0
    )
    term_weights = (
        terms.where(has_evidence | (array_max(weights) > 0))
        .drop("texts")
        .union(_assign_remaining_votes(toxic_examples, terms, toxic_rate))
        .groupBy(_TERM_KEY)
        .agg(_sum_elementwise("votes", 2 * NUM_FOLDS))
        .select(*_TERM_KEY, posexplode(weights).alias("left_out", "weight"))
        .where(col("weight") > 0)
    )
    lexicons = [({}, {}) for _ in range(NUM_FOLDS + 1)]
    for term, is_stem, held_out_fold, weight in sorted(term_weights.collect()):
        lexicons[held_out_fold][is_stem][term] = weight
    return [Lexicon(*weight_maps) for weight_maps in lexicons]


def _find_candidate_terms(
    toxic_examples: DataFrame, clean_examples: DataFrame
) -> DataFrame:
    """Return ``texts`` and ``votes`` for each term that occurs in at least two toxic texts.

    Toxic texts are counted first to avoid shuffling non-candidate terms from the clean texts.
    """

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        totals = counts.groupBy(_TERM_KEY).agg(
            _sum_elementwise("texts", 2), _sum_elementwise("votes", 2 * NUM_FOLDS)
        )
        return totals.where(col("texts")[1] > 1)

    toxic_counts = materialize(
        aggregate_counts(toxic_examples.mapInArrow(_count_terms, _COUNTS_SCHEMA))
    )
    clean_counts = sieved(
        clean_examples.mapInArrow(_count_terms, _COUNTS_SCHEMA),
        toxic_counts,
        "term",
        toxic_counts.count(),
    )
    return aggregate_counts(toxic_counts.union(clean_counts))


def _compute_near_duplicate_votes(examples: DataFrame) -> DataFrame:
    """Compute the reduced ``vote`` of each text sharing most MinHashes with same-label texts."""
    minhashes = arrow_udf(_compute_minhashes, "array<long>")(col("text").cast("binary"))
    bucket_members = materialize(
        examples.select("text_hash", "toxic", explode(minhashes).alias("family"))
    )
    bucket_sizes = materialize(
        bucket_members.groupBy("toxic", "family").count().where(col("count") > 1)
    )
    median_size = get(sort_array(collect_list("count"), asc=False), _NUM_MINHASHES // 2)
    return materialize(
        lookup_join(
            bucket_members, bucket_sizes, ["toxic", "family"], spread_by="text_hash"
        )
        .groupBy("text_hash")
        .agg(floor(_VOTE_SCALE / median_size).alias("vote"))
        .dropna()
    )


def _assign_remaining_votes(
    examples: DataFrame, terms: DataFrame, toxic_rate: float
) -> DataFrame:
    """Assign each toxic text's remaining vote to its word and stem with the strongest evidence."""
    evidence = _log_likelihood_ratio(
        col("texts")[0], col("texts")[1], toxic_rate
    ).alias("evidence")
    candidates = materialize(
        terms.select(*_TERM_KEY, evidence).where(col("evidence") > 0)
    )
    near_duplicates = examples.where((col("toxic") == 1) & (col("vote") < _VOTE_SCALE))
    occurrences = near_duplicates.mapInArrow(_explode_terms, _OCCURRENCES_SCHEMA)
    vote_index = 2 * col("fold") + 1
    remaining_vote = _VOTE_SCALE - col("vote")
    votes = array(
        *(
            when(vote_index == i, remaining_vote).otherwise(0)
            for i in range(2 * NUM_FOLDS)
        )
    )
    return (
        lookup_join(occurrences, candidates, _TERM_KEY, spread_by="text_hash")
        .groupBy("text_hash", "is_stem", "fold", "vote")
        .agg(F.max(struct("evidence", "term"))["term"].alias("term"))
        .select(*_TERM_KEY, votes)
    )


def _abuse_probability(toxic_rate: float, held_out_fold: int) -> Column:
    """Return the posterior probability that a term is abusive, excluding the held-out fold."""
    train_folds = [fold for fold in range(NUM_FOLDS) if fold != held_out_fold]
    clean_votes, toxic_votes = (
        sum(col("votes")[2 * f + label] for f in train_folds) / _VOTE_SCALE
        for label in (0, 1)
    )
    log_odds = _log_likelihood_ratio(clean_votes, toxic_votes, toxic_rate) + math.log(
        ABUSIVE_TERM_PRIOR
    )
    return when(
        toxic_votes > clean_votes + 1, F.round(0.5 + 0.5 * tanh(log_odds / 2), 2)
    )


def _log_likelihood_ratio(
    clean_count: Column, toxic_count: Column, toxic_rate: float
) -> Column:
    """Return the log-likelihood ratio of the label counts for an abusive versus a neutral term."""
    rate_if_abusive = 1 - (1 - TOXIC_IF_ABUSIVE) * (1 - toxic_rate)
    return toxic_count * math.log(
        rate_if_abusive / toxic_rate
    ) + clean_count * math.log(1 - TOXIC_IF_ABUSIVE)


def _sum_elementwise(name: str, length: int) -> Column:
    return array(*(F.sum(col(name)[i]) for i in range(length))).alias(name)


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash signature over three-word shingles."""
    multipliers = np.random.default_rng(0).integers(2**63, size=_NUM_MINHASHES) | 1
    signatures = np.empty((len(texts), _NUM_MINHASHES), np.int64)
    for signature, text in zip(signatures, texts):
        words = text.as_py().split()
        shingles = zip(words, words[1:], words[2:]) if len(words) > 2 else [words]
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, map(b" ".join, shingles)), np.uint64
        )
        signature[:] = (multipliers[:, None] * hashes.view(np.int64)).min(axis=1)
    return to_list_array(signatures)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each term in a batch, count ``texts`` by label and sum ``votes`` by fold and label."""
    for batch, terms, text_indices, term_indices in _iter_term_occurrences(batches):
        label, fold, vote = (
            batch[name].to_numpy()[text_indices] for name in ("toxic", "fold", "vote")
        )
        text_counts = np.bincount(2 * term_indices + label, minlength=2 * len(terms))
        vote_sums = np.bincount(
            2 * (NUM_FOLDS * term_indices + fold) + label,
            vote,
            2 * NUM_FOLDS * len(terms),
        )
        for name, values in (
            ("texts", text_counts),
            ("votes", vote_sums.astype(np.int64)),
        ):
            terms = terms.append_column(
                name, to_list_array(values.reshape(len(terms), -1))
            )
        yield terms


def _explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, terms, text_indices, term_indices in _iter_term_occurrences(batches):
        parts = (
            terms.take(term_indices),
            batch.select(["text_hash", "fold", "vote"]).take(text_indices),
        )
        yield pa.record_batch(
            {name: part[name] for part in parts for name in part.column_names}
        )


def _iter_term_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield batches with their distinct terms and (text, term) indices, for words and for stems."""
    for batch in rebatch_by_bytes(batches, _BATCH_BYTES):
        words, codes, offsets = split_words(batch["text"])
        if not len(codes):
            continue
        text_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        normalized, _ = normalize(words)
        for is_stem, forms in ((False, normalized), (True, stem_terms(normalized))):
            encoded = forms.dictionary_encode()
            num_terms = len(encoded.dictionary)
            pairs = np.sort(
                text_indices * num_terms + encoded.indices.to_numpy()[codes]
            )
            terms = pa.record_batch(
                {"term": encoded.dictionary, "is_stem": np.full(num_terms, is_stem)}
            )
            yield batch, terms, *np.divmod(pairs[is_run_start(pairs)], num_terms)
