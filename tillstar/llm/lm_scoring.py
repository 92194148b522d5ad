"""Train a log-bilinear language model on a corpus and use it to score documents.

The network predicts output units. A unit is the end-of-text token, a frequent word, or a bucket
of the remaining words, hashed by prefix. A bucket's probability is split among its words in
proportion to their smoothed counts, with some mass reserved for unseen words, so the probabilities
of all words sum to one.

Word counts are exact. Only the counts of common words, whose number is bounded, are broadcast to
tasks. Rare words are too infrequent to cause skew, so they are joined to the counts table.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    size,
    substring,
    xxhash64,
    zeroifnull,
)

from tillstar.llm.arrays import offsets
from tillstar.llm.batches import (
    CHUNK_BYTES,
    Batches,
    ColumnValues,
    chunks,
    to_list_column,
    map_batches,
    get_utf8_texts,
)
from tillstar.llm.log_bilinear import END, LogBilinear, ModelSettings, Trainer
from tillstar.llm.staging import staged, stage_with_metrics
from tillstar.llm.words import Words
from tillstar.operators.lookup import lookup_join

SMOOTHING = 0.5
"""Pseudocount for additive smoothing."""

_LONGEST_COMMON_WORD = 32
_BUCKET_PREFIX_LENGTH = 3
# Words are never empty, so this is a safe end-of-text sentinel in the counts table.
_END_WORD = b""
_LM_CHUNK_BYTES = 2 * CHUNK_BYTES


@dataclass(frozen=True)
class Lexicon:
    """The end-of-text token followed by the common words in descending order of frequency.

    The first `listed` entries each have their own output unit.
    """

    words: pa.Array
    counts: np.ndarray
    listed: int
    buckets: int

    def read(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's unit, the text offsets, and each word's rank (-1 if not found)."""
        ranks = pc.index_in(words.distinct, self.words).fill_null(-1).to_numpy()
        prefixes = pc.binary_slice(
            words.distinct, 0, _BUCKET_PREFIX_LENGTH
        ).dictionary_encode()
        hashes = np.fromiter(map(zlib.crc32, prefixes.dictionary.to_pylist()), np.int64)
        buckets = self.listed + hashes[prefixes.indices.to_numpy()] % self.buckets
        units = np.where((ranks >= 0) & (ranks < self.listed), ranks, buckets).astype(
            np.int32
        )
        tokens = np.insert(units.take(words.codes), words.bounds[1:], END)
        return tokens, offsets(words.counts + 1), ranks.take(words.codes)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` (`word`, `count`) is a table staged in the scratch directory."""

    counts: DataFrame
    tokens: int
    distinct_tokens: int
    lexicon: Broadcast
    network: LogBilinear
    unit_masses: np.ndarray


def fit_language_model(
    documents: DataFrame,
    settings: ModelSettings = ModelSettings(),
    averaging_points: Sequence[float] = (0.1, 1.0),
    max_common_words: int = 2**21,
) -> LanguageModel:
    """Count the tokens in all documents and train the model for one epoch.

    Text is split on ASCII whitespace, A to Z are lowercased, and an end-of-text token is appended.
    Null text is treated as empty, and rows are not deduplicated. Tasks train in parallel, and their
    weights are averaged at each cumulative fraction of the corpus in `averaging_points`.
    """
    texts = documents.select("text")
    by_word = map_batches(texts, _count_tokens, "word binary, count bigint").groupBy(
        "word"
    )
    counts, metrics = stage_with_metrics(
        by_word.agg(F.sum("count").alias("count")),
        tokens=F.sum("count"),
        distinct=count("*"),
    )
    n_tokens = metrics["tokens"] or 0
    lexicon = _build_lexicon(counts, n_tokens / max_common_words, settings.classes**2)
    masses = _compute_unit_masses(counts, lexicon)
    lexicon_bc = documents.sparkSession.sparkContext.broadcast(lexicon)
    network = LogBilinear.untrained(settings, masses / masses.sum())
    split_key = pmod(xxhash64("doc_id"), lit(2**20)) / 2**20
    for lower, upper in pairwise([0, *averaging_points]):
        split_df = documents.filter((split_key >= lower) & (split_key < upper)).select(
            "text"
        )
        network = _train_and_average(network, split_df, lexicon_bc)
    return LanguageModel(
        counts, n_tokens, metrics["distinct"], lexicon_bc, network, masses
    )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score every input row, including duplicates and rows with nulls.

    Reads only `doc_id` and `text`. Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in
    training), `base_score` (a smoothed unigram baseline), `score` (the model's log10 probability
    of the text) and `perplexity`.
    """
    score_fn = partial(
        _score_batches,
        lexicon=model.lexicon,
        network=model.network,
        masses=model.unit_masses,
    )
    schema = (
        "doc_id bigint, n_tokens bigint, rate double, weight double, rare array<binary>"
    )
    scored = map_batches(documents.select("doc_id", "text"), score_fn, schema)
    scored = staged(scored.withColumn("row", monotonically_increasing_id()))
    rare_words = scored.select("row", explode("rare").alias("word"))
    rare_stats = (
        lookup_join(rare_words, {"word": model.counts}, "inner")
        .groupBy("row")
        .agg(
            count("*").alias("found"),
            F.sum(log10(col("count") / SMOOTHING + 1)).alias("gain"),
        )
    )
    weight = col("weight") + zeroifnull("gain")
    log_total = math.log10(model.tokens + SMOOTHING * (model.distinct_tokens + 1))
    # The end-of-text token is unknown only if the training corpus was empty.
    n_unknown = col("rare") - zeroifnull("found") + int(not model.tokens)
    joined = scored.withColumn("rare", size("rare")).join(rare_stats, "row", "left")
    return joined.select(
        "doc_id",
        "n_tokens",
        (col("n_tokens") - n_unknown).alias("n_known"),
        (weight - col("n_tokens") * log_total).alias("base_score"),
        (weight + col("rate")).alias("score"),
    ).withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))


def _count_tokens(batches: Batches) -> Iterator[ColumnValues]:
    for chunk in chunks(batches, 2 * _LM_CHUNK_BYTES):
        words = Words.of(get_utf8_texts(chunk), lower=True)
        yield {"word": words.distinct, "count": np.bincount(words.codes)}
        yield {"word": [_END_WORD], "count": [len(chunk)]}


def _build_lexicon(counts: DataFrame, count_threshold: float, n_units: int) -> Lexicon:
    """Build the lexicon from short words that occur more than `count_threshold` times.

    The number of words collected to the driver is below total tokens / `count_threshold`.
    """
    is_common = (col("count") > count_threshold) & length("word").between(
        1, _LONGEST_COMMON_WORD
    )
    common_words = counts.filter(is_common | (col("word") == _END_WORD)).toArrow()
    is_end = pc.equal(common_words["word"], _END_WORD)
    end_row = {
        "word": [_END_WORD],
        "count": [sum(common_words.filter(is_end)["count"].to_pylist())],
    }
    sort_keys = [("count", "descending"), ("word", "ascending")]
    ranked = common_words.filter(pc.invert(is_end)).sort_by(sort_keys)
    ranked = pa.concat_tables([pa.table(end_row, schema=ranked.schema), ranked])
    n_word_units = min(len(ranked), n_units * 3 // 4)
    words = ranked["word"].combine_chunks()
    return Lexicon(
        words, ranked["count"].to_numpy(), n_word_units, buckets=n_units - n_word_units
    )


def _compute_unit_masses(counts: DataFrame, lexicon: Lexicon) -> np.ndarray:
    """Sum the smoothed word counts per unit, including one unseen word per bucket."""
    word_masses = lexicon.counts[: lexicon.listed] + SMOOTHING
    top_words = pa.table({"word": lexicon.words[: lexicon.listed]})
    top_words_df = counts.sparkSession.createDataFrame(top_words)
    bucket = crc32(substring("word", 1, _BUCKET_PREFIX_LENGTH)) % lexicon.buckets
    by_bucket = counts.join(broadcast(top_words_df), "word", "anti").groupBy(bucket)
    bucket_masses = np.full(lexicon.buckets, SMOOTHING)
    for index, mass in by_bucket.agg(F.sum(col("count") + SMOOTHING)).collect():
        bucket_masses[index] += mass
    return np.concatenate([word_masses, bucket_masses])


def _train_and_average(
    network: LogBilinear, texts: DataFrame, lexicon: Broadcast
) -> LogBilinear:
    """Train one model per partition and average their parameters, weighted by token count."""

    def train_partition(batches: Batches) -> Iterator[ColumnValues]:
        trainer = Trainer(network, seed=TaskContext.get().partitionId())
        for chunk in chunks(batches, _LM_CHUNK_BYTES):
            units, bounds, _ = lexicon.value.read(
                Words.of(get_utf8_texts(chunk), lower=True)
            )
            trainer.learn(network.contexts(units, bounds), units)
        if trainer.tokens:
            indices = np.arange(len(trainer.weights))
            token_counts = np.full_like(indices, trainer.tokens)
            yield {"index": indices, "value": trainer.weights, "tokens": token_counts}

    weighted_mean = F.sum(col("value").cast("double") * col("tokens")) / F.sum("tokens")
    by_index = map_batches(
        texts, train_partition, "index int, value float, tokens bigint"
    ).groupBy("index")
    averaged = by_index.agg(weighted_mean.alias("value")).toArrow()
    weights = network.weights.copy()
    weights[averaged["index"].to_numpy()] = averaged["value"].to_numpy()
    return replace(network, weights=weights)


def _score_batches(
    batches: Batches, lexicon: Broadcast, network: LogBilinear, masses: np.ndarray
) -> Iterator[ColumnValues]:
    """Compute the score components of each document using the broadcast lexicon.

    A token's probability is its smoothed count (`weight`) times its unit's probability per count
    (`rate`). Both are summed in log10 space. Words missing from the lexicon are weighted as unseen
    and returned in `rare`.
    """
    log_counts = np.log10(np.append(lexicon.value.counts, 0) + SMOOTHING)
    for chunk in chunks(batches, _LM_CHUNK_BYTES):
        words = Words.of(get_utf8_texts(chunk), lower=True)
        units, bounds, ranks = lexicon.value.read(words)
        log_probs = network.log_probabilities(
            network.contexts(units, bounds), units
        ) / math.log(10)
        token_weights = log_counts[np.insert(ranks, words.bounds[1:], END)]
        rare_idx = np.flatnonzero(ranks < 0)
        yield {
            "doc_id": chunk["doc_id"],
            "n_tokens": np.diff(bounds),
            "rate": np.add.reduceat(log_probs - np.log10(masses)[units], bounds[:-1]),
            "weight": np.add.reduceat(token_weights, bounds[:-1]),
            "rare": to_list_column(
                words.distinct.take(words.codes[rare_idx]),
                np.searchsorted(rare_idx, words.bounds),
            ),
        }
