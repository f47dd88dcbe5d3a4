"""Document scoring with a GRU language model trained on the corpus.

The network predicts symbols. The most frequent words each have a dedicated symbol, and all other
words are hashed to a shared symbol by suffix. A shared symbol's probability is split among its
words by smoothed count, with one extra share for out-of-vocabulary words. The model is therefore a
normalized distribution over the full vocabulary, which stays in a DataFrame, while the network has
a fixed size.

Training runs for one epoch, split into a few phases. In each phase, every task starts from the same
weights and trains on its own documents, and the resulting weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from packlane.llm import gru, ragged
from packlane.llm.corpus import get_document_texts, stored
from packlane.llm.tasks import Columns, map_blocks, map_tasks
from packlane.llm.words import TokenizedTexts
from packlane.operators.joins import lookup_join

SMOOTHING = 0.1

# Size and token length limits for the shortlist of frequent words whose counts are sent to tasks.
# Counts for all other words are looked up with a join.
LISTED_WORDS = 2**18
_MAX_VOCAB_TOKEN_BYTES = 48

# (start bucket, exclusive end bucket, learning rate) per phase, over 16 hash buckets of documents.
_TRAINING_PHASES = ((0, 1, 0.02), (1, 4, 0.02), (4, 16, 0.008))

# End-of-sequence token appended to every text. Words are never empty, so it cannot collide.
_EOS_TOKEN = ""

_BLOCK_BYTES = 8 * 2**20


@dataclass(frozen=True)
class _Vocabulary:
    """The shortlist of frequent tokens (``listed``, with EOS first) and their ``counts``.

    The first ``n_symbols // 2`` tokens each have a slot, and the other slots are suffix buckets.
    ``symbols`` ranks the slots by frequency, and ``masses`` holds each symbol's smoothed count.
    """

    listed: pa.StringArray
    counts: np.ndarray
    symbols: np.ndarray
    masses: np.ndarray | None = None

    def slots(self, words: pa.StringArray, places: np.ndarray) -> np.ndarray:
        """Return each word's slot, given its shortlist index in ``places`` (-1 if absent)."""
        n_dedicated = len(self.symbols) // 2
        data, offsets = ragged.from_binary(words)
        last = offsets[1:] - 1
        second_last = np.maximum(offsets[1:] - 2, offsets[:-1])
        suffix_hashes = ragged.mix64(
            data[second_last].astype(np.int64) << 8 | data[last]
        )
        suffix_slots = n_dedicated + (
            suffix_hashes % np.uint64(len(self.symbols) - n_dedicated)
        ).astype(np.int64)
        return np.where((places >= 0) & (places < n_dedicated), places, suffix_slots)

    def encode(self, words: TokenizedTexts, places: np.ndarray) -> np.ndarray:
        """Encode the texts as symbols, appending EOS to each text."""
        symbols = self.symbols[self.slots(words.distinct, places)][words.codes]
        return np.insert(symbols, words.offsets[1:], gru.EOS_SYMBOL)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the ``count`` of every ``token`` in its training documents."""

    network: gru.Network
    vocabulary: _Vocabulary
    token_counts: DataFrame
    train_tokens: int
    distinct_tokens: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each full text, tokenized as ASCII-lowercased words followed by one EOS token.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``score`` (the
        model's log10 probability of the text), ``perplexity`` (per token), and ``base_score``
        (the log10 probability under a smoothed unigram model).

        A null or empty text is scored as EOS alone, and the hidden state is carried through the
        whole of a long text. Rows are deduplicated by id, keeping the maximum text, and rows with
        a null id are dropped. Other columns are ignored, and empty input returns no rows.
        """
        network = self.network
        vocabulary = self.vocabulary
        schema = (
            "doc_id long, n_tokens long, n_known long, log_counts double, log_symbols double, "
            "unlisted array<string>"
        )
        scored = map_blocks(
            get_document_texts(docs),
            lambda b: _score_block(b, network, vocabulary),
            schema,
            _BLOCK_BYTES,
        )
        scored = stored(scored)

        unlisted = scored.select("doc_id", F.explode("unlisted").alias("token"))
        smoothed = F.coalesce("count", F.lit(0)) + SMOOTHING
        unlisted_stats = (
            lookup_join(unlisted, self.token_counts, "token", "left")
            .groupBy("doc_id")
            .agg(
                F.count("count").alias("more_known"),
                F.sum(F.log10(smoothed)).alias("more_logs"),
            )
        )
        log_counts = F.col("log_counts") + F.coalesce("more_logs", F.lit(0))
        log_total = math.log10(
            self.train_tokens + SMOOTHING * (self.distinct_tokens + 1)
        )
        score = log_counts + F.col("log_symbols")
        return scored.join(unlisted_stats, "doc_id", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
            (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
            score.alias("score"),
            F.pow(10, -score / F.col("n_tokens")).alias("perplexity"),
        )


def train(
    docs: DataFrame, hidden: int = 16, classes: int = 32, seed: int = 0
) -> LanguageModel:
    """Train on every token of ``docs``, preprocessed as in :meth:`LanguageModel.score`.

    The network has ``hidden`` units and ``classes`` output classes of ``classes`` symbols each.
    With no documents, it stays untrained and all words are out of vocabulary.
    """
    docs = get_document_texts(docs)
    partial_counts = map_blocks(
        docs, _count_tokens, "token string, count long", _BLOCK_BYTES
    )
    counts = stored(partial_counts.groupBy("token").agg(F.sum("count").alias("count")))
    total_tokens, distinct_tokens = counts.agg(F.sum("count"), F.count("*")).first()

    vocabulary = _build_vocabulary(counts, classes**2)
    frequencies = np.maximum(vocabulary.masses, 1e-9).reshape(classes, classes)
    network = gru.Network.untrained(frequencies, hidden, seed)
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(16))
    for start, end, learning_rate in _TRAINING_PHASES:
        phase_docs = docs.filter(bucket.between(start, end - 1)).select("text")
        network = _train_phase(phase_docs, network, vocabulary, learning_rate)
    return LanguageModel(
        network, vocabulary, counts, total_tokens or 0, distinct_tokens
    )


def _count_tokens(block: pa.RecordBatch) -> Columns:
    words = TokenizedTexts.of(block["text"])
    return {
        "token": pa.concat_arrays(
            [words.distinct, pa.array([_EOS_TOKEN], words.distinct.type)]
        ),
        "count": np.append(np.bincount(words.codes), len(block)),
    }


def _sum_vectors(vectors: DataFrame, weight: Column, size: int) -> np.ndarray:
    """Compute the element-wise weighted sum of length-``size`` ``vector`` arrays in Spark."""
    elements = vectors.select(weight.alias("weight"), F.posexplode("vector"))
    sums = (
        elements.groupBy("pos")
        .agg(F.expr("sum(double(col) * weight) AS total"))
        .toArrow()
    )
    return np.bincount(sums["pos"].to_numpy(), sums["total"].to_numpy(), size).astype(
        float
    )


def _build_vocabulary(counts: DataFrame, n_symbols: int) -> _Vocabulary:
    n_dedicated = n_symbols // 2
    words = counts.filter(F.col("token") != _EOS_TOKEN)
    eos_row = counts.filter(F.col("token") == _EOS_TOKEN).first()
    frequent = _get_most_frequent_words(words, max(LISTED_WORDS, n_dedicated))
    initial_vocab = _Vocabulary(
        pa.concat_arrays(
            [pa.array([_EOS_TOKEN]), *frequent["token"].cast(pa.string()).chunks]
        ),
        np.append(eos_row["count"] if eos_row else 0, frequent["count"].to_numpy()),
        np.arange(n_symbols),
    )

    def sum_masses(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        masses = np.zeros(n_symbols)
        for block in blocks:
            indices = pc.index_in(
                block["token"], value_set=initial_vocab.listed[:n_dedicated]
            )
            slots = initial_vocab.slots(
                block["token"], indices.fill_null(-1).to_numpy()
            )
            masses += np.bincount(
                slots, block["count"].to_numpy() + SMOOTHING, n_symbols
            )
        yield {"vector": [masses]}

    masses = _sum_vectors(
        map_tasks(words, sum_masses, "vector array<double>"), F.lit(1), n_symbols
    )
    masses[gru.EOS_SYMBOL] = initial_vocab.counts[0] + SMOOTHING
    masses[n_dedicated:] += SMOOTHING
    by_frequency = np.append(
        gru.EOS_SYMBOL, 1 + np.argsort(-masses[1:].round(3), kind="stable")
    )
    symbols = np.argsort(by_frequency).astype(np.min_scalar_type(n_symbols))
    return replace(initial_vocab, symbols=symbols, masses=masses[by_frequency])


def _get_most_frequent_words(words: DataFrame, at_most: int) -> pa.Table:
    """Return up to ``at_most`` words within the length limit, most frequent first.

    Words tied at the cutoff count are all excluded if they don't all fit.
    """
    short_words = words.filter(F.octet_length("token") <= _MAX_VOCAB_TOKEN_BYTES)
    histogram = short_words.groupBy("count").agg(F.count("*").alias("words"))
    running_total = F.sum("words").over(Window.orderBy(F.desc("count")))
    over_limit = histogram.withColumn("reached", running_total).filter(
        f"reached > {at_most}"
    )
    (cutoff,) = over_limit.agg(F.max("count")).first()
    frequent = short_words.filter(f"count > {cutoff or 0}").toArrow()
    return frequent.sort_by([("count", "descending"), ("token", "ascending")])


def _train_phase(
    docs: DataFrame, network: gru.Network, vocabulary: _Vocabulary, learning_rate: float
) -> gru.Network:
    """Train a copy of the network per task and average the parameters, weighted by token count."""
    vocabulary = replace(
        vocabulary,
        listed=pa.concat_arrays([vocabulary.listed[: len(vocabulary.symbols) // 2]]),
        counts=None,
    )

    def train_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        trainer = gru.Trainer(network, learning_rate)
        n_tokens = 0
        for block in blocks:
            words = TokenizedTexts.of(block["text"])
            symbols = vocabulary.encode(words, words.places_in(vocabulary.listed))
            trainer.learn(symbols)
            n_tokens += len(symbols)
        if n_tokens:
            yield {
                "tokens": [n_tokens],
                "vector": [np.append(trainer.weights, np.float32(1))],
            }

    params = map_tasks(
        docs, train_partition, "tokens long, vector array<float>", _BLOCK_BYTES // 2
    )
    sums = _sum_vectors(params, F.col("tokens"), len(network.flat()) + 1)
    return (
        network.with_weights((sums[:-1] / sums[-1]).astype(np.float32))
        if sums[-1]
        else network
    )


def _score_block(
    block: pa.RecordBatch, network: gru.Network, vocabulary: _Vocabulary
) -> Columns:
    """Compute partial document scores, excluding the counts of words outside the shortlist.

    ``log_symbols`` sums the log10 of each symbol's probability divided by its mass. Adding the
    log10 of each token's smoothed count gives the log10 probability of the tokens.
    """
    words = TokenizedTexts.of(block["text"])
    indices = words.places_in(vocabulary.listed)
    symbols = vocabulary.encode(words, indices)
    offsets = ragged.lengths_to_offsets(words.counts + 1)
    log_masses = np.log10(np.maximum(vocabulary.masses, SMOOTHING))
    log_symbols = network.log_likelihoods(symbols, offsets) / math.log(10)

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return ragged.row_sums(word_values[words.codes], words.offsets)

    is_listed = indices >= 0
    eos_count = vocabulary.counts[0]
    n_listed = sum_per_text(is_listed)
    log_counts = sum_per_text(
        np.log10(vocabulary.counts[indices] + SMOOTHING) * is_listed
    )
    unlisted = words.distinct.take(words.codes[~is_listed[words.codes]])
    return {
        "doc_id": block["doc_id"],
        "n_tokens": words.counts + 1,
        "n_known": n_listed + (eos_count > 0),
        "log_counts": log_counts + math.log10(eos_count + SMOOTHING),
        "log_symbols": log_symbols - ragged.row_sums(log_masses[symbols], offsets),
        "unlisted": ragged.to_lists(
            unlisted, ragged.lengths_to_offsets(words.counts - n_listed)
        ),
    }
