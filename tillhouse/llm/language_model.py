"""Document scoring with a neural language model trained on the full corpus.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Token
probabilities are factored by class, so they can be normalised over a vocabulary of any size:

* A log-bilinear network predicts each class from the previous two. The most frequent words get
  singleton classes, and all other words are bucketed by suffix hash.
* Within a class, each word is weighted by its exact training count with add-one smoothing. Every
  suffix class reserves a pseudocount of one for out-of-vocabulary words.

Only the network and the common-word counts are shipped to every task. The full vocabulary stays in
a DataFrame and is joined only with rare words, so frequent words are never used as shuffle keys.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.frames import select_id_and_text, read_table
from tillhouse.llm.log_bilinear import LogBilinear, AdagradTrainer, build_contexts
from tillhouse.operators.joins import join_skewed
from tillhouse.runtime.scratch import materialize, materialize_and_clean_up

_MAX_COMMON_WORD_BYTES = 32
_PARTIAL_SCORES_SCHEMA = "doc_id bigint, n_tokens bigint, log_counts double, log_shares double, rare array<binary>"


class TrainingConfig(NamedTuple):
    """Model and training hyperparameters. Tasks receive fewer than ``max_common_words`` counts."""

    own_classes: int = 512
    ending_classes: int = 512
    dimensions: int = 16
    averagings: int = 3
    learning_rate: float = 0.1
    max_common_words: int = 1 << 22
    seed: int = 0


class Lexicon(NamedTuple):
    """Common words and their counts, by descending frequency. Used to map tokens to classes."""

    words: pa.Array
    counts: np.ndarray
    own_classes: int
    ending_classes: int

    def look_up(self, tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's class and count. The count is 0 for tokens not in the lexicon."""
        ranks = pc.index_in(tokens, self.words).fill_null(len(self.words)).to_numpy()
        suffix_classes = self.own_classes + _hash_suffix_classes(
            tokens, self.ending_classes
        )
        classes = np.where(ranks < self.own_classes, ranks, suffix_classes)
        return classes, np.append(self.counts, 0)[ranks]


class Predictor(NamedTuple):
    """Model state a task needs to score tokens. Its size is independent of the corpus size."""

    lexicon: Lexicon
    network: LogBilinear
    log_normalisers: np.ndarray
    class_shares: np.ndarray

    def log10_per_share(self, classes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return log10(class probability / smoothed class count) for each token."""
        contexts = build_contexts(classes, offsets, self.network.n_symbols)
        log_probs = (
            self.network.scores(contexts, classes)
            - self.log_normalisers[tuple(contexts.T)]
        )
        return (log_probs - np.log(self.class_shares)[classes]) / np.log(10)


class LanguageModel(NamedTuple):
    """A trained model: the ``word``/``count`` vocabulary table, its totals and the predictor."""

    vocabulary: DataFrame
    n_tokens: int
    n_words: int
    predictor: Predictor


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count the tokens in all documents and train the network for one epoch.

    Each task trains on its own partition, and weights are averaged ``config.averagings`` times
    during the epoch. Null text yields only the end token, every row is counted, and empty input
    produces a uniform model.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    vocabulary = materialize_and_clean_up(
        spark, lambda: _count_words(texts, config.ending_classes)
    )
    token_counts, word_counts = np.zeros((2, config.ending_classes), np.int64)
    for suffix, *totals in (
        vocabulary.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        token_counts[suffix], word_counts[suffix] = totals
    lexicon = _build_lexicon(vocabulary, int(token_counts.sum()), config)
    class_counts, smoothed_counts = _compute_class_sizes(
        lexicon, token_counts, word_counts
    )
    unigram = (class_counts + 1) / (class_counts + 1).sum()
    network = LogBilinear.untrained(unigram, config.dimensions, config.seed)
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(config.averagings))
    for round_id in range(config.averagings):
        network = _train_and_average(
            texts.filter(shard == round_id), lexicon, network, config, round_id
        )
    predictor = Predictor(
        lexicon, network, _compute_log_normalisers(spark, network), smoothed_counts
    )
    return LanguageModel(
        vocabulary, int(token_counts.sum()), int(word_counts.sum()), predictor
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute each document's ``score``, the log10 probability of its full text.

    ``base_score`` is an add-one smoothed unigram baseline. ``n_known`` counts how many of the
    ``n_tokens`` were seen in training. Null or blank text yields only the end token. Rows with null
    or duplicate ids are scored separately, other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    predictor = model.predictor

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _score_chunk(chunk, predictor) for chunk in arrays.iter_text_chunks(batches)
        )

    def compute_scores() -> DataFrame:
        partial_df = select_id_and_text(docs).mapInArrow(
            score_partition, _PARTIAL_SCORES_SCHEMA
        )
        partial_df = materialize(
            partial_df.withColumn("row", F.monotonically_increasing_id())
        )
        rare_df = partial_df.select("row", F.explode("rare").alias("word"))
        matched_df = join_skewed(rare_df, model.vocabulary, "word").groupBy("row")
        matched_df = matched_df.agg(
            F.count("*").alias("n"), F.sum(F.log10(F.col("count") + 1)).alias("logs")
        )
        log_counts = F.col("log_counts") + F.zeroifnull("logs")
        unigram_log_normaliser = float(np.log10(model.n_tokens + model.n_words + 1))
        return partial_df.join(matched_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.size("rare") + F.zeroifnull("n")).alias("n_known"),
            F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
            (log_counts - F.col("n_tokens") * unigram_log_normaliser).alias(
                "base_score"
            ),
            (log_counts + F.col("log_shares")).alias("score"),
        )

    return materialize_and_clean_up(docs.sparkSession, compute_scores)


def is_held_out() -> Column:
    """Return a predicate selecting the one seventh of the corpus held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 7 == 2


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the training split (6/7 of the corpus) and score every document."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_documents(docs, train_language_model(docs.filter(~is_held_out())))
    return scores.select("doc_id", is_held_out().alias("held_out"), *scores.columns[1:])


def _tokenize(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of tokens and the start offset of each document."""
    tokens, lengths = arrays.split_words(pc.ascii_lower(chunk["text"]))
    return tokens, arrays.lengths_to_offsets(lengths)[:-1]


def _hash_suffix_classes(tokens: pa.Array, n_classes: int) -> np.ndarray:
    """Assign each token a class using a multiplicative hash of its last two bytes."""
    lengths = pc.binary_length(tokens).to_numpy()
    joined = pc.binary_join(arrays.to_list_array(tokens, [len(tokens)]), b"")[0].as_py()
    buffer = np.frombuffer(b"\0\0" + joined, np.uint8)
    ends = np.cumsum(lengths)
    suffixes = buffer[ends] * (lengths > 1) * np.uint32(256) + buffer[ends + 1] * (
        lengths > 0
    )
    return ((suffixes * np.uint32(0x9E3779B1) >> 16) * n_classes >> 16).astype(np.int32)


def _count_words(texts: DataFrame, n_suffix_classes: int) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            words, counts = _tokenize(chunk)[0].value_counts().flatten()
            suffix_classes = _hash_suffix_classes(words, n_suffix_classes)
            yield pa.record_batch(
                {"word": words, "ending": suffix_classes, "count": counts}
            )

    partial_counts = texts.mapInArrow(
        count_partition, "word binary, ending int, count bigint"
    )
    return partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))


def _build_lexicon(
    vocabulary: DataFrame, n_tokens: int, config: TrainingConfig
) -> Lexicon:
    """Collect the short words whose relative frequency exceeds ``1 / max_common_words``."""
    is_common = F.col("count") > n_tokens / config.max_common_words
    common = vocabulary.filter(
        is_common & (F.length("word") <= _MAX_COMMON_WORD_BYTES)
    ).toArrow()
    common = common.sort_by([("count", "descending"), ("word", "ascending")])
    words = common["word"].combine_chunks()
    counts = common["count"].to_numpy()
    return Lexicon(
        words, counts, min(config.own_classes, len(words)), config.ending_classes
    )


def _compute_class_sizes(
    lexicon: Lexicon, token_counts: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute raw and smoothed class counts from per-suffix token and distinct word counts."""
    top_counts = lexicon.counts[: lexicon.own_classes]
    suffix_classes = _hash_suffix_classes(
        lexicon.words[: len(top_counts)], len(token_counts)
    )
    token_counts = token_counts - np.bincount(
        suffix_classes, top_counts, len(token_counts)
    )
    word_counts = word_counts - np.bincount(suffix_classes, minlength=len(word_counts))
    return (
        np.concatenate([top_counts, token_counts]),
        np.concatenate([top_counts, token_counts + word_counts]) + 1,
    )


def _train_and_average(
    texts: DataFrame,
    lexicon: Lexicon,
    network: LogBilinear,
    config: TrainingConfig,
    round_id: int,
) -> LogBilinear:
    """Train one model replica per partition and average the replicas, weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed = [config.seed, round_id, TaskContext.get().partitionId()]
        trainer = AdagradTrainer(network, config.learning_rate / (1 + round_id), seed)
        for tokens, offsets in map(_tokenize, arrays.iter_text_chunks(batches)):
            classes, _ = lexicon.look_up(tokens)
            trainer.learn(build_contexts(classes, offsets, network.n_symbols), classes)
        if trainer.examples:
            yield pa.record_batch(
                {"n": [trainer.examples], "weights": [trainer.model.weights]}
            )

    lexicon = lexicon._replace(
        words=lexicon.words[: lexicon.own_classes],
        counts=lexicon.counts[: lexicon.own_classes],
    )
    replicas = texts.mapInArrow(train_partition, "n bigint, weights array<float>")
    by_index = replicas.select(
        "n", F.posexplode("weights").alias("place", "weight")
    ).groupBy("place")
    averaged = by_index.agg(
        F.expr("sum(n * double(weight)) / sum(n) AS weight")
    ).toArrow()
    weights = averaged.sort_by("place")["weight"].to_numpy()
    return network.with_weights(weights) if len(weights) else network


def _compute_log_normalisers(spark: SparkSession, network: LogBilinear) -> np.ndarray:
    """Precompute the log normaliser of every two-class context to avoid a softmax per token."""
    n_context_symbols = network.n_symbols + 1

    def compute_normalisers(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = np.stack(
                np.meshgrid(
                    batch["id"].to_numpy(), range(n_context_symbols), indexing="ij"
                ),
                -1,
            )
            rows = [network.log_normalisers(contexts) for contexts in pairs]
            yield pa.record_batch({"id": batch["id"], "row": rows})

    rows = (
        spark.range(n_context_symbols)
        .mapInArrow(compute_normalisers, "id bigint, row array<float>")
        .toArrow()
    )
    return (
        pc.list_flatten(rows.sort_by("id")["row"])
        .to_numpy()
        .reshape(n_context_symbols, n_context_symbols)
    )


def _score_chunk(chunk: pa.RecordBatch, predictor: Predictor) -> pa.RecordBatch:
    """Compute partial document scores, excluding the count terms for ``rare`` tokens."""
    tokens, offsets = _tokenize(chunk)
    classes, counts = predictor.lexicon.look_up(tokens)
    is_rare = counts == 0
    n_rare = np.add.reduceat(is_rare, offsets, dtype=int)
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": np.diff(offsets, append=len(tokens)),
            "log_counts": np.add.reduceat(np.log10(counts + 1), offsets),
            "log_shares": np.add.reduceat(
                predictor.log10_per_share(classes, offsets), offsets
            ),
            "rare": arrays.to_list_array(tokens.filter(is_rare), n_rare),
        }
    )
