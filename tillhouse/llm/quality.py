"""Document quality classification using two-view co-training (Blum and Mitchell, 1998).

Each target has one classifier for text content and one for page metadata. Both are first trained
on the labelled documents. In each co-training round they score the whole corpus, and each one's
most confident predictions on unlabelled documents become pseudo-labels for the other. Held-out
labels are used to calibrate the classifiers and fit their ensemble weights. Only bounded sets of
examples are collected to the driver, and scoring never shuffles documents.
"""

from collections.abc import Iterator, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.frames import limit_arrow_batch_size, read_table, with_struct_fields
from tillhouse.llm.logistic import Linear, base_log_odds, fit_logistic, probability
from tillhouse.llm.views import (
    Features,
    extract_content_features,
    extract_metadata_features,
)
from tillhouse.operators.columns import unique_column_name, union_by_name
from tillhouse.operators.dedupe import first_per_key
from tillhouse.runtime.scratch import materialize, scratch_scope

VIEWS = ("content", "metadata")
_OTHER_VIEW = dict(zip(VIEWS, reversed(VIEWS)))
_CALIBRATION_MODULUS = 5


class CoTrainingConfig(NamedTuple):
    """Co-training settings.

    Classifiers are fitted on a sample of at most ``max_labelled`` labelled documents. In each of
    the ``exchanges`` rounds, a view pseudo-labels up to ``growth`` more documents per class, all
    with a predicted probability of at least ``confidence``. ``attributes`` lists the document
    columns used by the metadata view.
    """

    attributes: Sequence[str] = ("lang", "source")
    max_labelled: int = 10_000
    exchanges: int = 2
    growth: int = 250
    confidence: float = 0.98
    max_features: int = 512


class TwoViewClassifier(NamedTuple):
    """Calibrated classifiers for one target, with their ensemble weights and bias."""

    content: Linear
    metadata: Linear
    blend: np.ndarray
    n_pseudo_labels: int


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    config: CoTrainingConfig = CoTrainingConfig(),
) -> dict[str, TwoViewClassifier]:
    """Train classifiers for ``targets``, the binary columns of ``labels`` (keyed by ``doc_id``).

    Null labels and labels for unknown documents are ignored. If a document is labelled more than
    once, the maximum is used. Examples are deduplicated by text. With no labels, all scores are 0.5.
    """
    max_label_exprs = [F.max(F.col(name).cast("int")).alias(name) for name in targets]
    labels = labels.groupBy("doc_id").agg(*max_label_exprs)
    matched_labels = labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(F.xxhash64("doc_id")).limit(config.max_labelled)
    label_columns = {
        _label_column_name(target, view): F.col(target)
        for target, view in product(targets, VIEWS)
    }
    labelled = _collect_examples(
        docs, sample.withColumns(label_columns).select("doc_id", *label_columns), config
    )
    n_held_out = len(labelled) // _CALIBRATION_MODULUS
    held_out = labelled[:n_held_out]
    train = labelled[n_held_out:]
    model = {
        target: _fit_two_view_classifier(target, train, train[:0], held_out, config)
        for target in targets
    }
    for iteration in range(1, config.exchanges + 1):
        with scratch_scope():
            pseudo_labels = _generate_pseudo_labels(
                docs, labels, model, config, iteration * config.growth
            )
            pseudo_labelled = _collect_examples(docs, pseudo_labels, config)
        model = {
            target: _fit_two_view_classifier(
                target, train, pseudo_labelled, held_out, config
            )
            for target in targets
        }
    return model


def with_scores(
    docs: DataFrame, model: dict[str, TwoViewClassifier], config: CoTrainingConfig
) -> DataFrame:
    """Add a ``<target>_score`` probability and ``<target>_<view>_log_odds`` columns per target.

    Existing columns with these names are replaced, and other columns pass through. Null text is
    scored as empty text, and a null attribute is its own category. Duplicate rows get identical
    scores, and empty input produces empty output.
    """
    return with_struct_fields(limit_arrow_batch_size(docs), _scores(model, config))


def classify_quality(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Train ``quality`` and ``toxic`` classifiers, then add their scores and a ``keep`` flag.

    A document is kept if its quality score is at least 0.5 and its toxicity score is at most 0.5.
    """
    model = co_train(docs, labels, ("quality", "toxic"), config)
    scores = F.struct("quality_score", "toxic_score")
    return with_scores(docs, model, config).withColumn(
        "keep", _passes_thresholds(scores)
    )


def remove_rejected(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Filter to the rows that :func:`classify_quality` keeps, leaving them unchanged."""
    model = co_train(docs, labels, ("quality", "toxic"), config)
    scores_col = unique_column_name("_scores", docs)
    return (
        docs.withColumn(scores_col, _scores(model, config))
        .filter(_passes_thresholds(F.col(scores_col)))
        .drop(scores_col)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and toxicity, and flag whether to keep it."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return classify_quality(docs, labels).select(
        "doc_id", "quality_score", "toxic_score", "keep"
    )


def _passes_thresholds(scores: Column) -> Column:
    return (scores["quality_score"] >= 0.5) & (scores["toxic_score"] <= 0.5)


def _label_column_name(target: str, view: str) -> str:
    """Return the name of a view's label column. The view skips examples where it is null."""
    return f"{target}_for_{view}"


def _hash_attributes(config: CoTrainingConfig) -> Column:
    return F.array(*[F.hash(F.lit(name), name) for name in config.attributes]).cast(
        "array<int>"
    )


def _collect_examples(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> pa.Table:
    """Collect both views' features for a small label set, deduplicated and sorted by text hash."""
    attributes = _hash_attributes(config).alias("attributes")
    pages = limit_arrow_batch_size(docs).select(
        "doc_id", F.col("text").cast("string"), attributes
    )
    examples = pages.join(F.broadcast(labels), "doc_id").withColumn(
        "text_hash", F.xxhash64("text")
    )
    examples = first_per_key(examples, ["doc_id"], ["text_hash", "attributes"])
    examples = (
        first_per_key(examples, ["text_hash"], ["doc_id"])
        .drop("doc_id")
        .orderBy("text_hash")
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.iter_text_chunks(batches):
            content = extract_content_features(chunk["text"]).to_lists()
            metadata = extract_metadata_features(
                chunk["text"], chunk["attributes"]
            ).to_lists()
            passthrough = chunk.drop_columns(["text", "attributes"])
            yield passthrough.append_column("content", content).append_column(
                "metadata", metadata
            )

    passthrough_ddl = examples.drop("text", "attributes").schema.toDDL()
    features = examples.mapInArrow(
        extract_features, f"{passthrough_ddl}, content array<int>, metadata array<int>"
    )
    return features.toArrow()


def _fit_two_view_classifier(
    target: str,
    train: pa.Table,
    pseudo_labelled: pa.Table,
    held_out: pa.Table,
    config: CoTrainingConfig,
) -> TwoViewClassifier:
    def get_features_and_labels(
        view: str, *tables: pa.Table
    ) -> tuple[Features, np.ndarray]:
        columns = [view, _label_column_name(target, view)]
        labelled = pa.concat_tables(
            [table.select(columns).drop_null() for table in tables]
        )
        return Features.from_lists(labelled[0]), labelled[1].to_numpy().astype(float)

    classifiers, view_log_odds = [], []
    for view in VIEWS:
        fitted = Linear.fit(
            *get_features_and_labels(view, train, pseudo_labelled), config.max_features
        )
        features, labels = get_features_and_labels(view, held_out)
        classifiers.append(fitted.calibrated(features, labels))
        view_log_odds.append(classifiers[-1].log_odds(features))
    independence_prior = np.array([1, 1, -base_log_odds(labels)])
    design_matrix = np.stack([*view_log_odds, np.ones(len(labels))], axis=1)
    blend = fit_logistic(design_matrix, labels, independence_prior, ridge=4.0)
    n_pseudo_labels = sum(
        pc.count(pseudo_labelled[_label_column_name(target, view)]).as_py()
        for view in VIEWS
    )
    return TwoViewClassifier(*classifiers, blend, n_pseudo_labels)


def _generate_pseudo_labels(
    docs: DataFrame,
    labels: DataFrame,
    model: dict[str, TwoViewClassifier],
    config: CoTrainingConfig,
    max_per_class: int,
) -> DataFrame:
    """Pseudo-label unlabelled texts for each view from the other's most confident predictions."""
    text_hash = F.xxhash64("text").alias("text_hash")
    scored = docs.select("doc_id", text_hash, _scores(model, config).alias("all"))
    unlabelled = scored.select("doc_id", "text_hash", "all.*").join(
        labels, "doc_id", "left_anti"
    )
    deduplicated = materialize(first_per_key(unlabelled, ["text_hash"], ["doc_id"]))
    min_log_odds = float(np.log(config.confidence / (1 - config.confidence)))
    label_dfs = []
    for target, view, label in product(model, VIEWS, (0, 1)):
        log_odds = F.col(f"{target}_{view}_log_odds") * (1 if label else -1)
        most_confident = (
            deduplicated.filter(log_odds >= min_log_odds)
            .orderBy(-log_odds, "text_hash")
            .limit(max_per_class)
        )
        label_col = F.lit(label).alias(_label_column_name(target, _OTHER_VIEW[view]))
        label_dfs.append(most_confident.select("doc_id", label_col))
    pseudo_labels = union_by_name(*label_dfs)
    return pseudo_labels.groupBy("doc_id").agg(
        *[F.max(name).alias(name) for name in pseudo_labels.columns[1:]]
    )


def _scores(model: dict[str, TwoViewClassifier], config: CoTrainingConfig) -> Column:
    suffixes = [*(f"{view}_log_odds" for view in VIEWS), "score"]
    field_names = [f"{target}_{suffix}" for target, suffix in product(model, suffixes)]
    feature_ids = np.unique(
        np.concatenate([classifier.content.ids for classifier in model.values()])
    )

    def score_chunk(texts: pa.Array, attributes: pa.Array) -> pa.Array:
        content = extract_content_features(texts, feature_ids)
        metadata = extract_metadata_features(texts, attributes)
        columns = []
        for classifier in model.values():
            view_log_odds = [
                classifier.content.log_odds(content),
                classifier.metadata.log_odds(metadata),
            ]
            columns += [
                *view_log_odds,
                probability(
                    classifier.blend[:-1] @ view_log_odds + classifier.blend[-1]
                ),
            ]
        return pa.StructArray.from_arrays(columns, field_names)

    @F.arrow_udf(", ".join(f"{name} double" for name in field_names))
    def score(texts: pa.Array, attributes: pa.Array) -> pa.Array:
        slices = arrays.chunk_slices(texts)
        return pa.concat_arrays(
            [score_chunk(texts[chunk], attributes[chunk]) for chunk in slices]
        )

    # Mark the UDF nondeterministic so Spark doesn't duplicate it into a filter on its result.
    return score.asNondeterministic()(
        F.col("text").cast("string"), _hash_attributes(config)
    )
