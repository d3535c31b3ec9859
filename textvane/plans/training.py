"""Fit multiple base models on multiple splits with few passes over the text.

One pass counts terms to build the vocabularies for all splits, and another converts each text to term counts.
The fits then run concurrently on those counts, limited by the cache budget for their vectors. A split's held-out rows
never leak into its features or model.
When vectors would be large, built-in learners on the same blocks skip materializing them and share passes over a
single copy of the counts; see :mod:`textvane.operators.joint_fits`.
Vocabularies too large to broadcast produce the same models through a single join shared by all fits.
"""

import math
from collections import ChainMap, defaultdict
from collections.abc import Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from textvane.errors import SettingsError
from textvane.execution import (
    MAX_CONCURRENT_ACTIONS,
    ResourceBudget,
    cached,
    run_concurrently,
    pin,
    checkpoint_to_parquet,
)
from textvane.functions.ngrams import merge_ngram_ranges
from textvane.operators.classifier import BaseModel, ModelInputs
from textvane.operators.corpus import bad_labels, clean_reviews, filter_valid_labels
from textvane.operators.dense_features import (
    DenseFeatures,
    fit_dense_features,
    fit_scalings,
)
from textvane.operators.dense_fits import fit_dense_jointly
from textvane.operators.joint_fits import (
    FitSpec,
    fit_jointly,
    exceeds_vector_cache_limit,
)
from textvane.operators.linear import (
    Features,
    Learner,
    require_both_classes,
    repartition_for_vectors,
)
from textvane.operators.pooling import WordVectors
from textvane.operators.supplied import cache_training_vectors
from textvane.operators.table_solver import MAX_BROADCAST_WEIGHTS, fit_table_model
from textvane.operators.term_features import MAX_SPACE_TERMS
from textvane.operators.term_tables import TermTable, fit_terms
from textvane.operators.vocabulary import Vocabularies
from textvane.plans.settings import Preset
from textvane.sources.quarantine import set_aside

MAX_PREDEFINED_FOLDS = 1000
# A running fit caches 12 bytes per vector entry, so this is about 400 MB.
CACHED_ENTRIES_PER_CORE = 32_000_000


@dataclass(frozen=True)
class TrainingResult:
    """The result of :func:`train_bases`.

    ``models`` are fitted on all examples, and ``fold_models[k]`` with fold k held out. ``scores`` contains
    the held-out rows' original columns, ``fold``, and an out-of-fold score column for each model.
    """

    inputs: ModelInputs
    models: dict[str, BaseModel]
    fold_models: dict[int, dict[str, BaseModel]]
    scores: DataFrame


def prepare_examples(labeled: DataFrame, quarantine: str) -> tuple[DataFrame, int]:
    """Clean and checkpoint the examples for reuse in later passes. Quarantine and count rows with invalid labels."""
    examples = clean_reviews(filter_valid_labels(labeled).drop("id"))
    actions = [
        partial(checkpoint_to_parquet, examples),
        partial(set_aside, bad_labels(labeled), quarantine, "bad_labels"),
    ]
    return tuple(run_concurrently(labeled.sparkSession, actions))


def get_predefined_folds(examples: DataFrame) -> dict[int, Column]:
    """Return a predicate for each distinct value of the ``fold`` column. Rows with a null fold match none of them."""
    folds = examples.select("fold").dropna().distinct().take(MAX_PREDEFINED_FOLDS + 1)
    if len(folds) > MAX_PREDEFINED_FOLDS:
        raise SettingsError(f"the examples have more than {MAX_PREDEFINED_FOLDS} folds")
    return {fold: col("fold").eqNullSafe(fold) for (fold,) in sorted(folds)}


def train_bases(
    examples: DataFrame,
    presets: Mapping[str, Preset],
    folds: Mapping[int, Column] | None = None,
    vectors: WordVectors | None = None,
    refit: bool = True,
    max_shared_terms: int = MAX_SPACE_TERMS,
    max_shared_weights: int = MAX_BROADCAST_WEIGHTS,
) -> TrainingResult:
    """Fit each preset with each fold held out and, if ``refit`` is set, on all prepared examples.

    ``folds`` maps each fold number to a predicate that selects its held-out rows. Folds may overlap.
    """
    folds = folds or {}
    train_filters = [~held_out for held_out in folds.values()] + [lit(True)] * (
        refit or not folds
    )
    row_counts = require_both_classes(examples, train_filters)

    blocks = [block for preset in presets.values() for block in preset.blocks]
    needs_word_vectors = any(not preset.blocks for preset in presets.values())
    if needs_word_vectors and vectors is None:
        raise SettingsError("a word-vector model needs word vectors")
    terms = (
        fit_terms(Vocabularies(examples, blocks, train_filters), max_shared_terms)
        if blocks
        else None
    )
    inputs = ModelInputs(
        terms.space if terms else None, vectors if needs_word_vectors else None
    )
    spark = examples.sparkSession
    tasks = list(product(range(len(train_filters)), presets.values()))
    feature_keys = list(
        {
            (preset.blocks, split_idx): None
            for split_idx, preset in tasks
            if preset.blocks
        }
    )
    sparse_features = dict(
        zip(
            feature_keys,
            run_concurrently(
                spark, (partial(terms.features, *key) for key in feature_keys)
            ),
        )
    )
    term_tables = [
        features
        for features in sparse_features.values()
        if isinstance(features, TermTable)
    ]
    use_joint_fit = not term_tables and any(
        exceeds_vector_cache_limit(features, row_counts[i])
        for (_, i), features in sparse_features.items()
    )
    joint_models = (
        _fit_sparse_models_jointly(examples, presets, train_filters, sparse_features)
        if use_joint_fit
        else {}
    )
    cache_budget = ResourceBudget(
        CACHED_ENTRIES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    max_entries = max(
        (
            features.n_entries(row_counts[i])
            for (_, i), features in sparse_features.items()
        ),
        default=0,
    )
    if use_joint_fit:
        input_context = (
            cached(inputs.pooled(examples))
            if needs_word_vectors
            else nullcontext(examples)
        )
    else:
        input_context = cached(
            inputs.prepare(
                (
                    examples
                    if term_tables
                    else repartition_for_vectors(examples, max_entries)
                ),
                term_tables,
            )
        )

    with input_context as prepared_df:
        scalings = (
            fit_scalings(prepared_df, train_filters) if needs_word_vectors else None
        )
        needs_rotation = any(
            isinstance(preset.learner, Learner) and not preset.blocks
            for preset in presets.values()
        )
        rotated_features = (
            fit_dense_features(prepared_df, scalings) if needs_rotation else None
        )
        if rotated_features and exceeds_vector_cache_limit(
            rotated_features[0], max(row_counts)
        ):
            joint_models |= _fit_dense_models_jointly(
                prepared_df, presets, train_filters, rotated_features
            )
        remaining_presets = {
            name: preset
            for name, preset in presets.items()
            if (0, name) not in joint_models
        }
        max_concurrency = min(
            len(remaining_presets) * len(train_filters) or 1,
            get_fit_parallelism(examples),
        )

        def fit_builtin(split_idx: int, preset: Preset) -> BaseModel:
            train_df = prepared_df.filter(train_filters[split_idx])
            features = (
                sparse_features[preset.blocks, split_idx]
                if preset.blocks
                else rotated_features[split_idx]
            )
            n_entries = features.n_entries(row_counts[split_idx])
            with cache_budget.using(n_entries):
                if isinstance(features, TermTable):
                    return fit_table_model(
                        preset.learner,
                        train_df,
                        row_counts[split_idx],
                        features,
                        max_shared_weights,
                    )
                return preset.learner.fit(
                    _partition_for_fit(train_df, n_entries, max_concurrency),
                    row_counts[split_idx],
                    features,
                )

        def fit_supplied(split_idx: int, preset_group: list[Preset]) -> list[BaseModel]:
            if preset_group[0].blocks:
                features = sparse_features[preset_group[0].blocks, split_idx]
                prepare = terms.space.counted_compactly if terms.space else None
            else:
                # A user-supplied learner, such as a decision tree, may not be rotation-invariant.
                features = DenseFeatures.standardised(scalings[split_idx])
                prepare = vectors.pooled if vectors.is_shared else None
            train_df, n_rows = (examples if prepare else prepared_df).filter(
                train_filters[split_idx]
            ), row_counts[split_idx]
            # Reserve twice the entries: the running learner keeps its own copy in addition to the shared vectors.
            with cache_budget.using(
                2 * features.n_entries(n_rows)
            ), cache_training_vectors(train_df, n_rows, features, prepare) as train_df:
                return [
                    preset.learner.fit_vectors(train_df, n_rows, features)
                    for preset in preset_group
                ]

        def fit_group(
            split_idx: int, names: list[str]
        ) -> dict[tuple[int, str], BaseModel]:
            preset_group = [presets[name] for name in names]
            is_builtin = isinstance(preset_group[0].learner, Learner)
            models = (
                [fit_builtin(split_idx, preset_group[0])]
                if is_builtin
                else fit_supplied(split_idx, preset_group)
            )
            return {
                (split_idx, name): model
                for name, model in zip(names, models, strict=True)
            }

        fit_actions = (
            partial(fit_group, *task)
            for task in product(
                range(len(train_filters)), _group_by_shared_features(remaining_presets)
            )
        )
        fitted_models = ChainMap(
            joint_models, *run_concurrently(spark, fit_actions, max_concurrency)
        )
        models = [
            {name: fitted_models[split_idx, name] for name in presets}
            for split_idx in range(len(train_filters))
        ]
        fold_models = dict(zip(folds, models, strict=False))
        scores = [
            inputs.scores(prepared_df.filter(held_out), fold_models[fold]).withColumn(
                "fold", lit(fold)
            )
            for fold, held_out in folds.items()
        ]
        held_out_scores = (
            pin(reduce(DataFrame.union, scores))
            if scores
            else _create_empty_scores(examples, presets)
        )
    return TrainingResult(
        inputs, models[-1] if refit else {}, fold_models, held_out_scores
    )


def get_fit_parallelism(examples: DataFrame) -> int:
    """Return the limit on concurrent fits. Each caches its own vectors, so more partitions per core means fewer fits."""
    task_waves = (
        examples.rdd.getNumPartitions()
        / examples.sparkSession.sparkContext.defaultParallelism
    )
    return math.ceil(MAX_CONCURRENT_ACTIONS / max(task_waves, 1))


def _fit_sparse_models_jointly(
    examples: DataFrame,
    presets: Mapping[str, Preset],
    train_filters: list[Column],
    sparse_features: Mapping[tuple, Features],
) -> dict[tuple[int, str], BaseModel]:
    """Jointly fit built-in learners on term features, one block set at a time. Return models keyed by split and name."""
    specs_by_blocks, models = defaultdict(dict), {}
    for (name, preset), (split_idx, train_filter) in product(
        presets.items(), enumerate(train_filters)
    ):
        if preset.blocks and isinstance(preset.learner, Learner):
            specs_by_blocks[preset.blocks][split_idx, name] = FitSpec(
                preset.learner, sparse_features[preset.blocks, split_idx], train_filter
            )
    for blocks, fit_specs in specs_by_blocks.items():
        ngram_ranges = merge_ngram_ranges(block.ngrams for block in blocks)
        models |= zip(
            fit_specs,
            fit_jointly(examples, ngram_ranges, list(fit_specs.values())),
            strict=True,
        )
    return models


def _fit_dense_models_jointly(
    pooled_df: DataFrame,
    presets: Mapping[str, Preset],
    train_filters: list[Column],
    features: list[DenseFeatures],
) -> dict[tuple[int, str], BaseModel]:
    """Jointly fit built-in learners on word vectors. Return models keyed by split and name."""
    fit_specs = {
        (split_idx, name): FitSpec(preset.learner, features[split_idx], train_filter)
        for (name, preset), (split_idx, train_filter) in product(
            presets.items(), enumerate(train_filters)
        )
        if not preset.blocks and isinstance(preset.learner, Learner)
    }
    return dict(
        zip(
            fit_specs,
            fit_dense_jointly(pooled_df, list(fit_specs.values())),
            strict=True,
        )
    )


def _partition_for_fit(
    rows: DataFrame, n_entries: int, max_concurrency: int
) -> DataFrame:
    """Coalesce the input when over two fits share the cores, since each partition sends a dense gradient per iteration."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    concurrency = min(max_concurrency, CACHED_ENTRIES_PER_CORE * cores // n_entries)
    return (
        rows.coalesce(math.ceil(2 * cores / concurrency)) if concurrency > 2 else rows
    )


def _group_by_shared_features(presets: Mapping[str, Preset]) -> list[list[str]]:
    """Group user-supplied learners by features so they can share vectors. Each built-in learner gets its own group."""
    groups = defaultdict(list)
    for name, preset in presets.items():
        groups[name if isinstance(preset.learner, Learner) else preset.blocks].append(
            name
        )
    return list(groups.values())


def _create_empty_scores(
    examples: DataFrame, presets: Mapping[str, Preset]
) -> DataFrame:
    columns = {name: lit(None).cast("double") for name in presets} | {
        "fold": lit(None).cast("int")
    }
    return examples.drop("clean").withColumns(columns).limit(0)
