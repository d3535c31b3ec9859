"""Stacking jobs for pretrained or external base models."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, struct, when

from textvane.errors import InputError
from textvane.execution import (
    Scratch,
    collect_bounded,
    run_concurrently,
    checkpoint_to_parquet,
)
from textvane.functions.scores import finite_or_null
from textvane.operators.alignment import REJECTION_REASONS
from textvane.operators.auc import overall_auc
from textvane.operators.corpus import TEST, clean_reviews
from textvane.operators.ensembles import Combiner, fit_meta_model, build_score_matrix
from textvane.operators.weight_tables import BIAS, StoredTermModels
from textvane.plans.blend import read_prediction_inputs
from textvane.plans.classify import COMBINED, report_meta_model
from textvane.plans.results import JobResult, Report
from textvane.plans.settings import JobSettings
from textvane.sources.lines import require_existing_path
from textvane.sources.predictions import check_output_path, write_predictions
from textvane.sources.reviews import Source, read_reviews
from textvane.sources.tables import require_columns

log = logging.getLogger(__name__)

# Weight table keys: the meta-model's name, and the block that holds its weight for each base model.
META, BASE = "meta", "base"
MAX_BASES = 1000


def predict_stack(
    spark: SparkSession,
    stack: Source,
    test: Source,
    output: str,
    single_file: bool = True,
) -> JobResult:
    """Write predictions from a stack stored as a single weight table, without training.

    The ``meta`` model lists the base models, each of which is a preset with its own terms and intercept. The
    predictions contain ``line_no``, ``id``, a probability column named after each base model, and ``sentiment``.
    """
    check_output_path(spark, output, single_file)
    weights = _table(
        spark, stack, ["model_name", "block", "term", "factor", "weight"], "the stack"
    )
    meta_model = _load_meta_model(weights)
    reviews = read_reviews(spark, test, TEST)
    presets = JobSettings().presets(*meta_model.weights)
    if dense_bases := [name for name, preset in presets.items() if not preset.blocks]:
        raise InputError(
            f"the base {dense_bases[0]} needs word vectors, which a weight table does not hold"
        )
    ngram_ranges = [
        block.ngrams for preset in presets.values() for block in preset.blocks
    ]
    bases = StoredTermModels(
        weights,
        {name: preset.blocks[0].weighting for name, preset in presets.items()},
        ngram_ranges,
    )

    scores = bases.score(clean_reviews(reviews.drop("sentiment"))).withColumns(
        {name: col(name)["p"] for name in presets}
    )
    predictions = checkpoint_to_parquet(
        scores.withColumn("sentiment", meta_model.score())
    )
    return JobResult(
        meta_model,
        Report(),
        None,
        predictions,
        write_predictions(predictions, output, single_file),
    )


def stack_files(
    spark: SparkSession,
    labels: Source,
    scores: Source,
    files: Mapping[str, str],
    *,
    artifacts: str,
    output: str,
    rows: Source | None = None,
    single_file: bool = True,
) -> JobResult:
    """Fit a meta-model on external models' out-of-fold scores and apply it to their prediction files.

    ``labels`` has line_no and sentiment, and ``scores`` has line_no, model_name and p. ``files`` maps each base model to
    its prediction file: a path or, if the files are already parsed into ``rows``, a ``file_name`` value in that table.

    The output is aligned to the first file. A line's score is null if another file lacks the line or has a different id
    on it, or if any of its scores is not finite. The report, saved under ``artifacts``, contains the meta-model, its
    in-sample ``meta_auc``, and the ``mismatched_lines`` count for each file that differs from the first.
    """
    if not files:
        raise InputError(REJECTION_REASONS["no_inputs"])
    check_output_path(spark, output, single_file)
    labels = _table(spark, labels, ["line_no", "sentiment"], "the labels")
    scores = _table(
        spark, scores, ["line_no", "model_name", "p"], "the out-of-fold scores"
    )
    if rows is None:
        rows = read_prediction_inputs(spark, list(dict.fromkeys(files.values())))
    rows = _table(
        spark, rows, ["file_name", "line_no", "id", "sentiment"], "the predictions"
    )
    report = Report()

    with Scratch(spark, "stack") as scratch:
        fit = partial(
            _fit_and_report,
            build_score_matrix(scores, labels, list(files)),
            list(files),
            report,
            scratch,
        )
        (aligned_df, mismatches), meta_model = run_concurrently(
            spark, [partial(_align_prediction_files, rows, files, scratch), fit]
        )
        predictions = checkpoint_to_parquet(
            aligned_df.select("line_no", "id", meta_model.score().alias("sentiment"))
        )
    for name, n_lines in mismatches.items():
        log.warning("%s departs from the first file on %d line(s)", name, n_lines)
    report.add_all("mismatched_lines", mismatches).save(
        spark, f"{artifacts}/reports/stack_files"
    )
    return JobResult(
        meta_model,
        report,
        None,
        predictions,
        write_predictions(predictions, output, single_file),
    )


def _table(
    spark: SparkSession, source: Source, columns: list[str], description: str
) -> DataFrame:
    df = (
        source
        if isinstance(source, DataFrame)
        else spark.read.parquet(require_existing_path(spark, source))
    )
    require_columns(df, columns, description)
    return df


def _load_meta_model(weights: DataFrame) -> Combiner:
    coefficients_df = weights.filter(col("block").isin(BIAS, BASE)).select(
        "model_name", "block", "term", "weight"
    )
    rows = sorted(
        zip(
            *collect_bounded(coefficients_df, 2 * MAX_BASES + 1, "the stack's outline")
            .to_pydict()
            .values()
        )
    )
    intercepts = {model: weight for model, block, _, weight in rows if block == BIAS}
    base_weights = {
        term: weight
        for model, block, term, weight in rows
        if (model, block) == (META, BASE)
    }
    if META not in intercepts or not base_weights:
        raise InputError("the stack lacks its meta-model")
    if missing := [name for name in base_weights if name not in intercepts]:
        raise InputError(f"the stack lacks its base model(s): {', '.join(missing)}")
    return Combiner(base_weights, intercepts[META], logistic=True)


def _fit_and_report(
    matrix: DataFrame, bases: list[str], report: Report, scratch: Scratch
) -> Combiner:
    complete_df = scratch.pin(matrix.dropna())
    meta_model = fit_meta_model(complete_df, bases)
    report_meta_model(meta_model, report)
    report.add(
        "meta_auc",
        overall_auc(complete_df.select("sentiment", meta_model.score().alias("p"))),
        COMBINED,
    )
    return meta_model


def _align_prediction_files(
    rows: DataFrame, files: Mapping[str, str], scratch: Scratch
) -> tuple[DataFrame, dict[str, int]]:
    """Return the first file's lines with a score column per base model, and mismatch counts for files that differ."""
    names = list(dict.fromkeys(files.values()))
    pivot_exprs = (
        F.max(when(col("file_name") == name, struct("id", "sentiment")))
        for name in names
    )
    by_line = rows.filter(col("file_name").isin(names)).groupBy("line_no")
    pivoted_df = scratch.pin(by_line.agg(array(*pivot_exprs).alias("rows")))
    entries = {name: col("rows")[index] for index, name in enumerate(names)}
    reference = entries[names[0]]

    def matches_reference(entry: Column) -> Column:
        return (entry.isNull() == reference.isNull()) & entry["id"].eqNullSafe(
            reference["id"]
        )

    counts = pivoted_df.agg(
        *(
            array(count(entry), count_if(~matches_reference(entry)))
            for entry in entries.values()
        )
    ).first()
    if missing_files := [
        name for name, (n_rows, _) in zip(names, counts) if not n_rows
    ]:
        raise InputError(f"{REJECTION_REASONS['missing_file']}: {missing_files[0]}")
    scores = (
        when(
            matches_reference(entries[name]), finite_or_null(entries[name]["sentiment"])
        ).alias(base)
        for base, name in files.items()
    )
    aligned_df = pivoted_df.filter(reference.isNotNull()).select(
        "line_no", reference["id"].alias("id"), *scores
    )
    return aligned_df, {
        name: n_mismatches
        for name, (_, n_mismatches) in zip(names, counts)
        if n_mismatches
    }
