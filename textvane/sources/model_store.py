"""Model persistence. Saves are atomic: a failed save raises and leaves the previous version unchanged."""

import json
import os
from dataclasses import asdict, astuple
from functools import partial, reduce
from pathlib import Path

from pyspark.ml import PipelineModel
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from textvane.errors import InputError, SettingsError
from textvane.execution import collect_bounded, run_concurrently, create_small_df
from textvane.functions.ngrams import NgramRange
from textvane.operators.classifier import BaseModel, Classifier, ModelInputs
from textvane.operators.ensembles import Combiner
from textvane.operators.foreign import ExternalModel
from textvane.operators.linear import LinearModel
from textvane.operators.pooling import WordVectors
from textvane.operators.sequence_models import AttentionModel, OnnxModel, SequenceModel
from textvane.operators.subwords import MAX_LENGTH, SubwordEncoder
from textvane.operators.supplied import SuppliedModel
from textvane.operators.term_features import MAX_SPACE_TERMS
from textvane.operators.term_tables import TableModel
from textvane.operators.weight_tables import (
    BIAS,
    WEIGHT_SCHEMA,
    from_weight_table,
    to_weight_table,
)
from textvane.sources.feature_store import load_features, save_features
from textvane.sources.filesystem import Location
from textvane.sources.versions import VersionedOutput, resolve_current_path

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "word_bpe_49k.json"
MAX_MODEL_FILE_BYTES = 1_500_000_000

# The (start, end, padding) tokens of common tokenizer families.
SPECIAL_TOKENS = (
    ("<|startoftext|>", "<|endoftext|>", None),
    ("[CLS]", "[SEP]", "[PAD]"),
    ("<s>", "</s>", "<pad>"),
)


def save_classifier(spark: SparkSession, classifier: Classifier, path: str) -> str:
    """Atomically save the features, weights, word vectors and combiner, and return the output folder.

    Linear base models that fit in a single task share one weight table. Every other base model gets its own folder
    under ``bases``, with user-supplied models stored in MLlib format.
    """
    space = classifier.inputs.space
    vectors = classifier.inputs.vectors
    linear = {
        name: model
        for name, model in classifier.bases.items()
        if isinstance(model, LinearModel)
    }
    other_models = {
        name: model for name, model in classifier.bases.items() if name not in linear
    }
    with VersionedOutput(spark, path).publish() as folder:
        weights = (
            spark.createDataFrame(to_weight_table(linear))
            if linear
            else create_small_df(spark, [], WEIGHT_SCHEMA)
        )
        writes = [
            partial(_save_base, spark, model, f"{folder}/bases/{name}")
            for name, model in other_models.items()
        ]
        writes.append(partial(weights.write.parquet, f"{folder}/weights"))
        if vectors:
            writes.append(
                partial(vectors.table.write.parquet, f"{folder}/word_vectors")
            )
        manifest = {
            "rules": [astuple(rule) for rule in space.rules] if space else [],
            "weightings": {
                name: model.features.weighting for name, model in linear.items()
            },
            "bases": dict(
                zip(other_models, run_concurrently(spark, writes), strict=False)
            ),
            "combiner": asdict(classifier.combiner),
        }
        (Location(spark, folder) / "classifier.json").write_text(
            json.dumps(manifest, indent=2)
        )
    return folder


def load_classifier(spark: SparkSession, path: str) -> Classifier:
    """Load the latest classifier saved at ``path``."""
    folder = _resolve_model_folder(spark, path)
    manifest = json.loads((folder / "classifier.json").read_bytes())
    rules = [NgramRange(*rule) for rule in manifest["rules"]]
    combiner = Combiner(**manifest["combiner"])
    # Training caps the shared vocabulary, and each base model has at most one weight per term plus an intercept.
    max_rows = len(manifest["weightings"]) * (MAX_SPACE_TERMS + 1)
    weights = collect_bounded(
        spark.read.parquet((folder / "weights").path), max_rows, f"the model at {path}"
    )
    space, bases = from_weight_table(weights, manifest["weightings"], rules)
    bases |= {
        name: _load_base(folder / "bases" / name, params)
        for name, params in manifest.get("bases", {}).items()
    }
    vectors_folder = folder / "word_vectors"
    vectors = (
        WordVectors(spark.read.parquet(vectors_folder.path))
        if vectors_folder.exists()
        else None
    )
    inputs = ModelInputs(space if rules else None, vectors)
    return Classifier(
        inputs, {name: bases[name] for name in combiner.weights}, combiner
    )


def load_scorer(
    spark: SparkSession, path: str, text_column: str | None = None
) -> Classifier | ExternalModel:
    """Load the latest model saved at ``path``, either a textvane classifier or any model in MLlib format.

    MLlib imports the classes referenced by a saved model, so only load models you trust.
    """
    folder = Location(spark, resolve_current_path(spark, path))
    if folder.is_folder() and (folder / "metadata").exists():
        return ExternalModel(
            DefaultParamsReader.loadParamsInstance(folder.path, spark), text_column
        )
    return load_classifier(spark, path)


def load_saved_weights(spark: SparkSession, path: str) -> DataFrame:
    """Load the weight table of the latest model saved at ``path``, including table-backed linear base models."""
    folder = _resolve_model_folder(spark, path)
    tables = [spark.read.parquet((folder / "weights").path)]
    manifest = folder / "classifier.json"
    for name, params in (
        json.loads(manifest.read_bytes()).get("bases", {}) if manifest.exists() else {}
    ).items():
        if "intercept" in params:
            terms = load_features(spark, (folder / "bases" / name).path).table()
            tables.append(terms.select(lit(name), "block", "term", "factor", "weight"))
            tables.append(
                create_small_df(
                    spark, [(name, BIAS, "", 1.0, params["intercept"])], WEIGHT_SCHEMA
                )
            )
    return reduce(DataFrame.union, tables)


def save_sequence_model(
    spark: SparkSession, model: AttentionModel, encoder: SubwordEncoder, path: str
) -> str:
    """Save an attention model with its tokenizer and return the output folder."""
    with VersionedOutput(spark, path).publish() as folder:
        model.to_table(spark).write.parquet(f"{folder}/weights")
        (Location(spark, folder) / "tokenizer.json").write_text(
            encoder.definition.decode()
        )
    return folder


def load_sequence_model(
    spark: SparkSession, source: SequenceModel | DataFrame | str
) -> SequenceModel:
    """Load a sequence model from an ``.onnx`` file, a table of attention weights, or a saved model."""
    if hasattr(type(source), "starter"):
        return source
    if isinstance(source, DataFrame):
        return AttentionModel.from_table(source)
    path = str(source)
    if path.endswith(".onnx"):
        return OnnxModel(_read_model_file(spark, path))
    is_saved = _is_saved_model(Location(spark, resolve_current_path(spark, path)))
    return AttentionModel.from_table(
        load_saved_weights(spark, path) if is_saved else spark.read.parquet(path)
    )


def load_encoder(
    spark: SparkSession, path: str | None = None, max_length: int = MAX_LENGTH
) -> SubwordEncoder:
    """Load a tokenizer from a JSON file or a saved model, defaulting to the one in ``$TOKENIZER_DIR``."""
    if path is None:
        if TOKENIZER_FOLDER_VARIABLE not in os.environ:
            raise SettingsError(
                f"name a tokenizer file, or set {TOKENIZER_FOLDER_VARIABLE}"
            )
        path = f"{os.environ[TOKENIZER_FOLDER_VARIABLE]}/{DEFAULT_TOKENIZER}"
    elif not str(path).endswith(".json"):
        path = (_resolve_model_folder(spark, path) / "tokenizer.json").path
    definition = _read_model_file(spark, str(path))
    token_ids = {
        token["content"]: token["id"]
        for token in json.loads(definition)["added_tokens"]
    }
    for start, end, padding in SPECIAL_TOKENS:
        if start in token_ids and end in token_ids:
            return SubwordEncoder(
                definition,
                token_ids[start],
                token_ids[end],
                token_ids.get(padding, 0),
                max_length,
            )
    raise InputError(f"{path} defines no known start and end tokens")


def _save_base(
    spark: SparkSession, base: TableModel | SuppliedModel, folder: str
) -> dict:
    """Save a base model to its own folder and return its manifest entry."""
    save_features(spark, base.features, folder)
    if isinstance(base, TableModel):
        return {"intercept": base.intercept}
    # Wrap the model in a single-stage pipeline so it can be loaded without knowing its class.
    PipelineModel([base.model]).write().session(spark).save(f"{folder}/model")
    return {"features_column": base.features_column}


def _load_base(folder: Location, params: dict) -> BaseModel:
    features = load_features(folder.spark, folder.path)
    if "intercept" in params:
        return TableModel(features, **params)
    (model,) = PipelineModel.load((folder / "model").path).stages
    return SuppliedModel(features, model, **params)


def _resolve_model_folder(spark: SparkSession, path: str) -> Location:
    """Resolve ``path`` to the latest model version. To select an earlier version, pass that version's folder."""
    folder = Location(spark, resolve_current_path(spark, path))
    if not _is_saved_model(folder):
        raise InputError(f"no model has been saved at {path}")
    return folder


def _is_saved_model(folder: Location) -> bool:
    return not folder.is_file() and (folder / "weights").exists()


def _read_model_file(spark: SparkSession, path: str) -> bytes:
    """Read a model file from local disk if it exists there, otherwise from a shared file system."""
    is_local = Path(path).is_file()
    location = Location(spark, f"file:{Path(path).resolve()}" if is_local else path)
    if not location.is_file():
        raise InputError(f"{path} does not exist")
    if location.size() > MAX_MODEL_FILE_BYTES:
        raise InputError(f"{path} is larger than {MAX_MODEL_FILE_BYTES:,} bytes")
    return Path(path).read_bytes() if is_local else location.read_bytes()
