"""Tests for saving and loading classifiers."""

import pyarrow as pa
import pytest

from tests.brute_force import sigmoid
from textvane.errors import InputError
from textvane.execution import create_small_df
from textvane.functions.ngrams import WORDS_1_2
from textvane.operators.classifier import Classifier, ModelInputs
from textvane.operators.ensembles import Combiner
from textvane.operators.vocabulary import CLASS_RATIO
from textvane.operators.weight_tables import from_weight_table
from textvane.sources.model_store import load_classifier, save_classifier


def one_term_classifier(weight):
    row = {
        "model_name": "only",
        "block": "word",
        "term": "good film",
        "factor": 0.5,
        "weight": weight,
    }
    feature_space, bases = from_weight_table(
        pa.Table.from_pylist([row]), {"only": CLASS_RATIO}, [WORDS_1_2]
    )
    return Classifier(ModelInputs(feature_space), bases, Combiner({"only": 1.0}))


def test_save_updates_current_version_and_keeps_previous_loadable(spark, tmp_path):
    reviews = create_small_df(spark, [("A <b>good</b> film!",)], "review string")
    first_version_path = save_classifier(spark, one_term_classifier(2.0), str(tmp_path))
    save_classifier(spark, one_term_classifier(-4.0), str(tmp_path))
    assert load_classifier(spark, str(tmp_path)).score(
        reviews
    ).first().p == pytest.approx(sigmoid(-2.0))
    assert load_classifier(spark, first_version_path).score(
        reviews
    ).first().p == pytest.approx(sigmoid(1.0))


def test_failed_save_raises_and_writes_no_model(spark, tmp_path):
    existing_file = tmp_path / "a_file"
    existing_file.write_text("not a folder")
    with pytest.raises(Exception, match="a_file"):
        save_classifier(spark, one_term_classifier(1.0), str(existing_file))
    assert existing_file.read_text() == "not a folder"
    with pytest.raises(InputError, match="no model has been saved"):
        load_classifier(spark, str(existing_file))
