"""Large word vector fits share data passes without copying rows. The size threshold is lowered to test this path."""

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.comparing import collect_column
from textvane.operators import joint_fits
from textvane.operators.linear import Learner
from textvane.operators.pooling import WordVectors
from textvane.plans.settings import WORD_VECTORS, JobSettings
from textvane.plans.training import train_bases
from textvane.queries.inputs import load_clean_examples
from textvane.sources.tables import read_table


def load_truncated_vectors(spark, data_dir):
    return WordVectors(
        read_table(spark, data_dir, "word_vectors").withColumn(
            "embedding", F.slice("embedding", 1, 6)
        )
    )


def test_joint_dense_fits_match_separate_fits(spark, tiny_dir, monkeypatch):
    presets = JobSettings().presets(WORD_VECTORS)
    folds = {1: col("line_no") % 3 == 0}
    train_args = (
        load_clean_examples(spark, tiny_dir),
        presets,
        folds,
        load_truncated_vectors(spark, tiny_dir),
    )
    separate = train_bases(*train_args)
    monkeypatch.setattr(joint_fits, "MAX_VECTOR_ENTRIES", 0)
    monkeypatch.delattr(Learner, "solve")
    joint = train_bases(*train_args)
    np.testing.assert_allclose(
        *(
            collect_column(fit.scores, "line_no", WORD_VECTORS)
            for fit in (joint, separate)
        ),
        atol=1e-4
    )
    np.testing.assert_allclose(
        *(fit.models[WORD_VECTORS].weights for fit in (joint, separate)), atol=1e-3
    )
