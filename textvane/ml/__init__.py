"""``pyspark.ml`` stages for the library's text cleaning, features, learner, metric and end-to-end classifiers.

They can be combined with MLlib stages in a ``Pipeline`` and tuned with ``CrossValidator`` or ``TrainValidationSplit``.
``PipelineModel.load`` can load them in any session that can import this package.
"""

from textvane.ml.classifier import ReviewClassifier, ReviewClassifierModel
from textvane.ml.vectors import MeanWordVectors, MeanWordVectorsModel

__all__ = [
    "MeanWordVectors",
    "MeanWordVectorsModel",
    "ReviewClassifier",
    "ReviewClassifierModel",
]
