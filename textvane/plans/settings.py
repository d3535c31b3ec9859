"""Modes, base model presets and parameters for the classification jobs."""

from collections.abc import Mapping
from dataclasses import dataclass

from textvane.errors import SettingsError
from textvane.functions.ngrams import (
    CHARS_3_4,
    CHARS_3_5,
    CHARS_3_6,
    WORDS_1_2,
    WORDS_1_3,
    NgramRange,
)
from textvane.operators.linear import HINGE, Learner
from textvane.operators.splits import DEFAULT_SEED
from textvane.operators.subwords import MAX_LENGTH
from textvane.operators.supplied import EstimatorOrFactory, SuppliedLearner
from textvane.operators.table_solver import MAX_BROADCAST_WEIGHTS
from textvane.operators.term_features import MAX_SPACE_TERMS
from textvane.operators.vocabulary import CLASS_RATIO, MAX_TERMS, TFIDF, TermBlock
from textvane.operators.word_vectors import VectorSettings

WORD_VECTORS = "w2v"
SINGLE_MODES = (
    WORD_VECTORS,
    "tfidf_word",
    "tfidf_char",
    "tfidf_both",
    "nbsvm_word",
    "nbsvm_char",
    "nbsvm_both",
)
PAIR_MODES = {
    "ensemble": ("tfidf_both", WORD_VECTORS),
    "blend_tfidf_nbsvm": ("tfidf_both", "nbsvm_both"),
}
PAIR, STACK = "pair", "stack"
MODES = (*SINGLE_MODES, *PAIR_MODES, PAIR, STACK)
DEFAULT_STACK = (
    "tfidf_both_c2",
    "tfidf_both_c8",
    "tfidf_word13",
    "tfidf_char36",
    "nbsvm_both",
)

# Regularization strength for models that use early stopping.
WEAK_REGULARIZATION = 1e-5

# A base model's name becomes its score column, so it must not collide with these column and report score names.
_RESERVED_NAMES = "line_no id sentiment review clean features term_counts indices vals fold p model combined mean".split()


@dataclass(frozen=True)
class Preset:
    """A base model definition: a learner and its term blocks. Without blocks, it uses standardised mean word vectors.

    The learner can be a built-in linear learner, any ``pyspark.ml`` estimator, or a factory called once per fit.
    """

    learner: Learner | SuppliedLearner | EstimatorOrFactory
    blocks: tuple[TermBlock, ...] = ()

    def __post_init__(self) -> None:
        if not isinstance(self.learner, Learner | SuppliedLearner):
            object.__setattr__(self, "learner", SuppliedLearner(self.learner))


@dataclass(frozen=True)
class JobSettings:
    """Training and validation settings for the classification job.

    ``mode`` selects a single base model, a pair blended with ``alpha`` (the first model's weight), or a ``stack``
    of ``stack_models``. The ``pair`` mode blends any two ``pair_models``. ``cv_folds`` above 1 enables cross-validation
    for a single model, tunes a pair's weight on out-of-fold scores instead of the holdout set, and is required
    for a stack. Class-ratio models stop after ``nb_max_iter`` iterations unless ``nb_converge`` is set, which trains
    them to convergence with ``nb_c``. Hinge-loss models stop after ``svm_max_iter`` iterations.

    ``own_presets`` adds custom base models or overrides built-in ones. An estimator not wrapped in a ``Preset`` is
    trained on word vectors, which are loaded from ``saved_vectors`` if set and otherwise learned from all text.

    A feature cap of 0 or None keeps every eligible term. Vocabularies larger than ``max_shared_terms`` stay in
    distributed tables, as do their weights during training if a model has more than ``max_shared_weights``.
    """

    mode: str = WORD_VECTORS
    cv_folds: int = 0
    holdout_ratio: float = 0.2
    seed: int = DEFAULT_SEED
    alpha: float = 0.5
    search_alpha: bool = False
    stack_models: tuple[str, ...] = DEFAULT_STACK
    pair_models: tuple[str, ...] = ()
    own_presets: Mapping[str, Preset | EstimatorOrFactory] | None = None
    tfidf_max_terms: int | None = MAX_TERMS
    nb_max_terms: int | None = MAX_TERMS
    max_shared_terms: int = MAX_SPACE_TERMS
    max_shared_weights: int = MAX_BROADCAST_WEIGHTS
    nb_words: NgramRange = WORDS_1_2
    nb_characters: NgramRange = CHARS_3_4
    nb_max_iter: int = 20
    nb_converge: bool = False
    nb_c: float = 4.0
    svm_max_iter: int = 30
    vectors: VectorSettings = VectorSettings()
    saved_vectors: str = ""
    use_unlabeled: bool = True
    max_train_rows: int = 0
    max_test_rows: int = 0
    max_unlabeled_rows: int = 0
    single_file: bool = True

    def __post_init__(self) -> None:
        custom_names = list(self.own_presets or {})
        for name in custom_names:
            if (
                not name.isidentifier()
                or name.lower() in (*_RESERVED_NAMES, *PAIR_MODES, PAIR, STACK)
                or name[0] == "_"
            ):
                raise SettingsError(f"a base model cannot be called {name!r}")
        if self.mode not in (*MODES, *self.all_presets(), *custom_names):
            raise SettingsError(
                f"unknown mode {self.mode!r}; choose a base model or one of {', '.join(MODES)}"
            )
        if self.mode == STACK and self.cv_folds < 2:
            raise SettingsError("a stack needs at least two folds")
        if self.is_pair and len(self.bases()) != 2:
            raise SettingsError("a pair needs two different base models")
        if not self.bases():
            raise SettingsError("a stack needs at least one base model")

    @property
    def is_pair(self) -> bool:
        """Whether the mode blends two base models."""
        return self.mode in (*PAIR_MODES, PAIR)

    def bases(self) -> dict[str, Preset]:
        """Return the mode's base models. The three plain TF-IDF models use C=1 standalone and C=4 in an ensemble."""
        if self.mode in SINGLE_MODES:
            return self.presets(self.mode, tfidf_c=1.0)
        ensembles = PAIR_MODES | {PAIR: self.pair_models, STACK: self.stack_models}
        return self.presets(*ensembles.get(self.mode, [self.mode]))

    def presets(self, *names: str, tfidf_c: float = 4.0) -> dict[str, Preset]:
        """Look up built-in or custom presets by name."""
        available = self.all_presets(tfidf_c)
        for name, custom in (self.own_presets or {}).items():
            available[name] = custom if isinstance(custom, Preset) else Preset(custom)
        for name in names:
            if name not in available:
                raise SettingsError(
                    f"unknown base model {name!r}; choose among {', '.join(available)}"
                )
        return {name: available[name] for name in names}

    def all_presets(self, tfidf_c: float = 4.0) -> dict[str, Preset]:
        """Return all built-in presets, keyed by name."""
        logistic = Learner(c=tfidf_c)
        hinge = Learner(
            HINGE,
            penalty=WEAK_REGULARIZATION,
            max_iter=self.svm_max_iter,
            stop_early=True,
        )
        nb_learner = Learner(
            penalty=WEAK_REGULARIZATION, max_iter=self.nb_max_iter, stop_early=True
        )
        if self.nb_converge:
            # These features are not normalized to unit length, so scores are more sensitive to errors in the weights.
            nb_learner = Learner(c=self.nb_c, tolerance=1e-6)

        def build_tfidf_preset(learner: Learner, *ngram_ranges: NgramRange) -> Preset:
            return Preset(
                learner,
                tuple(
                    TermBlock(ngrams, TFIDF, self.tfidf_max_terms or None)
                    for ngrams in ngram_ranges
                ),
            )

        def build_nbsvm_preset(*ngram_ranges: NgramRange) -> Preset:
            return Preset(
                nb_learner,
                tuple(
                    TermBlock(ngrams, CLASS_RATIO, self.nb_max_terms or None)
                    for ngrams in ngram_ranges
                ),
            )

        return {
            "tfidf_word": build_tfidf_preset(logistic, WORDS_1_2),
            "tfidf_char": build_tfidf_preset(logistic, CHARS_3_5),
            "tfidf_both": build_tfidf_preset(logistic, WORDS_1_2, CHARS_3_5),
            "tfidf_word13": build_tfidf_preset(logistic, WORDS_1_3),
            "tfidf_char36": build_tfidf_preset(logistic, CHARS_3_6),
            "tfidf_both_c2": build_tfidf_preset(Learner(c=2.0), WORDS_1_2, CHARS_3_5),
            "tfidf_both_c8": build_tfidf_preset(Learner(c=8.0), WORDS_1_2, CHARS_3_5),
            "svm_word": build_tfidf_preset(hinge, WORDS_1_2),
            "svm_char": build_tfidf_preset(hinge, CHARS_3_6),
            "svm_both": build_tfidf_preset(hinge, WORDS_1_2, CHARS_3_6),
            "nbsvm_word": build_nbsvm_preset(self.nb_words),
            "nbsvm_char": build_nbsvm_preset(self.nb_characters),
            "nbsvm_both": build_nbsvm_preset(self.nb_words, self.nb_characters),
            WORD_VECTORS: Preset(Learner(c=1.0, max_iter=2000)),
        }


@dataclass(frozen=True)
class NeuralSettings:
    """Encoding, validation and scoring settings for the neural job."""

    max_length: int = MAX_LENGTH
    batch_size: int = 32
    valid_ratio: float = 0.1
    validate: bool = True
    seed: int = DEFAULT_SEED
    max_train_rows: int = 0
    max_test_rows: int = 0
    single_file: bool = True
