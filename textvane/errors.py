"""Exception types raised by the library."""


class SettingsError(ValueError):
    """Raised when a parameter or session setting is invalid."""


class InputError(ValueError):
    """Raised when an input is missing or malformed."""


class MissingColumnsError(InputError):
    """Raised when an input is missing the required ``columns``."""

    def __init__(self, input_name: str, columns: list[str]) -> None:
        super().__init__(
            f"{input_name} lacks the required column(s): {', '.join(columns)}"
        )
        self.columns = columns


class TrainingError(ValueError):
    """Raised when a model cannot be trained: the examples contain only one class, or no terms remain after pruning."""
