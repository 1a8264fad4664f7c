"""The error raised when an iterative model reaches its iteration limit."""


class NotConvergedError(RuntimeError):
    """Raised when a model has not converged within ``max_iterations`` and should not be published."""

    def __init__(self, model_name: str, max_iterations: int):
        super().__init__(
            f"The {model_name} did not converge in {max_iterations} iterations; allow more or ask for less"
        )
