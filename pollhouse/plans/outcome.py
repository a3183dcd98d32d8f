"""Job result type that supports reporting partial failures."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Outcome:
    """Result of a job: its ``report`` DataFrame, if one was produced, and an error message per failed step.

    ``warnings`` holds non-fatal problems.
    """

    job: str
    report: DataFrame | None = None
    failures: Mapping[str, str] = field(default_factory=dict)
    warnings: Mapping[str, str] = field(default_factory=dict)

    @property
    def succeeded(self) -> bool:
        """Whether the job completed without failures."""
        return not self.failures

    def logged(self) -> Self:
        """Log the outcome and return it."""
        logger.log(
            (
                logging.ERROR
                if self.failures
                else logging.WARNING if self.warnings else logging.INFO
            ),
            "%s",
            self,
        )
        return self

    def require_success(self) -> Self:
        """Return the outcome, or raise ``RuntimeError`` if any step failed."""
        if not self.succeeded:
            raise RuntimeError(str(self))
        return self

    def __str__(self) -> str:
        details = "; ".join(
            f"{step}: {message}"
            for step, message in [*self.failures.items(), *self.warnings.items()]
        )
        return f"{self.job} {'succeeded' if self.succeeded else 'failed'}" + (
            f": {details}" if details else ""
        )
