"""Exceptions raised when a load is rejected. In each case the target table is left unchanged."""


class LoadAborted(Exception):
    """Raised when incoming rows violate a constraint of the target table."""

    def __init__(self, table: str, rule: str, n_violations: int, sample_violation: str):
        super().__init__(
            f"{table}: {n_violations} offending row(s); {sample_violation} breaks the rule {rule}"
        )
        self.table = table
        self.rule = rule
        self.n_offenders = n_violations
        self.offender = sample_violation


class ConcurrentWrite(Exception):
    """Raised when another writer has committed to the table since this writer read it."""
