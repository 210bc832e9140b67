"""Column contracts checked on the driver before and after each stage."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame


class ContractError(ValueError):
    """A stage received or produced a table without a required column."""


def require_columns(df: DataFrame, names: Iterable[str], stage: str, side: str) -> DataFrame:
    """Fail on the first required column missing from ``df``; extra columns pass."""
    present = set(df.columns)
    for name in names:
        if name not in present:
            raise ContractError(f"stage {stage}: column {name} not found in {side}")
    return df


def contract_rows(df: DataFrame, names: Sequence[str], stage: str, side: str) -> list[tuple]:
    """``(stage, side, column, present)`` for each required column (schema only)."""
    present = set(df.columns)
    return [(stage, side, name, name in present) for name in names]
