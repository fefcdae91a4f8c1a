"""Column-name helper shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame


def fresh_name(base: str, *frames: DataFrame) -> str:
    """``base``, with underscores added until no frame has a column of that name."""
    taken = {c.lower() for frame in frames for c in frame.columns}
    while base.lower() in taken:
        base += "_"
    return base
