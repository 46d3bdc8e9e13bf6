"""Split a backlog into separately committed batches, so a failure loses only the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_BATCHES = 3


def split_id_ranges(
    backlog: DataFrame, id_col: str, num_batches: int
) -> list[tuple[int, int]]:
    """Split ids into up to ``num_batches`` ascending, inclusive ranges with similar row counts."""
    percentiles = [n / num_batches for n in range(1, num_batches + 1)]
    min_id, max_id, boundaries = backlog.agg(
        F.min(id_col), F.max(id_col), F.percentile_approx(id_col, percentiles, 100)
    ).first()
    if min_id is None:
        return []
    # percentile_approx uses doubles, so boundaries may fall slightly outside a 64-bit id range.
    end_ids = sorted(
        {bound for bound in boundaries[:-1] if min_id <= bound < max_id} | {max_id}
    )
    return list(zip([min_id, *(end_id + 1 for end_id in end_ids)], end_ids))
