"""Deterministic choices that depend only on a row's own values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 53  # hashes are compared as whole numbers that a double holds exactly


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the checksum of a document's id, written as text, falls into
    ``fold`` of ``folds``; used to hold documents out of training."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def unit_hash(*columns: Column, seed: int = 0) -> Column:
    """A number in [0, 1) that is a hash of the columns' values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / F.lit(float(_RANGE))


def bounded_sample(rows: DataFrame, most: int, groups: Sequence[str], by: Sequence[str]) -> DataFrame:
    """About ``most`` rows of every group, chosen by a hash of the ``by``
    columns; smaller groups are kept whole.

    The groups are counted first and each row is then kept or left on its
    own, so no task gathers a group.  ``groups`` must take few values
    (labels, languages, kinds): one row per group is joined back.
    """
    share = rows.groupBy(*groups).agg((F.lit(float(most)) / F.count(F.lit(1))).alias("__share"))
    on = [F.col(f"__r.{g}").eqNullSafe(F.col(f"__s.{g}")) for g in groups]
    return (
        rows.alias("__r").join(share.alias("__s"), on)
        .where(unit_hash(*[F.col(f"__r.{c}") for c in by], seed=11) < F.col("__s.__share"))
        .select("__r.*")
    )
