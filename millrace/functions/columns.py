"""Helpers for expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(*exprs: Column) -> list[Column]:
    """``exprs`` as columns computed once per row.

    The optimizer inlines a projected expression into every filter and
    projection that uses it, so an expensive parse referenced by many checks
    would run once per reference. Produced by a one-row generator instead,
    the values are plain attributes downstream.
    """
    return [F.inline(F.array(F.struct(*exprs)))]
