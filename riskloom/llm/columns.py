"""Keeps a document's other columns out of the way of an operator's own."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_WORKED_ON = ("doc_id", "text")


def beside(docs: DataFrame, work: Callable[[DataFrame], DataFrame], added: Sequence[str] = ()) -> DataFrame:
    """``work`` on ``docs`` with all columns but ``doc_id`` and ``text`` packed into ``rest``.

    Returns the columns of ``docs`` as ``work`` leaves them, then those ``added`` by it, which
    replace columns with their names. Whatever else ``work`` adds is dropped.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c not in _WORKED_ON]
    done = work(docs.select(*_WORKED_ON, (F.struct(*others) if others else F.lit(None)).alias("rest")))
    kept = [F.col(c) if c in _WORKED_ON else F.col(f"rest.`{c}`").alias(c) for c in docs.columns if c not in added]
    return done.select(*kept, *added)
