"""Conversations as one row each: an id and its turns in order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def gather_turns(rows: DataFrame, id_column: str = "conv_id", turn: Column | None = None) -> DataFrame:
    """One row per conversation with ``turns``, an array of ``turn``, ``role`` and ``text``.

    Turns are in order of their number, null first, and of role and text where numbers
    are equal; repeated rows stay.  ``turn`` may be an array column in place of a
    struct, to give a row no turn or several; a conversation without any stays.
    """
    turn = F.array(F.struct("turn", "role", "text")) if turn is None else turn
    gathered = rows.select(id_column, turn.alias("turns")).groupBy(id_column).agg(F.flatten(F.collect_list("turns")).alias("turns"))
    return gathered.withColumn("turns", F.sort_array("turns"))
