"""Parsing adjacency lines: head node and neighbour list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of white space separate the tokens of an adjacency line.
_WS = r"\s+"


def adjacency_tokens(line: Column) -> Column:
    """Tokens of a line split on runs of white space, after trimming white space at both ends."""
    trimmed = F.regexp_replace(line, r"^\s+|\s+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _WS))


def all_integer_tokens(tokens: Column) -> Column:
    """True when the token array is non-empty and every token is a decimal integer that fits 64 bits."""
    return (F.size(tokens) > 0) & F.forall(
        tokens, lambda t: t.rlike(r"^[0-9]+$") & t.try_cast("bigint").isNotNull()
    )


def literal_split_degree(line: Column) -> tuple[Column, Column]:
    """Head token and connection count by the single-space rule: every space starts a new token."""
    parts = F.split(line, " ", -1)
    return parts[0], (F.size(parts) - 1).cast("bigint")
