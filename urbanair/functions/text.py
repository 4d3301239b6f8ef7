"""Text clean-up expressions and the ASCII folding used by the word counts."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def clean_id(c: Column) -> Column:
    """Drop every double quote, then the outer spaces: ``" 07001"`` -> ``07001``."""
    return F.trim(F.replace(c, F.lit('"'), F.lit("")))


def strip_message_end(c: Column) -> Column:
    """Remove one trailing newline and a carriage return just before it."""
    n = F.length(c)
    return (F.when(c.endswith("\r\n"), F.substring(c, F.lit(1), n - 2))
            .when(c.endswith("\n"), F.substring(c, F.lit(1), n - 1))
            .otherwise(c))


def strip_line_tail(c: Column) -> Column:
    """Remove trailing carriage returns and spaces of a fixed-width line."""
    return F.regexp_replace(c, r"[\r ]+\z", "")


def is_blank(c: Column) -> Column:
    """True for null, empty or space-only text."""
    return c.isNull() | (F.trim(c) == "")


@F.arrow_udf(StringType())
def ascii_fold(s: pa.Array) -> pa.Array:
    """Unicode NFKD decomposition, then every non-ASCII character removed.

    ``López`` -> ``Lopez``, ``ﬁn`` -> ``fin``, ``Straße`` -> ``Strae``, CJK -> ``''``.
    Runs vectorised in Arrow on whole batches; Spark has no normalisation function.
    """
    return pc.replace_substring_regex(pc.utf8_normalize(s, "NFKD"), r"[^\x00-\x7f]", "")


def to_type(c, data_type: str) -> Column:
    """``c`` cast to ``data_type``, null where the value does not convert."""
    return (F.col(c) if isinstance(c, str) else c).try_cast(data_type)


def let(value: Column, body) -> Column:
    """``body(v)`` where ``v`` is ``value`` computed once per row.

    Catalyst copies an aliased expression into every filter that refers to it,
    so a costly value (a split line) used by many fields would be recomputed
    for each; binding it as a lambda argument evaluates it exactly once.
    """
    return F.get(F.transform(F.array(value), body), 0)
