"""Fixed categorical encodings as literal-map lookups.

Each encoder is a ``Column`` builder that looks the value up in a literal
map; values not in the map (other case, surrounding spaces, NULL) give NULL.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurekit.functions.columns import MONTH_ABBREVIATIONS, ColumnLike, _col

# yes/no flags.
YES_NO = {"yes": 1, "no": 0}

# Education levels in ascending order.
EDUCATION_LEVELS = ["unknown", "primary", "secondary", "tertiary"]


def map_lookup(c: ColumnLike, mapping: Mapping[str, int]) -> Column:
    """The mapped integer for an exactly matching value, else NULL."""
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(lookup, _col(c)).cast("int")


def encode_binary(c: ColumnLike) -> Column:
    """``yes`` is 1, ``no`` is 0, anything else NULL (case-sensitive)."""
    return map_lookup(c, YES_NO)


def encode_ordinal(c: ColumnLike, order: Sequence[str] = tuple(EDUCATION_LEVELS)) -> Column:
    """0-based position of the value in ``order``; unlisted or NULL gives NULL."""
    return map_lookup(c, {v: i for i, v in enumerate(order)})


def encode_month(c: ColumnLike) -> Column:
    """Lower-case ``jan``..``dec`` to 1..12; anything else NULL."""
    return map_lookup(c, {m: i + 1 for i, m in enumerate(MONTH_ABBREVIATIONS)})


def cross_features(cols: Sequence[ColumnLike], sep: str = "_", missing: str = "nan") -> Column:
    """Join several columns as text, a NULL part written as ``missing``."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit(missing)) for c in cols])
