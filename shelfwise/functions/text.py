"""Text normalisation expressions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw sales-channel spellings and the canonical channel each one means.
# Matching is case-sensitive; anything else passes through unchanged.
CHANNEL_SPELLINGS = {
    "Web": "Web",
    "web": "Web",
    "WEB": "Web",
    "Online-Web": "Web",
    "Mobile App": "Mobile App",
    "mobile_app": "Mobile App",
    "Mobile-App": "Mobile App",
    "APP": "Mobile App",
    "In-Store": "In-Store",
    "in_store": "In-Store",
    "INSTORE": "In-Store",
    "Physical Store": "In-Store",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def title_words(c) -> Column:
    """Upper-case the first letter of each space-separated word, lower-case the rest."""
    return F.initcap(F.lower(_col(c)))


def canonical_channel(c, mapping: dict[str, str] | None = None) -> Column:
    """Map channel spellings to canonical names through a literal map."""
    mapping = mapping or CHANNEL_SPELLINGS
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(lookup[_col(c)], _col(c))
