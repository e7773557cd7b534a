"""Column expressions for product category tags.

Raw product metadata carries ``categories`` as a list of category paths such
as ``[["Books", "Fiction"], ["Movies & TV"]]``. Only the head of each path
(the *root label*) matters. A root label is normalized into a *tag*
(``"Movies & TV"`` -> ``"movies__tv"``), and tags still holding non-ASCII
characters are dropped. All of it is built from Spark's own higher-order
functions so that it runs inside the JVM without Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points with the Unicode White_Space property, as a regex class body
# valid for both Java regex and RE2.
UNICODE_WHITE_SPACE = (
    r"\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
_EDGE_WHITE_SPACE = rf"^[{UNICODE_WHITE_SPACE}]+|[{UNICODE_WHITE_SPACE}]+$"
_NON_ASCII = r"[^\x{0000}-\x{007F}]"


def empty_tags() -> Column:
    """An empty ``array<string>`` literal."""
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white_space(label: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs and newlines included)."""
    return F.regexp_replace(_col(label), _EDGE_WHITE_SPACE, "")


def normalize_label(label: Column | str) -> Column:
    """Root label -> tag: strip white space, delete ',' and '&', spaces to '_', lower-case."""
    return F.lower(F.translate(strip_white_space(label), " ,&", "_"))


def is_ascii(value: Column | str) -> Column:
    return ~_col(value).rlike(_NON_ASCII)


def root_labels(paths: Column | str) -> Column:
    """First element of each path, skipping null paths, empty paths and null heads."""
    heads = F.transform(_col(paths), lambda path: F.get(path, 0))
    return F.coalesce(F.filter(heads, lambda head: head.isNotNull()), empty_tags())


def catalog_tags(paths: Column | str) -> Column:
    """Normalized ASCII tags of a raw ``categories`` value, in order, repeats kept.

    Null or empty input gives ``[]``. A tag that still holds a non-ASCII
    character after normalization is dropped whole.
    """
    tags = F.transform(root_labels(paths), normalize_label)
    return F.filter(tags, is_ascii)


def flatten_tag_lists(lists: Column | str) -> Column:
    """Concatenate a list of tag lists, skipping null lists; null input gives ``[]``."""
    return F.coalesce(F.flatten(F.filter(_col(lists), lambda x: x.isNotNull())), empty_tags())


def canonical_key(tag: Column | str) -> Column:
    """A tag with every underscore removed, comparable to a category key."""
    return F.translate(_col(tag), "_", "")


def is_member(tags: Column | str, category: Column | str, match: str = "canonical") -> Column:
    """Whether a product with ``tags`` belongs to ``category``.

    ``exact``: some tag equals the key. ``canonical``: some tag equals the key
    once underscores are removed (``movies__tv`` belongs to ``moviestv``).
    """
    tags, category = _col(tags), _col(category)
    if match == "exact":
        return F.coalesce(F.array_contains(tags, category), F.lit(False))
    if match == "canonical":
        return F.coalesce(F.exists(tags, lambda t: canonical_key(t) == category), F.lit(False))
    raise ValueError(f"unknown match mode {match!r}; use 'canonical' or 'exact'")


def rank_key(tags: Column | str) -> Column:
    """Sort priority of a product's tags: reversed, repeats removed keeping the first."""
    return F.array_distinct(F.reverse(_col(tags)))
