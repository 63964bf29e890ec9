"""String rules for card ids, pack lists, display labels and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix of the mod's own packs and cards; display labels drop it.
MOD_PREFIX = "anniv5:"
# Picks in card rewards that are not cards: SKIP in any case, and this relic
# name in exact case.
SKIP_PICK = "SKIP"
NON_CARD_PICK = "Singing Bowl"

# One trailing "+<ASCII digits>" at the very end of the string (\z, not $,
# which in Java would also match before a final line break).
_UPGRADE_SUFFIX = r"\+[0-9]+\z"
_UPGRADE_DIGITS = r"\+([0-9]+)\z"
# Leading/trailing Unicode space separators (space, no-break space, ...);
# tabs and other control characters are kept.
_EDGE_ZS = r"^\p{Zs}+|\p{Zs}+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_card_id(card) -> Column:
    """Card id without one trailing upgrade suffix: ``a+1+2`` gives ``a+1``.
    Ids without a plus sign skip the regex."""
    c = _col(card)
    return F.when(c.contains("+"), F.regexp_replace(c, _UPGRADE_SUFFIX, "")).otherwise(c)


def upgrade_level(card) -> Column:
    """Digits of the trailing ``+N`` suffix as an int, else 0."""
    c = _col(card)
    digits = F.when(c.contains("+"), F.regexp_extract(c, _UPGRADE_DIGITS, 1))
    return F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(0))


def trim_spaces(text) -> Column:
    """Remove leading and trailing Unicode space separators (not tabs)."""
    return F.regexp_replace(_col(text), _EDGE_ZS, "")


def is_card_pick(picked) -> Column:
    """A reward pick that names a card: not NULL, not SKIP in any case and
    not exactly the non-card relic pick."""
    p = _col(picked)
    return p.isNotNull() & (F.upper(p) != F.lit(SKIP_PICK)) & (p != F.lit(NON_CARD_PICK))


def strip_mod_prefix(text, prefix: str = MOD_PREFIX) -> Column:
    """Remove every occurrence of the mod prefix."""
    return F.replace(_col(text), F.lit(prefix), F.lit(""))


def pack_label(pack, prefix: str = MOD_PREFIX) -> Column:
    """Display label of a pack id: cut at the last ``Pack`` (dropping it and
    everything after), then remove every mod prefix. NULL stays NULL."""
    cut = F.regexp_replace(_col(pack), r"(?s)^(.*)Pack.*\z", "$1")
    return strip_mod_prefix(cut, prefix)


def pct(rate) -> Column:
    """Rate in [0, 1] as a percentage string with exactly two decimals,
    rounded from the exact binary value of rate*100, without grouping."""
    return F.replace(F.format_number(_col(rate) * F.lit(100.0), 2), F.lit(","), F.lit(""))
