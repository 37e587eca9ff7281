"""Phone number expressions.

Three different rules exist on purpose, because each stage of the pipeline
needs a different notion of "phone":

* ``normalize_phone`` turns stored text into E.164 using a numbering plan
  (rows of ``region, country_code, trunk_prefix, national_pattern``).  This is
  a rule-based approximation of a full phone library: a number is valid when
  its national part fully matches one of the plan's patterns.
* ``find_phones`` finds Indian mobile numbers inside free text, as a scraper
  would, with separators removed.
* ``dial_key`` derives the digits used in a chat deep link.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.functions.text import WHITE_SPACE_CHARS, WS, col_of


@dataclass(frozen=True)
class DialRule:
    region: str
    country_code: str
    trunk_prefix: str
    national_pattern: str


def dial_rules(plan: DataFrame) -> list[DialRule]:
    """Read a numbering-plan table into rules, keeping the table's row order."""
    rows = plan.select("region", "country_code", "trunk_prefix", "national_pattern").collect()
    return [DialRule(r[0] or "", r[1] or "", r[2] or "", r[3] or "") for r in rows]


# Separators removed before a stored phone is interpreted (deleted with
# ``translate``, which is far cheaper than a regular expression).
PHONE_SEPARATORS = WHITE_SPACE_CHARS + "-()."


def _intl_pattern(rules: list[DialRule]) -> tuple[str, str] | None:
    """One anchored regex trying every rule in plan order, and its replacement.

    Alternative ``i`` is ``country_code``, then one optional trunk prefix
    (possessive: when present it is always removed), then the national
    pattern.  The replacement rebuilds ``code + national`` from named groups;
    groups of the alternatives that did not match add nothing.
    """
    alts, repl = [], []
    for i, r in enumerate(rules):
        if not r.country_code:
            continue
        trunk = f"(?:{re_escape(r.trunk_prefix)})?+" if r.trunk_prefix else ""
        alts.append(f"(?<c{i}>{re_escape(r.country_code)}){trunk}(?<n{i}>(?:{r.national_pattern}))")
        repl.append(f"${{c{i}}}${{n{i}}}")
    if not alts:
        return None
    return "^(?=[0-9]+$)(?:" + "|".join(alts) + ")$", "".join(repl)


def _national_pattern(rules: list[DialRule], region: str) -> tuple[str, str] | None:
    """Anchored regex for a number without ``+``: the digits as they are, then
    without the trunk prefix, then without the country code, each against all
    of the region's patterns, in that order."""
    home = [r for r in rules if r.region == region]
    if not home:
        return None
    body = "(?:" + "|".join(f"(?:{r.national_pattern})" for r in home) + ")"
    alts = [f"(?<a>{body})"]
    names = ["a"]
    if home[0].trunk_prefix:
        alts.append(f"{re_escape(home[0].trunk_prefix)}(?<b>{body})")
        names.append("b")
    alts.append(f"{re_escape(home[0].country_code)}(?<c>{body})")
    names.append("c")
    return "^(?=[0-9]+$)(?:" + "|".join(alts) + ")$", "".join(f"${{{n}}}" for n in names)


def re_escape(s: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in s)


def normalize_phone(c: Column | str, rules: list[DialRule], default_region: str = "IN") -> Column:
    """E.164 text for a stored phone, or NULL when no plan rule accepts it.

    After removing whitespace, ``-``, ``(``, ``)`` and ``.``:

    * a leading ``+`` or ``00`` marks an international number: the rest must be
      digits, start with a plan country code, and the remainder (without one
      leading trunk prefix) must fully match that rule's national pattern;
    * otherwise the digits are tried as they are, without the default region's
      trunk prefix, then without its country code, against that region's
      patterns.

    All rules are folded into two anchored regular expressions, so each row
    costs a handful of regex evaluations whatever the size of the plan.  Each
    expression is evaluated once: a match is rewritten to ``#`` plus the
    number, and since an accepted input is all digits, the result differs
    from the input exactly when the pattern matched.
    """
    s = F.translate(col_of(c), PHONE_SEPARATORS, "")
    intl = s.rlike(r"^(?:\+|00)")
    none = F.lit(None).cast("string")

    ip = _intl_pattern(rules)
    if ip is None:
        intl_value = none
    else:
        rest = F.regexp_replace(s, r"^(?:\+|00)", "")
        rewritten = F.regexp_replace(rest, ip[0], "#" + ip[1])
        intl_value = F.when(rewritten != rest, F.concat(F.lit("+"), F.substring(rewritten, 2, 1 << 30)))

    home = [r for r in rules if r.region == default_region]
    np_ = _national_pattern(rules, default_region)
    if np_ is None:
        national_value = none
    else:
        rewritten = F.regexp_replace(s, np_[0], "#" + np_[1])
        national_value = F.when(rewritten != s,
                                F.concat(F.lit("+" + home[0].country_code), F.substring(rewritten, 2, 1 << 30)))
    return F.when(intl, intl_value).otherwise(national_value)


# Indian mobile number as written in free text: optional +91 and separator,
# optional leading 0, then ten digits starting 6-9 with an optional separator
# after the fifth.  There are no word boundaries.
MOBILE_PATTERN = rf"(?:\+91[\-{WS}]?)?(?:0)?[6-9][0-9]{{4}}[\-{WS}]?[0-9]{{5}}"
MOBILE_PATTERN_BOUNDED = rf"(?<![0-9])(?:\+91[\-{WS}]?)?(?:0)?[6-9][0-9]{{4}}[\-{WS}]?[0-9]{{5}}(?![0-9])"
FOUND_PHONE_SEPARATORS = WHITE_SPACE_CHARS + "-()"


def find_phones(text: Column | str, bounded: bool = False) -> Column:
    """Distinct phone numbers found in ``text``, in order of first occurrence.

    Matches are taken left to right without overlap, separators are removed,
    and results shorter than 10 characters are dropped.  ``bounded=True``
    refuses matches inside longer digit runs.
    """
    pattern = MOBILE_PATTERN_BOUNDED if bounded else MOBILE_PATTERN
    found = F.regexp_extract_all(F.coalesce(col_of(text), F.lit("")), F.lit(pattern), 0)
    cleaned = F.transform(found, lambda m: F.translate(m, FOUND_PHONE_SEPARATORS, ""))
    return F.array_distinct(F.filter(cleaned, lambda p: F.length(p) >= 10))


def first_phone(text: Column | str) -> Column:
    """The first phone pattern in ``text`` with separators removed, or NULL."""
    m = F.regexp_extract(F.coalesce(col_of(text), F.lit("")), MOBILE_PATTERN, 0)
    return F.when(m != "", F.translate(m, FOUND_PHONE_SEPARATORS, ""))


def dial_key(phone: Column | str) -> Column:
    """Digits for a chat deep link.

    Keep digits and ``+``; then a leading ``+91`` loses the ``+``, a leading
    ``0`` becomes ``91``, and a 10-character value not starting with ``91``
    gains ``91``.  Callers drop keys shorter than 12 characters.
    """
    p = F.regexp_replace(col_of(phone), r"[^0-9+]", "")
    return (
        F.when(p.startswith("+91"), F.substring(p, 2, 1 << 30))
        .when(p.startswith("0"), F.concat(F.lit("91"), F.substring(p, 2, 1 << 30)))
        .when(~p.startswith("91") & (F.length(p) == 10), F.concat(F.lit("91"), p))
        .otherwise(p)
    )
