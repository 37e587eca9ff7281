"""Email expressions.

Two rules on purpose: ``validate_email`` judges a stored address during
cleaning; ``find_emails`` finds plausible addresses in page text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.functions.text import col_of, utrim

# Address shape used both to find and to validate addresses.
EMAIL_PATTERN = r"[a-zA-Z0-9_.+-]+@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+"
# The same shape for searching: a match starts where a run of its characters
# does, and the run is never given back, so long unbroken text costs linear time.
SEARCH_PATTERN = r"(?:\G|(?<![a-zA-Z0-9_.+-]))[a-zA-Z0-9_.+-]++@[a-zA-Z0-9-]+\.[a-zA-Z0-9-.]+"
VALID_EMAIL = r"^[a-z0-9_.+-]+@[a-z0-9-]+\.[a-z0-9-.]+$"

# Substrings that mark a stored address as a placeholder or a system address.
CLEANING_DENY_SUBSTRINGS = (
    "example.com", "test.com", "domain.com", "yourname@", "email@email",
    "noreply", "no-reply", "donotreply", "sentry.io", "wixpress.com",
    "w3.org", "schema.org", "googleapis.com", "gstatic.com",
)

# Exact domains rejected when addresses are found in page text.
FOUND_DENY_DOMAINS = (
    "example.com", "test.com", "domain.com", "email.com", "sentry.io",
    "wixpress.com", "w3.org", "schema.org", "googleapis.com", "gstatic.com",
    "facebook.com", "twitter.com", "instagram.com", "google.com",
)
# Substrings rejected anywhere in a found address.
FOUND_DENY_SUBSTRINGS = ("noreply", "no-reply", "donotreply", "yourname", "user@")


def clean_email_text(c: Column | str) -> Column:
    """Trimmed, lowercased, without trailing dots."""
    return F.rtrim(F.lower(utrim(col_of(c))), F.lit("."))


def validate_email(c: Column | str, deny: tuple[str, ...] = CLEANING_DENY_SUBSTRINGS) -> Column:
    """The cleaned address when valid, else NULL."""
    e = clean_email_text(c)
    ok = e.rlike(VALID_EMAIL)
    for d in deny:
        ok = ok & ~e.contains(d)
    return F.when(ok, e)


def plausible_found_email(e: Column) -> Column:
    domain = F.substring_index(e, "@", -1)
    ok = ~domain.isin(*FOUND_DENY_DOMAINS) & F.length(e).between(6, 100)
    for d in FOUND_DENY_SUBSTRINGS:
        ok = ok & ~e.contains(d)
    return ok


def find_emails(text: Column | str) -> Column:
    """Distinct plausible addresses in ``text``, lowercased, in order of first occurrence."""
    found = F.regexp_extract_all(F.coalesce(col_of(text), F.lit("")), F.lit(SEARCH_PATTERN), 0)
    cleaned = F.transform(found, lambda m: F.rtrim(F.lower(m), F.lit(".")))
    return F.array_distinct(F.filter(cleaned, plausible_found_email))
