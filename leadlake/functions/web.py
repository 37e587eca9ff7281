"""URL and website expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.functions.text import col_of, utrim

# Hosts of large platforms whose pages are not worth visiting for contacts.
PLATFORM_HOSTS = (
    "google.com", "facebook.com", "twitter.com", "youtube.com", "wikipedia.org",
    "instagram.com", "linkedin.com", "amazon.com", "flipkart.com", "quora.com",
    "reddit.com", "pinterest.com",
)

# URL substrings that mean "not the business's own website": social profiles,
# chat links, short links, map links, aggregators and app stores.
NOT_A_WEBSITE = (
    "instagram.com", "facebook.com", "fb.com", "wa.me", "api.whatsapp.com",
    "whatsapp.com", "youtube.com", "youtu.be", "twitter.com", "x.com",
    "linkedin.com", "tiktok.com", "linktr.ee", "linktree.com", "bit.ly",
    "g.page", "maps.google.com", "goo.gl", "maps.app.goo.gl", "zomato.com",
    "swiggy.com", "justdial.com", "play.google.com", "apps.apple.com",
)
# Stored values that mean "no website".
NO_WEBSITE_VALUES = ("", "None", "none", "N/A")

# Host of the search engine's click-tracking redirect in stored pages.
REDIRECT_HOST = "go.example"


def url_host(c: Column | str) -> Column:
    """Lowercased authority: after ``://`` up to the first ``/``, ``?`` or ``#``;
    the whole text when there is no ``://``."""
    c = col_of(c)
    start = F.instr(c, "://")
    tail = F.when(start > 0, c.substr(start + 3, F.lit(1 << 30))).otherwise(c)
    return F.lower(F.regexp_extract(tail, r"^[^/?#]*", 0))


def on_platform_host(url: Column | str, deny: tuple[str, ...] = PLATFORM_HOSTS) -> Column:
    host = url_host(url)
    hit = F.lit(False)
    for d in deny:
        hit = hit | host.contains(d)
    return hit


def is_real_website(c: Column | str, deny: tuple[str, ...] = NOT_A_WEBSITE) -> Column:
    """True when the stored value looks like a business's own site.

    The value is trimmed first; blanks, ``None``/``none``/``N/A``, values under
    five characters and any URL containing a denied substring are not sites.
    Substring matching is deliberate, so any host ending in ``x.com`` counts
    as a social link.
    """
    t = utrim(col_of(c))
    low = F.lower(t)
    bad = t.isNull() | t.isin(*NO_WEBSITE_VALUES) | (F.length(low) < 5)
    for d in deny:
        bad = bad | low.contains(d)
    return ~F.coalesce(bad, F.lit(True))


def percent_decode(c: Column | str) -> Column:
    """Percent-decode, keeping ``+`` as ``+``; a bad escape keeps the raw text."""
    c = col_of(c)
    return F.coalesce(F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), c)


def query_param(url: Column | str, name: str) -> Column:
    """Raw (still encoded) value of query parameter ``name``, NULL if absent."""
    m = F.regexp_extract(col_of(url), rf"[?&]{name}=([^&#]*)", 1)
    has = col_of(url).rlike(rf"[?&]{name}=")
    return F.when(has, m)


def resolve_website(href: Column | str, text: Column | str, redirect_host: str = REDIRECT_HOST) -> Column:
    """Website from a link's (href, text): unwrap the redirect, fall back to the
    visible text, add ``https://`` unless the value starts with ``http``."""
    href = col_of(href)
    text = utrim(col_of(text))
    q = query_param(href, "q")
    unwrapped = F.when(href.contains(redirect_host + "/url?") & q.isNotNull(), percent_decode(q)).otherwise(href)
    use_href = unwrapped.isNotNull() & (unwrapped != "") & ~unwrapped.contains(redirect_host)
    use_text = text.isNotNull() & (text != "") & ~F.lower(text).contains(redirect_host.lower())
    chosen = F.when(use_href, unwrapped).when(use_text, text)
    return F.when(chosen.startswith("http"), chosen).otherwise(F.concat(F.lit("https://"), chosen))


def js_uri_encode(c: Column | str) -> Column:
    """Percent-encode like JavaScript's ``encodeURIComponent``.

    Everything but ``A-Z a-z 0-9 - _ . ! ~ * ' ( )`` is encoded as UTF-8 bytes
    with upper-case hex, and a space becomes ``%20``.
    """
    e = F.url_encode(col_of(c))
    for enc, raw in (("+", "%20"), ("%21", "!"), ("%27", "'"), ("%28", "("), ("%29", ")"), ("%7E", "~")):
        e = F.replace(e, F.lit(enc), F.lit(raw))
    return e
