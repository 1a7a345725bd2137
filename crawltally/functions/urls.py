"""URL helpers: host and path split, host suffixes and approximate country.

Two unrelated notions of a page's "domain" are used by the reports, each kept
as its consumers define it:

* ``host_and_path`` splits a URI the way ``urllib.parse.urlparse`` does for
  HTTP URLs: the host is the whole authority as written (user info, port and
  case kept), the path loses the fragment and the ``;params`` of its last
  segment and gains ``?query`` when the query is not empty.
* ``country_of`` approximates a country from the last label of the host.
  Generic suffixes fold into ``com``.

All are regular-expression and string expressions that Spark compiles once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme ":" (a letter then letters, digits, "+", "-" or "."), then "//"
# authority, then path, "?" query and "#" fragment.
_URL_SPLIT = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?"

#: Host suffixes of the suffix reports, in report order.
REPORT_SUFFIXES = (".ru", ".com", ".fr", ".uk", ".de", ".jp", ".cn", ".us", ".br", ".in")

#: Generic top-level labels that the country approximation reports as "com".
GENERIC_TLDS = ("com", "net", "org", "info", "io", "gov", "edu")


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def host_of(uri: Column | str) -> Column:
    """The authority of a URI as written; empty when it has none; null for null."""
    return F.regexp_extract(_c(uri), _URL_SPLIT, 1)


def path_of(uri: Column | str) -> Column:
    """Path without the last segment's ``;params``, plus ``?query`` if non-empty."""
    u = _c(uri)
    path = F.regexp_replace(F.regexp_extract(u, _URL_SPLIT, 2), r";[^/]*$", "")
    query = F.regexp_extract(u, _URL_SPLIT, 3)
    return F.when(query == "", path).otherwise(F.concat(path, F.lit("?"), query))


def wat_path_of(wet_path: Column | str) -> Column:
    """The WAT archive path that pairs with a WET archive path."""
    p = F.replace(_c(wet_path), F.lit("/wet/"), F.lit("/wat/"))
    return F.replace(p, F.lit(".warc.wet.gz"), F.lit(".warc.wat.gz"))


def country_of(uri: Column | str) -> Column:
    """Approximate country code from the last label of a URI's host.

    Drop through the first ``://``, cut at the first ``/`` then at the first
    ``?``, drop a ``:port`` (text from the last ``:``), ignore trailing dots.
    A host with no dot is ``unknown``; otherwise its last label, lower-cased,
    with generic labels folded into ``com``. ``#`` is not treated specially.
    """
    u = _c(uri)
    after_scheme = F.when(F.instr(u, "://") > 0, F.substr(u, F.instr(u, "://") + F.lit(3))).otherwise(u)
    host = F.substring_index(F.substring_index(after_scheme, "/", 1), "?", 1)
    host = F.regexp_replace(host, r":[^:]*$", "")
    host = F.regexp_replace(host, r"\.+$", "")
    last = F.lower(F.substring_index(host, ".", -1))
    return (
        F.when(u.isNull(), F.lit(None).cast("string"))
        .when(F.instr(host, ".") == 0, F.lit("unknown"))
        .when(last.isin(*GENERIC_TLDS), F.lit("com"))
        .otherwise(last)
    )
