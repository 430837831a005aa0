"""Column expressions for parsing and canonicalizing URLs. None of them fails on a malformed URL."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermill.functions.logic import ColumnOrName, fill_null

# Query parameters that track the traffic source and do not affect page content.
TRACKING_PARAMETERS = ("utm_[a-z]+", "fbclid", "gclid", "msclkid", "ref")

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Percent-encodings of the RFC 3986 unreserved characters: - . 0-9 A-Z _ a-z ~
_UNRESERVED_ESCAPE_PATTERN = "2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E"


def _extract_url_part(url: ColumnOrName, group: int) -> Column:
    return F.regexp_extract(fill_null(url, ""), _URL_PARTS_PATTERN, group)


def extract_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first "://" up to "/", "?" or "#"; empty if there is no "://"."""
    return F.translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to "?" or "#"; empty if there is no "://"."""
    return _extract_url_part(url, 2)


def _canonical_host(url: ColumnOrName) -> Column:
    return F.regexp_replace(
        extract_host(url), r"(?s)\A(?:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z", ""
    )


def _canonical_path_and_query(url: ColumnOrName) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    escaped_path = F.regexp_replace(
        F.regexp_replace(
            extract_path(url), f"(?i)%(?!{_UNRESERVED_ESCAPE_PATTERN})", "%25"
        ),
        r"\+",
        "%2B",
    )
    segments = F.filter(
        F.split(F.url_decode(escaped_path), "/"), lambda segment: ~segment.isin("", ".")
    )
    path = F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), resolve_segment), "/"
    )
    ignore_pattern = rf"(?i)\A(?:{'|'.join(TRACKING_PARAMETERS)})(?:=|\z)|\A\z"
    query = F.array_join(
        F.sort_array(
            F.filter(
                F.split(_extract_url_part(url, 3), "&"),
                lambda param: ~param.rlike(ignore_pattern),
            )
        ),
        "&",
    )
    return F.concat(F.lit("/"), path, F.regexp_replace(query, r"(?s)\A(?=.)", "?"))


def canonical_url(url: ColumnOrName) -> Column:
    """One spelling for the URLs of a page, such as "example.com/a?b=1"; null for a URL without a host.

    Scheme, user, "www.", default port, fragment, tracking parameters, dot segments, needless slashes and needless
    escapes in the path go, and the other parameters are sorted.
    """
    return F.when(
        _canonical_host(url) != "",
        F.concat(_canonical_host(url), _canonical_path_and_query(url)),
    )


def reversed_host_key(url: ColumnOrName) -> Column:
    """Return a SURT-style key for the canonical URL, such as "com,example)/a?b=1", or null if it has no host.

    The host labels are reversed so that pages from the same site sort together.
    """
    hostname = F.regexp_replace(_canonical_host(url), r":\d+\z", "")
    port = F.regexp_extract(_canonical_host(url), r":\d+\z", 0)
    reversed_host = F.array_join(F.reverse(F.split(hostname, r"\.")), ",")
    return F.when(
        _canonical_host(url) != "",
        F.concat(reversed_host, port, F.lit(")"), _canonical_path_and_query(url)),
    )
