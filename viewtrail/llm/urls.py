"""URL canonicalisation, so that equivalent URLs compare equal."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtrail.llm.expressions import let

# Captures the scheme, host with port, path and query; userinfo and the fragment are dropped.
_URL_PARTS_PATTERN = r"(?i)^\s*([a-z][a-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#\s]+)([^?#]*?)(?:\?([^#]*?))?\s*(?:#|$)"
_DEFAULT_PORT_PATTERN = r"^(http://.*?)\.?(?::80|:)?$|^(https://.*?)\.?(?::443|:)?$"
# Tracking query parameters, which do not affect the content served.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[^=]*|gclid|fbclid)(=|$)"
# Percent-encoded unreserved characters (letters, digits and - . _ ~), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"


def canonicalise_url(url: Column) -> Column:
    """Normalise a URL per RFC 3986, drop tracking parameters and sort the remaining ones.

    The scheme, ``www.`` prefix and trailing slash are preserved, since servers may treat them as
    significant. Returns null unless the input is an absolute URL with a host.
    """
    return let(_normalise_percent_encoding(url), _normalise_url)


def _normalise_url(url: Column) -> Column:
    scheme, host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = F.regexp_replace(
        F.lower(F.concat_ws("://", scheme, host)), _DEFAULT_PORT_PATTERN, "$1$2"
    )
    query_params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    sorted_query = F.nullif(F.array_join(F.sort_array(query_params), "&"), F.lit(""))
    return F.when(
        scheme != "",
        F.concat_ws("?", F.concat(origin, _remove_dot_segments(path)), sorted_query),
    )


def _normalise_percent_encoding(url: Column) -> Column:
    def normalise_escape(part: Column, index: Column) -> Column:
        hex_code = F.upper(F.left(part, F.lit(2)))
        rest = F.substr(part, F.lit(3))
        return (
            F.when(index == 0, part)
            .when(
                part.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.concat(F.unhex(hex_code).cast("string"), rest),
            )
            .when(part.rlike(r"^\p{XDigit}{2}"), F.concat(F.lit("%"), hex_code, rest))
            .otherwise(F.concat(F.lit("%"), part))
        )

    return F.array_join(F.transform(F.split(url, "%"), normalise_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        child = F.array_append(acc, segment)
        return (
            F.when(segment == "..", parent).when(segment == ".", acc).otherwise(child)
        )

    segments = F.split(
        F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/"
    )
    resolved_segments = F.aggregate(
        segments, F.array().cast("array<string>"), resolve_segment
    )
    return F.concat(F.lit("/"), F.array_join(resolved_segments, "/"))
