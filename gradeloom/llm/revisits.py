"""Resolve a web archive's "not modified" revisit records to their original responses.

When a server answers a conditional request with 304, a crawler stores only a revisit record. Its
payload is that of the latest earlier full response for the same canonical URL, provided that the
validators match. Its headers are that response's, updated from the 304 (RFC 9111, 4.3.4 and 3.2).
"""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeloom.distributed.frames import skew_aware_join
from gradeloom.distributed.windows import WindowMeasure, SkewAwareWindow
from gradeloom.llm.tables import checkpoint_to_scratch
from gradeloom.llm.warc import header

# Hop-by-hop headers apply to a single connection, and payload headers describe the stored bytes.
# A 304 cannot update either kind.
HOP_BY_HOP_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
PAYLOAD_HEADERS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

_URL_PATTERN = (
    r"(?s)^\s*([A-Za-z][A-Za-z0-9+.-]*://[^/?#\s]*)([^?#]*?)(?:\?([^#]*?))?(?:#.*)?\s*$"
)
_DEFAULT_PORT_PATTERN = r"^(?:(http://.*?)\.?(?::80)?|(https://.*?)\.?(?::443)?)$"
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid)(=|$)"
_PERCENT_ESCAPE_PATTERN = r"%[0-9A-Fa-f]{2}"
# Percent-encoded unreserved characters (letters, digits and "-._~"), which are safe to decode.
_UNRESERVED_ESCAPE_PATTERN = r"(?i)^%(2[DE]|3[0-9]|[46][1-9A-F]|[57][0-9A]|5F|7E)"

# Some crawlers record the digest of the 304's own empty body, which cannot validate the original.
_EMPTY_PAYLOAD_DIGESTS = [
    f"{algorithm}:{encode(hashlib.new(algorithm).digest()).decode().lower().rstrip('=')}"
    for algorithm in ("md5", "sha1", "sha256", "sha512")
    for encode in (base64.b16encode, base64.b32encode)
]


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no scheme.

    Scheme and host are lower-cased. Default ports, the fragment and tracking parameters are
    removed, the other parameters are sorted, and an empty path becomes ``/``. Percent-encoding and
    the segments ``.`` and ``..`` are normalised as in RFC 3986, 6.2.2.
    """
    normalized = _normalize_percent_encoding(url)
    origin, path, query = (
        F.regexp_extract(normalized, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    params = F.filter(
        F.split(query, "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query_string = F.concat(F.lit("?"), F.array_join(F.sort_array(params), "&"))
    return F.concat(
        F.regexp_replace(
            F.lower(F.nullif(origin, F.lit(""))), _DEFAULT_PORT_PATTERN, "$1$2"
        ),
        F.regexp_replace(_remove_dot_segments(path), r"\A\z", "/"),
        F.regexp_replace(query_string, r"\A\?\z", ""),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of :func:`warc.parse_records`.

    Each row has the revisit's ``record_id``, ``target_uri``, ``url`` (canonical) and ``warc_date``,
    the ``original_id`` and ``original_date`` of the matched response, and an ``outcome``:

    * ``resolved``: a validator present in both records matches. The payload digest is checked
      first, unless it is that of an empty body, then ``ETag``, then ``Last-Modified``.
    * ``assumed``: the records have no validator in common, so the match cannot be verified.
    * ``mismatch``: the validator differs; the page changed in a crawl that is not in the archive.
    * ``no_original``: there is no strictly earlier 200 response, or the URL or date is null.

    The first two outcomes also include the merged ``headers`` and the ``payload``. Ties between
    responses with the same timestamp go to the greatest record id. Duplicate revisits are kept, and
    duplicate responses do not add output rows. Other records and other columns are ignored.
    """
    response_or_revisit_filter = """warc_type = 'response' AND status = 200
        OR warc_type = 'revisit' AND (status = 304 OR profile LIKE '%/server-not-modified')"""
    filtered_df = records.filter(response_or_revisit_filter).select(
        "record_id",
        "target_uri",
        "warc_date",
        "payload_digest",
        F.expr("nvl(headers, array()) AS headers"),
        F.expr("warc_type = 'response' AS is_full"),
        F.expr("IF(warc_type = 'response', payload, NULL) AS payload"),
        canonicalize_url("target_uri").alias("url"),
    )
    keyed_df = checkpoint_to_scratch(
        filtered_df.withColumn("key", F.monotonically_increasing_id())
    )

    original_columns = [
        "record_id",
        "warc_date",
        "payload_digest",
        "headers",
        "payload",
    ]
    originals_df = keyed_df.filter("is_full").select(
        F.col("key").alias("original_key"),
        F.struct(*original_columns).alias("original"),
    )
    joined_df = skew_aware_join(
        _asof_join_latest_response(keyed_df), originals_df, ["original_key"]
    )
    is_usable = F.expr("outcome IN ('resolved', 'assumed')")
    return joined_df.withColumn("outcome", _revisit_outcome()).select(
        "record_id",
        "target_uri",
        "url",
        "warc_date",
        F.col("original.record_id").alias("original_id"),
        F.col("original.warc_date").alias("original_date"),
        "outcome",
        F.when(
            is_usable, _merge_headers(F.col("original.headers"), F.col("headers"))
        ).alias("headers"),
        F.when(is_usable, F.col("original.payload")).alias("payload"),
    )


def _normalize_percent_encoding(url: Column | str) -> Column:
    """Decode percent-encoded unreserved characters and upper-case the remaining escapes."""

    def normalize_escape(chunk: Column) -> Column:
        prefix = F.substring(chunk, 1, 3)
        normalized_prefix = (
            F.when(
                prefix.rlike(_UNRESERVED_ESCAPE_PATTERN),
                F.unhex(F.substring(chunk, 2, 2)).cast("string"),
            )
            .when(prefix.rlike(_PERCENT_ESCAPE_PATTERN), F.upper(prefix))
            .otherwise(prefix)
        )
        return F.concat(normalized_prefix, F.substr(chunk, F.lit(4)))

    normalized = F.array_join(
        F.transform(F.split(url, f"(?={_PERCENT_ESCAPE_PATTERN})"), normalize_escape),
        "",
    )
    return F.coalesce(F.when(F.contains(url, F.lit("%")), normalized), url)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` path segments; ``..`` at the root has no effect."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        child = F.concat(acc, segment)
        return (
            F.when(segment == "/.", acc).when(segment == "/..", parent).otherwise(child)
        )

    segments = F.split(F.regexp_replace(path, r"/\.\.?\z", "$0/"), "(?=/)")
    return F.aggregate(segments, F.lit(""), apply_segment)


def _asof_join_latest_response(keyed_df: DataFrame) -> DataFrame:
    """As-of join each revisit to the latest earlier response for its URL, adding ``original_key``.

    Uses one window pass per URL. Payloads are not shuffled, and hot URLs are split into slices to
    avoid skew.
    """
    revisit = F.struct(
        "record_id", "target_uri", "url", "warc_date", "payload_digest", "headers"
    )
    content_hash = F.xxhash64("headers", "payload").alias("content")
    response = F.struct("warc_date", "record_id", content_hash, "key")
    has_url_and_date = F.expr("url IS NOT NULL AND warc_date IS NOT NULL")
    timeline_df = keyed_df.filter(has_url_and_date).select(
        "url",
        F.unix_micros("warc_date").alias("instant"),
        "is_full",
        "key",
        F.when(F.col("is_full"), response).alias("response"),
        F.when(~F.col("is_full"), revisit).alias("revisit"),
    )
    start = Window.unboundedPreceding
    latest_response = WindowMeasure(
        local=lambda window: F.max("response").over(
            window.rowsBetween(start, Window.currentRow)
        ),
        summary=lambda _: F.max("response"),
        carry=lambda slice_max, slice_window: F.max(slice_max).over(
            slice_window.rowsBetween(start, -1)
        ),
        combine=F.coalesce,
    )
    # Revisits sort first on equal timestamps, so they only match strictly earlier responses.
    url_window = SkewAwareWindow.sized_for(
        timeline_df, ["url"], ["instant", "is_full", "key"]
    )
    revisits_df = url_window.apply(timeline_df, latest=latest_response).filter(
        "NOT is_full"
    )
    incomplete_df = keyed_df.filter(~has_url_and_date & ~F.col("is_full")).select(
        revisit.alias("revisit"), "key"
    )
    # Give unmatched revisits unique join keys that match nothing, to avoid skew on a null key.
    return revisits_df.unionByName(incomplete_df, allowMissingColumns=True).select(
        "revisit.*", F.expr("coalesce(latest.key, -1 - key) AS original_key")
    )


def _revisit_outcome() -> Column:
    new_etag = header("headers", "etag")
    old_etag = header("original.headers", "etag")
    # A new weak ETag also matches a stored strong ETag with the same value, but not vice versa.
    same_etag = (new_etag == old_etag) | (new_etag == F.concat(F.lit("W/"), old_etag))
    same_last_modified = header("headers", "last-modified") == header(
        "original.headers", "last-modified"
    )
    new_digest = F.lower("payload_digest")
    old_digest = F.lower("original.payload_digest")
    same_algorithm = F.substring_index(new_digest, ":", 1) == F.substring_index(
        old_digest, ":", 1
    )
    digests_comparable = same_algorithm & ~F.rtrim(new_digest, F.lit("=")).isin(
        _EMPTY_PAYLOAD_DIGESTS
    )
    is_match = F.coalesce(
        F.when(digests_comparable, new_digest == old_digest),
        same_etag,
        same_last_modified,
    )
    outcome_by_match = F.create_map(
        F.lit(True), F.lit("resolved"), F.lit(False), F.lit("mismatch")
    )
    outcome = F.coalesce(outcome_by_match[is_match], F.lit("assumed"))
    return F.when(F.isnull("original"), "no_original").otherwise(outcome)


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert the new headers into the stored ones by name, skipping those a 304 cannot update."""
    connection_values = F.filter(
        new_headers, lambda pair: pair["name"] == "connection"
    )["value"]
    hop_by_hop_names = F.split(
        F.lower(F.array_join(connection_values, ",")), r"\s*,\s*"
    )

    def select_updates(excluded_names: Column) -> Column:
        return F.filter(
            new_headers,
            lambda pair: ~pair["name"].isin(*HOP_BY_HOP_HEADERS, *PAYLOAD_HEADERS)
            & ~F.array_contains(excluded_names, pair["name"]),
        )

    def apply_updates(updates: Column) -> Column:
        unchanged = F.filter(
            stored_headers,
            lambda pair: ~F.array_contains(updates["name"], pair["name"]),
        )
        return F.concat(unchanged, updates)

    # Wrap each list in a single-element array so it is evaluated once instead of per header.
    return F.transform(
        F.transform(F.array(hop_by_hop_names), select_updates), apply_updates
    )[0]
