"""Resolve "304 Not Modified" revisit records to the content of their original responses.

On a 304, a crawler stores only the headers. The payload is in the most recent preceding full response for the same
URL. This as-of join uses one range-sorted timeline of all captures: the number of responses before a revisit is the
rank of its original. That reduces it to an equi-join and spreads a heavily skewed URL across many tasks.
Payloads are excluded from the timeline and shuffled only once.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    lower,
    monotonically_increasing_id,
    split,
    transform,
    when,
    xxhash64,
)

from gapscope.execution import materialize
from gapscope.llm.ordering import with_running_total
from gapscope.llm.scratch import ScratchTables
from gapscope.llm.warc import canonical_url
from gapscope.operators.joins import join_salted

# Headers that apply to a single connection (RFC 9110, section 7.6.1). The "Connection" header may list more.
HOP_BY_HOP = (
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

# Headers that describe the stored payload, so a 304 must not overwrite them (RFC 9111, section 3.2).
PAYLOAD_FIELDS = (
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)

# Salting threshold: a response with more revisits than this is replicated across several tasks.
PORTION_REVISITS = 1000


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row for every not-modified revisit in the parsed WARC records.

    A revisit's original is the latest strictly earlier, untruncated 200 response with the same canonical URL; ties are
    broken by the greatest record id. The output columns are ``record_id, target_uri, url, warc_date,
    outcome, original_record_id, original_date, headers, payload``. The outcome is

    - ``resolved`` if the validators match. The payload and headers come from the original, except that the revisit's
      allowed headers replace those of the same name. For all other outcomes both are null;
    - ``validator_mismatch`` if the ETags differ or, when ETags are unavailable, the Last-Modified dates do;
    - ``unverifiable`` if the revisit has a validator, but no validator type in common with the original;
    - ``no_earlier_response`` if there is no original; or ``invalid_record`` if there is no usable URL or date.

    A revisit with no validators is resolved, since the server's 304 is the only evidence available. Duplicate revisits
    each produce a row. Records of other or null types produce no rows, nor does an empty table. Payloads are passed
    through unchanged, even if empty or very large. Other columns are ignored.
    """
    captures = ScratchTables.create(records.sparkSession).store(
        _select_captures(records)
    )
    revisits = captures.filter("is_response = 0").select(
        "row", "record_id", "target_uri", "url", "warc_date", "headers"
    )
    revisits = revisits.join(
        _match_original_responses(captures).hint("merge"), "row", "left"
    )
    # Give each unmatched revisit a unique join key that matches nothing, to avoid skew on the null key.
    revisits = materialize(
        revisits.withColumn("original_row", expr("coalesce(original_row, -1 - row)"))
    )
    responses = captures.filter("is_response = 1").select(
        "row", "record_id", "warc_date", "headers", "payload"
    )
    responses = responses.toDF(
        "original_row", "original_record_id", "original_date", "stored", "payload"
    )
    joined = join_salted(
        revisits, responses, ["original_row"], "left", PORTION_REVISITS
    )
    is_resolved = col("outcome") == "resolved"
    return joined.withColumn("outcome", _validation_outcome()).select(
        *(
            "record_id",
            "target_uri",
            "url",
            "warc_date",
            "outcome",
            "original_record_id",
            "original_date",
        ),
        when(is_resolved, _merge_headers()).alias("headers"),
        when(is_resolved, col("payload")).alias("payload"),
    )


def _select_captures(records: DataFrame) -> DataFrame:
    """Select full responses and not-modified revisits, adding the canonical URL and a unique ``row`` id."""

    @arrow_udf("string")
    def canonicalise_urls(urls: pa.Array) -> pa.Array:
        return pa.array(map(canonical_url, urls.to_pylist()), pa.string())

    is_response = """
        lower(warc_type) = 'response' AND status = 200 AND is_truncated IS NOT TRUE
        AND payload IS NOT NULL AND warc_date IS NOT NULL
    """
    is_revisit = "lower(warc_type) = 'revisit' AND coalesce(profile LIKE '%/server-not-modified%', status = 304)"
    return records.filter(f"({is_response}) OR ({is_revisit})").select(
        *("record_id", "target_uri", "warc_date", "payload"),
        monotonically_increasing_id().alias("row"),
        canonicalise_urls("target_uri").alias("url"),
        expr("int(lower(warc_type) = 'response') AS is_response"),
        expr(
            "filter(coalesce(headers, array()), field -> field.name IS NOT NULL) AS headers"
        ),
        xxhash64("headers", "payload").alias("tie_break"),
    )


def _match_original_responses(captures: DataFrame) -> DataFrame:
    """Use an as-of join to map each revisit's ``row`` to its ``original_row``, omitting unmatched revisits."""
    sort_cols = ["url", "warc_date", "is_response", "record_id", "tie_break", "row"]
    timeline, _ = with_running_total(
        captures.select(*sort_cols), sort_cols, "is_response", "rank"
    )
    timeline = materialize(timeline.select("row", "url", "is_response", "rank"))
    originals = timeline.filter("is_response = 1").selectExpr(
        "url", "rank + 1 AS rank", "row AS original_row"
    )
    revisits = timeline.filter("is_response = 0 AND url IS NOT NULL").select(
        "row", "url", "rank"
    )
    return join_salted(
        revisits, originals, ["url", "rank"], portion_rows=PORTION_REVISITS
    ).select("row", "original_row")


def _header_values(headers: str, name: str) -> Column:
    return F.filter(headers, lambda field: lower(field["name"]) == name)["value"]


def _validation_outcome() -> Column:
    """Compare validators (RFC 9111, section 4.3.4): a strong ETag must match exactly, a weak one only by value."""
    (etag, last_modified), (stored_etag, stored_last_modified) = (
        [get(_header_values(headers, name), 0) for name in ("etag", "last-modified")]
        for headers in ("headers", "stored")
    )
    is_match = coalesce(
        etag.isin(stored_etag, concat(lit("W/"), stored_etag)),
        last_modified == stored_last_modified,
    )
    return coalesce(
        when(col("url").isNull() | col("warc_date").isNull(), "invalid_record"),
        when(col("original_date").isNull(), "no_earlier_response"),
        get(array(lit("validator_mismatch"), lit("resolved")), is_match.cast("int")),
        when(coalesce(etag, last_modified).isNull(), "resolved").otherwise(
            "unverifiable"
        ),
    )


def _merge_headers() -> Column:
    """Return the stored headers that the revisit does not override, followed by the revisit's allowed headers."""
    connection_options = split(
        lower(array_join(_header_values("headers", "connection"), ",")), r"\s*,\s*"
    )
    excluded_names = concat(lit([*HOP_BY_HOP, *PAYLOAD_FIELDS]), connection_options)
    override_names = array_except(
        transform("headers", lambda field: lower(field["name"])), excluded_names
    )

    def apply_overrides(names: Column) -> Column:
        retained = F.filter(
            "stored", lambda field: ~array_contains(names, lower(field["name"]))
        )
        return concat(
            retained,
            F.filter(
                "headers", lambda field: array_contains(names, lower(field["name"]))
            ),
        )

    # Bind the names as a lambda argument so they are evaluated once per row instead of once per header.
    return transform(array(override_names), apply_overrides)[0]
