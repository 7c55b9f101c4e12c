"""JSON publish bodies: the queue's admission rules, decoding, and encoding of stored rows.

A body is admitted when it is at most 65,536 UTF-8 bytes, is one JSON object,
every known field in it is a string or null, and timestamp, metric_name, uuid
and value are non-empty. Keys match the nine field names ignoring case, the
last of repeated keys wins, and unknown keys (a client's ``message_id``
included) are ignored. Fields are kept exactly as sent.

JSON is parsed twice, both times natively: ``try_parse_json`` gives a variant
whose value types show numbers, booleans, objects and arrays (``from_json``
would turn ``55`` into ``"55"``), and ``from_json`` to a map keeps the keys in
document order, which decides between keys that differ only in case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.parse import format_rfc3339, shortest_double_text
from fleetscope.functions.text import compute_once
from fleetscope.sources.tables import spread
from fleetscope.schema import MAX_BODY_BYTES, MESSAGE_FIELDS, REQUIRED_FIELDS

# Admission failures, in the order they are checked.
TOO_LARGE = "too_large"
BAD_JSON = "bad_json"
BAD_TYPE = "bad_type"
MISSING_FIELD = "missing_field"

# Types a known field may have in the variant: a string, or JSON null.
_ALLOWED_TYPES = ["STRING", "VOID"]

# White space JSON allows around a value.
_JSON_SPACE = " \t\n\r"


def parse_body(body: Column) -> dict[str, Column]:
    """Each body parsed as JSON in the ways that ``decode_fields`` needs, as columns."""
    # Keys folded to lower case in document order; the last duplicate wins.
    folded = F.map_from_entries(F.transform(
        F.map_entries(F.from_json(body, "map<string,string>")),
        lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")),
    ))
    return {
        "_variant": F.try_parse_json(body),
        "_listed": F.try_parse_json(F.concat(F.lit("["), body, F.lit("]"))),
        "_nested": F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}"))),
        "_folded": folded,
    }


def decode_fields(body: Column) -> dict[str, Column]:
    """Admission reason and the nine fields of each body, from the columns of ``parse_body``.

    Returns a dict with ``reason`` and one entry per message field. The
    fields are null when the body is rejected; an absent or null optional
    field is ''.
    """
    variant, listed, nested, folded = (F.col(c) for c in ("_variant", "_listed", "_nested", "_folded"))
    stripped = F.trim(body, F.lit(_JSON_SPACE))
    # Spark's parser stops after the first complete value. What follows that value
    # can't fit both as the rest of an array and as the rest of an object, except
    # for nothing at all.
    is_object = (
        variant.isNotNull()
        & F.schema_of_variant(variant).startswith("OBJECT")
        & stripped.startswith("{")
        & stripped.endswith("}")
        & listed.isNotNull()
        & F.try_variant_get(listed, "$[1]", "variant").isNull()
        & nested.isNotNull()
    )
    known = F.array(*[F.lit(f) for f in MESSAGE_FIELDS])
    typed = F.map_entries(F.try_variant_get(variant, "$", "map<string,variant>"))
    bad_type = F.coalesce(F.exists(
        typed,
        lambda e: F.array_contains(known, F.lower(e["key"]))
        & ~F.schema_of_variant(e["value"]).isin(_ALLOWED_TYPES),
    ), F.lit(False))
    values = {f: F.coalesce(F.try_element_at(folded, F.lit(f)), F.lit("")) for f in MESSAGE_FIELDS}
    missing = F.lit(False)
    for field in REQUIRED_FIELDS:
        missing = missing | (values[field] == "")
    reason = (
        F.when(F.octet_length(body) > MAX_BODY_BYTES, F.lit(TOO_LARGE))
        .when(~F.coalesce(is_object, F.lit(False)), F.lit(BAD_JSON))
        .when(bad_type, F.lit(BAD_TYPE))
        .when(missing, F.lit(MISSING_FIELD))
    )
    out = {"reason": reason}
    out.update(values)
    return out


def message_decode(arrivals: DataFrame, body_col: str = "body", keep_body: bool = False) -> DataFrame:
    """Each arrival with ``reason`` (null if admitted) and the nine fields (null if rejected)."""
    others = [c for c in arrivals.columns if keep_body or c != body_col]
    arrivals = spread(arrivals, "arrival_id")
    decoded = decode_fields(F.col(body_col))
    # Every field and check reads the parsed forms, so each body is parsed before, not once for each of them.
    parsed = compute_once(arrivals, parse_body(F.col(body_col)))
    raw = compute_once(parsed, {"_d": F.struct(*[e.alias(n) for n, e in decoded.items()])},
                       keep=others).select(*others, "_d.*")
    return raw.select(
        *others,
        "reason",
        *[F.when(F.col("reason").isNull(), F.col(f)).alias(f) for f in MESSAGE_FIELDS],
    )


def admitted_messages(arrivals: DataFrame, body_col: str = "body") -> DataFrame:
    """Only the admitted arrivals, with their nine fields."""
    return message_decode(arrivals, body_col).filter(F.col("reason").isNull()).drop("reason")


def encode_body(fields: dict[str, Column]) -> Column:
    """A compact JSON object with exactly the nine string fields."""
    return F.to_json(F.struct(*[fields[f].cast("string").alias(f) for f in MESSAGE_FIELDS]))


def message_encode(readings: DataFrame) -> DataFrame:
    """Stored readings as JSON publish bodies: key columns plus ``body``."""
    fields = {
        "timestamp": format_rfc3339(F.col("ts")),
        "metric_name": F.col("metric_name"),
        "gpu_id": F.col("gpu_id"),
        "device": F.col("device"),
        "uuid": F.col("uuid"),
        "model_name": F.col("model_name"),
        "hostname": F.col("hostname"),
        "value": shortest_double_text(F.col("value")),
        "labels_raw": F.col("labels_raw"),
    }
    return readings.select("ts", "hostname", "gpu_id", "metric_name", encode_body(fields).alias("body"))


def write_bodies(bodies: DataFrame, path: str, body_col: str = "body") -> None:
    """Write one JSON body per line to a text folder."""
    bodies.select(body_col).write.mode("errorifexists").text(path)
