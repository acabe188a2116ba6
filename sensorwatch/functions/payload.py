"""Column expressions for JSON sensor payloads.

Everything here is a built-in Spark expression, so decoding and validation
stay inside whole-stage code generation and run where the data is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorwatch.config import Sensor

_CORRUPT = "_corrupt_record"
_MARK = "_mark"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's variant type names for JSON numbers; a key given as any of these is
# accepted, like a string.
_NUMBER_TYPES = ("BIGINT", "DOUBLE", "DECIMAL")


def payload_schema(sensor: Sensor) -> T.StructType:
    """The declared payload schema: the warehouse id as text and the
    measurement as a 32-bit integer."""
    return T.StructType(
        [
            T.StructField(sensor.key_field, T.StringType()),
            T.StructField(sensor.value_field, T.IntegerType()),
        ]
    )


def payload_text(value: Column | str = "value") -> Column:
    """The message body as UTF-8 text."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def parse_payload(sensor: Sensor, value: Column | str = "value") -> Column:
    """Parse the body with the declared schema.

    Parsing is permissive: a field whose JSON type does not fit (a quoted,
    fractional or too large number) becomes null and the other field is
    kept; text that is not one JSON object gives null fields. No row is
    dropped.

    Most bodies open with a brace and have their only closing one at the end, so nothing
    can follow the object. They are parsed as they are, which takes half the time.
    """
    text, schema = payload_text(value), payload_schema(sensor)
    flat = text.startswith("{") & (F.locate("}", text) == F.length(text))
    whole = _parse_whole(text, sensor)["body"]
    fields = F.struct(*[whole.getField(name).alias(name) for name in schema.names])
    return F.when(flat, F.from_json(text, schema, _STRICT)).otherwise(fields)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _parse_whole(text: Column, sensor: Sensor) -> Column:
    """``body``: the fields of a body that is one complete JSON object, else null;
    ``corrupt``: whether the parser complained.

    The JSON parser stops after one value, whatever follows. So the body is set
    between two marks in an array, and counts only if it comes out as the one element
    between them. The marks hold a hash of the body, which a body can't contain, so
    none can close the array early and open another.
    """
    fields = T.StructType([*payload_schema(sensor), T.StructField(_MARK, T.StringType())])
    schema = T.StructType([T.StructField("framed", T.ArrayType(fields)), T.StructField(_CORRUPT, T.StringType())])
    options = {"columnNameOfCorruptRecord": _CORRUPT, **_STRICT}
    digest = F.xxhash64(text).cast("string")
    mark = F.concat(F.lit(f'{{"{_MARK}":"'), digest, F.lit('"}'))
    parsed = F.from_json(F.concat(F.lit('{"framed":['), mark, F.lit(","), text, F.lit(","), mark, F.lit("]}")), schema, options)

    def checked(parsed: Column) -> Column:
        framed = parsed["framed"]
        whole = (F.size(framed) == 3) & (F.get(framed, F.lit(0))[_MARK] == digest) & (F.get(framed, F.lit(2))[_MARK] == digest)
        return F.struct(F.when(whole, F.get(framed, F.lit(1))).alias("body"), parsed[_CORRUPT].isNotNull().alias("corrupt"))

    return _bound(parsed, checked)


def checked_payload(sensor: Sensor, value: Column | str = "value") -> Column:
    """``reason, key, value``: what :func:`malformed_reason` and :func:`parse_payload` find, in one parse."""
    text = payload_text(value)

    def checked(parsed: Column) -> Column:
        body = parsed["body"]
        key = body.getField(sensor.key_field)
        # A key that is an object, array or boolean parses to its JSON text; only
        # those texts need a look at the JSON type.
        suspicious_key = key.isin("true", "false") | key.startswith("{") | key.startswith("[")
        key_type = F.schema_of_variant(F.try_variant_get(F.try_parse_json(text), f"$.{sensor.key_field}", "variant"))
        key_ok = (key_type == "STRING") | F.greatest(*[key_type.startswith(t) for t in _NUMBER_TYPES])
        reason = (
            F.when(~F.coalesce(F.length(text) > 0, F.lit(False)), F.lit(None).cast("string"))
            .when(body.isNull(), F.lit("unparsable"))
            .when(parsed["corrupt"], F.lit("bad_type"))
            .when(suspicious_key & ~F.coalesce(key_ok, F.lit(True)), F.lit("bad_type"))
        )
        return F.struct(reason.alias("reason"), key.alias("key"), body.getField(sensor.value_field).alias("value"))

    return _bound(_parse_whole(text, sensor), checked)


def malformed_reason(sensor: Sensor, value: Column | str = "value") -> Column:
    """Why a message body is malformed, or null when it is fine.

    ``unparsable``: a non-empty body that is not one complete JSON object
    (truncated text, an array, plain text, the literal null).
    ``bad_type``: the key is present, not null, and neither a JSON string nor
    a number, or the measurement is present, not null and not a JSON integer
    in the signed 32-bit range.

    A null or empty body, missing fields, wrong-case names, extra fields and
    sentinel values are not malformed. The common case costs one parse; the
    extra checks run only on the few rows that the first parse flags.
    """
    return checked_payload(sensor, value)["reason"]
