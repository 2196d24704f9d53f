"""Formatting and hashing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def if_json_string(value: Column, body: str, name: str) -> Column:
    """``value``, read from the field ``name`` of the JSON text ``body``, unless that field is a number or anything but a string.

    Spark reads any JSON value as text when text is asked for.
    """
    kind = F.expr(f"schema_of_variant(try_variant_get(try_parse_json({body}), '$.{name}', 'variant'))")
    return F.when(kind.isNull() | (kind == "STRING"), value)


def json_strings(body: str, names: list[str]) -> Column:
    """The top-level fields ``names`` of a JSON object as one struct; a field that holds anything but a string is NULL."""
    read = F.from_json(body, ", ".join(f"{name} variant" for name in names))

    def text(name: str) -> Column:
        value = read[name]
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string")).alias(name)

    return F.struct(*[text(name) for name in names])


def format_two_decimals(c: Column) -> Column:
    """Round half away from zero to two places and print exactly two decimals.

    No thousands separator; a value that prints as zero never carries a
    minus sign.  NULL stays NULL.
    """
    r = F.round(c, 2)
    return F.when(r.isNull(), F.lit(None).cast("string")).when(r == 0, F.lit("0.00")).otherwise(
        F.format_string("%.2f", r)
    )


def seeded_bucket(key: Column, seed: int = 42, buckets: int = 100) -> Column:
    """Stable bucket 1..``buckets`` from the md5 of ``'<seed>:' + key``.

    The first eight hex digits of the digest are read as an unsigned integer,
    so the same key always lands in the same bucket, on every engine.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets + 1).cast("int")
