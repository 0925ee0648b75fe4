"""Goal payloads: classify JSON text and read typed members from it.

Payloads are parsed once into Spark's VARIANT type, which keeps JSON types, so
a member of the wrong type (a minute sent as text, an id sent as a boolean) can
be told apart from a missing one and read as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MALFORMED_JSON = "malformed_json"
MISSING_MATCH_ID = "missing_match_id"


def _seal(payload: Column) -> Column:
    return F.xxhash64(payload)


def parse_payload(payload: Column) -> Column:
    """VARIANT of an array with the payload and its hash; NULL when that is not valid JSON.

    The JSON parser stops after the first value of a text. Inside an array nothing may
    follow it unnoticed: the hash only comes second if the payload is one value.
    """
    return F.try_parse_json(F.concat(F.lit("["), payload, F.lit(","), _seal(payload).cast("string"), F.lit("]")))


def is_json_object(payload: Column, variant: Column) -> Column:
    """True when the payload parsed and is a single JSON object."""
    single = F.try_variant_get(variant, "$[1]", "bigint") == _seal(payload)
    opens = F.ltrim(payload, F.lit(" \t\r\n")).startswith("{")
    return F.coalesce(variant.isNotNull() & single & opens, F.lit(False))


def accept_repeated_members(spark: SparkSession) -> None:
    """Let the session's JSON parser take objects that name a member twice (the last one counts)."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def member(variant: Column, name: str) -> Column:
    """The member `name` as VARIANT; NULL when absent."""
    return F.variant_get(variant, f"$[0].{name}", "variant")


def member_type(variant: Column, name: str) -> Column:
    """JSON type of a member: 'VOID' for null, 'STRING', 'BIGINT', 'DECIMAL(p,s)',
    'DOUBLE', 'BOOLEAN', 'OBJECT<..>', 'ARRAY<..>'; NULL when absent."""
    return F.schema_of_variant(member(variant, name))


def is_number_type(type_text: Column) -> Column:
    return (
        type_text.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
        | type_text.startswith("DECIMAL")
    )


def error_type(payload: Column, variant: Column) -> Column:
    """'malformed_json' when the payload is not one JSON object; else
    'missing_match_id' when match_id is absent, null or an empty string; else NULL."""
    kind = member_type(variant, "match_id")
    text = F.try_variant_get(variant, "$[0].match_id", "string")
    missing = kind.isNull() | (kind == "VOID") | ((kind == "STRING") & (text == ""))
    return (
        F.when(~is_json_object(payload, variant), F.lit(MALFORMED_JSON))
        .when(missing, F.lit(MISSING_MATCH_ID))
    )


# Members read from goal payloads and the JSON type each must have.
STRING_MEMBERS = ["event_id", "timestamp", "league", "competition", "season", "home_team", "away_team",
                  "scorer_team", "scorer", "goal_type", "team", "opponent"]
INTEGRAL_MEMBERS = ["minute", "scorer_team_id", "goal_number"]
BOOLEAN_MEMBERS = ["is_home"]


def typed_members(variant: Column) -> list[Column]:
    """Columns `_t_<name>` with the JSON type of each member read, so later
    projections test a type without re-reading the payload."""
    names = ["match_id"] + STRING_MEMBERS + INTEGRAL_MEMBERS + BOOLEAN_MEMBERS
    return [member_type(variant, n).alias(f"_t_{n}") for n in names]


def typed_values(variant: Column, kinds: dict[str, Column]) -> list[Column]:
    """Member values given precomputed type columns: strings and booleans of
    the right type, numbers as decimal(38,6) (integral check comes later)."""
    out = []
    for n in STRING_MEMBERS:
        out.append(F.when(kinds[n] == "STRING", F.try_variant_get(variant, f"$[0].{n}", "string")).alias(n))
    for n in BOOLEAN_MEMBERS:
        out.append(F.when(kinds[n] == "BOOLEAN", F.try_variant_get(variant, f"$[0].{n}", "boolean")).alias(n))
    for n in INTEGRAL_MEMBERS + ["match_id"]:
        out.append(F.when(is_number_type(kinds[n]), F.try_variant_get(variant, f"$[0].{n}", "decimal(38,6)"))
                   .alias(f"_num_{n}"))
    out.append(F.when(kinds["match_id"] == "STRING", F.try_variant_get(variant, "$[0].match_id", "string"))
               .alias("_str_match_id"))
    out.append(F.when(is_number_type(kinds["match_id"]), F.try_variant_get(variant, "$[0].match_id", "string"))
               .alias("_raw_match_id"))
    return out


def integral(num: Column, kind: str = "int") -> Column:
    """An integral decimal as `kind` (NULL when fractional or out of range)."""
    return F.when(num == F.floor(num), num.try_cast(kind))
