"""Parsing of scoring-request bodies.

A body is a JSON array of objects with ``HomeTeam``, ``AwayTeam`` and four
numbers.  Bodies are parsed in the JVM as VARIANT values, which keep the JSON
type of every value: a number written as text can be told from a number, and
a missing key from a JSON null.  Nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.operators.versions import earliest_per_key
from matchform.schemas import REQUEST_NUMBER_FIELDS, REQUEST_TEAM_FIELDS

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse_whole_json(text: Column) -> Column:
    """The text as one JSON value (VARIANT), null if anything follows the value.

    The parser ignores what follows the first value.  So the text is parsed as
    the first of two elements, and the second must still be in its place.  That
    is a digest of the text, which the text itself can't hold.
    """
    end = F.md5(text)
    whole = F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]'))
    pair = F.try_variant_get(F.try_parse_json(whole), "$", "array<variant>")
    return F.when((F.size(pair) == 2) & F.try_variant_get(F.get(pair, 1), "$", "string").eqNullSafe(end), F.get(pair, 0))


def is_json_number(type_col: Column) -> Column:
    return F.coalesce(type_col.rlike(_NUMBER_TYPES), F.lit(False))


def dedupe_requests(requests: DataFrame, copies_col: str | None = None) -> DataFrame:
    """One row per request_id: its earliest row (retries and double logs collapse).

    ``copies_col`` adds the number of rows sharing the request_id.
    """
    return earliest_per_key(requests, "request_id", "received_at", copies_col)


def body_elements(requests: DataFrame, keep: tuple[str, ...] = ("request_id",),
                  keep_empty: bool = False) -> DataFrame:
    """One row per element of every array body, and one row with a null
    ``pos`` for a body that is null, unparsable or not an array.  ``[]`` gives
    nothing, or with ``keep_empty`` one row with a null ``pos``.  Columns:
    ``keep``, ``bad_body``, ``pos`` and ``obj``, the element's six fields as
    VARIANT values (null when it is not an object).

    Each body is parsed once and cast once; a body that is not an array casts
    to null.  As in :func:`parse_whole_json`, a digest put behind the text must
    be the second value.  Empty arrays are dropped after the explode, because a
    filter before it would parse every body again.
    """
    fields = ",".join(f"{f}:variant" for f in [*REQUEST_TEAM_FIELDS, *REQUEST_NUMBER_FIELDS])
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(',"'), F.col("_end"), F.lit('"]')))
    whole = F.try_variant_get(F.col("_pair"), "$[1]", "string").eqNullSafe(F.col("_end"))
    arr = F.when(whole, F.try_variant_get(F.col("_pair"), "$[0]", f"array<struct<{fields}>>"))
    staged = (requests.select(*keep, "body", F.md5("body").alias("_end"))
              .select(*keep, "_end", pair.alias("_pair"))
              .select(*keep, arr.alias("_arr"))
              .select(*keep, F.col("_arr").isNull().alias("bad_body"), F.posexplode_outer("_arr").alias("pos", "obj"))
              .withColumn("pos", F.col("pos").cast("int")))
    return staged if keep_empty else staged.where(F.col("bad_body") | F.col("pos").isNotNull())


def typed_elements(elements: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """Typed request elements with their validity.

    Teams are strings (else null), numbers are doubles (null unless a JSON
    number).  ``problem`` is null for a valid element, else ``bad_body``,
    ``not_object``, ``missing`` (a key absent or null), ``not_string`` (a team
    that is not text) or ``not_number`` (a number written as text or another
    non-number).  The row of an empty array is not valid and has no problem.

    The JSON type of each field is read once.  The types leave through a
    generator, so that a filter on the result uses them instead of reading them again.
    """
    fields = [*REQUEST_TEAM_FIELDS, *REQUEST_NUMBER_FIELDS]
    types = F.struct(*[F.schema_of_variant(F.col("obj")[f]).alias(f"_t_{f}") for f in fields])
    typed = elements.select(*keep, "pos", "bad_body", "obj", F.inline_outer(F.array(types)))
    team_t = {f: F.col(f"_t_{f}") for f in REQUEST_TEAM_FIELDS}
    num_t = {f: F.col(f"_t_{f}") for f in REQUEST_NUMBER_FIELDS}
    missing = F.lit(False)
    for t in [*team_t.values(), *num_t.values()]:
        missing = missing | t.isNull() | (t == F.lit("VOID"))
    bad_team = F.lit(False)
    for t in team_t.values():
        bad_team = bad_team | (t != F.lit("STRING"))
    bad_number = F.lit(False)
    for t in num_t.values():
        bad_number = bad_number | ~is_json_number(t)
    problem = (F.when(F.col("bad_body"), F.lit("bad_body"))
               .when(F.col("pos").isNull(), F.lit(None))
               .when(F.col("obj").isNull(), F.lit("not_object"))
               .when(missing, F.lit("missing"))
               .when(bad_team, F.lit("not_string"))
               .when(bad_number, F.lit("not_number")))
    teams = [F.when(t == F.lit("STRING"), F.try_variant_get(F.col("obj")[f], "$", "string")).alias(f)
             for f, t in team_t.items()]
    nums = [F.when(is_json_number(t), F.try_variant_get(F.col("obj")[f], "$", "double")).alias(f)
            for f, t in num_t.items()]
    return typed.select(*keep, "pos", *teams, *nums, problem.alias("problem")) \
        .withColumn("valid", F.col("pos").isNotNull() & F.col("problem").isNull())


def parse_requests(requests: DataFrame, keep: tuple[str, ...] = ("request_id",),
                   keep_empty: bool = False) -> DataFrame:
    """Body rows to typed element rows with ``valid`` and ``problem``; with
    ``keep_empty`` every request has at least one row."""
    typed = typed_elements(body_elements(requests, keep, keep_empty), keep)
    return typed.select(*keep, "pos", *REQUEST_TEAM_FIELDS, *REQUEST_NUMBER_FIELDS, "valid", "problem")
