"""Find secrets in texts: known forms, and strings that pass tests of randomness.

Three known forms are matched by pattern.  Besides them, every long string of
letters and digits is tested for randomness over the alphabet of its inferred
encoding: evenness of characters (chi-squared), runs above and below the middle
of the alphabet, and correlation of neighbours.  A string counts as a secret if
none of the tests speaks against a random string, and if text or identifiers
would hardly look so even.  The latter depends on length: the longer, the
surer.  How sure is enough follows from all strings tested, so that at most a
set share of the strings found is expected to be false (Benjamini-Hochberg).

Everything is built from SQL functions.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, group that must have a length, that length, and what any match holds.  The last is quick to
#: look for (in lower case, or as a short pattern), so that most texts need no full search.
FORMS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6,
     ("passw", "secret", "token", "apikey", "api_key")),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20, ("akia",)),
    ("hex", r"[0-9a-f]{24,}", 0, 24, "[0-9a-f]{24}"),
)
#: A string of 20 or more that holds a digit and a letter.
STRING = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}"
_SPAN = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"
#: Steps of -ln(p) per unit in which the sureness of strings is counted, and their number.
_STEPS, _LEVELS = 4, 400


def _matches(text: Column, kind: str, rank: int, pattern: str, group: int, least: int,
             holds: str | tuple[str, ...]) -> Column:
    """Spans of a pattern's matches, left to right, from the text between them."""
    found = F.zip_with(
        F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                     F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("part")),
        F.split(text, pattern, -1),
        lambda m, gap: F.struct(F.length(gap).alias("gap"), m["all"].alias("value"), F.length(m["part"]).alias("size")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def add(state: Column, m: Column) -> Column:
        begin, end = state["at"] + m["gap"], state["at"] + m["gap"] + F.length(m["value"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        m["value"].alias("value"))
        return F.struct(F.coalesce(end, state["at"]).alias("at"),
                        F.when(m["size"] >= least, F.concat(state["spans"], F.array(span).cast(_SPAN)))
                        .otherwise(state["spans"]).alias("spans"))

    likely = text.rlike(holds) if isinstance(holds, str) else \
        functools.reduce(Column.__or__, [F.contains(F.lower(text), F.lit(x)) for x in holds])
    return (F.when(likely & text.rlike(pattern), F.aggregate(found, start, add, lambda state: state["spans"]))
            .otherwise(F.array().cast(_SPAN)))


#: Alphabet size of a string s.value, by the encoding that its characters allow.
_SIZES = """
  transform(strings, s -> struct(s.start, s.end, s.value,
    case when s.value rlike '^[0-9a-fA-F]+$' then 16
         when s.value rlike '^[A-Z2-7]+=*$' then 32
         when s.value rlike '^([0-9a-z]++|[0-9A-Z]++)=*$' then 36 else 64 end as size))"""
#: Codes of a string's characters in that alphabet; digits come first.
_CODES = """
  transform(sized, s -> struct(s.start, s.end, s.value, s.size,
    filter(transform(split(s.value, ''), c ->
      case s.size when 16 then instr('0123456789abcdef', lower(c))
                  when 32 then instr('234567ABCDEFGHIJKLMNOPQRSTUVWXYZ', c)
                  when 36 then instr('0123456789abcdefghijklmnopqrstuvwxyz', lower(c))
                  else instr('0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/', translate(c, '-_', '+/'))
      end - 1), x -> x >= 0) as codes))"""
#: Statistics of each string; all three have mean 0 and variance 1 for a random string.  Runs are above and below
#: the middle of the alphabet, but of digits and of letters if these are of one case (size 36): a random pair of
#: neighbours is then mixed with a chance of 2 * 10/36 * 26/36 = 0.4012, and pairs that overlap are correlated.
_TESTS = """
  transform(filter(coded, s -> size(s.codes) >= 16), s -> struct(s.start, s.end, s.value, s.size,
    size(s.codes) as n,
    (aggregate(array_distinct(s.codes), 0D, (t, x) -> t + pow(size(filter(s.codes, y -> y = x)), 2))
      * s.size / size(s.codes) - size(s.codes) - (s.size - 1)) / sqrt(2D * (s.size - 1)) as uneven,
    (aggregate(zip_with(slice(s.codes, 1, size(s.codes) - 1), slice(s.codes, 2, size(s.codes) - 1),
        (a, b) -> if((a < if(s.size = 36, 10, s.size / 2)) = (b < if(s.size = 36, 10, s.size / 2)), 0, 1)),
        0, (t, x) -> t + x) - if(s.size = 36, 0.4012D, 0.5D) * (size(s.codes) - 1))
      / sqrt(if(s.size = 36, 0.3196D * (size(s.codes) - 1) - 0.0794D, 0.25D * (size(s.codes) - 1))) as runs,
    aggregate(zip_with(slice(s.codes, 1, size(s.codes) - 1), slice(s.codes, 2, size(s.codes) - 1),
        (a, b) -> (a - (s.size - 1) / 2D) * (b - (s.size - 1) / 2D)), 0D, (t, x) -> t + x)
      / (sqrt(size(s.codes) - 1D) * (s.size * s.size - 1) / 12D) as serial))"""
#: Level: -ln of a bound on the chance that text or an identifier of this length looks so random.  Their
#: characters coincide about 3.5 times as often as random ones (digits in a hex alphabet: 1.6 times), which
#: adds that less one, times n - 1, to chi-squared.  With digits, capitals and small letters apart in the
#: alphabet, only about one neighbour in seven lies across its middle, not one in two.  In letters of one case
#: with digits, characters coincide about twice as often as random ones, and one neighbour in seven is mixed.
_LEVEL = f"""
  transform(tested, s -> struct(s.start, s.end, s.value,
    if(abs(s.uneven) >= 3.5 or abs(s.runs) >= 3.5 or abs(s.serial) >= 3.5, -1, cast(least({_LEVELS}, {_STEPS} * (
      pow(greatest(0D, case s.size when 16 then 0.6D when 36 then 1D else 2.5D end * (s.n - 1) / sqrt(2D * (s.size - 1))
          - s.uneven), 2) / if(s.size = 16, 4D, 8D + 0.3D * s.n)
      + case s.size when 16 then 0D when 36 then pow(greatest(0D, s.runs + 0.457D * sqrt(s.n - 1D)), 2) / 1.1D
          else pow(greatest(0D, s.runs + 0.7D * sqrt(s.n - 1D)), 2) / 2 end)) as int)) as level))"""


def _scan(docs: DataFrame) -> DataFrame:
    """Adds ``base`` (spans of known forms) and ``random`` (long strings, with their level; -1 if a test speaks against it)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    forms = [_matches(text, kind, i, *rest) for i, (kind, *rest) in enumerate(FORMS)]
    return (docs.withColumn("base", F.array_sort(F.concat(*forms)))
            .withColumn("strings", _matches(text, "random", len(FORMS), STRING, 0, 20, "[0-9]"))
            .withColumn("sized", F.expr(_SIZES)).withColumn("coded", F.expr(_CODES)).withColumn("tested", F.expr(_TESTS))
            .withColumn("random", F.expr(_LEVEL))
            .drop("strings", "sized", "coded", "tested"))


def false_discovery_level(docs: DataFrame, rate: float = 0.01) -> int:
    """Lowest level at which at most ``rate`` of the strings found in all texts are expected to be false.

    Needs one count per level (at most 402 rows) on the driver.
    """
    counts = (_scan(docs.select("text")).select(F.explode("random.level").alias("level"))
              .groupBy("level").count().orderBy(F.desc("level")).collect())
    tested = sum(n for _, n in counts)
    found, best = 0, _LEVELS + 1
    for level, n in counts:
        found += n
        if level >= 0 and math.exp(-level / _STEPS) * tested <= rate * found:
            best = level
    return best


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """Spans of secrets in the column ``text``: (doc_id, base, spans).

    Both are arrays of (start, rank, end, kind, value), sorted, with ends
    exclusive and counted in code points.  ``base`` has the known forms,
    ``spans`` also the random strings that touch none of these.  A null text is
    empty and has no spans.  Repeated rows are scanned one by one.
    """
    return with_secrets(docs.select("doc_id", "text"), rate).select("doc_id", "base", "spans")


def with_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    level = false_discovery_level(docs, rate)
    return (_scan(docs).withColumn("spans", F.expr(f"""
        array_sort(concat(base, transform(
          filter(random, r -> r.level >= {level} and not exists(base, b -> b.start < r.end and r.start < b.end)),
          r -> struct(r.start as start, {len(FORMS)} as rank, r.end as end, 'random' as kind, r.value as value))))"""))
            .drop("random"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, mask: str = "[secret]", rate: float = 0.01) -> DataFrame:
    """The same rows with every secret in ``text`` replaced by ``mask``, overlapping ones by a single one.

    Keeps all columns; a column n_chars follows the new text.
    """
    inner = docs.select(F.struct("*").alias("row"), "text")
    done = with_secrets(inner, rate).withColumn("masked", F.expr(f"""
        aggregate(spans, struct(0 as at, '' as out),
          (t, s) -> if(s.start < t.at, struct(greatest(t.at, s.end) as at, t.out as out),
                       struct(s.end as at, concat(t.out, substring(text, t.at + 1, s.start - t.at), '{mask}') as out)),
          t -> concat(t.out, substring(text, t.at + 1)))"""))
    new = F.when(F.size("spans") > 0, F.col("masked")).otherwise(F.col("text"))
    changed = {"text": new, "n_chars": F.when(F.size("spans") > 0, F.length(new)).otherwise(F.col("row.n_chars"))
               if "n_chars" in docs.columns else None}
    return done.select(*[changed[c].alias(c) if c in changed else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
