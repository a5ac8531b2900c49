"""Small column helpers.

All helpers return JVM-side expressions so they stay inside whole-stage
code generation. Text in the raw feeds is dirty: padded, mixed case, with
``''`` beside NULL, so most rules compare ``norm(x)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def norm(x: str | Column) -> Column:
    """Lower-cased text with outer spaces removed (tabs are kept)."""
    return F.lower(F.trim(_c(x)))


def blank_to_null(x: str | Column) -> Column:
    """NULL for ``''``, the value otherwise."""
    c = _c(x)
    return F.when(c == "", F.lit(None)).otherwise(c)


def strict_concat(*parts: str | Column, sep: str = "") -> Column:
    """Concatenate parts; a NULL part makes the whole NULL (no blank skipping)."""
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i and sep:
            cols.append(F.lit(sep))
        cols.append(_c(p))
    return F.concat(*cols)


def yn(cond: Column) -> Column:
    """``'y'`` when the condition holds, ``'n'`` otherwise (NULL included)."""
    return F.when(cond, F.lit("y")).otherwise(F.lit("n"))


def try_cast(x: str | Column, type_name: str) -> Column:
    """Cast that yields NULL instead of failing in ANSI mode."""
    return _c(x).try_cast(type_name)


def numeric_key(x: str | Column) -> Column:
    """Numeric value of a surrogate key held as text, so ``'9' < '10'``."""
    return _c(x).try_cast("decimal(38,0)")


def extract_or_null(x: str | Column, pattern: str, idx: int = 1) -> Column:
    """``regexp_extract`` that gives NULL, not ``''``, when nothing matches."""
    c = _c(x)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, idx))


def digits_after(x: str | Column, letter: str) -> Column:
    """Digits after the first ``letter`` that is followed by one character and digits."""
    return extract_or_null(x, f"{letter}.([0-9]+)", 1)


def is_all_digits(x: str | Column) -> Column:
    return _c(x).rlike("^[0-9]+$")


def conform_columns(df: DataFrame, spec: dict[str, tuple[str, str]], keep_raw: list[str] | None = None) -> DataFrame:
    """One projection that renames and normalises columns.

    ``spec`` maps an output name to (source column, rule), where the rule is
    ``"keep"``, ``"lower"``, ``"trim"``, ``"lower_trim"`` or ``"flag"``
    (``'1'`` gives ``'y'``, anything else, NULL included, ``'n'``). Columns
    in ``keep_raw`` also keep their source value as ``<name>_raw``.
    """
    rules = {
        "keep": lambda c: c,
        "lower": F.lower,
        "trim": F.trim,
        "lower_trim": lambda c: F.lower(F.trim(c)),
        "flag": lambda c: yn(c == "1"),
    }
    cols = []
    for name, (src, rule) in spec.items():
        cols.append(rules[rule](F.col(src)).alias(name))
        if keep_raw and name in keep_raw:
            cols.append(F.col(src).alias(f"{name}_raw"))
    return df.select(*cols)


def stamp_load(df: DataFrame, run_ts, job: str) -> DataFrame:
    """Add the load time and the job name; the caller passes the clock."""
    return df.withColumn("etl_load_time", F.lit(run_ts).cast("timestamp")).withColumn("etl_job_name", F.lit(job))


def typed_select(df: DataFrame, spec: str) -> DataFrame:
    """Project ``df`` onto ``"name type, name type, ..."`` in that order.

    Each column is cast to its declared type so every job publishes a stable
    schema whatever the input's physical types (for example ``timestamp_ntz``
    read from Parquet becomes ``timestamp``).
    """
    cols = []
    for item in spec.split(","):
        name, typ = item.strip().split(" ", 1)
        cols.append(F.col(name).cast(typ.strip()).alias(name))
    return df.select(*cols)
