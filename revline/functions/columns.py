"""Column expressions shared by the cleaning, mart and report operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fix_sign(c: Column | str) -> Column:
    """Sign errors: a negative value becomes positive; null stays null."""
    return F.abs(col_of(c))


def clamp(c: Column | str, lo, hi=None) -> Column:
    """Bound a value to [lo, hi]; null stays null (unlike greatest/least)."""
    x = col_of(c)
    out = F.when(x < F.lit(lo), F.lit(lo))
    if hi is not None:
        out = out.when(x > F.lit(hi), F.lit(hi))
    return out.otherwise(x)


def valid_email(c: Column | str) -> Column:
    """The address as written when it contains '@', else null."""
    x = col_of(c)
    return F.when(x.contains("@"), x)


def flag(cond: Column) -> Column:
    """A boolean that is false where the condition is null."""
    return F.coalesce(cond, F.lit(False))


def segment(employee_count: Column | str) -> Column:
    """Account size segment; a null or missing head count is Enterprise."""
    e = col_of(employee_count)
    return (F.when(e <= 200, F.lit("SMB"))
            .when(e <= 2000, F.lit("Mid-Market"))
            .otherwise(F.lit("Enterprise")))


def count_where(cond: Column) -> Column:
    """Rows where the condition is true (null counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def sum_where(cond: Column, x: Column | str) -> Column:
    """SUM(CASE WHEN cond THEN x ELSE 0 END): null only if every term is null."""
    return F.sum(F.when(cond, col_of(x)).otherwise(F.lit(0)))


def avg_where(cond: Column, x: Column | str) -> Column:
    """Mean of x over rows where cond holds; null when none."""
    return F.avg(F.when(cond, col_of(x)))


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den in double precision; null when den is 0 or null."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def round_half_away(x: Column | str, places: int = 0) -> Column:
    """Round a double half away from zero as round(x * 10^n) / 10^n.

    Scaling first rounds the stored binary value (201/400 to 3 places gives
    0.502), where rounding the decimal rendering would give 0.503.
    """
    c = col_of(x).cast("double")
    if places == 0:
        return F.round(c, 0)
    scale = float(10 ** places)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def business_order(c: Column | str, labels: Sequence[str]) -> Column:
    """Sort key placing the given labels first, in their order, then the rest."""
    x = col_of(c)
    out = None
    for i, label in enumerate(labels):
        out = F.when(x == F.lit(label), F.lit(i)) if out is None else out.when(x == F.lit(label), F.lit(i))
    return out.otherwise(F.lit(len(labels)))


def month_start(c: Column | str) -> Column:
    """First day of the month, as a date."""
    return F.trunc(col_of(c).cast("date"), "month")


def quarter_start(c: Column | str) -> Column:
    """First day of the calendar quarter, as a date."""
    return F.trunc(col_of(c).cast("date"), "quarter")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end as bigint."""
    return F.datediff(col_of(end), col_of(start)).cast("long")


# White space as Python's str.strip() removes it: ASCII controls 9-13 and
# 28-31, space, NEL, no-break space and the Unicode space separators.
_SPACE = (r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
          r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (trim only removes spaces)."""
    return F.regexp_replace(col_of(c), f"^{_SPACE}+|{_SPACE}+$", "")


def squeeze_space(c: Column | str) -> Column:
    """Remove white space at the ends and turn each inner run of it into one space."""
    return F.regexp_replace(strip_unicode(c), f"{_SPACE}+", " ")


def format_money(c: Column | str) -> Column:
    """'$' and the integer part with thousands commas; null gives 'unknown'."""
    x = col_of(c)
    whole = F.when(x >= 0, F.floor(x)).otherwise(F.ceil(x))
    return F.when(x.isNull(), F.lit("unknown")).otherwise(F.concat(F.lit("$"), F.format_number(whole, 0)))


def as_text(c: Column | str) -> Column:
    """Render a value for a template: null prints as 'None'."""
    return F.coalesce(col_of(c).cast("string"), F.lit("None"))


def replace_columns(df: DataFrame, replacements: dict[str, Column]) -> DataFrame:
    """Swap named columns for new expressions, keeping column order and names."""
    return df.select([replacements[n].alias(n) if n in replacements else F.col(n) for n in df.columns])


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so a hot key is cut to one row per map task before it moves.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def tie_break_order(df: DataFrame, skip: Sequence[str]) -> list[Column]:
    """Every other column in schema order, ascending, nulls last."""
    return [F.col(n).asc_nulls_last() for n in df.columns if n not in skip]
