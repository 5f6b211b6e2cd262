"""Dump-line tables: one row per line of a landed tab-separated dump file.

Both feeds share the file columns ``dump_date, src_file, line_no, loaded_at``;
basics lines carry eight positional fields after ``tconst`` and ratings lines
two. Rows equal in ``(src_file, line_no)`` are copies of one delivered line.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import decode_null
from ..schemas import BASICS_FIELDS, RATINGS_FIELDS

FEEDS = {"basics": BASICS_FIELDS, "ratings": RATINGS_FIELDS}


def content_fields(df: DataFrame) -> list[str]:
    """The positional fields after tconst present in a dump-line table."""
    fields = BASICS_FIELDS if "titleType" in df.columns else RATINGS_FIELDS
    return [f for f in fields if f in df.columns]


def is_blank(fields: Sequence[str]) -> Column:
    """A blank line: empty tconst and every other field null."""
    return reduce(lambda acc, f: acc & F.col(f).isNull(), fields, F.col("tconst") == F.lit(""))


def is_short(fields: Sequence[str]) -> Column:
    """Some positional field is missing (the line had too few tabs)."""
    return reduce(lambda acc, f: acc | F.col(f).isNull(), fields, F.lit(False))


def data_lines(lines: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """Drop line 1 of every file (header or not) and blank lines.

    Copies of a line are kept; aggregations that pick a greatest line are
    unaffected by them, and callers that count lines deduplicate first.
    """
    fields = list(fields or content_fields(lines))
    keep = ~is_blank(fields)
    if "line_no" in lines.columns:
        keep = keep & (F.col("line_no") != F.lit(1))
    return lines.where(keep)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per delivered line: copies share ``(src_file, line_no)``.

    Copies are equal, so any one may stand for the line; taking the greatest
    keeps the choice deterministic. It is a partial aggregate like the others.
    """
    rest = [c for c in lines.columns if c not in ("src_file", "line_no")]
    if not rest:
        return lines.distinct()
    kept = lines.groupBy("src_file", "line_no").agg(F.max(F.struct(*rest)).alias("_line"))
    return kept.select("src_file", "line_no", "_line.*").select(*lines.columns)


def decode_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace every field exactly equal to the null marker with null; tconst is never decoded."""
    return df.withColumns({f: decode_null(f) for f in fields})


def greatest_line(lines: DataFrame, keys: Sequence[str], order: Sequence[str],
                  carry: Sequence[str] = ()) -> DataFrame:
    """One line per key: the greatest by ``order`` compared left to right, null lowest.

    Strings compare in code-point order. The struct maximum is a partial
    aggregate, so a key repeated across many lines or dumps is combined on the
    map side before the shuffle and never gathers its lines in one task.
    """
    w = F.max(F.struct(*[F.col(c) for c in list(order) + [c for c in carry if c not in order]]))
    return lines.groupBy(*keys).agg(w.alias("_w")).select(*keys, "_w.*")


def one_line_per_title(lines: DataFrame, latest_dump: bool = False) -> DataFrame:
    """Each title's winning raw line.

    Without ``latest_dump`` the greatest line by its raw fields wins, whatever
    the dump; with it the latest dump wins and raw fields break ties within it.
    File columns other than ``dump_date`` play no part.
    """
    fields = content_fields(lines)
    order = (["dump_date"] if latest_dump else []) + fields
    return greatest_line(data_lines(lines, fields), ["tconst"], order)
