"""Removal of passages that documents share.

Lines are cut at sentence ends, and every run of whole lines or sentences that is
long enough is hashed: three lines, or sentences of over 50 words together, be they
in one line or in several. A hash that occurs again anywhere in the corpus marks a
repeated passage. Its first occurrence stays, in the order of document id and place;
all later ones go, and runs that overlap are merged, so a passage of any length goes
as a whole. Every removed sentence has an earlier copy that stays. Lines of white
space alone are not counted as lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.lake import read_table
from .common import free_name, stored

WINDOW_LINES = 3
WINDOW_WORDS = 50

#: Ends of sentences within a line. Searching for fixed texts takes a fraction of a pattern's time.
SENTENCE_ENDS = (". ", "! ", "? ", '." ', ".” ")
#: Ends of sentences in scripts that are written without spaces.
FULL_STOP = r"([。！？][”’」』）]{0,2})(?=[^\s”’」』）。！？])"
#: A word, or one character of a script that is written without spaces.
WORD = (r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
        r"|[^\s\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]+")
NEAR = 8    # sentences in which most runs of so many words end
#: Up to so many hashes or documents with cuts are sent to all executors; more are shuffled.
BROADCAST_HASHES = 4_000_000
BROADCAST_CUTS = 250_000


def _with(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _wide(text: Column) -> Column:
    """Whether characters take three bytes on the whole, as in scripts that may lack spaces."""
    return F.octet_length(text) > 2 * F.char_length(text)


def _sentences(text: Column) -> Column:
    """``(line, part)`` of each sentence or blank line; the parts of a line make it up unchanged."""
    def cut(line: Column) -> Column:
        # Within a line, a line break is free to mark the ends of sentences.
        marked = line
        for end in SENTENCE_ENDS:
            marked = F.replace(marked, F.lit(end), F.lit(end + "\n"))
        return F.split(F.when(_wide(line), F.regexp_replace(marked, FULL_STOP, "$1\n")).otherwise(marked), "\n")

    return F.flatten(F.transform(F.split(text, "\n"), lambda line, n: F.transform(
        cut(line), lambda part: F.struct(n.alias("line"), part.alias("part")))))


def _words(part: Column) -> Column:
    """The number of words of a trimmed text: one more than its spaces, where the script has them and they stand alone."""
    spaces = F.octet_length(part) - F.octet_length(F.replace(part, F.lit(" "), F.lit("")))
    return F.when(_wide(part) | F.contains(part, F.lit("  ")), F.regexp_count(part, F.lit(WORD))).otherwise(spaces + 1)


def _hashed(text: Column) -> Column:
    """``at, line, h, size``, a list each, of the sentences that aren't blank: place, line, hash and length.

    A size is the number of words times 100 and one for the sentence, so that one sum counts both.
    """
    each = F.transform(_sentences(text), lambda x, at: _with(F.trim(x["part"]), lambda part: F.struct(
        at.alias("at"), x["line"].alias("line"), F.xxhash64(part).alias("h"),
        F.when((part > "!") | part.rlike(r"\S"), F.least(_words(part), F.lit(WINDOW_WORDS + 1)) * 100 + 1).alias("size"))))
    return _with(F.filter(each, lambda x: x["size"].isNotNull()),
                 lambda x: F.struct(*(x[name].alias(name) for name in ("at", "line", "h", "size"))))


def _run_end(sizes: Column, start: Column) -> Column:
    """The sentence in which a run from ``start`` passes the least number of words; null if none does."""
    passed = 100 * (WINDOW_WORDS + 1)

    def run(most: int) -> Column:
        return F.aggregate(F.slice(sizes, start + 1, most), F.lit(0),
                           lambda sofar, size: F.when(sofar < passed, sofar + size).otherwise(sofar),
                           lambda sofar: F.when(sofar >= passed, start + sofar % 100 - 1))

    return F.coalesce(run(NEAR), run(WINDOW_WORDS + 1))


def _windows(x: Column) -> Column:
    """``(w, v, start, upto)`` of every window: its hash, its first sentence's, its first and its last place."""
    def window(a: Column, b: Column) -> Column:
        return F.struct(F.xxhash64(F.slice(x["h"], a + 1, b - a + 1)).alias("w"), F.get(x["h"], a).alias("v"),
                        F.get(x["at"], a).alias("start"), F.get(x["at"], b).alias("upto"))

    n = F.size(x["at"])
    every = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
    long = F.filter(F.transform(every, lambda a: _with(_run_end(x["size"], a), lambda b: F.when(b.isNotNull(), window(a, b)))),
                    lambda w: w.isNotNull())
    begins = F.concat(F.filter(every, lambda i: (i == 0) | (F.get(x["line"], i) != F.get(x["line"], i - 1))), F.array(n))
    lines = _with(begins, lambda at: F.transform(
        F.slice(at, 1, F.greatest(F.size(at) - WINDOW_LINES, F.lit(0))),
        lambda a, k: window(a, F.get(at, k + WINDOW_LINES) - 1)))
    return F.concat(long, lines)


def _small(rows: DataFrame, most: int) -> DataFrame:
    """Stored ``rows``, marked for broadcast if there are ``most`` at most."""
    return F.broadcast(rows) if rows.count() <= most else rows


def repeated_sentences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, text_key, gone``: the places (from 0) of a document's sentences to remove.

    Blank lines have places too, and may lie among them. ``text_key`` tells apart rows
    that share an id. Rows equal in id and text are one occurrence. Hashes are counted
    first, alone; places are compared only for windows whose hash occurs again. Counting
    and finding the first occurrence are partial aggregates, so a passage on a third of
    all documents costs no task more than others.
    """
    found = _with(_hashed(F.col(text)), _windows)
    windows = stored(docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                                 F.explode(found).alias("x")).select("doc_id", "text_key", "x.*"), "passages")
    again = stored(windows.groupBy("w").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("w"), "repeated")
    windows = stored(windows.join(_small(again, BROADCAST_HASHES), "w"), "candidates")
    place = F.struct("doc_id", "text_key", "start")
    kept = stored(windows.groupBy("w", "v").agg(F.min(place).alias("kept")), "kept")
    # Merged at every size; both sides are plain tables, so a passage in very many documents is split over tasks.
    return (windows.join(kept.hint("merge"), ["w", "v"]).where(place != F.col("kept"))
            .groupBy("doc_id", "text_key")
            .agg(F.array_distinct(F.flatten(F.collect_list(F.sequence("start", "upto")))).alias("gone")))


def _without(parts: Column, gone: Column) -> Column:
    """``(text, lines)``: what is left, and the number of lines that lost a part."""
    cut = F.filter(gone, lambda i: F.get(parts, i)["part"].rlike(r"[^\s]"))

    def joined(kept: Column) -> Column:
        def with_break(i: Column, k: Column) -> Column:
            own = F.get(parts, i)
            first = (k == 0) | (own["line"] == F.get(parts, F.get(kept, k - 1))["line"])
            return F.concat(F.when(first, "").otherwise("\n"), own["part"])

        return F.array_join(F.transform(kept, with_break), "")

    return F.struct(_with(F.array_except(F.sequence(F.lit(0), F.size(parts) - 1), cut), joined).alias("text"),
                    F.size(F.array_distinct(F.transform(cut, lambda i: F.get(parts, i)["line"]))).alias("lines"))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                           out: str = "removed_lines") -> DataFrame:
    """``docs`` with shared passages cut from ``text``, and ``out``, the number of lines cut, whole or in part.

    A row for every row, all other columns as they were. A null text stays null
    and a text without a shared passage as it is; one that is cut as a whole
    becomes empty. ``out`` must not be a column of ``docs``.
    """
    d, k, g, left = (free_name(docs, n) for n in ("cut_doc", "cut_key", "cut_places", "cut_text"))
    cuts = _small(stored(repeated_sentences(docs, doc_id, text), "cuts"), BROADCAST_CUTS).toDF(d, k, g)
    cut = F.when(F.col(g).isNotNull(), _with(_sentences(F.col(text)), lambda parts: _without(parts, F.col(g))))
    return (docs.join(cuts, F.col(doc_id).eqNullSafe(F.col(d)) & (F.xxhash64(text) == F.col(k)), "left")
            .withColumn(left, cut)
            .withColumns({out: F.coalesce(F.col(left)["lines"], F.lit(0)),
                          text: F.when(F.col(g).isNull(), F.col(text)).otherwise(F.col(left)["text"])})
            .drop(d, k, g, left))


def line_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier document has."""
    return without_repeated_lines(read_table(spark, folder, "documents", ["doc_id", "text"]))
