"""Line-first quality rules, evaluated with built-in functions only.

Lines are judged first: those without any sentence mark, navigation bars,
boilerplate and symbol noise fail and leave the text. A line may lack its last
mark, and Thai and Lao text has none. A document is rejected when too much of
its text failed, or when the whole text is too short or repeats itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.llm.storage import WORD_PATTERN

#: Words per window in the search for repeated passages.
REPEAT_WINDOW = 8

#: Phrases of page furniture; a line that holds one of them and has few words is boilerplate.
BOILERPLATE = [
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "privacy policy",
    "share this",
    "sign up",
    "subscribe to",
    "terms of use",
]

#: Sentence marks of scripts other than Latin, Greek and Cyrillic, from Armenian to Chinese.
OTHER_MARKS = (
    "\\u0589\\u061B\\u061D-\\u061F\\u06D4\\u0700-\\u0702\\u07F9\\u0837\\u0839\\u083D\\u083E\\u0964\\u0965\\u0DF4\\u0E2F\\u0E5A\\u0E5B"
    "\\u0F0D-\\u0F11\\u104A\\u104B\\u1362\\u1364-\\u1368\\u166E\\u1735\\u1736\\u17D4-\\u17D6\\u1803\\u1809\\u1944\\u1945\\u1AA8-\\u1AAB"
    "\\u1B5A\\u1B5B\\u1B5E\\u1B5F\\u1C3B\\u1C3C\\u1C7E\\u1C7F\\u2CF9-\\u2CFB\\u3002\\uA4FF\\uA60E\\uA60F\\uA6F3\\uA6F7\\uA876\\uA877\\uA8CE\\uA8CF"
    "\\uA92F\\uA9C8\\uA9C9\\uAA5D-\\uAA5F\\uAAF0\\uAAF1\\uABEB\\uFE52\\uFE56\\uFE57\\uFF01\\uFF0E\\uFF1A\\uFF1B\\uFF1F\\uFF61\\x{11141}-\\x{11143}"
)

_CLOSING = "[\"'\\p{Pe}\\p{Pf}\\p{Pi}]*"
#: The end of a sentence, in a line or at its end; a colon or semicolon counts at the end of the line only.
SENTENCE_MARK = (
    f"[.!?\\u037E\\u2026\\u203C\\u203D\\u2047-\\u2049]{_CLOSING}(?:[\\s\\p{{Z}}\\p{{Cf}}]|$)"
    f"|[{OTHER_MARKS}]|[:;]{_CLOSING}[\\s\\p{{Z}}\\p{{Cf}}]*$"
)
#: Running text of scripts that mark no sentences, Thai and Lao: many letters in a line.
UNMARKED_TEXT = "(?:[\\p{IsThai}\\p{IsLao}][^\\p{IsThai}\\p{IsLao}]*){40}"

#: Symbols that are noise; those of amounts, shares and numbers, and an ampersand between names, are not.
SYMBOL_NOISE = "[*|<>]|[#$%](?![0-9])(?<![0-9]\\s?.)|&&"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words inside word windows that occur at least twice in ``words``, the first occurrence included."""

    def covered(marked: Column) -> Column:
        # marked: sorted starts of repeated windows; each adds the words up to the next start, a window at most.
        steps = F.zip_with(marked, F.slice(marked, 2, F.size(marked)), lambda a, b: F.least(F.coalesce(b - a, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeats(pairs: Column) -> Column:
        # pairs: (window hash, start), sorted; equal hashes stand side by side.
        n = F.size(pairs)
        nothing = F.array(F.lit(None).cast("struct<h:bigint,at:int>"))
        before, after = F.concat(nothing, F.slice(pairs, 1, n - 1)), F.concat(F.slice(pairs, 2, n), nothing)
        flagged = F.zip_with(F.zip_with(pairs, before, lambda x, y: F.when(x["h"] == y["h"], -x["at"] - 1).otherwise(x["at"])), after, lambda at, y: F.struct(at.alias("at"), y["h"].alias("h")))
        own = F.zip_with(flagged, pairs, lambda f, x: F.when((f["at"] < 0) | (f["h"] == x["h"]), x["at"]))
        return _let(F.sort_array(F.filter(own, lambda at: at.isNotNull())), covered)

    def from_hashes(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(pairs, repeats))

    windows = F.transform(
        F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, REPEAT_WINDOW))
    )
    return F.when(F.size(words) > REPEAT_WINDOW, _let(windows, from_hashes)).otherwise(F.lit(0)).cast("long")


def line_fails(line: Column) -> Column:
    """True for a line with words that isn't running text."""
    n = F.regexp_count(line, F.lit(WORD_PATTERN))
    symbols = F.regexp_count(line, F.lit(SYMBOL_NOISE))
    unpunctuated = ~line.rlike(SENTENCE_MARK) & ~line.rlike(UNMARKED_TEXT)
    furniture = (n <= 12) & F.lower(line).rlike("|".join(BOILERPLATE))
    return (n > 0) & (unpunctuated | (symbols * 10 > n) | furniture)


def assess_quality(
    docs: DataFrame,
    min_words: int = 20,
    max_repeated: float = 0.3,
    max_removed: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Measures and verdict of every document.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, removed_chars (text in failed lines), cleaned_text (the
    other lines), base_failed and kept, after the columns of ``docs`` named in
    ``keep``, which win over measures of the same name.

    A null text is an empty one: no words, so it fails the base rules. Every
    row is judged by itself; repeated rows get the same verdict. Columns of
    ``docs`` that aren't named are ignored.
    """
    chars = lambda of: F.aggregate(of, F.lit(0).cast("long"), lambda total, x: total + F.length(x))

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n"), chars(w).alias("chars"), repeated_words(w).alias("repeated"))

    def of_lines(lines: Column) -> Column:
        # Blank lines never fail, so paragraphs stay apart in the cleaned text.
        good, worded = F.filter(lines, lambda x: ~line_fails(x)), F.filter(lines, lambda x: x.rlike(WORD_PATTERN))
        return F.struct(
            _let(worded, lambda w: F.struct((F.size(w) - F.size(F.array_distinct(w))).cast("long").alias("repeated"), chars(w).alias("chars"))).alias("worded"),
            chars(lines).alias("chars"),
            _let(good, lambda g: F.struct(F.array_join(g, "\n").alias("text"), chars(g).alias("chars"))).alias("good"),
        )

    # Each of the two values is computed once per row and then only read.
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")
    lines = F.split(text, "\n")
    judged = docs.select(
        *[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)],
        F.col(id_col).alias("doc_id"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(words, of_words).alias("words"),
        _let(lines, of_lines).alias("lines"),
    )
    n, repeated, removed = F.col("words.n"), F.col("words.repeated"), F.col("lines.chars") - F.col("lines.good.chars")
    base_failed = (n < min_words) | (repeated * 100 > n * round(100 * max_repeated))
    measures = {
        "doc_id": F.col("doc_id"),
        "n_words": n,
        "word_chars": F.col("words.chars"),
        "n_symbols": F.col("n_symbols"),
        "n_dup_lines": F.col("lines.worded.repeated"),
        "n_repeat_words": repeated,
        "removed_chars": removed,
        "cleaned_text": F.col("lines.good.text"),
        "base_failed": base_failed,
        "kept": ~base_failed & (removed <= F.col("lines.worded.chars") * max_removed),
    }
    return judged.select(
        *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], *[v.alias(k) for k, v in measures.items() if k not in keep]
    )
