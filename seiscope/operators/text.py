"""Text analysis as Column expressions: words, stop-word removal, character n-grams, per-row
term counts, highlighting, and postings tables.

Words are maximal runs of Unicode letters, combining marks and digits; a '.' or ',' between two
digits and an apostrophe between two letters stay inside a word. Words are lowercased, with no
accent folding and no stemming. Everything is a built-in regular expression or higher-order
array function, so analysis runs inside Spark's generated code, with no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seiscope.session import spread_rows

_WORD_CHAR = r"\p{L}\p{M}\p{N}"
WORD_PATTERN = (
    rf"[{_WORD_CHAR}]+(?:(?:(?<=\p{{N}})[.,](?=\p{{N}})|(?<=\p{{L}})['’](?=\p{{L}}))[{_WORD_CHAR}]+)*"
)
# A text split into alternating words and separator runs; the pieces concatenate to the text.
PIECE_PATTERN = rf"({WORD_PATTERN}|[^{_WORD_CHAR}]+)"

# A stop list is read into the plan as a literal; it must stay small.
MAX_STOP_WORDS = 10_000

EM_OPEN, EM_CLOSE = "<em>", "</em>"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: str | Column) -> Column:
    """Lowercased words of a text in order, repeats kept; [] for "" and null for null."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(f"({WORD_PATTERN})"), 1)


def load_stop_words(stop_words: DataFrame, column: str = "word") -> list[str]:
    """The distinct stop words of every language, checked to be a small bounded list."""
    rows = stop_words.select(F.col(column)).where(F.col(column).isNotNull()).distinct().limit(MAX_STOP_WORDS + 1).collect()
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"stop list larger than {MAX_STOP_WORDS} words")
    return sorted(r[0] for r in rows)


class Analyzer:
    """Word analysis with a stop list: the tokens a field is scored on."""

    def __init__(self, stop_words: Sequence[str] = ()):
        self.stop_words = sorted(set(stop_words))

    @classmethod
    def from_table(cls, stop_words: DataFrame) -> Analyzer:
        return cls(load_stop_words(stop_words))

    def remove_stop_words(self, tokens: Column) -> Column:
        """Drop stop words, keeping order and repeats. The membership test is an IN list, which
        Spark turns into a hash-set lookup."""
        if not self.stop_words:
            return tokens
        stop = self.stop_words
        return F.filter(tokens, lambda t: ~t.isin(*stop))

    def tokens(self, text: str | Column) -> Column:
        """Lowercased words without stop words, in order, repeats kept."""
        return self.remove_stop_words(words(text))


def _grams_of_size(n: int):
    def grams(w: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))), lambda i: i + (n - 1) <= F.length(w))
        return F.transform(starts, lambda i: F.substring(w, i, F.lit(n)))

    return grams


def ngrams(word_list: Column, sizes: Sequence[int] = (3, 4)) -> Column:
    """Every substring of each size (in code points) of each word; short words give none."""
    parts = [F.flatten(F.transform(word_list, _grams_of_size(n))) for n in sizes]
    return F.concat(*parts) if len(parts) > 1 else parts[0]


def explode_term_counts(df: DataFrame, terms: Column, keep: Sequence[str]) -> DataFrame:
    """One row per distinct term of each row's ``terms`` array, with its count ``tf``, plus the
    ``keep`` columns.

    The array is sorted once and runs of equal values are measured, so the cost is O(n log n)
    per row and nothing is shuffled. The sorted array and the run starts are separate
    projection steps: inside a lambda Spark would otherwise re-evaluate them per element.
    """
    keep = list(keep)
    step = df.select(*keep, F.sort_array(terms).alias("_s"))
    s, n = F.col("_s"), F.size(F.col("_s"))
    starts = F.filter(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        lambda i: (i <= n) & ((i == 1) | (F.element_at(s, i) != F.element_at(s, F.greatest(i - 1, F.lit(1))))),
    )
    step = step.select(*keep, "_s", starts.alias("_st"))
    st_all = F.col("_st")
    runs = F.transform(
        st_all,
        lambda st, k: F.struct(
            F.element_at(s, st).alias("term"),
            (F.coalesce(F.try_element_at(st_all, k + 2), n + 1) - st).cast("int").alias("tf"),
        ),
    )
    return step.select(*keep, F.explode(runs).alias("_tc")).select(
        *keep, F.col("_tc.term").alias("term"), F.col("_tc.tf").alias("tf")
    )


def count_of(tokens: Column, term: str | Column) -> Column:
    """Occurrences of one term in a token array."""
    t = F.lit(term) if isinstance(term, str) else term
    return F.size(F.filter(tokens, lambda x: x == t))


def highlight(text: str | Column, marked: Column) -> Column:
    """The text with each word whose lowercase form is in ``marked`` wrapped in <em></em>.

    The text is cut into word and separator pieces by the same word rule as analysis, so only
    whole words are marked, their case is kept, and every other character is left unchanged.
    """
    pieces = F.regexp_extract_all(_col(text), F.lit(PIECE_PATTERN), 1)
    wrapped = F.transform(
        pieces,
        lambda p: F.when(F.array_contains(marked, F.lower(p)), F.concat(F.lit(EM_OPEN), p, F.lit(EM_CLOSE))).otherwise(p),
    )
    return F.array_join(wrapped, "")


def marked_count(text: str | Column, marked: Column) -> Column:
    """How many words of the text :func:`highlight` wraps."""
    pieces = F.regexp_extract_all(_col(text), F.lit(PIECE_PATTERN), 1)
    return F.size(F.filter(pieces, lambda p: F.array_contains(marked, F.lower(p)))).cast("int")


def field_terms(
    events: DataFrame,
    analyzer: Analyzer,
    id_col: str,
    fields: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """One row per (event, field) with ``terms`` for the searchable forms of each text field:
    ``<field>`` holds analysed words, ``<field>.ngram`` the 3- and 4-grams of every lowercased
    word (stop words kept). Null or empty fields give no terms. Columns in ``carry`` are passed
    along."""
    forms = []
    for f in fields:
        w = words(f)
        forms.append(F.struct(F.lit(f).alias("field"), analyzer.remove_stop_words(w).alias("terms")))
        forms.append(F.struct(F.lit(f"{f}.ngram").alias("field"), ngrams(w).alias("terms")))
    return spread_rows(events).select(F.col(id_col).alias("id"), *carry, F.explode(F.array(*forms)).alias("_f")).select(
        "id", *carry, F.col("_f.field").alias("field"), F.col("_f.terms").alias("terms")
    ).where(F.size("terms") > 0)


def postings(
    events: DataFrame,
    analyzer: Analyzer,
    id_col: str = "id",
    fields: Sequence[str] = ("place", "title"),
    carry: Sequence[str] = (),
) -> DataFrame:
    """``(field, term, id, tf, dl)``: one row per field, term and event holding it, plus any
    ``carry`` columns of the event.

    Term counts are computed inside each row, so building postings needs no shuffle.
    """
    ft = field_terms(events, analyzer, id_col, fields, carry)
    ft = ft.select("field", "id", *carry, F.size("terms").cast("int").alias("dl"), "terms")
    return explode_term_counts(ft, F.col("terms"), ["field", "id", "dl", *carry]).select(
        "field", "term", "id", "tf", "dl", *carry
    )


def field_statistics(events: DataFrame, analyzer: Analyzer, id_col: str = "id", fields: Sequence[str] = ("place", "title")) -> DataFrame:
    """``(field, n_docs, avgdl)``: events with at least one term, and mean terms per event."""
    ft = field_terms(events, analyzer, id_col, fields)
    return ft.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_docs"), (F.sum(F.size("terms")) / F.count(F.lit(1))).alias("avgdl")
    )


def term_statistics(post: DataFrame, field_stats: DataFrame) -> DataFrame:
    """``(field, term, df, n_docs, avgdl)`` from postings and field statistics.

    Document frequencies are a grouped count with a partial phase, so a term held by a large
    share of events costs one counter per task. The field statistics have one row per field.
    """
    df = post.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    return df.join(F.broadcast(field_stats), "field").select(
        "field", "term", F.col("df").cast("bigint"), F.col("n_docs").cast("bigint"), F.col("avgdl").cast("double")
    )


def bm25(tf: Column, df: Column, n_docs: Column, avgdl: Column, dl: Column, k1: float = 1.2, b: float = 0.75) -> Column:
    """BM25 of one term: ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl))."""
    return idf(df, n_docs) * term_weight(tf, avgdl, dl, k1, b)


def idf(df: Column, n_docs: Column) -> Column:
    """The part of :func:`bm25` that is the same for every event."""
    return F.log(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5)))


def term_weight(tf: Column, avgdl: Column, dl: Column, k1: float = 1.2, b: float = 0.75) -> Column:
    """The part of :func:`bm25` that depends on the event, for columns or arrays."""
    return tf * (k1 + 1) / (tf + k1 * ((1 - b) + b * dl / avgdl))
